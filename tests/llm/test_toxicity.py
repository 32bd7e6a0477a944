"""Test fuzzy matching against reference edit distances, context weights and held-out accuracy. All abusive text is synthetic."""

import random
from functools import cache

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import toxicity
from shelfcast.llm.abuse_context import ContextConfig
from shelfcast.llm.jobs import toxicity_scores
from shelfcast.llm.levenshtein import NO_TERM, FuzzyLexicon, Term
from shelfcast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    random_text,
    table,
    make_documents_with_ids,
    words,
)

MANUAL_MODEL = ToxicityModel(tuple(map(Term.of, ["blockhead", "dolt", "nitwit"])))
TERMS = st.builds(
    Term, st.from_regex(r"[aé]{1,9}\*?", fullmatch=True), st.integers(0, 2)
)


@cache
def distance(one: str, other: str) -> int:
    if other == "*":
        return 0
    if not one or not other:
        return len(one + other.rstrip("*"))
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@given(
    st.lists(TERMS, unique_by=lambda term: term.spelling, max_size=8),
    st.lists(st.text("aé😀", max_size=12)),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, query_words):
    matched_terms, matched_edits = FuzzyLexicon(terms).match(
        pa.array(query_words, pa.string())
    )
    for word, actual in zip(
        query_words, zip(matched_edits, matched_terms), strict=True
    ):
        distances = [distance(word, term.spelling) for term in terms]
        candidates = [
            (edits, index)
            for index, edits in enumerate(distances)
            if edits <= terms[index].edits
        ]
        assert actual == min(candidates, default=(0, NO_TERM))


def test_matches_misspellings_and_downweights_quoted_terms(spark):
    texts = [
        "You NITWIT!",
        "You n1twit, you blokhed.",
        "That nitwit left.",
        "The sign read “nitwit” in red.",
        'She said "you nitwit" and left.',
        'The "first" nitwit and the "second" bolt.',
        "A bolt, a doll and a colt.",
    ]
    scored_df = toxicity.score(make_documents(spark, texts), MANUAL_MODEL)
    actual = [
        [(hit["term"], hit["edits"], hit["abuse"]) for hit in hits]
        for hits in column(scored_df, "toxic_terms")
    ]
    assert actual == [
        [("nitwit", 0, 1.5)],
        [("nitwit", 1, 1.5), ("blockhead", 2, 1.5)],
        [("nitwit", 0, 1.0)],
        [("nitwit", 0, 0.25)],
        [("nitwit", 0, 0.1)],
        [("nitwit", 0, 1.0)],
        [],
    ]
    assert [score >= TOXICITY_THRESHOLD for score in column(scored_df, "toxicity")] == [
        1,
        1,
        1,
        0,
        0,
        1,
        0,
    ]


def test_context_does_not_cross_document_boundaries(spark):
    scored_df = toxicity.score(
        make_documents(spark, ['he said "', "nitwit", '" you']).coalesce(1),
        MANUAL_MODEL,
    )
    assert column(scored_df, "toxic_terms")[1][0]["abuse"] == 1


def test_learns_lexicon_without_false_positives_from_near_duplicates(spark):
    rng = random.Random(0)
    insults = ["gribnak", "snorkwad", "zuffle"]

    def make_text(is_toxic: bool) -> str:
        tokens = words(rng, rng.randrange(10, 200), 300) + rng.choices(
            insults, k=3 * is_toxic
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    labels = [i % 8 == 0 for i in range(600)]
    texts = [
        *map(make_text, labels),
        *(
            f"{random_text(rng, 2)} a quiet meadow there zuffle gribnak"
            for _ in range(40)
        ),
    ]
    texts[1] += " ruffle"
    train_labels_df = make_labels(
        spark,
        [
            *((n, int(labels[n])) for n in range(400)),
            *((n, 1) for n in range(600, 640)),
        ],
    )
    model = toxicity.train(make_documents(spark, texts), train_labels_df)
    unseen_cases = {
        "a quiet meadow, a quiet meadow": False,
        "you gr1bnak snorkwat": True,
        "you ruffle and ruffle": False,
    }
    scores = column(
        toxicity.score(make_documents(spark, [*texts[400:600], *unseen_cases]), model),
        "toxicity",
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        *labels[400:],
        *unseen_cases.values(),
    ]


def test_learns_single_stem_for_insult_variants(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 9, 30)} {f'snork{i}' * (i < 10)} {random_text(rng, 9, 30)}"
        for i in range(100)
    ]
    model = toxicity.train(
        make_documents(spark, texts),
        make_labels(spark, [(n, int(n < 10)) for n in range(100)]),
    )
    assert model.terms == (Term("snork*", 1),)


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    scores = toxicity_scores(spark, data_dir).toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert scores.score.between(0, 1).all()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.005


@pytest.mark.parametrize(
    "known", [[], [(None, 1), (0, None)], [(3, 0), (3, 1)], [(0, 0), (1, 0)]], ids=str
)
def test_handles_edge_case_labels_and_texts(spark, known):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "harmless " * 200_000, "you dolt"])
    scores = column(
        toxicity.score(
            docs, toxicity.train(docs, make_labels(spark, known), known_terms=["Dolt"])
        ),
        "toxicity",
    )
    assert (
        scores[0] == scores[1]
        and 0 <= min(scores) <= max(scores[:-1]) < scores[-1] <= 1
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (None, "fine", "x", 1),
        (None, "fine", "x", 1),
        (1, "you dolt", None, 2),
        (1, None, None, None),
    ]
    docs = table(spark, rows, "doc_id long, text string, toxicity string, row int")
    assert to_sorted_tuples(toxicity.drop_toxic(docs, MANUAL_MODEL)) == [
        rows[0],
        rows[1],
        rows[3],
    ]
    empty_df = make_documents_with_ids(spark, [])
    assert toxicity.score(
        empty_df, toxicity.train(empty_df, make_labels(spark, []))
    ).isEmpty()


def test_model_round_trips_through_json():
    model = ToxicityModel(
        (Term("crétin*", 1), Term("dolt", 0)),
        (-2.5, 1 / 3, 0.0, -1.0, 0.5),
        ContextConfig(window=3),
    )
    assert ToxicityModel.from_json(model.to_json().encode()) == model
