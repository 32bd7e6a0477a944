"""Test the similarity join against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import sql
from shelfcast.llm.divide_skip import InvertedIndex, DocumentProfile
from shelfcast.llm.jaccard import (
    keep_one_per_group,
    find_similar_groups,
    find_similar_pairs,
)
from shelfcast.llm.jobs import near_duplicate_documents
from shelfcast.llm.shingle_lists import IndexLayout
from tests.comparing import assert_same_rows, run_query, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    random_text,
    reference_connected_components,
    table,
    make_documents_with_ids,
    words,
)

SMALL_LAYOUT = IndexLayout(bucket_bytes=9000, longest_list=40, block_rows=7)


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


@pytest.fixture(scope="module")
def texts() -> list:
    """Generate edit chains, a large cluster near the threshold, templated pages, duplicates and edge cases."""
    rng = random.Random(2)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two\nthree  four",
        "again " * 4000,
        "again " * 5,
    ]

    def replace_random_tokens(tokens: list[str], num_edits: int) -> list[str]:
        tokens = list(tokens)
        for _ in range(num_edits):
            tokens[rng.randrange(len(tokens))] = random_text(rng, 1)
        return tokens

    for _ in range(6):
        variant = words(rng, rng.randrange(30, 90))
        for _ in range(12):
            variant = replace_random_tokens(variant, rng.choice([0, 1, 1, 2]))
            corpus.append(" ".join(variant[: len(variant) - rng.choice([0, 0, 6])]))
    base = words(rng, 110)
    template = random_text(rng, 60)
    corpus += [
        " ".join(replace_random_tokens(base, rng.randrange(5))) for _ in range(90)
    ]
    corpus += [
        f"{template} {random_text(rng, rng.randrange(6, 22))}" for _ in range(40)
    ]
    return rng.sample(corpus, len(corpus))


@pytest.fixture(scope="module")
def links(texts) -> dict[tuple[int, int], float]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in pairs
        if x and 4 * len(x & y) >= 3 * len(x | y)
    }


@pytest.mark.parametrize(
    "layout", [IndexLayout(), SMALL_LAYOUT], ids=["roomy", "cramped"]
)
def test_groups_match_connected_components(spark, texts, links, layout):
    component_ids = reference_connected_components(range(len(texts)), list(links))
    expected = [
        (doc_id, len(shingles(text)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert (
        to_sorted_tuples(
            find_similar_groups(make_documents(spark, texts), layout=layout)
        )
        == expected
    )


def test_pairs_and_members_cover_all_links(spark, texts, links):
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, texts), layout=SMALL_LAYOUT
    )
    set_ids = column(members_df, "set_id")
    expected_pairs = {
        tuple(sorted((set_ids[a], set_ids[b]))): similarity
        for (a, b), similarity in links.items()
        if similarity < 1
    }
    assert to_sorted_tuples(pairs_df) == sorted(
        (*pair, similarity) for pair, similarity in expected_pairs.items()
    )
    assert column(members_df, "n_links") == [
        sum(doc_id in link for link in links) for doc_id in range(len(texts))
    ]


@given(
    st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=2, max_size=25),
    st.sampled_from([30, 75, 100]),
)
def test_divide_skip_matches_brute_force(sets, threshold_pct):
    def total_weight(elements) -> int:
        return sum(1 + element % 3 for element in elements)

    profiles = [
        DocumentProfile(
            n,
            n,
            total_weight(elements),
            list(elements),
            [total_weight([element]) for element in elements],
        )
        for n, elements in enumerate(sets)
    ]
    actual = [
        (match.set_id, overlap)
        for match, overlap in InvertedIndex(profiles, threshold_pct).similar_to(
            profiles[0]
        )
    ]
    similar_ids = [
        n
        for n, elements in enumerate(sets)
        if n
        and 100 * total_weight(elements & sets[0])
        >= threshold_pct * total_weight(elements | sets[0])
    ]
    assert actual == [(n, total_weight(sets[n] & sets[0])) for n in similar_ids]


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "a b c d e f g", "p q r s t u v", "p q r s t u"]
    assert column(
        find_similar_groups(make_documents(spark, texts)), "component_id"
    ) == [0, 0, 2, 3]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (-3, "a b", 1),
        (-3, "a b", 1),
        (4, "A B", 2),
        (None, "a b", 3),
        (None, "a b", 3),
        (5, None, None),
    ]
    docs = table(spark, rows, "doc_id long, text string, copy int")
    assert to_sorted_tuples(find_similar_groups(docs)) == [
        *[(None, None, None)] * 2,
        *[(-3, 1, -3)] * 2,
        (4, 1, -3),
        (5, 0, 5),
    ]
    assert to_sorted_tuples(keep_one_per_group(docs)) == [
        *[(None, "a b", 3)] * 2,
        (-3, "a b", 1),
        (5, None, None),
    ]


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [
        (1, "a", {"site": "x"}),
        (1, "a", {"site": "y"}),
        (2, "b", {"site": "y"}),
        (2, "b", {"site": "x"}),
    ]
    docs = table(
        spark, rows, "doc_id long, text string, `meta.tags` map<string, string>"
    )
    assert (
        column(keep_one_per_group(docs).toDF("doc_id", "text", "tags"), "tags")
        == [[("site", "x")]] * 2
    )


def test_handles_empty_input(spark):
    assert keep_one_per_group(make_documents_with_ids(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_query(sample_dir, sql.NEAR_DUPLICATE_DOCUMENTS)
    assert expected["doc_id"] != expected["component_id"]
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)
