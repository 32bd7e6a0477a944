"""Test the sharded trigram model against a dictionary-based reference model and on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfcast.errors import MissingInputError
from shelfcast.llm import language_model, ngram_counts, ngram_trie
from shelfcast.llm.jobs import language_model_scores
from shelfcast.llm.ngram_trie import KneserNeySmoothing
from shelfcast.llm.vocabulary import FIRST_WORD_ID
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    make_documents_with_ids,
)

QUANTISATION_ERROR = 0.02


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


class ReferenceModel:
    def __init__(self, texts: list):
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.total = self.counts.total() + 0.5 * (len(self.counts) + 1)
        self.after = defaultdict(Counter)
        for first, middle, last in (
            trigram for text in texts for trigram in self.trigrams(text)
        ):
            self.after[middle][last] += last not in self.after[first, middle]
            self.after[first, middle][last] += 1

    def trigrams(self, text):
        padded = ["start", "start", *tokens(text)]
        return zip(padded, padded[1:], padded[2:])

    def score(self, text, smoothing=KneserNeySmoothing()) -> float:
        log_probability = 0
        for first, middle, last in self.trigrams(text):
            probability = (self.counts[last] + 0.5) / self.total
            for successor_counts in (self.after[middle], self.after[first, middle]):
                backoff_mass = smoothing.strength + smoothing.discount * len(
                    successor_counts
                )
                discounted_count = max(successor_counts[last] - smoothing.discount, 0)
                probability = (discounted_count + backoff_mass * probability) / (
                    successor_counts.total() + smoothing.strength
                )
            log_probability += math.log10(probability)
        return log_probability


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        "hot " * 3000,
        *(
            f"hot {random_text(rng, 30, 12)} hot {random_text(rng, 9, 400)}"
            for _ in range(120)
        ),
    ]


def test_scores_match_reference_model_regardless_of_sharding(spark, texts):
    train_texts = texts[:100]
    eval_texts = [*texts, "never seen before"]
    results = []
    for shard_tokens in (150, 1 << 20):
        model = language_model.train(
            make_documents(spark, train_texts),
            vocabulary_size=60,
            shard_tokens=shard_tokens,
        )
        assert (model.shards.value.spread > 0) == (shard_tokens == 150)
        results.append(language_model.score(make_documents(spark, eval_texts), model))

    reference = ReferenceModel(train_texts)
    for row in results[0].union(results[1]).collect():
        text = eval_texts[row.doc_id]
        doc_tokens = tokens(text)
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(reference.counts[token] > 0 for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((reference.counts[t] + 0.5) / reference.total)
                for t in doc_tokens
            )
        )
        assert row.score == pytest.approx(
            reference.score(text), abs=QUANTISATION_ERROR * len(doc_tokens)
        )
    assert_same_rows(*(result.drop("score", "perplexity") for result in results))


def test_out_of_vocabulary_words_keep_distinct_contexts(spark):
    train_texts = [f"the code k{i} opens door{i}" for i in range(200)] * 3
    eval_texts = [
        "the code k7 opens door7",
        "the code k8 opens door7",
        "the code unseen opens door7",
        "k7 door7 unseen",
    ]
    model = language_model.train(
        make_documents(spark, train_texts), vocabulary_size=2, shard_tokens=200
    )
    scores = (
        language_model.score(make_documents(spark, eval_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    seen_gain, swapped_gain, unseen_gain, _ = (
        row.score - row.base_score for row in scores
    )
    assert seen_gain > swapped_gain + 1 and swapped_gain > unseen_gain + 1

    reference = ReferenceModel(train_texts)
    for row, text in zip(scores, eval_texts):
        assert row.score == pytest.approx(
            reference.score(text), abs=QUANTISATION_ERROR * row.n_tokens
        )


def test_hot_context_successors_are_split_across_shards(spark, tmp_path):
    docs = make_documents(spark, [f"order number n{i}" for i in range(20_000)])
    model = language_model.train(
        docs, vocabulary_size=2, shard_tokens=2000, model_dir=str(tmp_path)
    )
    # Four n-grams per order number, two shared trigrams, and two shared bigrams replicated across ten shards each.
    assert model.stored_ngrams == 4 * 20_000 + 2 + 2 * 10
    assert (
        max(file.stat().st_size for file in tmp_path.rglob("*.arrow"))
        < model.stored_bytes / 10
    )


def test_trigrams_with_colliding_sort_keys_are_counted_separately():
    multiplier = ngram_counts.SORT_KEY_MULTIPLIERS[ngram_counts.FIRST]
    merged = ngram_counts.merge_counts(
        ngram_counts.make_count_table(
            np.array([4, 3, 4]), 5, np.array([6, 6 + multiplier, 6]), 1
        )
    )
    assert merged[[ngram_counts.FIRST, ngram_counts.COUNT]].tolist() == [[4, 3], [2, 1]]


def test_memory_mapped_trie_is_normalised_and_compact(tmp_path):
    ids = np.random.default_rng(0).zipf(1.5, 50_000) % 300
    word_ids = ids + FIRST_WORD_ID
    trigrams = ngram_counts.merge_counts(
        ngram_counts.make_count_table(word_ids[:-2], word_ids[1:-1], word_ids[2:], 1)
    )
    bigrams = ngram_counts.bigram_continuation_counts(trigrams)
    unigram_probs = (np.bincount(ids, minlength=310) + 0.5) / (len(ids) + 155)
    last_word_probs = unigram_probs[bigrams[ngram_counts.LAST] - FIRST_WORD_ID]
    buffers = ngram_trie.build_trie(
        trigrams,
        bigrams,
        ngram_counts.sum_by_context(trigrams, bigrams),
        last_word_probs,
        KneserNeySmoothing(),
    )
    path = tmp_path / "shard"
    ngram_trie.write_trie(path.as_uri(), buffers)
    trie = ngram_trie.open_trie(path.as_uri())
    last = np.arange(310)
    for first, middle in [(1, 1), (2, 7), (305, 1), (1, 305), (299, 298)]:
        queries = (
            np.stack([np.full(310, first), np.full(310, middle), last]) + FIRST_WORD_ID
        )
        log_units = ngram_trie.to_log_units(unigram_probs) + trie.score(*queries)
        assert (10 ** (log_units / ngram_trie.UNITS_PER_LOG10)).sum() == pytest.approx(
            1, abs=0.04
        )
    assert path.stat().st_size < 5 * trigrams.shape[1]


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = language_model_scores(spark, sample_dir).toArrow().to_pandas()
    held_out = scores[scores.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() < 0
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.n_known == scores.n_tokens)[~scores.held_out].all()


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b", 0, 0),
        (1, "a b", 0, 0),
        (1, "c", 0, 0),
        (None, "a b", None, None),
    ]
    docs = table(spark, rows, "doc_id long, text string, row int, score int")
    scores = to_sorted_tuples(
        language_model.score(docs, language_model.train(docs)),
        "doc_id",
        "n_tokens",
        "score",
    )
    assert [row[:2] for row in scores] == [(None, 3), (1, 2), (1, 3), (1, 3)]
    assert scores[0][2] == scores[2][2] == scores[3][2] < 0


def test_handles_empty_input(spark):
    empty_df = make_documents_with_ids(spark, [])
    empty_model = language_model.train(empty_df)
    assert language_model.score(empty_df, empty_model).isEmpty()
    assert to_sorted_tuples(
        language_model.score(make_documents(spark, ["a b"]), empty_model)
    ) == [pytest.approx((0, 3, 0, 0, 0, 1))]


def test_loads_latest_complete_model_and_reproduces_scores(spark, texts, tmp_path):
    docs = make_documents(spark, texts)
    model_dir = tmp_path / "models"
    with pytest.raises(MissingInputError):
        language_model.load(spark, str(model_dir))
    language_model.train(
        make_documents(spark, ["an older model"]), model_dir=str(model_dir)
    )
    model = language_model.train(
        docs, vocabulary_size=50, shard_tokens=2000, model_dir=str(model_dir)
    )
    expected = language_model.score(docs, model)
    (model_dir / f"{language_model.MODEL_PREFIX}-9-unfinished").mkdir()
    loaded = language_model.load(spark, str(model_dir.rename(tmp_path / "moved")))
    assert loaded.stored_ngrams == model.stored_ngrams
    assert_same_rows(language_model.score(docs, loaded), expected)
