"""Test memory usage when building a single language model shard."""

import tracemalloc

import numpy as np

from shelfcast.llm import ngram_counts, ngram_trie


def build_trie_from_chunks(
    chunks, smoothing=ngram_trie.KneserNeySmoothing()
) -> dict[str, bytes]:
    trigrams = ngram_counts.accumulate_counts(chunks)
    bigrams = ngram_counts.bigram_continuation_counts(trigrams)
    unigram_probs = np.full(len(bigrams[ngram_counts.LAST]), 1e-6)
    return ngram_trie.build_trie(
        trigrams,
        bigrams,
        ngram_counts.sum_by_context(trigrams, bigrams),
        unigram_probs,
        smoothing,
    )


def make_rare_word_trigrams(num_chunks: int, chunk_size: int):
    """Yield chunks of synthetic trigrams in which every middle word is unique."""
    rng = np.random.default_rng(1)
    for _ in range(num_chunks):
        first, last = rng.integers(10, 100_000, (2, chunk_size))
        yield np.stack(
            ngram_counts.make_count_table(
                first, rng.integers(-(2**62), 0, chunk_size), last, 1
            )
        )


def test_rare_word_shard_peaks_below_300_bytes_per_trigram():
    tracemalloc.start()
    try:
        buffers = build_trie_from_chunks(make_rare_word_trigrams(4, 100_000))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(buffers["trigrams.codes"]) == 400_000
    assert peak_bytes < 300 * 400_000


def test_accumulated_counts_do_not_overflow_input_dtype():
    for count in (127, 32_767, 2**31 - 1):
        totals = ngram_counts.accumulate_counts(
            [ngram_counts.make_count_table(np.array([5]), 6, 7, count)] * 5
        )
        assert totals[ngram_counts.COUNT].tolist() == [5 * count]


def test_int_and_float_smoothing_parameters_are_equivalent():
    counts = [ngram_counts.make_count_table(np.array([5, 8]), 6, 7, 127)]
    assert build_trie_from_chunks(
        counts, ngram_trie.KneserNeySmoothing(1, 200)
    ) == build_trie_from_chunks(counts, ngram_trie.KneserNeySmoothing(1.0, 200.0))
