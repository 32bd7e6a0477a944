"""Language model vocabulary: exact word counts, short ids for the most frequent words and hashes for the rest."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from shelfcast.llm.batches import flat_map_texts
from shelfcast.llm.words import SPLIT_ON_WHITESPACE, Words

START, END, RARE = range(3)
FIRST_WORD_ID = 3
END_TOKEN = ""
PSEUDO_COUNT = 0.5


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and its ``count``. The end of each text is counted as the empty ``END_TOKEN``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        end_tokens = pa.repeat(END_TOKEN, len(batch))
        tokens = pa.concat_arrays(
            [Words.split(batch["text"], SPLIT_ON_WHITESPACE).values, end_tokens]
        )
        return pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])

    return (
        flat_map_texts(docs, "word string, count long", count_batch)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, held in memory by every task. All other words are rare and are identified by hash.

    ``counts`` holds the training token count for each short id, with the total for all rare words at index ``RARE``.
    ``different_tokens`` is the number of distinct tokens, counting each rare word separately.
    """

    words: pa.StringArray
    counts: np.ndarray
    different_tokens: int

    @classmethod
    def commonest(cls, token_counts: DataFrame, size: int) -> "Vocabulary":
        """Build a vocabulary of the ``size`` most frequent words, breaking ties lexicographically."""
        is_end = col("word") == END_TOKEN
        totals = token_counts.agg(
            count("*"), F.sum("count"), F.sum(when(is_end, col("count")))
        ).first()
        num_distinct, num_tokens, num_end_tokens = (total or 0 for total in totals)
        top_words = _top_k_words(token_counts.where(~is_end), size)
        counts = top_words["count"].to_numpy()
        all_counts = np.concatenate(
            [[0, num_end_tokens, num_tokens - num_end_tokens - counts.sum()], counts]
        )
        return cls(
            top_words["word"].combine_chunks().cast(pa.string()),
            all_counts,
            num_distinct,
        )

    @property
    def tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def total_weight(self) -> float:
        """The total token count, plus a pseudo-count for each distinct token and one for unknown words."""
        return self.tokens + PSEUDO_COUNT * (self.different_tokens + 1)

    @cached_property
    def weights(self) -> np.ndarray:
        """The smoothed count for each short id, which is its contribution to ``total_weight``."""
        return self.counts + PSEUDO_COUNT

    @cached_property
    def unigram(self) -> np.ndarray:
        return self.weights / self.total_weight

    def short_ids(self, words: Words) -> np.ndarray:
        """Map words to short ids. Rare words get the placeholder ``RARE``, which ``with_rare_word_hashes`` replaces."""
        dictionary, indices = words.distinct
        vocab_to_batch = pc.index_in(self.words, dictionary).fill_null(-1).to_numpy()
        present = np.flatnonzero(vocab_to_batch >= 0)
        ids = np.full(len(dictionary), RARE)
        ids[vocab_to_batch[present]] = present + FIRST_WORD_ID
        return ids[indices]


def with_rare_word_hashes(short_ids: np.ndarray, rare_words: pa.Array) -> np.ndarray:
    """Replace each ``RARE`` placeholder with the word's hash. The sign bit is set, so rare word ids are negative."""
    ids = short_ids.astype(np.int64)
    ids[short_ids == RARE] = (
        Words(rare_words, np.array([0, len(rare_words)])).hashes
        | np.iinfo(np.int64).min
    )
    return ids


def _top_k_words(word_counts: DataFrame, k: int) -> pa.Table:
    """Return the ``k`` most frequent words. Applying the cutoff count first avoids ``k`` candidates per task."""
    histogram = (
        word_counts.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(k)
    )
    counts, num_words = (column.to_numpy() for column in histogram.toArrow().columns)
    min_count = int(counts[np.cumsum(num_words) >= k].max(initial=0))
    sort_keys = [("count", "descending"), ("word", "ascending")]
    top_words = (
        word_counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(k)
    )
    return top_words.toArrow().sort_by(sort_keys)


def trigrams(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trigram ending at each word and each text end, where text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""
    last = np.insert(ids.astype(np.int64), offsets[1:], END)
    middle = np.roll(last, 1)
    middle[middle == END] = START
    return np.where(middle == START, START, np.roll(middle, 1)), middle, last
