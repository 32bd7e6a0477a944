"""Text scoring with a trigram language model trained on the corpus and stored in Elias-Fano tries.

The model is unpruned, so it grows with the corpus and does not fit on one machine. It is partitioned by middle word
into shards of bounded size, each a file on shared storage. Trigrams are shuffled to their shard for both counting and
scoring. Every word has its own id: a short id for the most frequent words, and a hash for the rest.

A context can have any number of rare successors, so n-grams that end in a rare word are stored in separate rare
shards, partitioned by that word. The middle word's shard still holds the totals and backoff weights of all its
contexts.

Shuffling all trigrams produces more data than the corpus itself. Trie writing and scoring therefore run in sequential
waves, each of which releases its shuffle files on completion.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shelfcast.errors import MissingInputError
from shelfcast.llm import ngram_counts, ngram_trie
from shelfcast.llm.arrays import run_starts, mix64, sum_by_key
from shelfcast.llm.batches import (
    add_text_columns,
    flat_map_texts,
    to_list_array,
    releasing_shuffles,
)
from shelfcast.llm.ngram_counts import (
    ANY_WORD,
    COUNT,
    FIRST,
    LAST,
    MIDDLE,
    SENDER,
    accumulate_counts,
    make_count_table,
    with_sender,
    where,
)
from shelfcast.llm.ngram_trie import KneserNeySmoothing
from shelfcast.llm.parcels import PACKET_SCHEMA, Route
from shelfcast.llm.vocabulary import (
    END,
    FIRST_WORD_ID,
    PSEUDO_COUNT,
    RARE,
    START,
    Vocabulary,
    count_tokens,
    trigrams,
    with_rare_word_hashes,
)
from shelfcast.llm.words import (
    SPLIT_ON_WHITESPACE,
    Words,
    from_byte_buffer,
    to_byte_buffer,
)
from shelfcast.sources.folders import (
    Location,
    materialize,
    create_scratch_folder,
    working_folder,
)

ID_BYTES = 3
MAX_SHORT_IDS = (1 << 8 * ID_BYTES) - FIRST_WORD_ID
ROW_BLOCK_SIZE = 256
# More waves reduce peak disk usage, but each one rescans the materialized counts or texts.
NUM_WAVES = 3
MODEL_PREFIX = "trigrams"
COUNTS_FOLDER = "token_counts"
DESCRIPTION_FILE = "description.json"
MODEL_FORMAT_VERSION = 2
SHARD_SIZES_SCHEMA = "shard long, ngrams long, bytes long"


@dataclass(frozen=True)
class Shards:
    """Shard layout: the trigrams of each middle word occupy ``parts[word]`` shards, starting at ``first[word]``.

    A word too frequent for one shard is split across several by hashing the preceding word. These shards come first,
    with indices below ``spread``. Rare middle words are hash-partitioned across the last shards, and there is an equal
    number of rare shards.
    """

    folder: str
    first: np.ndarray
    parts: np.ndarray
    spread: int

    @classmethod
    def plan(cls, folder: str, vocabulary: Vocabulary, shard_tokens: int) -> "Shards":
        load = vocabulary.counts.copy()
        load[START], load[END] = load[END], 0
        shard_counts = np.maximum(-(-load // shard_tokens), 1)
        load[RARE] = 0
        is_split = load > shard_tokens
        num_split_shards = int(shard_counts[is_split].sum())
        first_shard = (
            num_split_shards + np.cumsum(np.where(is_split, 0, load)) // shard_tokens
        )
        first_shard[RARE] = first_shard.max() + 1
        first_shard[is_split] = (
            np.cumsum(shard_counts[is_split]) - shard_counts[is_split]
        )
        return cls(
            folder,
            first_shard.astype(np.int32),
            shard_counts.astype(np.int32),
            num_split_shards,
        )

    def route(self, rare: bool = False) -> Route:
        return Route.even(
            int(self.parts[RARE] if rare else (self.first + self.parts).max())
        )

    def of(self, middle: np.ndarray, salt: np.ndarray) -> np.ndarray:
        short_ids = np.where(middle < 0, RARE, middle)
        hash_keys = np.where(middle < 0, middle, salt)
        return self.first[short_ids] + mix64(hash_keys) % self.parts[short_ids]

    def of_rare(self, last: np.ndarray) -> np.ndarray:
        return mix64(last) % self.parts[RARE]

    def is_spread(self, middle: np.ndarray) -> np.ndarray:
        return self.first[np.where(middle < 0, RARE, middle)] < self.spread

    def file(self, shard: int, rare: bool = False) -> str:
        return f"{self.folder}/{'rare' if rare else 'trie'}-{shard}.arrow"


@dataclass(frozen=True)
class TrigramModel:
    """A trained model whose tries and word counts are persisted on shared storage."""

    token_counts: DataFrame
    vocabulary: Broadcast
    shards: Broadcast
    stored_ngrams: int
    stored_bytes: int


def train(
    docs: DataFrame,
    smoothing: KneserNeySmoothing = KneserNeySmoothing(),
    vocabulary_size: int = 1 << 17,
    shard_tokens: int = 1 << 20,
    model_dir: str | None = None,
) -> TrigramModel:
    """Train a trigram model on every text in ``docs``, without deduplicating rows.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. A null or empty text
    consists of just that token. A model trained on no rows assigns probability 1 to every text.

    The ``vocabulary_size`` most frequent words are encoded as short ids, which are broadcast to every task. Like
    ``shard_tokens``, this only affects the physical layout, not which words and n-grams the model distinguishes.

    By default, the model lasts for the lifetime of the application. If ``model_dir`` is given, it must be accessible
    to all executors, and the model is saved there for ``load``. Earlier models are left in place because running jobs
    may still be reading them.
    """
    if not 0 < vocabulary_size <= MAX_SHORT_IDS:
        raise ValueError(f"vocabulary_size must lie between 1 and {MAX_SHORT_IDS}")
    spark = docs.sparkSession
    folder = (
        Location(spark, model_dir).new_folder(MODEL_PREFIX)
        if model_dir
        else create_scratch_folder(spark)
    )
    with releasing_shuffles(spark), working_folder(spark) as work_dir:
        count_tokens(docs).write.parquet((folder / COUNTS_FOLDER).path)
        token_counts, vocabulary, shards = _plan_shards(
            folder, vocabulary_size, shard_tokens
        )
        trigram_counts = materialize(
            _count_trigrams(docs, vocabulary, shards), work_dir
        )
        by_middle, by_last = (
            trigram_counts.where(col("rare") == rare).drop("rare")
            for rare in (False, True)
        )
        # Run these two as separate jobs so their shuffle files are released before the largest shuffle is written.
        totals = materialize(_route_rare_successor_totals(by_last, shards), work_dir)
        continuations = materialize(
            _route_split_word_continuations(by_middle, by_last, shards), work_dir
        )
        counts = by_middle.union(totals).union(continuations)
        waves = shards.value.route().divide(counts, NUM_WAVES)
        write_results = _materialize_sequentially(
            (_write_tries(wave, vocabulary, shards, smoothing) for wave in waves),
            work_dir,
        )
        rare_counts = by_last.union(
            write_results.where(col("parcel").isNotNull()).select("parcel.*")
        )
        rare_waves = shards.value.route(rare=True).divide(rare_counts, NUM_WAVES)
        rare_sizes = _materialize_sequentially(
            (
                _write_rare_tries(wave, vocabulary, shards, smoothing)
                for wave in rare_waves
            ),
            work_dir,
        )
        sizes = _finalize_shards(
            write_results.where(col("sizes").isNotNull()).select("sizes.*"),
            shards.value,
            rare=False,
        )
        sizes += _finalize_shards(rare_sizes, shards.value, rare=True)
    layout = {"vocabulary_size": vocabulary_size, "shard_tokens": shard_tokens}
    storage_stats = {"stored_ngrams": int(sizes[0]), "stored_bytes": int(sizes[1])}
    metadata = {
        "format": MODEL_FORMAT_VERSION,
        "layout": layout,
        "sizes": storage_stats,
    }
    (folder / DESCRIPTION_FILE).write_bytes(json.dumps(metadata).encode())
    return TrigramModel(token_counts, vocabulary, shards, **storage_stats)


def load(spark: SparkSession, model_dir: str) -> TrigramModel:
    """Load the latest complete model saved by ``train`` in ``model_dir``. The directory may have been moved since."""
    base_dir = Location(spark, model_dir)
    for name in reversed(base_dir.names()):
        if (
            name.startswith(MODEL_PREFIX)
            and (base_dir / name / DESCRIPTION_FILE).exists()
        ):
            metadata = json.loads((base_dir / name / DESCRIPTION_FILE).read_bytes())
            if metadata.get("format") != MODEL_FORMAT_VERSION:
                raise MissingInputError(
                    f"the language model in {model_dir} has another format; train it again"
                )
            return TrigramModel(
                *_plan_shards(base_dir / name, **metadata["layout"]),
                **metadata["sizes"],
            )
    raise MissingInputError(f"there is no complete language model in {model_dir}")


def score(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return one row of scores per row of ``docs``, even if ``doc_id`` is null or duplicated.

    Input columns other than ``doc_id`` are dropped. ``n_tokens`` counts the words plus the end token, and ``n_known``
    counts the tokens seen in training. ``score`` is the log10 probability of the whole text, and ``base_score`` is its
    log10 probability under the add-half unigram model that trigrams back off to. ``perplexity`` is per token.
    """
    spark = docs.sparkSession
    vocabulary = model.vocabulary.value
    with releasing_shuffles(spark), working_folder(spark) as work_dir:
        encoded = materialize(_encode_documents(docs, model.vocabulary), work_dir)
        wave_id = pmod(xxhash64(col("row") - col("row") % ROW_BLOCK_SIZE), NUM_WAVES)
        waves = (encoded.where(wave_id == wave) for wave in range(NUM_WAVES))
        trigram_scores = _materialize_sequentially(
            (_score_trigrams(wave, model.shards) for wave in waves), work_dir
        )
        rare_stats = (
            encoded.select("row", explode("rare_words").alias("word"))
            .join(model.token_counts, "word", "left")
            .groupBy("row")
            .agg(
                count("count").alias("rare_known"),
                F.sum(log10(coalesce("count", lit(0)) + PSEUDO_COUNT)).alias(
                    "rare_weight"
                ),
            )
        )
        joined = (
            encoded.join(trigram_scores, "row")
            .join(rare_stats, "row", "left")
            .fillna(0, rare_stats.columns)
        )
        log_weight = col("common_weight") + col("rare_weight")
        base_score = log_weight - col("n_tokens") * math.log10(vocabulary.total_weight)
        log_probability = base_score + col("units") / ngram_trie.UNITS_PER_LOG10
        scores = joined.select(
            "doc_id",
            "n_tokens",
            (col("common_known") + col("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            log_probability.alias("score"),
            F.pow(10.0, -log_probability / col("n_tokens")).alias("perplexity"),
        )
        return materialize(scores)


def _materialize_sequentially(
    dfs: Iterable[DataFrame], work_dir: Location
) -> DataFrame:
    """Materialize and union ``dfs``. Each runs as a separate job, so their shuffle files are not held at once."""
    return reduce(DataFrame.union, (materialize(df, work_dir) for df in dfs))


def _plan_shards(
    folder: Location, vocabulary_size: int, shard_tokens: int
) -> tuple[DataFrame, Broadcast, Broadcast]:
    """Return the stored word counts, plus broadcasts of the vocabulary and shard layout derived from them."""
    spark = folder.spark
    token_counts = spark.read.parquet((folder / COUNTS_FOLDER).path)
    vocabulary = Vocabulary.commonest(token_counts, vocabulary_size)
    shards = Shards.plan(folder.uri(), vocabulary, shard_tokens)
    return (
        token_counts,
        spark.sparkContext.broadcast(vocabulary),
        spark.sparkContext.broadcast(shards),
    )


def _count_trigrams(
    docs: DataFrame, vocabulary: Broadcast, shards: Broadcast
) -> DataFrame:
    """Return packets of trigram counts. The ``rare`` column flags packets addressed to the rare shards."""
    route = shards.value.route()
    rare_route = shards.value.route(rare=True)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.split(batch["text"], SPLIT_ON_WHITESPACE)
        short_ids = vocabulary.value.short_ids(words)
        ids = with_rare_word_hashes(short_ids, words.values.filter(short_ids == RARE))
        counts = ngram_counts.merge_counts(
            make_count_table(*trigrams(ids, words.bounds), 1)
        )
        common = where(counts, counts[LAST] >= 0)
        rare = where(counts, counts[LAST] < 0)
        by_middle = route.send(shards.value.of(common[MIDDLE], common[FIRST]), *common)
        by_last = rare_route.send(shards.value.of_rare(rare[LAST]), *rare)
        columns = [
            pa.concat_arrays(pair) for pair in zip(by_middle.columns, by_last.columns)
        ]
        is_rare = np.repeat([False, True], [len(by_middle), len(by_last)])
        return pa.record_batch([*columns, is_rare], [*by_middle.schema.names, "rare"])

    return flat_map_texts(docs, f"{PACKET_SCHEMA}, rare boolean", count_batch)


def _route_rare_successor_totals(by_last: DataFrame, shards: Broadcast) -> DataFrame:
    """Route each rare shard's partial context totals to the context's shard, tagged with the sending shard's id."""
    route = shards.value.route()

    def emit_partial_totals(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        local_counts = accumulate_counts(chunks)
        totals = ngram_counts.sum_by_context(
            local_counts,
            ngram_counts.bigram_continuation_counts(
                where(local_counts, ~shards.value.is_spread(local_counts[MIDDLE]))
            ),
        )
        yield route.send(
            shards.value.of(totals[MIDDLE], totals[FIRST]), *with_sender(totals, shard)
        )

    return shards.value.route(rare=True).receive(by_last, emit_partial_totals)


def _route_split_word_continuations(
    by_middle: DataFrame, by_last: DataFrame, shards: Broadcast
) -> DataFrame:
    """Aggregate bigram continuation counts across a split word's shards and replicate them to each of those shards.

    A continuation count is the number of distinct preceding words. For bigrams ending in a rare word, only the total
    is sent.
    """
    route = shards.value.route()
    num_split_shards = shards.value.spread

    def count_common_continuations(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        if shard < num_split_shards:
            bigrams = ngram_counts.bigram_continuation_counts(accumulate_counts(chunks))
            yield route.send(shards.value.of(bigrams[MIDDLE], bigrams[LAST]), *bigrams)

    def count_rare_continuations(
        _shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        local_counts = accumulate_counts(
            where(chunk, shards.value.is_spread(chunk[MIDDLE])) for chunk in chunks
        )
        totals = ngram_counts.sum_by_context(
            ngram_counts.bigram_continuation_counts(local_counts)
        )
        yield route.send(shards.value.of(totals[MIDDLE], totals[LAST]), *totals)

    def replicate_totals(
        _shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        totals = accumulate_counts(chunks)
        target_shards = shards.value.first[totals[MIDDLE][0]] + np.arange(
            shards.value.parts[totals[MIDDLE][0]]
        )
        yield route.send(
            target_shards.repeat(len(totals[COUNT])),
            *(np.tile(values, len(target_shards)) for values in totals),
        )

    common_continuations = route.receive(
        by_middle.where(col("address") < num_split_shards), count_common_continuations
    )
    return route.receive(
        common_continuations.union(
            shards.value.route(rare=True).receive(by_last, count_rare_continuations)
        ),
        replicate_totals,
    )


def _write_tries(
    counts: DataFrame,
    vocabulary: Broadcast,
    shards: Broadcast,
    smoothing: KneserNeySmoothing,
) -> DataFrame:
    """Write one trie per shard. Each output row holds its ``sizes`` or a ``parcel`` of global totals for a rare shard."""
    rare_route = shards.value.route(rare=True)

    def build_shard(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        local_counts = accumulate_counts(chunks)
        local_counts, rare_totals = where(
            local_counts, local_counts[LAST] != ANY_WORD
        ), where(local_counts, local_counts[LAST] == ANY_WORD)
        local_counts, received_bigrams = where(
            local_counts, local_counts[FIRST] != ANY_WORD
        ), where(local_counts, local_counts[FIRST] == ANY_WORD)
        bigrams = (
            received_bigrams
            if shard < shards.value.spread
            else ngram_counts.bigram_continuation_counts(local_counts)
        )
        totals = ngram_counts.sum_by_context(local_counts, bigrams, rare_totals)
        contexts = where(rare_totals, rare_totals[FIRST] != ANY_WORD)
        del rare_totals
        parts = ngram_trie.build_trie(
            local_counts,
            bigrams,
            totals,
            vocabulary.value.unigram[bigrams[LAST]],
            smoothing,
        )
        sizes = _write_shard(parts, shards.value, shard, rare=False).to_struct_array()
        del local_counts, received_bigrams, bigrams, parts

        roots = ngram_counts.merge_counts(
            make_count_table(
                ANY_WORD, contexts[MIDDLE], ANY_WORD, 0, sender=contexts[SENDER]
            )
        )
        lookup_keys = [np.concatenate(pair) for pair in zip(contexts[:COUNT], roots)]
        del contexts, roots
        global_totals = ngram_counts.lookup_context_totals(totals, lookup_keys)
        senders = lookup_keys[SENDER]
        del totals, lookup_keys
        # Several shards of a split word return the same total. Tag each with its sender to avoid double counting.
        packets = rare_route.send(
            senders, *with_sender(global_totals, shard)
        ).to_struct_array()
        yield pa.record_batch({"sizes": sizes, "parcel": pa.nulls(1, packets.type)})
        yield pa.record_batch(
            {"sizes": pa.nulls(len(packets), sizes.type), "parcel": packets}
        )

    return shards.value.route().receive(
        counts,
        build_shard,
        f"sizes struct<{SHARD_SIZES_SCHEMA}>, parcel struct<{PACKET_SCHEMA}>",
    )


def _write_rare_tries(
    counts: DataFrame,
    vocabulary: Broadcast,
    shards: Broadcast,
    smoothing: KneserNeySmoothing,
) -> DataFrame:
    """Write one trie per rare shard. Each holds all trigrams ending in its words, so bigram and unigram counts are local."""

    def build_shard(
        shard: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        local_counts = accumulate_counts(chunks)
        local_counts, totals = where(
            local_counts, local_counts[LAST] != ANY_WORD
        ), where(local_counts, local_counts[LAST] == ANY_WORD)
        bigrams, (word_ids, word_counts) = ngram_counts.bigram_continuation_counts(
            local_counts
        ), sum_by_key(local_counts[LAST], local_counts[COUNT])
        unigram_probs = (
            word_counts[np.searchsorted(word_ids, bigrams[LAST])] + PSEUDO_COUNT
        ) / vocabulary.value.total_weight
        del word_ids, word_counts
        parts = ngram_trie.build_trie(
            local_counts, bigrams, totals, unigram_probs, smoothing, backs_off=False
        )
        yield _write_shard(parts, shards.value, shard, rare=True)

    return shards.value.route(rare=True).receive(
        counts, build_shard, SHARD_SIZES_SCHEMA
    )


def _write_shard(
    parts: dict[str, bytes], shards: Shards, shard: int, rare: bool
) -> pa.RecordBatch:
    ngram_trie.write_trie(shards.file(shard, rare), parts)
    num_ngrams = len(parts["bigrams.codes"]) + len(parts["trigrams.codes"])
    return pa.record_batch(
        {
            "shard": [shard],
            "ngrams": [num_ngrams],
            "bytes": [sum(map(len, parts.values()))],
        }
    )


def _finalize_shards(sizes: DataFrame, shards: Shards, rare: bool) -> np.ndarray:
    """Return the total n-gram and byte counts. Shards with no data get an empty trie, so every shard file exists."""
    written_shards, ngrams, stored_bytes = (
        column.to_numpy() for column in sizes.toArrow().columns
    )
    empty_counts = accumulate_counts([])
    for shard in np.setdiff1d(np.arange(shards.route(rare).addresses), written_shards):
        _write_shard(
            ngram_trie.build_trie(
                empty_counts,
                empty_counts,
                empty_counts,
                np.zeros(0),
                KneserNeySmoothing(),
            ),
            shards,
            shard,
            rare,
        )
    return np.array([ngrams.sum(), stored_bytes.sum()])


def _encode_documents(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Encode each text as packed ids, with a unique ``row`` id, its rare words and unigram sums for its common words."""

    def encode_batch(texts: pa.Array) -> dict:
        vocabulary = shared.value
        words = Words.split(texts, SPLIT_ON_WHITESPACE)
        ids = vocabulary.short_ids(words)
        is_common = ids != RARE
        log_weights = np.log10(vocabulary.weights)
        packed = ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :ID_BYTES].ravel()
        return {
            "ids": from_byte_buffer(packed, words.bounds * ID_BYTES).view(pa.binary()),
            "n_tokens": words.counts + 1,
            "common_known": words.sum_per_text(is_common).astype(np.int64)
            + bool(vocabulary.counts[END]),
            "common_weight": words.sum_per_text(log_weights[ids] * is_common)
            + log_weights[END],
            "rare_words": to_list_array(
                words.owners[~is_common], len(texts), words.values.filter(~is_common)
            ),
        }

    fields = "ids binary, n_tokens long, common_known long, common_weight double, rare_words array<string>"
    encoded = add_text_columns(docs.select("doc_id", "text"), fields, encode_batch)
    return encoded.drop("text").withColumn("row", monotonically_increasing_id())


def _score_trigrams(encoded: DataFrame, shards: Broadcast) -> DataFrame:
    """Sum all shards' adjustments to each ``row``'s unigram log probability as ``units``. Rare shards use the last addresses."""
    rare_offset = shards.value.route().addresses
    route = Route.even(rare_offset + shards.value.route(rare=True).addresses)

    def emit_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, offsets = to_byte_buffer(batch["ids"])
            ids = sum(
                packed[byte_index::ID_BYTES].astype(np.int32) << 8 * byte_index
                for byte_index in range(ID_BYTES)
            )
            first, middle, last = trigrams(
                with_rare_word_hashes(ids, batch["rare_words"].flatten()),
                offsets // ID_BYTES,
            )
            row_ids = batch["row"].to_numpy().repeat(np.diff(offsets) // ID_BYTES + 1)
            yield route.send(
                shards.value.of(middle, first),
                row_ids,
                first,
                middle,
                np.where(last < 0, RARE, last),
            )
            row_ids, first, middle, last = [
                column[last < 0] for column in (row_ids, first, middle, last)
            ]
            yield route.send(
                rare_offset + shards.value.of_rare(last), row_ids, first, middle, last
            )

    def score_queries(
        address: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        rare = address >= rare_offset
        trie = ngram_trie.open_trie(
            shards.value.file(address - rare_offset if rare else address, rare)
        )
        for row_ids, first, middle, last in chunks:
            units = trie.score(first, middle, last)
            starts = run_starts(row_ids)
            destinations = mix64(row_ids[starts] // ROW_BLOCK_SIZE) % route.addresses
            yield route.send(
                destinations, row_ids[starts], np.add.reduceat(units, starts)
            )

    def sum_by_row(
        _address: int, chunks: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(sum_by_key(*chunk)), ["row", "units"])
            for chunk in chunks
        )

    queries = encoded.select("row", "ids", "rare_words").mapInArrow(
        emit_queries, PACKET_SCHEMA
    )
    shard_scores = route.receive(queries, score_queries, divisible=True)
    partial_sums = route.receive(
        shard_scores, sum_by_row, "row long, units long", divisible=True
    )
    return partial_sums.groupBy("row").agg(F.sum("units").alias("units"))
