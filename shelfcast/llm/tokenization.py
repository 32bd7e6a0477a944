"""Encode text to SentencePiece token ids and decode it back, matching the output of the SentencePiece library.

Rows are processed independently, without a shuffle, so ids and duplicates do not matter. The model file is broadcast.
"""

import os
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from shelfcast.errors import ConfigurationError
from shelfcast.llm.batches import add_text_columns, configure_workers
from shelfcast.llm.piece_model import CONTROL, NORMAL, SPACE_MARKER, PieceModel
from shelfcast.llm.prefix_table import PrefixTable
from shelfcast.llm.words import SPACE, from_byte_buffer, to_byte_buffer
from shelfcast.sources.folders import Location

WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 48
ID_BYTES = 4
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def load_model(spark: SparkSession, path: str) -> Broadcast:
    """Validate a model file and broadcast it to the executors. ``path`` is a local path or any URI Spark can read."""
    content = Location(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    ).read_bytes()
    PieceModel.parse(content)
    return spark.sparkContext.broadcast(content)


def encode(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Add ``ids``, the token ids of the whole text without BOS or EOS. Null or empty text yields no tokens."""
    return add_text_columns(
        docs,
        "ids array<int>",
        lambda texts: {"ids": _get_codec(model.value).encode(texts)},
    )


def decode(df: DataFrame, model: Broadcast) -> DataFrame:
    """Add ``decoded``, the text decoded from the ``ids`` column.

    Null arrays, null ids and control tokens produce no text, and invalid UTF-8 bytes become U+FFFD. An
    out-of-vocabulary id fails the job, because it means the ids came from a different model.
    """
    configure_workers(df.sparkSession)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_codec(model.value).decode, batches)

    ids = array_compact(coalesce(col("ids").cast("array<int>"), array()))
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids))


def round_trip(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python workers."""

    def encode_and_decode(texts: pa.Array) -> dict:
        codec = _get_codec(model.value)
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return add_text_columns(docs, "ids array<int>, decoded string", encode_and_decode)


class Codec:
    """Encodes and decodes Arrow batches, tokenizing each distinct word only once per batch."""

    def __init__(self, model: PieceModel):
        self._table = PrefixTable(model)
        self._adds_leading_space = model.adds_leading_space
        self._pieces_span_words = any(
            " " in piece.text.lstrip(" ") for piece in model.pieces
        )
        self._surfaces = pa.array(
            [model.surface(piece) for piece in model.pieces], pa.large_binary()
        )
        self._kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        if self._adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = to_byte_buffer(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(self._encode_words(words).take(words.indices))
        row_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // ID_BYTES
        return pa.ListArray.from_arrays(
            row_offsets.astype(np.int32), ids.view(np.int32)
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ConfigurationError(
                f"ids must lie between 0 and {len(self._kinds) - 1} for this model"
            )
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        row_offsets = sequences.offsets.to_numpy() - sequences.offsets[0].as_py()
        starts = offsets[row_offsets[:-1]]
        ends = offsets[row_offsets[1:]]
        if self._adds_leading_space:
            non_empty_rows = np.flatnonzero(ends > starts)
            non_control_indices = np.flatnonzero(self._kinds[ids] != CONTROL)
            first_ids = ids[
                non_control_indices[
                    np.searchsorted(non_control_indices, row_offsets[non_empty_rows])
                ]
            ]
            starts[non_empty_rows] += (self._kinds[first_ids] == NORMAL) & (
                data[starts[non_empty_rows]] == SPACE
            )
        # Bytes on either side of a control token must not combine into one character.
        control_offsets = offsets[:-1][self._kinds[ids] == CONTROL].tolist()

        def decode_row(start: int, end: int) -> str:
            boundaries = [
                start,
                *control_offsets[
                    bisect(control_offsets, start) : bisect(control_offsets, end)
                ],
                end,
            ]
            return "".join(
                _decode_utf8(data[lo:hi].tobytes()) for lo, hi in pairwise(boundaries)
            )

        return pa.array(list(map(decode_row, starts, ends)), pa.string())

    def _encode_words(self, words: pa.DictionaryArray) -> pa.Array:
        """Return the packed token ids of each distinct word. Short, repeated words are cached for later batches."""
        if len(self._remembered) > WORD_CACHE_SIZE:
            self._remembered.clear()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        is_repeated = (np.bincount(words.indices.to_numpy()) > 1).tolist()
        encodings = list(map(self._remembered.get, distinct_words))
        for i, word in enumerate(distinct_words):
            if encodings[i] is None:
                ids = self._table.encode(word)
                encodings[i] = pack(f"{len(ids)}i", *ids)
                if is_repeated[i] and len(word) <= MAX_CACHED_WORD_LENGTH:
                    self._remembered[word] = encodings[i]
        return pa.array(encodings, pa.large_binary())


@lru_cache(maxsize=1)
def _get_codec(model_file: bytes) -> Codec:
    return Codec(PieceModel.parse(model_file))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
