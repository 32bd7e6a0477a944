"""Vectorized tokenization of text batches, operating directly on their UTF-8 bytes."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfcast.llm.arrays import mix64

SPACE = ord(" ")


def make_split_table(separators: str) -> bytes:
    """Build a byte translation table that maps the given ASCII separators to spaces and lowercases A-Z."""
    source = separators + string.ascii_uppercase
    target = " " * len(separators) + string.ascii_lowercase
    return bytes.maketrans(source.encode(), target.encode())


ASCII_PUNCTUATION = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
SPLIT_ON_WHITESPACE = make_split_table(string.whitespace)
SPLIT_ON_PUNCTUATION = make_split_table(ASCII_PUNCTUATION)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and the start offset of each text followed by the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, split_table: bytes) -> "Words":
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.frombuffer(data.tobytes().translate(split_table), np.uint8)
        in_word = data != SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            from_byte_buffer(data[in_word], np.append(0, np.cumsum(ends - starts))),
            np.searchsorted(starts, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.values))

    @cached_property
    def distinct(self) -> tuple[pa.StringArray, np.ndarray]:
        """The dictionary encoding: the distinct words, and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        dictionary, indices = self.distinct
        as_bytes = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, as_bytes), np.uint64, len(dictionary)
        ).view(np.int64)[indices]

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, truncated at the end of its text."""
        ngrams = np.zeros(len(self.values), np.int64)
        for offset, multiplier in enumerate(mix64(np.arange(min(n, len(ngrams)))) | 1):
            end = len(ngrams) - offset
            ngrams[:end] += (
                self.hashes[offset:] * multiplier * (self.remaining[:end] > offset)
            )
        return mix64(ngrams)

    def among(self, value_set: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that are in ``value_set``."""
        dictionary, indices = self.distinct
        return pc.is_in(dictionary, value_set).to_numpy(zero_copy_only=False)[indices]

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        return np.bincount(self.owners, values, len(self.counts))
