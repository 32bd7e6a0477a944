"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups."""

from functools import cached_property

import numpy as np

HEADER_BYTES = 16
WORD_BYTES = 8


def encode(values: np.ndarray) -> bytes:
    """Encode ``n`` values of at most ``u`` in about ``2 + log2(u / n)`` bits each. ``values`` must not be empty.

    The low bits of all values are bit-packed. The high bits are unary-coded: value ``i`` sets the bit at
    position ``high + i``.
    """
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(count, WORD_BYTES)
    low_bits = np.packbits(
        np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    )
    set_positions = (values >> width) + np.arange(count)
    high_bits = np.zeros(set_positions[-1] + 2, bool)
    high_bits[set_positions] = True
    header = np.array([count, width], "<i8")
    return b"".join(
        [header, low_bits, np.packbits(high_bits, bitorder="little"), bytes(WORD_BYTES)]
    )


class EliasFano:
    """A view of an encoded sequence. The low bits are read in place; the unary part is indexed on first use."""

    def __init__(self, encoded):
        data = np.frombuffer(encoded, np.uint8)
        self.count, self._width = data[:HEADER_BYTES].view("<i8").tolist()
        n_low_bytes = (self.count * self._width + 7) // 8
        self._word_at_byte = np.ndarray(
            n_low_bytes + 1, "<i8", data, HEADER_BYTES, strides=(1,)
        )
        self._unary = data[HEADER_BYTES + n_low_bytes :]
        self._low_mask = (1 << self._width) - 1

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._high_parts[indices].astype(np.int64) << self._width
        ) | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``count`` if there is none.

        The high bits of a target identify its bucket, so the binary search only compares low bits within that bucket.
        """
        buckets = np.minimum(targets >> self._width, len(self._bucket_starts) - 2)
        indices = self._bucket_starts[buckets].astype(np.int64)
        bucket_sizes = self._bucket_starts[buckets + 1] - indices
        steps = np.frexp(bucket_sizes)[1].astype(np.int8)
        for step_count in range(1, steps.max(initial=0) + 1):
            selected = np.flatnonzero(steps == step_count)
            cursor = indices[selected] - 1
            target_low_bits = targets[selected] & self._low_mask
            last_index = cursor + bucket_sizes[selected]
            for step in reversed(range(step_count)):
                probe = np.minimum(cursor + (1 << step), last_index)
                cursor += (probe - cursor) * (self._low_parts(probe) < target_low_bits)
            indices[selected] = cursor + 1
        return indices

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)
        ) & self._low_mask

    def _others_before_each(self, bit: int) -> np.ndarray:
        positions = np.flatnonzero(np.unpackbits(self._unary, bitorder="little") == bit)
        return (positions - np.arange(len(positions))).astype(np.int32)

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return self._others_before_each(1)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.append(np.int32(0), self._others_before_each(0))
