"""Vectorized array utilities shared by several operators.

A ragged array is stored as one flat array plus `offsets`: row i is the slice from
`offsets[i]` up to `offsets[i + 1]`.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def unpack(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary column, viewed as `dtype`."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each row's values. The inverse of `unpack`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_by_index(
    parts: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary `parts` selected by each row of `indices`."""
    data, part_offsets = unpack(parts.take(indices))
    return pack(data, part_offsets[offsets])


class Words:
    """Whitespace-delimited words, stored as byte ranges in UTF-8 `data` with per-text `offsets`."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, text_offsets = unpack(texts)
        is_word_byte = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_indices = concat_ranges(0, chunk_counts)
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * chunk_indices
        values = (
            uint64_windows[chunk_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(self.ends, chunk_counts) - chunk_starts, 8)
            ]
        )
        values = mix64(mix64(values) + chunk_indices.astype(np.uint64) * GOLDEN_GAMMA)
        sums = np.add.reduceat(values, lengths_to_offsets(chunk_counts)[:-1])
        return mix64(sums + (self.ends - self.starts).astype(np.uint64))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space at both ends and return the code points and row offsets."""
    padded_texts = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    )


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type | str
) -> np.ndarray:
    """Map code points through `func`, calling it once per distinct character."""
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    lookup_table = np.zeros(len(is_present), dtype)
    lookup_table[is_present] = [
        func(chr(code_point)) for code_point in np.flatnonzero(is_present)
    ]
    return lookup_table.take(code_points)


def collapse_spaces(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive spaces within each row of code points. Rows must be non-empty."""
    mask = code_points != SPACE
    mask[1:] |= code_points[:-1] != SPACE
    mask[offsets[:-1]] = True
    return filter_values(code_points, offsets, mask)


def filter_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values where `mask` is true, with adjusted row offsets."""
    return values[mask], offsets - np.searchsorted(np.flatnonzero(~mask), offsets)


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack pairs of IDs, each up to 31 bits, into 64-bit keys."""
    keys = left.astype(np.uint64)
    keys <<= 32
    keys |= right.astype(np.uint64)
    return keys


class PairTable:
    """A vectorized linear-probing hash table from distinct `pack_pair_keys` keys to integers."""

    MISSING = np.iinfo(np.int32).max
    _FREE = np.iinfo(np.uint64).max

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.full(2**self._bits, self._FREE, np.uint64)
        self._values = np.full(2**self._bits, self.MISSING, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up a flat array of keys, returning `MISSING` for any that are not found."""
        slots = self._home(keys)
        slot_keys = self._keys.take(slots)
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while len(pending):
            slots[pending] = next_slots = self._next(slots[pending])
            slot_keys = self._keys.take(next_slots)
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self._FREE)]
        return self._values.take(slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        slots = keys * GOLDEN_GAMMA
        slots >>= 64 - self._bits
        return slots.view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (2**self._bits - 1)
