"""NumPy views of the Arrow batches that tasks receive, and array utilities shared by several operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# SplitMix64 multipliers.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array whose element i holds the raw bytes of `values[offsets[i]:offsets[i + 1]]`."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.asarray(offsets, np.int64) * (
        values.itemsize * int(np.prod(values.shape[1:]))
    )
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, values))],
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of whole texts, about `chunk_bytes` each, to keep working memory independent of batch size."""
    _, offsets = text_bytes(texts)
    chunk_starts = np.flatnonzero(run_starts(offsets[:-1] // chunk_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each input bit across the output."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()]


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair. The hash and either element uniquely determine the other."""
    return mix_bits(mix_bits(first) + second)


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by unsigned keys.

    This radix sort is several times faster than `lexsort`. Each pass packs as many key bits as fit
    alongside the row position, so it can use NumPy's vectorized value sort.
    """
    order = np.arange(len(keys[0]))
    positions = order.astype(np.uint64)
    position_bits = len(order).bit_length()
    for key in reversed(keys):
        for shift in range(0, int(key.max(initial=0)).bit_length(), 64 - position_bits):
            packed = key.take(order)
            packed >>= shift
            packed <<= position_bits
            packed |= positions
            packed.sort()
            packed &= (1 << position_bits) - 1
            order = order.take(packed.view(np.int64))
    return order


class Groups:
    """Sort-based grouping of rows by key. Group ids are assigned in key order."""

    def __init__(self, *keys: np.ndarray):
        self.order = np.argsort(keys[0]) if len(keys) == 1 else stable_argsort(*keys)
        sorted_keys = [key.take(self.order) for key in keys]
        self._is_first = run_starts(*sorted_keys)
        self._starts = np.flatnonzero(self._is_first)
        self.keys = [key.take(self._starts) for key in sorted_keys]
        self.sizes = np.diff(self._starts, append=len(self.order))

    @property
    def of_row(self) -> np.ndarray:
        """The group id of each row."""
        group_ids = np.empty_like(self.order)
        group_ids[self.order] = np.cumsum(self._is_first) - 1
        return group_ids

    def least(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value of each group."""
        return np.minimum.reduceat(values[self.order], self._starts)

    def vary(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the groups that have more than one distinct value."""
        change_indices = np.flatnonzero(
            run_starts(values.take(self.order)) & ~self._is_first
        )
        has_multiple_values = np.zeros(len(self._starts), bool)
        has_multiple_values[np.searchsorted(self._starts, change_indices) - 1] = True
        return has_multiple_values
