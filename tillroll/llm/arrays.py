"""Small numpy routines that the operators use inside their tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, so that every bit depends on all others."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    unsigned = np.asarray(right).astype(np.uint64, copy=False)
    return mix_bits(left.astype(np.uint64, copy=False) * GOLDEN + unsigned)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` values from each place on. Values past the end count as 0."""
    grams = hashes.copy()
    for ahead in range(1, length):
        grams *= GOLDEN
        grams[:-ahead] += hashes[ahead:]
    return mix_bits(grams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of ``range(start, start + length)`` for all pairs, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of rows that are equal in all columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a little-endian integer. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The pieces of a buffer between consecutive bounds, which count bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The lists of values between consecutive bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds between them. Null counts as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
