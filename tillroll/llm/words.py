"""Split batches of texts into words without allocating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import (
    GOLDEN,
    binary_array,
    sliding_uint64,
    flatten_to_bytes,
    mix_bits,
    runs,
)
from tillroll.workers import Batches

# Word delimiters, and the regular expression that matches a word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at a time. Intermediate arrays are tens of times larger.
_SLICE_BYTES = 2**20
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES) -> Batches:
    """Split batches into slices of about ``max_bytes`` of ``text``, never splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, length in zip(*runs(np.cumsum(sizes, dtype=np.int64) // max_bytes)):
            yield batch.slice(start, length)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts: word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``text_starts[t]`` and contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on ``separators``, which must include a space. Null texts have no words."""
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        data, text_offsets = flatten_to_bytes(padded_texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets[:-1]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, offsets).take(2 * np.arange(len(self.starts)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        uint64_windows = sliding_uint64(self.data)
        hashes = lengths.astype(np.uint64) * GOLDEN
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
            hashes[active] = mix_bits(
                hashes[active] ^ (uint64_windows[self.starts[active] + offset] & mask)
            )
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
