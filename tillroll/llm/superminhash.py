"""Word shingling and SuperMinHash signatures (Ertl, 2017)."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import combine, hash_ngrams, concat_ranges
from tillroll.llm.words import Words

_EMPTY = np.iinfo(np.uint64).max


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased word shingles. A text with too few words forms one shingle."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle in each text's :func:`shingle_set`."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + shingle_size * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = hash_ngrams(padded_hashes, shingle_size)[
        concat_ranges(starts, shingle_counts)
    ]
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    is_first_occurrence = ~pd.Index(combine(text_idx, hashes)).duplicated()
    return hashes[is_first_occurrence], text_idx[is_first_occurrence]


def compute_signatures(
    elements: np.ndarray, set_ids: np.ndarray, num_sets: int, num_hashes: int
) -> np.ndarray:
    """Compute one SuperMinHash signature row of ``num_hashes`` values per set.

    Two rows match in a column with probability equal to the Jaccard similarity of their sets.

    Each element generates its own permutation of the columns and assigns the column at rank ``j``
    a value between ``j`` and ``j + 1``; each column keeps its minimum. An element that minimizes
    one column is thus less likely to minimize another, which lowers the variance. Permutations are
    generated one rank at a time, and a set stops early once all its columns are filled, since
    later ranks only produce larger values.
    """
    signatures = np.full((num_sets, num_hashes), _EMPTY)

    def sample_swaps(elements: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's Fisher-Yates swap index and candidate value for this rank."""
        bits = combine(elements, rank)
        swap_idx = rank + (((bits & (2**24 - 1)) * (num_hashes - rank)) >> 24).astype(
            np.intp
        )
        return swap_idx, (bits >> 24) | (rank << 40)

    def update_signatures(
        set_ids: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update the column minima and flag the elements whose set still has empty columns."""
        np.minimum.at(signatures.ravel(), set_ids * num_hashes + columns, values)
        return (signatures.max(axis=1) == _EMPTY)[set_ids]

    swap_positions, values = sample_swaps(elements, 0)
    is_incomplete = update_signatures(set_ids, swap_positions, values)
    elements, set_ids, active = (
        elements[is_incomplete],
        set_ids[is_incomplete],
        np.arange(is_incomplete.sum()),
    )
    permutations = np.tile(
        np.arange(num_hashes, dtype=np.min_scalar_type(num_hashes)), (len(active), 1)
    )
    permutations[active, swap_positions[is_incomplete]] = 0
    for rank in range(1, num_hashes):
        if len(active) == 0:
            break
        swap_positions, values = sample_swaps(elements[active], rank)
        columns = permutations[active, swap_positions]
        permutations[active, swap_positions] = permutations[active, rank]
        active = active[update_signatures(set_ids[active], columns, values)]
    return signatures
