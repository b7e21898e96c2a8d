"""Multikey quicksort (Bentley and Sedgewick, 1997) for the rows of a numpy matrix."""

import numpy as np

from tillroll.llm.arrays import concat_ranges


def build_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into rows of uint64 keys, preserving lexicographic order."""
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically.

    Each range is partitioned three ways on one column of a random pivot row. Only the equal
    partition advances to the next column, so common prefixes are never compared again. All
    unsorted ranges are partitioned in one vectorized step.
    """
    num_rows, num_cols = keys.shape
    flat_keys = keys.ravel()
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [num_rows], [0]])
    while len(unsorted := np.flatnonzero((sizes > 1) & (depths < num_cols))):
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows = order[concat_ranges(starts, sizes)]
        offsets = np.cumsum(sizes) - sizes
        values = flat_keys[rows * num_cols + np.repeat(depths, sizes)]
        pivots = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(starts, counts)] = rows.compress(mask)
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order
