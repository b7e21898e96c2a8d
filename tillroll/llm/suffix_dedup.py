"""Suffix-array deduplication: remove long byte strings that occur in an earlier document.

Sorting every suffix would shuffle dozens of times the corpus size, so the suffix array is sparse.
Within each window of ``min_bytes``, a content-defined anchor is selected (an open-closed
minimizer), and consecutive windows that share an anchor form a segment. Identical windows belong
to segments whose suffixes, starting at the anchor, have a common prefix.

1. Shuffle the anchor hashes and drop segments whose anchor occurs in no other document.
2. Range-partition the remaining segments by suffix and then by document, using sampled splitters,
   so that even the most frequent passage is spread over many buckets.
3. Sort each bucket's suffixes with multikey quicksort. Identical segments are removed entirely from
   all but the earliest document. Adjacent segments that only share a prefix are expanded into all
   their suffixes, which are sorted again.
4. Compare suffixes that may have a match in another bucket across the bucket boundaries.

Every removal is verified by an exact byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    GOLDEN,
    binary_array,
    lengths_to_offsets,
    sliding_uint64,
    flatten_to_bytes,
    concat_ranges,
    runs,
)
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_doc_id,
    task_count,
    count_text_bytes,
)
from tillroll.llm.multikey_sort import multikey_quicksort, build_sort_keys
from tillroll.llm.sharing import (
    PACKED_RECORDS_SCHEMA,
    Records,
    compute_num_buckets,
    keyed_layout,
    make_records,
    map_duplicate_records,
)
from tillroll.llm.spans import (
    SPAN_FIELDS,
    strip_spans,
    merge_shared_spans,
    extract_passages,
    span_cells,
    merge_spans_by_document,
    with_spans,
)
from tillroll.llm.words import slices
from tillroll.operators.joins import salted_join
from tillroll.storage.scratch import (
    fits_broadcast,
    materialize,
    materialize_bucketed,
    release,
)
from tillroll.workers import Batches, map_batches

_ANCHOR_DTYPE = keyed_layout(**SPAN_FIELDS)
_GRAM_BYTES = 4
_POSITION_BITS = 17
_TEXT_BYTES_PER_BUCKET = 2**24
_WINDOWS_PER_BATCH = 2**16
_SEGMENTS_PER_BUCKET = 2**18
_STRETCHES_OPENED_AT_ONCE = 2**13
_SUFFIX_SCHEMA = "suffix binary, doc_id bigint, start int"
_MATCH_SCHEMA = "doc_id bigint, start int, end int, undecided binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, kept binary,"
    " spans array<struct<start: int, end: int>>"
)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` and the ``kept`` bytes. Spans can split a multi-byte character, so ``kept`` may not
    be valid UTF-8.

    Repeats within a single document are preserved, and null texts are treated as empty. Null and
    duplicate ids are handled by :func:`deduplicate_by_doc_id`; other columns are ignored.
    """
    if not 8 <= min_bytes <= 2**12:
        raise ValueError("min_bytes must be from 8 to 4096")
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    matcher = _WindowMatcher(min_bytes)
    total_bytes = count_text_bytes(texts)
    num_buckets = compute_num_buckets(texts, 2 * total_bytes // (matcher.reach + 2))
    pack_spans = partial(span_cells, buckets=num_buckets)
    shared_anchors = map_duplicate_records(
        texts,
        matcher.anchors,
        _ANCHOR_DTYPE,
        num_buckets,
        pack_spans,
        PACKED_RECORDS_SCHEMA,
        "doc_id",
        merge=merge_shared_spans,
    )
    candidate_spans = materialize(merge_spans_by_document(shared_anchors, num_buckets))
    if not fits_broadcast(candidate_spans):
        # The texts are joined to spans here and again at the end. Bucket them to shuffle only once.
        num_text_buckets = task_count(texts, total_bytes, _TEXT_BYTES_PER_BUCKET)
        texts = materialize_bucketed(texts, "doc_id", num_text_buckets)
    passages = materialize(extract_passages(texts, candidate_spans))

    num_segments = (
        map_batches(passages, matcher.count, "n bigint").agg(F.sum("n")).first()[0] or 0
    )
    suffixes = map_batches(
        passages, matcher.suffixes, _SUFFIX_SCHEMA
    ).repartitionByRange(
        task_count(passages, num_segments, _SEGMENTS_PER_BUCKET),
        "suffix",
        "doc_id",
        "start",
    )
    matches = materialize(map_batches(suffixes, matcher.sort_bucket, _MATCH_SCHEMA))

    num_buckets = compute_num_buckets(texts, num_segments)
    pack_spans = partial(map, partial(span_cells, buckets=num_buckets))
    duplicate_spans = materialize(
        merge_spans_by_document(
            map_batches(
                _resolve_duplicate_spans(matches), pack_spans, PACKED_RECORDS_SCHEMA
            ),
            num_buckets,
        )
    )
    release(candidate_spans, passages, matches)
    return map_batches(
        with_spans(texts, duplicate_spans), _remove_spans, _RESULT_SCHEMA
    )


def _resolve_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Return the duplicate spans found within buckets and across bucket boundaries."""
    unresolved = matches.filter("undecided IS NOT NULL")
    # This table grows with the number of buckets, so it is never broadcast.
    first_doc_ids = (
        unresolved.groupBy("undecided")
        .agg(F.min("doc_id").alias("first_id"))
        .hint("merge")
    )
    boundary_duplicates = salted_join(
        unresolved, first_doc_ids, "undecided", spread_by="doc_id"
    ).filter("doc_id > first_id")
    local_duplicates = matches.filter("undecided IS NULL").drop("undecided")
    return local_duplicates.unionByName(
        boundary_duplicates.select(*local_duplicates.columns)
    )


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side logic for matching fixed-length windows.

    Each segment is stored in a fixed-width, zero-padded frame around its anchor. Its sort key
    concatenates the frame from the anchor onward, the frame before the anchor, the offset of the
    first window within the frame, and the number of windows.
    """

    length: int

    @property
    def anchor_length(self) -> int:
        return 8 * max(1, self.length // 16)

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.anchor_length

    def anchors(self, batches: Batches) -> Records:
        """Emit the span of each segment, keyed by its anchor hash."""
        for batch in slices(batches):
            data, text_offsets = flatten_to_bytes(batch["text"])
            for (
                text_idx,
                segment_starts,
                window_counts,
                _,
                anchor_hashes,
            ) in self._stretches(data, text_offsets):
                starts = segment_starts - text_offsets[text_idx]
                doc_ids = batch["doc_id"].to_numpy()[text_idx]
                ends = starts + window_counts - 1 + self.length
                yield make_records(
                    _ANCHOR_DTYPE,
                    key=anchor_hashes,
                    doc_id=doc_ids,
                    start=starts,
                    end=ends,
                )

    def count(self, batches: Batches) -> Batches:
        """Emit partial segment counts for the caller to sum."""
        for batch in slices(batches):
            segments = self._stretches(*flatten_to_bytes(batch["text"]))
            yield pa.record_batch(
                {"n": [sum(len(text_idx) for text_idx, *_ in segments)]}
            )

    def suffixes(self, batches: Batches) -> Batches:
        """Emit the sort key, document id and start offset of each segment in the passages."""
        frame_width = self.reach + self.length
        prefix_masks = np.tri(frame_width + 1, frame_width, -1, np.uint8)
        for batch in slices(batches):
            data, text_offsets = flatten_to_bytes(batch["text"])
            segments = map(np.concatenate, zip(*self._stretches(data, text_offsets)))
            text_idx, segment_starts, window_counts, anchor_positions, _ = segments
            frames = sliding_window_view(
                np.pad(data, (self.reach, self.length)), frame_width
            )[anchor_positions]
            frame_offsets = segment_starts - anchor_positions + self.reach
            frames *= (
                prefix_masks[frame_offsets + window_counts - 1 + self.length]
                - prefix_masks[frame_offsets]
            )
            extents = (
                np.column_stack([frame_offsets, window_counts])
                .astype("<u2")
                .view(np.uint8)
            )
            keys = np.hstack(
                [frames[:, self.reach :], frames[:, : self.reach], extents]
            )
            starts = batch["start"].to_numpy()[text_idx] + (
                segment_starts - text_offsets[text_idx]
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "suffix": _matrix_to_binary_array(keys),
                    "doc_id": batch["doc_id"].take(text_idx),
                    "start": starts,
                }
            )

    def sort_bucket(self, batches: Batches) -> Batches:
        """Sort one bucket and emit its duplicate spans and the windows it leaves ``undecided``."""
        if not (batches := list(batches)):
            return
        keys = np.concatenate(
            [flatten_to_bytes(batch["suffix"])[0] for batch in batches]
        )
        doc_ids, starts = (
            np.hstack([batch[column] for batch in batches])
            for column in ("doc_id", "start")
        )
        batches.clear()
        keys = keys.reshape(len(doc_ids), -1)
        order, is_duplicate = _sort_and_flag_duplicates(keys, doc_ids)
        duplicate_idx = order[is_duplicate]
        candidate_idx = order[~is_duplicate]
        ends = (
            starts[duplicate_idx]
            + _decode_extents(keys[duplicate_idx])[1]
            - 1
            + self.length
        )
        yield _build_match_batch(doc_ids[duplicate_idx], starts[duplicate_idx], ends)

        group_starts, group_sizes = runs(
            *build_sort_keys(keys[candidate_idx, : self.anchor_length]).T
        )
        candidate_doc_ids = doc_ids[candidate_idx]
        needs_comparison = np.minimum.reduceat(
            candidate_doc_ids, group_starts
        ) < np.maximum.reduceat(candidate_doc_ids, group_starts)
        # The first and last anchor groups may span buckets, and large groups span several chunks.
        may_be_split = group_sizes > _STRETCHES_OPENED_AT_ONCE
        needs_comparison[[0, -1]] = may_be_split[[0, -1]] = True
        candidate_idx = candidate_idx[np.repeat(needs_comparison, group_sizes)]
        group_sizes = group_sizes[needs_comparison]
        may_be_split = np.repeat(may_be_split[needs_comparison], group_sizes)
        for chunk in _batch_slices(group_sizes, _STRETCHES_OPENED_AT_ONCE):
            segment_idx = candidate_idx[chunk]
            yield from self._compare_windows(
                keys[segment_idx],
                doc_ids[segment_idx],
                starts[segment_idx],
                may_be_split[chunk],
            )

    def _compare_windows(
        self,
        keys: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        may_be_split: np.ndarray,
    ) -> Batches:
        """Expand sorted segments into their windows and sort those to find duplicates.

        ``may_be_split`` flags segments whose anchor group may continue in another chunk or bucket.
        Any of their windows that are not removed here are emitted as ``undecided``.
        """
        frame_offsets, window_counts = _decode_extents(keys)
        frames = np.roll(keys[:, : self.length + self.reach], self.reach, axis=1)
        segment_idx = np.repeat(np.arange(len(keys)), window_counts)
        window_offsets = concat_ranges(frame_offsets, window_counts)
        windows = sliding_window_view(frames, self.length, axis=1)[
            segment_idx, window_offsets
        ]
        window_doc_ids = doc_ids[segment_idx]
        window_starts = (starts - frame_offsets)[segment_idx] + window_offsets
        order, is_duplicate = _sort_and_flag_duplicates(windows, window_doc_ids)

        # A segment's windows all overlap at its anchor, so its duplicates form a single span.
        duplicate_idx = np.sort(order[is_duplicate])
        first, run_lengths = runs(segment_idx[duplicate_idx])
        first, last = duplicate_idx[first], duplicate_idx[first + run_lengths - 1]
        yield _build_match_batch(
            window_doc_ids[first],
            window_starts[first],
            window_starts[last] + self.length,
        )

        unresolved_idx = order[~is_duplicate]
        unresolved_idx = unresolved_idx[may_be_split[segment_idx[unresolved_idx]]]
        yield _build_match_batch(
            window_doc_ids[unresolved_idx],
            window_starts[unresolved_idx],
            window_starts[unresolved_idx] + self.length,
            windows[unresolved_idx],
        )

    def _stretches(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each segment's text index, start, window count, anchor position and anchor hash."""
        text_lengths = np.diff(text_offsets)
        uint64_windows = sliding_uint64(data)
        windows_per_text = np.maximum(text_lengths - self.length + 1, 0)
        # Label the window at each byte offset with its text index, or -1 if it overruns the text.
        labels = np.column_stack(
            [np.arange(len(text_lengths)), np.full(len(text_lengths), -1)]
        ).astype(np.int32)
        text_idx = np.repeat(
            labels,
            np.column_stack(
                [windows_per_text, text_lengths - windows_per_text]
            ).ravel(),
        )
        num_windows = len(data) - self.length + 1
        for start in range(0, num_windows, _WINDOWS_PER_BATCH):
            end = min(start + _WINDOWS_PER_BATCH, num_windows)
            hashes = np.zeros(end - start + self.reach, np.uint64)
            for offset in range(0, self.anchor_length, 8):
                hashes ^= uint64_windows[start + offset : end + self.reach + offset]
                hashes *= GOLDEN
                hashes ^= hashes >> 32
            # Select each window's lowest-ranked anchor, breaking ties by the smallest hash.
            ranks = self._ranks(uint64_windows[start : end + self.length - _GRAM_BYTES])
            anchor_positions = _sliding_argmin(
                (ranks << 61) | (hashes >> 3), self.reach + 1
            )
            segment_starts, window_counts = runs(anchor_positions, text_idx[start:end])
            is_valid = text_idx[start + segment_starts] >= 0
            segment_starts, anchor_positions = (
                start + segment_starts[is_valid],
                anchor_positions[segment_starts[is_valid]],
            )
            yield text_idx[segment_starts], segment_starts, window_counts[
                is_valid
            ], start + anchor_positions, hashes[anchor_positions]

    def _ranks(self, uint64_windows: np.ndarray) -> np.ndarray:
        """Rank candidate anchors by their minimum n-gram's position: middle 0, an end 1, else 2.

        Rank 0 anchors are well spaced, so preferring them yields fewer, longer segments than
        selecting by hash alone. A minimum that is not unique, as in a run of spaces, gets rank 2.
        """
        ngram_hashes = uint64_windows.astype(f"u{_GRAM_BYTES}") * np.uint32(
            GOLDEN >> 32
        )
        half = (self.anchor_length - _GRAM_BYTES) // 2
        first = ngram_hashes[: -2 * half]
        middle = ngram_hashes[half:-half]
        last = ngram_hashes[2 * half :]
        side_min = _sliding_min(ngram_hashes, half)
        rest_min = _sliding_min(ngram_hashes, 2 * half)
        min_in_middle = (middle < side_min[: -half - 1]) & (
            middle < side_min[half + 1 :]
        )
        min_at_end = (first < rest_min[1:]) | (last < rest_min[:-1])
        return np.select([min_in_middle, min_at_end], [0, 1], 2).astype(np.uint64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    packed = ((hashes >> _POSITION_BITS) << _POSITION_BITS).view(np.int64) | np.arange(
        len(hashes)
    )
    return _sliding_min(packed, width) & (2**_POSITION_BITS - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    minima, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima


def _batch_slices(group_sizes: np.ndarray, max_items: int) -> Iterator[slice]:
    """Pack consecutive groups into slices of up to ``max_items``, splitting only oversized ones."""
    offsets = lengths_to_offsets(group_sizes)
    start = 0
    while start < offsets[-1]:
        last_boundary = offsets[
            np.searchsorted(offsets, start + max_items, "right") - 1
        ]
        end = last_boundary if last_boundary > start else start + max_items
        yield slice(start, end)
        start = end


def _sort_and_flag_duplicates(
    strings: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and, in that order, a mask of strings also seen in a lower doc id."""
    keys = build_sort_keys(strings)
    order = multikey_quicksort(keys)
    run_starts, run_lengths = runs(*(column[order] for column in keys.T))
    sorted_doc_ids = doc_ids[order]
    return order, sorted_doc_ids > np.repeat(
        np.minimum.reduceat(sorted_doc_ids, run_starts), run_lengths
    )


def _decode_extents(keys: np.ndarray) -> np.ndarray:
    return keys[:, -4:].copy().view("<u2").astype(np.int32).T


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _build_match_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    unresolved: np.ndarray | None = None,
) -> pa.RecordBatch:
    strings = (
        pa.nulls(len(starts), pa.binary())
        if unresolved is None
        else _matrix_to_binary_array(unresolved)
    )
    columns = [doc_ids, starts.astype(np.int32), ends.astype(np.int32), strings]
    return pa.record_batch(columns, ["doc_id", "start", "end", "undecided"])


def _remove_spans(batches: Batches) -> Batches:
    for batch in slices(batches):
        n_bytes, stripped_texts = np.diff(flatten_to_bytes(batch["text"])[1]), list(
            strip_spans(batch)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_removed": n_bytes - [len(text) for text in stripped_texts],
                "kept": stripped_texts,
                "spans": batch["spans"],
            }
        )
