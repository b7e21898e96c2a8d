"""Merge, extract and remove byte ranges (spans) of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, substring

from tillroll.llm.arrays import list_array, runs
from tillroll.llm.sharing import Records, pack_records, make_records, map_buckets
from tillroll.workers import Batches

SPAN_FIELDS = {"start": "<i4", "end": "<i4"}
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), *SPAN_FIELDS.items()])
_SPANS_SCHEMA = "doc_id bigint, spans array<struct<start: int, end: int>>"


def span_cells(spans: np.ndarray | pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """Pack the ``doc_id``, ``start`` and ``end`` of spans for :func:`merge_spans_by_document`."""
    records = make_records(
        _SPAN_DTYPE, **{name: np.asarray(spans[name]) for name in _SPAN_DTYPE.names}
    )
    return pack_records(records, records["doc_id"], buckets)


def merge_spans_by_document(packed_df: DataFrame, buckets: int) -> DataFrame:
    """Return the sorted ``spans`` for each ``doc_id``, merging overlapping or adjacent spans."""
    return map_buckets(packed_df, _SPAN_DTYPE, buckets, _collect_spans, _SPANS_SCHEMA)


def merge_shared_spans(records: np.ndarray) -> np.ndarray:
    """Merge ``shared`` records with overlapping or adjacent spans. All keys are reset to 0."""
    spans = _merge_spans(records)
    return make_records(
        records.dtype, shared=True, **{name: spans[name] for name in _SPAN_DTYPE.names}
    )


def extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``start`` and binary ``text`` of each span."""
    passage = substring("text", col("start") + 1, col("end") - col("start"))
    return (
        texts.join(spans, "doc_id")
        .select("doc_id", col("text").cast("binary"), "spans")
        .select("doc_id", "text", inline("spans"))
        .select("doc_id", "start", passage.alias("text"))
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join each document's binary ``text`` to its ``spans``, defaulting to an empty array."""
    return texts.join(spans, "doc_id", "left").select(
        "doc_id", col("text").cast("binary"), coalesce("spans", array()).alias("spans")
    )


def strip_spans(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the text of each :func:`with_spans` row with its spans removed."""
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        gap_starts = [0, *(span["end"] for span in spans)]
        gap_ends = [*(span["start"] for span in spans), len(text)]
        yield b"".join(text[start:end] for start, end in zip(gap_starts, gap_ends))


def _collect_spans(lots: Records) -> Batches:
    spans = np.zeros(0, _SPAN_DTYPE)
    for batch in lots:
        spans = _merge_spans(np.concatenate([spans, batch]))
    doc_starts, _ = runs(spans["doc_id"])
    span_structs = pa.StructArray.from_arrays(
        [spans[name] for name in SPAN_FIELDS], list(SPAN_FIELDS)
    )
    span_lists = list_array(span_structs, np.append(doc_starts, len(spans)))
    yield pa.record_batch({"doc_id": spans["doc_id"][doc_starts], "spans": span_lists})


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document.

    The document index goes in the high 32 bits of each offset, so all documents can be processed
    together without their spans overlapping.
    """
    doc_ids, doc_indices = np.unique(spans["doc_id"], return_inverse=True)
    starts, ends = (np.sort((doc_indices << 32) + spans[name]) for name in SPAN_FIELDS)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return make_records(
        _SPAN_DTYPE,
        doc_id=doc_ids[starts >> 32],
        start=starts % 2**32,
        end=ends % 2**32,
    )
