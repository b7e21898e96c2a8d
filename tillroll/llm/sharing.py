"""Find records with duplicate keys, at a scale of one record for every few words of a corpus.

The records are too numerous and too small to store as individual Spark rows. They are shuffled in
packed form: each row holds an array of numpy records from one task for one bucket.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import binary_array, flatten_to_bytes, mix_bits, runs
from tillroll.llm.corpus import task_count
from tillroll.workers import Batches, map_batches

PACKED_RECORDS_SCHEMA = "bucket int, records binary"
Records = Iterator[np.ndarray]

_RECORDS_PER_BATCH = 2**19
# Hot key threshold: a key with more records than this counts as a duplicate regardless of owner.
_CROWD = 64


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from columns. Omitted fields default to 0."""
    records = np.zeros(len(fields["doc_id"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def keyed_layout(**fields: str) -> np.dtype:
    """Build a dtype for :func:`map_duplicate_records`. A ``check`` field extends the key to 128 bits."""
    return np.dtype(
        [("key", "<u8"), ("doc_id", "<i8"), ("shared", "?"), *fields.items()]
    )


def compute_num_buckets(df: DataFrame, expected_records: int) -> int:
    """Return the number of shuffle buckets for the expected record count."""
    return task_count(df, expected_records, _RECORDS_PER_BATCH)


def pack_records(
    records: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition records by ``partition_keys`` and pack each bucket's records into one row."""
    bucket_ids = (mix_bits(partition_keys) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = runs(bucket_ids[order])
    offsets = np.append(starts, len(records)) * records.itemsize
    packed = binary_array(records.take(order).view(np.uint8), offsets)
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), "records": packed}
    )


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    buckets: int,
    func: Callable[[Records], Batches],
    schema: str,
) -> DataFrame:
    """Shuffle :func:`pack_records` output and apply ``func`` to each bucket's batches of records."""

    def process_bucket(batches: Batches) -> Batches:
        return func(
            rebatch_records(
                flatten_to_bytes(batch["records"])[0].view(dtype) for batch in batches
            )
        )

    return map_batches(
        packed_df.repartitionById(buckets, "bucket"), process_bucket, schema
    )


def rebatch_records(chunks: Iterable[np.ndarray]) -> Records:
    """Coalesce record arrays into larger, non-empty batches."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= _RECORDS_PER_BATCH:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def map_duplicate_records(
    df: DataFrame,
    extract: Callable[[Batches], Records],
    dtype: np.dtype,
    buckets: int,
    emit: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    owner_field: str | None = None,
    merge: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Apply ``emit`` to the extracted records whose key occurs more than once.

    If ``owner_field`` is set, the key must occur with different values of that field. The result
    may then contain false positives, since hot keys with a single owner are also included.

    Duplicates within a batch are resolved map-side, and only one record per key is sent to that
    key's bucket. Each bucket reduces incoming batches in the same way, so hot keys need no more
    memory than other keys. Before the shuffle, ``merge`` may combine a batch's resolved records
    into fewer records that are equivalent for ``emit``.
    """

    def partition_records(batches: Batches) -> Batches:
        for batch in rebatch_records(extract(batches)):
            resolved, pending = _mark_duplicates(batch, owner_field)
            if merge and len(resolved):
                resolved = merge(resolved)
            partition_keys = np.concatenate(
                [resolved["doc_id"].astype(np.uint64), pending["key"]]
            )
            yield pack_records(
                np.concatenate([resolved, pending]), partition_keys, buckets
            )

    def reduce_bucket(batches: Records) -> Batches:
        pending = np.zeros(0, dtype)
        for batch in batches:
            resolved, pending = _mark_duplicates(
                np.concatenate([pending, batch]), owner_field
            )
            yield emit(resolved)
        yield emit(pending.compress(pending["shared"]))

    # A record's bucket depends on which batch it is in. Sort the input so that a task retried after
    # executor loss sends each bucket the same records as the first attempt.
    packed_df = map_batches(
        df.sortWithinPartitions("doc_id"), partition_records, PACKED_RECORDS_SCHEMA
    )
    return map_buckets(packed_df, dtype, buckets, reduce_bucket, schema)


def _mark_duplicates(
    records: np.ndarray, owner_field: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Flag duplicates as ``shared`` and return ``(resolved, pending)`` records.

    One record per duplicate key stays pending, along with all unflagged records.
    """
    records = records.take(np.argsort(records["key"]))
    starts, lengths = runs(records["key"])
    if (
        "check" in records.dtype.names
        and _varies_within_runs(records["check"], starts, lengths).any()
    ):
        records = records.take(np.lexsort([records["check"], records["key"]]))
        starts, lengths = runs(records["key"], records["check"])
    is_duplicate = np.logical_or.reduceat(records["shared"], starts)
    if owner_field:
        is_duplicate |= (lengths > _CROWD) | _varies_within_runs(
            records[owner_field], starts, lengths
        )
    else:
        is_duplicate |= lengths > 1
    records["shared"] = is_resolved = np.repeat(is_duplicate, lengths)
    is_resolved[starts] = False
    return records.compress(is_resolved), records.compress(~is_resolved)


def _varies_within_runs(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each run contains more than one distinct value."""
    return np.logical_or.reduceat(values != np.repeat(values[starts], lengths), starts)
