"""Read and write a corpus as compressed token ids, ordered by ``doc_id``.

A token directory contains two tables. ``blocks`` has one file per ``part`` (a range partition of
the documents), with one row per range-coded block (see :mod:`tillroll.llm.range_coder`) that also
lists the ids and lengths of the block's documents. ``parts`` stores each partition's starting token
offset. Parquet is only a container format: it lets Spark commit the files on any storage backend,
even when tasks fail or run twice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from tillroll.llm.arrays import lengths_to_offsets, list_array
from tillroll.llm.corpus import select_id_and_text, task_count, count_text_bytes
from tillroll.llm.range_coder import decode_block, encode_block, ids_checksum
from tillroll.llm.tokenizing import TextEncoder, text_encoder
from tillroll.llm.words import slices
from tillroll.storage import files
from tillroll.workers import Batches, map_batches

_BLOCK_SCHEMA = (
    "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " block binary"
)
_PART_SCHEMA = "part int, part_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_SPLITTER_CHARS = 48


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    part_bytes: int = 32 * 2**20,
    block_bytes: int = 4 * 2**20,
) -> None:
    """Tokenize every row, append ``eos_token_id``, and write a new token directory at ``path``.

    Each file covers about ``part_bytes`` of text and each block about ``block_bytes``; documents
    are never split. A null text produces only the EOS token. Rows with a null ``doc_id`` come
    first, and rows with duplicate ids are all written, ordered by text. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_path)
    )

    def encode_partition(batches: Batches) -> Batches:
        return _encode_blocks(
            _rebatch_by_block(batches, block_bytes),
            text_encoder(tokenizer_broadcast.value),
            eos_token_id,
        )

    # Partitioning by text prefix too avoids skew from frequent or null ids and preserves row order.
    text_prefix = substring("text", 1, _SPLITTER_CHARS)
    num_partitions = task_count(texts, count_text_bytes(texts), part_bytes)
    partitioned = texts.repartitionByRange(num_partitions, "doc_id", text_prefix)
    blocks = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        encode_partition,
        _BLOCK_SCHEMA,
    )
    blocks.write.parquet(f"{path}/blocks", compression="none")
    tokenizer_broadcast.destroy()

    part_sizes = (
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read and decode a token directory. A corrupt block fails the job.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``,
    ``ids_crc32`` (the checksum of its token ids as little-endian 32-bit integers) and, if
    ``with_ids`` is true, the token ``ids``.
    """

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_struct_array():
                documents = _decode_block(row)
                yield documents if with_ids else documents.drop_columns("ids")

    blocks_with_offsets = _read_blocks(spark, path).join(
        spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"), "part"
    )
    return map_batches(
        blocks_with_offsets,
        decode_partition,
        f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA,
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _rebatch_by_block(batches: Batches, block_bytes: int) -> Batches:
    """Regroup rows into one batch per block, regardless of the input batch boundaries."""
    buffer: list[pa.RecordBatch] = []
    for chunk in slices(batches, max(block_bytes // 8, 1)):
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_blocks(
    blocks: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_token_id: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    block_offset = 0
    for batch in blocks:
        token_lists = encoder.encode(batch["text"])
        doc_offsets = token_lists.offsets.to_numpy()
        single_list_offsets = np.array([0, len(batch)])
        ids = np.insert(token_lists.values.to_numpy(), doc_offsets[1:], eos_token_id)
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "offset": [block_offset],
                "n_ids": [len(ids)],
                "doc_ids": list_array(batch["doc_id"], single_list_offsets),
                "lengths": list_array(
                    np.diff(doc_offsets).astype(np.int64) + 1, single_list_offsets
                ),
                "block": [encode_block(ids, max(encoder.vocabulary, eos_token_id + 1))],
            }
        )
        block_offset += len(ids)


def _decode_block(row: pa.StructScalar) -> pa.RecordBatch:
    ids = decode_block(row["block"].as_py())
    lengths = row["lengths"].values.to_numpy()
    doc_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": row["doc_ids"].values,
            "start": row["part_start"].as_py()
            + row["offset"].as_py()
            + doc_offsets[:-1],
            "n_tokens": lengths,
            "ids_crc32": [
                ids_checksum(doc_tokens)
                for doc_tokens in np.split(ids, doc_offsets[1:-1])
            ],
            "ids": list_array(ids, doc_offsets),
        }
    )
