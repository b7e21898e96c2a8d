"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and each distinct block gets an
integer id (its "name") based on its sort order. Adjacent names are then paired and named the same
way, halving each document until one name remains. No hashing is involved, so different texts never
collide, and no sort key is longer than a block.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    min_by,
    replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    when,
)

from tillroll.llm.corpus import select_id_and_text, deduplicate_by_doc_id, task_count
from tillroll.llm.words import WHITE_SPACE
from tillroll.operators.joins import salted_join
from tillroll.storage.scratch import materialize, materialize_with_metrics, release
from tillroll.workers import Batches, map_batches

_SORT_BYTES_PER_TASK = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64
_SPLITTER_BYTES = 48
_NAMED_BLOCK_SCHEMA = "doc_id bigint, place int, width int, name bigint, content binary"


def group_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the text without whitespace. Each group keeps the document with the most code
    points, breaking ties by smallest id. Null, empty and blank texts form one group. Null and
    duplicate ids are handled by :func:`deduplicate_by_doc_id`; other columns are ignored.
    """
    normalized_df = deduplicate_by_doc_id(select_id_and_text(docs)).select(
        "doc_id",
        length("text").alias("n_chars"),
        _remove_whitespace("text").alias("content"),
    )
    doc_stats_df, metrics = materialize_with_metrics(
        normalized_df.select(
            "doc_id",
            "n_chars",
            length("content").alias("n_bytes"),
            sha2("content", 256).alias("text_sha256"),
        ),
        total=F.sum(col("n_bytes") + _ROW_OVERHEAD_BYTES),
    )
    content_ids_df = assign_content_ids(
        normalized_df, block_bytes, metrics["total"] or 0
    )
    members_df = materialize(doc_stats_df.join(content_ids_df, "doc_id"))
    release(doc_stats_df, content_ids_df)
    groups_df = members_df.groupBy("identity").agg(
        min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    joined_df = salted_join(members_df, groups_df, "identity", spread_by="doc_id")
    return joined_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def assign_content_ids(
    content_df: DataFrame, block_bytes: int, total_bytes: int
) -> DataFrame:
    """Assign each ``doc_id`` an ``identity``, equal if and only if the binary ``content`` is equal.

    The identity is a struct of the document's final name and the level at which it was assigned.
    """
    blocks_df = _split_into_blocks(content_df, block_bytes)
    resolved_dfs = []
    to_release = []
    while True:
        local_names_df, metrics = materialize_with_metrics(
            _assign_names_by_partition(
                blocks_df, task_count(blocks_df, total_bytes, _SORT_BYTES_PER_TASK)
            ),
            unfinished=count_if(col("width") > 1),
        )
        canonical_names_df = materialize(_resolve_canonical_names(local_names_df))
        to_release += [local_names_df, canonical_names_df]
        named_df = local_names_df.join(canonical_names_df, "name", "left")
        named_df = named_df.withColumn("name", coalesce("first_name", "name"))
        content_id = struct(lit(len(resolved_dfs)).alias("level"), "name").alias(
            "identity"
        )
        resolved_dfs.append(named_df.filter("width = 1").select("doc_id", content_id))
        if not metrics["unfinished"]:
            break
        blocks_df = _pair_adjacent_names(named_df.filter("width > 1"))
        total_bytes = metrics["unfinished"] * _ROW_OVERHEAD_BYTES
    content_ids_df = materialize(reduce(DataFrame.unionByName, resolved_dfs))
    release(*to_release)
    return content_ids_df


def _remove_whitespace(column: str) -> Column:
    whitespace_chars = (lit(character) for character in WHITE_SPACE.decode())
    return reduce(replace, whitespace_chars, col(column)).cast("binary")


def _split_into_blocks(content_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split each document into one or more blocks, with index ``place`` and count ``width``."""
    n_blocks = greatest(ceil(length("content") / block_bytes), lit(1)).cast("int")
    block = substring("content", col("place") * block_bytes + 1, block_bytes)
    return (
        content_df.withColumn("width", n_blocks)
        .withColumn("place", explode(sequence(lit(0), col("width") - 1)))
        .select("doc_id", "place", "width", block.alias("content"))
    )


def _pair_adjacent_names(named_df: DataFrame) -> DataFrame:
    """Combine each pair of adjacent names into a block. An unpaired last name is its own block."""
    pair = [F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)]
    return named_df.groupBy(
        "doc_id",
        shiftright("place", 1).alias("place"),
        shiftright(col("width") + 1, 1).alias("width"),
    ).agg(concat_ws(",", *pair).cast("binary").alias("content"))


def _assign_names_by_partition(blocks_df: DataFrame, n_partitions: int) -> DataFrame:
    """Sort the blocks and number the distinct ones within each partition.

    Range partitioning by content prefix, then by document and position, keeps the range boundaries
    small and avoids skew by spreading very frequent blocks across partitions.
    """
    prefix = substring("content", 1, _SPLITTER_BYTES)
    partitioned_df = blocks_df.repartitionByRange(
        n_partitions, prefix, "doc_id", "place"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("content"),
        _assign_local_names,
        _NAMED_BLOCK_SCHEMA,
    )


def _assign_local_names(batches: Batches) -> Batches:
    """Assign partition-local names. Blocks that may span partitions keep ``content`` in one row.

    These are the blocks that share a prefix with the first or last block of their batch.
    """
    last_name = TaskContext.get().partitionId() << 32
    last_content = None
    for batch in batches:
        content = batch["content"]
        is_new = np.append(
            content[0].as_py() != last_content, pc.not_equal(content[1:], content[:-1])
        )
        names = last_name + np.cumsum(is_new)
        prefixes = pc.binary_slice(content, 0, _SPLITTER_BYTES)
        is_boundary = pc.is_in(prefixes, prefixes.take([0, len(batch) - 1]))
        boundary_content = pc.if_else(pc.and_(is_boundary, is_new), content, None)
        position_cols = {
            column: batch[column] for column in ("doc_id", "place", "width")
        }
        yield pa.record_batch(
            {**position_cols, "name": names, "content": boundary_content}
        )
        last_name = names[-1]
        last_content = content[-1].as_py()


def _resolve_canonical_names(local_names_df: DataFrame) -> DataFrame:
    """Map ``name`` to the canonical ``first_name`` for blocks also in an earlier partition."""
    canonical_name = F.min("name").over(Window.partitionBy("content"))
    boundary_df = local_names_df.dropna(subset="content").select(
        "name", canonical_name.alias("first_name")
    )
    return boundary_df.filter("first_name < name")
