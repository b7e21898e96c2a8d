"""Distributed connected components using union-find, for graphs too large for one machine."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit

from tillroll.operators.joins import salted_join
from tillroll.storage.scratch import materialize_with_metrics, release
from tillroll.workers import Batches, map_batches

_EDGE_SCHEMA = "node bigint, parent bigint, changed boolean"


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id`` (minimum reachable id).

    Component roots are omitted. Each iteration applies pointer jumping, repartitions the edges by
    node, and contracts each partition to star graphs with a local union-find. Path lengths shrink
    geometrically, and the edge count never grows.
    """
    edges_df = pairs_df.toDF("node", "parent").withColumn("changed", lit(True))
    merged_df = map_batches(edges_df, _merge_each_batch, _EDGE_SCHEMA)
    to_release = []
    while True:
        edges_df, metrics = materialize_with_metrics(
            merged_df, n=count("*"), changed=F.max("changed")
        )
        release(*to_release)
        if not metrics["changed"]:
            return edges_df.drop("changed").toDF("doc_id", "component_id")
        grandparents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed_df = salted_join(
            edges_df, grandparents_df, "parent", spread_by="node", how="left"
        ).select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            isnotnull("grandparent").alias("changed"),
        )
        partitioned_df = compressed_df.repartition(
            -(-metrics["n"] // edges_per_task), "node"
        )
        merged_df = map_batches(partitioned_df, _merge_partition, _EDGE_SCHEMA)
        to_release = [edges_df]


def union_find(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest id in its connected component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            grandparent = parents.get(parent, parent)
            parents[node], node = grandparent, grandparent
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node to its root. Set ``changed`` if any edge changed or a node is duplicated."""
    nodes = edges["node"].to_pylist()
    roots = union_find(zip(nodes, edges["parent"].to_pylist()))
    changed = pc.any(edges["changed"]).as_py() or len(set(nodes)) < len(nodes)
    return pa.record_batch(
        {
            "node": pa.array(roots.keys(), pa.int64()),
            "parent": pa.array(roots.values(), pa.int64()),
            "changed": pa.repeat(changed, len(roots)),
        }
    )


def _merge_each_batch(batches: Batches) -> Batches:
    return map(_contract_to_stars, batches)


def _merge_partition(batches: Batches) -> Batches:
    if all_batches := list(batches):
        yield _contract_to_stars(pa.concat_batches(all_batches))
