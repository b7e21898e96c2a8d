"""Cycle-safe traversal of hierarchies and dependency graphs of any depth.

A dependency table holds many graphs, identified by key columns. All are traversed together using
joins, so no graph has to fit in one task, and each iteration writes only pending or newly resolved
nodes. Chains of single-dependency nodes are first shortened by pointer jumping, so the number of
iterations is logarithmic in the chain length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillroll.storage import scratch


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return each ``node``, its ``ancestor`` and their distance in ``steps``, for all ancestors.

    ``parents`` holds (node, parent) rows. Parents that are not listed as nodes are ignored. A node
    is its own ancestor at 0 steps. Each iteration doubles the distance covered.
    """
    edges = parents.toDF("node", "ancestor")
    nodes = edges.select("node", col("node").alias("ancestor"))
    parent_edges = edges.join(nodes.select("ancestor"), "ancestor", "semi").withColumn(
        "steps", lit(1)
    )
    paths = nodes.withColumn("steps", lit(0).cast("bigint")).unionByName(parent_edges)
    depth = 1
    to_release = []
    while True:
        shortest, metrics = scratch.materialize_with_metrics(
            paths.groupBy("node", "ancestor").agg(F.min("steps").alias("steps")),
            steps=zeroifnull(F.max("steps")),
        )
        scratch.release(*to_release)
        if metrics["steps"] < depth:
            return shortest
        frontier = shortest.filter(col("steps") == depth).select("node", "ancestor")
        extended = frontier.toDF("node", "via").join(
            shortest.toDF("via", "ancestor", "steps"), "via"
        )
        paths = shortest.union(
            extended.select("node", "ancestor", col("steps") + depth)
        )
        depth, to_release = 2 * depth, [shortest]


def compute_dependency_levels(
    dependencies: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Compute the topological level at which each node can run.

    ``dependencies`` holds distinct rows of graph keys, ``node`` and ``needs``. Every defined node
    has one row where ``needs`` is null. The result has each node's ``need_count``, its ``level``
    (0 without dependencies, otherwise their highest level plus one; null if it can never run), and
    ``needs_unknown``: whether it depends on an undefined node, directly or transitively.
    """
    keys = [*graph_keys, "node"]
    edges = dependencies.dropna(subset="needs")
    heads = _build_jump_pointers(edges, graph_keys).filter("at_head").drop("at_head")
    dependency_counts = dependencies.groupBy(*keys).agg(
        count("needs").alias("need_count")
    )
    nodes = scratch.materialize(
        _join_without_broadcast(dependency_counts, heads, keys, "left").select(
            *keys,
            "need_count",
            coalesce("needs", "node").alias("head"),
            zeroifnull("steps").alias("steps"),
        )
    )
    # A node with multiple dependencies waits on the head of each dependency's chain.
    multi_dep_edges = _join_without_broadcast(
        edges, nodes.filter("need_count > 1"), keys, "semi"
    )
    pending = _join_without_broadcast(
        multi_dep_edges,
        nodes.withColumnRenamed("node", "needs"),
        [*graph_keys, "needs"],
        "left",
    )
    pending = pending.select(
        *keys,
        coalesce("head", "needs").alias("head"),
        (zeroifnull("steps") + 1).alias("steps"),
    )
    undefined = _join_without_broadcast(
        edges.select(*graph_keys, "needs").toDF(*keys).distinct(), nodes, keys, "anti"
    )
    roots = nodes.filter("need_count = 0").select(*keys, col("steps").alias("level"))
    sources = roots.unionByName(undefined, allowMissingColumns=True).withColumnRenamed(
        "node", "head"
    )
    resolved = _resolve_head_levels(sources, pending, graph_keys).withColumn(
        "needs_unknown", isnull("level")
    )
    return _join_without_broadcast(
        nodes, resolved, [*graph_keys, "head"], "left"
    ).select(
        *keys,
        "need_count",
        (col("level") + col("steps")).alias("level"),
        coalesce("needs_unknown", lit(False)).alias("needs_unknown"),
    )


def find_nearest_starts(
    dependencies: DataFrame, starts: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Return start nodes and all their dependents, with the ``distance`` to the nearest ``start``.

    ``dependencies`` holds distinct rows of graph keys, ``node`` and ``needs``. ``starts`` has the
    graph keys and ``node``; any other columns identify independent traversals of the same graph.
    Ties are broken by the smallest start. Each iteration expands only nodes whose path improved.
    """
    traversal_keys = [name for name in starts.columns if name != "node"]
    edges = _join_without_broadcast(
        dependencies.dropna(subset="needs"),
        starts.select(*graph_keys).distinct(),
        graph_keys,
        "semi",
    )
    shortcuts = (
        _build_jump_pointers(edges, graph_keys).filter("steps > 1").drop("at_head")
    )
    weighted_edges = scratch.materialize(
        shortcuts.unionByName(edges.withColumn("steps", lit(1)))
    )
    initial_path = struct(
        lit(0).cast("bigint").alias("distance"), col("node").alias("start")
    )
    frontier, frontier_size = scratch.materialize_with_count(
        starts.select(*traversal_keys, "node", initial_path.alias("way"))
    )
    visited = [frontier]
    while frontier_size:
        extended_path = col("way").withField(
            "distance", col("way.distance") + col("steps")
        )
        neighbors = _join_without_broadcast(
            frontier.withColumnRenamed("node", "needs"),
            weighted_edges,
            [*graph_keys, "needs"],
        )
        frontier, frontier_size = scratch.materialize_with_count(
            neighbors.select(
                *traversal_keys,
                "node",
                extended_path.alias("way"),
                lit(True).alias("is_new"),
            )
            .union(scratch.union_materialized(visited).withColumn("is_new", lit(False)))
            .groupBy(*traversal_keys, "node")
            .agg(F.min(struct("way", "is_new")).alias("best"))
            .filter("best.is_new")
            .select(*traversal_keys, "node", "best.way")
        )
        visited.append(frontier)
    scratch.release(weighted_edges)
    shortest = (
        scratch.union_materialized(visited)
        .groupBy(*traversal_keys, "node")
        .agg(F.min("way").alias("way"))
    )
    return shortest.select(*traversal_keys, "node", "way.*")


def _join_without_broadcast(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint to prevent a broadcast.

    Node names compress so well that Spark would mistake the stored nodes of a large number of
    graphs for a small table, and collect them on the driver for a broadcast in every iteration.
    """
    return left.join(right.hint("merge"), list(on), how)


def _build_jump_pointers(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Map each single-dependency node to what it ``needs`` 1, 2, 4, ... ``steps`` up its chain.

    The last jump is flagged ``at_head``: it ends at the first node that does not have exactly one
    dependency. A chain that leads into a cycle has no head.
    """
    chain_edges = (
        edges.groupBy(*graph_keys, "node")
        .agg(F.min("needs").alias("needs"), count("*").alias("steps"))
        .filter("steps = 1")
    )
    jumps = [scratch.materialize(chain_edges.withColumn("at_head", lit(False)))]
    jump_length = 1
    while True:
        pending_jumps = jumps[-1].filter("NOT at_head")
        latest_jumps = pending_jumps.union(
            scratch.union_materialized(jumps).filter("at_head")
        )
        jump = struct("needs", "steps", "at_head")
        next_jumps = latest_jumps.select(
            *graph_keys, col("node").alias("needs"), jump.alias("next")
        )
        doubled, counts = scratch.materialize_with_metrics(
            _join_without_broadcast(
                pending_jumps, next_jumps, [*graph_keys, "needs"], "left"
            ).select(
                *graph_keys,
                "node",
                coalesce("next.needs", "needs").alias("needs"),
                (col("steps") + zeroifnull("next.steps")).alias("steps"),
                coalesce("next.at_head", lit(True)).alias("at_head"),
            ),
            arrived=count_if("at_head"),
            open=count_if(~col("at_head")),
        )
        jumps.append(doubled)
        jump_length *= 2
        if not counts["open"] or (
            not counts["arrived"] and jump_length >= counts["open"]
        ):
            return scratch.union_materialized(jumps)


def _resolve_head_levels(
    sources: DataFrame, pending: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Return the ``level`` of each resolvable ``head``, or null if it depends on an undefined node.

    Each ``pending`` row places a node ``steps`` levels above a ``head``. A node's satisfied
    dependencies are merged into one row with a null head. The node is resolved once that is its
    only row, or once that row has a null level.
    """
    keys = [*graph_keys, "node"]
    is_satisfied = isnull("head")
    frontier, frontier_size = scratch.materialize_with_count(sources)
    resolved, to_release = [frontier], []
    while frontier_size:
        in_frontier = col("arrived")
        steps = col("steps")
        state = scratch.materialize(
            _join_without_broadcast(
                pending,
                frontier.withColumn("arrived", lit(True)),
                [*graph_keys, "head"],
                "left",
            )
            .withColumn(
                "steps", when(in_frontier, steps + col("level")).otherwise(steps)
            )
            .groupBy(*keys, when(in_frontier.isNull(), col("head")).alias("head"))
            .agg(when(every(steps.isNotNull()), F.max(steps)).alias("steps"))
        )
        scratch.release(*to_release)
        level = when(every(steps.isNotNull()), F.max(steps))
        frontier, frontier_size = scratch.materialize_with_count(
            state.groupBy(*keys)
            .agg(level.alias("level"), every(is_satisfied).alias("all_met"))
            .filter("all_met OR level IS NULL")
            .select(*graph_keys, col("node").alias("head"), "level")
        )
        resolved.append(frontier)
        pending = _join_without_broadcast(
            state, frontier.withColumnRenamed("head", "node"), keys, "anti"
        )
        to_release = [state]
    scratch.release(*to_release)
    return scratch.union_materialized(resolved)
