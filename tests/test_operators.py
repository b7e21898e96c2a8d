"""Test shared operators against plain Python, using low size limits to force groups to split."""

import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.support import (
    assert_rows,
    at,
    change,
    make_transactions_df,
    make_df,
    collect_rows,
    make_sale,
)
from tillroll.functions import days
from tillroll.operators import graphs
from tillroll.operators.changes import build_version_history
from tillroll.operators.ordering import SLICE, assign_sorted_slices, with_running_totals
from tillroll.operators.percentiles import (
    build_histogram,
    find_percentile_bins,
    compute_exact_percentiles,
)
from tillroll.operators.sampling import stratified_sample
from tillroll.plans.environments import development_sample
from tillroll.sources.tables import read_transactions


@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize("rows_per_slice", [20, 1000])
def test_running_totals(spark, within, rows_per_slice):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n}"]), rng.randrange(3), n)
        for n in range(200)
    ]
    expected = []
    totals = Counter()
    counts = Counter()
    for key, value, n in sorted(rows, key=lambda row: (-row[1], row[2])):
        group = key if within else ""
        totals[group] += value
        counts[group] += 1
        expected.append((key, value, n, totals[group], counts[group]))
    measures = {"total": col("value"), "place": lit(1)}
    df = make_df(spark, "key string, value int, n int", rows)
    actual_df = with_running_totals(
        df, [desc("value"), "n"], measures, within, rows_per_slice
    )
    assert_rows(actual_df, expected)


def test_slices_split_a_single_key_evenly(spark):
    sliced_df, slice_count = assign_sorted_slices(
        spark.range(5000).withColumn("key", lit(1)), ["key", "id"], 500
    )
    sizes = [size for _, size in collect_rows(sliced_df.groupBy(SLICE).count())]
    assert len(sizes) == slice_count == 10 and max(sizes) < 1000


def test_weighted_percentiles(spark):
    rng = random.Random(2)
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    wide_values = rng.sample(range(-(10**6), 10**6), 300)
    values = {"wide": wide_values, "tight": range(9000, 9100), "two": [0, 1]}
    rows = [
        (key, v, 1 + v % 4 if key != "two" else 5)
        for key in values
        for v in values[key]
    ]
    expected = []
    for key in values:
        expanded = sorted(v for k, v, weight in rows if k == key for _ in range(weight))
        expected.append(
            (
                key,
                *[
                    expanded[-(-len(expanded) * p // 100) - 1]
                    for p in percentiles.values()
                ],
            )
        )
    weighted_df = make_df(spark, "key string, value bigint, weight bigint", rows)
    for df in (weighted_df, weighted_df.union(weighted_df)):
        bins = find_percentile_bins(build_histogram(df, "key"), "key", percentiles)
        assert_rows(compute_exact_percentiles(df, bins, "key", percentiles), expected)


def test_version_history_is_unchanged_when_hot_key_is_split(spark):
    rng = random.Random(3)
    rows = [
        change(
            n, rng.choice([1, 1, 2, n]), f"2024-01-0{rng.randint(1, 3)}", change_type
        )
        for n, change_type in enumerate(
            rng.choices(["upsert", "delete", "review"], [6, 3, 1], k=300)
        )
    ]
    changes_df = make_df(spark, "transaction_changes", rows + rows[:50])
    assert_rows(
        build_version_history(changes_df, rows_per_slice=20),
        collect_rows(build_version_history(changes_df)),
    )


def generate_random_graphs():
    """Generate graphs with cycles and undefined dependencies; the first two are the largest."""
    rng, dependencies = random.Random(4), {}
    for graph, size in enumerate([12, 12, *[5] * 20]):
        for n in range(size):
            acyclic_deps = [f"t{rng.randrange(n)}" for _ in range(min(n, 2))]
            random_node = f"t{rng.randrange(size)}"
            extra_deps = [
                name for name in ("unknown", random_node) if rng.random() < 0.15
            ]
            dependencies[graph, f"t{n}"] = {*acyclic_deps, *extra_deps}
    return dependencies


def make_dependencies_df(spark, dependencies):
    rows = [
        (*node, name) for node, names in dependencies.items() for name in [None, *names]
    ]
    return make_df(spark, "graph int, node string, needs string", rows)


def test_dependency_levels(spark):
    dependencies = generate_random_graphs()

    @cache
    def compute_level(graph, node, max_depth):
        if (graph, node) not in dependencies or not max_depth:
            return math.inf
        return max(
            (
                compute_level(graph, name, max_depth - 1) + 1
                for name in dependencies[graph, node]
            ),
            default=0,
        )

    @cache
    def reaches_undefined_node(graph, node, max_depth):
        if (graph, node) not in dependencies:
            return True
        return max_depth > 0 and any(
            reaches_undefined_node(graph, name, max_depth - 1)
            for name in dependencies[graph, node]
        )

    levels = {node: compute_level(*node, 20) for node in dependencies}
    expected = [
        (
            *node,
            len(names),
            None if math.isinf(levels[node]) else levels[node],
            reaches_undefined_node(*node, 20),
        )
        for node, names in dependencies.items()
    ]
    actual_df = graphs.compute_dependency_levels(
        make_dependencies_df(spark, dependencies), ["graph"]
    )
    assert_rows(actual_df, expected)


def test_nearest_starts(spark):
    dependencies = generate_random_graphs()
    traversals = {"a": ["t0"], "b": ["t2", "t1", "undefined"]}
    starts = [
        (graph, traversal, node)
        for graph in range(23)
        for traversal in traversals
        for node in traversals[traversal]
    ]
    nearest_starts = {start: (0, start[2]) for start in starts}
    for _ in range(12):
        for (graph, traversal, source), (distance, start) in list(
            nearest_starts.items()
        ):
            for node in [
                n
                for (g, n), names in dependencies.items()
                if g == graph and source in names
            ]:
                key = graph, traversal, node
                nearest_starts[key] = min(
                    nearest_starts.get(key, (99,)), (distance + 1, start)
                )
    starts_df = make_df(spark, "graph int, walk string, node string", starts)
    actual_df = graphs.find_nearest_starts(
        make_dependencies_df(spark, dependencies), starts_df, ["graph"]
    )
    assert_rows(
        actual_df, [(*key, *nearest) for key, nearest in nearest_starts.items()]
    )


def test_deep_dependency_chain_is_fully_traversed(spark):
    depth = 5000
    chain_df = make_dependencies_df(
        spark, {(0, f"t{n}"): {f"t{n - 1}"} if n else set() for n in range(depth)}
    )
    levels_df = graphs.compute_dependency_levels(chain_df, ["graph"])
    starts_df = make_df(spark, "graph int, node string", [(0, "t0")])
    reachable_df = graphs.find_nearest_starts(chain_df, starts_df, ["graph"])
    for actual_df in (
        levels_df.select("node", "level"),
        reachable_df.select("node", "distance"),
    ):
        assert_rows(actual_df, [(f"t{n}", n) for n in range(depth)])


def test_find_ancestors_handles_long_chains_and_cycles(spark):
    chain = [(n, n + 1) for n in range(20)]
    cycle = [(100 + n, 100 + (n + 1) % 5) for n in range(5)]
    expected = [
        (n, ancestor, ancestor - n) for n in range(20) for ancestor in range(n, 20)
    ]
    expected += [
        (100 + n, 100 + ancestor, (ancestor - n) % 5)
        for n in range(5)
        for ancestor in range(5)
    ]
    assert_rows(
        graphs.find_ancestors(make_df(spark, "node int, parent int", chain + cycle)),
        expected,
    )


def compute_quarter_shares(rows, weights):
    shares = Counter()
    for row, weight in zip(rows, weights):
        shares[row[6].year, (row[6].month - 1) // 3] += weight / sum(weights)
    return shares


def test_development_sample_is_representative_five_percent_of_each_region(
    spark, data_dir
):
    source = collect_rows(read_transactions(spark, data_dir))
    sample = collect_rows(development_sample(spark, data_dir))
    source_counts = Counter(row[2] for row in source)
    sample_counts = Counter(row[2] for row in sample)
    assert sample_counts == {
        region: math.ceil(count / 20) for region, count in source_counts.items()
    }
    assert all(
        row[-1] == source_counts[row[2]] / sample_counts[row[2]] for row in sample
    )
    assert Counter(repr(row[:-1]) for row in sample) <= Counter(map(repr, source))
    estimated_shares = compute_quarter_shares(sample, [row[-1] for row in sample])
    for quarter, share in compute_quarter_shares(source, [1] * len(source)).items():
        assert abs(estimated_shares[quarter] - share) <= 2 / math.sqrt(len(sample))


def get_sampled_ids(spark, rows, seed=1, fraction=0.1, **options):
    month = days.month_start(col("received_at"))
    sample_df = stratified_sample(
        make_transactions_df(spark, *rows), "region", month, fraction, seed, **options
    )
    return sorted(row[0] for row in collect_rows(sample_df))


@pytest.mark.parametrize("others_arrive", ["2023-01-01", "2024-03-05"])
def test_sample_is_deterministic_per_seed_and_includes_duplicates_proportionally(
    spark, others_arrive
):
    rows = [make_sale(id=n, received_at=at(others_arrive)) for n in range(2, 1002)] + [
        make_sale()
    ] * 1000
    sampled_ids = get_sampled_ids(spark, rows)
    assert len(sampled_ids) == 200 and 70 < sampled_ids.count(1) < 130
    assert get_sampled_ids(spark, rows, seed=2) != sampled_ids
    assert get_sampled_ids(spark, rows[::-1], rows_per_slice=64) == sampled_ids


def test_sampling_one_row_per_region_has_no_month_bias(spark):
    arrivals = [at("2024-01-01"), at("2024-02-01"), at("2024-02-02"), None]
    rows = [
        make_sale(id=n, region=f"r{n // 4}", received_at=arrivals[n % 4])
        for n in range(1600)
    ]
    position_counts = Counter(
        sampled_id % 4 for sampled_id in get_sampled_ids(spark, rows)
    )
    assert position_counts.total() == 400 and all(
        70 < position_counts[position] < 130 for position in range(4)
    )


def test_sample_with_fraction_one_returns_all_rows(spark):
    rows = [make_sale(id=n % 7) for n in range(50)]
    assert get_sampled_ids(spark, rows, fraction=1) == sorted(row["id"] for row in rows)
