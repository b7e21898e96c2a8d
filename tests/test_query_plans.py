"""Test the physical plan properties that jobs rely on at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sqrt, when

from tests.support import make_arrow_table, at, collect_rows, make_sale, write_tables
from tillroll.analytics.daily import rolling_region_revenue
from tillroll.jobs import JOBS
from tillroll.operators.changes import mark_changed
from tillroll.operators.summary import summarize
from tillroll.plans.backfill import run_backfill
from tillroll.plans.extract import read_arrivals
from tillroll.sources.tables import read_transactions
from tillroll.storage.scratch import materialize
from tillroll.streaming.corrections import (
    as_corrections,
    as_deliveries,
    match_corrections,
)


@pytest.fixture
def session(spark):
    """Return a session that plans small tables like large ones and prints untruncated plans."""
    new_session = spark.newSession()
    settings = {
        "maxMetadataStringLength": "10000",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        new_session.conf.set(f"spark.sql.{name}", value)
    return new_session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(session):
    """Return a skewed DataFrame of deliveries and a few changes, nearly all with the same id."""
    row_id = col("id")
    timestamp = lit("2024-03-05").cast("timestamp_ntz")
    return session.range(20_000, numPartitions=8).select(
        when(row_id % 50 == 0, row_id).otherwise(1).alias("id"),
        when(row_id % 1000 < 2, row_id).alias("change_id"),
        lit("upsert").alias("change_type"),
        lit("north").alias("region"),
        sqrt(row_id).alias("revenue"),
        timestamp.alias("received_at"),
        timestamp.alias("changed_at"),
    )


def test_summary_prunes_columns_and_partially_aggregates_before_single_shuffle(
    session, plan_of, generated_dir
):
    plan = plan_of(summarize(read_transactions(session, generated_dir)))
    assert (
        "ReadSchema: struct<region:string,category:string,orders:bigint,revenue:double>"
        in plan
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


def write_with_corrupt_row_group(table, path):
    """Write the table as two Parquet row groups and corrupt a column chunk in the first."""
    pq.write_table(table, path, row_group_size=len(table) // 2)
    column_chunk = pq.read_metadata(path).row_group(0).column(table.num_columns - 2)
    with path.open("r+b") as file:
        file.seek(column_chunk.dictionary_page_offset)
        file.write(b"\xff" * column_chunk.total_compressed_size)


@pytest.mark.parametrize("unit", ["us", "ms"])
def test_daily_load_prunes_row_groups_for_other_days(spark, tmp_path, unit):
    timestamps = ["2024-03-01", "2024-03-04 23:59:59", "2024-03-05", "2024-03-06"]
    table = make_arrow_table(
        "raw_transactions", [make_sale(received_at=at(ts)) for ts in timestamps]
    )
    cast_table = table.set_column(
        6, "received_at", table["received_at"].cast(f"timestamp[{unit}]")
    )
    write_with_corrupt_row_group(cast_table, tmp_path / "raw_transactions.parquet")
    arrivals_df = read_arrivals(spark, str(tmp_path), at("2024-03-06 02:00"))
    assert [row[-1] for row in collect_rows(arrivals_df)] == [at("2024-03-05")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_arrivals(spark, str(tmp_path), at("2024-03-05 02:00")).collect()


def test_read_arrivals_supports_window_at_unix_epoch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_transactions=[make_sale(received_at=at("1970-01-01")), make_sale()],
    )
    assert read_arrivals(spark, data_dir, at("1970-01-02")).count() == 1


def test_read_arrivals_supports_legacy_int96_timestamps(spark, tmp_path):
    table = make_arrow_table(
        "raw_transactions", [make_sale(), make_sale(received_at=at("2024-03-06"))]
    )
    path = tmp_path / "raw_transactions.parquet"
    pq.write_table(table, path, use_deprecated_int96_timestamps=True)
    arrivals_df = read_arrivals(spark, str(tmp_path), at("2024-03-06 02:00"))
    assert [row[-1] for row in collect_rows(arrivals_df)] == [at("2024-03-05 12:00")]


def test_int64_row_groups_are_pruned_when_mixed_with_int96_files(spark, tmp_path):
    table_dir = tmp_path / "two kinds" / "raw_transactions.parquet"
    table_dir.mkdir(parents=True)
    timestamps = ["2024-03-01", "2024-03-02", "2024-03-05", "2024-03-06"]
    table = make_arrow_table(
        "raw_transactions", [make_sale(received_at=at(ts)) for ts in timestamps]
    )
    for name in "ac":
        write_with_corrupt_row_group(table, table_dir / f"{name}[1].parquet")
    pq.write_table(table, table_dir / "b.parquet", use_deprecated_int96_timestamps=True)
    arrivals_df = read_arrivals(spark, str(table_dir.parent), at("2024-03-06 02:00"))
    assert [row[-1] for row in collect_rows(arrivals_df)] == [at("2024-03-05")] * 3


def test_backfill_step_prunes_row_groups_for_other_days(spark, warehouse, tmp_path):
    dates = ["03/05/2024", "2024-03-06", "n/a", "03/05/2024", "2024-03-05", "n/a"]
    table = make_arrow_table(
        "raw_transactions", [make_sale(date=date_str) for date_str in dates]
    )
    write_with_corrupt_row_group(table, tmp_path / "raw_transactions.parquet")
    report = run_backfill(
        warehouse, read_transactions(spark, str(tmp_path)), steps=2, stop_after=1
    )
    assert (report["records_output"], report["steps_left"]) == (1, 1)


def test_validation_filters_are_pushed_down_to_scan(session, plan_of, generated_dir):
    plan = plan_of(rolling_region_revenue(session, generated_dir))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThan(orders,0)" in pushed_filters
        and "LessThan(revenue," in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    ["missed_scheduled_runs", "revenue_trend_fit", "revenue_reconciliation"],
)
def test_report_avoids_python_udfs_and_single_partition_stages(
    session, plan_of, generated_dir, name
):
    plan = plan_of(JOBS[name](session, generated_dir))
    # Allow collecting Bloom filter words into a single partition, since their count is bounded.
    plan = re.sub(r"SinglePartition.*\n.*collect_list\(struct\(word", "", plan)
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop|Broadcast", plan)


def test_json_is_parsed_once_with_python_udf_only_as_fallback(
    session, plan_of, generated_dir
):
    plan = plan_of(JOBS["chart_spec_gaps"](session, generated_dir))
    assert not re.search("Exchange|Cartesian|NestedLoop", plan)
    (python_node,) = re.findall(".*Python.*", plan)
    assert "ArrowEvalPython [parse_texts(CASE WHEN NOT" in python_node
    assert plan.count("parseJson") == 1


def test_merge_shuffles_target_at_most_once(session, plan_of, generated_dir):
    plan = plan_of(
        mark_changed(read_transactions(session, generated_dir), session.range(5), 5)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(id", plan)) == 2
    assert (
        len(re.findall(r"Exchange hashpartitioning\(id.*\n.*Filter.*[sS]ubquery", plan))
        == 1
    )


def test_merge_uses_skew_join_for_hot_key(plan_of, lopsided):
    merged_df = mark_changed(
        lopsided, materialize(lopsided.sparkSession.range(1, 9)), 8
    )
    merged_df.collect()
    assert "skew=true" in plan_of(merged_df)


def test_match_corrections_uses_skew_join_for_hot_key(plan_of, lopsided):
    corrections_df = as_corrections(lopsided.filter(col("change_id") < 2))
    matches_df = match_corrections(as_deliveries(lopsided), corrections_df)
    matches_df.collect()
    assert "skew=true" in plan_of(matches_df)
