"""Check task and driver memory requirements using the Spark event log."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import documents, generate_text
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_df,
    make_sale,
    write_tables,
)
from tillroll.jobs import JOBS
from tillroll.llm.suffix_dedup import remove_repeated_bytes
from tillroll.operators import graphs
from tillroll.session import small_tasks
from tillroll.sources.tables import read_transactions, stream_table
from tillroll.streaming import ingest

LARGE_ROW_COUNT = 4000


@pytest.fixture
def events_of(spark, tmp_path_factory):
    """Return a function that runs a callable and returns the Spark events logged while it ran."""
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def capture_events(action):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in (log_dir / "work").read_bytes().splitlines()
        ]

    return capture_events


def get_task_metrics(events):
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


@pytest.fixture
def busy_session(spark):
    """Return a session that uses full-size partitions, as when input is large for the core count."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "1")
    new_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    return new_session


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Write a 40 MB feed with unique ids and unique, randomly generated categories."""
    data_dir = tmp_path_factory.mktemp("bulky")
    rng = random.Random(3)
    write_tables(data_dir)
    rows = [
        make_sale(id=n, category=rng.randbytes(5000).hex())
        for n in range(LARGE_ROW_COUNT)
    ]
    path = data_dir / "raw_transactions.parquet"
    pq.write_table(
        make_arrow_table("raw_transactions", rows), path, 100, compression="none"
    )
    return str(data_dir)


def test_split_write_does_not_buffer_rows(spark, warehouse, events_of):
    df = spark.range(100, numPartitions=1)
    tables = {"sales.even": ["id"], "sales.odd": ["id"]}
    target = when(col("id") % 2 == 0, "sales.even").otherwise("sales.odd")
    tasks = get_task_metrics(
        events_of(lambda: warehouse.replace_split(df, target, tables))
    )
    assert max(task["Peak Execution Memory"] for task in tasks) == 0
    for remainder, name in enumerate(tables):
        assert_rows(warehouse.read(name), [(n,) for n in range(remainder, 100, 2)])


def test_small_tasks_scales_partitions_with_input_and_respects_lower_size_limit(
    busy_session, bulky_dir
):
    conf = busy_session.conf
    conf.set("spark.sql.files.maxPartitionBytes", "2048KB")
    original_conf = conf.getAll
    with small_tasks(read_transactions(busy_session, bulky_dir)):
        assert conf.get("spark.sql.shuffle.partitions") == "20"
    assert conf.getAll == original_conf


def test_graph_traversal_avoids_broadcast_joins(spark, events_of):
    dependencies = {"a": "", "b": "a", "c": "b", "d": "ac", "e": "x"}
    rows = [
        (0, node, name)
        for node, names in dependencies.items()
        for name in [None, *names]
    ]
    dependencies_df = make_df(spark, "graph int, node string, needs string", rows)
    starts_df = make_df(spark, "graph int, node string", [(0, "a")])

    def traverse_graph():
        levels_df = graphs.compute_dependency_levels(dependencies_df, ["graph"]).select(
            "node", "level"
        )
        assert_rows(levels_df, zip("abcde", [0, 1, 2, 3, None]))
        reachable_df = graphs.find_nearest_starts(
            dependencies_df, starts_df, ["graph"]
        ).select("node", "distance")
        assert_rows(reachable_df, zip("abcd", [0, 1, 2, 1]))

    plans = [
        event.get("physicalPlanDescription", "") for event in events_of(traverse_graph)
    ]
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_column_profile_distributes_shuffle_across_tasks(
    busy_session, bulky_dir, events_of
):
    def run_profile():
        actual = JOBS["raw_column_profile"](busy_session, bulky_dir).collect()
        assert (
            sorted(row.distinct_count for row in actual)
            == [1] * 4 + [LARGE_ROW_COUNT] * 2
        )

    tasks = get_task_metrics(events_of(run_profile))
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert (
        max(records_written) < sum(records_written) / 2
        and max(records_read) < sum(records_read) / 4
    )


def test_streaming_ingest_does_not_buffer_rows(spark, warehouse, tmp_path, events_of):
    rows = [make_sale(id=n, orders=n % 2) for n in range(6)]
    data_dir = write_tables(tmp_path / "landing", raw_transactions=rows)
    stream_df = stream_table(spark, data_dir, "raw_transactions")
    tasks = get_task_metrics(
        events_of(lambda: ingest.start_ingest(warehouse, stream_df).awaitTermination())
    )
    assert max(task["Peak Execution Memory"] for task in tasks) == 0
    assert_rows(
        warehouse.read(ingest.LIVE_TRANSACTIONS).select("id"), [(1,), (3,), (5,)]
    )
    assert_rows(warehouse.read(ingest.LIVE_QUARANTINE).select("id"), [(0,), (2,), (4,)])


def test_missed_run_detection_does_not_shuffle_one_row_per_day(
    spark, tmp_path, events_of
):
    jobs = range(10)
    days = [datetime(2024, 1, 1, 6) + timedelta(n) for n in range(365)]
    schedules = [(job, job, "job", date(2024, 1, 1), "0 6 * * *") for job in jobs]
    executions = [
        (0, job, "job", "production", None, day, None) for job in jobs for day in days
    ]
    data_dir = write_tables(
        tmp_path, job_schedules=schedules, job_executions=executions
    )
    missed_df = JOBS["missed_scheduled_runs"](spark, data_dir).select(
        "repo_id", "missed_day"
    )
    expected = [(job, date(2024, 12, 31)) for job in jobs]
    tasks = get_task_metrics(events_of(lambda: assert_rows(missed_df, expected)))
    records_written = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert records_written < len(executions) / 10


def test_repeated_passage_anchors_are_combined_before_shuffle(spark, events_of):
    passage = generate_text(1, 300)
    doc_ids = range(200)
    docs_df = documents(spark, [(n, passage) for n in doc_ids], 1)
    passage_bytes = len(passage.encode())

    def deduplicate():
        actual_df = remove_repeated_bytes(docs_df).select("doc_id", "n_removed")
        assert_rows(actual_df, [(n, passage_bytes if n else 0) for n in doc_ids])

    events = events_of(deduplicate)
    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    anchor_stage_id = min(
        stage["Stage ID"] for stage in stages if "MapInArrow" in str(stage)
    )
    (task,) = get_task_metrics(
        event for event in events if event.get("Stage ID") == anchor_stage_id
    )
    assert (
        0
        < task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        < len(doc_ids) * passage_bytes / 20
    )
