"""Check that streams match batch results on out-of-order micro-batches, even after a crash."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import TABLES
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    change,
    make_df,
    make_sale,
)
from tillroll.definitions import load_sql_definition
from tillroll.functions import money
from tillroll.sources.tables import stream_table
from tillroll.storage import documents, files
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import corrections, ingest, runner, sessions, totals
from tillroll.streaming.state import ID_RANGE, RangePartitionedTable

FEED = "raw_transactions"
CHANGES = "transaction_changes"
NUM_BATCHES = 3


def write_landing_batch(
    landing_dir: Path, table: str, batch_index: int, rows: list[dict]
) -> None:
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{batch_index}.parquet")


@pytest.fixture
def run_roughly(spark, warehouse, tmp_path, monkeypatch):
    """Run a stream once per input batch, failing the second run after its sink has written."""
    original_start = runner.start

    def start_with_failing_sink(warehouse, name, stream_df, sink, *options):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise OSError("made-up failure")

        return original_start(warehouse, name, stream_df, write_then_fail, *options)

    def run(start, *tables, **options):
        def process_available():
            sources = [stream_table(spark, str(tmp_path), table) for table in tables]
            start(
                Warehouse(spark, warehouse.root), *sources, **options
            ).awaitTermination()

        for batch_index in range(NUM_BATCHES):
            for table in tables:
                shuffled_rows = random.Random(5).sample(
                    TABLES[table], len(TABLES[table])
                )
                write_landing_batch(
                    tmp_path,
                    table,
                    batch_index,
                    shuffled_rows[batch_index::NUM_BATCHES],
                )
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(runner, "start", start_with_failing_sink)
                    with pytest.raises(
                        StreamingQueryException, match="made-up failure"
                    ):
                        process_available()
            else:
                process_available()

    return run


@pytest.fixture
def assert_equals_batch(awkward_dir):
    def check(result_df, name):
        actual_df = money.cast_decimals_to_double(
            result_df.drop(runner.BATCH_ID, ID_RANGE)
        )
        assert_matches_sql(actual_df, load_sql_definition(name), awkward_dir)

    return check


def test_ingest_matches_batch(warehouse, run_roughly, assert_equals_batch):
    run_roughly(ingest.start_ingest, FEED)
    valid_df, quarantine_df = map(
        warehouse.read, (ingest.LIVE_TRANSACTIONS, ingest.LIVE_QUARANTINE)
    )
    assert_equals_batch(valid_df, "stream_ingest_transactions")
    assert valid_df.count() + quarantine_df.filter("reason IS NOT NULL").count() == len(
        TABLES[FEED]
    )


def test_deduplication_matches_batch(warehouse, run_roughly, assert_equals_batch):
    run_roughly(ingest.start_dropping_repeats, FEED, ids_per_range=16)
    assert_equals_batch(warehouse.read(ingest.FIRST_SEEN), "stream_drop_repeats")


def test_hourly_intake_matches_batch(warehouse, run_roughly, assert_equals_batch):
    run_roughly(totals.start_hourly_intake, FEED)
    assert_equals_batch(warehouse.read(totals.HOURLY_INTAKE), "stream_hourly_intake")


def test_feed_sessions_match_batch(warehouse, run_roughly, assert_equals_batch):
    run_roughly(sessions.start_feed_sessions, FEED)
    assert_equals_batch(
        sessions.read_merged_sessions(warehouse), "stream_feed_sessions"
    )


def test_live_dashboard_matches_batch(warehouse, run_roughly, assert_equals_batch):
    run_roughly(totals.start_live_dashboard, FEED)
    assert_equals_batch(
        totals.read_live_dashboard_rows(warehouse), "stream_live_dashboard"
    )


@pytest.mark.parametrize("ids_per_range", [2, 100])
def test_applied_corrections_match_batch(
    spark, run_roughly, assert_equals_batch, ids_per_range
):
    run_roughly(
        corrections.start_applying_corrections, CHANGES, ids_per_range=ids_per_range
    )
    assert_equals_batch(
        spark.table(corrections.CORRECTION_STATE), "stream_apply_corrections"
    )


def test_correction_join_matches_batch(warehouse, run_roughly, assert_equals_batch):
    run_roughly(corrections.start_matching_corrections, FEED, CHANGES, ids_per_range=16)
    assert_equals_batch(
        warehouse.read(corrections.CORRECTION_MATCHES), "stream_match_corrections"
    )


@pytest.mark.parametrize(
    "start, tables, options",
    [
        (ingest.start_dropping_repeats, [FEED], {"ids_per_range": 1}),
        (sessions.start_feed_sessions, [FEED], {}),
        (corrections.start_applying_corrections, [CHANGES], {"ids_per_range": 1}),
        (corrections.start_matching_corrections, [FEED, CHANGES], {"ids_per_range": 1}),
    ],
)
def test_late_row_does_not_scan_intermediate_partitions(
    spark, warehouse, tmp_path, start, tables, options
):
    def process_batch(batch_index, months):
        dates = {month: f"2024-0{month}-05" for month in months}
        write_landing_batch(
            tmp_path,
            FEED,
            batch_index,
            [make_sale(id=n, received_at=at(t)) for n, t in dates.items()],
        )
        write_landing_batch(
            tmp_path, CHANGES, batch_index, [change(n, n, t) for n, t in dates.items()]
        )
        sources = [stream_table(spark, str(tmp_path), table) for table in tables]
        start(warehouse, *sources, **options).awaitTermination()

    process_batch(0, [1, 2, 3])
    patterns = [f"{ID_RANGE}=[23]/part-*", "month=2024-0[23]-01/part-*"]
    intermediate_files = [
        path for pattern in patterns for path in tmp_path.rglob(pattern)
    ]
    assert len(intermediate_files) == 2
    # Corrupt these files so that the query fails unless their partitions are pruned.
    for path in intermediate_files:
        path.write_bytes(b"damaged")
    process_batch(1, [1, 4])
    assert all(path.read_bytes() == b"damaged" for path in intermediate_files)


def test_state_is_recovered_after_crash_and_compacted(spark, warehouse, monkeypatch):
    table = RangePartitionedTable(warehouse, "sales.state", ID_RANGE, compact_every=3)
    original_take_partitions = warehouse.take_partitions

    def take_partitions_then_fail(*args):
        original_take_partitions(*args)
        raise OSError("made-up failure")

    for batch_id, file_count in enumerate([1, 2, 1]):
        batch_df = make_df(spark, f"n int, {ID_RANGE} int", [(batch_id, 0)])
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(warehouse, "take_partitions", take_partitions_then_fail)
            table.extend(batch_df, batch_id, lambda _: batch_df)
        table.extend(batch_df, batch_id, lambda _: batch_df)
        assert_rows(spark.table("sales.state"), [(n, 0) for n in range(batch_id + 1)])
        assert len(warehouse.read("sales.state").inputFiles()) == file_count


def test_live_dashboard_includes_late_data_without_regressing_latest_day(
    spark, warehouse, tmp_path
):
    write_landing_batch(tmp_path, FEED, 0, [])
    stream_df = stream_table(spark, str(tmp_path), FEED)
    original_conf = spark.conf.getAll
    query = totals.start_live_dashboard(warehouse, stream_df, "1 second")
    published_rows = []
    try:
        for batch_index, day in enumerate(["2024-03-05", "2024-03-01"], start=1):
            write_landing_batch(
                tmp_path / "staged", FEED, batch_index, [make_sale(date=day)]
            )
            relative_path = f"{FEED}.parquet/{batch_index}.parquet"
            (tmp_path / "staged" / relative_path).rename(tmp_path / relative_path)
            query.processAllAvailable()
            text = files.read_text(
                spark, documents.document_path(warehouse, totals.LIVE_DASHBOARD)
            )
            (table,) = json.loads(text)["charts"]
            published_rows += [
                (row["latest_day"], row["month_revenue"]) for row in table["data"]
            ]
    finally:
        query.stop()
    assert published_rows == [("2024-03-05", 10), ("2024-03-05", 20)]
    assert spark.conf.getAll == original_conf
