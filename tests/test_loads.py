import csv
import io
import random
from datetime import date

import pytest

from tests.support import (
    assert_rows,
    at,
    change,
    make_transactions_df,
    make_df,
    collect_rows,
    make_sale,
)
from tillroll.functions import money
from tillroll.operators.validation import valid_sales
from tillroll.plans import (
    archive,
    backfill,
    corrections,
    ingest,
    restatement,
    validation,
)
from tillroll.plans.extract import run_incremental
from tillroll.storage import files
from tillroll.storage.warehouse import Warehouse


def make_changes_df(spark, *rows):
    return make_df(spark, "transaction_changes", rows)


def make_csv_lines_df(spark, lines):
    rows = [(n, "till.csv", n + 1, "csv", 1, line) for n, line in enumerate(lines)]
    return make_df(spark, "export_lines", rows)


def test_cleaning_normalizes_accepted_rows_and_quarantines_rejected_rows_unchanged(
    spark, warehouse
):
    rows = make_sale(region=" North ", date=" 2024-03-05"), make_sale(
        region="EAST", category=" "
    )
    report = validation.run_clean_transform(
        warehouse, make_transactions_df(spark, *rows)
    )
    assert [
        report[f"records_{name}"] for name in ("input", "accepted", "rejected")
    ] == [2, 1, 1]
    clean_table = validation.CLEAN_TRANSACTIONS
    quarantine_table = validation.CLEANING_QUARANTINE
    assert_rows(
        warehouse.read(clean_table), [(1, "2024-03-05", "north", "tea", 1, 10.0)]
    )
    rejected_row = (1, "2024-03-05", "EAST", " ", 1, 10.0, "category_null")
    assert_rows(warehouse.read(quarantine_table), [rejected_row])


def test_batch_is_quarantined_when_over_ten_percent_invalid(spark, warehouse):
    passing_batch = [make_sale()] * 9 + [make_sale(orders=0)]
    failing_batch = [
        row | {"received_at": at("2024-03-06")} for row in passing_batch[1:]
    ]
    validation.run_gated_load(
        warehouse, make_transactions_df(spark, *passing_batch, *failing_batch)
    )
    published_df = warehouse.read(validation.PUBLISHED_TRANSACTIONS)
    assert_rows(published_df.groupBy("batch_day").count(), [(date(2024, 3, 5), 9)])
    reason_counts_df = (
        warehouse.read(validation.DELIVERY_QUARANTINE).groupBy("reason").count()
    )
    assert_rows(reason_counts_df, [("orders_not_positive", 2), ("batch_held", 8)])


def test_malformed_lines_are_quarantined_with_source_location_and_text(
    spark, warehouse
):
    # The first line is intentionally truncated.
    report = ingest.run_export_load(
        warehouse, make_csv_lines_df(spark, ['1,"x', "2,d,r,c,3,4"]), "csv"
    )
    assert (report["records_extracted"], report["lines_malformed"]) == (1, 1)
    assert_rows(spark.table("sales.csv_quarantine"), [(0, "till.csv", 1, '1,"x')])


@pytest.mark.parametrize("same_application", [True, False])
def test_archiving_resumes_after_interruption_and_deletes_only_its_own_files(
    spark, warehouse, same_application
):
    arrivals = ["2024-01-31", "2024-02-01", "2024-02-02", "2024-02-02", "2024-02-03"]
    archive.store_daily_loads(
        warehouse,
        make_transactions_df(spark, *[make_sale(received_at=at(t)) for t in arrivals]),
    )
    loaded_files = sorted(warehouse.read(archive.DAILY_TRANSACTIONS).inputFiles())
    archiving_warehouse = (
        warehouse if same_application else Warehouse(spark, warehouse.root)
    )
    archive.run_archiving(
        archiving_warehouse, date(2024, 2, 3), keep_days=1, stop_midway=True
    )
    for _ in range(2):
        report = archive.run_archiving(
            archiving_warehouse, date(2024, 2, 4), keep_days=1
        )
        tier_counts_df = (
            archive.compute_tier_totals(archiving_warehouse)
            .groupBy("tier")
            .sum("row_count")
        )
        assert_rows(tier_counts_df, [("archive", 4), ("live", 1)])
    assert spark.table(archive.DAILY_TRANSACTIONS).count() == 1
    remaining_files = [path for path in loaded_files if files.exists(spark, path)]
    assert remaining_files == (loaded_files[-1:] if same_application else loaded_files)
    assert len(report["expired_locations"]) == (0 if same_application else 3)
    with pytest.raises(ValueError, match="no longer keeps"):
        run_incremental(
            archiving_warehouse, make_transactions_df(spark), at("2024-02-02")
        )


def make_daily_sales_df(spark, orders):
    dates = [f"2024-03-0{day}" for day in range(1, 7)]
    return make_transactions_df(
        spark,
        *[make_sale(date=date_str, orders=orders) for date_str in [*dates, "n/a"]],
    )


def stored_orders(warehouse):
    summary_df = warehouse.read(backfill.DAILY_SUMMARY).select(
        "sale_date", "total_orders"
    )
    return [orders for _, orders in sorted(collect_rows(summary_df))]


def test_backfill_skips_completed_days(spark, warehouse):
    report = backfill.run_backfill(
        warehouse, make_daily_sales_df(spark, 1), steps=3, stop_after=1
    )
    assert (report["steps_done"], report["steps_left"]) == (1, 2)
    backfill.run_backfill(
        warehouse, make_daily_sales_df(spark, 2), date(2024, 3, 4), date(2024, 3, 5)
    )
    backfill.run_backfill(warehouse, make_daily_sales_df(spark, 3))
    backfill.run_backfill(warehouse, make_daily_sales_df(spark, 4))
    assert stored_orders(warehouse) == [1, 1, 3, 2, 2, 3]
    assert_rows(
        warehouse.read(backfill.UNDATED_TRANSACTIONS).select("date"), [("n/a",)]
    )


def test_backfill_failure_before_checkpoint_creates_no_duplicates_on_retry(
    spark, warehouse, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "upsert", failing_upsert)
        backfill.run_backfill(warehouse, make_daily_sales_df(spark, 1), steps=2)
    backfill.run_backfill(warehouse, make_daily_sales_df(spark, 1))
    assert stored_orders(warehouse) == [1] * 6


def test_merge_reports_id_counts_and_is_idempotent(spark, warehouse):
    transactions_df = make_transactions_df(
        spark, *[make_sale(id=n) for n in (1, 1, 2, 2, 3, None)]
    )
    warehouse.replace(
        corrections.CORRECTED_TRANSACTIONS, transactions_df.drop("received_at")
    )
    change_types = {1: "upsert", 2: "delete", 4: "upsert", 5: "delete"}
    changes_df = make_changes_df(
        spark,
        *[
            change(n, n, "2024-04-01", change_type)
            for n, change_type in change_types.items()
        ],
    )
    report = corrections.run_merge(warehouse, changes_df)
    assert [report[f"ids_{name}"] for name in ("updated", "inserted", "deleted")] == [
        1,
        1,
        1,
    ]
    merged_rows = collect_rows(warehouse.read(corrections.CORRECTED_TRANSACTIONS))
    origin_by_id = {row[0]: row[-1] for row in merged_rows}
    assert origin_by_id == {1: "updated", 3: "kept", 4: "inserted", None: "kept"}
    corrections.run_merge(warehouse, changes_df)
    assert_rows(warehouse.read(corrections.CORRECTED_TRANSACTIONS), merged_rows)


def test_refresh_applies_new_changes_and_is_idempotent(spark, warehouse):
    transactions_df = make_transactions_df(
        spark, make_sale(id=1), make_sale(id=2), make_sale(id=3, region="calm")
    )
    change_log = [
        change(1, 1, "2024-04-01", region="east"),
        change(2, 1, "2024-04-02", region="west"),
    ]
    corrections.store_uncorrected_summary(warehouse, transactions_df)
    for log_snapshot in (change_log[:1], change_log, change_log):
        corrections.run_refresh(
            warehouse, transactions_df, make_changes_df(spark, *log_snapshot)
        )
    revenue_deltas = {"north": -10.0, "west": 10.0, "calm": 0.0}
    assert_rows(
        money.cast_decimals_to_double(warehouse.read(corrections.CORRECTED_SUMMARY)),
        [
            (region, "tea", 1, 1, 10.0, 10.0, delta)
            for region, delta in revenue_deltas.items()
        ],
    )


def test_restatement_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    on_time = at("2024-03-06 01:59:59")
    late = at("2024-03-06 02:00")
    arrivals = [("both", on_time), ("both", late), ("early", on_time), ("late", late)]
    transactions_df = make_transactions_df(
        spark,
        *[
            make_sale(region=region, received_at=timestamp)
            for region, timestamp in arrivals
        ],
    )
    totals_df = restatement.compute_reported_and_restated_totals(
        valid_sales(transactions_df)
    )

    def read_region_orders(table=restatement.DAILY_REGION_TOTALS):
        return warehouse.read(table).select("region", "orders")

    restatement.store_first_report(warehouse, totals_df)
    assert_rows(
        read_region_orders(restatement.FIRST_REPORTED_TOTALS),
        [("both", 1), ("early", 1)],
    )
    for _ in range(2):
        restatement.run_restatement(warehouse, totals_df)
        assert_rows(read_region_orders(), [("both", 2), ("early", 1), ("late", 1)])
