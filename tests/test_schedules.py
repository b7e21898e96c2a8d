from datetime import date, timedelta

import pytest

from tests.support import assert_rows, at, make_df
from tillroll.monitoring.schedules import get_due_days, find_missed_days
from tillroll.monitoring.usage import aggregate_hourly_usage
from tillroll.session import temporary_settings

# Expected due days for each cron expression, from Monday 1 to Sunday 14 January 2024.
EXPECTED_DUE_DAYS = {
    " 0  6 * * * ": range(1, 15),
    "0 6 * * 0": [7, 14],
    "0 6 * * 6-7": [6, 7, 13, 14],
    "0 6 2-9/3,14 1 *": [2, 5, 8, 14],
    "0 6 3 * 1": [1, 3, 8],
    "0 6 */2 * 1": [1],
    f"0 6 */{10**30} * *": [1],
    "0 6 * 2-12 *": [],
    **dict.fromkeys(
        ["60 6 * * *", "0 6 0 * *", "0 6 * * 5-1", "*/0 6 * * *", "0 6/2 * * *"], []
    ),
    **dict.fromkeys(["0 6 * *", "0 6 * * * *", "0, 6 * * *", "daily", "", None], []),
}


def test_due_days_match_cron_expression(spark):
    rows = [
        (n, n, "job", date(2024, 1, 1), cron)
        for n, cron in enumerate(EXPECTED_DUE_DAYS)
    ]
    result_df = get_due_days(make_df(spark, "job_schedules", rows), date(2024, 1, 15))
    expected = [
        (cron, date(2024, 1, day))
        for cron, days in EXPECTED_DUE_DAYS.items()
        for day in days
    ]
    assert_rows(result_df.select("schedule", "day"), expected)


def test_missed_days_use_latest_schedule_edit_and_only_production_executions(spark):
    daily_cron = "0 6 * * *"
    edits = [
        (1, 1, daily_cron),
        (2, 3, daily_cron),
        (3, 3, None),
        (4, 5, daily_cron),
        (5, 9, daily_cron),
    ]
    schedules = [(n, 1, "job", date(2024, 1, day), cron) for n, day, cron in edits]
    starts = [
        ("job", "production", 1),
        ("job", "development", 2),
        ("JOB", "production", 5),
    ]
    executions = [
        (day, 1, name, environment, "manual", at(f"2024-01-0{day} 23:59"), "failed")
        for name, environment, day in starts
    ]
    input_dfs = make_df(spark, "job_schedules", schedules), make_df(
        spark, "job_executions", executions
    )
    missed_df = find_missed_days(*input_dfs, date(2024, 1, 6)).select("missed_day")
    assert_rows(missed_df, [(date(2024, 1, 2),), (date(2024, 1, 5),)])


def start(day, job_name="job", repo_id=1):
    return (
        1,
        repo_id,
        job_name,
        "production",
        "schedule",
        day and at(f"{day} 06:00"),
        "success",
    )


# In America/Asuncion, a DST transition skipped midnight on 1 October 2023.
@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion"])
def test_finds_missed_days_across_schedule_edits_and_month_boundaries(spark, zone):
    old_cron = "0 6 * * *"
    new_cron = "0 7 * * *"
    edited_on = date(2024, 2, 10)
    schedules = [
        (1, 1, "job", date(2023, 10, 30), old_cron),
        (2, 1, "job", edited_on, new_cron),
    ]
    days = [date(2023, 10, 30) + timedelta(n) for n in range(154)]
    gaps = [day for day in days if day.month == 12 or day.day in (1, 9, 10, 29, 31)]
    executions = [start(day) for day in days if day not in gaps] * 2 + [
        start(date(2022, 12, 5))
    ]
    input_dfs = make_df(spark, "job_schedules", schedules), make_df(
        spark, "job_executions", executions
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        missed_df = find_missed_days(*input_dfs, days[-1] + timedelta(1))
        assert_rows(
            missed_df,
            [
                (1, "job", day, old_cron if day < edited_on else new_cron)
                for day in gaps
            ],
        )


def test_null_keys_match_no_execution_and_duplicate_edits_count_once(spark):
    daily_cron, day = "0 6 * * *", date(2024, 1, 31)
    job_keys = [(1, "job"), (1, None), (None, "job")]
    schedules = [(n, *key, day, daily_cron) for n, key in enumerate(job_keys)] * 2
    schedules.append((9, 2, "job", None, daily_cron))
    executions = [start(None), start(day, job_name=None), start(day, repo_id=None)]
    input_dfs = make_df(spark, "job_schedules", schedules), make_df(
        spark, "job_executions", executions
    )
    assert_rows(
        find_missed_days(*input_dfs, date(2024, 2, 1)),
        [(*key, day, daily_cron) for key in job_keys],
    )


def test_runs_are_split_by_hour_and_adjacent_runs_do_not_overlap(spark):
    def make_run(run_id, start_time, end_time, cost):
        times = {
            "started_at": at(f"2024-03-10 {start_time}"),
            "finished_at": at(f"2024-03-10 {end_time}"),
        }
        return {"run_id": run_id, "cost_usd": cost, **times}

    runs = [make_run(1, "01:30", "03:00", 3.0)] * 2 + [
        make_run(4, "02:00", "02:00", 9.0)
    ]
    runs += [
        make_run(2, "02:00", "02:10", float("nan")),
        make_run(3, "02:10", "02:20", 0.5),
    ]
    assert_rows(
        aggregate_hourly_usage(make_df(spark, "task_runs", runs)),
        [
            ("development", at("2024-03-10 01:00"), 1, 1, 1800.0, 1.0),
            ("development", at("2024-03-10 02:00"), 3, 2, 4800.0, 2.5),
        ],
    )
