"""Tests for valid JSON that Spark's parser rejects or parses lossily. All inputs are synthetic."""

from tests.support import assert_rows, at, write_tables
from tillroll.jobs import JOBS

DEEPLY_NESTED_JSON = "[" * 1100 + '"]"' + "]" * 1100
EXTRAS = {
    '"' + "x" * 21_000_000 + '"': "string",
    DEEPLY_NESTED_JSON: "array",
    "9" * 1200: "integer",
    "9" * 40: "integer",
    "10000000000000000000.0": "number",
    '{"a": 1, "a": 2}': "object",
}


def test_large_values_in_unknown_fields_do_not_drop_records(spark, tmp_path):
    payloads = [
        f'{{"id": {n}, "extra": {extra}}}'
        for n, extra in enumerate([*EXTRAS, DEEPLY_NESTED_JSON[1:]])
    ]
    lines = [
        (n, "till.json", n + 1, "json", 1, payload)
        for n, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, export_lines=lines)
    original_conf = spark.conf.getAll
    loaded_df = JOBS["ingest_json_exports"](spark, data_dir).select("status", "id")
    assert_rows(loaded_df, [*(("loaded", n) for n in range(6)), ("malformed", None)])
    assert JOBS["evolve_raw_schema"](spark, data_dir).count() == 6
    drift_df = JOBS["export_schema_drift"](spark, data_dir).filter(
        "field_name = 'extra'"
    )
    types = list(EXTRAS.values())
    assert_rows(
        drift_df.select("json_type", "line_count"),
        [(t, types.count(t)) for t in set(types)],
    )
    assert spark.conf.getAll == original_conf


def test_duplicate_json_keys_do_not_break_charts_or_reports(spark, tmp_path):
    chart_json = (
        '{"type": "bar", "title": "a", "title": "b", "xKey": "x", "series": [{"key": "y"}],'
        f' "data": [{{"x": {10**40}, "y": {10**40}}}]}}'
    )
    payloads = [
        (n, 1, "production", "v", at(f"2024-01-0{n}"), chart_json) for n in (1, 2)
    ]
    base_run = {
        "repo_id": 1,
        "execution_id": "e",
        "started_at": at("2024-01-01"),
        "status": "success",
    }
    count_fields = {"extract": "records_extracted", "transform": "records_input"}
    runs = [
        base_run
        | {
            "run_id": n,
            "task_name": task,
            "result_text": f'{{"a": 1, "a": 1, "{field}": 5}}',
        }
        for n, (task, field) in enumerate(count_fields.items())
    ]
    data_dir = write_tables(tmp_path, chart_payloads=payloads, task_runs=runs)

    def run_job(name, *columns):
        return JOBS[name](spark, data_dir).select(*columns)

    assert_rows(run_job("chart_spec_gaps", "publish_id"), [])
    assert_rows(run_job("publish_latest_charts", "publish_id"), [(2,)])
    assert_rows(run_job("published_chart_points", "x", "y"), [(str(10**40), 1e40)] * 2)
    assert_rows(run_job("parse_run_reports", "kind"), [("extract",), ("transform",)])
    assert_rows(run_job("reconcile_run_counts", "verdict"), [("match",)])
