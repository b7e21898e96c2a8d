import json

import pytest

from tests.support import make_sale, write_tables
from tillroll import cli
from tillroll.jobs import JOBS

SALES = [
    make_sale(),
    make_sale(orders=3),
    make_sale(category="jam"),
    make_sale(region="south"),
    make_sale(region=None),
]


@pytest.fixture
def tillroll(spark, tmp_path, capsys):
    """Provide a CLI runner that defaults to production and returns the parsed JSON output."""
    data_dir = write_tables(tmp_path / "data", raw_transactions=SALES)
    timezone_key = "spark.sql.session.timeZone"
    common_args = [
        "--warehouse",
        str(tmp_path),
        "--conf",
        f"{timezone_key}={spark.conf.get(timezone_key)}",
    ]

    def run_cli(*command, env="production"):
        data_args = (
            []
            if command[0] in ("sql", "task", "archive", "document")
            else ["--data", data_dir]
        )
        cli.main([*command, *data_args, *common_args, "--env", env])
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.mark.parametrize(
    "command, expected",
    [
        (
            ["daily", "--only", "extract"],
            {"extract": "success", "transform": "skipped"},
        ),
        (["incremental", "--as-of", "2024-03-06T02:00"], {"records_extracted": 5}),
        (["backfill", "--first-day", "2024-03-05"], {"records_output": 4}),
        (["stream", "summary"], {"status": "success"}),
    ],
)
def test_command_runs_job_and_prints_json(tillroll, tmp_path, command, expected):
    assert tillroll(*command).items() >= expected.items()
    assert (tmp_path / "production" / "sales").is_dir()


def test_jobs_run_by_name_read_upstream_outputs(tillroll):
    tillroll("run", "extract_transactions")
    tillroll("run", "transform_sales_summary")
    assert tillroll("run", "sales_metrics")["first_rows"][0]["revenue_text"] == "$50.00"
    assert (
        tillroll("run", "region_rollup", "--into", "analytics.regions")[
            "records_output"
        ]
        == 3
    )
    top_region = tillroll(
        "sql", "SELECT region, orders FROM analytics.regions WHERE position = 1"
    )
    assert top_region == {"first_rows": [{"region": "north", "orders": 5}]}
    charts = tillroll("run", "publish_sales_dashboard", "--set", "as_of=2024-03-06")[
        "first_rows"
    ]
    assert charts[0]["label"] == "As of 2024-03-06"


def test_production_sample_is_written_to_development(tillroll):
    tillroll("run", "extract_transactions")
    tillroll("run", "development_sample", "--set", "fraction=0.5")
    count_query = "SELECT count(*) AS n FROM sales.raw_transactions"
    assert tillroll("sql", count_query)["first_rows"] == [{"n": 5}]
    assert tillroll("sql", count_query, env="development")["first_rows"] == [{"n": 4}]


@pytest.mark.parametrize("name", ["colour", "warehouse", "data_dir"])
def test_set_option_accepts_only_job_parameters(tillroll, name):
    with pytest.raises(SystemExit, match=f"no parameter {name}"):
        tillroll("run", "extract_transactions", "--set", f"{name}=x")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_daily_loads_can_be_archived(tillroll):
    tillroll("incremental", "--as-of", "2024-03-06T02:00")
    assert tillroll("archive", "--as-of", "2024-03-07", "--keep-days", "1")["finished"]
    counts = tillroll("sql", "SELECT count(*) AS n FROM sales.archived_transactions")
    assert counts["first_rows"] == [{"n": len(SALES)}]
    assert tillroll("sql", "SELECT * FROM sales.daily_transactions")["first_rows"] == []


def test_dashboard_built_from_catalog_load_is_readable_by_url_path(tillroll):
    assert tillroll("catalog")["catalog"] == "spark_catalog"
    tillroll("daily", "--only", "visualize")
    document = tillroll(
        "document", "/v/0/production/sales-dashboard", env="development"
    )
    assert document["charts"][0]["value"] == 50
