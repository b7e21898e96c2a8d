"""Small edge-case source tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the corrupted lines and payloads.
"""

import json
import random
from datetime import timedelta

from tests.support import at, change, make_sale

NAN, INFINITY = float("nan"), float("inf")


def _build_transaction_rows() -> list[dict]:
    rng = random.Random(7)
    regions = ["north"] * 6 + ["south", "south", "North ", "", "s\u00fcd", None]
    revenues = [10.0, 10.0, 0.005, 2.675, 99.9999, 250.5, 12000.0, -7.125, 0.0]
    delays = [-1, 0, 60, 121, 1559, 1560, 90000]
    rows = []
    for sale_id in range(100, 900):
        day = at("2023-01-03") + timedelta(
            days=rng.choice([7 * rng.randrange(104), 696, 698])
        )
        rows.append(
            make_sale(
                id=rng.choice([sale_id, sale_id, sale_id, 1, None]),
                date=f"{day:%Y-%m-%d}",
                region=rng.choice(regions),
                category=rng.choice(["tea"] * 4 + ["Other", None, *"abcdefghij"]),
                orders=rng.choice([1, 2, 3, 8, 8, 40, 40, 0]),
                revenue=rng.choice(revenues),
                received_at=day + timedelta(minutes=rng.choice(delays)),
            )
        )
    padded_dates = [" 2024-03-05", "2024-03-05\n"]
    dates = [
        None,
        "",
        "2024-3-5",
        "2023-02-29",
        "2024-02-29",
        *padded_dates,
        "0000-01-01",
    ]
    amounts = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        1e14,
        1e300,
        -0.0,
        0.00004,
        123456789012.25,
    ]
    # DST gap: 02:00-03:00 does not exist on this date in the test session's time zone.
    dst_timestamps = [
        at(f"2024-03-10 {time}") for time in ("01:30", "02:30", "03:30:00.000001")
    ]
    return [
        *rows,
        *rows[:40],
        *[make_sale(id=2, date=date_str) for date_str in dates],
        *[make_sale(id=3, revenue=amount) for amount in amounts],
        *[make_sale(id=4, orders=orders) for orders in (None, 0, -3)],
        *[make_sale(id=5, region="west", received_at=ts) for ts in dst_timestamps],
        *[make_sale(id=6, region="void", orders=None, revenue=NAN)] * 2,
        *[
            make_sale(id=7, region=name, revenue=0.005)
            for name in ("tie-a", "tie-b", "su\u0308d", " ")
        ],
        *[make_sale(id=8, region="even", orders=n, revenue=5.0 * n) for n in (2, -2)],
        make_sale(id=9, region='a/b="c"', category="long " * 600, revenue=-1234.505),
    ]


def _build_change_rows() -> list[dict]:
    noon = "2024-03-05 12:00"
    week_later = "2024-03-12 12:00"
    rows = [
        change(1, 1, noon, region="moved"),
        change(2, 1, noon, region=None, revenue=NAN),
        change(3, 2, week_later, "delete", revenue=4.0),
        change(4, 2, noon, region="superseded"),
        change(5, 3, f"{week_later}:00.000001", orders=None, revenue=None),
        change(6, 4, noon, "UPSERT"),
        change(7, 6, "2024-03-05 11:59:59", "delete"),
        change(8, 8, noon, "delete"),
        change(9, 8, week_later, region="even", orders=None, revenue=None),
        change(10, 5000, noon, category="new"),
        change(11, 5001, noon, "delete"),
        change(12, 5, "2024-03-17 02:30"),
    ]
    return rows + rows[:3]


def _build_export_line_rows() -> list[tuple]:
    csv_lines = [
        "id,date,region,category,orders,revenue",
        "",
        "1,2024-01-01,north,tea,2,3.5",
        '"2","x"," a, ""b"" ","","+4","-1e3"',
        ",,,,,",
        "3,2024-01-01,north,tea,2",
        "3,2024-01-01,north,tea,2,3,",
        '4,2024-01-01,north,"tea,2,3',
        "9223372036854775808,d,r,c,1,1",
        "5,d,r,c, 1,1",
        "6,d,r,c,1.0,1",
        "7,d,r,c,1,NaN",
        "8,d,r,c,1,1e999",
        "9,#d,back\\slash,null,1,1",
    ]
    json_lines = [
        '{"id": 1, "date": "d", "region": "s\\u00fcd", "category": "", "orders": 2, "revenue": 3}',
        ' {"revenue": 1e2, "channel": "web", "discount": 0, "Id": "x", "a.b": [1], "": {}} ',
        '{"id": null, "channel": 5, "discount": "none", "memo": true}',
        '{"id": 1.0}',
        '{"id": "1"}',
        '{"orders": 9223372036854775808}',
        '{"region": 17}',
        '{"revenue": "3"}',
        "{}",
        "",
        "[]",
        "null",
        '{"id": 1',
        '{"id": 1} and more',
        '{"id": 1}, {"id": 2}',
        "{'id': 1}",
    ]
    lines = [("csv", 1, text) for text in csv_lines]
    lines += [
        ("json", schema_version, text)
        for schema_version in (1, 2, 3)
        for text in json_lines
    ]
    return [
        (n, f"till/{n % 2}.{line[0]}", n, *line)
        for n, line in enumerate(lines, start=1)
    ]


def _build_task_definition_rows() -> list[dict]:
    tasks = [
        ("extract", None),
        ("transform", ["extract", "extract", None]),
        ("chart", ["transform"]),
        ("chart", ["extract"]),
        ("lonely", []),
        ("selfish", ["selfish"]),
        ("hen", ["egg", "transform"]),
        ("egg", ["hen"]),
        ("lost", ["nowhere"]),
        ("last", ["lost", "egg"]),
    ]
    job_tasks = [(1, "daily", task) for task in tasks] + [
        (2, "daily", task) for task in tasks[1:4]
    ]
    return [
        {
            "task_id": n,
            "repo_id": repo_id,
            "job_name": job_name,
            "function_path": "steps/task.py",
        }
        | {"task_name": task_name, "depends_on": depends_on}
        for n, (repo_id, job_name, (task_name, depends_on)) in enumerate(job_tasks)
    ]


def _build_task_run_rows() -> list[tuple]:
    start = at("2024-03-10 01:59:30")
    end = at("2024-03-10 03:00:00.25")
    metrics = {"total_revenue": 7, "total_orders": 2.0, "unique_regions": None}
    transform_report = json.dumps({"records_input": 5, "metrics": metrics})
    runs = [
        ("a", "extract", end, "success", 0.25, '{"records_extracted": 4}'),
        (
            "a",
            "extract",
            end,
            "success",
            NAN,
            '{\n  "records_extracted": 5,\n  "table": "t"\n}',
        ),
        ("a", "transform", end, "failed", 0.5, "a made-up error trace"),
        ("a", "transform", end, "success", None, transform_report),
        ("b", "extract", end, "success", 1.0, '{"records_extracted": 5, "table": 3}'),
        (
            "b",
            "transform",
            None,
            "success",
            INFINITY,
            '{"records_input": 3, "metrics": 1}',
        ),
        ("c", "extract", end, "success", 1.0, '{"records_extracted": 5}'),
        (
            "c",
            "extract",
            at("2024-03-09"),
            "success",
            -1.0,
            '{"records_extracted": "5"}',
        ),
        ("c", "transform", end, "failed", 2.0, None),
        ("c", "undefined", end, "failed", 2.0, None),
        ("d", "extract", end, "failed", None, None),
        ("d", "transform", end, "failed", None, None),
        ("d", "extract", None, "SUCCESS", None, '{"records_extracted": 5}'),
        (None, None, end, "success", 0.125, '{"records_input": 1}'),
        ("local-run", None, end, "failed", 0.125, '{"records_input": 1'),
    ]
    rows = [
        (n, 1, execution_id, task_name and "daily", task_name, None, start, *rest)
        for n, (execution_id, task_name, *rest) in enumerate(runs)
    ]
    return rows + rows[:4]


def _build_chart_payload_rows() -> list[tuple]:
    points = [
        {"x.y": "a", "n": 1.5},
        {"x.y": 7, "n": "2"},
        {"x.y": 7.0, "n": 3},
        {"x": {"y": 1}},
    ]
    data = [*points, 4, None]
    tables = [{"type": "table", "data": []}, {"type": "table", "Data": []}]
    plot = {
        "type": "bar",
        "xKey": "x.y",
        "data": data,
        "series": [{"key": "n"}, {"key": 1}, "n"],
    }
    payloads = [
        plot,
        [
            plot | {"type": "pie"},
            plot | {"xKey": 1},
            plot | {"data": {}},
            plot | {"type": "Bar"},
        ],
        [
            {"type": "metric", "value": 0},
            {"type": "metric", "value": None},
            {"type": "line"},
        ],
        [*tables, {"type": 3}, "note", None, []],
        {},
        [],
        "done",
        None,
    ]
    texts = [
        *map(json.dumps, payloads),
        None,
        "",
        '{"type": "metric"',
        "{} {}",
        ' \n[{"a": 1e2}] ',
    ]
    chart_keys = [
        (1, "production", "all"),
        (1, "development", "all"),
        (2, "production", "a/b"),
    ]
    return [
        (n, *chart_keys[n % 3], at("2024-01-01") + timedelta(days=n % 5), text)
        for n, text in enumerate(texts * 2)
    ] + [(99, 3, "production", "never-usable", at("2024-01-01"), "[]")]


def _build_event_rows() -> list[tuple]:
    times = [
        "2024-01-14 23:59:59.999999",
        "2024-01-15",
        "2024-01-15 23:59:59.999999",
        "2024-01-16",
    ]
    return [(1, at(ts), None, "view", NAN, "{}") for ts in times] * 2 + [(2, None)]


TABLES = {
    "raw_transactions": _build_transaction_rows(),
    "transaction_changes": _build_change_rows(),
    "export_lines": _build_export_line_rows(),
    "category_tree": [
        ("tea", "a"),
        *zip("abcde", "bcde?"),
        *[("f", "g"), ("g", "f"), ("h", "g"), ("i", "i"), ("unsold", None)],
    ],
    "task_definitions": _build_task_definition_rows(),
    "task_runs": _build_task_run_rows(),
    "chart_payloads": _build_chart_payload_rows(),
    "events": _build_event_rows(),
    "lineitem": [
        *[(1, 1, 10.005, 0.125)] * 2,
        *[(1, 2, 5.0, None), (2, 1, NAN, 0.0), (3, 1, 1.0, 0.0), (4, 1, 7.5, 0.1)],
        *[(9, 1, 1.0, 0.0), (1, None, 1.0, 0.0)],
    ],
    "orders": [
        (1, 1, at("2024-01-01 23:30")),
        (2, 1, None),
        (3, 2, None),
        (4, 1, at("2024-01-01")),
    ],
    "customer": [(1, 1), (2, None)],
    "nation": [(1, 1)],
    "region": [(1, "EUROPE")],
    "part": [(1, "TEA"), (2, None)],
}
