"""Helpers for building test tables and comparing results with plain Python or DuckDB."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.definitions import with_common_ctes
from tillroll.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_sale(**values) -> dict:
    """Build a transaction from valid defaults, overridden by the given values."""
    defaults = {
        "id": 1,
        "date": "2024-03-05",
        "region": "north",
        "category": "tea",
        "orders": 1,
    }
    return {
        **defaults,
        "revenue": 10.0,
        "received_at": at("2024-03-05 12:00"),
        **values,
    }


def change(
    change_id: int, id: int, changed_at: str, change_type: str = "upsert", **values
) -> dict:
    row = (
        make_sale(id=id, **values) if change_type != "delete" else {"id": id, **values}
    )
    return {
        **row,
        "change_id": change_id,
        "changed_at": at(changed_at),
        "change_type": change_type,
    }


def make_arrow_table(schema: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a source table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_transactions_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "raw_transactions", rows)


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def query_valid_sales(data_dir: str) -> list[dict]:
    """Query DuckDB for valid sales, including their exact ``amount`` and ``order_value``."""
    relation = connect_duckdb(data_dir).sql(with_common_ctes("FROM valid_sales"))
    return relation.to_arrow_table().to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-13, abs_tol=1e-8)
    return found == expected


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row), f"{row} is not {expected_row}"
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the query's output in DuckDB."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert_rows(actual, collect_rows(expected))
