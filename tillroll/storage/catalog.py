"""Register stored tables in the Spark catalog for access through ``spark.table`` and SQL."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_OWNER_COMMENT_PREFIX = "Kept by tillroll in "


@dataclass(frozen=True)
class TableLayout:
    """The location, schema and partitioning of a table's Parquet files.

    For a date-partitioned table, partitions before ``first_day`` are excluded.
    """

    location: str
    schema: str
    partition_column: str | None = None
    first_day: str | None = None


def to_nullable_ddl(rows: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string with all columns nullable."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in rows.dtypes)


def checked_identifier(name: str) -> str:
    """Validate that ``name`` is a safe SQL identifier and directory name, and return it."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} must be lower-case letters, digits and underscores")
    return name


def is_shared(spark: SparkSession) -> bool:
    """Return whether the session's catalog is shared with other applications."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_sql_string_literal(location)}"
    )


def register(
    spark: SparkSession,
    name: str,
    layout: TableLayout,
    owner: str,
    displacing: str = "",
) -> bool:
    """Register the layout's files as an external table. Return False on an ownership conflict.

    Tables created outside tillroll are never replaced. In a shared metastore, neither are tables
    with a different ``owner``, so a development run cannot repoint production tables.
    In an in-memory catalog, a table is also replaced if its owner starts with ``displacing``.
    """
    owner_comment = _OWNER_COMMENT_PREFIX + owner
    column = layout.partition_column
    if spark.catalog.tableExists(name):
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
        )
        comment = metadata.get("comment", "")
        is_replaceable = comment.startswith(
            _OWNER_COMMENT_PREFIX + displacing
        ) and not is_shared(spark)
        if comment != owner_comment and not is_replaceable:
            return False
        is_unpartitioned = not column and "partition_columns" not in metadata
        if (
            comment == owner_comment
            and is_unpartitioned
            and to_nullable_ddl(spark.table(name)) == layout.schema
        ):
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(layout.location)}"
            )
            return True
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({layout.schema}) USING parquet "
        + (f"PARTITIONED BY ({column}) " if column else "")
        + f"COMMENT {_sql_string_literal(owner_comment)} LOCATION {_sql_string_literal(layout.location)}"
    )
    if column:
        spark.catalog.recoverPartitions(name)
    if layout.first_day:
        partitions = spark.sql(f"SHOW PARTITIONS {name}").collect()
        days = [partition.removeprefix(f"{column}=") for (partition,) in partitions]
        expired_specs = [
            f"PARTITION ({column} = {_sql_string_literal(day)})"
            for day in days
            if day < layout.first_day
        ]
        if expired_specs:
            spark.sql(f"ALTER TABLE {name} DROP {', '.join(expired_specs)}")
    return True


def add_partition(spark: SparkSession, name: str, column: str, value: str) -> None:
    """Register a new or rewritten partition in the catalog."""
    spark.sql(
        f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column} = {_sql_string_literal(value)})"
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
