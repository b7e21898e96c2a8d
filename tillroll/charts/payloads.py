"""Validate, publish and audit the JSON chart payloads that tasks submit.

A payload is either a single chart (an object) or a dashboard (an array of charts).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    forall,
    format_string,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.charts.specs import PLOT_TYPES, REQUIRED_FIELDS
from tillroll.functions import json_values
from tillroll.sources.tables import read_table
from tillroll.storage.documents import PUBLISHED_CHARTS
from tillroll.storage.warehouse import Warehouse

CHART_SUBMISSIONS = "analytics.chart_submissions"
ADDRESS_COLUMNS = ["repo_id", "environment", "viz_id"]

_RECENCY_COLUMNS = ["published_at", "publish_id"]


def with_charts(payloads: DataFrame) -> DataFrame:
    """Add a ``charts`` array holding each chart's fields, with null for non-object elements.

    The array is null if the payload is malformed, or neither an object nor an array.
    """
    value = col("charts")
    single_chart = array_compact(array(json_values.as_object(value)))
    parsed = json_values.with_parsed(payloads, "payload", "charts").withColumn(
        "single", single_chart
    )
    charts = when(size("single") == 1, col("single")).otherwise(
        json_values.as_objects(value)
    )
    return parsed.withColumn("charts", charts).drop("single")


def is_valid_payload() -> Column:
    """Check that the array added by :func:`with_charts` is non-empty and holds only objects."""
    return (size("charts") > 0) & forall("charts", lambda chart: chart.isNotNull())


def _one_based_position(index_col: str) -> Column:
    return (col(index_col) + 1).cast("bigint")


def find_missing_fields(payloads: DataFrame) -> DataFrame:
    """Return one row for each required field missing from a chart.

    A chart without a recognized type is reported as missing 'type'. An unparseable payload is
    reported as missing 'payload', at position 0.
    """
    required_by_type = create_map(
        *[
            lit(item)
            for key, fields in REQUIRED_FIELDS.items()
            for item in (key, list(fields))
        ]
    )
    chart = col("chart")
    chart_type = col("chart_type")
    missing = F.filter(
        required_by_type[chart_type], lambda name: json_values.is_missing(chart[name])
    )
    fields_to_report = (
        when(col("unreadable"), lit(["payload"]))
        .when(chart_type.isNotNull(), missing)
        .when(col("index").isNotNull(), lit(["type"]))
    )
    return (
        with_charts(payloads)
        .withColumn("unreadable", col("charts").isNull())
        .select(
            "publish_id",
            "unreadable",
            posexplode_outer("charts").alias("index", "chart"),
        )
        .withColumn("chart_type", json_values.as_string(chart["type"]))
        .withColumn("chart_type", when(chart_type.isin(*REQUIRED_FIELDS), chart_type))
        .select(
            "publish_id",
            zeroifnull(_one_based_position("index")).alias("position"),
            explode(fields_to_report).alias("missing_field"),
            "chart_type",
        )
    )


def build_submissions(payloads: DataFrame) -> DataFrame:
    """Return each payload's address, publish time and ID, chart count and JSON (null if invalid)."""
    return with_charts(payloads).select(
        *ADDRESS_COLUMNS,
        *_RECENCY_COLUMNS,
        size("charts").cast("bigint").alias("chart_count"),
        when(is_valid_payload(), col("payload")).alias("payload"),
    )


def drop_superseded_submissions(submissions: DataFrame) -> DataFrame:
    """Keep the latest valid submission per address, and deduplicate invalid ones by publish ID."""
    submission = struct(*_RECENCY_COLUMNS, "chart_count", "payload")
    return (
        submissions.groupBy(
            *ADDRESS_COLUMNS, when(isnull("payload"), col("publish_id"))
        )
        .agg(F.max(submission).alias("entry"))
        .select(*ADDRESS_COLUMNS, "entry.*")
    )


def get_latest_documents(submissions: DataFrame) -> DataFrame:
    """Wrap the latest valid payload for each address in a ``{"charts": [...]}`` envelope.

    Expects the output of :func:`drop_superseded_submissions`. ``newer_unusable`` counts the
    invalid payloads submitted after the latest valid one.
    """
    latest_valid = submissions.filter(col("payload").isNotNull())
    latest_version = struct(*_RECENCY_COLUMNS).alias("winner")
    # Group by publish ID rather than address so Spark can still split skewed join partitions.
    newer_invalid_counts = (
        submissions.filter(col("payload").isNull())
        .join(latest_valid.select(*ADDRESS_COLUMNS, latest_version), ADDRESS_COLUMNS)
        .filter(struct(*_RECENCY_COLUMNS) > col("winner"))
        .groupBy(col("winner.publish_id").alias("publish_id"))
        .agg(count("*").alias("newer_unusable"))
    )
    payload = col("payload")
    charts = when(payload.rlike(r"^\s*\["), payload).otherwise(
        format_string("[%s]", payload)
    )
    return latest_valid.join(newer_invalid_counts, "publish_id", "left").select(
        *ADDRESS_COLUMNS,
        "publish_id",
        "published_at",
        concat_ws("/", lit("/v"), *ADDRESS_COLUMNS).alias("url_path"),
        "chart_count",
        zeroifnull("newer_unusable").alias("newer_unusable"),
        format_string('{"charts":%s}', charts).alias("document_json"),
    )


def run_chart_publishing(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Merge payloads into the stored submissions and publish the latest document per address."""
    submissions = build_submissions(payloads)
    if warehouse.exists(CHART_SUBMISSIONS):
        submissions = submissions.unionByName(warehouse.read(CHART_SUBMISSIONS))
    warehouse.replace(CHART_SUBMISSIONS, drop_superseded_submissions(submissions))
    warehouse.replace(
        PUBLISHED_CHARTS, get_latest_documents(warehouse.read(CHART_SUBMISSIONS))
    )


def explode_chart_points(payloads: DataFrame) -> DataFrame:
    """Explode bar, line and pie charts into one row per data point and series."""
    chart, point = col("chart"), col("point")
    series_keys = transform(
        json_values.as_objects(chart["series"]),
        lambda spec: json_values.as_string(spec["key"]),
    )
    x = point[col("x_key")]
    return (
        with_charts(payloads)
        .select("publish_id", posexplode_outer("charts").alias("index", "chart"))
        .withColumn("chart_type", json_values.as_string(chart["type"]))
        .withColumn("x_key", json_values.as_string(chart["xKey"]))
        .filter(col("chart_type").isin(*PLOT_TYPES) & col("x_key").isNotNull())
        .withColumn("series_keys", series_keys)
        .select(
            "*", posexplode(json_values.as_objects(chart["data"])).alias("row", "point")
        )
        .select("*", posexplode("series_keys").alias("column", "series_key"))
        .select(
            "publish_id",
            _one_based_position("index").alias("position"),
            _one_based_position("row").alias("point_no"),
            _one_based_position("column").alias("series_no"),
            "chart_type",
            "series_key",
            when(
                json_values.type_name(x).isin("string", "integer"), x.cast("string")
            ).alias("x"),
            json_values.as_number(point[col("series_key")]).alias("y"),
        )
    )


def chart_spec_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every submitted chart against the required fields for its type."""
    return find_missing_fields(read_table(spark, data_dir, "chart_payloads"))


def publish_latest_charts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return the latest valid chart or dashboard for each address."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_chart_publishing(warehouse, read_table(spark, data_dir, "chart_payloads"))
    return warehouse.read(PUBLISHED_CHARTS)


def published_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of all submitted bar, line and pie charts as one table."""
    return explode_chart_points(read_table(spark, data_dir, "chart_payloads"))
