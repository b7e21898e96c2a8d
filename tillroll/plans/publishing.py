"""Validate a task's charts and publish them at their URL path."""

import json
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, from_json, lit, posexplode

from tillroll.charts.sales import build_monthly_bar_chart, aggregate_revenue_by_month
from tillroll.charts.specs import REQUIRED_FIELDS
from tillroll.plans.extract import link_transactions
from tillroll.plans.transform import run_transform
from tillroll.plans.visualize import YEAR_END, run_visualize
from tillroll.sources.tables import read_transactions
from tillroll.storage import documents, files, reports
from tillroll.storage.warehouse import Warehouse

_CHART_OUTLINE_SCHEMA = (
    "charts array<struct<type: string, title: string, data: array<string>>>"
)


class InvalidDocumentError(ValueError):
    """Raised when the content to publish is not one or more complete chart specs."""


def run_publication(
    warehouse: Warehouse, task_name: str, viz_id: str, charts: object
) -> reports.Report:
    """Validate and publish a task's charts, and report their URL path.

    ``charts`` may be a dict (one chart), a list (a dashboard), a JSON string of either or of a
    full document, or a DataFrame with that string as its only value. Invalid input raises
    :class:`InvalidDocumentError` and leaves the previously published document unchanged.
    """
    path = documents.document_path(warehouse, viz_id)
    files.write_text(
        warehouse.spark, path, _validate_and_wrap_document(_to_json_text(charts))
    )
    url_path = documents.address(warehouse, viz_id)
    return reports.emit(warehouse, task_name, document=path, url_path=url_path)


def describe_charts_at_url(warehouse: Warehouse, url_path: str) -> DataFrame:
    """Return the position, type, title and point count of each chart published at ``url_path``."""
    charts = from_json("document", _CHART_OUTLINE_SCHEMA)["charts"]
    exploded_df = documents.read_current_document(warehouse, url_path).select(
        posexplode(charts)
    )
    return exploded_df.select(
        lit(url_path).alias("url_path"),
        (col("pos") + 1).cast("bigint").alias("position"),
        "col.type",
        "col.title",
        array_size("col.data").cast("bigint").alias("point_count"),
    )


def _to_json_text(charts: object) -> str:
    if not isinstance(charts, DataFrame):
        return charts if isinstance(charts, str) else reports.to_json(charts)
    values = [value for row in charts.take(2) for value in row]
    if len(values) != 1 or not isinstance(values[0], str):
        raise InvalidDocumentError("a frame to publish must hold exactly one text")
    return values[0]


def _validate_and_wrap_document(text: str) -> str:
    """Validate the JSON and wrap it in ``{"charts": [...]}`` if needed, keeping numbers as is."""

    def reject_non_finite(constant: str) -> None:
        raise InvalidDocumentError(f"{constant} cannot be drawn")

    try:
        value = json.loads(text, parse_constant=reject_non_finite)
    except json.JSONDecodeError as error:
        raise InvalidDocumentError(f"the document is not JSON: {error}") from error
    if isinstance(value, dict) and "type" not in value and "charts" in value:
        charts = value["charts"]
    elif isinstance(value, list):
        charts, text = value, f'{{"charts":{text}}}'
    else:
        charts, text = [value], f'{{"charts":[{text}]}}'
    if not isinstance(charts, list) or not charts:
        raise InvalidDocumentError("a document needs at least one chart")
    chart_types = list(REQUIRED_FIELDS)
    for position, chart in enumerate(charts, start=1):
        if not isinstance(chart, dict) or chart.get("type") not in chart_types:
            raise InvalidDocumentError(
                f"chart {position} needs a type out of {chart_types}"
            )
        if missing := [
            name for name in REQUIRED_FIELDS[chart["type"]] if chart.get(name) is None
        ]:
            raise InvalidDocumentError(f"chart {position} lacks {missing}")
    return text


def publish_to_addresses(
    spark: SparkSession, data_dir: str, viz_id: str = "sales-dashboard-new"
) -> DataFrame:
    """Publish one viz id from two repositories and environments, and list the charts at each URL.

    Repository 1 publishes the sales dashboard in both environments, then overwrites it with the
    monthly chart in development. Repository 2 publishes the monthly chart in production. Finally,
    repository 1 submits invalid JSON in production, which is rejected.
    """
    production = Warehouse.temporary(spark, "production").of_repo(1)
    development = production.sibling("development")
    task_reports = []
    for warehouse in (production, development):
        link_transactions(warehouse, data_dir)
        run_transform(warehouse)
        task_reports.append(run_visualize(warehouse, YEAR_END, viz_id))
    (chart_json,) = build_monthly_bar_chart(
        aggregate_revenue_by_month(read_transactions(spark, data_dir))
    ).first()
    for warehouse in (development, production.of_repo(2)):
        task_reports.append(
            run_publication(warehouse, "monthly_chart", viz_id, chart_json)
        )
    with suppress(InvalidDocumentError):
        run_publication(production, "hand_in", viz_id, "not json")
    url_paths = sorted({report["url_path"] for report in task_reports})
    return reduce(
        DataFrame.union,
        [describe_charts_at_url(production, url_path) for url_path in url_paths],
    )
