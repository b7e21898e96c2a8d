"""Publish and read the JSON documents that a chart host serves as dashboards.

Every document has the URL path ``/v/<repo id>/<environment>/<viz id>``, regardless of publisher.
"""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, from_json, posexplode

from tillroll.functions import days
from tillroll.storage import files
from tillroll.storage.warehouse import Warehouse

# Table of documents submitted as payloads, with one row per URL path.
PUBLISHED_CHARTS = "analytics.published_charts"

_CHART_HEADING_SCHEMA = "type string, title string, subtitle string, label string, unit string, value double"


def address(warehouse: Warehouse, viz_id: str) -> str:
    """Return the URL path at which a chart host serves a visualization."""
    return f"/v/{warehouse.context.repo_id}/{warehouse.context.environment}/{viz_id}"


def document_path(warehouse: Warehouse, viz_id: str) -> str:
    """Return the stable file path for the latest version of a visualization."""
    repo, name = map(files.safe_name, (warehouse.context.repo_id, viz_id))
    return f"{warehouse.folder}/published/{repo}/{name}.json"


def read_current_document(warehouse: Warehouse, url_path: str) -> DataFrame:
    """Read the ``document`` for a URL path in any environment under the warehouse root.

    If both a task-published file and a submitted payload exist, the more recent one is returned.
    """
    if not (match := re.fullmatch("/v/([^/]+)/([^/]+)/(.+)", url_path, re.DOTALL)):
        raise ValueError(
            f"{url_path!r} is not of the form /v/<repo id>/<environment>/<viz id>"
        )
    repo_id, environment, viz_id = match.groups()
    owner_warehouse = warehouse.sibling(environment).of_repo(repo_id)
    has_file = is_published(owner_warehouse, viz_id)
    if warehouse.exists(PUBLISHED_CHARTS):
        payloads = warehouse.read(PUBLISHED_CHARTS).filter(col("url_path") == url_path)
        if has_file:
            modified_at = files.modified_at(
                warehouse.spark, document_path(owner_warehouse, viz_id)
            )
            payloads = payloads.filter(
                col("published_at") > days.timestamp(modified_at)
            )
        if not payloads.isEmpty():
            return payloads.select(col("document_json").alias("document"))
    if not has_file:
        raise LookupError(f"nothing is published at {url_path}")
    return read_document(owner_warehouse, viz_id)


def publish(warehouse: Warehouse, viz_id: str, document: DataFrame) -> str:
    """Publish the text in a single-row, single-column DataFrame and return the file path.

    An executor writes a staging file, which then atomically replaces the previous version.
    """
    spark = warehouse.spark
    path = document_path(warehouse, viz_id)
    staging_dir = files.ManagedFolder(spark, f"{warehouse.folder}/published/_drafts")
    try:
        observation = Observation()
        observed_df = document.repartition(1).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.mode("append").text(staging_dir.path, compression="none")
        if observation.get["rows"] != 1:
            raise ValueError(f"a document is one row, not {observation.get['rows']}")
        (staged_path,) = files.glob_paths(spark, f"{staging_dir.path}/part-*")
        files.move_into_place(spark, staged_path, path)
    finally:
        staging_dir.remove()
    return path


def is_published(warehouse: Warehouse, viz_id: str) -> bool:
    """Return whether a document file exists for the visualization."""
    return files.exists(warehouse.spark, document_path(warehouse, viz_id))


def read_document(warehouse: Warehouse, viz_id: str) -> DataFrame:
    """Read the published text as a single row with a ``document`` column."""
    path = document_path(warehouse, viz_id)
    return warehouse.spark.read.text(path, wholetext=True).toDF("document")


def read_charts(warehouse: Warehouse, viz_id: str) -> DataFrame:
    """Read the position, heading fields and JSON of each chart in a published dashboard."""
    charts = from_json("document", "charts array<string>")["charts"]
    return (
        read_document(warehouse, viz_id)
        .select(posexplode(charts).alias("index", "chart_json"))
        .withColumn("heading", from_json("chart_json", _CHART_HEADING_SCHEMA))
        .select(
            (col("index") + 1).cast("bigint").alias("position"),
            "heading.*",
            "chart_json",
        )
    )


def publish_collection(
    warehouse: Warehouse, collection: str, documents: DataFrame
) -> str:
    """Publish (viz id, text) rows as text files partitioned by ``viz_id``.

    Executors write a new version, which replaces the entire previous one when the collection's
    ``current`` pointer file is updated. Returns the new version's directory.
    """
    folder = _collection_folder(warehouse, collection)
    version = uuid4().hex
    repartitioned_df = documents.toDF("viz_id", "document").repartition(
        warehouse.spark.sparkContext.defaultParallelism, "viz_id"
    )
    repartitioned_df.write.partitionBy("viz_id").text(
        f"{folder}/{version}", compression="none"
    )
    files.write_text(warehouse.spark, f"{folder}/current", version)
    return f"{folder}/{version}"


def read_collection(warehouse: Warehouse, collection: str) -> DataFrame:
    """Read the current version of a collection, with ``document`` and ``viz_id`` columns."""
    folder = _collection_folder(warehouse, collection)
    version = files.read_text(warehouse.spark, f"{folder}/current")
    return warehouse.spark.read.schema("document string, viz_id string").text(
        f"{folder}/{version}"
    )


def _collection_folder(warehouse: Warehouse, collection: str) -> str:
    return f"{warehouse.folder}/published/{files.safe_name(collection)}"
