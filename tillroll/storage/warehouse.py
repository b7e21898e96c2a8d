"""One environment's tables, stored as Parquet files on shared storage.

Spark's overwrite mode deletes a table before writing the new data. Here new data is written to a
new folder, then committed by adding a small version file that points to it. A failed job leaves the
previous version readable, a job can read the table it overwrites, and a new session can discover
all tables without a metastore. Each table supports one writer at a time.
"""

import json
import logging
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from copy import copy
from dataclasses import asdict, replace
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct

from tillroll.context import RunContext
from tillroll.session import temporary_settings
from tillroll.storage import catalog, files, scratch
from tillroll.storage.catalog import TableLayout, to_nullable_ddl

NAMESPACES = ("sales", "analytics")
# How many of its own snapshots of a table a long run, such as a stream, retains for slow readers.
KEPT_CONTENTS = 100

_log = logging.getLogger(__name__)


def _concurrent_partition_writers(
    rows: DataFrame, num_dirs: int
) -> AbstractContextManager[None]:
    """Let each task write to a few partition directories concurrently to avoid sorting its rows."""
    # Spark falls back to sorting as soon as this many files are open.
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(num_dirs + 1)}
    return temporary_settings(rows.sparkSession, settings)


class Warehouse:
    """Tables named ``namespace.table``, stored under ``root/environment``.

    The environment defaults to that of the run context. Tables are also registered in the Spark
    catalog, with ``catalog_prefix`` prepended to the namespace; ``None`` disables registration.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str | None = None,
        catalog_prefix: str | None = "",
    ):
        context = RunContext.of(spark)
        self.spark = spark
        self.context = replace(context, environment=environment or context.environment)
        self.root = files.qualified(spark, root)
        self.folder = (
            f"{self.root}/{catalog.checked_identifier(self.context.environment)}"
        )
        self._prefix = catalog_prefix and catalog.checked_identifier(catalog_prefix)
        self._displacing = ""
        self._namespaces: set[str] = set()
        self._registered: set[str] = set()
        self._versions: dict[str, int] = {}
        self._own_drafts: dict[str, files.ManagedFolder] = {}
        self._own_contents: dict[str, deque[files.ManagedFolder]] = defaultdict(deque)

    @classmethod
    def temporary(
        cls, spark: SparkSession, environment: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse scoped to the lifetime of the Spark application.

        It is not registered in shared metastores and never replaces the catalog entries of
        persistent warehouses.
        """
        prefix = None if catalog.is_shared(spark) else ""
        warehouse = cls(spark, scratch.new_folder(spark), environment, prefix)
        warehouse._displacing = scratch.application_folder(spark)
        return warehouse

    def sibling(self, environment: str) -> "Warehouse":
        """Return the warehouse for another environment under the same root.

        Its namespaces are registered as ``environment_sales`` and so on.
        """
        if environment == self.context.environment:
            return self
        prefix = None if self._prefix is None else f"{environment}_"
        other = Warehouse(self.spark, self.root, environment, prefix)
        return other.of_repo(self.context.repo_id)

    def of_repo(self, repo_id: int | str) -> "Warehouse":
        """Return a copy that shares these tables but uses another repository's chart addresses."""
        other = copy(self)
        other.context = replace(self.context, repo_id=str(repo_id))
        return other

    def create_namespaces(self, namespaces: Sequence[str] = NAMESPACES) -> None:
        """Create the namespaces in the catalog if they do not exist."""
        for namespace in namespaces:
            if self._prefix is not None and namespace not in self._namespaces:
                location = f"{self.folder}/{catalog.checked_identifier(namespace)}"
                catalog.create_namespace(self.spark, self._listed(namespace), location)
                self._namespaces.add(namespace)

    def attach(self) -> None:
        """Register every stored table in the session catalog, raising on a name conflict."""
        self.create_namespaces()
        for versions_dir in files.glob_paths(self.spark, f"{self.folder}/*/*/versions"):
            name = ".".join(versions_dir.split("/")[-3:-1])
            if layout := self._layout(name):
                self._register(name, layout, displacing="")
                if name not in self._registered:
                    raise ValueError(
                        f"the catalog name {name} cannot be given to {self.folder}"
                    )

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed version."""
        return self._version(name) > 0

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot; replacing the table later does not affect the result."""
        layout = self._existing_layout(name)
        df = self.spark.read.schema(layout.schema).parquet(layout.location)
        if layout.first_day:
            df = df.filter(col(layout.partition_column) >= layout.first_day)
        return df

    def read_partition(self, name: str, value: date | int) -> DataFrame:
        """Read one partition. Others are neither listed nor included in join size estimates."""
        layout = self._existing_layout(name)
        folder = f"{layout.location}/{layout.partition_column}={value}"
        return (
            self.spark.read.schema(layout.schema)
            .parquet(folder)
            .drop(layout.partition_column)
        )

    def read_partitions(
        self, name: str, values: Sequence[date | int | str]
    ) -> DataFrame:
        """Read the given partitions, skipping missing ones. Other partitions are not listed."""
        layout = self._existing_layout(name)
        folders = [
            f"{layout.location}/{layout.partition_column}={value}" for value in values
        ]
        reader = self.spark.read.schema(layout.schema).option(
            "basePath", layout.location
        )
        return reader.parquet(
            *[folder for folder in folders if files.exists(self.spark, folder)]
        )

    def new_folder(self, name: str) -> files.ManagedFolder:
        """Return a new staging folder for the table, not visible to its readers."""
        return files.ManagedFolder(self.spark, self._table_folder(name))

    def link(self, name: str, location: str, schema: str) -> None:
        """Register external Parquet files as a table without copying them."""
        self._commit(name, TableLayout(files.qualified(self.spark, location), schema))

    def replace(self, name: str, rows: DataFrame) -> int:
        """Create or fully overwrite the table, including its schema. Return the row count."""
        folder = self.new_folder(name)
        metrics = Observation()
        rows.observe(metrics, count("*").alias("rows")).write.parquet(
            folder.path, mode="append"
        )
        self._commit(name, TableLayout(folder.path, to_nullable_ddl(rows)))
        self._keep(name, folder)
        return metrics.get["rows"]

    def replace_split(
        self, rows: DataFrame, target: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, int]:
        """Overwrite several tables in one pass, such as a clean table and its quarantine table.

        ``target`` gives each row's destination table, and ``tables`` maps each table to its
        columns. Return the row count per table.
        """
        folder = self.new_folder(next(iter(tables)))
        metrics = Observation()
        location = folder.path
        counts = [count_if(col("table") == name).alias(name) for name in tables]
        routed = rows.withColumn("table", target).observe(metrics, *counts)
        with _concurrent_partition_writers(routed, len(tables)):
            routed.write.partitionBy("table").parquet(location, mode="append")
        for name, columns in tables.items():
            layout = TableLayout(
                f"{location}/table={name}", to_nullable_ddl(rows.select(*columns))
            )
            files.make_folder(self.spark, layout.location)
            self._commit(name, layout)
        self._keep(",".join(tables), folder)
        return metrics.get

    def replace_partition(
        self, name: str, rows: DataFrame, column: str, value: date | int
    ) -> int:
        """Overwrite the partition ``column = value`` with ``rows`` and return the row count.

        Other partitions are left unchanged, so rerunning a load is idempotent.
        """
        output_df = rows.withColumn(column, lit(value))
        stored = self._layout(name)
        location = stored.location if stored else self.new_folder(name).path
        layout = TableLayout(
            location, to_nullable_ddl(output_df), column, stored and stored.first_day
        )
        if str(value) < (layout.first_day or ""):
            raise ValueError(f"{name} no longer keeps days before {layout.first_day}")
        if stored not in (None, layout):
            raise ValueError(
                f"{name} is stored as {stored}, which does not fit {layout}"
            )

        metrics = Observation()
        writer = output_df.observe(metrics, count("*").alias("rows")).write.partitionBy(
            column
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            location, mode="overwrite"
        )
        if not metrics.get["rows"]:
            # Dynamic overwrite skips a partition that receives no rows, so clear it explicitly.
            rows.limit(0).write.parquet(
                f"{location}/{column}={value}", mode="overwrite"
            )

        if stored is None:
            self._commit(name, layout)
        else:
            self._list_partitions(name, layout, [str(value)])
        return metrics.get["rows"]

    def add_split_partition(
        self,
        rows: DataFrame,
        target: Column,
        tables: Mapping[str, Sequence[str]],
        column: str,
        value: int,
    ) -> None:
        """Like :meth:`replace_split`, but write only each table's ``column = value`` partition.

        Rerunning with the same rows is idempotent.
        """
        first = next(iter(tables))
        stored = self._layout(first)
        if stored and not stored.location.endswith(f"/table={first}"):
            raise ValueError(f"{first} was not stored together with the other tables")
        location = (
            stored.location.rpartition("/")[0]
            if stored
            else self.new_folder(first).path
        )
        routed = rows.withColumns({"table": target, column: lit(value)})
        writer = routed.write.partitionBy("table", column)
        with _concurrent_partition_writers(routed, len(tables)):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                location, mode="overwrite"
            )
        for name, columns in tables.items():
            schema = to_nullable_ddl(routed.select(*columns, column))
            layout = TableLayout(f"{location}/table={name}", schema, column)
            files.make_folder(self.spark, layout.location)
            if self.exists(name):
                self._list_partitions(name, layout, [str(value)])
            else:
                self._commit(name, layout)

    def draft_partitions(self, name: str, rows: DataFrame, column: str) -> TableLayout:
        """Stage rows for :meth:`take_partitions`, rebalanced by ``column`` to avoid small files."""
        folder = self.new_folder(name)
        self._own_drafts[folder.path] = folder
        rows.hint("rebalance", column).write.partitionBy(column).parquet(
            folder.path, mode="append"
        )
        return TableLayout(folder.path, to_nullable_ddl(rows), column)

    def take_partitions(self, name: str, staged: TableLayout, replacing: bool) -> None:
        """Commit fully staged partitions to a table, overwriting if ``replacing``, else appending.

        Safe to retry after an interruption. The first staging folder becomes the table location.
        """
        stored = self._layout(name)
        column = staged.partition_column
        if stored in (None, staged):
            self._commit(name, staged)
            return
        if stored != replace(
            staged, location=stored.location, first_day=stored.first_day
        ):
            raise ValueError(
                f"{name} is stored as {stored}, which does not fit {staged}"
            )
        staged_paths = files.glob_paths(
            self.spark, f"{staged.location}/{column}=*/part-*"
        )
        part_files = [PurePosixPath(path) for path in staged_paths]
        if replacing:
            writer = (
                self.spark.read.schema(staged.schema).parquet(staged.location).write
            )
            writer.partitionBy(column).option("partitionOverwriteMode", "dynamic")
            writer.parquet(stored.location, mode="overwrite")
        else:
            for path, part_file in zip(staged_paths, part_files):
                folder = f"{stored.location}/{part_file.parent.name}"
                files.make_folder(self.spark, folder)
                files.move_into_place(self.spark, path, f"{folder}/{part_file.name}")
        values = {
            part_file.parent.name.removeprefix(f"{column}=") for part_file in part_files
        }
        self._list_partitions(name, stored, sorted(values))

    def discard(self, name: str, staged: TableLayout) -> None:
        """Delete a staging folder written by this instance, unless it is now the table location."""
        if (
            staged.location in self._own_drafts
            and staged.location != self._layout(name).location
        ):
            self._own_drafts.pop(staged.location).remove()

    def drop_partitions_before(self, name: str, first_day: str) -> list[str]:
        """Atomically drop the partitions before ``first_day`` from a date-partitioned table.

        Their files are deleted if this instance wrote the table. Otherwise their paths are returned.
        """
        stored = self._existing_layout(name)
        prefix = f"{stored.location}/{stored.partition_column}="
        folders = files.glob_paths(self.spark, f"{prefix}*")
        expired_paths = [folder for folder in folders if folder < prefix + first_day]
        if first_day > (stored.first_day or ""):
            self._commit(name, replace(stored, first_day=first_day))
        if stored.location not in self._own_drafts:
            return expired_paths
        for path in expired_paths:
            self._own_drafts[stored.location].remove_child(PurePosixPath(path).name)
        return []

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, evolving the schema to include any new columns.

        Existing files are not rewritten; their rows read as null in the new columns.
        """
        stored = self._layout(name)
        if stored is None:
            self.replace(name, rows)
            return
        if stored.partition_column or not stored.location.startswith(f"{self.folder}/"):
            raise ValueError(f"cannot append to {name}, which is partitioned or linked")
        existing_df = self.read(name)
        aligned_df = existing_df.limit(0).unionByName(rows, allowMissingColumns=True)
        if aligned_df.dtypes[: len(existing_df.dtypes)] != existing_df.dtypes:
            raise ValueError(f"the new rows change the type of a column of {name}")
        aligned_df.write.parquet(stored.location, mode="append")
        self._commit(name, replace(stored, schema=to_nullable_ddl(aligned_df)))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        drop_where: Column | None = None,
        onto: DataFrame | None = None,
    ) -> None:
        """Upsert rows by ``keys``, using null-safe key matching.

        An existing row is kept if its ``newest_by`` values are greater. Keys whose merged row
        matches ``drop_where`` are deleted. The whole table is rewritten, so this is meant for
        aggregates. If given, ``onto`` is used in place of the existing rows, in the same commit.
        """
        if onto is not None or self.exists(name):
            base_df = (self.read(name) if onto is None else onto).withColumn(
                "is_new", lit(False)
            )
            combined_df = base_df.unionByName(rows.withColumn("is_new", lit(True)))
            latest_row = max_by(struct(*rows.columns), struct(*newest_by, "is_new"))
            rows = (
                combined_df.groupBy(*keys)
                .agg(latest_row.alias("winner"))
                .select("winner.*")
            )
        if drop_where is not None:
            rows = rows.filter(~drop_where.eqNullSafe(True))
        self.replace(name, rows)

    def superseded_locations(self, name: str) -> list[str]:
        """Return the locations of the table's previous snapshots, for a retention job to expire."""
        versions = range(1, self._version(name) + 1)
        locations = [self._read_record(name, version).location for version in versions]
        return sorted(
            location
            for location in set(locations) - set(locations[-1:])
            if location.startswith(f"{self.folder}/")
            and files.exists(self.spark, location)
        )

    def _table_folder(self, name: str) -> str:
        namespace, _, table = name.partition(".")
        return "/".join(
            [self.folder, *map(catalog.checked_identifier, (namespace, table))]
        )

    def _keep(self, table_key: str, folder: files.ManagedFolder) -> None:
        """Track a new snapshot, and delete this run's oldest if over the retention limit."""
        self._own_contents[table_key].append(folder)
        if len(self._own_contents[table_key]) > KEPT_CONTENTS:
            self._own_contents[table_key].popleft().remove()

    def _record(self, name: str, version: int) -> str:
        return f"{self._table_folder(name)}/versions/{version:010d}.json"

    def _version(self, name: str) -> int:
        """Return the table's latest version number, or 0. Version files are listed only once."""
        version = self._versions.get(name)
        if version is None:
            last = files.last_glob_match(
                self.spark, f"{self._table_folder(name)}/versions/*.json"
            )
            version = int(PurePosixPath(last).stem) if last else 0
        while files.exists(self.spark, self._record(name, version + 1)):
            version += 1
        self._versions[name] = version
        return version

    def _read_record(self, name: str, version: int) -> TableLayout:
        return TableLayout(
            **json.loads(files.read_text(self.spark, self._record(name, version)))
        )

    def _layout(self, name: str) -> TableLayout | None:
        version = self._version(name)
        return self._read_record(name, version) if version else None

    def _existing_layout(self, name: str) -> TableLayout:
        layout = self._layout(name)
        if layout is None:
            raise LookupError(f"there is no table {name} in {self.folder}")
        return layout

    def _commit(self, name: str, layout: TableLayout) -> None:
        version_path = self._record(name, self._version(name) + 1)
        files.write_text(self.spark, version_path, json.dumps(asdict(layout)))
        self._register(name, layout, self._displacing)

    def _listed(self, name: str) -> str:
        """Qualify the name with ``spark_catalog``, since the session's default may differ."""
        return f"spark_catalog.{self._prefix}{name}"

    def _list_partitions(
        self, name: str, layout: TableLayout, values: Sequence[str]
    ) -> None:
        if name not in self._registered:
            self._register(name, layout, self._displacing)
            return
        for value in values:
            catalog.add_partition(
                self.spark, self._listed(name), layout.partition_column, value
            )

    def _register(self, name: str, layout: TableLayout, displacing: str) -> None:
        if self._prefix is None:
            return
        self.create_namespaces([name.partition(".")[0]])
        if catalog.register(
            self.spark, self._listed(name), layout, self.folder, displacing
        ):
            self._registered.add(name)
        else:
            self._registered.discard(name)
            _log.warning(
                "%s is stored in %s, but its catalog name is taken", name, self.folder
            )
