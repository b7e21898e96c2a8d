"""Table-backed streaming state, where each micro-batch accesses only the affected partitions."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit

from tillroll.storage import files
from tillroll.storage.catalog import TableLayout
from tillroll.storage.warehouse import Warehouse

ID_RANGE = "id_range"
IDS_PER_RANGE = 2**24

Step = Callable[[DataFrame], DataFrame]


def id_range(ids_per_range: int) -> Column:
    """Return the index of the range partition that contains a row's id."""
    return call_function("div", col("id"), lit(ids_per_range))


@dataclass(frozen=True)
class RangePartitionedTable:
    """A state table partitioned by ``column``, such as an id range or a week.

    The incoming ``df`` must have the table's columns, with the partition column last. ``func``
    receives the stored rows of the partitions present in ``df``; no others are read. Its result is
    staged and recorded in a marker file before the table changes, so after a crash the micro-batch
    is completed from the staged data and is never applied twice.
    """

    warehouse: Warehouse
    name: str
    column: str
    compact_every: int = 32

    def rewrite(self, df: DataFrame, batch_id: int, func: Step) -> None:
        """Overwrite the partitions for which ``func`` returns rows."""
        self._change(df, batch_id, func, replacing=True)

    def extend(self, df: DataFrame, batch_id: int, func: Step) -> None:
        """Append the rows returned by ``func``, periodically compacting the affected partitions."""
        if (batch_id + 1) % self.compact_every == 0:
            self.rewrite(
                df, batch_id, lambda state_df: state_df.unionByName(func(state_df))
            )
        else:
            self._change(df, batch_id, func, replacing=False)

    def _change(
        self, df: DataFrame, batch_id: int, func: Step, replacing: bool
    ) -> None:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        path = f"{warehouse.folder}/streams/{self.name}.json"
        marker = (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
        if marker.get("batch_id") != batch_id:
            staged = warehouse.draft_partitions(
                self.name, func(self._stored(df)), self.column
            )
            marker = {"batch_id": batch_id, "draft": vars(staged)}
            files.write_text(spark, path, json.dumps(marker))
        if "draft" in marker:
            staged = TableLayout(**marker["draft"])
            warehouse.take_partitions(self.name, staged, replacing)
            files.write_text(spark, path, json.dumps({"batch_id": batch_id}))
            warehouse.discard(self.name, staged)

    def _stored(self, df: DataFrame) -> DataFrame:
        if not self.warehouse.exists(self.name):
            return df.limit(0)
        partition_values = [
            value for (value,) in df.select(self.column).distinct().collect()
        ]
        return self.warehouse.read_partitions(self.name, partition_values)
