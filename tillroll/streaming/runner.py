"""Run streaming queries whose results do not depend on batching, arrival order or restarts.

After a crash, Spark replays the unfinished micro-batch, so every sink is idempotent: it upserts
absolute values, overwrites the micro-batch's partition, or manages its state as
:mod:`tillroll.streaming.state` does.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.storage.warehouse import Warehouse

BATCH_ID = "batch_id"

Sink = Callable[[DataFrame, int], None]


def start(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    sink: Sink,
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start the streaming query, or resume it from the warehouse checkpoint for ``name``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it
    processes all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def make_upsert_sink(warehouse: Warehouse, table: str, keys: Sequence[str]) -> Sink:
    """Return a sink that upserts an aggregation's updated groups into the table."""
    return lambda batch_df, _: warehouse.upsert(table, batch_df, keys)


def append(warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's rows to the table exactly once."""
    warehouse.replace_partition(table, rows, BATCH_ID, batch_id)


def read_appended(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the rows written by :func:`append`, without the batch id column."""
    return warehouse.read(table).drop(BATCH_ID)
