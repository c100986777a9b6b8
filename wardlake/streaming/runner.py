"""Run streaming queries that write to warehouse tables.

After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every handler in
this package is idempotent, which gives exactly-once semantics.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.session import overridden
from wardlake.sources import files, scratch
from wardlake.sources.frames import bind_to_session
from wardlake.sources.warehouse import Warehouse

# Each state partition commits files on every micro-batch, and the state is only small aggregates.
_MAX_STATE_PARTITIONS = 200


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its batch ID.

    The query resumes from the checkpoint for `name`. If `every` is a trigger interval such as
    "1 minute", it runs until stopped. Otherwise, it processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebind the batch: it belongs to the stream's cloned session, where AQE may be disabled.
        with scratch.scope():
            batch_handler(bind_to_session(warehouse.spark, batch_df), batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.queryName(f"{warehouse.namespace}_{name}")
        .option("checkpointLocation", _checkpoint_path(warehouse, name))
        .outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    num_partitions = min(
        warehouse.spark.sparkContext.defaultParallelism, _MAX_STATE_PARTITIONS
    )
    with overridden(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return writer.start()


def has_checkpoint(warehouse: Warehouse, name: str) -> bool:
    """Return whether the stream `name` has a checkpoint to resume from."""
    return files.exists(warehouse.spark, _checkpoint_path(warehouse, name))


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others and raise."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.folder}/_streams/{name}"
