"""The micro-batch runner shared by all streaming jobs.

Records can arrive months late and must still be processed, so no watermark can safely expire state.
The jobs therefore keep their state in the target tables and merge each micro-batch into them. The
batch id is committed atomically with the batch's changes, which makes a replay after a crash a
no-op and gives exactly-once semantics. A ``source`` folder is reopened for each batch, so lookups
see newly added sites and couriers.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.operational import SCHEMAS
from starmart.warehouse.tables import Warehouse


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_incremental_query(
    stream_df: DataFrame,
    target: str,
    name: str,
    process_batch: Callable[[Warehouse, DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that merges a stream into the ``target`` tables, resuming from its checkpoint.

    A store supports one writer at a time, so concurrent jobs each need their own ``target``.

    Args:
        name: Identifies the job and its checkpoint within ``target``.
        process_batch: Updates the tables given a micro-batch and its id. The changes are committed
            after it returns.
        every: The trigger interval, such as ``1 minute``. By default the query processes all
            available data and then stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, target)
        feed = f"stream.{name}"
        if batch_id < warehouse.last_batch(feed):
            raise RuntimeError(
                f"the checkpoint of {name} is older than its tables in {target}"
            )
        if warehouse.claim_batch(feed, batch_id):
            process_batch(warehouse, batch_df, batch_id)
            warehouse.commit()

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{target}/_streams/{name}").start()
