"""Read a landing directory as a stream and run jobs over its micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moorline import filesystem
from moorline.scratch import materialized
from moorline.sinks.series_store import BatchId
from moorline.sinks.workspace import Workspace
from moorline.streaming.ledger import ProcessedRowLedger

BatchWriter = Callable[[DataFrame, BatchId], None]


def read_landing_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(folder)


def start(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_writer``, which must be idempotent.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    spark = workspace.spark
    checkpoint = f"{workspace.root}/checkpoints/{name}"

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = filesystem.read_json(spark, f"{checkpoint}/metadata")["id"]
        # Materialize the batch as a table to allow repeated reads with column pruning.
        with materialized(batch_df, spark) as materialized_df:
            batch_writer(materialized_df, BatchId(query_id, batch_number))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_writer = stream_df.writeStream.trigger(**trigger).foreachBatch(write_batch)
    return stream_writer.option("checkpointLocation", checkpoint).start()


def start_deduplicated(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``start``, but deduplicate rows within and across micro-batches."""
    ledger = ProcessedRowLedger(workspace, name)

    def write_new_rows(batch_df: DataFrame, batch_id: BatchId) -> None:
        with ledger.new_rows(batch_df) as new_df:
            batch_writer(new_df, batch_id)

    return start(workspace, name, stream_df, write_new_rows, interval)
