"""Streaming jobs that track harvest progress: status updates and completed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moorline.functions.times import parse_iso, seconds_between
from moorline.operators.lookups import join_lookup
from moorline.operators.status import get_latest_statuses
from moorline.session import run_concurrently
from moorline.sinks.series_store import BatchId
from moorline.sinks.sharded_table import ShardedTable, hash_shard
from moorline.sinks.workspace import Workspace
from moorline.sources.listings import is_ready_marker
from moorline.streaming import runner


def start_status_updates(
    workspace: Workspace, updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts updates into the current status table.

    Updates are compared with the existing row, so a late update never overwrites a newer status.
    """
    table = workspace.status_table

    def write_batch(batch_df: DataFrame, _: BatchId) -> None:
        table.rewrite(
            batch_df,
            lambda existing: get_latest_statuses(existing.unionByName(batch_df)),
        )

    return runner.start(workspace, "current_status", updates, write_batch, interval)


def _table_sharded_by_request_date(
    workspace: Workspace, name: str, schema: str
) -> ShardedTable:
    """Return a table sharded by the listing's request date prefix, so batches touch few shards."""
    shard_by = hash_shard(workspace.spark, "left(listing, 8)")
    return workspace.table(name, schema, ["listing", "file_path"], shard_by)


def ready_requests_table(workspace: Workspace) -> ShardedTable:
    """Return the table maintained by ``start_ready_notifications``."""
    schema = """
        file_path string, table_name string, listing string, ready_at timestamp_ntz,
        wait_seconds double
    """
    return _table_sharded_by_request_date(workspace, "ready_requests", schema)


def start_ready_notifications(
    workspace: Workspace,
    requests: DataFrame,
    entries: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that records each request as ready once its listing has a ready marker.

    Requests and markers can arrive in either order, so both are stored by listing. Each batch
    reads the affected listings and selects the earliest marker for each before joining to the
    requests; a stream-stream join would pair every marker with every request.
    """
    ready_table = ready_requests_table(workspace)
    events_table = _table_sharded_by_request_date(
        workspace,
        "listing_events",
        "listing string, file_path string, table_name string, at timestamp_ntz",
    )
    request_events = requests.select(
        "result.listing",
        "file_path",
        "table_name",
        parse_iso("result.request_dt").alias("at"),
    )
    marker_events = entries.filter(is_ready_marker()).select(
        "listing", col("date_modified").alias("at")
    )
    is_marker = col("file_path").isNull()

    def write_batch(batch_df: DataFrame, _: BatchId) -> None:
        listings = batch_df.select("listing").distinct()
        history = join_lookup(
            events_table.read(listings), listings, ["listing"], "left_semi"
        )
        events = history.unionByName(batch_df)
        markers = (
            events.filter(is_marker)
            .groupBy("listing")
            .agg(F.min("at").alias("ready_at"))
        )
        ready_requests = join_lookup(
            events.filter(~is_marker).distinct(), markers, ["listing"]
        )
        notifications = ready_requests.withColumn(
            "wait_seconds", seconds_between("at", "ready_at")
        )
        run_concurrently(
            workspace.spark,
            lambda: ready_table.replace(notifications.drop("at"), listings),
            lambda: events_table.append(batch_df),
        )

    events = request_events.dropna(subset="listing").unionByName(
        marker_events, allowMissingColumns=True
    )
    return runner.start(workspace, "ready_requests", events, write_batch, interval)
