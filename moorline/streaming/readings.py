"""Streaming jobs for landed readings. Each processes a row once, even if it is redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from moorline.functions.columns import is_true, null_to_zero
from moorline.functions.times import has_valid_time, hour_number
from moorline.operators.alignment import onto_axis_where_it_fits
from moorline.operators.calculations import RANGE_TEST, Calculations
from moorline.operators.cleaning import ROW_KEY, clean_rows
from moorline.operators.coverage import filter_after_high_water_marks
from moorline.operators.deliveries import requested_entries
from moorline.operators.file_checks import TIME_KEY, repeated_times, times_landed_again
from moorline.operators.lookups import broadcast_if_small, join_lookup
from moorline.plans.append import current_stores, not_yet_stored
from moorline.plans.flags import get_flag_watermarks
from moorline.scratch import materialize, materialized
from moorline.session import run_concurrently, union_all
from moorline.sinks.series_store import BatchId
from moorline.sinks.sharded_table import NO_SHUFFLE, ShardedTable
from moorline.sinks.workspace import READING_WEEK_EXPR, WEEK_SECONDS, Workspace
from moorline.streaming import runner


def start_appending(
    workspace: Workspace,
    landed: DataFrame,
    listed_files: DataFrame,
    request_log: DataFrame,
    stores: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that cleans incoming rows, aligns them to their store's axis and appends them.

    Rows with no timestamp are quarantined with a ``reason``, as are rows from refresh deliveries,
    which resend a whole series. The refresh file list and the axes are read once at startup.
    Rows already stored by a nightly run are skipped, and nightly runs skip rows stored here.
    """
    refresh_entries = requested_entries(listed_files, request_log, "refresh")
    rejected_files = materialize(
        refresh_entries.select(
            "file_id", lit("REFRESH_PAYLOAD").alias("reason")
        ).distinct()
    )
    store = workspace.stores
    stores_with_axis = current_stores(store, stores).dropna(subset="bin")
    axes = materialize(stores_with_axis.selectExpr("table_name", "bin AS axis"))
    rejected_files, axes = broadcast_if_small(rejected_files), broadcast_if_small(axes)
    reason = coalesce(when(col("time_s").isNull(), "MISSING_TIME"), "reason")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_df = not_yet_stored(
            batch_df, store, store.contents().filter(~is_true("streamed"))
        )
        checked = join_lookup(batch_df, rejected_files, ["file_id"], "left").withColumn(
            "reason", reason
        )
        valid_df = checked.filter("reason IS NULL")
        rejected_df = checked.filter("reason IS NOT NULL")
        aligned_df = onto_axis_where_it_fits(
            join_lookup(valid_df, axes, ["table_name"], "left")
        )
        run_concurrently(
            workspace.spark,
            lambda: store.append(aligned_df.drop("reason"), batch=batch_id),
            lambda: workspace.quarantine.append(rejected_df, batch=batch_id),
        )

    cleaned = clean_rows(landed).drop("observed_at")
    return runner.start_deduplicated(
        workspace, "append", cleaned, write_batch, interval
    )


def start_flagging(
    workspace: Workspace,
    landed: DataFrame,
    limits: DataFrame,
    statuses: DataFrame,
    calculations: Calculations = RANGE_TEST,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that flags readings past each registered stream's high-water mark.

    High-water marks are read once at startup. Rows arrive out of order, so a reading's neighbours
    are not yet known; calculations that need them are rejected and left to the nightly run.
    """
    if unsupported := calculations.needing_neighbours():
        raise ValueError(
            f"landing rows have no settled neighbours for: {', '.join(unsupported)}"
        )
    watermarks = broadcast_if_small(
        materialize(get_flag_watermarks(limits, statuses).drop("due"))
    )
    new_rows = filter_after_high_water_marks(
        landed, watermarks, *limits.drop("table_name").columns
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        workspace.flags.append(calculations.run_on(batch_df), batch=batch_id)

    return runner.start_deduplicated(
        workspace, "flags", new_rows, write_batch, interval
    )


def hourly_counts_table(workspace: Workspace) -> ShardedTable:
    """Return the ``start_counting`` table; ``last_batch`` is the last batch to add to a count."""
    return workspace.table(
        "hourly_counts",
        "table_name string, bin_epoch_s bigint, row_count bigint, last_batch bigint",
        sort_by=["table_name", "bin_epoch_s"],
        shard_by=f"bin_epoch_s div {WEEK_SECONDS}",
    )


def start_counting(
    workspace: Workspace, landed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains counts of landed rows per stream and hour."""
    table = hourly_counts_table(workspace)
    group_keys = ["table_name", "bin_epoch_s"]

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_hash = xxhash64(lit(batch_id.query), lit(batch_id.number))
        # A batch replayed after a restart must not be counted twice.
        already_counted = bool_or(col("last_batch") == batch_hash)
        increment = when(already_counted, 0).otherwise(count("obs"))

        def merge_counts(existing: DataFrame) -> DataFrame:
            by_bin = union_all([existing, batch_df]).groupBy(*group_keys)
            return by_bin.agg(
                (null_to_zero(F.sum("row_count")) + increment).alias("row_count"),
                when(increment > 0, batch_hash)
                .otherwise(F.max("last_batch"))
                .alias("last_batch"),
            )

        table.rewrite(batch_df, merge_counts)

    binned = landed.filter(has_valid_time()).withColumn(
        "bin_epoch_s", hour_number() * 3600
    )
    positions = binned.select(*ROW_KEY, *group_keys, "time_s")
    return runner.start_deduplicated(
        workspace, "hourly_counts", positions, write_batch, interval
    )


def duplicate_alerts_table(workspace: Workspace) -> ShardedTable:
    """Return the table maintained by ``start_duplicate_alerts``."""
    return workspace.table(
        "duplicate_alerts",
        """
        table_name string, time_s double, copies bigint, files bigint, first_file_id bigint,
        within_file boolean
        """,
        sort_by=["table_name", "time_s"],
        shard_by=READING_WEEK_EXPR,
    )


def start_duplicate_alerts(
    workspace: Workspace, landed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one alert per stream and duplicate timestamp.

    A timestamp is a duplicate if it occurs at multiple row positions, within or across files.
    Previously seen timestamps are stored in a table, and each batch reads only the weeks it covers.
    Alerts for the batch's timestamps are recomputed, so replaying a batch is idempotent.
    """
    spark = workspace.spark
    history_table = workspace.sightings
    alerts_table = duplicate_alerts_table(workspace)

    def write_batch(batch_df: DataFrame, _: BatchId) -> None:
        history_table.recover()
        streams = batch_df.select("table_name").distinct()
        history = join_lookup(
            history_table.read(near=batch_df), streams, ["table_name"], "left_semi"
        )
        with materialized(times_landed_again(batch_df, history), spark) as candidates:
            duplicates = repeated_times(batch_df.unionByName(history), candidates)
            with materialized(duplicates, spark) as alerts:
                run_concurrently(
                    spark,
                    lambda: alerts_table.upsert(alerts, TIME_KEY),
                    lambda: history_table.append(batch_df, NO_SHUFFLE),
                )

    valid_df = landed.filter(has_valid_time()).select(*TIME_KEY, *ROW_KEY)
    return runner.start(workspace, "duplicate_alerts", valid_df, write_batch, interval)
