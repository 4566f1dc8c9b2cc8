"""Per-stream harvest status and its transitions during a run.

``status`` is the state of the latest request, and ``process_status`` is its processing state.
``data_check`` is true while a request is open, and ``data_response`` identifies that request.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when

from moorline.functions.columns import case_when, is_true
from moorline.functions.names import join_path
from moorline.functions.times import format_iso_timestamp, to_micros
from moorline.operators.coverage import time_span
from moorline.operators.lookups import join_lookup, last_by
from moorline.operators.ordering import along, running_sum
from moorline.settings import Settings

DEFAULTS = {"status": "unknown", "data_ready": False, "data_check": False}
STATUS_COLUMNS = (
    "table_name",
    "last_updated",
    *DEFAULTS,
    "data_response",
    "requested_at",
    "process_status",
    "cloud_location",
    "start_date",
    "end_date",
    "advanced_qaqc_end_date",
    "processed_at",
    "last_refresh",
)

FieldUpdates = Mapping[str, Any]


def get_latest_statuses(status_log: DataFrame) -> DataFrame:
    """Return the latest status record for each stream, filling null state fields with defaults."""
    return last_by(status_log, ["table_name"], ["last_updated", "write_id"]).fillna(
        DEFAULTS
    )


def with_status(streams: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add each stream's current status, or the defaults if it has no status record."""
    return join_lookup(streams, statuses, ["table_name"], "left").fillna(DEFAULTS)


def update_where(statuses: DataFrame, *rules: tuple[Column, FieldUpdates]) -> DataFrame:
    """Update fields in rows that match a rule's condition; earlier rules take precedence.

    All conditions and values are evaluated against the original rows.
    """
    cases: dict[str, list[tuple[Column, Any]]] = {}
    for condition, updates in rules:
        for field, value in updates.items():
            cases.setdefault(field, []).append((condition, value))
    return statuses.withColumns(
        {
            field: case_when(*branches, otherwise=col(field))
            for field, branches in cases.items()
        }
    )


def outcome_in(*outcomes: str) -> Column:
    """Return whether a row's ``outcome`` is one of the given values."""
    return col("outcome").isin(*outcomes)


def reset_for_refresh(statuses: DataFrame, force: bool) -> DataFrame:
    """Clear the QA/QC watermark. A forced refresh also clears the open request and coverage."""
    reset_fields = [
        "advanced_qaqc_end_date",
        *(["start_date", "end_date"] if force else []),
    ]
    statuses = statuses.withColumns(
        {field: lit(None).cast("string") for field in reset_fields}
    )
    return statuses.withColumn("data_check", lit(False)) if force else statuses


def reset_missing_requests(statuses: DataFrame) -> DataFrame:
    """Reset the status of streams whose stored request is missing, so the next run retries them.

    The ``outcome`` is RETRY_DAILY or RETRY_REFRESH depending on the request kind, otherwise ERROR.
    """
    is_daily, is_refresh = (
        col("data_response").endswith(kind) for kind in ("daily", "refresh")
    )
    outcome = case_when(
        (is_daily, "RETRY_DAILY"), (is_refresh, "RETRY_REFRESH"), otherwise="ERROR"
    )
    success_updates = {
        "status": "success",
        "process_status": "success",
        "data_ready": True,
    }
    return update_where(
        statuses.withColumn("outcome", outcome),
        (is_daily, {**success_updates, "data_check": False}),
        (is_refresh, {**DEFAULTS, "process_status": None, "last_refresh": None}),
    )


def is_open() -> Column:
    """Return whether a harvest has an open request, or its processing is pending or failed."""
    return col("data_check") | col("process_status").isin("pending", "failed")


def close_harvests(
    statuses: DataFrame,
    settings: Settings,
    *,
    processed: Column | bool = True,
    refreshed: Column | bool = False,
) -> DataFrame:
    """Record the processing result in statuses that are already joined with their coverage.

    A stream succeeds if it was ``processed`` and its store has a valid timestamp. Its store
    location and coverage are then recorded and its request is closed. All others are marked failed.
    """
    now = settings.now.isoformat()
    succeeded = is_true(lit(processed) & col("end_time").isNotNull())
    success_updates = {
        "process_status": "success",
        "cloud_location": join_path(settings.live_root, "table_name"),
        "start_date": format_iso_timestamp("start_time"),
        "end_date": format_iso_timestamp("end_time"),
        "data_check": False,
    }
    return update_where(
        statuses.select("*", *time_span()).withColumn("processed_at", lit(now)),
        (succeeded, success_updates),
        (succeeded & lit(refreshed), {"last_refresh": now}),
        (~succeeded, {"process_status": "failed"}),
    ).drop("start_time", "end_time")


def failure_streaks(status_log: DataFrame) -> DataFrame:
    """Return the failure count, longest streak and current streak for each stream with failures."""
    failed = is_true((col("status") == "failed") | (col("process_status") == "failed"))
    records = status_log.select(
        "table_name",
        "write_id",
        "last_updated",
        to_micros("last_updated").alias("micros"),
        failed.alias("failed"),
    )
    # Each non-failure record starts a new streak, which may contain no failures.
    with_streak_ids = along(
        records.distinct(),
        ["table_name"],
        ["micros", "write_id"],
        sample_from=records,
        streak=running_sum((~col("failed")).cast("int")),
    )
    streaks = with_streak_ids.groupBy("table_name", "streak").agg(
        count_if("failed").alias("length"),
        F.min(when(col("failed"), col("last_updated"))).alias("since"),
    )
    return (
        streaks.groupBy("table_name")
        .agg(
            F.sum("length").alias("failures"),
            F.max("length").alias("longest_streak"),
            max_by("length", "streak").alias("open_streak"),
            max_by("since", "streak").alias("failing_since"),
        )
        .filter(col("failures") > 0)
    )
