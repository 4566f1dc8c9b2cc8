"""Row counts, time coverage and high-water marks for each stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from moorline.functions.columns import is_true, null_to_zero
from moorline.functions.times import (
    has_valid_time,
    sensor_micros,
    sensor_timestamp,
    valid_time,
)
from moorline.operators.lookups import join_lookup
from moorline.sources.store_metadata import has_variable, parse_store_documents


def summarize_times(rows: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count``, ``missing_times`` and the min and max valid ``time_s`` per key."""
    time_s = valid_time()
    return rows.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_if(time_s.isNull()).alias("missing_times"),
        F.min(time_s).alias("start_time_s"),
        F.max(time_s).alias("end_time_s"),
    )


def merge_coverage(
    summaries: DataFrame, keys: Sequence[str] = ("table_name",), *extra_aggs: Column
) -> DataFrame:
    """Roll up ``summarize_times`` output by ``keys`` (default: one row per stream)."""
    return summaries.groupBy(*keys).agg(
        null_to_zero(F.sum("row_count")).alias("row_count"),
        null_to_zero(F.sum("missing_times")).alias("missing_times"),
        F.min("start_time_s").alias("start_time_s"),
        F.max("end_time_s").alias("end_time_s"),
        *extra_aggs,
    )


def time_span() -> tuple[Column, Column]:
    """Return the ``start_time`` and ``end_time`` of a coverage row as timestamps."""
    return (
        sensor_timestamp("start_time_s").alias("start_time"),
        sensor_timestamp("end_time_s").alias("end_time"),
    )


def high_water_marks(rows: DataFrame) -> DataFrame:
    """Return the latest valid time as ``end_time_s`` for each stream that has one."""
    valid_rows = rows.filter(has_valid_time())
    return valid_rows.groupBy("table_name").agg(F.max("time_s").alias("end_time_s"))


def filter_after_high_water_marks(
    rows: DataFrame, marks: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return rows with a valid time after ``mark_micros``, for the streams in ``marks``.

    A null high-water mark matches every valid time. ``extra_cols`` are joined in from ``marks``.
    """
    marks = marks.select("table_name", "mark_micros", *extra_cols)
    mark = col("mark_micros")
    joined = join_lookup(rows.filter(has_valid_time()), marks, ["table_name"])
    return joined.filter(mark.isNull() | (sensor_micros() > mark)).drop("mark_micros")


def time_coverage(coverage: DataFrame, stores: DataFrame) -> DataFrame:
    """Return coverage for each stream with rows or a store, and whether the store has ``time``."""
    metadata = parse_store_documents(stores).select(
        "table_name", has_variable("time").alias("has_time")
    )
    return coverage.join(metadata, "table_name", "full").select(
        "table_name",
        null_to_zero("row_count").alias("row_count"),
        null_to_zero("missing_times").alias("missing_times"),
        *time_span(),
        "end_time_s",
        is_true("has_time").alias("has_time"),
    )
