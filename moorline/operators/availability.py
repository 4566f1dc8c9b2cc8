"""Compute each stream's data availability by calendar hour, day and month.

Readings are first aggregated into counts per stream and bin. Window functions run over those
counts, so window size is bounded by the number of bins, regardless of a stream's sampling rate.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from moorline.functions import names
from moorline.functions.columns import case_when, floor_div, null_to_zero, merge_maps
from moorline.functions.times import (
    MICROS_PER_HOUR,
    first_hour_of_month,
    from_micros,
    has_valid_time,
    hour_number,
    month_of_hour,
    month_start,
    sensor_timestamp,
)
from moorline.session import parallelism

DOCUMENT_KEY = ("resolution", "inst_rd")


@dataclass(frozen=True)
class Resolution:
    """A calendar binning that maps hours to consecutive bin numbers, and bins to label hours."""

    bin_of_hour: Callable[[Column], Column]
    label_hour: Callable[[Column], Column]

    def label(self, bin_number: Column) -> Column:
        """Return the bin's key in Unix epoch seconds."""
        return self.label_hour(bin_number) * 3600


RESOLUTIONS = {
    "hourly": Resolution(lambda hour: hour, lambda hour: hour),
    "daily": Resolution(lambda hour: floor_div(hour, 24), lambda day: day * 24),
    # Downstream consumers expect each month to be keyed by 00:00 on its last day.
    "monthly": Resolution(
        month_of_hour, lambda month: first_hour_of_month(month + 1) - 24
    ),
}


def _fill_empty_bins(counts: DataFrame, *keys: str) -> DataFrame:
    """Add a ``row_count`` of 0 for each missing ``bin`` between a key's first and last bins."""
    current_bin = col("bin")
    next_bin = lead(current_bin).over(Window.partitionBy(*keys).orderBy(current_bin))
    spans = counts.withColumn("_last", coalesce(next_bin - 1, current_bin))
    all_bins = spans.withColumn("_bin", explode(sequence(current_bin, "_last")))
    row_count = when(col("_bin") == current_bin, col("row_count")).otherwise(0)
    filled = all_bins.withColumns({"row_count": row_count, "bin": col("_bin")})
    return filled.drop("_last", "_bin")


def availability(rows: DataFrame, resolution: str) -> DataFrame:
    """Count rows per stream and calendar bin, including empty bins.

    Streams with any missing time are excluded because their counts would be unreliable.
    """
    binning = RESOLUTIONS[resolution]
    counts = (
        rows.select("table_name", hour_number().alias("hour"))
        .groupBy("table_name", binning.bin_of_hour(col("hour")).alias("bin"))
        .agg(count("*").alias("row_count"))
    )
    # Missing times fall into a null bin, which sorts first.
    first_bin = first("bin").over(Window.partitionBy("table_name").orderBy("bin"))
    valid_counts = counts.withColumn("first_bin", first_bin).dropna(subset="first_bin")
    return _fill_empty_bins(valid_counts, "table_name").select(
        "table_name", binning.label(col("bin")).alias("bin_epoch_s"), "row_count"
    )


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Count rows per stream and non-empty ``hour`` number. Missing times have a null hour."""
    by_hour = rows.groupBy("table_name", hour_number().alias("hour"))
    return by_hour.agg(count("*").alias("row_count"))


def _build_dense_bin_map(bins: Column, resolution: Column) -> Column:
    """Build a zero-filled map of label to count from a stream's sorted non-empty bins."""

    def pad_with_zeros(entry: Column, index: Column) -> Column:
        gap = null_to_zero(get(bins, index + 1)["bin"] - entry["bin"] - 1).cast("int")
        return concat(
            array(entry["row_count"]), array_repeat(lit(0).cast("bigint"), gap)
        )

    def format_label(bin_number: Column) -> Column:
        labels = [
            (resolution == name, binning.label(bin_number))
            for name, binning in RESOLUTIONS.items()
        ]
        return case_when(*labels).cast("string")

    bin_numbers = sequence(bins[0]["bin"], element_at(bins, -1)["bin"])
    counts = flatten(transform(bins, pad_with_zeros))
    return map_from_arrays(transform(bin_numbers, format_label), counts)


def build_availability_documents(counts: DataFrame) -> DataFrame:
    """Roll up ``hourly_counts`` into a stream -> bin -> count map per resolution and instrument."""
    bin_structs = [
        struct(
            lit(name).alias("resolution"), binning.bin_of_hour(col("hour")).alias("bin")
        )
        for name, binning in RESOLUTIONS.items()
    ]
    binned = (
        # Filling empty bins expands the data, so these partitions must not be coalesced.
        counts.repartition(parallelism(counts.sparkSession), "table_name")
        .select("table_name", "row_count", inline(array(*bin_structs)))
        .groupBy("table_name", "resolution", "bin")
        .agg(F.sum("row_count").alias("row_count"))
    )
    entries = (
        binned.groupBy("table_name", "resolution")
        .agg(sort_array(collect_list(struct("bin", "row_count"))).alias("cells"))
        .withColumn("counts", _build_dense_bin_map(col("cells"), col("resolution")))
    )
    streams = map_from_entries(
        collect_list(struct(names.method_and_stream(), "counts"))
    )
    by_document = entries.groupBy("resolution", names.designator_of().alias("inst_rd"))
    return by_document.agg(streams.alias("streams"))


def extract_hourly_counts(documents: DataFrame) -> DataFrame:
    """Reconstruct ``hourly_counts`` from availability documents."""
    entries = documents.filter(col("resolution") == "hourly").select(
        "inst_rd", explode("streams").alias("data_stream", "counts")
    )
    bins = entries.select("*", explode("counts").alias("label", "row_count"))
    return bins.filter(col("row_count") > 0).select(
        concat_ws("-", "inst_rd", "data_stream").alias("table_name"),
        floor_div(col("label").cast("bigint"), 3600).alias("hour"),
        "row_count",
    )


def merge_documents(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert the documents and stream entries of ``fresh`` into ``published``."""
    existing = published.withColumnRenamed("streams", "earlier")
    streams = coalesce(merge_maps("earlier", "streams"), "streams", "earlier")
    return fresh.join(existing, list(DOCUMENT_KEY), "full").select(
        *DOCUMENT_KEY, streams.alias("streams")
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return the bin range and the bin, empty bin and row counts per document and stream."""
    entries = documents.select(
        *DOCUMENT_KEY, explode("streams").alias("data_stream", "counts")
    )
    counts = map_values("counts")
    labels = map_keys("counts").cast("array<bigint>")
    return entries.select(
        *DOCUMENT_KEY,
        "data_stream",
        size(counts).cast("bigint").alias("bins"),
        (size(counts) - size(array_remove(counts, 0)))
        .cast("bigint")
        .alias("empty_bins"),
        aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "row_count"
        ),
        array_min(labels).alias("first_bin"),
        array_max(labels).alias("last_bin"),
    )


def data_gaps(rows: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps of at least ``min_hours`` consecutive empty hours within each stream."""
    hours = (
        rows.filter(has_valid_time())
        .groupBy("table_name", hour_number().alias("hour"))
        .agg(F.min("time_s").alias("first_s"), F.max("time_s").alias("last_s"))
    )
    stream_window = Window.partitionBy("table_name").orderBy("hour")
    gap_start_hour = col("before.hour") + 1
    return (
        hours.withColumn("before", lag(struct("hour", "last_s")).over(stream_window))
        .filter(col("hour") - gap_start_hour >= min_hours)
        .select(
            "table_name",
            from_micros(gap_start_hour * MICROS_PER_HOUR).alias("gap_start"),
            from_micros(col("hour") * MICROS_PER_HOUR).alias("gap_end"),
            (col("hour") - gap_start_hour).alias("empty_hours"),
            sensor_timestamp("before.last_s").alias("last_before"),
            sensor_timestamp("first_s").alias("first_after"),
        )
    )


def site_uptime(rows: DataFrame) -> DataFrame:
    """Compute the fraction of expected stream hours that have data, per site and month.

    A stream's expected hours run from its first reading to its last.
    """
    months = (
        hourly_counts(rows.filter(has_valid_time()))
        .repartition("table_name")
        .groupBy("table_name", month_of_hour("hour").alias("bin"))
        .agg(
            count("*").alias("row_count"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
    )
    stream_window = Window.partitionBy("table_name")
    months_with_bounds = months.withColumns(
        {
            "first_hour": F.min("first_hour").over(stream_window),
            "last_hour": F.max("last_hour").over(stream_window),
        }
    )
    expected_start = greatest("first_hour", first_hour_of_month("bin"))
    expected_end = least(col("last_hour") + 1, first_hour_of_month(col("bin") + 1))
    site = names.segment("table_name", 0)
    return (
        _fill_empty_bins(months_with_bounds, "table_name")
        .groupBy(site.alias("site"), month_start("bin").alias("month_start"))
        .agg(
            count("*").alias("streams"),
            F.sum(expected_end - expected_start).alias("expected_hours"),
            F.sum("row_count").alias("covered_hours"),
        )
        .withColumn("uptime", col("covered_hours") / col("expected_hours"))
    )
