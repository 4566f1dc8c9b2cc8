"""Compute which stored readings are covered by operator annotations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, least, lit, when

from moorline.functions import names
from moorline.functions.columns import floor_div, null_to_zero
from moorline.functions.times import (
    MICROS_PER_HOUR,
    has_valid_time,
    sensor_micros,
    to_micros,
)
from moorline.operators.lookups import join_lookup
from moorline.operators.ordering import along, next_non_null, running_max
from moorline.scratch import materialize

_OPEN_END_MICROS = 2**62
_SCOPE = ("reference_designator", "method", "stream")


def _annotation_intervals(annotations: DataFrame) -> DataFrame:
    """Convert annotations to ``begin`` and ``end`` in microseconds, dropping empty intervals."""
    begin = to_micros("begin_time")
    intervals = annotations.select(
        *_SCOPE,
        "note_index",
        when(begin < -_OPEN_END_MICROS, -_OPEN_END_MICROS)
        .otherwise(begin)
        .alias("begin"),
        least(to_micros("end_time"), lit(_OPEN_END_MICROS)).alias("end"),
        "excluded",
    )
    return materialize(intervals).filter(col("begin") <= col("end"))


def _weighted_points(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pre-aggregate readings into time points, with the reading count as ``weight``.

    In an hour with no annotation boundary, all readings have the same coverage and collapse into
    one point. Only the few hours that contain a boundary keep one point per timestamp.
    """
    boundary_hours = (
        intervals.select(
            "reference_designator", explode(array("begin", "end")).alias("border")
        )
        .select(
            "reference_designator", floor_div("border", MICROS_PER_HOUR).alias("hour")
        )
        .distinct()
        .withColumn("has_border", lit(True))
    )
    readings = (
        df.filter(has_valid_time())
        .select(
            "table_name",
            names.designator_of().alias("reference_designator"),
            sensor_micros().alias("at"),
        )
        .withColumn("hour", floor_div("at", MICROS_PER_HOUR))
    )
    return (
        join_lookup(readings, boundary_hours, ["reference_designator", "hour"], "left")
        .groupBy("table_name", "hour", when(col("has_border"), col("at")))
        .agg(F.min("at").alias("at"), count("*").alias("weight"))
        .select("table_name", "at", "weight")
    )


def _interval_start_events(streams: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return a start event per stream and matching annotation. A null scope is a wildcard."""
    method = names.segment("table_name", 4)
    stream = names.segment("table_name", 5)
    scopes = (
        streams.withColumn("reference_designator", names.designator_of())
        .withColumn("method", explode(array(method, lit(None))))
        .withColumn("stream", explode(array(stream, lit(None))))
    )
    return join_lookup(scopes, intervals, _SCOPE).select(
        "table_name", col("begin").alias("at"), "note_index", "end", "excluded"
    )


def annotation_coverage(df: DataFrame, annotations: DataFrame) -> DataFrame:
    """Count each stream's readings covered by any annotation and by an exclusion annotation.

    Uses a sweep line to avoid a range join. Readings and annotations are ordered by time within
    each stream, and a reading is covered if it is at or before the running maximum of the
    annotation end times.
    """
    intervals = _annotation_intervals(annotations)
    points = materialize(_weighted_points(df, intervals)).filter(names.is_stream_name())
    start_events = _interval_start_events(
        points.select("table_name").distinct(), intervals
    )
    event_time = col("at")
    end = col("end")
    weight = col("weight")
    events = points.unionByName(start_events, allowMissingColumns=True)
    timeline = along(
        events.withColumn("is_reading", weight.isNotNull()),
        ["table_name"],
        ["at", "is_reading", "note_index"],
        annotated_until=running_max(end),
        excluded_until=running_max(when(col("excluded"), end)),
        next_reading=next_non_null(when(col("is_reading"), event_time)),
    )
    return timeline.groupBy("table_name").agg(
        F.sum(weight).alias("row_count"),
        null_to_zero(F.sum(when(event_time <= col("annotated_until"), weight))).alias(
            "annotated_rows"
        ),
        null_to_zero(F.sum(when(event_time <= col("excluded_until"), weight))).alias(
            "excluded_rows"
        ),
        count_if(col("next_reading") <= end).alias("annotations"),
    )
