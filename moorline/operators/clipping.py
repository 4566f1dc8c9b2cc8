"""Derive range test limits for each stream by iterative sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_max,
    array_min,
    array_repeat,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from moorline.functions.columns import evaluate_once, with_column_evaluated_once
from moorline.functions.readings import nullify_invalid
from moorline.operators.lookups import join_lookup
from moorline.operators.ordering import slice_rows
from moorline.scratch import materialize

# Prevents floating-point error from clipping a value that lies exactly on the limit.
_TOLERANCE_FACTOR = 1 + 1e-12


def compute_clipped_ranges(
    rows: DataFrame,
    variable: str = "temperature",
    sigmas: float = 3.0,
    max_iterations: int = 20,
) -> DataFrame:
    """Compute each stream's range and spread after iteratively clipping values beyond ``sigmas``.

    The readings are scanned once to build a histogram of distinct values. Low-cardinality streams
    are then clipped within a single task; the others use distributed aggregations per iteration.
    """
    values = rows.select(
        "table_name", nullify_invalid(variable).alias("value")
    ).dropna()
    histogram = materialize(
        values.groupBy("table_name", "value").agg(F.count("*").alias("weight"))
    )
    high_cardinality = (
        histogram.groupBy("table_name").count().filter(col("count") > slice_rows(rows))
    )
    if high_cardinality.isEmpty():
        clipped = _clip_in_single_task(histogram, sigmas, max_iterations)
    else:
        small_histograms = join_lookup(
            histogram, high_cardinality, ["table_name"], "left_anti"
        )
        large_histograms = materialize(
            join_lookup(histogram, high_cardinality, ["table_name"], "left_semi")
        )
        clipped = _clip_in_single_task(
            small_histograms, sigmas, max_iterations
        ).unionByName(_clip_distributed(large_histograms, sigmas, max_iterations))
    return clipped.select(
        "table_name",
        "spread.kept",
        (col("total") - col("spread.kept")).alias("removed"),
        col("passes").alias("rounds"),
        "spread.low",
        "spread.high",
        "spread.mean_value",
        "spread.stddev_value",
    )


def _build_stats(
    count: Column, low: Column, high: Column, mean: Column, sum_sq: Column
) -> Column:
    """Build summary statistics for the remaining values, given their sum of squared deviations."""
    all_equal = low == high
    return struct(
        count.alias("kept"),
        low.alias("low"),
        high.alias("high"),
        when(all_equal, low).otherwise(mean).alias("mean_value"),
        when(all_equal, 0.0).otherwise(sqrt(sum_sq / count)).alias("stddev_value"),
    )


def _is_within_bounds(value: Column, stats: Column, sigmas: float) -> Column:
    """Check that a value is within ``sigmas`` of the mean and within the current range.

    Clipping only removes extremes, so no value within the current range has been removed.
    """
    within_sigmas = F.abs(value - stats["mean_value"]) <= stats["stddev_value"] * (
        sigmas * _TOLERANCE_FACTOR
    )
    return within_sigmas & value.between(stats["low"], stats["high"])


def _has_converged(stats: Column, sigmas: float) -> Column:
    return _is_within_bounds(stats["low"], stats, sigmas) & _is_within_bounds(
        stats["high"], stats, sigmas
    )


def _summarize_cells(cells: Column) -> Column:
    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            cells, lit(0.0), lambda acc, x: acc + term(x["value"]) * x["weight"]
        )

    count = aggregate(cells, lit(0).cast("bigint"), lambda acc, x: acc + x["weight"])
    low = array_min(cells["value"])
    high = array_max(cells["value"])

    def compute_stats(mean: Column) -> Column:
        return _build_stats(
            count, low, high, mean, weighted_sum(lambda x: F.pow(x - mean, 2))
        )

    return evaluate_once(weighted_sum(lambda x: x) / count, compute_stats)


def _clip_in_single_task(
    histogram: DataFrame, sigmas: float, max_iterations: int
) -> DataFrame:
    def clip(state: Column, _: Column) -> Column:
        inliers = F.filter(
            "cells",
            lambda cell: _is_within_bounds(cell["value"], state["spread"], sigmas),
        )
        clipped = struct(
            evaluate_once(inliers, _summarize_cells).alias("spread"),
            (state["passes"] + 1).alias("passes"),
        )
        return when(_has_converged(state["spread"], sigmas), state).otherwise(clipped)

    streams = histogram.groupBy("table_name").agg(
        F.sum("weight").alias("total"),
        sort_array(collect_list(struct("value", "weight"))).alias("cells"),
    )
    initial_state = struct(
        _summarize_cells(col("cells")).alias("spread"), lit(0).alias("passes")
    )
    final_state = aggregate(array_repeat(lit(0), max_iterations), initial_state, clip)
    return with_column_evaluated_once(streams, "state", final_state).select(
        "table_name", "total", "state.*"
    )


def _clip_distributed(
    histogram: DataFrame, sigmas: float, max_iterations: int
) -> DataFrame:
    value, weight = col("value"), col("weight")

    def summarize(cells: DataFrame, *extra_keys: str) -> DataFrame:
        mean = F.sum(value * weight) / F.sum(weight)
        means = materialize(cells.groupBy("table_name").agg(mean.alias("mean")))
        sum_sq = F.sum(F.pow(value - col("mean"), 2) * weight)
        stats = _build_stats(
            F.sum(weight), F.min(value), F.max(value), any_value("mean"), sum_sq
        )
        cells_with_mean = join_lookup(cells, means, ["table_name"])
        return cells_with_mean.groupBy("table_name", *extra_keys).agg(
            stats.alias("spread")
        )

    states = summarize(histogram).withColumns(
        {"total": col("spread.kept"), "passes": lit(0)}
    )
    converged = _has_converged(col("spread"), sigmas)
    for iteration in range(1, max_iterations + 1):
        states = materialize(states)
        unconverged = states.filter(~converged)
        if unconverged.isEmpty():
            break
        cells = join_lookup(histogram, unconverged, ["table_name"])
        inliers = cells.filter(_is_within_bounds(value, col("spread"), sigmas)).drop(
            "spread"
        )
        clipped = summarize(inliers, "total").withColumn("passes", lit(iteration))
        states = states.filter(converged).unionByName(clipped)
    return states
