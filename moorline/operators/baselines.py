"""Per-stream baseline statistics for choosing quality test thresholds."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    count_if,
    covar_pop,
    expr,
    lit,
    percentile_approx,
    pmod,
    sin,
    sqrt,
    when,
)

from moorline.functions.columns import floor_div
from moorline.functions.readings import nullify_invalid
from moorline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    has_valid_time,
    hour_number,
    month_of_hour,
    month_start,
    sensor_micros,
)
from moorline.operators.lookups import join_lookup
from moorline.operators.ordering import (
    along,
    previous_non_null,
    get_series_sort_columns,
)
from moorline.scratch import materialize

# A quantile sketch over n values has a rank error of at most n / accuracy.
_INTERVAL_ACCURACY = 1_000
_VALUE_ACCURACY = 5_000
_CYCLE_MIN_ROWS = 24
_CYCLE_MIN_HOURS = 12
_CYCLE_TOLERANCE = 1e-6


def compute_sampling_intervals(rows: DataFrame) -> DataFrame:
    """Compute the median, p95 and maximum interval between each stream's distinct timestamps."""
    sort_cols = get_series_sort_columns(rows)
    times = rows.filter(has_valid_time()).select("table_name", *sort_cols)
    lagged = along(times, ["table_name"], sort_cols, before=previous_non_null("time_s"))
    interval = col("step")
    summary = (
        lagged.withColumn("step", sensor_micros() - sensor_micros("before"))
        .filter(interval > 0)
        .groupBy("table_name")
        .agg(
            count("*").alias("intervals"),
            percentile_approx(interval, [0.5, 0.95], _INTERVAL_ACCURACY).alias(
                "quantiles"
            ),
            F.max(interval).alias("longest_micros"),
        )
    )

    def get_quantile(index: int) -> Column:
        # The sketch stores doubles. Only the longest interval can be big enough to lose precision.
        estimate = col("quantiles")[index]
        return when(estimate < 2**53, estimate).otherwise(col("longest_micros"))

    return summary.select(
        "table_name",
        "intervals",
        get_quantile(0).alias("p50_micros"),
        get_quantile(1).alias("p95_micros"),
        "longest_micros",
    )


def compute_monthly_quantiles(
    rows: DataFrame, variable: str = "temperature"
) -> DataFrame:
    """Compute the p1, p50 and p99 of a variable's valid values per stream and month."""
    levels = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = percentile_approx(variable, list(levels.values()), _VALUE_ACCURACY)
    return (
        rows.filter(has_valid_time() & nullify_invalid(variable).isNotNull())
        .withColumn("hour", hour_number())
        .groupBy("table_name", month_of_hour("hour").alias("month"))
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            "table_name",
            month_start("month").alias("month_start"),
            "value_count",
            *[col("quantiles")[index].alias(name) for index, name in enumerate(levels)],
        )
    )


def fit_daily_cycles(rows: DataFrame, variable: str = "temperature") -> DataFrame:
    """Fit an intercept plus a daily sinusoid to each stream, and count anomalous readings.

    The least-squares fit needs only means and covariances, which support partial aggregation.
    """
    time_of_day = pmod(sensor_micros(), MICROS_PER_DAY)
    angle = col("time_of_day") * (2 * math.pi / MICROS_PER_DAY)
    points = (
        rows.filter(has_valid_time() & nullify_invalid(variable).isNotNull())
        .select(
            "table_name", col(variable).alias("y"), time_of_day.alias("time_of_day")
        )
        .withColumns({"s": sin(angle), "c": cos(angle)})
    )
    hour = floor_div("time_of_day", MICROS_PER_HOUR).cast("int")
    moments = points.groupBy("table_name").agg(
        count("*").alias("row_count"),
        bit_count(bit_or(call_function("shiftleft", lit(1), hour))).alias("hours"),
        *[avg(name).alias(f"mean_{name}") for name in "ysc"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("ss", "cc", "sc", "sy", "cy", "yy")
        ],
    )
    has_enough_data = (col("row_count") >= _CYCLE_MIN_ROWS) & (
        col("hours") >= _CYCLE_MIN_HOURS
    )
    models = moments.filter(has_enough_data).selectExpr(
        "table_name",
        "(sy * cc - cy * sc) / (ss * cc - sc * sc) AS sine_weight",
        "(cy * ss - sy * sc) / (ss * cc - sc * sc) AS cosine_weight",
        "mean_y - sine_weight * mean_s - cosine_weight * mean_c AS level",
        "sqrt(greatest(yy - sine_weight * sy - cosine_weight * cy, 0)) AS scatter",
    )
    residual = expr("y - level - sine_weight * s - cosine_weight * c")
    is_anomaly = F.abs(residual) > col("scatter") * 3 + _CYCLE_TOLERANCE
    return (
        join_lookup(points, materialize(models), ["table_name"])
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            *[
                any_value(name).alias(name)
                for name in ("level", "sine_weight", "cosine_weight")
            ],
            sqrt(avg(residual * residual)).alias("rmse"),
            count_if(is_anomaly).alias("anomalies"),
        )
    )
