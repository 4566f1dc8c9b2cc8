"""Regression model that predicts request wait times from the source's size and time estimates."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from moorline.functions.columns import case_when
from moorline.functions.times import parse_iso, seconds_between, timestamp_literal
from moorline.operators.deliveries import get_ready_times
from moorline.operators.lookups import join_lookup

_NEGLIGIBLE_VARIANCE = 1e-9
# Clamps extreme extrapolations so that predictions stay positive and finite.
_MAX_LOG_WAIT = 700.0


@dataclass(frozen=True)
class WaitModel:
    """Power-law model: log wait time is linear in the logs of estimated size and time."""

    intercept: float
    size_weight: float
    time_weight: float

    def predicted_seconds(self) -> Column:
        """Return the predicted wait in seconds for a row from ``compute_request_waits``."""
        log_wait = (
            col("log_size") * self.size_weight + col("log_time") * self.time_weight
        )
        capped_log_wait = least(log_wait + self.intercept, lit(_MAX_LOG_WAIT))
        return exp(greatest(capped_log_wait, lit(-_MAX_LOG_WAIT)))


def compute_request_waits(
    request_log: DataFrame, listed_files: DataFrame, split_time: datetime
) -> DataFrame:
    """Return the requests that have estimates, with their ``wait_seconds`` and ``role``.

    Undelivered requests are ``open``. Delivered requests are ``train`` if they were made before
    ``split_time``, and ``test`` otherwise.
    """
    est_size = col("estimated.size_calculation")
    est_time = col("estimated.time_calculation")
    requests = request_log.filter((est_size > 0) & (est_time > 0)).select(
        "file_path",
        "result.listing",
        parse_iso("result.request_dt").alias("requested"),
        log(est_size).alias("log_size"),
        log(est_time).alias("log_time"),
    )
    wait_seconds = seconds_between("requested", "ready_at")
    role = case_when(
        (col("wait_seconds").isNull(), "open"),
        (col("requested") < timestamp_literal(split_time), "train"),
        otherwise="test",
    )
    timestamped_requests = requests.dropna(subset="requested")
    return (
        join_lookup(
            timestamped_requests, get_ready_times(listed_files), ["listing"], "left"
        )
        .withColumn("wait_seconds", when(wait_seconds > 0, wait_seconds))
        .withColumn("role", role)
    )


def fit_wait_model(waits: DataFrame) -> WaitModel | None:
    """Fit the model by least squares from aggregated moments. Return None if ``waits`` is empty.

    The two estimates are nearly collinear. Size is fitted first, and time is added only if the
    extra variance it explains justifies another parameter under the Bayesian information criterion.
    """
    log_values = waits.selectExpr(
        "log_size AS a", "log_time AS b", "ln(wait_seconds) AS y"
    )
    moments = log_values.agg(
        count("*").alias("n"),
        *[avg(name).alias(name) for name in "aby"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("aa", "ab", "ay", "bb", "by", "yy")
        ],
    ).first()
    if moments.n == 0:
        return None

    has_size_variance = moments.aa > _NEGLIGIBLE_VARIANCE
    wait_on_size_slope = moments.ay / moments.aa if has_size_variance else 0.0
    time_on_size_slope = moments.ab / moments.aa if has_size_variance else 0.0
    time_residual_var = moments.bb - time_on_size_slope * moments.ab
    wait_residual_var = moments.yy - wait_on_size_slope * moments.ay
    residual_cov = moments.by - time_on_size_slope * moments.ay

    time_weight = 0.0
    if min(time_residual_var, wait_residual_var) > _NEGLIGIBLE_VARIANCE:
        unexplained_fraction = 1 - residual_cov**2 / (
            time_residual_var * wait_residual_var
        )
        if unexplained_fraction < math.exp(-math.log(moments.n) / moments.n):
            time_weight = residual_cov / time_residual_var
    size_weight = wait_on_size_slope - time_weight * time_on_size_slope
    intercept = moments.y - size_weight * moments.a - time_weight * moments.b
    return WaitModel(intercept, size_weight, time_weight)
