"""Validation rules that configs and statuses must pass before a run uses them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from moorline.functions.columns import any_of, is_true
from moorline.functions.times import is_malformed_date

REQUEST_STATES = ("started", "pending", "failed", "success", "discontinued", "unknown")
PROCESS_STATES = ("pending", "failed", "success")

Rules = Mapping[str, Column]


def config_rules() -> Rules:
    """Map each validated field of a flattened config to its violation condition."""
    required_fields = ("instrument", "method", "name", "path")
    return {
        **{field: ~is_true(col(field).rlike(r"\S")) for field in required_fields},
        "schedule": col("schedule").isNull(),
        **{field: is_malformed_date(field) for field in ("start_dt", "end_dt")},
    }


def status_rules() -> Rules:
    """Map each validated status field to its violation condition."""
    date_fields = ("requested_at", "processed_at", "last_refresh")
    return {
        "status": ~col("status").isin(*REQUEST_STATES),
        "process_status": ~col("process_status").isin(*PROCESS_STATES),
        **{field: is_malformed_date(field) for field in date_fields},
    }


def violates_any_rule(rules: Rules) -> Column:
    """Return a non-null boolean column that is true if a row violates any rule."""
    return is_true(any_of(rules.values()))


def find_violations(df: DataFrame, rules: Rules, *id_columns: str) -> DataFrame:
    """Return one row per violation, with the invalid ``field`` and its ``bad_value``."""
    checks = [
        struct(
            lit(field).alias("field"),
            col(field).alias("bad_value"),
            rule.alias("broken"),
        )
        for field, rule in rules.items()
    ]
    return (
        df.select(*id_columns, inline(array(*checks))).filter("broken").drop("broken")
    )
