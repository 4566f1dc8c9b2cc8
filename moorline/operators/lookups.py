"""Skew-tolerant deduplication and lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    left,
    length,
    max_by,
    min_by,
    octet_length,
    struct,
    to_json,
)

BROADCAST_BYTES_OPTION = "spark.moorline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 1024**2


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(struct(*value_columns), struct(*order)).alias("_picked")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def first_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key; see ``first_by``."""
    return _select_row_per_key(rows, keys, order, max_by)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table that has one row per key, using null-safe equality.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions
    across tasks. It skips this skew optimization when an aggregate before or after the join shares
    its partitioning. Null-safe equality partitions differently from any aggregate, so the
    optimization still applies. Consecutive lookups on the same keys do share a partitioning, so
    join those lookups to each other first.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast join if the lookup is small enough, and a sort-merge join otherwise.

    Spark estimates size from compressed files, a poor proxy for memory use, so it has to be
    conservative. Rescanning a materialized lookup is worthwhile to avoid shuffling full readings.
    """
    max_bytes = lookup.sparkSession.conf.get(
        BROADCAST_BYTES_OPTION, str(_DEFAULT_BROADCAST_BYTES)
    )
    (size_bytes,) = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return lookup.hint("broadcast" if (size_bytes or 0) <= int(max_bytes) else "merge")


def distinct_lengths(rows: DataFrame, column: str) -> Column:
    """Return an array of a column's distinct string lengths; the longest string bounds its size."""
    return rows.agg(collect_set(length(column))).scalar()


def explode_prefixes(rows: DataFrame, column: str, lengths: Column) -> DataFrame:
    """Emit one row for each ``prefix`` of a column that has one of the given lengths.

    This turns a "starts with" join into an equi-join, so Spark avoids comparing all pairs.
    """
    return (
        rows.withColumn("_lengths", lengths)
        .withColumn("_length", explode("_lengths"))
        .filter(col("_length") <= length(column))
        .withColumn("prefix", left(column, "_length"))
        .drop("_lengths", "_length")
    )
