"""DataFrame operations that avoid moving a whole table, or all rows of a key, into one task."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from moorline.scratch import materialize, materialized
from moorline.session import session_options

_PIVOT_ACCURACY = 10_000
_INTERIM_TABLES: ContextVar[ExitStack | None] = ContextVar(
    "interim_tables", default=None
)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and immediately delete its shuffle files to free disk space."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_options(df.sparkSession, cleanup_conf):
        if cleanup_stack := _INTERIM_TABLES.get():
            return cleanup_stack.enter_context(materialized(df, df.sparkSession))
        return materialize(df)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result, then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as cleanup_stack:
            token = _INTERIM_TABLES.set(cleanup_stack)
            try:
                result = operator(*args, **kwargs)
            finally:
                _INTERIM_TABLES.reset(token)
            return materialize_and_clean_shuffles(result)

    return wrapper


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def deduplicate_by_doc_id(docs: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row for each ``doc_id``, ordered by ``order_by``."""
    rank_column = unique_column_name(docs, "place")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(order_by))
    return (
        docs.withColumn(rank_column, row_number)
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: Column,
    order_by: Sequence[Column],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same ``key``. Null is a valid key.

    Rows are range-partitioned evenly, regardless of key cardinality. Each partition is summed
    independently, and only a key's per-partition totals go to a single task. ``df`` is read twice.
    """
    ranged_df = df.withColumn("_key", struct(key)).repartitionByRange("_key", *order_by)
    ranged_df = materialize_and_clean_shuffles(
        ranged_df.withColumn("_range", spark_partition_id())
    )

    def sum_preceding(values: Column, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(values).over(preceding_rows), lit(0))

    totals_df = ranged_df.groupBy("_key", "_range").agg(F.sum(value).alias("total"))
    offset = sum_preceding(col("total"), Window.partitionBy("_key").orderBy("_range"))
    local_sum = sum_preceding(
        value, Window.partitionBy("_key", "_range").orderBy(*order_by)
    )
    return (
        ranged_df.join(
            totals_df.select("_key", "_range", offset.alias("_carried")),
            ["_key", "_range"],
        )
        .withColumn(output_column, col("_carried") + local_sum)
        .drop("_key", "_range", "_carried")
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact ``k``-th largest value (1-based) of a column that contains no nulls.

    Each pass uses two approximate quantiles as pivots, then exact counts to find the range that
    contains the value. A pass keeps about 0.1% of the rows, and no sort is needed.
    """
    value, n_remaining = col(column), df.count()
    if not 1 <= k <= n_remaining:
        raise ValueError(f"there is no value number {k} among {n_remaining}")
    while True:
        target_quantile = 1 - (k - 0.5) / n_remaining
        margin = 4 / _PIVOT_ACCURACY
        quantiles = [
            max(target_quantile - margin, 0.0),
            min(target_quantile + margin, 1.0),
        ]
        low, high = df.select(
            percentile_approx(value, quantiles, _PIVOT_ACCURACY)
        ).first()[0]
        between = (value < high) & (value > low)
        predicates = [
            value > high,
            value == high,
            between,
            (value == low) & (value < high),
            value < low,
        ]
        counts = df.select(*map(count_if, predicates)).first()
        for predicate, pivot, n_remaining in zip(
            predicates, [None, high, None, low, None], counts
        ):
            if k <= n_remaining:
                break
            k -= n_remaining
        if pivot is not None:
            return pivot
        df = df.filter(predicate)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest reachable node.

    ``edge_list`` has two integer columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest. A high-degree node's neighbours are reduced to their
    minimum before the shuffle, and joins read materialized tables so Spark can split skewed keys.
    """
    endpoints = greatest(*edge_list.columns).alias("high"), least(
        *edge_list.columns
    ).alias("low")
    edges = materialize_and_clean_shuffles(
        edge_list.select(*endpoints).filter("high != low").distinct()
    )

    def find_min_neighbours(edges: DataFrame) -> DataFrame:
        return materialize_and_clean_shuffles(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))
        )

    while not _is_star_forest(edges):
        joined_df = edges.join(
            find_min_neighbours(edges), col("low") == col("node"), "left"
        )
        edges = materialize_and_clean_shuffles(
            joined_df.select("high", coalesce("least", "low").alias("low")).distinct()
        )
        min_neighbours = find_min_neighbours(edges)
        siblings = edges.join(min_neighbours, col("high") == col("node")).filter(
            "low != least"
        )
        edges = materialize_and_clean_shuffles(
            siblings.select("low", "least")
            .union(min_neighbours)
            .toDF("high", "low")
            .distinct()
        )
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("high", lit(True)).union(edges.select("low", lit(False)))
    is_internal = bool_or("has_smaller") & (count("*") > 1)
    nodes = (
        endpoints.toDF("node", "has_smaller")
        .groupBy("node")
        .agg(is_internal.alias("inner"))
    )
    return nodes.filter(col("inner")).count() == 0
