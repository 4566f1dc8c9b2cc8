"""Spark session setup and helpers for jobs that share a session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StructType

PARALLELISM_OPTION = "spark.moorline.parallelism"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_CORE = 4
_MIN_ELASTIC_PARALLELISM = 256

RECOMMENDED_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tuned for harvests, which run many short jobs over many small files.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "moorline", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options, which do not affect results.

    Unless configured explicitly, the shuffle partition count is a small multiple of the core
    count. Adaptive query execution then coalesces small partitions.
    """
    merged_options = {**RECOMMENDED_OPTIONS, **(options or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_options).getOrCreate()
    )
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, _PARTITIONS_PER_CORE * parallelism(spark))
    return spark


def parallelism(spark: SparkSession) -> int:
    """Return the number of shards for new tables and of tasks for reading individual files.

    Defaults to the number of cores. With dynamic allocation the default has a lower bound,
    because the cluster starts with few or no executors.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        num_cores = max(num_cores, _MIN_ELASTIC_PARALLELISM)
    return int(spark.conf.get(PARALLELISM_OPTION, str(num_cores)))


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition documents for parallel parsing if there are fewer input files than cores.

    JSON and XML compress so well that Spark would otherwise parse a small table in a single task.
    """
    num_partitions = parallelism(df.sparkSession)
    return (
        df.repartition(num_partitions, partition_key)
        if len(df.inputFiles()) < num_partitions
        else df
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small Spark jobs don't leave executors idle.

    Every step runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select(inline(array(lit(None).cast(row_type)))).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
