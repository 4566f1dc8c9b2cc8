"""Find and read small text documents in directory trees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from moorline import filesystem
from moorline.session import parallelism, session_options


def _listing_options(spark: SparkSession) -> dict[str, str]:
    """Cap listing parallelism; Spark's default of one task per folder is slow for tiny folders."""
    num_tasks = str(parallelism(spark))
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}


def find_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively find files whose name matches a glob, and add their ``relative_path``.

    The other columns come from Spark's ``binaryFile`` source; a file is only opened if its
    ``content`` is selected.
    """
    reader = spark.read.format("binaryFile")
    with session_options(spark, _listing_options(spark)):
        files = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
            folder
        )
    relative_path_start = len(filesystem.qualify_path(spark, folder).rstrip("/")) + 2
    # Coalesce because Spark packs at most 32 files into a partition, however small they are.
    files = files.coalesce(parallelism(spark))
    return files.withColumn("relative_path", substr("path", lit(relative_path_start)))


def text_content() -> Column:
    """Decode the ``content`` column from ``find_files`` as UTF-8 text."""
    return col("content").cast("string")
