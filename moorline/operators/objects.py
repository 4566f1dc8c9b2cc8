"""Read-only queries over the objects in storage buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, substring_index

from moorline.functions.columns import any_of
from moorline.operators.lookups import join_lookup

LIVE_BUCKET = "live"


def get_top_level_keys(objects: DataFrame, bucket: str) -> DataFrame:
    """Return a bucket's distinct keys that contain no slash, as ``table_name``."""
    top_level = objects.filter(
        (col("bucket_name") == bucket) & ~col("object_key").contains("/")
    )
    return top_level.select(col("object_key").alias("table_name")).distinct()


def find_matching_keys(
    objects: DataFrame,
    bucket: str,
    prefixes: Sequence[str] = (),
    substrings: Sequence[str] = (),
) -> DataFrame:
    """Return a bucket's keys that match any prefix and any substring. Empty filters match all."""
    key = col("object_key")
    matches = objects.filter(col("bucket_name") == bucket)
    if prefixes:
        matches = matches.filter(any_of(key.startswith(prefix) for prefix in prefixes))
    if substrings:
        matches = matches.filter(
            any_of(key.contains(substring) for substring in substrings)
        )
    return matches.groupBy(key).agg(F.max("size_bytes").alias("size_bytes"))


def find_stale_keys(
    objects: DataFrame, live_bucket: str = LIVE_BUCKET, staging_bucket: str = "staging"
) -> DataFrame:
    """Return each staged stream's live files that are absent from its staged rewrite."""
    bucket = col("bucket_name")
    files = objects.filter(
        bucket.isin(live_bucket, staging_bucket)
        & (col("kind") == "file")
        & col("object_key").contains("/")
    ).withColumn("table_name", substring_index("object_key", "/", 1))
    staged_streams = (
        files.filter(bucket == staging_bucket).select("table_name").distinct()
    )
    return (
        join_lookup(files, staged_streams, ["table_name"], "left_semi")
        .groupBy("object_key", "table_name")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            bool_and(bucket == live_bucket).alias("stale"),
        )
        .filter("stale")
        .drop("stale")
    )
