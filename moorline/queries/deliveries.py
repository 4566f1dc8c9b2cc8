"""Queries over the files delivered by the source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from moorline.functions.sizes import size_text
from moorline.operators import deliveries, intervals
from moorline.operators.status import get_latest_statuses
from moorline.plans.requests import plan_downloads
from moorline.queries import EXAMPLE_RUN
from moorline.sinks.workspace import Workspace
from moorline.sources.listings import data_files
from moorline.sources.tables import FleetTables

EXAMPLE_RANGE = (datetime(2025, 2, 1), datetime(2025, 3, 1))


def match_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return all listed data and provenance files with metadata parsed from their names."""
    return deliveries.match_files(FleetTables(spark, folder).listed_files)


def listing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's file counts, total size and completion status."""
    return deliveries.summarize_listings(
        FleetTables(spark, folder).listed_files
    ).select(
        "listing",
        "table_name",
        "data_files",
        "provenance_files",
        "unknown_sizes",
        "total_bytes",
        size_text("total_bytes").alias("size_text"),
        "ready",
    )


def files_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data files whose time range is fully contained in ``EXAMPLE_RANGE``."""
    files_df = deliveries.filter_files_in_range(
        FleetTables(spark, folder).listed_files, *EXAMPLE_RANGE
    )
    return files_df.select(
        "file_id", "listing", "table_name", "start_time", "end_time", "size_bytes"
    )


def newest_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stream's latest cached delivery that a refresh can use without a new request."""
    return deliveries.get_latest_caches(FleetTables(spark, folder).listed_files)


def download_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ordered manifest of files to download for all open requests."""
    tables = FleetTables(spark, folder)
    statuses_df = get_latest_statuses(tables.status_log)
    return plan_downloads(
        Workspace.temporary(spark),
        statuses_df,
        tables.request_log,
        tables.listed_files,
        EXAMPLE_RUN,
    )


def file_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of files for the same store whose time ranges overlap."""
    return intervals.file_overlaps(data_files(FleetTables(spark, folder).listed_files))


def rebuild_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the smallest set of listed files needed to rebuild each stream's history."""
    return intervals.find_covering_chains(
        data_files(FleetTables(spark, folder).listed_files)
    )
