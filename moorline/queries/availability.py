"""Data availability queries over the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from moorline.operators import availability
from moorline.sources.tables import FleetTables


def availability_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows per stream and hour, including empty hours."""
    return availability.availability(FleetTables(spark, folder).stored_rows, "hourly")


def availability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows per stream and day, including empty days."""
    return availability.availability(FleetTables(spark, folder).stored_rows, "daily")


def availability_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows per stream and month, including empty months."""
    return availability.availability(FleetTables(spark, folder).stored_rows, "monthly")


def data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of three hours or more in each stream."""
    return availability.data_gaps(FleetTables(spark, folder).stored_rows)


def site_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of stream-hours with data per site and month."""
    return availability.site_uptime(FleetTables(spark, folder).stored_rows)
