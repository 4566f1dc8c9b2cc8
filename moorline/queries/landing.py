"""Queries that clean and validate landed data before it is stored."""

from pyspark.sql import DataFrame, SparkSession

from moorline.operators import alignment, attributes, cleaning, file_checks
from moorline.operators.coverage import high_water_marks
from moorline.operators.deliveries import requested_files
from moorline.plans import maintenance
from moorline.queries import EXAMPLE_RUN
from moorline.scratch import materialize
from moorline.sinks.workspace import Workspace
from moorline.sources import sheets
from moorline.sources.listings import landed_entries, with_header
from moorline.sources.tables import FleetTables

_ROW_KEY = ("file_id", "obs", "table_name")


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate landed rows, add timestamps and keep only the variables to be stored."""
    return cleaning.clean_observations(FleetTables(spark, folder).observations)


def duplicate_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed files that cannot be appended because they contain duplicate timestamps."""
    return file_checks.duplicate_timestamps(FleetTables(spark, folder).observations)


def drop_empty_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Drop landed rows at timestamps that have an empty quality record."""
    landed_df = FleetTables(spark, folder).observations
    valid_df = maintenance.screen_empty_flags(Workspace.temporary(spark), landed_df)
    return valid_df.select(
        *_ROW_KEY, "time_s", "temperature", *cleaning.get_flag_text_columns(landed_df)
    )


def check_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each landed file's axis with that of its target store."""
    tables = FleetTables(spark, folder)
    return file_checks.check_axes(tables.observations, tables.stores)


def append_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the append and report whether each daily file would be accepted, or why not."""
    tables = FleetTables(spark, folder)
    files_df = requested_files(tables.listed_files, tables.request_log, "daily")
    store_watermarks_df = tables.stores.join(
        high_water_marks(tables.stored_rows), "table_name", "left"
    )
    verdicts_df = file_checks.judge_for_append(
        tables.observations,
        files_df.select(*cleaning.FILE_KEY, "start_ts"),
        store_watermarks_df.selectExpr(
            "table_name", "bin AS axis", "end_time_s AS mark_s"
        ),
    )
    return verdicts_df.select(
        "table_name", "file_id", "file_order", "verdict", "reason"
    )


def pad_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed rows that have an axis, padded to their instrument family's axis size."""
    tables = FleetTables(spark, folder)
    landed_df = cleaning.deduplicate_rows(tables.observations).filter("bin IS NOT NULL")
    axis_sizes_df = alignment.family_axis_sizes(
        tables.observations, sheets.axis_maxima(tables.sheet_rows)
    )
    padded_df = alignment.pad_axes(landed_df, materialize(axis_sizes_df))
    return padded_df.select(*_ROW_KEY, "padded", "bin", "beam")


def reindex_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Reindex each landed row's values to its target store's axis."""
    tables = FleetTables(spark, folder)
    aligned_df = alignment.reindex_axis(
        cleaning.deduplicate_rows(tables.observations), tables.stores
    )
    return aligned_df.select(*_ROW_KEY, "realigned", "beam")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the variables that differ between each landed file and its target store."""
    tables = FleetTables(spark, folder)
    return alignment.schema_drift(tables.listed_files, tables.stores)


def normalize_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized variable attributes of landed files."""
    headers_df = with_header(landed_entries(FleetTables(spark, folder).listed_files))
    return attributes.variable_attributes(headers_df).drop("table_name")


def global_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the global attributes of landed files as they would be stored."""
    tables = FleetTables(spark, folder)
    headers_df = with_header(landed_entries(tables.listed_files))
    attributes_df = attributes.global_attributes(
        headers_df, tables.request_log, EXAMPLE_RUN
    )
    return attributes_df.select("file_id", "attribute", "attr_value")
