"""Data quality queries over the stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moorline.functions.times import from_micros
from moorline.operators import annotations, audits, baselines, clipping
from moorline.operators.calculations import SPIKE_TEST, Calculations
from moorline.operators.spectra import instrument_tests
from moorline.operators.status import get_latest_statuses
from moorline.plans.flags import get_flag_watermarks
from moorline.plans.publish import get_instrument_annotations
from moorline.scratch import materialize
from moorline.sources import responses, sheets
from moorline.sources.tables import FleetTables


def _run(calculations: Calculations, tables: FleetTables) -> DataFrame:
    limits_df = materialize(sheets.get_calculation_limits(tables.sheet_rows))
    return calculations.run(tables.stored_rows, limits_df)


def apply_calculations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a spike flag for each reading in the streams registered for the spike test."""
    flags_df = _run(SPIKE_TEST, FleetTables(spark, folder))
    return flags_df.select(
        "row_id", "table_name", "time_s", col("flag").alias("spike_flag")
    )


def instrument_quality_calculations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flags for registered spectrometers and profilers, one row per reading and test."""
    tables = FleetTables(spark, folder)
    flags_df = _run(instrument_tests(tables.calibrations), tables)
    return flags_df.select(
        "row_id", "calculation", "table_name", "time_s", "flag", "measure"
    )


def flag_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered stream's flag watermark and whether newer data is pending."""
    tables = FleetTables(spark, folder)
    limits_df = sheets.get_calculation_limits(tables.sheet_rows)
    watermarks_df = get_flag_watermarks(
        limits_df, get_latest_statuses(tables.status_log)
    )
    return watermarks_df.select(
        "table_name", from_micros("mark_micros").alias("flagged_until"), "due"
    )


def global_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored values outside their published valid range."""
    tables = FleetTables(spark, folder)
    return audits.range_violations(
        tables.stored_rows, responses.parse_global_ranges(tables.responses)
    )


def annotation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each stream's annotated readings and those marked for exclusion."""
    tables = FleetTables(spark, folder)
    annotations_df = responses.explode_annotations(
        get_instrument_annotations(tables.sheet_rows, tables.responses)
    )
    return annotations.annotation_coverage(tables.stored_rows, annotations_df)


def clipped_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stream's temperature range, excluding outliers."""
    return clipping.compute_clipped_ranges(FleetTables(spark, folder).stored_rows)


def sampling_interval_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stream's typical, upper-quantile and maximum sampling interval."""
    return baselines.compute_sampling_intervals(FleetTables(spark, folder).stored_rows)


def value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lower, median and upper temperature quantiles per stream and month."""
    return baselines.compute_monthly_quantiles(FleetTables(spark, folder).stored_rows)


def daily_cycle_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each stream's daily temperature cycle and count the outlier readings."""
    return baselines.fit_daily_cycles(FleetTables(spark, folder).stored_rows)
