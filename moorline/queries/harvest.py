"""Queries that plan and run the harvest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moorline.functions.times import parse_iso
from moorline.operators import planning, status, validation
from moorline.operators.coverage import summarize_times
from moorline.plans import maintenance
from moorline.plans.harvest import Harvest
from moorline.queries import EXAMPLE_RUN, OPTIONAL_VARIABLES
from moorline.sinks.workspace import Workspace
from moorline.sources.tables import FleetTables


def _build_harvest(spark: SparkSession, folder: str) -> Harvest:
    tables = FleetTables(spark, folder)
    workspace = Workspace.temporary(
        spark,
        stored_rows=tables.stored_rows,
        status_log=tables.status_log,
        request_log=tables.request_log,
    )
    return Harvest(
        workspace, tables, EXAMPLE_RUN, optional_variables=OPTIONAL_VARIABLES
    )


def daily_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly harvest and return the outcome for each stream."""
    return _build_harvest(spark, folder).run_daily()


def refresh_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the streams configured for refresh and return the outcome for each."""
    return _build_harvest(spark, folder).run_refresh()


def fleet_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configs selected for a nightly run, with their run options."""
    tables = FleetTables(spark, folder)
    dispatched_df = planning.dispatch(
        planning.flatten_configs(tables.stream_configs), tables.sheet_rows
    )
    return dispatched_df.select(
        "config_path", "table_name", "refresh", "force_harvest", "derive_flags"
    )


def check_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid fields that would cause a run to reject a config."""
    configs_df = planning.flatten_configs(FleetTables(spark, folder).stream_configs)
    return validation.find_violations(
        configs_df, validation.config_rules(), "config_path"
    )


def check_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown states and malformed dates in the status log."""
    status_log_df = FleetTables(spark, folder).status_log
    violations_df = validation.find_violations(
        status_log_df, validation.status_rules(), "write_id", "table_name"
    )
    return violations_df.select(
        "write_id", "field", "table_name", "bad_value"
    ).distinct()


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest harvest status of each configured stream."""
    tables = FleetTables(spark, folder)
    streams_df = (
        planning.flatten_configs(tables.stream_configs).select("table_name").dropna()
    )
    statuses_df = status.with_status(
        streams_df.distinct(), status.get_latest_statuses(tables.status_log)
    )
    return statuses_df.select(
        "table_name",
        "write_id",
        "last_updated",
        "status",
        "process_status",
        "data_ready",
        "data_check",
        "data_response",
        "start_date",
        "end_date",
        "last_refresh",
    )


def source_end_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the end time of each config's source data, or the reason it is unavailable."""
    tables = FleetTables(spark, folder)
    configs_df = planning.flatten_configs(tables.stream_configs)
    return planning.with_source_end(configs_df, tables.responses).select(
        "config_path", col("source_state").alias("outcome"), "source_end"
    )


def harvest_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action the next run would take for each config."""
    tables = FleetTables(spark, folder)
    return (
        planning.flatten_configs(tables.stream_configs)
        .transform(status.with_status, status.get_latest_statuses(tables.status_log))
        .transform(planning.with_source_end, tables.responses)
        .select(
            "config_path", "table_name", planning.harvest_decision().alias("decision")
        )
    )


def finalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Finalize open harvests and return their rows from the current status table."""
    tables = FleetTables(spark, folder)
    workspace = Workspace.temporary(spark, status_log=tables.status_log)
    coverage_df = summarize_times(tables.stored_rows, "table_name")
    finalized_df = maintenance.finalize_statuses(workspace, coverage_df, EXAMPLE_RUN)
    date_cols = ("start_date", "end_date", "processed_at", "last_refresh")
    updated_df = workspace.status_table.read().join(
        finalized_df, "table_name", "left_semi"
    )
    return updated_df.select(
        "table_name",
        "process_status",
        "cloud_location",
        *[parse_iso(name).alias(name) for name in date_cols],
        "data_check",
    )


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streams with failed harvests and whether they are still failing."""
    return status.failure_streaks(FleetTables(spark, folder).status_log)
