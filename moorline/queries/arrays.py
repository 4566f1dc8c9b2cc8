"""Queries that decode and ingest deliveries of binary array files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline, map_zip_with, struct

from moorline.functions.columns import collect_sorted_list
from moorline.operators import array_series
from moorline.plans import ingest
from moorline.queries import EXAMPLE_RUN
from moorline.scratch import materialize
from moorline.session import spread
from moorline.sinks.workspace import Workspace
from moorline.sources.array_contents import decode_values, read_file_metadata
from moorline.sources.tables import FleetTables


def decode_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all array file headers and return the decoded values per observation and variable."""
    files_df = FleetTables(spark, folder).array_files
    Workspace.temporary(spark).published.save_table(
        "file_headers", read_file_metadata(files_df)
    )
    values_by_variable = map_zip_with(
        "numbers",
        "texts",
        lambda _, numbers, texts: struct(
            numbers.alias("numbers"), texts.alias("texts")
        ),
    )
    return (
        decode_values(spread(files_df, "array_id"))
        .select(
            "array_id",
            "obs",
            "table_name",
            explode(values_by_variable).alias("variable", "values"),
        )
        .select("array_id", "obs", "variable", "table_name", "values.*")
    )


def stream_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each stream's schema as declared by its files, with counts of mismatched files."""
    metadata_df = read_file_metadata(FleetTables(spark, folder).array_files).drop(
        "header", "coordinates"
    )
    series_files_df = materialize(metadata_df).filter(
        array_series.exclusion_reason().isNull()
    )
    variables_df = array_series.stream_schemas(series_files_df)
    sorted_variables = collect_sorted_list(
        struct(*variables_df.drop("table_name").columns), "variable"
    )
    schemas_df = variables_df.groupBy("table_name").agg(
        sorted_variables.alias("variables")
    )
    published_df = Workspace.temporary(spark).published.save_documents(
        "stream_schemas", schemas_df
    )
    return published_df.select("table_name", inline("variables"))


def ingest_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each stream from its array files and return the stored values per variable."""
    workspace = Workspace.temporary(spark)
    ingest.ingest_files(workspace, FleetTables(spark, folder).array_files, EXAMPLE_RUN)
    return ingest.read_stored_values(workspace)
