"""Ingest raw array files into published stores, preserving each stream's variables and axes.

Each row stores its values in two maps keyed by variable, so a single write handles any schema.
The stream's schema document describes the values, and ``open_series`` expands them into columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    map_filter,
    substring,
    transform,
    transform_values,
    when,
)

from moorline.functions.columns import floor_div
from moorline.functions.sizes import two_leading_digits
from moorline.functions.times import timestamp_literal
from moorline.operators import array_series
from moorline.operators.cleaning import FRAME_TYPE_LENGTH
from moorline.operators.file_checks import ACCEPTED
from moorline.operators.lookups import broadcast_if_small, join_lookup
from moorline.plans.maintenance import BLOCK_BUDGET_BYTES
from moorline.scratch import materialize
from moorline.session import run_concurrently, spread, union_all
from moorline.settings import Settings
from moorline.sinks.sharded_table import FileSizing, ShardedTable
from moorline.sinks.workspace import Workspace
from moorline.sources.array_contents import decode_values, read_file_metadata

_VALUE_BYTES = 8
_VERDICT_COLUMNS = ("table_name", "array_id", "name", "verdict", "reason", "error")


def ingest_files(
    workspace: Workspace,
    files: DataFrame,
    settings: Settings,
    budget_bytes: int = BLOCK_BUDGET_BYTES,
    streams: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the store of each stream, or only the named ``streams``, from its array ``files``.

    If a stream's files are rejected, its store is left unchanged. Returns the per-file validation
    verdicts, which are also saved as the ``ingest_verdicts`` report. Variables excluded for
    mismatched axes are saved as ``ingest_misaligned``. Rerun to recover from an interruption.
    """
    spark = workspace.spark
    store = workspace.array_stores
    reports = workspace.reports
    if streams:
        files = files.filter(col("table_name").isin(list(streams)))
    file_metadata = materialize(
        read_file_metadata(files).withColumn("reason", array_series.exclusion_reason())
    )
    validated = materialize(
        array_series.validate_files(file_metadata.filter("reason IS NULL"))
    )
    excluded = file_metadata.dropna(subset="reason").withColumn(
        "verdict", lit(array_series.UNUSED)
    )
    accepted = validated.filter(col("verdict") == ACCEPTED)
    all_files = union_all([validated, excluded])
    misaligned_vars = array_series.find_misaligned_variables(accepted)
    verdicts, misaligned_report, schemas = run_concurrently(
        spark,
        lambda: reports.save_table(
            "ingest_verdicts", all_files.select(*_VERDICT_COLUMNS)
        ),
        lambda: reports.save_table("ingest_misaligned", misaligned_vars),
        lambda: materialize(array_series.infer_store_schemas(accepted)),
    )
    decoding_plans, _ = run_concurrently(
        spark,
        lambda: materialize(
            array_series.build_decoding_plans(accepted, misaligned_report)
        ),
        lambda: store.limit_files(
            schemas.withColumn("rows_per_file", _row_limit(budget_bytes))
        ),
    )
    rebuilt_streams = schemas.select(
        "table_name", timestamp_literal(settings.now).alias("rebuilt_at")
    )
    store.replace(
        _decode_storable_rows(files, decoding_plans), rebuilt_streams, runs=accepted
    )
    _save_schemas(workspace.array_schemas, schemas)
    return verdicts


def read_stored_values(
    workspace: Workspace, streams: DataFrame | None = None
) -> DataFrame:
    """Return one row per stored reading and stream variable, with its ``numbers`` or ``texts``.

    If a variable was missing from the reading's source file, all its elements are null.
    """
    schemas = workspace.array_schemas.read(streams).select("table_name", "variables")
    readings = join_lookup(
        workspace.array_stores.read(streams), schemas, ["table_name"]
    )
    name = col("variable.variable")
    is_text = col("variable.is_text")
    size = array_series.element_count(col("variable")).cast("int")
    return (
        readings.withColumn("variable", explode("variables"))
        .filter(name != "time")
        .select(
            col("file_id").alias("array_id"),
            "obs",
            name.alias("variable"),
            "table_name",
            "time_s",
            when(~is_text, _values_or_nulls("numbers", name, size)).alias("numbers"),
            when(is_text, _values_or_nulls("texts", name, size)).alias("texts"),
        )
    )


def open_series(workspace: Workspace, table_name: str) -> DataFrame:
    """Read an ingested stream as one column per variable, with axes and attributes as metadata."""
    stream = workspace.spark.range(1).select(lit(table_name).alias("table_name"))
    schema = (
        workspace.array_schemas.read(stream)
        .join(stream, "table_name", "left_semi")
        .first()
    )
    if schema is None:
        raise KeyError(f"{table_name} was never ingested")
    columns = []
    for name, is_text, axes, sizes, attributes in schema.variables:
        values = _values_or_nulls(
            "texts" if is_text else "numbers", lit(name), lit(math.prod(sizes))
        )
        metadata = {**(attributes or {}), "axes": axes, "axis_sizes": sizes}
        if name != "time":
            columns.append(
                (values if axes else values[0]).alias(name, metadata=metadata)
            )
    return workspace.array_stores.read(stream).select("time_s", *columns)


def _save_schemas(table: ShardedTable, schemas: DataFrame) -> None:
    table.make_room(schemas.withColumn("row_count", lit(1)))
    if table.layout().is_shared:
        table.upsert(schemas, ["table_name"])
    else:
        table.overwrite(schemas, FileSizing(small=True))


def _values_or_nulls(map_column: str, variable: Column, size: Column) -> Column:
    return coalesce(col(map_column)[variable], array_repeat(lit(None), size))


def _row_limit(budget_bytes: int) -> Column:
    max_variable_bytes = (
        array_max(transform("variables", array_series.element_count)) * _VALUE_BYTES
    )
    return two_leading_digits(floor_div(lit(budget_bytes - 1), max_variable_bytes) + 1)


def _decode_storable_rows(files: DataFrame, plans: DataFrame) -> DataFrame:
    def truncate_frame_type(name: Column, texts: Column) -> Column:
        truncated = transform(texts, lambda text: substring(text, 1, FRAME_TYPE_LENGTH))
        return when(name == "frame_type", truncated).otherwise(texts)

    plans = broadcast_if_small(plans)
    join_keys = ["array_id"]
    files_with_plans = join_lookup(
        spread(files, "array_id"),
        plans.select(*join_keys, "wanted", "places"),
        join_keys,
    )
    time_s = col("numbers")["time"][0] * col("time_factor") + col("time_offset")
    return (
        join_lookup(
            decode_values(files_with_plans), plans.drop("wanted", "places"), join_keys
        )
        .filter((col("obs") > 0) | ~col("drops_first_row"))
        .select(
            "table_name",
            time_s.alias("time_s"),
            col("array_id").alias("file_id"),
            "obs",
            map_filter("numbers", lambda name, _: name != "time").alias("numbers"),
            transform_values("texts", truncate_frame_type).alias("texts"),
        )
    )
