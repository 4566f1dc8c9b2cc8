"""Decode downloaded array files in parallel into observation rows and headers.

A fetcher saves each file in the download manifest with the prefix ``<file_id>.`` and the suffix
``.nc``. Headers are read first. Each file is then split into row ranges that Spark distributes
across tasks, so large files are decoded in parallel and never loaded into memory in full.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moorline.functions import json_values
from moorline.functions.names import base_name
from moorline.functions.times import time_scale
from moorline.scratch import ship_package
from moorline.session import parallelism
from moorline.sources import netcdf, schemas
from moorline.sources.documents import find_files
from moorline.sources.locations import open_file

RANGE_BYTES = 32 * 1024**2
_MIN_BATCH_BYTES = 2 * 1024**2
_MAX_VARIABLES = 10_000
# Column name overrides, keyed by variable name.
_COLUMN_NAMES = {"time": "time_s"}
# The time units assumed when a file declares none, and the aliases of the only supported calendar.
DEFAULT_TIME_UNITS = "seconds since 1900-01-01 0:0:0"
CALENDARS = ("gregorian", "standard", "proleptic_gregorian")
_HEADERS_SCHEMA = """
    file_id bigint, table_name string, path string, length bigint,
    row_count bigint, header string, column_types map<string, string>, error string
"""


def read_headers(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Read the ``header`` and ``row_count`` of each file in ``folder``, or record its ``error``.

    ``manifest`` maps each ``file_id`` to read to its ``table_name``. ``time_factor`` and
    ``time_offset`` convert a file's times to sensor times. Observation rows support at most one
    axis, so files with multi-axis variables are rejected; use ``plans.ingest`` for those.
    """
    ship_package(spark)
    file_id = substring_index(base_name("path"), ".", 1).try_cast("bigint")
    streams = manifest.select("file_id", "table_name").distinct()
    downloaded_files = find_files(spark, folder, "*.nc").select(
        file_id.alias("file_id"), "path", "length"
    )
    schema = to_arrow_schema(StructType.fromDDL(_HEADERS_SCHEMA))

    def read_header(file: dict) -> dict:
        with open_file(file["path"]) as source:
            try:
                array_file = netcdf.ArrayFile(source)
            except ValueError as error:
                return {**file, "error": str(error)}
        column_types = {
            name: _column_type(array_file, name) for name in array_file.variables
        }
        multi_axis_variables = [
            name for name, dtype in column_types.items() if dtype is None
        ]
        return {
            **file,
            "row_count": array_file.rows,
            "header": array_file.header_json(),
            "column_types": {
                name: dtype for name, dtype in column_types.items() if dtype
            },
            "error": (
                f"{multi_axis_variables[0]} has several axes"
                if multi_axis_variables
                else None
            ),
        }

    def read_partition_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(read_header, batch.to_pylist())), schema
            )

    files = downloaded_files.join(streams, "file_id").repartition(
        parallelism(spark), "path"
    )
    return with_time_scale(files.mapInArrow(read_partition_headers, _HEADERS_SCHEMA))


def _column_type(array_file: netcdf.ArrayFile, name: str) -> str | None:
    """Return a variable's column type: empty if it is not per-row, None if it has multiple axes."""
    if not array_file.is_per_row(name):
        return ""
    element_type = "string" if array_file.variables[name].is_text else "double"
    return {0: element_type, 1: f"array<{element_type}>"}.get(
        len(array_file.axes(name))
    )


def _column_name(variable: str) -> str:
    return _COLUMN_NAMES.get(variable) or re.sub("[^a-z0-9]", "_", variable.lower())


def with_all_variables(headers: DataFrame, schema: str) -> tuple[DataFrame, str]:
    """Return the headers and ``schema`` extended with any additional row variables they declare.

    Column names are lowercased variable names with non-alphanumeric characters replaced by ``_``.
    Each new column takes the most common type across files. A file with a conflicting type (text
    vs. numeric, or scalar vs. array) gets an ``error`` without blocking the other files.
    """
    declared_types = headers.where("error IS NULL").select(explode("column_types"))
    type_counts_df = (
        declared_types.groupBy("key", "value")
        .count()
        .sort(desc("count"), "key", "value")
    )
    type_counts = type_counts_df.take(_MAX_VARIABLES + 1)
    if len(type_counts) > _MAX_VARIABLES:
        raise ValueError(
            f"over {_MAX_VARIABLES} variables don't fit one table; ingest the files"
        )
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    type_errors = []
    for variable, declared_type, _ in type_counts:
        expected_type = column_types.setdefault(_column_name(variable), declared_type)
        if any(
            (token in expected_type) != (token in declared_type)
            for token in ("array", "string")
        ):
            has_conflict = col("column_types")[variable] == declared_type
            type_errors.append(
                when(
                    has_conflict, f"{variable} is {declared_type}, not {expected_type}"
                )
            )
    merged_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in column_types.items()
    )
    return headers.withColumn("error", coalesce("error", *type_errors)), merged_schema


def _read_column(
    array_file: netcdf.ArrayFile, name: str, start: int, count: int
) -> pa.Array:
    """Read a variable by row. Variables with no row dimension, such as axes, repeat in each row."""
    values = array_file.decoded(name, start, count)
    values = values if array_file.is_per_row(name) else np.tile(values, count)
    elements = pa.array(values.ravel(), from_pandas=True)
    if not array_file.axes(name):
        return elements
    return pa.ListArray.from_arrays(
        np.arange(count + 1) * (len(elements) // count), elements
    )


def with_time_scale(headers: DataFrame) -> DataFrame:
    """Add ``time_factor`` and ``time_offset`` from each ``header``, or record an ``error``."""

    def get_time_attribute(attribute: str, default: str) -> Column:
        value = json_values.text("_document", "variables", "time", "attrs", attribute)
        return coalesce(value, lit(default))

    factor, offset = time_scale("_units")
    is_supported = col("time_factor").isNotNull() & get_time_attribute(
        "calendar", CALENDARS[0]
    ).isin(*CALENDARS)
    return (
        json_values.with_parsed_json(
            headers, "_document", json_values.parse_object("header")
        )
        .withColumn("_units", get_time_attribute("units", DEFAULT_TIME_UNITS))
        .withColumns({"time_factor": factor, "time_offset": offset})
        .withColumn(
            "error", coalesce("error", when(~is_supported, "unknown time units"))
        )
        .drop("_document", "_units")
    )


def read_rows(
    headers: DataFrame,
    schema: str = schemas.OBSERVATIONS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the rows of the error-free files in ``headers``, keeping the variables in ``schema``.

    ``obs`` comes from the file's variable of that name, falling back to the row index in the file.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    ship_package(headers.sparkSession)

    def decode_range(row_range: dict) -> pa.RecordBatch:
        start = row_range["start"]
        count = row_range["count"]
        with open_file(row_range["path"]) as source:
            array_file = netcdf.ArrayFile(source)
            columns = {
                field.name: pa.nulls(count, field.type) for field in arrow_schema
            }
            for variable in array_file.variables:
                if (name := _column_name(variable)) in columns:
                    columns[name] = _read_column(
                        array_file, variable, start, count
                    ).cast(columns[name].type)
        if "obs" not in array_file.variables:
            columns["obs"] = pa.array(range(start, start + count), pa.int64())
        if (row_range["time_factor"], row_range["time_offset"]) != (1, 0):
            scaled = pc.multiply(columns["time_s"], row_range["time_factor"])
            columns["time_s"] = pc.add(scaled, row_range["time_offset"])
        for name in ("file_id", "table_name"):
            columns[name] = pa.repeat(row_range[name], count)
        return pa.RecordBatch.from_pydict(columns, arrow_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each batch has a fixed JVM overhead, so merge the batches of small files.
        buffered_batches, buffered_bytes = [], 0
        for row_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            buffered_batches.append(decode_range(row_range))
            buffered_bytes += buffered_batches[-1].get_total_buffer_size()
            if buffered_bytes >= _MIN_BATCH_BYTES:
                yield pa.concat_batches(buffered_batches)
                buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            yield pa.concat_batches(buffered_batches)

    row_count = col("row_count")
    start = col("start")
    rows_per_range = ceil(row_count * (range_bytes / col("length")))
    ranges = (
        headers.where(col("error").isNull() & (row_count > 0))
        .withColumn("start", explode(sequence(lit(0), row_count - 1, rows_per_range)))
        .withColumn("count", least(rows_per_range, row_count - start))
        .select(
            "file_id",
            "table_name",
            "path",
            "start",
            "count",
            "time_factor",
            "time_offset",
        )
    )
    num_partitions = parallelism(headers.sparkSession)
    return ranges.repartition(num_partitions, "file_id", "start").mapInArrow(
        decode_partition, schema
    )
