"""Decode array files stored in a binary column, with arbitrary variables and axes.

No schema is declared up front. Each file's metadata is read from its header, and its values are
then decoded into maps from variable name to a list flattened over its axes in row-major order.
"""

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moorline.functions.columns import is_true
from moorline.functions.times import has_valid_time
from moorline.scratch import ship_package
from moorline.session import spread
from moorline.sources.array_files import with_time_scale
from moorline.sources.listings import classify_entries
from moorline.sources.netcdf import ArrayFile

_BATCH_VALUES = 250_000
_METADATA_SCHEMA = """
    array_id bigint, table_name string, name string, error string, row_count bigint, header string,
    variables array<struct<
        variable: string, file_type: string, is_per_row: boolean,
        axes: array<string>, axis_sizes: array<bigint>, units: string
    >>,
    coordinates map<string, array<double>>,
    times struct<first: double, last: double, least: double, greatest: double>
"""
_VALUES_SCHEMA = """
    array_id bigint, table_name string, obs bigint,
    numbers map<string, array<double>>, texts map<string, array<string>>
"""


def read_file_metadata(files: DataFrame) -> DataFrame:
    """Read each file's ``header``, ``row_count``, ``variables`` and ``coordinates``, or ``error``.

    Data files of their own stream also get the ``start_ts`` from the file name. Files with a
    per-row time variable get ``first_time_s``, ``last_time_s`` and a ``misses_times`` flag.
    """
    ship_package(files.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_METADATA_SCHEMA))

    def read_partition_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                file | _extract_metadata(content)
                for file, content in _iter_batch_files(batch)
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    partitioned_df = spread(
        files.select("array_id", "table_name", "name", "content"), "array_id"
    )
    null_size_columns = {
        "data_size": lit(None).cast("double"),
        "units": lit(None).cast("string"),
    }
    metadata_df = with_time_scale(
        partitioned_df.mapInArrow(read_partition_metadata, _METADATA_SCHEMA)
    )
    first_time, last_time, min_time, max_time = (
        col("times")[name] * col("time_factor") + col("time_offset")
        for name in ("first", "last", "least", "greatest")
    )
    all_times_valid = is_true(has_valid_time(min_time) & has_valid_time(max_time))
    return classify_entries(metadata_df.withColumns(null_size_columns)).select(
        *metadata_df.drop("times").columns,
        "start_ts",
        first_time.alias("first_time_s"),
        last_time.alias("last_time_s"),
        when(col("times").isNotNull(), ~all_times_valid).alias("misses_times"),
    )


def decode_values(files: DataFrame) -> DataFrame:
    """Decode each readable file's row variables into ``numbers`` and ``texts`` maps per ``obs``.

    Numbers are unpacked, and NaN or declared missing values become null. The optional ``wanted``
    column lists the variables to decode. The optional ``places`` column reindexes axes: it maps an
    axis to the source index of each output element, or -1 for a null.
    """
    ship_package(files.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_VALUES_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each batch has a fixed JVM overhead, so merge the batches of small files.
        buffered_batches, buffered_bytes = [], 0
        for file, content in (
            entry for batch in batches for entry in _iter_batch_files(batch)
        ):
            for columns in _decode_file(file, content):
                buffered_batches.append(pa.record_batch(columns, schema=schema))
                buffered_bytes += buffered_batches[-1].get_total_buffer_size()
                if buffered_bytes >= 8 * _BATCH_VALUES:
                    yield pa.concat_batches(buffered_batches)
                    buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            yield pa.concat_batches(buffered_batches)

    return files.mapInArrow(decode_partition, _VALUES_SCHEMA)


def _iter_batch_files(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict[str, Any], pa.BufferReader]]:
    for file, content in zip(
        batch.drop_columns("content").to_pylist(), batch["content"]
    ):
        yield file, pa.BufferReader(content.as_buffer() if content.is_valid else b"")


def _extract_metadata(content: pa.BufferReader) -> dict[str, Any]:
    try:
        array_file = ArrayFile(content)
    except ValueError as error:
        return {"error": str(error)}
    variables = [
        {
            "variable": name,
            "file_type": variable.file_type,
            "is_per_row": array_file.is_per_row(name),
            "axes": array_file.axes(name),
            "axis_sizes": [array_file.sizes[axis] for axis in array_file.axes(name)],
            "units": (
                units if isinstance(units := variable.attrs.get("units"), str) else None
            ),
        }
        for name, variable in array_file.variables.items()
    ]
    axes = sorted({axis for variable in variables for axis in variable["axes"]})
    metadata = {
        "row_count": array_file.rows,
        "header": array_file.header_json(),
        "variables": variables,
        "coordinates": {axis: array_file.coordinates(axis).tolist() for axis in axes},
    }
    time = array_file.variables.get("time")
    if (
        array_file.rows
        and time
        and array_file.is_per_row("time")
        and not (time.is_text or time.dims[1:])
    ):
        times = array_file.decoded("time", 0, array_file.rows)
        metadata["times"] = times[0], times[-1], times.min(), times.max()
    return metadata


def _decode_file(
    file: dict[str, Any], content: pa.BufferReader
) -> Iterator[list[pa.Array]]:
    try:
        array_file = ArrayFile(content)
    except ValueError:
        return
    names = [
        name
        for name in file.get("wanted", array_file.variables)
        if array_file.is_per_row(name)
    ]
    axis_indexes = {
        axis: np.array(indexes) for axis, indexes in file.get("places") or []
    }

    def read_values(name: str, start: int, count: int) -> np.ndarray:
        values = array_file.decoded(name, start, count)
        fill_value = None if array_file.variables[name].is_text else np.nan
        for dimension, axis in enumerate(array_file.axes(name), start=1):
            if axis in axis_indexes:
                reindexed = np.moveaxis(values, dimension, -1)[..., axis_indexes[axis]]
                values = np.moveaxis(
                    np.where(axis_indexes[axis] < 0, fill_value, reindexed),
                    -1,
                    dimension,
                )
        return values.reshape(count, -1)

    sizes = array_file.sizes | {
        axis: len(indexes) for axis, indexes in axis_indexes.items()
    }
    values_per_row = sum(
        math.prod(sizes[axis] for axis in array_file.axes(name)) for name in names
    )
    rows_per_batch = max(1, _BATCH_VALUES // max(values_per_row, 1))
    for start in range(0, array_file.rows, rows_per_batch):
        count = min(rows_per_batch, array_file.rows - start)
        numbers, texts = {}, {}
        for name in names:
            target = texts if array_file.variables[name].is_text else numbers
            target[name] = read_values(name, start, count)
        yield [
            pa.repeat(file["array_id"], count),
            pa.repeat(file["table_name"], count),
            pa.array(np.arange(start, start + count)),
            _to_map_array(numbers, count, pa.float64()),
            _to_map_array(texts, count, pa.string()),
        ]


def _to_map_array(
    matrices: dict[str, np.ndarray], count: int, element_type: pa.DataType
) -> pa.MapArray:
    """Build one map per row, from each matrix's name to its values in that row."""
    values = np.hstack(list(matrices.values())).ravel() if matrices else []
    lengths = np.tile([matrix.shape[1] for matrix in matrices.values()], count)
    list_offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    lists = pa.ListArray.from_arrays(
        list_offsets, pa.array(values, element_type, from_pandas=True)
    )
    keys = pa.array(list(matrices), pa.string()).take(
        np.tile(np.arange(len(matrices)), count)
    )
    map_offsets = np.arange(count + 1, dtype=np.int32) * len(matrices)
    return pa.MapArray.from_arrays(map_offsets, keys, lists)
