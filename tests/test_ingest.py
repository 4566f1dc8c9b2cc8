"""Tests for ingesting array files into stores with per-stream schemas. All files are synthetic."""

import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from moorline.plans import ingest
from moorline.queries import arrays
from moorline.sinks.sharded_table import ShardedTable
from moorline.sources.listings import DATA_FILE_SUFFIX
from tests.array_file_bytes import build_array_file, build_file_with_variables
from tests.builders import OTHER_STREAM, SETTINGS, STREAM, listed
from tests.comparing import assert_same_rows, list_data_files
from tests.failing import dying_after

ECHO_DIMS = ["obs", "bin", "head"]


def build_array_file_rows(*files):
    """Build ``array_files`` rows from ``(stream, content)`` pairs, with ascending filename start times."""
    return [
        {**listed(index, index, stream=stream), "array_id": index, "content": content}
        for index, (stream, content) in enumerate(files)
    ]


FILES = build_array_file_rows(
    (
        STREAM,
        build_file_with_variables(
            [1],
            bin=(["bin"], [10.0, 20.0]),
            echo=(ECHO_DIMS, [[[1.0, 2.0], [3.0, 4.0]]]),
        ),
    ),
    (STREAM, build_file_with_variables([2, math.nan], unseen=(["obs"], [0.0, 0.0]))),
    (
        STREAM,
        build_file_with_variables(
            [1, 3],
            bin=(["bin"], [20.0]),
            echo=(ECHO_DIMS, np.array([[[0, 0]], [[5, 6]]], "i1")),
            frame_type=(["obs"], [b"", "Lümen".encode()]),
            remark=(["obs"], [b"no", b"no"]),
            lat=(["obs"], [44.0, 44.0]),
        ),
    ),
    (
        STREAM,
        build_file_with_variables(
            [4], echo=(["obs", "head", "bin"], np.ones((1, 2, 2)))
        ),
    ),
    (STREAM, b"<html>"),
    (STREAM, None),
    (
        OTHER_STREAM,
        build_file_with_variables([1], **{"marée.x": (["obs"], np.array([8], "i4"))}),
    ),
)


def test_schema_is_inferred_from_first_file_containing_each_variable(spark, fleet):
    actual_df = arrays.stream_schemas(spark, fleet(array_files=FILES).folder).drop(
        "units"
    )
    expected = [
        (STREAM, "time", 0, "double", [], [], 4, 0, 0, 0),
        (STREAM, "echo", 0, "double", ["bin", "head"], [2, 2], 3, 1, 1, 1),
        (STREAM, "unseen", 1, "double", [], [], 1, 3, 0, 0),
        (STREAM, "frame_type", 2, "char", [], [], 1, 3, 0, 0),
        (OTHER_STREAM, "time", 6, "double", [], [], 1, 0, 0, 0),
        (OTHER_STREAM, "marée.x", 6, "int", [], [], 1, 0, 0, 0),
    ]
    assert_same_rows(actual_df, expected)


def test_interleaved_records_are_decoded_per_variable(spark, fleet):
    tables = fleet(
        array_files=build_array_file_rows(
            (STREAM, build_array_file(2)), (STREAM, build_array_file()[:-9])
        )
    )
    actual_df = arrays.decode_array_files(spark, tables.folder).filter("obs = 3")
    numeric_values = {"time": [1.5], "deployment": [-3.0], "beam": [3.0, None]}
    expected = [
        *[(*entry, None) for entry in numeric_values.items()],
        ("frame_type", None, ["D"]),
    ]
    assert_same_rows(actual_df.select("variable", "numbers", "texts"), expected)


def test_ingest_skips_invalid_files_aligns_axes_and_pads_with_nulls(fleet, workspace):
    results_df = ingest.ingest_files(
        workspace, fleet(array_files=FILES).array_files, SETTINGS, 64
    )
    rejected_df = results_df.filter("verdict != 'ACCEPTED'").select(
        "array_id", "reason"
    )
    assert_same_rows(
        rejected_df, [(1, "MISSING_TIME"), (4, "UNDECODABLE"), (5, "UNDECODABLE")]
    )
    expected = [
        (0, 0, "echo", 1.0, [1.0, 2.0, 3.0, 4.0], None),
        (0, 0, "frame_type", 1.0, None, [None]),
        (2, 1, "echo", 3.0, [None, None, 5.0, 6.0], None),
        (2, 1, "frame_type", 3.0, None, ["Lüm"]),
        (3, 0, "echo", 4.0, [None] * 4, None),
        (3, 0, "frame_type", 4.0, None, [None]),
        (6, 0, "marée.x", 1.0, [8.0], None),
    ]
    assert_same_rows(ingest.read_stored_values(workspace).drop("table_name"), expected)
    misaligned_df = workspace.spark.read.parquet(
        workspace.reports.path("ingest_misaligned")
    )
    assert_same_rows(misaligned_df.select("array_id", "variable"), [(3, "echo")])
    assert len(list_data_files(workspace.array_stores.location(STREAM))) == 2

    other_stream_df = ingest.open_series(workspace, OTHER_STREAM)
    assert other_stream_df.first().asDict() == {"time_s": 1.0, "marée.x": 8.0}
    assert (
        ingest.open_series(workspace, STREAM).schema["echo"].metadata["axes"]
        == ECHO_DIMS[1:]
    )


@pytest.mark.parametrize(
    "later, reason",
    [
        ((["obs", "bin"], [[1.0, 2.0]]), "AXIS_GREW"),
        ((["obs", "bin"], [[b"a"]]), "TYPE_CHANGED"),
    ],
)
def test_failed_stream_retains_store_and_does_not_block_others(
    fleet, workspace, later, reason
):
    def run_ingest(*files):
        return ingest.ingest_files(
            workspace, fleet(array_files=files).array_files, SETTINGS
        )

    first_file = STREAM, build_file_with_variables(
        [1], frame_type=(["obs", "bin"], [[1.0]])
    )
    files = build_array_file_rows(
        first_file,
        (STREAM, build_file_with_variables([2], frame_type=later)),
        (OTHER_STREAM, first_file[1]),
    )
    with dying_after(ShardedTable, "clear"):
        run_ingest(files[0])
    existing_files = list_data_files(workspace.array_stores.location(STREAM))
    assert_same_rows(
        run_ingest(*files).select("reason"), [(reason,), (reason,), (None,)]
    )
    assert (
        existing_files
        and list_data_files(workspace.array_stores.location(STREAM)) == existing_files
    )
    assert workspace.array_stores.read().count() == 2


def test_many_streams_share_schema_files_but_not_data_files(fleet, workspace):
    streams = [f"{STREAM}{index}" for index in range(130)]
    files = build_array_file_rows(
        *[
            (name, build_file_with_variables([1], depth=(["obs"], [2.0])))
            for name in streams
        ]
    )
    ingest.ingest_files(workspace, fleet(array_files=files).array_files, SETTINGS)
    replacement_files = build_array_file_rows(
        (streams[0], build_file_with_variables([3], tide=(["obs"], [4.0])))
    )
    ingest.ingest_files(
        workspace, fleet(array_files=replacement_files).array_files, SETTINGS
    )
    assert len(list_data_files(workspace.array_schemas.path)) < 30
    assert len(list_data_files(f"{workspace.array_stores.path}/rows")) == len(streams)
    expected = [
        (streams[0], "tide", [4.0]),
        *[(name, "depth", [2.0]) for name in streams[1:]],
    ]
    values_df = ingest.read_stored_values(workspace)
    assert_same_rows(values_df.select("table_name", "variable", "numbers"), expected)
    for name, variable, _ in expected[:9]:
        assert ingest.open_series(workspace, name).columns == ["time_s", variable]


def get_ingested_variable_names(file):
    return [
        name
        for name, variable in file.variables.items()
        if file.is_per_row(name) and name not in ("obs", "lat", "lon", "time")
        if not variable.is_text or re.search("qartod_executed|frame_type", name)
    ]


def compute_expected_values(files):
    """Yield a stream's expected values per file, row and variable, or nothing if ingestion would fail."""
    accepted_files, target_axes, schema, last_time = [], {}, {}, None
    for _, array_id, file in sorted(files):
        times = file.decoded("time", 0, file.rows)
        file_axes = {
            axis: file.coordinates(axis)
            for name in file.variables
            for axis in file.axes(name)
        }
        has_nan_coords = any(np.isnan(coords).any() for coords in file_axes.values())
        if accepted_files and (
            has_nan_coords or not ((times >= 0) & (times <= 1e10)).all()
        ):
            continue
        target_axes = file_axes | target_axes
        schema = {
            n: (file.variables[n].is_text, file.axes(n))
            for n in get_ingested_variable_names(file)
        } | schema
        type_changed = any(
            schema[n][0] != file.variables[n].is_text
            for n in get_ingested_variable_names(file)
        )
        if type_changed or any(
            len(file_axes[axis]) > len(target_axes[axis]) for axis in file_axes
        ):
            return
        accepted_files.append((array_id, file, file_axes, int(times[0] == last_time)))
        last_time = times[-1]

    for (array_id, file, file_axes, start_row), (name, (is_text, dims)) in product(
        accepted_files, schema.items()
    ):
        matches_schema = (
            name in get_ingested_variable_names(file) and file.axes(name) == dims
        )
        values = file.decoded(name, 0, file.rows) if matches_schema else None
        indices = list(
            product(
                *[
                    find_axis_indices(file_axes.get(axis, []), target_axes[axis])
                    for axis in dims
                ]
            )
        )
        for obs, time_s in list(enumerate(file.decoded("time", 0, file.rows).tolist()))[
            start_row:
        ]:
            row = [
                (
                    values.item(obs, *index)
                    if matches_schema and None not in index
                    else None
                )
                for index in indices
            ]
            row = [
                value and value[:3] if name == "frame_type" else value for value in row
            ]
            time_s, *row = [
                value if value == value else None for value in (time_s, *row)
            ]
            yield array_id, obs, name, time_s, *(
                (None, row) if is_text else (row, None)
            )


def find_axis_indices(file_coords, target_coords):
    if len(file_coords) == len(target_coords):
        return range(len(file_coords))
    return [
        list(file_coords).index(coord) if coord in file_coords else None
        for coord in target_coords
    ]
