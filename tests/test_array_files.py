"""Tests for netCDF decoding, using synthetic files built byte by byte."""

import json

import numpy as np
import pytest

from moorline.sources import array_files
from tests.array_file_bytes import (
    ROW_COUNT,
    build_array_file,
    build_file_with_variables,
)
from tests.builders import STREAM, T0, listed
from tests.comparing import assert_same_rows

SCHEMA = """
    file_id bigint, obs bigint, table_name string, time_s double, deployment int,
    frame_type string, bin array<double>, beam array<double>, lat double, oxygen double
"""


@pytest.fixture
def headers_of(spark, fleet, tmp_path):
    def write_files_and_read_headers(*contents):
        folder = tmp_path / "fetched files"
        folder.mkdir()
        for file_id, content in enumerate(contents):
            (folder / f"{file_id}.nc").write_bytes(content)
        tables = fleet(
            listed_files=[listed(file_id, 0) for file_id in range(len(contents))]
        )
        return array_files.read_headers(spark, str(folder), tables.listed_files)

    return write_files_and_read_headers


@pytest.mark.parametrize("range_bytes", [100, array_files.RANGE_BYTES])
def test_reads_same_rows_for_all_layouts_and_split_sizes(headers_of, range_bytes):
    headers_df = headers_of(
        *[build_array_file(v, unlimited) for v in (1, 2) for unlimited in (True, False)]
    )
    expected = [
        (
            file_id,
            n,
            STREAM,
            n / 2,
            -n,
            ("ok", "D")[n % 2],
            [0.0, 1.0],
            [float(n), None],
            44.5,
            None,
        )
        for file_id in range(4)
        for n in range(ROW_COUNT)
    ]
    assert_same_rows(array_files.read_rows(headers_df, SCHEMA, range_bytes), expected)
    header = json.loads(headers_df.first().header)
    assert header["attrs"] == {"title": "Trial"}
    expected_beam = {
        "dtype": ">f4",
        "dims": ["obs", "bin"],
        "attrs": {"_FillValue": -9.0},
    }
    assert header["variables"]["beam"] == expected_beam


def test_invalid_files_are_reported_and_skipped(headers_of):
    valid = build_array_file(1, True)
    headers_df = headers_of(
        valid[:-9], build_array_file(1, False)[:-9], valid[:60], b"\x89HDF\r\n", valid
    )
    errors = [row.error for row in headers_df.orderBy("file_id").collect()]
    assert errors[:3] == ["the file is cut off"] * 2 + ["the header is cut off"]
    assert errors[3:] == ["not a classic netCDF file", None]
    assert array_files.read_rows(headers_df, SCHEMA).count() == ROW_COUNT


def test_converts_supported_time_units_to_sensor_time(headers_of):
    headers_df = headers_of(
        build_array_file(units="hours since 2025-3-1 0:0:0"),
        build_array_file(units="months since 2025-03-01"),
        build_array_file(calendar="360_day"),
    )
    errors = [row.error for row in headers_df.orderBy("file_id").collect()]
    assert errors == [None, "unknown time units", "unknown time units"]
    times_df = array_files.read_rows(headers_df, SCHEMA).select("time_s")
    assert_same_rows(times_df, [(T0 + 1800 * n,) for n in range(ROW_COUNT)])


def test_unpacks_values_and_reads_missing_values_as_null(headers_of):
    attrs = {
        "scale_factor": 0.5,
        "add_offset": 10,
        "_FillValue": -1,
        "missing_value": [-2, -3],
    }
    packed_file = build_file_with_variables(
        range(5), oxygen=(["obs"], np.array([3, 5, -1, -2, -3], "i2"), attrs)
    )
    actual_df = array_files.read_rows(headers_of(packed_file), SCHEMA).select(
        "obs", "oxygen"
    )
    assert_same_rows(actual_df, enumerate([11.5, 12.5, None, None, None]))


def test_schema_evolution_adds_columns_and_rejects_only_incompatible_files(headers_of):
    files = (
        build_file_with_variables(
            [0], **{"salinity": (["obs"], [35.0]), "Lamp.hours": (["obs"], [7.0])}
        ),
        build_file_with_variables([0], oxygen=(["obs"], [b"high"])),
        build_file_with_variables(
            [0], echo=(["obs", "bin", "head"], np.zeros((1, 2, 2)))
        ),
    )
    headers_df, schema = array_files.with_all_variables(headers_of(*files), SCHEMA)
    expected_errors = [None, "oxygen is string, not double", "echo has several axes"]
    assert_same_rows(headers_df.select("file_id", "error"), enumerate(expected_errors))
    actual_df = array_files.read_rows(headers_df, schema)
    assert_same_rows(
        actual_df.select("file_id", "salinity", "lamp_hours"), [(0, 35.0, 7.0)]
    )
