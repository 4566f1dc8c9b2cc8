"""Tests for quality calculations and the flag store."""

import math
from functools import partial
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import lit

from moorline.operators.calculations import (
    RANGE_TEST,
    SPIKE_TEST,
    Calculations,
    pandas_calculation,
)
from moorline.operators.spectra import standard_tests
from moorline.plans import flags
from moorline.queries.quality import instrument_quality_calculations
from moorline.scratch import materialize
from moorline.sinks.sharded_table import ShardedTable
from moorline.sources.sheets import get_calculation_limits
from tests.builders import OTHER_STREAM, SETTINGS, STREAM, at, sheet, status, stored
from tests.comparing import assert_same_rows, list_data_files
from tests.failing import dying_after


def build_calculations_sheet(*streams, **limits):
    return sheet(*[("calculations", stream, limits) for stream in streams])


def test_flags_are_appended_once_when_times_exceed_watermark_precision(
    fleet, workspace
):
    tables = fleet(
        stored_rows=stored([0, 60.0000014]),
        sheet_rows=build_calculations_sheet(STREAM, low=6),
        status_log=[
            status(end_date=at(999).isoformat(), advanced_qaqc_end_date="2025-03-01")
        ],
    )
    workspace.load(status_log=tables.status_log)
    limits_df = get_calculation_limits(tables.sheet_rows)
    for expected in ([(2, 4)], []):
        watermarks_df = flags.append_flags(
            workspace, tables.stored_rows, limits_df, SETTINGS
        )
        assert_same_rows(
            workspace.flags.read_after(watermarks_df).select("row_id", "flag"), expected
        )
    assert workspace.flags.read().count() == 1
    watermark = workspace.statuses.current().first().advanced_qaqc_end_date
    assert watermark == "2025-03-01T00:01:00.000001"


def test_refresh_replaces_flags_only_for_selected_streams(fleet, workspace):
    streams = (STREAM, OTHER_STREAM, "emptied")
    before = fleet(
        stored_rows=[
            row for n, stream in enumerate(streams) for row in stored([0], stream, n)
        ],
        sheet_rows=build_calculations_sheet(*streams),
    )
    after = fleet(
        stored_rows=stored([5], first_id=7),
        sheet_rows=build_calculations_sheet(*streams[::2], high=1),
    )
    for tables in (before, after, after):
        limits_df = get_calculation_limits(tables.sheet_rows)
        flags.refresh_flags(workspace, tables.stored_rows, limits_df, SETTINGS)
    flags_df = workspace.flags.read().select("table_name", "row_id", "flag")
    assert_same_rows(flags_df, [(STREAM, 7, 4), (OTHER_STREAM, 1, 1)])


def test_custom_calculation_can_be_registered_for_one_stream(fleet):
    tables = fleet(
        stored_rows=stored([0]) + stored([0], OTHER_STREAM, 2),
        sheet_rows=build_calculations_sheet(STREAM, OTHER_STREAM),
    )
    calculations = RANGE_TEST.register(
        "doubt", lambda df: df.withColumn("flag", lit(3)), streams=[OTHER_STREAM]
    )
    actual_df = calculations.run(
        tables.stored_rows, get_calculation_limits(tables.sheet_rows)
    )
    expected = [(1, "range", 1), (2, "range", 1), (2, "doubt", 3)]
    assert_same_rows(actual_df.select("row_id", "calculation", "flag"), expected)


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_pandas_spike_test_matches_native_for_any_block_size(fleet, block_rows):
    def flag_spikes(block):
        values = block["temperature"]
        spike_height = (values - (values.shift(1) + values.shift(-1)) / 2).abs()
        return np.select(
            [spike_height.isna(), spike_height > block["spike"]], [2, 4], 1
        )

    rows = [
        {**row, "temperature": row["row_id"] ** 2 % 7.0}
        for row in stored(range(30, 0, -1))
    ]
    tables = fleet(
        stored_rows=rows, sheet_rows=build_calculations_sheet(STREAM, spike=1.2)
    )
    pandas_spike_test = pandas_calculation(
        flag_spikes, before=1, after=1, block_rows=block_rows
    )
    actual_df, expected_df = (
        calculations.run(
            tables.stored_rows, get_calculation_limits(tables.sheet_rows)
        ).drop("measure")
        for calculations in (
            Calculations().register("spike", pandas_spike_test),
            SPIKE_TEST,
        )
    )
    assert_same_rows(actual_df, expected_df)


def test_incremental_flags_match_full_refresh(fleet, workspace):
    stream = STREAM.replace("CTDXY", "NUTNR")
    # The spike stays the last valid value for two batches, and only the first has a dark frame.
    batches = [
        [(1.0, "DRK"), (1.0, "LIT"), (1.0, "LIT"), (9.0, "LIT")],
        [(None, "LIT")],
    ]
    batches.append([(1.0, "LIT"), (1.0, "LIT")])
    tables = fleet(
        sheet_rows=build_calculations_sheet(stream, spike=5),
        status_log=[status(1, stream, end_date="2030-01-01")],
    )
    workspace.load(status_log=tables.status_log)
    limits_df = materialize(get_calculation_limits(tables.sheet_rows))
    calculations = standard_tests(tables.calibrations)
    row_ids = count()
    run_incremental = partial(
        flags.append_flags,
        workspace,
        workspace.stores,
        limits_df,
        SETTINGS,
        calculations,
    )
    for batch in batches:
        rows = [
            stored(
                [n], stream, n, temperature=value, frame_type=frame, beam=[float(n)]
            )[0]
            for (value, frame), n in zip(batch, row_ids)
        ]
        workspace.stores.append(fleet(stored_rows=rows).stored_rows)
        if batch is batches[-1]:
            with dying_after(ShardedTable, "append"):
                run_incremental()
        run_incremental()
        expected_df = calculations.run(workspace.stores.read(), limits_df)
        assert_same_rows(
            workspace.flags.read().select(expected_df.columns), expected_df
        )
    assert workspace.flags.read().where("flag = 4").first().row_id == 3
    files = list_data_files(f"{workspace.flags.path}/rows")
    run_incremental()
    assert list_data_files(f"{workspace.flags.path}/rows") == files
    assert_same_rows(workspace.flags.read().select(expected_df.columns), expected_df)


def test_effective_calibration_scales_spectra_and_sets_limits(spark, fleet):
    stream = STREAM.replace("CTDXY", "SPKIR")
    negative_gain = {"gains": [-1.0] + [1.0] * 4, "offsets": [0.0] * 5}
    calibrations = [
        (at(10), {}),
        (at(10), negative_gain),
        (None, negative_gain),
        (at(30), {"gains": [-1.0]}),
    ]
    calibrations.append((at(20), {**negative_gain, "limits": {"max_negative": 1}}))
    tables = fleet(
        stored_rows=stored([9, 10, 20, 30], stream, beam=[1.0] * 5),
        sheet_rows=build_calculations_sheet(stream),
        calibrations=[
            {
                "calibration_id": n,
                "reference_designator": stream[:27],
                "valid_from": valid_from,
                **fields,
            }
            for n, (valid_from, fields) in enumerate(calibrations)
        ],
    )
    actual_df = instrument_quality_calculations(spark, tables.folder)
    expected = [(1, 1, 0.0), (2, 3, 0.2), (3, 1, 0.2), (4, 1, 0.0)]
    assert_same_rows(actual_df.select("row_id", "flag", "measure"), expected)


def compute_flags(spark, fleet, family, readings):
    stream = f"AA00SITE-ND01A-01-{family}A001-streamed-spectra"
    rows = [
        stored([seconds], stream, row_id, frame_type=frame, beam=beam)[0]
        for row_id, (seconds, frame, beam) in enumerate(readings)
    ]
    tables = fleet(stored_rows=rows, sheet_rows=build_calculations_sheet(stream))
    flags_df = instrument_quality_calculations(spark, tables.folder)
    return flags_df.select("row_id", "calculation", "flag", "measure")


@pytest.mark.usefixtures("as_if_large")
def test_light_frames_are_compared_with_latest_valid_dark_frame(spark, fleet):
    light_frames = [(10 + n, "LIT", [3.0, 5.0]) for n in range(30)]
    readings = [
        (0, "LIT", [3.0, 5.0]),
        (1, "DRK", [1.0, 2.0]),
        (2, "DRK", [math.nan, None]),
        (3, "LIT", [0.5, -9999999.0]),
        (4, "LIT", None),
        (5, "ok", [3.0, 5.0]),
        (None, "LIT", [3.0, 5.0]),
        (30000, "LIT", [3.0, 5.0]),
        *light_frames,
    ]
    expected = [(0, 2, None), (3, 4, -0.5), (4, 9, None), (7, 3, 2.5)]
    expected += [(8 + n, 1, 2.5) for n in range(len(light_frames))]
    assert_same_rows(
        compute_flags(spark, fleet, "NUTNR", readings).drop("calculation"), expected
    )


def test_absorption_spectra_are_flagged_by_negative_values_and_roughness(spark, fleet):
    spectra = [[3.0, 2.0, 1.0], [1.0, -1.0, 1.0], [0.0, 0.0, 0.0], []]
    expected = [
        *[(0, "negative_values", 1, 0.0), (0, "roughness", 1, 0.0)],
        *[(1, "negative_values", 4, 1 / 3), (1, "roughness", 4, 2.0)],
        *[(2, "negative_values", 1, 0.0), (2, "roughness", 2, None)],
        *[(3, "negative_values", 9, None), (3, "roughness", 9, None)],
    ]
    assert_same_rows(
        compute_flags(spark, fleet, "OPTAA", [(0, None, s) for s in spectra]), expected
    )


def test_profiles_are_flagged_by_valid_bin_fraction(spark, fleet):
    profiles = [
        [1.0] * valid_bins + [math.nan] * (4 - valid_bins) for valid_bins in (3, 2, 1)
    ]
    actual_df = compute_flags(
        spark, fleet, "QADCP", [(0, None, profile) for profile in profiles]
    )
    assert_same_rows(
        actual_df.drop("calculation"), [(0, 1, 0.75), (1, 3, 0.5), (2, 4, 0.25)]
    )
