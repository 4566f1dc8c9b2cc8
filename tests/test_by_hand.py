"""Small query tests with hand-computed results, covering each rule's boundary conditions."""

import json
import math
from datetime import date

import pytest

from moorline import queries
from tests import builders as b
from tests.builders import INSTRUMENT, NOW, OTHER_STREAM, STREAM, at
from tests.comparing import assert_same_rows

T0_UNIX_MILLIS = 1_740_787_200_000


@pytest.fixture
def query(spark, fleet):
    return lambda name, **tables: queries.catalog()[name](spark, fleet(**tables).folder)


def described(stream, **variables):
    """Build a `stores` row whose Zarr metadata has the given variables and attributes."""
    metadata = {f"{name}/.zarray": {"dtype": "<f8", "shape": [1]} for name in variables}
    metadata |= {
        f"{name}/.zattrs": attributes for name, attributes in variables.items()
    }
    return {"table_name": stream, "store_json": json.dumps({"metadata": metadata})}


def test_rebuild_plan_tolerates_gaps_up_to_one_minute(query):
    intervals = [(0, 100), (0, 100), (10, 90), (160, 200), (261, 300), (400, 400)]
    plan_df = query(
        "rebuild_plan",
        listed_files=[b.listed(n, *interval) for n, interval in enumerate(intervals)],
    )
    expected = [(1, 0, False), (2, 3, False), (3, 4, True)]
    assert_same_rows(plan_df.select("step", "file_id", "after_hole"), expected)


def test_files_with_adjacent_intervals_do_not_overlap(query):
    files = [b.listed(1, 0, 10), b.listed(2, 10, 20), b.listed(4, 5, 5)]
    files += [b.listed(3, 9, 11, listing="older"), b.listed(5, 0, 20, OTHER_STREAM)]
    expected = [
        (1, 3, STREAM, at(9), at(10), False),
        (2, 3, STREAM, at(10), at(11), False),
    ]
    assert_same_rows(query("file_overlaps", listed_files=files * 2), expected)


def test_annotation_coverage_includes_endpoints_without_double_counting(query):
    def make_annotation(begin, end, **fields):
        millis = [
            None if time is None else T0_UNIX_MILLIS + 1000 * time
            for time in (begin, end)
        ]
        return dict(zip(("beginDT", "endDT"), millis), **fields)

    annotations = [
        make_annotation(10, 20),
        make_annotation(20, 20, exclusionFlag=True),
        make_annotation(40, None),
        make_annotation(31, 39),
    ]
    annotations += [make_annotation(None, 99), make_annotation(0, 99, stream="spare")]
    actual_df = query(
        "annotation_coverage",
        stored_rows=b.stored([0, 10, 20, 30, 40, None])
        + b.stored([10], "short-name", 9),
        sheet_rows=b.sheet(("site_dictionary", INSTRUMENT, {})),
        responses=b.response_rows(("annotations", INSTRUMENT, annotations)),
    )
    assert_same_rows(actual_df, [(STREAM, 5, 3, 1, 3)])


def test_failure_streak_resets_on_any_other_status(query):
    states = ["failed", "failed", "failed", None, "failed"]
    statuses = [b.status(n, status=state) for n, state in enumerate(states)]
    statuses += [
        b.status(5, process_status="failed"),
        b.status(6, OTHER_STREAM, status="Failed"),
    ]
    assert_same_rows(
        query("failure_streaks", status_log=statuses * 2), [(STREAM, 5, 3, 2, at(4))]
    )


def test_site_uptime_includes_months_without_data(query):
    last_second_of_january = -28 * 86400 - 1
    rows = b.stored([last_second_of_january, 3600, 3601]) + b.stored(
        [0, None], OTHER_STREAM, 9
    )
    expected = [
        ("AA00SITE", date(2025, 1, 1), 1, 1, 1, 1.0),
        ("AA00SITE", date(2025, 2, 1), 1, 672, 0, 0.0),
        ("AA00SITE", date(2025, 3, 1), 2, 3, 2, 2 / 3),
    ]
    assert_same_rows(query("site_uptime", stored_rows=rows), expected)


def test_detects_schema_drift_when_variable_counts_match(query):
    file_variables = {name: {"dims": ["obs"]} for name in ("time", "lat", "Oxygen")}
    file_variables |= {
        "beam": {"dims": ["bin", "obs"]},
        "remark": {"dtype": "|O", "dims": ["obs"]},
    }
    attrs_1d, attrs_2d = (
        {"_ARRAY_DIMENSIONS": dims} for dims in (["time"], ["time", "bin"])
    )
    drift_df = query(
        "schema_drift",
        listed_files=[b.listed(1, 0, header=json.dumps({"variables": file_variables}))],
        stores=[described(STREAM, time=attrs_1d, oxygen=attrs_1d, beam=attrs_2d)],
    )
    expected = [
        (1, "Oxygen", STREAM, "ADDED", ["time"], None),
        (1, "oxygen", STREAM, "MISSING", None, ["time"]),
        (1, "beam", STREAM, "MISALIGNED", ["bin", "time"], ["time", "bin"]),
    ]
    assert_same_rows(drift_df, expected)


PARAMETERS = [
    {"pid": 1, "name": "pressure", "display_name": "Old", "unit": {"value": "bar"}},
    {"pid": 2, "name": "pressure_depth", "display_name": "New"},
]
CATALOG_TABLES = {
    "instruments": [b.offer(OTHER_STREAM, STREAM)],
    "stream_definitions": [
        {"name": name, "stream_id": 1, "parameters": PARAMETERS}
        for name in ("probe", "spare")
    ],
    "stores": [
        described(
            STREAM,
            time={},
            pressure={"units": "Pa"},
            ch2b_pH={"data_product_identifier": "PH_L2"},
        )
    ],
}


def test_finalizes_only_open_harvests_and_sets_last_refresh_only_on_refresh(query):
    statuses = [
        b.status(1, data_check=True, data_response="x__refresh"),
        b.status(
            2, OTHER_STREAM, data_check=True, start_date="2025-03-01", end_date="soon"
        ),
        b.status(3, "settled", process_status="success"),
    ]
    rows = b.stored([7, 3]) + b.stored([None], OTHER_STREAM, 9)
    expected = [
        (
            STREAM,
            "success",
            f"s3://live.example/{STREAM}",
            at(3),
            at(7),
            NOW,
            NOW,
            False,
        ),
        (OTHER_STREAM, "failed", None, at(0), None, NOW, None, True),
    ]
    assert_same_rows(
        query("finalize_status", stored_rows=rows, status_log=statuses), expected
    )
