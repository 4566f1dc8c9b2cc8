"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from moorline.functions import json_values, names, readings, sizes, times
from tests.builders import T0
from tests.comparing import assert_same_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*args, expected)`` cases."""

    def assert_cases(func, arg_types, cases):
        columns = [f"a{index}" for index in range(len(arg_types))]
        schema = ", ".join(["n int", *map(" ".join, zip(columns, arg_types))])
        input_df = spark.createDataFrame(
            [(n, *case[:-1]) for n, case in enumerate(cases)], schema
        )
        actual_df = input_df.select("n", func(*map(col, columns)))
        assert_same_rows(actual_df, [(n, case[-1]) for n, case in enumerate(cases)])

    return assert_cases


def test_sensor_timestamp_rounds_to_nearest_microsecond(check):
    cases = [
        (0.0, datetime(1900, 1, 1)),
        (1e10, datetime(2216, 11, 20, 17, 46, 40)),
        (T0 + 1.43e-6, datetime(2025, 3, 1, 0, 0, 0, 1)),
        (T0 - 4.8e-7, datetime(2025, 3, 1)),
        (T0 + 700200, datetime(2025, 3, 9, 2, 30)),
        *[(invalid, None) for invalid in (None, math.nan, math.inf, -0.5, 1e10 + 1)],
    ]
    check(times.sensor_timestamp, ["double"], cases)


def test_parse_iso_is_strict(check):
    invalid = ["2025-02-29", "2025-3-1", " 2025-03-01", "2025-03-01\n"]
    invalid += ["2025-03-01T10:00", "", None]
    cases = [
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2025-03-01 10:00:00.123456789", datetime(2025, 3, 1, 10, 0, 0, 123456)),
        ("2025-03-01T00:15:00+05:30", datetime(2025, 2, 28, 18, 45)),
        ("2025-03-01T00:15:00-00:30", datetime(2025, 3, 1, 0, 45)),
        ("2025-03-01T23:59:60Z", None),
        ("2025-03-01T00:00:00+24:00", None),
        *[(text, None) for text in invalid],
    ]
    check(times.parse_iso, ["string"], cases)


def test_iso_round_trip_ignores_session_dst_transition(check):
    cases = [("2025-03-09T02:30:00.5", "2025-03-09T02:30:00.500000Z")]
    check(
        lambda text: times.format_iso_timestamp(times.parse_iso(text), "Z"),
        ["string"],
        cases,
    )


def test_json_parse_rejects_malformed_documents(check):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        "",
        None,
    ]
    cases = [(' {"a": 1}\n', 1), ('{"a": "1"}', None), ('{"a": 1.5}', None)]
    cases += [(text, None) for text in malformed]
    check(
        lambda text: json_values.integer(json_values.parse(text), "a"),
        ["string"],
        cases,
    )


def test_attributes_are_converted_to_strings(check):
    cases = [
        ('"[1, 2]"', "[1, 2]"),
        ('["a", 1, 2.0, true]', "a,1,2.0,true"),
        ("12345678.0", "12345678.0"),
        ("[]", ""),
        ("null", None),
    ]
    check(
        lambda text: json_values.attribute(json_values.parse(text)), ["string"], cases
    )


def test_size_text_matches_printf_rounding(check):
    cases = [
        (0.0, "0.0 bytes"),
        (1280.0, "1.2 KB"),
        (1792.0, "1.8 KB"),
        (2.0**51, "2048.0 TB"),
    ]
    cases += [(n / 100 * 2**20, f"{n / 100:.1f} MB") for n in range(105, 6000, 10)]
    check(sizes.size_text, ["double"], [*cases, (None, None)])


def test_array_bytes_is_null_on_unknown_size_or_overflow(check):
    cases = [
        ("<U3", [10, 2], 240),
        ("<f8", [], 8),
        ("<f8", [2**40, 2**40, 0], 0),
        ("<f8", [2**40, 2**40], None),
        ("|O", [1], None),
        ("<f8", [None], None),
        ("<f8", None, None),
    ]
    check(sizes.array_bytes, ["string", "array<bigint>"], cases)


def test_two_leading_digits(check):
    check(
        sizes.two_leading_digits, ["bigint"], [(7, 7), (99, 99), (1_041_667, 1_000_000)]
    )


def test_family_code_returns_leftmost_match(check):
    cases = [
        ("a-b-c-CAMHDA", "CAMHD"),
        ("a-b-c-SCTDQ", "SCT"),
        ("CTD-b-c-x", None),
        ("a-b", None),
    ]
    check(names.family_code, ["string"], cases)


def test_display_name_matches_python_title_case(check):
    variables = ["ch2b_gain", "hull_pH__ratio", "_x", "été_2nd", "a.b-c", ""]
    check(
        names.display_name,
        ["string"],
        [(v, v.replace("_", " ").title()) for v in variables],
    )


def test_range_flags(check):
    cases = [(4.0, 4.0, 6.0, 1), (3.9, 4.0, 6.0, 4), (99.0, 4.0, None, 1)]
    cases += [
        (value, 4.0, 6.0, 9)
        for value in (None, math.nan, math.inf, readings.FILL_VALUE)
    ]
    check(readings.range_flag, ["double"] * 3, cases)


def test_parse_object_requires_single_valid_json_object(check):
    valid = ["{}", " { }\n", '{"a": {"b": "}"}}\r\n']
    # Synthetic, deliberately invalid documents.
    invalid = [
        '{"a": {}',
        '{"a": 1,}',
        "{} }",
        '{"a": 1} {"b": 2}',
        '{"a": "}',
        "[{}]",
        "}",
        None,
    ]
    cases = [(text, text in valid) for text in valid + invalid]
    check(lambda text: json_values.parse_object(text).isNotNull(), ["string"], cases)
