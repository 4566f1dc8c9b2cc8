"""Column functions for sensor times, ISO 8601 strings and calendar buckets.

Sensors report ``time_s``, seconds since 1900-01-01 UTC. Comparisons use the raw value, because a
timestamp would lose sub-microsecond precision. Timestamps are ``timestamp_ntz`` in UTC, and
nothing here depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rpad,
    substring,
    translate,
    unix_date,
    when,
    year,
)

from moorline.functions.columns import ColumnOrName, as_column, floor_div, literal_map

SECONDS_FROM_1900_TO_1970 = 2_208_988_800
MAX_TIME_S = 1e10
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_MAX_MILLIS = (2**63 - 1) // 1000
_OFFSET = r"[+-]([01]\d|2[0-3]):[0-5]\d"
_ISO_WITHOUT_ZONE = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(\z|[T ]\d\d:\d\d:\d\d(\.\d{1,9})?"
    rf"(?=(Z|{_OFFSET})?\z))"
)
_COMPACT_TIMESTAMP = (
    r"\A(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(?:(\.\d{1,6})\d*)?\z"
)
_TIME_UNITS = (
    r"\A(\w+?)s? since (\d{4}-\d+-\d+(?:[T ]\d+:\d+(?::[\d.]+)?)?)(?: ?Z| UTC)?\z"
)
_SECONDS_PER_UNIT = {
    "millisecond": 0.001,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
}


def timestamp_literal(value: datetime) -> Column:
    """Return a naive UTC datetime as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def has_valid_time(time_s: ColumnOrName = "time_s") -> Column:
    """Check that a time is not null, NaN or out of range. Supports predicate pushdown."""
    return as_column(time_s).between(0.0, MAX_TIME_S)


def valid_time(time_s: ColumnOrName = "time_s") -> Column:
    """Return the time unchanged if it is valid, otherwise null."""
    time_s = as_column(time_s)
    return when(has_valid_time(time_s), time_s)


def sensor_micros(time_s: ColumnOrName = "time_s") -> Column:
    """Convert a sensor time to the nearest Unix epoch microsecond, or null if invalid."""
    time_s = as_column(time_s)
    seconds = floor(time_s)
    # Scaling only the fractional part is exact; scaling the full value would lose precision.
    fraction_micros = floor((time_s - seconds) * MICROS_PER_SECOND + 0.5)
    micros = (seconds - SECONDS_FROM_1900_TO_1970) * MICROS_PER_SECOND + fraction_micros
    return when(has_valid_time(time_s), micros)


def sensor_timestamp(time_s: ColumnOrName = "time_s") -> Column:
    """Convert a sensor time to a timestamp, or null if invalid."""
    return from_micros(sensor_micros(time_s))


def time_scale(units: ColumnOrName) -> tuple[Column, Column]:
    """Return the scale factor and offset that convert times in ``units`` to sensor times.

    ``units`` must follow the CF conventions, such as ``days since 1970-01-01``. Both values are
    null for any other string.
    """
    factor = literal_map(_SECONDS_PER_UNIT)[regexp_extract(units, _TIME_UNITS, 1)]
    origin = regexp_extract(units, _TIME_UNITS, 2).try_cast("timestamp_ntz")
    offset = (
        seconds_between(timestamp_literal(_EPOCH), origin) + SECONDS_FROM_1900_TO_1970
    )
    return when(offset.isNotNull(), factor), when(factor.isNotNull(), offset)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert Unix epoch microseconds to a timestamp."""
    return timestamp_literal(_EPOCH) + as_column(micros) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def from_millis(millis: ColumnOrName) -> Column:
    """Convert Unix epoch milliseconds to a timestamp, or null on overflow."""
    millis = as_column(millis)
    return when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), from_micros(millis * 1000))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch microseconds."""
    seconds = (as_column(timestamp) - timestamp_literal(_EPOCH)).cast("decimal(20,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def parse_iso(text: ColumnOrName) -> Column:
    """Strictly parse an ISO string to a UTC timestamp, or null if invalid (e.g. 30 February).

    Accepts a date, optionally with a time of day, fractional seconds and ``Z`` or a UTC offset.
    """
    local_ts = regexp_substr(text, lit(_ISO_WITHOUT_ZONE)).try_cast("timestamp_ntz")
    offset = regexp_substr(text, lit(rf"{_OFFSET}\z")).cast("interval hour to minute")
    return local_ts - coalesce(offset, expr("INTERVAL '00:00' HOUR TO MINUTE"))


def is_malformed_date(text: ColumnOrName) -> Column:
    """Check whether a string is non-empty and not a valid ISO date. Null input returns null."""
    return (as_column(text) != "") & parse_iso(text).isNull()


def parse_compact(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMddTHHmmss[.fraction]`` file name timestamp, returning null if invalid."""
    expanded = regexp_replace(text, _COMPACT_TIMESTAMP, "$1-$2-$3 $4:$5:$6$7")
    return when(
        as_column(text).rlike(_COMPACT_TIMESTAMP), expanded.try_cast("timestamp_ntz")
    )


def format_iso_timestamp(timestamp: ColumnOrName, zone: str = "") -> Column:
    """Format a timestamp as an ISO string with six fractional digits, followed by ``zone``."""
    text = as_column(timestamp).cast("string")
    seconds = translate(substring(text, 1, 19), " ", "T")
    return concat(seconds, lit("."), rpad(substring(text, 21, 6), 6, "0"), lit(zone))


def hour_number(time_s: ColumnOrName = "time_s") -> Column:
    """Convert a sensor time to whole hours since the Unix epoch, or null if invalid."""
    return floor_div(sensor_micros(time_s), MICROS_PER_HOUR)


def month_of_hour(hour: ColumnOrName) -> Column:
    """Convert an epoch hour to its month index, counted from January 1970."""
    day = date_from_unix_date(floor_div(hour, 24).cast("int"))
    return ((year(day) - 1970) * 12 + F.month(day) - 1).cast("bigint")


def month_start(month: ColumnOrName) -> Column:
    """Return the first day of the month with the given index."""
    return add_months(expr("DATE '1970-01-01'"), as_column(month).cast("int"))


def first_hour_of_month(month: ColumnOrName) -> Column:
    """Return the first epoch hour of the month with the given index."""
    return unix_date(month_start(month)).cast("bigint") * 24
