"""Column expressions for computing and formatting sizes and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    format_string,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    rint,
    signum,
    sort_array,
    try_multiply,
    when,
)

from moorline.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    case_when,
    floor_div,
    literal_map,
)
from moorline.functions.readings import is_finite

# Size units used in the source's file listings.
BYTES_PER_UNIT = {"bytes": 1, "Kbytes": 1024, "Mbytes": 1024**2, "Gbytes": 1024**3}
_DISPLAY_UNITS = ("bytes", "KB", "MB", "GB", "TB")


def size_in_bytes(size: ColumnOrName, units: ColumnOrName) -> Column:
    """Convert a listed size to bytes, returning null for unknown units or a non-finite size."""
    return when(
        is_finite(size), as_column(size) * literal_map(BYTES_PER_UNIT)[as_column(units)]
    )


def total_size(size: ColumnOrName) -> Column:
    """Aggregate fractional sizes into a deterministic sum that is independent of row order.

    Integer parts, quantized fractions and residuals each sum without rounding error. A plain sum
    would vary in its last digit between runs, occasionally changing the formatted output.
    """
    size = as_column(size)
    rounded = rint(size)
    quantized = rint(size * 2**30) / 2**30
    return F.sum(rounded) + (F.sum(quantized - rounded) + F.sum(size - quantized))


def _round_to_one_decimal(value: Column) -> Column:
    """Round to one decimal place, applying half-even rounding only to exact ties.

    ``bround`` uses a double's shortest decimal representation, so it treats near ties as exact.
    """
    scaled = value * 10
    rounding_error = value * 2 - (scaled - value * 8)
    correction = when(pmod(scaled, 1.0) == 0.5, signum(rounding_error) / 4).otherwise(
        0.0
    )
    return rint(scaled + correction) / 10


def size_text(size: ColumnOrName) -> Column:
    """Format a byte count in the largest applicable unit, such as ``1.2 KB``."""
    size = as_column(size)
    max_power = len(_DISPLAY_UNITS) - 1
    cases = [(size < 1024 ** (power + 1), power) for power in range(max_power)]
    power = case_when(*cases, otherwise=max_power)
    amount = format_string(
        "%.1f ", evaluate_once(size / F.pow(1024.0, power), _round_to_one_decimal)
    )
    return when(size.isNotNull(), concat(amount, lit(list(_DISPLAY_UNITS))[power]))


def delivery_size(size: ColumnOrName) -> tuple[Column, Column]:
    """Return a delivery's size as ``(value, unit)``: MB below 1024 MB, otherwise GB."""
    megabytes = as_column(size) / 1024**2
    is_under_1gb = megabytes < 1024
    value = case_when((is_under_1gb, megabytes), otherwise=megabytes / 1024)
    return value, case_when((is_under_1gb, "MB"), (~is_under_1gb, "GB"))


def format_duration(seconds: ColumnOrName) -> Column:
    """Format a duration in whole seconds, minutes or hours, such as ``1 Hour``."""
    seconds = as_column(seconds)

    def format_in_unit(unit_seconds: int, unit: str) -> Column:
        return concat(floor_div(seconds, unit_seconds).cast("string"), lit(f" {unit}"))

    return case_when(
        (seconds < 60, format_in_unit(1, "Seconds")),
        (seconds < 120, "1 Minute"),
        (seconds < 3600, format_in_unit(60, "Minutes")),
        (seconds < 7200, "1 Hour"),
        otherwise=format_in_unit(3600, "Hours"),
    )


def array_bytes(dtype: ColumnOrName, shape: ColumnOrName) -> Column:
    """Compute the byte size for a NumPy dtype and shape; null if unknown or on 64-bit overflow."""
    width = regexp_substr(dtype, lit(r"\d+\z")).try_cast("bigint")
    bytes_per_char = when(as_column(dtype).contains("U"), 4).otherwise(1)
    # Sort ascending so that any zero is multiplied in before the product can overflow.
    factors = sort_array(concat(shape, array(width, bytes_per_char)))
    return aggregate(
        factors, lit(1).cast("bigint"), lambda acc, x: try_multiply(acc, x)
    )


def two_leading_digits(count: ColumnOrName) -> Column:
    """Truncate a positive count to two significant digits."""
    digits = as_column(count).cast("string")
    return regexp_replace(digits, r"(?<=\d\d)\d", "0").cast("bigint")
