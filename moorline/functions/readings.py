"""Column expressions for sensor readings and their quality flags."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_substr, when

from moorline.functions.columns import ColumnOrName, as_column, case_when

FILL_VALUE = -9999999.0

# Standard quality flag values for real-time ocean data (QARTOD).
PASSED = 1
NOT_EVALUATED = 2
SUSPECT = 3
FAILED = 4
UNUSABLE = 9

_DECIMAL_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) <= sys.float_info.max


def nullify_invalid(value: ColumnOrName) -> Column:
    """Replace non-finite values and the fill value with null."""
    value = as_column(value)
    return when(is_finite(value) & (value != FILL_VALUE), value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null unless the entire string is a decimal number."""
    return regexp_substr(text, lit(_DECIMAL_NUMBER)).cast("double")


def range_flag(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Apply the gross range test. Bounds are inclusive, and null bounds are ignored."""
    value = as_column(value)
    return case_when(
        (nullify_invalid(value).isNull(), UNUSABLE),
        ((value < as_column(low)) | (value > as_column(high)), FAILED),
        otherwise=PASSED,
    )
