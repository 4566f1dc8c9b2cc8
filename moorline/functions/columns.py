"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    coalesce,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    lit,
    map_zip_with,
    pmod,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def case_when(*cases: tuple[Column, Any], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    case_expr = reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def is_in_integers(expression: str, values: Iterable[int]) -> Column:
    """Build a SQL IN predicate over integers. Much faster to build than ``isin`` for long lists."""
    literals = ", ".join(f"{value}L" for value in sorted(values))
    return expr(f"{expression} IN ({literals})" if literals else "false")


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def null_to_empty_array(col: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(col, array())


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def concat_ws_strict(separator: str, *cols: ColumnOrName) -> Column:
    """Concatenate columns with a separator, returning null if any input is null."""
    separator_col = lit(separator)
    return concat(*[part for col in cols for part in (separator_col, col)][1:])


def literal_map(entries: Mapping[str, Any]) -> Column:
    """Build a map column from a dictionary of literals or columns."""
    return create_map(*[lit(item) for entry in entries.items() for item in entry])


def merge_maps(base: ColumnOrName, overrides: ColumnOrName) -> Column:
    """Merge two maps, with non-null values in ``overrides`` taking precedence."""
    return map_zip_with(
        base, overrides, lambda _, value, override: coalesce(override, value)
    )


def sort_by_field(structs: ColumnOrName, field: str) -> Column:
    """Sort an array of structs by one field. Other fields may be unorderable maps or variants."""

    def compare(left: Column, right: Column) -> Column:
        return (left[field] > right[field]).cast("int") - (
            left[field] < right[field]
        ).cast("int")

    return array_sort(structs, compare)


def collect_sorted_list(value: ColumnOrName, sort_key: ColumnOrName) -> Column:
    """Aggregate a group's values into an array ordered by ``sort_key``. It must fit in one row."""
    entry = struct(as_column(sort_key).alias("order"), as_column(value).alias("value"))
    return sort_by_field(collect_list(entry), "order")["value"]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating a costly ``value`` once even if referenced repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column that is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would reparse a document for each predicate. Generator output is never inlined.
    """
    return df.withColumn(name, explode(array(value)))
