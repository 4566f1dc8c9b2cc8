"""Skew-tolerant window functions: row numbers, lag/lead values and running aggregates.

A window partitioned by stream processes each stream in a single task, and one stream can hold a
third of all data. ``along`` instead samples the rows to find skewed keys and range-partitions each
into slices. The window runs per slice, and one summary row per slice propagates state to the other
slices. Sampling affects only the slice boundaries, never the result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from moorline.functions.columns import (
    ColumnOrName,
    as_column,
    is_in_integers,
    is_true,
    null_to_zero,
    with_column_evaluated_once,
)
from moorline.operators.lookups import join_lookup

SLICE_ROWS_OPTION = "spark.moorline.sliceRows"
_DEFAULT_SLICE_ROWS = 40_000
_SAMPLES_PER_SLICE = 8
# Caps the sample size, and therefore the slice count. Past this limit, slices grow instead.
_MAX_SAMPLES = 200_000
# Imported readings are identified by row_id, and appended readings by file_id and obs.
_READING_KEY = ("row_id", "file_id", "obs")


@dataclass(frozen=True)
class Scan:
    """A window computation over the preceding or following rows.

    ``within`` computes it inside a slice, ``summary`` reduces a slice to one value, ``across``
    combines the summaries of the other slices, and ``merge`` combines the two partial results.
    """

    value: Column
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _cumulative_aggregate(
    agg_func: Callable[[str], Column], frame_end: int
) -> Callable[..., Column]:
    return lambda name, window: agg_func(name).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _non_null_by_order(
    agg_func: Callable[[str, Column], Column],
) -> Callable[..., Column]:
    return lambda name, order: agg_func(name, when(col(name).isNotNull(), order))


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum, including the current row."""
    return Scan(
        as_column(value),
        within=_cumulative_aggregate(F.sum, 0),
        summary=lambda name, _: F.sum(name),
        across=_cumulative_aggregate(F.sum, -1),
        merge=lambda local_sum, offset: coalesce(
            local_sum + null_to_zero(offset), offset
        ),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative maximum, including the current row."""
    return Scan(
        as_column(value),
        within=_cumulative_aggregate(F.max, 0),
        summary=lambda name, _: F.max(name),
        across=_cumulative_aggregate(F.max, -1),
        merge=greatest,
    )


def previous_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the nearest preceding non-null value, at any distance."""
    lag_non_null = _cumulative_aggregate(lambda name: last(name, ignorenulls=True), -1)
    return Scan(
        as_column(value),
        lag_non_null,
        _non_null_by_order(max_by),
        lag_non_null,
        coalesce,
    )


def next_non_null(value: ColumnOrName) -> Scan:
    """Return a scan for the nearest following non-null value, at any distance."""

    def lead_non_null(name: str, window: WindowSpec) -> Column:
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return Scan(
        as_column(value),
        lead_non_null,
        _non_null_by_order(min_by),
        lead_non_null,
        coalesce,
    )


def get_series_sort_columns(rows: DataFrame) -> list[str]:
    """Return the columns that sort and uniquely identify a stream's readings."""
    return ["time_s", *[name for name in _READING_KEY if name in rows.columns]]


def slice_rows(rows: DataFrame) -> int:
    """Return the target number of rows per slice from the session configuration."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_OPTION, str(_DEFAULT_SLICE_ROWS)))


def along(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and ordered by ``order``.

    ``order`` lists numeric or string columns that together uniquely identify a row within its key.
    Without keys, all rows form one series. If ``rows`` is expensive to compute, ``sample_from`` can
    supply a cheaper DataFrame with a similar distribution of key and sort values.
    """
    if not keys:
        sample = rows if sample_from is None else sample_from
        rows, sample = (df.withColumn("_series", lit(0)) for df in (rows, sample))
        return along(rows, ["_series"], order, sample_from=sample, **scans).drop(
            "_series"
        )

    boundaries = _sample_slice_boundaries(
        rows if sample_from is None else sample_from, keys, order, slice_rows(rows)
    )
    rows = rows.withColumns({name: scan.value for name, scan in scans.items()})
    if not boundaries:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: scan.within(name, window) for name, scan in scans.items()}
        )

    sliced = _assign_slice_ids(rows, keys, order, boundaries)
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries = (
        sliced.filter(_is_sliced_key(keys, boundaries))
        .groupBy(*keys, "_slice")
        .agg(
            *[
                scan.summary(name, struct(*order)).alias(name)
                for name, scan in scans.items()
            ]
        )
        .withColumns(
            {
                f"_to_{name}": scan.across(name, summary_window)
                for name, scan in scans.items()
            }
        )
        .drop(*scans)
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    partials = sliced.withColumns(
        {name: scan.within(name, window) for name, scan in scans.items()}
    )
    # Safe to broadcast: at most two summaries per boundary, and the sample size caps the boundaries.
    joined = join_lookup(partials, broadcast(summaries), [*keys, "_slice"], "left")
    merged = {
        name: scan.merge(col(name), col(f"_to_{name}")) for name, scan in scans.items()
    }
    return joined.withColumns(merged).select(*rows.columns)


def _place(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(xxhash64(*keys).alias("_key"), *order)


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], size: int
) -> list[Row]:
    """Return the sorted slice boundaries for skewed keys.

    Sampled rows are hashed into a fixed number of buckets and one row is kept per bucket, so a
    single pass yields a bounded sample.
    """
    row_hash = xxhash64(*keys, *order)
    sample = (
        rows.filter(row_hash % max(size // _SAMPLES_PER_SLICE, 1) == 0)
        .groupBy(pmod(xxhash64(row_hash), _MAX_SAMPLES))
        .agg(min_by(_place(keys, order), row_hash).alias("place"))
    )
    sort_keys = [row.place for row in sample.collect()]
    sort_keys.sort(
        key=lambda sort_key: [(value is not None, value) for value in sort_key]
    )
    boundaries = []
    for _, key_samples in groupby(sort_keys, key=itemgetter("_key")):
        boundaries += list(key_samples)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    return boundaries


def _is_sliced_key(keys: Sequence[str], boundaries: list[Row]) -> Column:
    return is_in_integers(
        f"xxhash64({', '.join(keys)})", {boundary["_key"] for boundary in boundaries}
    )


def _assign_slice_ids(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before each row, or 0 for unsliced keys.

    This is a binary search with one projection per step, which Spark compiles with the scan.
    """
    sort_key = when(_is_sliced_key(keys, boundaries), _place(keys, order))
    slice_id = col("_slice")
    sort_key_type = rows.select(sort_key).schema.toNullable()[0].dataType
    sliced = rows.withColumns(
        {"_place": sort_key.cast(sort_key_type), "_slice": lit(0)}
    )
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = [
            boundary.asDict()
            for boundary in boundaries[2**power - 1 :: 2 ** (power + 1)]
        ]
        midpoint = get(
            from_json(lit(json.dumps(midpoints)), ArrayType(sort_key_type)), slice_id
        )
        in_upper_half = is_true(midpoint <= col("_place"))
        sliced = sliced.withColumn("_slice", slice_id * 2 + in_upper_half.cast("int"))
    return with_column_evaluated_once(sliced.drop("_place"), "_slice", slice_id)
