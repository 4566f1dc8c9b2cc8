"""Keep the flag store in sync with the live series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from moorline.functions.columns import is_true
from moorline.functions.readings import FAILED, PASSED, UNUSABLE
from moorline.functions.times import (
    format_iso_timestamp,
    parse_iso,
    sensor_micros,
    sensor_timestamp,
    timestamp_literal,
    to_micros,
)
from moorline.operators.calculations import RANGE_TEST, Calculations
from moorline.operators.coverage import filter_after_high_water_marks, time_span
from moorline.operators.lookups import broadcast_if_small, join_lookup
from moorline.operators.ordering import get_series_sort_columns
from moorline.operators.spectra import INSTRUMENT_FAMILIES
from moorline.operators.status import with_status
from moorline.scratch import materialize
from moorline.session import run_concurrently, union_all
from moorline.settings import Settings
from moorline.sinks.flag_store import FlagStore
from moorline.sinks.series_store import SeriesStore
from moorline.sinks.workspace import Workspace

# In order: a stream's last flagged time, the last time flagged by windowed calculations (those that
# need neighbouring rows), and the exclusive start of their lookback. Null means the series start.
_WATERMARK_COLUMNS = ("mark_micros", "reached_micros", "context_after_micros")


def get_flag_watermarks(limits: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each registered stream's watermark (``mark_micros``) and whether it is ``due``.

    The watermark is the last flagged time. A stream is due if its status records later data.
    """
    watermark = parse_iso("advanced_qaqc_end_date")
    stored_end = parse_iso("end_date")
    return limits.join(statuses, "table_name", "left").select(
        *limits.columns,
        to_micros(watermark).alias("mark_micros"),
        (stored_end.isNotNull() & ~is_true(stored_end <= watermark)).alias("due"),
    )


def append_flags(
    workspace: Workspace,
    series: SeriesStore | DataFrame,
    limits: DataFrame,
    settings: Settings,
    calculations: Calculations = RANGE_TEST,
) -> DataFrame:
    """Flag the rows after each due stream's watermark, then advance the watermarks.

    Windowed calculations look back before the watermark and recompute their provisional flags, so
    the result matches a full refresh.

    If the flag store is ahead of the status, e.g. after an interrupted run, its end time is used
    instead. A stream without a watermark is flagged in full, overwriting any existing flags.
    Returns the starting watermarks; pass them to the flag store's ``read_after`` for the new flags.
    """
    store = workspace.flags
    store.recover()
    flag_end_times = store.coverage().select(
        "table_name", sensor_micros("end_time_s").alias("flagged")
    )
    has_watermark = col("mark_micros").isNotNull()
    # The streaming job also advances the store's end time, but only for non-windowed calculations.
    windowed_watermark = when(has_watermark, coalesce("reached_micros", "mark_micros"))
    is_resumable = has_watermark & (col("context") == calculations.context())
    due_streams = materialize(
        get_flag_watermarks(limits, workspace.statuses.current())
        .filter("due")
        .join(flag_end_times, "table_name", "left")
        .join(store.resumptions(), "table_name", "left")
        .withColumns(
            {
                "mark_micros": when(has_watermark, greatest("mark_micros", "flagged")),
                "reached_micros": windowed_watermark,
                "context_after_micros": when(is_resumable, col("context_after_micros")),
            }
        )
    )
    needs_rebuild = ~has_watermark & col("flagged").isNotNull()
    due_count, rebuild_count = due_streams.agg(
        count("*"), count_if(needs_rebuild)
    ).first()
    if due_count:
        applicable_calculations = calculations.applying_to(due_streams)
        run = _FlagRun(
            store, series, limits.drop("table_name").columns, applicable_calculations
        )
        if rebuild_count:
            run.replace(due_streams.filter(needs_rebuild), settings)
        run.append(due_streams.filter(~needs_rebuild))
        _record_marks(workspace, due_streams, settings, only_forward=True)
    return due_streams.select("table_name", "mark_micros")


def refresh_flags(
    workspace: Workspace,
    series: SeriesStore | DataFrame,
    limits: DataFrame,
    settings: Settings,
    calculations: Calculations = RANGE_TEST,
) -> None:
    """Flag the full series of each stream in ``limits``, overwriting its existing flags."""
    reset_streams = materialize(limits).withColumns(
        dict.fromkeys(_WATERMARK_COLUMNS, lit(None).cast("bigint"))
    )
    if reset_streams.isEmpty():
        return
    applicable_calculations = calculations.applying_to(reset_streams)
    run = _FlagRun(
        workspace.flags,
        series,
        limits.drop("table_name").columns,
        applicable_calculations,
    )
    run.replace(reset_streams, settings)
    _record_marks(workspace, reset_streams, settings, only_forward=False)


def flags_by_reading(flags: DataFrame) -> DataFrame:
    """Pivot to one row per reading, with its range flag, spike flag and worst spectrum flag."""
    tests_by_column = {
        "range_flag": ["range"],
        "spike_flag": ["spike"],
        "spectrum_flag": list(INSTRUMENT_FAMILIES),
    }
    return flags.groupBy("table_name", *get_series_sort_columns(flags)).agg(
        *[
            F.max(when(col("calculation").isin(test_names), col("flag"))).alias(column)
            for column, test_names in tests_by_column.items()
        ]
    )


def summarize_flags(flags: DataFrame) -> DataFrame:
    """Return each stream's passed, failed and unusable flag counts and its flagged time range."""
    flag_values = {"passed": PASSED, "failed": FAILED, "unusable": UNUSABLE}
    return flags.groupBy("table_name").agg(
        *[
            count_if(col("flag") == value).alias(name)
            for name, value in flag_values.items()
        ],
        sensor_timestamp(F.min("time_s")).alias("flag_start"),
        sensor_timestamp(F.max("time_s")).alias("flag_end"),
    )


@dataclass(frozen=True)
class _FlagRun:
    """Computes and writes flags. Input streams must include limits and ``_WATERMARK_COLUMNS``."""

    store: FlagStore
    series: SeriesStore | DataFrame
    limit_columns: list[str]
    calculations: Calculations

    def append(self, streams: DataFrame) -> None:
        # A nightly batch spans many small files; materialize to avoid a rescan per calculation.
        readings = self._rows(streams)
        readings = (
            materialize(readings)
            if self.calculations.needing_neighbours()
            else readings
        )
        final_flags, commit_metadata = self._derive(
            streams, readings, self.store.provisional(streams)
        )
        self.store.append(final_flags, notes=commit_metadata)

    def replace(self, streams: DataFrame, settings: Settings) -> None:
        final_flags, commit_metadata = self._derive(
            streams, self._rows(streams), self.store.provisional().limit(0)
        )
        rebuilt_streams = streams.select(
            "table_name", timestamp_literal(settings.now).alias("rebuilt_at")
        )
        self.store.replace(final_flags, rebuilt_streams, notes=commit_metadata)

    def _rows(self, streams: DataFrame) -> DataFrame:
        """Read the new rows, plus the lookback rows that windowed calculations need."""
        lookback_start = when(
            col("context_after_micros").isNotNull(), least(*_WATERMARK_COLUMNS)
        )
        read_start = when(self.calculations.context() == "", col("mark_micros"))
        watermarks = streams.withColumn(
            "mark_micros", read_start.otherwise(lookback_start)
        )
        if isinstance(self.series, SeriesStore):
            return self.series.read_after(watermarks, *self.limit_columns)
        watermarks = broadcast_if_small(
            watermarks.select("table_name", "mark_micros", *self.limit_columns)
        )
        return filter_after_high_water_marks(
            self.series, watermarks, *self.limit_columns
        )

    def _derive(
        self, streams: DataFrame, readings: DataFrame, provisional_flags: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the finalized flags and the metadata that commits the streams' staged frontier.

        ``provisional_flags`` holds the flags that earlier runs have not yet finalized.
        """
        calculations = self.calculations
        if not (calculations.needing_neighbours() or self.store.has_frontier()):
            return calculations.run_on(readings), {}

        join_keys = ["table_name", "calculation", *get_series_sort_columns(readings)]
        provisional_keys = provisional_flags.select(
            *join_keys, lit(True).alias("was_provisional")
        )
        grouped_tails = union_all(
            [calculations.tails(readings), provisional_keys]
        ).groupBy(*join_keys)
        state_aggs = [
            F.max(name).alias(name) for name in ("is_provisional", "was_provisional")
        ]
        tail_states, watermarks, computed_flags = run_concurrently(
            self.store.spark,
            lambda: materialize(grouped_tails.agg(*state_aggs)),
            lambda: broadcast_if_small(
                streams.select("table_name", *_WATERMARK_COLUMNS)
            ),
            lambda: calculations.run_on(readings),
        )
        is_windowed = col("calculation").isin(calculations.needing_neighbours())
        watermark = when(is_windowed, col("reached_micros")).otherwise(
            col("mark_micros")
        )
        flags = materialize(
            join_lookup(computed_flags, watermarks, ["table_name"])
            .transform(join_lookup, broadcast_if_small(tail_states), join_keys, "left")
            .filter(is_true("was_provisional") | ~is_true(sensor_micros() <= watermark))
            .drop(*_WATERMARK_COLUMNS, "was_provisional")
        )
        commit_metadata = self.store.stage_frontier(
            streams,
            flags.filter("is_provisional"),
            provisional_flags.filter(~is_windowed),
            self._resumptions(streams, union_all([flags, tail_states])),
        )
        return (
            flags.filter(~is_true("is_provisional")).drop("is_provisional"),
            commit_metadata,
        )

    def _resumptions(self, streams: DataFrame, readings: DataFrame) -> DataFrame:
        tail_micros = when(col("is_provisional").isNotNull(), sensor_micros())
        bounds = readings.groupBy("table_name").agg(
            (F.min(tail_micros) - 1).alias("before_tail"),
            F.max(sensor_micros()).alias("last"),
        )
        windowed_watermark = greatest("last", "reached_micros")
        return streams.join(bounds, "table_name", "left").select(
            "table_name",
            self.calculations.context().alias("context"),
            coalesce("before_tail", windowed_watermark).alias("context_after_micros"),
            windowed_watermark.alias("reached_micros"),
        )


def _record_marks(
    workspace: Workspace, streams: DataFrame, settings: Settings, only_forward: bool
) -> None:
    coverage = workspace.flags.coverage().join(streams, "table_name", "left_semi")
    time_ranges = coverage.select("table_name", *time_span()).dropna(subset="end_time")
    statuses = with_status(time_ranges, workspace.statuses.current())
    if only_forward:
        is_recorded = col("end_time") <= parse_iso("advanced_qaqc_end_date")
        statuses = statuses.filter(~is_true(is_recorded))
    updated_statuses = statuses.withColumn(
        "advanced_qaqc_end_date", format_iso_timestamp("end_time")
    )
    workspace.statuses.record(updated_statuses, settings.now)
