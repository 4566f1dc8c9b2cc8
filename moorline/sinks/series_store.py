"""Time series storage for all streams, with each stream in a single Parquet partition.

Each stream has a dedicated partition, unless the store has many small streams. Those share
partitions, in files sorted by stream, so the file count scales with rows rather than streams.
Writing to a stream touches no other partition. A small ``contents`` manifest table records what
each write added per stream and source file. The nightly run reads its high-water marks from the
manifest and never scans the stored history.

Rows are tagged with their write number, and readers skip uncommitted writes. An interrupted append
therefore exposes no partial data and can safely be retried.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    count,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from moorline import filesystem
from moorline.functions.columns import is_true, null_to_zero
from moorline.functions.times import MICROS_PER_SECOND, SECONDS_FROM_1900_TO_1970
from moorline.operators.cleaning import (
    FILE_KEY,
    ROW_KEY,
    build_file_filter,
    position_bit,
    position_block,
)
from moorline.operators.coverage import (
    merge_coverage,
    filter_after_high_water_marks,
    summarize_times,
)
from moorline.operators.lookups import broadcast_if_small, join_lookup
from moorline.scratch import materialize, materialized
from moorline.session import create_empty_df, parallelism, union_all
from moorline.sinks.sharded_table import (
    SMALL_FILE_BYTES,
    FileSizing,
    Layout,
    ShardedTable,
    is_fragmented,
    is_shared_shard,
    named_shard,
)

# Writes that average at least this many rows per contiguous run skip the shuffle.
LARGE_WRITE_ROWS = 500_000
_FILES_PER_CORE = 4
_MIN_FULL_FILE_ROWS = 100_000
_TINY_FILE_ROWS = 1_000

_STREAM_COLUMN = "stream"
_WRITE_NUMBER_COLUMN = "write_number"
_ROW_KEY_SCHEMA = (
    "table_name string, time_s double, row_id bigint, file_id bigint, obs bigint"
)
_LIMITS_SCHEMA = "table_name string, rows_per_file bigint"
_CONTENTS_SCHEMA = """
    table_name string, file_id bigint, row_count bigint, missing_times bigint,
    start_time_s double, end_time_s double, last_time_s double, boundary_obs bigint,
    streamed boolean, axis array<double>, rebuilt_at timestamp_ntz
"""


class BatchId(NamedTuple):
    """Identifier of a streaming micro-batch, which may be replayed after a restart."""

    query: str
    number: int


class _SizeStats(NamedTuple):
    """Counts of the rows, contiguous runs (a file or a whole series) and streams in a write."""

    rows: int
    runs: int
    streams: int


@dataclass
class _CommitState:
    """Commit status of writes, the last micro-batch of each query, and writer metadata."""

    last_write: int = 0
    unfinished: list[int] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    has_rebuilds: bool = False
    notes: dict[str, Any] = field(default_factory=dict)


class SeriesStore:
    """A time series store at ``path`` whose rows have ``table_name``, ``time_s`` and any variables.

    ``columns`` are DDL definitions, such as ``"flag int"``, added to the initial schema. If the
    store is created with ``apart``, its streams never share a partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, *columns: str, apart: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self._contents_path = f"{path}/contents"
        self._progress = filesystem.VersionedRecord(spark, f"{path}/progress")
        schema = StructType.fromDDL(
            ", ".join([_ROW_KEY_SCHEMA, *columns, f"{_WRITE_NUMBER_COLUMN} int"])
        )
        shard_by = named_shard("table_name")
        shareable_key = None if apart else "table_name"
        layout = Layout(
            schema,
            shard_by,
            ["time_s"],
            folder_key=_STREAM_COLUMN,
            shareable_key=shareable_key,
        )
        self._table = ShardedTable(spark, path, layout)
        limits_layout = Layout(StructType.fromDDL(_LIMITS_SCHEMA), "0", ["table_name"])
        self._limits = ShardedTable(spark, f"{path}/file_limits", limits_layout)

    def schema(self) -> StructType:
        """Return the current schema, including column metadata."""
        return StructType(
            [
                column
                for column in self._table.layout().schema
                if column.name != _WRITE_NUMBER_COLUMN
            ]
        )

    def location(self, table_name: str) -> str:
        """Return a stream's partition directory, which is never shared after ``keep_apart``."""
        stream_df = self.spark.range(1).select(lit(table_name).alias("table_name"))
        return self._table.folder(*self._table.shards_of(stream_df))

    def keep_apart(self) -> None:
        """Permanently give each stream a dedicated partition, costing at least one file each."""
        self._table.keep_apart()

    def read(self, streams: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those of each ``table_name`` in ``streams`` with partition pruning."""
        df = (
            self._table.read(streams)
            .filter(self._is_finished())
            .drop(_WRITE_NUMBER_COLUMN)
        )
        if streams is None or not self._table.layout().is_shared:
            return df
        return _filter_by_streams(df, streams, "left_semi")

    def read_after(
        self, high_water_marks: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Read the stored rows that pass ``filter_after_high_water_marks``.

        A null mark selects the whole series. File pruning requires a literal time bound, so streams
        are scanned in a few groups with similar marks. This keeps one lagging stream from forcing
        a scan of the others' history.
        """
        mark_s = col("mark_micros") / MICROS_PER_SECOND + (
            SECONDS_FROM_1900_TO_1970 - 1
        )
        lower_bounds = (
            high_water_marks.groupBy(self._table.shard())
            .agg(F.min(null_to_zero(mark_s)))
            .collect()
        )
        latest_bound = max((bound for _, bound in lower_bounds), default=0.0)
        lag_groups = defaultdict(dict)
        for shard, bound in lower_bounds:
            lag_days = (latest_bound - bound) / 86400
            lag_groups[int(math.log(1 + lag_days, 16))][shard] = bound

        scans = [
            self._table.read_shards(group).filter(col("time_s") >= min(group.values()))
            for group in lag_groups.values()
        ]
        df = union_all(scans or [self._table.read_shards([])])
        high_water_marks = broadcast_if_small(
            high_water_marks.select("table_name", "mark_micros", *passthrough_cols)
        )
        return filter_after_high_water_marks(
            df.filter(self._is_finished()).drop(_WRITE_NUMBER_COLUMN),
            high_water_marks,
            *passthrough_cols,
        )

    def without_stored(self, landed_df: DataFrame, files: DataFrame) -> DataFrame:
        """Return the rows of ``files`` that were neither stored nor dropped as boundary rows."""
        return join_lookup(
            landed_df, self._taken_positions(files), ROW_KEY, "left_anti"
        )

    def incomplete_files(self, landed_df: DataFrame, files: DataFrame) -> DataFrame:
        """Return the ``files`` for which ``without_stored`` may return rows.

        Positions are compared as bitmasks, so only two numbers are shuffled for every 64 rows.
        """
        ingested_df = (
            self._taken_positions(files).dropna().withColumn("taken", position_bit())
        )
        is_complete = is_true(bit_or(position_bit()) == bit_or("taken"))
        blocks = union_all([landed_df.select(*ROW_KEY), ingested_df]).groupBy(
            "file_id", position_block()
        )
        incomplete_blocks = blocks.agg(is_complete.alias("is_whole")).filter(
            "NOT is_whole"
        )
        return join_lookup(
            files,
            incomplete_blocks.select("file_id").distinct(),
            ["file_id"],
            "left_semi",
        )

    def contents(self) -> DataFrame:
        """Return manifest entries per write, stream and ``file_id`` (null for rows without one).

        A writer may record the time of a file's last row (``last_time_s``) and the position that it
        dropped (``boundary_obs``). ``streamed`` entries come from micro-batches, and entries written
        by ``replace`` include the series' ``axis`` and ``rebuilt_at``.
        """
        return self._current_entries().drop(_WRITE_NUMBER_COLUMN)

    def last_write(self) -> int:
        """Return the latest write number, or 0 before the first write."""
        return self._state().last_write

    def notes(self) -> dict[str, Any]:
        """Return the metadata that writers committed with their rows."""
        return self._state().notes

    def changes_after(self, write_number: int) -> DataFrame:
        """Return streams modified after a write, with their earliest changed time (``since_s``)."""
        change_start_s = when(
            col("rebuilt_at").isNull(), col("start_time_s")
        ).otherwise(0.0)
        new_entries = self._current_entries().filter(
            col(_WRITE_NUMBER_COLUMN) > write_number
        )
        return new_entries.groupBy("table_name").agg(
            F.min(change_start_s).alias("since_s")
        )

    def coverage(self) -> DataFrame:
        """Return the row count and time range of each stream without scanning data files."""
        return merge_coverage(self.contents())

    def has_rebuilds(self) -> bool:
        """Return whether any series has ever been replaced."""
        return self._state().has_rebuilds

    def limit_files(self, limits: DataFrame) -> None:
        """Upsert per-stream ``rows_per_file`` limits, which apply to all subsequent writes."""
        self._limits.upsert(
            limits.select("table_name", "rows_per_file"), ["table_name"]
        )

    def inventory(self) -> DataFrame:
        """Compute coverage from data files, with ``files``, ``largest_file_rows`` and row limits."""
        df = self._table.read_with_files().filter(self._is_finished())
        file_aggs = count("*").alias("files"), F.max("row_count").alias(
            "largest_file_rows"
        )
        per_file = summarize_times(df, "table_name", "_file")
        per_stream = merge_coverage(per_file, ["table_name"], *file_aggs)
        return per_stream.join(self._limits.read(), "table_name", "left")

    def append(
        self,
        df: DataFrame,
        manifest_df: DataFrame | None = None,
        *,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows atomically without modifying existing files. New variables extend the schema.

        Passing a precomputed ``manifest_df`` avoids a second pass over the rows. A ``batch`` that
        was already appended is skipped. ``notes`` are committed together with the rows.
        """
        if batch and batch.number <= self._state().batches.get(batch.query, -1):
            return
        if manifest_df is None:
            manifest_df = summarize_times(
                df, *[name for name in FILE_KEY if name in df.columns]
            )

        with self._numbered_write(notes) as state:
            new_entries = self._record(
                manifest_df.withColumn("streamed", lit(bool(batch))), state
            )
            tagged_df = df.withColumn(_WRITE_NUMBER_COLUMN, lit(state.last_write))
            size = _compute_size_stats(new_entries)
            self._table.widen(tagged_df.schema)
            if size.rows:
                self._table.make_room(new_entries)
                for group_df, limit in self._by_limit(tagged_df, new_entries):
                    self._table.append(group_df, self._file_sizing(size, limit))
            if batch:
                state.batches[batch.query] = batch.number

    def replace(
        self,
        df: DataFrame,
        streams: DataFrame,
        runs: DataFrame | None = None,
        *,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the full series of ``streams`` with ``df``, removing their old rows and files.

        ``streams`` has ``table_name``, ``rebuilt_at`` and optionally ``axis``. To avoid an extra
        pass, supply ``runs``: the stream and an upper-bound ``row_count`` for each contiguous run
        of input rows. The rows are written once. An interrupted call must be retried.
        """
        self.recover()
        if runs is None:
            runs = materialize(
                df.groupBy("table_name").agg(count("*").alias("row_count"))
            )
        with self._numbered_write(notes) as state:
            # A partition's new files appear atomically, so use a number that always reads as committed.
            write_number = -state.last_write
            self._table.make_room(runs)
            rewritten_shards = self._exchange(
                df.withColumn(_WRITE_NUMBER_COLUMN, lit(write_number)), streams, runs
            )
            written_df = self._table.read(streams).filter(
                col(_WRITE_NUMBER_COLUMN) == write_number
            )
            entries = streams.join(
                summarize_times(written_df, *FILE_KEY), "table_name", "left"
            )
            entries_by_shard = self._record(entries, state).groupBy(self._table.shard())
            empty_shards = entries_by_shard.agg(
                F.sum("row_count").alias("rows")
            ).filter("rows IS NULL")
            self._table.clear(
                {shard for shard, _ in empty_shards.collect()} - set(rewritten_shards)
            )
            state.has_rebuilds = True

    def compact(self, streams: DataFrame | None = None) -> None:
        """Compact the partitions of ``streams`` (default: all) without changing committed data.

        A partition is rewritten only if its files are mostly small, oversized or have uncommitted rows.
        """
        self.recover()
        selected_shards = None if streams is None else self._table.shards_of(streams)
        row_count = col("row_count")
        limit = col("rows_per_file")
        is_small = (col("_file_bytes") < SMALL_FILE_BYTES) & ~is_true(
            4 * row_count > limit
        )
        needs_rewrite = col("unfinished") | is_true(row_count > limit)
        file_stats = (
            self._table.read_with_files(selected_shards)
            .groupBy(_STREAM_COLUMN, "table_name", "_file", "_file_bytes")
            .agg(
                count("*").alias("row_count"),
                F.max(~self._is_finished()).alias("unfinished"),
            )
        )
        needs_compaction = is_fragmented(col("small")) | F.max("unfit")
        with materialized(file_stats, self.spark) as file_stats:
            shard_row_counts = dict(
                file_stats.join(self._limits.read(), "table_name", "left")
                .groupBy(_STREAM_COLUMN, "_file")
                .agg(
                    F.sum(row_count).alias("row_count"),
                    F.min(is_small).alias("small"),
                    F.max(needs_rewrite).alias("unfit"),
                )
                .groupBy(_STREAM_COLUMN)
                .agg(when(needs_compaction, F.sum(row_count)).alias("rows"))
                .dropna(subset="rows")
                .collect()
            )
            limits = self._passed_limits(file_stats, self._table.shard())
        size = _SizeStats(
            sum(shard_row_counts.values()), len(shard_row_counts), len(shard_row_counts)
        )
        for shards, min_limit in _group_shards_by_row_limit(
            {shard: limits.get(shard, 0) for shard in shard_row_counts}
        ):
            sizing = FileSizing(
                True, min_limit, size.rows < LARGE_WRITE_ROWS, self._tiny(size)
            )
            self._table.rewrite(
                shards, lambda df: df.filter(self._is_finished()), sizing
            )

    def recover(self) -> None:
        """Finish publishing an interrupted compaction."""
        self._table.recover()
        self._limits.recover()

    def _taken_positions(self, files: DataFrame) -> DataFrame:
        stored_keys = self.read(files).filter(build_file_filter(files)).select(*ROW_KEY)
        entries = self.contents().join(files, list(FILE_KEY), "left_semi")
        return stored_keys.union(entries.select("file_id", "boundary_obs").dropna())

    def _exchange(
        self, df: DataFrame, streams: DataFrame, runs: DataFrame
    ) -> list[str]:
        """Overwrite the streams' partitions, rewriting shared ones to preserve other streams.

        Existing rows are already colocated, so only new rows are shuffled. Returns the rewritten shards.
        """
        table, shard, shared_shards = self._table, self._table.shard(), []

        def replace_stream_rows(shards: list[str], existing_df: DataFrame) -> DataFrame:
            replaced_streams = broadcast_if_small(streams.select("table_name"))
            retained_df = join_lookup(
                existing_df, replaced_streams, ["table_name"], "left_anti"
            )
            return union_all(
                [retained_df, table.gathered(df.filter(shard.isin(shards)))]
            )

        if table.layout().is_shared:
            table.widen(df.schema)
            affected_shards = table.shards_of(streams)
            retained_entries = _filter_by_streams(self.contents(), streams, "left_anti")
            row_counts = [
                stats_df.select("table_name", "row_count")
                for stats_df in (runs, retained_entries)
            ]
            limits = self._passed_limits(union_all(row_counts), shard)
            # Streams over their limit get a separate overwrite, which would drop the shard's other streams.
            rewrite_candidates = {*table.shards_of(retained_entries), *limits}
            shared_shards = [
                name
                for name in affected_shards
                if is_shared_shard(name) and name in rewrite_candidates
            ]
            for shards, limit in _group_shards_by_row_limit(
                {name: limits.get(name, 0) for name in shared_shards}
            ):
                sizing = FileSizing(gather=False, rows_per_file=limit)
                table.rewrite(shards, partial(replace_stream_rows, shards), sizing)
            if shared_shards == affected_shards:
                return shared_shards
            df, runs = df.filter(~shard.isin(shared_shards)), runs.filter(
                ~shard.isin(shared_shards)
            )
        size = _compute_size_stats(runs)
        for group_df, limit in self._by_limit(df, runs):
            table.overwrite(group_df, self._file_sizing(size, limit))
        return shared_shards

    def _passed_limits(self, runs: DataFrame, group_key: Column) -> dict[str, int]:
        """Return the minimum row limit per ``group_key`` among streams that exceed their limit."""
        if not self._limits.exists():
            return {}
        totals = runs.groupBy("table_name").agg(F.sum("row_count").alias("rows"))
        over_limit_df = totals.join(self._limits.read(), "table_name").filter(
            "rows > rows_per_file"
        )
        return dict(
            over_limit_df.groupBy(group_key).agg(F.min("rows_per_file")).collect()
        )

    def _by_limit(self, df: DataFrame, runs: DataFrame) -> list[tuple[DataFrame, int]]:
        """Split ``df`` into groups that each use one rows-per-file limit (0 means unlimited)."""
        stream = expr(named_shard("table_name"))
        limits = self._passed_limits(runs, stream)
        if not limits:
            return [(df, 0)]
        groups = [
            (df.filter(stream.isin(names)), limit)
            for names, limit in _group_shards_by_row_limit(limits)
        ]
        return [*groups, (df.filter(~stream.isin(list(limits))), 0)]

    def _file_sizing(self, size: _SizeStats, limit: int) -> FileSizing:
        """Choose file sizing for a write, shuffling only when needed to avoid small files.

        Long contiguous runs need no shuffle because each task sees few streams. Each file is capped
        at a small fraction of the rows so that later scans split a large stream evenly.
        """
        max_file_rows = max(
            size.rows // (_FILES_PER_CORE * parallelism(self.spark)),
            _MIN_FULL_FILE_ROWS,
        )
        return FileSizing(
            gather=size.rows < LARGE_WRITE_ROWS * max(size.runs, 1),
            rows_per_file=min(limit or max_file_rows, max_file_rows),
            small=size.rows < LARGE_WRITE_ROWS,
            tiny=self._tiny(size),
        )

    def _tiny(self, size: _SizeStats) -> bool:
        """Return whether a write would produce files with very few rows."""
        return (
            size.rows < _TINY_FILE_ROWS * size.streams
            and not self._table.layout().is_shared
        )

    def _record(self, manifest_df: DataFrame, state: _CommitState) -> DataFrame:
        """Save the manifest entries of the current write and read them back."""
        path = f"{self._contents_path}/{_WRITE_NUMBER_COLUMN}={state.last_write}"
        manifest_df.to(StructType.fromDDL(_CONTENTS_SCHEMA)).write.parquet(path)
        return self.spark.read.schema(_CONTENTS_SCHEMA).parquet(path)

    def _current_entries(self) -> DataFrame:
        """Return the committed manifest entries from each stream's last rebuild onward."""
        schema = f"{_CONTENTS_SCHEMA}, {_WRITE_NUMBER_COLUMN} int"
        if not filesystem.exists(self.spark, self._contents_path):
            return create_empty_df(self.spark, schema)
        entries = self.spark.read.schema(schema).parquet(self._contents_path)
        entries = entries.filter(self._is_finished())
        if not self.has_rebuilds():
            return entries
        rebuilds = entries.dropna(subset="rebuilt_at").groupBy("table_name")
        latest_rebuilds = rebuilds.agg(F.max(_WRITE_NUMBER_COLUMN).alias("_since"))
        entries = join_lookup(entries, latest_rebuilds, ["table_name"], "left")
        return entries.filter(col(_WRITE_NUMBER_COLUMN) >= null_to_zero("_since")).drop(
            "_since"
        )

    def _state(self) -> _CommitState:
        return _CommitState(**self._progress.load() or {})

    def _is_finished(self) -> Column:
        state = self._state()
        write_number = col(_WRITE_NUMBER_COLUMN)
        is_started = write_number <= state.last_write
        return (
            is_started & ~write_number.isin(state.unfinished)
            if state.unfinished
            else is_started
        )

    @contextmanager
    def _numbered_write(
        self, notes: Mapping[str, Any] | None
    ) -> Iterator[_CommitState]:
        """Allocate the next write number, then commit the write and state changes on success."""
        state = self._state()
        state.last_write += 1
        self._progress.save(
            {**asdict(state), "unfinished": [*state.unfinished, state.last_write]}
        )
        yield state
        state.notes.update(notes or {})
        self._progress.save(asdict(state))


def _compute_size_stats(runs: DataFrame) -> _SizeStats:
    stream_count = approx_count_distinct("table_name")
    return _SizeStats(
        *runs.agg(null_to_zero(F.sum("row_count")), count("*"), stream_count).first()
    )


def _filter_by_streams(df: DataFrame, streams: DataFrame, how: str) -> DataFrame:
    return join_lookup(df, streams.select("table_name").distinct(), ["table_name"], how)


def _group_shards_by_row_limit(
    limits: Mapping[str, int],
) -> list[tuple[list[str], int]]:
    """Group shards whose limits are within a factor of four, pairing each group with its minimum.

    Spark applies ``maxRecordsPerFile`` to an entire write, so each group needs its own write.
    """
    groups = defaultdict(list)
    for shard, limit in limits.items():
        groups[(limit.bit_length() + 1) // 2].append(shard)
    return [(shards, min(map(limits.get, shards))) for shards in groups.values()]
