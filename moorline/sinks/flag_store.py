"""Storage for all streams' quality flags and the state needed to resume flagging.

A flag is provisional if later readings may change it, such as a spike test result for the latest
reading. Provisional flags are held in the frontier, a small state table replaced on every write,
and move to their stream's folder only once final. Stored files therefore never need correcting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moorline.operators.coverage import (
    merge_coverage,
    filter_after_high_water_marks,
    summarize_times,
)
from moorline.session import create_empty_df, union_all
from moorline.sinks.series_store import SeriesStore

_FLAG_FIELDS = ("calculation string", "flag int", "measure double")
_READING_KEY_SCHEMA = (
    "table_name string, time_s double, row_id bigint, file_id bigint, obs bigint"
)
_RESUME_STATE_TYPES = {
    "context": "string",
    "context_after_micros": "bigint",
    "reached_micros": "bigint",
}
_FRONTIER_SCHEMA = ", ".join(
    [_READING_KEY_SCHEMA, *_FLAG_FIELDS, *map(" ".join, _RESUME_STATE_TYPES.items())]
)
_SLOT_COLUMN = "frontier_slot"


class FlagStore(SeriesStore):
    """Flags keyed by reading and ``calculation``. Reads include final and provisional flags."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, *_FLAG_FIELDS)

    def read(self, streams_df: DataFrame | None = None) -> DataFrame:
        """Read all flags, optionally filtered to the ``table_name`` values in ``streams_df``."""
        return union_all([super().read(streams_df), self.provisional(streams_df)])

    def read_after(self, watermarks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Read the flags after the given watermarks."""
        provisional_df = filter_after_high_water_marks(
            self.provisional(), watermarks_df, *passthrough_cols
        )
        return union_all(
            [super().read_after(watermarks_df, *passthrough_cols), provisional_df]
        )

    def coverage(self) -> DataFrame:
        """Return flag counts and first and last timestamps per stream."""
        provisional_coverage_df = summarize_times(self.provisional(), "table_name")
        return merge_coverage(union_all([self.contents(), provisional_coverage_df]))

    def has_frontier(self) -> bool:
        """Return whether a calculation that depends on neighbouring readings has ever run."""
        return _SLOT_COLUMN in self.notes()

    def provisional(self, streams_df: DataFrame | None = None) -> DataFrame:
        """Return the flags that later readings may change."""
        flags_df = self._frontier().filter("context IS NULL").drop(*_RESUME_STATE_TYPES)
        return (
            flags_df
            if streams_df is None
            else flags_df.join(streams_df, "table_name", "left_semi")
        )

    def resumptions(self) -> DataFrame:
        """Return each stream's resume state: the time reached by calculations with ``context``.

        All historical readings needed to resume are later than ``context_after_micros``.
        """
        return (
            self._frontier()
            .filter("context IS NOT NULL")
            .select("table_name", *_RESUME_STATE_TYPES)
        )

    def stage_frontier(
        self, streams_df: DataFrame, *update_dfs: DataFrame
    ) -> dict[str, int]:
        """Stage a frontier with new provisional flags and resume state for ``streams_df``.

        It takes effect when the returned metadata is passed to a write as its notes.
        """
        next_slot = 1 - self.notes().get(_SLOT_COLUMN, 1)
        unchanged_df = self._frontier().join(streams_df, "table_name", "left_anti")
        frontier_df = union_all([unchanged_df, *update_dfs]).to(
            StructType.fromDDL(_FRONTIER_SCHEMA)
        )
        frontier_df.write.mode("overwrite").parquet(f"{self.path}/frontier/{next_slot}")
        return {_SLOT_COLUMN: next_slot}

    def _frontier(self) -> DataFrame:
        slot = self.notes().get(_SLOT_COLUMN)
        if slot is None:
            return create_empty_df(self.spark, _FRONTIER_SCHEMA)
        return self.spark.read.schema(_FRONTIER_SCHEMA).parquet(
            f"{self.path}/frontier/{slot}"
        )
