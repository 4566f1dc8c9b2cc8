"""Persistent log of harvest statuses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, greatest, monotonically_increasing_id
from pyspark.sql.types import StructType

from moorline import filesystem
from moorline.functions.times import timestamp_literal
from moorline.operators.status import get_latest_statuses
from moorline.session import create_empty_df
from moorline.sources import schemas

PARTS_PER_SNAPSHOT = 8


class StatusLog:
    """An append-only Parquet log in which each entry contains a stream's full status.

    Every few parts, the current statuses are saved as a snapshot. Jobs read the latest snapshot and
    subsequent parts, so read cost doesn't grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._progress = filesystem.VersionedRecord(spark, f"{path}/progress")

    def read(self) -> DataFrame:
        """Read all entries logged so far. Later writes don't affect the returned DataFrame."""
        return self._load(
            [self._part(part_number) for part_number in range(self._state()["parts"])]
        )

    def current(self) -> DataFrame:
        """Return the latest status of each stream."""
        state = self._state()
        snapshot_paths = (
            [self._snapshot(state["summed_up"])] if state["summed_up"] else []
        )
        new_part_paths = map(self._part, range(state["summed_up"], state["parts"]))
        return get_latest_statuses(self._load([*snapshot_paths, *new_part_paths]))

    def extend(self, entries: DataFrame) -> None:
        """Append entries unchanged, for example to import history from a legacy system."""
        state = self._state()
        part_path = self._part(state["parts"])
        columns = StructType.fromDDL(schemas.STATUS_LOG).names
        entries.select(*columns).write.mode("overwrite").parquet(part_path)
        max_id_rows = (
            self._load([part_path]).select("write_id").orderBy(desc("write_id")).take(1)
        )
        state["last_id"] = max(
            [state["last_id"], *(row.write_id for row in max_id_rows)]
        )
        state["parts"] += 1
        self._progress.save(state)
        if state["parts"] - state["summed_up"] >= PARTS_PER_SNAPSHOT:
            self.compact()

    def record(self, statuses: DataFrame, now: datetime) -> None:
        """Append updated statuses, one per stream, that supersede the current ones.

        A timestamp ahead of ``now`` due to clock skew is preserved; the higher
        ``write_id`` then breaks the tie.
        """
        version_cols = {
            "write_id": monotonically_increasing_id() + self._state()["last_id"] + 1,
            "last_updated": greatest("last_updated", timestamp_literal(now)),
        }
        self.extend(statuses.withColumns(version_cols))

    def compact(self) -> None:
        """Save a snapshot unless the latest one is up to date."""
        state = self._state()
        if state["parts"] > state["summed_up"]:
            self.current().write.mode("overwrite").parquet(
                self._snapshot(state["parts"])
            )
            self._progress.save({**state, "summed_up": state["parts"]})

    def _state(self) -> dict[str, int]:
        return self._progress.load() or {"parts": 0, "summed_up": 0, "last_id": 0}

    def _part(self, part_number: int) -> str:
        return f"{self.path}/writes/{part_number:08d}"

    def _snapshot(self, parts: int) -> str:
        return f"{self.path}/snapshots/{parts:08d}"

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schemas.STATUS_LOG)
        return self.spark.read.schema(schemas.STATUS_LOG).parquet(*folders)
