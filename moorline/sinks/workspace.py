"""Storage locations for all job state and output."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moorline import filesystem
from moorline.scratch import scratch_path
from moorline.session import run_concurrently
from moorline.sinks.flag_store import FlagStore
from moorline.sinks.outputs import OutputFolder
from moorline.sinks.series_store import SeriesStore
from moorline.sinks.sharded_table import Layout, ShardedTable, hash_shard, named_shard
from moorline.sinks.status_log import StatusLog
from moorline.sources import schemas

# Tables updated by late-arriving rows are sharded by time, so a batch reads only affected weeks.
WEEK_SECONDS = 7 * 86400
READING_WEEK_EXPR = f"if(time_s BETWEEN 0 AND 1e10, floor(time_s / {WEEK_SECONDS}), -1)"
# Extracts the date from a request key: the day, or the month for a refresh.
_REQUEST_DATE_EXPR = (
    r"coalesce(try_cast(regexp_extract(file_path, '.*__(\\d{6,8})') AS bigint), 0)"
)

_ATTRIBUTES_SCHEMA = (
    "table_name string, variable string, attribute string, attr_value string"
)
_LEDGER_SCHEMA = "week bigint, file_id bigint, block bigint, positions bigint"
_SEEN_ROWS_SCHEMA = "table_name string, time_s double, file_id bigint, obs bigint"
_AVAILABILITY_SCHEMA = (
    "resolution string, inst_rd string, streams map<string, map<string, bigint>>"
)
_ARRAY_SCHEMAS_TABLE_SCHEMA = """
    table_name string,
    variables array<struct<
        variable: string, is_text: boolean, axes: array<string>, axis_sizes: array<bigint>,
        attributes: map<string, string>
    >>,
    coordinates map<string, array<double>>
"""


class Workspace:
    """The stores, logs, published outputs and reports of one fleet, under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession, **initial_state: DataFrame) -> "Workspace":
        """Create a workspace in the shared scratch directory for the lifetime of the application.

        ``initial_state`` is passed to ``load`` to seed the workspace.
        """
        workspace = cls(spark, scratch_path(spark, "workspace"))
        workspace.load(**initial_state)
        return workspace

    def load(
        self,
        *,
        stored_rows: DataFrame | None = None,
        status_log: DataFrame | None = None,
        request_log: DataFrame | None = None,
        attributes: DataFrame | None = None,
    ) -> None:
        """Import the state of an existing fleet."""
        imports = [
            (stored_rows, lambda df: self.stores.append(df)),
            (status_log, lambda df: self.statuses.extend(df)),
            (request_log, lambda df: self.requests.append(df)),
            (attributes, lambda df: self.attributes.append(df)),
        ]
        steps = [partial(write, df) for df, write in imports if df is not None]
        run_concurrently(self.spark, *steps)

    def recover(self) -> None:
        """Complete the pending commits of an interrupted harvest. Call before reading."""
        for table in (self.stores, self.flags, self.requests, self.attributes):
            table.recover()

    def compact(self) -> None:
        """Compact the small files of all tables that jobs append to."""
        ledgers = map(
            self.ledger, filesystem.list_names(self.spark, f"{self.root}/ledgers")
        )
        series = (self.stores, self.flags, self.quarantine)
        tables = (*series, self.statuses, self.requests, self.sightings, *ledgers)
        run_concurrently(self.spark, *[table.compact for table in tables])

    def table(
        self,
        name: str,
        schema: StructType | str,
        sort_by: Sequence[str],
        shard_by: str | None = None,
        file_format: str = "parquet",
        shareable_key: str | None = None,
    ) -> ShardedTable:
        """Return a workspace table, sharded by default on the hash of its first sort column."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        shard_by = shard_by or hash_shard(self.spark, sort_by[0])
        layout = Layout(
            table_schema, shard_by, sort_by, file_format, shareable_key=shareable_key
        )
        return ShardedTable(self.spark, f"{self.root}/{name}", layout)

    def record(self, job: str) -> filesystem.VersionedRecord:
        """Return the small versioned record in which a job checkpoints its progress."""
        return filesystem.VersionedRecord(self.spark, f"{self.root}/records/{job}")

    def ledger(self, job: str) -> ShardedTable:
        """Return a streaming job's table of processed row positions per file, as 64-bit bitmaps."""
        return self.table(
            f"ledgers/{job}", _LEDGER_SCHEMA, ["file_id", "block"], shard_by="week"
        )

    @cached_property
    def sightings(self) -> ShardedTable:
        """The files and rows in which each timestamp was seen, for streaming duplicate alerts."""
        return self.table(
            "sightings", _SEEN_ROWS_SCHEMA, ["table_name", "time_s"], READING_WEEK_EXPR
        )

    @cached_property
    def stores(self) -> SeriesStore:
        """The live time series."""
        return SeriesStore(self.spark, f"{self.root}/stores")

    @cached_property
    def array_stores(self) -> SeriesStore:
        """Time series ingested from array files, with each stream's variables keyed by name."""
        columns = (
            "numbers map<string, array<double>>",
            "texts map<string, array<string>>",
        )
        return SeriesStore(
            self.spark, f"{self.root}/array_stores", *columns, apart=True
        )

    @cached_property
    def array_schemas(self) -> ShardedTable:
        """One JSON document per ingested stream, with its variables and axis coordinates."""
        key = "table_name"
        return self.table(
            "array_schemas",
            _ARRAY_SCHEMAS_TABLE_SCHEMA,
            [key],
            named_shard(key),
            "json",
            key,
        )

    @cached_property
    def flags(self) -> FlagStore:
        """The quality flags derived from the live time series."""
        return FlagStore(self.spark, f"{self.root}/flags")

    @cached_property
    def quarantine(self) -> SeriesStore:
        """Rows quarantined by the streaming append, each with its ``reason``."""
        return SeriesStore(self.spark, f"{self.root}/quarantine", "reason string")

    @cached_property
    def statuses(self) -> StatusLog:
        """The log of all status updates. Jobs use the latest entry."""
        return StatusLog(self.spark, f"{self.root}/status_log")

    @cached_property
    def status_table(self) -> ShardedTable:
        """One row per stream with its current status, for dashboards."""
        return self.table("current_status", schemas.STATUS_LOG, ["table_name"])

    @cached_property
    def requests(self) -> ShardedTable:
        """One row per data request, keyed by ``file_path`` and sharded by date."""
        return self.table(
            "request_log", schemas.REQUEST_LOG, ["file_path"], _REQUEST_DATE_EXPR
        )

    @cached_property
    def attributes(self) -> ShardedTable:
        """The attributes of the stores and their variables, one per row."""
        return self.table(
            "attributes", _ATTRIBUTES_SCHEMA, ["table_name", "variable", "attribute"]
        )

    @cached_property
    def descriptions(self) -> ShardedTable:
        """The axis and metadata document of each store, in the ``stores`` table schema."""
        return self.table("descriptions", schemas.STORES, ["table_name"])

    @cached_property
    def availability(self) -> ShardedTable:
        """One JSON document per resolution and instrument, with row counts by stream and bin."""
        shard_by = named_shard("inst_rd")
        return self.table(
            "availability",
            _AVAILABILITY_SCHEMA,
            ["resolution"],
            shard_by,
            "json",
            "inst_rd",
        )

    @cached_property
    def published(self) -> OutputFolder:
        """Metadata tables, catalogs and indexes."""
        return OutputFolder(self.spark, f"{self.root}/published")

    @cached_property
    def reports(self) -> OutputFolder:
        """Reports of what the latest run of each job skipped or rejected, with reasons."""
        return OutputFolder(self.spark, f"{self.root}/reports")
