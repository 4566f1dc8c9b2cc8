"""A partitioned table that supports replacing rows by key without a full rewrite.

Rows are stored in partition directories such as ``shard=7``, derived from an expression over their
key. Shards are replaced by Spark's dynamic partition overwrite, which writes the new ones to a
staging directory before swapping them in. Shards derived from existing data are also staged
separately first, so a crash during the swap loses no data: the next writer republishes them.
Concurrent writers are not supported.

Creating, listing and opening a file has a fixed cost regardless of its row count. A table with one
partition per key may therefore let small keys share partitions once there are many; see ``make_room``.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit
from pyspark.sql.types import StringType, StructField, StructType

from moorline import filesystem
from moorline.functions.columns import null_to_zero
from moorline.local_disk import no_checksum_write_options
from moorline.operators.lookups import join_lookup
from moorline.session import create_empty_df, parallelism, union_all
from moorline.sinks.outputs import FORMAT_OPTIONS

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 4 * 1024**2
# Above this many shards, a key needs at least ``DEDICATED_SHARD_ROWS`` rows to get its own.
FEW_SHARDS = 128
DEDICATED_SHARD_ROWS = 100_000
_MAX_NAMED_SHARDS = 10_000
_SHARED_SHARD_ROWS = 1_000_000
_SHARED_SHARD_KEYS = 10_000
_SHARED_SHARD_PREFIX = "~shared-"
_SEALED_MARKER = "_sealed.json"
_PUBLISHED_MARKER = "_published.json"
_LISTING_PARALLELISM_OPTION = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# For small files, initializing zstd for every page takes longer than writing the rows.
_SMALL_WRITE_CODEC = "snappy"
_FILE_METADATA_SCHEMA = "_file string, _file_bytes bigint"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning (``<folder_key>=<shard_by>``) and sort order within files.

    ``shard_by`` is an integer SQL expression or a ``named_shard``. For the latter, ``shareable_key``
    names the key column if keys may share partitions. ``is_shared`` is set once they do.
    """

    schema: StructType
    shard_by: str
    sort_by: Sequence[str]
    file_format: str = "parquet"
    folder_key: str = "shard"
    shareable_key: str | None = None
    is_shared: bool = False


@dataclass(frozen=True)
class FileSizing:
    """Options that control how a write distributes rows across files.

    With ``gather``, rows are first shuffled by shard; Spark coalesces small partitions and splits
    oversized ones. Without it, every task writes its own files to each shard. A ``small`` write is
    dominated by per-file overhead rather than data volume, so it uses all cores. ``rows_per_file``
    caps the rows in each file (0 means unlimited). ``tiny`` selects the small-write codec for files
    with very few rows, regardless of the file count.
    """

    gather: bool = True
    rows_per_file: int = 0
    small: bool = False
    tiny: bool = False


SHUFFLE_BY_SHARD = FileSizing()
NO_SHUFFLE = FileSizing(gather=False)


def hash_shard(spark: SparkSession, *key_cols: str) -> str:
    """Build a ``shard_by`` expression that hashes keys across the default number of shards."""
    return f"pmod(xxhash64({', '.join(key_cols)}), {parallelism(spark)})"


def named_shard(key_col: str) -> str:
    """Build a ``shard_by`` expression that uses each key's value, or its digest if not path-safe."""
    is_safe = rf"{key_col} RLIKE '\\A[A-Za-z0-9][A-Za-z0-9_.-]{{0,199}}\\z'"
    return f"if({is_safe}, {key_col}, {_digest(key_col)})"


def _digest(key_col: str) -> str:
    return f"concat_ws('', '~', md5({key_col}))"


def _build_named_shard_filter(key_col: str, shards: Iterable[str]) -> str:
    """Build SQL that tests if a key's ``named_shard`` is in ``shards``, without a per-row regex."""
    literals_by_expr = defaultdict(list)
    for shard in shards:
        literals_by_expr[_digest(key_col) if shard.startswith("~") else key_col].append(
            f"'{shard}'"
        )
    return " OR ".join(
        f"{expr} IN ({', '.join(literals)})"
        for expr, literals in literals_by_expr.items()
    )


def is_shared_shard(shard: str) -> bool:
    """Return whether ``make_room`` created this shard for keys without a dedicated one."""
    return shard.startswith(_SHARED_SHARD_PREFIX)


def is_fragmented(is_small: Column) -> Column:
    """Build an aggregate that is true if most of a shard's files, and at least two, are small."""
    return count_if(is_small) > greatest(count("*") / 2, lit(1))


class ShardedTable:
    """A sharded table at ``path``. ``layout`` is used only if the table has no saved layout."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.path = path
        self._key = layout.folder_key
        self._rows_path = f"{path}/rows"
        self._staging_path = f"{path}/staging"
        self._saved_layout = filesystem.VersionedRecord(spark, f"{path}/layout")
        self._initial_layout = layout

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return self._saved_layout.load() is not None

    def layout(self) -> Layout:
        """Return the current layout, with every column written so far and its metadata."""
        saved = self._saved_layout.load()
        if saved is None:
            return self._initial_layout
        layout = Layout(**{**saved, "schema": StructType.fromJson(saved["schema"])})
        if layout.folder_key != self._key:
            raise ValueError(
                f"{self.path} has a folder per {layout.folder_key}, not {self._key}"
            )
        return layout

    def folder(self, shard: str) -> str:
        """Return a shard's partition directory."""
        return f"{self._rows_path}/{self._key}={shard}"

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the shards that the keys in ``near`` map to.

        Columns that were added later are null in older rows.
        """
        should_prune = near is not None and self.exists()
        return self.read_shards(self.shards_of(near) if should_prune else None)

    def read_shards(self, shards: Iterable[str] | None) -> DataFrame:
        """Read the given shards without listing the files of any others."""
        return self.read_with_files(shards).drop(self._key, "_file", "_file_bytes")

    def read_with_files(self, shards: Iterable[str] | None = None) -> DataFrame:
        """Read rows with their partition column and ``_file`` and ``_file_bytes`` metadata."""
        root, layout = self._rows_path, self.layout()
        if shards is None:
            paths = [root] if filesystem.exists(self.spark, root) else []
        else:
            paths = self._present_folders(shards)
        schema = StructType([*layout.schema, StructField(self._key, StringType())])
        if not paths:
            return create_empty_df(
                self.spark,
                StructType([*schema, *StructType.fromDDL(_FILE_METADATA_SCHEMA)]),
            )
        # By default, Spark launches one task for each directory that it lists.
        if self.spark.conf.get(_LISTING_PARALLELISM_OPTION, None) is None:
            self.spark.conf.set(_LISTING_PARALLELISM_OPTION, parallelism(self.spark))
        options = FORMAT_OPTIONS[layout.file_format]
        df = self.spark.read.load(
            paths, layout.file_format, schema, basePath=root, **options
        )
        metadata = col("_metadata")
        return df.withColumns(
            {"_file": metadata["file_path"], "_file_bytes": metadata["file_size"]}
        )

    def shard(self) -> Column:
        """Return the expression that computes a row's shard."""
        return F.expr(self.layout().shard_by).cast("string")

    def shards_of(self, keys_df: DataFrame) -> list[str]:
        """Return the sorted, distinct shards that the given keys map to."""
        return sorted(
            shard for (shard,) in keys_df.select(self.shard()).distinct().collect()
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by shard, for writes that shuffle only part of their input."""
        return (
            df.withColumn(self._key, self.shard())
            .hint("rebalance", self._key)
            .drop(self._key)
        )

    def widen(self, incoming_schema: StructType) -> Layout:
        """Merge new columns into the table schema. Raises ``TypeError`` on a column type change."""
        layout = self.layout()
        existing_types = {
            field.name: field.dataType.simpleString() for field in layout.schema
        }
        for field in incoming_schema:
            incoming_type = field.dataType.simpleString()
            if existing_types.get(field.name, incoming_type) != incoming_type:
                raise TypeError(
                    f"{field.name} is {existing_types[field.name]} in {self.path}, not {incoming_type}"
                )
        new_fields = [
            field
            for field in incoming_schema.toNullable()
            if field.name not in existing_types
        ]
        if new_fields or not self.exists():
            layout = replace(layout, schema=StructType([*layout.schema, *new_fields]))
            self._save(layout)
        return layout

    def make_room(self, row_counts: DataFrame) -> None:
        """Switch new keys to shared shards if a write would create too many small partitions.

        ``row_counts`` has the ``shareable_key`` and ``row_count`` of the incoming data. Existing keys
        keep their shard and large keys get a dedicated one, so no rows move and no key spans shards.
        """
        layout = self.layout()
        key_col = layout.shareable_key
        if key_col is None or layout.is_shared:
            return
        self.recover()
        dedicated_shards = self._present_shards()
        if len(dedicated_shards) > _MAX_NAMED_SHARDS:
            return
        new_shards = row_counts.select(self.shard().alias("shard"), "row_count").filter(
            ~col("shard").isin(dedicated_shards)
        )
        totals = new_shards.groupBy("shard").agg(
            null_to_zero(F.sum("row_count")).alias("rows")
        )
        is_small = col("rows") < DEDICATED_SHARD_ROWS
        key_count, row_count = (
            totals.filter(is_small).agg(count("*"), F.sum("rows")).first()
        )
        if not key_count or len(dedicated_shards) + key_count <= FEW_SHARDS:
            return

        large_shards = totals.filter(~is_small).orderBy(desc("rows"), "shard")
        dedicated_shards += [shard for shard, _ in large_shards.take(_MAX_NAMED_SHARDS)]
        shard_count = max(
            parallelism(self.spark),
            row_count // _SHARED_SHARD_ROWS,
            key_count // _SHARED_SHARD_KEYS,
        )
        shard_by = f"concat('{_SHARED_SHARD_PREFIX}', pmod(xxhash64({key_col}), {shard_count}))"
        if dedicated_shards:
            shard_by = f"if({_build_named_shard_filter(key_col, dedicated_shards)}, {layout.shard_by}, {shard_by})"
        sort_by = list(dict.fromkeys([key_col, *layout.sort_by]))
        self._save(replace(layout, shard_by=shard_by, sort_by=sort_by, is_shared=True))

    def keep_apart(self) -> None:
        """Permanently give each key a dedicated shard, migrating rows out of shared shards."""
        self.recover()
        if self.layout().is_shared:
            shared_shards = list(filter(is_shared_shard, self._present_shards()))
            commit_info = {"shards": shared_shards, "rows_per_file": 0, "apart": True}
            self._stage_and_publish(
                self._arranged(self.read_shards(shared_shards), SHUFFLE_BY_SHARD),
                commit_info,
            )
        self._stop_sharing()

    def append(self, df: DataFrame, sizing: FileSizing = SHUFFLE_BY_SHARD) -> None:
        """Append rows as new files, merging any new columns into the schema."""
        self.recover()
        self._writer(df, sizing).mode("append").save(self._rows_path)

    def overwrite(self, df: DataFrame, sizing: FileSizing = SHUFFLE_BY_SHARD) -> None:
        """Overwrite the shards present in ``df``, writing the rows only once.

        ``df`` must not read from those shards, since a crash during the swap requires a retry.
        """
        writer = self._writer(df, sizing).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self._rows_path)

    def clear(self, shards: Iterable[str]) -> None:
        """Truncate the given shards."""
        for shard_path in self._present_folders(shards):
            layout = self.layout()
            create_empty_df(self.spark, layout.schema).write.save(
                shard_path, layout.file_format, "overwrite"
            )

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows, replacing those with the same key. ``df`` is evaluated more than once."""
        self.replace(df, df.select(*key_cols))

    def replace(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete all rows that match ``keys_df`` and insert ``df``."""

        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            return union_all(
                [join_lookup(existing_df, keys_df, keys_df.columns, "left_anti"), df]
            )

        self.rewrite(keys_df, replace_matching_rows)

    def compact(self) -> None:
        """Compact shards in which appends have left many small files."""
        self.recover()
        files = (
            self.read_with_files().select(self._key, "_file", "_file_bytes").distinct()
        )
        needs_compaction = is_fragmented(col("_file_bytes") < SMALL_FILE_BYTES).alias(
            "scattered"
        )
        shards = (
            files.groupBy(self._key).agg(needs_compaction).filter("scattered").collect()
        )
        if shards:
            self.rewrite([shard for shard, _ in shards], lambda df: df)

    def rewrite(
        self,
        near: DataFrame | list[str],
        transform: Callable[[DataFrame], DataFrame],
        sizing: FileSizing = SHUFFLE_BY_SHARD,
    ) -> None:
        """Rewrite the shards selected by ``near``, a list of shard names or a DataFrame of keys.

        ``transform`` receives their existing rows and must not return rows for other shards.
        """
        if not self.exists():
            self.append(transform(self.read()), sizing)
            return
        self.recover()
        shards = near if isinstance(near, list) else self.shards_of(near)
        transformed_df = transform(self.read_shards(shards))
        self.widen(transformed_df.schema)
        if not shards:
            return

        commit_info = {"shards": shards, "rows_per_file": sizing.rows_per_file}
        self._stage_and_publish(
            self._arranged(transformed_df, sizing), commit_info | {"tiny": sizing.tiny}
        )

    def recover(self) -> None:
        """Publish any fully staged rewrites left by an interrupted run."""
        for name in filesystem.list_names(self.spark, self._staging_path):
            staged_path = f"{self._staging_path}/{name}"
            file_names = filesystem.list_names(self.spark, staged_path)
            if _SEALED_MARKER in file_names and _PUBLISHED_MARKER not in file_names:
                self._publish(staged_path)
                log.warning(
                    "Published %s for an interrupted run; it is no longer needed.",
                    staged_path,
                )

    def _save(self, layout: Layout) -> None:
        self._saved_layout.save({**asdict(layout), "schema": layout.schema.jsonValue()})

    def _stop_sharing(self) -> None:
        layout = self.layout()
        if layout.shareable_key:
            shard_by = named_shard(layout.shareable_key)
            self._save(
                replace(layout, shard_by=shard_by, shareable_key=None, is_shared=False)
            )

    def _stage_and_publish(self, df: DataFrame, commit_info: dict) -> None:
        staging = filesystem.ScratchDirectory(self.spark, self._staging_path, "rewrite")
        df.write.parquet(f"{staging.path}/rows")
        filesystem.write_json(
            self.spark, f"{staging.path}/{_SEALED_MARKER}", commit_info
        )
        self._publish(staging.path)
        staging.remove()

    def _publish(self, staged_path: str) -> None:
        commit_info = filesystem.read_json(
            self.spark, f"{staged_path}/{_SEALED_MARKER}"
        )
        df = self.spark.read.schema(self.layout().schema).parquet(f"{staged_path}/rows")
        if commit_info.get("apart"):
            self._stop_sharing()
        sizing = FileSizing(
            False, commit_info["rows_per_file"], tiny=commit_info.get("tiny", False)
        )
        self.overwrite(df, sizing)
        self.clear(set(commit_info["shards"]) - set(self.shards_of(df)))
        filesystem.write_json(
            self.spark, f"{staged_path}/{_PUBLISHED_MARKER}", commit_info
        )

    def _present_shards(self) -> list[str]:
        names = filesystem.list_names(self.spark, self._rows_path)
        prefix = f"{self._key}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _present_folders(self, shards: Iterable[str]) -> list[str]:
        shards = sorted(shards)
        existing_names = set(
            filesystem.list_names(self.spark, self._rows_path) if shards else ()
        )
        return [
            self.folder(shard)
            for shard in shards
            if f"{self._key}={shard}" in existing_names
        ]

    def _arranged(self, df: DataFrame, sizing: FileSizing) -> DataFrame:
        df = df.withColumn(self._key, self.shard())
        if sizing.gather and sizing.small:
            df = df.repartition(parallelism(self.spark), self._key)
        elif sizing.gather:
            df = df.hint("rebalance", self._key)
        return df.sortWithinPartitions(self._key, *self.layout().sort_by)

    def _writer(self, df: DataFrame, sizing: FileSizing) -> DataFrameWriter:
        file_format = self.widen(df.schema).file_format
        writer = (
            self._arranged(df, sizing).write.partitionBy(self._key).format(file_format)
        )
        options = {
            **FORMAT_OPTIONS[file_format],
            "maxRecordsPerFile": sizing.rows_per_file,
        }
        if file_format == "parquet":
            options |= no_checksum_write_options()
            if sizing.small or sizing.tiny:
                options["compression"] = _SMALL_WRITE_CODEC
        return writer.options(**options)
