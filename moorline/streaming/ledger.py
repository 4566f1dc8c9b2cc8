"""Deduplicate rows across micro-batches, however late the duplicates arrive.

Without a watermark, Spark's streaming deduplication would retain a key for every row ever seen and
shuffle every row by key. Row positions within a file are consecutive, so the ledger stores one bit
per row instead and shuffles only rows in blocks with duplicates within the batch. A duplicate has
the same timestamp as its original, so bitmaps are sharded by week and each batch reads only the
weeks it covers.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_set, expr

from moorline.functions.columns import is_true
from moorline.operators import cleaning
from moorline.operators.lookups import broadcast_if_small, join_lookup
from moorline.scratch import materialized
from moorline.sinks.sharded_table import NO_SHUFFLE
from moorline.sinks.workspace import READING_WEEK_EXPR, Workspace

_BLOCK_KEY = ["week", "file_id", "block"]


class ProcessedRowLedger:
    """Track which rows the named streaming job has processed."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._spark = workspace.spark
        self._table = workspace.ledger(name)

    @contextmanager
    def new_rows(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch's unprocessed rows, deduplicated.

        Rows are marked as processed only when the ``with`` block exits without an error. If the
        run fails before then, they are yielded again on retry.
        """
        with_week = batch_df.withColumn("week", expr(READING_WEEK_EXPR))
        blocks = cleaning.build_position_bitmaps(with_week, "week")
        blocks = blocks.join(self._handled(with_week), _BLOCK_KEY, "left")
        with materialized(blocks, self._spark) as blocks:
            dup_blocks = blocks.filter("has_copies OR (positions & handled) != 0")
            new_df = _filter_unprocessed_rows(with_week, dup_blocks)
            needs_dedup = is_true("has_copies")
            deduped_df = new_df.filter(needs_dedup).dropDuplicates(
                list(cleaning.ROW_KEY)
            )
            with materialized(
                deduped_df.select(*batch_df.columns), self._spark
            ) as deduped_df:
                yield new_df.filter(~needs_dedup).select(*batch_df.columns).unionByName(
                    deduped_df
                )
            self._table.append(blocks.select(*_BLOCK_KEY, "positions"), NO_SHUFFLE)

    def _handled(self, batch_df: DataFrame) -> DataFrame:
        self._table.recover()
        entries = self._table.read_shards([])
        if self._table.exists():
            agg_exprs = (
                collect_set(self._table.shard()),
                F.min("file_id"),
                F.max("file_id"),
            )
            weeks, min_id, max_id = batch_df.agg(*agg_exprs).first()
            entries = self._table.read_shards(weeks).filter(
                col("file_id").between(min_id, max_id)
            )
        return entries.groupBy(*_BLOCK_KEY).agg(bit_or("positions").alias("handled"))


def _filter_unprocessed_rows(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return rows not set in their block's ``handled`` bitmap, with its ``has_copies`` flag."""
    with_block = rows.withColumn("block", cleaning.position_block())
    joined = join_lookup(
        with_block, broadcast_if_small(blocks.drop("positions")), _BLOCK_KEY, "left"
    )
    return joined.filter(
        ~is_true(col("handled").bitwiseAND(cleaning.position_bit()) != 0)
    )
