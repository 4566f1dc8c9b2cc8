"""Parse and checksum formatted conversations for reconciliation against the source data."""

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema

from moorline.llm.batches import Batches
from moorline.llm.chat import extract_loss_text, parse_turns
from moorline.scratch import ship_package


def audit_chats(segments: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text.

    ``segments`` is the output of ``format_chats``. Unsplit conversations are hashed without a
    shuffle. Partial digests can't be merged, so split conversations are hashed incrementally in
    segment order, carrying the last role forward, without buffering the full conversation.
    Empty input returns an empty result.
    """
    parsed_df = segments.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        "segment",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        F.filter("turns", lambda turn: turn["role"].isNull())["text"].alias(
            "continued"
        ),
        array_join(transform("turns", _serialize_turn), "").alias("lines"),
        try_element_at("turns", lit(-1))["role"].alias("last_role"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    parsed_df = parsed_df.withColumn("loss_chars", length("loss").cast("long"))
    whole_df = parsed_df.where("is_whole").select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    ship_package(segments.sparkSession)
    schema = whole_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    split_df = (
        parsed_df.where("NOT is_whole")
        .withColumns(
            {name: col(name).cast("binary") for name in ("lines", "last_role", "loss")}
        )
        .withColumn("continued", col("continued").cast("array<binary>"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(
            lambda batches: _digest_conversations(batches, arrow_schema), schema
        )
    )
    return whole_df.union(split_df)


def _serialize_turn(turn: Column) -> Column:
    """Serialize a turn for hashing, or return null if its role is set in an earlier segment."""
    return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))


def _digest_conversations(batches: Batches, schema: pa.Schema) -> Batches:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, key=itemgetter("conv_id")):
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        role = b""
        for segment in conv_segments:
            for text in segment["continued"]:
                turns_hash.update(b"%s\n%s\n" % (role, text))
            if segment["last_role"] is not None:
                role = segment["last_role"]
            turns_hash.update(segment["lines"])
            loss_hash.update(segment["loss"])
            counts = {name: count + segment[name] for name, count in counts.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | counts | digests], schema
        )
