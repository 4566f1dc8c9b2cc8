"""Query entry points that take ``(spark, folder)`` and run an operator over a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from moorline.llm.html_text import extract_main_text
from moorline.llm.importance import classify_quality
from moorline.llm.jaccard_join import similarity_classes
from moorline.llm.mixing import plan_mix
from moorline.llm.packing import pack_pieces
from moorline.llm.pii import find_personal_data
from moorline.llm.pii_patterns import PATTERN_KINDS
from moorline.llm.quality_rules import apply_quality_rules
from moorline.llm.tokenizing import token_pieces
from moorline.llm.vector_search import build_index, quantize, top_k
from moorline.llm.warc import build_page_index, read_archives, write_archives
from moorline.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and filter decision from the weighted rule votes."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = apply_quality_rules(read_table(spark, folder, "documents"))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "p_good")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to temporary WARC archives, then read them back and index the records."""
    archives = write_archives(
        read_table(spark, folder, "pages"), scratch_path(spark, "archives")
    )
    return build_page_index(
        read_archives(archives), gap_log=scratch_path(spark, "gaps")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = materialize(quantize(read_table(spark, folder, "embeddings")))
    return top_k(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and keep flag, targeting those labelled good."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of regex matches, plus all PII spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Return ``token_pieces`` with a CRC32 checksum of each piece's token ids."""
    return token_pieces(docs).withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 85% Jaccard similarity on 4-word shingles."""
    return similarity_classes(
        read_table(spark, folder, "documents"), width=4, percent=85
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words to take per document for a mix weighted by ``SOURCE_WEIGHTS``."""
    return plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
