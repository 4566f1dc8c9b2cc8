"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
processes text of any length without truncation and returns an empty result for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from moorline import filesystem
from moorline.llm.importance import drop_low_quality
from moorline.llm.jaccard_join import drop_near_duplicates
from moorline.llm.mixing import mix_sources
from moorline.llm.packing import pack_pieces
from moorline.llm.pii import redact_personal_data
from moorline.llm.queries import SOURCE_WEIGHTS, checksummed_pieces, read_table
from moorline.llm.tables import materialize_and_clean_shuffles
from moorline.session import build_session


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled high quality.

    Rows with a null id or null or blank text are dropped. Duplicate rows and rows with tied keys
    are kept or dropped together. Nulls in other columns have no effect.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents at 80% Jaccard similarity over 5-word shingles.

    Each cluster keeps exactly one row, with the smallest id. Rows with a null id are dropped. Each
    null or blank text forms its own cluster. Nulls in other columns have no effect.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders.

    All rows are kept, including duplicates and rows with a null id. Nulls are preserved, except
    that ``n_chars`` is updated whenever the text changes.
    """
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id.

    A null source is treated as its own source, and null text counts as zero words. Rows that share
    an id count as one document, and rows with a null id are dropped. Documents of equal size are
    sampled in a deterministic pseudorandom order.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split the token ids into chunks, and pack them into training sequences.

    All rows are packed, including duplicates and rows with a null id. Chunks of equal length are
    packed in input order. Null or empty text yields only the EOS token. Other columns are ignored.
    """
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", select_quality),
    ("jaccard_join", deduplicate),
    ("pii", redact),
    ("source_mix", mix),
    ("best_fit_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but atomically checkpoint each result to ``<output>/<stage>``.

    Stages with an existing checkpoint are skipped, so rerunning a failed job resumes it. Use a new
    ``output`` when the input changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not filesystem.exists(spark, path):
            staging_path = f"{output}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            filesystem.rename_no_overwrite(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run or resume the pipeline, and print the output row count of each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a subfolder for each stage"
    )
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run_with_checkpoints(spark, options.tables, options.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{options.output}/{name}").count())


if __name__ == "__main__":
    main()
