"""Deduplicate and clean raw landed rows before they are written to a store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    expr,
    lit,
    shiftright,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

from moorline.functions.columns import any_of, is_in_integers, is_true
from moorline.functions.times import sensor_timestamp, valid_time
from moorline.operators.lookups import broadcast_if_small, join_lookup

FILE_KEY = ("table_name", "file_id")
ROW_KEY = ("file_id", "obs")
AUXILIARY_COORDINATES = ("lat", "lon")
# Text variables are stored only if their name contains one of these.
RETAINED_TEXT_VARIABLES = ("qartod_executed", "frame_type")
FRAME_TYPE_LENGTH = 3
# Maximum number of file IDs to list in a filter, which lets a scan skip the other files.
MAX_NAMED_FILES = 50_000


def _is_text(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_text(data_type.elementType)
    return isinstance(data_type, (StringType, BinaryType))


def filter_by_files(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows that belong to ``files``, which must be backed by a written table."""
    return join_lookup(
        landed, broadcast_if_small(files.select(*FILE_KEY)), FILE_KEY, "left_semi"
    )


def position_block() -> Column:
    """Return the index of the row's 64-position block within its file."""
    return shiftright("obs", 6)


def position_bit() -> Column:
    """Return the bit mask for a row within its ``position_block``."""
    return expr("shiftleft(1L, int(obs & 63))")


def build_position_bitmaps(landed: DataFrame, *extra_keys: str) -> DataFrame:
    """Build a ``positions`` bitmap and a ``has_copies`` duplicate flag per file and ``block``.

    Only one number is shuffled for every 64 rows.
    """
    bitmap = bit_or(position_bit())
    return landed.groupBy(*extra_keys, "file_id", position_block().alias("block")).agg(
        bitmap.alias("positions"), (count("*") > bit_count(bitmap)).alias("has_copies")
    )


def build_file_filter(files: DataFrame) -> Column:
    """Build a filter on the given files. Above ``MAX_NAMED_FILES`` files, it matches all rows."""
    file_ids = [
        row.file_id for row in files.select("file_id").take(MAX_NAMED_FILES + 1)
    ]
    return (
        is_in_integers("file_id", file_ids)
        if len(file_ids) <= MAX_NAMED_FILES
        else lit(True)
    )


def build_duplicate_file_filter(landed: DataFrame) -> Column:
    """Build a filter that matches all files with duplicate rows, and possibly others."""
    return build_file_filter(
        build_position_bitmaps(landed).filter("has_copies").select("file_id").distinct()
    )


def deduplicate_rows(landed: DataFrame, needs_dedup: Column | None = None) -> DataFrame:
    """Deduplicate landed rows by ``ROW_KEY``.

    As long as few files contain duplicates, only their rows are shuffled. Pass a precomputed filter
    for those files as ``needs_dedup`` if one is available.
    """
    needs_dedup = (
        build_duplicate_file_filter(landed) if needs_dedup is None else needs_dedup
    )
    return landed.filter(~needs_dedup).union(
        landed.filter(needs_dedup).dropDuplicates(list(ROW_KEY))
    )


def select_storable_variables(landed: DataFrame) -> DataFrame:
    """Drop auxiliary coordinates and plain text variables, and truncate ``frame_type`` to its code.

    Selection is schema-driven, so variables that a source adds later follow the same rule.
    """
    plain_text_cols = [
        field.name
        for field in landed.schema
        if _is_text(field.dataType)
        and field.name != "table_name"
        and not any(substring in field.name for substring in RETAINED_TEXT_VARIABLES)
    ]
    pruned = landed.drop(*AUXILIARY_COORDINATES, *plain_text_cols)
    if "frame_type" not in pruned.columns:
        return pruned
    return pruned.withColumn(
        "frame_type", F.substring("frame_type", 1, FRAME_TYPE_LENGTH)
    )


def clean_observations(landed: DataFrame) -> DataFrame:
    """Deduplicate landed rows and apply ``clean_rows``."""
    return clean_rows(deduplicate_rows(landed))


def clean_rows(landed: DataFrame) -> DataFrame:
    """Select the storable variables and add an ``observed_at`` timestamp."""
    rows = select_storable_variables(landed)
    key_cols = [*ROW_KEY, "table_name"]
    return rows.select(
        *key_cols,
        valid_time().alias("time_s"),
        sensor_timestamp().alias("observed_at"),
        *rows.drop(*key_cols, "time_s").columns,
    )


def get_flag_text_columns(landed: DataFrame) -> list[str]:
    """Return the names of the string columns that record which quality tests ran on a reading."""
    return [
        name for name, dtype in landed.dtypes if "qartod" in name and dtype == "string"
    ]


def _has_empty_flag_text(landed: DataFrame) -> Column:
    return any_of(col(name) == "" for name in get_flag_text_columns(landed))


def find_bad_times(landed: DataFrame) -> DataFrame:
    """Find each file's distinct ``time_s`` values with empty flag text. Missing times are null."""
    bad_rows = landed.filter(_has_empty_flag_text(landed))
    return bad_rows.select(*FILE_KEY, valid_time().alias("time_s")).distinct()


def drop_bad_times(landed: DataFrame, bad_times: DataFrame) -> DataFrame:
    """Drop rows with empty flag text, and rows matching a file and time from ``find_bad_times``."""
    good_rows = landed.filter(~is_true(_has_empty_flag_text(landed)))
    non_null_bad_times = bad_times.filter(col("time_s").isNotNull())
    return join_lookup(
        good_rows, non_null_bad_times, [*FILE_KEY, "time_s"], "left_anti"
    )


def find_files_without_flag_texts(landed: DataFrame) -> DataFrame:
    """Find files with no flag text in any row, where bad readings cannot be detected."""
    has_text = any_of(col(name).isNotNull() for name in get_flag_text_columns(landed))
    files = landed.groupBy(*FILE_KEY).agg(bool_or(has_text).alias("has_text"))
    return files.filter(~col("has_text")).drop("has_text")
