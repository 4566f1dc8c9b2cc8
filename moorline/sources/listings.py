"""Parse the file names and headers in the source's result folders (listings)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring,
    transform,
    when,
)

from moorline.functions import json_values
from moorline.functions.columns import (
    evaluate_once,
    case_when,
    with_column_evaluated_once,
)
from moorline.functions.sizes import size_in_bytes
from moorline.functions.times import parse_compact
from moorline.session import spread

# The source names its files deployment<number>_<stream>, followed by one of these suffixes.
DATA_FILE_SUFFIX = r"_(\d{8}T\d+.\d+)-(\d{8}T\d+.\d+).nc"
PROVENANCE_SUFFIX = r"_aggregate_provenance.json"
READY_MARKER = "status.txt"

_DATA_FILE_PATTERN = r"(?d)\A\d{4}" + DATA_FILE_SUFFIX
_PROVENANCE_FILE_PATTERN = r"(?d)\A\d{4}" + PROVENANCE_SUFFIX


def is_ready_marker(name_column: str = "name") -> Column:
    """Check whether an entry is the marker file the source writes when a delivery is complete."""
    return col(name_column).contains(READY_MARKER)


def _extract_stream_file_names() -> Column:
    """Extract each ``deployment<number>_<stream><suffix>`` in a name as ``<number><suffix>``.

    The stream is matched as a literal string, which avoids recompiling a regex for every row.
    """
    stream = concat(lit("_"), "table_name")
    matches = regexp_extract_all("name", lit(r"(?s)deployment(?=(\d{4}_.*))"))
    stream_matches = F.filter(
        matches, lambda match: substr(match, lit(5)).startswith(stream)
    )
    return transform(
        stream_matches, lambda match: overlay(match, lit(""), 5, length(stream))
    )


def _best_match(file_names: Column) -> Column:
    def find_first_match(pattern: str) -> Column:
        return get(F.filter(file_names, lambda name: name.rlike(pattern)), 0)

    return coalesce(
        find_first_match(_DATA_FILE_PATTERN), find_first_match(_PROVENANCE_FILE_PATTERN)
    )


def classify_entries(listed_files: DataFrame) -> DataFrame:
    """Parse each file name into ``kind``, ``deployment``, and start and end strings and timestamps.

    ``kind`` is ``data``, ``provenance``, or null for auxiliary files and files of other streams.
    Duplicate rows are preserved.
    """
    is_data = substring("_match", 5, len("_aggregate")) != "_aggregate"
    parsed_columns = {
        "kind": case_when((is_data, "data"), (~is_data, "provenance")),
        "deployment": substring("_match", 1, 4).cast("int"),
        "start_ts": when(is_data, regexp_extract("_match", _DATA_FILE_PATTERN, 1)),
        "end_ts": when(is_data, regexp_extract("_match", _DATA_FILE_PATTERN, 2)),
        "size_bytes": size_in_bytes("data_size", "units"),
    }
    return (
        with_column_evaluated_once(
            listed_files,
            "_match",
            evaluate_once(_extract_stream_file_names(), _best_match),
        )
        .withColumns(parsed_columns)
        .withColumns(
            {
                "start_time": parse_compact("start_ts"),
                "end_time": parse_compact("end_ts"),
            }
        )
        .drop("_match")
    )


def listing_entries(listed_files: DataFrame) -> DataFrame:
    """Return deduplicated, classified entries without their headers."""
    columns = ["file_id", "listing", "table_name", "name", "data_size", "units"]
    return classify_entries(listed_files.select(*columns).distinct())


def data_files(listed_files: DataFrame) -> DataFrame:
    """Return the deduplicated data file entries."""
    candidates = listed_files.filter(col("name").contains("deployment"))
    return listing_entries(candidates).filter(col("kind") == "data")


def with_header(files: DataFrame) -> DataFrame:
    """Keep the files whose ``header`` is a valid JSON object, and add its parsed fields.

    ``attributes`` holds the global attributes as a string map. ``variables`` maps each variable
    name to a variant with the fields ``dtype``, ``dims`` and ``attrs``.
    """
    landed_df = spread(files.dropna(subset="header"), "file_id")
    parsed_df = json_values.with_parsed_json(
        landed_df, "_document", json_values.parse_object("header")
    )
    header_columns = {
        "attributes": json_values.attributes("_document", "attrs"),
        "variables": coalesce(
            json_values.members("_document", "variables"), create_map()
        ),
    }
    return (
        parsed_df.filter(col("_document").isNotNull())
        .withColumns(header_columns)
        .drop("_document")
    )


def landed_entries(listed_files: DataFrame) -> DataFrame:
    """Return the entries that have a header, deduplicated by ``file_id``."""
    return listed_files.dropna(subset="header").dropDuplicates(["file_id"])
