"""Infer stream schemas and validate array files from their metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    exists,
    explode,
    inline,
    lit,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from moorline.functions.axes import has_hole
from moorline.functions.columns import any_of, case_when, is_true, sort_by_field
from moorline.operators.attributes import variable_attributes
from moorline.operators.cleaning import RETAINED_TEXT_VARIABLES, AUXILIARY_COORDINATES
from moorline.operators.file_checks import ACCEPTED, REJECTED, SKIPPED
from moorline.operators.lookups import first_by, join_lookup
from moorline.operators.ordering import along, previous_non_null
from moorline.session import union_all
from moorline.sources.listings import with_header

UNUSED = "UNUSED"
_ORDER = ("start_ts", "array_id")
_VARIABLE_KEY = ["table_name", "variable"]
_AXIS_KEY = ["table_name", "axis"]


def exclusion_reason() -> Column:
    """Return the reason a file is excluded from its stream's series, or null if it is included."""
    return case_when(
        (col("start_ts").isNull(), "NOT_A_DATA_FILE"),
        (col("error").isNotNull(), "UNDECODABLE"),
        (col("row_count") == 0, "NO_ROWS"),
        (col("misses_times").isNull(), "NO_TIME"),
    )


def select_stored_variables(files: DataFrame) -> DataFrame:
    """Return one row per file and variable to be written to the store."""
    name = col("variable")
    is_text = col("file_type") == "char"
    is_retained_text = any_of(
        name.contains(substring) for substring in RETAINED_TEXT_VARIABLES
    )
    return (
        files.select("table_name", *_ORDER, inline("variables"))
        .filter(col("is_per_row") & ~name.isin("obs", *AUXILIARY_COORDINATES))
        .filter(~is_text | is_retained_text)
        .withColumn("is_text", is_text)
    )


def _explode_axes(files: DataFrame) -> DataFrame:
    return files.select(
        "table_name", *_ORDER, explode("coordinates").alias("axis", "points")
    )


def _with_first_occurrence(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add a ``first`` struct with the first occurrence of each variable or axis in its stream."""
    first_rows = first_by(df, key_cols, _ORDER).select(
        *key_cols, struct("*").alias("first")
    )
    return join_lookup(df, first_rows, key_cols)


def stream_schemas(series_files: DataFrame) -> DataFrame:
    """Return the first-seen schema per stream and variable, with counts of files that differ."""
    file_counts = series_files.groupBy("table_name").agg(count("*").alias("all_files"))
    schema_cols = ("file_type", "axes", "axis_sizes", "units")
    return (
        _with_first_occurrence(select_stored_variables(series_files), _VARIABLE_KEY)
        .groupBy(*_VARIABLE_KEY, "first")
        .agg(
            count("*").alias("files"),
            count_if(col("axes") != col("first.axes")).alias("misaligned_files"),
            count_if(col("file_type") != col("first.file_type")).alias("retyped_files"),
        )
        .join(file_counts, "table_name")
        .select(
            *_VARIABLE_KEY,
            col("first.array_id").alias("first_array_id"),
            *[f"first.{name}" for name in schema_cols],
            "files",
            (col("all_files") - col("files")).alias("lacking_files"),
            "misaligned_files",
            "retyped_files",
        )
    )


def validate_files(series_files: DataFrame) -> DataFrame:
    """Validate each file, adding ``verdict``, ``reason`` and ``drops_first_row`` columns.

    Files with a missing time or coordinate are SKIPPED, except for a stream's first file. If any
    remaining file has an axis longer than its first occurrence, or changes a variable between text
    and numeric, all files in the stream are REJECTED.
    """
    has_missing_coords = exists(map_values("coordinates"), has_hole)
    skip_reason = case_when(
        (col("misses_times"), "MISSING_TIME"), (has_missing_coords, "AXIS_HOLE")
    )
    first_files = first_by(
        series_files.select("table_name", *_ORDER), ["table_name"], _ORDER
    )
    first_files = first_files.select("table_name", col("array_id").alias("first_id"))
    files = join_lookup(series_files, first_files, ["table_name"])
    files = files.withColumn(
        "reason", when(col("array_id") != col("first_id"), skip_reason)
    )
    is_valid = col("reason").isNull()
    is_rejected = col("failure").isNotNull()

    valid_files = files.filter(is_valid)
    extended_axes = _with_first_occurrence(
        _explode_axes(valid_files), _AXIS_KEY
    ).filter("size(points) > size(first.points)")
    type_changes = _with_first_occurrence(
        select_stored_variables(valid_files), _VARIABLE_KEY
    ).filter("is_text != first.is_text")
    failures = union_all(
        violations.select("table_name", lit(failure).alias("failure"))
        for violations, failure in (
            (extended_axes, "AXIS_GREW"),
            (type_changes, "TYPE_CHANGED"),
        )
    )
    failures = failures.groupBy("table_name").agg(F.min("failure").alias("failure"))
    validation_cols = {
        "verdict": case_when(
            (is_rejected, REJECTED), (is_valid, ACCEPTED), otherwise=SKIPPED
        ),
        "reason": coalesce("failure", "reason"),
        "drops_first_row": is_true(col("first_time_s") == col("time_before")),
    }
    prev_end_time = previous_non_null(when(is_valid, col("last_time_s")))
    return (
        along(
            files,
            ["table_name"],
            _ORDER,
            sample_from=series_files,
            time_before=prev_end_time,
        )
        .transform(join_lookup, failures, ["table_name"], "left")
        .withColumns(validation_cols)
        .drop("first_id", "time_before", "failure")
    )


def infer_store_schemas(accepted_files: DataFrame) -> DataFrame:
    """Infer each stream's ``variables`` and axis ``coordinates`` from their first occurrences."""
    headers = accepted_files.select(
        col("array_id").alias("file_id"), "table_name", "header"
    )
    entries = collect_list(struct("attribute", "attr_value"))
    attributes = (
        variable_attributes(with_header(headers))
        .groupBy(col("file_id").alias("array_id"), "variable")
        .agg(map_from_entries(sort_array(entries)).alias("attributes"))
    )
    variable = struct("variable", "is_text", "axes", "axis_sizes", "attributes")
    variables = (
        first_by(select_stored_variables(accepted_files), _VARIABLE_KEY, _ORDER)
        .join(attributes, ["array_id", "variable"], "left")
        .groupBy("table_name")
        .agg(sort_by_field(collect_list(variable), "variable").alias("variables"))
    )
    coordinates = map_from_entries(sort_array(collect_list(struct("axis", "points"))))
    axes = first_by(_explode_axes(accepted_files), _AXIS_KEY, _ORDER).groupBy(
        "table_name"
    )

    def with_store_sizes(variable: Column) -> Column:
        sizes = transform(
            variable["axes"], lambda axis: F.size(col("coordinates")[axis])
        )
        return variable.withField("axis_sizes", sizes.cast("array<bigint>"))

    return (
        variables.join(axes.agg(coordinates.alias("coordinates")), "table_name", "left")
        .withColumn("variables", transform("variables", with_store_sizes))
        .withColumn("coordinates", coalesce("coordinates", create_map()))
    )


def find_misaligned_variables(accepted_files: DataFrame) -> DataFrame:
    """Return each file's variables whose axes differ from the store's. These are not stored."""
    misaligned = _with_first_occurrence(
        select_stored_variables(accepted_files), _VARIABLE_KEY
    ).filter("axes != first.axes")
    store_axes = col("first.axes").alias("store_axes")
    return misaligned.select("table_name", "array_id", "variable", "axes", store_axes)


def build_decoding_plans(accepted_files: DataFrame, misaligned: DataFrame) -> DataFrame:
    """Return a decoding plan for each file.

    ``wanted`` lists the variables to decode. ``places`` holds the indices that align the file's
    shorter axes with the store's.
    """
    variables = select_stored_variables(accepted_files).join(
        misaligned, ["array_id", "variable"], "left_anti"
    )
    variables = variables.groupBy("array_id").agg(
        collect_list("variable").alias("wanted")
    )
    indices = transform(
        "first.points", lambda point: array_position("points", point) - 1
    )
    axis_mappings = (
        _with_first_occurrence(_explode_axes(accepted_files), _AXIS_KEY)
        .filter("size(points) < size(first.points)")
        .groupBy("array_id")
        .agg(map_from_entries(collect_list(struct("axis", indices))).alias("places"))
    )
    files = accepted_files.select(
        "array_id", "drops_first_row", "time_factor", "time_offset"
    )
    return files.join(variables, "array_id").join(axis_mappings, "array_id", "left")


def element_count(variable: Column) -> Column:
    """Return the number of values per row for a variable from ``infer_store_schemas``."""
    return aggregate(
        variable["axis_sizes"], lit(1).cast("bigint"), lambda acc, size: acc * size
    )
