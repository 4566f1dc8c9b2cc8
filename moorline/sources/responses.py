"""Parse source service responses: JSON, XML, CSV and the occasional HTML error page.

Only the latest response for each subject is used. If it is invalid, there is no fallback to an
earlier response, which may be stale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_csv,
    get,
    map_filter,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from moorline.functions import json_values
from moorline.functions.columns import with_column_evaluated_once
from moorline.functions.readings import parse_number
from moorline.functions.times import from_millis
from moorline.operators.lookups import last_by
from moorline.session import spread
from moorline.sources.file_catalogs import with_catalog_files

HTTP_OK = 200

# Leading columns of the published range CSVs, matched by position.
RANGE_COLUMNS = (
    "reference_designator",
    "parameter_id_r",
    "parameter_id_t",
    "global_range_min",
    "global_range_max",
    "data_level",
    "units",
)

_HTML_TITLE_PATTERN = r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>"


def get_latest_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Return the latest ``kind`` response per ``subject``; ``body`` is null unless HTTP 200."""
    matching_responses = responses.filter(col("kind") == kind).select(
        "subject",
        "response_id",
        "fetched_at",
        "status_code",
        when(col("status_code") == HTTP_OK, col("body")).alias("body"),
    )
    return last_by(matching_responses, ["subject"], ["response_id"])


def _parse_latest_documents(responses: DataFrame, kind: str) -> DataFrame:
    latest = get_latest_responses(responses, kind)
    return json_values.with_parsed_json(latest, "document", json_values.parse("body"))


def parse_source_times(responses: DataFrame) -> DataFrame:
    """Parse the streams the source lists for each ``instrument``, with their end times.

    ``listed`` is null if the response is not a JSON array. In that case, ``in_maintenance``
    indicates whether it is an HTML page whose title mentions maintenance.
    """
    listed_streams = transform(
        json_values.elements("document"),
        lambda entry: struct(
            json_values.text(entry, "stream").alias("stream"),
            json_values.text(entry, "method").alias("method"),
            json_values.text(entry, "endTime").alias("end_text"),
        ),
    )
    title = regexp_extract("body", _HTML_TITLE_PATTERN, 1)
    return _parse_latest_documents(responses, "times").select(
        col("subject").alias("instrument"),
        listed_streams.alias("listed"),
        title.rlike("(?i)maintenance").alias("in_maintenance"),
    )


def parse_estimates(responses: DataFrame) -> DataFrame:
    """Parse each stream's request estimate (``estimated``) or rejection ``message``."""
    return _parse_latest_documents(responses, "estimate").select(
        col("subject").alias("table_name"),
        struct(
            json_values.text("document", "requestUUID").alias("request_uuid"),
            json_values.integer("document", "sizeCalculation").alias(
                "size_calculation"
            ),
            json_values.integer("document", "timeCalculation").alias(
                "time_calculation"
            ),
        ).alias("estimated"),
        json_values.text("document", "message", "status").alias("message"),
    )


def parse_request_responses(responses: DataFrame) -> DataFrame:
    """Parse each stream's data request response into ``answer``, dropping malformed responses.

    Accepted requests have an ID and a download catalog URL; rejected requests have a status code.
    """
    urls = json_values.texts("document", "allURLs")
    is_rejected = col("status_code") != HTTP_OK
    request_id = when(size(urls) >= 2, json_values.text("document", "requestUUID"))
    return (
        _parse_latest_documents(responses, "request")
        .filter(is_rejected | json_values.members("document").isNotNull())
        .select(
            col("subject").alias("table_name"),
            struct(
                request_id.alias("request_id"),
                get(urls, 1).alias("download_catalog"),
                when(is_rejected, col("status_code")).alias("status_code"),
                json_values.text("document", "message", "status").alias("reason"),
            ).alias("answer"),
        )
    )


def _parse_annotation(note: Column) -> Column:
    parsers = {
        "id": json_values.integer,
        "stream": json_values.text,
        "method": json_values.text,
        "beginDT": json_values.integer,
        "endDT": json_values.integer,
        "qcFlag": json_values.text,
        "exclusionFlag": json_values.boolean,
        "annotation": json_values.text,
    }
    extra_fields = map_filter(
        json_values.members(note), lambda name, _: ~name.isin(*parsers)
    )
    typed_fields = [parser(note, name).alias(name) for name, parser in parsers.items()]
    return struct(*typed_fields, extra_fields.alias("other"))


def parse_annotation_lists(responses: DataFrame) -> DataFrame:
    """Parse the ``annotations`` of each instrument with a valid response.

    Source field names are preserved. Fields that no job reads are kept in ``other``.
    """
    annotations = json_values.elements("document")
    return (
        _parse_latest_documents(responses, "annotations")
        .filter(annotations.isNotNull())
        .select(
            col("subject").alias("reference_designator"),
            transform(annotations, _parse_annotation).alias("annotations"),
        )
    )


def explode_annotations(annotation_lists: DataFrame) -> DataFrame:
    """Return one row per annotation from ``parse_annotation_lists`` or its saved documents."""
    exploded = annotation_lists.select(
        "reference_designator",
        posexplode_outer("annotations").alias("note_index", "note"),
    )
    return exploded.dropna(subset="note_index").select(
        "reference_designator",
        "note_index",
        col("note.id").alias("annotation_id"),
        "note.stream",
        "note.method",
        from_millis("note.beginDT").alias("begin_time"),
        from_millis("note.endDT").alias("end_time"),
        col("note.qcFlag").alias("qc_flag"),
        col("note.exclusionFlag").alias("excluded"),
        "note.annotation",
    )


def parse_mirror_catalogs(responses: DataFrame) -> DataFrame:
    """Parse the ``files`` in each stream's mirror XML catalog, if it is ``readable``."""
    latest = spread(get_latest_responses(responses, "mirror"), "response_id")
    return with_catalog_files(latest, "body").select(
        col("subject").alias("table_name"),
        col("fetched_at").alias("retrieved_at"),
        "status_code",
        "readable",
        "files",
    )


def parse_global_ranges(responses: DataFrame) -> DataFrame:
    """Parse each site's CSV of valid value ranges, skipping the header and empty lines."""
    lines = get_latest_responses(responses, "ranges").select(
        col("subject").alias("site"),
        posexplode(split("body", r"\r?\n")).alias("line_no", "line"),
    )
    schema = ", ".join(f"{name} string" for name in RANGE_COLUMNS)
    data_lines = lines.filter((col("line_no") > 0) & (col("line") != ""))
    limits = {
        name: parse_number(name) for name in ("global_range_min", "global_range_max")
    }
    return (
        with_column_evaluated_once(
            data_lines, "fields", from_csv("line", schema, {"escape": '"'})
        )
        .select("site", "line_no", "fields.*")
        .withColumns(limits)
    )
