"""Check the readiness of source deliveries and build ordered download manifests."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from moorline.functions.columns import (
    case_when,
    floor_div,
    is_true,
    concat_ws_strict,
    null_to_zero,
)
from moorline.functions.names import join_path
from moorline.functions.sizes import total_size
from moorline.functions.times import (
    MICROS_PER_DAY,
    parse_iso,
    timestamp_literal,
    to_micros,
)
from moorline.operators.lookups import join_lookup, last_by
from moorline.operators.ordering import along, position
from moorline.operators.status import update_where, outcome_in
from moorline.scratch import materialize
from moorline.settings import Settings
from moorline.sources.listings import (
    classify_entries,
    data_files,
    is_ready_marker,
    listing_entries,
)

FILE_ORDER = ("start_ts", "file_id")
READY_OUTCOMES = ("READY", "READY_TIMEOUT")
FAILED_OUTCOMES = ("FAILED_NO_URL", "FAILED_LISTING", "FAILED_EMPTY")
REQUEST_TIMEOUT = timedelta(days=2)
# A previous delivery can be reused for a refresh if it spans more than this many whole days.
CACHE_SPAN_DAYS = 90


def with_file_order(files: DataFrame, *keys: str) -> DataFrame:
    """Add ``file_order``, the 1-based row number of each file within its key."""
    numbered = along(files, keys, FILE_ORDER, file_order=position())
    return numbered.withColumn("file_order", col("file_order").cast("int"))


def match_files(listed_files: DataFrame) -> DataFrame:
    """Return data and provenance files, with ``file_order`` set for each listing's data files."""
    metadata_columns = ("kind", "deployment", "start_ts", "end_ts", "size_bytes")
    matched = listing_entries(listed_files).dropna(subset="kind")
    files = materialize(
        matched.select("file_id", "listing", "table_name", *metadata_columns)
    )
    numbered = with_file_order(files, "listing", "table_name", "kind")
    return numbered.withColumn(
        "file_order", when(col("kind") == "data", col("file_order"))
    )


def filter_files_in_range(
    listed_files: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the data files that fall entirely between ``start`` and ``end``, inclusive."""
    return data_files(listed_files).filter(
        (col("start_time") >= timestamp_literal(start))
        & (col("end_time") <= timestamp_literal(end))
    )


def requested_entries(
    listed_files: DataFrame, request_log: DataFrame, kind: str
) -> DataFrame:
    """Return the listing entries for all requests of one kind (``daily`` or ``refresh``)."""
    listings = request_log.filter(col("file_path").endswith(kind)).select(
        "result.listing"
    )
    return join_lookup(listed_files, listings.distinct(), ["listing"], "left_semi")


def requested_files(
    listed_files: DataFrame, request_log: DataFrame, kind: str
) -> DataFrame:
    """Return only the data files from ``requested_entries``."""
    return data_files(requested_entries(listed_files, request_log, kind))


def summarize_listings(listed_files: DataFrame) -> DataFrame:
    """Aggregate file counts, total bytes, time range and readiness per listing and stream."""
    is_data = col("kind") == "data"
    return (
        listing_entries(listed_files)
        .groupBy("listing", "table_name")
        .agg(
            count_if(is_data).alias("data_files"),
            count_if(col("kind") == "provenance").alias("provenance_files"),
            count_if(is_data & col("size_bytes").isNull()).alias("unknown_sizes"),
            null_to_zero(total_size(when(is_data, col("size_bytes")))).alias(
                "total_bytes"
            ),
            is_true(bool_or(is_ready_marker())).alias("ready"),
            F.min("start_time").alias("begin_time"),
            F.max("end_time").alias("end_time"),
        )
    )


def get_latest_caches(listed_files: DataFrame) -> DataFrame:
    """Return each stream's latest completed delivery that is long enough to reuse for a refresh."""
    span_days = floor_div(
        to_micros("end_time") - to_micros("begin_time"), MICROS_PER_DAY
    )
    candidates = (
        summarize_listings(
            listed_files.filter(col("listing").contains(col("table_name")))
        )
        .withColumn("span_days", span_days.cast("int"))
        .filter(col("ready") & (col("span_days") > CACHE_SPAN_DAYS))
        .select(
            "table_name",
            "listing",
            "begin_time",
            "end_time",
            "span_days",
            "total_bytes",
        )
    )
    return last_by(candidates, ["table_name"], ["listing"])


def get_ready_times(listed_files: DataFrame) -> DataFrame:
    """Return the earliest ready marker time (``ready_at``) for each listing that has a marker."""
    markers = listed_files.filter(is_ready_marker())
    return markers.groupBy("listing").agg(F.min("date_modified").alias("ready_at"))


def check_request_readiness(
    request_log: DataFrame, listed_files: DataFrame, now: datetime
) -> DataFrame:
    """Add each request's ``listing`` and the readiness ``outcome`` of its delivery.

    A delivery without a ready marker stays pending for two days. After that, any available data
    files are accepted (READY_TIMEOUT); if there are none, the request fails.
    """
    listings = (
        classify_entries(listed_files)
        .groupBy("listing")
        .agg(
            is_true(bool_or(is_ready_marker())).alias("has_marker"),
            bool_or(col("kind") == "data").alias("has_data"),
        )
    )
    timed_out = parse_iso("result.request_dt") <= timestamp_literal(
        now - REQUEST_TIMEOUT
    )
    outcome = case_when(
        (col("result.status_url").isNull(), "FAILED_NO_URL"),
        (col("has_marker"), "READY"),
        (~is_true(timed_out), "PENDING"),
        (col("has_data"), "READY_TIMEOUT"),
        (col("has_marker").isNull(), "FAILED_LISTING"),
        otherwise="FAILED_EMPTY",
    )
    requests = request_log.withColumn("listing", col("result.listing"))
    readiness = join_lookup(requests, listings, ["listing"], "left").withColumn(
        "outcome", outcome
    )
    return readiness.drop("has_marker", "has_data")


def mark_pending_until_landed(
    readiness: DataFrame, listed_files: DataFrame
) -> DataFrame:
    """Reset ready outcomes of ``check_request_readiness`` to PENDING until all data files land."""
    unfetched = classify_entries(listed_files.filter(col("header").isNull()))
    listings = (
        unfetched.filter("kind = 'data'")
        .selectExpr("listing", "true AS awaited")
        .distinct()
    )
    is_pending = outcome_in(*READY_OUTCOMES) & col("awaited")
    joined = join_lookup(readiness, listings, ["listing"], "left")
    return update_where(joined, (is_pending, {"outcome": "PENDING"})).drop("awaited")


def status_after_readiness() -> dict[str, Column]:
    """Derive ``status`` and ``data_ready`` from the outcome of ``check_request_readiness``."""
    ready = outcome_in(*READY_OUTCOMES)
    status = case_when(
        (ready, "success"), (outcome_in("PENDING"), "pending"), otherwise="failed"
    )
    return {"status": status, "data_ready": ready}


def get_open_requests(statuses: DataFrame, request_log: DataFrame) -> DataFrame:
    """Return streams with an open request, including its ``result`` and ``listing`` if logged."""
    open_requests = statuses.filter("data_check").select(
        "table_name", col("data_response").alias("file_path")
    )
    request_results = request_log.select("file_path", "result", "result.listing")
    return open_requests.join(request_results, "file_path", "left")


def download_manifest(
    files: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """List the data files for ``get_open_requests`` with their order, source and destinations."""
    ordered = with_file_order(files, "table_name")
    return join_lookup(
        ordered, requests.select("table_name", "result"), ["table_name"]
    ).select(
        "file_id",
        "table_name",
        "file_order",
        concat_ws_strict("/", "result.download_catalog", "name").alias("source_url"),
        col("result.request_dt").alias("retrieved_dt"),
        join_path(settings.staging_root, "table_name").alias("staging_location"),
        join_path(settings.live_root, "table_name").alias("final_location"),
        join_path(settings.flags_root, "table_name").alias("flag_location"),
    )
