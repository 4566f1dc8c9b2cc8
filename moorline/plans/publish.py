"""Publish user-facing documents: data catalog, size index, availability and annotations.

Catalogs that grow with the fleet are written as a directory with a single-line ``header`` and
JSON Lines entries, so no task has to hold an entire catalog in memory.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from moorline import __version__
from moorline.functions import names
from moorline.functions.times import MICROS_PER_HOUR, hour_number
from moorline.operators import availability, catalogs, stats
from moorline.operators.lookups import join_lookup
from moorline.operators.objects import LIVE_BUCKET
from moorline.scratch import materialize
from moorline.session import run_concurrently, union_all
from moorline.settings import Settings
from moorline.sinks.workspace import Workspace
from moorline.sources import responses, sheets
from moorline.sources.tables import FleetTables


def _with_run_metadata(df: DataFrame, settings: Settings) -> DataFrame:
    metadata = {"version": __version__, "last_updated": settings.now.isoformat()}
    return df.select(*[lit(value).alias(name) for name, value in metadata.items()], "*")


def publish_data_catalog(
    workspace: Workspace,
    tables: FleetTables,
    settings: Settings,
    bucket: str = LIVE_BUCKET,
) -> DataFrame:
    """Overwrite the catalog of a bucket's stores and return the saved entries."""
    published = workspace.published
    bucket_uri = settings.root_of(bucket)
    catalog_df = catalogs.data_catalog(
        tables.bucket_objects, tables.stores, bucket, bucket_uri
    )
    entries_df = published.save_documents(
        "data_catalog/entries", catalog_df.sortWithinPartitions("name")
    )
    header_df = workspace.spark.range(1, numPartitions=1).select(
        lit(bucket).alias("bucket")
    )
    published.save_documents(
        "data_catalog/header", _with_run_metadata(header_df, settings)
    )
    return entries_df


def publish_stats(
    workspace: Workspace,
    tables: FleetTables,
    coverage_df: DataFrame,
    settings: Settings,
    bucket: str = LIVE_BUCKET,
) -> DataFrame:
    """Overwrite the size index and fleet totals, and return the index's instrument entries.

    Excluded folders are written to the ``skipped_stores`` report with the reason for exclusion.
    """
    published = workspace.published
    folders_df = stats.valid_series(
        tables.bucket_objects, tables.stores, tables.sheet_rows, bucket
    )
    series_df = materialize(stats.series_stats(folders_df, coverage_df))
    included_df = stats.counted(series_df)
    instrument_stats_df = stats.instrument_stats(
        included_df, tables.sheet_rows, settings.instrument_pages_root
    )
    skipped_df = series_df.dropna(subset="skipped").select("table_name", "skipped")

    def save_totals() -> None:
        totals_df = published.save_documents(
            "fleet_stats", stats.fleet_stats(included_df)
        )
        published.save_documents(
            "stats_index/header", _with_run_metadata(totals_df, settings)
        )

    instruments_df, *_ = run_concurrently(
        workspace.spark,
        lambda: published.save_documents(
            "stats_index/instruments", instrument_stats_df
        ),
        lambda: workspace.reports.save_table("skipped_stores", skipped_df),
        save_totals,
    )
    return instruments_df


def publish_availability(workspace: Workspace, readings_df: DataFrame) -> None:
    """Upsert availability entries for the streams in ``readings_df``, leaving others unchanged.

    Streams with a missing timestamp or an invalid name keep their existing entry and are written
    to the ``availability_skipped`` report with the reason.
    """
    _publish_counts(workspace, availability.hourly_counts(readings_df))


def update_availability(workspace: Workspace) -> None:
    """Incrementally publish availability for the workspace's stores, avoiding a full scan.

    Streams written to since the last update are recounted from the first changed hour. Counts for
    earlier hours come from their published entries. Folders with no changed instrument are
    neither read nor rewritten.
    """
    store = workspace.stores
    checkpoint = workspace.record("availability")
    store.recover()
    workspace.availability.recover()
    last_write = store.last_write()
    changes_df = store.changes_after((checkpoint.load() or {}).get("last_write", 0))
    changed_streams_df = materialize(
        changes_df.join(store.coverage(), "table_name")
        .withColumn("first_hour", hour_number("since_s"))
        .withColumn("mark_micros", col("first_hour") * MICROS_PER_HOUR - 1)
    )
    instruments_df = changed_streams_df.select(names.designator_of().alias("inst_rd"))
    published_df = availability.extract_hourly_counts(
        workspace.availability.read(near=instruments_df)
    )
    previous_counts_df = join_lookup(
        published_df,
        changed_streams_df.select("table_name", "first_hour"),
        ["table_name"],
    )
    count_dfs = [
        previous_counts_df.filter(col("hour") < col("first_hour")).drop("first_hour"),
        availability.hourly_counts(
            store.read_after(changed_streams_df.filter("missing_times = 0"))
        ),
        changed_streams_df.filter("missing_times > 0").select("table_name"),
    ]
    _publish_counts(workspace, union_all(count_dfs))
    checkpoint.save({"last_write": last_write})


def _publish_counts(workspace: Workspace, hourly_counts_df: DataFrame) -> None:
    counts_df = materialize(hourly_counts_df)
    skip_reason = when(~names.is_stream_name(), "IRREGULAR_NAME")
    skip_reason = skip_reason.when(col("hour").isNull(), "MISSING_TIME").alias("reason")
    skipped_df = workspace.reports.save_table(
        "availability_skipped",
        counts_df.select("table_name", skip_reason).dropna().distinct(),
    )
    valid_df = join_lookup(
        counts_df, skipped_df.select("table_name"), ["table_name"], "left_anti"
    )
    instruments_df = valid_df.select(names.designator_of().alias("inst_rd"))
    updates_df = availability.build_availability_documents(valid_df)
    workspace.availability.make_room(instruments_df.withColumn("row_count", lit(1)))
    workspace.availability.rewrite(
        instruments_df, partial(availability.merge_documents, fresh=updates_df)
    )


def get_instrument_annotations(
    sheet_rows_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return each site dictionary instrument with its ``annotations`` (null on failure)."""
    instruments_df = sheets.get_designators(sheet_rows_df, "site_dictionary")
    return instruments_df.join(
        responses.parse_annotation_lists(responses_df), "reference_designator", "left"
    )


def harvest_annotations(workspace: Workspace, tables: FleetTables) -> DataFrame:
    """Upsert one annotations document per instrument and return those saved in this run.

    Instruments with a failed response keep their existing document and are written to the
    ``failed_annotations`` report.
    """
    key_cols = ["reference_designator"]
    annotations_df = materialize(
        get_instrument_annotations(tables.sheet_rows, tables.responses)
    )
    annotations_table = workspace.table(
        "annotations", annotations_df.schema, key_cols, file_format="json"
    )
    failed_df = annotations_df.filter(col("annotations").isNull()).select(*key_cols)
    run_concurrently(
        workspace.spark,
        lambda: annotations_table.upsert(
            annotations_df.filter(col("annotations").isNotNull()), key_cols
        ),
        lambda: workspace.reports.save_table("failed_annotations", failed_df),
    )
    return annotations_table.read().join(failed_df, key_cols, "left_anti")
