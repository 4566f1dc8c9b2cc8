"""Build the input tables from the files saved by a fetcher.

The exports directory may contain any of::

    configs/**/<stream>.yaml         contents.json and inventory.json
    definitions/<name>.json          sheets/<sheet>.csv
    statuses/<stream>                requests/<request key>
    responses/<kind>/<subject>.*     listings/<listing>.xml
    files/<file_id>.nc
"""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from moorline import filesystem
from moorline.operators.objects import LIVE_BUCKET
from moorline.scratch import materialize
from moorline.session import create_empty_df, run_concurrently, union_all
from moorline.settings import Settings
from moorline.sinks.workspace import Workspace
from moorline.sources import array_files, buckets, exports, schemas
from moorline.sources.configs import read_configs
from moorline.sources.tables import FleetTables

_NamedTables = Iterator[tuple[str, DataFrame]]


def import_tables(
    workspace: Workspace,
    tables: FleetTables,
    settings: Settings,
    exports_dir: str | None = None,
    bucket_roots: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import input tables from the available exports and buckets; return every table's row count.

    Tables are never overwritten, so each nightly run needs its own directory. Tables that are still
    missing are created empty. Observations include every variable declared in the array files, and
    files that can't be decoded are reported in ``undecodable_files``.
    """
    spark, source_dfs = workspace.spark, {}
    if exports_dir:
        source_dfs.update(_read_document_tables(workspace, exports_dir, settings))
        source_dfs.update(
            _read_delivery_tables(workspace, exports_dir, tables.schema("observations"))
        )
    if bucket_roots:
        source_dfs.update(_read_bucket_tables(workspace, bucket_roots))

    def write_table(name: str) -> DataFrame:
        if name in source_dfs:
            source_dfs[name].write.parquet(tables.path(name))
        elif not filesystem.exists(spark, tables.path(name)):
            create_empty_df(spark, tables.schema(name)).write.parquet(tables.path(name))
        return tables.read(name).agg(
            lit(name).alias("table"),
            lit(name in source_dfs).alias("imported"),
            count("*").alias("row_count"),
        )

    return union_all(
        run_concurrently(
            spark, *[partial(write_table, name) for name in schemas.BY_TABLE]
        )
    )


def _read_document_tables(
    workspace: Workspace, root: str, settings: Settings
) -> _NamedTables:
    spark = workspace.spark
    read_instruments = partial(
        exports.read_instruments, inventory_path=f"{root}/inventory.json"
    )
    read_requests = partial(exports.read_requests, requests_root=settings.requests_root)
    readers = {
        "configs": ("stream_configs", read_configs),
        "contents.json": ("instruments", read_instruments),
        "definitions": ("stream_definitions", exports.read_stream_definitions),
        "sheets": ("sheet_rows", exports.read_sheets),
        "statuses": ("status_log", exports.read_statuses),
        "requests": ("request_log", read_requests),
        "responses": ("responses", exports.read_responses),
    }
    for relative_path, (table_name, reader) in readers.items():
        if filesystem.exists(spark, f"{root}/{relative_path}"):
            yield table_name, reader(spark, f"{root}/{relative_path}")


def _read_delivery_tables(
    workspace: Workspace, root: str, row_schema: str
) -> _NamedTables:
    spark = workspace.spark
    if not filesystem.exists(spark, f"{root}/listings"):
        return
    listed_files = materialize(exports.read_listings(spark, f"{root}/listings"))
    if filesystem.exists(spark, f"{root}/files"):
        headers = materialize(
            array_files.read_headers(spark, f"{root}/files", listed_files)
        )
        headers, row_schema = array_files.with_all_variables(headers, row_schema)
        workspace.reports.save_table(
            "undecodable_files", headers.dropna(subset="error")
        )
        listed_files = listed_files.drop("header").join(
            headers.select("file_id", "header"), "file_id", "left"
        )
        yield "observations", array_files.read_rows(headers, row_schema)
    yield "listed_files", listed_files


def _read_bucket_tables(workspace: Workspace, roots: Mapping[str, str]) -> _NamedTables:
    listings = {
        name: buckets.list_bucket(workspace.spark, roots[name], name) for name in roots
    }
    yield "bucket_objects", union_all(listings.values())
    if LIVE_BUCKET in listings:
        yield "stores", buckets.read_store_documents(
            listings[LIVE_BUCKET], roots[LIVE_BUCKET]
        )
