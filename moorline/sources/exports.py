"""Build the input tables from exported JSON, CSV and other data exchange files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    parse_json,
    posexplode,
    regexp_replace,
    shiftrightunsigned,
    struct,
    substring_index,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from moorline import filesystem
from moorline.functions.names import base_name, join_path
from moorline.functions.times import from_micros, parse_iso
from moorline.operators.lookups import last_by
from moorline.operators.ordering import along, position
from moorline.scratch import materialize
from moorline.session import create_empty_df, union_all
from moorline.sources import schemas
from moorline.sources.documents import find_files, text_content
from moorline.sources.file_catalogs import with_catalog_files
from moorline.sources.responses import HTTP_OK

_TABLE_OF_CONTENTS_SCHEMA = """
    instruments array<struct<
        reference_designator: string, platform_code: string, mooring_code: string,
        instrument_code: string,
        streams: array<struct<
            stream: string, method: string, beginTime: string, endTime: string, count: bigint
        >>
    >>
"""
_DEFINITION_SCHEMA = """
    name string, id bigint, stream_type struct<value: string>, stream_content struct<value: string>,
    parameters array<struct<
        id: bigint, name: string, display_name: string, netcdf_name: string,
        standard_name: string, description: string, unit: struct<value: string>, data_level: int,
        data_product_type: struct<value: string>, data_product_identifier: string
    >>
"""
_REQUEST_SCHEMA = """
    url string, params struct<beginDT: string, endDT: string>,
    estimated struct<requestUUID: string, sizeCalculation: bigint, timeCalculation: bigint>,
    result struct<
        request_id: string, download_catalog: string, status_url: string, request_dt: string,
        status_code: int, reason: string
    >
"""
# Column headers that identify a sheet's key column.
_KEY_HEADERS = ("reference_designator", "refDes")
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?\z"


def _conform_to_schema(df: DataFrame, schema: str, *columns: Column | str) -> DataFrame:
    """Cast and rename ``columns``, including nested fields, to match ``schema`` by position."""
    row = struct(*columns).cast(StructType.fromDDL(schema))
    return df.select(row.alias("row")).select("row.*")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return find_files(spark, folder).select(
        "relative_path",
        base_name("relative_path").alias("file_name"),
        unix_micros("modificationTime").alias("modified_micros"),
        text_content().alias("text"),
    )


def _strip_extension(file_name: str) -> Column:
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def _with_arrival_order(documents: DataFrame) -> DataFrame:
    order_by = ["modified_micros", "relative_path"]
    return along(materialize(documents), [], order_by, arrival=position())


def read_instruments(
    spark: SparkSession, contents_path: str, inventory_path: str
) -> DataFrame:
    """Read ``instruments`` from the source's table of contents and inventory JSON files."""
    contents = spark.read.json(contents_path, _TABLE_OF_CONTENTS_SCHEMA, multiLine=True)
    entries = contents.select(posexplode("instruments").alias("entry_id", "entry"))
    inventory = spark.read.json(
        inventory_path,
        "reference_designator string, iris_enabled boolean",
        multiLine=True,
    )
    iris_flags = inventory.groupBy("reference_designator").agg(
        bool_or("iris_enabled").alias("iris_enabled")
    )
    joined_df = entries.select("entry_id", "entry.*").join(
        iris_flags, "reference_designator", "left"
    )
    return _conform_to_schema(
        joined_df, schemas.INSTRUMENTS, *StructType.fromDDL(schemas.INSTRUMENTS).names
    )


def read_stream_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``stream_definitions`` from a folder with one JSON document per stream name."""
    documents = spark.read.json(folder, _DEFINITION_SCHEMA, multiLine=True).dropna(
        subset=["name", "id"]
    )
    return _conform_to_schema(documents, schemas.STREAM_DEFINITIONS, *documents.columns)


def read_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``status_log`` from a folder with one JSON status per stream, named after the stream."""
    fields = StructType.fromDDL(schemas.STATUS_LOG)[3:]
    schema = StructType([*fields]).add("last_updated", "string")
    statuses = _with_arrival_order(_read_documents(spark, folder))
    return _conform_to_schema(
        statuses.withColumn("document", from_json("text", schema)),
        schemas.STATUS_LOG,
        "arrival",
        "file_name",
        coalesce(parse_iso("document.last_updated"), from_micros("modified_micros")),
        *[f"document.{name}" for name in fields.names],
    )


def read_requests(spark: SparkSession, folder: str, requests_root: str) -> DataFrame:
    """Read ``request_log`` from a copy of ``requests_root``, with one JSON file per request."""
    result = col("document.result")
    passthrough_fields = (
        "download_catalog",
        "status_url",
        "request_dt",
        "status_code",
        "reason",
    )
    result_with_listing = struct(
        result["request_id"],
        base_name(result["download_catalog"]),
        *[result[name] for name in passthrough_fields],
    )
    return _conform_to_schema(
        _read_documents(spark, folder).withColumn(
            "document", from_json("text", _REQUEST_SCHEMA)
        ),
        schemas.REQUEST_LOG,
        join_path(requests_root, "relative_path"),
        regexp_replace("file_name", r"__[\dT]+__[a-z]+\z", ""),
        "document.url",
        "document.params",
        "document.estimated",
        when(result.isNotNull(), result_with_listing),
    )


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``responses`` from successful HTTP responses saved as ``<kind>/<subject>.<ext>``."""
    return _conform_to_schema(
        _with_arrival_order(_read_documents(spark, folder)),
        schemas.RESPONSES,
        "arrival",
        substring_index("relative_path", "/", 1),
        _strip_extension("file_name"),
        from_micros("modified_micros"),
        lit(HTTP_OK),
        "text",
    )


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``listed_files`` from the XML catalogs of result folders, saved as ``<listing>.xml``.

    A listing is named ``<request time>-<table_name>``. The stores track files by ID, so the ID is
    a hash of listing and file name that stays stable when other listings are added or removed.
    """
    catalogs = with_catalog_files(_read_documents(spark, folder), "text").select(
        _strip_extension("file_name").alias("listing"), inline("files")
    )
    return _conform_to_schema(
        last_by(catalogs, ["listing", "name"], ["date_modified", "data_size", "units"]),
        schemas.LISTED_FILES,
        shiftrightunsigned(xxhash64("listing", "name"), 1),
        "listing",
        regexp_replace("listing", r"\A[^-]*-", ""),
        "name",
        "data_size",
        "units",
        "date_modified",
        lit(None),
    )


def _parse_cell(cell: Column) -> Column:
    return when(cell.rlike(_JSON_NUMBER_PATTERN), parse_json(cell)).otherwise(
        cell.cast("variant")
    )


def _read_sheet(spark: SparkSession, name: str, path: str) -> DataFrame:
    df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    cells = {header: col(f"`{header.replace('`', '``')}`") for header in df.columns}
    key = cells.pop(next((h for h in _KEY_HEADERS if h in cells), df.columns[0]))
    parsed_cells = [_parse_cell(cell).alias(header) for header, cell in cells.items()]
    return df.select(
        lit(name).alias("sheet"),
        # A multi-line file is read sequentially by one task, so this ID preserves row order.
        monotonically_increasing_id().alias("line"),
        key.alias("key"),
        to_json(struct(*parsed_cells), {"ignoreNullFields": "false"}).alias("cells"),
    )


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``sheet_rows`` from ``<sheet>.csv`` files, parsing numeric cells as numbers."""
    files = [
        name for name in filesystem.list_names(spark, folder) if name.endswith(".csv")
    ]
    if not files:
        return create_empty_df(spark, schemas.SHEET_ROWS)
    sheets = [
        _read_sheet(spark, name.removesuffix(".csv"), f"{folder}/{name}")
        for name in files
    ]
    combined_df = materialize(union_all(sheets))
    numbered_df = along(combined_df, [], ["sheet", "line"], line_id=position())
    return _conform_to_schema(
        numbered_df, schemas.SHEET_ROWS, "line_id", "sheet", "key", "cells"
    )
