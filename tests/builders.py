"""Row builders for the input tables, with defaults for fields a test doesn't set.

All instruments, addresses and documents here are synthetic test data.
"""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moorline.operators.lookups import BROADCAST_BYTES_OPTION
from moorline.operators.ordering import SLICE_ROWS_OPTION
from moorline.settings import Settings
from moorline.sources.schemas import BY_TABLE

NOW = datetime(2025, 3, 3)
SETTINGS = Settings(now=NOW)
INSTRUMENT = "AA00SITE-ND01A-01-CTDXYZ001"
STREAM = f"{INSTRUMENT}-streamed-probe"
OTHER_STREAM = f"{INSTRUMENT}-streamed-spare"
# Midnight on 2025-03-01 in sensor time.
T0 = 3_949_776_000.0
# Force small inputs onto the large-data code paths: sliced keys and shuffle joins.
LARGE_DATA_CONF = {
    SLICE_ROWS_OPTION: "8",
    BROADCAST_BYTES_OPTION: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Row = dict[str, Any]


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(BY_TABLE[table]))


def write_table(path: Path, table: str, rows: Iterable[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Row]) -> str:
    for table in BY_TABLE:
        write_table(folder / f"{table}.parquet", table, rows_by_table.pop(table, ()))
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def at(seconds: float) -> datetime:
    """Convert the sensor time ``T0 + seconds`` to a timestamp."""
    return datetime(2025, 3, 1) + timedelta(seconds=seconds)


def _time(seconds: float | None) -> float | None:
    return None if seconds is None else T0 + seconds


def landed_rows(
    file_id: int, seconds: Iterable, stream: str = STREAM, **overrides: Any
) -> list[Row]:
    """Build the rows of a landed file at the given offsets in seconds from ``T0``."""
    base_row = {
        "file_id": file_id,
        "table_name": stream,
        "temperature": 5.0,
        **overrides,
    }
    return [
        {**base_row, "obs": obs, "time_s": _time(s)} for obs, s in enumerate(seconds)
    ]


def stored(
    seconds: Iterable, stream: str = STREAM, first_id: int = 1, **overrides: Any
) -> list[Row]:
    """Build stored rows at the given offsets in seconds from ``T0``."""
    base_row = {"table_name": stream, "temperature": 5.0, **overrides}
    return [
        {**base_row, "row_id": n, "time_s": _time(s)}
        for n, s in enumerate(seconds, first_id)
    ]


def listed(
    file_id: int, start: float, end: float = 0, stream: str = STREAM, **overrides: Any
) -> Row:
    """Build a listing row for a data file named after a time range, given in seconds from ``T0``."""
    time_range = "-".join(f"{at(seconds):%Y%m%dT%H%M%S.%f}" for seconds in (start, end))
    name = f"deployment0001_{stream}_{time_range}.nc"
    return {
        "file_id": file_id,
        "listing": stream,
        "table_name": stream,
        "name": name,
        **overrides,
    }


def ready_marker(file_id: int, stream: str = STREAM, **overrides: Any) -> Row:
    return {**listed(file_id, 0, stream=stream), "name": "status.txt", **overrides}


def request(kind: str = "daily", stream: str = STREAM, **result: Any) -> Row:
    response = {"listing": stream, "status_url": "https://source.example/s", **result}
    response.setdefault("request_dt", "2025-03-02T00:00:00")
    return {"file_path": f"{stream}__{kind}", "table_name": stream, "result": response}


def status(write_id: int = 1, stream: str = STREAM, **fields: Any) -> Row:
    return {
        "write_id": write_id,
        "table_name": stream,
        "last_updated": at(write_id),
        **fields,
    }


def config(stream: str = STREAM, **options: Any) -> Row:
    instrument, method, name = stream.rsplit("-", 2)
    return {
        "config_path": f"{instrument}/{stream}.yaml",
        "instrument": instrument,
        "stream": {"method": method, "name": name},
        "harvest_options": {"path": "s3://live.example", **options},
        "workflow_config": {"schedule": "0 0 * * *"},
    }


def store(stream: str = STREAM, axis: list | None = None, **fills: float) -> Row:
    fill_values = {"time": None, **fills}
    metadata = {
        f"{name}/.zarray": {"dtype": "<f8", "shape": [1], "fill_value": fill_value}
        for name, fill_value in fill_values.items()
    }
    metadata["time/.zattrs"] = {"_ARRAY_DIMENSIONS": ["time"]}
    return {
        "table_name": stream,
        "bin": axis,
        "store_json": json.dumps({"metadata": metadata}),
    }


def offer(*streams: str, entry_id: int = 1) -> Row:
    """Build an inventory entry listing the given streams of one instrument."""
    instrument = streams[0].rsplit("-", 2)[0]
    site, node, code = instrument.split("-", 2)
    time_range = {
        "begin_time": "2025-01-01T00:00:00Z",
        "end_time": "2025-03-02T12:00:00Z",
    }
    return {
        "entry_id": entry_id,
        "reference_designator": instrument,
        "platform_code": site,
        "mooring_code": node,
        "instrument_code": code,
        "streams": [
            dict(zip(("method", "stream"), s.split("-")[-2:]), **time_range)
            for s in streams
        ],
    }


def sheet(*rows: tuple[str, str | None, Any]) -> list[Row]:
    """Build sequentially numbered sheet rows from ``(sheet, key, cells)`` tuples."""
    return [
        {
            "line_id": line_id,
            "sheet": name,
            "reference_designator": key,
            "cells": json.dumps(cells),
        }
        for line_id, (name, key, cells) in enumerate(rows, 1)
    ]


def response_rows(*rows: tuple[str, str, Any]) -> list[Row]:
    """Build sequentially numbered HTTP 200 responses from ``(kind, subject, body)`` tuples.

    Non-string bodies are serialized as JSON.
    """
    return [
        {
            "response_id": response_id,
            "kind": kind,
            "subject": subject,
            "fetched_at": NOW,
            "status_code": 200,
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for response_id, (kind, subject, body) in enumerate(rows, 1)
    ]
