"""Tests for document and file readers. All documents, including malformed ones, are synthetic."""

import json
import random
import re
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from moorline.functions.sizes import BYTES_PER_UNIT
from moorline.sources import buckets, exports, listings
from moorline.sources.sheets import get_priority_instruments
from tests.builders import response_rows, listed
from tests.comparing import assert_same_rows

DATASET_XML = '<dataset name="a &amp; b" ID=""><dataSize units="Kbytes"> 1.5 </dataSize></dataset>'
CATALOG_XML = f"<catalog><dataset>{DATASET_XML}</dataset></catalog>"
MIRROR_BODIES = [
    CATALOG_XML,
    f'<?xml version="1.0"?>\n<!-- c --><!DOCTYPE catalog>{CATALOG_XML}<!-- d -->\n',
    '<t:catalog xmlns:t="u"><t:dataset><t:dataset name="p"/></t:dataset></t:catalog>',
    f"<catalog><dataset><dataset/>{DATASET_XML}</dataset><dataset/><dataset>{DATASET_XML}</dataset></catalog>",
    f"<catalog><dataset><dataset>{DATASET_XML}<date>2025-03-01</date></dataset></dataset></catalog>",
    f"<catalog><x><dataset>{DATASET_XML}</dataset></x><dataset><y>{DATASET_XML}</y>text</dataset></catalog>",
    f"<catalog><dataset>{DATASET_XML * 5000}</dataset></catalog>",
    *(
        CATALOG_XML[:-3],
        f"{CATALOG_XML}junk",
        CATALOG_XML * 2,
        f"{CATALOG_XML}<a/>",
        f"<html>{CATALOG_XML}</html>",
    ),
    *(
        CATALOG_XML.replace("catalog", "catalogue"),
        CATALOG_XML.replace("&amp;", "&"),
        "<catalog/>",
        "",
    ),
]


def parse_expected_mirror_files(stream, body):
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return
    if root.tag.rpartition("}")[2] != "catalog":
        return
    for index, file in enumerate(root.findall("{*}dataset/{*}dataset")):
        size = file.find("{*}dataSize")
        date = file.findtext("{*}date")
        amount, units = (
            (None, None) if size is None else (float(size.text), size.get("units"))
        )
        size_bytes = amount * BYTES_PER_UNIT[units] if units in BYTES_PER_UNIT else None
        modified = date and datetime.fromisoformat(date.rstrip("Z"))
        yield stream, index, file.get("name"), file.get(
            "ID"
        ), amount, units, size_bytes, modified


@pytest.fixture
def files(tmp_path):
    """Provide a function that writes text or JSON files by relative path and returns their root."""

    def write(documents):
        root = tmp_path / "some files"
        for path, content in documents.items():
            Path(root, path).parent.mkdir(parents=True, exist_ok=True)
            text = content if isinstance(content, str) else json.dumps(content)
            Path(root, path).write_text(text, encoding="utf-8")
        return str(root)

    return write


HAND_WRITTEN_CONFIG = """
instrument: I
stream: {method: streamed, name: 007}
assigness: [crew]
labels: [no, 1e3, 12:30, ~]
harvest_options:
  refresh: yes
  custom_range: {start: 2025-03-01, end_dt: ''}
"""


def test_bucket_listing_includes_directories_and_hidden_files(spark, files):
    root = files(
        {"s/.zmetadata": "{}", "s/time/0": "abc", "s/time/.zmetadata": "", "i.html": ""}
    )
    objects_df = buckets.list_bucket(spark, root, "live")
    expected = [("s", None), ("s/time", None), ("i.html", 0), ("s/time/.zmetadata", 0)]
    expected += [("s/.zmetadata", 2), ("s/time/0", 3)]
    assert_same_rows(objects_df.select("object_key", "size_bytes"), expected)
    assert_same_rows(
        buckets.read_store_documents(objects_df, root), [("s", None, "{}")]
    )


def test_reads_inventory_and_definitions_from_json(spark, files):
    stream_entry = {"stream": "s", "method": "m", "endTime": "2025-03-01", "count": 4}
    definition = {
        "id": 3,
        "name": "s",
        "parameters": [{"id": 7, "unit": {"value": "m"}}],
    }
    root = files(
        {
            "toc.json": {
                "instruments": [
                    {"reference_designator": "I", "streams": [stream_entry]}
                ]
            },
            "inventory.json": [{"reference_designator": "I", "iris_enabled": True}],
            "definitions/s.json": definition,
        }
    )
    instruments_df = exports.read_instruments(
        spark, f"{root}/toc.json", f"{root}/inventory.json"
    )
    actual_df = instruments_df.select(
        "entry_id", "iris_enabled", "streams.end_time", "streams.row_count"
    )
    assert_same_rows(actual_df, [(0, True, ["2025-03-01"], [4])])
    definitions_df = exports.read_stream_definitions(spark, f"{root}/definitions")
    assert_same_rows(
        definitions_df.select("name", "stream_id", "parameters.pid"), [("s", 3, [7])]
    )


def test_reads_statuses_requests_and_responses_from_files(spark, files):
    result = {"download_catalog": "https://source.example/files/L"}
    root = files(
        {
            "statuses/S": {
                "status": "pending",
                "data_check": True,
                "last_updated": "2025-03-01",
            },
            "requests/S__x__202503__refresh": {
                "params": {"beginDT": "b"},
                "result": result,
            },
            "answers/ranges/SITE.csv": "a,b\n",
        }
    )
    statuses_df = exports.read_statuses(spark, f"{root}/statuses")
    assert statuses_df.first()[:6] == (
        1,
        "S",
        datetime(2025, 3, 1),
        "pending",
        None,
        True,
    )
    requests_df = exports.read_requests(spark, f"{root}/requests", "s3://r")
    actual_df = requests_df.select(
        "file_path", "table_name", "params.begin_dt", "result.listing"
    )
    assert_same_rows(actual_df, [("s3://r/S__x__202503__refresh", "S__x", "b", "L")])
    responses_df = exports.read_responses(spark, f"{root}/answers").drop("fetched_at")
    assert_same_rows(responses_df, [(1, "ranges", "SITE", 200, "a,b\n")])


def test_reads_sheets_from_csv(spark, files):
    root = files(
        {"site_dictionary.csv": 'a.b,refDes,stage\n"x\n""y""",I,1\n007,J,3\n,K,\n'}
    )
    sheets_df = exports.read_sheets(spark, root)
    assert [
        json.loads(row.cells) for row in sheets_df.orderBy("line_id").collect()
    ] == [
        {"a.b": 'x\n"y"', "stage": 1},
        {"a.b": "007", "stage": 3},
        {"a.b": None, "stage": None},
    ]
    assert_same_rows(get_priority_instruments(sheets_df), [("I",)])


def test_file_classification_matches_per_stream_regex(fleet):
    rng = random.Random(4)
    streams = ["a.b", "a(b", "", "deployment0001_a.b", "é_😀"]
    name_parts = [
        "deployment0001_",
        "deployment0020_",
        "x",
        "\n",
        "_aggregate_provenance.json",
    ]
    name_parts += [
        *streams,
        "_20250301T000000.5-20250301T0100.25.nc",
        "_20250301T0-1-20250302T123xnc",
    ]
    entries = [
        listed(
            n,
            0,
            stream=rng.choice(streams),
            name="".join(rng.choices(name_parts, k=12)),
        )
        for n in range(3000)
    ]

    def classify_with_regex(entry):
        prefix = rf"deployment(\d{{4}})_{re.escape(entry['table_name'])}"
        if match := re.search(prefix + listings.DATA_FILE_SUFFIX, entry["name"]):
            return entry["file_id"], "data", int(match[1]), match[2], match[3]
        if match := re.search(prefix + listings.PROVENANCE_SUFFIX, entry["name"]):
            return entry["file_id"], "provenance", int(match[1]), None, None
        return entry["file_id"], None, None, None, None

    expected = list(map(classify_with_regex, entries))
    assert {row[1] for row in expected} == {"data", "provenance", None}
    actual_df = listings.classify_entries(fleet(listed_files=entries).listed_files)
    assert_same_rows(
        actual_df.select("file_id", "kind", "deployment", "start_ts", "end_ts"),
        expected,
    )
