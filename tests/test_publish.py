"""Tests for the documents and tables written by the publishing jobs."""

from pathlib import Path

import pytest
from moorline.plans import publish
from moorline.plans.audit import audit_workspace
from moorline.sinks.workspace import Workspace
from moorline.sources.tables import FleetTables
from tests import builders as b
from tests.builders import INSTRUMENT, OTHER_STREAM, SETTINGS, STREAM
from tests.comparing import assert_same_rows, list_data_files, read_json_documents

MARCH_1_UNIX_SECONDS = 1_740_787_200


def report(workspace, name):
    return workspace.spark.read.parquet(workspace.reports.path(name))


def test_parses_json_with_long_strings_or_duplicate_keys(fleet, workspace):
    bodies = (
        [{"id": 1, "annotation": "x" * 21_000_000}],
        '[{"id": 1, "id": 2}]',
        "[{'id': 3}]",
    )
    tables = fleet(
        sheet_rows=b.sheet(*[("site_dictionary", name, {}) for name in "ABC"]),
        responses=b.response_rows(
            *[("annotations", *response) for response in zip("ABC", bodies)]
        ),
    )
    annotations_df = publish.harvest_annotations(workspace, tables).selectExpr(
        "inline(annotations)"
    )
    assert_same_rows(
        annotations_df.selectExpr("id", "length(annotation)"),
        [(1, 21_000_000), (2, None)],
    )


def test_catalog_urls_use_the_requested_bucket(spark, messy_folder, workspace):
    objects_df = FleetTables(spark, messy_folder).bucket_objects.replace(
        "live", "staging"
    )
    tables = FleetTables(spark, messy_folder, replaced={"bucket_objects": objects_df})
    entries = publish.publish_data_catalog(
        workspace, tables, SETTINGS, "staging"
    ).collect()
    assert {row.urlpath.removesuffix(row.name) for row in entries} == {
        "s3://staging.example/"
    }


def test_availability_update_skips_unchanged_instruments(fleet, workspace):
    other_site_stream = STREAM.replace("AA00", "BB00")
    workspace.stores.append(
        fleet(stored_rows=b.stored([0]) + b.stored([0], other_site_stream)).stored_rows
    )
    publish.update_availability(workspace)
    unchanged_files = list_data_files(
        workspace.availability.folder(other_site_stream[:27])
    )
    for file in unchanged_files:
        file.write_text("spoiled on purpose, so that opening it fails its checksum")
    workspace.stores.append(fleet(stored_rows=b.stored([3600])).stored_rows)
    publish.update_availability(workspace)
    assert unchanged_files and unchanged_files < list_data_files(
        workspace.availability.path
    )


def test_availability_upserts_entries_by_stream(fleet, workspace):
    initial_rows = (
        b.stored([0, 7200])
        + b.stored([0], OTHER_STREAM, 5)
        + b.stored([0], "irregular", 9)
    )
    publish.publish_availability(workspace, fleet(stored_rows=initial_rows).stored_rows)
    updated_rows = b.stored([0, None]) + b.stored([3600, 3601], OTHER_STREAM, 5)
    publish.publish_availability(workspace, fleet(stored_rows=updated_rows).stored_rows)

    documents = {
        d["resolution"]: d for d in read_json_documents(workspace.availability.path)
    }
    hours = [str(MARCH_1_UNIX_SECONDS + 3600 * hour) for hour in range(3)]
    streams = {
        "streamed-probe": dict(zip(hours, [1, 0, 1])),
        "streamed-spare": {hours[1]: 2},
    }
    expected_hourly = {
        "resolution": "hourly",
        "inst_rd": INSTRUMENT,
        "streams": streams,
    }
    assert documents["hourly"] == expected_hourly
    assert documents["monthly"]["streams"]["streamed-spare"] == {
        str(MARCH_1_UNIX_SECONDS + 30 * 86400): 2
    }
    assert_same_rows(
        report(workspace, "availability_skipped"), [(STREAM, "MISSING_TIME")]
    )


def test_incremental_availability_matches_full_recompute(
    spark, fleet, workspace, tmp_path
):
    def build_stored_df(*row_lists):
        return fleet(stored_rows=sum(row_lists, [])).stored_rows

    store = workspace.stores
    third_stream = f"{INSTRUMENT}-a-b"
    fourth_stream = f"{INSTRUMENT}-c-d"
    store.append(
        build_stored_df(
            b.stored([0, 7200, 9e4]),
            b.stored([0], OTHER_STREAM),
            b.stored([5], third_stream),
        )
    )
    publish.update_availability(workspace)
    store.append(
        build_stored_df(
            b.stored([7300, 86400 * 40]), b.stored([0, None], fourth_stream)
        )
    )
    rebuilt_df = spark.createDataFrame(
        [(OTHER_STREAM, b.NOW)], ["table_name", "rebuilt_at"]
    )
    store.replace(build_stored_df(b.stored([9000], OTHER_STREAM)), rebuilt_df)
    publish.update_availability(workspace)

    full_workspace = Workspace(spark, str(tmp_path / "whole"))
    publish.publish_availability(full_workspace, store.read())
    actual, expected = (
        read_json_documents(ws.availability.path) for ws in (workspace, full_workspace)
    )
    assert actual == expected and len(actual[0]["streams"]) == 3
    assert_same_rows(
        report(workspace, "availability_skipped"), [(fourth_stream, "MISSING_TIME")]
    )


def test_documents_are_partitioned_by_key(spark, workspace):
    documents_df = spark.createDataFrame([("a", 1), ("b", 2)], ["key", "value"])
    workspace.published.save_document_folders("single", documents_df, "key")
    assert read_json_documents(Path(workspace.published.folder("single"), "key=b")) == [
        {"value": 2}
    ]


def test_failed_instrument_keeps_previous_annotations(fleet, workspace):
    instruments = b.sheet(*[("site_dictionary", name, {}) for name in "AB"])
    for bodies in (([{"id": 1}], [{"id": 2, "source": "crew"}]), ([], "[{")):
        responses = b.response_rows(
            *[("annotations", *response) for response in zip("AB", bodies)]
        )
        publish.harvest_annotations(
            workspace, fleet(sheet_rows=instruments, responses=responses)
        )
    documents = read_json_documents(f"{workspace.root}/annotations")
    annotations = {d["reference_designator"]: d["annotations"] for d in documents}
    assert annotations["A"] == []
    assert [(entry["id"], entry["other"]) for entry in annotations["B"]] == [
        (2, {"source": "crew"})
    ]
    assert_same_rows(report(workspace, "failed_annotations"), [("B",)])


def test_audit_counts_issues_per_check(fleet, workspace):
    ranges_csv = f"heading\n{INSTRUMENT},temperature,temperature,0,9"
    tables = fleet(
        stored_rows=b.stored([0, 86400] * 2)
        + b.stored([None], OTHER_STREAM, 9, temperature=40.0),
        instruments=[b.offer(STREAM)],
        responses=b.response_rows(("ranges", "AA00SITE", ranges_csv)),
    )
    workspace.load(stored_rows=tables.stored_rows)
    assert dict(audit_workspace(workspace, tables).collect()) == {
        "doubled_stores": 1,
        "missing_times": 1,
        "data_gaps": 1,
        "lagging_stores": 1,
        "range_violations": 1,
        "unreconciled_streams": 2,
    }
