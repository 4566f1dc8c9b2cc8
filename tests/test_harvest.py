"""End-to-end tests for successive harvest runs."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from moorline.plans import flags, harvest
from moorline.plans.harvest import Harvest
from moorline.sinks.workspace import Workspace
from tests import builders as b
from tests.builders import INSTRUMENT, NOW, OTHER_STREAM, SETTINGS, STREAM, at
from tests.comparing import assert_same_rows
from tests.failing import dying_after, dying_before

SHEETS = b.sheet(
    ("site_dictionary", INSTRUMENT, {"stage": 1}),
    ("calculations", STREAM, {"low": 0, "high": 9}),
    ("axis_maxima", "CTD", {"max_size": 3}),
)
COMPLETED_STATUS = {
    "status": "success",
    "process_status": "success",
    "data_ready": True,
}


def build_accepted_responses(*streams):
    """Build responses that report newer data and accept requests, with a listing named after each stream."""
    end_times = [
        {
            "stream": stream.split("-")[-1],
            "method": "streamed",
            "endTime": "2025-03-02T00:00:00Z",
        }
        for stream in streams
    ]
    accepted = [
        (
            kind,
            stream,
            {"requestUUID": "u", "allURLs": ["x", f"https://source.example/{stream}"]},
        )
        for stream in streams
        for kind in ("estimate", "request")
    ]
    return b.response_rows(("times", INSTRUMENT, end_times), *accepted)


def load_workspace_state(workspace, tables):
    workspace.load(
        stored_rows=tables.stored_rows,
        status_log=tables.status_log,
        request_log=tables.request_log,
    )


def run(workspace, tables, offset_hours=0, **options):
    settings = replace(SETTINGS, now=NOW + timedelta(hours=offset_hours))
    return Harvest(
        Workspace(workspace.spark, workspace.root), tables, settings, **options
    )


def get_current_status(workspace, stream=STREAM):
    return workspace.statuses.current().filter(f"table_name = '{stream}'").first()


@pytest.fixture
def known():
    """Return input tables for a stream stored up to second 10, with newer data at the source."""
    return {
        "stream_configs": [b.config()],
        "sheet_rows": SHEETS,
        "instruments": [b.offer(STREAM, OTHER_STREAM)],
        "responses": build_accepted_responses(STREAM, OTHER_STREAM),
        "stores": [b.store(), b.store(OTHER_STREAM)],
        "stored_rows": b.stored([0, 10]),
        "status_log": [b.status(**COMPLETED_STATUS, end_date=at(10).isoformat())],
    }


DELIVERY_TABLES = {
    "listed_files": [b.listed(1, 10), b.ready_marker(2)],
    "observations": b.landed_rows(1, [10, 20, 86400]),
}


def test_daily_runs_request_append_and_flag_new_data(fleet, workspace, known):
    pending_tables = fleet(**known)
    delivered_tables = fleet(**known, **DELIVERY_TABLES)
    load_workspace_state(workspace, pending_tables)

    assert_same_rows(
        run(workspace, pending_tables).run_daily(), [(STREAM, "REQUEST", 0, at(10))]
    )
    (request,) = workspace.requests.read().collect()
    assert request.params == (
        "2025-03-01T00:00:10.000000Z",
        "2025-03-03T00:00:00.000000Z",
    )
    assert get_current_status(workspace).data_response == request.file_path

    assert_same_rows(
        run(workspace, pending_tables, 24).run_daily(), [(STREAM, "PENDING", 0, at(10))]
    )
    outcomes_df = run(workspace, delivered_tables, 48).run_daily()
    assert_same_rows(outcomes_df, [(STREAM, "APPENDED", 2, at(86400))])
    status = get_current_status(workspace)
    assert (status.process_status, status.data_check) == ("success", False)
    assert (
        status.end_date == status.advanced_qaqc_end_date == "2025-03-02T00:00:00.000000"
    )

    assert_same_rows(
        run(workspace, delivered_tables, 72).run_daily(),
        [(STREAM, "SKIP", 0, at(86400))],
    )
    assert workspace.stores.read().count() == workspace.flags.read().count() == 4


def build_open_request_tables(base_tables, *streams, kind="daily"):
    requests = [b.request(kind, stream) for stream in streams]
    statuses = [
        b.status(n, row["table_name"], data_check=True, data_response=row["file_path"])
        for n, row in enumerate(requests)
    ]
    return {
        **base_tables,
        "stream_configs": [b.config(stream) for stream in streams],
        "request_log": requests,
        "status_log": [{**row, "end_date": at(10).isoformat()} for row in statuses],
    }


@pytest.mark.parametrize(
    "death",
    [
        lambda: dying_after(harvest, "append_files"),
        lambda: dying_before(flags, "_record_marks"),
    ],
    ids=["after appending", "after flagging"],
)
def test_restart_after_crash_writes_no_duplicates(fleet, workspace, known, death):
    tables = fleet(**build_open_request_tables(known, STREAM), **DELIVERY_TABLES)
    load_workspace_state(workspace, tables)
    with death():
        run(workspace, tables).run_daily()
    run(workspace, tables, 1).run_daily()
    assert workspace.stores.read().count() == workspace.flags.read().count() == 4
    status = get_current_status(workspace)
    assert (
        status.end_date == status.advanced_qaqc_end_date == "2025-03-02T00:00:00.000000"
    )


def test_failed_stream_does_not_block_other_streams(fleet, workspace, known):
    tables = fleet(
        **build_open_request_tables(known, STREAM, OTHER_STREAM),
        listed_files=[
            *DELIVERY_TABLES["listed_files"],
            b.listed(3, 0, stream=OTHER_STREAM),
            b.ready_marker(4, OTHER_STREAM),
        ],
        observations=DELIVERY_TABLES["observations"]
        + b.landed_rows(3, [1, 1], OTHER_STREAM),
    )
    load_workspace_state(workspace, tables)
    outcomes_df = run(workspace, tables).run_daily().select("table_name", "outcome")
    assert_same_rows(
        outcomes_df, [(STREAM, "APPENDED"), (OTHER_STREAM, "DUPLICATE_TIMES")]
    )
    assert get_current_status(workspace, OTHER_STREAM).process_status == "failed"


def test_refresh_delivery_is_deferred_to_refresh_run(fleet, workspace, known):
    single_bin_rows = b.landed_rows(1, [10, 20], bin=[1.0], beam=[4.0])
    tables = fleet(
        **build_open_request_tables(known, STREAM, kind="refresh"),
        **{**DELIVERY_TABLES, "observations": single_bin_rows},
    )
    load_workspace_state(workspace, tables)
    assert run(workspace, tables).run_daily().first().outcome == "REFRESH_PAYLOAD"

    refresh_job = run(
        workspace, tables, 1, streams=[STREAM], refresh=True, pad_axes=True
    )
    assert_same_rows(
        refresh_job.run_refresh(), [(STREAM, "REFRESHED", 2, at(10), at(20))]
    )
    assert workspace.stores.read().first().beam == [None, 4.0, None]
    assert_same_rows(workspace.flags.read().select("file_id", "obs"), [(1, 0), (1, 1)])
    status = get_current_status(workspace)
    assert status.last_refresh == "2025-03-03T01:00:00"
    assert status.advanced_qaqc_end_date == "2025-03-01T00:00:20.000000"


def test_refresh_reuses_cached_long_range_delivery_unless_forced(
    fleet, workspace, known
):
    cache = {"listing": f"20250101-{STREAM}"}
    tables = fleet(
        **known,
        listed_files=[b.listed(1, -86400 * 92, **cache), b.ready_marker(2, **cache)],
    )
    load_workspace_state(workspace, tables)
    for force, listing in ((False, cache["listing"]), (True, STREAM)):
        refresh_job = run(workspace, tables, refresh=True, force_harvest=force)
        assert refresh_job.run_refresh().first().outcome == "REQUEST"
        assert_same_rows(
            workspace.requests.read().select("result.listing"), [(listing,)]
        )


def test_dry_run_returns_urls_without_logging_requests(fleet, workspace, known):
    tables = fleet(**known)
    load_workspace_state(workspace, tables)
    (due_request,) = (
        run(workspace, tables, refresh=True, start=at(5)).due_requests().collect()
    )
    time_range = "beginDT=2025-03-01T00:00:05.000000Z&endDT=2025-03-02T12:00:00.000000Z"
    assert (
        time_range in due_request.estimate_url and time_range in due_request.request_url
    )
    assert workspace.requests.read().isEmpty()


def test_wait_for_files_keeps_partial_delivery_pending(fleet, workspace, known):
    partial_delivery = [
        b.listed(1, 10, header="{}"),
        b.listed(3, 99),
        b.ready_marker(2),
    ]
    complete_delivery = [
        b.listed(4, 0, stream=OTHER_STREAM, header="{}"),
        b.ready_marker(5, OTHER_STREAM),
    ]
    tables = fleet(
        **build_open_request_tables(known, STREAM, OTHER_STREAM),
        listed_files=partial_delivery + complete_delivery,
        observations=b.landed_rows(1, [20]) + b.landed_rows(4, [20], OTHER_STREAM),
    )
    load_workspace_state(workspace, tables)
    outcomes_df = (
        run(workspace, tables, wait_for_files=True).run_daily().drop("end_time")
    )
    assert_same_rows(
        outcomes_df, [(STREAM, "PENDING", 0), (OTHER_STREAM, "APPENDED", 1)]
    )
    assert get_current_status(workspace).data_check


def test_completed_harvest_reports_missing_files_and_runs_all_quality_checks(
    fleet, workspace, known
):
    sheets = [SHEETS[0], {**SHEETS[1], "cells": '{"spike": 1}'}]
    tables = fleet(
        **{**build_open_request_tables(known, STREAM), "sheet_rows": sheets},
        listed_files=[*DELIVERY_TABLES["listed_files"], b.listed(3, 99)],
        observations=DELIVERY_TABLES["observations"],
    )
    load_workspace_state(workspace, tables)
    assert run(workspace, tables).run_daily().first().outcome == "APPENDED"
    missing_files_df = workspace.spark.read.parquet(
        workspace.reports.path("daily_harvest_unlanded")
    )
    assert_same_rows(missing_files_df.select("file_id"), [(3,)])
    spike_flags = (
        workspace.flags.read().filter("calculation = 'spike'").sort("time_s").collect()
    )
    assert [row.flag for row in spike_flags] == [2, 1, 1, 2]


def test_daily_run_skips_request_partitions_of_completed_harvests(
    fleet, workspace, known
):
    old_request = b.request("20240101__daily", OTHER_STREAM)
    inputs = build_open_request_tables(known, STREAM)
    inputs["request_log"].append(old_request)
    inputs["status_log"].append(
        b.status(
            9, OTHER_STREAM, **COMPLETED_STATUS, data_response=old_request["file_path"]
        )
    )
    tables = fleet(**inputs)
    load_workspace_state(workspace, tables)
    # Corrupt the file so that any read of this date partition fails.
    (old_file,) = Path(workspace.requests.folder("20240101")).glob("*.parquet")
    old_file.write_bytes(b"not Parquet")

    assert_same_rows(
        run(workspace, tables).run_daily(), [(STREAM, "PENDING", 0, at(10))]
    )


def test_explicitly_selected_streams_do_not_require_priority(fleet, workspace, known):
    tables = fleet(**{**known, "sheet_rows": []})
    load_workspace_state(workspace, tables)
    assert run(workspace, tables, streams=[STREAM]).run_daily().count() == 1


def test_overwrite_attributes_applies_latest_file_header(fleet, workspace, known):
    listed_files = [
        b.listed(1, 10, header='{"attrs": {"title": "New"}}'),
        b.ready_marker(2),
    ]
    tables = fleet(
        **build_open_request_tables(known, STREAM),
        **{**DELIVERY_TABLES, "listed_files": listed_files},
    )
    load_workspace_state(workspace, tables)
    run(workspace, tables, overwrite_attributes=True).run_daily()
    attributes = dict(
        workspace.attributes.read().select("attribute", "attr_value").collect()
    )
    assert (attributes["title"], attributes["date_downloaded"]) == (
        "New",
        "2025-03-02T00:00:00",
    )
