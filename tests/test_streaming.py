"""Tests for streaming jobs, covering late data, duplicates and restarts."""

import random
from functools import partial
from itertools import count

import pytest

from moorline.operators import cleaning
from moorline.operators.calculations import RANGE_TEST, SPIKE_TEST
from moorline.sinks.series_store import SeriesStore
from moorline.sinks.sharded_table import ShardedTable
from moorline.sinks.workspace import WEEK_SECONDS
from moorline.sources.schemas import BY_TABLE
from moorline.sources.sheets import get_calculation_limits
from moorline.streaming import progress, readings
from moorline.streaming.ledger import ProcessedRowLedger
from moorline.streaming.runner import read_landing_stream
from tests import builders as b
from tests.builders import OTHER_STREAM, STREAM, T0, at, landed_rows
from tests.comparing import assert_same_rows, list_data_files
from tests.failing import dying_after

T0_UNIX_SECONDS = 1_740_787_200


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes rows to a new landing file and returns the table's stream."""
    file_numbers = count()

    def write(rows, table="observations"):
        b.write_table(tmp_path / table / f"{next(file_numbers)}.parquet", table, rows)
        return read_landing_stream(
            spark, str(tmp_path / table), BY_TABLE[table], files_per_batch=1
        )

    return write


def test_rows_are_appended_or_quarantined_exactly_once(fleet, workspace, land):
    tables = fleet(listed_files=[b.listed(2, 0)], request_log=[b.request("refresh")])

    def run_append(rows):
        lookup_tables = tables.listed_files, tables.request_log, tables.stores
        readings.start_appending(
            workspace, land(rows), *lookup_tables
        ).awaitTermination()

    initial_rows = landed_rows(1, [60, None], frame_type="LIGHT") + landed_rows(2, [0])
    with dying_after(SeriesStore, "append"):
        run_append(initial_rows)
    run_append(initial_rows + landed_rows(3, [60, -86400]))
    appended_df = workspace.stores.read().select("file_id", "obs", "frame_type")
    assert_same_rows(appended_df, [(1, 0, "LIG"), (3, 0, None), (3, 1, None)])
    quarantined_df = workspace.quarantine.read().select("file_id", "reason")
    assert_same_rows(quarantined_df, [(1, "MISSING_TIME"), (2, "REFRESH_PAYLOAD")])


def test_rejects_calculations_that_need_adjacent_rows(fleet, workspace, land):
    lookup_tables = get_calculation_limits(fleet().sheet_rows), fleet().status_log
    with pytest.raises(ValueError, match="spike"):
        readings.start_flagging(
            workspace, land([]), *lookup_tables, RANGE_TEST + SPIKE_TEST
        )


def test_flags_are_written_exactly_once(fleet, workspace, land):
    tables = fleet(
        sheet_rows=b.sheet(("calculations", STREAM, {"high": 1})),
        status_log=[b.status(advanced_qaqc_end_date="2025-03-01")],
    )
    lookup_tables = get_calculation_limits(tables.sheet_rows), tables.status_log
    rows = landed_rows(1, [0, 1]) + landed_rows(2, [5], OTHER_STREAM)
    with dying_after(ShardedTable, "append"):
        readings.start_flagging(
            workspace, land(rows), *lookup_tables
        ).awaitTermination()
    readings.start_flagging(workspace, land(rows), *lookup_tables).awaitTermination()
    assert_same_rows(
        workspace.flags.read().select("file_id", "obs", "flag"), [(1, 1, 4)]
    )


@pytest.mark.parametrize("last_step", ["rewrite", "append"], ids=["counts", "ledger"])
def test_late_rows_update_hourly_counts(workspace, land, last_step):
    start_query = partial(readings.start_counting, workspace)
    initial_rows = landed_rows(1, [0, 86400 * 60, None])
    start_query(land(initial_rows[:1])).awaitTermination()
    with dying_after(ShardedTable, last_step):
        start_query(land(initial_rows + landed_rows(2, [0]))).awaitTermination()
    start_query(land(initial_rows + landed_rows(2, [0, 3599]))).awaitTermination()
    expected = [(STREAM, T0_UNIX_SECONDS, 3), (STREAM, T0_UNIX_SECONDS + 86400 * 60, 1)]
    assert_same_rows(
        readings.hourly_counts_table(workspace).read().drop("last_batch"), expected
    )


@pytest.mark.parametrize("named_files", [0, 10])
def test_ledger_deduplicates_within_and_across_batches(
    fleet, workspace, monkeypatch, named_files
):
    monkeypatch.setattr(cleaning, "MAX_NAMED_FILES", named_files)
    rng, seen_keys = random.Random(3), set()
    positions = [-(2**63), -65, -1, 0, 1, 63, 64, 2**40, 2**63 - 1]
    for batch_index in range(3):
        keys = [(rng.choice([-1, 7]), rng.choice(positions)) for _ in range(12)] + [
            (batch_index, 0)
        ]
        rows = [
            {"file_id": file_id, "obs": obs, "table_name": STREAM}
            for file_id, obs in keys
        ]
        with ProcessedRowLedger(workspace, "job").new_rows(
            fleet(observations=rows).observations
        ) as new_df:
            assert_same_rows(new_df.select("file_id", "obs"), set(keys) - seen_keys)
        seen_keys.update(keys)


def test_alert_is_updated_as_more_duplicates_arrive(workspace, land):
    steps = [
        (landed_rows(5, [0]), []),
        (landed_rows(5, [0]) + landed_rows(4, [0]), [(STREAM, T0, 2, 2, 4, False)]),
        (landed_rows(5, [0, 0]), [(STREAM, T0, 3, 2, 4, True)]),
    ]
    with dying_after(ShardedTable, "append"):
        readings.start_duplicate_alerts(
            workspace, land(landed_rows(5, [0]))
        ).awaitTermination()
    for rows, expected in steps:
        readings.start_duplicate_alerts(workspace, land(rows)).awaitTermination()
        assert_same_rows(readings.duplicate_alerts_table(workspace).read(), expected)


def test_duplicate_alerts_have_unbounded_lookback(workspace, land):
    weekly_offsets = [-week * 7 * 86400 for week in range(20)]
    for file_id, seconds in enumerate([weekly_offsets, weekly_offsets[1:]]):
        stream_df = land(landed_rows(file_id, seconds))
        readings.start_duplicate_alerts(workspace, stream_df).awaitTermination()
    alerts_df = readings.duplicate_alerts_table(workspace).read()
    assert_same_rows(
        alerts_df.select("time_s", "files"), [(T0 + s, 2) for s in weekly_offsets[1:]]
    )


def test_batch_reads_only_affected_weekly_shards(workspace, land):
    weekly_offsets = [-week * WEEK_SECONDS for week in range(21)]
    readings.start_duplicate_alerts(
        workspace, land(landed_rows(1, weekly_offsets))
    ).awaitTermination()
    for file in list_data_files(
        workspace.sightings.folder(str(int(T0 // WEEK_SECONDS)))
    ):
        file.write_bytes(b"spoiled on purpose, so that opening it fails")
    readings.start_duplicate_alerts(
        workspace, land(landed_rows(2, weekly_offsets[1:]))
    ).awaitTermination()
    assert readings.duplicate_alerts_table(workspace).read().count() == 20


def test_older_status_does_not_overwrite_newer_status(workspace, land):
    newer_status = b.status(1, status="success", last_updated=at(100))
    for updates in (
        [newer_status],
        [b.status(2, status="failed"), b.status(3, OTHER_STREAM)],
        [newer_status],
    ):
        progress.start_status_updates(
            workspace, land(updates, "status_log")
        ).awaitTermination()
    current_df = workspace.status_table.read().select("write_id", "status")
    assert_same_rows(current_df, [(1, "success"), (3, "unknown")])


def test_ready_notification_is_emitted_regardless_of_arrival_order(workspace, land):
    request_fields = {"request_dt": "2025-03-01"}
    batches = [
        (
            [b.request(**request_fields)],
            [b.ready_marker(1, OTHER_STREAM), b.ready_marker(2, "unasked")],
        ),
        ([b.request(stream=OTHER_STREAM)], [b.ready_marker(3, date_modified=at(9))]),
        ([b.request(stream="unready")], [b.ready_marker(4, date_modified=at(1.5))]),
    ]
    for requests, entries in batches:
        streams = land(requests, "request_log"), land(entries, "listed_files")
        progress.start_ready_notifications(workspace, *streams).awaitTermination()
    ready_df = progress.ready_requests_table(workspace).read()
    expected = [(STREAM, at(1.5), 1.5), (OTHER_STREAM, None, None)]
    assert_same_rows(
        ready_df.select("table_name", "ready_at", "wait_seconds"), expected
    )
