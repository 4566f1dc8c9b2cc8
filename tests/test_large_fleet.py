"""Tests that write jobs avoid unnecessary shuffles and repeated scans, regardless of fleet size."""

import io
from contextlib import redirect_stdout
from threading import Lock

import pytest
from moorline.operators import cleaning
from moorline.operators.calculations import RANGE_TEST, SPIKE_TEST
from moorline.plans import flags
from moorline.plans.harvest import Harvest
from moorline.session import session_options
from moorline.sinks.outputs import OutputFolder
from moorline.sinks.series_store import SeriesStore
from moorline.sinks.sharded_table import ShardedTable
from moorline.sources.schemas import BY_TABLE
from moorline.sources.sheets import get_calculation_limits
from moorline.streaming import ledger, readings
from moorline.streaming.runner import read_landing_stream
from tests import builders as b
from tests.builders import STREAM
from tests.comparing import assert_same_rows
from tests.test_many_streams import (
    MAX_FILES,
    STREAMS,
    list_table_files,
    build_expected_offsets,
    build_stored_rows,
    select_time_offsets,
)

_STDOUT_LOCK = Lock()


@pytest.fixture(autouse=True)
def with_large_lookups(spark):
    """Disable automatic broadcast joins to simulate a large fleet's stream and file lookup tables."""
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_query_plan(df):
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def plans_given_to(monkeypatch):
    """Return a helper that spies on a function and records the query plan of the DataFrame at ``arg_index``."""

    def capture_plans(target, name, arg_index=1):
        original, plans = getattr(target, name), []

        def spy(*args, **kwargs):
            plans.append(get_query_plan(args[arg_index]))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return plans

    return capture_plans


def test_harvest_parses_filenames_once(fleet, workspace, plans_given_to):
    pending_status = {
        "status": "pending",
        "data_check": True,
        "data_response": f"{STREAM}__daily",
    }
    tables = fleet(
        observations=b.landed_rows(1, [10, 20]),
        listed_files=[b.listed(1, 10), b.listed(2, 30), b.ready_marker(3)],
        request_log=[b.request()],
        status_log=[b.status(**pending_status, end_date=b.at(0).isoformat())],
        stores=[b.store()],
        stream_configs=[b.config()],
    )
    workspace.load(status_log=tables.status_log, request_log=tables.request_log)
    plans = plans_given_to(OutputFolder, "save_table", arg_index=2)
    outcomes_df = Harvest(workspace, tables, b.SETTINGS, [STREAM]).run_daily()
    assert_same_rows(outcomes_df, [(STREAM, "APPENDED", 2, b.at(20))])
    assert plans and not any("regexp_extract_all" in plan for plan in plans)


def test_ledger_deduplicates_only_blocks_with_duplicates(fleet, workspace, monkeypatch):
    monkeypatch.setattr(cleaning, "MAX_NAMED_FILES", 0)
    original = ledger.materialized
    materialized_counts = []

    def spy(df, spark):
        if "obs" in df.columns:
            materialized_counts.append(df.count())
        return original(df, spark)

    monkeypatch.setattr(ledger, "materialized", spy)
    rows = b.landed_rows(1, range(200))
    row_ledger = ledger.ProcessedRowLedger(workspace, "job")
    for batch, expected in ((rows[:10], range(10)), (rows + rows[-1:], range(10, 200))):
        with row_ledger.new_rows(fleet(observations=batch).observations) as new_df:
            assert_same_rows(new_df.select("obs"), [(obs,) for obs in expected])
    assert materialized_counts == [0, 8]


def landing(spark, folder, rows):
    b.write_table(folder / "landing" / "rows.parquet", "observations", rows)
    return read_landing_stream(spark, str(folder / "landing"), BY_TABLE["observations"])


def test_streaming_append_joins_axes_without_shuffle(
    spark, tmp_path, fleet, workspace, plans_given_to
):
    tables = fleet(stores=[b.store(axis=[0.0, 1.0])])
    plans = plans_given_to(SeriesStore, "append")
    landing_df = landing(
        spark, tmp_path, b.landed_rows(1, [0, None], bin=[1.0], beam=[4.0])
    )
    lookup_dfs = tables.listed_files, tables.request_log, tables.stores
    readings.start_appending(workspace, landing_df, *lookup_dfs).awaitTermination()
    assert_same_rows(workspace.stores.read().select("obs", "beam"), [(0, [None, 4.0])])
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)


@pytest.fixture
def shared_store(fleet, workspace):
    workspace.load(stored_rows=fleet(stored_rows=build_stored_rows([0, 1])).stored_rows)
    return workspace.stores


def create_rebuilt_streams_df(spark, streams):
    schema = "table_name string, rebuilt_at timestamp_ntz"
    return spark.createDataFrame([(name, b.NOW) for name in streams], schema)


def test_replace_shuffles_only_replacement_rows(
    spark, fleet, shared_store, plans_given_to
):
    replacement_df = fleet(
        stored_rows=build_stored_rows([7], STREAMS[:9])
    ).stored_rows.drop("conductivity")
    plans = plans_given_to(ShardedTable, "_stage_and_publish")
    shared_store.replace(replacement_df, create_rebuilt_streams_df(spark, STREAMS[:9]))
    expected = build_expected_offsets([7], STREAMS[:9]) + build_expected_offsets(
        [0, 1], STREAMS[9:]
    )
    assert_same_rows(select_time_offsets(shared_store.read()), expected)
    assert len(list_table_files(shared_store)) < MAX_FILES
    shuffles = [node for node in plans[0].split("\n\n") if ") Exchange\n" in node]
    assert shuffles and not any("conductivity#" in node for node in shuffles)


def test_replace_counts_input_rows_once(spark, fleet, workspace):
    replacement_df = fleet(stored_rows=build_stored_rows([7])).stored_rows
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    workspace.stores.replace(
        replacement_df.mapInArrow(count_rows, replacement_df.schema),
        create_rebuilt_streams_df(spark, STREAMS),
    )
    assert_same_rows(
        select_time_offsets(workspace.stores.read()), build_expected_offsets([7])
    )
    assert rows_read.value == 2 * len(STREAMS)


@pytest.fixture
def registered(fleet):
    """Return tables for a stream with three readings above its limit and the flag watermark at the first."""
    dates = {
        "advanced_qaqc_end_date": b.at(0).isoformat(),
        "end_date": b.at(2).isoformat(),
    }
    return fleet(
        stored_rows=b.stored([0, 1, 2]),
        sheet_rows=b.sheet(("calculations", STREAM, {"high": 1, "spike": 1})),
        status_log=[b.status(**dates)],
    )


def test_derived_flags_join_watermarks_without_shuffle(
    registered, workspace, plans_given_to
):
    workspace.load(status_log=registered.status_log)
    limits_df = get_calculation_limits(registered.sheet_rows)
    quality_checks = RANGE_TEST + SPIKE_TEST
    plans = plans_given_to(flags, "materialize", arg_index=0)
    flags.append_flags(
        workspace, registered.stored_rows, limits_df, b.SETTINGS, quality_checks
    )
    expected = [(row_id, name) for row_id in (2, 3) for name in ("range", "spike")]
    assert_same_rows(workspace.flags.read().select("row_id", "calculation"), expected)
    (derivation_plan,) = [plan for plan in plans if "measure#" in plan]
    assert "SortMergeJoin" not in derivation_plan


def test_streaming_flags_join_limits_and_watermarks_without_shuffle(
    spark, tmp_path, registered, workspace, plans_given_to
):
    landing_df = landing(spark, tmp_path, b.landed_rows(1, [0, 1]))
    limits_df = get_calculation_limits(registered.sheet_rows)
    plans = plans_given_to(SeriesStore, "append")
    readings.start_flagging(
        workspace, landing_df, limits_df, registered.status_log
    ).awaitTermination()
    assert_same_rows(workspace.flags.read().select("obs", "flag"), [(1, 4)])
    assert ") Exchange\n" not in plans[0]


def test_fully_replaced_partitions_are_written_once(
    spark, fleet, shared_store, plans_given_to
):
    staging_plans = plans_given_to(ShardedTable, "_stage_and_publish")
    replacement_df = fleet(stored_rows=build_stored_rows([7], STREAMS[:2])).stored_rows
    shared_store.replace(replacement_df, create_rebuilt_streams_df(spark, STREAMS))
    on_disk_df = spark.read.parquet(f"{shared_store.path}/rows")
    assert_same_rows(
        select_time_offsets(on_disk_df), build_expected_offsets([7], STREAMS[:2])
    )
    assert not staging_plans


def test_rows_after_watermark_are_read_without_shuffle(
    registered, workspace, plans_given_to
):
    workspace.load(status_log=registered.status_log)
    limits_df = get_calculation_limits(registered.sheet_rows)
    plans = plans_given_to(SeriesStore, "append")
    watermarks_df = flags.append_flags(
        workspace, registered.stored_rows, limits_df, b.SETTINGS
    )
    appended_df = workspace.flags.read_after(watermarks_df).select("row_id", "flag")
    assert ") Exchange\n" not in plans[0] + get_query_plan(appended_df)
    assert_same_rows(appended_df, [(2, 4), (3, 4)])
