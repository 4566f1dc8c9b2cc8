"""Tests that many small streams are stored in few files while each retains exactly its own rows."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moorline import queries
from moorline.sinks.sharded_table import ShardedTable
from tests import builders as b
from tests.comparing import assert_same_rows, list_data_files
from tests.failing import dying_before

STREAMS = [b.STREAM.replace("AA00", f"A{index:03d}") for index in range(150)]
MAX_FILES = 30
# These queries need more streams because their first flag or quarantine write covers only a subset.
FLEET_SIZE_BY_QUERY = {
    "daily_harvest": 300,
    "stream_append": 2100,
    "stream_quality_flags": 900,
}


def build_stored_rows(seconds, streams=STREAMS):
    return [row for stream in streams for row in b.stored(seconds, stream)]


def select_time_offsets(df):
    return df.select("table_name", col("time_s") - b.T0)


def build_expected_offsets(seconds, streams=STREAMS):
    return [(stream, float(second)) for stream in streams for second in seconds]


def list_table_files(table):
    return list_data_files(f"{table.path}/rows")


@pytest.fixture
def store(fleet, workspace):
    workspace.load(stored_rows=fleet(stored_rows=build_stored_rows([0, 1])).stored_rows)
    return workspace.stores


@pytest.fixture
def named(spark):
    schema = "table_name string, rebuilt_at timestamp_ntz"
    return lambda streams: spark.createDataFrame(
        [(name, b.NOW) for name in streams], schema
    )


def test_existing_and_large_streams_use_dedicated_partitions(spark, fleet, workspace):
    store = workspace.stores
    store.append(fleet(stored_rows=b.stored([0], "../early")).stored_rows)
    rows = build_stored_rows([1], [*STREAMS, "../early"]) + b.stored(
        range(100_000), "large"
    )
    store.append(fleet(stored_rows=rows).stored_rows)
    assert len(list_table_files(store)) < MAX_FILES
    for name, count in (("../early", 2), ("large", 100_000)):
        partition_df = spark.read.parquet(store.location(name))
        assert_same_rows(partition_df.groupBy("table_name").count(), [(name, count)])


def test_replace_preserves_other_streams_in_shared_partition(
    spark, fleet, store, named
):
    replacement_df = fleet(stored_rows=build_stored_rows([7], STREAMS[:9])).stored_rows
    with dying_before(ShardedTable, "_publish"):
        store.replace(replacement_df, named(STREAMS[:10]))
    assert_same_rows(select_time_offsets(store.read()), build_expected_offsets([0, 1]))
    store.replace(replacement_df, named(STREAMS[:10]))
    expected = build_expected_offsets([7], STREAMS[:9]) + build_expected_offsets(
        [0, 1], STREAMS[10:]
    )
    assert_same_rows(select_time_offsets(store.read()), expected)
    assert_same_rows(
        select_time_offsets(spark.read.parquet(f"{store.path}/rows")), expected
    )
    assert store.coverage().agg(F.sum("row_count")).first()[0] == len(expected)
    assert len(list_table_files(store)) < MAX_FILES


def test_recover_completes_interrupted_repartition_by_stream(spark, store):
    with dying_before(ShardedTable, "clear"):
        store.keep_apart()
    store.recover()
    assert_same_rows(select_time_offsets(store.read()), build_expected_offsets([0, 1]))
    partition_df = spark.read.parquet(store.location(STREAMS[0]))
    assert_same_rows(
        select_time_offsets(partition_df), build_expected_offsets([0, 1], STREAMS[:1])
    )


def run_with_file_limit(spark, query, tmp_path):
    """Run a query, check its output file counts, and return its result and input tables folder.

    Every generated stream has stored rows and a delivery.
    """
    stream_count = FLEET_SIZE_BY_QUERY.get(query.__name__, len(STREAMS))
    streams = [
        b.STREAM.replace("AA00", f"{'ABC'[n // 1000]}{n % 1000:03d}")
        for n in range(stream_count)
    ]
    indexed_streams = list(enumerate(streams))
    folder = b.write_tables(
        tmp_path / "tables",
        stored_rows=[
            row
            for n, name in indexed_streams
            for row in b.stored([0, 1, 2], name, 3 * n)
        ],
        observations=[
            row
            for n, name in indexed_streams
            for row in b.landed_rows(n, [10, 20], name)
        ],
        listed_files=[b.listed(n, 10, stream=name) for n, name in indexed_streams],
        request_log=[
            b.request("daily" if n % 3 else "refresh", name)
            for n, name in indexed_streams
        ],
        stores=map(b.store, streams),
        stream_configs=[
            b.config(name, refresh=n % 3 == 0) for n, name in indexed_streams
        ],
        status_log=[
            b.status(n, name, end_date=b.at(2).isoformat())
            for n, name in indexed_streams
        ],
        sheet_rows=b.sheet(
            *[
                ("calculations", name, {"low": 0, "high": n % 9})
                for n, name in indexed_streams
            ],
            *[("site_dictionary", name[:27], {"stage": 1}) for name in streams],
        ),
    )
    root = tmp_path / "workspace"
    with patch("moorline.sinks.workspace.scratch_path", return_value=str(root)):
        result_df = query(spark, folder)
    assert (
        0
        < max(len(list_data_files(rows_dir)) for rows_dir in root.glob("*/rows"))
        < MAX_FILES
    )
    return result_df, folder


WRITING_QUERIES = [
    "daily_harvest",
    "refresh_harvest",
]
