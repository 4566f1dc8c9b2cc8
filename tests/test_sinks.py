"""Tests for table sinks and their recovery from failed runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from moorline import filesystem
from moorline.functions.times import sensor_micros
from moorline.sinks import series_store, status_log
from moorline.sinks.series_store import BatchId
from moorline.sinks.sharded_table import ShardedTable
from tests.builders import NOW, OTHER_STREAM, STREAM, T0, at, status, stored
from tests.comparing import assert_same_rows, list_data_files, read_json_documents
from tests.failing import dying_after, dying_before


@pytest.fixture
def table(workspace):
    return workspace.table("t", "k int, v string", ["k"], shard_by="k div 10")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "k int, v string")


def test_upsert_rewrites_only_affected_shards(table, rows):
    table.append(rows((1, "a"), (2, "b"), (11, "c")))
    unchanged_files = list_data_files(f"{table.path}/rows/shard=1")
    table.upsert(rows((2, "B"), (21, "D")), ["k"])
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (11, "c"), (21, "D")])
    assert list_data_files(f"{table.path}/rows/shard=1") == unchanged_files
    assert not list(Path(table.path, "staging").iterdir())


def test_replace_with_empty_input_clears_shard(table, rows):
    table.append(rows((1, "a"), (11, "c")))
    table.replace(rows(), rows((11, None)).select("k"))
    assert_same_rows(table.read(), [(1, "a")])


def test_failure_during_staging_leaves_table_unchanged(table, rows):
    table.append(rows((1, "a")))
    with dying_before(filesystem, "write_json"):
        table.upsert(rows((1, "A")), ["k"])
    table.recover()
    assert_same_rows(table.read(), [(1, "a")])


def test_next_writer_completes_interrupted_publish_exactly_once(spark, table, rows):
    table.append(rows((1, "a"), (2, "b")))
    with dying_before(ShardedTable, "_publish"):
        table.upsert(rows((1, "A")), ["k"])
    # Simulate the worst-case crash: the old shard is deleted but the new one is not yet in place.
    rows().write.mode("overwrite").parquet(f"{table.path}/rows/shard=0")
    table.append(rows((3, "c")))
    table.append(rows((4, "d")))
    assert_same_rows(table.read(), [(1, "A"), (2, "b"), (3, "c"), (4, "d")])


def test_schema_evolution_adds_columns_but_rejects_type_changes(table, rows):
    table.append(rows((1, "a")))
    table.append(
        rows((2, "b")).select("k", lit(0.5).alias("x", metadata={"units": "m"}))
    )
    assert_same_rows(table.read(), [(1, "a", None), (2, None, 0.5)])
    assert table.read().schema["x"].metadata == {"units": "m"}
    with pytest.raises(TypeError, match="x is double"):
        table.append(rows((3, "c")).withColumn("x", lit("text")))


def test_uncommitted_append_is_not_visible(fleet, workspace):
    store = workspace.stores
    store.append(fleet(stored_rows=stored([0])).stored_rows)
    new_df = fleet(stored_rows=stored([60, None], first_id=2)).stored_rows
    with dying_after(ShardedTable, "append"):
        store.append(new_df)
    assert_same_rows(store.read().select("row_id"), [(1,)])
    assert_same_rows(store.coverage(), [(STREAM, 1, 0, T0, T0)])
    store.append(new_df)
    assert_same_rows(store.read().select("row_id"), [(1,), (2,), (3,)])
    assert_same_rows(store.coverage(), [(STREAM, 3, 1, T0, T0 + 60)])


def test_compaction_merges_files_and_drops_uncommitted_writes(spark, fleet, workspace):
    store = workspace.stores
    for row_id in range(2):
        store.append(fleet(stored_rows=stored([row_id], first_id=row_id)).stored_rows)
    with dying_after(ShardedTable, "append"):
        store.append(fleet(stored_rows=stored([9], first_id=9)).stored_rows)
    workspace.compact()
    (compacted_file,) = list_data_files(f"{store.path}/rows")
    assert spark.read.parquet(str(compacted_file)).count() == 2
    assert_same_rows(store.read().select("row_id"), [(0,), (1,)])


@pytest.mark.parametrize("large_write_rows, files", [(1000, 1), (10, 3)])
def test_only_small_writes_are_merged_into_one_file(
    spark, workspace, monkeypatch, large_write_rows, files
):
    monkeypatch.setattr(series_store, "LARGE_WRITE_ROWS", large_write_rows)
    df = spark.range(30, numPartitions=3).selectExpr(
        "'s' AS table_name", "double(id) AS time_s"
    )
    workspace.stores.append(df)
    assert len(list_data_files(f"{workspace.stores.path}/rows")) == files
    assert_same_rows(workspace.stores.read().select(*df.columns), df)


@pytest.mark.parametrize("streams, codec", [(1, "ZSTD"), (4, "SNAPPY")])
def test_large_write_of_small_files_uses_faster_codec(
    spark, workspace, monkeypatch, streams, codec
):
    monkeypatch.setattr(series_store, "LARGE_WRITE_ROWS", 1000)
    df = spark.range(2000).selectExpr(
        f"string(id % {streams}) table_name", "double(id) time_s"
    )
    workspace.stores.append(df)
    footers = [
        pq.read_metadata(path)
        for path in list_data_files(f"{workspace.stores.path}/rows")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {codec}


def test_micro_batch_append_is_idempotent(fleet, workspace):
    batch_df = fleet(stored_rows=stored([0])).stored_rows
    for batch_id in (BatchId("q", 0), BatchId("q", 0), BatchId("other", 0)):
        workspace.stores.append(batch_df, batch=batch_id)
    assert workspace.stores.read().count() == 2


def test_each_stream_has_its_own_partition_regardless_of_name(spark, fleet, workspace):
    names = [STREAM, "007", "", "../a=b", "é" * 300]
    workspace.load(
        stored_rows=fleet(stored_rows=[stored([0], n)[0] for n in names]).stored_rows
    )
    for name in names:
        partition_df = spark.read.parquet(workspace.stores.location(name))
        assert_same_rows(partition_df.select("table_name"), [(name,)])
    assert workspace.stores.location(STREAM).endswith(f"/stream={STREAM}")
    assert len(workspace.stores.read(partition_df).inputFiles()) == 1


def test_compaction_skips_already_compact_streams(fleet, workspace):
    store = workspace.stores
    store.append(
        fleet(stored_rows=stored([0]) + stored([0], OTHER_STREAM, 2)).stored_rows
    )
    store.append(fleet(stored_rows=stored([1], first_id=3)).stored_rows)
    unchanged_files = list_data_files(store.location(OTHER_STREAM))
    store.compact()
    compacted_files = list_data_files(f"{store.path}/rows")
    store.compact()
    assert (
        unchanged_files < compacted_files == list_data_files(f"{store.path}/rows")
        and len(compacted_files) == 2
    )


def test_read_after_pushes_down_watermark_filter(spark, fleet, workspace, capsys):
    input_rows = (
        stored([0, 60, 120, None])
        + stored([-9e6], OTHER_STREAM, 9)
        + stored([999], "third", 20)
    )
    workspace.load(stored_rows=fleet(stored_rows=input_rows).stored_rows)
    watermarks_df = spark.createDataFrame(
        [(STREAM, T0 + 60), (OTHER_STREAM, None)], ["table_name", "t"]
    )
    watermarks_df = watermarks_df.withColumn("mark_micros", sensor_micros("t"))
    assert_same_rows(
        workspace.stores.read_after(watermarks_df).select("row_id"), [(3,), (9,)]
    )
    workspace.stores.read_after(watermarks_df.dropna()).explain("formatted")
    assert "GreaterThanOrEqual(time_s,3.949776059E9)" in capsys.readouterr().out


def test_recorded_status_supersedes_future_dated_status(fleet, workspace):
    history = [
        status(5, status="pending", last_updated=at(10**7)),
        status(9, OTHER_STREAM),
    ]
    workspace.load(status_log=fleet(status_log=history).status_log)
    log = workspace.statuses
    log.record(
        log.current().filter("write_id = 5").withColumn("status", lit("failed")), NOW
    )
    expected = [(STREAM, "failed"), (OTHER_STREAM, "unknown")]
    assert_same_rows(log.current().select("table_name", "status"), expected)
    assert log.read().select("write_id").distinct().count() == 3


def test_current_statuses_are_read_without_scanning_history(
    fleet, workspace, monkeypatch
):
    monkeypatch.setattr(status_log, "PARTS_PER_SNAPSHOT", 2)
    log = workspace.statuses
    log.extend(fleet(status_log=[status(1), status(2, OTHER_STREAM)]).status_log)
    history_files = set(log.read().inputFiles())
    for state in ("pending", "success"):
        stream_status_df = log.current().filter(col("table_name") == STREAM)
        log.record(stream_status_df.withColumn("status", lit(state)), NOW)
    assert_same_rows(log.current().select("status"), [("success",), ("unknown",)])
    assert (
        history_files.isdisjoint(log.current().inputFiles()) and log.read().count() == 4
    )


def test_failed_write_preserves_previous_output(spark, workspace, rows):
    published = workspace.published
    published.save_documents("notes", rows((1, "a")))
    with pytest.raises(Exception, match="broken on purpose"):
        error_expr = raise_error("broken on purpose").cast("string")
        published.save_documents("notes", rows((2, "b")).withColumn("v", error_expr))
    assert read_json_documents(published.path("notes")) == [{"k": 1, "v": "a"}]
    assert published.save_documents("notes", rows()).isEmpty()


def test_versioned_record_loads_latest_version(spark, tmp_path):
    for version in range(12):
        filesystem.VersionedRecord(spark, str(tmp_path)).save({"n": version})
        assert filesystem.VersionedRecord(spark, str(tmp_path)).load() == {"n": version}


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/a"])
def test_rejects_output_names_that_escape_their_directory(workspace, rows, name):
    with pytest.raises(ValueError):
        workspace.published.save_table(name, rows())
