"""Tests for the properties that let jobs scale to large and skewed datasets."""

import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from moorline import queries, scratch
from moorline.operators import cleaning, ordering
from moorline.operators.lookups import (
    BROADCAST_BYTES_OPTION,
    broadcast_if_small,
    join_lookup,
)
from moorline.operators.ordering import (
    along,
    next_non_null,
    position,
    previous_non_null,
    running_max,
)
from moorline.session import session_options
from tests.builders import STREAM, landed_rows, store
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _build_skewed_rows():
    rng = random.Random(5)
    keys = ["hot"] * 400 + [None] * 60 + [f"small{n}" for n in range(40)] * 2
    # The long run of nulls spans several slices.
    return [
        (
            key,
            rng.randrange(5) / 2,
            n,
            None if 100 < n < 300 else rng.choice([None, n % 17]),
        )
        for n, key in enumerate(keys)
    ]


def _compute_expected_scan(rows):
    for key in {row[0] for row in rows}:
        series = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[1:3]
        )
        values = [row[3] for row in series]
        running_maxima = accumulate(
            values, lambda acc, x: max({acc, x} - {None}, default=None)
        )
        for index, (row, max_value) in enumerate(zip(series, running_maxima)):
            previous_value = next(
                (v for v in reversed(values[:index]) if v is not None), None
            )
            next_value = next((v for v in values[index + 1 :] if v is not None), None)
            yield (*row, index + 1, previous_value, next_value, max_value)


@pytest.mark.parametrize("slice_rows", ["8", "40", "1000000"])
def test_ordered_scans_are_independent_of_slice_size(spark, slice_rows):
    rows = _build_skewed_rows()
    with session_options(spark, {ordering.SLICE_ROWS_OPTION: slice_rows}):
        actual_df = along(
            spark.createDataFrame(rows, "key string, time double, id int, value int"),
            ["key"],
            ["time", "id"],
            place=position(),
            before=previous_non_null("value"),
            after=next_non_null("value"),
            most=running_max("value"),
        )
    assert_same_rows(actual_df, _compute_expected_scan(rows))


def with_slices(df, keys, order_by, slice_rows):
    boundaries = ordering._sample_slice_boundaries(df, keys, order_by, slice_rows)
    return ordering._assign_slice_ids(df, keys, order_by, boundaries)


def test_hot_key_is_sliced_evenly_with_identical_timestamps(spark):
    df = spark.range(200_000).selectExpr("'hot' AS key", "0.0D AS time", "id")
    sliced_df = with_slices(df, ["key"], ["time", "id"], 4_000)
    assert sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 12_000


def test_slice_size_grows_to_respect_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_SAMPLES", 400)
    sliced_df = with_slices(
        spark.range(50_000).withColumn("k", lit(1)), ["k"], ["id"], 8
    )
    assert 5 < sliced_df.select("_slice").distinct().count() <= 51


def test_skew_join_optimization_applies_between_aggregations(
    spark, as_if_large, plan_of
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    options = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_options(spark, options):
        lookup_df = df.groupBy("key").agg(F.max("id").alias("last"))
        result_df = (
            join_lookup(df, lookup_df, ["key"])
            .groupBy("key")
            .agg(expr("sum(last - id)"))
        )
        result_df.collect()
        assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(
    "width, join", [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_broadcast_depends_on_in_memory_size(spark, plan_of, width, join):
    lookup_df = scratch.materialize(
        spark.range(100).withColumn("text", lit("x" * width))
    )
    with session_options(spark, {BROADCAST_BYTES_OPTION: "10000"}):
        assert join in plan_of(
            join_lookup(spark.range(10), broadcast_if_small(lookup_df), ["id"])
        )


@pytest.mark.parametrize("named_files", [0, 10])
def test_removes_duplicates_regardless_of_affected_file_count(
    fleet, monkeypatch, named_files
):
    monkeypatch.setattr(cleaning, "MAX_NAMED_FILES", named_files)
    unique = landed_rows(1, range(130))
    duplicated = landed_rows(2, range(3))
    deduplicated_df = cleaning.deduplicate_rows(
        fleet(observations=unique + duplicated + duplicated[1:]).observations
    )
    assert Counter(row.file_id for row in deduplicated_df.collect()) == {1: 130, 2: 3}


def test_cleaning_avoids_shuffle_without_duplicates(fleet, plan_of):
    df = fleet(observations=landed_rows(1, range(130))).observations
    assert "Exchange" not in plan_of(cleaning.clean_observations(df))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder, plan_of):
    plan = plan_of(queries.catalog()["data_gaps"](spark, sample_folder))
    assert "ReadSchema: struct<table_name:string,time_s:double>" in plan
    assert "GreaterThanOrEqual(time_s,0.0)" in plan


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:/shared"
