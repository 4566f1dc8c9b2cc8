"""Tests for the DataFrame utilities shared across operators."""

import random
from itertools import pairwise

from pyspark.sql.functions import col

from moorline.llm.tables import (
    connected_components,
    kth_largest,
    with_exclusive_prefix_sum,
)
from tests.comparing import assert_same_rows


def test_kth_largest_is_exact_with_ties(spark):
    df = spark.range(60_000).selectExpr("double(if(id % 3 = 0, 30000, id)) AS value")
    values = sorted((30_000 if n % 3 == 0 else n for n in range(60_000)), reverse=True)
    for k in (1, 12_345, 30_000, 60_000):
        assert kth_largest(df, "value", k) == values[k - 1]


def test_prefix_sum_spans_range_partitions_of_skewed_key(spark):
    df = spark.range(3_000).selectExpr("if(id < 2990, null, 'rare') AS key", "id")
    actual_df = with_exclusive_prefix_sum(
        df, col("key"), [col("id")], col("id"), "before"
    )
    expected = [(n, sum(range(0 if n < 2990 else 2990, n))) for n in range(3_000)]
    assert_same_rows(actual_df.select("id", "before"), expected)


def test_shuffled_path_and_star_graph_each_form_one_component(spark):
    path = random.Random(1).sample(range(-5, 35), 40)
    edges = [*pairwise(path), *[(200, n) for n in range(100, 130)], (500, 500)]
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(n, -5) for n in range(-4, 35)] + [
        (n, 100) for n in [*range(101, 130), 200]
    ]
    assert_same_rows(actual_df, expected)
