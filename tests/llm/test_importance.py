"""Tests for importance resampling as a quality classifier and as a sampler."""

import math

import pytest

from moorline.llm.importance import (
    classify_quality,
    drop_low_quality,
    importance_resample,
)
from moorline.llm.queries import read_table
from tests.comparing import assert_same_rows
from tests.llm.conftest import junk, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_on_sample_data(spark, sample_folder):
    docs_df, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    predictions_df = classify_quality(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = predictions_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    assert held_out_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95


def test_drops_low_quality_documents_and_leaves_others_unchanged(spark, documents):
    good_texts = [*map(prose, range(58)), *[prose(0, 30_000)] * 2]
    bad_texts = [*map(junk, range(17)), None]
    docs_df = with_conflicting_columns(
        documents([*good_texts, *bad_texts, "", " "], [*range(59), 58, *range(60, 80)])
    )
    labels = [(n, int(n < 60)) for n in range(0, 80, 2)] + [(1, None)]
    filtered_df = drop_low_quality(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("doc_id < 60"))


def test_small_sample_is_proportional_to_weights(spark, documents):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    resampled_df = importance_resample(
        docs_df, documents(["a"] * 28 + ["b"] * 8), share=0.05
    )
    low_weight, high_weight = (
        resampled_df.filter("kept")
        .groupBy("log_weight")
        .count()
        .sort("log_weight")
        .collect()
    )
    assert math.exp(high_weight.log_weight - low_weight.log_weight) == pytest.approx(3)
    assert high_weight["count"] + low_weight["count"] == 2_000
    assert high_weight["count"] / low_weight["count"] == pytest.approx(3, rel=0.15)


def test_keeps_all_non_null_texts_without_labels(spark, documents):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    predictions_df = classify_quality(
        documents(["a b", None, "c"], [1, 2, None]), empty_labels_df
    )
    assert_same_rows(
        predictions_df.select("doc_id", "kept"), [(1, True), (2, False), (None, True)]
    )
    assert classify_quality(documents([]), empty_labels_df).isEmpty()


def test_keeps_all_rows_of_high_quality_input(spark, documents):
    labels_df = spark.createDataFrame(
        [(n, int(n < 60)) for n in range(0, 80, 2)], LABEL_SCHEMA
    )
    docs_df = documents(map(prose, range(60)))
    assert_same_rows(drop_low_quality(docs_df, labels_df), docs_df)


@pytest.mark.parametrize(
    "group, stays",
    [
        ([prose(100)] * 40, True),
        ([f"{prose(100)} {prose(n, 10)}" for n in range(200, 240)], True),
        ([*map(junk, range(100, 140))], False),
    ],
    ids=["copies", "near copies", "junk"],
)
def test_classifies_large_unlabelled_group_by_text(spark, documents, group, stays):
    labels_df = spark.createDataFrame(
        [(n, int(n < 60)) for n in range(80) if n % 3], LABEL_SCHEMA
    )
    docs_df = documents([*map(prose, range(60)), *map(junk, range(60, 80)), *group])
    expected_df = docs_df.filter(f"doc_id < 60 OR (doc_id >= 80 AND {stays})")
    assert_same_rows(drop_low_quality(docs_df, labels_df), expected_df)
