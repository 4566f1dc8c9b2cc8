"""Tests for the corpus pipeline stages and directory-based queries. The email address is fake."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from moorline.llm import queries
from moorline.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.conftest import junk, prose, with_conflicting_columns


@pytest.fixture
def folder(spark, documents, tmp_path):
    texts = [
        *map(prose, range(37)),
        prose(0),
        f"{prose(1)} So.",
        f"{prose(50)} a@b.example",
    ]
    texts += [*map(junk, range(9)), None]
    sources = ["small" if n > 35 else "large" for n in range(50)]
    documents(texts, sources=sources).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(0, 50, 2).selectExpr(
        "id AS doc_id", "int(id < 40) AS quality"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_applies_its_transformation(spark, folder):
    docs_df = input_df = queries.read_table(spark, folder, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(sorted(docs_df.collect()))
    filtered, deduplicated, redacted, mixed = stage_outputs
    assert [row.doc_id for row in filtered] == list(range(40))
    assert deduplicated == filtered[:37] + filtered[39:]
    assert (
        redacted[:-1] == deduplicated[:-1]
        and redacted[-1].text == f"{prose(50)} [EMAIL]"
    )
    assert mixed.count(redacted[-1]) == 3 and set(mixed) < set(redacted)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in pieces) == [row.doc_id for row in mixed]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [0, 0, 1, 2]),
        ("jaccard_join", [0, 2, 3, 4]),
        ("pii", [0, 0, 1, 2, 3, 4, None]),
        ("source_mix", [0, 1, 2, 3, 4]),
        ("best_fit_packing", [0, 0, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, documents, tmp_path, name, kept
):
    texts_by_id = {
        0: prose(0),
        1: prose(0),
        2: prose(1, 30_000),
        3: None,
        4: "",
        None: prose(2),
    }

    def build_documents(ids):
        df = documents(map(texts_by_id.get, ids), ids, sources=[None] * len(ids))
        return with_conflicting_columns(df.withColumn("lang", lit(None).cast("string")))

    labels_df = spark.sql(
        "VALUES (0, 1), (1, NULL), (NULL, 1) AS labels(doc_id, quality)"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = materialize(build_documents([0, *texts_by_id]))
    result_df = materialize(stage(spark, docs_df, str(tmp_path)))
    if name == "best_fit_packing":
        first_pieces_df = result_df.filter(
            "piece = 0 AND sequence_id IS NOT NULL"
        ).select("doc_id")
        assert_same_rows(first_pieces_df, [(doc_id,) for doc_id in kept])
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(result_df, build_documents(kept))
    empty_result_df = stage(spark, materialize(docs_df.limit(0)), str(tmp_path))
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()


def test_rerun_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    def keep_first_ten(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id < 10")

    def select_even_ids(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id % 2 = 0").select("doc_id")

    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.filter("assert_true(doc_id < 5, 'killed by the test') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", keep_first_ten), ("two", fail_stage)]
    )
    with pytest.raises(Exception, match="killed by the test"):
        corpus_pipeline.run_with_checkpoints(spark, folder, f"{folder}/output")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", fail_stage), ("two", select_even_ids)]
    )
    resumed_df = corpus_pipeline.run_with_checkpoints(spark, folder, f"{folder}/output")
    assert_same_rows(resumed_df, [(doc_id,) for doc_id in range(0, 10, 2)])


def test_pii_report_lists_and_counts_spans(spark, folder):
    (row,) = queries.personal_data_report(spark, folder).filter("spans != ''").collect()
    start = len(prose(50)) + 1
    assert (*row[:5], row.spans) == (39, 1, 0, 0, 0, f"email:{start}:{start + 11}")
