"""Check queries on the sample tables against reference SQL or results derived from the input."""

import html
import re

import duckdb
import pytest

from moorline.llm import queries, statements
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.archived_pages, statements.ARCHIVED_PAGES, "pages"),
        (queries.nearest_vectors, statements.NEAREST_VECTORS, "embeddings"),
        (
            queries.near_duplicate_classes,
            statements.NEAR_DUPLICATE_CLASSES,
            "documents",
        ),
    ],
    ids=["pages", "embeddings", "documents"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement, table):
    with duckdb.connect() as connection:
        connection.register(
            table, queries.read_table(spark, sample_folder, table).toArrow()
        )
        expected = connection.sql(statement)
        actual_df = query(spark, sample_folder)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<.*?>", " ", article_html)).split())

    pages = queries.read_table(spark, sample_folder, "pages").collect()
    actual_df = queries.page_texts(spark, sample_folder).select("page_id", "text")
    assert_same_rows(
        actual_df, [(page.page_id, extract_article_text(page.html)) for page in pages]
    )


def test_quality_rules_agree_with_held_out_labels(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    scored_df = queries.rule_verdicts(spark, sample_folder).filter("n_words >= 50")
    accuracy_df = scored_df.join(labels_df, "doc_id").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.98
