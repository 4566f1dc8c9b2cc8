"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import random
import re

import pytest

from moorline.llm import jaccard_join
from moorline.llm.jaccard_join import drop_near_duplicates, similarity_classes
from moorline.llm.words import WORD
from tests.comparing import assert_same_rows
from tests.failing import fail_each_task_once
from tests.llm.conftest import EDGE_CASE_TEXTS, prose, with_conflicting_columns


def cluster_by_brute_force(texts, width, percent):
    shingle_sets = []
    for text in texts:
        words = re.findall(WORD, (text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return [
        (n, len(shingle_sets[n]), component_ids[n], len(adjacency[n]))
        for n in range(len(shingle_sets))
    ]


def build_near_duplicate_corpus():
    """Build texts with edit chains, a near-duplicate cluster, a shared passage and threshold pairs."""
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One  TWO", "one\ttwo", "É", "é"]
    for seed in range(6):
        words = prose(seed, rng.choice([30, 80, 200])).split()
        for _ in range(12):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = ["edit"] * rng.randint(
                0, 2
            )
            texts += [" ".join(words)] * rng.randint(1, 2)
    base_words = prose(50, 100).split()
    texts += [" ".join(base_words[:n] + base_words[n + 1 :]) for n in range(60)]
    texts += [
        f"{prose(60, 100)} {prose(100 + n, rng.choice([10, 20]))}" for n in range(30)
    ]
    texts += [" ".join(map(str, range(length))) for length in (19, 20, 23, 24, 43, 54)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    texts += [prose(70, 20_000), prose(70, 19_000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, bundle_sets", [(4, 85, 256), (5, 80, 7), (2, 50, 20)]
)
def test_clusters_and_link_counts_match_brute_force(
    documents, width, percent, bundle_sets
):
    texts = build_near_duplicate_corpus()
    clusters_df = similarity_classes(documents(texts), width, percent, bundle_sets)
    assert_same_rows(clusters_df, cluster_by_brute_force(texts, width, percent))


def test_links_large_near_duplicate_cluster_without_generating_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_bundle_pairs = jaccard_join._bundle_pairs

    def spy_bundle_pairs(*args):
        pairs_df = original_bundle_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_bundle_pairs", spy_bundle_pairs)
    words_expr = "transform(sequence(0, 199), n -> if(n = id % 200, -1 - id, n))"
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    counts_df = similarity_classes(docs_df).groupBy("component_id", "n_links").count()
    assert_same_rows(counts_df, [(0, 4_999, 5_000)])
    assert pair_counts == [0]


def test_keeps_one_row_per_cluster_despite_task_retries(documents):
    texts = [prose(1), prose(1), prose(1) + " more", prose(2), None, None, prose(3)]
    docs_df = with_conflicting_columns(documents(texts, [4, 4, 9, 5, 6, 7, None])).drop(
        "with.dot"
    )
    deduplicated_df = drop_near_duplicates(fail_each_task_once(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, docs_df.filter("doc_id IN (4, 5, 6, 7)").distinct()
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(with_conflicting_columns(documents([]))).isEmpty()
