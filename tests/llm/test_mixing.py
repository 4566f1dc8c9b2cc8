"""Tests for per-source targets and systematic sampling in source mixing."""

import random
from collections import Counter

import pytest

from moorline.llm.mixing import mix_sources, plan_mix
from tests.comparing import assert_same_rows
from tests.llm.conftest import with_conflicting_columns


def test_each_source_is_within_one_document_of_target(documents):
    rng = random.Random(2)
    # Sorted by code point, these sources get weights 5, 2, 1, 5 and 2.
    doc_counts = {"Z": 5, "a": 600, "blank": 3, "é": 200, None: 150}
    sources = list(Counter(doc_counts).elements())
    sizes = [
        0 if source == "blank" else rng.choice([1, 1, 7, 20, 90]) for source in sources
    ]
    docs_df = documents(["w\n" * size or None for size in sizes], sources=sources)
    plan_rows = plan_mix(with_conflicting_columns(docs_df), (5, 2, 1)).collect()

    source_sizes = {
        name: sum(n for n, source in zip(sizes, sources) if source == name)
        for name in doc_counts
    }
    unit_budget = (sum(sizes) - 3 * source_sizes["Z"]) / 9
    targets = {
        "Z": 3 * source_sizes["Z"],
        "a": 2 * unit_budget,
        "blank": 0,
        "é": 5 * unit_budget,
        None: 2 * unit_budget,
    }
    assert sorted((row.doc_id, row.size) for row in plan_rows) == list(enumerate(sizes))
    for name, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == name]
        assert abs(sum(row.taken for row in source_rows) - target) < 90
        for row in source_rows:
            assert (row.source_size, row.target) == (
                source_sizes[name],
                pytest.approx(target),
            )
            assert (
                abs(row.copies - target / max(source_sizes[name], 1)) < 1
                and row.copies <= 3
            )
    assert_same_rows(plan_mix(docs_df.repartition(7), (5, 2, 1)), plan_rows)


def test_emits_one_row_per_sampled_copy(documents):
    texts = ["w " * 30_000, "a b", "a b", "c", "d"]
    sources = ["long", None, None, "other", None]
    docs_df = with_conflicting_columns(documents(texts, [1, 2, 2, 3, None], sources))
    mixed_df = mix_sources(docs_df, {"long": 1, None: 1}, budget=9, most_epochs=2)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df, 2 * list(set(docs_df.filter("doc_id < 3").collect())))


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(documents, capsys):
    mixed_df = mix_sources(documents([]), (1,))
    mixed_df.explain()
    assert mixed_df.isEmpty() and "Python" not in capsys.readouterr().out
