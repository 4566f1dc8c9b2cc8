"""Tests for text quality metrics, the label model and rule-based filtering."""

import random
import re
from collections import Counter

import pytest

from moorline.llm.quality_rules import (
    BAD,
    GOOD,
    RULES,
    LabelModel,
    Rule,
    apply_quality_rules,
)
from moorline.llm.words import WORD
from tests.comparing import assert_same_rows
from tests.llm.conftest import EDGE_CASE_TEXTS, junk, prose, with_conflicting_columns

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_metrics_match_reference_implementation(documents):
    half_repeated = " ".join(map(str, [*range(13), *range(100, 126), *range(13)]))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\r\n",
        half_repeated,
        prose(1, 40_000),
    ]
    texts += [*map(junk, range(4)), prose(2, 50), prose(2, 50)]
    ids = [None, *range(len(texts) - 2), len(texts) - 3]
    scored_df = apply_quality_rules(with_conflicting_columns(documents(texts, ids)))
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(scored_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_filters_low_quality_documents_despite_noisy_rule(documents):
    noisy_rule = Rule("coin", "doc_id % 2 = 0", "doc_id % 2 = 1")
    docs_df = documents([*map(prose, range(80)), *map(junk, range(20))])
    scored_df = apply_quality_rules(docs_df, [*RULES, noisy_rule])
    assert_same_rows(
        scored_df.select("doc_id", "kept"), [(n, n < 80) for n in range(100)]
    )


def test_keeps_all_documents_in_clean_corpus(documents):
    assert (
        apply_quality_rules(documents(map(prose, range(40)))).filter("kept").count()
        == 40
    )


def test_empty_input_returns_no_rows(documents):
    assert apply_quality_rules(documents([])).isEmpty()


def test_label_model_estimates_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)
    assert model.posterior((GOOD, 0, 0, BAD, BAD)) > 0.5
