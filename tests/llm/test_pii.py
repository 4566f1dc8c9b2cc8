"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from moorline.llm.pii import (
    default_tagger,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from moorline.llm.pii_examples import generate_examples
from moorline.llm.pii_patterns import find_pattern_spans
from moorline.llm.pii_tagger import Tagger
from moorline.llm.skip_chain import Graph, SkipChain
from tests.comparing import assert_same_rows
from tests.llm.conftest import EDGE_CASE_TEXTS, junk, prose, with_conflicting_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def extract_entities(*texts):
    predictions = default_tagger().tag(pa.array(texts))
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, predictions)
    ]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [*"@.+-_ (é0", "a@b.c", "1.", "255.", "256.", "007"]
    fragments += ["4111 1111", "1111-1111", "+1 555"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        expected = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if passes(kind, match[0])
        ]
        assert find_pattern_spans(text) == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)
    assert find_pattern_spans("1" * 300_000 + "@ +.") == []


def test_context_cue_propagates_to_similar_mentions_within_document():
    text_without_cue = (
        "Later Nuñez flew to Lisbon, and we thanked NUNEZ. It was Nuñez's idea."
    )
    names = [("name", name) for name in ("Nuñez", "NUNEZ", "Nuñez's", "Amara Nuñez")]
    assert extract_entities(
        f"{text_without_cue} {prose(0, 500)} We met Dr. Amara Nuñez.", text_without_cue
    ) == [names, []]
    assert extract_entities("Frau Ito kam. " + "Dann ging Ito heim. " * 300) == [
        [("name", "Ito")] * 301
    ]


def test_tags_addresses_and_ids_only_in_context():
    text = "They live at 12 Maple Street. Order Y7654321 needs passport number X1234567 by 2019."
    assert extract_entities(text) == [
        [("address", "12 Maple Street"), ("id", "X1234567")]
    ]


def test_tags_held_out_examples_and_ignores_text_without_pii():
    texts, ground_truth = zip(*generate_examples(200, seed=99))
    predictions = default_tagger().tag(pa.array(texts))
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(predictions, ground_truth)
    )
    assert true_positives > 0.95 * max(
        sum(map(len, predictions)), sum(map(len, ground_truth))
    )
    assert not any(extract_entities(*map(prose, range(200)), *map(junk, range(40))))


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(3, 6)).astype("f4")
    transitions = rng.normal(size=(3, 3)).astype("f4") / 2
    weights[0, 0] = -9
    skip_weights = np.eye(3, dtype="f4")
    nodes = np.arange(6)
    graph = Graph(nodes[None].astype("u8"), nodes[:-1], np.array([7, 1, 2, 7, 3, 7]))
    exact = np.zeros((3, 6))
    for labels in map(np.array, itertools.product(range(3), repeat=6)):
        skip_score = skip_weights[labels[[0, 3]], labels[[3, 5]]].sum()
        score = (
            weights[labels, nodes].sum()
            + transitions[labels[:-1], labels[1:]].sum()
            + skip_score
        )
        exact[labels, nodes] += np.exp(score)
    crf = SkipChain(pa.array(nodes, pa.uint64()), weights, transitions, skip_weights)
    assert crf.marginals(graph) == pytest.approx(exact / exact.sum(axis=0), abs=0.02)


def test_returns_code_point_spans_for_every_row(documents):
    long_text = prose(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *["😀 Mr. Ito, 10.0.0.1 é a@b.example"] * 2,
        f"{long_text} +1 (555) 010-0199",
    ]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 8, 8, 9]
    spans = [[]] * len(EDGE_CASE_TEXTS) + [
        [("email", 22, 33), ("ip", 11, 19), ("name", 6, 9)]
    ] * 2
    spans.append([("phone", len(long_text) + 1, len(texts[-1]))])
    assert_same_rows(
        find_personal_data(with_conflicting_columns(documents(texts, ids))),
        zip(ids, spans),
    )
    assert find_personal_data(documents([])).isEmpty()


def test_redaction_changes_only_pii_spans(documents):
    text = "Dear Ann Lee, pay 4111 1111 1111 1111 via x@1.2.3.4 as Lee did."
    docs_df = with_conflicting_columns(documents([*EDGE_CASE_TEXTS, prose(1), text]))
    redacted_text = "Dear [NAME], pay [CARD] via [EMAIL] as [NAME] did."
    assert redact_personal_data(docs_df).dtypes == docs_df.dtypes
    expected_df = with_conflicting_columns(
        documents([*EDGE_CASE_TEXTS, prose(1), redacted_text])
    )
    assert_same_rows(redact_personal_data(docs_df), expected_df)


def test_tagger_learns_new_entity_types_from_annotated_rows(spark):
    rows = [
        (f"see badge B{n:03d} in room R{n:03d}", [("badge", 10, 14)]) for n in range(60)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    tagger = fit_tagger(
        spark.createDataFrame([*rows, (None, None)], schema), most_examples=50
    )
    assert tagger.tag(pa.array(["see badge X999 in room Y999"])) == [
        [("badge", 10, 14)]
    ]


@pytest.mark.parametrize(
    "text, names",
    [
        ("We met Dr. Okafor today. Later on okafor went home.", ["Okafor", "okafor"]),
        (
            "We met Dr. Okafor today." + " Then okafor went home." * 50,
            ["Okafor"] + ["okafor"] * 50,
        ),
        ("We met Mr. al-Hassan today.", ["al-Hassan"]),
        ("hello, my name is amara and this was written by hand", ["amara"]),
        ("We met Dr. 田中 in 東京, and later 田中 went home.", ["田中", "田中"]),
        ("It was signed by محمد حسن today. ذهب إلى السوق", ["محمد حسن"]),
    ],
    ids=["lower case", "often", "particle", "after a cue", "Japanese", "Arabic"],
)
def test_detects_names_without_leading_capital(text, names):
    assert extract_entities(text) == [[("name", name) for name in names]]


def test_tagger_learns_lowercase_entities():
    texts = [
        f"ask user {word} about it"
        for word in map("".join, itertools.permutations("abcd"))
    ]
    tagger = Tagger.fit(texts, [[("login", 9, 13)]] * len(texts))
    assert tagger.tag(pa.array(["ask user wxyz about it"])) == [[("login", 9, 13)]]
