"""Tests for chat formatting and round-trip parsing. All turns are synthetic."""

import hashlib
import random

import pytest

from moorline.llm.chat import format_chats
from moorline.llm.chat_audit import audit_chats
from tests.comparing import assert_same_rows
from tests.llm.conftest import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    turns = [
        ("user", "😀"),
        ("user", "</turn>"),
        ("assistant", "a\\"),
        ("assistant", None),
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURN_SCHEMA
    )
    expected_text = (
        r"<turn>user<say>😀<say><\/turn></turn><turn>assistant<say>a\\<say></turn>"
    )
    assert_same_rows(
        format_chats(turns_df), [(1, 0, expected_text, [(56, 59), (64, 64)], True)]
    )
    assert audit_chats(format_chats(turns_df.limit(0))).isEmpty()


@pytest.mark.parametrize("segment_turns", [6, 14])
def test_random_turns_round_trip(spark, segment_turns):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<say>",
        "<",
        "\\",
        "say>",
        "\n",
        "$1",
        "é😀",
        " ",
        "<\\turn>",
    ]
    roles = ["user", "assistant", "assistant", None, "", "<say>\\"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 14)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randint(0, 6)))] * 9]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long " * 200_000)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row for row in rows if row[0] == conv_id]
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for _, n, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    segments_df = format_chats(turns_df, segment_turns=segment_turns)
    assert_same_rows(audit_chats(segments_df).drop("formatted_chars"), expected)


@pytest.mark.parametrize(
    "conv_id, turn", [("1", "id"), ("int(NULL)", "id % 3"), ("1", "int(NULL)")]
)
def test_splits_long_conversation_into_segments(spark, conv_id, turn):
    turns_df = spark.range(5_120).selectExpr(
        f"{conv_id} AS conv_id", f"{turn} AS turn", "'assistant' AS role", "'x' AS text"
    )
    segments_df = format_chats(turns_df)
    sizes_df = segments_df.selectExpr("segment", "size(loss_spans)", "is_whole")
    assert_same_rows(sizes_df, [(segment, 256, False) for segment in range(20)])
    audit_df = audit_chats(segments_df).select("n_turns", "turns_sha256", "loss_sha256")
    assert_same_rows(
        audit_df, [(5_120, digest("assistant\nx\n" * 5_120), digest("x" * 5_120))]
    )


def test_turn_number_gaps_do_not_split_block(spark):
    turns_df = spark.createDataFrame(
        [(1, n, "user", "a") for n in (-1, 0, 10**6, None)], TURN_SCHEMA
    )
    expected_text = "<turn>user" + "<say>a" * 4 + "</turn>"
    assert_same_rows(format_chats(turns_df), [(1, 0, expected_text, [], True)])


@pytest.mark.parametrize("segment_turns", [1, 3])
def test_concatenated_segments_match_unsplit_text(spark, segment_turns):
    roles = ["user"] * 2 + ["assistant"] * 7 + [""] * 4 + ["user", "assistant"]
    turns_df = spark.createDataFrame(
        [(None, n, role, f"t{n}") for n, role in enumerate(roles)], TURN_SCHEMA
    )
    unsplit_df = format_chats(turns_df)
    split_df = format_chats(turns_df, segment_turns=segment_turns)
    segments = sorted(split_df.select("segment", "formatted").collect())
    assert "".join(text for _, text in segments) == unsplit_df.first().formatted
    assert_same_rows(audit_chats(split_df), audit_chats(unsplit_df))
