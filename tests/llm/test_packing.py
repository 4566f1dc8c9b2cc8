"""Tests for tokenization, chunking and sequence packing."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from moorline.llm.packing import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
    pack_pieces,
    assemble_sequences,
)
from moorline.llm.tokenizing import ID_TYPE, CachingEncoder, token_pieces
from tests.comparing import assert_same_rows
from tests.llm.conftest import EDGE_CASE_TEXTS, prose, with_conflicting_columns


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def min_bins_by_brute_force(lengths, capacity):
    """Return the optimal bin count using dynamic programming over subsets.

    For each subset, minimize the number of bins and then the load of the last bin.
    """
    best = [(1, 0)]
    for mask in range(1, 1 << len(lengths)):
        transitions = [
            (*best[mask ^ 1 << i], n) for i, n in enumerate(lengths) if mask >> i & 1
        ]
        candidates = [
            (bins, load + n) if load + n <= capacity else (bins + 1, n)
            for bins, load, n in transitions
        ]
        best.append(min(candidates))
    return best[-1][0]


def test_bin_completion_finds_optimum_where_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        lengths = [
            rng.randint(*rng.choice([(8, 30), (15, 25), (1, 60)])) for _ in range(10)
        ]
        bins = pack_by_bin_completion(lengths, 60, 10**6)
        min_bins = min_bins_by_brute_force(lengths, 60)
        assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 60
        assert bin_count_lower_bound(lengths, 60) <= len(bins) == min_bins
        num_improved += len(best_fit_decreasing(lengths, 60)) > min_bins
    assert num_improved >= 5


@pytest.mark.parametrize("steps", [0, 50, 60_000])
def test_bin_completion_packs_all_items_when_step_limit_is_reached(steps):
    rng = random.Random(1)
    lengths = [rng.randint(300, 900) for _ in range(3_000)]
    bins = pack_by_bin_completion(lengths, 2048, steps)
    assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048)) - 10 * (steps > 50)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer_ids(name):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u2003\u3000'.à1😀",
        "  ",
        " ",
        "s",
        "the",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(read_tokenizer_definition(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_000)
        ]
        token_ids, lengths = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(token_ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(documents):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, prose(0, 5_000)]
    texts += [prose(n, 10) for n in range(40)]
    packed_df = pack_pieces(
        token_pieces(with_conflicting_columns(documents(texts)), 64),
        64,
        shard_pieces=100,
    )
    pieces = sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }

    tokens_by_doc = defaultdict(list)
    for row in pieces:
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, tokens_by_doc.values()))


def test_packs_duplicate_pieces_and_keeps_invalid_lengths_unassigned(spark):
    rows = [(None, 5)] * 4 + [(1, None), (2, 0), (3, 11)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, n long")
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).withColumn("length", pieces_df.n), 10
    )
    expected = [(None, n // 2, n % 2 * 5) for n in range(4)] + [
        (n, None, None) for n in (1, 2, 3)
    ]
    assert_same_rows(packed_df.select("doc_id", "sequence_id", "offset"), expected)


def test_empty_input_returns_no_rows(documents):
    assert pack_pieces(token_pieces(documents([]))).isEmpty()
