"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import re
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moorline.llm.batches import (
    Batches,
    to_list_array,
    flatten_lists,
    map_text_batches,
    lengths_to_offsets,
    parent_indices,
)
from moorline.llm.words import dictionary_encode_parts, to_utf8_buffers

ID_TYPE = np.dtype("<u4")
_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_ENTRY = 120
_PARTS_PER_TEXT = 200
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]


def token_pieces(
    docs: DataFrame,
    max_length: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``max_length`` tokens.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is tokenized in full and terminated with ``eos_id``. Only documents longer than
    ``max_length`` are split; the first piece may be shorter and the rest are full length.
    ``tokenizer_file`` is a ``tokenizers`` library file that is broadcast to the executors. It
    defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``.

    Null or empty text yields only ``eos_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored, and empty input yields no rows.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            ids, lengths = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id)
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, lengths + 1, max_length
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_text_batches(texts, tokenize_batches, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = parent_indices(piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    ends = doc_lengths[doc_indices] - max_length * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    starts = np.maximum(ends - max_length, 0)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word where doing so gives identical output.

    A byte-level tokenizer never merges across the boundary between a visible character and a space
    or line feed, so the parts between these boundaries can be encoded independently. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_before_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_words:
            return self._ask(texts.to_pylist())
        content, offsets = to_utf8_buffers(texts)
        is_boundary = _is_word_end(content)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts, codes = dictionary_encode_parts(content, boundaries)
        encoded = self._remembered(parts)
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        ids = flatten_lists(
            to_list_array(np.frombuffer(b"".join(encoded), ID_TYPE), lengths).take(
                codes
            )
        )
        return ids, np.diff(
            lengths_to_offsets(lengths[codes])[np.searchsorted(boundaries, offsets)]
        )

    def _remembered(self, parts: list[bytes]) -> list[bytes]:
        cached = list(map(self._known.get, parts))
        misses = [part for part, ids in zip(parts, cached) if ids is None]
        encoded = self._ask_together(misses)
        if self._known_bytes < _MAX_CACHE_BYTES:
            self._known.update(zip(misses, encoded))
            self._known_bytes += _BYTES_PER_ENTRY * len(misses) + sum(
                map(len, misses + encoded)
            )
        encoded_iter = iter(encoded)
        return [ids or next(encoded_iter) for ids in cached]

    def _ask_together(self, parts: list[bytes]) -> list[bytes]:
        """Encode the parts as a few concatenated texts, then split the ids by byte offset."""
        joined = b"".join(parts)
        offsets = lengths_to_offsets(list(map(len, parts)))
        is_split = ~_is_word_end(np.frombuffer(joined, np.uint8))[offsets]
        is_split[::_PARTS_PER_TEXT] = True
        ids, _ = self._ask(
            [joined[start:end].decode() for start, end in pairwise(offsets[is_split])]
        )
        id_offsets = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize
        )
        id_bytes = ids.tobytes()
        return [id_bytes[start:end] for start, end in pairwise(id_offsets.tolist())]

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, np.array(list(map(len, encodings)), np.int64)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's single-threaded encoder, whose cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and set(ByteLevel.alphabet()).issubset(dict(definition["model"]["vocab"]))
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )


def _is_word_end(content: np.ndarray) -> np.ndarray:
    """Flag each offset (end inclusive) where a space or line feed follows a visible character."""
    positions = np.flatnonzero((content[2:] == 0x20) | (content[2:] == 0x0A)) + 2
    prev_byte = content[positions - 1]
    prev_two_bytes = content[positions - 2].astype(np.uint16) << 8 | prev_byte
    is_end = np.zeros(len(content) + 1, bool)
    is_end[positions] = (prev_byte > 0x20) & ~np.isin(prev_two_bytes, _MULTIBYTE_SPACES)
    return is_end
