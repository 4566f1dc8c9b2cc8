"""Tag context-dependent PII, such as names, with a skip-chain conditional random field (CRF).

Every word and number is a node, regardless of case or script. Punctuation is used as a feature of
neighbouring nodes. Skip edges connect mentions of the same word within a document, ignoring case,
accents and possessives, so "Dr. Okafor" in the first line also tags a bare "okafor" in the last.

Lowercase words have separate weights and no chain edges, which stops a name's label from spreading
through the rest of the sentence. They are tagged from other mentions or from surrounding words;
they are too common for word shape alone to be useful evidence.
"""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from moorline.llm.batches import lengths_to_offsets
from moorline.llm.pii_patterns import Span
from moorline.llm.skip_chain import Graph, SkipChain
from moorline.llm.words import chain, split_words_and_punctuation, to_utf8_buffers

_WORD, _SHAPE = range(2)
# Each template combines the words or shapes of the tokens at the given offsets from a node.
_FEATURE_TEMPLATES = (
    ((_WORD, 0),),
    ((_SHAPE, 0),),
    ((_SHAPE, -1), (_SHAPE, 0)),
    ((_SHAPE, 0), (_SHAPE, 1)),
    ((_WORD, -1),),
    ((_WORD, -1), (_SHAPE, -1), (_SHAPE, 0)),
    ((_WORD, -2), (_WORD, -1)),
    ((_WORD, -3), (_WORD, -2), (_WORD, -1)),
    ((_WORD, -2), (_SHAPE, -2), (_SHAPE, -1)),
    ((_WORD, 1),),
    ((_SHAPE, 0), (_WORD, 1), (_SHAPE, 1)),
    ((_SHAPE, 1), (_WORD, 2), (_SHAPE, 2)),
)
_CONTEXT_WINDOW = 3
_LOWERCASE_SHAPE_HASH = np.frombuffer(xxhash.xxh3_64_digest(b"lower"), np.uint64)[0]


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF and its entity kinds. Label ``i + 1`` corresponds to ``kinds[i]``."""

    kinds: tuple[str, ...]
    field: SkipChain

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> "Tagger":
        """Train a tagger on texts annotated with all of their entity spans."""
        kinds = tuple(sorted({kind for doc_spans in spans for kind, _, _ in doc_spans}))
        nodes = _Nodes(pa.array(texts, pa.large_string()))
        starts = nodes.code_points(nodes.starts)
        labels = np.zeros(len(nodes.starts), np.int64)
        for doc_start, doc_spans in zip(
            lengths_to_offsets([len(text) for text in texts]), spans
        ):
            for kind, start, end in doc_spans:
                start_node, end_node = np.searchsorted(
                    starts, [doc_start + start, doc_start + end]
                )
                labels[start_node:end_node] = 1 + kinds.index(kind)
        return cls(kinds, SkipChain.fit(nodes.graph, labels, 1 + len(kinds)))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's entity spans in order, merging adjacent tokens with the same label."""
        nodes = _Nodes(texts)
        labels = self.field.labels(nodes.graph)
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        if not labels.any():
            return spans
        left = nodes.before_next
        right = nodes.before_next + 1
        is_start, is_end = labels > 0, labels > 0
        is_start[right[labels[left] == labels[right]]] = False
        is_end[left[labels[left] == labels[right]]] = False
        doc_indices = nodes.owners[is_start]
        offsets = np.array(
            [nodes.borders[doc_indices], nodes.starts[is_start], nodes.ends[is_end]]
        )
        for doc_index, label, (doc_start, start, end) in zip(
            doc_indices, labels[is_start], nodes.code_points(offsets).T.tolist()
        ):
            spans[doc_index].append(
                Span(self.kinds[label - 1], start - doc_start, end - doc_start)
            )
        return spans


class _Nodes:
    """The word and number tokens in a batch, and the CRF graph built from them."""

    def __init__(self, texts: pa.Array) -> None:
        self._content, self.borders = to_utf8_buffers(texts)
        tokens = split_words_and_punctuation(texts)
        encoded_vocab = b"".join(map(_encode_token_features, tokens.vocabulary))
        attrs = np.frombuffer(encoded_vocab, np.uint64).reshape(-1, 3)
        node_positions = np.flatnonzero(attrs[:, -1].astype(bool)[tokens.codes])
        doc_indices = tokens.owners()
        self.owners = doc_indices[node_positions]
        self.starts = tokens.starts[node_positions]
        self.ends = tokens.ends[node_positions]

        # Separate texts with padding tokens whose attributes are all 0.
        columns = np.vstack([attrs, np.zeros((1, 3), np.uint64)]).T.copy()
        codes = np.full(
            len(doc_indices) + _CONTEXT_WINDOW * (len(texts) + 1), len(attrs), np.int32
        )
        codes[np.arange(len(doc_indices)) + _CONTEXT_WINDOW * (doc_indices + 1)] = (
            tokens.codes
        )
        centres = node_positions + _CONTEXT_WINDOW * (self.owners + 1)
        context = {
            offset: codes[centres + offset]
            for offset in range(-_CONTEXT_WINDOW, _CONTEXT_WINDOW + 1)
        }
        mention_keys = chain(self.owners.astype(np.uint64), columns[_WORD][context[0]])
        is_lower = columns[_SHAPE][context[0]] == _LOWERCASE_SHAPE_HASH
        has_capitalised_mention = pc.is_in(
            mention_keys, pa.array(mention_keys[~is_lower])
        )
        features = np.zeros(
            (1 + len(_FEATURE_TEMPLATES), len(node_positions)), np.uint64
        )
        features[0] = is_lower * (1 + np.asarray(has_capitalised_mention))
        for template_id, template in enumerate(_FEATURE_TEMPLATES, start=1):
            features[template_id] = template_id + is_lower * len(_FEATURE_TEMPLATES)
            for attr, offset in template:
                features[template_id] = chain(
                    features[template_id], columns[attr][context[offset]]
                )
            if any(attr == _SHAPE for attr, _ in template):
                features[template_id, is_lower] = template_id + len(_FEATURE_TEMPLATES)
        self.before_next = np.flatnonzero(np.diff(centres) == 1)
        has_chain_edge = ~is_lower[self.before_next] & ~is_lower[self.before_next + 1]
        self.graph = Graph(features, self.before_next[has_chain_edge], mention_keys)

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the batch to code point offsets."""
        return offsets - np.searchsorted(
            np.flatnonzero(self._content & 0xC0 == 0x80), offsets
        )


@lru_cache(maxsize=1 << 16)
def _encode_token_features(token: bytes) -> bytes:
    """Encode a token as three 64-bit values: normalised word hash, shape hash and node flag."""
    text = token.decode()
    word = text.casefold().removesuffix("'s")
    if not word.isascii():
        word = re.sub(r"[\u0300-\u036f]", "", unicodedata.normalize("NFD", word))
    shape = _word_shape(text)
    is_node = any(map(str.isalnum, text))
    digests = xxhash.xxh3_64_digest(word.encode()) + xxhash.xxh3_64_digest(
        shape.encode()
    )
    return digests + bytes([is_node] * 8)


def _word_shape(text: str) -> str:
    if not text[0].isalnum():
        return text[0] if text[0] in ".,:" else "mark"
    if not text.isalpha() and any(map(str.isdigit, text)):
        kind = (
            "number"
            if text.isdigit()
            else "code" if any(map(str.isalpha, text)) else "groups"
        )
        return f"{kind}{min(len(text).bit_length(), 4)}"
    if text[0].isupper():
        return "initial" if len(text) == 1 else "upper" if text.isupper() else "title"
    if text.islower():
        return "lower"
    return "title" if any(map(str.isupper, text)) else "caseless"
