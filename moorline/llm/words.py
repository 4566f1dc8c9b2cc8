"""Vectorized tokenization of text batches, so Python processes each distinct token only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from moorline.llm.batches import lengths_to_offsets, parent_indices

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _LETTER if byte.isalnum() or not byte.isascii() else _MARK
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
# UTF-8 lead byte and length of the punctuation and symbols in U+0080-U+00BF and U+2000-U+2FFF.
_MULTIBYTE_PUNCTUATION = ((0xC2, 2), (0xE2, 3))
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a text batch, in order. Positions are byte offsets from the batch start."""

    vocabulary: list[bytes]
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return parent_indices(self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        return hash_all(self.vocabulary)[self.codes]


def hash_all(values: list[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    mixed = left * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed + right


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, content = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_parts(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Split ``content`` at ``offsets``; return the distinct parts and each part's index in them."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace into the tokens matched by ``WORD``."""
    content, offsets = to_utf8_buffers(texts)
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    return _split(content, offsets, in_word.view(np.uint8))


def split_words_and_punctuation(texts: pa.Array) -> Tokens:
    """Split into alphanumeric runs (keeping inner hyphens and apostrophes) and punctuation runs."""
    content, offsets = to_utf8_buffers(texts)
    kinds = _BYTE_KINDS.take(content)
    for lead_byte, length in _MULTIBYTE_PUNCTUATION:
        kinds[np.flatnonzero(content == lead_byte)[:, None] + np.arange(length)] = _MARK
    joiners = np.flatnonzero((content == ord("-")) | (content == ord("'")))
    joiners = joiners[~np.isin(joiners, offsets) & ~np.isin(joiners + 1, offsets)]
    kinds[
        joiners[(kinds[joiners - 1] == _LETTER) & (kinds[joiners + 1] == _LETTER)]
    ] = _LETTER
    return _split(content, offsets, kinds)


def _split(content: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Tokens:
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(kinds[boundaries[:-1]])
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    vocabulary, codes = dictionary_encode_parts(
        content[kinds != _SPACE], lengths_to_offsets(ends - starts)
    )
    return Tokens(
        vocabulary, codes, starts, ends, np.diff(np.searchsorted(starts, offsets))
    )
