"""Fixtures and helpers for small document tables. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    size copies votes kept words lines spans digest shared component_id changed has_spans place
    length offset serial shard piece ids target original segment turns vector block rank _key
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é 😀 \xa0\u2003 \x00 \x1c",
    "a\n\na\n \na",
]

_FUNCTION_WORDS = "the of and to in is it for on as".split()
_SYLLABLES = "ba ke lo mi nu ra se ti vo wa den gor".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng, text = random.Random(seed), ""
    for _ in range(words // 10):
        sentence = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            )
            for _ in range(10)
        ]
        text += " ".join(sentence).capitalize() + "." + rng.choice("  \n")
    return text.strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words[:5] for _ in range(25)),
    ][seed % 4]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one with a dotted name."""
    return df.withColumns(
        {name: lit("x") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for document DataFrames, numbered from 0 unless ``ids`` are given."""

    def build_documents(
        texts: Iterable, ids: Iterable | None = None, sources: Iterable | None = None
    ):
        texts = list(texts)
        rows = [
            (doc_id, text, "en", source, None if text is None else len(text))
            for doc_id, text, source in zip(
                ids or range(len(texts)),
                texts,
                sources or ["web"] * len(texts),
                strict=True,
            )
        ]
        return spark.createDataFrame(rows, DOCUMENT_SCHEMA)

    return build_documents
