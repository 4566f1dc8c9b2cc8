"""Detect and redact personally identifiable information (PII) in documents.

Patterns match e-mail addresses, IP addresses, card numbers and phone numbers. A skip-chain
conditional random field detects names, street addresses and identity numbers. Documents are
processed independently, so the model is broadcast and no shuffle is needed.
"""

from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from moorline.llm.batches import Batches, map_text_batches, text_or_empty
from moorline.llm.pii_examples import generate_examples
from moorline.llm.pii_patterns import Span, find_pattern_spans
from moorline.llm.pii_tagger import Tagger

_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_DETECTION_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN)})
_GENERATED_EXAMPLES = 700


@lru_cache(maxsize=1)
def default_tagger() -> Tagger:
    """Return a tagger for names, addresses and ids, fitted on synthetic text in a few seconds."""
    return Tagger.fit(*zip(*generate_examples(_GENERATED_EXAMPLES)))


def fit_tagger(annotated: DataFrame, most_examples: int = 2_000) -> Tagger:
    """Fit a tagger for the entity types in ``annotated``, sampling up to ``most_examples`` rows.

    ``annotated`` must have a ``text`` column and a ``spans`` column in the format returned by
    ``find_personal_data``. Null ``spans`` are treated as empty.
    """
    shuffled = annotated.select(text_or_empty("text"), "spans").orderBy(
        xxhash64("text")
    )
    examples = shuffled.limit(most_examples).collect()
    spans = [[Span(**span.asDict()) for span in row.spans or []] for row in examples]
    return Tagger.fit([row.text for row in examples], spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each row.

    Each span has a ``kind``, and ``start`` and ``end`` offsets in code points. Pattern matches come
    first, sorted by kind and start. Tagger spans follow in the same order, excluding any that
    overlap a pattern match.

    A null or empty text has no spans, and texts are never truncated. Every input row produces an
    output row, including duplicates and rows with a null id. Other columns are ignored, and empty
    input returns an empty result.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        tagger or default_tagger()
    )

    def detect(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], _detect_spans(batch["text"], broadcast_tagger.value)],
                _DETECTION_SCHEMA,
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_text_batches(texts, detect, from_arrow_schema(_DETECTION_SCHEMA))


def redact_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. A null text stays null. If an ``n_chars``
    column exists, it is recomputed for redacted texts. All other columns and rows are unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        tagger or default_tagger()
    )

    def redact(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"]
            spans_per_text = _detect_spans(texts, broadcast_tagger.value)
            redacted_texts = pa.array(
                map(_redact_spans, texts.to_pylist(), spans_per_text), texts.type
            )
            changed = [bool(spans) for spans in spans_per_text]
            yield pa.record_batch(
                {"row": batch["row"], "text": redacted_texts, "changed": changed}
            )

    # Replace the struct's text field with a not-null flag so the text is sent to Python only once.
    row = struct("*").withField("text", isnotnull("text"))
    inputs = docs.select(row.alias("row"), text_or_empty("text"))
    redacted = map_text_batches(
        inputs, redact, inputs.withColumn("changed", lit(True)).schema
    )
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = when(columns["text"], col("text"))
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("changed"), length).otherwise(columns["n_chars"])
    return redacted.select([column.alias(name) for name, column in columns.items()])


def _detect_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    spans_per_text = [find_pattern_spans(text) for text in texts.to_pylist()]
    for pattern_spans, tagger_spans in zip(spans_per_text, tagger.tag(texts)):
        if tagger_spans:
            pattern_spans += sorted(
                _drop_overlapping_spans(pattern_spans, tagger_spans)
            )
    return spans_per_text


def _drop_overlapping_spans(
    existing_spans: Sequence[Span], spans: Sequence[Span]
) -> list[Span]:
    by_start = sorted(existing_spans, key=lambda span: span.start)
    starts = [span.start for span in by_start]
    max_ends = list(accumulate((span.end for span in by_start), max, initial=0))
    return [
        span for span in spans if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
