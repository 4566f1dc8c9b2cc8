"""Format conversations as training text with a loss mask, using only native Spark expressions.

Adjacent turns with the same role are merged into a block, where each keeps its own start token::

    <turn>user<say>Hello.<say>Anyone there?</turn><turn>assistant<say>Yes.</turn>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<`` of
any control token. Escaped text never contains a control token, so every turn round-trips exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from moorline.llm.batches import text_or_empty
from moorline.llm.tables import (
    materialize_and_clean_shuffles,
    with_exclusive_prefix_sum,
)
from moorline.operators.lookups import join_lookup

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
_CONTROL_TOKEN_START = (
    "<(?=" + "|".join(token[1:] for token in (OPEN, SAY, CLOSE)) + ")"
)
_BLOCKS = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: int, end: int>>"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def format_chats(
    conversations: DataFrame, loss_role: str = "assistant", segment_turns: int = 256
) -> DataFrame:
    """Return ``formatted`` text, ``loss_spans`` and ``is_whole`` per ``conv_id`` and ``segment``.

    Each span covers one escaped text of ``loss_role``, as zero-based, end-exclusive code point
    offsets. A conversation of up to ``segment_turns`` turns produces one row with ``is_whole`` set.
    Longer ones are split across tasks into segments of that many turns, regardless of how the
    turns are numbered. Segments are indexed from 0 and concatenate to the unsplit text, so a block
    may cross segment boundaries.

    Null texts and roles are treated as empty strings, and texts are never truncated. Turns with a
    null number sort last. Ties are broken by role, then text, and duplicate rows are preserved.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    returns an empty result.
    """
    if segment_turns < 1:
        raise ValueError("a segment must hold one turn at least")
    unnumbered = isnull("turn").alias("unnumbered")
    turns = conversations.select(
        "conv_id", unnumbered, "turn", text_or_empty("role"), text_or_empty("text")
    )
    counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize_and_clean_shuffles(
        counts.filter(col("count") > segment_turns).select("conv_id")
    )

    short_conv_turns = join_lookup(turns, long_conv_ids, ["conv_id"], "left_anti")
    unsplit_turns = short_conv_turns.withColumn("shift", lit(0))
    whole_df = _format_segments(unsplit_turns, lit(0), loss_role).withColumn(
        "is_whole", lit(True)
    )
    if long_conv_ids.isEmpty():
        return whole_df
    long_conv_turns = join_lookup(turns, long_conv_ids, ["conv_id"], "left_semi")
    sort_cols = [col(name) for name in _TURN_ORDER]
    indexed_turns = with_exclusive_prefix_sum(
        long_conv_turns, col("conv_id"), sort_cols, lit(1), "place"
    )
    offset = col("place") % segment_turns
    shifts = array(lit(0), when(offset == 0, -1), when(offset == segment_turns - 1, 1))
    replicated_turns = indexed_turns.withColumn("shift", explode(array_compact(shifts)))
    split_df = _format_segments(
        replicated_turns, expr(f"place div {segment_turns} + shift"), loss_role
    )
    return whole_df.union(split_df.withColumn("is_whole", lit(False)))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each turn.

    Turns that continue a block from an earlier segment have a null role.
    """

    def parse_block(parts: Column, index: Column) -> Column:
        has_open_token = (index > 0) | formatted.startswith(OPEN)
        role = when(has_open_token, _unescape(parts[0])).alias("role")
        texts = F.slice(parts, 2, size(parts))
        return transform(
            texts, lambda text: struct(role, _unescape(text).alias("text"))
        )

    blocks = array_remove(split(formatted, f"{OPEN}|{CLOSE}"), "")
    return flatten(
        transform(transform(blocks, lambda block: split(block, SAY)), parse_block)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _format_segments(turns: DataFrame, segment: Column, loss_role: str) -> DataFrame:
    """Group turns by conversation and segment, then build the text and loss spans.

    Turns with a nonzero ``shift`` come from an adjacent segment and only supply its boundary role.
    """
    shift = col("shift")
    collected_turns = collect_list(when(shift == 0, struct(*_TURN_ORDER)))
    skip_open = col("role_before").eqNullSafe(get("turns", 0)["role"]).cast("int")
    last_turn = try_element_at("turns", lit(-1))
    skip_close = col("role_after").eqNullSafe(last_turn["role"]).cast("int")
    trimmed_pieces = F.slice(
        "pieces", 1 + skip_open, size("pieces") - skip_open - skip_close
    )
    return (
        turns.groupBy("conv_id", segment.cast("long").alias("segment"))
        .agg(
            sort_array(collected_turns).alias("turns"),
            F.max(when(shift == 1, col("role"))).alias("role_before"),
            F.max(when(shift == -1, col("role"))).alias("role_after"),
        )
        .filter(size("turns") > 0)
        .withColumn(
            "pieces",
            flatten(transform(_merge_adjacent_turns(col("turns")), _render_block)),
        )
        .withColumn("pieces", trimmed_pieces)
        .select(
            "conv_id",
            "segment",
            array_join("pieces.text", "").alias("formatted"),
            _compute_role_spans(col("pieces"), loss_role).alias("loss_spans"),
        )
    )


def _escape(text: Column) -> Column:
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), _CONTROL_TOKEN_START, r"<\\"
    )


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent turns with the same role into blocks."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        merged = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        new_block = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        return when(
            last_block["role"] == turn["role"],
            array_append(F.slice(blocks, 1, size(blocks) - 1), merged),
        ).otherwise(array_append(blocks, new_block))

    return aggregate(turns, array().cast(_BLOCKS), merge_turn)


def _render_block(block: Column) -> Column:
    """Render a block as (``text``, ``speaker``) structs, with a null ``speaker`` for markup."""

    def make_piece(text: Column, speaker: Column | None = None) -> Column:
        return array(
            struct(text.alias("text"), lit(speaker).cast("string").alias("speaker"))
        )

    role = block["role"]
    say_token = make_piece(lit(SAY))
    body = transform(
        block["texts"], lambda text: concat(say_token, make_piece(_escape(text), role))
    )
    header = make_piece(concat(lit(OPEN), _escape(role)))
    return concat(header, flatten(body), make_piece(lit(CLOSE)))


def _compute_role_spans(pieces: Column, role: str) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        end = (acc["end"] + length(piece["text"])).alias("end")
        extended_spans = array_append(
            acc["spans"], struct(acc["end"].alias("start"), end)
        )
        spans = when(piece["speaker"] == role, extended_spans).otherwise(acc["spans"])
        return struct(end, spans.alias("spans"))

    initial = struct(lit(0).alias("end"), array().cast(_SPANS).alias("spans"))
    return aggregate(pieces, initial, add_piece, lambda acc: acc["spans"])
