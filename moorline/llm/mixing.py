"""Mix sources to target weights by systematic sampling, using only Spark expressions.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy
counts, all shifted by one random offset. A document is emitted once per integer in its interval.
Documents are sorted by size, so the sampled word count differs from the target by less than the
size of the longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from moorline.llm.batches import text_or_empty
from moorline.llm.tables import (
    quoted_columns,
    deduplicate_by_doc_id,
    materialize_and_clean_shuffles,
    unique_column_name,
    with_exclusive_prefix_sum,
)
from moorline.llm.words import WORD

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are order-independent, so the sample doesn't depend on the partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample.

    The result has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
    ``copies``. Sizes are word counts. ``weights`` is either a mapping by source, where missing
    sources have weight 0, or a sequence cycled over the sources in code point order, nulls last.
    ``budget`` times the total word count is allocated to the sources by weight. Each target is
    capped at ``most_epochs`` times its source's size, and the excess is redistributed to the other
    sources. The result is deterministic for a given ``seed``.

    A null text has size 0, and a null source is treated as its own source. A source with no words
    gets no copies. Documents of equal size are ordered randomly. Rows are deduplicated by
    ``doc_id``, and rows with a null ``doc_id`` are dropped. Other columns are ignored, and empty
    input returns an empty result.
    """
    word_count = (
        regexp_count(text_or_empty("text"), lit(WORD)).cast("long").alias("size")
    )
    doc_sizes = materialize_and_clean_shuffles(
        docs.filter("doc_id IS NOT NULL")
        .select(
            "doc_id", struct(_dedup_tiebreaker(), "source", word_count).alias("row")
        )
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "row.source", "row.size")
    )
    sources = materialize_and_clean_shuffles(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _allocate_budget(_with_weights(sources, weights), budget, most_epochs)
    rate = least(zeroifnull(try_divide("target", "source_size")), lit(most_epochs))
    rates = targets.withColumn("expected", rate.cast(_DECIMAL_TYPE)).withColumnRenamed(
        "source", "name"
    )
    doc_rates = doc_sizes.join(rates, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )

    sort_keys = [col("size"), xxhash64("doc_id", lit(seed)), col("doc_id")]
    intervals = with_exclusive_prefix_sum(
        doc_rates, col("source"), sort_keys, col("expected"), "before"
    )
    offset = (pmod(xxhash64("source", lit(seed)), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    start = col("before").cast("decimal(32, 12)") + offset
    copies = (floor(start + col("expected")) - floor(start)).cast("long")
    sampled_words = (copies * col("size")).alias("taken")
    return intervals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each document, with all its columns, once per copy assigned by ``plan_mix``."""
    copies_col = unique_column_name(docs, "copies")
    plan = plan_mix(docs, weights, budget, most_epochs, seed).filter("copies > 0")
    return (
        deduplicate_by_doc_id(docs, _dedup_tiebreaker())
        .join(plan.select("doc_id", col("copies").alias(copies_col)), "doc_id")
        .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
        .select(quoted_columns(docs))
    )


def _dedup_tiebreaker() -> Column:
    """Return a deterministic tiebreaker for rows with the same ``doc_id``."""
    return xxhash64("source", "text")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = with_exclusive_prefix_sum(
        sources, lit(0), [asc_nulls_last("source")], lit(1), "rank"
    )
    weight = lit([float(value) for value in values])[
        (col("rank") % len(values)).cast("int")
    ]
    return materialize_and_clean_shuffles(
        ranked.select("source", "source_size", weight.alias("weight"))
    )


def _allocate_budget(sources: DataFrame, budget: float, most_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling, redistributing the excess to uncapped sources."""
    weight = col("weight")
    cap = col("source_size") * float(most_epochs)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        n_capped, remaining_budget, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size") * budget - zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(weight * words_per_weight, cap).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
