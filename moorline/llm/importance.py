"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

A generative model over hashed unigrams and bigrams is fitted to each of the target and raw corpora.
A document's importance weight is its likelihood ratio under the two models. Taking the top k log
weights after adding Gumbel noise samples without replacement in proportion to those weights.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from moorline.llm.batches import Batches, map_text_batches
from moorline.llm.tables import quoted_columns, kth_largest
from moorline.llm.words import chain, split_words_and_punctuation
from moorline.scratch import materialize

# Sentinel for a token that repeats the previous one, so repetition is detected for any word.
_REPEAT_TOKEN_HASH = np.uint64(0xD1770D1770D1770D)
# Additive smoothing for both models, as a pseudocount of target n-grams per bucket.
_SMOOTHING = 2.0
_BUCKETS = 1 << 17
_PASSAGE_NGRAMS = 256
# Log weights span orders of magnitude, so the decision boundary search bins them on an asinh scale.
_BOUNDARY_STEP = 0.001


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    buckets: int = _BUCKETS,
    passage_ngrams: int = _PASSAGE_NGRAMS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_ngrams``, ``log_weight``, ``gumbel_key`` and a ``kept`` flag per row.

    ``share`` is the fraction of rows to keep. Both models count every n-gram in their input. To
    limit length bias, a long text is weighted as a passage of ``passage_ngrams`` n-grams with the
    mean log ratio of the full text. Noise depends only on ``doc_id`` and ``seed``.

    Null or blank texts have a null weight and are never kept. Duplicate rows, and any others with
    tied keys, are kept or rejected together; rows with a null id share the same noise. Without
    target text, all weights are equal. Other columns are ignored, and empty input returns an empty
    result.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    target_counts = ngram_counts(target, buckets)
    raw_counts = ngram_counts(docs, buckets)
    scored_df = _compute_gumbel_keys(
        docs, target_counts, raw_counts, passage_ngrams, seed
    )
    return _flag_top_k(scored_df, round(share * scored_df.count()))


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000, seed: int = 0
) -> DataFrame:
    """Resample as in ``importance_resample``, targeting documents like those with ``quality`` 1.

    The sample size is the number of rows with a log weight at or above the decision boundary that
    best separates the positive and negative examples in ``docs``. Null labels are ignored. With no
    negative examples there is no basis for rejection, so every non-blank text is kept.

    Both models are fitted in a pass over all rows. The target is every row accepted by an initial
    model, so a source or group of duplicates isn't downweighted just for being unlabeled. The
    initial model is fitted on up to ``max_examples`` rows per class, whose ids are broadcast.
    """
    binary_labels = (
        labels.select("doc_id", (col("quality") == 1).alias("good")).dropna().distinct()
    )
    sort_cols = xxhash64(lit(seed), "doc_id"), "doc_id"
    positives, negatives = (
        binary_labels.filter(c).orderBy(*sort_cols).limit(max_examples)
        for c in ("good", "NOT good")
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(positives.union(negatives)), "doc_id"
    )
    counts = _count_target_and_raw_ngrams(
        examples, lambda batch, doc_indices, ngrams: np.asarray(batch["good"])
    )
    initial_model = docs.sparkSession.sparkContext.broadcast(counts)

    def score_held_out(batches: Batches) -> Batches:
        for batch in batches:
            doc_indices, ngrams = _hash_ngrams(batch["text"], _BUCKETS)
            is_positive = np.asarray(batch["good"])
            weights = _held_out_log_weights(
                initial_model.value, doc_indices, ngrams, len(batch), is_positive
            )
            yield pa.record_batch([is_positive, weights], ["good", "log_weight"])

    initial_boundary = _fit_decision_boundary(
        map_text_batches(examples, score_held_out, "good boolean, log_weight double")
    )

    def passes_initial_model(
        batch: pa.RecordBatch, doc_indices: np.ndarray, ngrams: np.ndarray
    ) -> np.ndarray:
        return (
            np.asarray(
                _held_out_log_weights(
                    initial_model.value, doc_indices, ngrams, len(batch)
                )
            )
            >= initial_boundary
        )

    scored_df = _compute_gumbel_keys(
        docs,
        *_count_target_and_raw_ngrams(docs.select("text"), passes_initial_model),
        _PASSAGE_NGRAMS,
        seed,
    )
    boundary = _fit_decision_boundary(scored_df.join(binary_labels, "doc_id"))
    return _flag_top_k(
        scored_df, scored_df.filter(col("log_weight") >= boundary).count()
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to rows whose ``doc_id`` is kept by ``classify_quality``, preserving all columns."""
    selected_ids = classify_quality(docs, labels).filter("kept").select("doc_id")
    return docs.join(selected_ids, "doc_id", "left_semi").select(quoted_columns(docs))


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Tasks pre-aggregate before the shuffle."""
    schema = "bucket long, n long"
    partial_counts = map_text_batches(
        docs.select("text"), partial(_count_ngram_batches, buckets=buckets), schema
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_ngram_batches(batches: Batches, buckets: int) -> Batches:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        counts += np.bincount(
            _hash_ngrams(batch["text"], buckets)[1], minlength=buckets
        )
    bucket_ids = np.flatnonzero(counts)
    yield pa.record_batch([bucket_ids, counts[bucket_ids]], ["bucket", "n"])


def _count_target_and_raw_ngrams(
    docs: DataFrame, in_target: Callable[..., np.ndarray]
) -> np.ndarray:
    """Count n-grams for rows matching the batch predicate ``in_target``, and for all rows."""

    def count_batches(batches: Batches) -> Batches:
        target_counts, raw_counts = np.zeros((2, _BUCKETS), np.int64)
        for batch in batches:
            doc_indices, ngrams = _hash_ngrams(batch["text"], _BUCKETS)
            target_mask = in_target(batch, doc_indices, ngrams)
            target_counts += np.bincount(
                ngrams[target_mask[doc_indices]], minlength=_BUCKETS
            )
            raw_counts += np.bincount(ngrams, minlength=_BUCKETS)
        bucket_ids = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            [bucket_ids, target_counts[bucket_ids], raw_counts[bucket_ids]],
            ["bucket", "wanted", "raw"],
        )

    partial_counts = map_text_batches(
        docs, count_batches, "bucket long, wanted long, raw long"
    )
    buckets, *totals = (
        partial_counts.groupBy("bucket").sum("wanted", "raw").toArrow().columns
    )
    counts = np.zeros((2, _BUCKETS), np.int64)
    counts[:, buckets.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def _held_out_log_weights(
    counts: np.ndarray,
    doc_indices: np.ndarray,
    ngrams: np.ndarray,
    n_docs: int,
    is_positive: np.ndarray | None = None,
) -> pa.Array:
    """Compute each document's log weight as if it alone were added to the raw corpus counts.

    This penalizes n-grams repeated within a document and absent from the target, even if no other
    document has them, without penalizing duplicate documents. For documents already included in
    ``counts``, pass ``is_positive`` to subtract them from the target counts (leave-one-out).
    """
    doc_lengths = np.bincount(doc_indices, minlength=n_docs)
    pairs, term_counts = np.unique(
        doc_indices.astype(np.int64) * _BUCKETS + ngrams, return_counts=True
    )
    doc_indices, ngrams = np.divmod(pairs, _BUCKETS)
    (target_counts, raw_counts), (target_total, raw_total) = counts.take(
        ngrams, axis=1
    ), counts.sum(axis=1)
    if is_positive is None:
        raw_counts = raw_counts + term_counts
        raw_total = raw_total + doc_lengths
    else:
        target_counts = target_counts - term_counts * is_positive[doc_indices]
        target_total = target_total - doc_lengths * is_positive
    expected_counts = (raw_counts - 1) * (target_total / np.maximum(raw_total, 1))[
        doc_indices
    ]
    log_ratio_sums = np.bincount(
        doc_indices, term_counts * _log_ratios(target_counts, expected_counts), n_docs
    )
    return _log_weights(log_ratio_sums, doc_lengths, _PASSAGE_NGRAMS)


def _log_ratios(target_counts: np.ndarray, expected_counts: np.ndarray) -> np.ndarray:
    return np.log((target_counts + _SMOOTHING) / (expected_counts + _SMOOTHING))


def _log_weights(
    log_ratio_sums: np.ndarray, doc_lengths: np.ndarray, passage_ngrams: int
) -> pa.Array:
    """Scale each document's log ratio sum down to passage length; null if it has no n-grams."""
    weights = (
        log_ratio_sums
        / np.maximum(doc_lengths, 1)
        * np.minimum(doc_lengths, passage_ngrams)
    )
    return pa.array(weights, mask=doc_lengths == 0)


def _compute_gumbel_keys(
    docs: DataFrame,
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    passage_ngrams: int,
    seed: int,
) -> DataFrame:
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    model = docs.sparkSession.sparkContext.broadcast(
        _log_ratios(target_counts, expected_counts)
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            doc_indices, ngrams = _hash_ngrams(batch["text"], len(model.value))
            log_ratio_sums = np.bincount(doc_indices, model.value[ngrams], len(batch))
            doc_lengths = np.bincount(doc_indices, minlength=len(batch))
            columns = [
                batch["doc_id"],
                doc_lengths,
                _log_weights(log_ratio_sums, doc_lengths, passage_ngrams),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_ngrams", "log_weight"])

    text_df = docs.select(col("doc_id").cast("long"), "text")
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    gumbel_key = col("log_weight") - log(-log(uniform))
    scored_df = map_text_batches(
        text_df, score_batches, "doc_id long, n_ngrams long, log_weight double"
    )
    return materialize(scored_df.withColumn("gumbel_key", gumbel_key))


def _flag_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    eligible_df = scored_df.filter("gumbel_key IS NOT NULL")
    k = min(k, eligible_df.count())
    threshold = kth_largest(eligible_df, "gumbel_key", k) if k else float("inf")
    return scored_df.withColumn(
        "kept", coalesce(col("gumbel_key") >= threshold, lit(False))
    )


def _fit_decision_boundary(labeled_df: DataFrame) -> float:
    """Find the ``log_weight`` threshold that minimizes misclassifications of the ``good`` label.

    The threshold lies midway between adjacent non-empty bins. Ties go to the lowest threshold.
    """
    step = F.round(asinh("log_weight") / _BOUNDARY_STEP).alias("step")
    by_step = labeled_df.filter("log_weight IS NOT NULL").groupBy(step)
    counts = sorted(by_step.agg(count_if("good"), count_if(~col("good"))).collect())
    if not counts:
        return float("-inf")
    steps, positive_counts, negative_counts = np.array(counts).T
    best_index = np.argmin(np.cumsum([0, *(positive_counts - negative_counts)]))
    candidates = [-np.inf, *(steps[:-1] + steps[1:]) / 2, np.inf]
    return float(np.sinh(candidates[best_index] * _BOUNDARY_STEP))


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of every unigram and bigram."""
    tokens = split_words_and_punctuation(texts)
    doc_indices = tokens.owners()
    unigrams = tokens.hashes()
    same_doc = doc_indices[1:] == doc_indices[:-1]
    unigrams[1:][
        same_doc & (tokens.codes[1:] == tokens.codes[:-1])
    ] = _REPEAT_TOKEN_HASH
    ngrams = np.concatenate([unigrams, chain(unigrams[:-1], unigrams[1:])[same_doc]])
    bucket_ids = (ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.concatenate([doc_indices, doc_indices[1:][same_doc]]), bucket_ids.view(
        np.int64
    )
