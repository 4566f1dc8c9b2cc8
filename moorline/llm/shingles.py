"""Build each document's set of word shingles, ordered by corpus frequency (rarest first).

Counting uses a request shuffle and a response shuffle. Each block of documents pre-aggregates its
shingles and sends each distinct one once to the bucket that counts it, which avoids hot keys. A
bucket responds only for shingles seen more than once. The rest can't appear in any intersection,
so only their count is kept.

A shingle is stored as a 56-bit hash. Responses encode its frequency class in the high byte, so
sorting them numerically puts the rarest shingles first.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from moorline.llm.batches import (
    Batches,
    to_list_array,
    flatten_lists,
    list_lengths,
    map_text_batches,
    lengths_to_offsets,
    parent_indices,
    runs,
)
from moorline.llm.words import chain, split_words

HASH_BITS = 56
_HASH_MASK = (1 << HASH_BITS) - 1
_BLOCK_BYTES = 4 << 20
_BLOCK_DOCUMENTS = np.iinfo(np.int16).max
_TEXT_BYTES_PER_BUCKET = 8 << 20
_BUCKETS_PER_PARTITION = 8

# A `holders` entry is the block-local index of the only document containing the shingle, or the
# negated document count if several contain it. Each block also has a metadata row with a negative
# bucket. It lists the block's documents and the shingles they share, once per containing document.
_MESSAGE = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "holders": pa.list_(pa.int16()),
        "documents": pa.list_(
            pa.struct(
                {"doc_id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.binary()}
            )
        ),
    }
)


def build_ranked_sets(
    docs: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set ``digest`` and ``shared`` for each row.

    ``shared`` is sorted rarest first and includes at least every shingle that also occurs in a
    different set. It is left empty if it would cover less than ``min_shared_percent`` of the set.
    Among rows with identical sets, it is populated for at least one.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    text_bytes = texts_df.select(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        _BUCKETS_PER_PARTITION * n_partitions, text_bytes // _TEXT_BYTES_PER_BUCKET
    )
    message_schema = from_arrow_schema(_MESSAGE)

    # Sort so that a retried task produces the same blocks as the original attempt.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    build_requests = partial(_ask, width=width, buckets=buckets)
    return (
        map_text_batches(
            sorted_df, build_requests, message_schema, batch_bytes=_BLOCK_BYTES
        )
        .groupBy("bucket")
        .applyInArrow(_rank_shared_shingles, message_schema)
        .groupBy("block")
        .applyInArrow(
            lambda messages: _assemble_ranked_sets(messages, min_shared_percent),
            "doc_id long, n_shingles long, digest binary, shared array<long>",
        )
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct shingles per text. Texts of 1 to ``width`` words get one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.per_text
    padded = np.zeros(word_counts.sum() + width * (len(word_counts) + 1), np.uint64)
    padded[np.arange(word_counts.sum()) + width * words.owners()] = words.hashes()
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = chain(hashes, padded[offset : offset - width])
    hashes = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    lengths = np.maximum(word_counts - width + 1, word_counts > 0)
    sets = []
    for start, length in zip(
        lengths_to_offsets(word_counts + width).tolist(), lengths.tolist()
    ):
        shingles = np.sort(hashes[start : start + length])
        duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
        sets.append(
            np.delete(shingles, duplicate_indices)
            if len(duplicate_indices)
            else shingles
        )
    return sets


def _ask(batches: Batches, width: int, buckets: int) -> Batches:
    blocks = (
        batch.slice(start, _BLOCK_DOCUMENTS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_DOCUMENTS)
    )
    for block_id, docs in enumerate(
        blocks, start=TaskContext.get().partitionId() << 32
    ):
        sets = shingle_sets(docs["text"], width)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
        _, unique_indices = np.unique(np.array(digests), return_index=True)
        shingles = np.concatenate([sets[i] for i in unique_indices])
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_indices = np.repeat(unique_indices.astype(np.int16), sizes[unique_indices])[
            order
        ]

        starts, counts = runs(shingles)
        distinct = shingles[starts]
        bucket_ids = distinct // (_HASH_MASK // buckets + 1)
        bucket_starts, lengths = runs(bucket_ids)
        doc_refs = np.where(counts == 1, doc_indices[starts], -counts).astype(np.int16)
        yield _build_messages(
            bucket_ids[bucket_starts], block_id, distinct, doc_refs, lengths
        )

        is_shared = np.repeat(counts > 1, counts)
        documents = pa.StructArray.from_arrays(
            [docs["doc_id"], pa.array(sizes), pa.array(digests)],
            ["doc_id", "n_shingles", "digest"],
        )
        metadata = _build_messages(
            -1 - block_id,
            block_id,
            shingles[is_shared],
            doc_indices[is_shared],
            [is_shared.sum()],
        )
        yield metadata.set_column(
            4, _MESSAGE.field("documents"), to_list_array(documents, [len(documents)])
        )


def _build_messages(
    bucket_id: np.ndarray | int,
    block_id: np.ndarray | int,
    shingles: np.ndarray,
    doc_refs: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    key_columns = [
        np.full(len(lengths), key, np.int64) for key in (bucket_id, block_id)
    ]
    list_columns = [to_list_array(shingles, lengths), to_list_array(doc_refs, lengths)]
    null_documents = pa.nulls(len(lengths), _MESSAGE.field("documents").type)
    return pa.record_batch(
        [*key_columns, *list_columns, null_documents], schema=_MESSAGE
    )


def _rank_shared_shingles(questions: pa.Table) -> pa.Table:
    bucket_id = questions["bucket"][0].as_py()
    if bucket_id < 0:
        return questions
    shingles = flatten_lists(questions["shingles"])
    doc_refs = flatten_lists(questions["holders"])
    order = np.argsort(shingles)
    starts, lengths = runs(shingles[order])
    counts = np.add.reduceat(np.maximum(-doc_refs[order], 1), starts, dtype=np.int64)
    frequencies = np.empty_like(shingles)
    frequencies[order] = np.repeat(counts, lengths)

    shared = np.flatnonzero(frequencies > 1)
    frequency_classes = np.log2(frequencies[shared]).astype(np.int64)
    block_ids = np.asarray(questions["block"])[
        parent_indices(list_lengths(questions["shingles"]))[shared]
    ]
    block_starts, lengths = runs(block_ids)
    ranked = (frequency_classes << HASH_BITS) | shingles[shared]
    return pa.table(
        _build_messages(
            bucket_id, block_ids[block_starts], ranked, doc_refs[shared], lengths
        )
    )


def _assemble_ranked_sets(messages: pa.Table, min_shared_percent: int) -> pa.Table:
    is_metadata = pc.less(messages["bucket"], 0)
    metadata = messages.filter(is_metadata)
    responses = messages.filter(pc.invert(is_metadata))
    documents = pa.Table.from_struct_array(pc.list_flatten(metadata["documents"]))
    ranked = flatten_lists(responses["shingles"])
    doc_refs = flatten_lists(responses["holders"])

    multi_doc = ranked[doc_refs < 0]
    multi_doc = multi_doc[np.argsort(multi_doc & _HASH_MASK)]
    expanded = multi_doc[
        np.searchsorted(multi_doc & _HASH_MASK, flatten_lists(metadata["shingles"]))
    ]
    ranked = np.concatenate([ranked[doc_refs >= 0], expanded])
    doc_refs = np.concatenate(
        [doc_refs[doc_refs >= 0], flatten_lists(metadata["holders"])]
    )

    counts = np.bincount(doc_refs, minlength=len(documents))
    meets_threshold = 100 * counts >= min_shared_percent * np.asarray(
        documents["n_shingles"]
    )
    ranked = ranked[meets_threshold[doc_refs]]
    doc_refs = doc_refs[meets_threshold[doc_refs]]
    shared = to_list_array(
        ranked[np.lexsort((ranked, doc_refs))], counts * meets_threshold
    )
    return documents.append_column("shared", shared)
