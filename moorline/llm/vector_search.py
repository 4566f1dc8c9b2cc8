"""Exact top-k inner product search over a table of M-tree pages.

Vectors are hash-partitioned by id into shards of bounded size, with one tree per shard. Queries are
hash-partitioned into blocks. Each task searches one tree for one block, and the top matches are
merged across trees, so neither side is broadcast and duplicate vectors do not create a hot key.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from moorline.llm.batches import flatten_lists, list_lengths
from moorline.llm.metric_tree import NO_SCORE, Page, Search, build_tree
from moorline.llm.tables import materialize_and_clean_shuffles
from moorline.scratch import ship_package

_PAGE_SCHEMA = (
    "shard long, number long, is_leaf boolean, targets array<long>, points array<double>,"
    " radii array<double>, parent_distances array<double>"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantize each ``embedding`` value x to floor(scale * x); return ``vec_id`` and ``vector``.

    Drops rows with a null id or vector, a null or non-finite component, or a scaled norm of 2 ** 31
    or more, whose scores could overflow a long. Other columns are ignored.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    vector = transform(scaled, lambda x: floor(x)).alias("vector")
    valid_embeddings = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    return valid_embeddings.select(col("vec_id").cast("long"), vector)


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, page_entries: int = 128
) -> DataFrame:
    """Build one M-tree per shard of ``vectors`` (the output of ``quantize``) and return the pages.

    Rows are deduplicated before indexing. Empty input yields no pages.
    """
    if page_entries < 2:
        raise ValueError("a page must hold two entries at least")
    ship_package(vectors.sparkSession)

    def build_pages(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        tree = build_tree(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_entries
        )
        key = {"shard": shard["shard"][0].as_py()}
        return pa.Table.from_pylist(
            [key | page._asdict() | {"points": page.points.ravel()} for page in tree]
        )

    unique_vectors = vectors.select("vec_id", "vector").distinct()
    shard_id = _hash_partition_id(_num_partitions(vectors, shard_rows))
    return materialize_and_clean_shuffles(
        unique_vectors.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(build_pages, _PAGE_SCHEMA)
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Matches are ranked by inner product, with ties broken by smallest id. A query never matches its
    own id, and returns fewer than ``k`` rows if there are too few candidates. Shorter vectors are
    zero-padded. Queries are deduplicated, and the result is empty if either input is empty.
    """
    ship_package(index.sparkSession)

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        if not len(pages) or not len(block):
            return _MATCH_SCHEMA.empty_table()
        query_ids = block["vec_id"].to_numpy()
        result = Search(query_ids, _to_matrix(block["vector"]), k).run(
            _deserialize_pages(pages)
        )
        is_match = result.scores != NO_SCORE
        match_query_ids = query_ids[is_match.nonzero()[0]]
        return pa.table(
            [match_query_ids, result.ids[is_match], result.scores[is_match]],
            _MATCH_SCHEMA,
        )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    num_shards = (index.select(F.max("shard")).first()[0] or 0) + 1
    num_blocks = _num_partitions(queries, block_rows)
    query_blocks = (
        queries.select("vec_id", "vector")
        .distinct()
        .withColumn("block", _hash_partition_id(num_blocks))
    )
    trees = index.withColumn("block", explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    cogrouped = trees.cogroup(
        query_blocks.withColumn("shard", explode_range(num_shards)).groupBy(
            "shard", "block"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, -(-df.count() // rows_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = flatten_lists(vectors)
    return matrix


def _deserialize_pages(table: pa.Table) -> dict[int, Page]:
    pages = {}
    for page_id, is_leaf, *list_fields in zip(*table.select(Page._fields).columns):
        targets, points, *bounds = (field.values.to_numpy() for field in list_fields)
        points = points.reshape(len(targets), -1)
        pages[page_id.as_py()] = Page(
            page_id.as_py(), is_leaf.as_py(), targets, points, *bounds
        )
    return pages
