"""Exact Jaccard self-join of documents using the grouped prefix join (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their
prefixes. Sets with the same size and prefix form a group. Filters run once per pair of groups, and
only the pairs that pass are expanded to their members and verified.

To avoid emitting a row for every pair of near-duplicates, groups are packed into bundles of bounded
size. Spark joins the bundles whose prefixes overlap, and a task compares each pair of bundles with
matrix operations. It emits a spanning forest and a link count per set instead of individual pairs.

A large cluster of near-duplicates would also produce many bundle pairs, so its members are first
compared with the cluster's centre. By the triangle inequality, sets close to the centre form a
clique, and their links can be counted without pairwise comparison.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_size,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from moorline.functions.columns import is_true
from moorline.llm.batches import (
    Batches,
    flatten_lists,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
)
from moorline.llm.shingles import HASH_BITS, build_ranked_sets
from moorline.llm.tables import (
    quoted_columns,
    connected_components,
    keeping_only_result,
    deduplicate_by_doc_id,
    materialize_and_clean_shuffles,
)

_BUNDLE_SHINGLES = 1 << 19
_MATRIX_CELLS = 1 << 22

# Parallel arrays of set indices and shingles, with one entry per shingle in each set.
_Postings = tuple[np.ndarray, np.ndarray]


@keeping_only_result
def similarity_classes(
    docs: DataFrame, width: int = 5, percent: int = 80, bundle_sets: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented by its set of ``width``-word shingles, with A-Z lower-cased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``percent`` percent. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts directly linked documents, including exact duplicates. Texts are never
    truncated, and shingles are compared by 56-bit hash. ``bundle_sets`` limits the size of a task's
    matrices and does not affect the result.

    A text that is null or has no words has an empty set and no links. Rows with a null ``doc_id``
    are dropped, and duplicate rows count once. An id with several distinct sets gets one row per
    set. Other columns are ignored, and empty input returns an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    ranked = materialize_and_clean_shuffles(build_ranked_sets(docs, width, percent))
    members = ranked.select("doc_id", "n_shingles", "digest").distinct()
    sets = materialize_and_clean_shuffles(
        members.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )
    candidate_sets = (
        ranked.filter(F.size("shared") > 0)
        .dropDuplicates(["digest"])
        .join(sets, "digest")
    )
    anchored = materialize_and_clean_shuffles(
        _with_cliques(
            materialize_and_clean_shuffles(
                _with_anchors(candidate_sets, percent, bundle_sets)
            ),
            percent,
        )
    )
    bundles = materialize_and_clean_shuffles(_build_bundles(anchored))
    links = materialize_and_clean_shuffles(
        _bundle_pairs(bundles, percent)
        .join(bundles.selectExpr("bundle AS left", "groups AS left_groups"), "left")
        .join(bundles.selectExpr("bundle AS right", "groups AS right_groups"), "right")
        .mapInArrow(
            partial(_join_bundles, percent=percent),
            "set_id long, root long, links long",
        )
        .union(_clique_links(anchored))
    )
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = materialize_and_clean_shuffles(
        sets.join(components, "set_id", "left").join(link_counts, "set_id", "left")
    )
    return members.join(classes, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "set_id", "doc_id").alias("component_id"),
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the full row with the smallest id in each ``similarity_classes`` component."""
    classes = similarity_classes(docs, width, percent)
    representative_ids = classes.filter("doc_id = component_id").select("doc_id")
    unique_docs = deduplicate_by_doc_id(docs, xxhash64("text"))
    return unique_docs.join(representative_ids, "doc_id", "left_semi").select(
        quoted_columns(docs)
    )


def _prefix_length(numerator: int, denominator: int) -> Column:
    """Return the prefix length of ``shared`` needed to find all overlaps of the given fraction."""
    min_overlap = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    return (F.size("shared") - min_overlap + 1).cast("int")


def _with_anchors(sets: DataFrame, percent: int, bundle_sets: int) -> DataFrame:
    """Add each set's ``prefix``, ``anchor`` and ``load`` (the fraction of a bundle it occupies).

    Matching a set of equal or greater size requires a larger overlap, so a shorter prefix of length
    ``indexed`` is enough. The anchor is the first shingle of the highest frequency class in the
    prefix, which edits rarely change.
    """
    prefixed = sets.withColumns(
        {
            "prefix": F.slice("shared", 1, _prefix_length(percent, 100)),
            "indexed": _prefix_length(2 * percent, 100 + percent),
        }
    )
    last_class_start = shiftleft(
        shiftright(element_at("prefix", -1), HASH_BITS), HASH_BITS
    )
    anchor = array_min(F.filter("prefix", lambda shingle: shingle >= last_class_start))
    load = greatest(F.size("shared") / _BUNDLE_SHINGLES, lit(1 / bundle_sets))
    return prefixed.withColumns({"anchor": anchor, "load": load}).drop("digest")


def _with_cliques(sets: DataFrame, percent: int) -> DataFrame:
    """Add an ``in_clique`` flag. Flagged sets with the same anchor are guaranteed to be linked.

    An anchor with more sets than fit in one bundle forms a cluster (``crowd``), whose centre is the
    shingles present in a majority of those sets. Sets whose anchor appears in a centre are assigned
    to that cluster. At threshold t, two sets are linked if their symmetric difference is at most
    (1 - t) / (1 + t) of their combined size. This holds whenever each differs from the centre by at
    most that fraction of its own size.
    """
    aggregations = F.sum("load").alias("load"), count("*").alias("sets")
    anchors = materialize_and_clean_shuffles(sets.groupBy("anchor").agg(*aggregations))
    hot_anchors = anchors.filter("load > 1").drop("load")
    centres = materialize_and_clean_shuffles(
        sets.join(hot_anchors, "anchor")
        .select("anchor", "sets", explode("shared").alias("shingle"))
        .groupBy("anchor", "sets", "shingle")
        .count()
        .filter("2 * count > sets")
        .groupBy(col("anchor").alias("crowd"), "sets")
        .agg(collect_list("shingle").alias("centre"))
    )
    cluster_by_anchor = materialize_and_clean_shuffles(
        centres.select("crowd", "sets", explode("centre").alias("anchor"))
        .join(anchors, "anchor", "left_semi")
        .groupBy("anchor")
        .agg(max_by("crowd", struct("sets", "crowd")).alias("crowd"))
        .join(centres.drop("sets"), "crowd")
    )
    size = col("n_shingles")
    centre_distance = (
        size + array_size("centre") - 2 * F.size(array_intersect("shared", "centre"))
    )
    return (
        sets.join(cluster_by_anchor, "anchor", "left")
        .withColumn(
            "in_clique",
            is_true((100 + percent) * centre_distance <= (100 - percent) * size),
        )
        .withColumn("anchor", coalesce("crowd", "anchor"))
        .drop("crowd", "centre")
    )


def _clique_links(sets: DataFrame) -> DataFrame:
    members = sets.filter("in_clique").select("anchor", "set_id", "copies")
    aggregations = F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    cliques = materialize_and_clean_shuffles(
        members.groupBy("anchor").agg(*aggregations)
    )
    return members.join(cliques, "anchor").selectExpr(
        "set_id", "root", "documents - copies"
    )


def _build_bundles(sets: DataFrame) -> DataFrame:
    """Return each ``bundle`` with its ``groups`` and ``party`` (clique id, or else bundle id)."""
    key_cols = ["anchor", "in_clique"]
    split_counts = (
        sets.groupBy(*key_cols)
        .agg(ceil(F.sum("load")).alias("parts"))
        .filter("parts > 1")
    )
    return (
        sets.join(materialize_and_clean_shuffles(split_counts), key_cols, "left")
        .withColumn("bundle", xxhash64(*key_cols, pmod(xxhash64("set_id"), "parts")))
        .withColumn("party", expr("if(in_clique, xxhash64(anchor), bundle)"))
        .repartition("bundle")
        .groupBy("bundle", "party", "n_shingles", "prefix", "indexed")
        .agg(collect_list(struct("set_id", "copies", "shared")).alias("members"))
        .groupBy("bundle", "party")
        .agg(
            collect_list(struct("n_shingles", "prefix", "indexed", "members")).alias(
                "groups"
            )
        )
    )


def _bundle_pairs(bundles: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (``left``, ``right``) bundle pairs whose groups may pass the filters."""
    fields = [
        col(f"groups.{name}").alias(name)
        for name in ("n_shingles", "prefix", "indexed")
    ]
    postings = (
        bundles.select("party", inline(arrays_zip(*fields)))
        .select(
            "party",
            "n_shingles",
            "indexed",
            posexplode("prefix").alias("place", "shingle"),
        )
        .groupBy("shingle", "party")
        .agg(
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            bool_or(col("place") < col("indexed")).alias("indexed"),
        )
    )
    join_condition = expr(f"""a.shingle = b.shingle AND a.party != b.party
        AND a.smallest <= b.largest AND 100 * a.largest >= {percent} * b.smallest""")
    cross_pairs = (
        postings.filter("indexed")
        .alias("a")
        .join(postings.alias("b"), join_condition)
        .selectExpr(
            "least(a.party, b.party) AS one", "greatest(a.party, b.party) AS other"
        )
        .distinct()
        .join(bundles.selectExpr("party AS one", "bundle AS left"), "one")
        .join(bundles.selectExpr("party AS other", "bundle AS right"), "other")
        .select("left", "right")
    )
    has_multiple_sets = (F.size("groups") > 1) | (
        F.size(col("groups")[0]["members"]) > 1
    )
    self_pairs = (
        bundles.filter("party = bundle")
        .filter(has_multiple_sets)
        .select("bundle", "bundle")
    )
    return materialize_and_clean_shuffles(cross_pairs.union(self_pairs))


@dataclass(frozen=True)
class _Bundle:
    """A bundle as flat arrays. The first three fields describe groups, the rest their members."""

    sizes: np.ndarray
    prefixes: _Postings
    indexed: _Postings
    group_of: np.ndarray
    set_ids: np.ndarray
    copies: np.ndarray
    shared: pa.ListArray

    @classmethod
    def of(cls, groups: pa.StructArray) -> "_Bundle":
        lengths = list_lengths(groups.field("prefix"))
        shingles = flatten_lists(groups.field("prefix"))
        group_indices = parent_indices(lengths)
        indexed_ends = (
            lengths_to_offsets(lengths)[:-1] + groups.field("indexed").to_numpy()
        )
        is_indexed = np.arange(len(group_indices)) < indexed_ends[group_indices]
        members = groups.field("members").flatten()
        return cls(
            groups.field("n_shingles").to_numpy(),
            (group_indices, shingles),
            (group_indices[is_indexed], shingles[is_indexed]),
            parent_indices(list_lengths(groups.field("members"))),
            members.field("set_id").to_numpy(),
            members.field("copies").to_numpy(),
            members.field("shared"),
        )

    def postings(self, members: np.ndarray) -> _Postings:
        shingle_lists = self.shared.take(members)
        return parent_indices(list_lengths(shingle_lists)), flatten_lists(shingle_lists)


def _join_bundles(batches: Batches, percent: int) -> Batches:
    for batch in batches:
        summaries = []
        for left_groups, right_groups, is_self_pair in zip(
            batch["left_groups"],
            batch["right_groups"],
            batch["left"].to_numpy() == batch["right"].to_numpy(),
        ):
            left = _Bundle.of(left_groups.values)
            right = left if is_self_pair else _Bundle.of(right_groups.values)
            candidates = _filter_groups(left, right, percent)[
                np.ix_(left.group_of, right.group_of)
            ]
            if is_self_pair:
                candidates = np.triu(candidates, 1)
            if candidates.any():
                summaries.append(
                    _summarize_links(
                        left,
                        right,
                        _verify_candidates(left, right, candidates, percent),
                    )
                )
        if summaries:
            yield pa.record_batch(
                list(np.hstack(summaries)), ["set_id", "root", "links"]
            )


def _filter_groups(left: _Bundle, right: _Bundle, percent: int) -> np.ndarray:
    """Return a mask of the group pairs that pass the length and prefix filters."""
    shape = len(left.sizes), len(right.sizes)
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    prefix_overlaps = np.where(
        left.sizes[:, None] == min_sizes,
        _intersection_sizes(left.indexed, right.prefixes, shape),
        _intersection_sizes(left.prefixes, right.indexed, shape),
    )
    return (100 * min_sizes >= percent * max_sizes) & (prefix_overlaps > 0)


def _verify_candidates(
    left: _Bundle, right: _Bundle, candidates: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the candidate member pairs that meet the Jaccard threshold."""
    rows = np.flatnonzero(candidates.any(1))
    columns = np.flatnonzero(candidates.any(0))
    overlaps = _intersection_sizes(
        left.postings(rows), right.postings(columns), (len(rows), len(columns))
    )
    size_sums = np.add.outer(
        left.sizes[left.group_of[rows]], right.sizes[right.group_of[columns]]
    )
    adjacency = candidates.copy()
    adjacency[np.ix_(rows, columns)] &= 100 * overlaps >= percent * (
        size_sums - overlaps
    )
    return adjacency


def _intersection_sizes(
    left: _Postings, right: _Postings, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the pairwise intersection sizes between the left and right sets."""
    vocabulary, codes = np.unique(
        np.concatenate([left[1], right[1]]), return_inverse=True
    )
    sides = list(zip((left[0], right[0]), np.split(codes, [len(left[1])]), shape))
    chunk_size = max(1, min(len(vocabulary), _MATRIX_CELLS // max(shape)))
    overlaps = np.zeros(shape, np.int64)
    for start in range(0, len(vocabulary), chunk_size):
        matrices = []
        for rows, columns, n_rows in sides:
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrices.append(np.zeros((n_rows, chunk_size), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _summarize_links(
    left: _Bundle, right: _Bundle, adjacency: np.ndarray
) -> np.ndarray:
    """Return each linked set's id, smallest reachable id in this pair and linked document count."""
    sentinel = np.iinfo(np.int64).max
    left_roots = left.set_ids
    right_roots = right.set_ids
    while True:
        right_roots = np.minimum(
            right_roots, np.where(adjacency, left_roots[:, None], sentinel).min(0)
        )
        new_left_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, sentinel).min(1)
        )
        if np.array_equal(new_left_roots, left_roots):
            break
        left_roots = new_left_roots
    left_summary = [left.set_ids, left_roots, adjacency @ right.copies]
    right_summary = [right.set_ids, right_roots, left.copies @ adjacency]
    summary = np.hstack([left_summary, right_summary])
    return summary[:, summary[2] > 0]
