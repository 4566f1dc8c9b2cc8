"""An M-tree (Ciaccia et al., 1997) for maximum inner product search over one shard of vectors.

The inner product is not a metric, so each vector is augmented with one extra component that gives
all vectors the same norm. For a query with 0 in that component, a higher inner product then means a
smaller Euclidean distance. Distances are only used for pruning; scores are always exact integers.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np

ROOT = 0
NO_SCORE = np.iinfo(np.int64).min + 1
# The rounding error in a distance stays well below this fraction of the norms involved.
_ROUNDING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. ``targets`` are vector ids in a leaf, or child pages with covering radii."""

    number: int
    is_leaf: bool
    targets: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, page_entries: int
) -> Iterator[Page]:
    """Bulk-load a tree and yield its pages. Median splits keep it balanced even with duplicates."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    page_numbers = count(ROOT + 1)
    pending = [(ROOT, np.arange(len(ids)), np.zeros(points.shape[1]))]
    while pending:
        page_number, members, parent = pending.pop()
        if len(members) <= page_entries:
            leaf_points = points[members]
            yield Page(
                page_number,
                True,
                ids[members],
                leaf_points,
                np.zeros(len(leaf_points)),
                _distances_from(parent, leaf_points),
            )
            continue
        partitions = [members]
        while 2 * len(partitions) <= page_entries and len(partitions[0]) > page_entries:
            partitions = [
                half for part in partitions for half in _bisect_members(points, part)
            ]
        pivots = np.array([_nearest_to_centroid(points[part]) for part in partitions])
        radii = np.array(
            [
                _distances_from(pivot, points[part]).max()
                for pivot, part in zip(pivots, partitions)
            ]
        )
        children = np.array([next(page_numbers) for _ in partitions])
        pending += zip(children.tolist(), partitions, pivots)
        yield Page(
            page_number, False, children, pivots, radii, _distances_from(parent, pivots)
        )


def _distances_from(point: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _nearest_to_centroid(points: np.ndarray) -> np.ndarray:
    return points[_distances_from(points.mean(axis=0), points).argmin()]


def _bisect_members(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Split the members in half by their relative distance to two far-apart pivots."""
    member_points = points[members]
    dist_to_first = _distances_from(
        member_points[_distances_from(member_points[0], member_points).argmax()],
        member_points,
    )
    dist_to_second = _distances_from(
        member_points[dist_to_first.argmax()], member_points
    )
    return np.array_split(
        members[np.argsort(dist_to_first - dist_to_second, kind="stable")], 2
    )


class Search:
    """Best-first top-k search for a batch of queries that traverse the tree together.

    Pages are kept in a min-heap keyed by a lower bound on their distance. A query prunes a page
    whose covering ball lies outside its search radius. It also prunes entries without computing
    their distance, by applying the triangle inequality to the stored parent distances.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._squares = np.einsum("ij,ij->i", queries, queries).astype(float)
        self._reach = np.full(len(queries), np.inf)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0

    def run(self, pages: Mapping[int, Page]) -> "Search":
        """Fill ``scores`` and ``ids`` by descending score, then id; pad with ``NO_SCORE``."""
        norm = pages[ROOT].parent_distances[0]
        query_norms = np.sqrt(self._squares)
        tolerance = _ROUNDING_TOLERANCE * (query_norms + norm)

        def scores_to_distances(
            query_idx: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                np.maximum(self._squares[query_idx, None] + norm**2 - 2.0 * scores, 0)
            )

        heap = [(0.0, 0.0, ROOT, np.inf, np.arange(len(query_norms)), query_norms)]
        while heap:
            *_, page_number, radius, query_idx, dist_to_parent = heapq.heappop(heap)
            page = pages[page_number]
            query_idx, entries = self._in_reach(page, radius, query_idx, dist_to_parent)
            if not len(query_idx):
                continue
            scores = self._inner_products(query_idx, page.points[entries], norm)
            if page.is_leaf:
                query_idx = self._offer(query_idx, page.targets[entries], scores)
                search_radii = scores_to_distances(
                    query_idx, self.scores[query_idx, -1:]
                )[:, 0]
                self._reach[query_idx] = search_radii + tolerance[query_idx]
                continue
            for entry, dist_to_pivot in zip(
                entries, scores_to_distances(query_idx, scores).T
            ):
                min_dist = dist_to_pivot.min()
                radius = page.radii[entry]
                priority = max(min_dist - radius, 0.0), min_dist, page.targets[entry]
                heapq.heappush(heap, (*priority, radius, query_idx, dist_to_pivot))
        return self

    def _in_reach(
        self,
        page: Page,
        radius: float,
        query_idx: np.ndarray,
        dist_to_parent: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        in_range = dist_to_parent - radius <= self._reach[query_idx]
        query_idx = query_idx[in_range]
        dist_to_parent = dist_to_parent[in_range]
        lower_bounds = (
            np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = lower_bounds <= self._reach[query_idx, None]
        return query_idx[is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )

    def _inner_products(
        self, query_idx: np.ndarray, points: np.ndarray, norm: float
    ) -> np.ndarray:
        """Compute exact inner products, using faster doubles when no sum can exceed 2 ** 53."""
        self.computed += len(query_idx) * len(points)
        n_dims = min(self._queries.shape[1], points.shape[1] - 1)
        dtype = (
            float
            if norm * np.sqrt(self._squares[query_idx].max()) < 2**52
            else np.int64
        )
        left = self._queries[query_idx, :n_dims]
        right = points[:, :n_dims]
        return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge a leaf into the top k and return the queries whose results may have changed."""
        scores[self._query_ids[query_idx, None] == ids] = NO_SCORE
        may_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[may_improve]
        scores = np.hstack([self.scores[query_idx], scores[may_improve]])
        ids = np.hstack([self.ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        return query_idx
