"""Pack document pieces into training sequences using bin completion (Korf, 2002).

Piece lengths are randomly partitioned into shards, so every shard has a similar distribution.
Within a shard, best-fit decreasing provides the initial packing. Branch and bound then fills one
sequence at a time, starting from the longest remaining piece. It tries only undominated
completions, and prunes branches that waste too much space to use fewer sequences than the best
known packing.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from moorline.llm.batches import lengths_to_offsets, parent_indices
from moorline.llm.tables import quoted_columns, materialize_and_clean_shuffles
from moorline.scratch import ship_package

Packing = list[list[int]]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    ``pieces`` must have a ``length`` column. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others are preserved. A shard's search stops when its packing is proven
    optimal, or after ``steps_per_piece`` steps per piece; every piece is assigned either way.

    Duplicate rows are packed separately, and pieces of equal length are assigned in input order.
    Both new columns are null if the length is null, non-positive or greater than ``capacity``.
    Empty input returns an empty result.
    """
    ship_package(pieces.sparkSession)
    piece = struct(*quoted_columns(pieces.drop("sequence_id", "offset"))).alias("piece")
    row_id = monotonically_increasing_id().alias("serial")
    indexed_pieces = materialize_and_clean_shuffles(
        pieces.select(piece, col("length").cast("long").alias("length"), row_id)
    )
    n_shards = max(1, -(-indexed_pieces.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
        packing = pack_by_bin_completion(
            shard["length"].to_pylist(), capacity, steps_per_piece * len(shard)
        )
        counts = [len(bin_items) for bin_items in packing]
        lengths = np.concatenate(packing)
        bin_indices = parent_indices(counts)
        starts = lengths_to_offsets(lengths)[:-1]
        offsets = starts - starts[lengths_to_offsets(counts)[bin_indices]]
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = bin_indices[length_order] * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "serial": shard["serial"],
                "sequence_id": sequence_ids,
                "offset": offsets[length_order],
            }
        )

    assignments = (
        indexed_pieces.filter(col("length").between(1, capacity))
        .select(
            "serial", "length", pmod(xxhash64("serial"), lit(n_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    return indexed_pieces.join(assignments, "serial", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Packing:
    """Assign each length, longest first, to the bin where it leaves the least free space."""
    packing: Packing = []
    bins_by_free_space: dict[int, Packing] = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if free_space_mask >> length:
            free_space = length + _lowest_bit(free_space_mask >> length)
            bin_items = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, bin_items = capacity, []
            packing.append(bin_items)
        bin_items.append(length)
        bins_by_free_space[free_space - length].append(bin_items)
        free_space_mask |= 1 << (free_space - length)
    return packing


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on unavoidable waste next to long pieces."""
    short_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = usable_length = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while short_lengths and short_lengths[-1] <= free_space:
            usable_length += short_lengths.pop()
        waste = waste + max(free_space - usable_length, 0)
        usable_length = max(usable_length - free_space, 0)
    return -(-(sum(lengths) + waste) // capacity)


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, steps: int
) -> Packing:
    """Return the best packing found within ``steps`` search steps.

    The result is never worse than best-fit decreasing, and is optimal given enough steps.
    """
    best, lower_bound = best_fit_decreasing(lengths, capacity), bin_count_lower_bound(
        lengths, capacity
    )
    remaining = _RemainingLengths(lengths, capacity, steps)
    total_length = sum(lengths)
    completed_bins: Packing = []
    waste, max_depth = 0, 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_length - waste

    branches = [remaining.fillings(get_waste_budget())]
    while branches and len(best) > lower_bound:
        completion = next(branches[-1], None)
        if completion:
            completed_bins.append(completion)
            waste += capacity - sum(completion)
            branches.append(remaining.fillings(get_waste_budget()))
            continue
        if len(completed_bins) > max_depth or not remaining.present:
            max_depth = max(max_depth, len(completed_bins))
            unpacked = list(remaining.counts.elements())
            remaining.steps -= len(unpacked)
            best = min(
                best, completed_bins + best_fit_decreasing(unpacked, capacity), key=len
            )
        if remaining.steps <= 0:
            break
        branches.pop()
        if completed_bins:
            waste -= capacity - sum(completed_bins.pop())
    return best


class _RemainingLengths:
    """A multiset of unpacked lengths. Bit ``n`` of ``present`` is set if length ``n`` remains.

    The generators remove the lengths they yield from the multiset and restore them when resumed.
    """

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity, self.steps = capacity, steps
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield undominated bins with the longest piece, by ascending waste up to ``max_waste``."""
        if not self.present:
            return
        longest = self.present.bit_length() - 1
        free_space = self.capacity - longest
        self._add(longest, -1)
        for waste in range(min(free_space, max_waste) + 1):
            for subset in self._summing_to(free_space - waste, longest):
                if not self._dominated(subset, waste):
                    yield [longest, *subset]
        self._add(longest, 1)

    def _add(self, length: int, delta: int) -> None:
        old_count = self.counts[length]
        self.counts[length] = old_count + delta
        if not old_count or not old_count + delta:
            self.present ^= 1 << length

    def _summing_to(self, target: int, max_length: int) -> Iterator[list[int]]:
        """Yield subsets of lengths up to ``max_length`` that sum to ``target``, longest first."""
        if not target:
            yield []
            return
        shortest = _lowest_bit(self.present)
        while self.steps > 0 and (
            candidate_mask := self.present & ((2 << min(max_length, target)) - 1)
        ):
            self.steps -= 1
            length = candidate_mask.bit_length() - 1
            if -(-target // length) * shortest > target:
                return
            for count in range(min(self.counts[length], target // length), 0, -1):
                self._add(length, -count)
                for shorter in self._summing_to(target - count * length, length - 1):
                    yield [length] * count + shorter
                self._add(length, count)
            max_length = min(length - 1, target - shortest)

    def _dominated(self, lengths: list[int], waste: int) -> bool:
        """Check whether a remaining piece can replace some of ``lengths`` without adding waste."""
        subset_sums = multi_item_sums = 0
        for length in lengths:
            multi_item_sums |= subset_sums << length
            subset_sums |= (subset_sums | 1) << length
        longer_mask = (subset_sums | 1) << 1 if waste else 0
        covered_waste = 1
        while covered_waste < waste:
            longer_mask |= longer_mask << min(covered_waste, waste - covered_waste)
            covered_waste *= 2
        return bool((multi_item_sums | longer_mask) & self.present)


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
