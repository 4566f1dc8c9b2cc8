"""Overlap detection and minimum interval covers for the time ranges of listed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from moorline.functions.columns import evaluate_once, case_when
from moorline.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from moorline.operators.lookups import join_lookup
from moorline.operators.ordering import along, next_non_null, running_max, slice_rows
from moorline.scratch import materialize

# Two files are considered contiguous if the gap between them does not exceed this.
GAP_TOLERANCE_MICROS = 60 * MICROS_PER_SECOND
# Each grid level in the overlap search has cells 2^3 times as wide as the previous level.
_GRID_STEP_BITS = 3
# Approximate cost of chaining one file in a single task, measured in slice rows.
_CHAIN_COST = 20


def _to_intervals(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return files with a positive duration, with ``start`` and ``end`` in microseconds."""
    intervals = files.select(
        "table_name",
        "file_id",
        *extra_columns,
        to_micros("start_time").alias("start"),
        to_micros("end_time").alias("end"),
    )
    return materialize(intervals).filter(col("start") < col("end"))


def file_overlaps(files: DataFrame) -> DataFrame:
    """Return the pairs of files in each stream whose time ranges overlap.

    Two files overlap if and only if one starts inside the other. Each file is binned on a grid
    with cells somewhat shorter than its duration, and joined only to files that start in those few
    cells. The cost scales with the number of overlaps, whether files span minutes or years.
    """
    grid = floor(log2(col("end") - col("start")) / _GRID_STEP_BITS) * _GRID_STEP_BITS
    intervals = _to_intervals(files, "listing").withColumn("grid", grid.cast("int"))
    file = struct("start", "file_id", "end", "listing")

    def to_cell(micros: Column) -> Column:
        return call_function("shiftright", micros, col("grid"))

    cells = explode(sequence(to_cell(col("start")), to_cell(col("end") - 1)))
    covered_cells = intervals.select(
        "table_name", "grid", cells.alias("cell"), file.alias("earlier")
    )
    grids = intervals.groupBy("table_name").agg(collect_set("grid").alias("grids"))
    start_cells = (
        join_lookup(intervals, grids, ["table_name"])
        .withColumn("grid", explode("grids"))
        .select(
            "table_name",
            "grid",
            to_cell(col("start")).alias("cell"),
            file.alias("later"),
        )
    )
    earlier, later = col("earlier"), col("later")
    return (
        covered_cells.join(start_cells, ["table_name", "grid", "cell"])
        .filter((earlier < later) & (later["start"] < earlier["end"]))
        .select(
            least(earlier["file_id"], later["file_id"]).alias("file_a"),
            greatest(earlier["file_id"], later["file_id"]).alias("file_b"),
            "table_name",
            from_micros(later["start"]).alias("overlap_start"),
            from_micros(least(earlier["end"], later["end"])).alias("overlap_end"),
            (earlier["listing"] == later["listing"]).alias("same_listing"),
        )
    )


def find_covering_chains(files: DataFrame) -> DataFrame:
    """Find the fewest files that cover each stream's time ranges, numbered by ``step``.

    Each step greedily selects the latest-ending file that is contiguous with the previous one. If
    there is none, the chain resumes at the next start time and that step is marked ``after_hole``.
    """
    intervals = _to_intervals(files)
    counts = intervals.groupBy("table_name").count()
    large_streams = counts.filter(col("count") * _CHAIN_COST > slice_rows(files))
    if large_streams.isEmpty():
        chains = _chain_in_one_pass(intervals)
    else:
        small_stream_intervals = join_lookup(
            intervals, large_streams, ["table_name"], "left_anti"
        )
        large_stream_intervals = materialize(
            join_lookup(intervals, large_streams, ["table_name"], "left_semi")
        )
        chains = _chain_in_one_pass(small_stream_intervals).unionByName(
            _chain_by_pointer_doubling(large_stream_intervals)
        )
    return chains.select(
        "table_name",
        col("step").cast("int"),
        "file_id",
        from_micros("start").alias("start_time"),
        from_micros("end").alias("end_time"),
        "after_hole",
    )


def _chain_in_one_pass(intervals: DataFrame) -> DataFrame:
    """Build chains in one pass in start order, for streams known to have few files.

    The last link is provisional: a better candidate that starts by its ``deadline`` replaces it,
    and the first later file that extends the coverage starts the next link.
    """

    def make_link(file: Column, covered_until: Column, after_gap: Column) -> Column:
        deadline = (covered_until + GAP_TOLERANCE_MICROS).alias("deadline")
        return array(
            struct(file.alias("file"), deadline, after_gap.alias("after_hole"))
        )

    def extend_chain(chain: Column, file: Column) -> Column:
        def replace_or_append(last_link: Column) -> Column:
            best = last_link["file"]
            within_deadline = file["start"] <= last_link["deadline"]
            ends_later = file["end"] > best["end"]
            is_better = ends_later | (
                (file["end"] == best["end"]) & (file["file_id"] < best["file_id"])
            )
            has_gap = file["start"] > best["end"] + GAP_TOLERANCE_MICROS
            covered_until = when(has_gap, file["start"]).otherwise(best["end"])
            finalized = F.slice(chain, 1, size(chain) - 1)
            return case_when(
                (
                    within_deadline & is_better,
                    concat(finalized, array(last_link.withField("file", file))),
                ),
                (ends_later, concat(chain, make_link(file, covered_until, has_gap))),
                otherwise=chain,
            )

        return evaluate_once(element_at(chain, -1), replace_or_append)

    sorted_files = sort_array(collect_list(struct("start", "end", "file_id")))
    first = col("files")[0]
    chain = aggregate(
        "files", make_link(first, first["start"], lit(False)), extend_chain
    )
    return (
        intervals.groupBy("table_name")
        .agg(sorted_files.alias("files"))
        .select("table_name", posexplode(chain).alias("index", "link"))
        .select(
            "table_name",
            (col("index") + 1).alias("step"),
            "link.file.*",
            "link.after_hole",
        )
    )


def _find_furthest_intervals(intervals: DataFrame) -> DataFrame:
    """For each endpoint (``reach``), find the file that extends it furthest and the next start."""
    endpoints = intervals.select(
        "table_name", explode(array("start", "end")).alias("reach")
    )
    probes = endpoints.distinct().withColumn("at", col("reach") + GAP_TOLERANCE_MICROS)
    events = intervals.withColumn("at", col("start")).unionByName(
        probes, allowMissingColumns=True
    )
    priority = struct("end", bitwise_not("file_id").alias("precedence"), "file_id")
    scanned_events = along(
        events.withColumn("is_probe", col("reach").isNotNull()),
        ["table_name"],
        ["at", "is_probe", "file_id"],
        best=running_max(when(~col("is_probe"), priority)),
        next_start=next_non_null("start"),
    )
    best_id = when(col("best.end") > col("reach"), col("best.file_id"))
    return scanned_events.filter("is_probe").select(
        "table_name", "reach", best_id.alias("best_id"), "next_start"
    )


def _chain_by_pointer_doubling(intervals: DataFrame) -> DataFrame:
    """Build chains of any length without collecting a whole stream into a single task.

    Every file is first linked to its successor. Each pass then follows the links from all steps
    found so far and doubles their stride, so a chain of n files takes log2(n) passes.
    """
    furthest = materialize(_find_furthest_intervals(intervals))
    join_keys = ["table_name", "reach"]

    def with_best_id(endpoints: DataFrame) -> DataFrame:
        return join_lookup(endpoints, furthest.select(*join_keys, "best_id"), join_keys)

    candidates = join_lookup(
        intervals.withColumn("reach", col("end")), furthest, join_keys
    )
    has_gap = col("best_id").isNull()
    resume_points = candidates.select(
        "table_name",
        "file_id",
        when(has_gap, col("next_start")).otherwise(col("reach")).alias("reach"),
        has_gap.alias("after_hole"),
    )
    links = with_best_id(resume_points).select(
        "file_id", col("best_id").alias("next_id"), "after_hole"
    )
    heads = with_best_id(
        intervals.groupBy("table_name").agg(F.min("start").alias("reach"))
    )
    steps = heads.selectExpr("best_id AS file_id", "1 AS step", "false AS after_hole")

    stride = 1
    while True:
        links = materialize(links)
        next_steps = steps.drop("after_hole").join(links, "file_id")
        steps = materialize(
            steps.union(
                next_steps.select("next_id", col("step") + stride, "after_hole")
            )
        )
        stride *= 2
        if steps.filter(col("step") == stride).isEmpty():
            return steps.join(intervals, "file_id")
        first_hops = links.select("file_id", col("next_id").alias("via"))
        links = join_lookup(
            first_hops, links.withColumnRenamed("file_id", "via"), ["via"]
        ).drop("via")
