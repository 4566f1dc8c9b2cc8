"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

An article's blocks share a few tag paths with high text length and punctuation counts, both in
total and per block. These four features are combined into one score per path, smoothed across
nearby paths in the tree, and compared with a threshold relative to the page's highest score.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from functools import cache
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moorline.llm.batches import Batches, map_text_batches
from moorline.llm.html_blocks import HEADINGS, Block, TagPath, extract_text_blocks

_PUNCTUATION = re.compile("[.,;:!?、。，；：！？،؟।]")
# Score multiplier for paths outside a <main> or <article> element.
_OUTSIDE_MAIN_WEIGHT = 0.1
# Decay applied when a container's score propagates to its parent and child containers.
_NEIGHBOR_DECAY = 0.8


def extract_main_text(pages: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Apply ``main_text`` to each page, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Pages are independent, so no shuffle is needed. Null or empty ``html`` produces empty text, and
    other nulls are preserved. Pages of any length or depth are parsed in full, in linear time.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns an empty
    result.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = [main_text(page, threshold) for page in batch["html"].to_pylist()]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), "html"
    )
    text_df = map_text_batches(
        html_df, extract_batches, "page_id long, url string, text string", column="html"
    )
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(page: str, threshold: float = 0.7) -> str:
    """Join with spaces the blocks whose path scores at least ``threshold`` times the maximum.

    Tied paths are kept together. Text marked up as a menu, header, footer, sidebar, notice, ad,
    form or comment is removed as boilerplate before scoring. Forms and layout containers that wrap
    the headline and the bulk of the text are not treated as boilerplate.
    """
    blocks = _remove_boilerplate(extract_text_blocks(page))
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    scores = {
        path: _score_path(path_blocks) for path, path_blocks in blocks_by_path.items()
    }
    scores = _smooth_scores(
        scores | _boost_sibling_sections(scores, blocks_by_path), blocks_by_path
    )
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text for block in blocks if scores[block.path] >= min_score > 0
    )


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    content_blocks = [block for block in blocks if not block.path.furniture]
    if any(block.path.in_main for block in content_blocks):
        return content_blocks
    allowed_wrappers = {None, *_find_content_wrappers(blocks)}
    return [block for block in blocks if block.path.furniture in allowed_wrappers]


def _find_content_wrappers(blocks: list[Block]) -> list[TagPath]:
    """Find forms and layout containers that enclose both the headline and the text's midpoint."""
    end_offsets = list(accumulate(len(block.text) for block in blocks))
    mid_index = bisect_left(end_offsets, end_offsets[-1] / 2) if end_offsets else 0
    headlines = [block.path for block in blocks[:mid_index] if block.path.tag == "h1"]
    if not headlines:
        return []
    headline_wrappers = {
        path for path in headlines[-1].all_furniture() if path.may_wrap
    }
    return list(
        takewhile(
            headline_wrappers.__contains__, blocks[mid_index].path.all_furniture()
        )
    )


def _non_link_ratio(blocks: list[Block]) -> float:
    return 1 - sum(block.link_chars for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _score_path(blocks: list[Block]) -> float:
    """Score a path using the geometric mean of its total and per-block length and punctuation."""
    length = sum(len(block.text) for block in blocks)
    punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    score = (
        length * punct_count * (length / len(blocks)) * (punct_count / len(blocks))
    ) ** 0.25
    return (
        score
        * _non_link_ratio(blocks)
        * (1 if blocks[0].path.in_main else _OUTSIDE_MAIN_WEIGHT)
    )


def _boost_sibling_sections(
    scores: dict[TagPath, float], blocks_by_path: dict[TagPath, list[Block]]
) -> dict[TagPath, float]:
    """Boost prose scores in sibling sections so that shorter sections are not dropped.

    All prose in the main element gets the highest prose score there. Elsewhere a sibling may
    contain user comments, so its boost depends on its per-block score relative to the top sibling,
    regardless of block count. Articles are skipped because each is already a single container.
    """

    @cache
    def find_section_parent(container: TagPath) -> TagPath:
        ancestor = container.parent
        while (
            ancestor.parent and len(ancestor.children) == 1 and ancestor not in scores
        ):
            ancestor = ancestor.parent
        return ancestor

    def score_per_block(path: TagPath) -> float:
        return scores[path] / len(blocks_by_path[path]) ** 0.5

    siblings: dict[TagPath | None, list[TagPath]] = defaultdict(list)
    for path, blocks in blocks_by_path.items():
        if path.container and not path.in_article and _has_sentences(blocks):
            siblings[
                None if path.in_main else find_section_parent(path.container)
            ].append(path)
    boosted_scores = {}
    for paths in siblings.values():
        best_path = max(paths, key=scores.get)
        for path in paths:
            similarity = (
                1
                if path.in_main
                else min(1, score_per_block(path) / score_per_block(best_path))
            )
            boosted_scores[path] = max(scores[path], similarity * scores[best_path])
    return boosted_scores


def _has_sentences(blocks: list[Block]) -> bool:
    has_punctuation = any(_PUNCTUATION.search(block.text) for block in blocks)
    return has_punctuation and _non_link_ratio(blocks) > 0.5


def _smooth_scores(
    scores: dict[TagPath, float], blocks_by_path: dict[TagPath, list[Block]]
) -> dict[TagPath, float]:
    """Propagate high scores to nearby paths so that headings and lists stay with their prose.

    Paths in the same container share its maximum score. That score also propagates, with decay,
    to direct child and parent containers. Outside any container, only headings inherit a
    container's score. Link lists are never boosted.
    """
    container_max: dict[TagPath | None, float] = defaultdict(float)
    child_max: dict[TagPath | None, float] = defaultdict(float)
    for path, score in scores.items():
        container_max[path.container] = max(container_max[path.container], score)
        child_max[_parent_container(path)] = max(
            child_max[_parent_container(path)], score
        )

    def smooth_score(path: TagPath) -> float:
        parent_score = (
            container_max[_parent_container(path)] if _parent_container(path) else 0
        )
        child_score = (
            child_max[path.container] if path.container or path.tag in HEADINGS else 0
        )
        smoothed = max(
            container_max[path.container],
            _NEIGHBOR_DECAY * max(parent_score, child_score),
        )
        is_prose = path.tag in HEADINGS or _non_link_ratio(blocks_by_path[path]) > 0.25
        return smoothed if is_prose else scores[path]

    return {path: smooth_score(path) for path in scores}


def _parent_container(path: TagPath) -> TagPath | None:
    """Return the container enclosing ``path.container``, or None for the page root."""
    return path.container and path.container.parent.container
