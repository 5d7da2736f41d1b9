"""Main text extraction from web pages using tag path ratios.

Article paragraphs share a tag path that has far more text and punctuation than other paths. Text length and
punctuation counts are aggregated per path and combined into one score, scores are smoothed across related paths,
and blocks that reach a threshold are kept. See Wu et al., "Web News Extraction via Path Ratios" (2013).
Each page is processed independently, so no shuffle is needed.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargelake.llm.batches import map_texts
from chargelake.llm.html_blocks import (
    HEADLINE_CONTAINER_MARKER,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    TagPath,
    parse_blocks,
)

DEFAULT_SCORE_THRESHOLD = 0.3

# Multipliers for scores inherited by a nested container, scores outside <main> or <article>, and scores outside
# the container that holds both the headline and its body text.
_NESTED_WEIGHT = 0.5
_OUTSIDE_ARTICLE_WEIGHT = 0.01
_OUTSIDE_HEADLINE_WEIGHT = 0.1

_MAX_LINK_DENSITY = 0.7

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。，、；：！？،؟।]")


@dataclass(slots=True)
class _PathStats:
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0
    containers: set[int] = field(default_factory=set)

    def fused(self) -> float:
        """Score the path by combining its non-link text length, punctuation count and their per-block averages.

        Text spread over many containers, such as comments and teasers, is penalized.
        """
        length = self.n_chars - self.n_link_chars
        n_marks = self.n_marks
        n_blocks = max(self.n_blocks, 1)
        n_containers = max(len(self.containers), 1)
        return math.sqrt(
            length
            * (length / n_blocks)
            * (n_marks + 1)
            * (n_marks / n_blocks + 1)
            / n_containers
        )


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html``, in page order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null, empty and
    boilerplate-only pages produce an empty string. Malformed markup is parsed leniently, with no limit on length or
    nesting depth. Duplicate rows are preserved, and an existing ``text`` column is replaced.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", threshold) for html in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", col("html")))


def extract_page_text(html: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    """Return the text of blocks whose smoothed score reaches ``threshold`` times the page maximum, including ties."""
    blocks, paths = parse_blocks(html)
    stats = [_PathStats() for _ in paths]
    for block in blocks:
        stat = stats[block.path]
        stat.n_blocks += 1
        stat.n_chars += len(block.text)
        stat.n_link_chars += block.n_link_chars
        stat.n_marks += len(_PUNCTUATION_PATTERN.findall(block.text))
        stat.containers.add(block.container)

    path_scores = _smooth_between_paths(
        paths, stats, _weight_by_location(paths, [stat.fused() for stat in stats])
    )
    scores = _smooth_in_page_order(blocks, paths, path_scores)
    cutoff = threshold * max(scores, default=0)
    return "\n\n".join(
        block.text
        for block, score in zip(blocks, scores, strict=True)
        if score >= cutoff and score > 0
    )


def _penalize_outside_paths(
    predicate: Callable[[TagPath], bool],
    factor: float,
    paths: list[TagPath],
    scores: list[float],
    min_score: float = 0,
) -> list[float]:
    """Penalize paths outside the matching subtrees if a path inside has a positive score of at least ``min_score``."""
    in_subtree = []
    for index, path in enumerate(paths):
        in_subtree.append(predicate(path) or (index > 0 and in_subtree[path.parent]))
    if not any(
        score > 0 and score >= min_score for score in compress(scores, in_subtree)
    ):
        return scores
    return [
        score if is_inside else score * factor
        for score, is_inside in zip(scores, in_subtree, strict=True)
    ]


def _weight_by_location(paths: list[TagPath], scores: list[float]) -> list[float]:
    """Penalize paths outside ``<main>``, ``<article>`` and the headline container.

    Teasers also use ``<article>``, so these tags are trusted only if they contain the highest-scoring path.
    """
    scores = _penalize_outside_paths(
        lambda path: path.tag == "main",
        _OUTSIDE_ARTICLE_WEIGHT,
        paths,
        scores,
        max(scores),
    )
    scores = _penalize_outside_paths(
        lambda path: path.tag == "article",
        _OUTSIDE_ARTICLE_WEIGHT,
        paths,
        scores,
        max(scores),
    )
    return _penalize_outside_paths(
        lambda path: path.name == HEADLINE_CONTAINER_MARKER,
        _OUTSIDE_HEADLINE_WEIGHT,
        paths,
        scores,
    )


def _smooth_between_paths(
    paths: list[TagPath], stats: list[_PathStats], path_scores: list[float]
) -> list[float]:
    """Propagate paragraph scores to neighbouring headings, lists and quotations.

    Paths that differ only in prose tags form a region and share its maximum score; a nested region inherits a
    fraction of its parent's score. Containers inside an article do not start new regions. Link lists keep their own
    score, and bare or linked text in a nested container inherits nothing, since it is typical of adverts.
    """
    scores = path_scores[:]
    in_article = []
    regions = []
    region_scores = [0.0] * len(paths)
    for index, path in enumerate(paths):
        in_article.append(
            path.tag == "article" or (index > 0 and in_article[path.parent])
        )
        is_structural = path.tag == "header" or (
            path.tag in PROSE_TAGS and not path.name
        )
        regions.append(
            regions[path.parent]
            if index and (is_structural or in_article[path.parent])
            else index
        )
        region_scores[regions[-1]] = max(region_scores[regions[-1]], scores[index])

    propagated = region_scores[:]
    for index, (path, stat, region) in enumerate(
        zip(paths, stats, regions, strict=True)
    ):
        if region == index and regions[path.parent]:
            propagated[region] = max(
                region_scores[region], _NESTED_WEIGHT * propagated[regions[path.parent]]
            )
        is_menu = (
            stat.n_link_chars > _MAX_LINK_DENSITY * stat.n_chars
            and path.tag not in HEADING_TAGS
        )
        if path.tag in PROSE_TAGS and not stat.n_link_chars:
            scores[index] = propagated[region]
        elif (path.tag in PROSE_TAGS or region == index) and not is_menu:
            scores[index] = region_scores[region]
    return scores


def _smooth_in_page_order(
    blocks: list[Block], paths: list[TagPath], path_scores: list[float]
) -> list[float]:
    """Raise each headline to the next block's score, and link-free prose to the minimum of its neighbours' scores."""
    padded = [0.0, *(path_scores[block.path] for block in blocks), 0.0]
    scores = []
    for block, prev_score, score, next_score in zip(
        blocks, padded, padded[1:], padded[2:], strict=False
    ):
        tag = paths[block.path].tag
        is_prose = tag in PROSE_TAGS and not block.n_link_chars
        scores.append(
            max(
                score,
                next_score if tag == "h1" else min(prev_score, next_score) * is_prose,
            )
        )
    return scores
