"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block of a page is a node. A logistic classifier's log odds that it is content set its capacity to
the source or the sink. Consecutive and sibling blocks are joined by edges whose capacity decreases with
their distance in the DOM tree. The cut therefore keeps a short line inside an article, and drops a
long one surrounded by links. Pages are independent, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.frames import Columns, map_texts
from ratehouse.llm.min_cut import find_source_side
from ratehouse.llm.page_blocks import (
    BOILERPLATE,
    CONTENT,
    UNMARKED,
    Block,
    Element,
    parse_blocks,
)

# Capacities are integers, in hundredths of a nat.
_LOG_ODDS_SCALE = 100
# Markup labels outweigh the classifier's feature-based score.
_MARK_NATS, _MAX_SHAPE_NATS = 8.0, 4.0
_MAX_TREE_DISTANCE = 8
_PROSE_TAGS = ("p", "blockquote", "pre")


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic model of whether a block is content. The default weights are the prior used for fitting.

    The features, in order: intercept, log length, fraction of link text, ends with sentence
    punctuation, is a paragraph, is a heading, and is inside the page's main container.
    """

    weights: tuple[float, ...] = (-3.0, 0.5, -4.0, 0.5, 0.5, 1.0, 4.0)


def fit_classifier(
    pages: DataFrame,
    max_pages: int = 1000,
    prior: BlockClassifier = BlockClassifier(),
    l2_penalty: float = 0.1,
) -> BlockClassifier:
    """Fit a classifier on the blocks labelled by their markup, for use on unlabelled blocks.

    At most ``max_pages`` page ids are sampled by hash. ``l2_penalty`` is the per-block penalty for
    deviating from the prior, which is returned unchanged if no block is labelled.
    """
    sampled_ids = (
        pages.select("page_id")
        .orderBy(F.xxhash64("page_id"), "page_id")
        .limit(max_pages)
    )
    sample = pages.select("page_id", F.col("html").alias("text")).join(
        F.broadcast(sampled_ids), "page_id", "left_semi"
    )

    def build_examples(batch: pa.RecordBatch, htmls: list[bytes]) -> Columns:
        blocks = [parse_blocks(html.decode(errors="replace")) for html in htmls]
        return [
            vector for page in blocks for vector in _extract_block_features(page)
        ], [b.element.mark for page in blocks for b in page]

    # Features are rounded, so there are at most a few thousand distinct vectors to collect.
    grouped_examples = (
        map_texts(sample, build_examples, "shape array<double>, mark int")
        .filter("mark != 0")
        .groupBy("shape", "mark")
    )
    rows = sorted(grouped_examples.count().collect())
    if not rows:
        return prior
    features, labels, sample_weights = map(np.array, zip(*rows, strict=True))
    is_content = labels == CONTENT
    # Balance the classes so that both have the same total weight.
    sample_weights = sample_weights / (
        2 * np.bincount(is_content, sample_weights)[is_content.astype(int)]
    )
    return BlockClassifier(
        _fit_logistic_regression(
            features, is_content, sample_weights, np.array(prior.weights), l2_penalty
        )
    )


def extract(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    smoothness: float = 1.5,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each input row.

    Content blocks are joined by newlines in page order, with character references decoded and
    whitespace collapsed. The text is empty for a null page or one without content. ``smoothness`` is
    the cost in nats of separating two adjacent blocks with the same parent; on a tie the block is dropped.
    """

    def extract_batch(batch: pa.RecordBatch, htmls: list[bytes]) -> Columns:
        texts = [
            extract_page_text(html.decode(errors="replace"), classifier, smoothness)
            for html in htmls
        ]
        return batch["page_id"], batch["url"], texts

    typed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").alias("text"),
    )
    return map_texts(
        typed_pages, extract_batch, "page_id long, url string, text string"
    )


def extract_page_text(html: str, classifier: BlockClassifier, smoothness: float) -> str:
    """Return the main text of one page."""
    blocks = parse_blocks(html)
    if not blocks:
        return ""
    labels = np.array([block.element.mark for block in blocks], float)
    if _has_content_markup(blocks):
        # If a page marks up its content, the unmarked blocks are probably boilerplate.
        labels[labels == UNMARKED] = BOILERPLATE / 2
    feature_scores = np.clip(
        np.array(_extract_block_features(blocks)) @ classifier.weights,
        -_MAX_SHAPE_NATS,
        _MAX_SHAPE_NATS,
    )
    # Link lists also appear inside articles, so the content label only counts for a block's non-link text.
    markup_scores = np.where(
        labels == CONTENT,
        [1 if b.is_heading else 1 - b.link_share for b in blocks],
        labels,
    )
    scaled_log_odds = (
        np.rint(_LOG_ODDS_SCALE * (feature_scores + _MARK_NATS * markup_scores))
        .astype(int)
        .tolist()
    )
    edges = (
        (a, b, round(_LOG_ODDS_SCALE * smoothness * proximity))
        for a, b, proximity in _iter_neighbour_pairs(blocks)
    )
    return "\n".join(
        block.text
        for block in compress(blocks, find_source_side(scaled_log_odds, edges))
    )


def _has_content_markup(blocks: list[Block]) -> bool:
    """Check whether the content markup covers a full article, not just a logo or date with a content-like name."""
    marked, unmarked = (
        [block for block in blocks if block.element.mark == label]
        for label in (CONTENT, UNMARKED)
    )
    is_mostly_marked = sum(len(block.text) for block in marked) > sum(
        len(block.text) for block in unmarked
    )
    return is_mostly_marked or {"h1", "p"} <= {block.element.tag for block in marked}


def _extract_block_features(blocks: list[Block]) -> list[list[float]]:
    main_container = _find_main_container(blocks)
    return [
        [
            1.0,
            float(min(round(math.log2(len(block.text))), 9) - 6),
            round(block.link_share, 1),
            float(block.text[-1] in '.!?…。"”'),
            float(block.element.tag in _PROSE_TAGS),
            float(block.is_heading),
            float(
                main_container
                in (
                    block.element,
                    _get_parent_container(block.element),
                    _get_parent_container(_get_parent_container(block.element)),
                )
            ),
        ]
        for block in blocks
    ]


def _find_main_container(blocks: list[Block]) -> Element | None:
    """Return the element whose children have the most non-link text. Grandchildren count half; an h1 doubles the total."""
    text_lengths: Counter[Element] = Counter()
    containers_with_title = set()
    for block in blocks:
        if block.element.mark != BOILERPLATE:
            parent = _get_parent_container(block.element)
            n_chars = len(block.text) * (1 - block.link_share)
            text_lengths[parent] += n_chars
            text_lengths[_get_parent_container(parent)] += n_chars / 2
            if block.element.tag == "h1":
                containers_with_title.add(parent)
    return max(
        text_lengths,
        key=lambda element: text_lengths[element]
        * (1 + (element in containers_with_title)),
        default=None,
    )


def _get_parent_container(element: Element) -> Element:
    return element.parent.box if element.parent else element


def _iter_neighbour_pairs(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Pair each block with the next block and its next sibling, yielding their indices and proximity from 0 to 1."""
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        yield i, i + 1, (
            2 / max(_tree_distance(block.element, next_block.element), 2)
        ) ** 2
    last_index_by_parent: dict[Element, int] = {}
    for i, block in enumerate(blocks):
        sibling = last_index_by_parent.get(
            parent := _get_parent_container(block.element)
        )
        if sibling is not None and sibling < i - 1:
            yield sibling, i, 0.5
        last_index_by_parent[parent] = i


def _tree_distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b and steps < _MAX_TREE_DISTANCE:
        a, b = (
            (_get_parent_container(a), b)
            if a.depth >= b.depth
            else (a, _get_parent_container(b))
        )
        steps += 1
    return steps


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> tuple[float, ...]:
    """Fit a ridge logistic regression. Steps use an upper bound on the Hessian, so each one reduces the loss."""
    hessian_bound = (features.T * sample_weights) @ features / 4 + l2_penalty * np.eye(
        len(prior)
    )
    coefficients, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-9:
        errors = 1 / (1 + np.exp(-features @ coefficients)) - labels
        step = np.linalg.solve(
            hessian_bound,
            features.T @ (sample_weights * errors)
            + l2_penalty * (coefficients - prior),
        )
        coefficients = coefficients - step
    return tuple(coefficients.tolist())
