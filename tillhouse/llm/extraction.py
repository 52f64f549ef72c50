"""Extract the main text of web pages using minimum-cut labelling.

Each block of a page is a graph node. A classifier's log-odds that the block is content set the capacity
of its source or sink edge. Pairwise edges connect blocks that are adjacent in the page or close in the DOM
tree, and penalise labelling them differently. The source side of the minimum cut is the main content.
"""

import math
import operator
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.markup import HEADINGS, SENTENCE_ENDS, Block, Zone, parse_blocks
from tillhouse.llm.min_cut import find_source_side
from tillhouse.llm.samples import sample_by_hash
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    make_struct_udf,
    with_struct_fields,
)

# Prior log-odds weight of each classifier feature. No feature acts as a hard constraint.
_PRIOR = {
    "constant": -5.3,
    "log_length": 0.5,
    "link_share": -4.0,
    "ends_sentence": 1.0,
    "heading": 0.5,
    "in_principal": 4.8,
    "in_article": 1.0,
    "in_main": 0.6,
    "in_frame": -7.0,
    "in_aside": -7.0,
    "suspect": -1.5,
}
PRIOR_WEIGHTS = tuple(_PRIOR.values())
_PRIOR_STRENGTH_PER_BLOCK = 1.0
_INFORMATIVE_LENGTH = 256

# Score multipliers for a container's zone and for containing a title, used to select the main container.
_ZONE_FACTORS = {Zone.UNMARKED: 1, Zone.MAIN: 2, Zone.ARTICLE: 3}
_TITLE_FACTOR = 3
# Penalties for giving different labels to adjacent blocks, DOM siblings and adjacent DOM cousins.
_ADJACENT, _SIBLINGS, _COUSINS = 0.3, 1.2, 0.5
_CAPACITY_UNIT = 0.01


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each page's ``html``, joined by spaces in document order.

    Null HTML, or HTML with no content, yields an empty string. When both labels have the same cost,
    a block is labelled boilerplate. Each row is processed in full and independently. Input columns are
    preserved, except that an existing ``text`` column is replaced.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            {
                "text": [
                    extract_page_text(html or "", weights) for html in batch.to_pylist()
                ]
            }
            for batch in batches
        )

    return with_struct_fields(
        pages,
        make_struct_udf(extract_batches, "text string")(col("html").cast("string")),
        "text",
    )


def fit_block_weights(pages: DataFrame, max_pages: int = 1000) -> tuple[float, ...]:
    """Fit the block classifier on a hash-based sample of at most ``max_pages`` distinct pages.

    Pages are unlabelled, so both text and markup feature weights are fitted to pseudo-labels from the
    minimum cut under ``PRIOR_WEIGHTS``. Empty input returns ``PRIOR_WEIGHTS``.
    """

    def generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            parsed_pages = [parse_blocks(html) for html in batch["text"].to_pylist()]
            yield {
                "features": [
                    [round(value, 1) for value in row]
                    for blocks in parsed_pages
                    for row in _features(blocks)
                ],
                "content": [
                    label
                    for blocks in parsed_pages
                    for label in _classify_blocks(blocks, PRIOR_WEIGHTS)
                ],
            }

    texts = pages.select(col("html").cast("string").alias("text"))
    sample = sample_by_hash(texts, "text", max_pages).dropna().distinct()
    grouped = map_batches(
        sample, generate_examples, "features array<double>, content boolean"
    ).groupBy("features", "content")
    rows = sorted(grouped.count().collect())
    features = np.array([row.features for row in rows]).reshape(-1, len(PRIOR_WEIGHTS))
    labels, counts = (
        np.array([row[name] for row in rows], float) for name in ("content", "count")
    )
    prior_strength = 1 + _PRIOR_STRENGTH_PER_BLOCK * counts.sum()
    return tuple(
        fit_logistic(
            features, labels, counts, np.array(PRIOR_WEIGHTS), prior_strength
        ).tolist()
    )


def extract_page_text(html: str, weights: Sequence[float]) -> str:
    """Return the main text of a single HTML page."""
    blocks = parse_blocks(html)
    return " ".join(
        block.text
        for block, is_content in zip(blocks, _classify_blocks(blocks, weights))
        if is_content
    )


def _classify_blocks(blocks: list[Block], weights: Sequence[float]) -> list[bool]:
    logits = (
        sum(map(operator.mul, weights, features)) for features in _features(blocks)
    )
    edges = ((u, v, round(cost / _CAPACITY_UNIT)) for u, v, cost in _smoothness(blocks))
    return find_source_side([round(logit / _CAPACITY_UNIT) for logit in logits], edges)


def _features(blocks: list[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's feature vector, ordered to match the weights."""
    main_container = _find_main_container(blocks)
    for block in blocks:
        yield (
            1.0,
            math.log2(min(len(block.text), _INFORMATIVE_LENGTH)),
            block.link_share,
            float(block.text[-1] in SENTENCE_ENDS),
            float(block.tag in HEADINGS),
            float(
                main_container
                in (
                    block.container or block.parent,
                    block.container or block.grandparent,
                )
            ),
            *(
                float(block.zone == zone and main_container == block.container)
                for zone in (Zone.ARTICLE, Zone.MAIN)
            ),
            *(float(block.zone == zone) for zone in (Zone.FRAME, Zone.ASIDE)),
            float(block.suspect),
        )


def _find_main_container(blocks: list[Block]) -> int | None:
    """Return the element with the highest text score: a marked container or, for unmarked text, a block's parent."""
    scores = Counter()
    with_title = {
        block.container or block.parent for block in blocks if block.tag == "h1"
    }
    for block in blocks:
        factor = _ZONE_FACTORS.get(block.zone, 0)
        scores[block.container or block.parent] += factor * (
            1 + len(block.text) * (1 - block.link_share)
        )
    return max(
        scores,
        key=lambda node: scores[node] * (_TITLE_FACTOR if node in with_title else 1),
        default=None,
    )


def _smoothness(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield pairwise smoothness edges as ``(u, v, cost)``. Label changes across zone boundaries are not penalised."""
    last_child: dict[tuple[int, Zone], int] = {}
    for index, block in enumerate(blocks):
        if index and (previous := blocks[index - 1]).zone == block.zone:
            are_cousins = previous.parent != block.parent and {
                previous.parent,
                previous.grandparent,
            } & set(block[-2:])
            yield index - 1, index, _ADJACENT + (_COUSINS if are_cousins else 0.0)
        if (block.parent, block.zone) in last_child:
            yield last_child[block.parent, block.zone], index, _SIBLINGS
        last_child[block.parent, block.zone] = index
