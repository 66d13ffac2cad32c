"""Extract the main content of a web page and remove boilerplate, using a minimum cut.

A linear classifier gives each text block its log-odds of being content, which become its
capacity from the source or to the sink. Adjacent blocks and DOM siblings are connected by
smoothness edges, whose capacity is higher the closer the blocks are. The minimum cut is the
labelling with the lowest combined cost: a short line or a single link inside an article is kept,
and a long sentence inside a menu is dropped.

The classifier starts from prior weights that suit common layouts, and can be fitted to pages
labelled with their main text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windrow.llm.frames import map_texts, sanitize_text
from windrow.llm.html_blocks import Page
from windrow.llm.mincut import find_source_side
from windrow.llm.page_layout import Layout
from windrow.llm.training import fit_logistic

# Phrases typical of legal and advertising notices.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|our newsletter|^advertisement$",
    re.IGNORECASE,
)
_MAX_NOTICE_LENGTH = 400

# The penalty for giving two sibling blocks different labels.
_SMOOTHNESS = 1.5
_CAPACITY_PER_UNIT = 100

# For fitting, features are quantized to this many steps, leaving under 30,000 distinct examples.
_FEATURE_STEPS = 20
_EXAMPLES_SCHEMA = pa.schema(
    {"steps": pa.list_(pa.int32()), "content": pa.bool_(), "blocks": pa.int64()}
)


class BlockFeatures(NamedTuple):
    """A block's features, each from 0 to 1, or the corresponding classifier weights."""

    constant: float
    in_main_region: float
    in_article: float
    in_boilerplate: float
    headline: float
    length: float
    link_share: float
    notice: float


# Each feature's contribution to the log-odds that a block is content, before any fitting.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-2.0,
    in_main_region=4.0,
    in_article=1.5,
    in_boilerplate=-14.0,
    headline=2.5,
    length=1.5,
    link_share=-6.5,
    notice=-4.5,
)


def _extract_block_features(page: Page) -> Iterator[BlockFeatures]:
    layout = Layout(page)
    for index, block in enumerate(page.blocks):
        container_index = block.holder.number
        text = block.text
        could_be_notice = (
            not layout.in_article[container_index] and len(text) <= _MAX_NOTICE_LENGTH
        )
        yield BlockFeatures(
            constant=1,
            in_main_region=index in layout.main_region,
            in_article=layout.in_article[container_index],
            in_boilerplate=layout.in_boilerplate[container_index],
            headline=index == layout.headline,
            length=min(math.log2(1 + len(text) / 25) / 3, 1),
            link_share=block.link_share,
            notice=could_be_notice and bool(_NOTICE_PATTERN.search(text)),
        )


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count blocks by quantized features and label, within each batch of pages."""
    for batch in batches:
        counts = Counter()
        for markup, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
            page = Page(markup)
            lines = {" ".join(line.split()) for line in text.split("\n")}
            for block, features in zip(page.blocks, _extract_block_features(page)):
                quantized = tuple(round(_FEATURE_STEPS * value) for value in features)
                counts[quantized, block.text in lines] += 1
        if counts:
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())], _EXAMPLES_SCHEMA
            )


def fit_block_weights(
    pages_df: DataFrame, html_col: str = "html", text_col: str = "text"
) -> BlockFeatures:
    """Fit the classifier to all pages, where ``text_col`` holds the content blocks, one per line.

    Identical examples are aggregated, so the data collected to the driver is bounded. A page with
    null text is unlabelled and ignored; one with empty text is all boilerplate. Duplicate pages
    count each time. A feature that no block has keeps its prior weight, and an empty input returns
    the prior weights.
    """
    examples = (
        pages_df.where(F.isnotnull(text_col))
        .select(
            sanitize_text(html_col).alias("html"), sanitize_text(text_col).alias("text")
        )
        .mapInArrow(_count_examples, from_arrow_schema(_EXAMPLES_SCHEMA))
        .groupBy("steps", "content")
        .sum("blocks")
        .collect()
    )
    if not examples:
        return PRIOR_WEIGHTS
    quantized, labels, counts = map(np.array, zip(*sorted(examples)))
    weights = fit_logistic(
        quantized / _FEATURE_STEPS, labels, counts, np.array(PRIOR_WEIGHTS)
    )
    return BlockFeatures(*weights.tolist())


def _iter_smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    """Connect each block to the previous block and its last same-tag sibling, if not adjacent."""
    max_capacity = _SMOOTHNESS * _CAPACITY_PER_UNIT
    last_sibling = {}
    for index, block in enumerate(page.blocks):
        if index:
            yield index - 1, index, round(
                max_capacity / max(block.distance - 1, 1) ** 2
            )
        element = page.elements[block.holder.block]
        sibling = last_sibling.get((element.parent, element.tag), index - 1)
        if sibling < index - 1:
            yield sibling, index, round(max_capacity / 2)
        last_sibling[element.parent, element.tag] = index


def extract_main_text(markup: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    page = Page(markup)
    log_odds = (
        sum(map(mul, weights, features)) for features in _extract_block_features(page)
    )
    terminal_capacities = [round(_CAPACITY_PER_UNIT * value) for value in log_odds]
    content_mask = find_source_side(terminal_capacities, _iter_smoothness_edges(page))
    return "\n".join(
        block.text for block, keep in zip(page.blocks, content_mask) if keep
    )


def with_main_text(
    pages_df: DataFrame, html_col: str = "html", weights: BlockFeatures = PRIOR_WEIGHTS
) -> DataFrame:
    """Add ``text``: the content blocks of each full page, one per line, without a shuffle.

    Character references are decoded, and whitespace inside a block is collapsed. A null, empty or
    all-boilerplate page produces an empty string. A block is dropped if both labels cost the same.
    All rows are preserved, an empty input produces an empty result, and an existing ``text`` column
    is replaced.
    """

    def extract_batch(markups: pa.Array) -> pa.Array:
        texts = (extract_main_text(markup, weights) for markup in markups.to_pylist())
        return pa.array(texts, pa.string())

    return pages_df.withColumn("text", map_texts(html_col, extract_batch, "string"))
