"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass is context-free: long prose with high stop-word density is good, while links, keyword
lists and blocks marked up as menus, adverts or comments are bad. Short and borderline blocks remain
undecided. The second pass labels those based on their nearest decided neighbours.

If the markup identifies an article, everything outside it is discarded and its boundaries count as good
neighbours. This preserves very short articles, tables and text in other languages.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ovenlog.llm.documents import null_to_empty
from ovenlog.llm.html_blocks import Block, split_blocks
from ovenlog.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"
NO_PROSE = "no prose"
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Minimum fraction of the page's text for an article without a headline. Anything smaller is treated as a teaser.
MIN_ARTICLE_SHARE = 0.25


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` extracted from each row's full ``html``, without a shuffle.

    The text contains the good blocks in page order, one per line. It is empty if the page is null, empty
    or has no good blocks. Duplicate rows, null ids and null URLs are processed normally. Other columns
    are ignored, and empty input yields no rows.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py(), rules) for page in htmls),
            pa.string(),
            size=len(htmls),
        )

    return pages.select(
        "page_id",
        "url",
        arrow_udf(extract_batch, "string")(null_to_empty("html")).alias("text"),
    )


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = split_blocks(page)
    article_blocks = _find_article_blocks(blocks)
    blocks = article_blocks or blocks
    labels = _label_blocks(blocks, rules, is_article=bool(article_blocks))
    labels = _resolve_undecided_blocks(blocks, labels, is_article=bool(article_blocks))
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def classify_block(block: Block, rules: BlockRules, is_article: bool = False) -> str:
    """Classify a block by link density, length and stop-word density, ignoring its neighbours."""
    max_link_density = (
        rules.max_article_link_density if is_article else rules.max_link_density
    )
    is_headline = is_article and block.element.tag == "h1"
    if block.is_furniture or (
        block.link_density > max_link_density and not is_headline
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(punctuation) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEAR_GOOD if stop_density >= rules.low_stop_density else NO_PROSE


def _find_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the non-boilerplate blocks in the page's article, falling back to its main element."""

    def count_non_link_chars(subset: Iterable[Block]) -> float:
        return sum(len(block.text) * (1 - block.link_density) for block in subset)

    content = [block for block in blocks if not block.is_furniture]
    article_blocks = [block for block in content if block.element.in_article]
    main_blocks = [block for block in content if block.element.in_main]
    for region in filter(None, (article_blocks, main_blocks)):
        if any(block.element.tag == "h1" for block in region) or count_non_link_chars(
            region
        ) >= MIN_ARTICLE_SHARE * count_non_link_chars(content):
            return region
    return []


def _label_blocks(
    blocks: Sequence[Block], rules: BlockRules, is_article: bool
) -> list[str]:
    """Assign first-pass labels. Non-prose blocks are bad unless they are in the article or have a good sibling."""
    labels = [classify_block(block, rules, is_article) for block in blocks]
    if GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    prose_parents = {
        block.element.parent for block, label in zip(blocks, labels) if label == GOOD
    }
    return [
        (
            label
            if label != NO_PROSE
            else SHORT if is_article or block.element.parent in prose_parents else BAD
        )
        for block, label in zip(blocks, labels)
    ]


def _resolve_undecided_blocks(
    blocks: Sequence[Block], labels: Sequence[str], is_article: bool
) -> list[str]:
    """Label each undecided block based on the nearest decided block on either side."""
    boundary_label = GOOD if is_article else BAD
    shared_depths = [0, *(block.shared_depth for block in blocks[1:]), 0]
    left_neighbours = _nearest_decided(labels, shared_depths, boundary_label)
    right_neighbours = _nearest_decided(
        labels[::-1], shared_depths[::-1], boundary_label
    )[::-1]
    prose_contexts = {
        (block.element.parent, block.element.tag)
        for block, label in zip(blocks, labels)
        if label == GOOD
    }

    def infer_label(
        block: Block, label: str, left: tuple[int, str], right: tuple[int, str]
    ) -> str:
        if left[1] == right[1]:
            return right[1]
        tag = block.element.tag
        if tag == "h1" or (is_article and tag not in HEADING_TAGS):
            return GOOD
        if tag in HEADING_TAGS:
            return right[1]
        if left[0] != right[0]:
            return max(left, right)[1]
        in_prose_context = (block.element.parent, tag) in prose_contexts
        return GOOD if in_prose_context and (label == NEAR_GOOD or tag == "p") else BAD

    return [
        label if label in (GOOD, BAD) else infer_label(block, label, left, right)
        for block, label, left, right in zip(
            blocks, labels, left_neighbours, right_neighbours
        )
    ]


def _nearest_decided(
    labels: Sequence[str], shared_depths: Sequence[int], boundary_label: str
) -> list[tuple[int, str]]:
    """Return (common ancestor depth, label) of the nearest preceding decided block, for each block."""
    neighbours = []
    depth = 0
    last_label = boundary_label
    for i, shared_depth in enumerate(shared_depths[: len(labels)]):
        if i and labels[i - 1] in (GOOD, BAD):
            depth, last_label = shared_depth, labels[i - 1]
        depth = min(depth, shared_depth)
        neighbours.append((depth, last_label))
    return neighbours
