"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by link density, length and stop word density.
Blocks that are too short to classify stay undecided. The second pass labels those from their
nearest classified neighbours, since both article text and boilerplate tend to be contiguous.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.corpus import encode_utf8
from ringledger.llm.html_blocks import Block, Region, split_blocks
from ringledger.llm.tasks import Columns, map_batches

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is
    it its more no not of on one or our out she so than that the their them there they this to up was we were
    what when which who will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in
    ist mit nach nicht noch oder sich sie sind um und von war wie wir wird zu zum zur
    à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on ou par pas plus pour
    que qui sa se ses son sont sur un une vous
    al como con de del el en es esta este ha la las le lo los más no o para pero por que se sin su sus un una y
    """.split())


class BlockLabel(Enum):
    """First-pass block classification. ``GOOD`` and ``BAD`` are final; the others depend on context."""

    GOOD = "good"
    BAD = "bad"
    LIKELY = "likely"
    UNSURE = "unsure"


class _Neighbour(NamedTuple):
    is_good: bool
    container: int | None


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.7
    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.12
    many_stop_words: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``: the main content blocks of ``html`` in order, joined by blank lines.

    Null, empty and boilerplate-only pages produce empty text. Each page is processed independently
    and produces one row, so ids and URLs may be null or duplicated. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html.decode(errors="replace"), rules)
            for html in batch["html"].to_pylist()
        ]
        return batch["page_id"], batch["url"], texts

    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        encode_utf8("html").alias("html"),
    )
    return map_batches(
        input_df, extract_batch, "page_id bigint, url string, text string"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = [block for block in split_blocks(html) if not _is_boilerplate(block)]
    labels = [_classify_block(block, rules) for block in blocks]

    # If the markup identifies an article containing enough of the prose, drop all blocks outside it.
    prose_blocks = [
        block for block, label in zip(blocks, labels) if label is not BlockLabel.BAD
    ]
    article_length = sum(
        len(block.text) for block in prose_blocks if block.region is not Region.UNMARKED
    )
    unmarked = [
        (block, label)
        for block, label in zip(blocks, labels)
        if block.region is Region.UNMARKED
    ]
    has_article = (
        article_length
        > sum(len(block.text) for block, label in unmarked if label is BlockLabel.GOOD)
        / 4
    )
    if has_article:
        blocks, labels = zip(
            *[
                pair
                for pair in zip(blocks, labels)
                if pair[0].region is not Region.UNMARKED
            ]
        )
    elif BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.LIKELY else label for label in labels
        ]

    content_mask = _classify_by_context(blocks, labels, has_article)
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _is_boilerplate(block: Block) -> bool:
    return block.region is Region.FURNITURE or (
        block.region is Region.ARTICLE_HEADER and not block.is_heading
    )


def _classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    """Classify a block independently of its neighbours (first pass).

    Low stop word density does not reject an article block, as it may be a table, code or another language.
    """
    in_article = block.region is not Region.UNMARKED
    if block.link_density > (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    ):
        return BlockLabel.BAD
    if len(block.text) < rules.short_length:
        return BlockLabel.UNSURE
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= rules.many_stop_words
        and len(block.text) >= rules.long_length
    ):
        return BlockLabel.GOOD
    if stop_word_density >= rules.few_stop_words:
        return BlockLabel.LIKELY
    return BlockLabel.UNSURE if in_article else BlockLabel.BAD


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], in_article: bool
) -> Iterator[bool]:
    """Yield whether to keep each block, based on its neighbours (second pass).

    An article boundary counts as a good neighbour and a page boundary as a bad one. When the neighbours
    disagree, a heading takes the label of the following one. Any other block is kept if it is likely
    prose, is inside an article, or shares its container with the good neighbour.
    """
    boundary = _Neighbour(in_article, None)
    prev_neighbours = list(_forward_fill_neighbours(blocks, labels, boundary))
    next_neighbours = list(
        _forward_fill_neighbours(blocks[::-1], labels[::-1], boundary)
    )[::-1]
    for i, (block, label, above, below) in enumerate(
        zip(blocks, labels, prev_neighbours, next_neighbours)
    ):
        if above.is_good == below.is_good:
            yield above.is_good or (in_article and label is BlockLabel.LIKELY)
        elif block.is_heading:
            yield below.is_good or (in_article and i == 0)
        else:
            has_good_sibling = block.container is not None and _Neighbour(
                True, block.container
            ) in (above, below)
            yield in_article or label is BlockLabel.LIKELY or has_good_sibling


def _forward_fill_neighbours(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], neighbour: _Neighbour
) -> Iterator[_Neighbour]:
    for block, label in zip(blocks, labels):
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            neighbour = _Neighbour(label is BlockLabel.GOOD, block.container)
        yield neighbour
