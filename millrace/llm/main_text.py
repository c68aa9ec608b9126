"""Main text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass is context-free: it labels each block good, bad or ambiguous by link density, length
and stop-word density. The second resolves each ambiguous block from the nearest good or bad blocks
on either side, which keeps short article paragraphs and drops short menu items.

Semantic markup is used where available. Navigation, adverts, comments and other boilerplate are bad
regardless of their text. If the page marks up its article, text outside it is bad and the rules are
relaxed inside. Otherwise, the element containing the headline and most of the text is used instead.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import map_text_batches
from millrace.llm.columns import unnest_row, nest_row, repartition_small_input
from millrace.llm.html_blocks import ARTICLE, CHROME, MAIN, PAGE, Block, split_blocks
from millrace.llm.stop_words import STOP_WORDS

GOOD = "good"
NEARLY_GOOD = "nearly good"
SHORT = "short"
BAD = "bad"

# Matches comment section headings in the languages covered by the stop words.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(readers?'? |user )?(comments?|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|\d+ (responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)


class BlockRules(NamedTuple):
    """Thresholds for first-pass block classification. Lengths are in characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    good_length: int = 200
    low_stop_density: float = 0.08
    good_stop_density: float = 0.15
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.7
    min_article_share: float = 0.1

    def classify(self, block: Block, in_article: bool) -> str:
        """Label a block without considering its neighbours."""
        link_threshold = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.link_density > link_threshold and not (
            in_article and block.is_heading
        ):
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.good_stop_density
            and len(block.text) >= self.good_length
        ):
            return GOOD
        return (
            NEARLY_GOOD if in_article or stop_density >= self.low_stop_density else BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main ``text`` from each row's full ``html``, replacing any column of that name.

    Blocks are joined with a newline. A page that is null, empty or has no main text gives an empty
    string. Duplicate rows are preserved, and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [main_text(html, rules) for html in html_batch.to_pylist()], pa.string()
            )
        ]

    text = map_text_batches("html", extract_batch, {"text": "string"})["text"]
    return unnest_row(nest_row(repartition_small_input(pages), text=text), "text")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single page.

    Some sites wrap a whole page in a form, or name a wrapper after a sidebar it also contains.
    If too little text remains, extraction is retried without the markup hints around the headline.
    """
    blocks = split_blocks(html)
    text = _select_main_text(blocks, rules)
    if len(text) >= rules.good_length or not any(
        b.tag == "h1" and b.zone < PAGE for b in blocks
    ):
        return text
    fallback_text = _select_main_text(split_blocks(html, trust_headline=True), rules)
    return (
        fallback_text if len(fallback_text) >= len(text) + rules.good_length else text
    )


def _select_main_text(blocks: Sequence[Block], rules: BlockRules) -> str:
    blocks = _mark_comment_sections(blocks)
    zone = _find_content_zone(blocks, rules)
    in_article = zone > PAGE
    if in_article:
        blocks = [block for block in blocks if block.zone >= zone]
    labels = _classify_blocks(blocks, rules, zone)
    indices = range(len(blocks))
    if zone < ARTICLE:
        article_range = _find_article_range(blocks, labels)
        labels = [labels[i] if i in article_range else BAD for i in indices]
    before = _find_nearest_classified(labels, indices)
    after = _find_nearest_classified(labels, indices[::-1])[::-1]

    def is_content(i: int) -> bool:
        if labels[i] in (GOOD, BAD):
            return labels[i] == GOOD
        good_neighbours = [
            n for n in (before[i], after[i]) if n is not None and labels[n] == GOOD
        ]
        if in_article:
            return bool(good_neighbours) or None in (before[i], after[i])
        if labels[i] == NEARLY_GOOD or len(good_neighbours) != 1:
            return bool(good_neighbours)
        # Keep a short block with one good neighbour only if it is that block's sibling or heading.
        return (
            blocks[i].parent == blocks[good_neighbours[0]].parent
            or blocks[i].is_heading
            and good_neighbours[0] > i
        )

    return "\n".join(blocks[i].text for i in indices if is_content(i))


def _mark_comment_sections(blocks: Sequence[Block]) -> list[Block]:
    """Mark blocks as ``CHROME`` (boilerplate) from a comments heading to the end of its section."""
    marked, heading, depth = [], None, 0
    for block in blocks:
        is_sibling_heading = heading and (block.tag, block.parent) == (
            heading.tag,
            heading.parent,
        )
        if is_sibling_heading or block.shared_depth < depth or block.tag == "h1":
            heading = None
        is_subheading = block.is_heading and block.tag != "h1" and block.zone >= PAGE
        if is_subheading and not heading and _COMMENTS_HEADING.fullmatch(block.text):
            heading, depth = block, block.depth - 1
        marked.append(block._replace(zone=CHROME) if heading else block)
    return marked


def _find_article_range(blocks: Sequence[Block], labels: Sequence[str]) -> range:
    """Return the block range of the smallest element containing the headline and article body.

    Later sections may lie outside that element, so the range extends to the next bad block. If no
    such headline exists, the range covers the whole page.
    """
    good_indices = [i for i, label in enumerate(labels) if label == GOOD]
    chars_by_parent = Counter()
    for i in good_indices:
        chars_by_parent[blocks[i].parent] += len(blocks[i].text)
    main_parent = max(chars_by_parent, key=chars_by_parent.get, default=None)
    last = max((i for i in good_indices if blocks[i].parent == main_parent), default=0)
    first = next(
        (i for i in range(last) if blocks[i].tag == "h1" and labels[i] != BAD), None
    )
    if first is None:
        return range(len(blocks))
    depth = min(block.shared_depth for block in blocks[first + 1 : last + 1])
    boundaries = [
        0,
        *(i for i, block in enumerate(blocks) if block.shared_depth < depth),
        len(blocks),
    ]
    start = max(i for i in boundaries if i <= first)
    end = min(i for i in boundaries if i > last)
    return range(
        start,
        next((i for i in range(end, len(blocks)) if labels[i] == BAD), len(blocks)),
    )


def _find_content_zone(blocks: Sequence[Block], rules: BlockRules) -> int:
    """Return the narrowest zone with over ``min_article_share`` of the text, to exclude teasers."""
    candidates = [
        block for block in blocks if block.link_density <= rules.max_link_density
    ]
    sizes = {
        z: sum(len(b.text) for b in candidates if b.zone >= z)
        for z in (ARTICLE, MAIN, PAGE)
    }
    return next(
        (zone for zone in sizes if sizes[zone] > rules.min_article_share * sizes[PAGE]),
        PAGE,
    )


def _classify_blocks(
    blocks: Sequence[Block], rules: BlockRules, zone: int
) -> list[str]:
    """Label each block, relaxing the rules if none is good (an unknown language or short page)."""
    for active_rules in (
        rules,
        rules._replace(low_stop_density=0, good_stop_density=0),
    ):
        labels = [
            active_rules.classify(b, zone > PAGE) if b.zone >= zone else BAD
            for b in blocks
        ]
        if GOOD in labels:
            return labels
    if ambiguous := [i for i, label in enumerate(labels) if label != BAD]:
        labels[max(ambiguous, key=lambda i: len(blocks[i].text))] = GOOD
    return labels


def _find_nearest_classified(labels: Sequence[str], order: range) -> list[int | None]:
    """Forward-fill the index of the last good or bad block, traversing in the given order."""
    nearest = accumulate(
        [None, *order], lambda prev, i: i if labels[i] in (GOOD, BAD) else prev
    )
    return list(nearest)[1:]
