"""Separate a page's main text from its boilerplate in two passes, following Pomikalek (2011).

The first pass classifies each block independently by length, link density and stop-word density. The second
resolves ambiguous blocks from their nearest classified neighbours. Markup hints are also used: blocks marked
as menus, adverts and similar are excluded, and article boundaries count as good neighbours. Article markup
only favours the blocks inside it and never penalises those outside.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from fleetfolio.llm.html_blocks import BLOCK_TAGS, HEADINGS, Block, Element, Page

GOOD = "good"
BAD = "bad"
AMBIGUOUS = "ambiguous"
ASIDE = "aside"

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we
    were which will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine er es für im ist mit nach nicht sich sie sind
    und von wird zu
    au avec ce dans de du elle en est et il la le les mais ne nous par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su una y""".split()
)
# Tags, and words in ids, classes and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe widget""".split()
)
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Neighbour(NamedTuple):
    """A classified neighbour of an ambiguous block, with the ``depth`` of their lowest common ancestor."""

    good: bool
    depth: int
    element: Element | None
    adjoining: bool


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in code points; densities are fractions of a block's characters or words."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.5
    max_short_link_density: float = 0.2
    min_stop_density: float = 0.08
    good_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, page: Page) -> Iterator[tuple[Block, float, str, bool]]:
        """Return each block with its stop-word density, its first-pass label, and whether it is main text."""
        boilerplate, article, article_dominates = _markup_hints(page)
        densities = [self._stop_density(block.text) for block in page.blocks]
        labels = [
            (
                ASIDE
                if block.element in boilerplate
                else self._first_pass(block, density, block.element in article)
            )
            for block, density in zip(page.blocks, densities)
        ]
        # Labels do not propagate across an article boundary.
        inside = [
            label if block.element in article else ASIDE
            for block, label in zip(page.blocks, labels)
        ]
        outside = [
            ASIDE if block.element in article else label
            for block, label in zip(page.blocks, labels)
        ]
        if not article_dominates and GOOD not in outside:
            outside = _ensure_good_block(page.blocks, outside)
        main_text_flags = zip(
            _resolve_ambiguous_blocks(page.blocks, inside, True),
            _resolve_ambiguous_blocks(page.blocks, outside, False),
        )
        return zip(page.blocks, densities, labels, map(any, main_text_flags))

    def _stop_density(self, text: str) -> float:
        words = text.lower().split()
        return sum(
            [word.strip(string.punctuation) in self.stop_words for word in words]
        ) / len(words)

    def _first_pass(self, block: Block, stop_density: float, in_article: bool) -> str:
        tag = block.element.block_tag
        if block.link_density > self.max_link_density:
            return AMBIGUOUS if in_article and tag == "h1" else BAD
        if len(block.text) < self.short_length:
            likely_boilerplate = (
                block.link_density > self.max_short_link_density or "©" in block.text
            )
            return BAD if likely_boilerplate and not in_article else AMBIGUOUS
        if (
            stop_density < self.min_stop_density
            and not in_article
            and tag not in PROSE_TAGS
        ):
            return BAD
        return (
            GOOD
            if stop_density >= self.good_stop_density
            and len(block.text) >= self.long_length
            else AMBIGUOUS
        )


def _resolve_ambiguous_blocks(
    blocks: list[Block], labels: list[str], in_article: bool
) -> Iterator[bool]:
    ancestor_depths = [block.joint for block in blocks]
    before = _nearest_classified_neighbours(
        zip(blocks, labels, ancestor_depths), in_article
    )
    after = list(
        _nearest_classified_neighbours(
            zip(blocks[::-1], labels[::-1], [0, *ancestor_depths[::-1]]), in_article
        )
    )[::-1]
    for block, label, *neighbours in zip(blocks, labels, before, after):
        yield (
            _classify_by_neighbours(block, *neighbours, in_article)
            if label == AMBIGUOUS
            else label == GOOD
        )


def _ensure_good_block(blocks: list[Block], labels: list[str]) -> list[str]:
    """Label the longest ambiguous prose block as good, as a fallback for short pages and unknown languages."""
    prose_indices = [
        i for i, block in enumerate(blocks) if block.element.block_tag in PROSE_TAGS
    ]
    ambiguous_indices = [i for i in prose_indices if labels[i] == AMBIGUOUS]
    longest_index = max(
        ambiguous_indices, key=lambda i: len(blocks[i].text), default=None
    )
    return [GOOD if i == longest_index else label for i, label in enumerate(labels)]


def _nearest_classified_neighbours(
    labelled_blocks: Iterator[tuple[Block, str, int]], boundary_is_good: bool
) -> Iterator[Neighbour]:
    """Yield the nearest preceding good or bad block for each block, skipping excluded blocks."""
    is_good = boundary_is_good
    depth = 0
    element = None
    is_adjacent = False
    for block, label, ancestor_depth in labelled_blocks:
        depth = min(depth, ancestor_depth)
        yield Neighbour(is_good, depth, element, is_adjacent)
        if label in (GOOD, BAD):
            is_good = label == GOOD
            depth = block.element.depth
            element = block.element
            is_adjacent = True
        elif label == ASIDE:
            is_adjacent = False


def _classify_by_neighbours(
    block: Block, before: Neighbour, after: Neighbour, in_article: bool
) -> bool:
    """Classify a block from its neighbours' labels, using DOM proximity and its tag when they disagree."""
    if before.good == after.good:
        return before.good or (in_article and block.element.block_tag in ("h1", "p"))
    good, bad = (before, after) if before.good else (after, before)
    tag = block.element.block_tag
    if in_article:
        return not good.element or good.depth >= bad.depth or tag in ("h1", "p")
    if bad.depth > good.depth:
        return False
    in_same_container = good.depth >= good.element.depth - 1 and (
        tag in PROSE_TAGS or tag == good.element.block_tag
    )
    return in_same_container or (tag in HEADINGS and after.good and after.adjoining)


def _markup_hints(page: Page) -> tuple[set[Element], set[Element], bool]:
    """Return the boilerplate elements, the article elements, and whether the latter hold most of the remaining text."""
    cumulative_prose = [
        0,
        *accumulate(
            len(block.text) * (1 - block.link_density) for block in page.blocks
        ),
    ]
    cumulative_titles = [
        0,
        *accumulate(block.element.block_tag == "h1" for block in page.blocks),
    ]

    def prose_fraction(element: Element) -> float:
        return (cumulative_prose[element.end] - cumulative_prose[element.first]) / max(
            cumulative_prose[-1], 1
        )

    def has_title(element: Element) -> bool:
        return cumulative_titles[element.end] > cumulative_titles[element.first]

    def is_page_wrapper(element: Element) -> bool:
        """Detect wrappers such as a page-wide form or a layout container named after its sidebar."""
        return (
            element.tag in ("div", "form")
            and has_title(element)
            and prose_fraction(element) > 0.5
        )

    boilerplate = set()
    articles = _with_descendants(
        page, [e for e in page.elements if _matches_name(e, "article")]
    )
    for element in page.elements:
        is_headline = (
            element.tag == "h1"
            and element in articles
            and _matches_name(element.parent, "header")
        )
        in_boilerplate = (
            element.parent.parent if is_headline else element.parent
        ) in boilerplate
        if in_boilerplate or (
            _is_boilerplate(element) and not is_page_wrapper(element)
        ):
            boilerplate.add(element)

    remaining = [block for block in page.blocks if block.element not in boilerplate]
    weights = [len(block.text) * (1 - block.link_density) for block in remaining]
    for name in ("article", "main"):
        roots = [
            e
            for e in page.elements
            if e.end > e.first
            and e not in boilerplate
            and _matches_name(e, name, whole=True)
        ]
        content = _with_descendants(page, roots) - boilerplate
        coverage = sum(
            weight
            for block, weight in zip(remaining, weights)
            if block.element in content
        ) / (sum(weights) or 1)
        if (len(roots) == 1 and coverage > 0.25) or any(
            has_title(e) or prose_fraction(e) > 0.25 for e in roots
        ):
            return boilerplate, content, coverage > 0.5
    return boilerplate, set(), False


def _with_descendants(page: Page, roots: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _is_boilerplate(element: Element) -> bool:
    if element.tag not in BLOCK_TAGS or element.tag in ("body", "main"):
        return False
    return element.tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
        _name_words(element)
    )


def _matches_name(element: Element, name: str, whole: bool = False) -> bool:
    """Check whether ``name`` matches the element's tag or a word in its names (an entire name if ``whole``)."""
    return element.tag == name or name in (
        element.names.split() if whole else _name_words(element)
    )


def _name_words(element: Element) -> list[str]:
    return (
        [word.lower() for word in NAME_WORD.findall(element.names)]
        if element.names
        else []
    )
