"""Parse HTML into text blocks in a single pass, tolerating unclosed and unmatched tags."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Matches a comment, a raw text element, a start or end tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset("audio button canvas object select svg template video".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False)
class Element:
    """An HTML element spanning the blocks from ``first`` to ``end`` (exclusive).

    ``names`` holds its id, classes and roles. ``block_tag`` and ``depth`` refer to the element itself if it is
    block-level, otherwise to its nearest block-level ancestor.
    """

    tag: str
    names: str
    parent: "Element | None"
    block_tag: str
    depth: int
    in_link: bool
    unread: bool
    first: int
    end: int = 0


@dataclass
class Block:
    """A text block. ``joint`` is the depth of the lowest common ancestor of this block and the previous one."""

    text: str
    link_density: float
    element: Element
    joint: int


class Page:
    """A parsed HTML page, with its ``blocks`` and ``elements`` in document order."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, "", 0, False, False, 0)]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._joint = position = 0
        for match in MARKUP.finditer(source):
            self._add_text(source[position : match.start()])
            position = match.end()
            if tag := (match["tag"] or "").lower():
                if tag in BLOCK_TAGS or tag == "br":
                    self._end_block()
                if match["end"]:
                    self._close(tag)
                else:
                    self._open(tag, match["attributes"])
        self._add_text(source[position:])
        self._end_block()
        while self._current.parent:
            self._close(self._current.tag)

    def _add_text(self, text: str) -> None:
        if text and not self._current.unread:
            decoded = (
                html.unescape(OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._current))

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            lengths = [len(fragment.strip()) for fragment, _ in fragments]
            link_length = sum(
                length
                for length, (_, element) in zip(lengths, fragments)
                if element.in_link
            )
            _, dominant_element = fragments[lengths.index(max(lengths))]
            self.blocks.append(
                Block(text, link_length / sum(lengths), dominant_element, self._joint)
            )
            self._joint = dominant_element.depth

    def _open(self, tag: str, source: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                self._current.block_tag == "p"
                or self._current.block_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.block_tag)
        if tag in VOID_TAGS or (
            source.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE.findall(source)
        }
        is_hidden = (
            tag in SKIPPED_TAGS
            or "hidden" in attrs
            or bool(INVISIBLE_STYLE.search(attrs.get("style", "")))
        )
        parent = self._current
        is_block = tag in BLOCK_TAGS
        self._current = Element(
            tag,
            " ".join(
                attrs[name]
                for name in ("id", "class", "role", "itemprop")
                if name in attrs
            ),
            parent,
            tag if is_block else parent.block_tag,
            parent.depth + is_block,
            parent.in_link or (tag == "a" and "href" in attrs),
            parent.unread or is_hidden,
            len(self.blocks),
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._open_tags[self._current.tag] -= 1
            self._current.end = len(self.blocks)
            self._current = self._current.parent
        self._joint = min(self._joint, self._current.depth)
