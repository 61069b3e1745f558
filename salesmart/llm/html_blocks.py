"""Parse an HTML page into text blocks, each linked to its chain of ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start a new text block. All other elements are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds its classes, role and id."""

    tag: str
    names: str
    parent: Element | None
    unread: bool = False


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_share: float


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements (root first) and non-blank text blocks, both in document order.

    Character references are decoded and whitespace is collapsed. As in a browser, missing end tags
    are implied and unmatched ones are ignored.
    """
    parser = _BlockParser()
    # Outside XML a marked section is only a comment, but the parser rejects unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", "", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._in_link = False
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_skipped = tag in _SKIPPED_TAGS or bool(attrs) and _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._current.tag == "p" or self._current.tag in _CLOSED_BY.get(
                tag, ()
            ):
                self._leave()
        elif tag == "a":
            self._in_link = "href" in attributes
        if tag in _BLOCK_TAGS or is_skipped or self._current.unread and self._open[tag]:
            names = " ".join(filter(None, map(attributes.get, ("class", "role", "id"))))
            self._current = Element(
                tag, names, self._current, is_skipped or self._current.unread
            )
            self._open[tag] += 1
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            element = self._current
            while element.unread:
                element = element.parent
            if text:
                self.blocks.append(
                    Block(element, text, min(1, self._linked / len(text)))
                )
            self._parts, self._linked = [], 0

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
