"""Parse HTML into an element tree and a list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit text blocks.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements are not parsed as markup; ignored elements contain no readable text.
_RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
_IGNORED_TAGS = {
    *_RAW_TEXT_TAGS,
    *"audio button canvas iframe noscript object select svg template video".split(),
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_AD_CLASS_PATTERN = re.compile(r"(?<!\S)(?:ads?|adsby\w+|advert\w*)(?![^\s_-])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with its first text block (``opening``) and the totals and flags set during scoring."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.holder: Element = (
            self if parent is None or tag in BLOCK_TAGS else parent.holder
        )
        self.is_link = (tag == "a" and "href" in attributes) or (
            parent is not None and parent.is_link
        )
        self.is_unread = _is_ignored_element(tag, attributes) or (
            parent is not None and parent.is_unread
        )
        self.blocks = self.chars = self.link_chars = 0
        self.points = self.own_points = 0.0
        self.opening: TextBlock | None = None
        self.has_title = self.has_main = self.is_clutter = self.is_kept = False

    @property
    def link_density(self) -> float:
        return min(self.link_chars / self.chars, 1.0) if self.chars else 0.0


@dataclass(frozen=True)
class TextBlock:
    """Text between two block boundaries, with whitespace collapsed."""

    holder: Element
    text: str
    link_chars: int


class Page(HTMLParser):
    """A parsed HTML page: its ``elements``, parents first, and its non-empty ``blocks`` in document order."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, html: str):
        super().__init__()
        self._current = Element("html", {}, None)
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        # Flush the parser's remaining buffer as text, unless it is an unterminated tag or comment.
        if not self.rawdata.startswith("<") or self.rawdata == "<":
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in BLOCK_TAGS:
            self._end_block()
            while self._current.holder.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave(self._current.holder.tag)
        elif tag == "a" and self._current.tag == "a":
            self._leave("a")
        if tag not in _VOID_TAGS:
            self._current = Element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in HEADINGS and self._current.holder.tag in HEADINGS:
            self._leave(self._current.holder.tag)
        elif self._open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread:
            self._texts.append(data)
            self._after_break &= data.isspace()
            if self._current.is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would fail on it."""
        return self.parse_bogus_comment(start, report)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._texts.append(" ")
        self._after_break = True

    def _leave(self, tag: str) -> None:
        while True:
            element = self._current
            if element.holder is element:
                self._end_block()
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                block := TextBlock(self._current.holder, text, self._link_chars)
            )
            ancestor = block.holder
            while ancestor is not None and ancestor.opening is None:
                ancestor.opening, ancestor = block, ancestor.parent
        self._texts, self._link_chars, self._after_break = [], 0, False


def _is_ignored_element(tag: str, attributes: dict[str, str | None]) -> bool:
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return tag not in ("html", "body")
    if tag not in BLOCK_TAGS and _AD_CLASS_PATTERN.search(
        attributes.get("class") or ""
    ):
        return True
    return (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "") is not None
    )
