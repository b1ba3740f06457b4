"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with a
weight that decays with distance. An ancestor's score is discounted by its link density. The top-scoring
container is kept, along with any siblings that appear to continue the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.llm.batches import chunk_udf, sanitize_utf8
from pixelvet.llm.html_tree import HEADINGS, TextBlock, Element, Page

# Tags, and tokens in a class, id or role, that indicate boilerplate.
CLUTTER_TAGS = frozenset("aside dialog footer form header menu nav".split())
DISCUSSION_WORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
CLUTTER_WORDS = DISCUSSION_WORDS | frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Headings that identify a comment section when its tag and attributes do not.
_CLUTTER_HEADING_PATTERN = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments|replies|responses)(?: \(\d+\))?|leave a reply"
)
# Tags and tokens that indicate article content.
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# The fraction of a paragraph's score added to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5
_PROSE_TAGS = HEADINGS | {"blockquote", "dl", "figure", "ol", "p", "pre", "table", "ul"}
# Parts of a list, table or quotation, which are never the article root.
_INNER_TAGS = frozenset("blockquote dd dl li ol tbody thead tr ul".split())
_MENU_TAGS = frozenset("div dl ol section table ul".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe an element's context or topic, such as has-sidebar.
_MODIFIER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines in document order. If containers tie on score, the first is used.

    A null or empty page, or one with no article, yields an empty string. There is no limit on page size or
    depth, and malformed markup is repaired. Duplicate rows are preserved, and empty input returns no rows.
    Existing ``text`` and ``n_chars`` columns are replaced.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    extracted = pages.withColumn(
        "text", chunk_udf(lambda: extract_batch, "STRING")(sanitize_utf8(html))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    _accumulate_block_totals(page.elements, page.blocks)
    root, *descendants = page.elements
    for element in descendants:
        element.is_clutter = element.parent.is_clutter or (
            element.blocks > 0 and _is_clutter(element, root)
        )
    blocks = [block for block in page.blocks if not block.holder.is_clutter]
    _accumulate_block_totals(page.elements, blocks)
    for block in blocks:
        score = _score_paragraph(block.text)
        next(_iter_containers(block)).own_points += score
        for ancestor, weight in zip(_iter_containers(block), _ANCESTOR_WEIGHTS):
            ancestor.points += weight * score

    top_candidate = max(page.elements, key=_score_container)
    if not _score_container(top_candidate):
        return ""
    article = _find_article_root(top_candidate)
    article.is_kept = True
    for element in descendants:
        if element.parent.is_kept:
            element.is_kept = (
                element.tag not in _MENU_TAGS
                or element.link_density <= _MENU_LINK_DENSITY
            )
        elif element.parent is article.parent and element is not article:
            element.is_kept = _is_article_continuation(
                element, article, top_candidate.points
            )
    return "\n".join(block.text for block in blocks if block.holder.is_kept)


def _accumulate_block_totals(
    elements: Sequence[Element], blocks: Sequence[TextBlock]
) -> None:
    """Recompute each element's totals from the ``blocks`` in its subtree."""
    for element in elements:
        element.blocks = element.chars = element.link_chars = 0
        element.has_title, element.has_main = element.tag == "h1", element.tag == "main"
    for block in blocks:
        block.holder.blocks += 1
        block.holder.chars += len(block.text)
        block.holder.link_chars += block.link_chars
    for element in reversed(elements):
        if element.blocks and (parent := element.parent):
            parent.blocks += element.blocks
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_title |= element.has_title
            parent.has_main |= element.has_main


def _get_name_tokens(element: Element) -> set[str]:
    if not element.attributes:
        return set()
    names = " ".join(
        element.attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return {
        word.lower()
        for word in _WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names))
    }


def _is_clutter(element: Element, root: Element) -> bool:
    """Return whether an element is marked as boilerplate, excluding page wrappers and article headers."""
    tokens = _get_name_tokens(element)
    first_block = element.opening
    if element.tag not in CLUTTER_TAGS and CLUTTER_WORDS.isdisjoint(tokens):
        has_heading = (
            first_block.holder.tag in HEADINGS and first_block.holder.parent is element
        )
        return (
            has_heading
            and not element.has_title
            and _CLUTTER_HEADING_PATTERN.fullmatch(first_block.text) is not None
        )
    has_content_hint = not ARTICLE_WORDS.isdisjoint(
        tokens
    ) and DISCUSSION_WORDS.isdisjoint(tokens)
    contains_most_text = element.blocks > 2 and 2 * element.chars > root.chars
    is_wrapper_tag = element.tag == "form" or element.tag not in CLUTTER_TAGS
    is_page_wrapper = (
        is_wrapper_tag
        and contains_most_text
        and (element.has_title or has_content_hint)
    )
    is_article_header = element.has_title and _is_marked_article(element.parent)
    return not (
        element.tag in ("html", "body")
        or element.has_main
        or is_page_wrapper
        or is_article_header
    )


def _score_paragraph(text: str) -> float:
    comma_count = text.count(",") + text.count("\N{FULLWIDTH COMMA}")
    return min(len(text) / _FULL_PARAGRAPH_CHARS, 1) * (
        1 + comma_count + min(len(text) / 100, 3)
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _iter_containers(block: TextBlock) -> Iterator[Element]:
    """Iterate over a paragraph's ancestors. An element with no other blocks counts as the paragraph itself."""
    element = block.holder
    is_paragraph = (
        element.blocks == 1
        and element.parent is not None
        and not _is_marked_article(element)
    )
    return _iter_self_and_ancestors(element.parent if is_paragraph else element)


def _is_marked_article(element: Element) -> bool:
    if element.tag in _PROSE_TAGS:
        return False
    return element.tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(
        _get_name_tokens(element)
    )


def _score_container(element: Element) -> float:
    """Return a container's score, discounted by link density. Its own paragraphs count double if it has a title."""
    if not element.points:
        return 0.0
    score = (
        element.points
        + element.has_title * element.own_points
        + _ARTICLE_BONUS * _is_marked_article(element)
    )
    return score * (1 - element.link_density)


def _find_article_root(top_candidate: Element) -> Element:
    """Return the article enclosing the top candidate, expanded to include wrappers with no other content."""
    root = next(
        (
            element
            for element in _iter_self_and_ancestors(top_candidate)
            if element.tag == "article"
        ),
        top_candidate,
    )
    while root.parent is not None and (
        root.parent.blocks == root.blocks or root.tag in _INNER_TAGS
    ):
        root = root.parent
    return root


def _is_article_continuation(
    sibling: Element, article: Element, top_score: float
) -> bool:
    """Return whether a sibling is the article's title, additional prose, or a similar container."""
    if not sibling.blocks or sibling.link_density > _PROSE_LINK_DENSITY:
        return False
    if sibling.has_title and sibling.blocks == 1:
        return not article.has_title
    if sibling.tag in _PROSE_TAGS:
        return article.tag not in ARTICLE_TAGS or sibling.chars > _LONG_PARAGRAPH_CHARS
    css_class = sibling.attributes.get("class")
    is_similar = (sibling.tag, css_class) == (
        article.tag,
        article.attributes.get("class"),
    )
    if (
        is_similar
        and sibling.tag != "article"
        and (css_class or sibling.tag == "section")
    ):
        return True
    is_candidate = sibling.tag == article.tag or article.tag not in ARTICLE_TAGS
    return is_candidate and sibling.own_points >= max(
        _SIBLING_POINTS, _SIBLING_SHARE * top_score
    )
