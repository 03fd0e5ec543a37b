"""Segmentation of an HTML page into text blocks, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

CONTENT, UNMARKED, BOILERPLATE = 1, 0, -1

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTENT_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, ids and roles that indicate an element's purpose.
_CONTENT_HINTS = frozenset("article content entry main post prose story".split())
_BOILERPLATE_HINTS = frozenset(
    "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Modifiers such as ``has-comments`` or ``category-social`` describe an element's contents or topic, not its role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_HINT_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MALFORMED_COMMENT_END = re.compile("<!---?>|--!>")
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. Its ``mark`` label is first set from its own markup, then updated from its ancestors."""

    tag: str
    parent: Element | None
    mark: int = UNMARKED
    unseen: bool = False
    linked: bool = False
    is_header: bool = False
    holds_title: bool = False
    holds_article: bool = False
    plain_chars: int = 0
    depth: int = 0
    box: Element | None = None


@dataclass(frozen=True, slots=True)
class Block:
    """A text block. ``link_share`` is the fraction of its text inside links or inline boilerplate elements."""

    text: str
    link_share: float
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` becomes a space and two in a row end a block. Unclosed elements and stray tags are tolerated.
    As in a browser, an unterminated tag or comment at the end of the page is not treated as text.
    """
    parser = _BlockParser()
    # The newline flushes trailing text. Closing the parser would retry unterminated tags in quadratic time.
    parser.feed(_normalize_html(html) + "\n")
    parser.end_block()
    _correct_labels(parser.elements)
    _propagate_labels(parser.elements)
    return parser.blocks


def _normalize_html(html: str) -> str:
    """Rewrite markup that browsers accept but ``HTMLParser`` rejects or parses incorrectly."""
    # Treat marked sections as comments.
    html = html.replace("<![", "<!-[")
    html = _MALFORMED_COMMENT_END.sub(
        lambda match: "-->" if match[0] == "--!>" else "<!---->", html
    )
    # Truncate to eight digits: that already exceeds every code point, and ``int`` rejects thousands of digits.
    return _LONG_CHAR_REFERENCE.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._open = self.elements[0]
        self._open.box = self._open
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        is_block_level = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if is_block_level:
            if not self._open.unseen:
                self.end_block()
            while (
                self._open.box.tag == "p"
                or self._open.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                if self._open.unseen and not self._open.box.unseen:
                    break
                self.handle_endtag(self._open.box.tag)
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs), is_block_level)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open
            if element.box is element and not element.unseen:
                self.end_block()
            self._open = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open.unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open.linked:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self._open.box.plain_chars += len(text) - link_chars
            self.blocks.append(Block(text, link_chars / len(text), self._open.box))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _push(
        self, tag: str, attrs: dict[str, str | None], is_block_level: bool
    ) -> None:
        parent = self._open
        hints = _extract_hints(tag, attrs)
        boilerplate_hints = (hints & _BOILERPLATE_HINTS) | ({tag} & _BOILERPLATE_TAGS)
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        element = Element(
            tag,
            parent,
            unseen=parent.unseen or is_hidden or tag in _IGNORED_TAGS,
            linked=parent.linked
            or (tag == "a" and "href" in attrs)
            or (bool(boilerplate_hints) and not is_block_level),
            is_header=boilerplate_hints == {"header"},
            holds_title=tag in ("h1", "main"),
            holds_article=tag in _CONTENT_TAGS,
            depth=parent.depth + is_block_level,
        )
        if boilerplate_hints:
            element.mark = BOILERPLATE
        elif tag in _CONTENT_TAGS or hints & _CONTENT_HINTS:
            element.mark = CONTENT
        element.box = element if is_block_level else parent.box
        self.elements.append(element)
        self._open = element
        self._open_tags[tag] += 1


def _extract_hints(tag: str, attrs: dict[str, str | None]) -> set[str]:
    """Extract keywords from an element's attributes. Skip multi-word heading ids, which are just anchor slugs."""
    if not attrs or tag in ("html", "body"):
        return set()
    hint_attrs = {
        key: attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
    }
    if tag in _HEADING_TAGS and not hint_attrs["id"].isalpha():
        del hint_attrs["id"]
    return {
        word.lower()
        for word in _HINT_WORD.findall(_MODIFIER.sub("", " ".join(hint_attrs.values())))
    }


def _correct_labels(elements: list[Element]) -> None:
    """Override markup-based labels that conflict with the overall page structure.

    An article containing the page title is always content, and clears all other content labels. An element
    containing the title and most of the text is a wrapper, even if it is a form or is named ``sidebar-left``.
    """
    for element in reversed(elements[1:]):
        element.parent.plain_chars += element.plain_chars
        element.parent.holds_title |= element.holds_title
        element.parent.holds_article |= element.holds_article
    root = elements[0]
    titled_articles = {
        element
        for element in elements
        if element.tag == "article" and element.holds_title
    }
    for element in elements:
        has_most_text = 2 * element.plain_chars > root.plain_chars
        is_wrapper = (
            element.holds_title
            and has_most_text
            and element.holds_article == root.holds_article
        )
        if element in titled_articles:
            element.mark = CONTENT
        elif (element.mark == CONTENT and titled_articles) or (
            element.mark == BOILERPLATE and is_wrapper
        ):
            element.mark = UNMARKED


def _propagate_labels(elements: list[Element]) -> None:
    """Propagate labels down the tree. Boilerplate overrides all descendants except headings in an article's header."""
    in_article_header: set[Element] = set()
    for element in elements[1:]:
        parent = element.parent
        if parent in in_article_header or (
            element.is_header and parent.mark == CONTENT
        ):
            in_article_header.add(element)
        if element in in_article_header and element.tag in _HEADING_TAGS:
            element.mark = CONTENT
        elif parent.mark == BOILERPLATE or element.mark == UNMARKED:
            element.mark = parent.mark
