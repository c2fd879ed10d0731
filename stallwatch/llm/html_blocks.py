"""Split a web page into blocks: runs of text between block-level tags, with their tag paths.

The single-pass parser accepts any string and handles unclosed and unmatched tags much like a browser.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Marks identify an element's region type. Each is one letter, so a path's marks form a string.
ARTICLE = "a"
MAIN = "m"
HEADER = "h"
BOILERPLATE = "b"
OTHER_NAME = "o"

# Keywords commonly found in class, id and role attributes for each region type.
ARTICLE_NAMES = ("article", "entry", "post", "story")
MAIN_NAMES = ("content", "main")
HEADER_NAMES = ("header", "masthead", "topbar")
BOILERPLATE_NAMES = {
    "advert": ("ad", "ads", "advert", "advertisement", "banner", "promo", "sponsor"),
    "comments": ("comment", "comments", "discussion", "replies", "reply", "responses"),
    "footer": ("contentinfo", "copyright", "foot", "footer", "legal"),
    "form": ("login", "newsletter", "search", "signup", "subscribe"),
    "menu": (
        "breadcrumb",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
    ),
    "notice": (
        "alert",
        "consent",
        "cookie",
        "gdpr",
        "modal",
        "notice",
        "paywall",
        "popup",
    ),
    "sidebar": (
        "complementary",
        "recommended",
        "related",
        "side",
        "sidebar",
        "teaser",
        "widget",
    ),
    "tools": ("byline", "meta", "share", "social", "tags", "toolbar"),
}

_TAG_MARKS = {"article": ARTICLE, "main": MAIN, "header": HEADER} | dict.fromkeys(
    "aside button dialog footer form label menu nav select".split(), BOILERPLATE
)
# Inline tags do not end a block, void tags are not tracked as open elements, and the contents of
# raw text tags are skipped because they are not visible text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head hr html input link meta param source track".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_MAX_PATH_DEPTH = 6

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ( (?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+ ) >?
           | !--(?: -?> | .*?(?: --> | \Z ) )
           | [!?][^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
# Python refuses to parse integers with thousands of digits, and no valid code point is that long.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\s(?:hidden\b|aria-hidden=["']?true)|display:\s*none|visibility:\s*hidden""",
    re.IGNORECASE,
)


def _compile_keyword_pattern(keywords: tuple[str, ...]) -> re.Pattern:
    """Compile a regex for any of ``keywords``. Longer ones also match inside words (``cookiebar``)."""
    return re.compile(
        "|".join(word if len(word) > 5 else rf"\b{word}\b" for word in keywords)
    )


_NAME_MARKS = (
    (_compile_keyword_pattern(sum(BOILERPLATE_NAMES.values(), ())), BOILERPLATE),
    (_compile_keyword_pattern(HEADER_NAMES), HEADER),
    (_compile_keyword_pattern(ARTICLE_NAMES), ARTICLE),
    (_compile_keyword_pattern(MAIN_NAMES), MAIN),
)


class Element:
    """A block-level element.

    Attributes:
        path: The tag and attribute keywords of this element, then those of its nearest ancestors.
        marks: The distinct region marks of this element and all its ancestors, outermost first.
    """

    __slots__ = ("depth", "marks", "parent", "path", "tag")

    def __init__(
        self, tag: str, attributes: str = "", parent: Element | None = None
    ) -> None:
        names, mark = _parse_attributes(attributes) if attributes else ("", "")
        if mark != BOILERPLATE:
            mark = _TAG_MARKS.get(tag, mark)
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.path = (
            ((tag, names), *parent.path[: _MAX_PATH_DEPTH - 1])
            if parent
            else ((tag, names),)
        )
        self.marks = parent.marks.replace(mark, "") + mark if parent else mark


class Block(NamedTuple):
    """A text block with its enclosing element and link density (the fraction that is link text)."""

    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        elif tag == "a":
            parser.in_link = not closing
        elif tag == "br":
            parser.add_text(" ")
        elif tag and tag not in _INLINE_TAGS:
            parser.end_block()
            if closing:
                parser.close(tag)
            else:
                parser.open(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Parser state for one page: open elements, buffered text and completed blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.in_link = False
        self._element = Element("body")
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._parts.append(unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text)))
        if self.in_link:
            self._link_chars += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._element, min(1, self._link_chars / len(text)))
                )
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while self._element.tag == "p" or self._element.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        if tag not in _VOID_TAGS:
            self._element = Element(tag, attributes, self._element)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.in_link = False
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        closed, self._element = self._element, self._element.parent
        self._open_tags[closed.tag] -= 1
        return closed.tag


def _parse_attributes(attributes: str) -> tuple[str, str]:
    """Return an element's attribute keywords and region mark. Hidden elements are boilerplate."""
    attribute_values = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    names = " ".join(_NAME_WORD_PATTERN.findall(attribute_values)).lower()
    if _HIDDEN_PATTERN.search(attributes):
        return names, BOILERPLATE
    marks = (mark for pattern, mark in _NAME_MARKS if pattern.search(names))
    return names, next(marks, OTHER_NAME) if names else ""
