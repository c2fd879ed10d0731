"""Weakly supervised and synthetic training examples for the HTML block classifier.

The crawl has no annotations, so labels are derived from landmark markup where a page has it. To
cover pages without landmarks, crawl text is also inserted into random layouts with known labels.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from html import escape
from random import Random

from stallwatch.llm.html_blocks import (
    ARTICLE,
    ARTICLE_NAMES,
    BOILERPLATE,
    BOILERPLATE_NAMES,
    HEADER,
    HEADER_NAMES,
    MAIN,
    MAIN_NAMES,
    OTHER_NAME,
    Block,
    parse_blocks,
)

UNLABELLED = -1

# Private-use character that tags article text so it can be identified after parsing.
_ARTICLE_SENTINEL = "\ue000"
_REGION_NAMES = BOILERPLATE_NAMES | {
    "article": ARTICLE_NAMES,
    "main": MAIN_NAMES,
    "header": HEADER_NAMES,
}
_SEMANTIC_TAGS = {"menu": "nav", "sidebar": "aside"} | {
    tag: tag for tag in ("article", "footer", "form", "header", "main")
}
# Per-site probabilities of using (semantic tags, descriptive class names).
_MARKUP_STYLE_PROBABILITIES = ((1, 0.9), (0.6, 0.6), (0.6, 0), (0, 0.9), (0, 0), (0, 0))
# Article content other than paragraphs, as tuples of
# (container template, item template, max items, max words per item).
_CONTENT_TEMPLATES = (
    ("{}", "<h2>{}</h2>", 1, 10),
    ("{}", "<h3>{}</h3>", 1, 20),
    ("<ul>{}</ul>", "<li>{}</li>", 6, 60),
    ("<ol>{}</ol>", "<li>{}</li>", 6, 60),
    ("<table><tr>{}</table>", "<td>{}</td>", 6, 12),
    ("<blockquote>{}</blockquote>", "{}", 1, 80),
    ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 80),
    ("{}", "<pre>{}</pre>", 1, 80),
)
# Phrases commonly found in page boilerplate.
_BOILERPLATE_PHRASES = (
    "Advertisement",
    "All rights reserved.",
    "Copyright ©",
    "Privacy policy and terms of use.",
    "Sign up for our newsletter.",
    "We use cookies to improve your experience.",
)


def label_by_landmarks(blocks: Sequence[Block]) -> list[int]:
    """Label blocks from their markup: 1 for article, 0 for boilerplate, else ``UNLABELLED``."""
    candidates = [block for block in blocks if BOILERPLATE not in block.element.marks]
    titles = [
        b for b in candidates if b.element.tag == "h1" and HEADER not in b.element.marks
    ]

    def is_reliable_landmark(mark: str) -> bool:
        """Check that the landmark contains most of the text and a title, if the page has one.

        Teasers and comments are also marked up as articles, but fail one of these conditions.
        """
        has_most_text = (
            sum(
                len(b.text) * (1 if mark in b.element.marks else -1) for b in candidates
            )
            > 0
        )
        return has_most_text and (
            not titles or any(mark in title.element.marks for title in titles)
        )

    landmark = next(filter(is_reliable_landmark, (ARTICLE, MAIN)), None)

    def label_block(block: Block) -> int:
        marks = block.element.marks
        if BOILERPLATE in marks:
            return 0
        if landmark not in marks or HEADER in marks:
            return UNLABELLED if block.element.tag == "h1" or MAIN in marks else 0
        return UNLABELLED if marks.endswith(OTHER_NAME) or block.link_share > 0.5 else 1

    return [label_block(block) if landmark else UNLABELLED for block in blocks]


def generate_synthetic_page(
    words: Sequence[str], rng: Random
) -> tuple[list[Block], list[int]]:
    """Return the blocks and labels of a random page layout filled with spans of ``words``."""
    blocks = parse_blocks(_SyntheticLayout(words, rng).page())
    labels = [int(_ARTICLE_SENTINEL in block.text) for block in blocks]
    return [
        block._replace(text=block.text.replace(_ARTICLE_SENTINEL, ""))
        for block in blocks
    ], labels


class _SyntheticLayout:
    """Page generator for one site that marks regions with semantic tags, class names or neither."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._semantic, self._telling = rng.choice(_MARKUP_STYLE_PROBABILITIES)
        class_attr = self._names(None)
        templates = ["<p>{}</p>", f"<p{class_attr}>{{}}</p>", "<div>{}</div>", "{}<br>"]
        [self._paragraph] = rng.choices(
            [*templates, f"<div{class_attr}><p>{{}}</div>"], [6, 1, 1, 1.5, 1]
        )

    def page(self) -> str:
        page_builders = (self._flowing_page, self._table_page, self._bare_page)
        return self._random.choices(page_builders, [86, 8, 6])[0]()

    def _bare_page(self) -> str:
        """Generate a page with no surrounding boilerplate and possibly no markup."""
        body = self._random.choice(
            [self._prose(250), self._passages(8), self._article()]
        )
        return self._wrapped(
            self._region("article", body) if self._chance(0.3) else body
        )

    def _table_page(self) -> str:
        passages = self._passage() + self._passages(24)
        rows = [
            [self._blurb(1, 6)],
            [
                self._links(3),
                self._title() + passages,
                self._blurb(3, 25) * self._chance(0.6),
            ],
            [self._blurb(2, 20)],
        ]
        return f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"

    def _flowing_page(self) -> str:
        page_top = self._some(self._notice, self._header, self._menu, self._advert)
        after_article = self._some(
            self._tools, self._advert, self._sidebar, self._comments, self._form
        )
        # Without marked regions, a missing article is indistinguishable from a short one.
        article = (
            ""
            if self._chance(0.12 * self._telling)
            else self._article() + after_article
        )
        main_column = self._some(self._menu, self._advert, rate=0.15) + article
        if self._chance(0.5):
            main_column = self._region("main", main_column)
        comments = self._some(self._comments, rate=0.2) if article else ""
        columns = [main_column, self._some(self._sidebar), comments]
        if self._chance(0.4):
            columns.insert(0, columns.pop(1))
        page_bottom = self._some(self._footer, rate=0.85) + self._some(
            self._notice, rate=0.2
        )
        body = page_top + self._wrapped("".join(columns)) + page_bottom
        # Some frameworks wrap the entire page in a single form.
        return f"<form>{body}</form>" if self._chance(0.03) else self._wrapped(body)

    def _article(self) -> str:
        title = self._title()
        if self._chance(0.15):
            title = self._region("header", title + self._some(self._tools))
        sections = (
            f"<section>{self._passages(6)}</section>" for _ in range(self._count(1, 6))
        )
        body = "".join(sections) if self._chance(0.12) else self._passages(24)
        if self._chance(0.08) and self._paragraph.startswith("<p"):
            # Emit the article without a container element.
            return title + body
        if self._chance(0.3):
            body = self._region(self._random.choice(["main", "article"]), body, "div")
        trailing_regions = self._some(
            self._tools, self._footer, self._comments, rate=0.12
        )
        return self._region("article", title + self._wrapped(body) + trailing_regions)

    def _title(self) -> str:
        tag = self._random.choice(["h1", "h1", "h1", "h2"])
        return f"<{tag}>{_ARTICLE_SENTINEL}{self._text(2, 12)}</{tag}>" * self._chance(
            0.8
        )

    def _passages(self, max_passages: int) -> str:
        return "".join(self._passage() for _ in range(self._count(1, max_passages)))

    def _passage(self) -> str:
        if self._chance(0.2):
            container_template, item_template, max_items, max_words = (
                self._random.choice(_CONTENT_TEMPLATES)
            )
            items = (
                item_template.format(self._prose(max_words))
                for _ in range(self._count(1, max_items))
            )
            return container_template.format("".join(items))
        boilerplate = self._some(
            self._advert, self._sidebar, self._form, rate=0.03 * self._telling
        )
        return (
            self._paragraph.format(self._prose(self._random.choice([40, 250, 250])))
            + boilerplate
        )

    def _prose(self, max_words: int) -> str:
        link = f" {self._link()} {self._text(3, 30)}" if self._chance(0.15) else ""
        return f"{_ARTICLE_SENTINEL}{self._text(1, max_words, stock=0.03)}{link}"

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "p"])
        site_name = self._link() if self._chance(0.5) else self._text(1, 4)
        tagline = f"<p>{self._text(3, 12)}</p>" if self._chance(0.4) else ""
        return self._region(
            "header", f"<{tag}>{site_name}</{tag}>{tagline}{self._some(self._menu)}"
        )

    def _menu(self) -> str:
        links = self._links(3)
        return (
            links
            if self._chance(0.15) and "<ul>" in links
            else self._region("menu", links)
        )

    def _tools(self) -> str:
        return self._region("tools", self._links(2))

    def _notice(self) -> str:
        control = self._random.choice(
            ["", self._link(), f"<button>{self._text(1, 2)}</button>"]
        )
        return self._region("notice", self._blurb(6, 50) + control)

    def _advert(self) -> str:
        return self._region(
            "advert", self._link(12) if self._chance(0.3) else self._blurb(1, 40)
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            tag = self._random.choice(
                ["div", "section", "article" if self._semantic else "div"]
            )
            teaser = f"<{tag}><h3>{self._link(8)}</h3>{self._blurb(8, 70)}</{tag}>"
            return self._random.choice([teaser, self._links(9), self._blurb(5, 70)])

        heading = f"<h3>{self._text(1, 3)}</h3>" if self._chance(0.6) else ""
        return self._region(
            "sidebar",
            heading + "".join(build_widget() for _ in range(self._count(1, 3))),
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        class_attr = self._random.choice(
            ["", self._names("comments"), self._names("comments")]
        )
        body_template = self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", " {}", '<div class="content">{}</div>']
        )
        byline_template = self._random.choice(
            ["", "<div>{}</div>", "<header>{}</header>", "<b>{}</b>"]
        )
        allows_replies = self._chance(0.4)

        def build_comment() -> str:
            author = byline_template.format(
                f"{self._link(2) * allows_replies} {self._text(1, 4)}"
            )
            reply = "<div><a>Reply</a></div>" if allows_replies else ""
            return f"<{tag}{class_attr}>{author}{body_template.format(self._text(3, 150))}{reply}</{tag}>"

        level = self._random.randint(2, 4)
        heading_text = self._random.choice(
            [*_REGION_NAMES["comments"], self._text(1, 3), self._text(1, 3)]
        )
        heading = f"<h{level}>{heading_text}</h{level}>" if self._chance(0.6) else ""
        return self._region(
            "comments",
            heading + "".join(build_comment() for _ in range(self._count(1, 8))),
        )

    def _form(self) -> str:
        field = f"<label>{self._text(1, 4)}</label><input><button>{self._text(1, 2)}</button>"
        return self._region(
            "form", (self._blurb(3, 30) if self._chance(0.5) else "") + field
        )

    def _footer(self) -> str:
        return self._region(
            "footer", self._blurb(2, 40) + (self._links(3) if self._chance(0.5) else "")
        )

    def _region(self, region_type: str, inner_html: str, tag: str | None = None) -> str:
        if not tag and region_type in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = _SEMANTIC_TAGS[region_type]
            class_attr = self._names(region_type) if self._chance(0.3) else ""
        else:
            tag = tag or self._random.choice(["div"] * 4 + ["section"])
            class_attr = self._names(region_type)
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _names(self, region_type: str | None) -> str:
        if region_type and self._chance(self._telling):
            return f' class="{self._random.choice(_REGION_NAMES[region_type])}"'
        random_class = "".join(self._random.choices(string.ascii_lowercase, k=5))
        return f' class="{random_class}"' if self._chance(0.7) else ""

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.3):
            return f"<div{self._names(None)}>{self._wrapped(inner_html)}</div>"
        return inner_html

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._count(2, 8))]
        if self._chance(0.3):
            return self._random.choice([" ", " | "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._text(1, max_words)}</a>"

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words, stock=0.3)
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _text(self, min_words: int, max_words: int, stock: float = 0) -> str:
        num_words = max(
            self._count(min_words, max_words), self._count(min_words, max_words)
        )
        start = self._random.randrange(len(self._words))
        text = " ".join(
            self._words[i % len(self._words)] for i in range(start, start + num_words)
        )
        return escape(
            f"{self._random.choice(_BOILERPLATE_PHRASES)} {text}"
            if self._chance(stock)
            else text
        )

    def _some(self, *region_builders, rate: float = 0.45) -> str:
        return "".join(
            build_region() for build_region in region_builders if self._chance(rate)
        )

    def _count(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self._random.random())

    def _chance(self, rate: float) -> bool:
        return self._random.random() < rate
