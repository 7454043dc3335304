"""Parse an HTML page into blocks of visible text and classify each block by its markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Block roles inferred from markup: boilerplate, possible content, or declared article content.
FURNITURE, UNDECIDED, ARTICLE = range(3)

# Container elements, block-level elements, void elements, and elements whose content is skipped.
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice notices pagination popup promo recommended related replies reply respond
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    trending widget""".split()
)

_TAG_ATTRIBUTES = r"""[^>=]*+ (?: = \s*+ (?: "[^"]*+" | '[^']*+' )?+ [^>=]*+ )*+"""
_MARKUP = re.compile(
    rf"""<(?: (script|style|textarea|title) (?=[\s/>]) .*? (?: </\1 (?=[\s/>]) [^>]*+ > | \Z )
            | ( /?[a-z] {_TAG_ATTRIBUTES} ) >
            | !-- (?: -?> | .*? (?: --!?> | \Z ) )
            | /?[a-z] .*
            | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"(/?)([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ARTICLE_HEADER = re.compile(
    r"(?:article|content|entry|post|story)[-_]*header", re.IGNORECASE
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# No code point has this many digits, and Python rejects integer strings with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Tag(NamedTuple):
    """A start or end tag, reduced to the features that distinguish content from boilerplate."""

    name: str
    closes: bool
    empty: bool
    style: bytes
    unread: bool
    suspect: bool
    is_main: bool
    is_article: bool


def read_tag(source: str) -> Tag:
    """Parse a tag from the text between ``<`` and ``>``."""
    name_match = _TAG_NAME.match(source)
    name = name_match[2].lower()
    pairs = _ATTRIBUTE.findall(source, name_match.end())
    attributes = {key.lower(): "".join(value) for key, *value in pairs}
    classes = attributes.get("class", "")
    role = attributes.get("role", "").lower()
    label = _ARTICLE_HEADER.sub("", f"{classes} {attributes.get('id', '')} {role}")
    has_keyword = any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in _LABEL_WORD.findall(label)
    )
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return Tag(
        name,
        closes=bool(name_match[1]),
        empty=name in _VOID_TAGS or name in _SKIPPED_TAGS and source.endswith("/"),
        style=f"<{name} {classes}".encode(),
        unread=name in _SKIPPED_TAGS or hidden and name not in ("html", "body"),
        suspect=name in ("form", "header")
        or has_keyword
        and name not in ("body", "main"),
        is_main="main" in (name, role),
        is_article="article" in (name, role)
        or attributes.get("itemprop") == "articleBody",
    )


class _OpenElement(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    name: str = ""
    path: int = 0
    depth: int = 0
    article: int = 0
    in_main: bool = False
    in_furniture: bool = False
    in_link: bool = False
    unread: bool = False
    suspect_from: int | None = None


class ParsedPage:
    """The text blocks of a page, stored as parallel lists.

    Attributes:
        texts: Each block's text, with entities decoded and whitespace collapsed and trimmed.
        roles: ``FURNITURE`` (boilerplate), ``UNDECIDED`` or ``ARTICLE``.
        paths: A hash of the tag names and classes of the block's ancestors.
        depths: The number of containers that enclose both the block and the previous one.
        headline: The index of the main heading block, or -1 if there is none.
    """

    def __init__(self, html: str, tag_parser: Callable[[str], Tag] = read_tag) -> None:
        self.texts: list[str] = []
        self.depths: list[int] = []
        self._places: list[_OpenElement] = []
        self._headings: list[bool] = []
        self._links: list[bool] = []
        self._suspects: list[tuple[int, int]] = []
        self._open = [_OpenElement()]
        self._open_names = Counter()
        self._pieces: list[str] = []
        self._linked = self._shared_depth = self._articles = 0
        self._after_break = False

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for source, text in zip(parts[2::3], parts[3::3]):
            if source:
                self._add_tag(tag_parser(source))
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()
        self.paths = [element.path >> 1 for element in self._places]
        self.roles, self.headline = self._judge()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unread:
            if "&" in text:
                text = unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
            self._pieces.append(text)
            self._after_break = self._after_break and text.isspace()
            self._linked += len(text.strip()) if element.in_link else 0

    def _add_tag(self, tag: Tag) -> None:
        is_block = tag.name in _BLOCK_TAGS
        if is_block and (tag.closes or not self._open[-1].unread):
            self._end_block()
        if tag.name == "br":
            self._break_line()
        elif tag.closes:
            self._close(tag.name)
        elif is_block:
            if self._open[-1].name == "p" or not self._open[-1].unread:
                self._close("p")
            while self._open[-1].name in _IMPLIED_END_TAGS.get(tag.name, "").split():
                self._close_innermost()
            if not tag.empty:
                self._enter(self._block_place(tag))
        elif not tag.empty and (
            tag.unread or tag.name == "a" or self._open_names[tag.name]
        ):
            parent = self._open[-1]
            in_link = parent.in_link or tag.name == "a"
            skipped = parent.unread or tag.unread
            child = parent._replace(
                name=tag.name, in_link=in_link, unread=skipped, suspect_from=None
            )
            self._enter(child)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace; a second consecutive one ends the block."""
        if self._after_break:
            self._end_block()
        self._add_text(" ")
        self._after_break = True

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its descendants."""
        while self._open_names[name] and self._close_innermost() != name:
            pass

    def _block_place(self, tag: Tag) -> _OpenElement:
        parent = self._open[-1]
        self._articles += tag.is_article
        # A nested article is a reader comment or a teaser for another article.
        nested = tag.name == "article" and self._open_names["article"] > 0
        return _OpenElement(
            tag.name,
            zlib.crc32(tag.style, parent.path),
            parent.depth + (tag.name in _CONTAINER_TAGS),
            parent.article or self._articles * tag.is_article,
            parent.in_main or tag.is_main,
            not tag.is_main
            and (parent.in_furniture or nested or tag.name in _BOILERPLATE_TAGS),
            parent.in_link,
            parent.unread or tag.unread,
            len(self.texts) if tag.suspect else None,
        )

    def _enter(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_names[element.name] += 1

    def _close_innermost(self) -> str:
        if self._open[-1].name in _BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._open_names[element.name] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)
        if element.suspect_from is not None:
            self._suspects.append((element.suspect_from, len(self.texts)))
        return element.name

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.texts.append(text)
            self.depths.append(self._shared_depth)
            self._places.append(self._open[-1])
            self._headings.append(self._open_names["h1"] > 0)
            self._links.append(
                3 * self._linked > 2 * len(text) and not self._headings[-1]
            )
            self._shared_depth = self._open[-1].depth
        self._pieces, self._linked = [], 0

    def _furniture(self) -> list[bool]:
        """Flag boilerplate blocks. A suspected element is exempt if it wraps the article itself."""
        elements = self._places
        link_flags = [False, *self._links, False]
        cum_chars = [0, *accumulate(map(len, self.texts))]
        cum_headings = [0, *accumulate(self._headings)]
        cum_titles = [
            0,
            *accumulate(h and e.article > 0 for h, e in zip(self._headings, elements)),
        ]
        depth_deltas = [0] * len(cum_chars)
        for start, end in self._suspects:
            has_most_text = 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
            wraps_article = (
                cum_titles[end] > cum_titles[start]
                or has_most_text
                and cum_headings[end] > cum_headings[start]
            )
            if not wraps_article:
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
        return [
            element.in_furniture
            or suspect_depth > 0
            or is_link
            and (prev_link or next_link or not element.article)
            for element, suspect_depth, prev_link, is_link, next_link in zip(
                elements,
                accumulate(depth_deltas),
                link_flags,
                link_flags[1:],
                link_flags[2:],
            )
        ]

    def _judge(self) -> tuple[list[int], int]:
        """Return the block roles and the headline index.

        Candidates are narrowed to the main element, then to the headline's article, where present.
        """
        elements = self._places
        candidates = [
            i
            for i, is_boilerplate in enumerate(self._furniture())
            if not is_boilerplate
        ]
        candidates = [i for i in candidates if elements[i].in_main] or candidates
        headings = [i for i in candidates if self._headings[i]]
        headline = min(headings, key=lambda i: not elements[i].article, default=-1)
        article = self._declared_article(candidates, headline)
        roles = [FURNITURE] * len(elements)
        for i in article or candidates:
            roles[i] = ARTICLE if article else UNDECIDED
        return roles, headline

    def _declared_article(self, candidates: list[int], headline: int) -> list[int]:
        """Return the ``candidates`` marked up as the article; empty if only teasers are marked."""
        elements = self._places
        declared = [i for i in candidates if elements[i].article]
        if headline < 0:
            return declared
        if article_id := elements[headline].article:
            return [i for i in declared if elements[i].article == article_id]
        article_chars, total_chars = (
            sum(len(self.texts[i]) for i in blocks) for blocks in (declared, candidates)
        )
        return (
            [headline, *declared]
            if 2 * article_chars > total_chars - len(self.texts[headline])
            else []
        )
