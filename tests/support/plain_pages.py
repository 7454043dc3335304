"""Reference HTML parser: builds a full tree with ``html.parser`` and searches it by brute force."""

from __future__ import annotations

import re
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from shelfstar.functions.markup import VOID_TAGS


@dataclass(eq=False)
class Element:
    """An HTML element with the context needed for CSS selector matching."""

    tag: str
    attributes: dict[str, str]
    ancestors: list[Element]
    earlier_siblings: list[Element]
    children: list[Element] = field(default_factory=list)
    text: str = ""

    def matches(self, tokens: list[str]) -> bool:
        """Return whether this element matches a tokenized selector, evaluated right to left."""
        *preceding, last_token = tokens
        for prefix, value in re.findall(r"([.#]?)([^.#]+)", last_token):
            values_by_prefix = {
                "": [self.tag],
                ".": self.attributes.get("class", "").split(),
                "#": [self.attributes.get("id")],
            }
            if value not in values_by_prefix[prefix]:
                return False
        if preceding[-1:] == ["~"]:
            return any(
                sibling.matches(preceding[:-1]) for sibling in self.earlier_siblings
            )
        return not preceding or any(
            ancestor.matches(preceding) for ancestor in self.ancestors
        )


class ElementTree(HTMLParser):
    """All elements of a page, in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements: list[Element] = []
        self._open = [Element("", {}, [], [])]
        self._piece = ""
        self.feed(html)
        self.close()
        self._end_piece()

    def select(self, selector: str, root: Element | None = None) -> list[Element]:
        """Return the matching elements, limited to descendants of ``root`` if given."""
        candidates = (
            element
            for element in self.elements
            if root is None or root in element.ancestors
        )
        return [element for element in candidates if element.matches(selector.split())]

    def first_text(self, selector: str, root: Element | None = None) -> str | None:
        """Return the text of the first matching element, or None if nothing matches."""
        return next((element.text for element in self.select(selector, root)), None)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Terminate comments per the HTML standard, which older Python versions do not follow."""
        comment = re.compile(r"<!--(-?>|.*?--!?>)", re.DOTALL).match(
            self.rawdata, start
        )
        if not comment:
            return -1
        self.handle_comment(comment[0])
        return comment.end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_piece()
        siblings = self._open[-1].children
        element = Element(
            tag, {k: v or "" for k, v in attrs}, self._open[1:], list(siblings)
        )
        siblings.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end_piece()
        depths = [
            depth for depth, element in enumerate(self._open) if element.tag == tag
        ]
        if depths:
            del self._open[depths[-1] :]

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in ("script", "style"):
            self._piece += data

    def handle_comment(self, data: str) -> None:
        self._end_piece()

    handle_decl = handle_comment

    def _end_piece(self) -> None:
        for element in self._open:
            element.text += self._piece.strip()
        self._piece = ""
