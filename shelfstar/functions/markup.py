"""Extract selected elements from a possibly malformed HTML page in a single pass over its tags.

Tag and attribute names are case-insensitive. Comments, scripts and styles are skipped entirely.
An end tag closes the nearest open element with that name along with its descendants, and is
ignored if there is none. Unclosed elements extend to the end of the page.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# The HTML elements that have no content and no end tag.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_ATTRIBUTES = r"""[^>=]*+ (?: = \s*+ (?: "[^"]*+" | '[^']*+' )?+ [^>=]*+ )*+"""
_MARKUP = re.compile(
    rf"""<(?: ( /[a-zA-Z][^>]*+ | (?!(?i:script|style)[\s/>]) [a-zA-Z] {_TAG_ATTRIBUTES} ) >
            | (?i:script) {_TAG_ATTRIBUTES} .*? (?: </(?i:script)\s*> | \Z )
            | (?i:style) {_TAG_ATTRIBUTES} .*? (?: </(?i:style)\s*> | \Z )
            | !-- (?: -?> | .*? (?: --!?> | \Z ) )
            | [a-zA-Z] .*
            | [!?/] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"(/?)([^\s/]*)")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/)\Z"""
)


class Field(NamedTuple):
    """A value to extract from an element or its first ``inner`` descendant; null if missing.

    The value is the given ``attribute`` if set, otherwise the text content: text nodes are
    unescaped, stripped and concatenated without a separator.
    """

    attribute: str | None = None
    inner: str | None = None


class ExtractionRule(NamedTuple):
    """The ``fields`` to extract from every match of ``selector``, or only from the ``first``.

    Selector steps have the form ``tag.class#id`` and are joined by a space (descendant combinator)
    or by `` ~ `` (subsequent-sibling combinator).
    """

    selector: str
    fields: Mapping[str, Field]
    first: bool = False


class _Tag(NamedTuple):
    name: str = ""
    opens: bool = False
    closes: bool = False
    steps: int = 0


class PageParser:
    """Reusable parser that applies a set of extraction rules to HTML pages.

    Selector steps are assigned consecutive bits. Each tag has a bitmask of the steps it satisfies,
    and each open element a bitmask of the steps its descendants can match next, so all selectors
    are matched in one pass.
    """

    def __init__(self, rules: Sequence[ExtractionRule]) -> None:
        self._picks = rules
        self._steps: list[set[str]] = []
        self._first_steps = self._sibling_steps = 0
        self._last_steps: list[int] = []
        for rule in rules:
            self._first_steps |= 1 << len(self._steps)
            for step in rule.selector.split():
                if step == "~":
                    self._sibling_steps |= 1 << len(self._steps)
                else:
                    self._steps.append(set(re.findall(r"[.#]?[^.#]+", step)))
            self._last_steps.append(1 << len(self._steps) - 1)
        # Cache results: pages from one template share most tags, and often their whole structure.
        self._parse_tag = lru_cache(maxsize=4096)(self._parse_tag)
        self._locate = lru_cache(maxsize=1024)(self._locate)

    def read(self, html: str) -> list[list[str | None]]:
        """Return one list per field, in rule order, with its value per match in document order."""
        parts = _MARKUP.split(html)
        tags, attributes = zip(*map(self._parse_tag, parts[1::2] or [None]))
        texts = parts[2::2]
        return [
            (
                [span and attributes[span.start].get(attr_name) for span in spans]
                if attr_name
                else [span and _join_text(texts[span]) for span in spans]
            )
            for attr_name, spans in self._locate(tags)
        ]

    def _parse_tag(self, source: str | None) -> tuple[_Tag, dict[str, str]]:
        if source is None:
            return _Tag(), {}
        name_match = _TAG_NAME.match(source)
        name = name_match[2].lower()
        if name_match[1]:
            return _Tag(name, closes=True), {}
        attributes, self_closing = {}, name in VOID_TAGS
        for key, double_quoted, single_quoted, unquoted, slash in _ATTRIBUTE.findall(
            source, name_match.end()
        ):
            if slash:
                self_closing = True
            else:
                attributes[key.lower()] = _unescape_html(
                    double_quoted or single_quoted or unquoted
                )
        selectors = {name, f"#{attributes.get('id', '')}"}
        selectors.update(f".{token}" for token in attributes.get("class", "").split())
        step_mask = sum(
            [1 << bit for bit, step in enumerate(self._steps) if step <= selectors]
        )
        return _Tag(name, True, self_closing, step_mask), attributes

    def _locate(
        self, tags: Sequence[_Tag]
    ) -> list[tuple[str | None, list[slice | None]]]:
        """Return each field's attribute name and the span of tags to read for each match."""
        matches, ends = self._match(tags)

        def find_spans(starts: list[int], inner: str | None) -> list[slice | None]:
            if inner is None:
                return [slice(i, ends[i]) for i in starts]
            inner_starts = [
                i for i, tag in enumerate(tags) if tag[:2] == (inner, True)
            ] + [len(tags)]
            candidates = [
                (inner_starts[bisect(inner_starts, start)], ends[start])
                for start in starts
            ]
            return [
                slice(i, ends[i]) if i < outer_end else None
                for i, outer_end in candidates
            ]

        field_spans = []
        for rule, last_step in zip(self._picks, self._last_steps):
            starts = [i for i, mask in matches if mask & last_step][
                : 1 if rule.first else None
            ]
            for field in rule.fields.values():
                field_spans.append((field.attribute, find_spans(starts, field.inner)))
        return field_spans

    def _match(self, tags: Sequence[_Tag]) -> tuple[list[tuple[int, int]], list[int]]:
        """Return (tag index, step bitmask) per full selector match, and each element's end index."""
        ends = [len(tags)] * len(tags)
        last_steps = sum(self._last_steps)
        sibling_steps = self._sibling_steps
        descendant_mask = self._first_steps
        sibling_mask = 0
        stack = []
        matches = []
        open_counts = defaultdict(int)
        for i, (name, opens, closes, steps) in enumerate(tags):
            if opens:
                matched_steps = steps & (descendant_mask | sibling_mask)
                if matched_steps & last_steps:
                    matches.append((i, matched_steps))
                next_steps = (matched_steps & ~last_steps) << 1
                stack.append(
                    (
                        name,
                        i,
                        descendant_mask,
                        sibling_mask | next_steps & sibling_steps,
                    )
                )
                open_counts[name] += 1
                descendant_mask = descendant_mask | next_steps & ~sibling_steps
                sibling_mask = 0
            if closes and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start, descendant_mask, sibling_mask = stack.pop()
                    open_counts[closed_name] -= 1
                    ends[start] = i
        return matches, ends


def _join_text(nodes: list[str]) -> str:
    return "".join(
        [(_unescape_html(node) if "&" in node else node).strip() for node in nodes]
    )


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits must not fail the whole job.
        return text
