"""A lenient HTML parser that produces a page's text fragments and the elements spanning them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Block-level tags start a new block of text; void tags never have an end tag.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# A block-level start tag implicitly closes an open <p>. These close the listed elements instead.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "br": set(),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (?P<raw>script|style|title|textarea|noscript|iframe) (?:\s[^<>]*)? (?<!/)>
        .*? (?:</(?P=raw)\s*>|\Z)
    | (?P<closing>/?) (?P<tag>[a-z][^\s/<>]*)
        (?P<attributes>[\s/] (?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)? (?:>|\Z)
    | [!?][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_SUFFIXES = frozenset({"/", " /", '"/', "'/"})
# No valid code point has this many digits, and int() raises on strings with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text fragments ``pieces[first:end]`` of its tree.

    ``digest`` is a hash of the tags and text in the whole subtree. Attributes are excluded because
    templates vary them from page to page, for example to highlight the active menu item.
    """

    tag: str
    raw_attributes: str
    first: int
    parent: Element | None
    end: int = 0
    digest: int = 0
    contents: list[str] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        matches = _ATTRIBUTE_PATTERN.findall(self.raw_attributes)
        return {name.lower(): value.strip("\"'") for name, value in matches}


class HtmlTree:
    """A parsed HTML page. ``pieces`` holds the decoded text, with ``None`` at block boundaries.

    ``elements`` is in post-order (children before parents) and ends with a root spanning the whole
    page. Comments, scripts and styles are dropped. Unmatched end tags are ignored, and unclosed
    elements are closed implicitly.
    """

    def __init__(self, markup: str) -> None:
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._current: Element | None = Element("", "", 0, None)
        self._open_tags = Counter({"": 1})
        self._open_blocks = [""]

        pos = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.group("closing", "tag", "attributes")
            if tag and not closing:
                self._open(tag.lower(), attributes or "")
            elif tag and self._open_tags[tag.lower()]:
                self._close(tag.lower())
        self._add_text(markup[pos:])
        self._close("")

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        if text:
            self.pieces.append(text)
            if not text.isspace():
                self._current.contents.append(text.strip())

    def _open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self._open_blocks[-1] in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self._close(self._open_blocks[-1])
            self.pieces.append(None)
        if tag not in _VOID_TAGS and attributes[-2:] not in _SELF_CLOSING_SUFFIXES:
            self._current = Element(tag, attributes, len(self.pieces), self._current)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(tag)

    def _close(self, tag: str) -> None:
        while True:
            element, self._current = self._current, self._current.parent
            element.end = len(self.pieces)
            serialized = "\n".join([element.tag, *element.contents])
            element.digest = xxhash.xxh3_64_intdigest(serialized.encode()) >> 1
            element.contents.clear()
            self.elements.append(element)
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self.pieces.append(None)
            if self._current:
                self._current.contents.append(f"<{element.digest}>")
            if element.tag == tag:
                return
