"""Separate a page's main content from boilerplate using its HTML markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container, Iterable, Sequence
from itertools import accumulate, groupby

from watchmill.llm.html_tree import BLOCK_TAGS, Element, HtmlTree

# Tags, ARIA roles and class name or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# A class name containing one of these words describes the page or topic, not the element itself.
_MODIFIER_WORDS = frozenset({"category", "has", "no", "tag", "with", "without"})
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_LINK_CONTAINER_TAGS = (
    BLOCK_TAGS - _HEADING_TAGS - {"article", "blockquote", "li", "p", "pre"}
)
_MENU_LINK_DENSITY = 0.8
_TEASER_SHARE = 0.25


class PageLayout:
    """A parsed HTML page with its boilerplate and article elements identified."""

    def __init__(self, html: str) -> None:
        tree = HtmlTree(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._pieces = tree.pieces
        self._elements = tree.elements
        self._marked = [elem for elem in self._elements if _is_content_element(elem)]
        self._furniture = self._find_furniture()
        self._articles = self._find_articles()
        self._in_article = self._within(self._articles)

    def subtrees(self) -> set[tuple[int, bool]]:
        """Return each block element's subtree hash and whether it is inside an article."""
        return {
            self._identity(elem) for elem in self._elements if elem.tag in BLOCK_TAGS
        }

    def main_text(self, template_hashes: Container[int] = ()) -> str:
        """Return the article text, excluding boilerplate and subtrees in ``template_hashes``."""
        template_elems = [
            elem
            for elem in self._elements
            if self._identity(elem)[0] in template_hashes
        ]
        removed_mask = self._within([*self._furniture, *template_elems])
        content_mask = (
            self._in_article
            if self._articles
            else self._within([self._story(removed_mask)])
        )
        content_pieces = [
            piece
            for piece, is_content, is_removed in zip(
                self._pieces, content_mask, removed_mask
            )
            if piece is None or (is_content and not is_removed)
        ]
        blocks = (
            "".join(run).split()
            for is_text, run in groupby(content_pieces, bool)
            if is_text
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    def _identity(self, element: Element) -> tuple[int, bool]:
        """Return ``(hash, in_article)``; a subtree hashes differently in and out of articles."""
        in_article = self._in_article[element.first]
        return element.digest ^ in_article, in_article

    def _within(self, elements: Iterable[Element]) -> list[bool]:
        """Return a mask of the text pieces contained in any of ``elements``."""
        depth_deltas = [0] * (len(self._pieces) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas)]

    def _text_before(self, removed_mask: Sequence[bool]) -> list[int]:
        """Return the cumulative text length before each piece, excluding removed pieces."""
        pieces = zip(self._pieces, removed_mask)
        sizes = (
            len(piece.strip()) if piece and not is_removed else 0
            for piece, is_removed in pieces
        )
        return list(accumulate(sizes, initial=0))

    def _find_furniture(self) -> list[Element]:
        offsets = self._text_before(self._within([]))
        content_mask = self._within(self._marked)
        boilerplate = []
        title_containers = set()
        main_containers = set()
        removed_chars = defaultdict(int)
        link_chars = defaultdict(int)
        link_counts = defaultdict(int)
        for elem in self._elements:
            size = offsets[elem.end] - offsets[elem.first]
            remaining_chars = size - removed_chars[elem]
            if elem.tag == "h1" or elem in title_containers:
                title_containers.update((elem, elem.parent))
            if elem.tag in ("main", "body") or elem in main_containers:
                main_containers.update((elem, elem.parent))
            if elem.tag == "a" and "href" in elem.raw_attributes.lower():
                link_chars[elem], link_counts[elem] = remaining_chars, 1

            wraps_content = elem in main_containers or (
                elem in title_containers
                and (content_mask[elem.first] or 2 * size > offsets[-1])
            )
            is_menu = (
                link_counts[elem] > 1
                and link_chars[elem] >= _MENU_LINK_DENSITY * remaining_chars
                and elem.tag in _LINK_CONTAINER_TAGS
            )
            is_page_header = elem.tag == "header" and not content_mask[elem.first]
            always_remove = (
                elem.tag in _BOILERPLATE_TAGS or is_page_header
            ) and elem not in main_containers
            if always_remove or (
                not wraps_content and (is_menu or _is_likely_boilerplate(elem))
            ):
                boilerplate.append(elem)
                removed_chars[elem.parent] += size
            else:
                removed_chars[elem.parent] += removed_chars[elem]
                link_chars[elem.parent] += link_chars[elem]
                link_counts[elem.parent] += link_counts[elem]
        return boilerplate

    def _find_articles(self) -> list[Element]:
        """Return the content elements, excluding teasers much shorter than the longest article."""
        removed_mask = self._within(self._furniture)
        offsets = self._text_before(removed_mask)
        candidates = [elem for elem in self._marked if not removed_mask[elem.first]]
        candidates = [
            elem for elem in candidates if elem.tag == "article"
        ] or candidates
        sizes = [offsets[elem.end] - offsets[elem.first] for elem in candidates]
        min_size = _TEASER_SHARE * max(sizes, default=0)
        return [elem for elem, size in zip(candidates, sizes) if size >= min_size]

    def _story(self, removed_mask: Sequence[bool]) -> Element:
        """Return the smallest element containing an ``h1`` and most of the text, or else the root.

        Used as a fallback when the markup does not identify an article.
        """
        offsets = self._text_before(removed_mask)
        title_containers = set()
        for elem in self._elements:
            if (
                elem in title_containers
                and 2 * (offsets[elem.end] - offsets[elem.first]) > offsets[-1]
            ):
                return elem
            if elem in title_containers or (
                elem.tag == "h1" and not removed_mask[elem.first]
            ):
                title_containers.add(elem.parent)
        return self._elements[-1]


def _is_content_element(element: Element) -> bool:
    return element.tag in ("article", "main") or (
        "main" in element.raw_attributes and element.attributes().get("role") == "main"
    )


def _is_likely_boilerplate(element: Element) -> bool:
    """Check whether the markup suggests boilerplate. Some sites wrap content in such elements."""
    if element.tag == "form":
        return True
    if not element.raw_attributes:
        return False
    attributes = element.attributes()
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    # Ignore heading ids, which are usually generated from the heading text.
    element_id = "" if element.tag in _HEADING_TAGS else attributes.get("id", "")
    for name in f"{attributes.get('class', '')} {element_id}".split():
        words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return True
    return attributes.get("role") in _BOILERPLATE_ROLES
