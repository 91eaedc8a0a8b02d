"""Parse a web page into text runs and their enclosing elements, each with a hash of its subtree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Tag names grouped by their role in the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas select textarea button".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements with optional end tags: tag -> (sibling tags it implicitly closes, container tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Tag names, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# Class name prefixes that describe a state or topic rather than the element itself, e.g. `has-sidebar`.
_QUALIFIERS = frozenset("has with no is tag category".split())

BLOCK_END = None


@dataclass
class Element:
    """An HTML element spanning `runs[start:end]` of its page. `hash` is 0 if it has no text."""

    tag: str
    start: int
    is_article: bool
    in_article: bool
    is_furniture: bool
    end: int = 0
    hash: int = 0
    holds_main: bool = False
    holds_article: bool = False
    content: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCK_TAGS


class Page(HTMLParser):
    """A parsed HTML page.

    `runs` holds the decoded text in document order, with `BLOCK_END` between blocks. `elements` holds the elements
    that contain text.

    A subtree's hash covers its tag names and words. Attributes and whitespace are ignored, so a menu that highlights
    the current page still has the same hash. Missing and unmatched end tags are tolerated.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.runs: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [
            Element("", 0, is_article=False, in_article=False, is_furniture=False)
        ]
        self._n_open: Counter[str] = Counter()
        self._n_unrendered = 0
        self.feed(html)
        self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self.hash = _hash_element(self._open[0])

    def longest_run_hash(self) -> int:
        """Hash the longest text run, which identifies the same story across different page layouts."""
        longest_run = max(map(str.strip, filter(None, self.runs)), key=len, default="")
        return xxhash.xxh3_64_intdigest(longest_run.encode()) >> 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._n_unrendered:
            self._close_implied(tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _VOID_TAGS:
            return
        attributes, parent = dict(attrs), self._open[-1]
        in_article = parent.is_article or parent.in_article
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        is_boilerplate = _is_boilerplate(tag, attributes, in_article)
        self._open.append(
            Element(tag, len(self.runs), is_article, in_article, is_boilerplate)
        )
        self._n_open[tag] += 1
        self._n_unrendered += tag in _UNRENDERED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        # An inline element's end tag doesn't close a block that was opened inside it.
        while (
            tag in _BLOCK_TAGS or tag in _UNRENDERED_TAGS or not self._open[-1].is_block
        ):
            if self._close_innermost().tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._n_unrendered:
            self.runs.append(data)
            self._open[-1].content += data.split()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do. The base class implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _close_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        siblings, containers = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._n_open[name] for name in siblings):
            nearest_tag = next(
                ancestor.tag
                for ancestor in reversed(self._open)
                if ancestor.tag in siblings | containers
            )
            if nearest_tag in siblings:
                self.handle_endtag(nearest_tag)

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        parent = self._open[-1]
        self._n_open[element.tag] -= 1
        self._n_unrendered -= element.tag in _UNRENDERED_TAGS
        element.end = len(self.runs)
        if element.content:
            element.hash = _hash_element(element)
            element.content.clear()
            parent.content.append(f"<{element.hash}>")
            is_main = element.tag == "main" or (
                element.tag == "h1" and element.in_article
            )
            parent.holds_main |= is_main or element.holds_main
            parent.holds_article |= element.is_article or element.holds_article
            self.elements.append(element)
        if element.is_block:
            self._end_block()
        return element

    def _end_block(self) -> None:
        if not self._n_unrendered:
            self.runs.append(BLOCK_END)


def _hash_element(element: Element) -> int:
    return (
        xxhash.xxh3_64_intdigest(" ".join([element.tag, *element.content]).encode())
        >> 1
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    """Return whether the markup identifies an element as boilerplate. A header inside an article counts as content."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    tokenized_names = [
        re.split("[-_]", name)
        for key in ("class", "id")
        for name in (attributes.get(key) or "").lower().split()
    ]
    words = {
        word
        for tokens in tokenized_names
        if tokens[0] not in _QUALIFIERS
        for word in tokens
    }
    has_boilerplate_name = not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and not in_article
    )
    return (
        is_hidden
        or has_boilerplate_name
        or attributes.get("role") in _BOILERPLATE_ROLES
    )
