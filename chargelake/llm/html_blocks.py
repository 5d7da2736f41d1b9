"""Parsing of HTML pages into text blocks and their tag paths."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple, Self

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags that structure prose, as opposed to page layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    """p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr td th hgroup details
    summary address section""".split()
)
CONTAINER_TAGS = frozenset(
    "body div center article main header footer nav aside form fieldset menu dialog".split()
)

# Path segment name for the container that wraps both the page's headline and its body text.
HEADLINE_CONTAINER_MARKER = "<headline>"

_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe canvas object select textarea button".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
# Tokens in a class or id that suggest user comments or boilerplate.
_COMMENT_NAMES = frozenset(
    "comment comments commentlist replies reply respond discussion disqus".split()
)
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager masthead topbar toolbar footer foot
    sidebar side aside rail widget ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo
    banner cookie cookies consent gdpr notice popup modal newsletter subscribe signup login share sharing social
    related recommended trending popular tags byline copyright legal disclaimer""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "tag-social" or "has-comments" do not identify the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:tag|category|has|with|no)[-_]\S*|comments[-_](?:open|closed))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits are enough to exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TagPath(NamedTuple):
    """A path from the root, stored as its parent path's index, its last block tag and the container name."""

    parent: int
    tag: str
    name: str


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, with the indices of its tag path and enclosing container."""

    path: int
    container: int
    text: str
    n_link_chars: int


@dataclass(slots=True)
class _Element:
    """An HTML element. For block elements, ``step`` is the (tag, name) segment appended to the parent's path."""

    tag: str
    parent: Self | None
    dropped: bool = False
    step: tuple[str, str] | None = None
    named_furniture: bool = False
    named_comments: bool = False
    holds_headline: bool = False
    holds_article: bool = False
    n_chars: int = 0
    path: int = 0
    container: int = 0


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return a page's text blocks in document order and its tag paths, with parents before children.

    Excludes text that is never rendered or that the markup identifies as boilerplate or user comments.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    root, *elements = parser.elements
    _drop_boilerplate(root, elements)
    _mark_headline(elements)

    paths = {TagPath(0, "body", ""): 0}
    for index, element in enumerate(elements, 1):
        parent, step = element.parent, element.step
        element.path = (
            paths.setdefault(TagPath(parent.path, *step), len(paths))
            if step
            else parent.path
        )
        element.container = index if element.tag in CONTAINER_TAGS else parent.container
    return [
        Block(node.path, node.container, *fields)
        for node, *fields in parser.texts
        if not node.dropped
    ], list(paths)


def _drop_boilerplate(root: _Element, elements: list[_Element]) -> None:
    for element in reversed(elements):
        element.parent.n_chars += element.n_chars
        element.parent.holds_headline |= element.holds_headline or element.tag in (
            "h1",
            "main",
        )
        element.parent.holds_article |= (
            element.holds_article or element.tag == "article"
        )
    for element in elements:
        element.dropped |= element.parent.dropped or _is_boilerplate_by_name(
            element, root.n_chars
        )


def _mark_headline(elements: list[_Element]) -> None:
    """Mark the container of the longest headline and its body text so its path differs from similar siblings."""
    headlines = (
        element for element in elements if element.tag == "h1" and not element.dropped
    )
    ancestor = headline = max(
        headlines, key=lambda element: element.n_chars, default=None
    )
    while ancestor and not (ancestor.step and ancestor.n_chars > 2 * headline.n_chars):
        ancestor = ancestor.parent
    if ancestor:
        ancestor.step = ancestor.step[0], HEADLINE_CONTAINER_MARKER


def _is_boilerplate_by_name(element: _Element, n_page_chars: int) -> bool:
    """Check whether an element's name suggests boilerplate or comments and it does not wrap the main content."""
    is_large = element.tag in ("article", "main") or 2 * element.n_chars > n_page_chars
    if element.named_comments:
        return not element.holds_headline
    return element.named_furniture and not (
        is_large and (element.holds_headline or element.holds_article)
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", None)]
        self.texts: list[tuple[_Element, str, int]] = []
        self._open, self._open_blocks, self._n_open = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._pieces = []
        self._n_link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and not self._open[-1].dropped:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        self._begin(tag, {name: value or "" for name, value in attrs})

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        role = attributes.get("role")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        element = _Element(
            tag,
            parent,
            parent.dropped or is_hidden or is_boilerplate or tag in _NON_CONTENT_TAGS,
        )
        if tag in _BLOCK_TAGS and not element.dropped:
            classes = attributes.get("class", "")
            element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
            tokens = {
                word.lower()
                for word in _NAME_TOKEN_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", f"{classes} {element_id}")
                )
            }
            is_page_header = (
                tag == "header" or "header" in tokens
            ) and not self._n_open["article"] + self._n_open["main"]
            element.named_comments = not tokens.isdisjoint(_COMMENT_NAMES)
            element.named_furniture = (
                is_page_header
                or tag == "form"
                or not tokens.isdisjoint(_BOILERPLATE_NAMES)
            )
            name = (
                (classes or element_id)
                if tag in CONTAINER_TAGS or tag in ("td", "section")
                else ""
            )
            element.step = role if role in ("main", "article") else tag, name
            self._open_blocks.append(element)
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            if self._open[-1] is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].dropped:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._n_open["a"]:
                self._n_link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing. A truncated trailing tag or comment is discarded rather than treated as text."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            element.n_chars += len(text)
            self.texts.append((element, text, min(self._n_link_chars, len(text))))
        self._pieces, self._n_link_chars, self._after_break = [], 0, False
