"""Parse an HTML page into a tree of block elements, with the text between block boundaries as leaves."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
PLAIN, CONTENT, BOILERPLATE = range(3)

# Block elements grouped by role.
ROLES = {
    "section": "html article main section div center header footer nav aside form fieldset dialog details hgroup",
    "paragraph": "p pre blockquote address",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption caption",
}
ROLE_BY_TAG = {
    tag: role for role, tags in enumerate(ROLES.values()) for tag in tags.split()
}

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas video audio select textarea button".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names and class, id or role keywords that indicate content or boilerplate.
_CONTENT_WORDS = frozenset("article main content post entry story body text".split())
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc toolbar topbar
    header masthead banner footer contentinfo copyright legal disclaimer
    aside sidebar side complementary widget related recommended popular trending tags byline meta
    notice cookie cookies consent gdpr alert alertdialog dialog popup modal overlay
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    form search login signup subscribe newsletter share sharing social
    comment comments reply replies respond responses discussion disqus""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_IGNORED_HINT_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """An element or text block. `parent` is the index of an earlier node in the page, or -1 for the root."""

    parent: int
    depth: int
    tag: str
    hint: int = PLAIN
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes of a page in document order, excluding invisible content and elements without text.

    Character references are decoded and whitespace is collapsed. Missing end tags are inferred, unmatched ones are
    ignored, and a truncated tag or comment at the end of the page is dropped.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("�", html))
    if not builder.rawdata.startswith("<"):
        builder.close()
    builder.end_up_to(0)
    builder.end_text()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An element on the parser stack. `block` is the index of the block node that contains its text."""

    tag: str
    block: int
    is_block: bool
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, "html")]
        self.stack = [_OpenElement("html", 0, True, False)]
        self.tag_places = defaultdict(list)
        self.block_places = [0]
        self.pieces = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if (tag in ROLE_BY_TAG or tag == "hr") and not self._is_inside_unseen_inline():
            self.end_text()
            while (
                block := self.stack[self.block_places[-1]].tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_up_to(self.block_places[-1])
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent, (hint, is_hidden) = self.stack[-1], _read_attributes(tag, attrs)
        is_block = (
            tag in ROLE_BY_TAG or hint == BOILERPLATE and self._is_between_blocks()
        )
        if is_block:
            self.block_places.append(len(self.stack))
            self.nodes.append(
                Node(parent.block, self.nodes[parent.block].depth + 1, tag, hint)
            )
        block = len(self.nodes) - 1 if is_block else parent.block
        self.stack.append(
            _OpenElement(
                tag, block, is_block, parent.unseen or is_hidden or tag in _SKIPPED_TAGS
            )
        )
        self.tag_places[tag].append(len(self.stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        if (
            tag in _HEADING_TAGS
            and (block_tag := self.stack[self.block_places[-1]].tag) in _HEADING_TAGS
        ):
            tag = block_tag
        if stack_indices := self.tag_places[tag]:
            element = self.stack[stack_indices[-1]]
            if (
                element.is_block
                or element.unseen
                or stack_indices[-1] > self.block_places[-1]
            ):
                self.end_up_to(stack_indices[-1])
            else:
                # A block opened inside an inline element stays open after that element closes.
                self.stack[stack_indices.pop()] = element._replace(tag="")
        elif tag == "p":
            self.end_text()
        elif tag == "br":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen and (self.pieces or data.strip()):
            self.pieces.append(data)
            self.link_chars += len(data) if self.tag_places["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_text(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            block = self.stack[-1].block
            depth = self.nodes[block].depth + 1
            self.nodes.append(
                Node(
                    block, depth, TEXT_TAG, PLAIN, text, min(self.link_chars, len(text))
                )
            )
            self.pieces, self.link_chars = [], 0

    def end_up_to(self, stack_idx: int) -> None:
        """Close the element at `stack_idx` and all elements nested inside it. The root stays open."""
        while len(self.stack) > max(stack_idx, 1):
            if (element := self.stack[-1]).is_block:
                if not element.unseen:
                    self.end_text()
                if element.block == len(self.nodes) - 1:
                    self.nodes.pop()
                self.block_places.pop()
            if self.stack.pop().tag:
                self.tag_places[element.tag].pop()

    def _is_inside_unseen_inline(self) -> bool:
        return self.stack[-1].unseen and (
            bool(self.pieces) or not self.stack[self.block_places[-1]].unseen
        )

    def _is_between_blocks(self) -> bool:
        """Return whether an inline element here, such as an ad, is a standalone block rather than part of a sentence."""
        return (
            not self.pieces
            and ROLE_BY_TAG.get(self.stack[self.block_places[-1]].tag)
            == ROLE_BY_TAG["div"]
        )


def _read_attributes(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the content hint implied by an element's tag and attributes, and whether the element is hidden."""
    words, is_hidden = {tag}, False
    for name, value in attrs:
        if value and name in ("class", "id", "role", "itemprop"):
            words.update(
                map(str.lower, _NAME_WORD.findall(_IGNORED_HINT_PATTERN.sub("", value)))
            )
        is_hidden |= (
            name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
        )
    return (
        BOILERPLATE
        if words & _BOILERPLATE_WORDS
        else CONTENT if words & _CONTENT_WORDS else PLAIN
    ), is_hidden
