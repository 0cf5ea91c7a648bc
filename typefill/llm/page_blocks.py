"""HTML parsing into a tree of block elements, with text runs as the leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not rendered as prose.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol"
    " p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_DOCUMENT_TAGS = {"html", "head", "body"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments consent cookie cookies copyright disclaimer discussion foot footer gdpr login"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Class names that describe a state or a topic, such as "has-sidebar" or "tag-cookies".
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Block:
    """A block element, or a text run if `tag` is empty. Inline elements are merged into the run."""

    tag: str
    parent: Block | None
    number: int
    classes: str = ""
    is_surrounding: bool = False
    article: Block | None = None
    text: str = ""
    link_chars: int = 0
    links: int = 0
    children: list[Block] = field(default_factory=list)


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    in_link: bool
    is_unshown: bool


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    words = {tag} & {"header"}
    if attributes and tag not in _HEADING_TAGS:
        names = _MODIFIER_CLASS.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        words.update(map(str.lower, _WORD.findall(names)))
    return (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or ("header" in words and not in_article and words.isdisjoint(_ARTICLE_WORDS))
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks = [Block("body", None, 0)]
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = self._links = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_run()
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._depths[open_tag][-1])
        if tag == "br":
            self._run.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        _, block, in_link, is_hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            is_hidden
            or tag in _IGNORED_TAGS
            or (bool(attrs) and _is_hidden(attributes))
        )
        if tag in _BLOCK_TAGS:
            block = self._add(tag, block)
            block.classes = attributes.get("class", "")
            block.is_surrounding = _is_boilerplate(
                tag, attributes, block.article is not None
            )
            if tag == "article":
                block.article = block
        elif tag == "a" and "href" in attributes:
            in_link = True
            self._links += not is_hidden
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, block, in_link, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in _BLOCK_TAGS:
            self.end_run()
        # A misnested inline end tag such as </b> must not close blocks opened after its start tag.
        if depths and (
            tag in _BLOCK_TAGS
            or self._open[depths[-1]].is_unshown
            or self._open[depths[-1]].block is self._open[-1].block
        ):
            self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        _, _, in_link, is_hidden = self._open[-1]
        if not is_hidden:
            self._run.append(data)
            self._after_break = self._after_break and data.isspace()
            if in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(i)

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            run = self._add("", self._open[-1].block)
            run.text, run.links = text, self._links
            run.link_chars = min(self._link_chars, len(text))
        self._run, self._link_chars, self._links = [], 0, 0

    def _add(self, tag: str, parent: Block) -> Block:
        block = Block(tag, parent, len(self.blocks), article=parent.article)
        parent.children.append(block)
        self.blocks.append(block)
        return block

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def parse_blocks(html: str) -> list[Block]:
    """Parse HTML into blocks in document order, starting with the body.

    Markup may be malformed or nested to any depth. Character references are decoded and whitespace
    is collapsed. A single `<br>` becomes a space, and two in a row end the text run.
    """
    builder = _TreeBuilder()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    builder.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_run()
    return builder.blocks
