"""Parse HTML, even if malformed, into blocks of visible text with their position in the DOM."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_LINE_BREAK_TAGS = frozenset(["br", "hr"])
_IGNORED_TAGS = frozenset(
    """area b base body col em embed font head html i img input link meta param source strong
    track u wbr""".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open elements that a start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    # Indices into Page.elements: this element, its parent, and its nearest block element.
    number: int = 0
    parent: int = 0
    block: int = 0
    depth: int = 0
    unseen: bool = False
    in_link: bool = False


class Block(NamedTuple):
    text: str
    # The innermost element that contains all of the text.
    holder: Element
    link_share: float
    # Tree distance from the previous block, counted in block elements.
    distance: int


class Page:
    """A parsed page: its elements in preorder (root at index 0) and its blocks in reading order."""

    def __init__(self, markup: str):
        self.title, self.elements = "", [Element("")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._last_depth = self._least_depth = 0

        position = 1 if markup.startswith("\ufeff") else 0
        while match := _MARKUP_PATTERN.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if not tag or tag in _IGNORED_TAGS:
                continue
            if tag in _LINE_BREAK_TAGS:
                self._end_block()
            elif match[1]:
                self._close(tag)
            elif match[3].endswith("/") and tag not in _BLOCK_TAGS and tag != "a":
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(markup, position)
                if end_tag and tag == "title" and not self.title:
                    self.title = " ".join(
                        html.unescape(markup[position : end_tag.start()]).split()
                    )
                position = end_tag.end() if end_tag else len(markup)
            else:
                self._start(tag, match[3])
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            self._runs.append((html.unescape(raw_text), self._open[-1]))

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        text = " ".join("".join(run for run, _ in runs).split())
        if not text:
            return
        sizes = [(len(run.strip()), element) for run, element in runs if run.strip()]
        container = sizes[0][1]
        if any(element is not container for _, element in sizes):
            container = self.elements[container.block]
        link_chars = sum(size for size, element in sizes if element.in_link)
        # Treat text that shares its element with an earlier block as an anonymous child block.
        is_anonymous = (
            bool(self.blocks) and self.blocks[-1].holder.number >= container.block
        )
        depth = container.depth + is_anonymous
        distance = self._last_depth + depth - 2 * self._least_depth
        self.blocks.append(
            Block(
                text, container, link_chars / sum(size for size, _ in sizes), distance
            )
        )
        self._last_depth, self._least_depth = depth, container.depth

    def _start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                enclosing_tag := self.elements[self._open[-1].block].tag
            ) in tags_to_close:
                self._close(enclosing_tag)
            self._end_block()
        elif tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        pairs = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {name.lower(): "".join(value) for name, *value in reversed(pairs)}
        parent, index = self._open[-1], len(self.elements)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        element = Element(
            tag,
            attributes,
            index,
            parent.number,
            block=index if is_block else parent.block,
            depth=parent.depth + is_block,
            unseen=parent.unseen or tag in _HIDDEN_TAGS or bool(hidden),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._least_depth = min(self._least_depth, self._open[-1].depth)
            if element.tag == tag:
                break
