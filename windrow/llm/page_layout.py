"""DOM heuristics for separating a page's main content from its boilerplate."""

import re
from collections import Counter
from itertools import accumulate
from operator import or_

from windrow.llm.html_blocks import Element, Page

# Keywords for classifying an element by its tag, role, class and id.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adslot advert adverts advertisement advertising alert alertdialog aside
    banner breadcrumb breadcrumbs byline colophon comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus foot footer form gdpr login
    masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination
    paywall popup promo rail recommended related replies reply respond responses search share
    sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar trending
    widget""".split()
)
_HEADER_WORDS = frozenset(["head", "header"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main", "prose"}
# Modifier classes, such as has-sidebar, describe a state or topic rather than the element itself.
_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![a-z])(?:has|is|no|with|without)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments?|responses?|replies)( \(\d+\))?|leave a (comment|reply)"
    r"|related( articles| posts| stories)?|share( this)?|advertisement|sponsored",
    re.IGNORECASE,
)

_HEADING_TAGS = frozenset(["h1", "h2", "h3"])
_LABEL_TAGS = frozenset("a cite div h4 h5 h6 header small span time".split())
# Layout containers. Lists, quotations and table rows are excluded because they are part of the text.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())

# Maximum length of a label such as a date or author name.
_MAX_LABEL_LENGTH = 60
# Score multipliers for containers whose text follows the headline, or that match a content keyword.
_HEADLINE_FACTOR, _NAME_FACTOR = 12, 3


class Layout:
    """Identifies the boilerplate, headline and main content of a page.

    ``in_boilerplate`` and ``in_article`` hold one flag per element. ``headline`` is a block index
    or None, and ``main_region`` is the range of blocks most likely to make up the article.
    """

    def __init__(self, page: Page):
        self._elements = page.elements
        self._blocks = page.blocks
        self._names = [_names(element) for element in page.elements]
        self._holders = [block.holder.number for block in page.blocks]
        self._tags = [page.elements[block.holder.block].tag for block in page.blocks]
        self._sizes = [
            1 + len(block.text) * (1 - block.link_share) for block in page.blocks
        ]
        self._spans = self._find_spans()

        self.in_boilerplate = self._find_boilerplate()
        candidates = [
            i
            for i, element_idx in enumerate(self._holders)
            if not self.in_boilerplate[element_idx]
        ]
        self.headline = self._find_headline(candidates, page.title)
        # If an article contains the headline, treat the other articles as teasers or comments.
        article_mask = self._tagged("article")
        main_article_mask = [
            is_article and self._holds_headline(i)
            for i, is_article in enumerate(article_mask)
        ]
        self.in_article = self._inherited(
            main_article_mask if any(main_article_mask) else article_mask
        )
        if any(main_article_mask):
            candidates = [
                block_idx
                for block_idx in candidates
                if self.in_article[self._holders[block_idx]]
            ]
        self.main_region = (
            self._widened(self._richest_division(candidates))
            if candidates
            else range(0)
        )

    def _find_spans(self) -> list[range]:
        """Return the range of block indices contained in each element."""
        starts = [len(self._blocks)] * len(self._elements)
        ends = [0] * len(self._elements)
        for block_idx, block in enumerate(self._blocks):
            element_idx = block.holder.number
            starts[element_idx], ends[element_idx] = (
                min(starts[element_idx], block_idx),
                block_idx + 1,
            )
        for element in reversed(self._elements):
            starts[element.parent] = min(starts[element.parent], starts[element.number])
            ends[element.parent] = max(ends[element.parent], ends[element.number])
        return list(map(range, starts, ends))

    def _inherited(self, mask: list[bool]) -> list[bool]:
        mask = mask[:]
        for element in self._elements:
            mask[element.number] |= mask[element.parent]
        return mask

    def _named(self, keywords: frozenset[str]) -> list[bool]:
        return [not names.isdisjoint(keywords) for names in self._names]

    def _tagged(self, *tags: str) -> list[bool]:
        return [element.tag in tags for element in self._elements]

    def _holds_headline(self, element: int) -> bool:
        return self.headline is not None and self.headline in self._spans[element]

    def _is_signed_remark(self, element: Element) -> bool:
        """Return whether an element is a label, such as an author name, followed by a few blocks."""
        span = self._spans[element.number]
        if element.tag not in ("article", "div", "li") or not 2 <= len(span) <= 4:
            return False
        label_element = self._blocks[span[0]].holder
        is_label = label_element is element or label_element.tag in _LABEL_TAGS
        return is_label and self._sizes[span[0]] <= _MAX_LABEL_LENGTH

    def _remarks(self) -> list[Element]:
        """Return likely user comments: same-template siblings with bylines, and nested articles."""
        candidates = [
            element for element in self._elements if self._is_signed_remark(element)
        ]
        template_counts = Counter(map(_get_template_signature, candidates))
        comments = [
            element
            for element in candidates
            if template_counts[_get_template_signature(element)] > 1
        ]
        outer_span = range(0)
        for element, span in zip(self._elements, self._spans):
            if element.tag == "article" and span:
                if span[0] in outer_span[2:] and self._tags[span[0]] != "h1":
                    comments.append(element)
                else:
                    outer_span = span
        return comments

    def _boilerplate_marks(self) -> list[bool]:
        mask = self._named(_BOILERPLATE_WORDS)
        is_header = self._named(_HEADER_WORDS)
        article_mask = map(or_, self._named(_ARTICLE_WORDS), self._tagged("main"))
        in_article = self._inherited(list(article_mask))
        for element in self._remarks():
            mask[element.number] = True
        for element_idx, span in enumerate(self._spans):
            leading_text = (
                self._blocks[span[0]].text if len(span) > 1 and span[0] else ""
            )
            has_boilerplate_heading = bool(
                _BOILERPLATE_HEADING_PATTERN.fullmatch(leading_text)
            )
            mask[element_idx] |= has_boilerplate_heading or (
                is_header[element_idx] and not in_article[element_idx]
            )
        return mask

    def _find_boilerplate(self) -> list[bool]:
        mask = self._boilerplate_marks()
        in_boilerplate = self._inherited(mask)
        in_content = self._inherited(self._named(_CONTENT_WORDS))
        block_elements = list(zip(self._holders, self._tags))
        if any(
            (in_content[i] or tag == "h1") and not in_boilerplate[i]
            for i, tag in block_elements
        ):
            return in_boilerplate

        # No content remains, so unflag wrappers: elements containing content and most of the page.
        in_main = self._inherited(self._tagged("article", "main"))
        content_cumsum = [
            0,
            *accumulate(in_main[i] or tag == "h1" for i, tag in block_elements),
        ]
        size_cumsum = [0, *accumulate(self._sizes)]
        for element_idx, span in enumerate(self._spans):
            covers_majority = (
                2 * (size_cumsum[span.stop] - size_cumsum[span.start]) > size_cumsum[-1]
            )
            mask[element_idx] &= not (
                covers_majority
                and content_cumsum[span.stop] > content_cumsum[span.start]
            )
        return self._inherited(mask)

    def _find_headline(self, block_indices: list[int], title: str) -> int | None:
        """Find a heading matching most of the title, or else an h1, preferring content regions."""
        in_content = self._inherited(self._named(_CONTENT_WORDS))

        def score_heading(block_idx: int) -> tuple:
            block = self._blocks[block_idx]
            is_h1 = self._tags[block_idx] == "h1"
            matches_title = block.text in title and 2 * len(block.text) > len(title)
            return matches_title, is_h1, in_content[block.holder.number]

        headings = (
            block_idx
            for block_idx in block_indices
            if self._tags[block_idx] in _HEADING_TAGS
        )
        return max(
            (i for i in headings if any(score_heading(i)[:2])),
            key=score_heading,
            default=None,
        )

    def _richest_division(self, block_indices: list[int]) -> int:
        """Find the container with the highest weighted text length, excluding nested containers' text."""
        nearest_container = [0] * len(self._elements)
        for element in self._elements:
            is_container = (
                element.tag in _CONTAINER_TAGS and len(self._spans[element.number]) > 1
            )
            nearest_container[element.number] = (
                element.number if is_container else nearest_container[element.parent]
            )
        in_content = self._inherited(self._named(_CONTENT_WORDS))
        scores, near_headline, chars_since_headline = Counter(), set(), 0
        for block_idx in block_indices:
            container_idx = nearest_container[self._holders[block_idx]]
            scores[container_idx] += (
                self._sizes[block_idx] * _NAME_FACTOR ** in_content[container_idx]
            )
            if self.headline is not None and block_idx > self.headline:
                near_headline |= (
                    {container_idx}
                    if chars_since_headline <= _MAX_LABEL_LENGTH
                    else set()
                )
                chars_since_headline += len(self._blocks[block_idx].text)
        return max(
            scores, key=lambda i: scores[i] * _HEADLINE_FACTOR ** (i in near_headline)
        )

    def _widened(self, container_idx: int) -> range:
        """Expand a container's span to its enclosing article, or its headline and matching siblings."""
        element = ancestor = self._elements[container_idx]
        while ancestor.number and ancestor.tag != "article":
            ancestor = self._elements[ancestor.parent]
        if ancestor.number:
            return self._spans[ancestor.number]
        if self._holds_headline(container_idx) or not self._holds_headline(
            element.parent
        ):
            return self._spans[container_idx]
        has_specific_signature = (
            element.tag == "section" or "class" in element.attributes
        )
        parts = [self._spans[container_idx], range(self.headline, self.headline + 1)]
        for other, span in zip(self._elements, self._spans):
            if (
                span
                and _get_template_signature(other) == _get_template_signature(element)
                and span[0] > self.headline
            ):
                parts += (
                    [span]
                    if has_specific_signature or self._tags[span[0]] == "h2"
                    else []
                )
        return range(
            min(part.start for part in parts), max(part.stop for part in parts)
        )


def _names(element: Element) -> set[str]:
    """Return an element's tag and the words in its class, id, role and itemprop attributes."""
    if not element.attributes:
        return {element.tag}
    attribute_text = " ".join(
        element.attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    return {
        element.tag,
        *map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub(" ", attribute_text)),
        ),
    }


def _get_template_signature(element: Element) -> tuple:
    """Return the (parent, tag, class) key shared by siblings rendered from the same template."""
    return element.parent, element.tag, element.attributes.get("class")
