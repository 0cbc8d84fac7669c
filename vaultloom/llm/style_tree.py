"""Map a page onto its site style tree and extract its main text using the tree's entropy statistics.

The tree follows Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). A node represents
the elements at the same DOM path across all pages of a host. Content that varies between pages is treated as important,
and repeated content as part of the site template.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import dropwhile, groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from vaultloom.llm.dom import HEADINGS, Element, parse_page

# Layout elements. A table cell also counts as one if it contains blocks. Each container and table part gets its own
# node, while sibling paragraphs or list items share a node.
CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
TABLE_PARTS = frozenset(["table", "tr", "td"])
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORD = re.compile(
    r"ads?|banner|consent|disqus|foot|header|masthead|modal|navigation|notice|pager|pagination|popup|promo|related"
    r"|replies|reply|share|sharing|social|subscribe|toolbar|widget"
    r"|\w*(advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|sidebar|sponsor)\w*|\w*(menu|nav)(bar)?"
)
# Keywords that mark an element as article content, and comment section headings in four languages.
ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])
COMMENTS_HEADING = re.compile(
    r"[\W\d]*((readers?'? )?comments?|commentaires?|kommentare?|comentarios?)[\W\d]*",
    re.I,
)

# Each additional style at a node scales the weight of its content, relative to its presentation, by this factor.
ATTENUATION = 0.9
# Minimum weight for text repeated on every page, so that a site of duplicate pages still yields its article.
MIN_WEIGHT = 0.02
# A subtree with multiple blocks is treated as a menu if its link density reaches this threshold.
MENU_LINK_SHARE = 0.8
# Score multiplier for the text following the title when locating the article.
TITLE_BONUS = 4

_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class NodeStats(NamedTuple):
    """Site-wide statistics for a node. Repetition is the mean log of the number of pages sharing a style or text."""

    n_pages: int = 1
    n_styles: int = 1
    style_repetition: float = 0.0
    text_repetition: float = 0.0


class PageTree:
    """A parsed page whose elements are mapped to the `nodes` of its site style tree."""

    def __init__(self, host: str, html: str | None) -> None:
        page = parse_page(html)
        self._elements = page.elements
        self._blocks = page.blocks
        self._labels = [_element_label(element) for element in self._elements]
        self._children: list[list[int]] = [[] for _ in self._elements]
        self.nodes = [_hash(host)]
        sibling_counts: Counter[tuple[int, str]] = Counter()
        for index, element in enumerate(self._elements[1:], 1):
            path_segment = self._labels[index]
            if element.tag in CONTAINERS or element.tag in TABLE_PARTS:
                sibling_counts[element.parent, path_segment] += 1
                path_segment = (
                    f"{path_segment}/{sibling_counts[element.parent, path_segment]}"
                )
            self.nodes.append(_hash(path_segment, self.nodes[element.parent]))
            self._children[element.parent].append(index)

    def features(self) -> set[tuple[int, bool, int, int]]:
        """Return the distinct (node, is_style, hash, weight) features of the page's texts and styles.

        A style is an element's sequence of child labels, with consecutive repeats collapsed. Text is weighted by length.
        """
        features = {
            (self.nodes[block.element], False, _hash(block.text), len(block.text))
            for block in self._blocks
        }
        for node, children in zip(self.nodes, self._children):
            label_runs = (
                groupby(self._labels[child] for child in children) if children else ()
            )
            features.add(
                (node, True, _hash("|".join(label for label, _ in label_runs)), 1)
            )
        return features

    def main_text(self, site_stats: Mapping[int, NodeStats], margin: float) -> str:
        """Extract the article text, dropping subtrees whose importance is more than `margin` below its average."""
        stats = [site_stats.get(node, NodeStats()) for node in self.nodes]
        max_repetition = math.log(max(2, stats[0].n_pages))
        text_entropy = [
            1 - node_stats.text_repetition / max_repetition for node_stats in stats
        ]
        dropped = self._furniture()
        text_scores = [0.0] * len(stats)
        for block in self._blocks:
            if not dropped[block.element]:
                weight = max(MIN_WEIGHT, text_entropy[block.element])
                text_scores[block.element] += weight * (
                    1 + len(block.text) - block.n_linked
                )
        if not any(text_scores):
            return ""

        title = max(
            self._with_tag("h1", text_scores),
            key=lambda index: round(text_entropy[index], 1),
            default=None,
        )
        content_root = self._core(text_scores, title)
        content_range = range(content_root, self._end_of(content_root))
        mean_entropy = sum(
            text_scores[i] * text_entropy[i] for i in content_range
        ) / sum(text_scores[i] for i in content_range)
        container, article_range = self._article(content_root, title, text_scores)
        importance = self._composite_importance(stats, text_entropy, max_repetition)
        protected = set(self._ancestry(max(content_range, key=text_scores.__getitem__)))
        for index, element in enumerate(self._elements):
            is_article_heading = element.tag in HEADINGS and index in article_range
            is_noise = (
                importance[index] < mean_entropy - margin and not is_article_heading
            )
            dropped[index] |= index not in protected and (
                is_noise or dropped[element.parent]
            )
        start = (
            article_range.start
            if title is None or dropped[title]
            else min(article_range.start, title)
        )
        selected = {
            index for index in range(start, article_range.stop) if not dropped[index]
        }
        blocks = list(
            dropwhile(lambda block: block.element not in selected, self._blocks)
        )
        if text_entropy[container] >= mean_entropy - margin:
            selected.add(container)
        return "\n".join(block.text for block in blocks if block.element in selected)

    def _composite_importance(
        self, stats: list[NodeStats], text_entropy: list[float], max_repetition: float
    ) -> list[float]:
        """Score each subtree as a weighted average of its style entropy and its content importance."""
        direct_sizes = self._own(len(block.text) for block in self._blocks)
        subtree_sizes = self._summed_up(direct_sizes)
        content_scores = [
            size * entropy for size, entropy in zip(direct_sizes, text_entropy)
        ]
        importance = [1.0] * len(stats)
        for index in reversed(range(len(stats))):
            if subtree_sizes[index]:
                weight = (
                    ATTENUATION ** stats[index].n_styles
                    if len(self._children[index]) > 1
                    else 1
                )
                style_entropy = 1 - stats[index].style_repetition / max_repetition
                importance[index] = (
                    1 - weight
                ) * style_entropy + weight * content_scores[index] / subtree_sizes[
                    index
                ]
                if index:
                    content_scores[self._elements[index].parent] += (
                        importance[index] * subtree_sizes[index]
                    )
        return importance

    def _furniture(self) -> list[bool]:
        """Flag boilerplate elements and their descendants based on markup and link density.

        This covers cases the style tree cannot detect: single-page sites, and ads and comments that vary between pages.
        """
        n_chars = self._summed_up(self._own(len(block.text) for block in self._blocks))
        n_linked = self._summed_up(self._own(block.n_linked for block in self._blocks))
        n_blocks = self._summed_up(self._own(1 for _ in self._blocks))
        n_mains, n_titles, n_paragraphs = (
            self._summed_up([element.tag == tag for element in self._elements])
            for tag in ("main", "h1", "p")
        )
        dropped, in_article, in_article_header = (
            [False] * len(self._elements) for _ in range(3)
        )
        comment_elements = self._discussions()
        for index, element in enumerate(self._elements[1:], 1):
            parent = element.parent
            markers = _classify_boilerplate(element, self._labels[index])
            is_article = element.tag == "main" or not ARTICLE_WORDS.isdisjoint(
                self._labels[index].split()
            )
            in_article[index] = in_article[parent] or is_article
            # Keep only the headings from an article's own header.
            is_article_header = markers == {"header"} and in_article[index]
            in_article_header[index] = in_article_header[parent] or is_article_header
            is_byline = (
                in_article_header[index]
                and element.tag not in HEADINGS
                and not self._children[index]
            )
            has_main_content = (
                n_titles[index]
                and n_paragraphs[index]
                and 2 * n_chars[index] > n_chars[0]
            )
            is_boilerplate = bool(markers) and not (
                is_article_header
                or n_mains[index]
                or has_main_content
                and "header" not in markers
            )
            is_menu = (
                n_blocks[index] > 1
                and n_linked[index] >= MENU_LINK_SHARE * n_chars[index]
            )
            is_menu_or_comment = (
                is_menu or index in comment_elements
            ) and not n_titles[index]
            dropped[index] = (
                dropped[parent] or is_byline or is_boilerplate or is_menu_or_comment
            )
        return dropped

    def _discussions(self) -> set[int]:
        """Find comment elements: comment section headings, their following siblings, and nested `article` elements."""
        comment_elements = set()
        for block in self._blocks:
            heading = self._elements[block.element]
            if (
                heading.tag in HEADINGS
                and heading.tag != "h1"
                and COMMENTS_HEADING.fullmatch(block.text)
            ):
                comment_elements.update(
                    index
                    for index in self._children[heading.parent]
                    if index >= block.element
                )
        is_nested = [False] * len(self._elements)
        for index, element in enumerate(self._elements[1:], 1):
            is_nested[index] = (
                is_nested[element.parent]
                or self._elements[element.parent].tag == "article"
            )
            if is_nested[index] and element.tag == "article":
                comment_elements.add(index)
        return comment_elements

    def _core(self, text_scores: list[float], title: int | None) -> int:
        """Find the content root: the `article` containing the title, or else the highest-scoring container."""
        subtree_scores = self._summed_up(text_scores)
        title_ancestors = [] if title is None else list(self._ancestry(title))
        articles = self._with_tag("article", subtree_scores)
        if articles_with_title := [
            index for index in articles if index in title_ancestors
        ]:
            return articles_with_title[-1]

        containers = [0] * len(text_scores)
        container_scores: Counter[int] = Counter()
        for index, element in enumerate(self._elements):
            enclosing = containers[element.parent]
            is_container = element.tag in CONTAINERS or (
                element.tag == "td" and self._children[index]
            )
            containers[index] = (
                index
                if is_container and self._elements[enclosing].tag != "article"
                else enclosing
            )
            container_scores[containers[index]] += text_scores[index]
        boosted = set(articles)
        if title is not None:
            boosted.add(
                next(
                    (
                        containers[i]
                        for i in range(title + 1, len(text_scores))
                        if text_scores[i]
                    ),
                    containers[title],
                )
            )
        return max(
            container_scores,
            key=lambda index: container_scores[index]
            * (TITLE_BONUS if index in boosted else 1),
        )

    def _article(
        self, content_root: int, title: int | None, text_scores: list[float]
    ) -> tuple[int, range]:
        """Return the container of the content root, title and sibling subtrees, and the article's element range."""
        title_ancestors = set(self._ancestry(content_root if title is None else title))
        n_texts = self._summed_up([score > 0 for score in text_scores])
        for container in self._ancestry(content_root):
            if container in title_ancestors and (
                n_texts[container] > n_texts[content_root]
                or self._stands_alone(container)
            ):
                break
        if container == content_root or self._elements[content_root].tag == "article":
            return content_root, range(content_root, self._end_of(content_root))

        children = self._children[container]
        content_child = max(index for index in children if index <= content_root)
        if container == 0 or self._elements[container].tag in ("html", "body"):
            # The article has no wrapper, so end it at the last child with paragraphs or the content child's tag.
            n_paragraphs = self._summed_up(
                [
                    score > 0 and element.tag not in CONTAINERS
                    for score, element in zip(text_scores, self._elements)
                ]
            )
            children = [
                i
                for i in children
                if n_paragraphs[i]
                or self._elements[i].tag == self._elements[content_child].tag
            ]
        start = (
            title + 1 if title is not None and title < content_root else container + 1
        )
        return container, range(start, self._end_of(children[-1]))

    def _stands_alone(self, index: int) -> bool:
        """Return whether the markup shows that an element's text is self-contained, as in a layout column."""
        element = self._elements[index]
        if index == 0 or element.tag in ("article", "main", "td"):
            return True
        has_title = any(
            self._elements[i].tag == "h1" for i in range(index, self._end_of(index))
        )
        return has_title and "sidebar" in self._labels[element.parent]

    def _with_tag(self, tag: str, scores: list[float]) -> list[int]:
        return [
            index
            for index, element in enumerate(self._elements)
            if element.tag == tag and scores[index]
        ]

    def _own(self, block_values: Iterator[float]) -> list[float]:
        totals = [0] * len(self._elements)
        for block, value in zip(self._blocks, block_values):
            totals[block.element] += value
        return totals

    def _summed_up(self, element_values: list[float]) -> list[float]:
        totals = list(element_values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self._elements[index].parent] += totals[index]
        return totals

    def _ancestry(self, index: int) -> Iterator[int]:
        while index >= 0:
            yield index
            index = self._elements[index].parent

    def _end_of(self, index: int) -> int:
        while self._children[index]:
            index = self._children[index][-1]
        return index + 1


def _element_label(element: Element) -> str:
    """Build a label from the tag and class/id words. Digits are dropped because they often identify a page or item."""
    if not element.attributes:
        return element.tag
    class_and_id = (
        f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    )
    return " ".join([element.tag, *_WORD.findall(class_and_id)]).lower()


def _classify_boilerplate(element: Element, label: str) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    # A heading's id is usually a slug of its text, so it says nothing about its role.
    if element.attributes and element.tag not in HEADINGS:
        markers |= set(filter(BOILERPLATE_WORD.fullmatch, label.split()[1:]))
        markers |= BOILERPLATE_ROLES & {element.attributes.get("role")}
    return markers


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1
