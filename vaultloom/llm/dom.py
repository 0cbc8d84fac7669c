"""Parse HTML, including malformed markup, into block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements that start a new text block.
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
# Inline control and media elements whose content is skipped, and void elements, which have no content.
SKIPPED_TAGS = frozenset("audio button canvas datalist object select svg video".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, innermost first, after closing any open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}>(.*?)(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    parent: int
    is_hidden: bool


class Block(NamedTuple):
    """A text block, with the index of its innermost enclosing element and the approximate length of its link text."""

    element: int
    text: str
    n_linked: int


@dataclass
class Page:
    """A parsed page: block elements in document order, starting with the body, and visible text in reading order."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", {}, -1, False)]
    )
    blocks: list[Block] = field(default_factory=list)
    title: str | None = None
    anchors: list[str] = field(default_factory=list)

    @property
    def links(self) -> list[str]:
        return [
            href
            for anchor in self.anchors
            if (href := _parse_attributes(anchor).get("href"))
        ]


def parse_page(html: str | None) -> Page:
    """Parse HTML into a `Page`, decoding entities and collapsing whitespace in each block. A line break ends a block."""
    parser = _PageParser()
    leading_text, *tokens = _MARKUP.split((html or "").removeprefix("\ufeff"))
    parser.add_text(leading_text)
    for raw_tag, raw_text, closing_slash, tag, attributes, text in zip(
        *[iter(tokens)] * 6
    ):
        if tag and closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title" and parser.page.title is None:
            parser.page.title = " ".join(_decode_entities(raw_text).split())
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self._current = 0
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked, self._in_link = 0, False
        # Tag and nesting depth of the inline element whose content is being skipped.
        self._skipped, self._skipped_depth = "", 0

    def add_text(self, text: str) -> None:
        if not self._skipped_depth:
            self._parts.append(_decode_entities(text))
            self._n_linked += self._in_link and len(self._parts[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._start_block(tag, _parse_attributes(attributes) if attributes else {})
        elif tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif self._skipped_depth:
            self._skipped_depth += tag == self._skipped
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self.page.anchors.append(attributes)
        elif not attributes.endswith("/") and (
            tag in SKIPPED_TAGS
            or attributes
            and _is_hidden(_parse_attributes(attributes))
        ):
            self._skipped, self._skipped_depth = tag, int(tag not in ("html", "body"))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._skipped_depth = 0
            if self._open[tag]:
                while self._leave() != tag:
                    pass
        elif self._skipped_depth:
            self._skipped_depth -= tag == self._skipped
        elif tag == "a":
            self._in_link = False

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text and not self.page.elements[self._current].is_hidden:
                self.page.blocks.append(
                    Block(self._current, text, min(self._n_linked, len(text)))
                )
            self._parts, self._n_linked = [], 0

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_block()
        elements = self.page.elements
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            elements[self._current].tag == "p"
            or elements[self._current].tag in tags_to_close
        ):
            self._leave()
        is_hidden = (
            elements[self._current].is_hidden
            or bool(attributes)
            and _is_hidden(attributes)
        )
        elements.append(Element(tag, attributes, self._current, is_hidden))
        self._current = len(elements) - 1
        self._open[tag] += 1

    def _leave(self) -> str:
        element = self.page.elements[self._current]
        self._open[element.tag] -= 1
        self._current, self._in_link = element.parent, False
        return element.tag


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first replacing overlong numeric ones, as Python rejects integers with thousands of digits."""
    return unescape(_OVERLONG_NUMBER.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(value_groups))
        for name, *value_groups in reversed(_ATTRIBUTE.findall(text))
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
