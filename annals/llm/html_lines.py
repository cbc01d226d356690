"""Parse HTML into text lines classified by their markup, and align sequences of lines."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Hashable, Sequence
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

# HTML tags grouped by role, and class/id/role keywords that indicate boilerplate.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEAD_TAGS = set("base link meta noscript template".split())
INVISIBLE_TAGS = set(
    "head noscript template svg canvas iframe object audio video".split()
)
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside body br center details dialog div dl fieldset figure footer form
    header hgroup hr html legend main menu nav ol section summary table tr ul""".split()
)
BOILERPLATE_TAGS = set("nav aside footer form menu dialog button select label".split())
BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner footer
    contentinfo sidebar complementary widget related share social search cookie cookies consent
    notice alert dialog popup modal newsletter subscribe ad ads advert adverts advertisement promo
    sponsor sponsored comment comments reply replies""".split()
)
MAX_LINK_DENSITY = 0.7

# Unterminated markup matches to the end of the input, so no alternative ever backtracks.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea)(?![\w-])[^>]*>?(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
        | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*)
            (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | [!?/][^>]*>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTES = {"class", "id", "role", "itemprop", "style", "hidden"}
_LAYOUT_FLAG_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile(r"[a-z]+")
# Python's int() rejects strings with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{99,};?")


class Zone(IntEnum):
    """Page regions, ordered from least to most likely to contain the main content."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Line(NamedTuple):
    """A text block that markup may exclude (``ruled_out``) or protect as content (``vouched``)."""

    text: str
    ruled_out: bool
    vouched: bool


class Page(NamedTuple):
    title: str
    lines: list[Line]


def parse_page(html: str | None) -> Page:
    """Parse a page's visible text blocks in order, decoding entities and collapsing whitespace.

    Boilerplate is flagged as excluded, as is everything outside the article or main element if
    one exists. Prose inside an article is protected; other link-heavy lines are excluded.
    """
    parser = _PageParser(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or "")
    )
    lines = []
    for text, element, link_density in parser.blocks:
        is_protected = element.zone == Zone.ARTICLE and element.in_prose
        is_menu = link_density > MAX_LINK_DENSITY and not is_protected
        lines.append(
            Line(text, element.zone < parser.best_zone or is_menu, is_protected)
        )
    return Page(parser.title, lines)


def find_lcs_positions(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (Hirschberg, linear space)."""
    common = set(left) & set(right)
    positions = [pos for pos, line in enumerate(left) if line in common]
    matched = []
    stack = [(positions, [line for line in right if line in common])]
    while stack:
        positions, right_lines = stack.pop()
        while positions and right_lines and left[positions[-1]] == right_lines[-1]:
            matched.append(positions.pop())
            right_lines.pop()
        if len(positions) <= 1 or not right_lines:
            matched += [pos for pos in positions if left[pos] in right_lines]
            continue
        mid = len(positions) // 2
        left_lines = [left[pos] for pos in positions]
        forward = _lcs_lengths(left_lines[:mid], right_lines)
        backward = _lcs_lengths(left_lines[mid:][::-1], right_lines[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        stack += [
            (positions[:mid], right_lines[:split]),
            (positions[mid:], right_lines[split:]),
        ]
    return sorted(matched)


def _lcs_lengths(left: list[Hashable], right: list[Hashable]) -> np.ndarray:
    """Compute the LCS length of ``left`` with each prefix of ``right`` (bit-parallel)."""
    positions = defaultdict(list)
    for pos, line in enumerate(right):
        positions[line].append(pos)
    mask_cache, full_mask = {}, (1 << len(right)) - 1
    unmatched = full_mask
    for line in left:
        mask = mask_cache.get(line) or sum(1 << pos for pos in positions[line])
        if len(positions[line]) > 16:
            mask_cache[line] = mask
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    increments = (unmatched ^ full_mask).to_bytes(len(right) // 8 + 1, "little")
    bits = np.unpackbits(
        np.frombuffer(increments, np.uint8), count=len(right), bitorder="little"
    )
    return np.append(0, np.cumsum(bits, dtype=np.int64))


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block: str
    in_prose: bool
    in_link: bool


class _PageParser:
    """HTML parser that tracks open elements like a browser and tolerates unclosed tags."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.blocks: list[tuple[str, _Element, float]] = []
        self.best_zone = Zone.UNMARKED
        self._open = [_Element("", Zone.UNMARKED, "", False, False)]
        self._counts: dict[str, int] = defaultdict(int)
        self._runs: list[tuple[str, _Element]] = []
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closes"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
            elif (markup["raw"] or "").lower() == "title":
                self.title = self.title or markup["content"]
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "head" and tag not in HEAD_TAGS:
            self._close("head")
        if tag in BLOCK_TAGS:
            self._end_block()
            block = self._open[-1].block
            if (block == "p" and tag != "br") or (
                block == tag and tag in ("li", "td", "dd", "dt")
            ):
                self._close(block)
        if tag in VOID_TAGS or (tag in INVISIBLE_TAGS and attributes.endswith("/")):
            return
        self._open.append(
            _create_child_element(
                self._open[-1],
                tag,
                _parse_relevant_attributes(attributes) if attributes else (),
            )
        )
        self._counts[tag] += 1
        self.best_zone = max(self.best_zone, self._open[-1].zone)

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        target_count = self._counts[tag] - 1
        while 0 <= target_count < self._counts[tag]:
            self._counts[self._open.pop().tag] -= 1

    def _add_text(self, data: str) -> None:
        if data and self._open[-1].zone != Zone.UNSEEN:
            self._runs.append((unescape(data), self._open[-1]))

    def _end_block(self) -> None:
        """Flush buffered text as a block, dropping inline boilerplate (e.g. buttons) from content."""
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        text_elements = [
            element for data, element in runs if data and not data.isspace()
        ]
        if text_elements:
            best_element = max(text_elements, key=lambda element: element.zone)
            runs = [
                (data, element)
                for data, element in runs
                if element.zone == best_element.zone
            ]
            text = " ".join("".join([data for data, _ in runs]).split())
            link_chars = sum([len(data) for data, element in runs if element.in_link])
            self.blocks.append((text, best_element, link_chars / len(text)))


def _parse_relevant_attributes(attributes: str) -> tuple[tuple[str, str], ...]:
    """Return lowercased (name, value) pairs for the attributes used to classify an element."""
    pairs = _ATTRIBUTE_PATTERN.findall(attributes.lower())
    return tuple(
        (name, value.strip("\"'"))
        for name, value in pairs
        if name in _RELEVANT_ATTRIBUTES
    )


@lru_cache(maxsize=1024)
def _create_child_element(
    parent: _Element, tag: str, attributes: tuple[tuple[str, str], ...]
) -> _Element:
    block = tag if tag in BLOCK_TAGS else parent.block
    in_prose = parent.in_prose or tag in PROSE_TAGS
    in_link = parent.in_link or tag == "a"
    return _Element(
        tag,
        _classify_zone(tag, dict(attributes), parent.zone),
        block,
        in_prose,
        in_link,
    )


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    if parent_zone == Zone.UNSEEN or tag in INVISIBLE_TAGS or is_hidden:
        return Zone.UNSEEN
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if tag in ("html", "body") or parent_zone == Zone.FURNITURE:
        return parent_zone
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = set(_WORD_PATTERN.findall(_LAYOUT_FLAG_PATTERN.sub("", attribute_text)))
    is_page_header = "header" in (tag, *words) and parent_zone < Zone.MAIN
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS or is_page_header:
        return Zone.FURNITURE
    is_article = tag == "article" or attributes.get("itemprop") == "articlebody"
    return Zone.ARTICLE if is_article else parent_zone
