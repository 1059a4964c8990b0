"""The block elements of a web page as a tree, with the pieces of text that lie directly in each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

#: Elements that run within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without content. They separate blocks of text, unless inline.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("button canvas iframe noscript object option script select style svg template textarea title".split())
#: Hidden elements that hold no tags: all up to their end tag is their text.
RAW = frozenset("iframe script style textarea title".split())
#: Elements that an opening tag of the same group closes, up to the nearest element that holds such groups.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot".split())

#: A quote opens a value only after an equals sign; elsewhere it is a typing error and hides nothing.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S
)
_NAMES = re.compile(r"\b(class|id|role|itemprop|data-main)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@dataclass(slots=True)
class Node:
    """A block element: its place in the tree, how it is named, and how many characters it holds directly."""

    tag: str
    parent: int
    depth: int
    names: dict[str, str]
    chars: int = 0
    linked: int = 0
    pieces: int = 0


@dataclass(slots=True)
class Page:
    """Nodes, parents first, and blocks of text in page order as (node, text)."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", 0, 0, {})])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _tokens(html: str) -> list[tuple[str, str, bool, str]]:
    """The page as (text, tag after it, whether it is an end tag, its attributes). Comments and raw elements have no tag."""
    tokens, at, end = [], 0, len(html)
    while at < end:
        found = _TAG.search(html, at)
        if not found:
            tokens.append((html[at:], "", False, ""))
            break
        tag, closing, rest = (found[2] or "").lower(), bool(found[1]), found[3] or ""
        text, at = html[at : found.start()], found.end()
        if tag in RAW:
            if not closing and not rest.endswith("/"):
                last = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = last.end() if last else end
            tag = ""
        tokens.append((text, tag, closing, rest))
    return tokens


def _hidden_ends(tokens: list[tuple[str, str, bool, str]]) -> dict[int, int]:
    """Where each hidden element ends that has an end tag of its own, before that of an element around it."""
    ends, stack, n_open = {}, [], Counter()
    for i, (_, tag, closing, rest) in enumerate(tokens):
        if not tag or tag in INLINE or tag in EMPTY:
            continue
        if not closing:
            if tag not in HIDDEN or not rest.endswith("/"):
                stack.append((tag, i))
                n_open[tag] += 1
        elif n_open[tag]:
            last = None
            while last != tag:
                last, start = stack.pop()
                n_open[last] -= 1
            if tag in HIDDEN:
                ends[start] = i
    return ends


def parse(html: str) -> Page:
    """Read a page, however broken: unclosed elements end with their parents, stray end tags are ignored.

    Character references are decoded and white space within a block becomes
    one space. Comments and hidden elements are left out. A hidden element without
    an end tag, such as an option, hides the text up to the next block or hidden element.
    """
    page, stack, run, link = Page(), [0], [], 0
    tokens = _tokens(html)
    ends = _hidden_ends(tokens)
    skipped, unclosed = -1, False

    def close_run() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            run.clear()
            if text:
                node = page.nodes[stack[-1]]
                node.chars += len(text)
                node.pieces += 1
                page.blocks.append((stack[-1], text))

    for at, (piece, tag, closing, rest) in enumerate(tokens):
        if at <= skipped:
            continue
        if piece and not unclosed:
            run.append(piece)
            if link:
                page.nodes[stack[-1]].linked += len(piece)
        if not tag:
            continue
        unclosed = unclosed and tag in INLINE
        if tag in HIDDEN:
            if not closing and not rest.endswith("/"):
                skipped = ends.get(at, at)
                unclosed = at not in ends
            continue
        if tag in INLINE:
            link = 0 if closing else 1 if tag == "a" else link
            continue
        close_run()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if page.nodes[stack[i]].tag == tag:
                    del stack[i:]
                    break
        elif tag not in EMPTY:
            if page.nodes[stack[-1]].tag == "p":
                stack.pop()
            for i in range(len(stack) - 1, 0, -1):
                open_tag = page.nodes[stack[i]].tag
                if open_tag in HOLDERS and not (tag == "tr" and open_tag != "table"):
                    break
                if open_tag in ENDED_BY.get(tag, ()):
                    del stack[i:]
                    if tag != "tr" or open_tag == "tr":
                        break
            names = {k.lower(): v.strip("\"'") for k, v in _NAMES.findall(rest)} if rest else {}
            page.nodes.append(Node(tag, stack[-1], len(stack), names))
            stack.append(len(page.nodes) - 1)
            link = 0
    close_run()
    return page
