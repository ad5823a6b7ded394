"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a list of text blocks. A classifier says what it costs to call a block content or boilerplate; calling
neighbours differently costs too. The cheapest labelling of all blocks together is a minimum cut of that graph.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# an attribute with its value; as in browsers, a quote counts only at the start of a value
ATTRIBUTE = r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))?)?"""
ATTRIBUTES = re.compile(ATTRIBUTE)
TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/=]+|{re.sub(r'[(](?![?])', '(?:', ATTRIBUTE)})*+)>|<[!?][^>]*>", re.S)
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)

# text between these tags is never shown as page text
UNREAD = {"script", "style", "noscript", "template", "svg", "title", "textarea", "select", "iframe", "object", "annotation"}
# tags that stand inside a line of text and do not end a block
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext",
    "munder", "munderover", "semantics",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# parts of a page that their tag already marks as boilerplate or as content
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "header", "menu", "button", "dialog", "fieldset", "figure"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|"
    r"nav\w*|newsletter|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?=$|[\s_-])", re.I)
# these name boilerplate around an article, but inside one its headline, a section or a remark
OUTER_BOILERPLATE_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|header|masthead|notice|search|tags)(?=$|[\s_-])", re.I)
# names that tell which parts a page has or lacks, not what the element is
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+", re.I)
# tags that make even an article inside them a side matter
SIDE_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)

# log-odds of a block being content, by what is known about it
BOILERPLATE_PLACE, CONTENT_PLACE, NAMED_CONTENT = -6.0, 3.0, 1.5
HEADING, LINKS, LENGTH, BASE = 0.5, -5.0, 0.9, -1.0
# beside an <article> or <main> there is little content, and inside it links say less
BESIDE_CONTENT, LINKS_IN_CONTENT = -1.5, -2.0
# cost of different labels: for blocks next to each other, and for blocks next to each other under one parent
ADJACENT, SIBLINGS = 0.3, 0.7
# and for the next block in the same container and kind of place, if others lie between: as much as for siblings, and what
# the border to the block between costs
ACROSS = ADJACENT + SIBLINGS + ADJACENT
# log-odds of a block that is known to be content
CERTAIN = 1e6


@dataclass
class Element:
    """An open or closed block-level tag; ``holds_main`` if the page's first <article> or <main> is or lies in it."""

    name: str
    attributes: str
    outer: int
    holds_main: bool = False


@dataclass
class Block:
    """A run of text without a block-level tag inside."""

    text: str
    linked: int
    parent: int
    place: float
    heading: bool
    container: int = 0


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, tolerant of tags that are never closed."""
    blocks: list[Block] = []
    elements = [Element("", "", 0)]
    path = [0]  # numbers of the open elements
    parts: list[str] = []
    mains: set[str] = set()
    linked = at = links = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            heading = bool(re.fullmatch("h[1-6]", elements[path[-1]].name))
            blocks.append(Block(text, min(linked, len(text)), path[-1], 0.0, heading))
        parts.clear()
        linked = 0

    while at < len(page):
        found = TOKENS.search(page, at)
        text = page[at: found.start() if found else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.groups()
        name = (name or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in UNREAD:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        finish()
        links = 0
        if name in EMPTY:
            continue
        if closing:
            for depth in range(len(path) - 1, 0, -1):
                if elements[path[depth]].name == name:
                    del path[depth:]
                    break
            continue
        if name in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "tr", "dd", "dt") and elements[path[-1]].name == name:
            path.pop()  # never nested in itself: the last one was not closed
        elements.append(Element(name, attributes, path[-1]))
        path.append(len(elements) - 1)
        if name in CONTENT_TAGS - mains and not any(elements[number].name in SIDE_TAGS for number in path):
            mains.add(name)
            for number in path:
                elements[number].holds_main = True
    finish()
    places = [BESIDE_CONTENT if mains else 0.0]
    for element in elements[1:]:
        places.append(_place(element, places[element.outer]))
    containers = {element.outer for element in elements[1:]}
    for block in blocks:
        block.place = places[block.parent]
        # a paragraph holds no other element: its container is the one around it
        block.container = block.parent if block.parent in containers else elements[block.parent].outer
    return blocks


def _place(element: Element, outer: float) -> float:
    """Log-odds that text at this tag is content; a boilerplate place makes all inside it boilerplate.

    What holds the main text is no boilerplate, whatever it is named; nor is the whole page.
    """
    name, attributes = element.name, element.attributes
    if outer <= BOILERPLATE_PLACE:
        return outer
    values: dict[str, str] = {}
    for attribute, *value in ATTRIBUTES.findall(attributes):
        values.setdefault(attribute.lower(), "".join(value))
    names = " ".join(values.get(attribute, "") for attribute in ("class", "id", "role"))
    inside_content = outer >= CONTENT_PLACE
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or NO_DISPLAY.search(values.get("style", "")):
        return BOILERPLATE_PLACE
    if not element.holds_main and name not in ("html", "body"):
        own = LAYOUT_NAMES.sub("", names)
        if BOILERPLATE_NAMES.search(own) or not inside_content and OUTER_BOILERPLATE_NAMES.search(own):
            return BOILERPLATE_PLACE
        if name in BOILERPLATE_TAGS and not (inside_content and name in ("header", "figure")):
            return BOILERPLATE_PLACE
    if name in CONTENT_TAGS:
        return CONTENT_PLACE
    return max(outer, NAMED_CONTENT) if CONTENT_NAMES.search(names) else outer


def content_odds(block: Block) -> float:
    """The classifier: log-odds that a block is content, from its place, length and share of linked text."""
    links = LINKS_IN_CONTENT if block.place >= CONTENT_PLACE else LINKS
    return (BASE + block.place + HEADING * block.heading + LENGTH * math.log(1 + len(block.text) / 10)
            + links * block.linked / len(block.text))


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: True costs -gain where that is positive, False costs gain, a cut edge its weight.

    Maximum flow with shortest augmenting paths, level by level, from the source (content) to the sink (boilerplate).
    """
    source, sink = len(gains), len(gains) + 1
    ends: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(len(gains) + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        for start, end, capacity in ((a, b, forth), (b, a, back)):
            out[start].append(len(ends))
            ends.append(end)
            room.append(capacity)

    for node, gain in enumerate(gains):
        join(source, node, gain, 0.0) if gain > 0 else join(node, sink, -gain, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)

    while True:
        level = [-1] * len(out)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in out[node]:
                if room[edge] > 1e-9 and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(len(gains))]
        tried, path, node = [0] * len(out), [], source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                path, node = [], source
            while tried[node] < len(out[node]):
                edge = out[node][tried[node]]
                if room[edge] > 1e-9 and level[ends[edge]] == level[node] + 1:
                    path.append(edge)
                    node = ends[edge]
                    break
                tried[node] += 1
            else:
                if not path:
                    break
                node = ends[path.pop() ^ 1]
                tried[node] += 1


def main_text(page: str | None) -> str:
    """The content blocks of a page, one to a line; empty for null, empty and contentless pages."""
    blocks = text_blocks(page or "")
    edges = [
        (i, i + 1, ADJACENT + SIBLINGS * (a.parent == b.parent or a.place == b.place))
        for i, (a, b) in enumerate(zip(blocks, blocks[1:]))
    ]
    gains = [content_odds(b) for b in blocks]
    content = minimum_cut(gains, edges)
    last: dict[tuple[int, float], int] = {}
    for i, block in enumerate(blocks):
        before = last.get((block.container, block.place), i)
        if before < i - 1:
            edges.append((before, i, ACROSS))
        last[block.container, block.place] = i
    # edges across other blocks bring in what belongs to the content found, and take nothing from it
    content = minimum_cut([CERTAIN if keep else gain for gain, keep in zip(gains, content)], edges)
    return "\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extract_text(page: Column) -> Column:
    """The main text of each whole page; never null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract.asNondeterministic()(page)  # evaluated once, however often the text is used
