"""Parse fetched HTML into a node array, one row per page.

This is the only parsing step and it runs Python on executors.  Each page's HTML is
parsed once, tolerantly, with the standard library's ``html.parser`` into a
flat array of nodes in document order::

    nodes: array<struct<ix, end, parent, sib, tag, attrs, text>>

``ix`` is the node's position (0-based) and ``end`` the position just after
its subtree, so the descendants of node ``t`` are exactly the array slice
``[t.ix + 1, t.end)``.  Every later lookup ("k-th row of the 4th table",
"span by id", "text of a cell", "sibling two before the anchor") is then a
Spark higher-order expression over one row, with no shuffle (see
``rollbook.functions.dom``).

Tree building follows what a lenient HTML parser does with broken markup:
void elements take no children; starting ``p``/``li``/``tr``/``td``/``th`` and
block elements implicitly closes the open element they cannot nest in; an end
tag closes every element opened after its match, unless a stronger boundary
(a cell, row, table, division or the body) lies in between, in which case it
is ignored; stray end tags are ignored.  ``script`` and ``style`` content is
raw text (a ``</p>`` inside a script is not markup) and is not page text.
Text nodes carry tag ``#text``, comments ``#comment``.

A page that the parser rejects has null ``nodes``; the other pages of its task
are not affected.  The jobs quarantine such pages (see :func:`unparsable`).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser is shipped to executors with the task (pickled by value), so
# Python workers need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_TYPE = T.StructType([
    T.StructField("ix", T.IntegerType(), False),
    T.StructField("end", T.IntegerType(), False),
    T.StructField("parent", T.IntegerType(), False),
    T.StructField("sib", T.IntegerType(), False),
    T.StructField("tag", T.StringType(), False),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("text", T.StringType(), True),
])
NODES_TYPE = T.ArrayType(NODE_TYPE, False)

_ARROW_NODE = pa.struct([
    pa.field("ix", pa.int32(), False),
    pa.field("end", pa.int32(), False),
    pa.field("parent", pa.int32(), False),
    pa.field("sib", pa.int32(), False),
    pa.field("tag", pa.string(), False),
    pa.field("attrs", pa.map_(pa.string(), pa.string())),
    pa.field("text", pa.string()),
])

# Pages, and bytes of HTML, parsed per output batch.  A page becomes hundreds of
# node structs in Python, some fifty times its size, so incoming Arrow batches (up to
# the session's records per batch) are worked through in slices to bound worker memory.
PAGES_PER_CHUNK = 256
BYTES_PER_CHUNK = 1 << 19

VOID = frozenset(
    "area base basefont br col embed frame hr img input isindex keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style"))

_BLOCK = frozenset(
    "address article aside blockquote center dd dir div dl dt fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr li menu nav ol p pre section table td th tr ul".split()
)
# open element -> start tags that implicitly close it when it is the current element
CLOSED_BY = {
    "p": _BLOCK,
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "option": frozenset(("option", "optgroup")),
    "td": frozenset(("td", "th", "tr", "tbody", "thead", "tfoot")),
    "th": frozenset(("td", "th", "tr", "tbody", "thead", "tfoot")),
    "tr": frozenset(("tr", "tbody", "thead", "tfoot")),
    "thead": frozenset(("tbody", "tfoot")),
    "tbody": frozenset(("tbody", "tfoot")),
    "head": frozenset(("body",)),
}
# strength of an element as a boundary for end tags; an end tag cannot close
# past an open element stronger than itself
PRIORITY = {
    "div": 150, "td": 160, "th": 160, "tr": 170, "thead": 180, "tbody": 180,
    "tfoot": 180, "table": 190, "head": 200, "body": 200, "html": 220,
}

# Start tags that close an open element, by start tag: the elements each one closes.
_CLOSES = {tag: frozenset(open_ for open_, by in CLOSED_BY.items() if tag in by) for tag in frozenset().union(*CLOSED_BY.values())}

# Markup is read as tags, each with the text up to the next one.  A tag is (kind, name or comment, attributes, elements closed).
_OPEN, _LEAF, _END, _COMMENT, _NOTHING = range(5)
_NO_TAG = (_NOTHING, None, None, None)


def _start(tag: str, attrs: list, empty: bool = False) -> tuple:
    first: dict[str, str] = {}
    for k, v in attrs:
        first.setdefault(k, "" if v is None else v)
    return _LEAF if empty or tag in VOID else _OPEN, tag, tuple(first.items()), _CLOSES.get(tag, frozenset())


def _end(tag: str) -> tuple:
    return _NO_TAG if tag in VOID else (_END, tag, None, None)


class _Markup(HTMLParser):
    """Tags and texts of any markup, however broken."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags: list[tuple] = [_NO_TAG]
        self.texts: list[str] = [""]

    def updatepos(self, i: int, j: int) -> int:
        # Source line and column positions are never used; skip counting newlines.
        return j

    def _found(self, tag: tuple, text: str = "") -> None:
        self.tags.append(tag)
        self.texts.append(text)

    def handle_starttag(self, tag, attrs):
        self._found(_start(tag, attrs))

    def handle_startendtag(self, tag, attrs):
        self._found(_start(tag, attrs, empty=True))

    def handle_endtag(self, tag):
        self._found(_end(tag))

    def handle_data(self, data):
        self._found(_NO_TAG, data)

    def handle_comment(self, data):
        self._found((_COMMENT, data, None, None))


# Plain markup: what may stand between '<' and '>' for a page to be read by splitting it at these signs, with the
# same result as from ``html.parser``.  Attribute values hold neither sign, and no reference but '&amp;'.
_SPACE = r"[ \t\n\r\f]"
_ATTRIBUTE = (
    rf"{_SPACE}+([A-Za-z][-A-Za-z0-9_:]*)"
    r"""(?:=(?:"([^"<>&]*(?:&amp;[^"<>&]*)*)"|'([^'<>&]*(?:&amp;[^'<>&]*)*)'|([-A-Za-z0-9_.:;,#%]+)(?!/)))?"""
    rf"(?={_SPACE}|/?\Z)"
)
ATTRIBUTE = re.compile(_ATTRIBUTE)
START_TAG = re.compile(rf"([A-Za-z][A-Za-z0-9]*)(?P<attrs>(?:{_ATTRIBUTE})*){_SPACE}*(?P<empty>/?)\Z")
END_TAG = re.compile(rf"/([A-Za-z][A-Za-z0-9]*){_SPACE}*\Z")
COMMENT = re.compile(r"!--([^-]+(?:-[^-]+)*)--\Z")
DOCTYPE = re.compile(r"!doctype[^\[\]]*\Z", re.IGNORECASE)
# elements whose content is markup to some versions of the parser and text to others
_TEXT_OR_MARKUP = frozenset("iframe noembed noframes noscript plaintext textarea xmp".split())


def _plain_tag(inside: str) -> tuple | None:
    """The tag that has ``inside`` between '<' and '>'; None if this is not plain markup."""
    if found := END_TAG.match(inside):
        return _end(found[1].lower())
    if found := START_TAG.match(inside):
        tag, empty = found[1].lower(), bool(found["empty"])
        if tag in _TEXT_OR_MARKUP or (empty and tag in RAW_TEXT):
            return None
        attrs = ATTRIBUTE.findall(inside) if found["attrs"] else ()
        return _start(tag, [(name.lower(), (a or b or c).replace("&amp;", "&")) for name, a, b, c in attrs], empty)
    if found := COMMENT.match(inside):
        return _COMMENT, found[1], None, None
    return _NO_TAG if DOCTYPE.match(inside) else None


def _read_plain(html: str, known: dict[str, tuple]) -> tuple[list[tuple], list[str]] | None:
    """Tags and texts of a page of plain markup, None for any other page.

    ``known`` keeps the tags met so far: pages repeat most of theirs, which makes this
    several times faster than the parser.
    """
    pieces = iter(html.split("<"))
    tags, texts = [_NO_TAG], [next(pieces)]
    for piece in pieces:
        inside, closed, text = piece.partition(">")
        tag = known.get(inside)
        if tag is None:
            tag = _plain_tag(inside)
            if tag is None:
                return None
            known[inside] = tag
        if not closed:
            return None
        tags.append(tag)
        texts.append(text)
        if tag[1] in RAW_TEXT and tag[0] == _OPEN:  # up to its own end tag all is text
            texts[-1] = ""
            end = "/" + tag[1]
            for piece in pieces:
                inside, closed, text = piece.partition(">")
                if inside == end and closed:
                    tags.append(_end(tag[1]))
                    texts.append(text)
                    break
                if tag[1] in inside.lower():
                    return None
            else:
                return None
        elif tag[1] == "title" and tag[0] == _OPEN:  # text only, or versions differ
            piece = next(pieces, "")
            if not piece.startswith("/title>"):
                return None
            tags.append(_end("title"))
            texts.append(piece[7:])
    return tags, [unescape(text) if "&" in text else text for text in texts] if "&" in html else texts


class _Tree:
    """Nodes of one page, column by column; see the module's notes on broken markup."""

    def __init__(self, tags: list[tuple], texts: list[str]) -> None:
        self.end, self.parent, self.sib, self.tag, self.attrs, self.text = end, parent, sib, names, attrs, node_text = (
            [], [], [], [], [], [])
        # the open elements, outermost first, below the page itself: place, tag and number of children so far
        at, open_tags, children = [-1], [None], [0]
        text_in = None  # the parent of the last node if that is a text
        n = 0

        for (kind, name, given, closes), text in zip(tags, texts):
            if kind == _END:
                keep = len(at) - 1 if open_tags[-1] == name else self._closed_to(open_tags, name)
                while len(at) > keep:
                    end[at.pop()] = n
                    open_tags.pop()
                    children.pop()
            elif kind != _NOTHING:
                comment = kind == _COMMENT
                while not comment and open_tags[-1] in closes:
                    end[at.pop()] = n
                    open_tags.pop()
                    children.pop()
                end.append(n + 1)
                parent.append(at[-1])
                sib.append(children[-1])
                children[-1] += 1
                names.append("#comment" if comment else name)
                attrs.append(given)
                node_text.append(name if comment else None)
                if kind == _OPEN:
                    at.append(n)
                    open_tags.append(name)
                    children.append(0)
                text_in = None
                n += 1
            if text and open_tags[-1] not in RAW_TEXT:
                if text_in == at[-1]:
                    node_text[-1] += text
                    continue
                text_in = at[-1]
                end.append(n + 1)
                parent.append(text_in)
                sib.append(children[-1])
                children[-1] += 1
                names.append("#text")
                attrs.append(None)
                node_text.append(text)
                n += 1
        for place in at[1:]:
            end[place] = n

    @staticmethod
    def _closed_to(open_tags: list, tag: str) -> int:
        """How many open elements an end tag leaves open."""
        limit = PRIORITY.get(tag, 100)
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i] == tag:
                return i
            if PRIORITY.get(open_tags[i], 100) > limit:
                break
        return len(open_tags)


def parse_html(html: str | None, known: dict[str, tuple] | None = None) -> _Tree:
    """The page as a tree.  ``known`` may carry the tags of one page over to the next."""
    plain = _read_plain(html or "", {} if known is None else known)
    if plain:
        return _Tree(*plain)
    markup = _Markup()
    markup.feed(html)
    markup.close()
    return _Tree(markup.tags, markup.texts)


def parse_or_none(html: str | None, known: dict[str, tuple] | None = None) -> _Tree | None:
    """The parsed page, or None for one that makes the parser fail.

    The parser asserts what it expects of a declaration (``<![foo[x]]>`` is enough),
    and one page in a hundred million must not stop the job.
    """
    try:
        return parse_html(html, known)
    except Exception:
        return None


def unparsable() -> Column:
    """True for a parsed page that the parser rejected."""
    return F.col("nodes").isNull()


def parse_nodes(html: str | None) -> list[dict]:
    """Nodes of one page as dicts (for inspection and tests)."""
    b = parse_html(html)
    return [
        {"ix": i, "end": b.end[i], "parent": b.parent[i], "sib": b.sib[i], "tag": b.tag[i],
         "attrs": None if b.attrs[i] is None else dict(b.attrs[i]), "text": b.text[i]}
        for i in range(len(b.tag))
    ]


def _nodes_array(htmls: list) -> pa.Array:
    """Build the Arrow ``list<struct>`` column for a batch of pages, column by column."""
    ix, end, parent, sib, tag, attrs, text = [], [], [], [], [], [], []
    offsets, rejected = [0], []
    known: dict[str, tuple] = {}
    for h in htmls:
        b = parse_or_none(h, known)
        rejected.append(b is None)
        if b is not None:
            ix.extend(range(len(b.tag)))
            end += b.end
            parent += b.parent
            sib += b.sib
            tag += b.tag
            attrs += b.attrs
            text += b.text
        offsets.append(len(tag))
    pairs = [pair for a in attrs if a for pair in a]
    attr_offsets = [0, *accumulate(len(a) if a else 0 for a in attrs)]
    maps = pa.MapArray.from_arrays(
        pa.array(attr_offsets, pa.int32()), pa.array([k for k, _ in pairs], pa.string()), pa.array([v for _, v in pairs], pa.string()),
        mask=pa.array([a is None for a in attrs], pa.bool_()),
    )
    struct = pa.StructArray.from_arrays(
        [pa.array(ix, pa.int32()), pa.array(end, pa.int32()), pa.array(parent, pa.int32()),
         pa.array(sib, pa.int32()), pa.array(tag, pa.string()), maps, pa.array(text, pa.string())],
        fields=list(_ARROW_NODE),
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct, mask=pa.array(rejected, pa.bool_()))


def first_copies(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The first row of each key among the rows of one task; the keys seen are all it remembers."""
    seen: set = set()
    for batch in batches:
        keep = []
        for i, key in enumerate(zip(*[batch.column(k).to_pylist() for k in keys])):
            if key not in seen:
                seen.add(key)
                keep.append(i)
        if len(keep) == batch.num_rows:
            yield batch
        else:  # taking rows copies them, HTML included, so a few at a time
            for start in range(0, len(keep), PAGES_PER_CHUNK):
                yield batch.take(pa.array(keep[start:start + PAGES_PER_CHUNK], pa.int64()))
        del batch  # or it is held while the next one is read


def chunks(batch: pa.RecordBatch, html_col: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded pages and HTML; a larger page is a slice of its own."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(batch.column(html_col)).to_pylist()):
        size = size or 0
        if i > start and (i - start == PAGES_PER_CHUNK or held + size > BYTES_PER_CHUNK):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def parse_page_tree(
    pages: DataFrame, html_col: str = "html", keep_html: bool = False, once_per: Sequence[str] = (),
) -> DataFrame:
    """Add a ``nodes`` column parsed from ``html_col``; other columns pass through.

    Select only the columns needed downstream and filter pages before this
    step: it is where the page jobs run Python.  With ``once_per``, only the
    first row of each such key is parsed in every partition.
    """
    out_fields = [f for f in pages.schema.fields if keep_html or f.name != html_col]
    out_schema = T.StructType(out_fields + [T.StructField("nodes", NODES_TYPE, True)])
    keep = [f.name for f in out_fields]

    def run(batches):
        for batch in first_copies(batches, once_per) if once_per else batches:
            for part in chunks(batch, html_col):
                htmls = part.column(html_col).to_pylist()
                cols = [part.column(n) for n in keep]
                yield pa.RecordBatch.from_arrays(cols + [_nodes_array(htmls)], names=keep + ["nodes"])
            batch = part = cols = htmls = None  # or they are held while the next batch is read

    return pages.mapInArrow(run, out_schema)
