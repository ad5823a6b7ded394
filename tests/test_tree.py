import pyarrow as pa
import pytest

from rollbook.operators import tree
from rollbook.operators.tree import parse_nodes


def tags(nodes):
    return [(n["tag"], n["parent"]) for n in nodes if n["tag"] != "#text"]


def check_ranges(nodes):
    for n in nodes:
        assert n["ix"] < n["end"] <= len(nodes)
        p = n["parent"]
        if p >= 0:
            assert nodes[p]["ix"] < n["ix"] < nodes[p]["end"]
            assert n["end"] <= nodes[p]["end"]


def test_script_text_is_not_markup():
    nodes = parse_nodes("<p>a<script>var s='</p><td>';</script>b</p>")
    check_ranges(nodes)
    assert [n["tag"] for n in nodes if n["tag"] not in ("#text",)] == ["p", "script"]
    texts = [n["text"] for n in nodes if n["tag"] == "#text"]
    assert texts == ["a", "b"]


def test_implied_cell_and_row_ends():
    nodes = parse_nodes("<table><tr><td>1<td>2<tr><td>3</table>")
    check_ranges(nodes)
    trs = [n for n in nodes if n["tag"] == "tr"]
    tds = [n for n in nodes if n["tag"] == "td"]
    assert len(trs) == 2 and len(tds) == 3
    assert tds[1]["parent"] == trs[0]["ix"] and tds[2]["parent"] == trs[1]["ix"]


def test_unclosed_inline_tags_close_with_their_cell():
    nodes = parse_nodes("<table><tr><td><b>x</td><td>y</td></tr></table>")
    check_ranges(nodes)
    b = next(n for n in nodes if n["tag"] == "b")
    tds = [n for n in nodes if n["tag"] == "td"]
    assert b["parent"] == tds[0]["ix"] and tds[1]["parent"] != b["ix"]


def test_stray_end_tag_is_ignored_and_p_closes_on_block():
    nodes = parse_nodes("</div><p>one<p>two<table><tr><td>t</td></tr></table>")
    check_ranges(nodes)
    ps = [n for n in nodes if n["tag"] == "p"]
    table = next(n for n in nodes if n["tag"] == "table")
    assert ps[1]["parent"] == -1 and table["parent"] == -1


def test_nested_tables_are_descendants():
    nodes = parse_nodes("<table><tr><td><table><tr><td>in</td></tr></table></td></tr></table>")
    check_ranges(nodes)
    outer = nodes[0]
    inner = [n for n in nodes if n["tag"] == "table"][1]
    assert outer["ix"] < inner["ix"] < outer["end"]


def test_entities_and_void_elements():
    nodes = parse_nodes('<a href="x?a=1&amp;b=2">A&amp;B</a><br>tail<img src=i>')
    check_ranges(nodes)
    a = nodes[0]
    assert a["attrs"]["href"] == "x?a=1&b=2"
    assert nodes[1]["text"] == "A&B"
    br = next(n for n in nodes if n["tag"] == "br")
    assert br["end"] == br["ix"] + 1


def test_siblings_include_text_nodes():
    nodes = parse_nodes("<td>ZX-1<br><a>Name</a></td>")
    a = next(n for n in nodes if n["tag"] == "a")
    before = [n for n in nodes if n["parent"] == a["parent"] and n["sib"] == a["sib"] - 2]
    assert before[0]["text"] == "ZX-1"


def test_parse_works_through_large_batches_in_slices(spark):
    from rollbook.operators import tree as T

    n = T.PAGES_PER_CHUNK * 2 + 3
    pages = spark.createDataFrame([(i, f"<p>{i}<b>x</b></p>") for i in range(n)], "page_id long, html string")
    out = T.parse_page_tree(pages.coalesce(1)).select("page_id", "nodes").collect()
    assert len(out) == n
    assert all([x.tag for x in r.nodes] == ["p", "#text", "b", "#text"] and r.nodes[1].text == str(r.page_id)
               for r in out)


def columns(page):
    return page.end, page.parent, page.sib, page.tag, page.attrs, page.text


def by_parser(html):
    markup = tree._Markup()
    markup.feed(html)
    markup.close()
    return columns(tree._Tree(markup.tags, markup.texts))


@pytest.mark.parametrize("html", [
    "", "text &amp; more &lt", "<!DOCTYPE html><html><head><title>T &#9679;</title></head><body>x</body></html>",
    "<table><tr><td>1<td nowrap>2<tr><th>3</table>tail", "<p>a<script>var s='</p><td>';</script>b</p><style>td{}</style>",
    """<a href="x?a=1&amp;b=2" HREF='y' id=k.1>A</a ><br/><td/>t<!-- one-two -->u</i>v""", "</div><TD>a</br>b</TD>\xa0<b>c",
])
def test_plain_markup_is_read_as_the_parser_reads_it(html):
    tags, texts = tree._read_plain(html, {})
    assert columns(tree._Tree(tags, texts)) == by_parser(html)


@pytest.mark.parametrize("html", [
    "a < b", "<a title='>'>x</a>", "<a b=c/>x", "<a href='?a&copy=1'>x</a>", "<!--a>b-->", "<script>x</SCRIPT>y", "<script>x",
    "<title>a<b>c</b></title>", "<textarea><b></textarea>", "<?php x ?>", "<td", "<!--->x-->",
])
def test_other_markup_is_left_to_the_parser(html):
    assert tree._read_plain(html, {}) is None
    assert columns(tree.parse_html(html)) == by_parser(html)


def test_slices_hold_bounded_html():
    sizes = [10, tree.BYTES_PER_CHUNK * 3, 10, None] + [tree.BYTES_PER_CHUNK // 4] * 10 + [1] * (tree.PAGES_PER_CHUNK + 5)
    batch = pa.record_batch({"page_id": list(range(len(sizes))), "html": pa.array([s and "x" * s for s in sizes], pa.string())})
    parts = list(tree.chunks(batch, "html"))
    assert [i for part in parts for i in part["page_id"].to_pylist()] == list(range(len(sizes)))
    for part in parts:
        held = sum(len(html or "") for html in part["html"].to_pylist())
        assert part.num_rows <= tree.PAGES_PER_CHUNK and (held <= tree.BYTES_PER_CHUNK or part.num_rows == 1)
