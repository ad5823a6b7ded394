"""Page extraction on every fetched page, against plain-Python walks over the same parsed nodes.

The Spark jobs express positional lookups as higher-order functions over a
node array; here the same rules are written as ordinary loops over
``parse_nodes`` output, page by page, and the two results must be equal.
"""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollbook.operators.rolls import ROLL_SPANS, SPAN_PREFIX
from rollbook.operators.tree import parse_nodes
from rollbook.plans import jobs

ROOT = "http://registry.example.org/netreg/"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def parsed(folder):
    t = pq.read_table(os.path.join(folder, "fetched_pages.parquet"), columns=["page_id", "url", "html"])
    seen, out = set(), []
    for pid, url, html in zip(*(t.column(c).to_pylist() for c in ("page_id", "url", "html"))):
        if pid not in seen:
            seen.add(pid)
            out.append((pid, url, parse_nodes(html)))
    return out


def below(nodes, t):
    return nodes[t["ix"] + 1:t["end"]]


def find(arr, tag):
    return [n for n in arr if n["tag"] == tag]


def get(arr, k):
    return arr[k] if 0 <= k < len(arr) else None


def text(nodes, t):
    if t is None:
        return None
    return "".join(n["text"] for n in nodes[t["ix"]:t["end"]] if n["tag"] == "#text")


def strip(s):
    return None if s is None else s.strip()


def by_id(nodes, tag, value):
    return next((n for n in nodes if n["tag"] == tag and (n["attrs"] or {}).get("id") == value), None)


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_directory_cards(spark, folder, parsed):
    want = []
    for pid, url, nodes in parsed:
        tables = find(nodes, "table")
        if "panchayat_directory.aspx" not in url or len(tables) < 4:
            continue
        for i, r in enumerate(find(below(nodes, tables[3]), "tr")):
            if i == 0:
                continue
            cells = find(below(nodes, r), "td")
            c2 = get(cells, 2)
            font = get(find(below(nodes, c2), "font"), 0) if c2 else None
            want.append((pid, i, strip(text(nodes, get(cells, 1))), (font["attrs"] or {}).get("color") if font else None))
    assert bag(jobs.directory_cards(spark, folder).collect()) == bag(want)


def test_card_household_fields(spark, folder, parsed):
    want = []
    for pid, url, nodes in parsed:
        if "jcr.aspx" not in url:
            continue
        t2 = get(find(nodes, "table"), 1)
        rows = find(below(nodes, t2), "tr") if t2 else []

        def cell(r, k):
            row = get(rows, r)
            return strip(text(nodes, get(find(below(nodes, row), "td"), k))) if row else None

        vals = [cell(r, 1) for r in (2, 3, 5, 6, 7, 9, 10, 11, 12)] + [cell(12, 3)]
        want.append((pid, *vals, strip(text(nodes, get(find(nodes, "td"), 13)))))
    assert bag(jobs.card_household_fields(spark, folder).collect()) == bag(want)


def test_card_persons(spark, folder, parsed):
    want = []
    for pid, url, nodes in parsed:
        if "jcr.aspx" not in url:
            continue
        t2 = get(find(nodes, "table"), 1)
        nested = find(below(nodes, t2), "table") if t2 else []
        if len(nested) <= 1:
            want.append((pid, None, None, None, None, None, None))
            continue
        first = nested[0]
        trs = [n for n in below(nodes, first) if n["parent"] == first["ix"] and n["tag"] == "tr"]
        for k, r in enumerate(trs[2:len(trs) - 1]):
            cells = find(below(nodes, r), "td")
            want.append((pid, k + 1, *[strip(text(nodes, get(cells, j))) for j in range(1, 6)]))
    assert bag(jobs.card_persons(spark, folder).collect()) == bag(want)


def test_work_spell_links(spark, folder, parsed):
    want = []
    for pid, url, nodes in parsed:
        table = by_id(nodes, "table", "GridView3")
        if "jcr.aspx" not in url or table is None:
            continue
        for i, r in enumerate(find(below(nodes, table), "tr")):
            cells = find(below(nodes, r), "td")
            if len(cells) != 8:
                continue
            msr = strip(text(nodes, cells[5]))
            a = get(find(below(nodes, cells[5]), "a"), 0)
            href = (a["attrs"] or {}).get("href") if a else None
            if msr and href is not None:
                want.append((pid, i + 1, msr, ROOT + href[3:]))
    assert bag(jobs.work_spell_links(spark, folder).collect()) == bag(want)


def test_roll_page_header(spark, folder, parsed):
    want = []
    for pid, url, nodes in parsed:
        if "musternew.aspx" in url:
            want.append((pid, *[strip(text(nodes, by_id(nodes, "span", SPAN_PREFIX + sid))) for sid, _ in ROLL_SPANS]))
    assert bag(jobs.roll_page_header(spark, folder).collect()) == bag(want)


def is_int(s):
    try:
        int(s)
        return True
    except ValueError:
        return False


def test_roll_day_headers(spark, folder, parsed):
    want = []
    for pid, url, nodes in parsed:
        table = by_id(nodes, "table", "ContentPlaceHolder1_grdShowRecords")
        if "musternew.aspx" not in url or table is None:
            continue
        first = get(find(below(nodes, table), "tr"), 0)
        heads = [text(nodes, th) for th in find(below(nodes, first), "th")] if first else []
        want += [(pid, k + 1, h) for k, h in enumerate(h for h in heads if is_int(h))]
    assert bag(jobs.roll_day_headers(spark, folder).collect()) == bag(want)


WRONG = "The Values specified are wrong, Please enter Proper values"


def roll_valid(nodes):
    t3 = get(find(nodes, "table"), 2)
    bold = get(find(below(nodes, t3), "b"), 0) if t3 else None
    span = by_id(nodes, "span", SPAN_PREFIX + "lblMsrNo2")
    return bold is not None and text(nodes, bold) != WRONG and span is not None


def worker_table(nodes):
    """(day count, worker rows as cell lists) of the roll table, or None without one."""
    table = by_id(nodes, "table", "ContentPlaceHolder1_grdShowRecords")
    if table is None:
        return None
    rows = find(below(nodes, table), "tr")
    heads = [text(nodes, th) for th in find(below(nodes, rows[0]), "th")] if rows else []
    workers = [find(below(nodes, r), "td") for r in rows[1:len(rows) - 1]]
    return sum(is_int(h) for h in heads), workers


def test_roll_validity(spark, folder, parsed):
    want = {(pid, url, roll_valid(nodes)) for pid, url, nodes in parsed if "musternew.aspx" in url}
    got = {tuple(r) for r in jobs.quarantine_roll_pages(spark, folder).collect()}
    assert got == want


def test_roll_presence_and_row_widths(spark, folder, parsed):
    presence, widths = [], []
    for pid, url, nodes in parsed:
        table = worker_table(nodes) if "musternew.aspx" in url else None
        if table is None:
            continue
        n, workers = table
        for k, cells in enumerate(workers):
            days = cells[4:4 + n]
            presence.append((pid, k + 1, ";".join(str(i + 1) if strip(text(nodes, c)) == "P" else ""
                                                  for i, c in enumerate(days))))
            if roll_valid(nodes) and len(cells) - 4 - n != 13:
                widths.append((pid, k + 1, len(cells) - 4 - n))
    assert bag(jobs.roll_presence(spark, folder).collect()) == bag(presence)
    assert bag(jobs.roll_row_arity_issues(spark, folder).collect()) == bag(widths)


def test_spell_link_lookup(spark, folder, parsed):
    from urllib.parse import parse_qs, urlsplit

    t = pq.read_table(os.path.join(folder, "fetched_pages.parquet"), columns=["page_id", "url", "fetched_at"])
    latest = {}
    for pid, url, at in zip(*(t.column(c).to_pylist() for c in ("page_id", "url", "fetched_at"))):
        if "link.aspx" in url and (url not in latest or (at, pid) > latest[url]):
            latest[url] = (at, pid)
    nodes_of = {pid: nodes for pid, _, nodes in parsed}
    want = []
    for pid, url, nodes in parsed:
        table = by_id(nodes, "table", "GridView3")
        if "jcr.aspx" not in url or table is None:
            continue
        for i, r in enumerate(find(below(nodes, table), "tr")):
            cells = find(below(nodes, r), "td")
            if len(cells) != 8:
                continue
            msr = strip(text(nodes, cells[5]))
            a = get(find(below(nodes, cells[5]), "a"), 0)
            href = (a["attrs"] or {}).get("href") if a else None
            if not msr or href is None or ROOT + href[3:] not in latest:
                continue
            target = nodes_of[latest[ROOT + href[3:]][1]]
            hit = next((x for x in find(target, "a") if msr in text(target, x)), None)
            if hit is not None:
                found = (hit["attrs"] or {}).get("href")
                if found is None:
                    continue
                code = parse_qs(urlsplit(found).query).get("workcode", [None])[0]
                want.append((pid, i + 1, msr, found, code))
    assert bag(jobs.spell_link_lookup(spark, folder).collect()) == bag(want)
