"""Restart planning, the recheck of bad links, and ledgers that batch jobs and streams share.

All pages and ledger rows here are made up for the tests.
"""

import datetime as dt

import pages as P
from test_streaming import card_url, pages_df, roll_url, worker

from rollbook import schemas as S
from rollbook.operators.cards import card_persons
from rollbook.functions.text import ascii_fold
from rollbook.functions.urls import url_param
from rollbook.plans import harvest as H
from rollbook.plans import worklists as W
from rollbook.sources.ledgers import read_household_ledger

T0 = dt.datetime(2019, 5, 1)


def test_url_parameters_keep_later_question_marks_and_bad_escapes(spark):
    urls = ["h/p?a=x?y&b=5%zz%20a", "h/p#?a=1", "h/p?a=&a=2#b=3", "h/p?a=%C3%A9+1%", "h/p"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(url_param("u", "a"), url_param("u", "b")).collect()
    assert [tuple(r) for r in rows] == [("x?y", "5%zz a"), (None, None), ("2", None), ("é 1%", None), (None, None)]


def test_folded_text_is_ascii(spark):
    texts = ["éa", "क्‍ष", "5°C €3", "漢字 Иван", "a b", "plain"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ascii_fold("t").alias("t")).collect()
    folded = [r["t"] for r in rows]
    assert all(t.isascii() for t in folded)
    assert [folded[i] for i in (0, 2, 3, 4, 5)] == ["ea", "5degC EUR3", "? Ivan", "a b", "plain"]


def test_phase_one_builds_a_frontier_once(spark, tmp_path):
    frontier = str(tmp_path / "frontier")
    stored = spark.createDataFrame([("ZX-1", "u1"), ("ZX-2", "u2"), (None, "u3")], "job_card string, url string")
    stored.write.parquet(f"{frontier}/run=a")
    households = spark.createDataFrame([("ZX-1",)], "job_card_number string")
    left = H.start_card_run(spark, pages_df(spark, []), [], frontier, households, str(tmp_path / "r1"))
    assert {r["url"] for r in left.collect()} == {"u2", "u3"}
    built = H.start_card_run(spark, pages_df(spark, []), [], str(tmp_path / "new"), households, str(tmp_path / "r2"))
    assert built.count() == 0


def test_roll_phase_reads_only_pending_pages(spark, tmp_path):
    table = P.roll(["1", "2"], [worker("ZX-1", "Asha", ["P", ""])])
    pages = pages_df(spark, [(1, roll_url(1), table, T0), (2, roll_url(2), table, T0), (3, roll_url(3), "<p>broken", T0)])
    links = spark.createDataFrame(
        [("c", "u", str(i), roll_url(i), "w") for i in (1, 3)], S.ROLL_LINK_SCHEMA)
    held = spark.createDataFrame([], S.ROLL_SCHEMA)
    args = [str(tmp_path / name) for name in ("ledger", "bad", "issues", "run")]
    added = H.run_roll_phase(spark, pages, links, held, *args)
    assert added.count() == 1
    assert [r["url"].endswith("msrno=3&workcode=0700000001/WC/1") for r in spark.read.parquet(args[1]).collect()] == [True]
    again = H.run_roll_phase(spark, pages, links, added.select(*S.ROLL_COLUMNS), *args[:3], str(tmp_path / "run2"))
    assert again.count() == 0


def test_bad_links_are_released_by_their_latest_fetch(spark, tmp_path):
    good, bad = (P.roll(["1"], [worker("ZX-1", "Asha", ["P"])], bad=b) for b in (False, True))
    later = T0 + dt.timedelta(days=1)
    rechecks = pages_df(spark, [
        (1, roll_url(1), bad, T0), (2, roll_url(1).replace("%20", " ") + " ", good, later), (2, roll_url(1), good, later),
        (3, roll_url(2), good, T0), (4, roll_url(2), bad, T0), (5, roll_url(9), good, T0)])
    links = spark.createDataFrame([(roll_url(i),) for i in (1, 1, 2, 3)], "url string")
    released = H.recheck_bad_links(spark, links, rechecks, str(tmp_path / "bad"), str(tmp_path / "run")).collect()
    assert [(r["url"], r["page_id"]) for r in released] == [(roll_url(1).replace("%20", " "), 2)]
    assert {r["url"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {roll_url(2), roll_url(3)}


def test_backlog_reasons_in_order(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    frontier = table([(f"c{i}", f"u%20{i}") for i in range(7)] + [("c6", "u 6 ")], "job_card string, url string")
    out = W.backlog_reasons(
        frontier, table([("c0",)], "job_card_number string"), table([], S.ROLL_LINK_SCHEMA), table([], S.ROLL_SCHEMA),
        table([("u 1",)], "url string"), table([("u 3", "x")], "url string, reason string"),
        table([("u 4", 1, 200, None, False, T0), ("u 5", 1, 500, "x", False, T0), ("u 1", 1, 200, None, False, T0)], S.ATTEMPTS_SCHEMA),
        pages_df(spark, [(1, "u 2", "", T0), (2, "u 1", "", T0)]))
    assert {(r["url"], r["reason"], r["n_links"]) for r in out.collect()} == {
        ("u 1", "bad_page", 1), ("u 2", "fetched", 1), ("u 3", "gave_up", 1), ("u 4", "lost", 1), ("u 5", "failing", 1),
        ("u 6", "untried", 2)}
