"""One run of phase one, pages that no parser takes, and runs that appear whole.

All pages and ledger rows here are made up for the tests.
"""

import datetime as dt

import pages as P
import pytest
from test_streaming import T0, card_url, pages_df, roll_url, worker

from rollbook import schemas as S
from rollbook.functions.urls import REGISTRY_ROOT
from rollbook.operators.sinks import append_run, whole_run
from rollbook.plans import harvest as H
from rollbook.sources import ledgers as L

ASHA = ("1", "Asha", "F", "30", "Bank")
# a declaration that the parser refuses to read
REJECTED = "<table><tr><td>x</td></tr></table><![foo[x]]>"


def spell_page(msr, work="W/1"):
    return f'<a href="musternew.aspx?msrno=0&workcode=W/0">none</a><a href="musternew.aspx?msrno={msr}&workcode={work}">{msr}</a>'


def ledger_frames(spark, paths):
    return L.read_household_ledger(spark, paths["households"]), L.read_roll_links(spark, paths["links"])


def card_run(spark, pages, frontier, paths, run, **more):
    return H.run_card_phase(spark, pages, frontier, *ledger_frames(spark, paths), *paths.values(), run, **more)


@pytest.fixture()
def paths(tmp_path):
    return {name: str(tmp_path / name) for name in ("households", "links", "quarantine")}


@pytest.fixture()
def harvest(spark):
    """Three pending cards that name two rolls, a card nobody asks for, and a page that does not parse."""
    pages = [
        (1, card_url("ZX-1"), P.card("ZX-1", [ASHA], spells=[P.spell("11", "../citizen_html/link.aspx?id=1"), P.spell("12", "../citizen_html/link.aspx?id=2")]), T0),
        (2, card_url("ZX-2").replace("ZX-2", "ZX-2%20") + " ", P.card("ZX-2", [ASHA], spells=[P.spell("11", "../citizen_html/link.aspx?id=1")]),
         T0 - dt.timedelta(days=1)),
        (3, card_url("ZX-3"), REJECTED, T0), (4, card_url("ZX-4"), P.card("ZX-4", [ASHA]), T0),
        (5, card_url("ZX-1"), "<p>older", T0 - dt.timedelta(days=2))]
    pages.append(pages[0])  # one fetch logged twice
    pages += [(10 + i, f"{REGISTRY_ROOT}citizen_html/link.aspx?id={i}", spell_page(10 + i), T0) for i in (1, 2)]
    frontier = [(f"ZX-{i}", card_url(f"ZX-{i}")) for i in (1, 3)] + [("ZX-2", card_url("ZX-2").replace("ZX-2", "ZX-2 "))]
    return pages, spark.createDataFrame(frontier, S.FRONTIER_SCHEMA)


def test_card_phase_reads_pending_pages_and_credits_links(spark, harvest, paths, tmp_path):
    rows, frontier = harvest
    pages = pages_df(spark, rows)
    report = {r["page_id"]: tuple(r)[2:] for r in card_run(spark, pages, frontier, paths, str(tmp_path / "r1")).collect()}
    # page 2 was fetched first, so roll 11 is its find
    assert report == {1: ("scraped", 1, 2, 1), 2: ("scraped", 1, 1, 1), 3: ("quarantined", 0, 0, 0)}
    households, found = ledger_frames(spark, paths)
    assert sorted(r["job_card_number"] for r in households.collect()) == ["ZX-1", "ZX-2"]
    assert sorted((r["msr_no"], r["job_card"].strip()) for r in found.collect()) == [("11", "ZX-2"), ("12", "ZX-1")]
    again = card_run(spark, pages, frontier, paths, str(tmp_path / "r2")).collect()
    assert [tuple(r)[2:] for r in again] == [("quarantined", 0, 0, 0)]
    assert [df.count() for df in ledger_frames(spark, paths)] == [2, 2]


def test_a_run_broken_off_between_its_ledgers_is_never_seen(spark, harvest, paths, tmp_path):
    rows, frontier = harvest
    pages = pages_df(spark, rows)

    def time_is_up():
        raise TimeoutError

    with pytest.raises(TimeoutError):
        card_run(spark, pages, frontier, paths, str(tmp_path / "r1"), between_ledgers=time_is_up)
    assert spark.read.parquet(paths["households"]).count() == 2  # the rows are there
    assert [df.count() for df in ledger_frames(spark, paths)] == [0, 0]  # and no reader sees them
    for run in ("r2", "r3"):
        card_run(spark, pages, frontier, paths, str(tmp_path / run))
        assert ledger_frames(spark, paths)[0].count() == 2


def test_whole_runs_keep_earlier_ones_in_sight(spark, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    row = spark.createDataFrame([("u",)], S.BAD_LINK_SCHEMA)
    append_run(spark, row, one)
    with whole_run(spark, one, two) as run:
        append_run(spark, row, one, run)
        append_run(spark, row, two, run)
        assert [L.read_bad_roll_links(spark, p).count() for p in (one, two)] == [1, 0]
    assert [L.read_bad_roll_links(spark, p).count() for p in (one, two)] == [2, 1]


def roll_row(msr, card, work="W", **more):
    return tuple({"msr_no": msr, "worker_name": card, "work_code": work, **more}.get(c, "") for c in S.ROLL_COLUMNS)


def test_refresh_replaces_whole_rolls_but_never_workers_by_placeholders(spark, tmp_path):
    work = "0700000001/WC/1"
    full, bare = P.roll(["1"], [worker("ZX-1", "Asha", ["P"])]), P.roll(["1"], [], table=False)
    pages = pages_df(spark, [(1, roll_url(1), full, T0), (2, roll_url(2), bare.replace(" 4242 ", "5"), T0)])
    held = spark.createDataFrame([
        roll_row("4242", "old", work), roll_row("4242", "older", work), roll_row("5", "kept", work), roll_row("6", "kept", None),
        roll_row("6", "kept", None)], S.ROLL_SCHEMA)
    first = H.refresh_roll_ledger(spark, pages, held, str(tmp_path / "a"), str(tmp_path / "r1"))
    assert sorted((r["msr_no"], r["job_card_number"], r["worker_name"], r["source"]) for r in first.collect()) == [
        ("4242", "Asha", "ZX-1", "page"), ("5", "", "kept", "ledger"), ("6", "", "kept", "ledger")]
    second = H.refresh_roll_ledger(spark, pages, first, str(tmp_path / "b"), str(tmp_path / "r2"))
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))
