import datetime as dt

import pages as P
from rollbook.operators import cards as C
from rollbook.plans import harvest as H

ROOT = "http://registry.example.org/netreg/"
T0 = dt.datetime(2019, 5, 1)


def page_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp")


def test_directory_rows_colours_and_frontier(spark):
    html = P.directory([("ZX-1/1", "#00CC33"), ("ZX-1/2", "Red"), ("ZX-1/3", "blue"), ("ZX-1/4", None),
                        ("ZX-1/5", "Gray"), ("ZX-1/1", "#D39027")])
    url = ROOT + "state_html/panchayat_directory.aspx?panchayat_code=0700000001&fin_year=2016-2017"
    pages = page_df(spark, [(1, url, html, T0)])
    parsed = H.parsed_pages(pages, "directory")
    rows = C.directory_cards(parsed).orderBy("pos").collect()
    assert [(r.pos, r.job_card, r.color) for r in rows] == [
        (1, "ZX-1/1", "#00CC33"), (2, "ZX-1/2", "Red"), (3, "ZX-1/3", "blue"), (4, "ZX-1/4", None),
        (5, "ZX-1/5", "Gray"), (6, "ZX-1/1", "#D39027")]
    front = H.frontier_from_outcome(H.directory_outcome(pages)).orderBy("pos").collect()
    assert [(r.job_card, r.card_state) for r in front] == [
        ("ZX-1/1", "active"), ("ZX-1/2", "inactive"), ("ZX-1/5", "inactive"), ("ZX-1/1", "active")]
    assert all(r.url.startswith(ROOT + "state_html/jcr.aspx?reg_no=" + r.job_card + "&panchayat_code=0700000001"
                                "&fin_year=2016-2017&digest=") for r in front)


def test_directory_without_fourth_table_is_quarantined(spark):
    url = ROOT + "state_html/panchayat_directory.aspx?panchayat_code=0700000009"
    pages = page_df(spark, [(2, url, P.HEAD + P.BOX + P.TAIL, T0)])
    out = H.directory_outcome(pages)
    assert H.frontier_from_outcome(out).count() == 0
    assert [r.reason for r in H.quarantined(out).collect()] == ["missing_table"]


def card_url(card, code="0700000002"):
    return ROOT + f"state_html/jcr.aspx?reg_no={card}&panchayat_code={code}&fin_year=2016-2017&digest=ab"


def test_household_fields_and_persons(spark):
    persons = [("111", "Sita Devī", "F", "30", "Bank A"), ("222", " Ram ", "M", "35", "")]
    pages = page_df(spark, [
        (1, card_url("ZX-2/1"), P.card("ZX-2/1", persons), T0),
        (2, card_url("ZX-2/2"), P.card("ZX-2/2", [], nested_tables=1), T0),
        (3, card_url("ZX-2/3"), P.card("ZX-2/3", [], nested_tables=0), T0),
    ])
    parsed = H.parsed_pages(pages, "card")
    hh = {r.page_id: r for r in C.household_fields(parsed).collect()}
    assert hh[1].job_card_number == "ZX-2/1" and hh[1].head_of_hh_name == "Maïra Dev"
    assert hh[1].sc_st_category == "SC" and hh[1].family_id == "77" and hh[1].bpl_status == "No"
    assert hh[1].panchayat_name == "रामपुर" and hh[1].district_name == "Dst"
    people = C.card_persons(parsed).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.person_id, r.applicant_name) for r in people] == [
        (1, 1, "111", "Sita Devī"), (1, 2, "222", "Ram"), (2, None, None, None), (3, None, None, None)]
    rows = H.household_rows_of(H.card_outcome(parsed)).orderBy("page_id", "person_id").collect()
    assert [(r.page_id, r.applicant_name, r.village_name, r.panchayat_code) for r in rows] == [
        (1, "Sita Devi", "", "0700000002"), (1, "Ram", "", "0700000002"), (2, None, "", "0700000002"),
        (3, None, "", "0700000002")]
    assert all(r.head_of_hh_name == "Maira Dev" and r.panchayat_name.isascii() for r in rows)


def test_card_without_params_is_quarantined(spark):
    pages = page_df(spark, [(9, ROOT + "state_html/jcr.aspx?reg_no=ZX-9", P.card("ZX-9", []), T0),
                            (10, card_url("ZX-10"), P.HEAD + P.BOX + P.TAIL, T0)])
    out = H.card_outcome(H.parsed_pages(pages, "card"))
    assert sorted((r.page_id, r.reason) for r in H.quarantined(out).collect()) == [
        (9, "missing_param"), (10, "missing_table")]
    assert H.household_rows_of(out).count() == 0


def test_work_spells_and_first_anchor_wins(spark):
    spells = [P.spell("501", "../citizen_html/link.aspx?id=501"), ["a"] * 7, [],
              ["b"] * 5 + ["no link"] + ["c", "d"], P.spell("502", "../citizen_html/link.aspx?id=502")]
    target = (P.HEAD + '<p><a href="musterlist.aspx?x=0">5010</a> <a href="citizen_html/musternew.aspx?'
              'msrno=501&amp;workcode=07/WC/1">501</a>' + P.TAIL)
    pages = page_df(spark, [
        (1, card_url("ZX-3/1"), P.card("ZX-3/1", [], spells=spells), T0),
        (2, ROOT + "citizen_html/link.aspx?id=501", target, T0),
    ])
    links = C.work_spell_links(H.parsed_pages(pages, "card")).orderBy("pos").collect()
    assert [(r.pos, r.msr_no, r.link) for r in links] == [
        (2, "501", ROOT + "citizen_html/link.aspx?id=501"), (6, "502", ROOT + "citizen_html/link.aspx?id=502")]
    found = H.roll_links_found(pages).collect()
    assert len(found) == 1
    r = found[0]
    assert (r.job_card, r.msr_no) == ("ZX-3/1", "501")
    assert r.muster_url == ROOT + "citizen_html/musterlist.aspx?x=0" and r.work_code is None


def test_roll_links_first_wins_against_ledger(spark):
    found = spark.createDataFrame([
        ("c1", "u1", "7", "m1", "W1", T0, 1, 1), ("c2", "u2", "7", "m2", "W1", T0, 2, 1),
        ("c3", "u3", "8", "m3", None, T0, 3, 1), ("c4", "u4", "8", "m4", None, T0 - dt.timedelta(days=1), 4, 1),
        ("c5", "u5", "9", "m5", "W9", T0, 5, 1)],
        "job_card string, url string, msr_no string, muster_url string, work_code string, fetched_at timestamp, "
        "page_id long, pos int")
    held = spark.createDataFrame([("x", "y", "9", "z", "W9")], "job_card string, url string, msr_no string, "
                                 "muster_url string, work_code string")
    out = sorted((r.msr_no, r.work_code, r.job_card) for r in H.new_roll_links(found, held).collect())
    assert out == [("7", "W1", "c1"), ("8", None, "c4")]
