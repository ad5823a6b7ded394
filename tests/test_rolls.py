"""Attendance-roll pages: validity, placeholder rows, day headers, presence, binding by header, drift."""

import datetime as dt

import pages as P
from pyspark.sql import functions as F
from rollbook import schemas as S
from rollbook.functions.text import clean_text, py_strip
from rollbook.functions.urls import url_param_split
from rollbook.operators import rolls as R
from rollbook.plans import harvest as H

ROOT = "http://registry.example.org/netreg/"
T0 = dt.datetime(2019, 5, 1)


def roll_url(msr):
    return ROOT + f"citizen_html/musternew.aspx?panchayat_name=Ram%20pur&msrno={msr}&workcode=0700000001/WC/1"


def page_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp")


def worker(card, name, marks, trail=None, caste="SC", village="Gaon"):
    return {"card": card, "name": name, "caste": caste, "village": village, "marks": marks,
            "trail": trail if trail is not None else P.trail()}


def tabled(spark, rows):
    return R.with_roll_table(R.with_validity(H.parsed_pages(page_df(spark, rows), "roll")))


def test_validity_notice_and_missing_span(spark):
    rows = [(1, roll_url(1), P.roll(["1"], [worker("ZX-1", "Asha", ["P"])]), T0),
            (2, roll_url(2), P.roll(["1"], [], bad=True), T0),
            (3, roll_url(3), P.roll(["1"], [], span=False), T0),
            (4, roll_url(4), P.HEAD + P.BOX + P.TAIL, T0)]
    out = H.roll_outcome(H.parsed_pages(page_df(spark, rows), "roll"))
    assert sorted((r.page_id, r.valid) for r in out.select("page_id", "valid").collect()) == [
        (1, True), (2, False), (3, False), (4, False)]
    bad = sorted(r.url for r in H.bad_links_of(out).collect())
    # bad-link URLs are normalised: '%20' becomes a space
    assert bad == sorted(roll_url(i).replace("%20", " ") for i in (2, 3, 4))
    assert H.roll_rows_of(out).select("page_id").distinct().collect()[0].page_id == 1


def test_rows_bind_trailing_cells_by_header_and_encode_presence(spark):
    w1 = worker("ZX-07-001-001-001/1", "Asha Devī", ["P", "A", "P"], P.trail(credit="10/06/2016", sign="x"))
    w2 = worker("ZX-07-001-001-002/1", " Ravi ", ["", "P", " P "])
    html = P.roll(["1", "2", "३"], [w1, w2])
    out = H.roll_outcome(H.parsed_pages(page_df(spark, [(1, roll_url(4242), html, T0)]), "roll"))
    rows = sorted(H.roll_rows_of(out).collect(), key=lambda r: r.present)
    assert [r.present for r in rows] == ["1;;3", ";2;3"]
    a = rows[0]
    # the anchor text lands in job_card_number and the text two nodes before it in worker_name
    assert (a.job_card_number, a.worker_name) == ("Asha Devi", "ZX-07-001-001-001/1")
    assert (a.ac_credited_date, a.signature, a.days_worked, a.status) == ("10/06/2016", "x", "5", "Credited")
    assert (a.panchayat_name, a.msr_no, a.work_code, a.work_name) == ("Ram pur", "4242", "0700000001/WC/1",
                                                                       "Pond desilting")
    assert H.issues_of(out).count() == 0
    assert list(H.roll_rows_of(out).select(*S.ROLL_COLUMNS).columns) == S.ROLL_COLUMNS


def test_day_headers_accept_unicode_digits(spark):
    t = tabled(spark, [(1, roll_url(1), P.roll(["1", " 2 ", "३", "+4", "1_0"], []), T0)])
    days = [(r.pos, r.label) for r in R.roll_day_headers(t).orderBy("pos").collect()]
    assert days == [(1, "1"), (2, " 2 "), (3, "३"), (4, "+4"), (5, "1_0")]


def test_presence_without_day_columns_is_empty(spark):
    t = tabled(spark, [(1, roll_url(1), P.roll([], [worker("ZX-1", "Asha", [])]), T0)])
    assert [(r.row_pos, r.present) for r in R.roll_presence(t).collect()] == [(1, "")]


def test_valid_page_without_table_gives_one_placeholder_row(spark):
    out = H.roll_outcome(H.parsed_pages(page_df(spark, [(5, roll_url(5), P.roll([], [], table=False), T0)]), "roll"))
    rows = H.roll_rows_of(out).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert all(r[f] == "" for f in S.ROLL_WORKER_FIELDS)
    assert (r["panchayat_name"], r["msr_no"], r["work_start_date"]) == ("Ram pur", "4242", "01/05/2016")


def test_header_drift_renamed_and_extra(spark):
    hdrs = R.LEADING_HEADERS + ["1", "2"] + R.TRAILING_HEADERS
    renamed = list(hdrs)
    renamed[6] = "Days"  # first trailing header renamed
    extra = hdrs + ["Remarks"]
    w = worker("ZX-1", "Asha", ["P", "P"])
    t = tabled(spark, [(1, roll_url(1), P.roll(["1", "2"], [w], headers=renamed), T0),
                       (2, roll_url(2), P.roll(["1", "2"], [w], headers=extra), T0),
                       (3, roll_url(3), P.roll(["1", "2"], [w]), T0)])
    got = sorted((r.page_id, r.kind, r.pos, r.expected, r.actual) for r in R.roll_header_drift(t).collect())
    assert got == [
        (1, "header", 7, R.TRAILING_HEADERS[0], "Days"),
        (2, "count", None, str(len(hdrs)), str(len(extra))),
        (2, "extra", len(extra), None, "Remarks"),
    ]


def test_rows_with_other_than_13_trailing_cells_are_flagged(spark):
    short = worker("ZX-2", "Ravi", ["P"], P.trail()[:12])
    t = tabled(spark, [(1, roll_url(1), P.roll(["1"], [worker("ZX-1", "Asha", ["P"]), short]), T0)])
    got = [(r.page_id, r.row_pos, r.trailing) for r in R.roll_row_arity(t.where("valid")).collect()]
    assert got == [(1, 2, 12)]


def test_copies_of_a_fetch_parse_once_and_latest_fetch_wins(spark):
    old = P.roll(["1"], [worker("ZX-1", "Old", ["P"])])
    new = P.roll(["1"], [worker("ZX-1", "New", ["A"])])
    rows = [(1, roll_url(1), old, T0), (1, roll_url(1), old, T0), (2, roll_url(1), new, T0 + dt.timedelta(days=1))]
    out = H.extracted(page_df(spark, rows), "roll", H.roll_outcome)
    got = [(r.page_id, r.job_card_number, r.present) for r in H.roll_rows_of(out).collect()]
    assert got == [(2, "New", "")]
    every = H.roll_outcome(H.parsed_pages(page_df(spark, rows), "roll"))
    assert sorted(r.page_id for r in H.roll_rows_of(every).collect()) == [1, 2]


def test_quality_summary_counts_drift_and_row_widths(spark):
    hdrs = R.LEADING_HEADERS + ["1"] + R.TRAILING_HEADERS
    renamed = list(hdrs)
    renamed[5] = "Days"
    ok = worker("ZX-1", "Asha", ["P"])
    short = worker("ZX-2", "Ravi", ["P"], P.trail()[:12])
    t = tabled(spark, [(1, roll_url(1), P.roll(["1"], [ok, short, short]), T0),
                       (2, roll_url(2), P.roll(["1"], [ok], headers=renamed), T0),
                       (3, roll_url(3), P.roll(["1"], [short], bad=True), T0),
                       (4, roll_url(4), P.roll(["1"], [ok]), T0)])
    got = sorted(tuple(r) for r in R.roll_quality_summary(t).collect())
    assert got == [("header", 1, 1), ("trailing", 1, 2)]


def test_quality_summary_agrees_with_the_detailed_issues(spark, data_root):
    import os

    from rollbook.plans import jobs

    folder = os.path.join(data_root, "odd")
    summary = {r.kind: r.n_issues for r in jobs.roll_quality_summary(spark, folder).collect()}
    drift = jobs.roll_header_drift(spark, folder).groupBy("kind").count().collect()
    assert {k: v for k, v in summary.items() if k != "trailing"} == {r.kind: r["count"] for r in drift}
    assert summary.get("trailing", 0) == jobs.roll_row_arity_issues(spark, folder).count()


def test_rows_of_clean_cells_are_told_apart_and_all_rows_read_alike(spark):
    """Only a row without blanks at the ends of a text and without other letters is taken as it is."""
    # texts made up for this test
    clean = [["P", "", "a b", "x|y"], [], [""]]
    other = [[" P"], ["P", "A "], ["P\n"], [" P", "A"], ["A", "René"], ["a |b"], ["राम ", " x"]]
    rows = spark.createDataFrame([(i, texts) for i, texts in enumerate(clean + other)], "i int, texts array<string>")
    nodes = F.transform("texts", lambda t, k: F.struct(
        k.alias("ix"), (k + 1).alias("end"), F.lit("#text").alias("tag"), t.alias("text")))
    read = rows.select("i", "texts", nodes.alias("nodes")).select(
        "i", R.is_clean_row(F.col("texts")).alias("clean"), R.row_texts(F.col("nodes")).alias("read"),
        F.transform("texts", py_strip).alias("stripped"), F.transform("texts", clean_text).alias("cleaned")).orderBy("i").collect()
    assert [r.clean for r in read] == [True] * len(clean) + [False] * len(other)
    assert all((r.read.stripped, r.read.cleaned) == (r.stripped, r.cleaned) for r in read)


def test_a_council_code_ends_where_its_name_stands_again(spark):
    urls = ["u?code=7&x=1", "u?code=7code=8&x=1", "u?code=code=7", "u?code=", "u?x=1", None]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(url_param_split("u", "code").alias("c")).collect()
    assert [r.c for r in got] == ["7", "7", "", "", None, None]
