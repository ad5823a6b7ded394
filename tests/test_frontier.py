"""Frontier algebra, progress summaries and fetch-log triage on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook import schemas as S
from rollbook.operators import frontier as FR
from rollbook.operators.retry import new_failures, retry_triage
from rollbook.plans.report import progress_report
from rollbook.sources.ledgers import drop_repeated_headers

FRONT = "job_card string, url string"
U = "http://registry.example.org/netreg/state_html/jcr.aspx?reg_no={}&panchayat_code={}"


def frontier(spark, rows):
    return spark.createDataFrame(rows, FRONT)


def households(spark, cards):
    rows = [tuple(c if n == "job_card_number" else None for n in S.HOUSEHOLD_COLUMNS) for c in cards]
    return spark.createDataFrame(rows, S.HOUSEHOLD_SCHEMA)


def links(spark, pairs):
    return spark.createDataFrame([(f"c{i}", f"u{i}", m, f"m{i}", w) for i, (m, w) in enumerate(pairs)],
                                 S.ROLL_LINK_SCHEMA)


def rolls(spark, pairs):
    base = spark.createDataFrame(pairs, "msr_no string, work_code string")
    return base.select(*[F.col(n) if n in ("msr_no", "work_code") else F.lit("").alias(n) for n in S.ROLL_COLUMNS])


def test_pending_and_scraped_partition_the_frontier(spark):
    f = frontier(spark, [("A/1", U.format("A/1", "07")), ("A/1", U.format("A/1", "07")), ("a/1", "x"),
                         (None, "y"), ("B/2 ", "z"), ("C/3", "w")])
    h = drop_repeated_headers(households(spark, ["A/1", "A/1", "B/2", "job_card_number", "C/3"]), "job_card_number")
    pend = sorted((r.job_card or "", r.url) for r in FR.pending_cards(f, h).collect())
    done = sorted((r.job_card or "", r.url) for r in FR.scraped_cards(f, h).collect())
    # case and white space matter, a null card is always pending, repeats stay repeated
    assert pend == [("", "y"), ("B/2 ", "z"), ("a/1", "x")]
    assert done == [("A/1", U.format("A/1", "07"))] * 2 + [("C/3", "w")]
    assert len(pend) + len(done) == f.count()


def test_pending_rolls_null_equals_null(spark):
    lk = links(spark, [("1", "W"), ("1", None), ("2", None), ("2", "W"), ("1", "W")])
    rl = rolls(spark, [("1", "W"), ("1", "W"), ("2", None), ("work_code", "work_code")])
    rl = drop_repeated_headers(rl, "work_code")
    pend = sorted((r.msr_no, r.work_code) for r in FR.pending_rolls(lk, rl).collect())
    assert pend == [("1", None), ("2", "W")]
    assert FR.scraped_rolls(lk, rl).count() == 3


def test_null_safe_join_plans_as_equi_join(spark):
    lk = links(spark, [("1", "W")])
    rl = rolls(spark, [("1", None)])
    plan = FR.pending_rolls(lk, rl)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_council_coverage_keeps_repeats_and_counts_zero(spark):
    councils = spark.createDataFrame([("D", "B", "P1", "0701"), ("D", "B", "P1", "0701"), ("D", "B", "P2", "0702"),
                                      ("D", "B", "P3", "701")], S.COUNCIL_SCHEMA)
    f = frontier(spark, [("A/1", U.format("A/1", "0701")), ("A/2", U.format("A/2", "0701")),
                         ("A/2", U.format("A/2", "0701")), (None, U.format("x", "0701")), ("B/1", "no code")])
    cov = sorted((r.panchayat_code, r.n_cards) for r in FR.council_coverage(councils, f).collect())
    assert cov == [("0701", 2), ("0701", 2), ("0702", 0), ("701", 0)]
    gaps = sorted(r.panchayat_code for r in FR.coverage_gaps(councils, f).collect())
    assert gaps == ["0702", "701"]


def test_progress_messages_and_percent(spark):
    f = frontier(spark, [("A", "u")] * 3 + [("B", "v")] * 5)
    h = households(spark, ["B"])
    r = FR.card_progress(f, h).collect()[0]
    assert (r.total, r.scraped, r.pending, r.complete) == (8, 5, 3, False)
    assert r.message == "5 of 8 job cards have been scraped (62.5%)"
    empty = FR.card_progress(frontier(spark, []), h).collect()[0]
    assert (empty.total, empty.pct, empty.complete) == (0, None, True)
    assert empty.message == "All 0 of the job cards have been scraped"
    rp = FR.roll_progress(links(spark, [("1", None), ("1", None)]), rolls(spark, [("1", None)])).collect()[0]
    assert rp.message == "All 2 of the encountered muster roll urls have been scraped"


def test_progress_report_blocks_in_order(spark):
    councils = spark.createDataFrame([("D", "B", "P1", "0701"), ("D", "B", "P2", "0702")], S.COUNCIL_SCHEMA)
    f = frontier(spark, [("A/1", U.format("A/1", "0701"))])
    out = progress_report(councils, f, households(spark, []), links(spark, []), rolls(spark, [])).collect()
    assert [(r.seq, r.stage) for r in out] == [(1, "councils"), (2, "cards"), (3, "rolls")]
    assert out[0].message.startswith("WARNING: list of job card urls doesn't contain all the study panchayats")
    assert (out[0].total, out[0].pending, out[1].pending, out[2].total) == (2, 1, 1, 0)


def test_first_wins_keeps_one_whole_row_per_key(spark):
    df = spark.createDataFrame([("1", None, "a", 3), ("1", None, "b", 1), ("1", "W", "c", 2), ("1", "W", "d", 2)],
                               "msr_no string, work_code string, v string, o int")
    out = sorted((r.msr_no, r.work_code or "", r.v, r.n) for r in
                 FR.first_wins(df, FR.ROLL_KEYS, order=["o", "v"], count_as="n").collect())
    assert out == [("1", "", "b", 2), ("1", "W", "c", 2)]


T0 = dt.datetime(2019, 5, 1)


def attempts(spark, rows):
    return spark.createDataFrame([(u, a, s, r, d, T0 + dt.timedelta(minutes=a)) for u, a, s, r, d in rows],
                                 S.ATTEMPTS_SCHEMA)


def test_retry_triage_decisions(spark):
    rows = [("ok", 1, 503, "HTTP 503", None), ("ok", 2, 200, None, None), ("ok", 2, 200, None, None)]
    rows += [("lost", a, None, "TimeoutError" if a < 21 else "DNSLookupError", None) for a in range(1, 22)]
    rows += [("edge", a, 500, "HTTP 500", False) for a in range(1, 21)]
    rows += [("exempt", 1, 404, "HTTP 404", True), ("notfound", 1, 404, "HTTP 404", None)]
    rows += [("dup", 1, 502, "HTTP 502", None), ("dup", 1, 502, "HTTP 502", None)]
    t = {r.url: r for r in retry_triage(attempts(spark, rows)).collect()}
    assert t["ok"].decision == "ok" and t["ok"].attempts == 2 and t["ok"].failures == 1
    assert (t["lost"].decision, t["lost"].failures, t["lost"].last_reason) == ("gave_up", 21, "DNSLookupError")
    assert (t["edge"].decision, t["edge"].failures) == ("retry", 20)
    assert t["exempt"].decision == "gave_up" and t["notfound"].decision == "retry"
    assert t["notfound"].failures == 0 and t["notfound"].last_reason is None
    assert (t["dup"].attempts, t["dup"].failures) == (1, 1)
    held = spark.createDataFrame([("exempt", "HTTP 404")], S.FAILED_FETCH_SCHEMA)
    new = [(r.url, r.reason) for r in new_failures(retry_triage(attempts(spark, rows)), held).collect()]
    assert new == [("lost", "DNSLookupError")]


@pytest.mark.parametrize("keys,null_safe", [(["job_card"], False), (["msr_no", "work_code"], True)])
def test_key_set_is_distinct(spark, keys, null_safe):
    df = spark.createDataFrame([("a", "b", "c")] * 5 + [("a", None, None)] * 3, "job_card string, msr_no string, "
                               "work_code string")
    ks = FR.key_set(df, keys, null_safe)
    assert ks.count() == (1 if not null_safe else 2)
