"""Streaming twins: bounded runs with restarts end with the same ledgers as the batch jobs."""

import datetime as dt
from collections import Counter

import pages as P
from rollbook import schemas as S
from rollbook.operators.retry import retry_triage

ROOT = "http://registry.example.org/netreg/"
T0 = dt.datetime(2019, 5, 1)


def card_url(card):
    return ROOT + f"state_html/jcr.aspx?reg_no={card}&panchayat_code=0700000002&fin_year=2016-2017"


def roll_url(msr):
    return ROOT + f"citizen_html/musternew.aspx?panchayat_name=Ram%20pur&msrno={msr}&workcode=0700000001/WC/1"


def worker(card, name, marks):
    return {"card": card, "name": name, "caste": "SC", "village": "Gaon", "marks": marks, "trail": P.trail()}


def page_rows():
    persons = [("1", "Asha", "F", "30", "Bank"), ("2", "Ravi", "M", "31", "")]
    rows = [(i, card_url(f"ZX-{i}"), P.card(f"ZX-{i}", persons if i % 2 else []), T0) for i in range(1, 7)]
    rows += [(10 + i, roll_url(i), P.roll(["1", "2"], [worker("ZX-1", "Asha", ["P", ""])], bad=(i == 3)), T0)
             for i in range(1, 5)]
    # a copy of fetch 1 logged twice and a refetch of card ZX-2 under a new fetch id
    rows += [rows[0], (20, card_url("ZX-2"), P.card("ZX-2", persons), T0 + dt.timedelta(days=1))]
    return rows


def pages_df(spark, rows):
    return spark.createDataFrame(rows, S.PAGES_SCHEMA)


def land(spark, rows, inbox):
    pages_df(spark, rows).coalesce(1).write.mode("append").parquet(inbox)


def bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def test_copies_combine_within_each_partition(spark):
    from rollbook.operators.pages import drop_copies_within_partitions

    rows = [(1, "u", "a", T0)] * 5 + [(2, "v", "b", T0), (1, "u", "a", T0)]
    one = drop_copies_within_partitions(pages_df(spark, rows).coalesce(1))
    assert sorted(r.page_id for r in one.collect()) == [1, 2]
    # each partition keeps its own first copy; the later dedupe drops the rest
    two = drop_copies_within_partitions(pages_df(spark, rows).repartition(2, "url"))
    assert sorted(r.page_id for r in two.collect()) == [1, 2]
    spread = drop_copies_within_partitions(pages_df(spark, rows[:5]).repartition(3))
    assert 1 <= spread.count() <= 3
