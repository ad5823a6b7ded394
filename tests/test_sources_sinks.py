"""Ledger readers at the CSV edge, empty and missing ledgers, append sinks, routing and rerun idempotence."""

import datetime as dt
import os
from uuid import UUID

import pytest

import pages as P
from rollbook import schemas as S
from rollbook.operators import sinks as K
from rollbook.plans import harvest as H
from rollbook.sources import ledgers as L

ROOT = "http://registry.example.org/netreg/"
T0 = dt.datetime(2019, 5, 1)


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return str(path)


def test_headered_csv_by_name_with_quotes_and_repeated_headers(spark, tmp_path):
    header = ",".join(S.ROLL_COLUMNS)
    row = ['"Ram, ""Pur"""' if c == "panchayat_name" else ("NA" if c == "status" else c[:2]) for c in S.ROLL_COLUMNS]
    row[S.ROLL_COLUMNS.index("work_code")] = "0701/WC/1"
    text = header + "\n" + ",".join(row) + "\n" + header + "\n" + ",".join(row) + "\n"
    df = L.read_roll_ledger(spark, write(tmp_path / "muster.csv", text))
    got = df.select("panchayat_name", "status", "work_code").collect()
    assert [tuple(r) for r in got] == [('Ram, "Pur"', "NA", "0701/WC/1")] * 2


def test_headerless_frontier_keeps_leading_zeros_and_repeats(spark, tmp_path):
    text = "ZX-1/1,http://x/jcr.aspx?panchayat_code=0701\nZX-1/1,http://x/jcr.aspx?panchayat_code=0701\n,http://y\n"
    df = L.read_card_frontier(spark, write(tmp_path / "job_card_urls.csv", text))
    assert [tuple(r) for r in df.collect()] == [("ZX-1/1", "http://x/jcr.aspx?panchayat_code=0701")] * 2 + [
        (None, "http://y")]


def test_missing_and_zero_byte_ledgers_read_empty(spark, tmp_path):
    missing = L.read_or_empty(spark, str(tmp_path / "nothing.csv"), S.BAD_LINK_SCHEMA)
    empty = L.read_or_empty(spark, write(tmp_path / "bad_mr_links.csv", ""), S.BAD_LINK_SCHEMA)
    assert missing.count() == 0 and empty.count() == 0
    assert missing.schema == S.BAD_LINK_SCHEMA and empty.columns == ["url"]
    both = L.read_roll_links(spark, [str(tmp_path / "nothing"), str(tmp_path / "nothing_either")])
    assert both.count() == 0 and both.columns == S.ROLL_LINK_COLUMNS


def test_council_list_header_row_dropped_and_empty_list_fails(spark, tmp_path):
    text = "district_name,block_name,panchayat_name,panchayat_code\nD,B, Rampur ,0700000001\nD,B,X,0700000002\n"
    df = L.read_council_list(spark, write(tmp_path / "gp_list.csv", text))
    assert [(r.panchayat_name, r.panchayat_code) for r in df.collect()] == [(" Rampur ", "0700000001"),
                                                                           ("X", "0700000002")]
    with pytest.raises(FileNotFoundError):
        L.read_council_list(spark, write(tmp_path / "empty.csv", ""))
    with pytest.raises(FileNotFoundError):
        L.read_council_list(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError):
        L.read_council_list(spark, write(tmp_path / "only_header.csv", "district_name,b,p,c\n"))


def test_header_filter_keeps_nulls_and_is_case_sensitive(spark):
    df = spark.createDataFrame([("job_card_number",), (None,), ("JOB_CARD_NUMBER",), ("ZX-1",)], "job_card_number string")
    assert sorted(r[0] or "" for r in L.drop_repeated_headers(df, "job_card_number").collect()) == [
        "", "JOB_CARD_NUMBER", "ZX-1"]


def test_append_run_writes_each_run_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    df = spark.createDataFrame([("u1",), ("u2",)], S.BAD_LINK_SCHEMA)
    K.append_run(spark, df, ledger, "a")
    K.append_run(spark, df, ledger, "a")  # the same run retried rewrites its own folder
    K.append_run(spark, df.limit(1), ledger, "b")
    assert sorted(r.url for r in spark.read.parquet(ledger).collect()) == ["u1", "u1", "u2"]


def card_url(card):
    return ROOT + f"state_html/jcr.aspx?reg_no={card}&panchayat_code=0700000002&fin_year=2016-2017"


def test_append_new_households_is_idempotent(spark, tmp_path):
    persons = [("1", "Asha", "F", "30", "Bank")]
    pages = spark.createDataFrame([
        (1, card_url("ZX-1"), P.card("ZX-1", persons), T0),
        (2, card_url("ZX-2"), P.card("ZX-2", [], nested_tables=1), T0)],
        "page_id long, url string, html string, fetched_at timestamp")
    base = str(tmp_path / "household_ledger")
    held = [tuple("ZX-1" if c == "job_card_number" else "x" for c in S.HOUSEHOLD_COLUMNS)]
    spark.createDataFrame(held, S.HOUSEHOLD_SCHEMA).write.parquet(base)
    out_dir = str(tmp_path / "appended")
    first = H.append_new_households(spark, pages, [base], out_dir, str(tmp_path / "run1"))
    assert [r.job_card_number for r in first.collect()] == ["ZX-2"]
    again = H.append_new_households(spark, pages, [base], out_dir, str(tmp_path / "run2"))
    assert again.count() == 0
    assert spark.read.parquet(out_dir).count() == 1


def test_route_items_saves_only_household_and_roll_items(spark, tmp_path):
    items = {
        "JobcardItem": spark.createDataFrame([("a",), ("b",)], "x string"),
        "MusterItem": spark.createDataFrame([("c",)], "x string"),
        "BadMusterLinkItem": spark.createDataFrame([("d",)], "x string"),
    }
    out = {r.sink: r.n_rows for r in K.route_items(spark, items, str(tmp_path / "sinks")).collect()}
    assert out == {"jobcard": 2, "muster": 1}
    saved = [name for name in os.listdir(tmp_path / "sinks") if not name.startswith("_")]  # beside marks of open runs
    assert sorted(saved) == ["jobcard", "muster"]
    assert K.sink_name("BadMusterLinkItem") == "badmusterlink"


def test_csv_edge_round_trip_keeps_quotes_commas_and_leading_zeros(spark, tmp_path):
    path = str(tmp_path / "job_card_urls")
    rows = [('ZX-07-001-001-001/1', 'http://x/jcr.aspx?reg_no=1&panchayat_code=0700000001'),
            ('ZX "a", b', 'http://x/jcr.aspx?reg_no=2&panchayat_code=0700000002'), (None, 'http://y')]
    df = spark.createDataFrame(rows, S.FRONTIER_SCHEMA)
    K.append_csv(df, path, header=False)
    K.append_csv(df.limit(1), path, header=False)
    back = L.read_card_frontier(spark, path, fmt="csv").collect()
    assert sorted((r.job_card or "", r.url) for r in back) == sorted(
        [(a or "", b) for a, b in rows] + [rows[0]])


def test_split_valid_sends_null_flags_to_bad(spark):
    df = spark.createDataFrame([("a", True), ("b", False), ("c", None)], "url string, valid boolean")
    good, bad = K.split_valid(df)
    assert [r.url for r in good.collect()] == ["a"]
    assert sorted(r.url for r in bad.collect()) == ["b", "c"]


def test_run_id_is_never_a_number(spark, tmp_path, monkeypatch):
    """A reader of run folders would take this id for a number with 67,890,123 zeros."""
    monkeypatch.setattr("uuid.uuid4", lambda: UUID("123e6789-0123-4567-8901-234567890123"))
    K.append_run(spark, spark.range(3), f"{tmp_path}/ledger")
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == 3
    with pytest.raises(ValueError):
        float(K.new_run_id())
