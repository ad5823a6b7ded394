"""Physical plans: one parse per page kind, HTML exchanged once, equi-joins only, scans pruned and filtered."""

import os
import re

import pytest

from rollbook.operators import rolls as R
from rollbook.plans import harvest as H
from rollbook.plans import jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def python_steps(text):
    return text.count("MapInArrow") + text.count("MapInPandas") + text.count("BatchEvalPython") \
        + text.count("ArrowEvalPython")


def parse_steps(text):
    """Python steps that make nodes; the one that drops copies before the exchange makes none."""
    return sum("MapInArrow" in line and "nodes#" in line for line in text.split("\n"))


@pytest.mark.parametrize("outcome,kind", [(H.card_outcome, "card"), (H.roll_outcome, "roll")])
def test_extraction_parses_each_page_once(spark, small, outcome, kind):
    pages = jobs._pages(spark, small)
    p = plan(H.extracted(pages, kind, outcome))
    assert parse_steps(p) == 1 and python_steps(p) == 2


def test_directory_outcome_parses_each_page_once(spark, small):
    p = plan(H.directory_outcome(jobs._pages(spark, small)))
    assert parse_steps(p) == 1 and python_steps(p) == 2


def test_spell_lookup_joins_on_the_url(spark, small):
    pages = jobs._pages(spark, small)
    p = plan(H.spell_lookup(H.spell_rows(H.extracted(pages, "card", H.page_spells)), H.target_anchors(pages)))
    assert "NestedLoop" not in p and "Cartesian" not in p
    assert parse_steps(p) == 2  # card pages and spell target pages, each parsed once


@pytest.mark.parametrize("name", ["pending_cards", "scraped_cards", "pending_rolls", "card_progress", "roll_progress",
                                  "cards_to_refetch", "rolls_to_refetch", "council_coverage", "progress_report"])
def test_relational_jobs_use_equi_joins_and_no_python(spark, small, name):
    p = plan(getattr(jobs, name)(spark, small))
    assert "NestedLoop" not in p and "Cartesian" not in p
    assert python_steps(p) == 0


def test_ledger_scans_read_only_used_columns(spark, small):
    p = jobs.pending_rolls(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msr_no:string,work_code:string>" in p
    assert "Not(EqualNullSafe(work_code,work_code))" in p  # header rows filtered in the scan


def exchanges_and_sorts_of_html(df):
    """Names of the plan's exchanges and sorts whose rows hold the column ``html``."""
    found = []

    def walk(node):
        name = node.nodeName()
        if name in ("Exchange", "Sort", "SortAggregate") and '"html"' in node.schema().json():
            found.append(name)
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan().executedPlan())
    return found


@pytest.mark.parametrize("latest", [True, False])
@pytest.mark.parametrize("outcome,kind", [
    (H.directory_outcome_of, "directory"), (H.card_outcome, "card"), (H.roll_outcome, "roll")])
def test_html_is_exchanged_once_and_never_sorted(spark, small, outcome, kind, latest):
    df = H.extracted(jobs._pages(spark, small), kind, outcome, latest)
    assert exchanges_and_sorts_of_html(df) == ["Exchange"]


def test_wanted_pages_are_exchanged_once_and_never_sorted(spark, small):
    links = jobs._links(spark, small).selectExpr("muster_url as url")
    df = R.with_validity(H.parse_latest(jobs._pages(spark, small), links)).select("page_id", "valid")
    assert exchanges_and_sorts_of_html(df) == ["Exchange"] and parse_steps(plan(df)) == 1


def test_tag_counts_exchange_no_html(spark, small):
    assert exchanges_and_sorts_of_html(jobs.page_tag_counts(spark, small)) == []


def test_parse_runs_in_the_sessions_partitions(spark, small):
    parsed = H.parsed_pages(jobs._pages(spark, small), "roll")
    assert parsed.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def searches_of_whole_pages(df):
    """How often the plan looks through all nodes of a page."""
    return len(re.findall(r"filter\(nodes#\d+", df._jdf.queryExecution().optimizedPlan().toString()))


def test_roll_pages_are_searched_once_for_all_spans(spark, small):
    outcome = H.roll_outcome(H.parsed_pages(jobs._pages(spark, small), "roll"))
    assert searches_of_whole_pages(outcome) <= 5  # tables and span for the validity, worker table, spans, outermost nodes


def test_persons_of_a_card_are_read_once(spark, small):
    outcome = H.card_outcome(H.parsed_pages(jobs._pages(spark, small), "card"))
    text = outcome._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\.parent = ", text)) == 1  # the rows of the table of persons
