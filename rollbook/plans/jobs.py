"""Runnable jobs over a harvest folder.

A harvest folder holds one Parquet table per ledger, named after it
(``council_list``, ``card_frontier``, ``household_ledger``, ``roll_links``,
``roll_ledger``, ``bad_roll_links``, ``failed_fetches``) plus the run inputs
``fetched_pages`` and ``fetch_attempts``.  Every job takes ``(spark,
folder)`` and returns a DataFrame; jobs that append to a ledger write into a
fresh run folder below ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import schemas as S
from rollbook.functions.text import clean_text, py_strip
from rollbook.functions.urls import card_url, normalize_url, url_param
from rollbook.functions.urls import url_param_split as split_param
from rollbook.operators import cards as C
from rollbook.operators import frontier as FR
from rollbook.operators import pages as P
from rollbook.operators import payments as PAY
from rollbook.operators import rolls as R
from rollbook.operators.retry import new_failures, retry_triage as triage_op
from rollbook.operators.sinks import SAVED_SINKS, append_run, route_items as route_op, stage
from rollbook.operators.tree import parse_page_tree as parse_tree
from rollbook.plans import harvest as H
from rollbook.plans import worklists as W
from rollbook.plans.report import progress_report as report_op, report_of
from rollbook.session import new_run_dir
from rollbook.sources import ledgers as L
from rollbook.sources.key_index import KeyIndex


def table(folder: str, name: str) -> str:
    """Path of ledger ``name`` in a harvest folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _pages(spark, folder):
    return L.read_pages(spark, table(folder, "fetched_pages"))


def _frontier(spark, folder):
    return L.read_card_frontier(spark, table(folder, "card_frontier"))


def _households(spark, folder):
    return L.read_household_ledger(spark, table(folder, "household_ledger"))


def _links(spark, folder):
    return L.read_roll_links(spark, table(folder, "roll_links"))


def _rolls(spark, folder):
    return L.read_roll_ledger(spark, table(folder, "roll_ledger"))


def _councils(spark, folder):
    return L.read_council_list(spark, table(folder, "council_list"))


# --------------------------------------------------------------------------
# readers

def read_card_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """The card frontier as stored: repeats and null card numbers kept."""
    return _frontier(spark, folder)


def read_roll_links(spark: SparkSession, folder: str) -> DataFrame:
    """The roll-link ledger bound by position to its five columns."""
    return _links(spark, folder)


def read_council_list(spark: SparkSession, folder: str) -> DataFrame:
    """Councils in scope, header line dropped; fails when the list is missing or empty."""
    return _councils(spark, folder)


def read_household_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Household ledger keys and names, read by column name, restart header rows dropped."""
    return _households(spark, folder).select("panchayat_code", "job_card_number", "person_id", "applicant_name")


def read_roll_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Roll ledger keys and presence, read by column name, restart header rows dropped."""
    return _rolls(spark, folder).select("msr_no", "work_code", "panchayat_name", "present")


def read_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and failure ledgers, and an absent third one, as one tagged table."""
    parts = [
        ("bad_roll_links", L.read_or_empty(spark, table(folder, "bad_roll_links"), S.BAD_LINK_SCHEMA)
         .select("url", F.lit(None).cast("string").alias("reason"))),
        ("failed_fetches", L.read_or_empty(spark, table(folder, "failed_fetches"), S.FAILED_FETCH_SCHEMA)),
        ("absent_ledger", L.read_or_empty(spark, table(folder, "absent_ledger"), S.FAILED_FETCH_SCHEMA)),
    ]
    out = None
    for name, df in parts:
        d = df.select(F.lit(name).alias("source"), "url", "reason")
        out = d if out is None else out.unionByName(d)
    return out


def drop_repeated_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Household rows left after dropping header lines written at restarts (nulls kept)."""
    raw = L.read_ledger(spark, table(folder, "household_ledger"), S.HOUSEHOLD_SCHEMA, header=True)
    return L.drop_repeated_headers(raw, "job_card_number").select("panchayat_code", "job_card_number")


def household_ledger_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct household rows with their number of copies (cards scraped more than once)."""
    d = FR.distinct_with_copies(_households(spark, folder))
    return d.select("panchayat_code", "job_card_number", "person_id", "applicant_name", "n_copies")


# --------------------------------------------------------------------------
# frontier algebra and progress

def pending_cards(spark: SparkSession, folder: str, index_dir: str | None = None) -> DataFrame:
    """Phase-one work list: frontier rows whose card the household ledger does not hold.

    With ``index_dir`` they are found by the key index kept there, and only ledger runs new to it are read.
    """
    if index_dir:
        return _card_index(spark, folder, index_dir).pending(_frontier(spark, folder)).select("job_card", "url")
    return FR.pending_cards(_frontier(spark, folder), _households(spark, folder)).select("job_card", "url")


def scraped_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier rows whose card the household ledger already holds."""
    return FR.scraped_cards(_frontier(spark, folder), _households(spark, folder)).select("job_card", "url")


def pending_rolls(spark: SparkSession, folder: str, index_dir: str | None = None) -> DataFrame:
    """Phase-two work list: roll links whose (msr_no, work_code) has no ledger row, null equal to null.

    With ``index_dir`` they are found by the key index kept there, and only ledger runs new to it are read.
    """
    if index_dir:
        return _roll_index(spark, folder, index_dir).pending(_links(spark, folder)).select("msr_no", "muster_url", "work_code")
    return FR.pending_rolls(_links(spark, folder), _rolls(spark, folder)).select("msr_no", "muster_url", "work_code")


def council_card_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct card numbers per council code of the frontier."""
    return FR.council_card_counts(_frontier(spark, folder))


def council_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every council in scope with its distinct frontier cards, 0 when phase one missed it."""
    return FR.council_coverage(_councils(spark, folder), _frontier(spark, folder)).select("panchayat_code", "n_cards")


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Councils in scope without a single frontier card: phase one must be rerun for them."""
    return FR.coverage_gaps(_councils(spark, folder), _frontier(spark, folder))


def card_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One-row phase-one summary: frontier rows, scraped, pending, percent and message."""
    return FR.card_progress(_frontier(spark, folder), _households(spark, folder))


def roll_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One-row phase-two summary: roll links, scraped, pending, percent and message."""
    return FR.roll_progress(_links(spark, folder), _rolls(spark, folder))


def progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three-block progress report (councils, cards, rolls) in fixed order."""
    return report_op(_councils(spark, folder), _frontier(spark, folder), _households(spark, folder),
                     _links(spark, folder), _rolls(spark, folder))


def format_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Per council code: frontier rows, scraped rows and the percent as the report prints it."""
    return FR.council_pct_text(_frontier(spark, folder), _households(spark, folder))


def council_roll_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Roll links per council with how many are scraped, to rerun phase two council by council."""
    return FR.council_roll_progress(_links(spark, folder), _rolls(spark, folder))


def roll_ledger_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole roll-ledger rows with their number of copies (re-scraped rolls repeat rows)."""
    d = FR.distinct_with_copies(_rolls(spark, folder))
    return d.select("msr_no", "work_code", "panchayat_name", "job_card_number", "worker_name", "present", "n_copies")


def first_wins_roll_links(spark: SparkSession, folder: str) -> DataFrame:
    """The roll link written first per (msr_no, work_code), with the number of lines that named the pair."""
    log = L.read_roll_link_log(spark, table(folder, "roll_link_log"))
    return log.groupBy(*FR.ROLL_KEYS).agg(
        F.min_by(F.struct("muster_url", "job_card"), F.struct("written_at", "link_id")).alias("first"),
        F.count_distinct("link_id").alias("n_seen"),
    ).select(*FR.ROLL_KEYS, "first.muster_url", "first.job_card", "n_seen")


def distinct_roll_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (msr_no, work_code) pairs already in the roll ledger."""
    return FR.distinct_roll_pairs(_rolls(spark, folder))


def roll_link_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Per roll and card: one card page URL that led to the roll and the link count."""
    return FR.roll_link_provenance(_links(spark, folder))


def cards_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Next phase-one fetch list: pending card URLs neither given up nor already fetched."""
    attempts = L.read_attempts(spark, table(folder, "fetch_attempts"))
    return W.cards_to_refetch(_frontier(spark, folder), _households(spark, folder), attempts)


def rolls_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Next phase-two fetch list: pending roll URLs neither quarantined nor given up."""
    bad = L.read_bad_roll_links(spark, table(folder, "bad_roll_links"))
    failed = L.read_failed_fetches(spark, table(folder, "failed_fetches"))
    return W.rolls_to_refetch(_links(spark, folder), _rolls(spark, folder), bad, failed)


def backlog_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each pending card or roll URL is still pending."""
    return W.backlog_reasons(
        _frontier(spark, folder), _households(spark, folder), _links(spark, folder), _rolls(spark, folder),
        L.read_bad_roll_links(spark, table(folder, "bad_roll_links")),
        L.read_failed_fetches(spark, table(folder, "failed_fetches")),
        L.read_attempts(spark, table(folder, "fetch_attempts")), _pages(spark, folder))


def household_work_record(spark: SparkSession, folder: str) -> DataFrame:
    """Persons, rolls, days worked and cash payments of every scraped household."""
    return W.household_work_record(_households(spark, folder), _rolls(spark, folder))


def retry_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetched URL: attempts, failures, last failure reason and ok / retry / gave_up."""
    return triage_op(L.read_attempts(spark, table(folder, "fetch_attempts")))


def failure_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Append given-up URLs not yet in the failed-fetch ledger; return the appended rows."""
    out_dir = new_run_dir(spark, "failed_fetches")
    held = L.read_failed_fetches(spark, [table(folder, "failed_fetches"), out_dir])
    new = new_failures(triage_op(L.read_attempts(spark, table(folder, "fetch_attempts"))), held)
    return append_run(spark, new, out_dir)


# --------------------------------------------------------------------------
# scalar functions over ledgers

def url_param_split(spark: SparkSession, folder: str) -> DataFrame:
    """Council code of each frontier URL by plain text splitting, as the coverage check reads it."""
    f = _frontier(spark, folder)
    return f.select("job_card", "url", split_param("url", "panchayat_code").alias("panchayat_code"))


def normalize_url_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier URLs with encoded spaces made spaces and surrounding white space removed."""
    f = _frontier(spark, folder)
    return f.select("url", normalize_url("url").alias("norm_url"))


def build_card_url(spark: SparkSession, folder: str) -> DataFrame:
    """Card page URL for each frontier card with a council code, for the fixed financial year."""
    f = _frontier(spark, folder).withColumn("pc", split_param("url", "panchayat_code"))
    f = f.where(F.col("job_card").isNotNull() & F.col("pc").isNotNull())
    return f.select("job_card", card_url(F.col("job_card"), F.col("pc")).alias("card_url"))


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Council names stripped of surrounding Unicode white space, one row per stored row."""
    c = L.read_ledger(spark, table(folder, "council_list"), S.COUNCIL_SCHEMA, header=False)
    return c.select("panchayat_code", py_strip("panchayat_name").alias("name"))


def ascii_fold_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every text cell of both ledgers: which ledger, the raw text and its ASCII form."""
    def texts_of(ledger: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(ledger).alias("source"), F.explode(F.array(*rows.columns)).alias("text"))

    texts = texts_of("household_ledger", _households(spark, folder)).unionByName(
        texts_of("roll_ledger", _rolls(spark, folder)))
    return texts.select("source", "text", clean_text("text").alias("folded"),
                        F.col("text").rlike(r"[^\x00-\x7F]").alias("had_non_ascii"))


# --------------------------------------------------------------------------
# pages

def latest_page_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetched URL: the latest fetch and how many distinct fetches it had."""
    return P.latest_page_per_url(_pages(spark, folder))


def page_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Start tags per fetch and tag name, counted in the raw HTML (a parse-independent check)."""
    return P.page_tag_counts(_pages(spark, folder))


def url_param_first(spark: SparkSession, folder: str) -> DataFrame:
    """First non-blank decoded value of each harvest URL parameter, per fetch."""
    return P.url_params_long(_pages(spark, folder))


def parse_page_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct fetch parsed: page_id, url, node count and the node array."""
    pages = _pages(spark, folder).select("page_id", "url", "html")
    parsed = parse_tree(P.gather_copies(pages), once_per=["page_id"])
    return parsed.select("page_id", "url", F.size("nodes").alias("n_nodes"), "nodes")



def _parsed(spark, folder, kind):
    return H.parsed_pages(_pages(spark, folder), kind)


def directory_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows of every directory page: position, card number and font colour."""
    return C.directory_cards(_parsed(spark, folder, "directory")).select("page_id", "pos", "job_card", "color")


def card_state_by_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Directory card rows whose colour marks an active or inactive card, with the state."""
    cards = C.directory_cards(_parsed(spark, folder, "directory"))
    return C.card_state_by_colour(cards).select("page_id", "pos", "job_card", "card_state")


def card_household_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Household-level fields of every card page by their fixed row and cell positions."""
    hh = C.household_fields(_parsed(spark, folder, "card"))
    return hh.select("page_id", *[n for _, n in C.HOUSEHOLD_ROW_FIELDS], "family_id", "sc_st_category")


def card_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows of every card page; a household without persons gives one null row."""
    return C.card_persons(_parsed(spark, folder, "card")).select("page_id", "pos", *S.PERSON_FIELDS)


def work_spell_links(spark: SparkSession, folder: str) -> DataFrame:
    """Roll numbers and resolved links of every card page's work-spell table."""
    return C.work_spell_links(_parsed(spark, folder, "card")).select("page_id", "pos", "msr_no", "link")


def spell_link_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per work spell: the first anchor of its fetched target page that holds the roll number."""
    pages = _pages(spark, folder)
    spells = H.spell_rows(H.extracted(pages, "card", H.page_spells, latest=False))
    hits = H.spell_lookup(spells, H.target_anchors(pages))
    return hits.select("page_id", "pos", "msr_no", "href", url_param("href", "workcode").alias("work_code"))


def quarantine_unparsable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Directory and card pages that do not parse, lack the table they are read from, or lack a key parameter."""
    out_dir = new_run_dir(spark, "quarantine")
    pages = _pages(spark, folder)
    cards = H.parsed_pages(pages, "card").select("page_id", "url", C.card_page_issue().alias("reason"))
    bad = H.quarantined(H.directory_outcome(pages, latest=False)).unionByName(H.quarantined(cards))
    return append_run(spark, bad, out_dir)


def quarantine_roll_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll fetch row with its validity; invalid URLs are appended to a bad-link ledger."""
    pages = P.pages_of_kind(_pages(spark, folder).select("page_id", "url", "html"), "roll")
    flags = R.with_validity(parse_tree(P.gather_copies(pages), once_per=["page_id"])).select("page_id", "valid")
    out = pages.select("page_id", "url").join(flags, "page_id", "inner")
    bad_dir = new_run_dir(spark, "bad_roll_links")
    append_run(spark, out.where(~F.col("valid")).select(normalize_url("url").alias("url")).distinct(), bad_dir)
    return out


def roll_page_header(spark: SparkSession, folder: str) -> DataFrame:
    """The six roll-level values of every roll page, from their named spans."""
    return R.roll_page_header(_parsed(spark, folder, "roll")).select("page_id", *S.ROLL_PAGE_FIELDS)


def _tabled(spark, folder):
    return R.with_roll_table(R.with_validity(_parsed(spark, folder, "roll")))


def roll_day_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Day columns of every roll table: header cells whose text is an integer."""
    return R.roll_day_headers(_tabled(spark, folder)).select("page_id", "pos", "label")


def integer_header_test(spark: SparkSession, folder: str) -> DataFrame:
    """Every header cell of every roll table with its integer test."""
    return R.table_th_texts(_parsed(spark, folder, "roll"))


def roll_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Present day positions of every worker row, ';'-joined."""
    return R.roll_presence(_tabled(spark, folder))


def roll_row_arity_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Worker rows of valid roll pages whose trailing cell count is not 13."""
    return R.roll_row_arity(_tabled(spark, folder).where("valid"))


def roll_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Header drift of valid roll pages against the expected headers, one row per issue."""
    return R.roll_header_drift(_tabled(spark, folder))


def roll_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Header drift and worker rows of the wrong width, per issue kind: pages affected and issues."""
    return R.roll_quality_summary(_tabled(spark, folder))


def roll_placeholder_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder ledger rows of valid roll pages that have no worker table."""
    t = _tabled(spark, folder).where(F.col("valid") & ~F.col("has_table"))
    rows = R.roll_rows(t)
    return rows.select("page_id", "panchayat_name", "job_card_number", "msr_no", "work_code")


def page_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches, URLs and valid roll fetches per page kind (valid is null for other kinds)."""
    pages = _pages(spark, folder).select("page_id", "url", "html")
    kinds = pages.select("page_id", "url", P.page_kind("url").alias("kind"))
    rolls = P.pages_of_kind(pages, "roll")
    flags = R.with_validity(parse_tree(P.gather_copies(rolls), once_per=["page_id"])).select("page_id", "valid")
    flagged = kinds.join(flags, "page_id", "left")
    return flagged.groupBy("kind").agg(
        F.count_distinct("page_id").alias("n_pages"), F.count_distinct("url").alias("n_urls"),
        F.when(F.first("kind") == "roll", F.count_distinct(F.when(F.col("valid"), F.col("page_id"))))
        .alias("n_valid"),
    )


# --------------------------------------------------------------------------
# extraction jobs with sinks

def build_card_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Append the cards listed on directory pages to a new frontier run; return the rows."""
    run = new_run_dir(spark, "build_card_frontier")
    return H.build_card_frontier(spark, _pages(spark, folder), f"{run}/card_frontier", f"{run}/quarantine", run)


def start_card_run(spark: SparkSession, folder: str) -> DataFrame:
    """Work lists of two starts of phase one: the first without a frontier, and a restart on the stored one."""
    run = new_run_dir(spark, "start_card_run")
    pages, households = _pages(spark, folder), _households(spark, folder)
    first = H.start_card_run(spark, pages, [], f"{run}/card_frontier", households, run)
    restart = H.start_card_run(
        spark, pages, [table(folder, "card_frontier")], f"{run}/unused_frontier", households, run)
    return first.select(F.lit("first").alias("start"), "job_card", "url").unionByName(
        restart.select(F.lit("restart").alias("start"), "job_card", "url"))


def run_card_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fetched pages of pending cards; append households and roll links; report page by page."""
    run = new_run_dir(spark, "run_card_phase")
    return H.run_card_phase(
        spark, _pages(spark, folder), _frontier(spark, folder), _households(spark, folder), _links(spark, folder),
        f"{run}/household_ledger", f"{run}/roll_links", f"{run}/card_quarantine", run)


class BrokenOff(Exception):
    """Ends the first attempt of :func:`interrupted_card_run`."""


def interrupted_card_run(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery drill: a first card run is broken off between its two ledgers, started again, and then repeated.

    Returns what a reader of each ledger sees after every step: rows and distinct keys.
    """
    run = new_run_dir(spark, "interrupted_card_run")
    paths = {name: f"{run}/{name}" for name in ("household_ledger", "roll_links", "card_quarantine")}
    seen = None

    def ledgers() -> dict[str, DataFrame]:
        return {"household_ledger": L.read_household_ledger(spark, paths["household_ledger"]),
                "roll_links": L.read_roll_links(spark, paths["roll_links"])}

    def break_off() -> None:
        raise BrokenOff

    for moment in ("stopped", "rerun", "repeated"):
        try:
            H.run_card_phase(spark, _pages(spark, folder), _frontier(spark, folder), *ledgers().values(), *paths.values(),
                             f"{run}/{moment}", between_ledgers=break_off if moment == "stopped" else lambda: None)
        except BrokenOff:
            pass
        for (ledger, rows), keys in zip(ledgers().items(), (["job_card_number"], FR.ROLL_KEYS)):
            # a struct of the keys, so that null counts as a value
            counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*keys)).alias("n_keys"))
            line = counts.select(F.lit(moment).alias("moment"), F.lit(ledger).alias("ledger"), "n_rows", "n_keys")
            seen = line if seen is None else seen.unionByName(line)
    return seen


def run_harvest_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape pending cards, then pending rolls; return the progress report as it was before and as it is after."""
    run = new_run_dir(spark, "run_harvest_cycle")
    councils, frontier, pages = _councils(spark, folder), _frontier(spark, folder), _pages(spark, folder)

    def ledgers() -> tuple[DataFrame, DataFrame, DataFrame]:
        """Households, roll links and rolls: what the folder holds and what this cycle has added."""
        return tuple(read(spark, [table(folder, name), f"{run}/{name}"]) for read, name in (
            (L.read_household_ledger, "household_ledger"), (L.read_roll_links, "roll_links"), (L.read_roll_ledger, "roll_ledger")))

    def report(moment: str) -> DataFrame:
        now = report_op(councils, frontier, *ledgers())
        return stage(spark, now.select(F.lit(moment).alias("moment"), "*"), f"{run}/report_{moment}")

    before = report("before")
    households, links, _ = ledgers()
    H.run_card_phase(spark, pages, frontier, households, links, f"{run}/household_ledger", f"{run}/roll_links",
                     f"{run}/card_quarantine", f"{run}/card_phase")
    _, links, rolls = ledgers()
    H.run_roll_phase(spark, pages, links, rolls, f"{run}/roll_ledger", f"{run}/bad_roll_links", f"{run}/quality_issues",
                     f"{run}/roll_phase")
    return before.unionByName(report("after")).orderBy(F.desc("moment"), "seq")


def refresh_roll_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The whole roll ledger with the rolls of stored pages read anew."""
    run = new_run_dir(spark, "refresh_roll_ledger")
    return H.refresh_roll_ledger(spark, _pages(spark, folder), _rolls(spark, folder), f"{run}/roll_ledger", run)


def harvest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, failures and first successful fetches of both phases, day by day."""
    return W.harvest_history(L.read_attempts(spark, table(folder, "fetch_attempts")))


def work_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payment table: one row per worker and roll, with dates, days and amounts as such."""
    return PAY.work_payments(_rolls(spark, folder))


def work_payment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per public work: rolls, households, days, cash, and how long workers waited for it."""
    return PAY.work_payment_report(PAY.work_payments(_rolls(spark, folder)))


def overbooked_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which more workers were present for a job card than the card has persons."""
    return PAY.overbooked_days(_households(spark, folder), _rolls(spark, folder))


def run_roll_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fetched pages of pending rolls and append their worker rows; return them."""
    run = new_run_dir(spark, "run_roll_phase")
    return H.run_roll_phase(spark, _pages(spark, folder), _links(spark, folder), _rolls(spark, folder),
                            f"{run}/roll_ledger", f"{run}/bad_roll_links", f"{run}/quality_issues", run)


def bad_link_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined roll URLs whose latest later fetch is valid, released from a new copy of the ledger."""
    run = new_run_dir(spark, "bad_link_recheck")
    return H.recheck_bad_links(spark, L.read_bad_roll_links(spark, table(folder, "bad_roll_links")),
                               L.read_pages(spark, table(folder, "roll_rechecks")), f"{run}/bad_roll_links", run)


def extract_households(spark: SparkSession, folder: str) -> DataFrame:
    """Append household-by-person rows of card pages to a new ledger run; return the rows."""
    run = new_run_dir(spark, "extract_households")
    return H.extract_households(spark, _pages(spark, folder), f"{run}/household_ledger", f"{run}/quarantine", run)


def append_new_households(spark: SparkSession, folder: str) -> DataFrame:
    """Append household rows only for cards the ledger lacks (a rerun appends nothing)."""
    run = new_run_dir(spark, "append_new_households")
    rows = H.append_new_households(spark, _pages(spark, folder), [table(folder, "household_ledger")],
                                   f"{run}/household_ledger", run)
    return rows.select("panchayat_code", "job_card_number", "person_id", "applicant_name")


def extract_roll_links(spark: SparkSession, folder: str) -> DataFrame:
    """Append roll links for pairs not yet in the roll-link ledger, first wins; return them."""
    run = new_run_dir(spark, "extract_roll_links")
    return H.extract_roll_links(spark, _pages(spark, folder), [table(folder, "roll_links")], f"{run}/roll_links", run)


def extract_roll_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append worker rows of valid roll pages; bad URLs and header drift to their own sinks."""
    run = new_run_dir(spark, "extract_roll_rows")
    return H.extract_roll_rows(spark, _pages(spark, folder), f"{run}/roll_ledger", f"{run}/bad_roll_links",
                               f"{run}/quality_issues", run)


def append_new_rolls(spark: SparkSession, folder: str) -> DataFrame:
    """Append roll rows only for (msr_no, work_code) pairs the ledger lacks."""
    run = new_run_dir(spark, "append_new_rolls")
    rows = H.append_new_rolls(spark, _pages(spark, folder), [table(folder, "roll_ledger")], f"{run}/roll_ledger", run)
    return rows.select("msr_no", "work_code", "panchayat_name", "present")


def route_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write household and roll items to one folder per type; return rows held per folder."""
    run = new_run_dir(spark, "route_items")
    items = H.all_items(spark, _pages(spark, folder), run, save=SAVED_SINKS)
    return route_op(spark, items, f"{run}/sinks")


def _card_index(spark: SparkSession, folder: str, index_dir: str | None, buckets: int | None = None) -> KeyIndex:
    """The key index of the household ledger, with every whole run covered."""
    root = index_dir or new_run_dir(spark, "ledger_keys")
    cards = KeyIndex(spark, f"{root}/cards", ["job_card"], buckets=buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    cards.catch_up(table(folder, "household_ledger"), lambda session, parts: L.read_household_ledger(session, parts).select(
        F.col("job_card_number").alias("job_card")))
    return cards


def _roll_index(spark: SparkSession, folder: str, index_dir: str | None, buckets: int | None = None) -> KeyIndex:
    """The key index of the roll ledger, with every whole run covered."""
    root = index_dir or new_run_dir(spark, "ledger_keys")
    rolls = KeyIndex(spark, f"{root}/rolls", FR.ROLL_KEYS, null_safe=True,
                     buckets=buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    rolls.catch_up(table(folder, "roll_ledger"), L.read_roll_ledger)
    return rolls


def pending_work(spark: SparkSession, folder: str, index_dir: str | None = None, buckets: int | None = None) -> DataFrame:
    """(phase, url) of every card and roll link still to fetch, planned from an index of ledger keys.

    Only ledger runs that the index below ``index_dir`` does not cover yet are read. Without ``index_dir`` a new
    index is made below the checkpoint folder. ``buckets`` is by default the session's number of shuffle partitions.
    """
    cards, rolls = _card_index(spark, folder, index_dir, buckets), _roll_index(spark, folder, index_dir, buckets)
    return cards.pending(_frontier(spark, folder)).select(F.lit("cards").alias("phase"), "url").unionByName(
        rolls.pending(_links(spark, folder)).select(F.lit("rolls").alias("phase"), F.col("muster_url").alias("url")))


def indexed_progress_report(
    spark: SparkSession, folder: str, index_dir: str | None = None, buckets: int | None = None,
) -> DataFrame:
    """The progress report, reading only those ledger runs that the key index does not cover yet (see ``pending_work``)."""
    cards, rolls = _card_index(spark, folder, index_dir, buckets), _roll_index(spark, folder, index_dir, buckets)
    frontier, links = _frontier(spark, folder), _links(spark, folder)
    return report_of(
        FR.council_progress(_councils(spark, folder), frontier),
        FR.progress_of_pending(frontier, cards.pending(frontier), FR.CARD_DONE, FR.CARD_TODO),
        FR.progress_of_pending(links, rolls.pending(links), FR.ROLL_DONE, FR.ROLL_TODO))
