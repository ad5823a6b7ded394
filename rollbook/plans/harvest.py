"""Extraction jobs: fetched pages in, ledger rows, quarantine and issues out.

Each job reads the fetched pages of one kind, keeps the latest fetch per URL
(so refetches and twice-logged copies are processed once), parses the pages once, and computes one compact row per page holding
everything its sinks need.  That compact result is staged to the run folder
(a lineage cut on the shared file system) and every sink reads from it, so
the Python parse runs once per page even when a job feeds three sinks.

Staging also keeps each page's extraction expressions evaluated once.
Without it the optimizer inlines them into the sinks' filters and row
generators: household rows straight from the card outcome plan about
eighteen times the lambda functions of the outcome itself, and run two to
four times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import schemas as S
from rollbook.functions.urls import normalize_url, resolve_url, url_param
from rollbook.operators import cards as C
from rollbook.operators import rolls as R
from rollbook.operators.frontier import ROLL_KEYS, anti_join, first_wins, pending_cards, pending_rolls, semi_join
from rollbook.operators.pages import gather_copies, latest_fetch, pages_of_kind
from rollbook.operators.sinks import append_run, sink_name, stage, whole_run
from rollbook.operators.tree import parse_page_tree
from rollbook.plans.worklists import latest_of
from rollbook.sources.ledgers import (
    read_card_frontier, read_household_ledger, read_pages, read_roll_ledger, read_roll_links)

PAGE_COLUMNS = ["page_id", "url", "fetched_at", "html"]


def as_pages(spark: SparkSession, pages: DataFrame | str) -> DataFrame:
    return read_pages(spark, pages) if isinstance(pages, str) else pages


def parsed_pages(pages: DataFrame, kind: str, copies: Sequence[str] = ("page_id",)) -> DataFrame:
    """Pages of one kind parsed into nodes, once for rows equal in ``copies``."""
    found = pages_of_kind(pages.select(*PAGE_COLUMNS), kind)
    return parse_page_tree(gather_copies(found, copies), once_per=copies)


def extracted(pages: DataFrame, kind: str, extract: Callable[[DataFrame], DataFrame], latest: bool = True) -> DataFrame:
    """``extract`` of the parsed pages of one kind: of each URL's latest fetch, or of every fetch.

    ``extract`` gives one compact row per page, with page_id, url and fetched_at.  The latest
    fetch is picked among those rows, so a refetched page is parsed again but its HTML is not sorted.
    """
    if not latest:
        return extract(parsed_pages(pages, kind))
    return latest_fetch(extract(parsed_pages(pages, kind, copies=("url", "fetched_at", "page_id"))))


def parse(pages: DataFrame) -> DataFrame:
    """Parse pages as they are (the caller has already chosen which fetches)."""
    return parse_page_tree(pages.select(*PAGE_COLUMNS))


def parse_latest(pages: DataFrame, urls: DataFrame, compared: Callable[[str], Column] = normalize_url) -> DataFrame:
    """The latest fetch of every listed URL, parsed once each; no other page reaches the parser.

    The pages are dealt out by their id, as for any parse, and meet the chosen ids there
    in a hash join, so their HTML is exchanged once and not sorted.
    """
    chosen = latest_of(pages, urls, compared).hint("shuffle_hash")
    dealt = gather_copies(pages.select(*PAGE_COLUMNS))
    return parse_page_tree(dealt.join(chosen, "page_id", "left_semi"), once_per=["page_id"])


# --------------------------------------------------------------------------
# phase 1a: directory pages -> card frontier

def directory_outcome(pages: DataFrame, latest: bool = True) -> DataFrame:
    """Per directory page: council code, quarantine reason (null when readable) and listed card rows."""
    return extracted(pages, "directory", directory_outcome_of, latest)


def directory_outcome_of(parsed_directories: DataFrame) -> DataFrame:
    return parsed_directories.select(
        "page_id", "url", "fetched_at",
        url_param(normalize_url("url"), "panchayat_code").alias("panchayat_code"),
        C.directory_page_issue().alias("reason"), C.directory_card_array().alias("cards"),
    )


def frontier_from_outcome(outcome: DataFrame) -> DataFrame:
    cards = outcome.where(F.col("reason").isNull()).select("page_id", "panchayat_code", F.inline("cards"))
    st = C.card_state(F.col("color"))
    jc, pc = F.col("job_card"), F.col("panchayat_code")
    return cards.where(st.isNotNull()).select(
        "page_id", "pos", "panchayat_code", "job_card", st.alias("card_state"),
        C.card_url(jc, pc, C.card_digest(jc, pc)).alias("url"),
    )


def quarantined(outcome: DataFrame) -> DataFrame:
    """Directory or card pages that cannot be read, with the reason."""
    return outcome.where(F.col("reason").isNotNull()).select("page_id", "url", "reason")


def build_card_frontier(
    spark: SparkSession, pages: DataFrame | str, frontier_dir: str, quarantine_dir: str, run_dir: str,
) -> DataFrame:
    """Append one frontier link per listed active or inactive card; quarantine unreadable pages.

    Returns the appended rows with council code and card state.
    """
    outcome = stage(spark, directory_outcome(as_pages(spark, pages)), f"{run_dir}/directory_outcome")
    rows = stage(spark, frontier_from_outcome(outcome), f"{run_dir}/frontier_rows")
    with whole_run(spark, frontier_dir, quarantine_dir) as rid:
        append_run(spark, rows.select(*S.FRONTIER_COLUMNS), frontier_dir, rid)
        append_run(spark, quarantined(outcome), quarantine_dir, rid)
    return rows.select("panchayat_code", "job_card", "card_state", "url")


# --------------------------------------------------------------------------
# phase 1b: card pages -> household ledger

def card_outcome(parsed_cards: DataFrame, *more: Column) -> DataFrame:
    """Per card page: quarantine reason (null when readable), household rows, and ``more`` taken from its nodes."""
    # the code has a column of its own, so that it is not taken from the URL again for every person
    code = url_param(normalize_url("url"), "panchayat_code").alias("_code")
    hh = C.household_fields(parsed_cards, clean=C.clean_text).select("*", code)
    fields = {f: F.col(f) for f in S.HOUSEHOLD_FIELDS if f not in ("panchayat_code", "village_name")}
    fields["panchayat_code"] = F.col("_code")
    fields["village_name"] = F.lit("")
    rows = F.transform(C.persons_or_nobody(clean=C.clean_text), lambda p: F.struct(
        *[fields[f].alias(f) for f in S.HOUSEHOLD_FIELDS], *[p[f].alias(f) for f in S.PERSON_FIELDS]))
    return hh.select("page_id", "url", "fetched_at", C.card_page_issue().alias("reason"), rows.alias("rows"), *more)


def household_rows_of(outcome: DataFrame) -> DataFrame:
    return outcome.where(F.col("reason").isNull()).select("page_id", "fetched_at", F.inline("rows"))


def extract_households(
    spark: SparkSession, pages: DataFrame | str, ledger_dir: str, quarantine_dir: str, run_dir: str,
    latest: bool = True,
) -> DataFrame:
    """Household-by-person rows of card pages, appended to the household ledger."""
    outcome = stage(spark, extracted(as_pages(spark, pages), "card", card_outcome, latest), f"{run_dir}/card_outcome")
    rows = household_rows_of(outcome)
    with whole_run(spark, quarantine_dir, ledger_dir) as rid:
        append_run(spark, quarantined(outcome), quarantine_dir, rid)
        return append_run(spark, rows.select(*S.HOUSEHOLD_COLUMNS), ledger_dir, rid)


def append_new_households(
    spark: SparkSession, pages: DataFrame | str, ledger_paths: list[str], ledger_dir: str, run_dir: str,
) -> DataFrame:
    """Append household rows only for cards the ledger (base and appended runs) does not hold.

    A rerun on the same pages finds every card in the ledger and appends nothing.
    """
    outcome = stage(spark, extracted(as_pages(spark, pages), "card", card_outcome), f"{run_dir}/card_outcome")
    rows = household_rows_of(outcome).select(*S.HOUSEHOLD_COLUMNS)
    held = read_household_ledger(spark, ledger_paths + [ledger_dir])
    new = anti_join(rows, held, ["job_card_number"])
    return append_run(spark, new, ledger_dir)


# --------------------------------------------------------------------------
# phase 1c: work spells -> roll links

def spells_of_page() -> Column:
    """Work spells (pos, msr_no, link) of a parsed card page."""
    none = F.array().cast("array<struct<pos:int,msr_no:string,link:string>>")
    return F.coalesce(C.spell_links(), none).alias("spells")


def page_spells(parsed_cards: DataFrame) -> DataFrame:
    """Per card page: its work spells."""
    return parsed_cards.select("page_id", "url", "fetched_at", spells_of_page())


def spell_rows(spells: DataFrame) -> DataFrame:
    """(card page_id, fetched_at, card url, reg_no, pos, msr_no, link) of every work spell."""
    u = normalize_url("url")
    return spells.select(
        "page_id", "fetched_at", u.alias("card_url"), url_param(u, "reg_no").alias("job_card"), F.inline("spells"))


def target_anchors(pages: DataFrame) -> DataFrame:
    """Latest fetch of each spell target page as (url, anchors) - compact, nodes dropped."""
    return extracted(pages, "spell_target", C.page_anchors).select(F.col("url").alias("target_url"), "anchors")


def spell_lookup(spells: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each spell to its target page on the link URL and take the first anchor with its roll number.

    An equi-join on the URL, then an in-row filter over that page's anchors:
    the ``contains`` test never becomes a join condition.
    """
    j = spells.join(targets, spells["link"] == targets["target_url"], "inner")
    a = C.first_anchor_containing(F.col("anchors"), F.col("msr_no"))
    return j.select(*[spells[c] for c in spells.columns], "target_url", a["href"].alias("href")).where(
        F.col("href").isNotNull())


def roll_links_found(pages: DataFrame) -> DataFrame:
    """Every roll link reached from card pages, before first-wins dedupe."""
    return links_of(spell_lookup(spell_rows(extracted(pages, "card", page_spells)), target_anchors(pages)))


def links_of(hits: DataFrame) -> DataFrame:
    """Roll links from work spells and the anchors found for them."""
    muster = resolve_url(F.col("target_url"), F.col("href"))
    return hits.select(
        "job_card", F.col("card_url").alias("url"), "msr_no", muster.alias("muster_url"),
        url_param(muster, "workcode").alias("work_code"), "fetched_at", "page_id", "pos",
    )


def new_roll_links(found: DataFrame, held: DataFrame) -> DataFrame:
    """First-wins: pairs not already held, each once, the first in card fetch order."""
    fresh = anti_join(found, held, ROLL_KEYS, null_safe=True)
    return first_wins(fresh, ROLL_KEYS, order=["fetched_at", "page_id", "pos"])


def extract_roll_links(
    spark: SparkSession, pages: DataFrame | str, links_paths: list[str], links_dir: str, run_dir: str,
) -> DataFrame:
    """Append roll links for (msr_no, work_code) pairs not yet in the roll-link ledger."""
    p = as_pages(spark, pages)
    found = stage(spark, roll_links_found(p), f"{run_dir}/roll_links_found")
    held = read_roll_links(spark, links_paths + [links_dir])
    return append_run(spark, new_roll_links(found, held).select(*S.ROLL_LINK_COLUMNS), links_dir)


# --------------------------------------------------------------------------
# one run of phase one: pending cards -> households and roll links

def run_card_phase(
    spark: SparkSession, pages: DataFrame, frontier: DataFrame, households: DataFrame, links: DataFrame,
    ledger_dir: str, links_dir: str, quarantine_dir: str, run_dir: str, between_ledgers: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Read the pages of pending cards; append their household rows and new roll links.

    ``households`` and ``links`` are those ledgers so far.  Each page is parsed once for both.
    A roll link is credited to the page that added it.  Returns per page read: page_id, url,
    outcome (``scraped`` or ``quarantined``), household_rows added, links_found and links_added.

    ``between_ledgers`` is called when one ledger is written and the other is not.  An error
    there, as anywhere before the end, breaks the run off: nothing of it is ever seen, and
    the next run finds the same cards pending.
    """
    wanted = pending_cards(frontier, households).select("url")
    outcome = stage(spark, card_outcome(parse_latest(pages_of_kind(pages, "card"), wanted), spells_of_page()),
                    f"{run_dir}/card_outcome")
    readable = outcome.where(F.col("reason").isNull())
    rows = stage(spark, anti_join(household_rows_of(outcome), households, ["job_card_number"]), f"{run_dir}/new_households")
    spells = spell_rows(readable.select("page_id", "url", "fetched_at", "spells"))
    targets = parse_latest(pages_of_kind(pages, "spell_target"), spells.select(F.col("link").alias("url")), F.col)
    anchors = C.page_anchors(targets).select(F.col("url").alias("target_url"), "anchors")
    found = stage(spark, links_of(spell_lookup(spells, anchors)), f"{run_dir}/roll_links_found")
    added = stage(spark, new_roll_links(found, links), f"{run_dir}/new_roll_links")
    with whole_run(spark, ledger_dir, links_dir, quarantine_dir) as rid:
        append_run(spark, quarantined(outcome), quarantine_dir, rid)
        append_run(spark, rows.select(*S.HOUSEHOLD_COLUMNS), ledger_dir, rid)
        between_ledgers()
        append_run(spark, added.select(*S.ROLL_LINK_COLUMNS), links_dir, rid)
    report = outcome.select("page_id", "url", F.when(F.col("reason").isNull(), "scraped").otherwise("quarantined").alias("outcome"))
    for name, counted in (("household_rows", rows), ("links_found", found), ("links_added", added)):
        report = report.join(counted.groupBy("page_id").agg(F.count(F.lit(1)).alias(name)), "page_id", "left")
    return report.fillna(0, ["household_rows", "links_found", "links_added"])


# --------------------------------------------------------------------------
# phase 2: roll pages -> roll ledger, bad links, quality issues

def roll_outcome(parsed_rolls: DataFrame) -> DataFrame:
    """Per roll page: validity, ledger rows and header-drift issues."""
    t = R.with_roll_table(R.with_validity(parsed_rolls))
    return t.select(
        "page_id", "url", "fetched_at", "valid", "has_table",
        F.when(F.col("valid"), R.roll_row_array()).alias("rows"),
        F.when(F.col("valid") & F.col("has_table"), R.header_issues(F.col("headers"), F.col("days"))).alias("issues"),
    )


def roll_rows_of(outcome: DataFrame) -> DataFrame:
    return outcome.where("valid").select("page_id", "fetched_at", F.inline("rows"))


def bad_links_of(outcome: DataFrame) -> DataFrame:
    return outcome.where(~F.col("valid")).select("page_id", normalize_url("url").alias("url"))


def issues_of(outcome: DataFrame) -> DataFrame:
    return outcome.where(F.col("issues").isNotNull()).select("page_id", "url", F.inline("issues"))


def extract_roll_rows(
    spark: SparkSession, pages: DataFrame | str, ledger_dir: str, bad_links_dir: str, issues_dir: str,
    run_dir: str, latest: bool = True,
) -> DataFrame:
    """Roll-ledger rows of valid roll pages; bad page URLs and header drift to their sinks."""
    outcome = stage(spark, extracted(as_pages(spark, pages), "roll", roll_outcome, latest), f"{run_dir}/roll_outcome")
    with whole_run(spark, ledger_dir, bad_links_dir, issues_dir) as rid:
        append_run(spark, bad_links_of(outcome).select("url"), bad_links_dir, rid)
        append_run(spark, issues_of(outcome), issues_dir, rid)
        return append_run(spark, roll_rows_of(outcome).select(*S.ROLL_COLUMNS), ledger_dir, rid)


def append_new_rolls(
    spark: SparkSession, pages: DataFrame | str, ledger_paths: list[str], ledger_dir: str, run_dir: str,
) -> DataFrame:
    """Append roll rows only for (msr_no, work_code) pairs the ledger does not hold (null equals null)."""
    outcome = stage(spark, extracted(as_pages(spark, pages), "roll", roll_outcome), f"{run_dir}/roll_outcome")
    rows = roll_rows_of(outcome).select(*S.ROLL_COLUMNS)
    held = read_roll_ledger(spark, ledger_paths + [ledger_dir])
    return append_run(spark, anti_join(rows, held, ROLL_KEYS, null_safe=True), ledger_dir)


def run_roll_phase(
    spark: SparkSession, pages: DataFrame, links: DataFrame, held: DataFrame,
    ledger_dir: str, bad_links_dir: str, issues_dir: str, run_dir: str,
) -> DataFrame:
    """One run of phase two: only pages of pending rolls are parsed, and their new rows appended.

    ``held`` is the roll ledger so far.  Invalid pages go to the bad-link ledger, header drift to the issues.
    """
    wanted = pending_rolls(links, held).select(F.col("muster_url").alias("url"))
    outcome = stage(spark, roll_outcome(parse_latest(pages, wanted)), f"{run_dir}/roll_outcome")
    rows = anti_join(roll_rows_of(outcome).select(*S.ROLL_COLUMNS), held, ROLL_KEYS, null_safe=True)
    with whole_run(spark, ledger_dir, bad_links_dir, issues_dir) as rid:
        append_run(spark, bad_links_of(outcome).select("url"), bad_links_dir, rid)
        append_run(spark, issues_of(outcome), issues_dir, rid)
        return append_run(spark, rows, ledger_dir, rid)


def refresh_roll_ledger(spark: SparkSession, pages: DataFrame, held: DataFrame, ledger_dir: str, run_dir: str) -> DataFrame:
    """The roll ledger with the rolls of stored pages read anew, written whole to ``ledger_dir``.

    For use after a correction of the extraction.  The new rows of a roll (msr_no and
    work_code, null equal to null) replace its old ones, unless the new ones are only a
    placeholder and the old ones name workers.  Other rolls keep their rows, rows repeated in
    full once.  ``source`` says where a row is from: ``page`` or ``ledger``.
    """
    outcome = stage(spark, extracted(pages, "roll", roll_outcome), f"{run_dir}/roll_outcome")
    new, old = roll_rows_of(outcome).select(*S.ROLL_COLUMNS), held.select(*S.ROLL_COLUMNS).distinct()
    has_worker = ~reduce(and_, [F.coalesce(F.col(field), F.lit("")) == "" for field in S.ROLL_WORKER_FIELDS])
    emptied = anti_join(new.select(*ROLL_KEYS), new.where(has_worker), ROLL_KEYS, null_safe=True)
    better_before = semi_join(emptied, old.where(has_worker), ROLL_KEYS, null_safe=True)
    used = anti_join(new, better_before, ROLL_KEYS, null_safe=True)
    kept = anti_join(old, used, ROLL_KEYS, null_safe=True)
    refreshed = used.withColumn("source", F.lit("page")).unionByName(kept.withColumn("source", F.lit("ledger")))
    return append_run(spark, refreshed, ledger_dir)


def start_card_run(
    spark: SparkSession, pages: DataFrame, frontier_paths: list[str], frontier_dir: str, households: DataFrame, run_dir: str,
) -> DataFrame:
    """Work list (job_card, url) of phase one: all cards of a frontier built now, or those still pending.

    A frontier with rows in ``frontier_paths`` or ``frontier_dir`` is left as it is; without one the directory
    pages are read and the frontier is written to ``frontier_dir``.
    """
    frontier = read_card_frontier(spark, [*frontier_paths, frontier_dir])
    if frontier.isEmpty():
        return build_card_frontier(spark, pages, frontier_dir, f"{run_dir}/quarantine", run_dir).select("job_card", "url")
    return pending_cards(frontier, households).select("job_card", "url")


def recheck_bad_links(
    spark: SparkSession, bad_links: DataFrame, rechecks: DataFrame, ledger_dir: str, run_dir: str,
) -> DataFrame:
    """Quarantined URLs whose latest fetch is valid: url, page_id, fetched_at.

    The bad-link ledger without them is written to ``ledger_dir``.
    """
    flagged = R.with_validity(parse_latest(rechecks, bad_links))
    released = stage(spark, flagged.where("valid").select(normalize_url("url").alias("url"), "page_id", "fetched_at"),
                     f"{run_dir}/released")
    kept = anti_join(bad_links.select("url", normalize_url("url").alias("norm")),
                     released.select(F.col("url").alias("norm")), ["norm"])
    append_run(spark, kept.select("url"), ledger_dir)
    return released


# --------------------------------------------------------------------------
# every page kind at once

def all_items(
    spark: SparkSession, pages: DataFrame, run_dir: str, latest: bool = False,
    save: tuple[str, ...] | None = None, deduped: bool = False,
) -> dict[str, DataFrame]:
    """Items of fetched pages by item type, one parse per page kind.

    With ``deduped``, ``pages`` holds each fetch once already and is parsed where it is.

    Only item types whose sink is in ``save`` (every type when None) are
    built, so pages whose items are not kept are never parsed.  Each
    page-kind outcome in use is staged in ``run_dir``: the parse runs once
    per kind even for a streaming micro-batch feeding several sinks, and the
    item frames read compact rows, so the optimizer never inlines the
    extraction expressions into their filters and row generators.
    """
    def keep(type_name: str) -> bool:
        return save is None or sink_name(type_name) in save

    def outcome(kind: str, extract: Callable[[DataFrame], DataFrame]) -> DataFrame:
        found = extract(parse(pages_of_kind(pages, kind))) if deduped else extracted(pages, kind, extract, latest)
        return stage(spark, found, f"{run_dir}/{kind}_outcome")

    items: dict[str, DataFrame] = {}
    if keep("JobcardItem"):
        cards = outcome("card", card_outcome)
        items["JobcardItem"] = household_rows_of(cards).select(*S.HOUSEHOLD_COLUMNS)
    if keep("MusterItem") or keep("BadMusterLinkItem"):
        rolls = outcome("roll", roll_outcome)
        if keep("MusterItem"):
            items["MusterItem"] = roll_rows_of(rolls).select(*S.ROLL_COLUMNS)
        if keep("BadMusterLinkItem"):
            items["BadMusterLinkItem"] = bad_links_of(rolls).select("url")
    if keep("JobCardUrlItem"):
        dirs = outcome("directory", directory_outcome_of)
        items["JobCardUrlItem"] = frontier_from_outcome(dirs).select(*S.FRONTIER_COLUMNS)
    return items
