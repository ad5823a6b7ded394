"""Work lists for the next run of each phase."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.text import py_strip
from rollbook.functions.urls import normalize_url
from rollbook.operators.frontier import anti_join, flag_join, pending_cards, pending_rolls
from rollbook.operators.pages import KIND_MARK
from rollbook.operators.retry import attempt_failed, retry_triage


def cards_to_refetch(frontier: DataFrame, households: DataFrame, attempts: DataFrame) -> DataFrame:
    """Distinct normalised URLs of pending cards, minus given-up and already-succeeded URLs.

    The fetch-log sides are reduced to distinct URLs before they are joined, so
    a URL logged many times reaches the join once per map task.
    """
    pend = pending_cards(frontier, households).select(normalize_url("url").alias("url")).where(F.col("url").isNotNull())
    triage = retry_triage(attempts.withColumn("url", normalize_url("url")))
    gave_up = triage.where(F.col("decision") == "gave_up").select("url")
    succeeded = attempts.where(F.col("status") == 200).select(normalize_url("url").alias("url"))
    return anti_join(anti_join(pend, gave_up, ["url"]), succeeded, ["url"]).distinct()


def rolls_to_refetch(links: DataFrame, rolls: DataFrame, bad_links: DataFrame, failed: DataFrame) -> DataFrame:
    """Distinct roll URLs still pending that are neither quarantined as bad nor given up."""
    pend = pending_rolls(links, rolls).where(F.col("muster_url").isNotNull())
    pend = pend.select("muster_url", normalize_url("muster_url").alias("norm"))
    blocked = bad_links.select(normalize_url("url").alias("norm")).unionByName(
        failed.select(normalize_url("url").alias("norm")))
    return anti_join(pend, blocked, ["norm"]).select("muster_url").distinct()


def latest_of(pages: DataFrame, urls: DataFrame, compared: Callable[[str], Column] = normalize_url) -> DataFrame:
    """``page_id`` of the latest fetch of every listed URL; URLs are the same if ``compared`` gives the same for both.

    Reads ids, URLs and times only.
    """
    wanted = urls.select(compared("url").alias("same")).distinct()
    return (
        pages.select("page_id", "fetched_at", compared("url").alias("same")).join(wanted, "same", "left_semi")
        .groupBy("same").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
        .select("page_id")
    )


def backlog_reasons(
    frontier: DataFrame, households: DataFrame, links: DataFrame, rolls: DataFrame,
    bad_links: DataFrame, failed: DataFrame, attempts: DataFrame, pages: DataFrame,
) -> DataFrame:
    """Per phase and pending URL: how many work-list rows have it and the first reason that holds it back."""
    cards = pending_cards(frontier, households).select(F.lit("cards").alias("phase"), normalize_url("url").alias("url"))
    pending = cards.unionByName(pending_rolls(links, rolls).select(
        F.lit("rolls").alias("phase"), normalize_url("muster_url").alias("url")))
    out = pending.groupBy("phase", "url").agg(F.count(F.lit(1)).alias("n_links"))
    gave_up = retry_triage(attempts).where(F.col("decision") == "gave_up").select("url")
    causes = [
        ("bad_page", bad_links), ("fetched", pages), ("gave_up", failed.select("url").unionByName(gave_up)),
        ("lost", attempts.where("status = 200")), ("failing", attempts),
    ]
    reason = F.lit("untried")
    for name, ledger in causes:
        out = flag_join(out, ledger.select(normalize_url("url").alias("url")), ["url"], flag=name)
    for name, _ in reversed(causes):
        reason = F.when(F.col(name), F.lit(name)).otherwise(reason)
    return out.select("phase", "url", reason.alias("reason"), "n_links")


# the registry's local time is ahead of UTC by this many seconds
LOCAL_TIME = 19_800


def harvest_history(attempts: DataFrame) -> DataFrame:
    """Per phase and local day: attempts, failed ones, URLs first fetched that day, and URLs fetched so far.

    Log rows repeated in full count once.  URLs that belong to neither phase are left out.
    """
    phase = F.when(F.col("url").contains(KIND_MARK["card"]), "cards").when(F.col("url").contains(KIND_MARK["roll"]), "rolls")
    day = F.date_from_unix_date(F.floor((F.unix_seconds("ts") + LOCAL_TIME) / 86_400).cast("int"))
    log = attempts.distinct().select(phase.alias("phase"), "url", "status", "reason", day.alias("day")).where("phase is not null")
    days = log.groupBy("phase", "day").agg(F.count(F.lit(1)).alias("attempts"), F.count_if(attempt_failed()).alias("failed"))
    first = log.where("status = 200").groupBy("phase", "url").agg(F.min("day").alias("day"))
    fetched = first.groupBy("phase", "day").agg(F.count(F.lit(1)).alias("fetched"))
    so_far = Window.partitionBy("phase").orderBy("day")  # a row per day
    return days.join(fetched, ["phase", "day"], "left").fillna(0, ["fetched"]).withColumn(
        "fetched_so_far", F.sum("fetched").over(so_far))


def _amount(text: str) -> Column:
    """A plain number with up to two decimals; any other text counts as nothing."""
    stripped = py_strip(text)
    return F.when(stripped.rlike(r"^[0-9]+(\.[0-9]{1,2})?\z"), stripped.try_cast("decimal(38,2)"))


def household_work_record(households: DataFrame, rolls: DataFrame) -> DataFrame:
    """Per job card of the household ledger: persons, rolls, days worked and cash paid.

    The roll ledger keeps the card number in ``worker_name``.  Rows that a
    repeated scrape wrote again count once.
    """
    cards = households.groupBy("job_card_number").agg(F.count_distinct("person_id").alias("n_persons"))
    work = rolls.distinct().groupBy(F.col("worker_name").alias("job_card_number")).agg(
        F.count_distinct(F.struct("msr_no", "work_code")).alias("n_rolls"),
        F.sum(_amount("days_worked")).alias("days_worked"), F.sum(_amount("total_cash_payments")).alias("total_cash"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return cards.join(work, "job_card_number", "left").select(
        "job_card_number", "n_persons", F.coalesce("n_rolls", F.lit(0).cast("long")).alias("n_rolls"),
        *[F.coalesce(F.col(c).cast("decimal(38,2)"), zero).alias(c) for c in ("days_worked", "total_cash")])
