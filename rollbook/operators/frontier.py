"""Frontier algebra: what is pending, what is done, coverage and progress.

Restarting a phase is an anti-join of a frontier (links found so far)
against a ledger (rows written so far).  The ledger side is reduced to its
keys first; Spark's anti/semi joins never fan out, so no dedupe is needed on
that side, and AQE may turn a join into a broadcast once the real size of the
key side is known (its size is measured at run time, never assumed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import format_pct
from rollbook.functions.urls import url_param, url_param_split


def key_columns(keys: list[str], null_safe: bool) -> list[Column]:
    """Join-key columns for ``keys``; null-safe keys become (value or '', is-null) pairs.

    As plain columns, a null-safe match is an ordinary equi-join, so the
    distinct on the ledger side and the join hash-partition on the same
    columns and share one shuffle.
    """
    if not null_safe:
        return [F.col(k).alias(f"_k_{k}") for k in keys]
    out = []
    for k in keys:
        out += [F.coalesce(F.col(k), F.lit("")).alias(f"_k_{k}"), F.isnull(k).alias(f"_n_{k}")]
    return out


def key_names(keys: list[str], null_safe: bool) -> list[str]:
    return [n for k in keys for n in ([f"_k_{k}", f"_n_{k}"] if null_safe else [f"_k_{k}"])]


def key_set(ledger: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Distinct join keys of a ledger.

    The distinct is a partial aggregate: every map task reduces its rows to
    distinct keys before the shuffle, so a hot key (one work holding a tenth
    of the roll ledger, a card with many person rows) reaches the join as one
    row instead of all of its ledger rows.  Without ``null_safe`` a null key
    never matches and is dropped here.
    """
    ks = ledger.select(*key_columns(keys, null_safe))
    if not null_safe:
        for k in keys:
            ks = ks.where(F.col(f"_k_{k}").isNotNull())
    return ks.distinct()


def _keyed(left: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    return left.select("*", *key_columns(keys, null_safe))


def anti_join(left: DataFrame, ledger: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``left`` whose keys are not among the ledger's (repeats of ``left`` kept)."""
    names = key_names(keys, null_safe)
    out = _keyed(left, keys, null_safe).join(key_set(ledger, keys, null_safe), names, "left_anti")
    return out.select(*left.columns)


def semi_join(left: DataFrame, ledger: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``left`` whose keys are among the ledger's (repeats of ``left`` kept)."""
    names = key_names(keys, null_safe)
    out = _keyed(left, keys, null_safe).join(key_set(ledger, keys, null_safe), names, "left_semi")
    return out.select(*left.columns)


def flag_join(left: DataFrame, ledger: DataFrame, keys: list[str], null_safe: bool = False,
              flag: str = "hit") -> DataFrame:
    """``left`` with a boolean ``flag``: true when its keys are in the ledger, else null.

    A left outer join against the distinct key set never fans ``left`` out.
    """
    names = key_names(keys, null_safe)
    ks = key_set(ledger, keys, null_safe).withColumn(flag, F.lit(True))
    return _keyed(left, keys, null_safe).join(ks, names, "left").select(*left.columns, flag)


def pending_cards(frontier: DataFrame, households: DataFrame) -> DataFrame:
    """Frontier rows whose card number is not in the household ledger.

    Repeated frontier rows stay repeated; a null card number never matches,
    so it is always pending.  Exact text comparison.
    """
    done = households.select(F.col("job_card_number").alias("job_card"))
    return anti_join(frontier, done, ["job_card"])


def scraped_cards(frontier: DataFrame, households: DataFrame) -> DataFrame:
    """Frontier rows whose card is already in the ledger (complement of pending)."""
    done = households.select(F.col("job_card_number").alias("job_card"))
    return semi_join(frontier, done, ["job_card"])


ROLL_KEYS = ["msr_no", "work_code"]


def pending_rolls(links: DataFrame, rolls: DataFrame) -> DataFrame:
    """Roll links whose (msr_no, work_code) pair has no ledger row; null equals null.

    The null-safe match is an equi-join on (value or '', is-null) key pairs,
    hash or sort-merge, never a nested loop.
    """
    return anti_join(links, rolls, ROLL_KEYS, null_safe=True)


def scraped_rolls(links: DataFrame, rolls: DataFrame) -> DataFrame:
    return semi_join(links, rolls, ROLL_KEYS, null_safe=True)


def frontier_codes(frontier: DataFrame) -> DataFrame:
    """Frontier rows with the council code split out of the URL (no decoding)."""
    return frontier.withColumn("panchayat_code", url_param_split("url", "panchayat_code"))


def council_card_counts(frontier: DataFrame) -> DataFrame:
    """Distinct non-null card numbers per non-null council code of the frontier.

    ``count_distinct`` is planned as a partial aggregate on (code, card) and
    then on code, so one hot council is combined map-side, not in one task.
    """
    coded = frontier_codes(frontier).where(F.col("panchayat_code").isNotNull())
    return coded.groupBy("panchayat_code").agg(F.count_distinct("job_card").alias("n_cards"))


def council_coverage(councils: DataFrame, frontier: DataFrame) -> DataFrame:
    """Every council row with its distinct card count, 0 when it has none.

    A left join keeps repeated council rows; the counts side has one row per
    code, so it cannot fan the councils out.
    """
    counts = council_card_counts(frontier)
    return councils.join(counts, "panchayat_code", "left").select(
        *councils.columns, F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards")
    )


def coverage_gaps(councils: DataFrame, frontier: DataFrame) -> DataFrame:
    """Councils in scope that the frontier lists no card for."""
    cov = council_coverage(councils, frontier)
    return cov.where(F.col("n_cards") == 0).select(*councils.columns)


def _progress(total: Column, pending: Column, done_msg: str, todo_msg: str) -> list[Column]:
    scraped = total - pending
    pct = F.when(total > 0, F.lit(100.0) * scraped / total)
    complete = pending == 0
    message = F.when(complete, F.format_string(done_msg, total)).otherwise(
        F.format_string(todo_msg, scraped, total, format_pct(pct))
    )
    return [
        total.cast("long").alias("total"), scraped.cast("long").alias("scraped"),
        pending.cast("long").alias("pending"), pct.cast("double").alias("pct"),
        complete.alias("complete"), message.alias("message"),
    ]


CARD_DONE = "All %d of the job cards have been scraped"
CARD_TODO = "%d of %d job cards have been scraped (%s%%)"
ROLL_DONE = "All %d of the encountered muster roll urls have been scraped"
ROLL_TODO = "%d of %d encountered muster roll urls have been scraped (%s%%)"


def card_progress(frontier: DataFrame, households: DataFrame) -> DataFrame:
    """One row: frontier rows in total, scraped, pending, percent and message.

    One pass over the frontier: a left join to the distinct ledger card
    numbers flags each row, and one aggregate counts both.
    """
    done = households.select(F.col("job_card_number").alias("job_card"))
    flagged = flag_join(frontier.select("job_card"), done, ["job_card"])
    agg = flagged.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("hit").isNull()).alias("p"))
    return agg.select(*_progress(F.col("t"), F.col("p"), CARD_DONE, CARD_TODO))


def roll_progress(links: DataFrame, rolls: DataFrame) -> DataFrame:
    """One row for phase two, on null-safe (msr_no, work_code) pairs."""
    flagged = flag_join(links.select(*ROLL_KEYS), rolls, ROLL_KEYS, null_safe=True)
    agg = flagged.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("hit").isNull()).alias("p"))
    return agg.select(*_progress(F.col("t"), F.col("p"), ROLL_DONE, ROLL_TODO))


def progress_of_pending(links: DataFrame, pending: DataFrame, done_msg: str, todo_msg: str) -> DataFrame:
    """One progress row from all links and those still pending, where the ledger itself need not be read."""
    marked = links.select(F.lit(False).alias("p")).unionByName(pending.select(F.lit(True).alias("p")))
    agg = marked.agg(F.count_if(~F.col("p")).alias("t"), F.count_if("p").alias("p"))
    return agg.select(*_progress(F.col("t"), F.col("p"), done_msg, todo_msg))


COUNCIL_DONE = "List of job card urls was populated for all panchayats"
COUNCIL_TODO = (
    "WARNING: list of job card urls doesn't contain all the study panchayats. "
    "%d of %d panchayats have no job card urls; rerun phase one for them"
)


def council_progress(councils: DataFrame, frontier: DataFrame) -> DataFrame:
    """One row: council rows, councils without cards, and the coverage message."""
    cov = council_coverage(councils, frontier)
    agg = cov.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("n_cards") == 0).alias("p"))
    t, p = F.col("t"), F.col("p")
    scraped = t - p
    return agg.select(
        t.cast("long").alias("total"), scraped.cast("long").alias("scraped"), p.cast("long").alias("pending"),
        F.when(t > 0, F.lit(100.0) * scraped / t).cast("double").alias("pct"),
        (p == 0).alias("complete"),
        F.when(p == 0, F.lit(COUNCIL_DONE)).otherwise(F.format_string(COUNCIL_TODO, p, t)).alias("message"),
    )


def council_pct_text(frontier: DataFrame, households: DataFrame) -> DataFrame:
    """Per council code: frontier rows, rows already scraped, and the percent as printed."""
    done = households.select(F.col("job_card_number").alias("job_card"))
    coded = frontier_codes(frontier).where(F.col("panchayat_code").isNotNull())
    flagged = flag_join(coded, done, ["job_card"])
    agg = flagged.groupBy("panchayat_code").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("hit")).alias("scraped")
    )
    return agg.select(
        "panchayat_code", "total", "scraped",
        format_pct(F.lit(100.0) * F.col("scraped") / F.col("total")).alias("pct_text"),
    )


def distinct_roll_pairs(rolls: DataFrame) -> DataFrame:
    """Distinct (msr_no, work_code) pairs of the roll ledger; null work_code is a value."""
    return rolls.select(*ROLL_KEYS).distinct()


def first_wins(df: DataFrame, keys: list[str], order: list[str] | None = None, count_as: str | None = None) -> DataFrame:
    """One whole row per key (nulls a value of their own), the first by ``order``.

    ``min_by`` over a struct is a partial aggregate: a hot key is reduced in
    every map task before the shuffle, so it never gathers into one task.
    Without ``order`` any one whole row of the key is kept.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*others)
    pick = F.min_by(row, F.struct(*order)) if order else F.min(row)
    aggs = [pick.alias("r")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"r.{c}").alias(c) for c in others]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def roll_link_provenance(links: DataFrame) -> DataFrame:
    """Per (msr_no, work_code, job_card): one card page URL that led to it and the link count."""
    return links.groupBy("msr_no", "work_code", "job_card").agg(
        F.min("url").alias("url"), F.count(F.lit(1)).alias("n_links")
    )


def distinct_with_copies(df: DataFrame, count_as: str = "n_copies") -> DataFrame:
    """Distinct whole rows with the number of input rows equal to each (nulls equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as))


def council_roll_progress(links: DataFrame, rolls: DataFrame) -> DataFrame:
    """Phase-two progress per council named in the roll URL (``panchayat_name``, decoded).

    Per council: encountered roll-link rows, rows whose (msr_no, work_code)
    pair the roll ledger holds (null equals null), pending rows and the
    percent as the report prints it.  Links whose URL names no council form a
    group of their own (null).  The aggregate is partial, so a council with a
    large share of the links is combined map-side.
    """
    named = links.select(url_param("muster_url", "panchayat_name").alias("panchayat_name"), *ROLL_KEYS)
    flagged = flag_join(named, rolls, ROLL_KEYS, null_safe=True)
    agg = flagged.groupBy("panchayat_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("hit")).alias("scraped"))
    return agg.select(
        "panchayat_name", "total", "scraped", (F.col("total") - F.col("scraped")).alias("pending"),
        format_pct(F.lit(100.0) * F.col("scraped") / F.col("total")).alias("pct_text"),
    )
