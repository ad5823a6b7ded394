"""Fetch-log triage: per URL, succeeded, retry, or given up.

A fetch attempt fails when the server answers with a retryable status or the
request dies on a network error (no status, an error kind as reason).  A URL
is retried until it has failed more than ``RETRY_TIMES`` times; a request
marked ``dont_retry`` is given up at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frontier import anti_join

# retries per page before giving up
RETRY_TIMES = 20
# HTTP statuses that are retried
RETRY_HTTP_CODES = [500, 502, 503, 504, 408]


def attempt_failed() -> Column:
    status, reason = F.col("status"), F.col("reason")
    return status.isin(RETRY_HTTP_CODES) | (status.isNull() & reason.isNotNull())


def url_attempts(attempts: DataFrame, distinct: Callable[[Column], Column] = F.count_distinct) -> DataFrame:
    """One row per URL: attempts, failures, last_reason, ok and exempt.

    Counting distinct attempt numbers makes twice-logged rows count once and
    out-of-order arrival irrelevant.  ``last_reason`` is the reason of the
    highest failed attempt; an attempt logged twice with different reasons
    gives the later-logged one (then the greater text), so reruns agree.  One aggregate keyed on the URL; a URL
    has a bounded number of attempts, so no key can skew.  ``distinct`` counts different values.
    """
    failed = attempt_failed()
    return attempts.groupBy("url").agg(
        distinct(F.col("attempt")).alias("attempts"),
        distinct(F.when(failed, F.col("attempt"))).alias("failures"),
        F.max(F.when(failed, F.struct("attempt", "ts", "reason")))["reason"].alias("last_reason"),
        F.max(F.coalesce(F.col("status") == 200, F.lit(False))).alias("ok"),
        F.max(F.coalesce(F.col("dont_retry"), F.lit(False))).alias("exempt"),
    )


def out_of_retries(retry_times: int = RETRY_TIMES) -> Column:
    """True for a URL of :func:`url_attempts` that is given up unless it succeeded."""
    return F.col("exempt") | (F.col("failures") > retry_times)


def retry_triage(attempts: DataFrame, retry_times: int = RETRY_TIMES) -> DataFrame:
    """One row per URL: attempts, failures, last failure reason, decision."""
    decision = (
        F.when(F.col("ok"), F.lit("ok"))
        .when(out_of_retries(retry_times), F.lit("gave_up"))
        .otherwise(F.lit("retry"))
    )
    return url_attempts(attempts).select("url", "attempts", "failures", "last_reason", decision.alias("decision"))


def new_failures(triage: DataFrame, failed_ledger: DataFrame) -> DataFrame:
    """Given-up URLs not yet in the failed-fetch ledger, as ``(url, reason)`` rows."""
    gave_up = triage.where(F.col("decision") == "gave_up")
    out = anti_join(gave_up, failed_ledger, ["url"])
    return out.select("url", F.coalesce("last_reason", F.lit("")).alias("reason"))
