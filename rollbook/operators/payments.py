"""What the roll ledger says about work and pay: typed payments, a report per work, and an audit of attendance.

The ledger keeps every value as text, and a job card's number in ``worker_name`` with the worker's name in
``job_card_number``.  These functions put that right.  Rows that a repeated scrape wrote again count once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schemas as S
from rollbook.functions.text import py_strip


def roll_date(text: str) -> Column:
    """The existing day that a text names as dd/mm/yyyy, else null."""
    stripped = py_strip(text)
    written = F.when(stripped.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), stripped)
    return F.try_to_timestamp(written, F.lit("dd/MM/yyyy")).cast("date")


def roll_number(text: str) -> Column:
    """A plain number of up to 18 digits with up to two decimals, else null."""
    stripped = py_strip(text)
    return F.when(stripped.rlike(r"^[0-9]{1,18}(\.[0-9]{1,2})?\z"), stripped).try_cast("decimal(20,2)")


def work_payments(rolls: DataFrame) -> DataFrame:
    """One row per worker and roll with real dates, days and amounts; what is no date or number is null.

    Placeholders of rolls without workers are left out.  Runs differ in whether the credit date stands in
    ``ac_credited_date`` or in ``signature``.
    """
    placeholder = reduce(and_, [py_strip(F.coalesce(F.col(field), F.lit(""))) == "" for field in S.ROLL_WORKER_FIELDS])
    return rolls.select(*S.ROLL_COLUMNS).where(~placeholder).distinct().select(
        "panchayat_name", F.col("worker_name").alias("job_card"), F.col("job_card_number").alias("worker"), "msr_no", "work_code",
        roll_date("work_start_date").alias("work_start"), roll_date("work_end_date").alias("work_end"),
        roll_number("days_worked").alias("days_worked"), roll_number("average_daily_wage").alias("daily_wage"),
        roll_number("total_cash_payments").alias("total_cash"), "status",
        F.coalesce(roll_date("ac_credited_date"), roll_date("signature")).alias("credited_on"))


def work_payment_report(payments: DataFrame) -> DataFrame:
    """Per work code (null is a work of its own): rolls, job cards, days, cash, and the median wait for the credit.

    The median is exact: Spark counts each different number of days, of which there are few, before the shuffle.
    """
    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)").alias(name)

    return payments.groupBy("work_code").agg(
        F.count_distinct("msr_no").alias("n_rolls"), F.count_distinct(F.when(F.col("job_card") != "", F.col("job_card"))).alias("n_cards"),
        total("days_worked"), total("total_cash"), F.min("work_start").alias("first_day"), F.max("work_end").alias("last_day"),
        F.count("credited_on").alias("n_credited"), F.median(F.datediff("credited_on", "work_end")).alias("median_wait_days"))


def overbooked_days(households: DataFrame, rolls: DataFrame) -> DataFrame:
    """Days on which a job card has more attendances than persons: job_card, day, attendances, n_persons, n_rolls.

    ``present`` lists the days of a roll on which a worker was present, counted from 1.  Cards that the household
    ledger lacks are left out.
    """
    persons = households.groupBy(F.col("job_card_number").alias("job_card")).agg(F.count_distinct("person_id").alias("n_persons"))
    places = F.transform(F.split("present", ";"), py_strip)
    days = F.array_distinct(F.transform(F.filter(places, lambda p: p.rlike(r"^[0-9]{1,3}\z")), lambda p: p.cast("int")))
    rows = rolls.select(*S.ROLL_COLUMNS).distinct().select(
        F.col("worker_name").alias("job_card"), "msr_no", "work_code", roll_date("work_start_date").alias("start"),
        F.explode(F.filter(days, lambda d: d >= 1)).alias("place")).where("start is not null")
    booked = rows.groupBy("job_card", F.date_add("start", F.col("place") - 1).alias("day")).agg(
        F.count(F.lit(1)).alias("attendances"), F.count_distinct(F.struct("msr_no", "work_code")).alias("n_rolls"))
    return booked.join(persons, "job_card").where("attendances > n_persons").select(
        "job_card", "day", "attendances", "n_persons", "n_rolls")
