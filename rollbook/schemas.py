"""Ledger schemas.  Every ledger column is text, as the harvest writes it."""

from __future__ import annotations

from pyspark.sql import types as T


def text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


COUNCIL_COLUMNS = ["district_name", "block_name", "panchayat_name", "panchayat_code"]
FRONTIER_COLUMNS = ["job_card", "url"]
HOUSEHOLD_COLUMNS = [
    "panchayat_code", "job_card_number", "head_of_hh_name", "father_husband_name",
    "sc_st_category", "reg_date", "address", "village_name", "panchayat_name",
    "block_name", "district_name", "bpl_status", "family_id", "person_id",
    "applicant_name", "applicant_gender", "applicant_age", "bank_po_name",
]
# household-level part of a household row, and the per-person part
HOUSEHOLD_FIELDS = HOUSEHOLD_COLUMNS[:13]
PERSON_FIELDS = HOUSEHOLD_COLUMNS[13:]
ROLL_LINK_COLUMNS = ["job_card", "url", "msr_no", "muster_url", "work_code"]
ROLL_COLUMNS = [
    "panchayat_name", "job_card_number", "worker_name", "sc_st_category",
    "village_name", "present", "days_worked", "average_daily_wage", "dues",
    "travel_food_expenses", "tool_payments", "total_cash_payments",
    "bank_po_name", "po_code_branch_name", "po_address_branch_code",
    "wagelist_no", "status", "signature", "ac_credited_date", "msr_no",
    "work_start_date", "work_end_date", "work_approval_date", "work_code",
    "work_name",
]
# the 18 worker-level fields of a roll row (between the council and the roll values)
ROLL_WORKER_FIELDS = ROLL_COLUMNS[1:19]
ROLL_PAGE_FIELDS = ROLL_COLUMNS[19:]
BAD_LINK_COLUMNS = ["url"]
FAILED_FETCH_COLUMNS = ["url", "reason"]

COUNCIL_SCHEMA = text_schema(COUNCIL_COLUMNS)
FRONTIER_SCHEMA = text_schema(FRONTIER_COLUMNS)
HOUSEHOLD_SCHEMA = text_schema(HOUSEHOLD_COLUMNS)
ROLL_LINK_SCHEMA = text_schema(ROLL_LINK_COLUMNS)
ROLL_SCHEMA = text_schema(ROLL_COLUMNS)
BAD_LINK_SCHEMA = text_schema(BAD_LINK_COLUMNS)
FAILED_FETCH_SCHEMA = text_schema(FAILED_FETCH_COLUMNS)

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("html", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

ROLL_LINK_LOG_SCHEMA = T.StructType([
    T.StructField("link_id", T.LongType(), True),
    T.StructField("written_at", T.TimestampType(), True),
    *[T.StructField(name, T.StringType(), True) for name in ("job_card", "url", "msr_no", "muster_url", "work_code")],
])

ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("attempt", T.LongType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("dont_retry", T.BooleanType(), True),
    T.StructField("ts", T.TimestampType(), True),
])

# ledgers written with a header line (repeated at every restart) versus headerless ones
HEADERED = {"household_ledger", "roll_ledger"}

LEDGER_SCHEMAS = {
    "council_list": COUNCIL_SCHEMA,
    "card_frontier": FRONTIER_SCHEMA,
    "household_ledger": HOUSEHOLD_SCHEMA,
    "roll_links": ROLL_LINK_SCHEMA,
    "roll_ledger": ROLL_SCHEMA,
    "bad_roll_links": BAD_LINK_SCHEMA,
    "failed_fetches": FAILED_FETCH_SCHEMA,
}
