"""Reference SQL for the relational jobs, one ``.sql`` file per result.

Each file states in plain SQL (DuckDB dialect, ledgers as views named after
them) what a job of ``rollbook.plans.jobs`` returns, so tests can check the
Spark plan against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# job name -> file stem of the SQL stating its result
JOB_SQL = {
    "read_card_frontier": "card_frontier_rows",
    "read_roll_links": "roll_link_rows",
    "read_council_list": "councils_in_scope",
    "read_household_ledger": "household_rows_without_headers",
    "read_roll_ledger": "roll_rows_without_headers",
    "drop_repeated_headers": "household_keys_without_headers",
    "household_ledger_distinct": "household_distinct_rows",
    "pending_cards": "pending_card_links",
    "scraped_cards": "scraped_card_links",
    "pending_rolls": "pending_roll_links",
    "council_card_counts": "cards_per_council",
    "council_coverage": "council_card_coverage",
    "coverage_gaps": "councils_without_cards",
    "card_progress": "card_scrape_progress",
    "roll_progress": "roll_scrape_progress",
    "progress_report": "harvest_progress_report",
    "format_percent": "council_scrape_percent",
    "distinct_roll_pairs": "distinct_ledger_roll_pairs",
    "roll_link_provenance": "roll_link_sources",
    "retry_triage": "fetch_retry_decisions",
    "failure_ledger": "new_failed_fetches",
    "cards_to_refetch": "card_urls_to_refetch",
    "rolls_to_refetch": "roll_urls_to_refetch",
    "url_param_split": "frontier_council_codes",
    "normalize_url": "normalised_frontier_urls",
    "build_card_url": "card_page_urls",
    "strip_text": "stripped_council_names",
    "latest_page_per_url": "latest_fetch_per_url",
    "page_tag_counts": "start_tags_per_page",
    "council_roll_progress": "roll_progress_per_council",
    "roll_ledger_distinct": "roll_distinct_rows",
    "url_param_first": "first_url_parameter_values",
    "first_wins_roll_links": "first_written_roll_links",
    "household_work_record": "work_per_household",
    "read_or_empty": "quarantine_and_failure_rows",
    "harvest_history": "fetches_per_day",
    "work_payments": "payments_per_worker",
    "work_payment_report": "payments_per_work",
    "overbooked_days": "overbooked_card_days",
    "pending_work": "links_still_to_fetch",
    "indexed_progress_report": "harvest_progress_report",
}


def reference_sql(stem: str) -> str:
    return (SQL_DIR / f"{stem}.sql").read_text()
