"""Ledger and page readers."""

from rollbook.sources.ledgers import (
    drop_repeated_headers,
    path_exists,
    path_size,
    read_attempts,
    read_bad_roll_links,
    read_card_frontier,
    read_council_list,
    read_failed_fetches,
    read_household_ledger,
    read_ledger,
    read_or_empty,
    read_pages,
    read_roll_ledger,
    read_roll_links,
)
