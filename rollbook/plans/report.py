"""The harvest progress report: three blocks in fixed order, as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frontier import card_progress, council_progress, roll_progress

REPORT_COLUMNS = ["seq", "stage", "total", "scraped", "pending", "pct", "complete", "message"]


def progress_report(
    councils: DataFrame, frontier: DataFrame, households: DataFrame, links: DataFrame, rolls: DataFrame,
) -> DataFrame:
    """Council coverage (seq 1), card progress (seq 2) and roll progress (seq 3).

    Each block is a one-row aggregate; the union is three rows, ordered by seq.
    """
    return report_of(council_progress(councils, frontier), card_progress(frontier, households), roll_progress(links, rolls))


def report_of(councils: DataFrame, cards: DataFrame, rolls: DataFrame) -> DataFrame:
    """The report's three blocks, each given as its one row of progress, in order."""
    blocks = [(1, "councils", councils), (2, "cards", cards), (3, "rolls", rolls)]
    out = None
    for seq, stage, df in blocks:
        b = df.select(F.lit(seq).cast("int").alias("seq"), F.lit(stage).alias("stage"), *df.columns)
        out = b if out is None else out.unionByName(b)
    return out.select(*REPORT_COLUMNS).orderBy("seq")
