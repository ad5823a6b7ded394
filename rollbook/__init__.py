"""rollbook: restartable page-harvest ledgers on Spark.

The harvest of a public employment registry writes append-only ledgers:
a council list, a card frontier, household rows, roll links, roll rows and
fetch logs.  This package turns fetched pages into ledger rows, works out what
is still pending by anti-joins against what has been written, keeps first-wins
ledgers across restarts, routes bad pages to quarantine and reports progress.

Sub-packages:

* ``sources``   - ledger readers (CSV or Parquet, by name, header rows dropped)
* ``functions`` - column expressions: text, URL, array and page-tree lookups
* ``operators`` - DataFrame -> DataFrame steps (page tree, cards, rolls, joins)
* ``plans``     - whole jobs: extraction with sinks, work lists, the report
* ``streaming`` - Structured Streaming twins of the batch jobs
"""

__all__ = ["schemas", "session"]
