"""Append-only ledger sinks, quarantine and routing of items by type.

A ledger is a base table written by earlier runs plus a folder of appended
runs (``<folder>/run=<id>``).  Each job run writes its rows once into a new
run folder through Spark's file commit protocol, so a failed task or a lost
executor is retried without duplicates, and the written folder is also the
lineage cut that later steps read from.  A job that appends to several
ledgers does so in a :func:`whole_run`: readers see all of its rows or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.sources.ledgers import create_file, delete_file, open_run_mark, whole_parts


def new_run_id() -> str:
    """A new id that no reader of ``run=<id>`` folders takes for a number (``12e4567890`` is one, too large to hold)."""
    return f"r{uuid.uuid4().hex[:12]}"


@contextmanager
def whole_run(spark: SparkSession, *ledger_dirs: str, run_id: str | None = None) -> Iterator[str]:
    """A run id whose rows appear in all ledgers at once, when the block ends.

    The ledgers lie in one folder, and a mark there hides the run while it is being
    written.  After an error the mark stays, so that half a run is never seen; the
    job is then started again as a new run.
    """
    rid = run_id or new_run_id()
    marks = {open_run_mark(ledger, rid) for ledger in ledger_dirs}
    for mark in marks:
        create_file(spark, mark)
    yield rid
    for mark in marks:
        delete_file(spark, mark)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written to ``path`` (zero rows with ``schema`` when nothing was written)."""
    parts = whole_parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    names = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(*parts).select(*names)


def append_run(spark: SparkSession, df: DataFrame, ledger_dir: str, run_id: str | None = None) -> DataFrame:
    """Append ``df`` to a ledger folder as one run; return the rows as written."""
    rid = run_id or new_run_id()
    target = f"{ledger_dir}/run={rid}"
    df.write.mode("overwrite").parquet(target)
    return read_written(spark, target, df.schema)


def append_csv(df: DataFrame, path: str, header: bool) -> None:
    """Append to a CSV ledger at the edge (quotes doubled, text as is)."""
    df.write.mode("append").option("escape", '"').option("header", header).csv(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a lineage cut on the shared folder.

    Jobs that feed several sinks from one expensive step (the page parse)
    stage its compact result once instead of recomputing it per sink.
    """
    df.write.mode("overwrite").parquet(path)
    return read_written(spark, path, df.schema)


def split_valid(df: DataFrame, valid_col: str = "valid") -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad is every row whose flag is not true, null included."""
    flag = F.coalesce(F.col(valid_col), F.lit(False))
    return df.where(flag), df.where(~flag)


def sink_name(type_name: str) -> str:
    """Sink of an item type: the type name without 'Item', lower-cased."""
    return type_name.replace("Item", "").lower()


# item types whose rows are saved; all other item types pass through unsaved
SAVED_SINKS = ("jobcard", "muster")


def route_items(
    spark: SparkSession,
    items: dict[str, DataFrame],
    base_dir: str,
    save: tuple[str, ...] = SAVED_SINKS,
    run_id: str | None = None,
) -> DataFrame:
    """Append each saved item type to its own folder; return rows held per written sink."""
    saved = {sink_name(type_name): df for type_name, df in items.items() if sink_name(type_name) in save}
    with whole_run(spark, *[f"{base_dir}/{name}" for name in saved], run_id=run_id) as rid:
        for name, df in saved.items():
            append_run(spark, df, f"{base_dir}/{name}", rid)
    counts = []
    for name, df in saved.items():
        held = read_written(spark, f"{base_dir}/{name}", df.schema).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(held.select(F.lit(name).alias("sink"), F.col("n_rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
