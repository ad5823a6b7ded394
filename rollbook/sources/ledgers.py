"""Readers for the harvest ledgers.

Ledgers are append-only tables of text columns.  At the edge they are CSV
files (headerless frontiers, headered item ledgers whose header line is
written again at every restart); inside a cluster they are Parquet folders.
Readers never infer types: every column stays text, so codes such as
``0700000001`` keep their leading zeros and the text ``NA`` stays data.
Headered ledgers are read by column name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook import schemas as S


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_size(spark: SparkSession, path: str) -> int:
    """Total bytes below ``path`` (0 when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def create_file(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def delete_file(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, False)


def open_run_mark(ledger: str, run_id: str = "") -> str:
    """The file that hides run ``run_id`` of all ledgers in the folder of ``ledger`` while it is being written."""
    folder = ledger.rstrip("/").rpartition("/")[0]
    return f"{folder}/_open_runs/{run_id}"


def whole_parts(spark: SparkSession, path: str) -> list[str]:
    """What a reader of the table at ``path`` may see: all of it but runs still being written or broken off; none if it is empty."""
    if path_size(spark, path) == 0:
        return []
    marks, fs = _hadoop_path(spark, open_run_mark(path))
    if not fs.exists(marks):
        return [path]
    hidden = {f"run={status.getPath().getName()}" for status in fs.listStatus(marks)}
    parts = [status.getPath() for status in fs.listStatus(_hadoop_path(spark, path)[0])]
    if hidden.isdisjoint(part.getName() for part in parts):
        return [path]
    return [part.toString() for part in parts if part.getName().startswith("run=") and part.getName() not in hidden]


def run_parts(spark: SparkSession, path: str) -> list[str]:
    """The table at ``path`` run by run, as far as readers may see it; a table without run folders is one part."""
    parts = whole_parts(spark, path)
    if parts != [path]:
        return parts
    folder, fs = _hadoop_path(spark, path)
    runs = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("run=")]
    return [run.toString() for run in runs] or parts


def _is_csv(path: str, fmt: str | None) -> bool:
    if fmt:
        return fmt == "csv"
    return path.rstrip("/").lower().endswith(".csv")


def read_ledger(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    header: bool,
    fmt: str | None = None,
) -> DataFrame:
    """Read one ledger, or several parts of one, as text columns named by ``schema``.

    Headered CSV is read by the names in its first line and then projected to
    ``schema``; headerless CSV is bound by position.  Doubled quotes inside
    cells are unescaped (``escape='"'``).  Parquet is read and projected by
    name, so the scan prunes columns the caller drops later.
    """
    names = [f.name for f in schema.fields]
    paths = [path] if isinstance(path, str) else path
    if _is_csv(paths[0], fmt):
        reader = spark.read.option("escape", '"').option("mode", "PERMISSIVE")
        if header:
            df = reader.option("header", True).csv(paths)
            return df.select(*[F.col(f"`{n}`").cast("string").alias(n) for n in names])
        return reader.schema(schema).option("header", False).csv(paths)
    df = spark.read.parquet(*paths)
    return df.select(*[F.col(n).cast("string").alias(n) for n in names])


def read_or_empty(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = False,
    fmt: str | None = None,
) -> DataFrame:
    """A ledger that may be absent or zero bytes, as a typed table.

    A first run has no ledgers yet; an interrupted run can leave a zero-byte
    file.  Both read as zero rows with ``schema`` instead of failing.  Runs that
    are still being written, or were broken off, are left out.
    """
    parts = whole_parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    return read_ledger(spark, parts, schema, header, fmt)


def read_ledgers(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    header: bool,
    fmt: str | None = None,
) -> DataFrame:
    """Bag union of a ledger's parts: the base table and any appended folders."""
    if isinstance(paths, str):
        paths = [paths]
    parts = [read_or_empty(spark, p, schema, header, fmt) for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_repeated_headers(df: DataFrame, column: str, literal: str | None = None) -> DataFrame:
    """Drop rows whose ``column`` equals its own name (a header line written at a restart).

    Null cells are kept: the comparison is null-safe, so a row with a null in
    ``column`` is data, not a header.  Case matters.
    """
    lit = column if literal is None else literal
    return df.where(~F.col(column).eqNullSafe(F.lit(lit)))


def read_council_list(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Councils in scope.  A header line stored as a row is dropped.

    The list drives the whole harvest, so a missing or empty list is an error:
    the job fails instead of reporting a harvest of nothing.
    """
    if path_size(spark, path) == 0:
        raise FileNotFoundError(f"council list is missing or empty: {path}")
    df = read_ledger(spark, path, S.COUNCIL_SCHEMA, header=False, fmt=fmt)
    return require_rows(drop_repeated_headers(df, "district_name"), f"council list {path}")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (checked with a one-row probe, not a count)."""
    if not df.take(1):
        raise ValueError(f"{what} has no rows")
    return df


def read_card_frontier(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    """The headerless card frontier ``(job_card, url)``: repeats and nulls kept."""
    return read_ledgers(spark, paths, S.FRONTIER_SCHEMA, header=False, fmt=fmt)


def read_household_ledger(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    """Household ledger by column name, header rows written at restarts dropped."""
    df = read_ledgers(spark, paths, S.HOUSEHOLD_SCHEMA, header=True, fmt=fmt)
    return drop_repeated_headers(df, "job_card_number")


def read_roll_links(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    """Headerless roll-link ledger bound by position to its five columns."""
    return read_ledgers(spark, paths, S.ROLL_LINK_SCHEMA, header=False, fmt=fmt)


def read_roll_ledger(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    """Roll ledger by column name, header rows (``work_code = 'work_code'``) dropped."""
    df = read_ledgers(spark, paths, S.ROLL_SCHEMA, header=True, fmt=fmt)
    return drop_repeated_headers(df, "work_code")


def read_bad_roll_links(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    return read_ledgers(spark, paths, S.BAD_LINK_SCHEMA, header=False, fmt=fmt)


def read_failed_fetches(spark: SparkSession, paths: str | list[str], fmt: str | None = None) -> DataFrame:
    return read_ledgers(spark, paths, S.FAILED_FETCH_SCHEMA, header=False, fmt=fmt)


def read_pages(spark: SparkSession, path: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Fetched pages ``(page_id, url, html, fetched_at)``.

    Batch reads take a Parquet table; streaming reads take a folder that the
    fetcher drops Parquet files into (``max_files`` bounds each micro-batch).
    """
    cols = [f.name for f in S.PAGES_SCHEMA.fields]
    if streaming:
        reader = spark.readStream.schema(S.PAGES_SCHEMA)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path).select(*cols)
    return spark.read.parquet(path).select(*cols)


def read_attempts(spark: SparkSession, path: str) -> DataFrame:
    """The fetch log, one row per attempt."""
    cols = [f.name for f in S.ATTEMPTS_SCHEMA.fields]
    return spark.read.parquet(path).select(*cols)


def read_roll_link_log(spark: SparkSession, path: str) -> DataFrame:
    """Roll links as they were met, each line with its id and time."""
    cols = [f.name for f in S.ROLL_LINK_LOG_SCHEMA.fields]
    return spark.read.parquet(path).select(*cols)
