"""Page-level steps: page kinds, one fetch per URL, tag counts, URL parameters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.urls import url_param
from rollbook.operators.tree import first_copies

# URL path markers of the four page kinds of the harvest, in the order they are tested.
PAGE_KINDS = [
    ("directory", "panchayat_directory.aspx"),
    ("card", "jcr.aspx"),
    ("spell_target", "link.aspx"),
    ("roll", "musternew.aspx"),
]
KIND_MARK = dict(PAGE_KINDS)


def page_kind(url: Column | str = "url") -> Column:
    """Kind of a fetched page by its URL path; 'other' when no marker matches."""
    u = F.col(url) if isinstance(url, str) else url
    expr = None
    for kind, mark in PAGE_KINDS:
        cond = u.contains(mark)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("other"))


def pages_of_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    """Pages of the given kinds (the URL test is pushed into the Parquet scan)."""
    tests = [F.col("url").contains(KIND_MARK[kind]) for kind in kinds]
    return pages.where(reduce(or_, tests))


def session_parallelism(spark: SparkSession) -> int:
    """The session's shuffle partitions (the cluster's own sizing), else its default parallelism."""
    conf = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(conf), 1)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``: rows equal in page_id are copies of one fetch.

    The dedupe is a partial aggregate that sorts its rows, so it is for
    compact columns; pages on their way to the parser use :func:`gather_copies`.
    """
    return pages.dropDuplicates(["page_id"])


def drop_copies_within_partitions(pages: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Keep the first row per key within each partition, with no shuffle.

    A map-side combine for plans where Spark has none: behind this step at most
    one copy per input split reaches a shuffle, so a fetch logged a huge number
    of times cannot pile into one task.  Rows only pass through Arrow; nothing
    is parsed.
    """
    return pages.mapInArrow(lambda batches: first_copies(batches, keys), pages.schema)


def gather_copies(pages: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Pages spread over the session's shuffle partitions, rows equal in ``keys`` in one partition.

    The one exchange that carries HTML, and nothing sorts it.  The partition
    count is explicit because parsing costs CPU per page: left to AQE, a small
    run would be coalesced by bytes into one or two tasks.
    """
    return drop_copies_within_partitions(pages, keys).repartition(session_parallelism(pages.sparkSession), *keys)


def latest_fetch(rows: DataFrame) -> DataFrame:
    """One row per URL, that of the latest fetch (greatest fetched_at, then page_id).

    For compact rows taken from pages.  A partial aggregate: each task ships at
    most one row per URL, so a URL fetched many times cannot skew a reducer.
    """
    best = F.max_by(F.struct(*rows.columns), F.struct("fetched_at", "page_id")).alias("b")
    return rows.groupBy("url").agg(best).select("b.*")


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Latest fetch per URL with the number of distinct fetches of that URL."""
    return pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("b"),
        F.count_distinct("page_id").alias("n_fetches"),
    ).select("url", F.col("b.page_id").alias("page_id"), F.col("b.fetched_at").alias("fetched_at"), "n_fetches")


# A start tag: '<', a letter, then letters and digits, ended by white space, '/' or '>'.
START_TAG = r"<([A-Za-z][A-Za-z0-9]*)[\s/>]"


def page_tag_counts(pages: DataFrame) -> DataFrame:
    """Start tags per page by lower-cased name, counted in the raw text.

    Counting is lexical (comments and script text included), an independent
    check on the parsed tree.  Copies of a fetch count once; they are dropped
    after the tags are taken out, so no HTML is shuffled.  The last aggregate
    runs on the partitioning that this leaves, so there is one shuffle.
    """
    found = pages.select("page_id", F.regexp_extract_all("html", F.lit(START_TAG), 1).alias("tags"))
    tags = distinct_fetches(found).select("page_id", F.explode("tags").alias("tag"))
    return tags.groupBy("page_id", F.lower("tag").alias("tag")).agg(F.count(F.lit(1)).alias("n"))


URL_PARAM_NAMES = ["panchayat_code", "reg_no", "msrno", "workcode", "panchayat_name"]


def url_params_long(pages: DataFrame, names: list[str] = URL_PARAM_NAMES) -> DataFrame:
    """One row per fetch and parameter name with its first non-blank decoded value."""
    one = distinct_fetches(pages.select("page_id", "url"))
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), url_param("url", n).alias("value")) for n in names])
    return one.select("page_id", F.inline(pairs))
