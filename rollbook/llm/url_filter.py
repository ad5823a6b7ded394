"""Allow and block rules for URLs, applied by one sorted sweep.

A host is written backwards (``com.example.www``), so a rule for a host and a path prefix covers
one interval of the sorted keys. Rules nest like brackets: the innermost open one wins. A URL is
looked up once for its host and once for each parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import stored

# sorts behind every continuation of a rule's key: no URL key holds it
LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_ascii_lower(host), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(labels: Column, path: Column) -> Column:
    # U+0001 ends the host, so that a longer last label does not continue a shorter one
    return F.concat(F.array_join(labels, "."), F.lit("\x01"), path)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each row of ``urls`` (host, path) that a rule fits: host, path, ``rule`` and ``verdict``.

    ``rules``: host, path, verdict. A rule fits its host and all subdomains when the path starts
    with the rule's. The longest rule wins, at equal length the one with the longer host. Of rules equal
    in host and path, the greatest verdict ("block" over "allow") counts. Null hosts or paths match nothing.
    Rows of ``urls`` may repeat; each distinct pair comes back once.
    """
    labels = F.reverse(F.split("host", r"\."))
    rules = (
        rules.where("host is not null and path is not null").groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(_key(labels, F.col("path")).alias("key"),
                F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                         F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
    )
    # opening and closing bracket of every rule's interval; ``side`` orders them among equal keys
    brackets = rules.select("key", F.lit(0).alias("side"), "rule", F.lit(1).alias("step")).union(
        rules.select(F.concat("key", F.lit(LAST)), F.lit(2), F.lit(None).cast(rules.schema["rule"].dataType), F.lit(-1)))
    looked_up = (
        urls.where("host is not null and path is not null").select("host", "path").distinct()
        .withColumn("_labels", labels)
        .select("host", "path", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("_labels")), lambda n: _key(F.slice("_labels", F.lit(1), n), F.col("path"))))
            .alias("key"))
    )
    events = brackets.withColumns({"host": F.lit(None).cast("string"), "path": F.lit(None).cast("string")}).unionByName(
        looked_up.withColumns({"side": F.lit(1), "step": F.lit(0)}), allowMissingColumns=True)
    events = stored(
        events.repartitionByRange("key", "side", "host").withColumn("part", F.spark_partition_id()), "url-events")

    sweep = Window.partitionBy("part").orderBy("key", "side").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("depth", F.sum("step").over(sweep))
    # the stack at the start of a part: the rules that earlier parts opened and did not close
    opened = _open_at_start(events)
    level = Window.partitionBy("part", "level").orderBy("key", "side").rowsBetween(Window.unboundedPreceding, 0)
    # stack slot ``level`` holds the last rule opened at that depth; a URL reads the slot on top
    found = (
        swept.join(opened, "part", "left")
        .withColumn("level", F.coalesce("base", F.lit(0)) + F.col("depth"))
        .withColumn("top", F.last("rule", ignorenulls=True).over(level))
        .where("side = 1 and level > 0")
        .withColumn("top", F.coalesce("top", F.try_element_at("stack", F.col("level").cast("int"))))
    )
    return (
        found.groupBy("host", "path").agg(F.max("top").alias("top"))
        .select("host", "path", "top.rule", "top.verdict")
    )


def _open_at_start(events: DataFrame) -> DataFrame:
    """Per part: how many rules are open at its start (``base``) and which (``stack``, outermost first)."""
    firsts = events.groupBy("part").agg(F.min("key").alias("first"))
    # a rule is open at a key exactly when the rule's key is a prefix of it: one lookup for each prefix length
    prefixes = firsts.select("part", "first", F.explode(F.sequence(F.lit(1), F.length("first"))).alias("n")).select(
        "part", F.expr("left(first, n)").alias("key"))
    opening = events.where("step = 1").select(F.col("part").alias("from"), "key", "rule")
    return (
        prefixes.join(opening, "key").where("from < part")
        .groupBy("part").agg(F.array_sort(F.collect_list(F.struct(F.length("key").alias("n"), "rule"))).alias("s"))
        .select("part", F.size("s").alias("base"), F.col("s.rule").alias("stack"))
    )
