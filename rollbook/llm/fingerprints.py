"""Document fingerprints by SimHash, and the search for near fingerprints in permuted block tables.

Everything here is a Spark expression or join; no Python runs on the executors.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import SPACE_CLASS, stored

BITS = 64
FIELD = 16
# one field counts up to this many votes without reaching its neighbour or the sign
VOTES_PER_SUM = (1 << (FIELD - 1)) - 1
# votes of a word of more than three characters; a shorter one, which says less, has one vote
LONG_WORD_VOTES = 4
EVERY_FIELD = sum(1 << at for at in range(0, BITS, FIELD))


def with_simhash(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the 64-bit SimHash of a text, as a signed number.

    Terms are words between ASCII white space. Each occurrence of a term has one vote, or LONG_WORD_VOTES if it is
    longer than three characters. A bit is set if the terms whose hash has it hold over half of all votes. Null and
    wordless texts give 0.

    The 64 counters are kept in fields of 16 numbers, so that one addition serves four counters.
    """
    terms = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), SPACE_CLASS + "+"), lambda w: w != "")
    sums = [
        F.expr(f"""transform(_parts, part -> aggregate(part.hashes, 0L,
            (total, h) -> total + (shiftrightunsigned(h, {bit}) & {EVERY_FIELD}L)))""").alias(f"_sum{bit}")
        for bit in range(FIELD)
    ]

    def majority(bit: int) -> Column:
        votes = F.expr(f"""aggregate(zip_with(_sum{bit % FIELD}, _parts, (s, part) ->
            (shiftrightunsigned(s, {bit - bit % FIELD}) & {(1 << FIELD) - 1}L) * part.votes), 0L, (total, v) -> total + v)""")
        return F.when(votes * 2 > F.col("_n"), F.lit(1 << bit if bit < BITS - 1 else -(1 << bit))).otherwise(0)

    def parts(words: str, votes: int) -> Column:
        return F.expr(f"""transform(sequence(0, size({words}) div {VOTES_PER_SUM}), i -> struct({votes}L as votes,
            slice({words}, i * {VOTES_PER_SUM} + 1, {VOTES_PER_SUM}) as hashes))""")

    fingerprint = majority(0)
    for bit in range(1, BITS):
        fingerprint = fingerprint.bitwiseOR(majority(bit))
    return (
        rows.withColumn("_terms", terms)
        .withColumn("_long", F.transform(F.filter("_terms", lambda w: F.length(w) > 3), lambda w: F.xxhash64(w)))
        .withColumn("_short", F.transform(F.filter("_terms", lambda w: F.length(w) <= 3), lambda w: F.xxhash64(w)))
        .withColumn("_n", F.size("_long") * F.lit(LONG_WORD_VOTES).cast("long") + F.size("_short"))
        .withColumn("_parts", F.concat(parts("_long", LONG_WORD_VOTES), parts("_short", 1)))
        .select("*", *sums).withColumn(name, fingerprint)
        .drop("_terms", "_long", "_short", "_n", "_parts", *[f"_sum{bit}" for bit in range(FIELD)])
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(BITS)


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fp, distance) with at most ``radius`` different bits.

    Both inputs have distinct ``fp`` values. The bits are cut into ``blocks`` blocks. Whatever ``radius`` bits
    differ, the blocks they miss agree, so there is one table for each choice of ``blocks - radius`` blocks and
    equal bits there make a candidate. A pair found in several tables is reported by the first.
    """
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    block_masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(block_masks, blocks - radius)]
    signed = F.lit([m - (1 << BITS) if m >> (BITS - 1) else m for m in masks])

    def table(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("fp").alias(name), F.posexplode(signed).alias("table", "mask")).select(
            name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    different = F.col("query").bitwiseXOR(F.col("fp"))
    earlier = F.exists(F.slice(signed, F.lit(1), F.col("table")), lambda m: different.bitwiseAND(m) == 0)
    return (
        table(queries, "query").join(table(prints, "fp"), ["table", "key"])
        .where((F.bit_count(different) <= radius) & ~earlier)
        .select("query", "fp", F.bit_count(different).alias("distance"))
    )


def next_ids(ids: DataFrame) -> DataFrame:
    """(id, next_id) for every distinct non-null ``id``; the greatest is followed by the smallest."""
    ranged = stored(
        ids.where("id is not null").distinct().repartitionByRange("id").withColumn("part", F.spark_partition_id()),
        "id-ranges")
    # one row for each range: its first id follows the last one of the range before
    firsts = ranged.groupBy("part").agg(F.min("id").alias("first"))
    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    across = firsts.select("part", F.coalesce(
        F.lead("first").over(Window.orderBy("part")), F.first("first").over(every)).alias("first"))
    return ranged.withColumn("within", F.lead("id").over(Window.partitionBy("part").orderBy("id"))).join(
        across, "part").select("id", F.coalesce("within", "first").alias("next_id"))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited text that ends like the next document begins.

    The edited text has its last half (rounded down) replaced by as many first characters of the next document by
    id, or all it has; the last document is followed by the first. One row per row of ``docs``: id, ``n_chars``,
    ``edited`` (the edited text), ``fp``, ``edited_fp``, ``next_fp``. Null texts count as empty. Where rows
    share an id, the next document is the one with the greatest beginning. A row without id has no next one: its
    edited text just ends early and ``next_fp`` is null. Other columns are not read.

    Texts are exchanged once, by id and with their fingerprint; both joins read that exchange.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    halves = stored(docs.where("id is not null").groupBy("id").agg(F.expr("max(length(text) div 2)").alias("half")), "halves")
    wanted = next_ids(halves.select("id")).join(halves, "id").select(
        F.col("next_id").alias("id"), F.col("id").alias("for_id"), "half")
    prints = with_simhash(docs, "text", "fp")
    known = prints.where("id is not null")
    # only the beginnings that are needed move to the documents before
    starts = (
        known.join(wanted, "id")
        .select(F.col("for_id").alias("id"), F.expr("left(text, half)").alias("start"), F.col("fp").alias("next_fp"))
        .groupBy("id").agg(F.max(F.struct("start", "next_fp")).alias("next"))
    )
    edited = known.join(starts, "id").unionByName(prints.where("id is null"), allowMissingColumns=True).select(
        "id", F.length("text").alias("n_chars"), "fp", F.col("next.next_fp"),
        F.expr("concat(left(text, length(text) - length(text) div 2), "
               "coalesce(left(next.start, length(text) div 2), ''))").alias("edited"))
    return with_simhash(edited, "edited", "edited_fp").select(
        F.col("id").alias(id_col), "n_chars", "edited", "fp", "edited_fp", "next_fp")
