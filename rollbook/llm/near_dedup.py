"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint by majority vote of its shingle hashes. Structured bit
masks then guarantee that any two fingerprints within the radius agree on all bits of at least
one mask, so the search misses no link. Links become groups by connected components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import stored

BITS = 64
SHINGLE_SEED = 42
# fingerprints in one bucket that are compared in pairs; fuller buckets are linked through ball centres
MAX_COMPARED = 256
SHINGLES_PER_VOTE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 values of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles vote again. A text
    with fewer words is one shingle; one without words, and null, give zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: lowers A-Z only
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))) or [b" ".join(words)]
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(shingles), SHINGLES_PER_VOTE):
        part = shingles[at: at + SHINGLES_PER_VOTE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SHINGLE_SEED) for s in part), dtype="<u8", count=len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Column form of ``text_fingerprint``."""

    @F.pandas_udf("long")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return vote(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks such that any ``radius`` bits lie all outside at least one of them.

    Each bit position gets a vector of radius + 1 binary digits, and each non-zero vector v makes
    the mask of the positions whose vector has an odd product with v. The vectors of ``radius``
    positions cannot span the whole space, so some v is orthogonal to them all.
    """
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _ball(radius: int) -> list[int]:
    """All bit patterns with at most ``radius`` bits set, signed."""
    return [_signed(sum(1 << b for b in bits)) for n in range(radius + 1) for bits in combinations(range(BITS), n)]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of distinct ``fp`` values that connect all values within ``radius`` bits of each other.

    In buckets of at most MAX_COMPARED values every pair within the radius is returned. Two values of a fuller
    bucket within the radius meet at a centre, at most half the radius from one and the other half from the other;
    each value is linked to one value near each such centre. The work stays in proportion to the values either way.
    """
    masks = F.lit([_signed(m) for m in covering_masks(radius)])
    keyed = prints.select("fp", F.posexplode(masks).alias("mask", "bits")).select(
        "fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["mask", "key"]), "simhash-buckets")

    small = shared.where(F.col("n") <= MAX_COMPARED)
    pairs = (
        small.select("mask", "key", F.col("fp").alias("a"))
        .join(small.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"])
        .where("a > b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
        .select("a", "b")
    )
    full = shared.where(F.col("n") > MAX_COMPARED).select("fp").distinct()
    if full.isEmpty():
        return pairs.distinct()

    def around(distance: int) -> DataFrame:
        return full.select("fp", F.explode(F.lit(_ball(distance))).alias("flip")).select(
            "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))

    near, far = radius // 2, radius - radius // 2
    hubs = around(near).groupBy("centre").agg(F.min("fp").alias("b"))
    through = around(far).join(hubs, "centre").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(through).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node of its component.

    Alternates large-star and small-star steps: every node is tied to the smallest node it knows, first from
    above, then from below. The number of rounds grows with the logarithm of the longest path.
    """
    stars = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-edges")
    before = None
    while True:
        state = stars.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(state) == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct())
        before = tuple(state)
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(small.union(lowest).distinct(), "component-edges")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per row of ``docs``: the id, ``fp`` (signed 64-bit fingerprint) and ``component_id``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest
    id reachable over links, the row's own included. Null texts, and texts without words, share fingerprint
    zero and are linked like any other. Null ids are ignored when the smallest is taken, and a group without
    any id gets null. Other columns are not read. An empty table gives an empty result.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp")), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = stored(
        distinct.join(connected_components(near_links(distinct.select("fp"), max_bits)), distinct.fp == F.col("node"))
        .select("fp", "root", "first_id"), "simhash-roots")
    linked = roots.join(roots.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(
        "fp", "component_id")
    groups = distinct.join(linked, "fp", "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
