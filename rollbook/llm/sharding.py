"""Uniform shuffle of a corpus into shards of exact size.

The rows are dealt into blocks. A communication matrix says how many rows of each block
go to each shard; drawing it from the multivariate hypergeometric distribution is what makes
every assignment of rows to shards equally likely. Each block permutes its rows, the rows
are exchanged, and each shard permutes again.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import number_within, stored

ROWS_PER_BLOCK = 1_000_000
MIN_BLOCKS = 64


def _log_ways(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def draw_hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are among the ``good`` ones.

    Inverts the distribution outward from its mode, so the steps taken grow with its
    standard deviation and not with the number of rows.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    at_mode = math.exp(_log_ways(good, mode) + _log_ways(bad, drawn - mode) - _log_ways(good + bad, drawn))
    left = rng.random() - at_mode
    up = down = mode
    p_up = p_down = at_mode
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows sent from each block to each shard: row sums are ``blocks``, column sums ``shards``."""
    rng = random.Random(seed)
    room, matrix = list(shards), []
    for size in blocks:
        rest, row = sum(room), []
        for shard, free in enumerate(room):
            rest -= free
            sent = draw_hypergeometric(rng, free, rest, size)
            row.append(sent)
            room[shard] -= sent
            size -= sent
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, key: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Every row with its ``shard`` (0 to ``n_shards`` - 1) and ``slot``, its place there from 0.

    Shard sizes differ by one row at most. ``key`` columns feed the random order and should tell
    rows apart; rows equal in all of them are still dealt one by one. Null keys are keys like any
    other. An empty table gives an empty result. Input columns named ``shard``, ``slot`` or with a
    leading underscore are replaced. Keep texts out of ``rows``: join them by key where they are needed.
    """
    spark = rows.sparkSession
    rows = stored(rows.drop("shard", "slot"), "shard-rows")
    total = rows.count()
    n_blocks = max(MIN_BLOCKS, math.ceil(total / ROWS_PER_BLOCK))
    in_blocks = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(n_blocks)))
    # one number for each million rows reaches the driver
    sizes = {r["_block"]: r["n"] for r in in_blocks.groupBy("_block").agg(F.count("*").alias("n")).collect()}
    shards = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    blocks = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in blocks], shards, seed)
    ends = []
    for block, row in zip(blocks, matrix, strict=True):
        end, upto = 0, []
        for n in row:
            end += n
            upto.append(end)
        ends.append({"_of": block, "_ends": upto})
    table = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<_of: bigint, _ends: array<bigint>>>")))
    within = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed), F.lit("block"), *key), *key)
    sent = (
        in_blocks.withColumn("_rank", F.row_number().over(within))
        .join(table, F.col("_block") == F.col("_of"))
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .drop("_block", "_of", "_ends", "_rank")
    )
    return number_within(stored(sent, "shard-dealt"), "shard", key, n_blocks, "slot")


def text_size(text: Column) -> Column:
    """Stored size of a text: its UTF-8 bytes (null: none) and eight bytes of framing."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
