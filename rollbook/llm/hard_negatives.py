"""Hard negatives: for an anchor and a row of its label, the rows of other labels that score nearly as high.

Candidates are written in blocks of one label, along a Hilbert curve, so that the rows of a block are alike. Each block
has a zone map: the smallest and greatest value of every component. From it follows, by interval arithmetic, between
which bounds the scores of a whole block lie for an anchor, and so which blocks can hold anything that the anchor asks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.common import as_matrix, stored

BLOCK_ROWS = 1024
# anchors and zone maps meet in groups of about this many, so that no task holds more of either
GROUP_ROWS = 1000
CURVE_BITS = 2
# scores are compared with window borders in hundredths
PERCENT = 100
ANY_SCORE = 1 << 62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row on the Hilbert curve through a grid of 2^bits cells a dimension, as rows of bytes.

    The method of Skilling (2004): undo the turns of the curve from the coarsest bit to the finest, then take the Gray code.
    """
    axes = cells.T.astype(np.uint8)
    for bit in range(bits - 1, 0, -1):
        finer = np.uint8((1 << bit) - 1)
        for axis in range(len(axes)):
            turned = axes[axis] >> bit & 1 == 1
            swapped = np.where(turned, 0, (axes[0] ^ axes[axis]) & finer)
            axes[0] ^= np.where(turned, finer, swapped)
            axes[axis] ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    axes ^= turn
    planes = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T, axis=1)


def write_blocks(rows: DataFrame) -> DataFrame:
    """(id, label, vector) in stored blocks of at most BLOCK_ROWS rows of one label; the first row of each has its zone map.

    More columns: block, and lowest and highest, which are null in the other rows. Shorter vectors are filled up with zeros.
    """
    span = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    low, high, shortest, longest = (value or 0 for value in span)
    width = high - low + 1
    if shortest < max(longest, 1):
        rows = rows.withColumn("vector", F.transform(
            F.sequence(F.lit(0), F.lit(max(longest, 1) - 1)), lambda at: F.coalesce(F.get("vector", at), F.lit(0).cast("long"))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = (as_matrix(batch.column("vector")) - low) * (1 << CURVE_BITS) // width
            keys = pa.array(map(bytes, hilbert_keys(cells, CURVE_BITS)), pa.binary())
            yield batch.append_column("place", keys)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks end with the label, with the batch and after BLOCK_ROWS rows."""
        number = TaskContext.get().partitionId() << 33
        for batch in filter(len, batches):
            labels = batch.column("label").to_numpy()
            starts = [0, *np.flatnonzero(np.diff(labels)) + 1, len(batch)]
            for start, end in zip(starts, starts[1:]):
                for at in range(start, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at)).select(["id", "label", "vector"])
                    values, rest = as_matrix(part.column("vector")), [None] * (len(part) - 1)
                    zones = [pa.array([[*map(int, v)], *rest], pa.list_(pa.int64())) for v in (values.min(0), values.max(0))]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array([number] * len(part)), *zones], ["id", "label", "vector", "block", "lowest", "highest"])
                    number += 1

    columns = "id long, label long, vector array<long>"
    placed = rows.select("id", F.col("label").cast("long"), "vector").mapInArrow(place, f"{columns}, place binary")
    ordered = placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    return stored(ordered.mapInArrow(cut, f"{columns}, block long, lowest array<long>, highest array<long>"), "candidates")


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that is exact."""
    greatest = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if greatest < 1 << 53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def meet(
    anchors: DataFrame, rows: DataFrame, keys: Sequence[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """``compare`` for every group of anchors and rows with equal ``keys``; both sides of a group are small."""
    result = to_arrow_schema(StructType.fromDDL(schema))

    def both(some: pa.Table, others: pa.Table) -> pa.Table:
        return compare(some, others).cast(result) if len(some) and len(others) else result.empty_table()

    rows = rows.toDF(*rows.columns)  # columns of its own, as both sides may come from one table
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(both, schema)


def score_bounds(anchors: DataFrame, blocks: DataFrame, parts: int) -> DataFrame:
    """(anchor, part, block, same_label, least, most): between which scores a block's rows lie for an anchor."""
    zones = blocks.where("lowest is not null").select("block", "label", "lowest", "highest")
    groups = zones.count() // GROUP_ROWS + 1
    zones = zones.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    asking = anchors.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))

    def bound(some: pa.Table, zones: pa.Table) -> pa.Table:
        vectors, low, high = as_matrix(some["vector"]), as_matrix(zones["lowest"]), as_matrix(zones["highest"])
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        least, most = products(up, low) + products(down, high), products(up, high) + products(down, low)
        anchor, zone = np.divmod(np.arange(least.size), len(zones))
        return pa.table({
            "anchor": some["anchor"].to_numpy()[anchor], "part": some["part"].to_numpy()[anchor],
            "block": zones["block"].to_numpy()[zone],
            "same_label": some["label"].to_numpy()[anchor] == zones["label"].to_numpy()[zone],
            "least": least.ravel(), "most": most.ravel()})

    return meet(asking, zones, ["part", "group"], bound,
                "anchor long, part long, block long, same_label boolean, least long, most long")


def read_blocks(wanted: DataFrame, anchors: DataFrame, blocks: DataFrame, most_rows: int) -> DataFrame:
    """(anchor, window, id, score): the best rows of each wanted block in each window of an anchor, at most ``most_rows``."""
    asking = wanted.select("anchor", "part", "block").join(anchors.select("anchor", "vector", "windows"), "anchor")
    rows = blocks.select("block", "id", "vector").join(wanted.select("block", "part").distinct(), "block")

    def best(some: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        scores = products(as_matrix(some["vector"]), as_matrix(rows["vector"]))
        order = np.argsort(-scores, axis=1, kind="stable")  # ties: the smaller id first
        found = []
        for anchor, windows, own, falling in zip(some["anchor"].to_pylist(), some["windows"].to_pylist(), scores, order):
            rising = -PERCENT * own[falling]
            for window in windows:
                inside = falling[np.searchsorted(rising, -window["high"]): np.searchsorted(rising, -window["low"], "right")]
                inside = inside[ids[inside] != anchor][:most_rows]
                found += [(anchor, window["window"], i, score) for i, score in zip(ids[inside].tolist(), own[inside].tolist())]
        return pa.table(dict(zip(["anchor", "window", "id", "score"], zip(*found) if found else [[]] * 4)))

    return meet(asking, rows, ["block", "part"], best, "anchor long, window long, id long, score long")


def search(anchors: DataFrame, blocks: DataFrame, bounds: DataFrame, most_rows: int) -> DataFrame:
    """(anchor, window, rank, id, score): the first rows by score in each of an anchor's ``windows``, ties by the smaller id.

    Each anchor first reads the block that can hold its highest score. What it finds there raises the lower border of its
    windows, and then it reads only the blocks that can still better that.
    """
    highest, lowest = F.col("most") * PERCENT, F.col("least") * PERCENT

    def can_hold(windows: str) -> Column:
        return F.exists(windows, lambda w: (w["low"] <= w["high"]) & (highest >= w["low"]) & (lowest <= w["high"]))

    wanted = bounds.join(anchors.select("anchor", "windows"), "anchor").where(can_hold("windows"))
    reach = F.least(highest, F.array_max(F.transform("windows", lambda w: w["high"])))
    first = wanted.groupBy("anchor", "part").agg(F.max_by("block", F.struct(reach, "block")).alias("block"))
    found = stored(read_blocks(first, anchors, blocks, most_rows), "first-blocks")
    reached = found.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min("score").alias("least_found"))
    narrowed = (
        anchors.select("anchor", F.inline("windows")).join(reached, ["anchor", "window"], "left")
        .withColumn("low", F.when(F.col("n") == most_rows, F.greatest("low", PERCENT * F.col("least_found"))).otherwise(F.col("low")))
        .groupBy("anchor").agg(F.collect_list(F.struct("window", "low", "high")).alias("windows"))
    )
    narrow_anchors = anchors.drop("windows").join(narrowed, "anchor")
    rest = (
        bounds.join(first.select("anchor", F.col("block").alias("read")), "anchor").where("block <> read")
        .join(narrowed, "anchor").where(can_hold("windows"))
    )
    found = found.unionByName(read_blocks(rest, narrow_anchors, blocks, most_rows))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_rows)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``rows``.

    ``rows`` has id, label and vector (whole numbers); rows where one of them is null take no part. ``is_anchor`` is a
    condition on them. An anchor's positives are its best other rows of the same label, its negatives for each positive the
    best rows of other labels whose score is from ``least_percent`` to ``most_percent`` of the positive's. Scores are
    inner products, ties go to the smaller id. Rows with equal ids are candidates of their own; as an anchor, one of them counts.
    """
    blocks = write_blocks(rows.where("id is not null and label is not null and vector is not null"))
    chosen = blocks.where(is_anchor).groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = stored(chosen.select("anchor", "row.*"), "anchors")
    parts = chosen.count() // GROUP_ROWS + 1
    anchors = chosen.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts)))
    bounds = stored(score_bounds(anchors, blocks, parts), "score-bounds")

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(*[c.cast("long").alias(n) for c, n in ((name, "window"), (low, "low"), (high, "high"))])

    everything = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(-ANY_SCORE), F.lit(ANY_SCORE))))
    best = stored(search(everything, blocks, bounds.where("same_label"), positives), "positives")
    score = F.col("score")
    windows = best.groupBy("anchor").agg(
        F.collect_list(window(F.col("rank"), score * least_percent, score * most_percent)).alias("windows"))
    found = search(stored(anchors.join(windows, "anchor"), "windows"), blocks, bounds.where("not same_label"), negatives)
    best = best.select("anchor", F.col("rank").cast("long").alias("window"), F.col("id").alias("positive_id"),
                       score.alias("positive_score"))
    return found.join(best, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        score.alias("negative_score"))
