"""Drop lines that many documents share, such as menus, notices and licence texts.

The document count of every different line is kept in arrays, one set of arrays for each shard of lines, addressed by a
minimal perfect hash: a line costs a fingerprint, a count and about three bits, not its text. Documents send the
hashes of their lines to the shards and learn which of them are shared too widely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import stored

LINES_PER_SHARD = 200_000
# a line in more than one document of this many is common: every task gets the counts of all common lines, of which
# there are at most this many times the mean number of lines in a document
COMMON_SHARE = 1000
HASH_BYTES = 16
TABLE = "levels binary, bits binary, prints binary, counts binary"


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """128-bit hash of each line's key; None for keys of fewer than ``min_chars`` code points.

    The key is the line without ASCII white space at its ends, A-Z in lower case.
    """
    keys = [line.strip().lower() for line in text.split(b"\n")]  # of bytes, both treat ASCII only
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars else None
        for key in keys
    ]


def _numbers(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), dtype="<u8").reshape(-1, 2)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys[:, 0] ^ keys[:, 1] * np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


@dataclass
class LineTable:
    """Counts of lines by a minimal perfect hash.

    On each level the lines left hash to as many places as there are lines. Those alone in their place keep it, the
    others go on to the next level. A line's number is how many places before its own are kept.
    """

    levels: np.ndarray
    bits: np.ndarray
    prints: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.numbers = np.cumsum(self.bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, hashes: list[bytes], counts: np.ndarray) -> LineTable:
        """From different hashes."""
        keys, counts = _numbers(hashes), np.asarray(counts)
        levels, bits, order, left = [], [], [], np.arange(len(keys))
        while len(left):
            places = _places(keys[left], len(levels), len(left))
            alone = np.bincount(places, minlength=len(left)) == 1
            kept = alone[places]
            order.append(left[kept][np.argsort(places[kept])])
            levels.append(len(left))
            bits.append(alone)
            left = left[~kept]
        order = np.concatenate([*order, left])
        smallest = np.min_scalar_type(int(counts.max(initial=0)))
        return cls(np.array(levels, dtype=np.int64), np.concatenate([*bits, np.zeros(0, bool)]),
                   keys[order, 1], counts[order].astype(smallest))

    def look_up(self, hashes: list[bytes]) -> np.ndarray:
        """The count of each line; 0 for lines that are not in the table."""
        keys = _numbers(hashes)
        found, left, start = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            places = start + _places(keys[left], level, size)
            here = self.bits[places]
            number, own = self.numbers[places[here]], left[here]
            found[own] = np.where(self.prints[number] == keys[own, 1], self.counts[number], 0)
            left, start = left[~here], start + size
        return found

    def to_row(self) -> dict[str, bytes]:
        return {"levels": self.levels.tobytes(), "bits": np.packbits(self.bits).tobytes(), "prints": self.prints.tobytes(),
                "counts": self.counts.tobytes()}

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> LineTable:
        levels, prints = np.frombuffer(row["levels"], np.int64), np.frombuffer(row["prints"], np.uint64)
        width = len(row["counts"]) // max(len(prints), 1) or 1
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(levels.sum())).astype(bool)
        return cls(levels, bits, prints, np.frombuffer(row["counts"], f"<u{width}"))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def line_counts(texts: DataFrame, min_chars: int) -> DataFrame:
    """(line, n): the hash of every different line of the column ``text`` and the number of rows that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in _texts(batch):
                seen.update(set(line_hashes(text, min_chars)))
            seen.pop(None, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["line", "n"])

    return texts.select("text").mapInArrow(count, "line binary, n long").groupBy("line").agg(F.sum("n").alias("n"))


def _shard(line: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(line), F.lit(shards))


def build_tables(counts: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of lines, with the arrays of its LineTable."""

    def build(lines: pa.Table) -> pa.Table:
        table = LineTable.build(lines["line"].to_pylist(), lines["n"].to_numpy()).to_row()
        return pa.Table.from_pylist([{"shard": lines["shard"][0].as_py(), **table}])

    return counts.withColumn("shard", _shard(F.col("line"), shards)).groupBy("shard").applyInArrow(build, f"shard long, {TABLE}")


def shared_lines(
    texts: DataFrame, tables: DataFrame, common: LineTable, shards: int, min_documents: int, min_chars: int,
) -> DataFrame:
    """(text_key, lines): for each different text the hashes of its lines found in ``min_documents`` rows, common ones left out.

    In each partition a shard's table comes first and the lines that ask it follow, so one table is held at a time.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked: dict[tuple[bytes, bytes], None] = {}
            for key, text in zip(batch.column("text_key").to_pylist(), _texts(batch)):
                asked |= dict.fromkeys((key, line) for line in line_hashes(text, min_chars) if line)
            rare = common.look_up([line for _, line in asked]) == 0
            rows = [pair for pair, is_rare in zip(asked, rare) if is_rare]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for key, _ in rows], pa.binary()), pa.array([line for _, line in rows], pa.binary())],
                ["text_key", "line"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            tables_at = np.flatnonzero(batch.column("levels").is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([0, *tables_at], [*tables_at, len(batch)]):
                part = batch.slice(start, end - start)
                if len(part) and start in tables_at:
                    table = LineTable.from_row(part.slice(0, 1).to_pylist()[0])
                    part = part.slice(1)
                if len(part):
                    shared = table.look_up(part.column("line").to_pylist()) >= min_documents
                    yield part.select(["text_key", "line"]).filter(pa.array(shared))

    asking = texts.mapInArrow(ask, "text_key binary, line binary").withColumn("shard", _shard(F.col("line"), shards))
    both = tables.unionByName(asking, allowMissingColumns=True).repartition("shard")
    answers = both.sortWithinPartitions("shard", F.col("levels").isNull()).mapInArrow(answer, "text_key binary, line binary")
    return answers.groupBy("text_key").agg(F.collect_set("line").alias("lines"))


def drop_shared_lines(docs: DataFrame, text_col: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with a struct column ``lines``: n_lines, n_dropped and kept, the text without widely shared lines.

    Lines end at \\n. Lines are the same if they are equal without ASCII white space at their ends and with A-Z in lower
    case. Those with at least ``min_chars`` characters that stand in at least ``min_documents`` rows go everywhere; equal
    texts in different rows count as different documents, a line repeated in one row counts once. Null and empty texts
    have one empty line and keep it. A column of ``docs`` named ``lines`` is replaced. ``docs`` is read four times.
    """
    carry = [c for c in docs.columns if c != "lines"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    counts = stored(line_counts(texts, min_chars), "line-counts")
    shards = counts.count() // LINES_PER_SHARD + 1
    widely = counts.where(F.col("n") > F.lit(docs.count() // COMMON_SHARE + min_documents)).toArrow()
    common = LineTable.build(widely["line"].to_pylist(), widely["n"].to_numpy())
    shared = shared_lines(texts, build_tables(counts, shards), common, shards, min_documents, min_chars)

    @F.pandas_udf("struct<n_lines: long, n_dropped: long, kept: string>")
    def rewrite(texts: pd.Series, shared: pd.Series) -> pd.DataFrame:
        rows = []
        for text, rare in zip(texts, shared):
            lines = text.split("\n")
            hashes = line_hashes(text.encode("utf-8", "replace"), min_chars)
            asked = list({line for line in hashes if line})
            gone = {line for line, n in zip(asked, common.look_up(asked)) if n}
            gone.update(map(bytes, rare if rare is not None else ()))
            kept = [line for line, key in zip(lines, hashes) if key not in gone]
            rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept"])

    keyed = docs.select(F.struct(*carry).alias("row"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    return keyed.join(shared, "text_key", "left").select("row.*", rewrite.asNondeterministic()("text", "lines").alias("lines"))
