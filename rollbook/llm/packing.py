"""Packing tokenised documents into training sequences of fixed length.

Only the number of documents of each length matters to the plan, so the plan is made from that
short histogram and then applied to all documents by their rank within a length.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bpe import byte_characters
from rollbook.llm.common import WordTable, number_within, stored

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 256
SEPARATOR = bytes(4)
# a token never reaches over a blank before a visible character, so texts are encoded in these parts
PARTS = re.compile(r" (?=\S)")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoder(tokenizer_file: str) -> WordTable:
    """Ids of text parts; the vocabulary is the JSON file's, the merging the faster rank encoder's."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    as_byte = {char: byte for byte, char in enumerate(byte_characters())}
    ranks = {bytes(map(as_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(part: str) -> bytes:
        # special tokens count as such where a text spells them out, as in the tokenizers library
        ids = encoding.encode(part, allowed_special="all") if "<|" in part else encoding.encode_ordinary(part)
        return array("I", ids).tobytes()

    return WordTable(lambda parts: map(encode, parts), 400_000)


def token_bytes(texts: Iterable[str], tokenizer_file: str) -> Iterator[bytes]:
    """Each text's token ids as little-endian 32-bit numbers, from a byte-level BPE tokenizer."""

    def parts(text: str) -> list[str]:
        first, *rest = PARTS.split(text)
        return [first, *[" " + part for part in rest]]

    return map(b"".join, _encoder(tokenizer_file).of_texts(map(parts, texts)))


def tokenised_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, piece, start, length, ids_crc32.

    Every document ends with token id 0. A longer one is cut so that all its pieces but the first are full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            texts = (text or "" for text in batch["text"])
            for doc, tokens in zip(batch["id"].array, token_bytes(texts, tokenizer_file)):
                ids = tokens + SEPARATOR
                total, at, piece = len(ids) // 4, 0, 0
                while at < total:
                    length = (total - at) % capacity or capacity
                    rows.append((doc, piece, at, length, zlib.crc32(memoryview(ids)[4 * at: 4 * (at + length)])))
                    at, piece = at + length, piece + 1
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"id": batch["id"].dtype})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


class _Supply:
    """How many items of each size are left."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {s: n for s, n in counts.items() if n}

    def take(self, size: int, n: int) -> None:
        self.counts[size] -= n
        if not self.counts[size]:
            del self.counts[size]

    def largest(self, most: int) -> int:
        return max((s for s in self.counts if s <= most), default=0)

    def smallest(self, n: int) -> list[int]:
        out: list[int] = []
        for s in sorted(self.counts):
            out += [s] * min(n - len(out), self.counts[s])
            if len(out) == n:
                break
        return out


def _dominating(supply: _Supply, room: int) -> tuple[int, ...] | None:
    """The companions that are at least as good as any others for an item leaving ``room``, if provable."""
    best = supply.largest(room)
    if not best or best == room:
        return (best,) if best else ()
    least = supply.smallest(3)
    if len(least) < 2 or least[0] + least[1] > room:
        return (best,)  # no two items fit together
    if len(least) == 3 and sum(least) <= room:
        return None
    # at most two companions fit: compare with all pairs (c, d), c >= d
    pairs = [(c, d) for c in supply.counts if c <= room
             for d in [supply.largest(min(c, room - c))] if d and (c != d or supply.counts[c] > 1)]
    if all(c + d <= best for c, d in pairs):
        return (best,)
    second = supply.largest(room - best)
    if second and (second != best or supply.counts[best] > 1) and all(d <= second for _, d in pairs):
        return (best, second)
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the items of each size go, in few sequences: rows (size, first item, items, first sequence, each, offset).

    The ``items`` of that size from number ``first item`` on fill consecutive sequences, ``each`` to a sequence,
    starting at ``offset``. First the Martello-Toth reduction fixes sets that dominate every alternative for
    their largest item. Best fit decreasing then places the rest: each item goes into the fullest
    sequence with room for it. Sizes must lie between 1 and ``capacity``.
    """
    supply, used, runs, sequences = _Supply(counts), dict.fromkeys(counts, 0), [], 0

    def put(size: int, n: int, first: int, each: int, offset: int) -> None:
        runs.append((size, used[size], n, first, each, offset))
        used[size] += n
        supply.take(size, n)

    for size in sorted(counts, reverse=True):
        while supply.counts.get(size):
            supply.counts[size] -= 1  # the item itself is no companion of its own
            if not supply.counts[size]:
                del supply.counts[size]
            with_it = _dominating(supply, capacity - size)
            supply.counts[size] = supply.counts.get(size, 0) + 1
            if with_it is None:
                break
            chosen = [size, *with_it]
            # as often as the set can be formed; with two companions one at a time, as the proof may end
            times = min(supply.counts[s] // chosen.count(s) for s in set(chosen)) if len(chosen) < 3 else 1
            offset = 0
            for s in dict.fromkeys(chosen):
                each = chosen.count(s)
                put(s, times * each, sequences, each, offset)
                offset += s * each
            sequences += times

    open_at: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges of sequences (first, how many)
    for size in sorted(supply.counts, reverse=True):
        while n := supply.counts.get(size, 0):
            room = min((r for r in open_at if r >= size), default=None)
            if room is None:
                each = capacity // size
                first, many, room = sequences, -(-n // each), capacity
                sequences += many
            else:
                first, many = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room]
            each = min(room // size, n)
            full = min(many, n // each)
            put(size, full * each, first, each, capacity - room)
            if left := room - each * size:
                open_at.setdefault(left, []).append((first, full))
            if full < many:
                open_at.setdefault(room, []).append((first + full, many - full))
    return runs


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: the id, piece, start, length, ids_crc32, ``sequence_id`` and ``offset``.

    Null and empty texts are documents of one separator token. Repeated and null ids are packed like any others.
    Only id and text are read, so other columns cannot clash. An empty table gives an empty result.
    """
    pieces = stored(tokenised_pieces(docs, id_col, text_col, tokenizer_file, capacity), "pieces")
    # one number for each possible length reaches the driver
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pd.DataFrame(plan_packing(counts, capacity), columns=["size", "from", "n", "first", "each", "offset"])
    plan = plan.sort_values(["size", "from"], ignore_index=True)
    span = sum(counts.values()) + 1
    starts = (plan["size"] * span + plan["from"]).to_numpy("int64")
    first, each, origin, offset = (plan[c].to_numpy("int64") for c in ("first", "each", "from", "offset"))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, item: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, length.to_numpy("int64") * span + item.to_numpy("int64"), side="right") - 1
        nth = item.to_numpy("int64") - origin[run]
        return pd.DataFrame({"sequence_id": first[run] + nth // each[run],
                             "offset": offset[run] + nth % each[run] * length.to_numpy("int64")})

    buckets = max(MIN_BUCKETS, span // ROWS_PER_BUCKET)
    numbered = number_within(pieces, "length", ["id", "piece", "ids_crc32"], buckets, "item")
    return numbered.withColumn("at", place("length", "item")).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
