"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import new_run_dir

# ASCII white space, the only word separators of the corpus operators
SPACE_CLASS = r"[\x20\x09-\x0D]"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: later jobs, and retries after a lost executor, read the files.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class WordTable(dict):
    """Results of a costly function of a word, for looking up all words of many texts.

    Each group of texts first computes its new words together. The first ``limit`` distinct words stay for
    later groups: word frequencies are so uneven that these cover most of a corpus. Memory stays bounded, and
    results do not depend on what is kept.
    """

    def __init__(self, compute_all: Callable[[list], Iterable], limit: int):
        super().__init__()
        self.compute_all, self.limit, self.fresh = compute_all, limit, {}

    def prepare(self, words: Iterable) -> None:
        """Make every one of ``words`` available, until the next call."""
        new = [word for word in words if word not in self]
        self.fresh = dict(zip(new, self.compute_all(new), strict=True))
        self.update(islice(self.fresh.items(), max(0, self.limit - len(self))))

    def __missing__(self, word):
        return self.fresh[word]

    def of_texts(self, split_texts: Iterable[list], group_words: int = 250_000) -> Iterator[list]:
        """The results for each text's words, in order; ``split_texts`` yields the words of each text."""
        group: list[list] = []
        size = 0
        for words in chain(split_texts, [None]):
            if words is None or size >= group_words:
                self.prepare(set().union(*group))
                for done in group:
                    yield list(map(self.__getitem__, done))
                group, size = [], 0
            if words is not None:
                group.append(words)
                size += len(words)


def number_within(rows: DataFrame, group: str, key: Sequence[str], buckets: int, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``, in an order drawn by hashing ``key``.

    A group may hold a third of all rows, so it is ranked in ``buckets`` hash buckets, and each
    bucket starts where the earlier ones end. ``rows`` must be stored: it is read twice.
    Rows equal in ``key`` are numbered in any order.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(7), *key), F.lit(buckets)))
    starts = bucketed.groupBy(group, "_bucket").agg(F.count("*").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_of"),
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")
                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    order = Window.partitionBy(group, "_bucket").orderBy(F.xxhash64(F.lit(11), *key), *key)
    return (
        bucketed.withColumn("_rank", F.row_number().over(order))
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
        .withColumn(name, F.col("_start") + F.col("_rank") - 1)
        .drop("_bucket", "_rank", "_group", "_of", "_start")
    )


def utf8_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of the text's UTF-8 bytes; null text counts as empty."""
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def whole_components(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * component); null for a vector that is null or has a null or non-finite component."""
    infinite = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < infinite))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow list column of equally long vectors as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1 if len(vectors) else 0)
