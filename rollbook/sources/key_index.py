"""An index of the keys a ledger holds, so that planning the next run neither reads nor shuffles the ledger.

A ledger only grows, by runs that never change once they are whole. The index keeps their keys in a bucketed
table: links are sent to the buckets of their keys, and the index is read where it lies.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frontier import key_columns, key_names, key_set
from rollbook.sources.ledgers import create_file, path_exists, run_parts

# files in a bucket, on average, beyond which the index is compacted
MAX_FILES = 32


class KeyIndex:
    """Keys of one ledger in hash buckets below ``path``, a folder that later sessions open again.

    ``buckets`` should be at least ``spark.sql.shuffle.partitions``; with fewer, Spark may prefer to shuffle both
    sides. Another number of buckets starts another index. With ``null_safe`` null equals null, else null keys match nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], null_safe: bool = False, buckets: int = 256):
        self.spark, self.keys, self.null_safe, self.buckets = spark, keys, null_safe, buckets
        self.names = key_names(keys, null_safe)
        self.path = f"{path.rstrip('/')}/buckets={buckets}"
        self.generation, self.table = 0, ""
        self._open_newest()

    def _open(self, generation: int) -> str:
        """The table of a generation: its own bucket files, holding all keys of the one before and those added since."""
        place = f"{self.path}/keys" + (f"-{generation}" if generation else "")
        table = f"ledger_keys_{sha256(place.encode()).hexdigest()[:16]}"
        types = {f"_n_{key}": "boolean" for key in self.keys}
        columns = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in self.names)
        location = place.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                       f"CLUSTERED BY ({', '.join(f'`{name}`' for name in self.names)}) INTO {self.buckets} BUCKETS "
                       f"LOCATION '{location}'")
        return table

    def _open_newest(self) -> None:
        """Other sessions may have added runs or a generation."""
        while path_exists(self.spark, f"{self.path}/whole/{self.generation + 1}"):
            self.generation, self.table = self.generation + 1, ""
        self.table = self.table or self._open(self.generation)
        self.spark.catalog.refreshTable(self.table)

    def _mark(self, part: str) -> str:
        return f"{self.path}/covered/{sha256(part.encode()).hexdigest()}"

    def catch_up(self, ledger: str, read: Callable[[SparkSession, list[str]], DataFrame]) -> int:
        """Add the keys of every whole run of ``ledger`` that the index does not cover yet; return how many runs that were.

        A run counts as covered only after its keys are written. If the job breaks off in between, the next call
        adds them again, and a key held twice changes no result.
        """
        self._open_newest()
        new = [part for part in run_parts(self.spark, ledger) if not path_exists(self.spark, self._mark(part))]
        if new:
            # one file for each bucket
            found = key_set(read(self.spark, new), self.keys, self.null_safe).repartition(self.buckets, *self.names)
            found.write.insertInto(self.table)
            for part in new:
                create_file(self.spark, self._mark(part))
            self._open_newest()
            if len(self.spark.table(self.table).inputFiles()) > MAX_FILES * self.buckets:
                self.compact()
        return len(new)

    def compact(self) -> None:
        """Write the keys anew with one file for each bucket; nothing is shuffled.

        The new files count only once all are written. The former ones stay, since other jobs may be reading them.
        Only one job at a time may extend or compact an index.
        """
        following = self._open(self.generation + 1)
        self.spark.table(self.table).distinct().write.insertInto(following)
        create_file(self.spark, f"{self.path}/whole/{self.generation + 1}")
        self._open_newest()

    def _join(self, links: DataFrame, how: str) -> DataFrame:
        self._open_newest()
        keyed = links.select("*", *key_columns(self.keys, self.null_safe))
        return keyed.join(self.spark.table(self.table), self.names, how).select(*links.columns)

    def pending(self, links: DataFrame) -> DataFrame:
        """Rows of ``links`` whose keys the ledger does not hold (repeats kept)."""
        return self._join(links, "left_anti")

    def done(self, links: DataFrame) -> DataFrame:
        """Rows of ``links`` whose keys the ledger holds (repeats kept)."""
        return self._join(links, "left_semi")
