"""Tables that a stream keeps current, stored as a few runs of batches.

Each micro-batch is written to a folder of its own, so a write is as large as the
batch.  Every eighth batch merges the eight newest into one run, every 64th the newest
eight such runs, and so on; the first and largest run holds the table that the stream
started from.  A reader thus opens the large run and at most seven more of each size,
however long the stream has been running, and a row is rewritten a number of
times that grows with the logarithm of the number of batches.

A run names the batches that it holds and counts once its write is committed.  Spark
replays a batch whose commit didn't reach the checkpoint with the same number and the same
input, which rewrites the same folder.  So every batch is held exactly once, whatever
stops and restarts there were.  Runs that a larger one has replaced are never read
again; they may be deleted while no reader is open.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendwise.sources import storage

_RUN = re.compile(r"run-(\d+)-(\d+)")


@dataclass(frozen=True)
class StreamTable:
    """Rows of ``schema`` under ``root``; ``fold`` collapses the rows of a key.

    Folding some rows first and the result with the others must give the same as folding
    all at once.  Run 0 is the starting table; micro-batch n is run n + 1.
    """
    root: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]
    fanout: int = 8

    def _path(self, first: int, last: int) -> str:
        return f"{self.root.rstrip('/')}/run-{first}-{last}"

    def _stored(self, spark: SparkSession, first: int, last: int) -> bool:
        return storage.exists(spark, f"{self._path(first, last)}/_SUCCESS")

    def runs(self, spark: SparkSession, first: int = 0, last: int | None = None) -> list[tuple[int, int]]:
        """The fewest runs that hold all batches from ``first`` to ``last``."""
        names = filter(None, map(_RUN.fullmatch, storage.list_names(spark, self.root)))
        found, chosen = sorted(((int(m[1]), -int(m[2])) for m in names)), []
        for begin, end in found:
            if begin >= first and (last is None or -end <= last) and self._stored(spark, begin, -end):
                chosen.append((begin, -end))
                first = 1 - end
        return chosen

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self._path(*run) for run in runs])

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._path(first, last))

    def start(self, rows: DataFrame) -> None:
        """Store the table that the stream starts from, unless an earlier run of it did."""
        if not self.runs(rows.sparkSession):
            self._write(self.fold(rows), 0, 0)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and merge what is due."""
        spark, number = batch.sparkSession, batch_id + 1
        self._write(batch, number, number)
        span = 1
        while number % (span * self.fanout) == 0:
            span *= self.fanout
        # A span that reaches back to the first batch takes the starting table with it.
        first = 0 if number == span and self._stored_start(spark) else number - span + 1
        if span > 1 and not self._stored(spark, first, number):
            self._write(self.fold(self._read(spark, self.runs(spark, first, number))), first, number)

    def _stored_start(self, spark: SparkSession) -> bool:
        return any(first == 0 for first, _ in self.runs(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last stored batch."""
        return self.fold(self._read(spark, self.runs(spark)))


def run(writer, until_done: bool = True):
    """Start a stream; by default process what is there and wait for its end."""
    query = (writer.trigger(availableNow=True) if until_done else writer).start()
    if until_done:
        query.awaitTermination()
        if (error := query.exception()) is not None:
            raise error
    return query
