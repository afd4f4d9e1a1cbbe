"""Keyed Parquet tables that take in batches of changes.

Each batch is written as a small run of files with one row per key, and readers
merge the runs.  A run is folded into the one before it once it is at least half as
large.  Run sizes so fall by half from one to the next: there are few of them, and a
row is only rewritten a few times, however large the table and however many
batches arrive.  A batch leaves all larger runs untouched.

A run is named by its first and last batch, and a folded run replaces those that
it covers as soon as it is complete.  No other state is kept, so a job can break
off anywhere and go on.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Run(NamedTuple):
    """Folder with the changes of consecutive batches, and its size in bytes."""

    first: int
    last: int
    path: str
    size: int


def _path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def live_runs(spark: SparkSession, table: str) -> list[Run]:
    """Complete runs that no other run covers, oldest first; none if the table does not exist."""
    files, folder = _path(spark, table)
    found = []
    for entry in files.listStatus(folder) if files.exists(folder) else []:
        name, path = entry.getPath().getName(), entry.getPath().toString()
        if name.startswith("batches_") and files.exists(_path(spark, f"{path}/_SUCCESS")[1]):
            first, last = map(int, name.split("_")[1:])
            found.append(Run(first, last, path, files.getContentSummary(entry.getPath()).getLength()))
    live: list[Run] = []
    for run in sorted(found, key=lambda r: (r.first, -r.last)):
        if not live or run.last > live[-1].last:
            live.append(run)
    return live


def read_keyed(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table with one row per key."""
    runs = live_runs(spark, table)
    rows = spark.read.parquet(*[r.path for r in runs])
    return merge(rows) if len(runs) > 1 else rows


class KeyedTable:
    """Writer of one table, used for as long as a stream runs.

    ``merge`` takes rows of several batches and returns one row per key with the same
    columns; it must not matter in which steps rows are merged.  Runs that have
    been folded are removed one batch later, so that readers can finish.  This holds for
    runs that this writer wrote; those of an earlier writer stay beside the table's
    live ones, where no reader looks at them.
    """

    def __init__(self, table: str, merge: Callable[[DataFrame], DataFrame]):
        self.table, self.merge = table.rstrip("/"), merge
        self._written: set[str] = set()
        self._folded: list[str] = []

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.table}/batches_{first}_{last}"
        rows.write.mode("overwrite").parquet(path)
        self._written.add(path)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch; one that the table already holds changes nothing."""
        spark = batch.sparkSession
        for path in self._folded:
            files, folder = _path(spark, path)
            files.delete(folder, True)
        self._folded = []
        runs = live_runs(spark, self.table)
        if not any(r.first <= batch_id <= r.last for r in runs):
            self._write(self.merge(batch), batch_id, batch_id)
            runs = live_runs(spark, self.table)
        start, size = len(runs) - 1, runs[-1].size
        while start and runs[start - 1].size <= 2 * size:
            start -= 1
            size += runs[start].size
        folded = runs[start:]
        if len(folded) > 1:
            self._write(self.merge(spark.read.parquet(*[r.path for r in folded])), folded[0].first, folded[-1].last)
            names = [f"{self.table}/batches_{r.first}_{r.last}" for r in folded]
            self._folded = [n for n in names if n in self._written]
