"""Current-state tables kept as a log of merged rows and reduced when they are read.

A merge only appends its own rows, already reduced to one per key, so its cost depends on
the batch and never on the size of the state.  Reading reduces the log to one row per key.
The reduction must not depend on order or repetition (newest values by a struct ``max``,
first and last sightings by ``min`` and ``max``).  Merging a batch twice, merging batches in
another order or stopping a merge half-way and running it again then gives the same state.

Layout: ``<path>/g<number>/part-*.parquet``.  Merges append to the newest complete
generation.  :meth:`StateTable.compact` writes the reduced rows as the next one, which counts
once its ``_SUCCESS`` marker exists.  Nothing is ever deleted or replaced: older generations
stay readable for jobs that began on them, and may be removed by a storage rule later.
One writer at a time may merge or compact.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Merges after which the jobs compact a log, so that reads open a bounded number of them.
MERGES_PER_GENERATION = 32


@dataclass(frozen=True)
class StateTable:
    """The state table at ``path``: rows of ``schema``, made one per key by ``reduce``."""

    path: str
    schema: str
    reduce: Callable[[DataFrame], DataFrame]

    def _generations(self, spark: SparkSession) -> dict[int, bool]:
        """Number of every generation, and whether it was written to the end."""
        jvm = spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return {}
        names = [entry.getPath().getName() for entry in files.listStatus(root)]
        return {int(name[1:]): files.exists(jvm.org.apache.hadoop.fs.Path(root, f"{name}/_SUCCESS"))
                for name in names if re.fullmatch(r"g\d+", name)}

    def _folder(self, number: int) -> str:
        return f"{self.path.rstrip('/')}/g{number:06d}"

    def _current(self, spark: SparkSession) -> int:
        # generation 0 is the log before any compaction; it needs no marker, as rows of a
        # merge that was cut short are true rows, and running the merge again adds the rest
        return max((number for number, complete in self._generations(spark).items() if complete), default=0)

    def merge(self, updates: DataFrame) -> None:
        """Add rows of the table's schema to the state; other columns are ignored."""
        spark = updates.sparkSession
        columns = spark.createDataFrame([], self.schema).columns
        self.reduce(updates.select(*columns)).write.mode("append").parquet(self._folder(self._current(spark)))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key; no rows before the first merge."""
        current = self._current(spark)
        if current not in self._generations(spark):
            return spark.createDataFrame([], self.schema)
        return self.reduce(spark.read.schema(self.schema).parquet(self._folder(current)))

    def compact(self, spark: SparkSession) -> None:
        """Write the reduced state as a new generation, to which later merges append."""
        following = max(self._generations(spark), default=0) + 1
        self.read(spark).write.parquet(self._folder(following))
