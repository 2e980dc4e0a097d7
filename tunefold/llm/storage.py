"""Intermediate tables of one run, written to the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunefold.session import work_folder


#: Whether Spark removes a query's shuffle files once the query has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes intermediate tables as Parquet and reads them back.

    A written table cuts the lineage and outlives lost executors.  All tables of one
    instance lie in a new folder of their own; :meth:`drop` removes one of them once
    nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_folder(spark, name)
        self._count = 0
        self._saved: dict[str, DataFrame] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self.folder}/{self._count:03d}-{name}"
        before = self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")  # the table replaces them
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved[path] = saved
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that this instance wrote."""
        for path in [p for p, df in self._saved.items() if df is saved]:
            del self._saved[path]
            jvm = self.spark._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
