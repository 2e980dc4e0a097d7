"""Streaming reads of landed tables.

A landed table is read as a file stream: every Parquet file that appears under its path
(or matches its glob) is one unit of arrival.  Schemas are taken from the files already
there, never inferred per batch, and ``maxFilesPerTrigger`` bounds a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_glob(root: str, name: str) -> str:
    """A glob matching a table stored as ``<name>.parquet`` (a file or a folder) and any
    further files landed beside it under the same prefix."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
