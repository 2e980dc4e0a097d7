"""Repeatable train/test splits keyed on an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.columns import split_bucket


def assign_split(df: DataFrame, key: str, seed: int = 123, fraction: float = 0.7) -> DataFrame:
    """Add ``bucket`` (see :func:`split_bucket`) and ``split``: 'train' when the bucket is
    below ``round(fraction * 10000)``, else 'test'.  Every copy of an id lands on the same
    side, and the split never depends on partitioning."""
    cut = int(round(fraction * 10_000))
    return (df.withColumn("bucket", split_bucket(key, seed))
            .withColumn("split", F.when(F.col("bucket") < cut, F.lit("train")).otherwise(F.lit("test"))))


def split_sizes(df: DataFrame) -> DataFrame:
    """Rows on each side present: ``(split, rows)``."""
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
