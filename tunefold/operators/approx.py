"""Approximate aggregates: sketches instead of exact distinct counts or sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(rows: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per ``group``.

    Only sketches are shuffled (partial aggregation), never the distinct pairs; a relative
    standard deviation of 1% keeps estimates well within 5%."""
    return rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(values: DataFrame, column: str, quantiles=(0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles of a column with rank error at most ``1 / accuracy`` of the row count."""
    qs = list(quantiles)
    agg = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                             F.col("v").alias(column))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col(f"z.{column}").cast("bigint").alias(column))


def heavy_hitters(items: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all items, with their item counts.

    Counts are combined map-side, so only one partial count per key and partition is
    shuffled.  The item total is a single number computed first."""
    total = items.count()
    counts = items.groupBy(key).agg(F.count(F.lit(1)).alias("approx_items"))
    return (counts.where(F.col("approx_items") >= F.lit(total * share))
            .select(key, F.col("approx_items").cast("double").alias("approx_items")))
