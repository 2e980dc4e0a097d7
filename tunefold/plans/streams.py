"""Streaming queries over a folder of landed tables.

Each query runs its streaming job over the tables as they stand (every file that has
landed), with its checkpoint and outputs in a fresh work folder, and returns the job's
final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunefold.session import work_folder
from tunefold.sources.tables import LANDED_TABLES
from tunefold.streaming import jobs as J
from tunefold.streaming.sources import table_glob


def stream_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "stream-dead-letters")
    return J.stream_dead_letters(spark, {t: table_glob(root, t) for t in LANDED_TABLES},
                                 f"{work}/dead_letters", f"{work}/checkpoint")


def stream_fetch_error_counts(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "stream-fetch-errors")
    return J.stream_fetch_error_counts(spark, table_glob(root, "fetch_log"), f"{work}/counts", f"{work}/checkpoint")


def stream_top_markets(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "stream-top-markets")
    return J.stream_top_markets(spark, table_glob(root, "landed_albums"), f"{work}/top", f"{work}/checkpoint")


def stream_feature_upsert(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "stream-feature-upsert")
    return J.stream_feature_upsert(spark, table_glob(root, "landed_features"), f"{work}/state", f"{work}/checkpoint")


def structure_incremental(spark: SparkSession, root: str) -> DataFrame:
    work = work_folder(spark, "structure-incremental")
    return J.structure_incremental(spark, table_glob(root, "landed_albums"), table_glob(root, "landed_features"),
                                   work, f"{work}/checkpoint")
