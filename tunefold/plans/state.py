"""Current-state tables kept up to date day by day: albums and audio features."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.columns import newest, non_empty, utc_date
from tunefold.functions.schemas import FEATURE_MEASURES, FEATURE_NAMES
from tunefold.operators import normalize as N
from tunefold.operators.state import MERGES_PER_GENERATION, StateTable
from tunefold.session import work_folder
from tunefold.sources import documents as D
from tunefold.sources.tables import read_table

ALBUM_STATE = ("media_id string, run_ts timestamp, href string, label string, popularity bigint, "
               "release_date string, name string, uri string, first_seen date, last_seen date")
FEATURE_STATE = ("media_id string, run_ts timestamp, "
                 + ", ".join(f"{n} {t}" for n, t in FEATURE_MEASURES) + ", last_seen date")


def reduce_album_rows(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("media_id").agg(newest(("run_ts",) + N.ALBUM_COLUMNS).alias("_n"),
                                        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return best.select("media_id", "_n.run_ts", *[f"_n.{c}" for c in N.ALBUM_COLUMNS], "first_seen", "last_seen")


def reduce_feature_rows(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("media_id").agg(newest(("run_ts",) + FEATURE_NAMES).alias("_n"),
                                        F.max("last_seen").alias("last_seen"))
    return best.select("media_id", "_n.run_ts", *[f"_n.{c}" for c in FEATURE_NAMES], "last_seen")


def album_updates(landed_albums: DataFrame) -> DataFrame:
    """State rows of every album fetch, with its UTC run day as ``day``."""
    rows = D.album_entries(D.album_documents(landed_albums, N.ALBUM_COLUMNS))
    return rows.select(F.col("album.id").alias("media_id"), "run_ts",
                       *[F.col(f"album.{c}").alias(c) for c in N.ALBUM_COLUMNS],
                       utc_date("run_ts").alias("first_seen"), utc_date("run_ts").alias("last_seen"),
                       utc_date("run_ts").alias("day"))


def feature_updates(landed_features: DataFrame) -> DataFrame:
    """State rows of every keyed feature object, with its UTC run day as ``day``."""
    objects = D.feature_objects(landed_features).where(non_empty("id"))
    return objects.select(F.col("id").alias("media_id"), "run_ts", *FEATURE_NAMES,
                          utc_date("run_ts").alias("last_seen"), utc_date("run_ts").alias("day"))


def album_state(path: str) -> StateTable:
    """The table of every album's newest values and first and last sighting days."""
    return StateTable(path, ALBUM_STATE, reduce_album_rows)


def feature_state(path: str) -> StateTable:
    """The table of every track's newest audio features and last sighting day."""
    return StateTable(path, FEATURE_STATE, reduce_feature_rows)


def merge_days(state: StateTable, updates: DataFrame) -> DataFrame:
    """Merge every run day of ``updates`` in ascending order and return the state.

    The documents are parsed once; their narrow update rows are kept (memory, then disk)
    while the days are merged."""
    spark = updates.sparkSession
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r["day"] for r in updates.select("day").distinct().orderBy("day").collect()]
        for merged, day in enumerate(days, start=1):
            state.merge(updates.where(F.col("day") == F.lit(day)))
            if merged % MERGES_PER_GENERATION == 0:
                state.compact(spark)
    finally:
        updates.unpersist()
    return state.read(spark)


def merge_album_state_job(spark: SparkSession, root: str, state_path: str) -> DataFrame:
    return merge_days(album_state(state_path), album_updates(read_table(spark, root, "landed_albums"))).drop("run_ts")


def merge_audio_feature_state_job(spark: SparkSession, root: str, state_path: str) -> DataFrame:
    return merge_days(feature_state(state_path), feature_updates(read_table(spark, root, "landed_features"))).drop("run_ts")


def merge_album_state(spark: SparkSession, root: str) -> DataFrame:
    return merge_album_state_job(spark, root, work_folder(spark, "album-state"))


def merge_audio_feature_state(spark: SparkSession, root: str) -> DataFrame:
    return merge_audio_feature_state_job(spark, root, work_folder(spark, "feature-state"))
