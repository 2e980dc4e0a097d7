"""Dated Parquet snapshots of the catalog tables, and SQL views over them.

Layout: ``<root>/<table>/snapshot_date=YYYY-MM-DD[/media_type=...]/part-*.parquet``.
Writes use dynamic partition overwrite, so rewriting one day replaces exactly that day's
folders and leaves every other day alone; a rerun of a day is therefore idempotent.
Link tables are also partitioned by ``media_type`` so that album and track links of one
day live side by side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tunefold.functions.schemas import FEATURE_MEASURES

# Column types of every catalog output (partition columns excluded), used when reading
# snapshots back so that all-digit values are never re-typed by partition inference.
OUTPUT_SCHEMAS = {
    "albums": "media_id string, href string, label string, popularity bigint, release_date string, name string, uri string",
    "album_genres": "media_id string, genre string",
    "album_images": "media_id string, height bigint, width bigint, url string",
    "album_markets": "media_id string, market string",
    "album_artists": "media_id string, artist_id string",
    "album_tracks": "album_id string, track_id string",
    "track_markets": "media_id string, market string",
    "track_artists": "media_id string, artist_id string",
    "tracks": ("media_id string, name string, disc_number bigint, duration_ms bigint, explicit boolean, "
               "href string, preview_url string, track_number bigint, uri string"),
    "artists": "artist_id string, name string, href string, uri string",
    "audio_features": "media_id string, " + ", ".join(f"{n} {t}" for n, t in FEATURE_MEASURES),
}
OUTPUT_NAMES = tuple(OUTPUT_SCHEMAS)
LINK_TABLES = ("album_genres", "album_images", "album_markets", "album_artists", "track_markets", "track_artists")

#: Tables with many links for each item, whose rows already come by day when several days are written.
MARKET_TABLES = ("album_markets", "track_markets")

#: Which sources are read by Spark's version 1 readers, and whether version 2 counts rows by the files' footers.
_V1_SOURCES = "spark.sql.sources.useV1SourceList"
_COUNT_BY_FILE = "spark.sql.parquet.aggregatePushdown"


def partition_columns(table: str) -> list[str]:
    return ["snapshot_date", "media_type"] if table in LINK_TABLES else ["snapshot_date"]


def write_partitioned(df: DataFrame, path: str, columns: list[str], gather: bool = True) -> None:
    """Dynamic-overwrite write partitioned by ``columns``.

    The rebalance hint lets adaptive execution gather each partition value's rows into
    a few right-sized tasks (splitting large values, merging small ones), so a day is
    written as a handful of files instead of one file per task and day.  Without ``gather``
    rows are written where they are."""
    rows = df.hint("rebalance", *columns) if gather else df
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def write_snapshot(df: DataFrame, root: str, table: str) -> None:
    """Write rows carrying ``snapshot_date`` (and ``media_type`` for links), replacing
    only the partitions present in ``df``."""
    write_partitioned(df, f"{root.rstrip('/')}/{table}", partition_columns(table), gather=table not in MARKET_TABLES)


def write_day(df: DataFrame, root: str, table: str, day: dt.date) -> None:
    """Make ``df`` the whole snapshot of one day: what an earlier run of that day wrote goes,
    also where ``df`` is empty or lacks a media type."""
    path = f"{root.rstrip('/')}/{table}/snapshot_date={day.isoformat()}"
    inner = partition_columns(table)[1:]
    (df.hint("rebalance", *inner).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*inner).parquet(path))


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All snapshots of a table, with typed partition columns; empty when none exist."""
    parts = "snapshot_date date" + (", media_type string" if table in LINK_TABLES else "")
    schema = f"{OUTPUT_SCHEMAS[table]}, {parts}"
    try:
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def snapshot_row_counts(spark: SparkSession, root: str, days: DataFrame | None = None) -> DataFrame:
    """``(snapshot_date, output, row_count)`` of every written output, in one job.

    Parquet files tell how many rows they have.  Spark counts by that, without passing over
    the rows, for tables of its version 2 source that are grouped by all partition columns."""
    before = spark.conf.get(_V1_SOURCES)
    spark.conf.set(_COUNT_BY_FILE, "true")
    spark.conf.set(_V1_SOURCES, ",".join(s for s in before.split(",") if s.strip() != "parquet"))
    try:
        tables = {t: read_snapshot(spark, root, t) for t in OUTPUT_NAMES}
    finally:
        spark.conf.set(_V1_SOURCES, before)
    parts = [df.groupBy(*partition_columns(t)).agg(F.count(F.lit(1)).alias("rows")).select("snapshot_date", F.lit(t).alias("output"), "rows")
             for t, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("snapshot_date", "output").agg(F.sum("rows").alias("row_count"))


def register_views(spark: SparkSession, root: str, mode: str = "merged") -> None:
    """Expose every snapshot of every catalog table to SQL under the table's name.

    ``merged`` (the default) gives each key once across snapshots: the row of its latest
    snapshot for keyed tables (a later day holds a later fetch), and distinct rows for
    link tables.  ``all`` concatenates the snapshots as they are, so a key seen on k days
    appears k times; reports over ``all`` count such keys repeatedly.
    """
    keys = {"albums": "media_id", "tracks": "media_id", "artists": "artist_id",
            "audio_features": "media_id", "album_images": "media_id"}
    for table in OUTPUT_NAMES:
        df = read_snapshot(spark, root, table)
        if mode == "merged":
            cols = [c for c in df.columns if c != "snapshot_date"]
            if table in keys:
                order = ["snapshot_date"] + [c for c in cols if c != keys[table]]
                best = df.groupBy(keys[table]).agg(F.max(F.struct(*order)).alias("_n"))
                df = best.select(keys[table], *[F.col(f"_n.{c}").alias(c) for c in cols if c != keys[table]])
            else:
                df = df.select(*cols).distinct()
        elif mode != "all":
            raise ValueError(f"unknown snapshot mode {mode!r}")
        df.createOrReplaceTempView(table)
