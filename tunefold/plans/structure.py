"""Structuring jobs: landed album and audio-feature documents into dated catalog snapshots."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.columns import utc_date
from tunefold.operators import normalize as N
from tunefold.operators.history import market_changes
from tunefold.operators import quality as Q
from tunefold.operators import reports as R
from tunefold.plans.catalog import ALL_ALBUM_FIELDS, ALL_TRACK_FIELDS
from tunefold.session import work_folder
from tunefold.sources import documents as D
from tunefold.sources import landing
from tunefold.sources import snapshots as S
from tunefold.sources.tables import read_table, with_entity

#: How many files a task may write at once before it sorts its rows by partition.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start and end instants of a UTC day, as literals Parquet can prune on."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def on_day(df: DataFrame, day: dt.date, column: str = "run_ts") -> DataFrame:
    start, end = day_bounds(day)
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def build_outputs(entries: DataFrame, objects: DataFrame, by: tuple[str, ...] = (),
                  only: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The eleven catalog outputs of parsed album entries (with tracks) and feature
    objects, or the ``only`` ones named."""
    tracks = D.track_entries(entries)
    outputs = {
        "albums": N.albums(entries, by),
        "album_genres": N.album_genres(entries, by),
        "album_images": N.album_images(entries, by),
        "album_markets": N.album_markets(entries, by, together=by),
        "album_artists": N.album_artists(entries, by),
        "album_tracks": N.album_tracks(tracks, by),
        "track_markets": N.track_markets(tracks, by, together=by),
        "track_artists": N.track_artists(tracks, by),
        "tracks": N.tracks_table(tracks, by),
        "artists": N.artists(tracks, by),
        "audio_features": N.audio_features(objects, by),
    }
    return {k: v for k, v in outputs.items() if only is None or k in only}


def parse_landed(landed_albums: DataFrame, landed_features: DataFrame, dated: bool):
    """Usable album entries (all fields, with tracks) and feature objects of landed rows;
    with ``dated`` both carry their UTC run day as ``snapshot_date``."""
    entries = D.album_entries(D.album_documents(landed_albums, ALL_ALBUM_FIELDS, ALL_TRACK_FIELDS))
    objects = D.feature_objects(landed_features)
    if dated:
        entries = entries.withColumn("snapshot_date", utc_date("run_ts"))
        objects = objects.withColumn("snapshot_date", utc_date("run_ts"))
    return entries, objects


def write_outputs(outputs: dict[str, DataFrame], out_root: str, day: dt.date | None = None,
                  concurrent: int = 4) -> None:
    """Write every output as a snapshot.  The writes are independent Spark jobs, so up to
    ``concurrent`` of them are submitted at once and share the cluster's cores; a
    failure in any write is raised.  A task holds rows of few days, so it keeps a file open
    for each of them rather than sort the rows by day."""
    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        if day is not None:
            S.write_day(df, out_root, name, day)
        else:
            S.write_snapshot(df, out_root, name)

    if not outputs:
        return
    conf = next(iter(outputs.values())).sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "8")
    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
            list(pool.map(write, outputs.items()))
    finally:
        conf.set(_OPEN_FILES, before)


def write_parsed_outputs(entries: DataFrame, objects: DataFrame, out_root: str, day: dt.date | None = None,
                         by: tuple[str, ...] = (), only: tuple[str, ...] | None = None) -> None:
    """Derive and write the outputs from documents parsed once.

    The parsed album entries and feature objects are kept (memory, then local disk)
    while the outputs are written, so each document is parsed a single time however
    many outputs it feeds."""
    entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    objects = objects.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_outputs(build_outputs(entries, objects, by, only), out_root, day)
    finally:
        entries.unpersist()
        objects.unpersist()


def quarantine(spark: SparkSession, landed: list[tuple[str, DataFrame]], out_root: str,
               day: dt.date | None = None) -> None:
    """Write the documents that are not JSON at all to ``<out>/dead_letters`` by run day.

    With ``day`` they become that day's only dead letters, so those of documents that were
    corrected since go.
    """
    docs = None
    for table, df in landed:
        part = with_entity(df, table).select("object_key", "entity", "run_ts", "landed_at", "payload")
        docs = part if docs is None else docs.unionByName(part)
    if day is not None:
        S.write_day(Q.malformed_documents(docs), out_root, "dead_letters", day)
        return
    dead = Q.malformed_documents(docs).withColumn("snapshot_date", utc_date("run_ts"))
    S.write_partitioned(dead, f"{out_root.rstrip('/')}/dead_letters", ["snapshot_date"])


def structure_documents(spark: SparkSession, landed_albums: DataFrame, landed_features: DataFrame,
                        out_root: str, day: dt.date) -> DataFrame:
    """The daily job's core: one day's album and feature rows into the eleven outputs,
    written as that day's snapshot; returns ``(output, row_count)``.

    Unparseable documents go to ``dead_letters``; the documents are parsed once and the
    outputs derived from the parsed rows; rerunning a day rewrites the same partitions
    with the same rows."""
    quarantine(spark, [("landed_albums", landed_albums), ("landed_features", landed_features)], out_root, day)
    entries, objects = parse_landed(landed_albums, landed_features, dated=False)
    write_parsed_outputs(entries, objects, out_root, day)
    counts = S.snapshot_row_counts(spark, out_root).where(F.col("snapshot_date") == F.lit(day))
    names = spark.createDataFrame([(n,) for n in S.OUTPUT_NAMES], "output string")
    return (names.join(counts.drop("snapshot_date"), "output", "left")
            .select("output", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def structure_day_job(spark: SparkSession, root: str, out_root: str, day: dt.date) -> DataFrame:
    """The daily job over a folder of landed tables: the day's rows (by run time) are
    selected with a range on ``run_ts`` that reaches the Parquet scan."""
    return structure_documents(spark, on_day(read_table(spark, root, "landed_albums"), day),
                               on_day(read_table(spark, root, "landed_features"), day), out_root, day)


def structure_store_day_job(spark: SparkSession, store: str, out_root: str, day: dt.date) -> DataFrame:
    """The daily job over the landing store: only that day's ``albums`` and
    ``audiofeatures`` folders are listed and read (partition pruning), which is what keeps
    a daily run independent of the size of the history."""
    cols = ["object_key", "run_ts", "landed_at", "payload"]
    albums = landing.read_day(spark, store, "albums", day).select(*cols)
    # the outputs key on the feature object's own id; the request's track id is not needed
    features = landing.read_day(spark, store, "audiofeatures", day).select(
        "object_key", F.lit(None).cast("string").alias("track_id"), "run_ts", "landed_at", "payload")
    return structure_documents(spark, albums, features, out_root, day)


def newest_run_day(spark: SparkSession, root: str) -> dt.date:
    """UTC day of the newest album run, the default day of the daily job."""
    row = read_table(spark, root, "landed_albums").agg(F.max(utc_date("run_ts")).alias("d")).first()
    return row["d"] or dt.date(1970, 1, 1)


def structure_day(spark: SparkSession, root: str) -> DataFrame:
    return structure_day_job(spark, root, work_folder(spark, "structure-day"), newest_run_day(spark, root))


# ---------------------------------------------------------------- all days at once

def dated_album_entries(spark: SparkSession, root: str, album_fields=N.ALBUM_COLUMNS) -> DataFrame:
    docs = D.album_documents(read_table(spark, root, "landed_albums"), album_fields)
    return D.album_entries(docs).withColumn("snapshot_date", utc_date("run_ts"))


def album_daily_snapshots_job(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Every run day's deduplicated albums, written side by side by ``snapshot_date`` in
    one pass (grouping by day and album), then read back."""
    daily = N.albums(dated_album_entries(spark, root), by=("snapshot_date",))
    S.write_snapshot(daily, out_root, "albums")
    return S.read_snapshot(spark, out_root, "albums").select(
        "snapshot_date", "media_id", "href", "label", "popularity", "release_date", "name", "uri")


def album_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return album_daily_snapshots_job(spark, root, work_folder(spark, "album-snapshots"))


def top_markets_all_snapshots(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    entries = dated_album_entries(spark, root, ("available_markets",))
    days_present = entries.select("snapshot_date", F.col("album.id").alias("media_id")).distinct()
    days_listed = N.album_markets(entries, by=("snapshot_date",)).select("snapshot_date", "media_id", "market")
    return R.top_markets_all_snapshots(days_present, days_listed, n)


def popularity_movers(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Albums whose popularity rose most between their first and last fetched day."""
    daily = N.albums(dated_album_entries(spark, root), by=("snapshot_date",)).where(F.col("popularity").isNotNull())
    spans = daily.groupBy("media_id").agg(
        F.min(F.struct("snapshot_date", "popularity")).alias("first"),
        F.max(F.struct("snapshot_date", "popularity")).alias("last"),
        F.countDistinct("snapshot_date").alias("days"))
    movers = spans.where(F.col("days") >= 2).select(
        "media_id", F.col("first.popularity").alias("first_popularity"),
        F.col("last.popularity").alias("last_popularity"),
        (F.col("last.popularity") - F.col("first.popularity")).alias("change"))
    return movers.orderBy(F.col("change").desc(), F.col("media_id").asc()).limit(n)


def scan_album_day_job(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """One UTC run day of album documents, parsed with the declared schema: one row per
    valid document with its album slots and null slots.  The day's bounds reach the
    Parquet scan as a range on ``run_ts``; copies of a key are removed on these rows."""
    docs = D.album_documents(on_day(read_table(spark, root, "landed_albums"), day), ())
    return (docs.select("object_key", "run_ts", F.size("albums").cast("int").alias("album_slots"),
                        F.size(F.filter("albums", lambda a: a.isNull())).cast("int").alias("null_albums"))
            .dropDuplicates(["object_key"]))


def scan_album_day(spark: SparkSession, root: str) -> DataFrame:
    return scan_album_day_job(spark, root, newest_run_day(spark, root))


def snapshot_market_changes(spark: SparkSession, root: str) -> DataFrame:
    """Markets gained and lost by the watched albums between the days on which they were fetched."""
    docs = D.album_documents(read_table(spark, root, "landed_rechecks"), ("available_markets",))
    return market_changes(D.album_entries(docs))
