"""A collection run as a table job: categories -> playlists -> playlist tracks -> albums
-> artists and audio features, followed through landed documents hop by hop.

Each hop derives its keys from the documents the previous hop reached, requests each
key once (album and artist ids in batches of at most ten), looks the requests up in the
landed documents, records keys that no document answers as dead letters, and lands the
documents it reached before the next hop is derived.  Landing a hop (writing it and
reading it back) also cuts the plan's lineage, so later hops never recompute earlier ones.
The keys of a hop and the documents that answer them are written for the same reason: each
is needed several times, and documents are parsed to find it.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions import schemas
from tunefold.functions.columns import non_empty
from tunefold.operators import discovery as K
from tunefold.session import work_folder
from tunefold.sources import documents as D
from tunefold.sources.landing import land
from tunefold.sources.tables import DOCUMENTS_AT_ONCE, read_table

PAGE_STEP = 50
BATCH_SIZE = 10
HOP_SCHEMA = "object_key string, entity string, request_key string, page_offset bigint, run_ts timestamp, payload string"


class CollectionRun:
    """State of one run: where hops, dead letters and offsets are written."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark = spark
        self.root = root
        self.out = out.rstrip("/")

    def land_hop(self, hop: int, docs: DataFrame) -> DataFrame:
        """Write the documents a hop reached (each key once) and read them back."""
        rows = docs.select(*[F.col(c.split()[0]) for c in HOP_SCHEMA.split(", ")]).dropDuplicates(["object_key"])
        path = f"{self.out}/hops/hop={hop}"
        rows.write.mode("overwrite").option("parquet.block.row.count.limit", DOCUMENTS_AT_ONCE).parquet(path)
        return self.spark.read.schema(HOP_SCHEMA).parquet(path)

    def land_keys(self, hop: int, keys: DataFrame) -> DataFrame:
        """Write the keys a hop requests (each once, none empty) and read them back."""
        path = f"{self.out}/keys/hop={hop}"
        keys.select("key").where(non_empty("key")).distinct().write.mode("overwrite").parquet(path)
        return self.landed_keys(hop)

    def landed_keys(self, hop: int) -> DataFrame:
        return self.spark.read.schema("key string").parquet(f"{self.out}/keys/hop={hop}")

    def dead_letters(self, hop: int, requested: DataFrame, answered: DataFrame) -> None:
        """Requested keys no landed document answered, as ``(hop, entity, key, error)``."""
        missing = requested.join(answered, "key", "left_anti")
        (missing.select(F.lit(hop).alias("hop"), "entity", "key", F.lit("not found").alias("error"))
         .write.mode("overwrite").parquet(f"{self.out}/dead_letters/hop={hop}"))


def _discovery(spark: SparkSession, root: str, entity: str) -> DataFrame:
    disc = read_table(spark, root, "landed_discovery").where(F.col("entity") == entity)
    return disc.where(D.is_json("payload")).select("object_key", "entity", "request_key", "page_offset", "run_ts", "payload")


def _unrequested(docs: DataFrame, entity: str, request_key: Column | None = None) -> DataFrame:
    """Landed rows of a table without pages in the shape of a hop."""
    key = F.lit(None).cast("string") if request_key is None else request_key
    return docs.select("object_key", F.lit(entity).alias("entity"), key.alias("request_key"),
                       F.lit(None).cast("bigint").alias("page_offset"), "run_ts", "payload")


def _parse(hop_docs: DataFrame, ddl: str) -> DataFrame:
    return D.evaluate_once(hop_docs, ["object_key", "request_key"], doc=D.parse_document("payload", ddl))


def _by_request_key(run: CollectionRun, hop: int, entity: str, keys: DataFrame) -> DataFrame:
    """Documents of ``entity`` whose request key is one of ``keys`` (each requested once)."""
    requested = run.land_keys(hop, keys).withColumn("entity", F.lit(entity))
    docs = _discovery(run.spark, run.root, entity)
    landed = run.land_hop(hop, docs.join(requested.select(F.col("key").alias("request_key")), "request_key", "left_semi"))
    run.dead_letters(hop, requested, landed.select(F.col("request_key").alias("key")).distinct())
    return landed


def _batched_holdings(run: CollectionRun, hop: int, entity: str, keys: DataFrame, holdings: DataFrame) -> DataFrame:
    """Look landed keys up in batches of at most ten; ``holdings`` maps ``key`` to documents."""
    batches = K.batch_keys(keys, "key", BATCH_SIZE)
    (batches.write.mode("overwrite").parquet(f"{run.out}/requests/hop={hop}"))
    requested = (run.spark.read.parquet(f"{run.out}/requests/hop={hop}")
                 .select(F.explode("keys").alias("key")).withColumn("entity", F.lit(entity)))
    path = f"{run.out}/answers/hop={hop}"
    holdings.join(requested.select("key"), "key", "left_semi").write.mode("overwrite").parquet(path)
    answered = run.spark.read.schema("key string, object_key string").parquet(path)
    run.dead_letters(hop, requested, answered.select("key").distinct())
    return answered


def expand_catalog_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run all hops and land their documents under ``out``; returns ``(object_key, entity)`` of every document reached."""
    run = CollectionRun(spark, root, out)

    hop0 = run.land_hop(0, _discovery(spark, root, "categories"))
    cats = K.category_ids(_parse(hop0, schemas.CATEGORY_PAGE)).select(F.col("category_id").alias("key"))

    hop1 = _by_request_key(run, 1, "catnewreleases", cats)
    pairs = K.category_playlists(_parse(hop1, schemas.CATEGORY_PLAYLISTS))
    playlist_keys = pairs.select(F.concat_ws("~", "owner_id", "playlist_id").alias("key"))

    hop2 = _by_request_key(run, 2, "playlisttracks", playlist_keys)
    (hop2.groupBy("request_key").agg((F.max("page_offset") + F.lit(PAGE_STEP)).alias("next_offset"))
     .write.mode("overwrite").parquet(f"{run.out}/page_offsets"))
    album_keys = run.land_keys(3, K.playlist_album_refs(_parse(hop2, schemas.PLAYLIST_TRACKS))
                               .select(F.col("album_id").alias("key")))

    landed_albums = read_table(spark, root, "landed_albums")
    album_docs = D.album_documents(landed_albums, (), ("artists",))
    album_entries = D.album_entries(album_docs)
    holdings = album_entries.select(F.col("album.id").alias("key"), "object_key").distinct()
    reached_albums = _batched_holdings(run, 3, "albums", album_keys, holdings)
    album_doc_keys = reached_albums.select("object_key").distinct()
    hop3 = run.land_hop(3, _unrequested(landed_albums.join(album_doc_keys, "object_key", "left_semi"), "albums"))

    hop3_entries = D.album_entries(D.album_documents(hop3, (), ("artists",)), named_only=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first_tracks = run.land_keys(5, hop3_entries.select(F.get(F.col("album.tracks.items"), 0).getField("id").alias("key")))
        first = run.land_keys(4, K.first_track_artists(hop3_entries, named_only=False).select(F.col("artist_id").alias("key")))
    finally:
        hop3_entries.unpersist()
    artist_docs = D.artist_documents(read_table(spark, root, "landed_artists"))
    artist_holdings = (artist_docs.select("object_key", F.explode("artists").alias("a"))
                       .where(F.col("a").isNotNull() & non_empty(F.col("a.id")))
                       .select(F.col("a.id").alias("key"), "object_key").distinct())
    reached_artists = _batched_holdings(run, 4, "artists", first, artist_holdings)

    features = read_table(spark, root, "landed_features").where(D.is_json("payload"))
    track_keys = first_tracks.withColumn("entity", F.lit("audiofeatures"))
    reached_features = features.join(track_keys.select(F.col("key").alias("track_id")), "track_id", "left_semi")
    hop5 = run.land_hop(5, _unrequested(reached_features, "audiofeatures", F.col("track_id")))
    run.dead_letters(5, track_keys, hop5.select(F.col("request_key").alias("key")).distinct())

    artist_keys = reached_artists.select("object_key").distinct()
    run.land_hop(4, _unrequested(read_table(spark, root, "landed_artists").join(artist_keys, "object_key", "left_semi"), "artists"))
    parts = [spark.read.schema(HOP_SCHEMA).parquet(f"{run.out}/hops/hop={h}").select("object_key", "entity") for h in range(6)]
    return reduce(DataFrame.unionByName, parts).distinct()


def collect_audio_analysis_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the hops, then look up the audio analysis of every first track they reached.

    Every track is requested once; its newest readable analysis is landed unchanged under
    ``<out>/store``.  Returns ``(track_id, object_key, error)``, and writes the misses as
    dead letters."""
    expand_catalog_job(spark, root, out)
    tracks = CollectionRun(spark, root, out).landed_keys(5).select(F.col("key").alias("track_id"))
    landed = read_table(spark, root, "landed_analysis")
    readable = D.evaluate_once(landed, ["track_id", "object_key", "run_ts"], found=D.parse_document("payload", "struct<meta:variant>"))
    K.enrich_keys(tracks, "track_id", readable.where("found is not null")).write.mode("overwrite").parquet(f"{out}/analysis")
    answers = spark.read.schema("track_id string, object_key string, error string").parquet(f"{out}/analysis")
    found = landed.join(answers.select("object_key").where("object_key is not null"), "object_key", "left_semi")
    land(found.withColumn("entity", F.lit("audioanalysis")), f"{out}/store")
    (answers.where("error is not null").select(F.lit(6).alias("hop"), F.lit("audioanalysis").alias("entity"), F.col("track_id").alias("key"), "error")
     .write.mode("overwrite").parquet(f"{out}/dead_letters/hop=6"))
    return answers


def collect_audio_analysis(spark: SparkSession, root: str) -> DataFrame:
    return collect_audio_analysis_job(spark, root, work_folder(spark, "analysis-run"))


def expand_catalog(spark: SparkSession, root: str) -> DataFrame:
    return expand_catalog_job(spark, root, work_folder(spark, "collection-run"))
