"""Catalog analytics and approximate queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions import schemas
from tunefold.functions.columns import non_empty
from tunefold.operators import analytics as A
from tunefold.operators import approx as AP
from tunefold.operators import normalize as N
from tunefold.plans import discovery as DI
from tunefold.plans.catalog import LandedCatalog
from tunefold.sources import documents as D
from tunefold.sources.tables import read_table


def album_runtime(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return A.album_runtime(cat.albums(), cat.album_tracks(), cat.tracks())


def explicit_share_by_market(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return A.explicit_share_by_market(cat.track_markets(), cat.tracks())


def release_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.release_year_counts(LandedCatalog(spark, root).albums())


def artist_album_counts(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return A.artist_album_counts(cat.album_artists(), cat.all_artists())


def market_catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return A.market_catalog_coverage(cat.album_markets(), cat.track_markets())


def tracks_with_features(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return A.tracks_with_features(cat.tracks(), cat.audio_features())


def tracks_missing_features(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return A.tracks_missing_features(cat.tracks(), cat.audio_features())


def most_playlisted_albums(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    cat = LandedCatalog(spark, root)

    def names(ids: DataFrame) -> DataFrame:
        # ids holds at most n rows (a top-n result), so broadcasting it is bounded
        wanted = F.broadcast(ids.select(F.col("album_id").alias("wanted")))
        entries = cat.album_entries(N.ALBUM_COLUMNS)
        entries = entries.join(wanted, F.col("album.id") == F.col("wanted"), "left_semi")
        return N.albums(entries).select("media_id", "name")

    return A.most_playlisted(DI.playlist_album_ids(spark, root), names, n)


def unfetched_album_ids(spark: SparkSession, root: str) -> DataFrame:
    return A.unfetched_album_ids(DI.playlist_album_ids(spark, root), LandedCatalog(spark, root).albums())


def approx_distinct_albums_per_market(spark: SparkSession, root: str) -> DataFrame:
    entries = LandedCatalog(spark, root).album_entries(("available_markets",))
    links = (entries.select(F.col("album.id").alias("media_id"), F.explode("album.available_markets").alias("market"))
             .where(F.col("market").isNotNull()))
    return AP.approx_distinct_per_group(links, "market", "media_id", "approx_albums")


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_quantiles(LandedCatalog(spark, root).tracks().select("duration_ms"), "duration_ms")


def approx_hot_albums(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    docs = D.discovery_documents(read_table(spark, root, "landed_discovery"), "playlisttracks", schemas.PLAYLIST_TRACKS)
    items = (docs.select("object_key", F.posexplode("doc.items").alias("position", "i"))
             .select("object_key", "position", F.col("i.track.album.id").alias("album_id"))
             .where(non_empty("album_id"))
             .dropDuplicates(["object_key", "position"]))
    return AP.heavy_hitters(items, "album_id", share)
