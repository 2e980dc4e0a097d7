"""Catalog analytics over the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def album_runtime(albums: DataFrame, album_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Tracks per album and their total duration (null when no linked duration)."""
    linked = (album_tracks.join(tracks.select(F.col("media_id").alias("track_id"), "duration_ms"), "track_id", "left")
              .groupBy("album_id").agg(F.countDistinct("track_id").alias("track_count"),
                                       F.sum("duration_ms").alias("total_duration_ms")))
    return (albums.select("media_id").join(linked.withColumnRenamed("album_id", "media_id"), "media_id", "left")
            .select("media_id", F.coalesce("track_count", F.lit(0)).cast("bigint").alias("track_count"),
                    F.col("total_duration_ms").cast("bigint").alias("total_duration_ms")))


def explicit_share_by_market(track_markets: DataFrame, tracks: DataFrame) -> DataFrame:
    """Tracks per market and the share flagged explicit; each link and each track comes once."""
    flags = tracks.select("media_id", F.coalesce(F.col("explicit"), F.lit(False)).alias("explicit"))
    # there are many links for each track, so the tracks are hashed and the links needn't be sorted
    rows = track_markets.select("media_id", "market").join(flags.hint("shuffle_hash"), "media_id", "left")
    agg = rows.groupBy("market").agg(F.count("media_id").alias("tracks"), F.count(F.when(F.col("explicit"), 1)).alias("explicit_tracks"))
    return agg.withColumn("explicit_share", F.col("explicit_tracks") / F.col("tracks"))


def release_year_counts(albums: DataFrame) -> DataFrame:
    """Albums per release year (null when the date does not start with four digits) and
    how many give a full ``YYYY-MM-DD`` date."""
    year = F.when(F.col("release_date").rlike("^[0-9]{4}"), F.substring("release_date", 1, 4).cast("int"))
    full = F.col("release_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return (albums.groupBy(year.alias("release_year"))
            .agg(F.count(F.lit(1)).alias("albums"), F.count(F.when(full, 1)).alias("full_dates")))


def artist_album_counts(album_artists: DataFrame, all_artists: DataFrame) -> DataFrame:
    """Distinct albums per album-level credited artist, with the artist's name."""
    counts = album_artists.groupBy("artist_id").agg(F.countDistinct("media_id").alias("albums"))
    return counts.join(all_artists.select("artist_id", "name"), "artist_id", "left").select("artist_id", "name", "albums")


def market_catalog_coverage(album_markets: DataFrame, track_markets: DataFrame) -> DataFrame:
    """Albums and tracks offered per market, from links that come once each; 0 where a market has none."""
    a = album_markets.groupBy("market").agg(F.count("media_id").alias("albums"))
    t = track_markets.groupBy("market").agg(F.count("media_id").alias("tracks"))
    return (a.join(t, "market", "full_outer")
            .select("market", F.coalesce("albums", F.lit(0)).alias("albums"), F.coalesce("tracks", F.lit(0)).alias("tracks")))


def tracks_with_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Tracks joined to their audio features."""
    f = features.select("media_id", F.col("duration_ms").alias("feature_duration_ms"), "danceability", "energy", "valence")
    return tracks.select("media_id", "name", "duration_ms").join(f, "media_id", "inner")


def tracks_missing_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Tracks without any audio-feature object."""
    return tracks.select("media_id", "name").join(features.select("media_id"), "media_id", "left_anti")


def most_playlisted(album_playlists: DataFrame, album_names, n: int = 10) -> DataFrame:
    """The ``n`` albums on the most playlists, named where the album was landed.

    ``album_names`` maps a DataFrame of album ids to ``(media_id, name)``; it receives only
    the ``n`` winners, so names are resolved for ten albums rather than the catalog."""
    top = album_playlists.orderBy(F.col("playlists").desc(), F.col("album_id").asc()).limit(n)
    names = album_names(top.select("album_id"))
    return (top.join(names.withColumnRenamed("media_id", "album_id"), "album_id", "left")
            .select("album_id", "playlists", "name").orderBy(F.col("playlists").desc(), F.col("album_id").asc()))


def unfetched_album_ids(album_playlists: DataFrame, albums: DataFrame) -> DataFrame:
    """Referenced album ids that no valid landed document holds."""
    return album_playlists.join(albums.select(F.col("media_id").alias("album_id")), "album_id", "left_anti")
