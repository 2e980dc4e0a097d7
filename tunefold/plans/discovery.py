"""Discovery queries over a folder of landed tables: the keys each hop of a collection
run would request next, and where they were found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions import schemas
from tunefold.operators import discovery as K
from tunefold.operators.playlists import related_albums as related
from tunefold.plans.catalog import LandedCatalog
from tunefold.sources import documents as D
from tunefold.sources.tables import read_table


def _docs(spark: SparkSession, root: str, entity: str, ddl: str) -> DataFrame:
    return D.discovery_documents(read_table(spark, root, "landed_discovery"), entity, ddl)


def category_ids(spark: SparkSession, root: str) -> DataFrame:
    return K.category_ids(_docs(spark, root, "categories", schemas.CATEGORY_PAGE))


def category_playlists(spark: SparkSession, root: str) -> DataFrame:
    return K.category_playlists(_docs(spark, root, "catnewreleases", schemas.CATEGORY_PLAYLISTS))


def user_playlists(spark: SparkSession, root: str) -> DataFrame:
    return K.user_playlists(_docs(spark, root, "userplaylists", schemas.USER_PLAYLISTS))


def playlist_album_ids(spark: SparkSession, root: str) -> DataFrame:
    return K.playlist_album_ids(_docs(spark, root, "playlisttracks", schemas.PLAYLIST_TRACKS))


def first_track_artists(spark: SparkSession, root: str) -> DataFrame:
    entries = LandedCatalog(spark, root).album_entries((), ("artists",), named_only=False)
    return K.first_track_artists(entries)


def _playlist_keys(spark: SparkSession, root: str, include_users: bool = True) -> DataFrame:
    pairs = category_playlists(spark, root)
    if include_users:
        pairs = pairs.unionByName(user_playlists(spark, root))
    return pairs.select(F.concat_ws("~", "owner_id", "playlist_id").alias("request_key"))


def discovery_frontier(spark: SparkSession, root: str) -> DataFrame:
    fta = first_track_artists(spark, root)
    return K.frontier({
        "category": category_ids(spark, root),
        "playlist": _playlist_keys(spark, root),
        "album": playlist_album_ids(spark, root).select("album_id"),
        "artist": fta.select("artist_id"),
        "track": fta.select("track_id"),
    })


def album_request_batches(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    return K.batch_keys(playlist_album_ids(spark, root), "album_id", size)


def next_page_offsets(spark: SparkSession, root: str, step: int = 50) -> DataFrame:
    keys = _playlist_keys(spark, root, include_users=False)
    return K.next_page_offsets(keys, read_table(spark, root, "fetch_log"), "playlisttracks", step)


def enrich_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = playlist_album_ids(spark, root)
    entries = LandedCatalog(spark, root).album_entries(())
    holdings = entries.select(F.col("album.id").alias("album_id"), "object_key", "run_ts")
    return K.enrich_keys(keys, "album_id", holdings)


def related_albums(spark: SparkSession, root: str) -> DataFrame:
    """For every album on a playlist, the ten others whose playlists overlap most with its own."""
    return related(K.playlist_album_refs(_docs(spark, root, "playlisttracks", schemas.PLAYLIST_TRACKS)))
