"""Catalog queries over a folder of landed tables.

Each public function takes ``(spark, tables_root)`` and returns a DataFrame; nothing runs
until an action.  Queries parse only the album fields they need: a report on markets
never converts track lists, which hold most of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunefold.operators import normalize as N
from tunefold.operators import network
from tunefold.operators import reports as R
from tunefold.sources import documents as D
from tunefold.sources.tables import read_table

ALL_ALBUM_FIELDS = N.ALBUM_COLUMNS + ("genres", "available_markets", "images", "artists")
ALL_TRACK_FIELDS = N.TRACK_COLUMNS + ("available_markets", "artists")


class LandedCatalog:
    """Lazily parsed views of one tables folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def album_entries(self, album_fields=ALL_ALBUM_FIELDS, track_fields=None, named_only=True) -> DataFrame:
        docs = D.album_documents(self.table("landed_albums"), album_fields, track_fields)
        return D.album_entries(docs, named_only)

    def track_entries(self, track_fields=ALL_TRACK_FIELDS, album_fields=()) -> DataFrame:
        return D.track_entries(self.album_entries(album_fields, track_fields))

    def feature_objects(self) -> DataFrame:
        return D.feature_objects(self.table("landed_features"))

    # normalized tables
    def albums(self) -> DataFrame:
        return N.albums(self.album_entries(N.ALBUM_COLUMNS))

    def album_markets(self) -> DataFrame:
        return N.album_markets(self.album_entries(("available_markets",)))

    def album_artists(self) -> DataFrame:
        return N.album_artists(self.album_entries(("artists",)))

    def album_tracks(self) -> DataFrame:
        return N.album_tracks(self.track_entries(()))

    def track_markets(self) -> DataFrame:
        return N.track_markets(self.track_entries(("available_markets",)))

    def track_artists(self) -> DataFrame:
        return N.track_artists(self.track_entries(("artists",)))

    def tracks(self) -> DataFrame:
        return N.tracks_table(self.track_entries(N.TRACK_COLUMNS))

    def artists(self) -> DataFrame:
        return N.artists(self.track_entries(("artists",)))

    def all_artists(self) -> DataFrame:
        return N.all_artists(self.album_entries(("artists",)), self.track_entries(("artists",)))

    def audio_features(self) -> DataFrame:
        return N.audio_features(self.feature_objects())


# ---------------------------------------------------------------- query functions

def explode_albums(spark: SparkSession, root: str) -> DataFrame:
    return N.explode_albums(LandedCatalog(spark, root).album_entries(()))


def explode_tracks(spark: SparkSession, root: str) -> DataFrame:
    return N.explode_tracks(LandedCatalog(spark, root).track_entries(()))


def normalize_albums(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).albums()


def normalize_album_genres(spark: SparkSession, root: str) -> DataFrame:
    return N.album_genres(LandedCatalog(spark, root).album_entries(("genres",)))


def normalize_album_images(spark: SparkSession, root: str) -> DataFrame:
    return N.album_images(LandedCatalog(spark, root).album_entries(("images",)))


def normalize_album_markets(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).album_markets()


def normalize_album_artists(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).album_artists()


def normalize_album_tracks(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).album_tracks()


def normalize_track_markets(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).track_markets()


def normalize_track_artists(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).track_artists()


def normalize_tracks(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).tracks()


def normalize_artists(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).artists()


def all_artists(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).all_artists()


def normalize_audio_features(spark: SparkSession, root: str) -> DataFrame:
    return LandedCatalog(spark, root).audio_features()


def media_links(spark: SparkSession, root: str) -> DataFrame:
    entries = LandedCatalog(spark, root).album_entries(("artists", "available_markets"),
                                                      ("artists", "available_markets"))
    return N.media_links(entries)


def market_albums(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return R.market_albums(cat.album_markets(), cat.albums())


def market_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct albums per market.

    A market link and an albums-table row come from the same usable album entries (a
    non-null album with a non-empty id in a valid document), so every linked album is
    present in the albums table; the count therefore needs only the links, and the
    documents are parsed once, for their markets alone."""
    return R.market_release_counts(LandedCatalog(spark, root).album_markets())


def top_markets(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` markets offering the most distinct albums, all fetches merged."""
    return R.top_markets(market_release_counts(spark, root), n)


def album_credits(spark: SparkSession, root: str) -> DataFrame:
    cat = LandedCatalog(spark, root)
    return R.album_credits(cat.albums(), cat.album_artists(), cat.artists())


def top_albums(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return R.top_albums(album_credits(spark, root), n)


def rank_artists(spark: SparkSession, root: str) -> DataFrame:
    """How central every track-credited artist is in the web of joint track credits."""
    return network.rank_artists(normalize_track_artists(spark, root))
