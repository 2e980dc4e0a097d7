"""Normalization of album and audio-feature documents into catalog tables.

Every table is keyed; when a key is fetched several times (the collector never remembers
what it fetched, so the same album lands in many runs) the newest fetch wins: the
largest ``run_ts``, then the larger value of each further column in table order, nulls
lowest.  That rule is a plain ``max`` over a struct, which Spark aggregates partially
on the map side, so an album that sits in a tenth of all documents never lands in one
task.  Link tables are whole-row distinct, also with map-side combining.  Market links are
made distinct as whole lists, because an item has many markets and mostly the same ones in
every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.columns import newest, non_empty
from tunefold.functions.schemas import FEATURE_NAMES

ALBUM_COLUMNS = ("href", "label", "popularity", "release_date", "name", "uri")
TRACK_COLUMNS = ("name", "disc_number", "duration_ms", "explicit", "href", "preview_url",
                 "track_number", "uri")
ARTIST_COLUMNS = ("name", "href", "uri")


def _newest_by_key(rows: DataFrame, key: str, out_key: str, columns: tuple[str, ...],
                   by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``by + key`` holding the newest values of ``columns`` (rows carry ``run_ts``)."""
    best = rows.groupBy(*by, F.col(key).alias(out_key)).agg(newest(("run_ts",) + columns).alias("_n"))
    return best.select(*by, out_key, *[F.col(f"_n.{c}").alias(c) for c in columns])


def _distinct_members(rows: DataFrame, keys: tuple[str, ...], values: str, out: str, together: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``keys + out`` for the members of the lists in ``values`` that are not null.

    Lists move whole, equal ones of a key once, and are taken apart after that.  Rows with
    equal values in the columns ``together`` then lie in few tasks."""
    merged = rows.where(F.size(values) > 0).groupBy(*keys).agg(F.collect_set(values).alias("_lists"))
    if together:
        merged = merged.hint("rebalance", *together)
    return merged.select(*keys, F.explode(F.array_distinct(F.flatten("_lists"))).alias(out)).where(F.col(out).isNotNull())


def explode_albums(entries: DataFrame) -> DataFrame:
    """``(object_key, position, album_id, run_ts)``, one row per album element.

    Copies of a document give equal rows; they are removed on these narrow rows."""
    return (entries.select("object_key", F.col("position").cast("int").alias("position"),
                           F.col("album.id").alias("album_id"), "run_ts")
            .dropDuplicates(["object_key", "position"]))


def explode_tracks(tracks: DataFrame) -> DataFrame:
    """``(object_key, album_position, track_position, album_id, track_id, run_ts)``."""
    return (tracks.select("object_key", F.col("album_position").cast("int").alias("album_position"),
                          F.col("track_position").cast("int").alias("track_position"),
                          "album_id", F.col("track.id").alias("track_id"), "run_ts")
            .dropDuplicates(["object_key", "album_position", "track_position"]))


def albums(entries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Albums table: ``media_id`` and six album columns from the newest fetch.

    ``by`` names extra grouping columns carried by the entries, e.g. ``snapshot_date``
    to build every daily snapshot in one pass."""
    rows = entries.select(*by, "run_ts", F.col("album.id").alias("id"),
                          *[F.col(f"album.{c}").alias(c) for c in ALBUM_COLUMNS])
    return _newest_by_key(rows, "id", "media_id", ALBUM_COLUMNS, by)


def _album_values(entries: DataFrame, field: str, out: str, by: tuple[str, ...]) -> DataFrame:
    return (entries.select(*by, F.col("album.id").alias("media_id"), F.explode(f"album.{field}").alias(out))
            .where(F.col(out).isNotNull()))


def album_genres(entries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(media_id, genre, 'album')`` links."""
    return _album_values(entries, "genres", "genre", by).withColumn("media_type", F.lit("album")).distinct()


def album_markets(entries: DataFrame, by: tuple[str, ...] = (), together: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(media_id, market, 'album')`` links."""
    lists = entries.select(*by, F.col("album.id").alias("media_id"), F.col("album.available_markets").alias("markets"))
    return _distinct_members(lists, (*by, "media_id"), "markets", "market", together).withColumn("media_type", F.lit("album"))


def album_artists(entries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(media_id, artist_id, 'album')`` album-level credits."""
    credits = entries.select(*by, F.col("album.id").alias("media_id"), F.explode("album.artists").alias("a"))
    return (credits.where(F.col("a").isNotNull() & non_empty(F.col("a.id")))
            .select(*by, "media_id", F.col("a.id").alias("artist_id"), F.lit("album").alias("media_type"))
            .distinct())


def album_images(entries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One image per album: newest fetch, then the tallest, widest, largest url."""
    images = (entries.select(*by, "run_ts", F.col("album.id").alias("media_id"), F.explode("album.images").alias("i"))
              .where(F.col("i").isNotNull()))
    best = images.groupBy(*by, "media_id").agg(
        F.max(F.struct("run_ts", F.col("i.height").alias("height"), F.col("i.width").alias("width"),
                       F.col("i.url").alias("url"))).alias("_n"))
    return best.select(*by, "media_id", "_n.height", "_n.width", "_n.url", F.lit("album").alias("media_type"))


def album_tracks(tracks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(album_id, track_id)`` links."""
    return tracks.select(*by, "album_id", F.col("track.id").alias("track_id")).distinct()


def track_markets(tracks: DataFrame, by: tuple[str, ...] = (), together: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(media_id, market, 'track')`` links from each track's own markets."""
    lists = tracks.select(*by, F.col("track.id").alias("media_id"), F.col("track.available_markets").alias("markets"))
    return _distinct_members(lists, (*by, "media_id"), "markets", "market", together).withColumn("media_type", F.lit("track"))


def _track_credits(tracks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    credits = tracks.select(*by, "run_ts", F.col("track.id").alias("track_id"), F.explode("track.artists").alias("a"))
    return (credits.where(F.col("a").isNotNull() & non_empty(F.col("a.id")))
            .select(*by, "run_ts", "track_id", F.col("a.id").alias("artist_id"),
                    *[F.col(f"a.{c}").alias(c) for c in ARTIST_COLUMNS]))


def track_artists(tracks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct ``(media_id, artist_id, 'track')`` links."""
    return (_track_credits(tracks, by)
            .select(*by, F.col("track_id").alias("media_id"), "artist_id", F.lit("track").alias("media_type"))
            .distinct())


def tracks_table(tracks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Tracks table: ``media_id`` and eight track columns from the newest appearance."""
    rows = tracks.select(*by, "run_ts", F.col("track.id").alias("id"),
                         *[F.col(f"track.{c}").alias(c) for c in TRACK_COLUMNS])
    return _newest_by_key(rows, "id", "media_id", TRACK_COLUMNS, by)


def artists(tracks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Artists credited on some track, newest credit wins.  Album-only artists are absent."""
    return _newest_by_key(_track_credits(tracks, by), "artist_id", "artist_id", ARTIST_COLUMNS, by)


def all_artists(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Album-level and track-level credits together, one row per artist."""
    album_credits = (entries.select("run_ts", F.explode("album.artists").alias("a"))
                     .where(F.col("a").isNotNull() & non_empty(F.col("a.id")))
                     .select("run_ts", F.col("a.id").alias("artist_id"),
                             *[F.col(f"a.{c}").alias(c) for c in ARTIST_COLUMNS]))
    credits = album_credits.unionByName(_track_credits(tracks).drop("track_id"))
    return _newest_by_key(credits, "artist_id", "artist_id", ARTIST_COLUMNS)


def audio_features(objects: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Twelve measures per feature-object id from the newest object."""
    keyed = objects.where(non_empty("id"))
    return _newest_by_key(keyed, "id", "media_id", FEATURE_NAMES, by)


def media_links(entries: DataFrame) -> DataFrame:
    """Artist and market links of albums and their tracks in one
    ``(media_id, link, value, media_type)`` table.

    One pass: each album entry (parsed with album and track artists and markets) emits its
    links as one list per item and kind, so the documents are parsed a single time for all
    four kinds of link, and only lists are moved."""
    def credit_ids(arr):
        return F.transform(F.filter(arr, lambda a: a.isNotNull() & non_empty(a.getField("id"))),
                           lambda a: a.getField("id"))

    def links(media_id, values, link, media_type):
        return F.struct(media_id.alias("media_id"), F.lit(link).alias("link"), F.lit(media_type).alias("media_type"), values.alias("values"))

    album_id = F.col("album.id")
    usable_tracks = F.filter("album.tracks.items", lambda t: t.isNotNull() & non_empty(t.getField("id")))
    per_track = F.transform(usable_tracks, lambda t: F.array(
        links(t.getField("id"), credit_ids(t.getField("artists")), "artist", "track"),
        links(t.getField("id"), t.getField("available_markets"), "market", "track")))
    everything = F.concat(
        F.array(links(album_id, credit_ids(F.col("album.artists")), "artist", "album"),
                links(album_id, F.col("album.available_markets"), "market", "album")),
        F.coalesce(F.flatten(per_track), F.array()))
    return (_distinct_members(entries.select(F.inline(everything)), ("media_id", "link", "media_type"), "values", "value")
            .select("media_id", "link", "value", "media_type"))
