"""Joins, aggregates and top-k reports over the catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions.columns import non_empty, utc_date


def market_albums(markets: DataFrame, albums: DataFrame) -> DataFrame:
    """Album-typed market links joined to the albums they name."""
    links = markets.where(F.col("media_type") == "album").select("market", "media_id")
    return links.join(albums.select("media_id", "name", "popularity"), "media_id", "inner") \
        .select("market", "media_id", "name", "popularity")


def market_release_counts(market_album_rows: DataFrame) -> DataFrame:
    """Albums per market: ``(market, release_count)``."""
    return market_album_rows.groupBy("market").agg(F.count(F.lit(1)).alias("release_count"))


def top_markets(release_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` markets with the most albums; ties by market code.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each partition keeps its own
    top n and only those rows reach one task."""
    return release_counts.orderBy(F.col("release_count").desc(), F.col("market").asc()).limit(n)


def album_credits(albums: DataFrame, album_artist_links: DataFrame, artists: DataFrame) -> DataFrame:
    """Albums, their album-level artist links and track-credited artists, joined."""
    links = album_artist_links.where(F.col("media_type") == "album").select("media_id", "artist_id")
    return (albums.select("media_id", F.col("name").alias("album_name"), "popularity")
            .join(links, "media_id", "inner")
            .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "inner")
            .select("media_id", "artist_id", "album_name", "popularity", "artist_name"))


def top_albums(credits: DataFrame, n: int = 10) -> DataFrame:
    """Most popular album-artist pairs; nulls last, ties by album then artist name."""
    return (credits.select("album_name", "popularity", "artist_name")
            .orderBy(F.col("popularity").desc_nulls_last(), F.col("album_name").asc(),
                     F.col("artist_name").asc())
            .limit(n))


def top_markets_all_snapshots(snapshot_albums: DataFrame, snapshot_markets: DataFrame, n: int = 10) -> DataFrame:
    """Top markets counted over concatenated daily snapshots joined on ``media_id`` alone.

    This reproduces a report that joins every snapshot of the links with every snapshot
    of the albums: an album listed in a market on ``a`` days and present on ``b`` days
    counts ``a * b`` times.  The product is computed from per-album day counts, so the
    join never multiplies rows."""
    days_present = snapshot_albums.groupBy("media_id").agg(F.count(F.lit(1)).alias("b"))
    days_listed = snapshot_markets.groupBy("media_id", "market").agg(F.count(F.lit(1)).alias("a"))
    counts = (days_listed.join(days_present, "media_id", "inner")
              .groupBy("market").agg(F.sum(F.col("a") * F.col("b")).alias("release_count")))
    return top_markets(counts, n)


def weekly_chart(entries: DataFrame, places: int = 10) -> DataFrame:
    """The most popular albums of every week from Monday to Sunday (UTC), with their history.

    ``(week, position, media_id, name, popularity, previous_position, peak_position,
    weeks_on_chart)``; ``week`` is the Monday.  An album has the values of its newest fetch of
    the week that gives a popularity, and no place in weeks without one.  ``previous_position``
    is that of seven days before; peak and count go up to the week itself."""
    day = utc_date("run_ts")
    fetched = entries.where(F.col("album.popularity").isNotNull()).select(
        F.date_sub(day, F.weekday(day)).alias("week"), F.col("album.id").alias("media_id"),
        F.struct("run_ts", F.col("album.popularity").alias("popularity"), F.col("album.name").alias("name")).alias("fetch"))
    weekly = fetched.groupBy("week", "media_id").agg(F.max("fetch").alias("fetch")).select("week", "media_id", "fetch.popularity", "fetch.name")
    # ranking with a limit keeps a few rows per task before the shuffle
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("popularity"), "media_id"))
    chart = weekly.withColumn("position", place).where(F.col("position") <= places)
    album = Window.partitionBy("media_id").orderBy("week")
    so_far = album.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week").over(album) == F.date_sub("week", 7)
    return chart.select("week", "position", "media_id", "name", "popularity",
                        F.when(week_before, F.lag("position").over(album)).alias("previous_position"),
                        F.min("position").over(so_far).alias("peak_position"),
                        F.count(F.lit(1)).over(so_far).cast("int").alias("weeks_on_chart"))


def market_genres(entries: DataFrame, artist_docs: DataFrame, places: int = 10) -> DataFrame:
    """The genres with the most albums in every market: ``(market, rank, genre, albums)``.

    An album has its own genres and those of its artists, each once.  Its fetches are reduced
    to one row before anything is joined, so album documents are read once."""
    def values(field: str, item=lambda x: x):
        known = F.filter(f"album.{field}", lambda x: item(x).isNotNull())
        return F.array_distinct(F.flatten(F.collect_set(F.transform(known, item)))).alias(field)

    albums = entries.groupBy(F.col("album.id").alias("media_id")).agg(
        values("genres"), values("available_markets"), values("artists", lambda artist: artist["id"]))
    artists = artist_docs.select(F.explode("artists").alias("a")).where(non_empty(F.col("a.id")))
    theirs = (artists.select(F.col("a.id").alias("artist_id"), F.explode("a.genres").alias("genre")).where("genre is not null")
              .groupBy("artist_id").agg(F.collect_set("genre").alias("artist_genres")))
    credited = albums.withColumn("artist_id", F.explode_outer("artists")).join(theirs, "artist_id", "left")
    whole = credited.groupBy("media_id").agg(
        F.first("available_markets").alias("markets"),
        F.array_union(F.first("genres"), F.flatten(F.collect_set("artist_genres"))).alias("genres"))
    counts = (whole.select("markets", F.explode("genres").alias("genre")).select("genre", F.explode("markets").alias("market"))
              .groupBy("market", "genre").agg(F.count(F.lit(1)).alias("albums")))
    rank = F.row_number().over(Window.partitionBy("market").orderBy(F.desc("albums"), "genre"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= places).select("market", "rank", "genre", "albums")
