"""Similarity of albums by the playlists that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.session import checkpoint_root


def related_albums(refs: DataFrame, most: int = 10, part_albums: int = 1000) -> DataFrame:
    """The ``most`` albums whose playlists overlap most with each album's own.

    ``refs(album_id, request_key)`` names the albums of each playlist; repeats and rows with
    a null change nothing.  Similarity is shared playlists over all playlists of the two.
    Returns ``(album_id, rank, related_id, shared_playlists, similarity)``, equal
    similarities by ``related_id``.

    A long playlist is cut into parts of about ``part_albums``, and each part meets the
    whole playlist in a task of its own.  Pairs hold numbers for albums, carry all that
    their similarity needs and move once, to where their album is ranked.  An album on many
    playlists is ranked in several shares, whose best are then ranked together.
    """
    held = refs.where("album_id is not null and request_key is not null").select("album_id", "request_key").distinct()
    checkpoint_root(refs.sparkSession)
    # numbers ascend with the ids; a checkpoint keeps them the same wherever they are read
    albums = (held.groupBy("album_id").agg(F.count(F.lit(1)).alias("playlists")).orderBy("album_id")
              .withColumn("album", F.monotonically_increasing_id()).checkpoint())
    parts = held.groupBy("request_key").agg(F.ceil(F.count(F.lit(1)) / part_albums).alias("parts"))
    sized = held.join(albums, "album_id").join(parts, "request_key")
    one = sized.select("request_key", F.pmod(F.xxhash64("album"), "parts").alias("part"), "album", "playlists",
                       F.ceil(F.col("playlists") / part_albums).alias("shares"))
    other = sized.select("request_key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                         F.col("album").alias("related"), F.col("playlists").alias("others"))
    pairs = (one.join(other, ["request_key", "part"]).where("album != related")
             .select("album", F.pmod(F.xxhash64("related"), "shares").alias("share"), "playlists", "related", "others"))
    rated = (pairs.repartition("album", "share").groupBy("album", "share", "related", "playlists", "others")
             .agg(F.count(F.lit(1)).alias("shared_playlists"))
             .withColumn("similarity", F.col("shared_playlists") / (F.col("playlists") + F.col("others") - F.col("shared_playlists"))))
    for group in (["album", "share"], ["album"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("similarity"), "related"))
        rated = rated.withColumn("rank", rank).where(F.col("rank") <= most)
    names = albums.select("album_id", "album")
    return (rated.join(names, "album").join(names.select(F.col("album_id").alias("related_id"), F.col("album").alias("related")), "related")
            .select("album_id", "rank", "related_id", "shared_playlists", "similarity"))
