"""Key discovery: the collector's hop-to-hop logic as table operators.

A collection run walks categories -> playlists -> playlist tracks -> albums -> artists
and audio features.  Each hop's keys are extracted from the documents landed by the
previous hop, pooled into a frontier (each key once, null and empty keys dropped one by
one), cut into lookup batches, and looked up.  Everything here is a projection, explode,
distinct or join; no key list ever passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions.columns import non_empty


def category_ids(category_docs: DataFrame) -> DataFrame:
    """Distinct ``category_id`` of ``categories.items[]``."""
    ids = category_docs.select(F.explode("doc.categories.items").alias("c")).select(F.col("c.id").alias("category_id"))
    return ids.where(non_empty("category_id")).distinct()


def _owner_playlist_pairs(items: DataFrame) -> DataFrame:
    pairs = items.select(F.col("p.owner.id").alias("owner_id"), F.col("p.id").alias("playlist_id"))
    return pairs.where(non_empty("owner_id") & non_empty("playlist_id")).distinct()


def category_playlists(playlist_docs: DataFrame) -> DataFrame:
    """Distinct ``(owner_id, playlist_id)`` of ``playlists.items[]``."""
    return _owner_playlist_pairs(playlist_docs.select(F.explode("doc.playlists.items").alias("p")))


def user_playlists(user_docs: DataFrame) -> DataFrame:
    """Distinct ``(owner_id, playlist_id)`` of a user's top-level ``items[]``."""
    return _owner_playlist_pairs(user_docs.select(F.explode("doc.items").alias("p")))


def playlist_album_refs(track_docs: DataFrame) -> DataFrame:
    """``(object_key, request_key, album_id)``, one row per playlist item naming an album."""
    items = track_docs.select("object_key", "request_key", F.explode("doc.items").alias("i"))
    return (items.select("object_key", "request_key", F.col("i.track.album.id").alias("album_id"))
            .where(non_empty("album_id")))


def playlist_album_ids(track_docs: DataFrame) -> DataFrame:
    """Distinct album ids of playlist items, with the number of distinct playlists
    (request keys) whose pages reference each.

    The distinct ``(album_id, request_key)`` pairs are formed first with map-side
    combining, so an album referenced by a tenth of all items is reduced to one row per
    playlist before its count."""
    refs = playlist_album_refs(track_docs).select("album_id", "request_key").distinct()
    return refs.groupBy("album_id").agg(F.count("request_key").alias("playlists"))


def first_track_artists(entries: DataFrame, named_only: bool = True) -> DataFrame:
    """``(track_id, artist_id)`` for each artist of each album's first track (position 0).

    Tracks without an id are left out unless ``named_only`` is false."""
    first = entries.select(F.get(F.col("album.tracks.items"), 0).alias("t")).where(
        F.col("t").isNotNull() & (non_empty(F.col("t.id")) if named_only else F.lit(True)))
    credits = first.select(F.col("t.id").alias("track_id"), F.explode("t.artists").alias("a"))
    return (credits.where(F.col("a").isNotNull() & non_empty(F.col("a.id")))
            .select("track_id", F.col("a.id").alias("artist_id")).distinct())


def frontier(keys_by_hop: dict[str, DataFrame]) -> DataFrame:
    """Pool discovered keys into ``(hop, key)``, each once; null and empty keys dropped."""
    parts = [df.select(F.lit(hop).alias("hop"), F.col(df.columns[0]).cast("string").alias("key"))
             for hop, df in keys_by_hop.items()]
    return reduce(DataFrame.unionByName, parts).where(non_empty("key")).distinct()


def batch_keys(keys: DataFrame, key: str, size: int = 10, buckets: int | None = None) -> DataFrame:
    """Cut distinct keys into lookup batches of at most ``size``: ``(batch_id, <key>s)``.

    Keys are spread over hash buckets, numbered within their bucket, and every ``size``
    consecutive keys of a bucket form a batch.  The number of buckets grows with the
    input (about a thousand keys each), so no bucket is large and at most one partial
    batch per bucket is added over the minimum.  Batches depend only on the keys, not on
    partitioning or order.
    """
    distinct = keys.select(F.col(key).alias("k")).where(non_empty("k")).distinct()
    if buckets is None:
        n = distinct.count()
        buckets = max(1, -(-n // 1000))
    bucketed = distinct.withColumn("bucket", F.pmod(F.xxhash64("k"), F.lit(buckets)))
    ranked = bucketed.withColumn("rn", F.row_number().over(Window.partitionBy("bucket").orderBy("k")) - 1)
    batched = ranked.withColumn("batch_id", F.col("bucket") * F.lit(1 << 32) + F.floor(F.col("rn") / size))
    return (batched.groupBy("batch_id").agg(F.sort_array(F.collect_list("k")).alias(f"{key}s"))
            .withColumn("batch_id", F.col("batch_id").cast("bigint")))


def next_page_offsets(keys: DataFrame, request_log: DataFrame, entity: str, step: int = 50) -> DataFrame:
    """Offset at which each key's next page request resumes: the largest successfully
    logged offset plus ``step``, or 0 for a key without history."""
    history = (request_log.where((F.col("entity") == entity) & (F.col("status") == 200))
               .groupBy("request_key").agg(F.max("page_offset").alias("last_offset")))
    return (keys.select("request_key").distinct().join(history, "request_key", "left")
            .select("request_key", F.coalesce(F.col("last_offset") + F.lit(step), F.lit(0)).cast("bigint").alias("next_offset")))


def enrich_keys(keys: DataFrame, key: str, holdings: DataFrame) -> DataFrame:
    """Look up every key in ``holdings`` ``(key, object_key, run_ts)``: the newest
    holding document, or the error ``'not found'``.  One miss never affects others."""
    best = (holdings.groupBy(F.col(key)).agg(F.max(F.struct("run_ts", "object_key")).alias("_n"))
            .select(key, F.col("_n.object_key").alias("object_key")))
    return (keys.select(key).distinct().join(best, key, "left")
            .select(key, "object_key",
                    F.when(F.col("object_key").isNull(), F.lit("not found")).alias("error")))



LOOKUP_SCHEMA = "entity string, keys array<string>, payload string, error string"


def enrich_with_function(requests: DataFrame, lookup, parallelism: int) -> DataFrame:
    """Run a caller's lookup function over request batches ``(entity, keys)``.

    ``lookup(entity, keys) -> str`` returns the response text; an exception becomes that
    request's ``error`` and never stops the other requests.  ``parallelism`` caps how many
    tasks call the function at once (a rate limit on the remote side).  Spark may re-run a
    task, so results should be landed and read back before the next hop is derived."""
    def call(batches):
        import pandas as pd

        for pdf in batches:
            payloads, errors = [], []
            for entity, keys in zip(pdf["entity"], pdf["keys"]):
                try:
                    payloads.append(lookup(entity, list(keys)))
                    errors.append(None)
                except Exception as exc:
                    payloads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"entity": pdf["entity"], "keys": pdf["keys"], "payload": payloads, "error": errors})

    return requests.select("entity", "keys").repartition(parallelism).mapInPandas(call, LOOKUP_SCHEMA)
