"""Data-quality operators over landed documents and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.columns import non_empty, utc_date, utc_hhmm
from tunefold.sources.documents import evaluate_once, is_json, parse_member


def validate_album_documents(landed_albums: DataFrame) -> DataFrame:
    """Per distinct object_key: ``status`` ('valid'/'invalid'), usable album count and
    null album count.  Counts are computed per row and copies are removed on the narrow
    result, so payloads are never shuffled."""
    albums = parse_member("payload", "albums", "array<struct<id:string>>")
    rows = evaluate_once(landed_albums, ["object_key", "run_ts"], a=albums)
    valid = F.col("a").isNotNull()
    usable = F.size(F.filter("a", lambda x: x.isNotNull() & non_empty(x.getField("id"))))
    nulls = F.size(F.filter("a", lambda x: x.isNull()))
    return (rows.select("object_key", "run_ts",
                        F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
                        F.when(valid, usable).otherwise(F.lit(0)).cast("int").alias("albums"),
                        F.when(valid, nulls).otherwise(F.lit(0)).cast("int").alias("null_albums"))
            .dropDuplicates(["object_key"]))


def malformed_documents(documents: DataFrame) -> DataFrame:
    """Documents whose payload is not JSON at all, one row per object_key:
    ``(object_key, entity, run_ts, landed_at, payload_chars)``."""
    return (documents.where(~is_json("payload"))
            .select("object_key", "entity", "run_ts", "landed_at",
                    F.length("payload").cast("bigint").alias("payload_chars"))
            .dropDuplicates(["object_key"]))


def duplicate_landings(documents: DataFrame) -> DataFrame:
    """Object keys landed in more than one row, with the number of copies."""
    return (documents.groupBy("object_key").agg(F.max("entity").alias("entity"),
                                                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_landings(documents: DataFrame) -> DataFrame:
    """Documents that landed on a later UTC day than their run."""
    dated = documents.select("object_key", "entity", utc_date("run_ts").alias("run_date"),
                             utc_date("landed_at").alias("landed_date"))
    return (dated.where(F.col("landed_date") > F.col("run_date"))
            .withColumn("days_late", F.datediff("landed_date", "run_date").cast("int"))
            .dropDuplicates(["object_key"]))


def failed(status: str = "status"):
    """A request failed when its status is null (timeout) or not 200."""
    return F.col(status).isNull() | (F.col(status) != 200)


def failed_requests(fetch_log: DataFrame) -> DataFrame:
    """Dead letters: every failed request, copied unchanged."""
    return fetch_log.where(failed()).select("request_id", "entity", "request_key", "page_offset",
                                            "run_ts", "status", "error")


def fetch_error_summary(fetch_log: DataFrame) -> DataFrame:
    """Requests, failures, rate limits and timeouts per entity and UTC run day."""
    return (fetch_log.groupBy("entity", utc_date("run_ts").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(failed(), 1)).alias("failures"),
                 F.count(F.when(F.col("status") == 429, 1)).alias("rate_limited"),
                 F.count(F.when(F.col("status").isNull(), 1)).alias("timeouts"))
            .withColumn("failure_share", F.col("failures") / F.col("requests")))


def artist_profiles(artist_docs: DataFrame) -> DataFrame:
    """Newest name, popularity, followers and distinct genre count per artist."""
    artists = (artist_docs.select("run_ts", F.explode("artists").alias("a"))
               .where(F.col("a").isNotNull() & non_empty(F.col("a.id"))))
    rows = artists.select(
        F.col("a.id").alias("artist_id"), "run_ts", F.col("a.name").alias("name"),
        F.col("a.popularity").alias("popularity"), F.col("a.followers.total").alias("followers"),
        F.coalesce(F.size(F.array_distinct(F.filter("a.genres", lambda g: g.isNotNull()))), F.lit(0)).cast("int").alias("genre_count"))
    order = ("run_ts", "name", "popularity", "followers", "genre_count")
    best = rows.groupBy("artist_id").agg(F.max(F.struct(*order)).alias("_n"))
    return best.select("artist_id", "_n.name", "_n.popularity", "_n.followers", "_n.genre_count")



def write_dead_letters(dead: DataFrame, path: str) -> None:
    """Append dead letters to a table partitioned by UTC run day and minute.  Writing the
    same run again replaces that run's rows and leaves other runs of the day alone."""
    from tunefold.sources.snapshots import write_partitioned

    write_partitioned(dead.withColumns({"run_date": utc_date("run_ts"), "run_minute": utc_hhmm("run_ts")}), path, ["run_date", "run_minute"])


def daily_collection_volume(documents: DataFrame) -> DataFrame:
    """Per entity and UTC run day: landed rows, distinct object keys, rows that repeat a
    key, and distinct keys whose payload is not JSON."""
    rows = documents.select("entity", "object_key", utc_date("run_ts").alias("run_date"),
                            (~is_json("payload")).alias("malformed"))
    return (rows.groupBy("entity", "run_date")
            .agg(F.count(F.lit(1)).alias("documents"), F.countDistinct("object_key").alias("distinct_keys"),
                 F.countDistinct(F.when(F.col("malformed"), F.col("object_key"))).alias("malformed"))
            .select("entity", "run_date", "documents", "distinct_keys",
                    (F.col("documents") - F.col("distinct_keys")).alias("repeated"), "malformed"))


def genre_artist_counts(artist_docs: DataFrame) -> DataFrame:
    """Distinct artists listing each genre in any landed artist document."""
    artists = (artist_docs.select(F.explode("artists").alias("a"))
               .where(F.col("a").isNotNull() & non_empty(F.col("a.id"))))
    pairs = (artists.select(F.col("a.id").alias("artist_id"), F.explode("a.genres").alias("genre"))
             .where(F.col("genre").isNotNull()).distinct())
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("artists"))
