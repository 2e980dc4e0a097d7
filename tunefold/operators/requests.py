"""Operators over the request log: what to ask for again, and how long answers took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.columns import utc_date

#: Entities whose requests name several ids, separated by commas.
SEVERAL_KEYS = ("albums", "artists")
#: Size of a sketch of request times: ranks are right to about 0.02 % of the requests.
SKETCH_SIZE = 20_000


def refetch_queue(fetch_log: DataFrame, readable: DataFrame) -> DataFrame:
    """``(entity, key, page_offset, attempts, last_error)`` of every key that no request got a readable document for.

    ``readable(object_key)`` lists the landed documents that can be parsed.  A request for
    several ids is one for each of them.  Null keys and pages are values like others.
    Answers are added to the requests instead of joined to them, so failed requests, which
    have no document, don't meet in one task.
    """
    log = fetch_log.select("entity", "request_key", "page_offset", F.struct("requested_at", "request_id", "error").alias("request"), "status", "object_key")
    answered = log.where("status = 200").join(readable.select("object_key").distinct(), "object_key", "left_semi")
    columns = ["entity", "request_key", "page_offset", "request"]
    rows = log.select(*columns, F.lit(1).alias("requests")).unionByName(answered.select(*columns, F.lit(0).alias("requests")))
    ids = F.array_distinct(F.filter(F.split("request_key", ","), lambda key: key != ""))
    keys = F.when(F.col("entity").isin(*SEVERAL_KEYS), ids).otherwise(F.array("request_key"))
    return (rows.select("entity", F.explode(keys).alias("key"), "page_offset", "request", "requests")
            .groupBy("entity", "key", "page_offset")
            .agg(F.sum("requests").alias("attempts"), F.min("requests").alias("unanswered"), F.max("request").alias("latest"))
            .where("unanswered = 1").select("entity", "key", "page_offset", "attempts", F.col("latest.error").alias("last_error")))


def latency_sketches(fetch_log: DataFrame) -> DataFrame:
    """A mergeable sketch of the request times of each entity and UTC run day, which can be stored."""
    return (fetch_log.groupBy("entity", utc_date("run_ts").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_bigint("elapsed_ms", F.lit(SKETCH_SIZE)).alias("sketch")))


def merge_latency(sketches: DataFrame, *by: str) -> DataFrame:
    """The sketches of several days or entities as one for each value of ``by``."""
    return sketches.groupBy(*by).agg(F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def latency_percentiles(sketches: DataFrame) -> DataFrame:
    """``sketches`` with ``p50_ms``, ``p95_ms`` and ``p99_ms`` in place of the sketch; each is a time that occurred."""
    return sketches.select(*[c for c in sketches.columns if c != "sketch"], *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share / 100).cast("double")).alias(f"p{share}_ms") for share in (50, 95, 99)])
