"""Landing store: documents stored unchanged, in folders by entity, run date and minute.

Payloads are stored in Parquet next to their object key rather than as text lines, so
that a payload holding a newline, an HTML page or a truncated document is kept byte for
byte.  The folder layout ``entity=<e>/run_date=<yyyy-MM-dd>/run_minute=<HHmm>`` mirrors
the collector's ``<entity>/YYYY/MM/DD/HH/MM`` keys and lets readers prune by entity and
day.  Writes replace only the folders they touch, so landing the same documents again
leaves the store as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.columns import utc_date, utc_hhmm
from tunefold.sources.snapshots import write_partitioned

STORE_SCHEMA = ("object_key string, run_ts timestamp, landed_at timestamp, payload string, "
                "entity string, run_date date, run_minute string")


def land(documents: DataFrame, root: str) -> None:
    """Store ``(object_key, entity, run_ts, landed_at, payload)`` rows, each key once.

    Copies of a key are identical, so any one of them is kept; the key-level
    deduplication combines copies map-side before its shuffle."""
    rows = (documents.dropDuplicates(["object_key"])
            .select("object_key", "run_ts", "landed_at", "payload", "entity",
                    utc_date("run_ts").alias("run_date"), utc_hhmm("run_ts").alias("run_minute")))
    write_partitioned(rows, root, ["entity", "run_date", "run_minute"])


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The landing store with typed partition columns (``run_minute`` stays text)."""
    return spark.read.schema(STORE_SCHEMA).parquet(root)


def read_day(spark: SparkSession, root: str, entity: str, day) -> DataFrame:
    """One entity's documents of one UTC run day.  Both values are partition columns, so
    only that day's folders are listed and read."""
    return read_store(spark, root).where((F.col("entity") == entity) & (F.col("run_date") == F.lit(day)))
