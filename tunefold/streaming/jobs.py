"""Structured Streaming jobs over landed documents and the request log.

Every job keeps its progress in a checkpoint folder and can be stopped and restarted at
any point: the file source replays nothing it has committed, stateful operators (the
deduplication and counts) restore their state from the checkpoint, and every
``foreachBatch`` sink is idempotent per batch (it overwrites exactly what the batch
determines), so a batch that is re-run after a failure changes nothing.  ``trigger`` is
``availableNow`` by default: process what has landed, then stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.columns import utc_date, utc_hour_start
from tunefold.operators import quality as Q
from tunefold.operators import reports as R
from tunefold.plans import state as STT
from tunefold.plans import structure as ST
from tunefold.operators.state import MERGES_PER_GENERATION
from tunefold.sources import documents as D
from tunefold.sources import snapshots as S
from tunefold.sources.tables import TABLE_ENTITY
from tunefold.streaming.sources import read_stream


_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than on the
    executors' heap, unless the session already names a store.  Deduplication state grows
    with the catalog; a query restarted from a checkpoint keeps the store it began with."""
    if spark.conf.get(_STATE_STORE_KEY, _DEFAULT_STORE) == _DEFAULT_STORE:
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_STORE)


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def _landed_stream(spark: SparkSession, table: str, path: str, max_files: int | None) -> DataFrame:
    df = read_stream(spark, path, max_files)
    if table in TABLE_ENTITY:
        df = df.withColumn("entity", F.lit(TABLE_ENTITY[table]))
    return df.select("object_key", "entity", "run_ts", "landed_at", "payload")


# ---------------------------------------------------------------- dead letters

DEAD_LETTER_SCHEMA = "object_key string, entity string, run_ts timestamp, landed_at timestamp, payload_chars bigint"


def stream_dead_letters(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                        max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Route landed documents that are not JSON at all to a dead-letter table as they
    arrive.  ``sources`` maps landed table names to stream paths.

    A key is quarantined once: streaming deduplication keeps the keys already written in
    its state, so repeated landings and restarts add no second row.  The state holds
    only malformed keys, which are a small share of all documents."""
    use_rocksdb_state(spark)
    docs = reduce(DataFrame.unionByName, [_landed_stream(spark, t, p, max_files) for t, p in sources.items()])
    dead = (docs.where(~D.is_json("payload"))
            .select("object_key", "entity", "run_ts", "landed_at",
                    F.length("payload").cast("bigint").alias("payload_chars"))
            .dropDuplicates(["object_key"]))
    _run(dead.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append"), trigger)
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(out)


# ---------------------------------------------------------------- request monitor

def stream_fetch_error_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Requests and failures per entity and UTC clock hour of request time, kept current
    as the request log grows.  Each batch publishes the whole (small) window table."""
    use_rocksdb_state(spark)
    log = read_stream(spark, source, max_files)
    counts = (log.groupBy("entity", utc_hour_start("requested_at").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(Q.failed(), 1)).alias("failures")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("failure_share", F.col("failures") / F.col("requests"))
         .write.mode("overwrite").parquet(out))

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint), trigger)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- top markets

def stream_top_markets(spark: SparkSession, source: str, out: str, checkpoint: str, n: int = 10,
                       max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """The ``n`` markets with the most distinct albums, republished after every batch.

    Album-market links are deduplicated in streaming state, so an album counts once per
    market however often or late it lands, and then counted per market; the (small)
    per-market counts are ranked on every batch."""
    use_rocksdb_state(spark)
    landed = read_stream(spark, source, max_files)
    entries = D.album_entries(D.album_documents(landed, ("available_markets",)))
    links = (entries.select(F.col("album.id").alias("media_id"), F.explode("album.available_markets").alias("market"))
             .where(F.col("market").isNotNull()).dropDuplicates(["media_id", "market"]))
    counts = links.groupBy("market").agg(F.count(F.lit(1)).alias("release_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        R.top_markets(batch, n).write.mode("overwrite").parquet(out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint), trigger)
    return spark.read.parquet(out).orderBy(F.col("release_count").desc(), F.col("market").asc())


# ---------------------------------------------------------------- feature upsert

def stream_feature_upsert(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                          max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Upsert audio features into a current-state table as feature documents land.

    Each batch is merged by feature id with the newest-run-wins reduction, so a late
    document never overwrites values from a newer run and a replayed batch is a no-op."""
    landed = read_stream(spark, source, max_files)
    state = STT.feature_state(state_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge(STT.feature_updates(batch))
        if (batch_id + 1) % MERGES_PER_GENERATION == 0:
            state.compact(spark)

    _run(landed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger)
    return state.read(spark).drop("run_ts", "last_seen")


# ---------------------------------------------------------------- incremental structuring

RAW_SCHEMA = ("object_key string, track_id string, run_ts timestamp, landed_at timestamp, payload string, "
              "entity string, run_date date, batch bigint")


def structure_incremental(spark: SparkSession, album_source: str, feature_source: str, out: str,
                          checkpoint: str, max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep daily catalog snapshots current as album and feature documents land.

    Every batch (1) stores its raw rows under ``<out>/raw/batch=<id>``, replacing that
    batch's folder if the batch is re-run, (2) finds the UTC run days it touches (a late
    document touches its run day, not its arrival day) and (3) rebuilds those days'
    eleven outputs from all raw rows of those days seen so far, overwriting only those
    days' snapshot partitions; unparseable documents of those days go to
    ``<out>/snapshots/dead_letters``.  Returns ``(snapshot_date, output, row_count)`` for
    every day with at least one valid document.
    """
    raw_root = f"{out.rstrip('/')}/raw"
    snap_root = f"{out.rstrip('/')}/snapshots"
    albums = read_stream(spark, album_source, max_files).select(
        "object_key", F.lit(None).cast("string").alias("track_id"), "run_ts", "landed_at", "payload",
        F.lit("albums").alias("entity"))
    features = read_stream(spark, feature_source, max_files).select(
        "object_key", "track_id", "run_ts", "landed_at", "payload", F.lit("audiofeatures").alias("entity"))

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        S.write_partitioned(batch.withColumn("run_date", utc_date("run_ts")).withColumn("batch", F.lit(batch_id)),
                            raw_root, ["entity", "run_date", "batch"])
        # the stored rows' folders name the days; the batch would have to be read again with its payloads
        stored = spark.read.schema(RAW_SCHEMA).parquet(raw_root)
        days = [r["run_date"] for r in stored.where(F.col("batch") == batch_id).select("run_date").distinct().collect()]
        if not days:
            return
        raw = stored.where(F.col("run_date").isin(days))
        landed_albums = raw.where(F.col("entity") == "albums")
        landed_features = raw.where(F.col("entity") == "audiofeatures")
        entries, objects = ST.parse_landed(landed_albums, landed_features, dated=True)
        ST.write_parsed_outputs(entries, objects, snap_root, by=("snapshot_date",))
        ST.quarantine(spark, [("landed_albums", landed_albums.drop("entity")),
                              ("landed_features", landed_features.drop("entity"))], snap_root)

    _run(albums.unionByName(features).writeStream.foreachBatch(rebuild)
         .option("checkpointLocation", checkpoint), trigger)
    return incremental_row_counts(spark, raw_root, snap_root)


def incremental_row_counts(spark: SparkSession, raw_root: str, snap_root: str) -> DataFrame:
    """``(snapshot_date, output, row_count)`` for every run day holding a valid document,
    zero for outputs without rows that day.

    A day with albums in its snapshot holds one, so only the raw rows of other days are parsed."""
    with_albums = S.read_snapshot(spark, snap_root, "albums").select("snapshot_date").distinct()
    known = [r["snapshot_date"] for r in with_albums.collect()]
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_root).where(F.col("run_date").isNull() | ~F.col("run_date").isin(known))
    album_days = (D.album_documents(raw.where(F.col("entity") == "albums"), ())
                  .select(utc_date("run_ts").alias("snapshot_date")))
    feature_days = (raw.where((F.col("entity") == "audiofeatures") & D.is_json("payload"))
                    .select(utc_date("run_ts").alias("snapshot_date")))
    days = album_days.unionByName(feature_days).unionByName(with_albums).distinct()
    grid = days.select("snapshot_date", F.explode(F.array(*[F.lit(n) for n in S.OUTPUT_NAMES])).alias("output"))
    counts = S.snapshot_row_counts(spark, snap_root)
    return (grid.join(counts, ["snapshot_date", "output"], "left")
            .select("snapshot_date", "output", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
