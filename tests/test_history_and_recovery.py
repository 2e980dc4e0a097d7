"""Related albums, market changes, recovery, request times, song summaries and the jobs around them.

All ids and payloads written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import FEATURE_SCHEMA, LANDED_SCHEMA, album, album_doc, ts
from tests.sqlcheck import data_dir
from tunefold.operators import requests
from tunefold.operators.playlists import related_albums
from tunefold.plans import collect, report_jobs, structure
from tunefold.plans.history_sql import SQL
from tunefold.sources import documents
from tunefold.sources.tables import DOCUMENTS_AT_ONCE, read_table


def test_one_long_playlist_is_cut_into_parts(spark):
    refs = [("long", f"a{i:03d}") for i in range(60)] + [("short", "a001"), ("short", "a002"), ("short", "a002"), (None, "a003"), ("other", None)]
    df = spark.createDataFrame(refs, "request_key string, album_id string")
    whole, cut = ({tuple(r) for r in related_albums(df, part_albums=n).collect()} for n in (1000, 7))
    assert whole == cut and len(whole) == 600
    assert ("a001", 1, "a002", 2, 1.0) in whole and ("a000", 1, "a003", 1, 1.0) in whole


def test_percentiles_stay_near_their_rank_after_merging_days(spark):
    log = spark.range(200_000).select(F.lit("albums").alias("entity"), F.timestamp_seconds(F.col("id") % 3 * 86_400).alias("run_ts"),
                                      (F.col("id") * 7919 % 200_000).alias("elapsed_ms"))
    daily = requests.latency_sketches(log)
    row = requests.latency_percentiles(requests.merge_latency(daily, "entity")).first()
    assert row["requests"] == 200_000 and daily.count() == 3
    for share in (50, 95, 99):
        assert abs(row[f"p{share}_ms"] - share * 2000) <= 200


def test_text_after_a_document_makes_it_invalid(spark):
    payloads = ['{"albums": []}', ' {"albums": []} \n', '{"albums": []} {}', '{"albums": []} <b>}', '{"albums": []}] x', "1] [2", "null", "1, 2", "", None]
    df = spark.createDataFrame(list(enumerate(payloads)), "id int, payload string")
    found = df.select("id", documents.is_json("payload").alias("json"),
                      documents.parse_member("payload", "albums", "array<struct<id:string>>").isNotNull().alias("valid")).orderBy("id").collect()
    assert [r["json"] for r in found] == [True, True, False, False, False, False, True, False, False, False]
    assert [r["valid"] for r in found] == [True, True] + [False] * 8


def test_corrected_documents_leave_no_dead_letters(spark, tmp_path):
    features = spark.createDataFrame([], FEATURE_SCHEMA)
    for payload, dead in (('{"albums": [', 1), ([album("al1")], 0)):
        albums = spark.createDataFrame([album_doc("k1", ts(2), payload)], LANDED_SCHEMA)
        structure.structure_documents(spark, albums, features, str(tmp_path), dt.date(2026, 3, 2))
        assert spark.read.schema("object_key string, snapshot_date date").parquet(f"{tmp_path}/dead_letters").count() == dead


def test_report_reads_stored_snapshots_alone(spark, tmp_path, monkeypatch):
    from tunefold.plans import catalog

    root = data_dir("sf0.001")
    report_jobs.write_all_snapshots(spark, root, f"{tmp_path}/store")
    registered, register = [], report_jobs.S.register_views
    monkeypatch.setattr(report_jobs.S, "register_views", lambda *args: registered.append(args) or register(*args))
    rows = report_jobs.report_stored_snapshots(spark, f"{tmp_path}/store", str(tmp_path)).orderBy("rank").collect()
    assert len(registered) == 1  # each time lists all files of the store
    assert [(r["market"], r["release_count"]) for r in rows if r["report"] == "top_markets"] == [tuple(r) for r in catalog.top_markets(spark, root).collect()]
    assert [tuple(r)[4:] for r in rows if r["report"] == "top_albums"] == [tuple(r) for r in catalog.top_albums(spark, root).collect()]


def test_analysis_of_first_tracks_is_landed(spark, tmp_path):
    root = data_dir("sf0.001")
    rows = collect.collect_audio_analysis_job(spark, root, str(tmp_path)).collect()
    payloads = {r["object_key"]: r["payload"] for r in read_table(spark, root, "landed_analysis").collect()}
    landed = {r["object_key"]: r["payload"] for r in spark.read.parquet(f"{tmp_path}/store").collect()}
    found = {r["object_key"] for r in rows if r["object_key"]}
    assert found == set(landed) and all(landed[k] == payloads[k] and isinstance(json.loads(landed[k]), dict) for k in landed)
    assert {r["track_id"] for r in rows if r["error"]} == {r["key"] for r in spark.read.parquet(f"{tmp_path}/dead_letters/hop=6").collect()}


def test_keys_and_misses_come_from_landed_hops(spark, tmp_path, monkeypatch):
    used, misses, batches = [], collect.CollectionRun.dead_letters, collect.K.batch_keys

    def note(*frames):
        used.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in frames)

    monkeypatch.setattr(collect.CollectionRun, "dead_letters", lambda run, hop, *keys: note(*keys) or misses(run, hop, *keys))
    monkeypatch.setattr(collect.K, "batch_keys", lambda keys, *args: note(keys) or batches(keys, *args))
    root = data_dir("sf0.001")
    assert collect.expand_catalog_job(spark, root, str(tmp_path)).count() > 0
    # no document is parsed again to find them
    assert len(used) == 12 and not [plan for plan in used if "from_json" in plan or "parse_json" in plan]
    requested = {r["key"] for h in range(1, 6) for r in spark.read.parquet(f"{tmp_path}/keys/hop={h}").collect()}
    missed = {r["key"] for r in spark.read.parquet(f"{tmp_path}/dead_letters").collect()}
    assert missed < requested and None not in requested and "" not in requested


def test_landed_hops_are_read_back_in_small_blocks(spark, tmp_path):
    docs = spark.range(1000).select(F.col("id").cast("string").alias("object_key"), F.lit("albums").alias("entity"), F.lit(None).cast("string").alias("request_key"),
                                    F.lit(0).cast("bigint").alias("page_offset"), F.timestamp_seconds("id").alias("run_ts"), F.lit("{}").alias("payload"))
    assert collect.CollectionRun(spark, "", str(tmp_path)).land_hop(3, docs.coalesce(1)).count() == 1000
    files = [pq.ParquetFile(path).metadata for path in tmp_path.glob("hops/hop=3/*.parquet")]
    assert max(file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)) <= collect.DOCUMENTS_AT_ONCE


def test_landed_documents_are_read_in_small_batches(spark, tmp_path):
    spark.range(1000).selectExpr("cast(id as string) object_key", "'{}' payload").coalesce(1).write.parquet(f"{tmp_path}/landed_albums.parquet")
    albums = read_table(spark, str(tmp_path), "landed_albums")
    assert len(albums.collect()) == 1000
    step = albums._jdf.queryExecution().executedPlan()
    while "numInputBatches" not in step.metrics().keySet().mkString(" "):
        step = step.children().apply(0)
    assert step.metrics().apply("numInputBatches").value() >= 1000 / DOCUMENTS_AT_ONCE
