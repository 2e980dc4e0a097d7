"""Documents and runs in shapes that landed data rarely has.  All payloads are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tunefold.operators import discovery, normalize, quality
from tunefold.plans.report_jobs import CSV_OPTIONS, write_report_csv
from tunefold.plans.quality import failed_requests_job
from tunefold.sources import documents, snapshots

RUN = dt.datetime(2026, 3, 2, 5, 0)


def landed(spark, *payloads):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.createDataFrame([(f"k{i}", "t", RUN, p) for i, p in enumerate(payloads)],
                                 "object_key string, track_id string, run_ts timestamp, payload string")


def test_track_links_survive_a_missing_list(spark):
    tracks = [{"id": "a", "artists": [{"id": "x"}]}, {"id": "b", "available_markets": ["SE"]},
              {"id": "c", "artists": [{"id": "y"}], "available_markets": ["NO"]}]
    docs = landed(spark, json.dumps({"albums": [{"id": "album", "tracks": {"items": tracks}}]}))
    found = {tuple(r) for r in normalize.media_links(documents.album_entries(documents.album_documents(docs))).collect()}
    assert found == {("a", "artist", "x", "track"), ("b", "market", "SE", "track"),
                     ("c", "artist", "y", "track"), ("c", "market", "NO", "track")}


def test_json_is_one_value_and_nothing_else(spark):
    cases = {'{"albums": []}': True, '{"albums": []} <html>': False, '{"albums": [], "albums": []}': True, "null": True,
             "": False, "1, 2": False, "{": False, " [1] ": True}
    docs = landed(spark, *cases)
    assert {r[0]: r[1] for r in docs.select("payload", documents.is_json("payload")).collect()} == cases
    assert {r["object_key"] for r in documents.album_documents(docs).collect()} == {"k0", "k2"}


def test_odd_feature_elements_cost_only_themselves(spark):
    docs = landed(spark, '[{"id": "a", "duration_ms": 1}, 7, {"id": "b", "duration_ms": 2.0}, null]',
                  '{"id": "c", "duration_ms": 215000.0}', "null", "oops")
    found = {(r["id"], r["position"], r["duration_ms"]) for r in documents.feature_objects(docs).collect()}
    assert found == {("a", 0, 1), ("b", 2, 2), ("c", 0, 215000)}


def test_first_tracks_of_albums_without_an_id_count(spark):
    docs = landed(spark, '{"albums": [{"tracks": {"items": [{"id": "t", "artists": [{"id": "x"}]}]}}, null]}')
    entries = documents.album_entries(documents.album_documents(docs), named_only=False)
    assert [tuple(r) for r in discovery.first_track_artists(entries).collect()] == [("t", "x")]


def test_two_runs_of_a_day_keep_their_dead_letters(spark, tmp_path):
    schema = ("request_id long, entity string, request_key string, page_offset long, run_ts timestamp, status int, "
              "error string")
    for n, hour in enumerate((5, 10)):
        log = spark.createDataFrame([(n, "albums", "a", None, RUN.replace(hour=hour), 500, "x")], schema)
        quality.write_dead_letters(quality.failed_requests(log), str(tmp_path / "dead"))
    assert {r["request_id"] for r in spark.read.parquet(str(tmp_path / "dead")).collect()} == {0, 1}


def test_a_log_without_failures_gives_no_dead_letters(spark, tmp_path):
    log = spark.createDataFrame([(1, "albums", "a", None, RUN, 200, None)], "request_id long, entity string, "
                                "request_key string, page_offset long, run_ts timestamp, status int, error string")
    log.write.parquet(str(tmp_path / "fetch_log.parquet"))
    assert failed_requests_job(spark, str(tmp_path), str(tmp_path / "dead")).count() == 0


@pytest.mark.parametrize("table", ["albums", "album_genres"])
def test_a_day_written_again_leaves_no_old_rows(spark, tmp_path, table):
    schema = snapshots.OUTPUT_SCHEMAS[table] + (", media_type string" if table in snapshots.LINK_TABLES else "")
    row = ("a", "jazz", "album") if table == "album_genres" else ("a", None, None, 1, None, None, None)
    for rows in ([row], []):
        snapshots.write_day(spark.createDataFrame(rows, schema), str(tmp_path), table, RUN.date())
        assert snapshots.read_snapshot(spark, str(tmp_path), table).count() == len(rows)


def test_report_text_comes_back_unchanged(spark, tmp_path):
    names = ["  padded  ", "", None, 'say "hi"', "two\nlines", "a,b", "back\\slash"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    path = write_report_csv(df, str(tmp_path), "names", "1")
    back = spark.read.schema("i int, name string").options(**CSV_OPTIONS).csv(path)
    assert [r["name"] for r in back.orderBy("i").collect()] == names
