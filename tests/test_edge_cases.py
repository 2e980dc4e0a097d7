"""Hand-built documents exercising the rules for dirty input."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.fixtures import FEATURE_SCHEMA, LANDED_SCHEMA, album, album_doc, track, ts
from tunefold.operators import normalize as N
from tunefold.operators import quality as Q
from tunefold.operators import reports as R
from tunefold.operators import discovery as K
from tunefold.sources import documents as D


def entries(spark, rows, fields=None, track_fields=None):
    landed = spark.createDataFrame(rows, LANDED_SCHEMA)
    if fields is None:
        return D.album_entries(D.album_documents(landed))
    return D.album_entries(D.album_documents(landed, fields, track_fields))


def test_ten_identical_records_give_one_row(spark):
    rows = [album_doc("albums/k1", ts(2), [album("A1")] * 10)]
    e = entries(spark, rows)
    assert N.albums(e).count() == 1
    assert N.album_markets(e).count() == 2
    assert N.explode_albums(e).count() == 10


def test_newer_run_wins(spark):
    rows = [album_doc("albums/k1", ts(2), [album("A1", popularity=10)]),
            album_doc("albums/k2", ts(3), [album("A1", popularity=20)])]
    assert N.albums(entries(spark, rows)).first()["popularity"] == 20


def test_equal_runs_break_ties_on_later_columns(spark):
    rows = [album_doc("albums/k1", ts(2), [album("A1", name="b")]),
            album_doc("albums/k2", ts(2), [album("A1", name=None)])]
    # href, label, popularity and release_date are equal; the larger name wins, null lowest
    assert N.albums(entries(spark, rows)).first()["name"] == "b"


def test_empty_lists_keep_the_album_without_links(spark):
    rows = [album_doc("albums/k1", ts(2), [album("A1", markets=(), genres=(), images=[], artists=(), tracks=[])])]
    e = entries(spark, rows)
    assert N.albums(e).count() == 1
    assert N.album_markets(e).count() == N.album_genres(e).count() == N.album_images(e).count() == 0
    assert N.album_tracks(D.track_entries(e)).count() == 0
    assert K.first_track_artists(e).count() == 0


def test_tallest_image_of_newest_fetch(spark):
    imgs = [{"height": 64, "width": 64, "url": "s"}, {"height": 640, "width": 640, "url": "l"},
            {"height": None, "width": None, "url": "n"}]
    rows = [album_doc("albums/k1", ts(2), [album("A1", images=imgs)])]
    assert N.album_images(entries(spark, rows)).first()["url"] == "l"


def test_null_elements_keep_their_neighbours(spark):
    payload = json.dumps({"albums": [album("A1"), None, album("A2")]})
    rows = [album_doc("albums/k1", ts(2), payload)]
    exploded = {(r["position"], r["album_id"]) for r in N.explode_albums(entries(spark, rows)).collect()}
    assert exploded == {(0, "A1"), (2, "A2")}


@pytest.mark.parametrize("bad", ["", '{"albums": [{"id": "A1"', "<html><body>502</body></html>"])
def test_malformed_payload_is_quarantined_and_others_flow_on(spark, bad):
    rows = [album_doc("albums/bad", ts(2), bad), album_doc("albums/ok", ts(2), [album("A1")])]
    landed = spark.createDataFrame(rows, LANDED_SCHEMA).withColumn("entity", F.lit("albums"))
    dead = Q.malformed_documents(landed).collect()
    assert [r["object_key"] for r in dead] == ["albums/bad"] and dead[0]["payload_chars"] == len(bad)
    assert N.albums(D.album_entries(D.album_documents(landed))).count() == 1


def test_json_of_another_shape_is_invalid_but_not_malformed(spark):
    rows = [album_doc("albums/n", ts(2), "null"), album_doc("albums/o", ts(2), '{"albums": {"id": "A1"}}')]
    landed = spark.createDataFrame(rows, LANDED_SCHEMA).withColumn("entity", F.lit("albums"))
    assert Q.malformed_documents(landed).count() == 0
    statuses = {r["object_key"]: r["status"] for r in Q.validate_album_documents(landed).collect()}
    assert statuses == {"albums/n": "invalid", "albums/o": "invalid"}


def test_mistyped_field_loses_only_that_field(spark):
    doc = album("A1")
    doc["popularity"] = "very"
    rows = [album_doc("albums/k1", ts(2), [doc])]
    row = N.albums(entries(spark, rows)).first()
    assert row["popularity"] is None and row["name"] == "Album A1"


def test_track_links_of_a_shared_id_are_not_album_links(spark):
    shared = album("X1", markets=("AA",), tracks=[track("X1", markets=("ZZ",))])
    e = entries(spark, [album_doc("albums/k1", ts(2), [shared])])
    counts = {r["market"]: r["release_count"] for r in R.market_release_counts(
        R.market_albums(N.album_markets(e), N.albums(e))).collect()}
    assert counts == {"AA": 1}


def test_album_only_artist_is_absent_from_track_artists_but_in_all_artists(spark):
    a = album("A1", artists=("ar_album", "ar1"), tracks=[track("t1", artists=("ar1",))])
    e = entries(spark, [album_doc("albums/k1", ts(2), [a])])
    tracks = D.track_entries(e)
    assert {r["artist_id"] for r in N.artists(tracks).collect()} == {"ar1"}
    assert {r["artist_id"] for r in N.all_artists(e, tracks).collect()} == {"ar1", "ar_album"}
    credits = R.album_credits(N.albums(e), N.album_artists(e), N.artists(tracks))
    assert credits.count() == 1


def test_feature_payload_shapes(spark):
    obj = {"id": "t1", "energy": 0.5}
    rows = [("f/1", "t1", ts(2), ts(2), json.dumps(obj)),
            ("f/2", "t2", ts(2), ts(2), json.dumps([obj, None, {"id": "t3"}])),
            ("f/3", "t4", ts(2), ts(2), "null"),
            ("f/4", "t5", ts(2), ts(2), '[{"id": "t6"'),
            ("f/5", "t7", ts(2), ts(2), json.dumps({"id": None}))]
    objs = D.feature_objects(spark.createDataFrame(rows, FEATURE_SCHEMA))
    assert {(r["object_key"], r["position"], r["id"]) for r in objs.collect()} == {
        ("f/1", 0, "t1"), ("f/2", 0, "t1"), ("f/2", 2, "t3"), ("f/5", 0, None)}
    assert {r["media_id"] for r in N.audio_features(objs).collect()} == {"t1", "t3"}


def test_null_track_or_empty_album_id_drops_only_that_item(spark):
    payload = json.dumps({"items": [{"track": None}, {"track": {"album": {"id": ""}}},
                                    {"track": {"album": {"id": "A9"}}}]})
    docs = spark.createDataFrame([("playlisttracks/1", "playlisttracks", "o~p", 0, ts(2), ts(2), payload)],
                                 "object_key string, entity string, request_key string, page_offset bigint, "
                                 "run_ts timestamp, landed_at timestamp, payload string")
    from tunefold.functions.schemas import PLAYLIST_TRACKS
    ids = K.playlist_album_ids(D.discovery_documents(docs, "playlisttracks", PLAYLIST_TRACKS)).collect()
    assert [(r["album_id"], r["playlists"]) for r in ids] == [("A9", 1)]


def test_batches_of_zero_ten_and_eleven_keys(spark):
    for n, expected in [(0, 0), (10, 1), (11, 2)]:
        keys = spark.createDataFrame([(f"k{i:02d}",) for i in range(n)], "album_id string")
        assert K.batch_keys(keys, "album_id", 10, buckets=1).count() == expected


def test_page_offsets_resume_after_logged_pages(spark):
    keys = spark.createDataFrame([("o~a",), ("o~b",)], "request_key string")
    log = spark.createDataFrame([("playlisttracks", "o~a", 10, 200), ("playlisttracks", "o~a", 60, 500)],
                                "entity string, request_key string, page_offset bigint, status int")
    got = {r["request_key"]: r["next_offset"] for r in K.next_page_offsets(keys, log, "playlisttracks", 1).collect()}
    assert got == {"o~a": 11, "o~b": 0}
