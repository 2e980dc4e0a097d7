"""Landing store day reads, labelled files, lookup functions, dead letters, wide matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import LANDED_SCHEMA, album, album_doc, ts
from tunefold.operators import discovery as K
from tunefold.operators import quality as Q
from tunefold.sources import landing


def test_landing_round_trip_and_day_read(spark, tmp_path):
    rows = [album_doc("albums/2026/03/02/05/00/albums1", ts(2, 5), [album("A1")]),
            album_doc("albums/2026/03/03/00/00/albums2", ts(3), "<html>"),
            album_doc("albums/2026/03/03/00/00/albums2", ts(3), "<html>")]
    docs = spark.createDataFrame(rows, LANDED_SCHEMA).withColumn("entity", F.lit("albums"))
    store = str(tmp_path / "store")
    landing.land(docs, store)
    landing.land(docs, store)
    back = landing.read_store(spark, store)
    assert back.count() == 2
    day = landing.read_day(spark, store, "albums", dt.date(2026, 3, 2)).first()
    assert day["run_minute"] == "0500" and day["payload"] == rows[0][3]


def test_lookup_function_failures_stay_per_request(spark):
    requests = spark.createDataFrame([("albums", ["a", "b"]), ("albums", ["bad"])], "entity string, keys array<string>")

    def lookup(entity, keys):
        if "bad" in keys:
            raise ValueError("unknown id")
        return ",".join(keys)

    got = {tuple(r["keys"]): (r["payload"], r["error"]) for r in K.enrich_with_function(requests, lookup, 2).collect()}
    assert got[("a", "b")] == ("a,b", None)
    assert got[("bad",)][0] is None and "unknown id" in got[("bad",)][1]


def test_dead_letters_rewrite_a_run_once(spark, tmp_path):
    log = spark.createDataFrame([(1, ts(2), "albums", "a", None, 500, "server error"),
                                 (2, ts(2), "albums", "b", None, 200, None)],
                                "request_id long, run_ts timestamp, entity string, request_key string, "
                                "page_offset long, status int, error string")
    path = str(tmp_path / "dead")
    Q.write_dead_letters(Q.failed_requests(log), path)
    Q.write_dead_letters(Q.failed_requests(log), path)
    assert [r["request_id"] for r in spark.read.parquet(path).collect()] == [1]
