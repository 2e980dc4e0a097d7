"""Streaming jobs across several batches and restarts, and state upserts, compared with
the batch queries over the same rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.fixtures import FEATURE_SCHEMA, LANDED_SCHEMA, album, album_doc, ts
from tunefold.operators import normalize as N
from tunefold.operators import reports as R
from tunefold.plans import state as STT
from tunefold.plans import structure as ST
from tunefold.sources import documents as D
from tunefold.streaming import jobs as J


def land_file(spark, folder, name, rows, schema=LANDED_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def batch_top_markets(spark, rows):
    e = D.album_entries(D.album_documents(spark.createDataFrame(rows, LANDED_SCHEMA)))
    return [tuple(r) for r in R.top_markets(R.market_release_counts(R.market_albums(N.album_markets(e), N.albums(e)))).collect()]


def test_stream_top_markets_survives_restart_and_repeats(spark, tmp_path):
    src = tmp_path / "landed"
    first = [album_doc("albums/1", ts(2), [album("A1", markets=("AA", "BB"))]),
             album_doc("albums/2", ts(2), [album("A2", markets=("AA",))])]
    second = [album_doc("albums/3", ts(3), [album("A1", markets=("AA", "CC"))]), first[0]]   # repeated row
    late = [album_doc("albums/4", ts(1), [album("A3", markets=("CC",))], landed=ts(5))]
    land_file(spark, src, "part1", first)
    land_file(spark, src, "part2", second)
    args = (str(src) + "/*", str(tmp_path / "top"), str(tmp_path / "ck"))
    J.stream_top_markets(spark, *args, max_files=1)
    land_file(spark, src, "part3", late)
    got = [tuple(r) for r in J.stream_top_markets(spark, *args, max_files=1).collect()]
    assert got == batch_top_markets(spark, first + second + late)
    assert dict(got) == {"AA": 2, "CC": 2, "BB": 1}


def test_stream_dead_letters_once_per_key(spark, tmp_path):
    src = tmp_path / "landed"
    bad = album_doc("albums/bad", ts(2), "<html>")
    land_file(spark, src, "p1", [bad, album_doc("albums/ok", ts(2), [album("A1")])])
    args = ({"landed_albums": str(src) + "/*"}, str(tmp_path / "dead"), str(tmp_path / "ck"))
    J.stream_dead_letters(spark, *args, max_files=1)
    land_file(spark, src, "p2", [bad])
    out = J.stream_dead_letters(spark, *args, max_files=1).collect()
    assert [(r["object_key"], r["entity"], r["payload_chars"]) for r in out] == [("albums/bad", "albums", 6)]


def test_stream_feature_upsert_keeps_newest_run(spark, tmp_path):
    src = tmp_path / "landed"
    newer = ("f/1", "t1", ts(3), ts(3), '{"id": "t1", "energy": 0.9}')
    older_late = ("f/2", "t1", ts(2), ts(6), '{"id": "t1", "energy": 0.1}')
    land_file(spark, src, "p1", [newer], FEATURE_SCHEMA)
    land_file(spark, src, "p2", [older_late], FEATURE_SCHEMA)
    out = J.stream_feature_upsert(spark, str(src) + "/*", str(tmp_path / "state"), str(tmp_path / "ck"), max_files=1)
    assert [(r["media_id"], r["energy"]) for r in out.collect()] == [("t1", 0.9)]


def test_structure_incremental_rebuilds_the_run_day_of_late_files(spark, tmp_path):
    albums_src, features_src = tmp_path / "albums", tmp_path / "features"
    day2 = [album_doc("albums/1", ts(2, 5), [album("A1")])]
    late_day2 = [album_doc("albums/2", ts(2, 10), [album("A2", markets=("CC",))], landed=ts(4))]
    feats = [("f/1", "A1-t1", ts(3), ts(3), '{"id": "A1-t1", "energy": 0.5}')]
    land_file(spark, albums_src, "p1", day2)
    land_file(spark, features_src, "p1", feats, FEATURE_SCHEMA)
    args = (str(albums_src) + "/*", str(features_src) + "/*", str(tmp_path / "out"), str(tmp_path / "ck"))
    J.structure_incremental(spark, *args, max_files=1)
    land_file(spark, albums_src, "p2", late_day2)
    result = {(r["snapshot_date"], r["output"]): r["row_count"] for r in J.structure_incremental(spark, *args, max_files=1).collect()}
    d2, d3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert result[(d2, "albums")] == 2 and result[(d2, "album_markets")] == 3
    assert result[(d3, "audio_features")] == 1 and result[(d3, "albums")] == 0
    assert len(result) == 22


def scanned_rows(df):
    """Run ``df``; the rows that its file scans gave out, as ``(columns, rows)``."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()

    def below(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        own = [(node.output().mkString(","), node.metrics().apply("numOutputRows").value())] if kind in ("FileSourceScanExec", "BatchScanExec") else []
        children = node.children()
        return own + [scan for i in range(children.size()) for scan in below(children.apply(i))]

    return below(plan)


def test_structure_incremental_counts_without_reading_everything_again(spark, tmp_path):
    albums_src, features_src = tmp_path / "albums", tmp_path / "features"
    markets = [f"M{i:03d}" for i in range(200)]
    # day 4 has an album document without albums, day 5 only text that is not JSON (made up for the test)
    rows = [album_doc(f"albums/{i}", ts(2, i), [album(f"A{i}", markets=markets)]) for i in range(8)]
    rows += [album_doc("albums/none", ts(4), []), album_doc("albums/cut", ts(5), '{"albums": [')]
    land_file(spark, albums_src, "p1", rows + rows[:1])
    land_file(spark, features_src, "p1", [("f/1", "t", ts(3), ts(3), "null"), ("f/2", "t", ts(5), ts(5), "{")], FEATURE_SCHEMA)
    result = J.structure_incremental(spark, str(albums_src) + "/*", str(features_src) + "/*", str(tmp_path / "out"), str(tmp_path / "ck"))
    counts = {(r["snapshot_date"].day, r["output"]): r["row_count"] for r in result.collect()}
    assert {day for day, _ in counts} == {2, 3, 4} and len(counts) == 33
    assert counts[2, "albums"] == 8 and counts[2, "album_markets"] == 8 * 200 and counts[2, "track_markets"] == 8
    assert {n for (day, _), n in counts.items() if day > 2} == {0}
    scans = scanned_rows(result)
    assert sum(n for columns, n in scans if "payload" in columns) == 4
    assert sum(n for _, n in scans) < 100


def test_structure_day_rerun_is_unchanged(spark, tmp_path):
    root = tmp_path / "tables"
    rows = [album_doc("albums/1", ts(2, 5), [album("A1")]), album_doc("albums/2", ts(3), [album("A2")])]
    land_file(spark, root, "landed_albums.parquet", rows)
    land_file(spark, root, "landed_features.parquet", [("f/1", "t", ts(2), ts(2), "null")], FEATURE_SCHEMA)
    out = str(tmp_path / "catalog")
    first = sorted(tuple(r) for r in ST.structure_day_job(spark, str(root), out, dt.date(2026, 3, 2)).collect())
    again = sorted(tuple(r) for r in ST.structure_day_job(spark, str(root), out, dt.date(2026, 3, 2)).collect())
    assert first == again and dict(first)["albums"] == 1
    empty = dict(tuple(r) for r in ST.structure_day_job(spark, str(root), out, dt.date(2026, 3, 9)).collect())
    assert set(empty.values()) == {0} and len(empty) == 11


def test_album_upserts_are_idempotent_and_order_free(spark, tmp_path):
    rows = [album_doc("albums/1", ts(2), [album("A1", popularity=10)]),
            album_doc("albums/2", ts(3), [album("A1", popularity=30), album("A2")]),
            album_doc("albums/3", ts(4), [album("A1", popularity=20)])]
    updates = STT.album_updates(spark.createDataFrame(rows, LANDED_SCHEMA)).cache()
    days = [dt.date(2026, 3, d) for d in (2, 3, 4)]

    def state_after(order, path):
        state = STT.album_state(path)
        for d in order:
            state.merge(updates.where(F.col("day") == F.lit(d)))
        return sorted(tuple(r) for r in state.read(spark).collect())

    forward = state_after(days, str(tmp_path / "a"))
    assert state_after(days[::-1] + days[:1], str(tmp_path / "b")) == forward
    a1 = [r for r in forward if r[0] == "A1"][0]
    assert a1[4] == 20 and a1[-2:] == (days[0], days[-1])


def counted_files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("part-*.parquet")}


def test_a_merge_leaves_all_earlier_files_alone(spark, tmp_path):
    state = STT.album_state(str(tmp_path / "state"))
    assert state.read(spark).count() == 0
    updates = STT.album_updates(spark.createDataFrame(
        [album_doc(f"albums/{d}", ts(d), [album("A1", popularity=d), album(f"B{d}")]) for d in (2, 3, 4)], LANDED_SCHEMA))
    for d in (2, 3, 4):
        before = counted_files(tmp_path)
        state.merge(updates.where(F.col("day") == F.lit(dt.date(2026, 3, d))))
        after = counted_files(tmp_path)
        assert before.items() <= after.items() and len(after) > len(before)
        assert state.read(spark).count() == d


def test_compaction_keeps_the_state_wherever_it_stops(spark, tmp_path):
    state = STT.album_state(str(tmp_path / "state"))

    def merge(day, popularity):
        rows = [album_doc("albums/1", ts(day), [album("A1", popularity=popularity)])]
        state.merge(STT.album_updates(spark.createDataFrame(rows, LANDED_SCHEMA)))

    def popularity():
        return [r["popularity"] for r in state.read(spark).collect()]

    merge(2, 10)
    state.compact(spark)
    # as if the job had ended before the new generation was complete
    (tmp_path / "state" / "g000001" / "_SUCCESS").unlink()
    assert popularity() == [10]
    merge(3, 20)
    state.compact(spark)
    assert sorted(p.name for p in (tmp_path / "state").iterdir()) == ["g000000", "g000001", "g000002"]
    merge(4, 30)
    assert popularity() == [30]
    row = state.read(spark).first()
    assert (row["first_seen"], row["last_seen"]) == (dt.date(2026, 3, 2), dt.date(2026, 3, 4))


def test_daily_job_reads_the_same_from_the_landing_store(spark, tmp_path):
    from tunefold.sources.landing import land
    from tunefold.sources.tables import landed_documents

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = str(tmp_path / "store")
    land(landed_documents(spark, root), store)
    day = ST.newest_run_day(spark, root)
    from_tables = sorted(tuple(r) for r in ST.structure_day_job(spark, root, str(tmp_path / "a"), day).collect())
    from_store = sorted(tuple(r) for r in ST.structure_store_day_job(spark, store, str(tmp_path / "b"), day).collect())
    assert from_tables == from_store and sum(n for _, n in from_tables) > 0


def test_snapshot_views_merge_or_concatenate(spark, tmp_path):
    from tunefold.plans import report_jobs as RJ
    from tunefold.sources import snapshots as S

    root = tmp_path / "tables"
    rows = [album_doc("albums/1", ts(2), [album("A1", markets=("AA",))]),
            album_doc("albums/2", ts(3), [album("A1", markets=("AA",))])]
    land_file(spark, root, "landed_albums.parquet", rows)
    land_file(spark, root, "landed_features.parquet", [("f/1", "t", ts(2), ts(2), "null")], FEATURE_SCHEMA)
    snaps = str(tmp_path / "snapshots")
    RJ.write_all_snapshots(spark, str(root), snaps, ("albums", "album_markets"))
    S.register_views(spark, snaps, "merged")
    assert [tuple(r) for r in spark.sql(RJ.TOP_MARKETS_REPORT).collect()] == [("AA", 1)]
    # concatenated snapshots join every day of links with every day of the album: 2 x 2
    S.register_views(spark, snaps, "all")
    assert [tuple(r) for r in spark.sql(RJ.TOP_MARKETS_REPORT).collect()] == [("AA", 4)]
