"""Queries must not move many more rows between tasks than they need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.fixtures import LANDED_SCHEMA, album, album_doc, track, ts
from tunefold.functions.columns import utc_date
from tunefold.functions.schemas import FEATURE_MEASURES
from tunefold.operators import analytics as A
from tunefold.operators import normalize as N
from tunefold.operators.playlists import related_albums
from tunefold.plans.structure import build_outputs, write_outputs
from tunefold.sources import documents as D
from tunefold.sources import snapshots as S

MEASURES = ", ".join(f"{name} {kind}" for name, kind in FEATURE_MEASURES)
MARKETS = [f"M{i:03d}" for i in range(200)]


def moved_rows(df: DataFrame) -> int:
    """Run ``df`` and count the rows that its plan shuffles."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()

    def below(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(below(children.apply(i)) for i in range(children.size()))

    return below(plan)


def catalog_entries(spark) -> DataFrame:
    songs = [track(f"T{i}", explicit=i == 0, markets=MARKETS) for i in range(5)]
    documents = [album_doc(f"albums/k{d}", ts(2 + d), [album("A1", markets=MARKETS[::-1], tracks=songs)]) for d in range(3)]
    return D.album_entries(D.album_documents(spark.createDataFrame(documents, LANDED_SCHEMA)))


def test_market_coverage_moves_lists_instead_of_links(spark):
    entries = catalog_entries(spark)
    coverage = A.market_catalog_coverage(N.album_markets(entries), N.track_markets(D.track_entries(entries)))
    assert {tuple(r) for r in coverage.collect()} == {(m, 1, 5) for m in MARKETS}
    # there are 1200 links
    assert moved_rows(N.track_markets(D.track_entries(entries))) <= 15
    assert moved_rows(N.album_markets(entries)) <= 3


def test_media_links_move_lists(spark):
    links = N.media_links(catalog_entries(spark))
    assert links.where("link = 'market'").count() == 6 * len(MARKETS)
    assert moved_rows(links) <= 3 * 2 * 6


def test_explicit_share_moves_lists_and_tracks(spark):
    tracks = D.track_entries(catalog_entries(spark))
    share = A.explicit_share_by_market(N.track_markets(tracks), N.tracks_table(tracks))
    assert {tuple(r) for r in share.collect()} == {(m, 5, 1, 0.2) for m in MARKETS}
    # 15 lists, 15 tracks and one count of each market from each of four tasks at most; there are 1000 links
    assert moved_rows(share) <= 30 + 4 * len(MARKETS)


def test_daily_snapshots_move_market_lists(spark, tmp_path):
    entries = catalog_entries(spark).withColumn("snapshot_date", utc_date("run_ts"))
    outputs = build_outputs(entries, spark.createDataFrame([], "snapshot_date date, run_ts timestamp, id string, " + MEASURES),
                            by=("snapshot_date",), only=("album_markets", "track_markets"))
    # lists move for being made distinct and for being gathered by day; there are 3600 links
    assert moved_rows(outputs["track_markets"]) + moved_rows(outputs["album_markets"]) <= 2 * 3 * 6
    write_outputs(outputs, str(tmp_path))
    days = S.read_snapshot(spark, str(tmp_path), "track_markets").groupBy("snapshot_date", "media_type").count().collect()
    assert len(days) == 3 and {(r["media_type"], r["count"]) for r in days} == {("track", 5 * len(MARKETS))}


def test_pairs_of_albums_move_once(spark):
    refs = spark.range(3600).select(F.concat(F.lit("p"), (F.col("id") % 60).cast("string")).alias("request_key"),
                                    F.concat(F.lit("a"), F.col("id").cast("string")).alias("album_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent to all tasks
    try:
        related = related_albums(refs)
        assert related.count() == 3600 * 10
        # 60 playlists with 60 albums each
        assert moved_rows(related) <= 2 * 60 * 60 * 59
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
