"""Checks for queries whose result is learned, approximate or open: properties, round
trips and exact recomputation instead of expected-result SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.sqlcheck import data_dir, duck
from tunefold.plans import analytics, catalog, discovery, duration
from tunefold.plans.duration_sql import SPLIT_SIZES_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_album_request_batches_cover_every_id_once(spark, folder):
    root = data_dir(folder)
    ids = {r["album_id"] for r in discovery.playlist_album_ids(spark, root).collect()}
    batches = discovery.album_request_batches(spark, root).collect()
    members = [i for b in batches for i in b["album_ids"]]
    assert sorted(members) == sorted(ids)
    assert all(1 <= len(b["album_ids"]) <= 10 and b["album_ids"] == sorted(b["album_ids"]) for b in batches)
    assert len(batches) >= math.ceil(len(ids) / 10)
    assert len({b["batch_id"] for b in batches}) == len(batches)


def test_album_request_batches_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    first = sorted((b["batch_id"], tuple(b["album_ids"])) for b in discovery.album_request_batches(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted((b["batch_id"], tuple(b["album_ids"])) for b in discovery.album_request_batches(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert first == second


def test_duration_model_beats_the_spread_and_reports_its_shape(spark):
    root = data_dir("sf0.01")
    summary = duration.fit_duration_forest(spark, root).first()
    sizes = dict(duck(root).execute(SPLIT_SIZES_SQL).fetchall())
    assert (summary["num_trees"], summary["num_features"], summary["max_depth"]) == (20, 6, 5)
    assert summary["train_rows"] == sizes["train"]
    metrics = duration.duration_rmse(spark, root).first()
    assert metrics["test_rows"] == sizes["test"]
    assert sizes["train"] >= 1000 and metrics["rmse"] < metrics["label_stddev"]
    preds = duration.predict_duration(spark, root)
    recomputed = preds.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("r")).first()["r"]
    assert math.isclose(recomputed, metrics["rmse"], rel_tol=1e-9)
    job = duration.train_duration_model(spark, root).first()
    assert job["train_rows"] == sizes["train"] and job["test_rows"] == sizes["test"]
    assert math.isclose(job["rmse"], metrics["rmse"], rel_tol=1e-9)


def test_saved_duration_model_reproduces_predictions(spark, tmp_path):
    root = data_dir("sf0.01")
    info = duration.export_duration_model_job(spark, root, str(tmp_path), "202605312000").first()
    assert info["model_path"].endswith("202605312000") and (info["num_trees"], info["num_features"]) == (20, 6)
    model = PipelineModel.load(info["model_path"])
    rows = duration.regression_rows(spark, root).where(F.col("split") == "test")
    reloaded = {(r["id"], r["label"], r["prediction"]) for r in model.transform(rows).select("id", "label", "prediction").collect()}
    fresh = {(r["id"], r["label"], r["prediction"]) for r in duration.predict_duration(spark, root).collect()}
    assert reloaded == fresh


def test_equal_features_get_equal_predictions(spark):
    root = data_dir("sf0.01")
    rows = duration.regression_rows(spark, root).where(F.col("split") == "test")
    model = duration.fitted_model(spark, root)[0]
    scored = model.transform(rows).groupBy("acousticness", "danceability", "energy", "instrumentalness",
                                           "liveness", "loudness").agg(F.countDistinct("prediction").alias("n"))
    assert scored.where(F.col("n") > 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_albums_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = {r["market"]: r["n"] for r in catalog.normalize_album_markets(spark, root)
             .groupBy("market").agg(F.countDistinct("media_id").alias("n")).collect()}
    approx = {r["market"]: r["approx_albums"] for r in analytics.approx_distinct_albums_per_market(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_duration_quantiles_rank_bound(spark, folder):
    root = data_dir(folder)
    values = sorted(r["duration_ms"] for r in catalog.normalize_tracks(spark, root).collect() if r["duration_ms"] is not None)
    n = len(values)
    for row in analytics.approx_duration_quantiles(spark, root).collect():
        q, v = row["quantile"], row["duration_ms"]
        assert v in values
        at_most = sum(1 for x in values if x <= v)
        below = sum(1 for x in values if x < v)
        assert at_most >= (q - 0.001) * n and below <= (q + 0.001) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_hot_albums_thresholds(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    exact = dict(con.execute(
        "WITH d AS (SELECT DISTINCT object_key, payload FROM landed_discovery WHERE entity = 'playlisttracks' AND json_valid(payload) "
        "AND json_type(payload, '$.items') = 'ARRAY'), i AS (SELECT unnest(json_extract(payload, '$.items[*]')) AS i FROM d) "
        "SELECT i->>'$.track.album.id' AS a, count(*) FROM i WHERE json_type(i) = 'OBJECT' AND i->>'$.track.album.id' <> '' GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r["album_id"]: r["approx_items"] for r in analytics.approx_hot_albums(spark, root).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.005 * n and abs(c - exact[a]) <= 0.05 * exact[a] for a, c in got.items())


@pytest.mark.parametrize("name", ["top_markets", "normalize_albums", "normalize_album_images", "playlist_album_ids"])
def test_results_do_not_depend_on_shuffle_partitions(spark, name):
    root = data_dir("odd")
    query = {"top_markets": catalog.top_markets, "normalize_albums": catalog.normalize_albums,
             "normalize_album_images": catalog.normalize_album_images,
             "playlist_album_ids": discovery.playlist_album_ids}[name]
    first = sorted(tuple(r) for r in query(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = sorted(tuple(r) for r in query(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert first == again
