"""Artist scores against the exact solution of their equations, on made-up credits."""

from __future__ import annotations

import numpy as np
import pytest

from tests.sqlcheck import data_dir
from tunefold.operators.network import FOLLOW, rank_artists
from tunefold.plans import catalog


def solved(credits):
    """``{artist: (linked artists, score)}`` by solving the equations of all artists at once."""
    artists = sorted({a for _, a in credits})
    place = {a: i for i, a in enumerate(artists)}
    on_track = {t: {place[a] for u, a in credits if u == t} for t in {t for t, _ in credits}}
    weight = np.zeros((len(artists), len(artists)))
    for together in on_track.values():
        for a in together:
            for b in together - {a}:
                weight[a, b] += 1
    total = weight.sum(axis=0)
    moves = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / len(artists))
    score = np.linalg.solve(np.eye(len(artists)) - FOLLOW * moves, np.full(len(artists), (1 - FOLLOW) / len(artists)))
    return {a: (int((weight[i] > 0).sum()), score[i]) for a, i in place.items()}


def agrees(rows, credits):
    want = solved(credits)
    assert len(rows) == len(want)
    for row in rows:
        linked, score = want[row["artist_id"]]
        assert row["linked_artists"] == linked and row["score"] == pytest.approx(score, rel=1e-3)


def test_scores_solve_the_equations(spark):
    rng = np.random.default_rng(8)
    credits = [(f"t{t}", f"a{a}") for t in range(60) for a in rng.zipf(1.6, rng.integers(1, 5)) % 40]
    credits += [("chain1", "x"), ("chain1", "y"), ("chain2", "y"), ("chain2", "z"), ("solo", "alone")] + credits[:9]
    agrees(rank_artists(spark.createDataFrame(credits, "media_id string, artist_id string")).collect(), credits)


def test_no_links_and_no_artists(spark):
    apart = [("t1", "a"), ("t2", "b"), ("t3", "b")]
    agrees(rank_artists(spark.createDataFrame(apart, "media_id string, artist_id string")).collect(), apart)
    assert rank_artists(spark.createDataFrame([], "media_id string, artist_id string")).count() == 0


def test_landed_credits(spark):
    root = data_dir("odd")
    credits = [(r["media_id"], r["artist_id"]) for r in catalog.normalize_track_artists(spark, root).collect()]
    agrees(catalog.rank_artists(spark, root).collect(), credits)
