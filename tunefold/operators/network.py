"""How central artists are in the web of joint track credits.

Artists are linked by the tracks that credit both.  A visitor follows a link with
probability :data:`FOLLOW`, chosen by the number of joint tracks, and else starts again at any
artist; an artist's score is the share of visits.  What an artist receives is summed up by
track and handed back to its artists, so the links themselves are never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.session import checkpoint_root

FOLLOW = 0.85
#: Largest relative error of any score.
TOLERANCE = 5e-4


def _linked_artists(shared: DataFrame) -> DataFrame:
    """Number of different artists that share a track with each artist.  Line-ups that occur on
    many tracks are paired once."""
    lineups = shared.groupBy("media_id").agg(F.sort_array(F.collect_set("artist_id")).alias("artists")).select("artists").distinct()
    pairs = lineups.select("artists", F.explode("artists").alias("artist_id")).select("artist_id", F.explode("artists").alias("other"))
    return pairs.where("artist_id <> other").distinct().groupBy("artist_id").agg(F.count(F.lit(1)).alias("linked_artists"))


def rank_artists(credits: DataFrame) -> DataFrame:
    """``(artist_id, linked_artists, score)`` for every artist of ``credits(media_id, artist_id)``.

    Scores add up to 1.  Steps are accelerated by Chebyshev weights and end once the remaining
    gap proves every score to be within :data:`TOLERANCE`.  Every step is checkpointed."""
    checkpoint_root(credits.sparkSession)
    credits = credits.select("media_id", "artist_id").distinct().checkpoint()
    sizes = credits.groupBy("media_id").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    shared = credits.join(sizes, "media_id").checkpoint()
    artists = credits.select("artist_id").distinct()
    linked = shared.groupBy("artist_id").agg(F.sum("others").alias("weight"), F.count(F.lit(1)).alias("tracks"))
    n, n_linked = artists.count(), linked.count()
    # artists without links all have the same score, which is also what everybody gets without any link
    alone = (1 - FOLLOW) / (n - FOLLOW * (n - n_linked)) if n else 0.0

    scores = linked.withColumns({"score": F.lit(1.0 / max(n, 1)), "before": F.lit(0.0), "gap": F.lit(1.0)}).checkpoint()
    step, pace = 0, 1.0
    while n_linked:
        share = F.col("score") / F.col("weight")
        by_track = (shared.select("media_id", "artist_id").join(scores.select("artist_id", share.alias("share")), "artist_id")
                    .groupBy("media_id").agg(F.sum("share").alias("share")))
        received = shared.select("media_id", "artist_id").join(by_track, "media_id").groupBy("artist_id").agg(F.sum("share").alias("received"))
        target = F.lit(alone) + FOLLOW * (F.col("received") - F.col("tracks") * share)
        scores = (scores.join(received, "artist_id").select(
            "artist_id", "weight", "tracks", (pace * (target - F.col("before")) + F.col("before")).alias("score"),
            F.col("score").alias("before"), F.abs(target - F.col("score")).alias("gap")).checkpoint())
        if scores.agg(F.sum("gap")).first()[0] <= TOLERANCE * alone * (1 - FOLLOW):
            break
        step += 1
        pace = 1 / (1 - FOLLOW ** 2 / 2) if step == 1 else 1 / (1 - FOLLOW ** 2 * pace / 4)
    return (artists.join(scores.select("artist_id", "before"), "artist_id", "left").join(_linked_artists(shared), "artist_id", "left")
            .select("artist_id", F.coalesce("linked_artists", F.lit(0)).cast("bigint").alias("linked_artists"),
                    F.coalesce("before", F.lit(alone)).alias("score")))
