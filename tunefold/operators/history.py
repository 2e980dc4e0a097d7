"""What changed between the daily snapshots of an album."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions.columns import utc_date


def market_changes(entries: DataFrame) -> DataFrame:
    """Markets that an album gained or lost since the last day on which it was fetched.

    ``entries(run_ts, album)`` holds every fetch.  A day's markets are those of all fetches
    of that day; a day without a fetch is no loss.  Returns ``(media_id, snapshot_date,
    previous_date, market, change)``.
    """
    listed = entries.select(F.col("album.id").alias("media_id"), utc_date("run_ts").alias("snapshot_date"),
                            F.explode_outer("album.available_markets").alias("market")).distinct()
    daily = listed.groupBy("media_id", "snapshot_date").agg(F.collect_set("market").alias("markets"))
    before = Window.partitionBy("media_id").orderBy("snapshot_date")
    pairs = daily.select("media_id", "snapshot_date", F.lag("snapshot_date").over(before).alias("previous_date"),
                         "markets", F.lag("markets").over(before).alias("previous")).where("previous_date is not null")
    changes = F.map_from_arrays(F.array(F.lit("gained"), F.lit("lost")),
                                F.array(F.array_except("markets", "previous"), F.array_except("previous", "markets")))
    return (pairs.select("media_id", "snapshot_date", "previous_date", F.explode(changes).alias("change", "changed"))
            .select("media_id", "snapshot_date", "previous_date", F.explode("changed").alias("market"), "change"))
