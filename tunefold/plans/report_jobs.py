"""Report jobs: SQL over every catalog snapshot, written as stamped headerless CSV.

The jobs structure all run days into dated snapshots, expose the snapshots to SQL as
views (each key once across snapshots, see :func:`register_views`), run the report and
write it to ``<out>/<report><yyyyMMddHHmm>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefold.functions.columns import utc_stamp
from tunefold.operators import reports as R
from tunefold.plans import structure as ST
from tunefold.session import work_folder
from tunefold.sources import documents as D
from tunefold.sources import snapshots as S
from tunefold.sources.tables import read_table

# Markets with the most albums; market links of tracks never count.
TOP_MARKETS_REPORT = """
SELECT m.market, count(1) AS release_count
FROM album_markets m JOIN albums a ON m.media_id = a.media_id AND m.media_type = 'album'
GROUP BY m.market
ORDER BY release_count DESC, m.market ASC
LIMIT 10
"""

# Most popular album-artist pairs, ties by album then artist name.
TOP_ALBUMS_REPORT = """
SELECT a.name AS album_name, a.popularity, r.name AS artist_name
FROM albums a
JOIN album_artists l ON a.media_id = l.media_id AND l.media_type = 'album'
JOIN artists r ON l.artist_id = r.artist_id
ORDER BY a.popularity DESC NULLS LAST, album_name ASC, artist_name ASC
LIMIT 10
"""


def write_all_snapshots(spark: SparkSession, root: str, snapshots: str,
                        tables: tuple[str, ...] | None = None) -> None:
    """Structure every run day of the landed tables into ``snapshots`` (all outputs, or
    the ``tables`` named)."""
    entries, objects = ST.parse_landed(read_table(spark, root, "landed_albums"),
                                  read_table(spark, root, "landed_features"), dated=True)
    ST.write_parsed_outputs(entries, objects, snapshots, by=("snapshot_date",), only=tables)


# Text comes back exactly as it was: blanks, quotes, line breaks, and empty text apart from null.
CSV_OPTIONS = {"header": "false", "escape": '"', "nullValue": "\\N", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_report_csv(df: DataFrame, out: str, name: str, stamp: str) -> str:
    """Write a report as headerless CSV to ``<out>/<name><stamp>``; returns the folder."""
    path = f"{out.rstrip('/')}/{name}{stamp}"
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def report_stamp(spark: SparkSession, root: str) -> str:
    """``yyyyMMddHHmm`` of the newest album run: reports are named for their data."""
    row = read_table(spark, root, "landed_albums").agg(utc_stamp(F.max("run_ts")).alias("s")).first()
    return row["s"] or "000000000000"


def run_report(spark: SparkSession, snapshots: str, out: str, name: str, sql: str, schema: str,
               stamp: str) -> DataFrame:
    S.register_views(spark, snapshots, "merged")
    return report_from_views(spark, out, name, sql, schema, stamp)


def report_from_views(spark: SparkSession, out: str, name: str, sql: str, schema: str, stamp: str) -> DataFrame:
    """Write the report of views that are registered and read it back."""
    path = write_report_csv(spark.sql(sql), out, name, stamp)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def report_top_markets(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "reports")
    write_all_snapshots(spark, root, f"{out}/snapshots", ("albums", "album_markets"))
    return run_report(spark, f"{out}/snapshots", out, "top_10_markets", TOP_MARKETS_REPORT,
                      "market string, release_count bigint", report_stamp(spark, root))


def report_top_albums(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "reports")
    write_all_snapshots(spark, root, f"{out}/snapshots", ("albums", "album_artists", "artists"))
    return run_report(spark, f"{out}/snapshots", out, "top_albums", TOP_ALBUMS_REPORT,
                      "album_name string, popularity bigint, artist_name string", report_stamp(spark, root))


def report_stored_snapshots(spark: SparkSession, snapshots: str, out: str) -> DataFrame:
    """Both reports from snapshots that are already written, without any landed document.

    Each is written as CSV in a folder named for the store's newest day.  Returns their rows
    together, as ``(report, rank, market, release_count, album_name, popularity, artist_name)``."""
    newest = S.read_snapshot(spark, snapshots, "albums").agg(F.date_format(F.max("snapshot_date"), "yyyyMMdd").alias("day")).first()
    stamp = f"{newest['day'] or '00000000'}0000"
    # one listing of the store's files serves both reports
    S.register_views(spark, snapshots, "merged")
    markets = report_from_views(spark, out, "top_10_markets", TOP_MARKETS_REPORT, "market string, release_count bigint", stamp)
    albums = report_from_views(spark, out, "top_albums", TOP_ALBUMS_REPORT, "album_name string, popularity bigint, artist_name string", stamp)
    places = {"top_markets": (markets, [F.desc("release_count"), F.asc("market")]),
              "top_albums": (albums, [F.desc_nulls_last("popularity"), F.asc("album_name"), F.asc("artist_name")])}
    # ten rows each, so one task may rank them
    ranked = [rows.select(F.lit(name).alias("report"), F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*order)).alias("rank"), "*")
              for name, (rows, order) in places.items()]
    return ranked[0].unionByName(ranked[1], allowMissingColumns=True)


def stored_report(report: DataFrame, out: str, name: str, stamp: str) -> DataFrame:
    """Write a report as CSV and return it as it was written."""
    path = write_report_csv(report, out, name, stamp)
    return report.sparkSession.read.schema(report.schema).options(**CSV_OPTIONS).csv(path)


def report_weekly_chart(spark: SparkSession, root: str) -> DataFrame:
    """The ten most popular albums of every week, with last week's place, best place and weeks on the chart."""
    entries = D.album_entries(D.album_documents(read_table(spark, root, "landed_albums"), ("popularity", "name")))
    return stored_report(R.weekly_chart(entries), work_folder(spark, "reports"), "weekly_chart", report_stamp(spark, root))


def report_market_genres(spark: SparkSession, root: str) -> DataFrame:
    """The ten genres with the most albums in every market; most albums have genres through their artists only."""
    entries = D.album_entries(D.album_documents(read_table(spark, root, "landed_albums"), ("genres", "available_markets", "artists")))
    report = R.market_genres(entries, D.artist_documents(read_table(spark, root, "landed_artists")))
    return stored_report(report, work_folder(spark, "reports"), "market_genres", report_stamp(spark, root))
