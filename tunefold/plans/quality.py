"""Data-quality queries over a folder of landed tables and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunefold.operators import quality as Q
from tunefold.operators import requests as R
from tunefold.operators.analysis import song_profiles as summarize_songs
from tunefold.session import work_folder
from tunefold.sources import documents as D
from tunefold.sources.tables import landed_documents, read_table


def validate_album_documents(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_album_documents(read_table(spark, root, "landed_albums"))


def quarantine_malformed_documents(spark: SparkSession, root: str) -> DataFrame:
    return Q.malformed_documents(landed_documents(spark, root))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_landings(landed_documents(spark, root).drop("payload"))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_landings(landed_documents(spark, root).drop("payload"))


def failed_requests_job(spark: SparkSession, root: str, dead_letters: str) -> DataFrame:
    """Append the failed requests to the dead-letter table at ``dead_letters`` (by run)
    and return them as stored; a log without failures leaves an empty table."""
    dead = Q.failed_requests(read_table(spark, root, "fetch_log"))
    Q.write_dead_letters(dead, dead_letters)
    return spark.read.schema(dead.schema).parquet(dead_letters).select(*dead.columns)


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    return failed_requests_job(spark, root, work_folder(spark, "failed-requests"))


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.fetch_error_summary(read_table(spark, root, "fetch_log"))


def artist_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Q.artist_profiles(D.artist_documents(read_table(spark, root, "landed_artists")))


def daily_collection_volume(spark: SparkSession, root: str) -> DataFrame:
    """Collector health per entity and run day: rows, keys, repeats, malformed."""
    return Q.daily_collection_volume(landed_documents(spark, root))


def genre_artist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artists per genre, from the landed artist documents."""
    return Q.genre_artist_counts(D.artist_documents(read_table(spark, root, "landed_artists")))


def refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Every key that was requested but never got a readable document, for the next run."""
    documents = landed_documents(spark, root)
    return R.refetch_queue(read_table(spark, root, "fetch_log"), documents.where(D.is_json("payload")))


def fetch_latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile of the request times per entity and run day."""
    return R.latency_percentiles(R.latency_sketches(read_table(spark, root, "fetch_log")))


def song_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The measures of each track's newest audio analysis."""
    return summarize_songs(read_table(spark, root, "landed_analysis"))
