"""Landing job: every fetched document stored unchanged, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.session import work_folder
from tunefold.sources.landing import land, read_store
from tunefold.sources.tables import landed_documents


def land_raw_documents_job(spark: SparkSession, root: str, store: str) -> DataFrame:
    land(landed_documents(spark, root), store)
    return read_store(spark, store).select(
        "object_key", "entity", "run_date", "run_minute",
        F.length("payload").cast("bigint").alias("payload_chars"))


def land_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    return land_raw_documents_job(spark, root, work_folder(spark, "landing"))
