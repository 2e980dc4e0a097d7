"""Readers for the landed tables.

Each landed table is one Parquet dataset under a tables folder.  Readers return plain
DataFrames so that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = ("landed_albums", "landed_features", "landed_artists", "landed_discovery")

#: Documents that a task reads at once, which bounds its memory: one may take hundreds of kilobytes.
DOCUMENTS_AT_ONCE = 200

# The entity a landed table holds; landed_discovery carries its own entity column.
TABLE_ENTITY = {"landed_albums": "albums", "landed_features": "audiofeatures", "landed_artists": "artists"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a tables folder as it is.

    Landed JSON may repeat a key within an object, which is valid JSON; the session is
    told so before such a table is parsed, and to read few documents at once.
    """
    if name.startswith("landed_"):
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(DOCUMENTS_AT_ONCE))
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(table_path(root, name))


def with_entity(df: DataFrame, table: str) -> DataFrame:
    """Add the entity column of a landed table (no-op for landed_discovery)."""
    if table in TABLE_ENTITY:
        return df.withColumn("entity", F.lit(TABLE_ENTITY[table]))
    return df


def landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All four landed tables as one relation ``(object_key, entity, run_ts, landed_at, payload)``.

    It is a union of scans, not a copy: each branch keeps its own pruning and pushdown.
    """
    cols = ["object_key", "entity", "run_ts", "landed_at", "payload"]
    parts = [with_entity(read_table(spark, root, t), t).select(*cols) for t in LANDED_TABLES]
    return reduce(DataFrame.unionByName, parts)
