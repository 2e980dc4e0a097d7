"""The training-data operators over a folder of corpus tables, with production settings.

Each query takes ``(spark, tables_root)`` and applies its operator to the whole table.
"""

from __future__ import annotations

import secrets as random_secrets
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.llm import decontamination, embeddings, lines, near_duplicates, packing, pseudonyms, quality, secrets, sharding, toxicity, warc
from tunefold.session import work_folder
from tunefold.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as compressed web archives and read every record back."""
    folder = work_folder(spark, "archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(read_table(spark, root, "pages"), folder, now)
    return warc.read_archives(spark, folder).drop("payload")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Lay all documents out in windows of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats, exactly or nearly, a line before it."""
    return lines.repeated_lines(read_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents on 64 shards by their id."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars")
    return sharding.assign_shards(docs, "doc_id", SHARDS, spread_nulls_by=("source", "lang", "n_chars")).select(
        "doc_id", "slot", "shard")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose word pairs are at least 80 % the same."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", "kept")


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return embeddings.near_vectors(read_table(spark, root, "embeddings"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with where they are."""
    return secrets.find_secrets(read_table(spark, root, "documents"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced, under the key in ``spark.tunefold.pseudonymKey``.

    Without that setting a random key is drawn, so pseudonyms of two runs can't be linked."""
    key = spark.conf.get("spark.tunefold.pseudonymKey", None) or random_secrets.token_hex(32)
    return pseudonyms.pseudonymize(read_table(spark, root, "documents").select("doc_id", "text"), key)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that has not seen a fifth of the labels, picked by id."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that has not seen a fifth of the labels, picked by id."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    costs = toxicity.character_costs(toxicity.count_characters(docs))
    scores = toxicity.score_toxicity(docs, costs, toxicity.fit_toxicity(docs, labels, costs))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
