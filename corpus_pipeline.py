"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_root)`` and returns the documents it keeps, the
last one the packed pieces.  Every result is written and read back before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.llm.decontamination import drop_contaminated
from tunefold.llm.lines import drop_repeated_lines
from tunefold.llm.near_duplicates import drop_near_duplicates
from tunefold.llm.packing import pack_documents
from tunefold.llm.quality import drop_low_quality, fit_quality
from tunefold.llm.storage import Scratch
from tunefold.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labelled ones, rejects."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return drop_low_quality(docs, fit_quality(docs, labels))


def keep_first_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that repeat an earlier one; a document that loses all its words with them goes too."""
    before = "_words_before"
    marked = docs.withColumn(before, F.length(F.trim(F.coalesce("text", F.lit("")))) > 0)
    rest = drop_repeated_lines(marked).where(~F.col(before) | F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)))
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents that are left out in training windows."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", keep_first_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark", keep_clean_of_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a tables folder; returns the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
