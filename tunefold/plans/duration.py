"""Duration-regression queries and the training job over ``landed_features``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.columns import utc_stamp
from tunefold.functions.schemas import FEATURE_NAMES
from tunefold.operators import regression as REG
from tunefold.operators.splits import split_sizes as _split_sizes
from tunefold.session import work_folder
from tunefold.sources import documents as D
from tunefold.sources.tables import read_table


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return D.feature_objects(read_table(spark, root, "landed_features"))


def scan_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature object once per (object_key, position), as the payload states it."""
    return (_objects(spark, root).select("object_key", F.col("position").cast("int").alias("position"),
                                         "id", *FEATURE_NAMES)
            .dropDuplicates(["object_key", "position"]))


def scan_feature_lines(spark: SparkSession, root: str) -> DataFrame:
    return REG.feature_lines(_objects(spark, root))


def regression_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete regression rows of every feature object (repeats kept) with their split."""
    return REG.complete_rows(REG.feature_lines(_objects(spark, root)))


def assemble_duration_features(spark: SparkSession, root: str) -> DataFrame:
    return REG.assembled(regression_rows(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return regression_rows(spark, root).select("id", "bucket", "split").distinct()


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    return _split_sizes(regression_rows(spark, root))


def index_categoricals(spark: SparkSession, root: str) -> DataFrame:
    return REG.categorical_features(regression_rows(spark, root).where(F.col("split") == "train"))


def fitted_model(spark: SparkSession, root: str):
    """``(model, train rows, test rows)``: the pipeline fitted on the training side.

    A fit passes over its rows many times, so they are written first and each document is
    parsed once."""
    parsed = regression_rows(spark, root)
    path = work_folder(spark, "regression-rows")
    parsed.write.parquet(path)
    rows = spark.read.schema(parsed.schema).parquet(path)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return REG.fit(train), train, test


def fit_duration_forest(spark: SparkSession, root: str) -> DataFrame:
    model, train, _ = fitted_model(spark, root)
    return REG.forest_summary(model, train)


def predict_duration(spark: SparkSession, root: str) -> DataFrame:
    model, _, test = fitted_model(spark, root)
    return REG.predict(model, test)


def duration_rmse(spark: SparkSession, root: str) -> DataFrame:
    return REG.rmse(predict_duration(spark, root))


def newest_run_stamp(spark: SparkSession, root: str) -> str:
    """``yyyyMMddHHmm`` of the newest feature run, the default model stamp."""
    row = read_table(spark, root, "landed_features").agg(utc_stamp(F.max("run_ts")).alias("s")).first()
    return row["s"] or "000000000000"


def export_duration_model_job(spark: SparkSession, root: str, out: str, stamp: str) -> DataFrame:
    """Fit the model, save the whole fitted pipeline (indexer and forest) to
    ``<out>/duration_model_<stamp>`` and report ``(model_path, num_trees, num_features)``."""
    model, _, _ = fitted_model(spark, root)
    path = f"{out.rstrip('/')}/duration_model_{stamp}"
    model.write().overwrite().save(path)
    forest = model.stages[-1]
    return spark.createDataFrame([(path, forest.getNumTrees, forest.numFeatures)],
                                 "model_path string, num_trees int, num_features int")


def export_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return export_duration_model_job(spark, root, work_folder(spark, "duration-models"),
                                     newest_run_stamp(spark, root))


def train_duration_model_job(spark: SparkSession, root: str, out: str, stamp: str) -> DataFrame:
    """The regression job: split by id, fit on training rows, score held-out rows,
    save the fitted pipeline under a stamped folder, and report
    ``(train_rows, test_rows, label_stddev, rmse)``."""
    model, train, test = fitted_model(spark, root)
    model.write().overwrite().save(f"{out.rstrip('/')}/duration_model_{stamp}")
    metrics = REG.rmse(REG.predict(model, test))
    return metrics.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows", "label_stddev", "rmse")


def train_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return train_duration_model_job(spark, root, work_folder(spark, "duration-models"),
                                    newest_run_stamp(spark, root))
