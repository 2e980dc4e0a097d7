"""Track-duration regression: six audio measures -> duration, with a random forest.

The pipeline is ``VectorAssembler -> VectorIndexer -> RandomForestRegressor``, all Spark
ML, so fitting and scoring are distributed.  The indexer re-codes measures with at most
``max_categories`` distinct training values as categories; it is fitted on training rows
only, and unseen values at scoring time go to an extra category instead of failing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.columns import non_empty
from tunefold.functions.schemas import DURATION_INPUTS
from tunefold.operators.splits import assign_split

SEED = 123
TRAIN_FRACTION = 0.7
MAX_CATEGORIES = 4
NUM_TREES = 20
MAX_DEPTH = 5
MAX_BINS = 32


def feature_lines(objects: DataFrame) -> DataFrame:
    """Regression rows of every feature object, without deduplication:
    ``(id, <six measures>, duration)``."""
    return objects.select("id", *DURATION_INPUTS, F.col("duration_ms").alias("duration"))


def complete_rows(lines: DataFrame) -> DataFrame:
    """Rows with an id and all seven values present, with their split side."""
    ok = non_empty("id")
    for c in DURATION_INPUTS + ("duration",):
        ok = ok & F.col(c).isNotNull()
    rows = lines.where(ok).withColumn("label", F.col("duration").cast("double"))
    return assign_split(rows, "id", SEED, TRAIN_FRACTION)


def assembled(rows: DataFrame) -> DataFrame:
    """``(id, features array<double>, label)`` in the fixed measure order."""
    return rows.select("id", F.array(*[F.col(c).cast("double") for c in DURATION_INPUTS]).alias("features"), "label")


def categorical_features(train: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Per measure: distinct training values and whether it is treated as categorical."""
    counts = train.agg(*[F.countDistinct(c).alias(c) for c in DURATION_INPUTS])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(c).alias("distinct_values"))
        for i, c in enumerate(DURATION_INPUTS)])).alias("s")).select("s.*")
    return stacked.select("feature", F.col("position").cast("int").alias("position"),
                          F.col("distinct_values").cast("bigint").alias("distinct_values"),
                          (F.col("distinct_values") <= max_categories).alias("categorical"))


def duration_pipeline(seed: int = SEED) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(DURATION_INPUTS), outputCol="raw_features"),
        VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=MAX_CATEGORIES,
                      handleInvalid="keep"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=NUM_TREES,
                              maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=seed),
    ])


def fit(train: DataFrame, seed: int = SEED) -> PipelineModel:
    return duration_pipeline(seed).fit(train)


def forest_summary(model: PipelineModel, train_rows: DataFrame) -> DataFrame:
    """``(num_trees, num_features, max_depth, train_rows)`` of a fitted pipeline."""
    forest = model.stages[-1]
    return train_rows.sparkSession.createDataFrame(
        [(forest.getNumTrees, forest.numFeatures, forest.getOrDefault("maxDepth"), train_rows.count())],
        "num_trees int, num_features int, max_depth int, train_rows bigint")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(id, label, prediction)`` for every row."""
    return model.transform(rows).select("id", "label", F.col("prediction").cast("double").alias("prediction"))


def rmse(predictions: DataFrame) -> DataFrame:
    """``(test_rows, label_stddev, rmse)``: population deviation of the label and the
    root mean squared error of the predictions."""
    return predictions.agg(F.count(F.lit(1)).alias("test_rows"),
                           F.stddev_pop("label").alias("label_stddev"),
                           F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"))
