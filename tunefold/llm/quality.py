"""A document quality classifier: logistic regression over hashed word n-grams.

Features are single words and pairs of neighbouring words, hashed into a fixed number of
weights, each counted relative to the text's length.  Weights are learned with
follow-the-regularised-leader updates; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.llm.tokens import SPLIT_MARKS, mix, text_blocks, token_hashes

#: log2 of the number of weights.
WEIGHT_BITS = 18
#: Labelled rows that are learned from at most; a larger labelled table is sampled by a hash of its ids.
MOST_ROWS = 24_000
#: Rows of one learner; the weights of all learners are averaged.
LEARNER_ROWS = 6_000

_PAIR = np.uint64(0xD6E8FEB86659FD93)
_SAME = np.uint64(0x2545F4914F6CDD1D)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices of every text's n-grams, and where each text's begin.

    Each word contributes itself and its pair with the word before it in that text.  A
    word that repeats the one before is written as "the same again", so repetition is one
    feature whatever the word.
    """
    words, bounds = token_hashes(texts, SPLIT_MARKS)
    grams = np.empty(2 * len(words), dtype=np.uint64)
    grams[0::2] = words
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]]) if len(words) else words
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[first] = 0
    grams[1::2] = np.where(before == words, _SAME, mix(before * _PAIR + words))
    return (grams >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32), 2 * bounds


def learn(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 2, alpha: float = 20.0, beta: float = 1.0,
          l1: float = 1e-4, l2: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) after follow-the-regularised-leader passes over ``rows``."""
    size = (1 << WEIGHT_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    counted = [np.unique(row, return_counts=True) for row in rows]
    counted = [(np.append(i, size - 1), np.append(c / max(len(row), 1), 1.0))
               for (i, c), row in zip(counted, rows, strict=True)]

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - l1, 0.0)
        return -shrunk / ((beta + np.sqrt(ni)) / alpha + l2)

    for _ in range(rounds):
        for (i, x), label in zip(counted, labels, strict=True):
            w = weights(z[i], n[i])
            gradient = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = n[i] + gradient * gradient
            z[i] += gradient - (np.sqrt(grown) - np.sqrt(n[i])) / alpha * w
            n[i] = grown
    return weights(z, n)


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text; an empty or null text gets that of the bias alone."""
    index, bounds = features(texts)
    sums = np.concatenate([np.zeros(1), np.cumsum(weights[index], dtype=np.float64)])
    totals = sums[bounds[1:]] - sums[bounds[:-1]]
    return 1.0 / (1.0 + np.exp(-np.clip(totals / np.maximum(np.diff(bounds), 1) + weights[-1], -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> np.ndarray:
    """Learn weights from ``docs(doc_id, text)`` and ``labels(doc_id, label)`` with label 0 or 1.

    Rows with a null id or label are ignored.  At most about ``most_rows`` labelled ids
    are used, picked by a hash, and dealt to learners whose weights are averaged.
    Without labelled rows of both kinds every score is the share of ones, or 0.5.
    """
    usable = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label in (0, 1)")
    total = usable.count()
    share = min(1.0, most_rows / total) if total else 1.0
    if share < 1.0:
        usable = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
    learners = max(1, round(total * share / LEARNER_ROWS))
    # the picked ids are bounded by most_rows, so they can be sent to every task
    picked = (docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
              .withColumn("learner", F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(learners)).cast("int")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                index, bounds = features(block.column("text"))
                rows = [index[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block.column("learner"), block.column("doc_id"), block.column("label"), pa.array(rows, pa.binary())],
                    ["learner", "doc_id", "label", "grams"])

    def train(group: pd.DataFrame) -> pd.DataFrame:
        order = group.assign(key=pd.util.hash_array(group["doc_id"].to_numpy())).sort_values(["key", "label"])
        weights = learn([np.frombuffer(g, np.int32) for g in order["grams"]], order["label"].to_numpy())
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    grams = picked.mapInArrow(extract, "learner int, doc_id bigint, label double, grams binary")
    learned = [np.frombuffer(row.weights, np.float32)
               for row in grams.groupBy("learner").applyInPandas(train, "weights binary").toLocalIterator()]
    return np.mean(learned, axis=0) if learned else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` for every row, from its text alone; the weights have a fixed size and are broadcast."""
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(score(block.column("text"), sent.value), pa.float64())],
                    ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        rate, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())]))


def drop_low_quality(docs: DataFrame, weights: np.ndarray, least_score: float = 0.3) -> DataFrame:
    """The rows whose text scores at least ``least_score``, with the columns they came with."""
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                yield block.filter(pa.array(score(block.column("text"), sent.value) >= least_score))

    return docs.mapInArrow(keep, docs.schema)
