"""Score texts for toxicity, after undoing what writers do to hide a word from a filter.

A disguised word is taken for a clean one that went through a noisy channel: letters were
written as similar signs, drawn out, or set apart.  Each sign may have been one of several
letters, so a disguised word is a lattice of readings; the likeliest path under a language
model of characters, which is counted over all texts, is what was meant.  The restored
text is scored by a logistic regression over its words and their first letters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.llm.tokens import text_blocks, token_hashes

#: Letters that a sign is written for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Costs in the channel, as negative logarithms: a sign for a letter, a sign that is none, a
#: letter drawn out once more, and a mark or blank set between the letters of a word.
SIGN, NO_LETTER, DRAWN_OUT, SET_APART = 1.0, 4.0, 1.5, 0.5
#: Readings of words up to this length are remembered, which bounds the memory for them.
REMEMBERED = 60

_SIGN, _ANY = "[0-9@$!|+]", "[a-z0-9@$!|+]"
#: Words in lower case with single characters set apart, with signs among their letters, or with a letter three times in a row.
DISGUISED = re.compile(
    rf"(?<!{_ANY})(?:{_ANY}(?:[ ._*-]{{1,2}}{_ANY}){{2,}}(?!{_ANY})"
    rf"|(?:[a-z]++(?:{_SIGN}++[a-z]|[03457$]{{1,2}}(?!{_ANY}))|{_SIGN}++[a-z]){_ANY}*+"
    r"|[a-z]*([a-z])\1\1[a-z]*)")

#: Characters of the language model: a gap between words, the letters a to z, and any other letter.
SYMBOLS, ORDER = 28, 4
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[192:] = 27

#: Runs of letters and digits are words.
WORDS = np.zeros(256, np.uint8)
WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
#: A word counts as itself and by its first bytes.
FIRST_BYTES = (5, 7)
#: log2 of the number of weights.
WEIGHT_BITS = 20
#: The share of a text's words from which on a feature counts in full.
FULL_SHARE = 0.02
#: Labelled rows that are learned from at most; a larger labelled table is sampled by a hash of its ids.
MOST_ROWS = 24_000
#: Rows of one learner; the weights of all learners are averaged.
LEARNER_ROWS = 6_000


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each sequence of :data:`ORDER` symbols occurs in all texts."""
    size = SYMBOLS ** ORDER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                data = np.frombuffer("\n".join(t for t in block.column("text").to_pylist() if t).encode(), np.uint8)
                symbols = np.concatenate([np.zeros(1, np.int64), _SYMBOL[data[(data < 128) | (data >= 192)]], np.zeros(1, np.int64)])
                symbols = symbols[np.concatenate([np.ones(1, bool), (symbols[1:] > 0) | (symbols[:-1] > 0)])]
                grams = np.zeros(max(len(symbols) - ORDER + 1, 0), np.int64)
                for k in range(ORDER):
                    grams = grams * SYMBOLS + symbols[k:k + len(grams)]
                totals += np.bincount(grams, minlength=size)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["gram", "times"])

    counts = docs.select("text").mapInArrow(count, "gram bigint, times bigint").groupBy("gram").agg(F.sum("times").alias("times"))
    table = counts.toArrow()  # one row per sequence of symbols at most
    found = np.zeros(size)
    found[table.column("gram").to_numpy()] = table.column("times").to_numpy()
    return found.reshape((SYMBOLS,) * ORDER)


def character_costs(counts: np.ndarray) -> np.ndarray:
    """The cost of each symbol after the ones before it: a negative logarithm, smoothed by shorter contexts."""
    chance = np.full((), 1.0 / SYMBOLS)
    for order in range(1, ORDER + 1):
        seen = counts.sum(axis=tuple(range(ORDER - order)))
        kinds = np.maximum((seen > 0).sum(axis=-1, keepdims=True), 1)
        chance = (seen + kinds * chance) / (seen.sum(axis=-1, keepdims=True) + kinds)
    return -np.log(chance)


def restorer(costs: np.ndarray) -> Callable[[str], str]:
    """A function that puts a text in lower case and replaces disguised words by what was meant."""
    cost_after = {}

    def after(context: tuple[int, ...]) -> list[float]:
        if context not in cost_after:
            cost_after[context] = costs[context].tolist()
        return cost_after[context]

    def readings(c: str, previous: str) -> list[tuple[str, float]]:
        if c in " ._*-":
            return [("", SET_APART), (" ", 0.0)]
        found = [(c, 0.0)] if c.isalpha() else [*[(letter, SIGN) for letter in READINGS.get(c, "")], (" ", NO_LETTER)]
        return [*found, ("", DRAWN_OUT)] if c == previous else found

    def spelled(path: tuple) -> str:
        """The text of a reading, which is kept as the reading before its last letter and that letter."""
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def meant(word: str) -> str:
        """Viterbi search: of all readings that end in the same symbols, only the cheapest goes on."""
        word = re.sub(r"(.)\1{3,}", r"\1\1\1", word)
        if not re.search("[a-z]", word):
            return word
        paths: dict[tuple[int, ...], tuple[float, tuple]] = {(0,) * (ORDER - 1): (0.0, ())}
        previous = ""
        for c in f"{word}\n":
            longer: dict[tuple[int, ...], tuple[float, tuple]] = {}
            for context, (cost, path) in paths.items():
                for letter, channel in readings(c, previous) if c != "\n" else [(" ", 0.0)]:
                    symbol = ord(letter) - 96 if letter > " " else 0
                    if not letter or symbol == context[-1] == 0:
                        then, total = context, cost + channel
                    else:
                        then, total = (*context[1:], symbol), cost + channel + after(context)[symbol]
                    if then not in longer or total < longer[then][0]:
                        longer[then] = (total, (path, letter) if letter else path)
            paths, previous = longer, c
        least = min(cost for cost, _ in paths.values())
        return min(spelled(path) for cost, path in paths.values() if cost == least).strip()

    remembered = lru_cache(maxsize=1 << 16)(meant)

    def restored(match: re.Match[str]) -> str:
        word = match.group()
        return remembered(word) if len(word) <= REMEMBERED else meant(word)

    return lambda text: DISGUISED.sub(restored, text.lower())


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, weight index and value of each feature of some restored texts, by text.

    A feature's value is the share of the text's words that have it, in units of
    :data:`FULL_SHARE` and 1 at most.
    """
    words, bounds = token_hashes(texts, WORDS)
    kinds = [words, *[token_hashes(texts, WORDS, first_bytes=n)[0] + np.uint64(n) for n in FIRST_BYTES]]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds)) << np.uint64(WEIGHT_BITS)
    keys = np.sort(np.concatenate([owner | kind * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - WEIGHT_BITS) for kind in kinds]))
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    times = np.diff(np.append(first, len(keys)))
    text = (keys[first] >> np.uint64(WEIGHT_BITS)).astype(np.int64)
    index = (keys[first] & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int32)
    return text, index, np.minimum(times / (np.diff(bounds)[text] * FULL_SHARE), 1.0).astype(np.float32)


def learn(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 3, rate: float = 1.0, sparse: float = 1.0) -> np.ndarray:
    """Weights (the last one is the bias) of a logistic regression with a step size for each weight.

    A weight stays 0 until its gradients add up to more than ``sparse``, so words of a few texts don't count.
    """
    total, squares = (np.zeros((1 << WEIGHT_BITS) + 1) for _ in range(2))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(total[at]) * np.maximum(np.abs(total[at]) - sparse, 0.0) * rate / (1.0 + np.sqrt(squares[at]))

    for _ in range(passes):
        for (index, value), label in zip(rows, labels, strict=True):
            index, value = np.append(index, 1 << WEIGHT_BITS), np.append(value, 1.0)
            now = weights(index)
            gradient = (_chance(now @ value) - label) * value
            grown = np.sqrt(squares[index] + gradient ** 2)
            total[index] += gradient - (grown - np.sqrt(squares[index])) / rate * now
            squares[index] = grown ** 2
    return weights(slice(None))


def _chance(evidence: np.ndarray | float) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(evidence, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, costs: np.ndarray, most_rows: int = MOST_ROWS) -> np.ndarray:
    """Learn weights from ``docs(doc_id, text)`` and ``labels(doc_id, label)`` with label 0 or 1.

    Rows with a null id or label are ignored.  At most about ``most_rows`` labelled ids are
    used, picked by a hash, and dealt to learners whose weights are averaged.  Without any,
    every score is 0.5.
    """
    usable = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label in (0, 1)")
    total = usable.count()
    share = min(1.0, most_rows / max(total, 1))
    picked = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(41)), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    learners = max(1, round(total * share / LEARNER_ROWS))
    # the picked ids are bounded by most_rows, so they can be sent to every task
    texts = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .select("doc_id", "text", "label", F.pmod(F.xxhash64("doc_id", F.lit(43)), F.lit(learners)).cast("int").alias("learner")))
    sent = docs.sparkSession.sparkContext.broadcast(costs)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(sent.value)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                text, index, value = features(pa.array([restore(t or "") for t in block.column("text").to_pylist()], pa.string()))
                cuts = np.searchsorted(text, np.arange(len(block) + 1))
                parts = [[column[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for column in (index, value)]
                yield pa.RecordBatch.from_arrays([*[block.column(c) for c in ("learner", "doc_id", "label")], *[pa.array(p, pa.binary()) for p in parts]],
                                                 ["learner", "doc_id", "label", "places", "shares"])

    def train(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(key=pd.util.hash_array(group["doc_id"].to_numpy())).sort_values(["key", "label", "places"])
        rows = [(np.frombuffer(i, np.int32), np.frombuffer(x, np.float32)) for i, x in zip(group["places"], group["shares"], strict=True)]
        return pd.DataFrame({"weights": [learn(rows, group["label"].to_numpy()).astype(np.float32).tobytes()]})

    found = texts.mapInArrow(extract, "learner int, doc_id bigint, label double, places binary, shares binary")
    learned = [np.frombuffer(row.weights, np.float32) for row in found.groupBy("learner").applyInPandas(train, "weights binary").toLocalIterator()]
    return np.mean(learned, axis=0) if learned else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def score_toxicity(docs: DataFrame, costs: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` for every row: the chance of label 1.

    Scores depend on the text alone.  A null or empty text gets that of a text without
    evidence.  Costs and weights have a fixed size and are broadcast.
    """
    sent = docs.sparkSession.sparkContext.broadcast((costs, weights))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, weights = sent.value
        restore = restorer(costs)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                text, index, value = features(pa.array([restore(t or "") for t in block.column("text").to_pylist()], pa.string()))
                evidence = np.bincount(text, weights[index] * value, minlength=len(block)) + weights[-1]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(_chance(evidence))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        rate, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())]))
