"""Find stretches of a text that repeat periodically, and cut them back to one period.

A run is a stretch of words with a smallest period q that holds at least two periods and
that neither neighbouring word extends.  Its start s and s + q begin the same words, which
differ before and after: a maximal pair.  All maximal pairs are read off the tree of
LCP intervals of a text's suffix array, from the bottom up.  A pair is a run if and only if
it is no further apart than its common words are long, so nothing has to be extended.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tunefold.llm.tokens import SPACED, mix, text_blocks, token_hashes

#: Words of a run at least.
LEAST_WORDS = 12

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))

_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Where some words begin in a text, in order, and the same places by the word before them.
Node = tuple[list[int], dict[int, list[int]]]


def _repetitive(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which some ``size`` words in a row occur twice."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    full = max(len(words) - size + 1, 0)
    grams = mix(owner[:full].astype(np.uint64) + np.uint64(1))
    for k in range(size):
        grams = grams * _STEP + words[k:k + full]
    inside = owner[:full] == owner[size - 1:]
    grams, owner = mix(grams[inside]), owner[:full][inside]
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(owner[np.isin(grams, twice)]) if len(twice) else np.zeros(0, np.int64)


def _suffix_array(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of all texts in order, the length each has in common with the one before, and word numbers.

    Suffixes are ranked by their first 1, 2, 4, ... words until all ranks differ.  Each text
    ends in a blank, and its words are told apart from equal ones of other texts.
    """
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    rank = np.unique(words + mix(owner + np.uint64(1)), return_inverse=True)[1] + 1
    ends = np.repeat(bounds[1:], np.diff(bounds))
    places = np.arange(len(words))
    numbers, ranks, width = rank, [rank.astype(np.int32)], 1
    while rank.max() < len(words):
        ahead = np.minimum(places + width, len(words) - 1)
        key = rank * (len(words) + 1) + np.where(places + width < ends, rank[ahead], 0)
        rank = np.unique(key, return_inverse=True)[1] + 1
        ranks.append(rank.astype(np.int32))
        width *= 2
    order = np.argsort(rank)
    common = np.zeros(len(words), np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks))):
        inside = (left < ends[order[:-1]]) & (right < ends[order[1:]])
        same = inside & (ranks[level][np.minimum(left, len(words) - 1)] == ranks[level][np.minimum(right, len(words) - 1)])
        left[same] += 1 << level
        right[same] += 1 << level
    common[1:] = left - order[:-1]
    return order, common, numbers


def _join(one: Node, two: Node, common: int, before: list[int], found: dict[tuple[int, int], int]) -> Node:
    """Unite two nodes that have ``common`` words in common, and note the runs between them.

    Places after the same word are no maximal pair, so lists of the same word are not
    compared.  The second period of a run is the next place after its start, so only
    neighbours are looked at.  Places move from the smaller node to the larger one.
    """
    small, large = (one, two) if len(one[0]) <= len(two[0]) else (two, one)
    places, by_left = large
    for left, members in small[1].items():
        if len(by_left) > 1 or left not in by_left:
            for place in members:
                k = bisect(places, place)
                for other in places[max(k - 1, 0):k + 1]:
                    period = abs(place - other)
                    if period <= common and before[other] != left and period + common >= LEAST_WORDS:
                        run = (min(place, other), period + common)
                        found[run] = min(period, found.get(run, period))
    for left, members in small[1].items():
        by_left.setdefault(left, []).extend(members)
    if len(small[0]) == 1:
        insort(places, small[0][0])
    else:
        places.extend(small[0])
        places.sort()
    return large


def _maximal_pairs(order: list[int], common: list[int], before: list[int]) -> dict[tuple[int, int], int]:
    """Smallest period by (start, length) of all runs, from the suffix array of some texts."""
    found: dict[tuple[int, int], int] = {}
    least = LEAST_WORDS // 2  # the words that two periods of a run have in common at least
    open_nodes: list[tuple[int, Node]] = []
    for place, shared in zip(order, [*common[1:], 0], strict=True):  # what each suffix shares with the next one
        if shared < least and not open_nodes:
            continue
        node = ([place], {before[place]: [place]})
        while open_nodes and open_nodes[-1][0] >= shared:
            depth, lower = open_nodes.pop()
            node = _join(lower, node, depth, before, found)
        if shared >= least:
            open_nodes.append((shared, node))
    return found


def runs_of(words: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of every text, by start and period.

    ``words`` are hashes of the words of all texts, ``bounds`` where each text's begin and
    the last one's end.
    """
    runs: list[list[tuple[int, int, int]]] = [[] for _ in bounds[1:]]
    picked = _repetitive(words, bounds, LEAST_WORDS // 2)
    if not len(picked):
        return runs
    starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(bounds[picked + 1] - bounds[picked])])
    order, common, numbers = _suffix_array(np.concatenate([words[bounds[k]:bounds[k + 1]] for k in picked]), starts)
    before = np.concatenate([np.zeros(1, np.int64), numbers[:-1]])
    before[starts[:-1]] = 0
    for (start, length), period in _maximal_pairs(order.tolist(), common.tolist(), before.tolist()).items():
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[picked[text]].append((start - int(starts[text]), length, period))
    for found in runs:
        found.sort(key=lambda run: (run[0], run[2]))
    return runs


def collapse(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text, joined by single spaces, without those after the first period of a run."""
    words = text.encode().split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _mark(batches: Iterator[pa.RecordBatch], column: str, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, column):
            texts = block.column(column)
            runs = runs_of(*token_hashes(texts, SPACED))
            collapsed = [None if text is None else collapse(text, found) for text, found in zip(texts.to_pylist(), runs, strict=True)]
            flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            ends = np.cumsum([0] + [len(found) for found in runs])
            spans = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(kind))
            yield pa.RecordBatch.from_arrays(
                [*[block.column(c) for c in block.schema.names if c not in ("runs", "collapsed")],
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(collapsed, pa.string())],
                [*[c for c in block.schema.names if c not in ("runs", "collapsed")], "runs", "collapsed"])


def mark_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with ``runs``, all periodic runs of a text column, and ``collapsed``, the text without their repetitions.

    Words are what lies between ASCII white space, numbered from 0.  A null text has no runs
    and a null ``collapsed``; a text without words an empty one.  Equal rows get equal
    results.  Columns of these two names are replaced, all others stay as they are.
    """
    kept = [field for field in docs.schema if field.name not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    step = pa.struct([(field.name, pa.int64()) for field in RUNS.elementType])
    return docs.mapInArrow(partial(_mark, column=column, kind=step), schema)
