"""Hash-tree manifests, toxicity scores and periodic runs, compared with plain versions on small rows.

All texts here, rude words among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tunefold.llm import merkle, runs, toxicity


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_matches_a_plain_tree(spark):
    rows = [("b", i, f"{i:064x}", i) for i in range(40)] + [("a", 5, "x", 0), (None, None, "y", 0), (None, 1, "z", 0), ("é", 1, "q", 0), ("b", 7, "x", 0)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, at long")
    got = merkle.build_manifest(leaves, "source", "doc_id", block=9)
    assert got.columns == ["source", "doc_id", "leaf", "at", "subroot", "root", "witness"]
    groups: dict = {}
    for source, key, leaf, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(source, []).append(leaf)
    subroots = {source: plain_root(leaves) for source, leaves in groups.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    found = got.withColumns({"folded": merkle.fold(F.col("leaf"), F.col("witness")), "wrong": merkle.fold(F.lit("other"), F.col("witness"))}).collect()
    assert len(found) == len(rows)
    assert all(r["subroot"] == subroots[r["source"]] and r["root"] == r["folded"] == root != r["wrong"] for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([("a", 1, "x")], "source string, doc_id long, leaf string")
    one = merkle.build_manifest(leaves, "source", "doc_id").first()
    assert (one["subroot"], one["root"], one["witness"]) == ("x", "x", [])
    assert merkle.build_manifest(leaves.where("false"), "source", "doc_id").count() == 0


def test_leaf_digests_tell_fields_apart(spark):
    row = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string").select(merkle.leaf_digest(*[F.col(c) for c in "abcd"]))
    assert row.first()[0] == digest("2:12", "2:é", "-", "0:")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search(spark):
    rng = random.Random(2)
    texts = [(0, None), (1, ""), (2, " \n\t"), (3, "a " * 11), (4, "a " * 12), (5, "x y\x1c " * 30)]
    for i in range(10, 300):
        words = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randint(0, 40))
        part = rng.choices("abc", k=rng.randint(1, 9))
        at = rng.randint(0, len(words))
        words[at:at] = (part * 9)[:rng.randint(1, 60)]
        texts.append((i, rng.choice([" ", "\n", " \t"]).join(words * rng.randint(1, 2))))
    texts += [(900, "the " * 50_000), (4, "a " * 12)]
    docs = spark.createDataFrame([(i, t, "kept", "replaced") for i, t in texts], "doc_id long, text string, place string, runs string")
    found = runs.mark_runs(docs)
    assert found.columns == ["doc_id", "text", "place", "runs", "collapsed"] and found.count() == len(texts)
    for row in found.collect():
        words = (row["text"] or "").encode().split()
        expected = [(0, 50_000, 1)] if row["doc_id"] == 900 else plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == expected
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert row["collapsed"] == (None if row["text"] is None else kept)
    assert runs.mark_runs(docs.where("false")).count() == 0


POLITE = "the garden was quiet and we walked along the river until it was late in the evening".split()
RUDE = ["blockhead", "nincompoop", "dunderhead"]


def remarks(seed: int, rude: bool) -> str:
    rng = random.Random(seed)
    return " ".join([*rng.choices(POLITE, k=25), *(rng.choices(RUDE, k=2) if rude else []), *rng.choices(POLITE, k=10)])


def test_disguised_words_are_restored_and_scored(spark):
    texts = [(i, remarks(i, i % 4 == 0)) for i in range(400)]
    hidden = ["bl0ckhe@d", "n 1 n c o m p o o p", "duuuunderhead", "d.u.n.d.e.r.h.e.a.d", "n1nc0mp00p"]
    texts += [(1000 + k, remarks(k, False) + f" you {word} and {word}") for k, word in enumerate(hidden)]
    texts += [(2000, None), (2001, ""), (2002, "z" * 200_000), (2003, "a1" * 50_000), (2004, remarks(1, False)), (2004, remarks(1, False))]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts], "doc_id long, text string, score double")
    costs = toxicity.character_costs(toxicity.count_characters(docs))
    restore = toxicity.restorer(costs)
    assert [restore(word) for word in hidden] == ["blockhead", "nincompoop", "dunderhead", "dunderhead", "nincompoop"]
    assert restore("It was LATE, in 2026!!") == "it was late, in 2026!!"
    # made up for the test: a disguised word of any length is restored
    assert restore("bl0ckhead" * 40) == "blockhead" * 40
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None), (6, 7)], "doc_id long, label int")
    weights = toxicity.fit_toxicity(docs, labels, costs)
    rows = toxicity.score_toxicity(docs, costs, weights).collect()
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == len(texts)
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert all(scores[1000 + k] >= 0.5 for k in range(len(hidden)))
    assert scores[2000] == scores[2001] < 0.5 and max(scores[2002], scores[2003], scores[2004]) < 0.5
    untrained = toxicity.fit_toxicity(docs.where("false"), labels, costs)
    assert toxicity.score_toxicity(docs, costs, untrained).where("score != 0.5").count() == 0


def test_character_costs_are_probabilities():
    counts = np.zeros((toxicity.SYMBOLS,) * toxicity.ORDER)
    counts[0, 1, 2, 3], counts[0, 1, 2, 4] = 5, 1
    chances = np.exp(-toxicity.character_costs(counts))
    assert np.allclose(chances.sum(axis=-1), 1.0) and chances[0, 1, 2, 3] > chances[0, 1, 2, 4] > chances[0, 1, 2, 5]


def test_features_count_shares_of_words():
    text, index, value = toxicity.features(pa.array(["ab " * 5 + "cd", None, "ab"]))
    assert set(text.tolist()) == {0, 2} and len(index) == len(value) and value.max() == 1.0
