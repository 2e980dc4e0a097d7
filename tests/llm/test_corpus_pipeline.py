"""Each stage of the corpus pipeline takes effect on its own input.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def test_stages_drop_what_they_should(spark, tmp_path):
    item, line = words(1, 30), words(2, 20)
    texts = [words(10 + i, 60) for i in range(12)]
    texts += [texts[0] + " again", f"{words(40, 50)}\n{line}", f"{words(41, 50)}\n{line}", f"{words(42, 40)} {item} {words(43, 9)}", None]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, f"{item} {words(44, 9)}", "en", None, 1)], COLUMNS)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality", "lines", "near duplicates", "benchmark", "packing"]
    once = {r["doc_id"]: r["text"] for r in stages["lines"](spark, docs, str(tmp_path)).collect()}
    # document 12 is one line, which repeats the only line of document 0
    assert line in once[13] and line not in once[14] and set(once) == {*range(17), None} - {12}
    kept = stages["near duplicates"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*range(17), None} - {12}
    clean = stages["benchmark"](spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == set(range(17)) - {15}
    assert {r["doc_id"] for r in stages["packing"](spark, docs, str(tmp_path)).collect()} == {*range(17), None}
