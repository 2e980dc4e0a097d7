"""Near-duplicate documents by SetSketch registers over word shingles.

A register keeps, on an exponential scale, the smallest of a set's hashed values; so
sketches of parts merge by a maximum, and two sets agree in a register about as often as
they share elements.  Groups of registers are hashed into buckets.  Within a bucket the
similarity is estimated from all registers jointly, by likelihood, and pairs that may
reach the threshold are confirmed on their full texts.

Copies with equal shingle sets are one node throughout.  Large groups of near copies are
first tied to hubs; only where a bucket still falls into several components are its
members compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.components import connected_components
from tunefold.llm.storage import Scratch
from tunefold.llm.tokens import mix, shingle_sets, text_blocks

BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
#: The scale of register values: each is this much further down than the one before.
SCALE = 1.001
#: Estimates this far below the threshold are still confirmed: about four standard errors.
MARGIN = 0.14
#: Members of a bucket, and their shingles, that one task compares at a time with as many others.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 21

_FACTORS = np.random.default_rng(7340033).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of 64-bit hashes; those of a union are the elementwise maximum."""
    least = np.full(REGISTERS, (1 << 64) - 1, dtype=np.uint64)
    for start in range(0, len(elements), 512):
        np.minimum(least, (elements[start:start + 512, None] * _FACTORS).min(axis=0), out=least)
    spaced = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / 64.0
    return np.clip(np.floor(1.0 - np.log(np.maximum(spaced, 1e-300)) / np.log(SCALE)), 0, 65_535).astype(np.uint16)


def estimate(size_a: np.ndarray, size_b: np.ndarray, more: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Most likely similarity of sets of known sizes, of whose registers ``more`` and ``less`` are larger in a and b.

    With shares u and v of the summed sizes, a register is larger in a with probability
    u - vJ, larger in b with v - uJ and equal with J; the root of the likelihood's slope
    is found by halving.
    """
    u = size_a / (size_a + size_b)
    v, equal = 1.0 - u, REGISTERS - more - less
    low, high = np.zeros_like(u), np.minimum(u / v, v / u)
    for _ in range(20):
        middle = np.maximum((low + high) / 2, 1e-9)
        slope = (equal / middle - more * v / np.maximum(u - v * middle, 1e-12)
                 - less * u / np.maximum(v - u * middle, 1e-12))
        low, high = np.where(slope > 0, middle, low), np.where(slope > 0, high, middle)
    return (low + high) / 2


def _sketch_documents(shingle_words: int):
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                rows = []
                for found in shingle_sets(block.column("text"), shingle_words):
                    if len(found):
                        marks = (int(found.sum()), int(mix(found).sum()))
                        rows.append((len(found), *(m - (1 << 64) if m >> 63 else m for m in marks),
                                     sketch(found).astype(">u2").tobytes()))
                    else:
                        rows.append((0, 0, 0, None))
                size, one, two, registers = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("row_key"), pa.array(size, pa.int64()), pa.array(one, pa.int64()),
                     pa.array(two, pa.int64()), pa.array(registers, pa.binary())],
                    ["doc_id", "row_key", "n_shingles", "mark_1", "mark_2", "registers"])

    return sketches


def _registers(column: pa.ChunkedArray | pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pylist() if hasattr(column, "to_pylist") else list(column)
    return np.frombuffer(b"".join(values), dtype=">u2").astype(np.uint16).reshape(len(values), REGISTERS)


def _likely_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``(a, b, similarity)`` of the pairs whose estimate reaches ``least``."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = _registers(batch.column("registers_a")), _registers(batch.column("registers_b"))
                likely = estimate(batch.column("size_a").to_numpy().astype(float), batch.column("size_b").to_numpy().astype(float),
                                  (left > right).sum(axis=1), (left < right).sum(axis=1))
                rated = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(likely)],
                                                   ["a", "b", "similarity"])
                yield rated.filter(pa.array(likely >= least))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                       F.col("registers").alias(f"registers_{side}")), side)
    return pairs.mapInArrow(rate, "a bigint, b bigint, similarity double")


def _likely_partners(group: pd.DataFrame, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Members of a block pair outside its largest component, each with its likely partners, likeliest first.

    Partners are in other components.  A pair that meets in several bands counts in the
    first of them only.
    """
    table, component = _registers(group["registers"]), group["component"].to_numpy()
    size, block, band = group["size"].to_numpy().astype(float), group["block"].to_numpy(), group["band"].iloc[0]
    names, counts = np.unique(component, return_counts=True)
    largest = names[counts.argmax()]
    inside = group["first"].iloc[0] == group["second"].iloc[0]
    for i in np.flatnonzero(component != largest):
        # of two members outside the largest component, the later one brings the pair
        others = np.flatnonzero((component != component[i]) & (inside | (block != block[i]))
                                & ((component == largest) | (np.arange(len(group)) < i)))
        more, less = (table[i] > table[others]).sum(axis=1), (table[i] < table[others]).sum(axis=1)
        near = np.flatnonzero(REGISTERS - more - less >= (least - 0.1) * REGISTERS)
        same = (table[i] == table[others[near]]).reshape(len(near), BANDS, BAND_REGISTERS).all(axis=2)
        near = near[same.argmax(axis=1) == band]
        if len(near):
            likely = estimate(np.full(len(near), size[i]), size[others[near]], more[near], less[near])
            order = np.argsort(-likely, kind="stable")
            partners = others[near[order[likely[order] >= least]]]
            if len(partners):
                yield i, partners


def _across_components(shared: DataFrame, sets: DataFrame, texts: DataFrame, components: DataFrame,
                       shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that tie together components which meet in a bucket.

    A bucket's members are compared in blocks of bounded size: by their registers first,
    then those with likely partners by their full shingle sets.  Pairs stay inside the
    task; it returns only links that join components it has not joined yet, so the output
    grows with the members and not with their pairs.
    """
    least = percent / 100 - MARGIN
    labelled = (shared.select("band", "bucket", "node", "size").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    # of buckets with the same members the first band's is compared
    split = (labelled.groupBy("band", "bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"),
        F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .where(F.col("low") != F.col("high")).groupBy("members", "shingles", "who")
        .agg(F.min(F.struct("band", "bucket")).alias("kept")))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    rows = (labelled.join(split.select("kept.bucket", "members", "shingles"), "bucket").join(sets.select("node", "registers"), "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                    "band", "block", "node", "component", "size", "registers"))
    meeting = ["bucket", "first", "second"]

    def with_partners(group: pd.DataFrame) -> pd.DataFrame:
        taking_part = np.zeros(len(group), dtype=bool)
        for i, partners in _likely_partners(group, least):
            taking_part[i] = taking_part[partners] = True
        return group[taking_part]

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(pa.array(group["text"], pa.large_string()), shingle_words)
        lexicon, ids = np.unique(np.concatenate(sets), return_inverse=True)
        ids = np.split(ids, np.cumsum([len(s) for s in sets])[:-1])
        marked = np.zeros(len(lexicon), dtype=bool)
        component, node, found = group["component"].to_numpy().copy(), group["node"].to_numpy(), []
        for i, partners in _likely_partners(group, least):
            marked[ids[i]] = True
            for k in partners:
                if component[k] != component[i]:
                    common = np.count_nonzero(marked[ids[k]])
                    if 100 * common >= percent * (len(ids[i]) + len(ids[k]) - common):
                        found.append((node[i], node[k]))
                        component[component == component[k]] = component[i]
            marked[ids[i]] = False
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    likely = rows.groupBy(*meeting).applyInPandas(with_partners, rows.schema)
    return (likely.join(texts.select(F.col("row_key").alias("node"), "text"), "node")
            .groupBy(*meeting).applyInPandas(link, "a bigint, b bigint"))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of a hundred of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text_a"):
                sets = zip(shingle_sets(block.column("text_a"), shingle_words),
                           shingle_sets(block.column("text_b"), shingle_words), strict=True)
                linked = []
                for one, two in sets:
                    common = len(np.intersect1d(one, two, assume_unique=True))
                    linked.append(100 * common >= percent * (len(one) + len(two) - common))
                yield block.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(texts.select(F.col("row_key").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, row_key, first_row)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their distinct shingles share at least ``percent`` of a
    hundred of the union; ``component_id`` is the smallest id that links reach and
    ``kept`` marks the row that has it.  A text with fewer words than a shingle is one
    shingle; null texts and texts without words link with nothing.  Null ids take part
    but never name a component that has an id.  ``row_key`` is the hash of a row's id and text;
    ``first_row`` marks the one key that stands for its component, also where ids repeat
    or are null.  Repeated rows get equal results.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    least = percent / 100 - MARGIN
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sketches = scratch.save(keyed.mapInArrow(
        _sketch_documents(shingle_words),
        "doc_id bigint, row_key bigint, n_shingles bigint, mark_1 bigint, mark_2 bigint, registers binary"), "sketches")
    marks = ["mark_1", "mark_2"]
    sets = scratch.save(sketches.where("n_shingles > 0").groupBy(*marks).agg(
        F.min("row_key").alias("node"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least"),
        F.first("n_shingles").alias("size"), F.first("registers").alias("registers")), "sets")
    width = 2 * BAND_REGISTERS
    bands = sets.select("node", "size", F.posexplode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width)) for k in range(BANDS)])).alias("band", "bucket"))
    hubs = (bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
            .where(F.col("low") != F.col("high")))
    shared = scratch.save(bands.join(hubs, "bucket"), "buckets")
    texts = scratch.save(keyed.select("row_key", "text").join(
        shared.select(F.col("node").alias("row_key")).distinct(), "row_key", "left_semi").dropDuplicates(["row_key"]), "texts")

    to_hubs = (shared.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b"))
               .where(F.col("a") != F.col("b")).distinct())
    nearest = (_likely_pairs(to_hubs, sets, least).groupBy("a")
               .agg(F.max(F.struct("similarity", "b")).alias("hub")).select("a", "hub.b"))
    links = scratch.save(_confirmed(nearest, texts, shingle_words, percent), "confirmed")
    components = connected_components(links, scratch)
    more = scratch.save(_across_components(shared, sets, texts, components, shingle_words, percent), "joined")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more), scratch)

    named = (sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .select(*marks, "component", "least"))
    named = named.drop("least").join(named.groupBy("component").agg(F.min("least").alias("least")), "component")
    out = sketches.select("doc_id", "n_shingles", "row_key", *marks).join(named, marks, "left")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      component.eqNullSafe(F.col("doc_id")).alias("kept"), "row_key",
                      (alone | (F.col("row_key") == F.col("least.row_key"))).alias("first_row"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id.

    Of rows with equal id and text one stays, and texts without words all stay.  Columns
    are those of ``docs``.
    """
    found = near_duplicates(docs, shingle_words, percent)
    gone = found.where(~F.col("first_row")).select("row_key").distinct()
    repeated = found.where(F.col("first_row") & (F.col("n_shingles") > 0)).groupBy("row_key").count().where("count > 1")
    key = "_near_duplicate_key"
    rest = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(gone.withColumnRenamed("row_key", key), key, "left_anti")
    repeated = repeated.select(F.col("row_key").alias(key))
    return (rest.join(repeated, key, "left_anti")
            .unionByName(rest.join(repeated, key, "left_semi").dropDuplicates([key])).select(*docs.columns))
