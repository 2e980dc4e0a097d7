"""Fuzzy line deduplication.

Lines are compared by their distinct shingles of five characters, so that an edited word
costs a line only the few shingles around it.  A line's MinHash registers are the smallest
values of its shingles under different hash functions; lines that agree in all registers
of a band share a bucket.  Pairs from a bucket are confirmed on all their shingles, a
distributed union-find joins them into components, and of each component one line stays:
the first by document id and line number.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.llm.components import connected_components
from tunefold.llm.storage import Scratch
from tunefold.llm.tokens import mix, text_blocks

#: Characters of a shingle; a shorter line is one shingle.
SHINGLE_CHARS = 5
#: Registers lie in a square table; a band takes one of every row.  The side is a prime.
SIDE = 5
#: From each column, bands start in every slope, so two of them share one register at most.
#: Of pairs just at 80 %, about one in two hundred shares no bucket; at 85 %, one in a thousand.
BANDS = [[row * SIDE + (column + slope * row) % SIDE for row in range(SIDE)] for slope in range(SIDE) for column in range(SIDE)]
#: Registers that alike lines have in common at least; one pair in ten thousand just at 80 % has fewer.
LEAST_EQUAL = 12
#: Bits of the membership bitmap that is sent to all tasks: 8 MB, whatever the input.
BITMAP_BITS = 1 << 26

_FACTORS = [random.Random(i).getrandbits(32) | 1 for i in range(SIDE * SIDE)]
_REGISTERS = [f"r{i}" for i in range(SIDE * SIDE)]


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles of some lines in one array, and where each line's begin and end in it."""
    gap = "\n" * SHINGLE_CHARS  # a short line's only shingle reaches into it
    codes = np.frombuffer((gap.join(lines.to_pylist()) + gap).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.cumsum(lengths + SHINGLE_CHARS) - lengths - SHINGLE_CHARS
    hashes = np.zeros(len(codes) - SHINGLE_CHARS + 1, np.uint64)
    for k in range(SHINGLE_CHARS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(hashes)]
    return mix(hashes), begins, begins + np.maximum(lengths - SHINGLE_CHARS + 1, 1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``line_key`` and the registers of every line."""
    for batch in batches:
        for block in text_blocks(batch, "line"):
            hashes, begins, ends = _shingles(block.column("line"))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            cuts = np.stack([begins, ends], axis=1).ravel()
            # an odd factor permutes the numbers below 2 ** 32
            least = [np.minimum.reduceat(short * np.uint32(factor), cuts)[::2].view(np.int32) for factor in _FACTORS]
            yield pa.RecordBatch.from_arrays([block.column("line_key"), *[pa.array(r) for r in least]], ["line_key", *_REGISTERS])


def _signatures(lines: DataFrame) -> DataFrame:
    """``line_key`` and registers of every distinct line.  Copies of a line have equal registers and meet as one row."""
    signed = lines.select("line_key", "line").mapInArrow(_sign, ", ".join(["line_key bigint", *[f"{r} int" for r in _REGISTERS]]))
    return signed.groupBy("line_key").agg(*[F.min(r).alias(r) for r in _REGISTERS])


def _buckets(bands: range) -> Column:
    """The buckets of a line in some of the :data:`BANDS`."""
    return F.array(*[F.xxhash64(F.lit(k), *[F.col(f"r{i}") for i in BANDS[k]]) for k in bands])


def _only_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``members(key)``, without moving any row.

    The members are marked in a bitmap of fixed size, which is broadcast.  Some other rows
    stay as well, so an exact join has to follow; it then moves few rows.
    """
    place = F.pmod(F.col(key), F.lit(BITMAP_BITS))
    bitmap = (members.groupBy(F.bitmap_bucket_number(place).alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    byte = F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))
    number = F.conv(F.hex(byte), 16, 10).cast("int")  # slow, so empty bytes are passed over first
    marked = (byte != F.lit(b"\0")) & (F.getbit(number, (F.col("bit") % 8).cast("int")) == 1)
    return (rows.withColumns({"part": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
            .join(F.broadcast(bitmap), "part").where(marked).select(*rows.columns))


def _near(one: Column, two: Column) -> Column:
    """Whether two lines may be alike by their registers, which agree as often as their shingles do."""
    return reduce(Column.__add__, [(one[r] == two[r]).cast("int") for r in _REGISTERS]) >= LEAST_EQUAL


def _digest() -> Column:
    """Four bits of every register, packed into two numbers."""
    halves = [_REGISTERS[:13], _REGISTERS[13:]]
    return F.struct(*[reduce(Column.bitwiseOR, [F.shiftleft(F.col(r).bitwiseAND(F.lit(15)).cast("bigint"), 4 * i) for i, r in enumerate(half)])
                      .alias(name) for name, half in zip(("front", "back"), halves, strict=True)])


def _digests_near(one: tuple[Column, Column], two: tuple[Column, Column]) -> Column:
    """A quick test that all :func:`_near` lines pass, and few others: registers with different digests differ."""
    differing = []
    for a, b in zip(one, two, strict=True):
        bits = a.bitwiseXOR(b)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        differing.append(F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111))))
    return reduce(Column.__add__, differing) <= len(_REGISTERS) - LEAST_EQUAL


def _judge(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose lines share ``percent`` of a hundred of their distinct shingles.

    A line is in many pairs, so its shingles are made once for each batch.
    """
    for batch in batches:
        sets: dict[int, np.ndarray] = {}
        for side in "ab":
            keys = batch.column(side).to_numpy()
            first = np.unique(keys, return_index=True)[1]
            rows = batch.select([side, f"line_{side}"]).take(pa.array(np.sort(first[[k not in sets for k in keys[first].tolist()]])))
            for block in text_blocks(rows, f"line_{side}"):
                hashes, begins, ends = _shingles(block.column(f"line_{side}"))
                for key, begin, end in zip(block.column(side).to_pylist(), begins.tolist(), ends.tolist(), strict=True):
                    sets[key] = np.unique(hashes[begin:end])
        alike = []
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            one, two = sorted((sets[a], sets[b]), key=len)
            common = 0
            if 100 * len(one) >= percent * len(two):
                common = np.count_nonzero(two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one)
            alike.append(100 * common >= percent * (len(one) + len(two) - common))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of lines that are alike by all their shingles."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("line_key").alias(side), F.struct("line", "registers").alias(f"of_{side}")), side)
    near = pairs.where(_near(F.col("of_a.registers"), F.col("of_b.registers")))
    return near.select("a", "b", F.col("of_a.line").alias("line_a"), F.col("of_b.line").alias("line_b")).mapInArrow(
        partial(_judge, percent=percent), "a bigint, b bigint")


def _met(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """``(bucket, low, high, lines)`` of every bucket with several lines: the smallest and largest of them, and how many.

    Bands of one slope are taken at a time, which bounds what is on disk at once.
    """
    parts = []
    for start in range(0, len(BANDS), SIDE):
        members = signatures.select("line_key", F.explode(_buckets(range(start, start + SIDE))).alias("bucket"))
        parts.append(scratch.save(members.groupBy("bucket").agg(
            F.min("line_key").alias("low"), F.max("line_key").alias("high"), F.count(F.lit(1)).alias("lines")).where("lines > 1"), "met"))
    return reduce(DataFrame.unionByName, parts)


def _crowded(signatures: DataFrame, met: DataFrame, scratch: Scratch) -> DataFrame:
    """``(bucket, band, line_key, hub)`` for buckets with more than two lines; the hub is the smallest line key of a bucket."""
    hubs = met.where("lines > 2").select("bucket", F.col("low").alias("hub"))
    members = signatures.select("line_key", F.posexplode(_buckets(range(len(BANDS)))).alias("band", "bucket"))
    return scratch.save(_only_members(members, "bucket", hubs).join(hubs, "bucket"), "crowded")


def _across_components(crowded: DataFrame, texts: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of lines from one crowded bucket that are in different components and may be alike by their registers.

    Lines that meet in many buckets are paired in the first of them.
    """
    labelled = (crowded.join(components.withColumnRenamed("node", "line_key"), "line_key", "left")
                .select("bucket", "band", "line_key", F.coalesce("component", "line_key").alias("component")))
    split = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    registers = texts.select("line_key", "registers", "digest.front", "digest.back")
    rest = labelled.join(split, "bucket").join(registers, "line_key")
    one, two = (rest.select(*[F.col(c).alias(f"{c}_{side}") for c in rest.columns]) for side in "ab")
    first = F.coalesce(*[F.when(reduce(Column.__and__, [F.col(f"registers_a.r{i}") == F.col(f"registers_b.r{i}") for i in band]), F.lit(k))
                         for k, band in enumerate(BANDS)])
    # one condition, so that its parts are tried in this order: the quick ones leave few pairs to the others
    met = one.join(two, (F.col("bucket_a") == F.col("bucket_b")) & (F.col("component_a") < F.col("component_b"))
                   & _digests_near((F.col("front_a"), F.col("back_a")), (F.col("front_b"), F.col("back_b")))
                   & _near(F.col("registers_a"), F.col("registers_b")) & (first == F.col("band_a")))
    return met.select(F.least("line_key_a", "line_key_b").alias("a"), F.greatest("line_key_a", "line_key_b").alias("b"))


def _merged(components: DataFrame, more: DataFrame, scratch: Scratch) -> DataFrame:
    """``components`` after the links ``more(a, b)`` joined some of them; only these are gone through again."""
    for side in "ab":
        more = more.join(components.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    between = more.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    renamed = connected_components(between, scratch).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    alone = renamed.join(components, renamed["component"] == components["node"], "left_anti").select(F.col("component").alias("node"), F.col("whole").alias("component"))
    return (components.join(renamed, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
            .unionByName(alone))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, row_key, line_no, component)`` of all lines that are not the first of their component.

    ``row_key`` is the hash of a row's id and text.  Lines are compared without the blanks
    around them.  Blank lines, which part paragraphs, and null texts are never listed.
    Rows with equal id and text count as one document.  Null ids come last, so their lines
    are listed before others.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    lines = (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                         F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("line", F.trim("line")).where(F.col("line").rlike(r"\S"))
             .withColumn("line_key", F.xxhash64("line")))
    signatures = scratch.save(_signatures(lines), "signatures")
    met = _met(signatures, scratch)
    crowded = _crowded(signatures, met, scratch)
    to_hubs = scratch.save(
        met.select(F.col("low").alias("a"), F.col("high").alias("b"))
        .unionByName(crowded.where("line_key != hub").select(F.col("hub").alias("a"), F.col("line_key").alias("b"))).distinct(), "pairs")
    keys = to_hubs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
    registers = _only_members(signatures, "line_key", keys).select("line_key", F.struct(*_REGISTERS).alias("registers"), _digest().alias("digest"))
    texts = scratch.save(_only_members(lines.select("line_key", "line"), "line_key", keys).groupBy("line_key").agg(F.first("line").alias("line"))
                         .join(registers, "line_key").join(keys, "line_key", "left_semi"), "texts")
    scratch.drop(signatures)
    links = scratch.save(_confirmed(to_hubs, texts, percent), "confirmed")
    scratch.drop(to_hubs)
    components = connected_components(links, scratch)
    more = scratch.save(_confirmed(_across_components(crowded, texts, components), texts, percent), "confirmed")
    for done in (crowded, texts, links):
        scratch.drop(done)
    if not more.isEmpty():
        components = scratch.save(_merged(components, more, scratch), "components")
    scratch.drop(more)

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "line_no")
    firsts = (lines.groupBy("line_key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("lines"))
              .join(components.withColumnRenamed("node", "line_key"), "line_key", "left")
              .withColumn("component", F.coalesce("component", "line_key")))
    repeated = firsts.groupBy("component").agg(F.min("first").alias("first"), F.sum("lines").alias("lines")).where("lines > 1")
    members = scratch.save(firsts.select("line_key", "component").join(repeated.select("component", "first"), "component"), "repeated")
    placed = lines.select("doc_id", "row_key", "line_no", "line_key")
    return (_only_members(placed, "line_key", members.select("line_key")).join(members, "line_key").where(place != F.col("first"))
            .select("doc_id", "row_key", "line_no", "component").distinct())


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with only the first line of every component of alike lines, and all other columns as they came.

    See :func:`repeated_lines` for what counts as a line.  Rows all stay; one whose lines
    all went has an empty text.
    """
    gone = (repeated_lines(docs, percent).groupBy(F.col("row_key").alias("_line_owner"))
            .agg(F.collect_set("line_no").alias("_gone_lines")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone_lines", i)), "\n")
    text = F.when(F.col("_gone_lines").isNull(), F.col("text")).otherwise(kept)
    joined = docs.withColumn("_line_owner", F.xxhash64("doc_id", "text")).join(gone, "_line_owner", "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
