"""A manifest of hash trees over a dataset, with a witness for every row.

Rows of one group (such as a source) are leaves of its tree in the order of a key; the
group roots are in turn the leaves of one tree, whose root stands for the whole dataset.
Neighbouring nodes are hashed together in runs of :data:`ARITY`, level by level, until one
node is left; the last run of a level may be shorter.

Leaves are appended as a stream, in blocks that line up with whole subtrees.  A leaf's
witness starts empty and is part of an open subtree; whenever the siblings of that subtree
are complete, they extend the witnesses of all leaves below it.  Blocks are built in
parallel, and their roots are appended in the same way one storey up, so no task holds
more than one block of a group however large the group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.storage import Scratch

ARITY = 3
#: Leaves of a block at most: a power of the arity.
BLOCK = ARITY ** 7

#: A witness lists, from the leaf up, the digests before and after one's own in each run.
WITNESS = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of some values, each written as its length in bytes, a colon and itself, or as ``-`` if null."""
    written = [F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")))
               for c in columns]
    return F.sha2(F.concat(*written), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness in one string, from left to right and from the leaf up."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


class Subtree:
    """Appends leaves to a tree and keeps their witnesses up to date.

    ``open[k]`` holds the nodes of height k whose run is not complete, each with the
    witnesses of the leaves below it.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[str, list[list[tuple[str, str]]]]]] = [[]]

    def append(self, digest: str) -> list[tuple[str, str]]:
        """Add a leaf; the returned witness grows as later leaves complete its siblings."""
        witness: list[tuple[str, str]] = []
        self._add(0, digest, [witness])
        return witness

    def close(self, height: int) -> str:
        """End the last run of each level below ``height``; returns the root."""
        for level in range(height):
            if self.open[level]:
                self._join(level)
        return self.open[height][0][0]

    def _add(self, level: int, digest: str, witnesses: list[list[tuple[str, str]]]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, witnesses))
        if len(self.open[level]) == ARITY:
            self._join(level)

    def _join(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        below = []
        for k, (_, witnesses) in enumerate(run):
            step = ("".join(digests[:k]), "".join(digests[k + 1:]))
            for witness in witnesses:
                witness.append(step)
            below += witnesses
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), below)


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def _append_blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Add ``steps``, each leaf's witness within its block, and ``top``, the block's root on its first row."""

    def grown(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        witnesses, tops, tree, height = [], [], Subtree(), 0
        for at, total, digest in zip(*[rows.column(c).to_pylist() for c in ("at", "total", "digest")], strict=True):
            if at % block == 0:
                if tops:
                    tops[first] = tree.close(height)
                tree, height, first = Subtree(), _height(min(total, block)), len(tops)
            witnesses.append(tree.append(digest))
            tops.append(None)
        tops[first] = tree.close(height)
        ends = [0]
        for witness in witnesses:
            ends.append(ends[-1] + len(witness))
        before, after = ([step[side] for witness in witnesses for step in witness] for side in (0, 1))
        steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_STEP)))
        yield from rows.append_column("steps", steps).append_column("top", pa.array(tops, pa.string())).combine_chunks().to_batches()

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        starts = [k for k, at in enumerate(rows.column("at").to_pylist()) if at % block == 0]
        if starts and starts[-1] > 0:
            yield from grown(rows.slice(0, starts[-1]))
        held = rows.slice(starts[-1]) if starts else rows
    if held is not None and len(held):
        yield from grown(held)


def _numbered(items: DataFrame, scratch: Scratch) -> DataFrame:
    """``items(group, key, digest, row)`` with ``at``, the place in the group by key and digest, and ``total``, its size.

    Rows are sorted by range, so a large group is spread over many tasks; only the row
    counts of each group's parts are summed up.
    """
    order = ["group", "key", "digest"]
    placed = scratch.save(items.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", 33)
    parts = placed.groupBy("group", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("group")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    parts = parts.select(F.col("group").alias("of"), "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("total"))
    return (placed.join(parts, F.col("group").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .select("group", (F.col("place") + F.col("shift")).alias("at"), "total", "digest", "row"))


def _storeys(items: DataFrame, block: int, scratch: Scratch) -> list[DataFrame]:
    """The blocks of all groups, then the blocks over their roots, until each group has one root."""
    storeys = []
    while True:
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
        blocks = items.repartition("group", F.floor(F.col("at") / block)).sortWithinPartitions("group", "at")
        storeys.append(scratch.save(blocks.mapInArrow(partial(_append_blocks, block=block), f"{kinds}, steps {WITNESS}, top string"), "blocks"))
        roots = storeys[-1].where("top is not null")
        if (roots.agg(F.max("total")).first()[0] or 0) <= block:
            return storeys
        items = roots.select("group", F.floor(F.col("at") / block).alias("at"), F.ceil(F.col("total") / block).alias("total"),
                             F.col("top").alias("digest"), F.lit(0).alias("row"))


def _descend(storeys: list[DataFrame], above: DataFrame | None, block: int) -> DataFrame:
    """The rows of the lowest storey with whole witnesses.

    ``above(of, upper, subroot)`` continues the witnesses of every group; without it the
    top storey's root has nothing above it.
    """
    if above is None:
        done = storeys[-1].select("group", "at", "digest", "row", "steps", F.lit(None).cast("string").alias("subroot"))
    else:
        top = storeys[-1].join(above, F.col("group").eqNullSafe(F.col("of")))
        done = top.select("group", "at", "digest", "row", F.concat("steps", "upper").alias("steps"), "subroot")
    for storey in reversed(storeys[:-1]):
        parents = done.select(F.col("group").alias("of"), F.col("at").alias("block"), F.col("steps").alias("upper"), "subroot")
        joined = storey.join(parents, F.col("group").eqNullSafe(F.col("of")) & (F.floor(F.col("at") / block) == F.col("block")))
        done = joined.select("group", "at", "digest", "row", F.concat("steps", "upper").alias("steps"), "subroot")
    return done


def build_manifest(leaves: DataFrame, group: str, key: str, digest: str = "leaf", block: int = BLOCK) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``witness`` for every row.

    A group's leaves are ordered by ``key``, nulls first, and equal keys by digest; groups
    are ordered by their value, null first.  Null is a group of its own.  Repeated rows are
    leaves of their own.  Columns of ``leaves`` may have any names but those three; an
    empty table gives an empty result.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    items = scratch.save(leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                       F.struct(*leaves.columns).alias("row")), "leaves")
    trees = _storeys(_numbered(items, scratch), block, scratch)
    subroots = trees[-1].where("top is not null").select(
        F.lit(0).alias("group"), F.col("group").alias("key"), F.col("top").alias("digest"), F.struct(F.col("group").alias("name")).alias("row"))
    whole = _storeys(_numbered(subroots, scratch), block, scratch)
    root = whole[-1].where("top is not null").first()
    above = _descend(whole, None, block).select(F.col("row.name").alias("of"), F.col("steps").alias("upper"), F.col("digest").alias("subroot"))
    done = _descend(trees, above, block)
    return done.select("row.*", "subroot", F.lit(root["top"] if root else None).cast("string").alias("root"), F.col("steps").alias("witness"))
