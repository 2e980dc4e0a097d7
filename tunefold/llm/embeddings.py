"""Near-duplicate vectors by randomised-rotation binary codes.

A unit vector is rotated at random, and the signs of its coordinates are stored as a code, with
one correction factor: the inner product of the vector and its code.  Divided by that factor,
the inner product with a code is an unbiased estimate of the one with the vector, and its
error has a known bound.  Only pairs that may reach the threshold within that bound are
computed again in double precision.

Vectors are compared within their label, in pairs of blocks of bounded size, so a label
with very many vectors is shared by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunefold.llm.components import connected_components
from tunefold.llm.storage import Scratch

#: Vectors of a block; one task compares two blocks at a time.
BLOCK = 2048
#: Standard errors that an estimate may be off; beyond six a link would be lost once in a billion pairs.
ERRORS = 6.0
#: What single precision may take from an estimate, which matters where a code is exact.
ROUNDING = 1e-4
CODE = T.StructType([T.StructField("code", T.BinaryType()), T.StructField("factor", T.DoubleType())])


def rotation(dims: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    units = np.stack(vectors.to_numpy()).astype(np.float64)
    units /= np.abs(units).max(axis=1, keepdims=True)  # very small or large values would under- or overflow
    return units / np.linalg.norm(units, axis=1, keepdims=True)


@F.pandas_udf(CODE)
def encode(embeddings: pd.Series) -> pd.DataFrame:
    """Every vector's code, one bit a coordinate, and its correction factor."""
    out = pd.DataFrame({"code": None, "factor": np.nan}, index=embeddings.index).astype({"code": object})
    for dims, rows in embeddings.groupby(embeddings.map(len)):
        turned = unit_rows(rows) @ rotation(dims)
        out.loc[rows.index, "code"] = pd.Series([bits.tobytes() for bits in np.packbits(turned >= 0, axis=1)], index=rows.index)
        out.loc[rows.index, "factor"] = np.abs(turned).sum(axis=1) / np.sqrt(dims)
    return out


def links_between(one: pd.DataFrame, two: pd.DataFrame, least: float) -> np.ndarray:
    """Which pairs of rows have a cosine of at least ``least``: estimated from the codes of
    ``two``, then computed from both embeddings where the estimate leaves it open."""
    left, right = unit_rows(one["embedding"]), unit_rows(two["embedding"])
    dims = left.shape[1]
    bits = np.unpackbits(np.frombuffer(b"".join(two["code"]), dtype=np.uint8).reshape(len(two), -1), axis=1, count=dims)
    factor = two["factor"].to_numpy()
    signs = (bits.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(dims)) / factor[:, None].astype(np.float32)
    spread = np.sqrt(np.maximum(1.0 - factor ** 2, 0.0)) / factor / np.sqrt(max(dims - 1, 1))
    likely = (left @ rotation(dims)).astype(np.float32) @ signs.T
    found = np.zeros(likely.shape, dtype=bool)
    rows, columns = np.nonzero(likely >= (least - ERRORS * spread - ROUNDING).astype(np.float32))
    for start in range(0, len(rows), 1 << 18):
        i, j = rows[start:start + (1 << 18)], columns[start:start + (1 << 18)]
        found[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= least
    return found


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first member of every row's group in a symmetric table of links."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        if group[start] < 0:
            front = np.zeros(len(linked), dtype=bool)
            front[start] = True
            while front.any():
                group[front] = start
                front = linked[front].any(axis=0) & (group < 0)
    return group


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked when their labels are equal and their cosine is at least
    ``least``.  A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing, nor does one whose label is null.  Vectors of different lengths
    are never linked.  Equal vectors of a label are one node that counts as often as it
    occurs.  ``component_id`` is the smallest id that links reach; null ids take part but
    name a component only where no other id is in it.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    node = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    keyed = scratch.save(vectors.select("vec_id", node.alias("node")), "nodes")
    wide = (vectors.select("label", "embedding", node.alias("node")).where("node is not null")
            .groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"),
                                 F.count(F.lit(1)).alias("copies"))
            .withColumns({"dims": F.size("embedding"), "coded": encode("embedding")}).select("*", "coded.*").drop("coded"))
    wide = scratch.save(wide, "vectors")
    sizes = wide.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (wide.join(sizes, ["label", "dims"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        inner = (group["block"] == group["first"]).to_numpy()
        one, two = np.flatnonzero(inner), np.flatnonzero(~inner)
        if group["first"].iloc[0] == group["second"].iloc[0]:
            two = one
        linked = np.zeros((len(group), len(group)), dtype=bool)
        if len(one) and len(two):
            linked[np.ix_(one, two)] = links_between(group.iloc[one], group.iloc[two], least)
        np.fill_diagonal(linked, False)
        linked |= linked.T
        some = linked.any(axis=1)
        names = group["node"].to_numpy()
        return pd.DataFrame({"a": names, "b": names[_groups(linked)], "links": linked @ group["copies"].to_numpy()})[some]

    found = scratch.save(dealt.select("label", "dims", "first", "second", "block", "node", "copies", "embedding", "code", "factor")
                         .groupBy("label", "dims", "first", "second").applyInPandas(compare, "a bigint, b bigint, links bigint"), "links")
    components = connected_components(found.select("a", "b"), scratch)
    counted = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (wide.select("node", "copies").join(counted, "node", "left").join(components, "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    rows = keyed.join(named, "node", "left")
    least_ids = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(least_ids, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
