"""Near-duplicate embeddings: random-hyperplane buckets, exact cosines, connected components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.llm.components import components
from stockcover.llm.storage import stage

# Vectors compared with each other in one task.
BLOCK = 512
# Share of the pairs right at the threshold that no table brings together.
MISSED = 1e-4


def usable(vector: str = "embedding") -> F.Column:
    """Whether a vector is there and has only finite components."""
    return F.expr(f"{vector} is not null and size({vector}) > 0 and "
                  f"not exists({vector}, x -> x is null or isnan(x) or abs(x) = double('infinity'))")


def table_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Sign bits a table and number of tables: buckets hold about half a block, and all but ``MISSED`` pairs meet."""
    bits = max(4, math.ceil(math.log2(max(1, 2 * rows / BLOCK))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the links ``a[i]``-``b[i]``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _signed(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Each vector with its bucket in every table."""

    def run(batches):
        for batch in batches:
            rows = batch.column("embedding")
            size = np.diff(rows.offsets.to_numpy())
            flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.cumsum(size) - size
            signs = np.zeros((len(size), tables), dtype=np.int64)
            for width in np.unique(size):  # one pass where all vectors have one length
                own = np.flatnonzero(size == width)
                planes = np.random.default_rng(int(width)).standard_normal((int(width), tables * bits))
                above = flat[starts[own][:, None] + np.arange(width)] @ planes > 0
                signs[own] = above.reshape(len(own), tables, bits) @ (1 << np.arange(bits))
            buckets = pa.ListArray.from_arrays(np.arange(0, signs.size + 1, tables, dtype=np.int32), pa.array(signs.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, buckets], names=[*batch.schema.names, "buckets"])

    schema = f"id long, label int, copies long, embedding array<double>, buckets array<long>"
    return vectors.mapInArrow(run, schema)


def _compared(threshold: float):
    """Links inside one tile: for each vector how many it has there, and the smallest one it reaches."""

    def run(rows: pa.Table) -> pa.Table:
        table = rows.column("place")[0].as_py()
        i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
        ids, copies, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
        buckets = np.stack(rows.column("buckets").to_numpy())
        vectors = np.stack(rows.column("embedding").to_numpy())
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        near = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right]) >= threshold
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        own = a < b if i == j else np.ones(len(a), dtype=bool)
        # A pair counts in the first table that brings it together.
        own &= ~(buckets[a, :table] == buckets[b, :table]).any(axis=1)
        a, b = a[own], b[own]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        reached = ids[order][roots(rank[a], rank[b], len(ids))][rank]
        seen = links > 0
        return pa.table({"id": ids[seen], "links": links[seen].astype(np.int64), "reached": reached[seen]})

    return run


def near_vectors(df: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``df(vec_id, embedding, label)``.

    Two vectors link when their labels are equal and not null and their cosine in
    double precision is at least ``threshold``.  Vectors that are missing, zero,
    of another length or hold null or non-finite components link with nothing.
    Equal vectors are compared as one and counted as many.  Tables grow in number
    with the rows so that the share of missed pairs stays the same.  An empty
    table gives an empty result.
    """
    rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("int").alias("label"))
    able = (rows.where(usable()).where("label is not null and exists(embedding, x -> x <> 0)")
            .withColumns({"k": F.xxhash64("embedding"), "l": F.hash("embedding", F.lit(1))}))
    single = stage(able.groupBy("label", "k", "l").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")))
    largest = single.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_plan(largest, threshold)
    placed = _signed(single.select("id", "label", "copies", "embedding"), bits, tables)
    placed = placed.select("*", F.size("embedding").alias("width"), F.posexplode("buckets").alias("place", "bucket"))
    placed = stage(placed)
    key = ["label", "width", "place", "bucket"]
    full = placed.groupBy(*key).count().where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    tiles = (placed.join(stage(full), key, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))
    found = stage(tiles.groupBy(*key, "i", "j").applyInArrow(_compared(threshold), "id long, links long, reached long"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    known = stage(single.select("label", "k", "l", "id", "copies").join(linked, "id", "left").join(groups, "id", "left"))
    found = able.select("vec_id", "label", "k", "l").join(known, ["label", "k", "l"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    rest = rows.where(~F.coalesce(usable() & F.expr("label is not null and exists(embedding, x -> x <> 0)"), F.lit(False)))
    return (found.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))
