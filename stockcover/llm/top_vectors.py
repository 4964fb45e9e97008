"""Exact top-k search by inner product: tiled matrix products, a partial selection per tile, merged as a tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a tile: a block of queries against a shard of candidates.
QUERY_BLOCK = 2048
SHARD = 8192
# Top lists merged into one at each level of the tree.
FAN_IN = 8
_EXACT_DOUBLE = 2**53


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products; as doubles while every partial sum is exact in them."""
    bound = np.abs(queries).max(initial=0) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if bound < _EXACT_DOUBLE:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def _selected(k: int):
    """The ``k`` best candidates of a tile for each of its queries."""

    def run(rows: pa.Table) -> pa.Table:
        ids, asks = rows.column("id").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False)
        vectors = np.stack(rows.column("vector").to_numpy())
        order = np.flatnonzero(~asks)
        order = order[np.argsort(ids[order], kind="stable")]
        out = [[], [], []]
        ask = np.flatnonzero(asks)
        for at in range(0, len(ask) if len(order) else 0, 256):
            part = ask[at : at + 256]
            scores = _scores(vectors[part], vectors[order])
            floor = np.iinfo(np.int64).min
            own = ids[part][:, None] == ids[order][None, :]
            scores[own] = floor
            take = min(k, len(order))
            # Everything from the k-th best score on, so that ties can go to the smaller id.
            edge = np.partition(scores, len(order) - take, axis=1)[:, len(order) - take]
            q, c = np.nonzero((scores >= edge[:, None]) & ~own)
            best = np.lexsort((c, -scores[q, c], q))
            q, c = q[best], c[best]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            q, c = q[rank < k], c[rank < k]
            for column, values in zip(out, (ids[part][q], ids[order][c], scores[q, c])):
                column.append(values)
        columns = [np.concatenate(x) if x else np.empty(0, np.int64) for x in out]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def top_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest integer inner products.

    Both inputs have ``id`` (long) and ``vector`` (array of longs, without nulls).
    A query is never its own candidate; ties go to the smaller id.  A query with
    fewer candidates gets as many ranks, one with none no row.  Vectors are
    compared only with those of the same length.  Ids that repeat among the
    candidates take a rank each, and a repeated query counts once.
    """
    queries = queries.dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shards = max(1, -(-candidates.count() // SHARD))
    width = F.size("vector").alias("width")
    asked = queries.select("id", "vector", width, F.lit(True).alias("asks"), F.expr(f"pmod(hash(id), {blocks})").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    given = candidates.select("id", "vector", width, F.lit(False).alias("asks"),
                              F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.expr(f"pmod(hash(id), {shards})").alias("shard"))
    lists = (asked.unionByName(given).groupBy("width", "block", "shard")
             .applyInArrow(lambda key, rows: _tile(k, key, rows), "query_id long, vec_id long, score long, shard int"))
    best = F.expr(f"slice(array_sort(collect_list(struct(-score as s, vec_id as vec_id))), 1, {k})")
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = (lists.groupBy("query_id", F.expr(f"shard div {FAN_IN}").cast("int").alias("shard")).agg(best.alias("best"))
                 .select("query_id", "shard", F.inline("best")).select("query_id", "vec_id", (-F.col("s")).alias("score"), "shard"))
    return (lists.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score")))


def _tile(k: int, key: tuple, rows: pa.Table) -> pa.Table:
    found = _selected(k)(rows)
    return found.append_column("shard", pa.array(np.full(len(found), key[2].as_py(), np.int32)))
