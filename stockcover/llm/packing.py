"""Packing documents into training sequences of several permitted lengths, by best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces packed together in one task; more would hardly fill the sequences better.
SHARD_PIECES = 4096


def best_fit(lengths: list[int], costs: Mapping[int, float]) -> tuple[list[int], list[int]]:
    """The bin of each length, and each bin's capacity, packing ``lengths`` (descending) at a low total cost.

    A piece goes into the open bin that it leaves least room in.  Where none can
    take it, a bin of the capacity with the least cost for each token that it can
    still be given is opened, out of those allowed; each capacity in turn is
    tried as the smallest allowed one.  At the end every bin shrinks to the cheapest
    capacity that holds its contents, and the cheapest of the packings is returned.
    """
    capacities = sorted(costs)
    cheapest = {c: min((x for x in capacities if x >= c), key=lambda x: (costs[x], x)) for c in capacities}
    best: tuple[float, list[int], list[int]] | None = None
    for smallest in capacities:
        left = sum(lengths)
        bins: list[int] = []
        filled: list[int] = []
        room: list[tuple[int, int]] = []  # (free tokens, bin), sorted
        for length in lengths:
            at = bisect_left(room, (length, -1))
            if at < len(room):
                free, own = room.pop(at)
            else:
                allowed = [c for c in capacities if c >= max(length, smallest)] or capacities[-1:]
                free = min(allowed, key=lambda c: (costs[c] / max(1, min(c, left)), -c))
                own = len(filled)
                filled.append(0)
            bins.append(own)
            filled[own] += length
            left -= length
            if free > length:
                insort(room, (free - length, own))
        sizes = [cheapest[capacities[bisect_left(capacities, f)]] for f in filled]
        total = sum(costs[s] for s in sizes)
        if best is None or total < best[0]:
            best = total, bins, sizes
    return (best[1], best[2]) if best else ([], [])


def pack(df: DataFrame, costs: Mapping[int, float], key: str = "doc_id", length: str = "octet_length(text)",
         content: str | None = None) -> DataFrame:
    """``(key, piece, start, length, sequence, capacity, position)``: where each part of each row goes.

    ``length`` is an SQL expression for a row's tokens; by default they are the
    bytes of its text, as byte-level models read it.  ``costs`` gives the
    permitted sequence lengths and what one sequence of each costs.  A row longer
    than the longest is cut into pieces of that length and a rest; ``start`` is
    the piece's place in the row, ``position`` its place in the sequence.  Rows
    without tokens (missing or empty text) have piece 0 of length 0 in no
    sequence.  Rows that repeat a key are packed each on their own.  Sequences
    are filled within groups of some thousand pieces, drawn by hash, so that any
    number of rows can be packed side by side.  With ``content``, an SQL expression
    for a row's tokens as binary of one byte each, a column ``content`` has those of each piece.
    """
    longest = max(costs)
    extra = ["content"] if content else []
    places = f"sequence(0L, greatest(tokens - 1, 0L) div {longest})"
    # Each piece is cut out before the rows are dealt out, so that none carries its whole row along.
    cut = F.expr(f"""inline(flatten(transform(array(whole), b -> transform({places}, i -> named_struct(
        'piece', i, 'content', substring(b, int(i * {longest}) + 1, {longest}))))))""") if content else F.explode(F.expr(places)).alias("piece")
    pieces = (df.select(F.col(key).alias("key"), F.coalesce(F.expr(length).cast("long"), F.lit(0)).alias("tokens"),
                        *[F.expr(content).alias("whole") for _ in extra])
              .select("key", "tokens", cut)
              .withColumn("start", F.col("piece") * longest)
              .withColumn("length", F.least(F.col("tokens") - F.col("start"), F.lit(longest)))
              .drop("tokens"))
    rest = pieces.where(F.col("length") < longest).where("length > 0")
    shards = max(1, round(df.count() / SHARD_PIECES))

    def run(group: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("key", "ascending"), ("piece", "ascending")])
        lengths = rows.column("length").to_numpy()
        bins, sizes = best_fit(lengths.tolist(), costs)
        bins = np.array(bins, dtype=np.int64)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        before = np.repeat((ends - lengths[order])[firsts], np.diff(firsts, append=len(order)))
        position = np.empty_like(ends)
        position[order] = ends - lengths[order] - before
        names = [f"{group[0].as_py()}-{b}" for b in bins.tolist()]
        return (rows.select(["key", "piece", "start", "length", *extra]).append_column("sequence", pa.array(names, pa.string()))
                .append_column("capacity", pa.array(np.array(sizes, dtype=np.int64)[bins])).append_column("position", pa.array(position)))

    kind = df.schema[key].dataType.simpleString()
    packed = (rest.withColumn("shard", F.expr(f"pmod(xxhash64(key, piece, length), {shards})")).groupBy("shard")
              .applyInArrow(run, f"key {kind}, piece long, start long, length long, {'content binary, ' if content else ''}sequence string, capacity long, position long"))
    whole = pieces.where((F.col("length") == longest) | (F.col("length") == 0)).select(
        "*", F.expr("if(length > 0, concat_ws('-', 'whole', coalesce(string(key), 'null'), piece), null)").alias("sequence"),
        F.expr("if(length > 0, length, null)").alias("capacity"), F.lit(0).cast("long").alias("position"))
    return packed.unionByName(whole).withColumnRenamed("key", key)
