"""Running sums and row numbers per group, split so that no task holds a whole group.

A plain ``Window.partitionBy(group).orderBy(order)`` sends every row of a group
to one task.  Planning ledgers are skewed: one high-runner material can hold a
large share of all rows.  These operators therefore work in two levels:

1. Each row gets a *chunk*: an order-preserving coarsening of its order key
   (for example ``row_ord div 2^20``).  Because the order key is unique, a chunk
   holds a bounded number of rows whatever the group's size.
2. Per (group, chunk) the totals are aggregated (a map-side partial
   aggregate), and a running total over the chunks of each group gives every
   chunk the sum of all earlier chunks.  This table has one row per chunk.
3. The running value inside a chunk is computed with a window partitioned by
   (group, chunk), and the chunk's offset is joined to it.  Window and join use
   the same key, so the rows are shuffled once and sorted once.

The result equals the one-level window exactly, including SQL's NULL rules:
a running sum stays NULL until its first non-NULL input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
# Group and chunk as one struct.  It is never NULL itself and NULL fields equal each other in it, so rows
# that the window has dealt out by it already lie where the join needs them.
KEY = "_group_chunk"


def _prefix(name: str) -> str:
    return f"_before_{name}"


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    sums: dict[str, Column] | None = None,
    position: str | None = None,
    maxes: dict[str, Column] | None = None,
    maxes_before: dict[str, Column] | None = None,
    keep_key: bool = False,
) -> DataFrame:
    """Add running sums, running maxima and, optionally, a 1-based position within each group.

    ``sums`` maps output names to value expressions; each output is the sum of
    the expression over the group's rows up to and including the current row in
    ``order``.  ``maxes`` does the same with the maximum, and ``maxes_before``
    takes the maximum over the rows strictly before the current one (NULL for
    a group's first row).  ``position`` names an
    int column numbering the rows from 1.  ``chunk`` must not decrease when the
    order key increases within a group.  With ``keep_key`` the rows keep the column
    :data:`KEY`, by which they are dealt out and sorted: an aggregate that groups by
    it first needs no further shuffle or sort of all rows.
    """
    sums = sums or {}
    maxes = maxes or {}
    maxes_before = maxes_before or {}
    group = list(group)
    all_maxes = {**maxes, **maxes_before}
    base = df.select("*", chunk.alias(CHUNK), *[expr.alias(f"_v_{name}") for name, expr in {**sums, **all_maxes}.items()]) \
        .withColumn(KEY, F.struct(*group, CHUNK))

    aggs = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    aggs += [F.max(f"_v_{n}").alias(f"_t_{n}") for n in all_maxes]
    if position:
        aggs.append(F.count(F.lit(1)).alias("_t__rows"))
    totals = base.groupBy(*group, CHUNK).agg(*aggs)
    earlier = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.sum(f"_t_{n}").over(earlier).alias(_prefix(n)) for n in sums]
    offset_cols += [F.max(f"_t_{n}").over(earlier).alias(_prefix(n)) for n in all_maxes]
    if position:
        offset_cols.append(F.coalesce(F.sum("_t__rows").over(earlier), F.lit(0)).alias(_prefix("_rows")))
    offsets = totals.select(F.struct(*group, CHUNK).alias(KEY), *offset_cols)

    # The window comes before the join: it leaves the rows dealt out and sorted by the key that the join needs.
    up_to_here = Window.partitionBy(KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before_here = Window.partitionBy(KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = [F.sum(f"_v_{n}").over(up_to_here).alias(f"_in_{n}") for n in sums]
    inside += [F.max(f"_v_{n}").over(up_to_here).alias(f"_in_{n}") for n in maxes]
    inside += [F.max(f"_v_{n}").over(before_here).alias(f"_in_{n}") for n in maxes_before]
    if position:
        inside.append(F.row_number().over(Window.partitionBy(KEY).orderBy(*order)).alias("_in__rows"))
    joined = base.select(*df.columns, KEY, *inside).join(offsets, KEY)
    out = []
    for name in sums:
        within, before = F.col(f"_in_{name}"), F.col(_prefix(name))
        out.append(F.coalesce(before + within, within, before).alias(name))
    for name in all_maxes:
        out.append(F.greatest(F.col(_prefix(name)), F.col(f"_in_{name}")).alias(name))
    if position:
        out.append((F.col(_prefix("_rows")) + F.col("_in__rows")).cast("int").alias(position))
    return joined.select(*df.columns, *out, *[KEY] * keep_key)


def previous_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the group's previous row in ``order``.

    The first row of a group gets NULL and ``has_prev`` false.  Works in two
    levels like :func:`running_totals`: inside a chunk a window ``lag``; for
    a chunk's first row, the last row of the group's previous chunk.
    """
    group = list(group)
    base = df.withColumn(CHUNK, chunk).withColumn(KEY, F.struct(*group, CHUNK))
    order_key = F.struct(*[F.col(o) for o in order])
    last = base.groupBy(*group, CHUNK).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), order_key).alias("_last"))
    earlier = Window.partitionBy(*group).orderBy(CHUNK)
    prev_chunk = last.select(F.struct(*group, CHUNK).alias(KEY), F.lag("_last").over(earlier).alias("_prev_chunk_last"))
    joined = base.join(prev_chunk, KEY)
    inside = Window.partitionBy(KEY).orderBy(*order)
    first_in_chunk = F.row_number().over(inside) == 1
    out = [
        F.when(first_in_chunk, F.col(f"_prev_chunk_last.{c}")).otherwise(F.lag(c).over(inside)).alias(f"prev_{c}")
        for c in columns
    ]
    has_prev = (~first_in_chunk | F.col("_prev_chunk_last").isNotNull()).alias("has_prev")
    return joined.select(*df.columns, *out, has_prev)


def bucket_of(key: Column, width: int) -> Column:
    """An order-preserving chunk id for a numeric order key."""
    return F.floor(key / F.lit(width)).cast("long")
