"""Positions in a global or per-group order, without sending everything to one task.

``row_number()`` over an unpartitioned window runs in a single task.  Here Spark
deals the rows out by ranges of the order key, each task numbers its own range,
and a running count over the ranges' sizes (one row per range) shifts every
range to its global offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcover.operators.scan import running_totals
from stockcover.session import materialize


def dealt_by_range(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` over many tasks, with the number of each row's range and its place inside it.

    The rows are written once to the shared checkpoint folder, so their numbers
    stay the same whatever is read from them later, and however often.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    place = F.monotonically_increasing_id()
    return materialize(dealt.sortWithinPartitions(*order).select(
        "*", F.shiftright(place, 33).cast("int").alias("_range"), place.bitwiseAND((1 << 33) - 1).alias("_place")))


def positions(df: DataFrame, order: str | Sequence[str], name: str = "pos", group: Sequence[str] = (),
              ranges: int | None = None, zero_based: bool = False) -> DataFrame:
    """Add ``name``: the row's position in ascending ``order``, over all rows or per ``group``.

    ``order`` is one or more columns; NULLs come first.  It should be unique
    within a group: ties get distinct positions in an unspecified order.  The
    position is a long over all rows and an int inside a group.
    """
    dealt = dealt_by_range(df, [order] if isinstance(order, str) else list(order), ranges)
    if group:
        out = running_totals(dealt, group, ["_place"], F.col("_range"), position=name)
    else:
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        starts = dealt.groupBy("_range").agg(F.count("*").alias("_rows")).select(
            "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
        out = dealt.join(starts, "_range").withColumn(name, F.col("_before") + F.col("_place") + 1).drop("_before")
    if zero_based:
        out = out.withColumn(name, F.col(name) - 1)
    return out.drop("_range", "_place")
