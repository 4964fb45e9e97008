"""Projected stock by calendar day: which requirements a shortage hits, and what moving an order would do.

Ledger rows are first added up to one row per material and day.  A material has
no more of these than the calendar has days, so windows over them stay small
however many rows a material has.  Ledger rows then find their day by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.plans.shortage import is_short
from stockcover.session import materialize


def _by_day() -> WindowSpec:
    return Window.partitionBy("material").orderBy("day")


def daily_stock(rows: DataFrame) -> DataFrame:
    """``(material, day, stock)`` for each day of ``rows``: the sum of ``qty`` up to and including it."""
    return rows.groupBy("material", "day").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("net")).select(
        "material", "day", F.sum("net").over(_by_day()).cast("decimal(30,6)").alias("stock"))


def short_days(days: DataFrame, threshold: str = rules.RUN_OUT_THRESHOLD) -> DataFrame:
    """The days with short stock, each with the start, the lowest stock and the recovery of its shortage.

    All days of one shortage have the same next day with enough stock, and no other shortage has it.
    """
    backwards = Window.partitionBy("material").orderBy(F.desc("day"))
    spell = Window.partitionBy("material", "recovery_date")
    return (days.withColumn("short", is_short("stock", threshold))
            .withColumn("recovery_date", F.min(F.when(~F.col("short"), F.col("day"))).over(backwards)).where("short")
            .select("material", "day", F.min("day").over(spell).alias("short_from"), "recovery_date",
                    F.min("stock").over(spell).alias("lowest_stock")))


def requirements_hit(rows: DataFrame) -> DataFrame:
    """Each requirement of ``rows`` whose day lies in a shortage, with that shortage."""
    return rows.where("qty < 0").join(short_days(daily_stock(rows)), ["material", "day"]).withColumn(
        "wait_days", F.datediff("recovery_date", "day"))


def _with_lowest(days: DataFrame) -> DataFrame:
    """Add ``place``, and the lowest stock of the next and of the last 1, 2, 4, ... days as ``ahead`` and ``behind``.

    Any span of days is covered by one stretch from its start and one up to its
    end, so its lowest stock takes two look-ups, whatever its length.
    """
    most = days.groupBy("material").count().agg(F.max("count")).first()[0] or 1
    steps = range(most.bit_length())
    out = days.withColumn("place", F.row_number().over(_by_day())).withColumn("low0", F.col("stock"))
    for k in steps[1:]:
        half = F.col(f"low{k - 1}")
        out = out.withColumn(f"low{k}", F.least(half, F.lead(half, 1 << (k - 1)).over(_by_day())))
    return out.select("material", "day", "stock", "place", F.array(*[f"low{k}" for k in steps]).alias("ahead"),
                      F.array(*[F.lag(f"low{k}", 1 << k).over(_by_day()) for k in steps]).alias("behind"))


def moves_checked(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Each of ``moves`` with the stock on its new date, and the lowest stock between both dates with and without it.

    ``rows`` has ``material, day, qty``; ``moves`` has ``material, qty, old_date,
    new_date``.  The new dates join the material's days with no quantity, so
    that each carries on the stock of the last day before it.
    """
    asked = moves.where("new_date is not null").select("material", F.col("new_date").alias("day"), F.lit(None).cast("decimal(20,6)").alias("qty"))
    events = rows.where("day is not null").select("material", "day", "qty").union(asked.distinct())
    days = materialize(_with_lowest(materialize(daily_stock(events))))
    first = days.select("material", F.col("day").alias("first_date"), F.col("place").alias("since"), F.col("stock").alias("first_stock"), "ahead")
    last = days.select("material", F.col("day").alias("last_date"), F.col("place").alias("until"), F.col("stock").alias("last_stock"), "behind")
    found = (moves.withColumn("first_date", F.least("old_date", "new_date")).withColumn("last_date", F.greatest("old_date", "new_date"))
             .join(first, ["material", "first_date"], "left").join(last, ["material", "last_date"], "left"))
    step = F.length(F.bin(F.col("until") - F.col("since"))) - 1
    movable = F.col("old_date").isNotNull() & F.col("new_date").isNotNull() & F.col("qty").isNotNull() & (F.col("old_date") != F.col("new_date"))
    lowest = F.when(movable, F.least(F.get("ahead", step), F.get("behind", step)))
    later = F.col("new_date") > F.col("old_date")
    return found.select(
        *moves.columns, F.when(F.col("new_date") == F.col("last_date"), F.col("last_stock")).when(F.col("new_date").isNotNull(), F.col("first_stock"))
        .alias("stock_on_new_date"), lowest.alias("lowest_planned"),
        (lowest + F.when(later, -F.col("qty")).otherwise(F.col("qty"))).alias("lowest_moved"))
