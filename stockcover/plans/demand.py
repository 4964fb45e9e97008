"""Weekly demand series per material, forecasts beyond the horizon and demand profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.plans.kept import counted_rows

DAYS_PER_WEEK = 7


def week_start(date_col: str = "mrp_date"):
    """The Monday on or before the date."""
    return F.date_trunc("week", F.col(date_col)).cast("date")


def weekly_demand(ledger: DataFrame) -> DataFrame:
    """Counted weekly requirements per material: ``material, week_start, demand`` (positive numbers)."""
    req = counted_rows(ledger).where(F.col("mrp_date").isNotNull() & (F.col("qty") < 0))
    return req.groupBy("material", week_start().alias("week_start")).agg((-F.sum("qty")).cast("double").alias("demand"))


def smoothed_level(weekly: DataFrame, last_week, alpha: float) -> DataFrame:
    """Simple exponential smoothing level at ``last_week`` for each material's weekly series.

    The series runs from the material's first demand week to ``last_week``,
    with weeks without demand counting as zero.  The smoothing recursion
    ``level = alpha * y + (1 - alpha) * level``, started at the first week's
    value, has the closed form of a weighted sum, so the level is one grouped
    aggregate rather than a loop over weeks:
    ``(1 - alpha)^(n-1) * y_1 + sum_{t>1} alpha * (1 - alpha)^(n-t) * y_t``.
    """
    first = weekly.groupBy("material").agg(F.min("week_start").alias("first_week"))
    idx = F.floor(F.datediff(F.col("week_start"), F.col("first_week")) / DAYS_PER_WEEK)
    n = F.floor(F.datediff(last_week, F.col("first_week")) / DAYS_PER_WEEK) + 1
    w = weekly.join(first, "material").withColumn("t", idx + 1).withColumn("n", n).where(F.col("t") <= F.col("n"))
    decay = F.pow(F.lit(1.0 - alpha), F.col("n") - F.col("t"))
    weight = F.when(F.col("t") == 1, decay).otherwise(F.lit(alpha) * decay)
    return w.groupBy("material").agg(F.sum(weight * F.col("demand")).alias("level"),
                                     F.first("n").alias("weeks"), F.sum(F.col("demand")).alias("total"))
