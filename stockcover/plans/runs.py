"""Comparing planning runs: moved run-out dates, changed orders and messages that stay.

A run's ledger is the rows of the run ledger with its ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.plans.coverage import run_outs


def last_runs(runs: DataFrame) -> tuple[int | None, int | None]:
    """Ids of the last run but one and of the last run; None where there are fewer."""
    latest = [r.run_id for r in runs.orderBy(F.desc("run_date"), F.desc("run_id")).limit(2).collect()]
    last, before = [*latest, None, None][:2]
    return before, last


def of_run(ledger: DataFrame, run_id: int | None) -> DataFrame:
    return ledger.where(F.col("run_id") == F.lit(run_id).cast("long")).drop("run_id")


def run_out_changes(ledger: DataFrame, before: int | None, after: int | None) -> DataFrame:
    """Per material planned in either run and scenario: both run-out dates and the days between them."""
    sides = []
    for run_id, side in ((before, "before"), (after, "after")):
        dates = [F.col(f"run_out_{k}").alias(f"{side}_{k}") for k in rules.SCENARIOS]
        sides.append(run_outs(of_run(ledger, run_id), with_profile=False).select("material", F.lit(True).alias(f"planned_{side}"), *dates))
    scenarios = ", ".join(f"{k}, before_{k}, after_{k}" for k in rules.SCENARIOS)
    return sides[0].join(sides[1], "material", "full").select(
        "material", *[F.coalesce(f"planned_{side}", F.lit(False)).alias(f"planned_{side}") for side in ("before", "after")],
        F.expr(f"stack({len(rules.SCENARIOS)}, {scenarios}) AS (scenario, run_out_before, run_out_after)"),
    ).withColumn("days_moved", F.datediff("run_out_after", "run_out_before"))


def order_changes(ledger: DataFrame, before: int | None, after: int | None) -> DataFrame:
    """Orders that only one of two runs has, or whose earliest date or total quantity differs between them."""
    values = []
    for run_id, side in ((before, "before"), (after, "after")):
        own = F.coalesce(F.col("run_id") == F.lit(run_id).cast("long"), F.lit(False))
        values += [F.count_if(own).alias(f"rows_{side}"), F.min(F.when(own, F.col("mrp_date"))).alias(f"date_{side}"),
                   F.sum(F.when(own, F.col("qty"))).alias(f"qty_{side}")]
    rows = ledger.where(F.col("description").isNotNull() & F.col("run_id").isin([r for r in (before, after) if r is not None]))
    return rows.groupBy("material", "element", "description").agg(*values).where(
        "rows_before = 0 or rows_after = 0 or not (date_before <=> date_after) or not (qty_before <=> qty_after)")


def message_ages(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Per order and message of the last run: in how many runs on end, counted back from it, the order has had it."""
    # One row per planning run: numbered in one small task.
    counted = runs.select("run_id", "run_date", (F.row_number().over(Window.orderBy(F.desc("run_date"), F.desc("run_id"))) - 1).alias("back"))
    order = ["material", "description", "exception_code"]
    seen = ledger.where("description is not null and exception_code is not null").select(*order, "run_id").distinct()
    place = F.row_number().over(Window.partitionBy(*order).orderBy("back")) - 1
    unbroken = seen.join(counted, "run_id").withColumn("place", place).where("place = back")
    return unbroken.groupBy(*order).agg(
        F.count(F.lit(1)).alias("runs"), F.max_by("run_id", "back").alias("first_run_id"), F.max_by("run_date", "back").alias("first_run_date"))
