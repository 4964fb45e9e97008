"""Planner worklists and supply/demand views over kept ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import conform
from stockcover.plans.daily_stock import moves_checked, requirements_hit
from stockcover.plans.kept import counted_rows, kept_rows
from stockcover.plans.pegging import pegged
from stockcover.plans.scope import in_scenario
from stockcover.sources.tables import load


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "mrp_ledger")


def _as_of(as_of: str):
    return F.lit(as_of).cast("date")


def reschedule_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept row the planning run asks to bring forward, postpone or cancel."""
    actions = (F.when(F.col("exception_code") == rules.PULL_IN_CODE, "bring forward")
               .when(F.col("exception_code") == rules.PUSH_OUT_CODE, "postpone")
               .when(F.col("exception_code") == rules.CANCEL_CODE, "cancel"))
    rows = kept_rows(_ledger(spark, tables_dir)).where(
        F.col("exception_code").isin(rules.PULL_IN_CODE, rules.PUSH_OUT_CODE, rules.CANCEL_CODE))
    out = rows.withColumn("action", actions).withColumn("shift_days", F.datediff("reschedule_date", "mrp_date"))
    return conform(out, "material string, seq int, element string, mrp_date date, reschedule_date date, "
                        "action string, shift_days int, qty decimal(20,6)")


def past_due_elements(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Open receipts and requirements dated before the planning run."""
    rows = kept_rows(_ledger(spark, tables_dir)).where(
        (F.col("mrp_date") < _as_of(as_of)) & ~F.col("element").isin(list(rules.STOCK_ELEMENTS)))
    out = rows.withColumn("days_late", F.datediff(_as_of(as_of), "mrp_date"))
    return conform(out, "material string, seq int, element string, mrp_date date, days_late int, "
                        "qty decimal(20,6), exception_code string")


def _dated(ledger: DataFrame) -> DataFrame:
    """Kept rows counting in scenario 0 with a date and a quantity."""
    return counted_rows(ledger).where(F.col("mrp_date").isNotNull() & F.col("qty").isNotNull())


def dated_stock_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing projected stock per material, scenario and date, netting by date rather than report order.

    Rows are first netted per day, so each material's window runs over its
    distinct dates only - bounded by the calendar, not by its row count.
    """
    dated = _dated(_ledger(spark, tables_dir))
    sums = [F.sum(F.when(in_scenario(k), F.col("qty"))).alias(f"q{k}") for k in rules.SCENARIOS]
    counts = [F.count(F.when(in_scenario(k), 1)).alias(f"n{k}") for k in rules.SCENARIOS]
    daily = dated.groupBy("material", "mrp_date").agg(*sums, *counts)
    pairs = ", ".join(f"{k}, q{k}, n{k}" for k in rules.SCENARIOS)
    long = daily.select("material", "mrp_date", F.expr(f"stack({len(rules.SCENARIOS)}, {pairs}) AS (scenario, day_qty, n)")) \
        .where("n > 0")
    w = Window.partitionBy("material", "scenario").orderBy("mrp_date").rowsBetween(Window.unboundedPreceding, 0)
    out = long.withColumn("closing_qty", F.sum("day_qty").over(w))
    return conform(out, "material string, scenario int, mrp_date date, day_qty decimal(30,6), closing_qty decimal(30,6)")


def weekly_supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly receipts and requirements per material (weeks start on Monday)."""
    dated = _dated(_ledger(spark, tables_dir)).withColumn("week_start", F.date_trunc("week", "mrp_date").cast("date"))
    out = dated.groupBy("material", "week_start").agg(
        F.coalesce(F.sum(F.when(F.col("qty") > 0, F.col("qty"))), F.lit(0)).alias("receipts"),
        F.coalesce(F.sum(F.when(F.col("qty") < 0, F.col("qty"))), F.lit(0)).alias("requirements"),
        F.count(F.lit(1)).alias("rows"))
    out = out.withColumn("net", F.col("receipts") + F.col("requirements"))
    return conform(out, "material string, week_start date, receipts decimal(30,6), requirements decimal(30,6), "
                        "net decimal(30,6), rows bigint")


def sliding_demand_28d(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """For each requirement date of a material, the counted demand of that day and the following days."""
    req = _dated(_ledger(spark, tables_dir)).where(F.col("qty") < 0)
    daily = req.groupBy("material", "mrp_date").agg(F.sum("qty").alias("q"), F.count(F.lit(1)).alias("n")) \
        .withColumn("day", F.unix_date("mrp_date"))
    w = Window.partitionBy("material").orderBy("day").rangeBetween(0, days - 1)
    out = daily.select("material", "mrp_date", (-F.sum("q").over(w)).alias("demand_28d"),
                       F.sum("n").over(w).alias("rows_28d"))
    return conform(out, "material string, mrp_date date, demand_28d decimal(30,6), rows_28d bigint")


def supply_coverage_ratio(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF,
                          days: int = 90) -> DataFrame:
    """How far stock and planned receipts of the next weeks cover planned requirements, per material."""
    start = _as_of(as_of)
    rows = counted_rows(_ledger(spark, tables_dir)).where(
        F.col("qty").isNotNull() & (F.col("mrp_date") >= start) & (F.col("mrp_date") <= F.date_add(start, days)))
    wb = F.col("element") == "WB"
    out = rows.groupBy("material").agg(
        F.coalesce(F.sum(F.when(wb, F.col("qty"))), F.lit(0)).alias("stock"),
        F.coalesce(F.sum(F.when((F.col("qty") > 0) & ~wb, F.col("qty"))), F.lit(0)).alias("receipts"),
        F.coalesce(-F.sum(F.when(F.col("qty") < 0, F.col("qty"))), F.lit(0)).alias("requirements"))
    ratio = F.when(F.col("requirements") != 0,
                   (F.col("stock") + F.col("receipts")).cast("double") / F.col("requirements").cast("double"))
    return conform(out.withColumn("ratio", ratio),
                   "material string, stock decimal(30,6), receipts decimal(30,6), requirements decimal(30,6), ratio double")


def location_stock_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted net quantity, stock quantity and rows per material and storage location."""
    out = counted_rows(_ledger(spark, tables_dir)).groupBy("material", "location").agg(
        F.sum("qty").alias("net_qty"),
        F.coalesce(F.sum(F.when(F.col("element") == "WB", F.col("qty"))), F.lit(0)).alias("stock_qty"),
        F.count(F.lit(1)).alias("rows"))
    return conform(out, "material string, location string, net_qty decimal(30,6), stock_qty decimal(30,6), rows bigint")


def demand_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counted requirements and receipts by business category.

    Rows are reduced to one per material and month before the master data is
    joined, so the join sees aggregates rather than ledger rows.
    """
    dated = _dated(_ledger(spark, tables_dir)).withColumn("month", F.trunc("mrp_date", "month"))
    per = dated.groupBy("material", "month").agg(
        F.sum(F.when(F.col("qty") < 0, F.col("qty"))).alias("neg"),
        F.sum(F.when(F.col("qty") > 0, F.col("qty"))).alias("pos"))
    master = load(spark, tables_dir, "material_master").select("material", "category")
    out = per.join(master, "material", "left").groupBy("category", "month").agg(
        F.coalesce(-F.sum("neg"), F.lit(0)).alias("requirements"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("receipts"),
        F.count(F.lit(1)).alias("materials"))
    return conform(out, "category string, month date, requirements decimal(30,6), receipts decimal(30,6), materials bigint")


def requirement_pegging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stock or receipt covers each requirement, and how many days late it comes."""
    return conform(pegged(_dated(_ledger(spark, tables_dir))),
                   "material string, requirement_row_ord bigint, supply_row_ord bigint, requirement_date date, "
                   "supply_date date, pegged_qty decimal(30,6), days_late int")


def _from(as_of: str, column: str):
    """The date, or ``as_of`` for earlier ones: what is past due is taken as due now."""
    return F.when(F.col(column).isNotNull(), F.greatest(F.col(column), _as_of(as_of)))


def requirements_in_shortage(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Requirements that fall into a shortage, with its start and the date on which stock recovers."""
    rows = _dated(_ledger(spark, tables_dir)).where(in_scenario(1)).withColumn("day", _from(as_of, "mrp_date"))
    return conform(requirements_hit(rows.select("row_ord", "material", "element", "description", "qty", "day")).withColumn("need_date", F.col("day")),
                   "row_ord bigint, material string, element string, description string, qty decimal(20,6), need_date date, "
                   "short_from date, recovery_date date, lowest_stock decimal(30,6), wait_days int")


def reschedule_message_check(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """For each message to bring forward or postpone: stock on the new date, and the lowest stock with and without the move."""
    rows = counted_rows(_ledger(spark, tables_dir)).where(in_scenario(1)).select(
        "row_ord", "material", "exception_code", "qty", _from(as_of, "mrp_date").alias("old_date"), _from(as_of, "reschedule_date").alias("new_date"))
    moves = rows.where(F.col("exception_code").isin(rules.PULL_IN_CODE, rules.PUSH_OUT_CODE))
    return conform(moves_checked(rows.withColumnRenamed("old_date", "day"), moves),
                   "row_ord bigint, material string, exception_code string, qty decimal(20,6), old_date date, new_date date, "
                   "stock_on_new_date decimal(30,6), lowest_planned decimal(30,6), lowest_moved decimal(31,6)")
