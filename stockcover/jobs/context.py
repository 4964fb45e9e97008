"""Coverage joined with material master data: lanes per category, planner and category roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import conform
from stockcover.operators.positions import positions
from stockcover.plans.coverage import COVERAGE_DDL, coverage, horizon, run_outs
from stockcover.sources.tables import load


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "mrp_ledger")


def _coverage_with_run_outs(ledger: DataFrame) -> DataFrame:
    """Coverage rows plus the scenario-0 run-out without the horizon fill."""
    per = run_outs(ledger).withColumn("_horizon", horizon(ledger))
    fills = [F.coalesce(F.col(f"run_out_{k}"), F.col("_horizon")).alias(n) for k, n in enumerate(rules.RUN_OUT_COLUMNS)]
    return per.select("material", "material_type", "locations", "elements", "exception_codes", "pull_in_date",
                      "push_out_date", "cancel_date", *fills, "run_out_0")


def coverage_with_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage with master description, category, planner and lead time, and lanes per category."""
    cov = coverage(_ledger(spark, tables_dir))
    master = load(spark, tables_dir, "material_master").select(
        "material", "description", "category", "planner", "lead_time_days")
    joined = cov.join(master, "material", "left")
    out = positions(joined, "material", name="category_lane", group=["category"], zero_based=True)
    return conform(out, COVERAGE_DDL + ", description string, category string, planner string, "
                                       "lead_time_days int, category_lane int")


def _short_soon(as_of: str, window_days: int):
    limit = F.date_add(F.lit(as_of).cast("date"), window_days)
    return F.coalesce(F.col("run_out_0") <= limit, F.lit(False))


def planner_workload(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF,
                     window_days: int = rules.WATCH_WINDOW_DAYS) -> DataFrame:
    """Per planner: materials planned, short within the look-ahead, and carrying reschedule messages."""
    cov = _coverage_with_run_outs(_ledger(spark, tables_dir))
    master = load(spark, tables_dir, "material_master").select("material", "planner")
    messages = F.col("pull_in_date").isNotNull() | F.col("push_out_date").isNotNull() | F.col("cancel_date").isNotNull()
    out = cov.join(master, "material", "left").groupBy("planner").agg(
        F.count(F.lit(1)).alias("materials"),
        F.count(F.when(_short_soon(as_of, window_days), 1)).alias("short_soon"),
        F.count(F.when(messages, 1)).alias("with_messages"))
    return conform(out, "planner string, materials bigint, short_soon bigint, with_messages bigint")


def coverage_rollup(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF,
                    window_days: int = rules.WATCH_WINDOW_DAYS) -> DataFrame:
    """Planned and soon-short materials by type and category, with subtotals and a grand total."""
    cov = _coverage_with_run_outs(_ledger(spark, tables_dir))
    master = load(spark, tables_dir, "material_master").select("material", "category")
    out = cov.join(master, "material", "left").rollup("material_type", "category").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("materials"),
        F.count(F.when(_short_soon(as_of, window_days), 1)).alias("short_soon"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return conform(out.withColumn("level", level),
                   "level int, material_type string, category string, materials bigint, short_soon bigint")


def scenario_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each step between scenarios moves the run-out date, per material."""
    cov = coverage(_ledger(spark, tables_dir))
    out = cov.select(
        "material",
        F.datediff("purchase_req", "safety_stock").alias("gap_sh"),
        F.datediff("incoming_po", "purchase_req").alias("gap_ba"),
        F.datediff("forecast_demand", "incoming_po").alias("gap_be_pa"),
        F.datediff("scheduled_production", "forecast_demand").alias("gap_sb_pp"))
    return conform(out, "material string, gap_sh int, gap_ba int, gap_be_pa int, gap_sb_pp int")
