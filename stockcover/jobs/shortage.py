"""Shortage reports built on projected balances and run-out dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import conform
from stockcover.jobs.planning import dated_stock_projection
from stockcover.plans import shortage
from stockcover.plans.coverage import horizon, location_coverage, run_outs
from stockcover.plans.kept import kept_balances
from stockcover.plans.timeline import WINDOW_AFTER_DAYS, WINDOW_BEFORE_DAYS
from stockcover.plans.balances import BALANCE_COLUMNS
from stockcover.session import materialize
from stockcover.sources.tables import load


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "mrp_ledger")


def replenishment_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points where a material's projected stock recovers from a shortage, per scenario."""
    return conform(shortage.replenishments(_ledger(spark, tables_dir)),
                   "material string, scenario int, seq int, mrp_date date, balance_before decimal(30,6), "
                   "balance_after decimal(30,6)")


def deepest_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per material and scenario, the lowest projected stock and where it is first reached."""
    return conform(shortage.lowest_points(_ledger(spark, tables_dir)),
                   "material string, scenario int, min_balance decimal(30,6), at_seq int, at_date date")


def shortage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spell of shortage per material and scenario, from its first short row to the recovery."""
    # The running pass over the long table reads it twice, so the balances are computed once before.
    long = shortage.long_balances(materialize(kept_balances(_ledger(spark, tables_dir)).select("material", "seq", "mrp_date", *BALANCE_COLUMNS)))
    return conform(shortage.shortage_spells(long),
                   "material string, scenario int, start_seq int, start_date date, end_seq int, rows int, "
                   "min_balance decimal(30,6), recovery_seq int, recovery_date date")


def top_shortage_materials(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The materials with the deepest base-scenario shortfall, for escalation (a top-k report)."""
    low = shortage.lowest_points(_ledger(spark, tables_dir), scenarios=[0])
    short = low.where(shortage.is_short("min_balance"))
    ranked = short.orderBy(F.col("min_balance").asc(), F.col("material").asc()).limit(top)
    # At most ``top`` rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col("min_balance").asc(), F.col("material").asc())
    return conform(ranked.select(F.row_number().over(w).alias("rank_no"), "material", "min_balance",
                                 F.col("at_date").alias("first_low_date")),
                   "rank_no int, material string, min_balance decimal(30,6), first_low_date date")


def scenario_shortage_rows(spark: SparkSession, tables_dir: str, scenario: int = 0,
                           threshold: str = rules.RUN_OUT_THRESHOLD) -> DataFrame:
    """Kept rows at which the chosen scenario's projected stock is below the threshold."""
    bal = kept_balances(_ledger(spark, tables_dir))
    b = F.col(f"balance_{scenario}")
    out = bal.where(b.isNotNull() & (b < F.lit(threshold).cast("decimal(10,6)"))).withColumn("balance", b)
    return conform(out, "material string, seq int, mrp_date date, element string, qty decimal(20,6), "
                        "balance decimal(30,6)")


def exception_rows(spark: SparkSession, tables_dir: str, code: str = rules.PULL_IN_CODE) -> DataFrame:
    """Kept rows carrying one exception code, with their running scenario-0 balance."""
    bal = kept_balances(_ledger(spark, tables_dir))
    return conform(bal.where(F.col("exception_code") == code),
                   "material string, seq int, mrp_date date, reschedule_date date, element string, "
                   "qty decimal(20,6), balance_0 decimal(30,6)")


def mismatch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per material with a mismatch: how many kept rows disagree with the reported balance, and by how much."""
    bal = kept_balances(_ledger(spark, tables_dir))
    diff = (F.col("reported_qty") - F.col("balance_0")).cast("decimal(31,6)")
    bad = F.coalesce(F.abs(diff) > F.lit(rules.RECONCILE_TOLERANCE).cast("decimal(10,6)"), F.lit(False))
    per = bal.withColumn("diff", diff).withColumn("bad", bad).groupBy("material").agg(
        F.count(F.when(F.col("bad"), 1)).alias("mismatch_rows"),
        F.count(F.lit(1)).alias("kept_rows"),
        F.min(F.when(F.col("bad"), F.struct("seq", "diff"))).alias("first"),
        F.max(F.when(F.col("bad"), F.abs("diff"))).alias("max_abs_diff"),
    ).where("mismatch_rows > 0")
    return conform(per.select("material", "mismatch_rows", "kept_rows", F.col("first.seq").alias("first_seq"),
                              "max_abs_diff", F.col("first.diff").alias("diff_at_first")),
                   "material string, mismatch_rows bigint, kept_rows bigint, first_seq int, "
                   "max_abs_diff decimal(31,6), diff_at_first decimal(31,6)")


def what_if_reschedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-out dates if every reschedule and cancel message is followed, against the plan as it stands."""
    return conform(shortage.what_if_followed(_ledger(spark, tables_dir)),
                   "material string, run_out_planned date, run_out_followed date, moved_rows bigint, "
                   "cancelled_rows bigint, days_gained int")


def _run_out_long(ledger: DataFrame) -> DataFrame:
    """Per in-scope material and scenario: run-out date without fill, and the horizon-filled column."""
    per = run_outs(ledger, with_profile=True)
    h = horizon(ledger)
    pairs = ", ".join(f"{k}, run_out_{k}" for k in rules.SCENARIOS)
    return per.select("material", "material_type", h.alias("horizon"),
                      F.expr(f"stack({len(rules.SCENARIOS)}, {pairs}) AS (scenario, run_out)")) \
        .withColumn("scenario", F.col("scenario").cast("int"))


def days_of_coverage(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Days of stock left from the run date per material and scenario; never-short ones flagged."""
    long = _run_out_long(_ledger(spark, tables_dir))
    run_out_date = F.coalesce(F.col("run_out"), F.col("horizon"))
    out = long.select("material", "scenario", run_out_date.alias("run_out_date"),
                      F.datediff(run_out_date, F.lit(as_of).cast("date")).alias("days_covered"),
                      F.col("run_out").isNull().alias("never_short"))
    return conform(out, "material string, scenario int, run_out_date date, days_covered int, never_short boolean")


def shortage_watchlist(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF,
                       window_days: int = rules.WATCH_WINDOW_DAYS) -> DataFrame:
    """Materials that run out within the look-ahead window in any scenario, past dates included."""
    long = _run_out_long(_ledger(spark, tables_dir))
    day = F.lit(as_of).cast("date")
    out = long.where(F.col("run_out") <= F.date_add(day, window_days)).select(
        "material", "material_type", "scenario", F.col("run_out").alias("run_out_date"),
        F.datediff("run_out", day).alias("days_to_run_out"))
    return conform(out, "material string, material_type string, scenario int, run_out_date date, days_to_run_out int")


def run_out_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-out dates per material and storage location, for plants that plan each location by itself."""
    return conform(location_coverage(_ledger(spark, tables_dir)),
                   "material string, location string, " + ", ".join(f"{c} date" for c in rules.RUN_OUT_COLUMNS))


def shortage_days_in_window(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Days of the chart window on which a material's stock, netted by date, is at or below zero.

    A date's closing stock holds until the next date with planning rows, so
    each date adds a span of days; the days themselves are never listed.
    """
    day = F.lit(as_of).cast("date")
    start, end = F.date_sub(day, WINDOW_BEFORE_DAYS), F.date_add(day, WINDOW_AFTER_DAYS)
    following = F.lead("mrp_date").over(Window.partitionBy("material", "scenario").orderBy("mrp_date"))
    spans = dated_stock_projection(spark, tables_dir).select(
        "material", "scenario", shortage.is_short("closing_qty").alias("short"),
        F.greatest("mrp_date", start).alias("first"), F.least(F.date_sub(following, 1), end).alias("last"))
    counted = F.col("short") & (F.col("first") <= F.col("last"))
    out = spans.groupBy("material", "scenario").agg(
        F.coalesce(F.sum(F.when(counted, F.datediff("last", "first") + 1)), F.lit(0)).alias("short_days"),
        F.min(F.when(counted, F.col("first"))).alias("first_short_day"))
    return conform(out, "material string, scenario int, short_days int, first_short_day date")


def run_out_outlook(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """How many materials will have run out by each week of the chart window, with the chart's date labels."""
    start = F.date_sub(F.lit(as_of).cast("date"), WINDOW_BEFORE_DAYS)
    weeks = (WINDOW_BEFORE_DAYS + WINDOW_AFTER_DAYS) // 7
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"), F.lit(list(rules.SCENARIOS)).alias("s")) \
        .select("week", F.explode("s").alias("scenario"))
    pairs = ", ".join(f"{k}, run_out_{k}" for k in rules.SCENARIOS)
    long = run_outs(_ledger(spark, tables_dir), with_profile=False).select(
        F.expr(f"stack({len(rules.SCENARIOS)}, {pairs}) AS (scenario, run_out)"))
    # The first week that shows a run-out; weeks past the window are one group, so few rows remain.
    reached = long.select("scenario", F.least(F.greatest(F.ceil(F.datediff("run_out", start) / 7), F.lit(0)), F.lit(weeks + 1)).alias("from"),
                          F.col("run_out").isNull().alias("never")).groupBy("scenario", "from", "never").agg(F.count(F.lit(1)).alias("n"))
    out = grid.join(reached, "scenario", "left").groupBy("week", "scenario").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("materials"),
        F.coalesce(F.sum(F.when(~F.col("never") & (F.col("from") <= F.col("week")), F.col("n"))), F.lit(0)).alias("run_out_materials"))
    day = F.date_add(start, F.col("week") * 7)
    return conform(out.withColumns({"day": day, "label": F.date_format(day, "MMM-dd\nyyyy")}),
                   "day date, scenario int, label string, materials bigint, run_out_materials bigint")


def lead_time_exposure(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Materials whose committed stock (scenario 2) runs out before an order placed today could arrive."""
    per = run_outs(_ledger(spark, tables_dir), with_profile=False).where(F.col("run_out_2").isNotNull())
    master = load(spark, tables_dir, "material_master").select("material", "planner", "lead_time_days")
    arrival = F.date_add(F.lit(as_of).cast("date"), F.col("lead_time_days"))
    out = per.join(master, "material").where(F.col("run_out_2") < arrival).select(
        "material", "planner", "lead_time_days", F.col("run_out_2").alias("run_out_date"),
        F.datediff(arrival, F.col("run_out_2")).alias("gap_days"))
    return conform(out, "material string, planner string, lead_time_days int, run_out_date date, gap_days int")


def planning_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last date the counted plan reaches, with the counts behind it."""
    from stockcover.plans.kept import counted_rows

    kept = counted_rows(_ledger(spark, tables_dir))
    out = kept.agg(F.max("mrp_date").alias("horizon"), F.min("mrp_date").alias("first_date"),
                   F.count(F.lit(1)).alias("counted_rows"), F.count_distinct("material").alias("materials"))
    return conform(out, "horizon date, first_date date, counted_rows bigint, materials bigint")


