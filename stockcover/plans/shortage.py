"""Shortage analysis on projected balances: spells, recoveries, lowest points, what-if.

Balances are first turned into a long table - one row per kept row and
scenario - so every scenario is handled by the same grouped logic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.operators.scan import KEY, bucket_of, running_totals
from stockcover.plans.ledger import DEFAULT_CHUNK_WIDTH
from stockcover.plans.scope import scenario_quantity, with_counted


def long_balances(balances: DataFrame) -> DataFrame:
    """One row per kept row and scenario: material, scenario, seq, mrp_date, balance."""
    pairs = ", ".join(f"{k}, balance_{k}" for k in rules.SCENARIOS)
    return balances.select(
        "material", "seq", "mrp_date",
        F.expr(f"stack({len(rules.SCENARIOS)}, {pairs}) AS (scenario, balance)"),
    ).withColumn("scenario", F.col("scenario").cast("int"))


def is_short(balance: str = "balance", threshold: str = rules.RUN_OUT_THRESHOLD):
    return F.col(balance) < F.lit(threshold).cast("decimal(10,6)")


def replenishments(ledger: DataFrame, threshold: str = rules.RUN_OUT_THRESHOLD,
                   chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Kept rows where a scenario's short balance (below threshold) recovers to at least the threshold.

    The balance before a kept row is the balance after it minus what the row
    adds, so it comes from the same running pass as the balances: no second
    pass looks up the previous row.  Two running counts keep SQL's NULL rules
    exact: the row's position among the material's kept rows (the first kept
    row has no balance before it), and per scenario the number of non-NULL
    amounts so far (before the first one, the balance before is NULL).
    """
    flagged = with_counted(ledger)
    sums = {f"balance_{k}": scenario_quantity(k) for k in rules.SCENARIOS}
    sums.update({f"_n_{k}": F.when(scenario_quantity(k).isNotNull(), 1) for k in rules.SCENARIOS})
    sums["_kept_pos"] = F.when(F.col("counted"), 1)
    bal = running_totals(flagged, ["material"], ["row_ord"], bucket_of(F.col("row_ord"), chunk_width),
                         sums=sums, position="seq").where("counted")
    limit = F.lit(threshold).cast("decimal(10,6)")
    cases = []
    for k in rules.SCENARIOS:
        b, q = F.col(f"balance_{k}"), scenario_quantity(k)
        before = F.when(q.isNull(), b).when(F.col(f"_n_{k}") > 1, b - q).cast("decimal(30,6)")
        hit = (F.col("_kept_pos") > 1) & (before < limit) & (b >= limit)
        cases.append(F.when(F.coalesce(hit, F.lit(False)),
                            F.struct(F.lit(k).alias("scenario"), before.alias("balance_before"),
                                     b.cast("decimal(30,6)").alias("balance_after"))))
    hits = bal.select("material", "seq", "mrp_date", F.explode(F.filter(F.array(*cases), lambda c: c.isNotNull())).alias("h"))
    return hits.select("material", F.col("h.scenario").alias("scenario"), "seq", "mrp_date",
                       F.col("h.balance_before").alias("balance_before"), F.col("h.balance_after").alias("balance_after"))


def shortage_spells(long: DataFrame, threshold: str = rules.RUN_OUT_THRESHOLD,
                    chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Maximal runs of consecutive short kept rows per material and scenario, with their recovery.

    Every short row of one spell has the same next non-short row - the
    spell's recovery - and two spells never share one, since a non-short row
    separates them.  So one running pass in descending ``seq`` order, carrying
    the nearest non-short row at or after each row, keys every short row by
    its spell; a grouped aggregate then gives the spells with their
    recoveries.  A final spell that never recovers has a NULL key.
    """
    short = F.coalesce(is_short("balance", threshold), F.lit(False))
    flagged = long.withColumn("short", short)
    # max over (-seq) picks the smallest seq among the rows at or after this one
    next_ok = F.when(~F.col("short"), F.struct((-F.col("seq")).alias("neg_seq"), F.col("mrp_date").alias("date")))
    marked = running_totals(flagged, ["material", "scenario"], [F.col("seq").desc()],
                            -bucket_of(F.col("seq"), chunk_width), maxes={"_next_ok": next_ok})
    spells = marked.where("short").groupBy("material", "scenario", "_next_ok").agg(
        F.min(F.struct("seq", "mrp_date")).alias("first"),
        F.max("seq").alias("end_seq"),
        F.count(F.lit(1)).alias("rows"),
        F.min("balance").alias("min_balance"),
    )
    return spells.select(
        "material", "scenario", F.col("first.seq").alias("start_seq"), F.col("first.mrp_date").alias("start_date"),
        "end_seq", "rows", "min_balance", (-F.col("_next_ok.neg_seq")).alias("recovery_seq"),
        F.col("_next_ok.date").alias("recovery_date"))


def lowest_points(ledger: DataFrame, scenarios: Sequence[int] = tuple(rules.SCENARIOS),
                  chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per material and scenario with a non-NULL balance: the lowest balance, first seq and date reaching it.

    The lowest points are taken per chunk of a material first, where the running
    pass left its rows, so the rows are not sorted once more by material.
    """
    sums = {f"balance_{k}": scenario_quantity(k) for k in scenarios}
    rows = with_counted(ledger).select("material", "row_ord", "mrp_date", "qty", "element", "counted")
    balances = running_totals(rows, ["material"], ["row_ord"], bucket_of(F.col("row_ord"), chunk_width),
                              sums=sums, position="seq", keep_key=True).where("counted")
    lows = [F.min(F.when(F.col(f"balance_{k}").isNotNull(), F.struct(F.col(f"balance_{k}").cast("decimal(30,6)").alias("b"), "seq", "mrp_date")))
            .alias(f"low_{k}") for k in scenarios]
    chunks = balances.groupBy(KEY).agg(*lows)
    per = chunks.groupBy(F.col(f"{KEY}.material").alias("material")).agg(*[F.min(f"low_{k}").alias(f"low_{k}") for k in scenarios])
    pairs = ", ".join(f"{k}, low_{k}" for k in scenarios)
    return per.select("material", F.expr(f"stack({len(scenarios)}, {pairs}) AS (scenario, low)")) \
        .where(F.col("low").isNotNull()) \
        .select("material", F.col("scenario").cast("int").alias("scenario"), F.col("low.b").alias("min_balance"),
                F.col("low.seq").alias("at_seq"), F.col("low.mrp_date").alias("at_date"))


def dated_run_out(rows: DataFrame, date_col: str, chunk_width: int = DEFAULT_CHUNK_WIDTH,
                  threshold: str = rules.RUN_OUT_THRESHOLD) -> DataFrame:
    """Per material: earliest ``date_col`` at which the running sum of qty in (date, row_ord) order is short."""
    chunk = F.struct(F.col(date_col), bucket_of(F.col("row_ord"), chunk_width))
    bal = running_totals(rows, ["material"], [date_col, "row_ord"], chunk, sums={"_bal": F.col("qty")})
    return bal.groupBy("material").agg(
        F.min(F.when(is_short("_bal", threshold), F.col(date_col))).alias("run_out"))


def what_if_followed(ledger: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH,
                     threshold: str = rules.RUN_OUT_THRESHOLD) -> DataFrame:
    """Scenario-0 run-out by planned dates against the run-out if every reschedule and cancel is followed."""
    kept = with_counted(ledger).where(F.col("counted") & F.col("mrp_date").isNotNull())
    code = F.col("exception_code")
    moved = code.isin(rules.PULL_IN_CODE, rules.PUSH_OUT_CODE) & F.col("reschedule_date").isNotNull()
    cancelled = code == rules.CANCEL_CODE
    flagged = kept.select("material", "row_ord", "mrp_date", "qty",
                          F.coalesce(moved, F.lit(False)).alias("moved"),
                          F.coalesce(cancelled, F.lit(False)).alias("cancelled"),
                          F.when(moved, F.col("reschedule_date")).otherwise(F.col("mrp_date")).alias("followed_date"))
    planned = dated_run_out(flagged, "mrp_date", chunk_width, threshold).withColumnRenamed("run_out", "run_out_planned")
    followed = dated_run_out(flagged.where(~F.col("cancelled")), "followed_date", chunk_width, threshold) \
        .withColumnRenamed("run_out", "run_out_followed")
    counts = flagged.groupBy("material").agg(
        F.count(F.when(F.col("moved") & ~F.col("cancelled"), 1)).alias("moved_rows"),
        F.count(F.when(F.col("cancelled"), 1)).alias("cancelled_rows"))
    out = counts.join(planned, "material", "left").join(followed, "material", "left")
    return out.select("material", "run_out_planned", "run_out_followed", "moved_rows", "cancelled_rows",
                      F.datediff("run_out_followed", "run_out_planned").alias("days_gained"))
