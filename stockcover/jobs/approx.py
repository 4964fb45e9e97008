"""Approximate answers from bounded-memory sketches: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import conform
from stockcover.plans.kept import counted_rows, kept_balances
from stockcover.sources.tables import load


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "mrp_ledger")


def approx_materials_per_location(spark: SparkSession, tables_dir: str, log_size: int = 14) -> DataFrame:
    """Approximate distinct materials per storage location.

    One sketch of at most ``2 ** log_size`` hashes a location, which is exact
    until it is full and then errs by about one part in ``2 ** (log_size / 2)``.
    """
    out = _ledger(spark, tables_dir).groupBy("location").agg(
        F.expr(f"theta_sketch_estimate(theta_sketch_agg(material, {log_size}))").alias("materials"), F.count(F.lit(1)).alias("rows"))
    return conform(out, "location string, materials bigint, rows bigint")


def approx_requirement_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile requirement size per material type (mergeable quantile sketch)."""
    rows = counted_rows(_ledger(spark, tables_dir)).where(F.col("qty") < 0).withColumn("size", (-F.col("qty")).cast("double"))
    out = rows.groupBy("material_type").agg(
        F.count(F.lit(1)).alias("requirements"),
        F.percentile_approx("size", [0.5, 0.9], accuracy).alias("q"))
    return conform(out.select("material_type", "requirements", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")),
                   "material_type string, requirements bigint, p50 double, p90 double")


def heavy_materials(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Materials holding at least ``min_share`` of all ledger rows.

    Candidates come from a frequent-items sketch (bounded counters per
    partition, no shuffle of rows) at half the share, which can only add false
    candidates; their shares are then counted exactly over the candidates only.
    """
    ledger = _ledger(spark, tables_dir).select("material")
    candidates = ledger.stat.freqItems(["material"], support=min_share / 2).first()[0]
    cand = spark.createDataFrame([(m,) for m in candidates], "material string")
    counted = ledger.join(cand, "material", "left_semi").groupBy("material").agg(
        F.count(F.lit(1)).alias("n"))
    total = ledger.agg(F.count(F.lit(1))).scalar()
    out = counted.select("material", (F.col("n") / total).alias("share")).where(F.col("share") >= min_share / 2)
    return conform(out, "material string, share double")


def sample_flag(seed: int, fraction: float, *cols: str):
    """Deterministic pseudo-random choice of about ``fraction`` of rows, from a hash of their key."""
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(buckets)) < F.lit(int(fraction * buckets))


def sampled_mismatch_rate(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Share of kept rows disagreeing with the reported balance, estimated from a ~1% sample per material type.

    Balances are computed over whole materials first; only the check is
    sampled.  The sample is drawn from a hash of each row's key, so it is the
    same however the data is partitioned and whenever it is recomputed.  Every
    material type keeps at least one sampled row: its lowest-hash row.
    """
    bal = kept_balances(_ledger(spark, tables_dir))
    diff = F.col("reported_qty") - F.col("balance_0")
    bad = F.coalesce(F.abs(diff) > F.lit(rules.RECONCILE_TOLERANCE).cast("decimal(10,6)"), F.lit(False))
    keyed = bal.select("material_type", bad.alias("bad"),
                       F.xxhash64(F.lit(seed), "material", "seq").alias("h"),
                       sample_flag(seed, fraction, "material", "seq").alias("picked"))
    counted = keyed.groupBy("material_type").agg(
        F.count_if("picked").alias("n"), F.count_if(F.col("picked") & F.col("bad")).alias("n_bad"),
        F.min(F.struct("h", "picked", "bad")).alias("lowest"))
    added = ~F.col("lowest.picked")
    out = counted.select(
        "material_type", (F.col("n") + added.cast("long")).alias("sampled_rows"),
        (F.col("n_bad") + (added & F.col("lowest.bad")).cast("long")).alias("sampled_mismatches"))
    out = out.withColumn("rate", F.col("sampled_mismatches") / F.col("sampled_rows"))
    return conform(out, "material_type string, sampled_rows bigint, sampled_mismatches bigint, rate double")


