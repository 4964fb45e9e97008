"""Checks of the computed balances against the planning system, and data-quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover import rules

MISMATCH_DDL = (
    "seq int, material string, material_type string, reported_qty decimal(20,6), balance_0 decimal(30,6), "
    "diff decimal(31,6), element string, exception_code string"
)


def mismatches(balances: DataFrame, tolerance: str = rules.RECONCILE_TOLERANCE) -> DataFrame:
    """Kept rows whose scenario-0 balance differs from the reported figure by more than ``tolerance``.

    A NULL on either side is never a mismatch.  Scenarios 1 to 4 have no
    reported counterpart and are not checked.
    """
    diff = (F.col("reported_qty") - F.col("balance_0")).cast("decimal(31,6)")
    return (
        balances.withColumn("diff", diff)
        .where(F.col("diff").isNotNull() & (F.abs(F.col("diff")) > F.lit(tolerance).cast("decimal(10,6)")))
        .select("seq", "material", "material_type", "reported_qty", "balance_0", "diff", "element", "exception_code")
    )


def mismatch_detail(balances: DataFrame, found: DataFrame) -> DataFrame:
    """Every balance row of each material that has at least one mismatch."""
    return balances.join(found.select("material").distinct(), "material", "left_semi")


def location_types(ledger: DataFrame) -> DataFrame:
    """Distinct (location, material_type) pairs over the whole ledger, with a position by type then location."""
    from pyspark.sql import Window

    pairs = ledger.select("location", "material_type").distinct()
    # The pairs are few (locations x types), so one ordered window over them is cheap.
    w = Window.orderBy(F.col("material_type").asc_nulls_first(), F.col("location").asc_nulls_first())
    return pairs.select(F.row_number().over(w).alias("pos"), "location", "material_type")
