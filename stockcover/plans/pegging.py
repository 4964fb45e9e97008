"""Which stock and receipts cover which requirement.

A material's supplies, laid end to end in date order, form a scale of
quantities, and so do its requirements.  Where both scales overlap, the supply
covers the requirement.  The starts of all rows cut the scales into stretches,
and each stretch belongs to the last supply and the last requirement begun
before it: a running "last known value", so no pairs are formed and tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.operators.positions import dealt_by_range
from stockcover.operators.scan import running_totals


def pegged(rows: DataFrame) -> DataFrame:
    """Each share of a requirement with the supply that covers it, first come, first served.

    ``rows`` has ``material, row_ord, mrp_date, qty``; positive quantities are
    supplies, negative ones requirements, and both are taken by date, then by
    ``row_ord``.  What stays uncovered or unused has no partner.  Rows are dealt
    out by ranges, so a material may span many tasks.
    """
    sides = rows.where("qty <> 0").select("material", (F.col("qty") > 0).alias("supplies"), "mrp_date", "row_ord", F.abs("qty").alias("amount"))
    dealt = dealt_by_range(sides, ["material", "supplies", "mrp_date", "row_ord", "amount"])
    ends = running_totals(dealt, ["material", "supplies"], ["_place"], F.col("_range"), sums={"end": F.col("amount")})
    starts = ends.select("material", "supplies", (F.col("end") - F.col("amount")).cast("decimal(30,6)").alias("point"), "row_ord", "mrp_date")
    # Behind its last row a side has nothing more to give or to ask for.
    closing = sides.groupBy("material", "supplies").agg(F.sum("amount").cast("decimal(30,6)").alias("point")).select(
        "material", "supplies", "point", F.lit(None).cast("long").alias("row_ord"), F.lit(None).cast("date").alias("mrp_date"))
    cuts = dealt_by_range(starts.unionByName(closing), ["material", "point", "supplies", "row_ord"])
    begun = F.struct("point", "row_ord", "mrp_date")
    stretches = running_totals(cuts, ["material"], ["_place"], F.col("_range"), maxes_before={
        "since": F.col("point"), "supply": F.when(F.col("supplies"), begun), "requirement": F.when(~F.col("supplies"), begun)})
    return stretches.where("point > since").select(
        "material", F.col("requirement.row_ord").alias("requirement_row_ord"), F.col("supply.row_ord").alias("supply_row_ord"),
        F.col("requirement.mrp_date").alias("requirement_date"), F.col("supply.mrp_date").alias("supply_date"),
        (F.col("point") - F.col("since")).alias("pegged_qty"), F.datediff("supply.mrp_date", "requirement.mrp_date").alias("days_late"))
