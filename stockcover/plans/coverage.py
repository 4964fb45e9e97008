"""Coverage per material: profile, exception dates and each scenario's run-out date.

One row per material with any row of an in-scope type.  The profile (locations,
elements, exception codes) is taken over all its typed rows; the exception and
run-out dates over its kept rows only.  A run-out is the earliest date of a kept
row whose balance is below the threshold - the earliest date, not the first
short row, since report order is not date order.  A scenario that never runs out
is shown as covered to the horizon, the latest date of all kept rows of all
materials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import ddl_names
from stockcover.plans.balances import with_shortages, with_stock_parts
from stockcover.plans.ledger import DEFAULT_CHUNK_WIDTH
from stockcover.plans.scope import in_scope_type, with_counted

COVERAGE_DDL = (
    "material string, material_type string, locations string, elements string, exception_codes string, "
    "pull_in_date date, push_out_date date, cancel_date date, safety_stock date, purchase_req date, "
    "incoming_po date, forecast_demand date, scheduled_production date"
)
COVERAGE_COLUMNS = ddl_names(COVERAGE_DDL)
DATE_COLUMNS = [c.strip().split(" ")[0] for c in COVERAGE_DDL.split(",") if c.strip().endswith(" date")]


def distinct_list(col: str) -> Column:
    """Distinct non-NULL values sorted ascending (binary order), comma-joined."""
    return joined(F.collect_set(col))


def joined(values: Column) -> Column:
    """The values of a set sorted ascending (binary order), comma-joined; NULL if there are none."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ","))


def ordered_list(col: str, order: str) -> Column:
    """All non-NULL values in ``order``, repeats kept, comma-joined; NULL if none."""
    return F.expr(f"listagg({col}, ',') WITHIN GROUP (ORDER BY {order})")


def earliest_date_where(cond: Column) -> Column:
    return F.min(F.when(cond, F.col("mrp_date")))


def horizon(ledger: DataFrame) -> Column:
    """Latest date over all kept rows, as a scalar subquery (one value for all materials)."""
    return with_counted(ledger).where("counted").agg(F.max("mrp_date")).scalar()


def run_outs(ledger: DataFrame, order: str = "row_ord", chunk_width: int = DEFAULT_CHUNK_WIDTH,
             threshold: str = rules.RUN_OUT_THRESHOLD, with_profile: bool = True) -> DataFrame:
    """Per in-scope material: profile, exception dates and run-out dates without the horizon fill."""
    typed = with_stock_parts(ledger.where(in_scope_type()))
    bal = with_shortages(typed, threshold, order=order, chunk_width=chunk_width)
    kept = F.col("counted")
    aggs = []
    if with_profile:
        aggs += [
            F.min("material_type").alias("material_type"),
            distinct_list("location").alias("locations"),
            distinct_list("element").alias("elements"),
            ordered_list("exception_code", order).alias("exception_codes"),
            earliest_date_where(kept & (F.col("exception_code") == rules.PULL_IN_CODE)).alias("pull_in_date"),
            earliest_date_where(kept & (F.col("exception_code") == rules.PUSH_OUT_CODE)).alias("push_out_date"),
            earliest_date_where(kept & (F.col("exception_code") == rules.CANCEL_CODE)).alias("cancel_date"),
        ]
    return bal.groupBy("material").agg(*aggs, *earliest_short())


def earliest_short() -> list[Column]:
    """Each scenario's run-out: the earliest date of a kept row whose balance is short."""
    return [earliest_date_where(F.col(f"short_{k}")).alias(f"run_out_{k}") for k in rules.SCENARIOS]


def location_coverage(ledger: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH,
                      threshold: str = rules.RUN_OUT_THRESHOLD) -> DataFrame:
    """Run-out dates per material and location with a kept row, each location planned by itself."""
    place = ("material", "location")
    bal = with_shortages(with_stock_parts(ledger).where("counted"), threshold, chunk_width=chunk_width, group=place)
    per_place = bal.groupBy(*place).agg(*earliest_short()).withColumn("_horizon", horizon(ledger))
    return per_place.select(*place, *_filled())


def _filled() -> list[Column]:
    """The run-out columns by name, filled with the horizon."""
    return [F.coalesce(F.col(f"run_out_{k}"), F.col("_horizon")).alias(name) for k, name in enumerate(rules.RUN_OUT_COLUMNS)]


def coverage(ledger: DataFrame, order: str = "row_ord", chunk_width: int = DEFAULT_CHUNK_WIDTH,
             threshold: str = rules.RUN_OUT_THRESHOLD) -> DataFrame:
    """The coverage table, columns in the order the timeline export expects."""
    # The horizon is selected once so that all five fills share one scalar subquery.
    per_material = run_outs(ledger, order=order, chunk_width=chunk_width, threshold=threshold) \
        .withColumn("_horizon", horizon(ledger))
    return per_material.select(
        "material", "material_type", "locations", "elements", "exception_codes",
        "pull_in_date", "push_out_date", "cancel_date", *_filled(),
    )
