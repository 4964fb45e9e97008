"""Projected stock: running balances per material under the five scenarios.

``balance_k`` of a kept row is the sum of ``qty`` over the material's kept rows
up to this one (in report order) whose element counts in scenario ``k``.  Rows
of other scenarios carry the last value; a balance is NULL until its scenario
first meets a non-NULL quantity.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.operators.scan import bucket_of, running_totals
from stockcover.plans.ledger import DEFAULT_CHUNK_WIDTH
from stockcover.plans.scope import in_scenario, scenario_quantity, with_counted

BALANCE_COLUMNS = [f"balance_{k}" for k in rules.SCENARIOS]


def with_balances(ledger: DataFrame, order: str = "row_ord", chunk: Column | None = None,
                  chunk_width: int = DEFAULT_CHUNK_WIDTH, position: str | None = None,
                  group: tuple[str, ...] = ("material",)) -> DataFrame:
    """Every ledger row with ``counted`` and the five running balances of its ``group``.

    The balances are computed over all rows given but only kept rows add to
    them, so they equal running sums over the kept rows alone.  With
    ``position`` the rows are also numbered per material in the same pass.
    """
    if chunk is None:
        chunk = bucket_of(F.col(order), chunk_width)
    flagged = with_counted(ledger)
    sums = {f"balance_{k}": scenario_quantity(k) for k in rules.SCENARIOS}
    return running_totals(flagged, group, [order], chunk, sums=sums, position=position)


# A quantity is kept as ``high * PART + low`` millionths with 0 <= low < PART.  Whole numbers add up much faster than
# decimals of this size, and both parts of a sum stay exact over 900 million of the largest quantities.
PART = 10 ** 10
STOCK_DDL = "scenarios int, high bigint, low bigint"


def with_stock_parts(ledger: DataFrame) -> DataFrame:
    """Every ledger row with the scenarios it counts in, as bits (none: 0), and its quantity in two parts."""
    bits = [F.when(F.col("counted") & in_scenario(k), 1 << k).otherwise(0) for k in rules.SCENARIOS]
    high = F.floor(F.col("qty") / F.lit(PART // 10 ** 6)).cast("bigint")
    low = ((F.col("qty") - F.col("high") * F.lit(PART // 10 ** 6)) * F.lit(10 ** 6)).cast("bigint")
    return with_counted(ledger).withColumns({"scenarios": sum(bits[1:], bits[0]), "high": high}).withColumn("low", low)


def with_shortages(rows: DataFrame, threshold: str, order: str = "row_ord", chunk_width: int = DEFAULT_CHUNK_WIDTH,
                   group: tuple[str, ...] = ("material",)) -> DataFrame:
    """Rows of :func:`with_stock_parts` with ``short_k``: a kept row whose balance in scenario k is below ``threshold``."""
    sums = {f"{part}_{k}": F.when(F.col("scenarios").bitwiseAND(1 << k) != 0, F.col(part))
            for k in rules.SCENARIOS for part in ("high", "low")}
    summed = running_totals(rows, group, [order], bucket_of(F.col(order), chunk_width), sums=sums)
    limit_high, limit_low = divmod(int(Decimal(threshold) * 10 ** 6), PART)
    short = {}
    for k in rules.SCENARIOS:
        high, low = F.expr(f"high_{k} + low_{k} div {PART}"), F.expr(f"low_{k} % {PART}")
        below = (high < limit_high) | ((high == limit_high) & (low < limit_low))
        short[f"short_{k}"] = (F.col("scenarios") != 0) & below
    return summed.withColumns(short)


PROJECTED_BALANCES_DDL = (
    "material string, seq int, mrp_date date, element string, location string, qty decimal(20,6), "
    "reported_qty decimal(20,6), balance_0 decimal(30,6), balance_1 decimal(30,6), balance_2 decimal(30,6), "
    "balance_3 decimal(30,6), balance_4 decimal(30,6)"
)


def project_balances(ledger: DataFrame, order: str = "row_ord", chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Kept rows with ``seq`` (numbered over all the material's rows) and balances.

    With ``order='seq'`` the ledger is taken as already numbered.
    """
    if order == "seq":
        out = with_balances(ledger, order="seq", chunk_width=chunk_width)
    else:
        out = with_balances(ledger, order=order, chunk_width=chunk_width, position="seq")
    out = out.where("counted")
    return out.select(*ledger.columns if order == "seq" else [*ledger.columns, "seq"], *BALANCE_COLUMNS) \
        .withColumns({c: F.col(c).cast("decimal(30,6)") for c in BALANCE_COLUMNS})
