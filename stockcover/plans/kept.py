"""Kept ledger rows with their per-material position, the base of most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockcover.plans.balances import project_balances
from stockcover.plans.ledger import sequence
from stockcover.plans.scope import with_counted


def kept_rows(ledger: DataFrame) -> DataFrame:
    """Kept rows, numbered with ``seq`` over all the material's rows."""
    return with_counted(sequence(ledger)).where("counted").drop("counted")


def kept_balances(ledger: DataFrame) -> DataFrame:
    """Kept rows with ``seq``, all ledger columns and the five balances."""
    return project_balances(ledger)


def counted_rows(ledger: DataFrame) -> DataFrame:
    """Kept rows without numbering (for reports that do not need report order)."""
    return with_counted(ledger).where("counted").drop("counted")
