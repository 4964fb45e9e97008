"""Core jobs: projected balances and the coverage table from the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcover.functions.schema import conform
from stockcover.plans.balances import PROJECTED_BALANCES_DDL, project_balances
from stockcover.plans.coverage import COVERAGE_DDL, coverage
from stockcover.sources.tables import load


def projected_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept ledger row with its running stock under the five scenarios."""
    ledger = load(spark, tables_dir, "mrp_ledger")
    return conform(project_balances(ledger), PROJECTED_BALANCES_DDL)


def material_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw or packaging material: profile, exception dates, run-out dates."""
    ledger = load(spark, tables_dir, "mrp_ledger")
    return conform(coverage(ledger), COVERAGE_DDL)
