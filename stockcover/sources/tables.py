"""Reading the planning tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. ``mrp_ledger``; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
