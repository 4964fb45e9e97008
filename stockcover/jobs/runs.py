"""Jobs over several planning runs: what changed since the last one, and the stored coverage history."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.functions.schema import conform
from stockcover.plans import runs
from stockcover.plans.coverage import COVERAGE_DDL, coverage
from stockcover.sources.store import replace_table, table_location
from stockcover.sources.tables import load
from stockcover.sources.versions import NewVersion, publish, published

HISTORY_DDL = f"run_id bigint, run_date date, {COVERAGE_DDL}"


def _chosen(spark: SparkSession, tables_dir: str, before: int | None, after: int | None) -> tuple[int | None, int | None]:
    """The given runs, or the last two."""
    if before is None or after is None:
        return runs.last_runs(load(spark, tables_dir, "planning_runs"))
    return before, after


def coverage_change_between_runs(spark: SparkSession, tables_dir: str, before: int | None = None,
                                 after: int | None = None) -> DataFrame:
    """How each material's run-out dates moved between two planning runs, by default the last two."""
    out = runs.run_out_changes(load(spark, tables_dir, "run_ledger"), *_chosen(spark, tables_dir, before, after))
    return conform(out, "material string, scenario int, planned_before boolean, planned_after boolean, "
                        "run_out_before date, run_out_after date, days_moved int")


def order_changes_between_runs(spark: SparkSession, tables_dir: str, before: int | None = None,
                               after: int | None = None) -> DataFrame:
    """Orders added, dropped, moved or resized between two planning runs, by default the last two."""
    out = runs.order_changes(load(spark, tables_dir, "run_ledger"), *_chosen(spark, tables_dir, before, after))
    return conform(out, "material string, element string, description string, rows_before bigint, rows_after bigint, "
                        "date_before date, date_after date, qty_before decimal(30,6), qty_after decimal(30,6)")


def exception_message_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For how many planning runs on end each order has carried its current exception message."""
    out = runs.message_ages(load(spark, tables_dir, "run_ledger"), load(spark, tables_dir, "planning_runs"))
    return conform(out, "material string, description string, exception_code string, runs int, first_run_id bigint, "
                        "first_run_date date")


def load_run(spark: SparkSession, ledger: DataFrame, run_id: int, run_date, table: str) -> None:
    """Store the coverage of one run's ledger in the history; a run loaded again replaces only its own rows."""
    own = coverage(runs.of_run(ledger, run_id)).select(F.lit(run_date).cast("date").alias("run_date"), "*")
    replace_table(spark, own, f"{table}/run_id={run_id}")


def coverage_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load every planning run's coverage into the stored history, one run at a time, and return the history.

    By default each source folder has a history of its own.
    """
    table = table or "coverage_history/" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    ledger = load(spark, tables_dir, "run_ledger")
    for run in load(spark, tables_dir, "planning_runs").orderBy("run_date", "run_id").collect():
        load_run(spark, ledger, run.run_id, run.run_date, table)
    stored = spark.read.schema(f"run_date date, {COVERAGE_DDL}, run_id bigint").parquet(table_location(spark, table))
    return conform(stored, HISTORY_DDL)


def _ledger_and_coverage(ledger: DataFrame, run_id: int) -> dict[str, DataFrame]:
    own = runs.of_run(ledger, run_id)
    return {name: df.withColumn("run_id", F.lit(run_id).cast("long")) for name, df in (("ledger", own), ("coverage", coverage(own)))}


def publish_planning_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each planning run's ledger and coverage together, and show that a stop midway leaves the last pair readable.

    The last run is first stopped between its two tables (stage ``stopped``) and
    then published whole (``finished``).  Both stages hold what a reader finds:
    the run, each material's ledger rows and its run-out dates.
    """
    name = f"published_runs/{uuid.uuid4().hex}"
    ledger = load(spark, tables_dir, "run_ledger")
    ddl = ("stage string, run_id bigint, material string, ledger_rows bigint, safety_stock date, purchase_req date, "
           "incoming_po date, forecast_demand date, scheduled_production date")
    found = spark.createDataFrame([], ddl)

    def read(stage: str) -> DataFrame:
        pair = published(spark, name, "ledger", "coverage")
        if pair is None:
            return found
        counts = pair[0].groupBy("run_id", "material").agg(F.count("*").alias("ledger_rows"))
        return found.union(conform(pair[1].join(counts, ["run_id", "material"]).withColumn("stage", F.lit(stage)), ddl))

    ids = [r.run_id for r in load(spark, tables_dir, "planning_runs").orderBy("run_date", "run_id").collect()]
    for run_id in ids[:-1]:
        publish(spark, name, _ledger_and_coverage(ledger, run_id))
    for run_id in ids[-1:]:
        tables = _ledger_and_coverage(ledger, run_id)
        NewVersion(spark, name).write("ledger", tables["ledger"])
        found = read("stopped")
        publish(spark, name, tables)
        found = read("finished")
    return found
