"""Keeping the coverage table current while ledger rows stream in, in any order.

Rows of a material can arrive after rows that follow them in report order, so a
material's balances must be recomputed from all its rows received so far.  Each
micro-batch therefore recomputes the materials it touches; every other material
keeps its stored row.  What does not depend on report order - locations,
elements and exception dates - is carried on from the new rows alone, and rows
are kept with only what later batches need of them.  The horizon - one date for all materials - is
kept as its own running maximum and applied when the table is read, so a later
horizon does not force a rewrite of untouched materials.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockcover import rules
from stockcover.functions.schema import conform, ddl_names
from stockcover.plans.balances import STOCK_DDL, with_shortages, with_stock_parts
from stockcover.plans.coverage import COVERAGE_DDL, earliest_date_where, earliest_short, joined, ordered_list
from stockcover.plans.scope import in_scope_type, with_counted
from stockcover.streaming.batches import batch_path, latest_before, read_batches, write_batch

LEDGER_ROW_DDL = (
    "row_ord bigint, material string, mrp_date date, description string, exception_code string, "
    "reschedule_date date, qty decimal(20,6), reported_qty decimal(20,6), base_unit string, location string, "
    "element string, element_text string, material_type string"
)
# What coverage needs of a row; the rest of it is not kept.
RECEIVED_DDL = (
    "row_ord bigint, material string, mrp_date date, exception_code string, location string, element string, "
    f"material_type string, {STOCK_DDL}"
)
PROFILE_DDL = (
    "material string, material_type string, locations array<string>, elements array<string>, "
    "pull_in_date date, push_out_date date, cancel_date date"
)
STATE_DDL = f"{PROFILE_DDL}, exception_codes string, " + ", ".join(f"run_out_{k} date" for k in rules.SCENARIOS)
HORIZON_DDL = "horizon date"


def profile(rows: DataFrame) -> DataFrame:
    """Per material: what holds in whatever order its rows come."""
    def earliest(code: str) -> Column:
        return earliest_date_where(F.col("counted") & (F.col("exception_code") == code))

    return with_counted(rows).groupBy("material").agg(
        F.min("material_type").alias("material_type"),
        F.collect_set("location").alias("locations"), F.collect_set("element").alias("elements"),
        earliest(rules.PULL_IN_CODE).alias("pull_in_date"), earliest(rules.PUSH_OUT_CODE).alias("push_out_date"),
        earliest(rules.CANCEL_CODE).alias("cancel_date"))


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per material from those of different rows of it."""
    sets = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("locations", "elements")]
    least = [F.min(c).alias(c) for c in ("material_type", "pull_in_date", "push_out_date", "cancel_date")]
    return profiles.groupBy("material").agg(*sets, *least)


def run_out_dates(rows: DataFrame) -> DataFrame:
    """Per material with a kept row: each scenario's run-out date."""
    kept = rows.where("scenarios <> 0").select("material", "row_ord", "mrp_date", "scenarios", "high", "low")
    return with_shortages(kept, rules.RUN_OUT_THRESHOLD).groupBy("material").agg(*earliest_short())


def exception_lists(rows: DataFrame) -> DataFrame:
    """Per material with any: its exception codes in report order."""
    return rows.where("exception_code IS NOT NULL").groupBy("material") \
        .agg(ordered_list("exception_code", "row_ord").alias("exception_codes"))


@dataclass
class CoverageUpdates:
    """Incremental coverage under ``root``: received rows, per-material coverage and the horizon."""

    spark: SparkSession
    root: str

    @property
    def rows_root(self) -> str:
        return f"{self.root}/rows"

    @property
    def coverage_root(self) -> str:
        return f"{self.root}/coverage"

    @property
    def horizon_root(self) -> str:
        return f"{self.root}/horizon"

    def _previous(self, root: str, ddl: str, batch_id: int) -> DataFrame:
        path = latest_before(self.spark, root, batch_id)
        if path is None:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(conform(with_stock_parts(batch.where(in_scope_type())), RECEIVED_DDL), self.rows_root, batch_id)
        rows = self.spark.read.schema(RECEIVED_DDL).parquet(batch_path(self.rows_root, batch_id))
        previous = self._previous(self.coverage_root, STATE_DDL, batch_id)
        touched = rows.where("material IS NOT NULL").select("material").distinct()
        received = read_batches(self.spark, self.rows_root, RECEIVED_DDL).where(F.col("batch_id") <= batch_id)
        # Looking up each row's material pays only if that leaves out many rows.
        if 2 * touched.count() < previous.count():
            received = received.join(touched, "material", "left_semi")
        profiles = previous.join(touched, "material", "left_semi").select(*ddl_names(PROFILE_DDL)) \
            .unionByName(profile(rows.where("material IS NOT NULL")))
        recomputed = merged_profiles(profiles) \
            .join(run_out_dates(received), "material", "left") \
            .join(exception_lists(received), "material", "left")
        merged = previous.join(touched, "material", "left_anti").unionByName(conform(recomputed, STATE_DDL))
        write_batch(conform(merged, STATE_DDL), self.coverage_root, batch_id)
        new_max = with_counted(rows).where("counted").agg(F.max("mrp_date").alias("horizon"))
        old = self._previous(self.horizon_root, HORIZON_DDL, batch_id)
        horizon = old.unionByName(new_max).agg(F.max("horizon").alias("horizon"))
        write_batch(horizon, self.horizon_root, batch_id)

    def start(self, source_dir: str, checkpoint: str, files_per_batch: int = 1,
              available_now: bool = True) -> StreamingQuery:
        stream = (self.spark.readStream.schema(LEDGER_ROW_DDL)
                  .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def coverage(self) -> DataFrame:
        """The current coverage table: latest per-material rows with the current horizon filled in."""
        latest = latest_before(self.spark, self.coverage_root, 1 << 62)
        if latest is None:
            return self.spark.createDataFrame([], COVERAGE_DDL)
        state = self.spark.read.schema(STATE_DDL).parquet(latest)
        horizon = self.spark.read.schema(HORIZON_DDL).parquet(latest_before(self.spark, self.horizon_root, 1 << 62))
        h = horizon.agg(F.max("horizon")).scalar()
        fills = [F.coalesce(F.col(f"run_out_{k}"), h).alias(n) for k, n in enumerate(rules.RUN_OUT_COLUMNS)]
        lists = {c: joined(F.col(c)) for c in ("locations", "elements")}
        return conform(state.withColumns(lists).select("*", *fills), COVERAGE_DDL)
