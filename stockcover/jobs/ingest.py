"""Report ingest jobs: from exported report text lines to the stored ledger and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.functions.schema import conform
from stockcover.plans import audit
from stockcover.plans.balances import project_balances
from stockcover.plans.coverage import COVERAGE_DDL, coverage
from stockcover.plans.ledger import LEDGER_DDL
from stockcover.plans.report_ledger import build_ledger, clean_text, parse_quantities, parsed_rows
from stockcover.sources.export import write_tsv
from stockcover.sources.report import data_rows, field_names, report_fields
from stockcover.sources.store import replace_table, table_location
from stockcover.sources.tables import load


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "mrp_lines")


def read_report_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report line as sixteen untrimmed positional fields."""
    return report_fields(_lines(spark, tables_dir)).select("file_name", "line_no", *field_names())


def report_data_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the report's data lines, untrimmed."""
    return data_rows(report_fields(_lines(spark, tables_dir))).select("file_name", "line_no", "line")


def parse_signed_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and reported figure of every data line as exact signed numbers."""
    return parse_quantities(data_rows(report_fields(_lines(spark, tables_dir))))


def clean_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and date fields of every data line, trimmed and named."""
    return clean_text(data_rows(report_fields(_lines(spark, tables_dir))))


def _ledger_from_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_ledger(_lines(spark, tables_dir))


def report_to_ledger(spark: SparkSession, tables_dir: str, table: str = "report_ledger") -> DataFrame:
    """Parse the report into the ledger and store it, replacing any earlier copy."""
    ledger = conform(_ledger_from_report(spark, tables_dir), LEDGER_DDL)
    return replace_table(spark, ledger, table)


QUARANTINE_DDL = "file_name string, line_no int, line string, reason string"


def ingest_with_quarantine(spark: SparkSession, tables_dir: str, table: str = "quarantined_ledger",
                           quarantine_table: str = "quarantine") -> DataFrame:
    """Store the ledger and, beside it, the data lines that give an unusable row, with the reason.

    Quarantined lines still enter the ledger; the quarantine is a worklist.
    """
    parsed = _ledger_from_report(spark, tables_dir)
    replace_table(spark, conform(parsed, LEDGER_DDL), table)
    reason = (
        F.when(F.col("mrp_date").isNull(), "bad_date")
        .when(F.col("qty").isNull(), "bad_qty")
        .when(F.col("material") == "", "no_material")
    )
    quarantine = parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return replace_table(spark, conform(quarantine, QUARANTINE_DDL), quarantine_table)


def report_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report file: lines, data lines, page furniture, repeated data lines, unusable fields.

    A repeated line is one whose text occurred earlier in report order.  Each
    distinct text has exactly one first occurrence, so the repeats of a file are
    its data lines minus the first occurrences it holds; this needs only
    aggregations, which combine map-side even when one line repeats very often.
    """
    lines = _lines(spark, tables_dir)
    parsed = parsed_rows(lines)
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    data = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("qty").isNull(), 1)).alias("bad_qty"),
        F.count(F.when(F.col("mrp_date").isNull(), 1)).alias("bad_date"),
    )
    firsts = (
        parsed.groupBy("line").agg(F.min(F.struct("file_name", "line_no")).alias("first"))
        .groupBy(F.col("first.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    out = totals.join(data, "file_name", "left").join(firsts, "file_name", "left").fillna(0)
    return conform(
        out.withColumn("other_lines", F.col("lines") - F.col("data_lines"))
        .withColumn("repeated_lines", F.col("data_lines") - F.col("distinct_lines")),
        "file_name string, lines bigint, data_lines bigint, other_lines bigint, repeated_lines bigint, "
        "bad_qty bigint, bad_date bigint",
    )


def duplicate_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose exact text occurs more than once, with their first occurrence."""
    rows = data_rows(report_fields(_lines(spark, tables_dir)))
    out = rows.groupBy("line").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min(F.struct("file_name", "line_no")).alias("first")
    ).where("occurrences > 1")
    return out.select("line", "occurrences", F.col("first.file_name").alias("first_file"),
                      F.col("first.line_no").alias("first_line_no"))


def report_material_continuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materials whose data lines run on from one report file into another."""
    rows = data_rows(report_fields(_lines(spark, tables_dir))).withColumn("material", F.trim("f3"))
    per_file = rows.groupBy("material", "file_name").agg(F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy("material").agg(
        F.count(F.lit(1)).alias("files"), F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"), F.sum("n").alias("lines"),
    ).where("files >= 2")
    return conform(out, "material string, files bigint, first_file string, last_file string, lines bigint")


def cross_source_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which materials the stored ledger and the raw report each cover, with row counts."""
    ledger = load(spark, tables_dir, "mrp_ledger").groupBy("material").agg(F.count(F.lit(1)).alias("ledger_rows"))
    report = parsed_rows(_lines(spark, tables_dir)).groupBy("material").agg(F.count(F.lit(1)).alias("report_rows"))
    both = ledger.join(report, "material", "full_outer")
    source = (F.when(F.col("ledger_rows").isNotNull() & F.col("report_rows").isNotNull(), "both")
              .when(F.col("ledger_rows").isNotNull(), "ledger_only").otherwise("report_only"))
    return both.select("material", source.alias("source"),
                       F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
                       F.coalesce("report_rows", F.lit(0)).alias("report_rows"))


def unplanned_master_materials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master materials planned in neither the ledger nor the report: clean-up candidates."""
    master = load(spark, tables_dir, "material_master")
    planned = load(spark, tables_dir, "mrp_ledger").select("material").union(
        parsed_rows(_lines(spark, tables_dir)).select("material"))
    out = master.join(planned, "material", "left_anti")
    return out.select(
        "material", F.trim("description").alias("description"), "material_type", "category", "planner",
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.size("storage_locations").cast("int").alias("location_count"),
    )


def report_to_coverage(spark: SparkSession, tables_dir: str, run: str = "run") -> DataFrame:
    """Whole run: report lines to the stored ledger, the stored coverage table and its export.

    The ledger, balances, location-type pairs and reconciliation results are
    also registered as temporary views for ad-hoc SQL.
    """
    ledger = replace_table(spark, conform(_ledger_from_report(spark, tables_dir), LEDGER_DDL), f"{run}/ledger")
    cov = replace_table(spark, conform(coverage(ledger, order="seq"), COVERAGE_DDL), f"{run}/coverage")
    write_tsv(cov, table_location(spark, f"{run}/coverage_export"))
    balances = project_balances(ledger, order="seq")
    found = audit.mismatches(balances)
    ledger.createOrReplaceTempView("ledger")
    balances.createOrReplaceTempView("balances")
    audit.location_types(ledger).createOrReplaceTempView("location_types")
    found.createOrReplaceTempView("mismatches")
    audit.mismatch_detail(balances, found).createOrReplaceTempView("mismatch_detail")
    return cov

