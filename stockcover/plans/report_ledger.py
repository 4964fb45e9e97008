"""From report data lines to the typed, sequenced ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.quantity import signed_quantity
from stockcover.functions.text import blank_to_null, iso_date, reschedule_date
from stockcover.operators.scan import bucket_of, running_totals
from stockcover.plans.ledger import DEFAULT_CHUNK_WIDTH
from stockcover.sources.report import data_rows, report_fields


def clean_text(rows: DataFrame, min_year: int = rules.MIN_RESCHEDULE_YEAR) -> DataFrame:
    """Named, trimmed text and date fields; blank description and code become NULL.

    Blank location, unit, element and type stay ``''``: the location rules
    treat a blank location as a real one.
    """
    t = F.trim
    return rows.select(
        "file_name", "line_no",
        iso_date(t(F.col("f2"))).alias("mrp_date"),
        t(F.col("f3")).alias("material"),
        blank_to_null(F.col("f5")).alias("description"),
        blank_to_null(F.col("f6")).alias("exception_code"),
        reschedule_date(F.col("f7"), min_year).alias("reschedule_date"),
        t(F.col("f10")).alias("base_unit"),
        t(F.col("f11")).alias("location"),
        t(F.col("f12")).alias("element"),
        t(F.col("f13")).alias("element_text"),
        t(F.col("f14")).alias("material_type"),
    )


def parse_quantities(rows: DataFrame) -> DataFrame:
    return rows.select("file_name", "line_no",
                       signed_quantity(F.col("f8")).alias("qty"),
                       signed_quantity(F.col("f9")).alias("reported_qty"))


def parsed_rows(lines: DataFrame, min_year: int = rules.MIN_RESCHEDULE_YEAR) -> DataFrame:
    """Every data line as a typed ledger row, still keyed by file and line number."""
    rows = data_rows(report_fields(lines))
    t = F.trim
    return rows.select(
        "file_name", "line_no", "line",
        t(F.col("f3")).alias("material"),
        iso_date(t(F.col("f2"))).alias("mrp_date"),
        blank_to_null(F.col("f5")).alias("description"),
        blank_to_null(F.col("f6")).alias("exception_code"),
        reschedule_date(F.col("f7"), min_year).alias("reschedule_date"),
        signed_quantity(F.col("f8")).alias("qty"),
        signed_quantity(F.col("f9")).alias("reported_qty"),
        t(F.col("f10")).alias("base_unit"),
        t(F.col("f11")).alias("location"),
        t(F.col("f12")).alias("element"),
        t(F.col("f13")).alias("element_text"),
        t(F.col("f14")).alias("material_type"),
    )


def build_ledger(lines: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH,
                 min_year: int = rules.MIN_RESCHEDULE_YEAR) -> DataFrame:
    """Report lines to ledger rows with ``seq``: position among the material's data lines.

    Report order is file name, then line number, so a material that continues
    into the next file keeps counting.  The file and line columns stay on the
    result for tracing; select the ledger columns to drop them.
    """
    rows = parsed_rows(lines, min_year)
    chunk = F.struct(F.col("file_name"), bucket_of(F.col("line_no"), chunk_width))
    return running_totals(rows, ["material"], ["file_name", "line_no"], chunk, position="seq")
