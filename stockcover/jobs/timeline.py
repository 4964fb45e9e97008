"""Timeline jobs: coverage bands for charting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import conform
from stockcover.plans.coverage import coverage
from stockcover.plans.timeline import CHAINED_LAYOUT, bands, compact_lanes, material_spans
from stockcover.sources.tables import load

BANDS_DDL = ("material string, lane int, y_low double, y_high double, layer int, band string, from_date date, "
             "to_date date, days int, clip_from date, clip_to date")


def _coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage(load(spark, tables_dir, "mrp_ledger"))


def coverage_timeline(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Five coverage bands per material with lanes, cut to the plotting window."""
    return conform(bands(_coverage(spark, tables_dir), as_of), BANDS_DDL)


def chained_coverage_bands(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Coverage bands in the chained layout: each band starts where the next stricter one ends."""
    out = bands(_coverage(spark, tables_dir), as_of, layout=CHAINED_LAYOUT)
    return conform(out, "material string, lane int, layer int, band string, from_date date, to_date date, days int, "
                        "clip_from date, clip_to date")


def coverage_lane_range(spark: SparkSession, tables_dir: str, first_lane: int = 0, last_lane: int = 10805,
                        as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """The bands of one range of lanes, for paging a very large chart."""
    out = bands(_coverage(spark, tables_dir), as_of).where(F.col("lane").between(first_lane, last_lane))
    return conform(out, "material string, lane int, layer int, band string, clip_from date, clip_to date")


def compact_timeline_lanes(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Coverage spans packed first-fit onto as few chart rows as the pass allows."""
    spans = material_spans(bands(_coverage(spark, tables_dir), as_of))
    return conform(compact_lanes(spans), "material string, span_from date, span_to date, chart_row int")
