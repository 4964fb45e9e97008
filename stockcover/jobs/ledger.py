"""Jobs on the stored ledger: numbering, report order, storing and merging ledgers, exports."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover.functions.schema import conform, ddl_names
from stockcover.operators.positions import positions
from stockcover.plans import audit
from stockcover.plans.balances import project_balances
from stockcover.plans.coverage import COVERAGE_DDL, coverage
from stockcover.plans.ledger import LEDGER_COLUMNS, LEDGER_DDL, sequence
from stockcover.plans.report_ledger import build_ledger
from stockcover.session import materialize
from stockcover.sources.export import read_tsv, write_tsv
from stockcover.sources.report import read_report_text
from stockcover.sources.store import replace_table, snapshot_once, table_location
from stockcover.sources.tables import load
from stockcover.sources.versions import publish, published


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "mrp_ledger")


def sequence_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger row's position among its material's rows in report order."""
    return conform(sequence(_ledger(spark, tables_dir).select("row_ord", "material")),
                   "row_ord bigint, material string, seq int")


def ledger_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger in report order with an explicit 1-based position, sorted by it."""
    rows = _ledger(spark, tables_dir).select("row_ord", "material", "mrp_date", "element", "qty")
    out = positions(rows, "row_ord", name="pos")
    return conform(out, "pos bigint, row_ord bigint, material string, mrp_date date, element string, qty decimal(20,6)") \
        .orderBy("pos")


def stored_ledger(spark: SparkSession, table: str = "ledger") -> DataFrame:
    """The ledger as last stored whole; a job lost while storing the next one changes nothing here."""
    return published(spark, table, "ledger")[0]


def _store_ledger(spark: SparkSession, ledger: DataFrame, table: str) -> DataFrame:
    publish(spark, table, {"ledger": conform(ledger, LEDGER_DDL)})
    return stored_ledger(spark, table)


def refresh_ledger_table(spark: SparkSession, tables_dir: str, table: str = "ledger") -> DataFrame:
    """Store the ledger, numbered per material, replacing whatever the table held before."""
    return _store_ledger(spark, sequence(_ledger(spark, tables_dir)), table)


MASTER_DDL = (
    "material string, description string, material_type string, base_unit string, category string, "
    "planner string, lead_time_days int, storage_locations array<string>, created_at timestamp"
)


def snapshot_material_context(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Copy the material master into the context table once; an existing copy is left untouched.

    By default each source folder gets its own context table, so snapshots of
    different sources never shadow each other.
    """
    if table is None:
        table = "material_context/" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    master = conform(load(spark, tables_dir, "material_master"), MASTER_DDL)
    return conform(snapshot_once(spark, master, table), MASTER_DDL)


def merge_report(stored: DataFrame, report_ledger: DataFrame) -> DataFrame:
    """Materials in the new report replace all their stored rows; other stored materials keep theirs, ``seq`` included."""
    new_rows = report_ledger.select(*LEDGER_COLUMNS)
    kept = stored.join(new_rows.select("material").distinct(), "material", "left_anti")
    return kept.select(*LEDGER_COLUMNS).unionByName(new_rows)


def upsert_report(spark: SparkSession, lines: DataFrame, table: str = "ledger") -> DataFrame:
    """Merge a report's lines into the stored ledger ``table`` and write the result back to it.

    Reports can follow each other: each replaces only its own materials.  The
    same report again leaves the table as it is.
    """
    merged = merge_report(stored_ledger(spark, table), build_ledger(lines))
    return _store_ledger(spark, merged, table)


def replace_materials_from_report(spark: SparkSession, tables_dir: str, table: str = "merged_ledger") -> DataFrame:
    """Store the folder's ledger and upsert the folder's report into it."""
    refresh_ledger_table(spark, tables_dir, table)
    return upsert_report(spark, load(spark, tables_dir, "mrp_lines"), table)


def ledger_from_files(spark: SparkSession, folder: str, table: str = "file_ledger") -> DataFrame:
    """Build and store the ledger of a folder of report text files; each row keeps its file and line number."""
    rows = build_ledger(read_report_text(spark, folder))
    return replace_table(spark, conform(rows, f"file_name string, line_no int, {LEDGER_DDL}"), table)


def material_type_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct storage-location and material-type pairs, ranked by type then location."""
    return conform(audit.location_types(_ledger(spark, tables_dir)),
                   "pos int, location string, material_type string").orderBy("pos")


def reconcile_balances(spark: SparkSession, tables_dir: str, detail_table: str = "mismatch_detail") -> DataFrame:
    """Kept rows whose scenario-0 balance disagrees with the reported figure.

    The drill-down - every balance row of each disagreeing material - is stored
    as ``detail_table``.
    """
    balances = materialize(project_balances(_ledger(spark, tables_dir)))
    found = audit.mismatches(balances)
    replace_table(spark, audit.mismatch_detail(balances, found), detail_table)
    return conform(found, audit.MISMATCH_DDL)


def coverage_export_roundtrip(spark: SparkSession, tables_dir: str, export: str = "coverage_export") -> DataFrame:
    """Write coverage as tab-separated text with a header, then read it back typed."""
    cov = conform(coverage(_ledger(spark, tables_dir)), COVERAGE_DDL)
    path = table_location(spark, export)
    write_tsv(cov, path)
    return read_tsv(spark, path, COVERAGE_DDL)


def partitioned_coverage_export(spark: SparkSession, tables_dir: str, export: str = "coverage_by_category") -> DataFrame:
    """One tab-separated export folder per business category; returns all folders read back."""
    cov = conform(coverage(_ledger(spark, tables_dir)), COVERAGE_DDL)
    master = load(spark, tables_dir, "material_master").select("material", "category")
    rows = cov.join(master, "material", "left")
    path = table_location(spark, export)
    write_tsv(rows, path, partition_by=["category"], quoted=True)
    back = read_tsv(spark, path, COVERAGE_DDL + ", category string", quoted=True)
    return back.select("category", *ddl_names(COVERAGE_DDL))
