import pytest

from comparing import data_dir, rows_of
from stockcover.jobs import ledger
from stockcover.plans.ledger import LEDGER_COLUMNS
from stockcover.plans.report_ledger import build_ledger
from stockcover.sources.tables import load

QUERIES = [
    "sequence_ledger", "ledger_file_order", "refresh_ledger_table", "snapshot_material_context",
    "material_type_locations", "reconcile_balances", "coverage_export_roundtrip",
    "partitioned_coverage_export", "replace_materials_from_report",
]


def test_ordered_outputs_are_sorted(spark):
    rows = ledger.ledger_file_order(spark, data_dir("sf0.01")).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [r.row_ord for r in rows] == sorted(r.row_ord for r in rows)


def test_refresh_twice_gives_same_table(spark):
    first = sorted(ledger.refresh_ledger_table(spark, data_dir("sf0.001"), table="t_refresh").collect())
    second = sorted(ledger.refresh_ledger_table(spark, data_dir("sf0.001"), table="t_refresh").collect())
    assert first == second
    other = ledger.refresh_ledger_table(spark, data_dir("odd"), table="t_refresh2")
    assert other.count() == 29085


def test_snapshot_is_taken_once(spark):
    first = ledger.snapshot_material_context(spark, data_dir("sf0.001"), table="t_context")
    assert first.count() == 30
    again = ledger.snapshot_material_context(spark, data_dir("sf0.01"), table="t_context")
    assert again.count() == 30


def test_reports_are_merged_one_after_the_other(spark):
    lines = load(spark, data_dir("sf0.01"), "mrp_lines")
    first, second = [r.material for r in build_ledger(lines).select("material").distinct().orderBy("material").limit(2).collect()]
    reports = {m: lines.where(f"trim(get(split(line, '[|]'), 2)) = '{m}'") for m in (first, second)}
    ledger.refresh_ledger_table(spark, data_dir("sf0.01"), table="t_upsert")
    others = f"material not in ('{first}', '{second}')"
    before = rows_of(ledger.stored_ledger(spark, "t_upsert").where(others))
    for report in reports.values():
        ledger.upsert_report(spark, report, table="t_upsert")
    merged = ledger.stored_ledger(spark, "t_upsert")
    assert rows_of(merged.where(others)) == before
    for material, report in reports.items():
        assert rows_of(merged.where(f"material = '{material}'")) == rows_of(build_ledger(report).select(*LEDGER_COLUMNS))
    held = rows_of(merged)
    assert rows_of(ledger.upsert_report(spark, reports[second], table="t_upsert")) == held
