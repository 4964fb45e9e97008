import datetime as dt
from decimal import Decimal

import pyarrow.compute as pc

from comparing import rows_of
from stockcover import rules
from stockcover.plans.balances import with_balances, with_shortages, with_stock_parts
from stockcover.plans.coverage import coverage
from stockcover.streaming.coverage_updates import LEDGER_ROW_DDL, CoverageUpdates

LARGEST = Decimal("99999999999999.999999")


def _row(row_ord, material, qty, element="WB", location="3002", code=None, kind="ZPAK"):
    """A ledger row with figures made up for the test."""
    date = dt.date(2026, 1, 1) + dt.timedelta(days=row_ord * 7 % 50)
    return (row_ord, material, date, None, code, None, None if qty is None else Decimal(qty), None, "M2", location, element, None, kind)


BATCHES = [
    [_row(5, "A", "-3"), _row(2, "A", "4", location="3001,a", code="15"), _row(9, "B", "1", "BA"), _row(4, "C", None, code="10"),
     _row(30, "D", "2", kind="FERT"), _row(31, "E", "7", "LB", None), _row(32, "F", "1")],
    [_row(1, "A", "-2", "SH", code="10"), _row(12, "B", "-1"), _row(3, "C", "0.001"), _row(8, "A", "0.000999", "PP", code="20")],
    [_row(7, "B", "5", location="DEST", code="20"), _row(6, "B", "-0.5", code="10")],
]


def test_coverage_follows_every_batch_and_reads_it_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(pc.count(batch.column(0), mode="all").as_py())
            yield batch

    updates = CoverageUpdates(spark, str(tmp_path))
    received = []
    for i, rows in enumerate(BATCHES):
        received += rows
        updates.process_batch(spark.createDataFrame(rows, LEDGER_ROW_DDL).mapInArrow(counted, LEDGER_ROW_DDL), i)
        assert rows_of(updates.coverage()) == rows_of(coverage(spark.createDataFrame(received, LEDGER_ROW_DDL)))
    assert read.value == len(received)


def test_shortages_equal_exact_balances(spark):
    amounts = [None, LARGEST, LARGEST, "0.000001", -LARGEST, -LARGEST, "0.000998", "0.000001", "-0.001", "-10000", "10000.000999", "0.000001"]
    elements = ["WB", "SH", "PP", "BE", "BA"]
    rows = [_row(i * len(elements) + j, m, a, e) for m in "AB" for i, a in enumerate(amounts)
            for j, e in enumerate(elements if m == "A" else elements[:1])]
    ledger = spark.createDataFrame(rows, LEDGER_ROW_DDL)
    wanted = {(r.material, r.row_ord): [None if r[f"balance_{k}"] is None else r[f"balance_{k}"] < Decimal(rules.RUN_OUT_THRESHOLD)
                                        for k in rules.SCENARIOS] for r in with_balances(ledger, chunk_width=7).collect()}
    got = with_shortages(with_stock_parts(ledger), rules.RUN_OUT_THRESHOLD, chunk_width=7).collect()
    assert {(r.material, r.row_ord): [r[f"short_{k}"] for k in rules.SCENARIOS] for r in got} == wanted
    assert {True, False} <= {s for short in wanted.values() for s in short}
