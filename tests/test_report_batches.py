from decimal import Decimal

import pyarrow.compute as pc

from stockcover.streaming.report_ingest import LINES_SCHEMA, ReportIngest


def _line(material, qty, reported):
    """A report line with figures made up for the test."""
    return f"|2026-01-31|{material}|1100|   |  |          |{qty}|{reported}|M2 |3002|WB|Plant stock|ZPAK|X|"


def test_each_line_of_a_batch_is_parsed_once_and_balances_run_on(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(pc.count(batch.column(0), mode="all").as_py())
            yield batch

    ingest = ReportIngest(spark, str(tmp_path))
    files = [[_line("A", "5.000 ", "5.000 "), _line("B", "2.000-", "2.000-"), "Material list", _line("A", "1.000-", "4.000 ")],
             [_line("A", "3.000 ", "7.000 ")],
             [_line("B", "1.000 ", "9.000 "), _line("A", "1.000 ", "8.000 ")]]
    for i, lines in enumerate(files):
        df = spark.createDataFrame([(f"{i}.txt", n, line) for n, line in enumerate(lines)], LINES_SCHEMA)
        ingest.process_batch(df.mapInArrow(counted, LINES_SCHEMA), i)
    assert read.value == sum(map(len, files))
    assert sorted((r.material, r.seq, r.qty) for r in ingest.ledger().collect()) == [
        ("A", 1, 5), ("A", 2, -1), ("A", 3, 3), ("A", 4, 1), ("B", 1, -2), ("B", 2, 1)]
    assert [(r.material, r.seq, r.balance_0) for r in ingest.alerts().collect()] == [("B", 2, Decimal(-1))]
