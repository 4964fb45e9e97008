"""A small hand-checked planning report: every quirk of the report format and the balance rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockcover.functions.quantity import signed_quantity
from stockcover.plans import audit
from stockcover.plans.balances import project_balances
from stockcover.plans.coverage import coverage
from stockcover.plans.report_ledger import build_ledger
from stockcover.plans.timeline import bands
from stockcover.plans.ledger import LEDGER_COLUMNS

# Made-up report for the test: page titles, rules, headers, a truncated line and five materials.
SPOOL = """Planning list, page 1
----------------------------------------
|Date      |Material|x|Descr|Ex|Resched   |Qty       |Avail     |Un|SLoc|El|Text|MTyp|x|
|2025-08-29|Material|x|Descr|Ex|Resched   |Qty       |Avail     |Un|SLoc|El|Text|MTyp|x|
|2025-08-29
|2025-09-01|M1      |x|     |  |0000-00-00|1,000.000 |1,000.000 |KG|3002|WB|t   |ZRAW|x|
|2025-09-01|M1      |x|     |  |0000-00-00|  200.000-|  800.000 |KG|    |SH|t   |ZRAW|x|
|2025-09-05|M1      |x|ord1 |  |          |  400.000-|  400.000 |KG||AR|t   |ZRAW|x|
|2025-09-08|M1      |x|po1  |10|2025-09-03|  500.000 |  900.000 |KG|3002|BE|t   |ZRAW|x|
|2025-09-10|M1      |x|     |  |1999-12-31|  700.000-|  200.000 |KG|    |SB|t   |ZRAW|x|
|2025-09-12|M1      |x|req1 |15|2025-09-14|  600.000 |  800.000 |KG|3002|BA|t   |ZRAW|x|
Planning list, page 2
|2025-09-15|M1      |x|     |  |          |  500.000-|  300.000 |KG|    |SB|t   |ZRAW|x|
|2025-09-20|M1      |x|ord2 |  |          |  400.000-|  100.000-|KG|    |AR|t   |ZRAW|x|
|2025-09-25|M1      |x|ord3 |  |          |  100.000-|  200.000-|KG|    |AR|t   |ZRAW|x|
|2025-09-30|M1      |x|ord4 |  |          |  150.000-|  350.000-|KG|    |AR|t   |ZRAW|x|
|2025-09-01|M2      |x|     |  |          |       10-|       10-|EA|    |SH|t   |ZPAK|x|
|2025-09-01|M2      |x|     |  |          |       50 |       40 |EA|3002|WB|t   |ZPAK|x|
|2025-09-02|M2      |x|     |20|          |       30 |       70 |EA|DEST|QM|t   |ZPAK|x|
|2025-09-03|M2      |x|     |20|          |        5 |       75 |EA|    |ZZ|t   |ZPAK|x|
|2025-12-31|M2      |x|     |  |          |       20-|       55 |EA|    |AR|t   |ZPAK|x|
|2025-09-01|M3      |x|     |  |          |        7 |        7 |KG|DIFF|LB|t   |ZRAW|x|
|2026-06-30|M4      |x|     |10|          |        9-|        9-|EA|1002|VC|t   |FERT|x|
|2025-10-10|M5      |x|     |  |          |          |          |EA|    |WB|t   |ZPAK|x|
|2025-10-05|M5      |x|po2  |20|          |        12|        12|EA|    |BE|t   |ZPAK|x|"""

BALANCES = """M1,1,1000,1000,1000,1000,1000
M1,2,800,1000,1000,1000,1000
M1,3,400,600,600,600,600
M1,4,900,1100,1100,600,600
M1,5,200,400,400,-100,600
M1,6,800,1000,400,-100,600
M1,7,300,500,-100,-600,600
M1,8,-100,100,-500,-1000,200
M1,9,-200,0,-600,-1100,100
M1,10,-350,-150,-750,-1250,-50
M2,1,-10,NULL,NULL,NULL,NULL
M2,2,40,50,50,50,50
M2,5,20,30,30,30,30
M5,1,0,0,0,0,0
M5,2,0,0,0,0,0"""

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def ledger(spark):
    lines = [("spool_a.txt", i + 1, line) for i, line in enumerate(SPOOL.split("\n"))]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    return build_ledger(df).select(*LEDGER_COLUMNS).cache()


def _val(s):
    return None if s == "NULL" else Decimal(s)


def test_ledger_rows(ledger):
    assert ledger.count() == 19
    m5 = {r.seq: r for r in ledger.where("material = 'M5'").collect()}
    assert m5[1].qty == 0 and m5[2].qty is None
    m1 = {r.seq: r for r in ledger.where("material = 'M1'").collect()}
    assert m1[1].reschedule_date is None and m1[4].reschedule_date == D("2025-09-03")
    assert m1[3].location == "" and m1[3].description == "ord1"


def test_balances(ledger):
    got = {(r.material, r.seq): tuple(r[f"balance_{k}"] for k in range(5))
           for r in project_balances(ledger, order="seq").collect()}
    expected = {}
    for line in BALANCES.split("\n"):
        m, seq, *vals = line.split(",")
        expected[(m, int(seq))] = tuple(_val(v) for v in vals)
    assert got == expected


def test_coverage(ledger):
    rows = {r.material: r for r in coverage(ledger, order="seq").collect()}
    assert sorted(rows) == ["M1", "M2", "M3", "M5"]
    m1 = rows["M1"]
    assert (m1.locations, m1.elements, m1.exception_codes) == (",3002", "AR,BA,BE,SB,SH,WB", "10,15")
    assert (m1.pull_in_date, m1.push_out_date, m1.cancel_date) == (D("2025-09-08"), D("2025-09-12"), None)
    assert [m1[c] for c in ("safety_stock", "purchase_req", "incoming_po", "forecast_demand", "scheduled_production")] == [
        D("2025-09-20"), D("2025-09-25"), D("2025-09-15"), D("2025-09-10"), D("2025-09-30")]
    m2 = rows["M2"]
    assert (m2.locations, m2.elements, m2.exception_codes) == (",3002,DEST", "AR,QM,SH,WB,ZZ", "20,20")
    assert m2.cancel_date is None and m2.safety_stock == D("2025-09-01") and m2.purchase_req == D("2025-12-31")
    m3 = rows["M3"]
    assert m3.exception_codes is None and m3.safety_stock == D("2025-12-31")
    m5 = rows["M5"]
    assert m5.locations == "" and m5.cancel_date == D("2025-10-05") and m5.scheduled_production == D("2025-10-05")


def test_mismatches_and_drill_down(ledger):
    bal = project_balances(ledger, order="seq")
    found = audit.mismatches(bal).collect()
    assert [(r.material, r.seq, r.reported_qty, r.balance_0, r.diff) for r in found] == [
        ("M2", 5, Decimal(55), Decimal(20), Decimal(35))]
    detail = sorted((r.material, r.seq) for r in audit.mismatch_detail(bal, audit.mismatches(bal)).collect())
    assert detail == [("M2", 1), ("M2", 2), ("M2", 5)]
    pairs = sorted((r.material_type, r.location) for r in audit.location_types(ledger).collect())
    assert pairs == [("FERT", "1002"), ("ZPAK", ""), ("ZPAK", "3002"), ("ZPAK", "DEST"), ("ZRAW", ""),
                     ("ZRAW", "3002"), ("ZRAW", "DIFF")]


def test_bands_of_m1(ledger):
    cov = coverage(ledger, order="seq")
    got = [(r.layer, r.band, r.from_date, r.to_date, r.days)
           for r in bands(cov, "2025-08-29").where("material = 'M1'").orderBy("layer").collect()]
    assert got == [
        (1, "scheduled_production", D("2025-08-29"), D("2025-09-30"), 32),
        (2, "forecast_demand", D("2025-08-29"), D("2025-09-10"), 12),
        (3, "incoming_po", D("2025-09-10"), D("2025-09-15"), 5),
        (4, "purchase_req", D("2025-09-10"), D("2025-09-25"), 15),
        (5, "safety_stock", D("2025-09-25"), D("2025-09-20"), -5),
    ]
    lanes = {r.material: r.lane for r in bands(cov, "2025-08-29").select("material", "lane").distinct().collect()}
    assert lanes == {"M1": 0, "M2": 1, "M3": 2, "M5": 3}
    clipped = {r.layer: (r.clip_from, r.clip_to)
               for r in bands(cov, "2025-10-15").where("material = 'M1'").collect()}
    assert 3 not in clipped
    assert clipped[2][0] == D("2025-09-17") and clipped[4][0] == D("2025-09-17")
    assert clipped[1] == (D("2025-09-30"), D("2025-10-15")) and clipped[5] == (D("2025-09-20"), D("2025-09-25"))


@pytest.mark.parametrize("raw,expected", [
    ("1,234.500 ", Decimal("1234.5")), ("1,234.500-", Decimal("-1234.5")), ("12", None), ("", None), (None, None),
    ("   ", Decimal(0)), ("-5 ", Decimal(5)), ("5- ", Decimal(5)), ("12kg ", Decimal(12)), ("abc ", Decimal(0)),
    ("1.234,5 ", Decimal("1.2345")), ("+7 ", Decimal(7)), ("1e3 ", Decimal(1000)), (".5-", Decimal("-0.5")),
])
def test_signed_quantity_cases(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "f string")
    assert df.select(signed_quantity(F.col("f")).alias("q")).first().q == expected
