"""Chunked operators give the same results whatever the chunk size and however the rows are split."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from comparing import data_dir, rows_of
from stockcover.operators.positions import positions
from stockcover.operators.scan import bucket_of, previous_values, running_totals
from stockcover.plans.balances import project_balances
from stockcover.plans.coverage import coverage
from stockcover.plans.report_ledger import build_ledger
from stockcover.plans.shortage import long_balances, replenishments, shortage_spells
from stockcover.sources.tables import load


def _small_groups(spark):
    # Made-up rows: a hot group "h" spread over many chunks, NULL values, a NULL group key and a one-row group.
    rows = [("h", i, None if i % 7 == 0 else Decimal(i % 5 - 2)) for i in range(1, 200)]
    rows += [("c", 3, Decimal("1.5")), ("c", 10, None), ("c", 11, Decimal("-4")), (None, 1, Decimal(1)), (None, 2, Decimal(2))]
    return spark.createDataFrame(rows, "g string, o long, v decimal(20,6)")


def test_running_totals_equal_plain_window(spark):
    df = _small_groups(spark)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = rows_of(df.select("g", "o", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                                 F.row_number().over(Window.partitionBy("g").orderBy("o")).alias("p")))
    for width in (1, 3, 16, 1 << 20):
        got = running_totals(df, ["g"], ["o"], bucket_of(F.col("o"), width), sums={"s": F.col("v")},
                             maxes={"m": F.col("v")}, position="p")
        assert rows_of(got.select("g", "o", "s", "m", "p")) == expected


def test_running_totals_deal_out_the_rows_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = running_totals(_small_groups(spark), ["g"], ["o"], bucket_of(F.col("o"), 16), sums={"s": F.col("v")}, position="p")
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Three exchanges are of one row per chunk: its total, the running total and its offset.
    assert plan.count("Exchange hashpartitioning") == 4, plan
    # Likewise two sorts are of one row per chunk; the window's sort of the rows also serves the join.
    assert plan.count("Sort [") == 3, plan


def test_maxes_before_equal_window_over_earlier_rows(spark):
    df = _small_groups(spark)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = rows_of(df.select("g", "o", F.max("v").over(w).alias("mb")))
    for width in (1, 3, 1 << 20):
        got = running_totals(df, ["g"], ["o"], bucket_of(F.col("o"), width), maxes_before={"mb": F.col("v")})
        assert rows_of(got.select("g", "o", "mb")) == expected


def test_previous_values_equal_lag(spark):
    df = _small_groups(spark)
    w = Window.partitionBy("g").orderBy("o")
    expected = rows_of(df.select("g", "o", F.lag("v").over(w).alias("prev_v"), (F.row_number().over(w) > 1).alias("has_prev")))
    for width in (1, 4, 1 << 20):
        got = previous_values(df, ["g"], ["o"], bucket_of(F.col("o"), width), ["v"])
        assert rows_of(got.select("g", "o", "prev_v", "has_prev")) == expected


def test_position_plan_does_not_grow_with_the_rows(spark):
    plans = [positions(spark.range(0, n), "id", ranges=ranges)._jdf.queryExecution().optimizedPlan().toString()
             for n, ranges in ((10, 2), (200_000, 64))]
    assert len({plan.count("\n") for plan in plans}) == 1 and "CASE WHEN" not in plans[1]


def test_positions_with_ties_and_nulls(spark):
    df = spark.createDataFrame([(None, 1), (2, 1), (2, 2), (None, 2), (1, 1)], "a int, b int")
    got = {r.pos: (r.a, r.b) for r in positions(df, ["a", "b"], ranges=3).collect()}
    assert got == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (2, 1), 5: (2, 2)}
    assert positions(df.limit(0), "a").count() == 0


def test_positions_are_a_permutation_in_key_order(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("k"), (F.col("id") % 3).alias("grp"))
    out = positions(df, "k", name="pos", ranges=7).collect()
    assert sorted((r.k, r.pos) for r in out) == [(k, k + 1) for k in range(997)]
    per = positions(df, "k", name="pos", group=["grp"], ranges=5, zero_based=True).collect()
    for g in range(3):
        ks = sorted(r.k for r in per if r.grp == g)
        assert sorted((r.k, r.pos) for r in per if r.grp == g) == [(k, i) for i, k in enumerate(ks)]


def test_balances_and_coverage_do_not_depend_on_chunk_width(spark):
    ledger = load(spark, data_dir("odd"), "mrp_ledger")
    assert rows_of(project_balances(ledger, chunk_width=97)) == rows_of(project_balances(ledger))
    assert rows_of(coverage(ledger, chunk_width=53)) == rows_of(coverage(ledger))


def test_shortage_spells_do_not_depend_on_chunk_width(spark):
    long = long_balances(project_balances(load(spark, data_dir("sf0.001"), "mrp_ledger")))
    assert rows_of(shortage_spells(long, chunk_width=5)) == rows_of(shortage_spells(long))


def test_replenishments_do_not_depend_on_chunk_width(spark):
    ledger = load(spark, data_dir("odd"), "mrp_ledger")
    assert rows_of(replenishments(ledger, chunk_width=7)) == rows_of(replenishments(ledger))


def test_report_ledger_does_not_depend_on_chunk_width_or_partitions(spark):
    lines = load(spark, data_dir("sf0.001"), "mrp_lines")
    base = rows_of(build_ledger(lines))
    assert rows_of(build_ledger(lines.repartition(7), chunk_width=13)) == base


def test_shortage_spells_equal_brute_force(spark):
    # Made-up balances: spells at the start, in the middle and running to the end, NULL balances, gaps in seq.
    bal = [None, Decimal(-1), Decimal(-2), Decimal(5), Decimal(0), Decimal(3), Decimal(-1), Decimal(-3), Decimal(2),
           Decimal(-4), Decimal(-4)]
    rows = [("m", 0, 2 * i + 1, None, b) for i, b in enumerate(bal)]
    rows += [("n", 0, 1, None, Decimal(1)), ("n", 0, 2, None, Decimal(-1)), ("p", 1, 4, None, None)]
    long = spark.createDataFrame(rows, "material string, scenario int, seq int, mrp_date date, balance decimal(30,6)")
    expected = []
    for (m, k), group in {(m, k): [r for r in rows if (r[0], r[1]) == (m, k)] for m, k, *_ in rows}.items():
        group.sort(key=lambda r: r[2])
        i = 0
        while i < len(group):
            if group[i][4] is not None and group[i][4] < Decimal("0.001"):
                j = i
                while j + 1 < len(group) and group[j + 1][4] is not None and group[j + 1][4] < Decimal("0.001"):
                    j += 1
                spell = group[i:j + 1]
                rec = group[j + 1] if j + 1 < len(group) else None
                expected.append((m, k, spell[0][2], None, spell[-1][2], len(spell), min(r[4] for r in spell),
                                 rec[2] if rec else None, None))
                i = j + 1
            else:
                i += 1
    for width in (1, 2, 1 << 20):
        got = shortage_spells(long, chunk_width=width)
        assert rows_of(got) == rows_of(spark.createDataFrame(expected, got.schema))
