"""Queries over large ledgers neither sort whole rows twice nor compute their inputs again."""

from comparing import data_dir
from stockcover.jobs import audits, models
from stockcover.plans.shortage import lowest_points


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lowest_points_are_taken_per_chunk_first(spark):
    rows = [(i, "m", None, q, "WB", "ZRAW", "3002") for i, q in enumerate([5, -7, 3, -3, 9])]
    ledger = spark.createDataFrame(rows, "row_ord long, material string, mrp_date date, qty int, element string, material_type string, location string") \
        .selectExpr("* EXCEPT (qty)", "CAST(qty AS DECIMAL(20, 6)) AS qty")
    low = lowest_points(ledger, scenarios=[0], chunk_width=2)
    assert [(r.material, r.scenario, int(r.min_balance), r.at_seq) for r in low.collect()] == [("m", 0, -2, 2)]
    assert "Aggregate(key=[_group_chunk" in _plan(low)


def test_only_rows_with_a_repeated_hash_are_grouped_whole(spark):
    assert "LeftSemi" in _plan(audits.ledger_repeated_rows(spark, data_dir("sf0.001")))


def test_clusters_read_finished_profiles(spark):
    assert "Window" not in _plan(models.material_demand_clusters(spark, data_dir("sf0.001")))
