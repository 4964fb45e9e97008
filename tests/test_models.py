"""Learned outputs checked against held-out data and brute-force computations."""

import math

import pandas as pd
from pyspark.sql import functions as F

from comparing import data_dir
from stockcover.jobs import models
from stockcover.plans.coverage import horizon
from stockcover.plans.demand import weekly_demand
from stockcover.sources.tables import load


def test_exception_model_is_calibrated_on_held_out_rows(spark):
    feats = models.exception_features(load(spark, data_dir("sf0.01"), "mrp_ledger"))
    train, test = feats.randomSplit([0.8, 0.2], seed=3)
    model = models.exception_pipeline().fit(train)
    scored = model.transform(test).select("label", models.vector_to_array("probability")[1].alias("p")).toPandas()
    base = train.agg(F.avg("label")).first()[0]
    eps = 1e-9

    def logloss(p):
        return -(scored.label * (p + eps).apply(math.log) + (1 - scored.label) * (1 - p + eps).apply(math.log)).mean()

    assert abs(scored.p.mean() - scored.label.mean()) < 0.03
    assert logloss(scored.p) <= logloss(pd.Series([base] * len(scored))) + 0.01


def test_exception_model_learns_a_clear_pattern(spark):
    # Made-up rows: nine of ten schedule lines carry a message, one of ten reservations does.
    rows = spark.range(2000).selectExpr(
        "id as row_ord", "'m' as material", "date '2026-03-10' as mrp_date", "if(id % 2 = 0, 'BE', 'AR') as element",
        "'ZRAW' as material_type", "'0001' as location", "cast(5 as decimal(20,6)) as qty",
        "if((id % 2 = 0) = (floor(id / 2) % 10 <> 0), '10', null) as exception_code")
    feats = models.exception_features(rows)
    train, test = feats.where("row_ord < 1600"), feats.where("row_ord >= 1600")
    scored = models.exception_pipeline().fit(train).transform(test).select(
        "label", models.vector_to_array("probability")[1].alias("p")).toPandas()
    assert ((scored.p - scored.label) ** 2).mean() < 0.6 * ((train.agg(F.avg("label")).first()[0] - scored.label) ** 2).mean()


def test_exception_scores_cover_every_unmessaged_row(spark):
    out = models.exception_message_model(spark, data_dir("sf0.001"))
    ledger = load(spark, data_dir("sf0.001"), "mrp_ledger")
    assert out.count() == ledger.where("exception_code IS NULL").count()
    assert out.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_forecast_equals_sequential_smoothing(spark):
    alpha = 0.3
    ledger = load(spark, data_dir("sf0.01"), "mrp_ledger")
    weekly = weekly_demand(ledger).toPandas()
    last = pd.Timestamp(ledger.select(F.date_trunc("week", horizon(ledger)).cast("date")).first()[0])
    got = models.weekly_demand_forecast(spark, data_dir("sf0.01"), alpha=alpha).toPandas()
    weekly["week_start"] = pd.to_datetime(weekly.week_start)
    checked = 0
    for material, g in weekly.groupby("material"):
        series = g.set_index("week_start").demand.reindex(pd.date_range(g.week_start.min(), last, freq="7D"), fill_value=0.0)
        level = None
        for y in series:
            level = y if level is None else alpha * y + (1 - alpha) * level
        f = got[got.material == material]
        assert len(f) == 8
        assert abs(f.forecast_demand.iloc[0] - level) < 1e-6 * max(1.0, abs(level))
        checked += 1
    assert checked == got.material.nunique()


def test_clusters_assign_every_profiled_material(spark):
    out = models.material_demand_clusters(spark, data_dir("sf0.01")).toPandas()
    assert out.material.is_unique
    assert set(out.cluster) <= set(range(4)) and len(set(out.cluster)) > 1
    again = models.material_demand_clusters(spark, data_dir("sf0.01")).toPandas()
    assert out.sort_values("material").cluster.tolist() == again.sort_values("material").cluster.tolist()
