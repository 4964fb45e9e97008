"""Learned views of the plan: exception-message scoring, demand forecasts and material segments.

The models are Spark MLlib estimators, trained with distributed gradient and
distance aggregations; features are built with DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcover import rules
from stockcover.functions.schema import conform
from stockcover.plans.coverage import horizon
from stockcover.plans.demand import DAYS_PER_WEEK, smoothed_level, weekly_demand
from stockcover.plans.kept import kept_balances
from stockcover.plans.scope import in_scope_type, with_counted
from stockcover.plans.shortage import is_short, shortage_spells
from stockcover.session import materialize
from stockcover.sources.tables import load

CATEGORICAL = ["element", "material_type", "location_kind"]
NUMERIC = ["log_size", "is_receipt", "days_from_run", "is_past_due", "counted_flag"]


def exception_features(ledger: DataFrame, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Row features for exception scoring; ``label`` is 1 when the row carries a message."""
    day = F.lit(as_of).cast("date")
    loc = F.col("location")
    kind = (F.when(loc.isNull(), "null").when(loc == "", "blank")
            .when(loc.isin(list(rules.EXCLUDED_LOCATIONS)), "excluded").otherwise("storage"))
    rows = with_counted(ledger)
    return rows.select(
        "row_ord", "material", "mrp_date", "element",
        F.coalesce("material_type", F.lit("")).alias("material_type"),
        kind.alias("location_kind"),
        F.log1p(F.abs(F.coalesce(F.col("qty"), F.lit(0))).cast("double")).alias("log_size"),
        F.when(F.col("qty") > 0, 1.0).otherwise(0.0).alias("is_receipt"),
        (F.coalesce(F.datediff("mrp_date", day), F.lit(0)) / F.lit(365.0)).alias("days_from_run"),
        F.when(F.col("mrp_date") < day, 1.0).otherwise(0.0).alias("is_past_due"),
        F.col("counted").cast("double").alias("counted_flag"),
        F.col("exception_code").isNotNull().cast("double").alias("label"),
    )


def exception_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def exception_message_model(spark: SparkSession, tables_dir: str, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Score every ledger row without an exception message by its learned chance of attracting one.

    A logistic regression learns from all rows which elements, material types,
    location kinds, sizes and dates carry messages; the rows still without a
    message are returned with that probability, most likely first per element.
    """
    feats = exception_features(load(spark, tables_dir, "mrp_ledger"), as_of)
    model = exception_pipeline().fit(feats)
    scored = model.transform(feats.where("label = 0"))
    out = scored.select("row_ord", "material", "mrp_date", "element",
                        vector_to_array("probability")[1].alias("score"))
    return conform(out, "row_ord bigint, material string, mrp_date date, element string, score double")


def weekly_demand_forecast(spark: SparkSession, tables_dir: str, weeks_ahead: int = 8, alpha: float = 0.3) -> DataFrame:
    """Forecast each material's counted weekly requirements for the weeks after the planning horizon.

    The forecast is the exponentially smoothed level of the material's weekly
    demand from its first demand week to the horizon week (weeks without
    demand count as zero), held flat over the forecast weeks.
    """
    ledger = load(spark, tables_dir, "mrp_ledger")
    weekly = weekly_demand(ledger)
    last_week = F.date_trunc("week", horizon(ledger)).cast("date")
    level = smoothed_level(weekly, last_week, alpha)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))).alias("step")
    out = level.select("material", "level", "weeks", ahead).select(
        "material", F.date_add(last_week, F.col("step") * DAYS_PER_WEEK).alias("week_start"),
        F.col("step").alias("weeks_ahead"), F.col("level").alias("forecast_demand"),
        F.col("weeks").alias("history_weeks"))
    return conform(out, "material string, week_start date, weeks_ahead int, forecast_demand double, history_weeks int")


CLUSTER_FEATURES = ["mean_weekly_demand", "demand_cv", "active_week_share", "days_covered", "shortage_spells", "lead_time_days"]


def demand_profiles(ledger: DataFrame, master: DataFrame, as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per in-scope material: weekly demand level and variability, coverage days, shortage spells and lead time.

    A material that the master does not know has a lead time of zero.
    """
    weekly = weekly_demand(ledger)
    span = weekly.groupBy("material").agg(
        F.sum("demand").alias("total"), F.sum(F.col("demand") * F.col("demand")).alias("sq"),
        F.count(F.lit(1)).alias("active"),
        (F.floor(F.datediff(F.max("week_start"), F.min("week_start")) / DAYS_PER_WEEK) + 1).alias("weeks"))
    mean = F.col("total") / F.col("weeks")
    var = F.greatest(F.col("sq") / F.col("weeks") - mean * mean, F.lit(0.0))
    stats = span.select("material", mean.alias("mean_weekly_demand"),
                        F.when(mean > 0, F.sqrt(var) / mean).otherwise(0.0).alias("demand_cv"),
                        (F.col("active") / F.col("weeks")).alias("active_week_share"))
    day = F.lit(as_of).cast("date")
    h = horizon(ledger)
    # Run-outs and spells read the same balances, which are computed once.
    balances = materialize(kept_balances(ledger).select("material", F.lit(0).alias("scenario"), "seq", "mrp_date", F.col("balance_0").alias("balance")))
    short_dates = balances.select("material", F.when(is_short(), F.col("mrp_date")).alias("date"))
    planned = ledger.where(in_scope_type()).select("material", F.lit(None).cast("date").alias("date"))
    cover = short_dates.unionByName(planned).groupBy("material").agg(F.min("date").alias("run_out")).select(
        "material", F.datediff(F.coalesce("run_out", h), day).cast("double").alias("days_covered"))
    spells = shortage_spells(balances) \
        .groupBy("material").agg(F.count(F.lit(1)).cast("double").alias("shortage_spells"))
    lead_times = master.select("material", F.col("lead_time_days").cast("double"))
    out = cover.join(stats, "material", "left").join(spells, "material", "left").join(lead_times, "material", "left")
    return out.fillna(0.0, subset=CLUSTER_FEATURES)


def material_demand_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7,
                             as_of: str = rules.DEFAULT_AS_OF) -> DataFrame:
    """Segment materials by weekly demand, shortages and lead time with k-means on standardised features."""
    # Scaling, clustering and the result each read the profiles.
    profiles = materialize(demand_profiles(load(spark, tables_dir, "mrp_ledger"), load(spark, tables_dir, "material_master"), as_of))
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    out = model.transform(profiles)
    return conform(out, "material string, cluster int, " + ", ".join(f"{c} double" for c in CLUSTER_FEATURES))
