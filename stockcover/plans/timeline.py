"""Chart-ready coverage bands: five date intervals per material, with lanes.

Each material is drawn on its own lane.  Layer 1 spans from the run date to
the scenario-4 run-out (firm demand only), layer 2 to the scenario-3 run-out,
and layers 3 to 5 show how much earlier stock runs out as purchases,
requisitions and safety stock are left out.  Intervals can run backwards when
a stricter scenario runs out later; they are kept with a negative length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcover.operators.intervals import clip_from, clip_to, days_between
from stockcover.operators.positions import positions

AS_OF = "as_of"

# (layer, band, start of the interval): the band's own column is its end.
STANDARD_LAYOUT = [
    (1, "scheduled_production", AS_OF),
    (2, "forecast_demand", AS_OF),
    (3, "incoming_po", "forecast_demand"),
    (4, "purchase_req", "forecast_demand"),
    (5, "safety_stock", "purchase_req"),
]

# Alternative layout: each band starts where the next stricter scenario ends.
CHAINED_LAYOUT = [
    (1, "scheduled_production", AS_OF),
    (2, "forecast_demand", AS_OF),
    (3, "incoming_po", "forecast_demand"),
    (4, "purchase_req", "incoming_po"),
    (5, "safety_stock", "purchase_req"),
]

WINDOW_BEFORE_DAYS = 28
WINDOW_AFTER_DAYS = 364


def with_lanes(coverage: DataFrame) -> DataFrame:
    """Add ``lane``: the material's 0-based position in ascending material order, over all materials."""
    return positions(coverage, "material", name="lane", zero_based=True)


def bands(coverage: DataFrame, as_of: str, layout=None, before_days: int = WINDOW_BEFORE_DAYS,
          after_days: int = WINDOW_AFTER_DAYS) -> DataFrame:
    """One row per material and layer with both dates set and a non-empty part inside the window.

    Lanes are numbered over all materials before any interval is dropped, so a
    material keeps its lane whatever is shown.
    """
    layout = layout or STANDARD_LAYOUT
    day = F.lit(as_of).cast("date")
    start, end = F.date_sub(day, before_days), F.date_add(day, after_days)
    laned = with_lanes(coverage)
    entries = [
        F.struct(F.lit(layer).alias("layer"), F.lit(band).alias("band"),
                 (day if src == AS_OF else F.col(src)).alias("from_date"), F.col(band).alias("to_date"))
        for layer, band, src in layout
    ]
    long = laned.select("material", "lane", F.inline(F.array(*entries)))
    long = long.where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
    out = long.select(
        "material", "lane",
        (F.col("lane") - 0.3).alias("y_low"), (F.col("lane") + 0.3).alias("y_high"),
        "layer", "band", "from_date", "to_date",
        days_between(F.col("from_date"), F.col("to_date")).alias("days"),
        clip_from(F.col("from_date"), F.col("to_date"), start).alias("clip_from"),
        clip_to(F.col("from_date"), F.col("to_date"), end).alias("clip_to"),
    )
    return out.where(F.col("clip_from") <= F.col("clip_to"))


def material_spans(band_rows: DataFrame) -> DataFrame:
    """Per material, the days its clipped bands cover: smallest ``clip_from`` to largest ``clip_to``."""
    return band_rows.groupBy("material").agg(F.min("clip_from").alias("span_from"), F.max("clip_to").alias("span_to"))


def compact_lanes(spans: DataFrame) -> DataFrame:
    """First-fit packing of spans onto chart rows, in order of span start, then material.

    Each span takes the lowest row whose last span ended strictly before it
    starts, or a new row.  The spans are placed in rounds.  A round takes every
    unplaced span starting no later than ``m``, the earliest end among the rows
    still busy at the round's first start and the unplaced spans; no row can
    become free inside such a round, so its spans simply take the free rows in
    ascending order, then new rows, by their rank.  When all spans share a day
    (as coverage bands, which all touch the run date, do) one round places
    everything.  Every round is a distributed ranking and join, and its
    results are written once to the shared checkpoint folder so that later
    rounds do not re-run it.
    """
    from stockcover.session import materialize

    spark = spans.sparkSession
    remaining = spans.select("material", "span_from", "span_to")
    busy = spark.createDataFrame([], "chart_row int, row_end date")
    placed = []
    used = 0
    while True:
        first = remaining.agg(F.min("span_from"), F.min("span_to"), F.count(F.lit(1))).first()
        if first[2] == 0:
            break
        d, min_to = first[0], first[1]
        still_busy = busy.where(F.col("row_end") >= F.lit(d)).agg(F.min("row_end")).first()[0]
        m = min_to if still_busy is None else min(min_to, still_busy)
        batch = positions(remaining.where(F.col("span_from") <= F.lit(m)), ["span_from", "material"], name="_rank")
        free = positions(busy.where(F.col("row_end") < F.lit(d)).select("chart_row"), "chart_row", name="_rank")
        n_free = free.count()
        assigned = batch.join(free, "_rank", "left").select(
            "material", "span_from", "span_to",
            F.coalesce(F.col("chart_row"), F.lit(used) + F.col("_rank") - F.lit(n_free) - 1).cast("int").alias("chart_row"))
        assigned = materialize(assigned)
        k = assigned.count()
        used += max(0, k - n_free)
        placed.append(assigned)
        busy = busy.join(assigned.select("chart_row"), "chart_row", "left_anti").unionByName(
            assigned.select("chart_row", F.col("span_to").alias("row_end")))
        remaining = remaining.join(assigned.select("material"), "material", "left_anti")
        busy = materialize(busy)
        remaining = materialize(remaining)
    if not placed:
        return spark.createDataFrame([], "material string, span_from date, span_to date, chart_row int")
    out = placed[0]
    for p in placed[1:]:
        out = out.unionByName(p)
    return out
