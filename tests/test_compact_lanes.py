"""First-fit packing against a straightforward sequential version."""

import datetime as dt
import random

from comparing import data_dir
from stockcover.jobs import timeline
from stockcover.plans.timeline import compact_lanes


def first_fit(spans):
    rows_end = []
    out = {}
    for start, material, end in sorted((s, m, e) for m, s, e in spans):
        for i, last in enumerate(rows_end):
            if last < start:
                rows_end[i] = end
                out[material] = i
                break
        else:
            rows_end.append(end)
            out[material] = len(rows_end) - 1
    return out


def test_matches_sequential_first_fit_on_mixed_spans(spark):
    # Made-up spans: many short, disjoint and overlapping intervals so that rows are reused.
    rnd = random.Random(5)
    base = dt.date(2026, 1, 1)
    spans = []
    for i in range(24):
        s = base + dt.timedelta(days=rnd.randint(0, 20))
        spans.append((f"m{i:03d}", s, s + dt.timedelta(days=rnd.randint(0, 9))))
    df = spark.createDataFrame(spans, "material string, span_from date, span_to date")
    got = {r.material: r.chart_row for r in compact_lanes(df).collect()}
    assert got == first_fit(spans)


def test_timeline_spans_match_sequential_first_fit(spark):
    rows = timeline.compact_timeline_lanes(spark, data_dir("sf0.01")).collect()
    spans = [(r.material, r.span_from, r.span_to) for r in rows]
    assert {r.material: r.chart_row for r in rows} == first_fit(spans)
    bands = timeline.coverage_timeline(spark, data_dir("sf0.01"))
    assert len(rows) == bands.select("material").distinct().count()
