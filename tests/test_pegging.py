"""Pegging of random ledgers against a plain first-in, first-out loop."""

import datetime
import random
from collections import Counter
from decimal import Decimal

from stockcover.plans.pegging import pegged


def first_in_first_out(rows):
    out = Counter()
    for material in {r[0] for r in rows}:
        own = sorted((day, at, qty) for m, at, day, qty in rows if m == material and qty)
        supplies = [[at, qty] for _, at, qty in own if qty > 0]
        for _, at, qty in own:
            while qty < 0:
                share = min(-qty, supplies[0][1]) if supplies else -qty
                out[material, at, supplies[0][0] if supplies else None, share] += 1
                qty += share
                if supplies:
                    supplies[0][1] -= share
                    if not supplies[0][1]:
                        supplies.pop(0)
        out.update((material, None, at, qty) for at, qty in supplies)
    return out


def test_pegging_equals_a_plain_loop(spark):
    random.seed(4)
    start = datetime.date(2026, 1, 1)
    rows = [(random.choice("aaaaaabcd"), i, start + datetime.timedelta(random.randint(0, 30)), Decimal(random.randint(-9, 9)) / 4) for i in range(900)]
    rows += [("only supply", 1000, start, Decimal(3)), ("only need", 1001, start, Decimal(-3)), ("nothing", 1002, start, Decimal(0))]
    df = spark.createDataFrame(rows, "material string, row_ord long, mrp_date date, qty decimal(20,6)")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the large material spans several ranges
    try:
        got = pegged(df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert Counter((r.material, r.requirement_row_ord, r.supply_row_ord, r.pegged_qty) for r in got) == first_in_first_out(rows)
    assert pegged(df.limit(0)).count() == 0
