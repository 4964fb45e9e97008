"""Approximate queries against exact answers computed with plain SQL."""

import pytest

from comparing import data_dir, duck_rows
from stockcover.jobs import approx

SCALES = ["sf0.01", "odd"]


def _exact(sql, scale):
    return duck_rows(sql, data_dir(scale))[1]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_materials_per_location(spark, scale):
    exact = {r[0]: (r[1], r[2]) for r in _exact(
        "SELECT location, count(DISTINCT material), count(*) FROM mrp_ledger GROUP BY location", scale)}
    got = {r.location: (r.materials, r.rows) for r in approx.approx_materials_per_location(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for loc, (n, rows) in exact.items():
        assert got[loc][1] == rows
        if n < 100:
            assert got[loc][0] == n
        else:
            assert abs(got[loc][0] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_requirement_quantiles_within_rank_error(spark, scale):
    sql = """SELECT material_type, CAST(-qty AS DOUBLE) FROM mrp_ledger
             WHERE material_type IN ('ZPAK', 'ZRAW') AND location IS NOT NULL AND location NOT IN ('DEST', 'DIFF')
               AND element IN ('WB','BR','AR','PA','SB','QM','KB','VC','VJ','VP','PP','BA','BE','SH','VI') AND qty < 0"""
    sizes = {}
    for (t, v), n in _exact(sql, scale).items():
        sizes.setdefault(t, []).extend([v] * n)
    got = {r.material_type: r for r in approx.approx_requirement_quantiles(spark, data_dir(scale)).collect()}
    assert set(got) == set(sizes)
    for t, vals in sizes.items():
        vals.sort()
        n = len(vals)
        assert got[t].requirements == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_materials(spark, scale):
    counts = {r[0]: r[1] for r in _exact("SELECT material, count(*) FROM mrp_ledger GROUP BY material", scale)}
    total = sum(counts.values())
    got = {r.material: r.share for r in approx.heavy_materials(spark, data_dir(scale)).collect()}
    for m, n in counts.items():
        if n / total >= 0.01:
            assert m in got
    for m, share in got.items():
        assert counts[m] / total >= 0.005
        assert abs(share - counts[m] / total) <= 0.001
