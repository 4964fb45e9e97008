"""Comparing the rows of a job with those of its plain SQL statement."""

import decimal
import os
from collections import Counter

import duckdb

TABLES = ["mrp_ledger", "mrp_lines", "material_master", "schedule_lines", "lane_labels", "exception_texts",
          "run_ledger", "planning_runs"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() + 0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


def assert_same(df, sql: str, tables_dir: str):
    cols, expected = duck_rows(sql, tables_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
