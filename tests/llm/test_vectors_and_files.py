"""Vector search, near-equal vectors, link groups and token files against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from stockcover.llm import components, near_vectors, token_files, top_vectors


def test_components_follow_long_chains(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    random.shuffle(links)
    got = {r.id: r.component_id for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}


def test_near_vectors_find_all_links(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.17 * rng.standard_normal(16)).tolist(), i % 3) for i in range(900)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [math.nan] * 16, 1), (904, rows[0][1], None), (905, rows[0][1], 0), (906, [1.0], 0)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    whole = [(i, v, k) for i, v, k in rows if i < 900 or i == 905]
    x = np.array([v for _, v, _ in whole])
    labels = np.array([k for _, _, k in whole])
    size = np.linalg.norm(x, axis=1)
    near = (x @ x.T / np.outer(size, size) >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = np.array([i for i, _, _ in whole])
    root = ids[near_vectors.roots(*np.nonzero(near), len(ids))]
    found = sum(got[i].n_links for i in ids.tolist())
    assert near.sum() > 1000 and 0.995 * near.sum() <= found <= near.sum()
    assert np.mean(root == [got[i].component_id for i in ids.tolist()]) > 0.99
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, 906))


def test_top_vectors_with_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-3, 4, (300, 4))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<long>")
    shard, top_vectors.SHARD = top_vectors.SHARD, 20
    try:
        got = top_vectors.top_vectors(rows.where("id % 50 = 0"), rows, k=5).collect()
    finally:
        top_vectors.SHARD = shard
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_token_files_are_counted_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    expected = []
    for name, size in enumerate((0, 1, 500, 2000)):
        ids = rng.integers(0, 6, size).astype("<u2")
        ids.tofile(tmp_path / f"{name}.tokens")
        ends = np.flatnonzero(ids == 5).tolist()
        stops = ends + [size] * (size > 0 and (not ends or ends[-1] + 1 < size))
        expected += [(name, k, a, b - a) for k, (a, b) in enumerate(zip([0, *(e + 1 for e in ends)], stops))]
    got = token_files.token_counts(spark, str(tmp_path), end_id=5, block_tokens=7).collect()
    assert sorted((int(r.file[-8]), r.document, r.start, r.n_tokens) for r in got) == expected


def test_one_large_token_file_is_counted_by_many_tasks(spark, tmp_path):
    np.tile(np.array([1, 5], dtype="<u2"), 20_000).tofile(tmp_path / "0.tokens")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = token_files.token_counts(spark, str(tmp_path), end_id=5, block_tokens=1000)
        tasks = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(tasks) == 20_000 and len(tasks) > 3
