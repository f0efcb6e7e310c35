"""Nearest vectors against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_analytics.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score double"


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


@pytest.mark.parametrize("block_bytes", [neighbours.BLOCK_BYTES, 8 * 16 * 700])
def test_recall_and_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", block_bytes)
    chance = np.random.default_rng(2)
    vectors = chance.standard_normal((3000, 16)).astype(np.float32) * chance.uniform(0.2, 3, (3000, 1)).astype(np.float32)
    vectors[1000:2000] = vectors[40] + vectors[1000:2000] / 50  # a third of all vectors lie close together
    df = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(vectors)], SCHEMA)
    got = found(neighbours.nearest(df, F.col("vec_id") % 20 == 0, 10))
    exact = vectors.astype(float) @ vectors[::20].astype(float).T
    hits = 0
    for k, i in enumerate(range(0, 3000, 20)):
        scores = {j: s for j, s in enumerate(exact[:, k]) if j != i}
        best = sorted(scores, key=lambda j: (-scores[j], j))[:10]
        assert len(got[i]) == 10 and all(s == pytest.approx(scores[j]) for j, s in got[i])
        hits += len(set(best) & {j for j, _ in got[i]})
    assert hits >= 0.9 * 10 * 150


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (9, [2.0, 0.0]), (7, [2.0, 5.0]), (8, [2.0]), (10, [-1.0, 0.0]), (20, [1.0, 0.0]), (20, [1.0, 0.0]), (None, [0.5, 0.0])]
    df = spark.createDataFrame([(i, v, 0.0) for i, v in rows], SCHEMA).repartition(4)
    got = found(neighbours.nearest(df, F.col("vec_id") == 0, 4))
    assert got == {0: [(7, 2.0), (8, 2.0), (9, 2.0), (20, 1.0)]}
    assert [i for i, _ in found(neighbours.nearest(df, F.col("vec_id") == 0, 99))[0]] == [7, 8, 9, 20, 20, None, 10]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest(df, F.col("vec_id") == 3).count() == 0
