"""Largest inner products against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillflow.llm import vector_search


def brute(rows, k, every):
    usable = {i: np.floor(256 * np.asarray(v, float)).astype(int) for i, v, *_ in rows
              if v is not None and None not in v and np.isfinite(v).all()}
    out = []
    for q in sorted(i for i in usable if i % every == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return out


@pytest.mark.parametrize("block", [3, 2048])
def test_equals_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4 * block)
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(size=(400, 1)) * np.geomspace(1, .01, 8)
    vectors[50:150] = vectors[50]  # many ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (410, [1.0, None] + [0.0] * 6, 1), (420, [float("nan")] * 8, 1),
             (430, [float("inf")] * 8, 1), (440, [0.0] * 8, 1), (7, vectors[7].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(3)
    found = vector_search.top_products(table, F.col("vec_id") % 10 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5, 10)


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0]), (1, [0.5])], schema)
    assert [tuple(r) for r in vector_search.top_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 32768)]
    assert vector_search.top_products(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_ties_and_neighbours_of_very_large_scores(spark):
    vectors = [[2.0 ** 17, 2.0 ** 17]] * 60 + [[2.0 ** 22, 1 / 256], [2.0 ** 22, 2 / 256], [2.0 ** 22, 0.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = [[int(256 * x) for x in v] for v in vectors]
    for query in (0, 61):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in enumerate(whole) if i != query]
        found = vector_search.top_products(table.coalesce(1), F.col("vec_id") == query, k=8).orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in found] == sorted(scores)[:8]
