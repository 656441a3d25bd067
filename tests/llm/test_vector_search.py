"""Exact search against all inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import vector_search
from ledgerlens.llm.vector_search import nearest, nearest_embeddings, prepare, survivors


@pytest.mark.parametrize("at_once", [4096, 7])
def test_equals_brute_force(spark, monkeypatch, at_once):
    """Ties, equal vectors, other lengths, and rows that take no part; with one pass and with several."""
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", at_once)
    pick = random.Random(9)
    rows = [(i, [float(pick.randint(-6, 6)) for _ in range(20)]) for i in range(300)]
    rows += [(300 + i, rows[10][1]) for i in range(20)] + [(400, [1.0, 2.0]), (401, [3.0, -1.0]), (410, [5.0])]
    odd = [(500, None), (510, [None] * 20), (520, [float("nan")] * 20), (530, [float("inf")] * 20), (None, rows[0][1]), (540, [])]
    table = (spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(5)
             .withColumns({"score": F.lit("own"), "query_id": F.lit(None), "rank": F.lit(0)}))
    want = []
    for q, vector in rows:
        if q % 10 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(vector, other))), i) for i, other in rows
                            if i != q and len(other) == len(vector))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, nearest(table, F.col("vec_id") % 10 == 0).collect())) == sorted(want)


def test_no_rows(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread, most", [(0.3, 0.05), (5.0, 0.6)])
def test_bounds_prune_and_lose_nothing(spread, most):
    """Grouped vectors leave few pairs to compare in full, even ones over half; no true neighbour is ever passed over."""
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(40, 64))
    vectors = centres[dice.integers(0, 40, 4000)] + spread * dice.normal(size=(4000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    queries = prepare(np.arange(200), vectors[:200], 5)
    scores = queries.vectors @ vectors.T
    scores[np.arange(200), np.arange(200)] = -np.inf
    least = np.partition(scores, -5, 1)[:, -5]
    alive = survivors(queries, vectors, least)
    assert alive[scores >= least[:, None]].all()
    print(f"share of pairs compared in full: {alive.mean():.3f}")
    assert alive.mean() < most


def test_embeddings_in_steps(spark, tmp_path):
    """Components are cut down to steps of 1/256; every fiftieth id asks."""
    rows = [(0, [0.5, -0.001]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (50, [float("nan"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 128 * 256), (0, 2, 2, -256)]
