"""Randomised checks against brute-force answers computed in plain Python."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import rounded_ratio
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.ranking import global_row_number
from ledgerlens.operators.rfm import score_column
from ledgerlens.operators.selection import rows_at_ranks


def _linear(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


def test_exact_quantiles_small_input(spark):
    rnd = random.Random(3)
    values = [round(rnd.lognormvariate(7, 1), 2) for _ in range(500)] + [100.0] * 40
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 0.99, 1.0])
    for p, v in got.items():
        assert abs(v - _linear(values, p)) <= 1e-9 * max(1.0, abs(v)), p


def test_exact_quantiles_through_the_narrowing_search(spark):
    rnd = random.Random(5)
    # A heavy tie (a third of the rows share one value) and a long tail.
    values = [round(rnd.lognormvariate(6, 1.2), 2) for _ in range(4000)] + [250.0] * 2000
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.75, 0.9], budget=1500)
    for p, v in got.items():
        assert abs(v - _linear(values, p)) <= 1e-9 * max(1.0, abs(v)), p


def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == {0.5: None}


def test_global_row_number_matches_a_sort(spark):
    rnd = random.Random(11)
    rows = [(f"K{i:04d}", rnd.randint(0, 30)) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    ranked = global_row_number(df, [F.col("v").asc(), F.col("k").asc()], name="r", partitions=6)
    got = {r["k"]: r["r"] for r in ranked.collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == expected


def test_quartile_scores_for_every_size(spark):
    rnd = random.Random(2)
    for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 13, 31):
        values = [rnd.randint(0, 5) for _ in range(n)]
        rows = [(f"C{i:03d}", v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "customer_id string, v long")
        got = {r["customer_id"]: r["s"] for r in score_column(df, "v", "s").collect()}
        order = sorted(rows, key=lambda t: (t[1], t[0]))
        expected = {}
        for r, (cid, _) in enumerate(order, start=1):
            expected[cid] = 1 if n == 1 else max(1, -(-4 * (r - 1) // (n - 1)))
        assert got == expected, n


def test_rounding_matches_decimal_half_up(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**6)) for _ in range(400)]
    pairs += [(1, 8), (5, 16), (1, 160), (-1, 160), (3, 2000), (0, 5)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 4)).collect()]
    for (a, b), g in zip(pairs, got):
        expected = float((Decimal(abs(a)) / Decimal(b)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        expected = -expected if a < 0 and expected else expected
        assert g == expected, (a, b, g, expected)


def test_rows_at_ranks_of_many_series(spark):
    """A sorted list gives the same rows, also when a third of a series shares one value and samples must narrow it."""
    n = 40_000
    table = spark.range(n).selectExpr("explode(array('even', 'ties')) as series", "id").selectExpr(
        "series", "concat('c', id * 7919 % 40000) as id",
        "if(series = 'ties', if(id % 3 = 0, 5.0D, double(id % 50)), double(hash(id))) as value")
    ranks = [1, 2, 777, n // 3, n // 2, n - 1, n]
    got = rows_at_ranks(table, {"even": ranks, "ties": ranks}, {"even": n, "ties": n}, budget=2000)
    rows = [tuple(r) for r in table.select("series", "value", "id").collect()]
    for series in got:
        ordered = sorted(row[1:] for row in rows if row[0] == series)
        assert got[series] == [ordered[r - 1] for r in ranks]


def test_ranks_are_found_in_few_passes(spark, monkeypatch):
    """A turn leaves so few rows around a rank that the search ends soon, however long the series is."""
    passes, broadcast = [], F.broadcast
    monkeypatch.setattr("ledgerlens.operators.selection.F.broadcast", lambda table: passes.append(1) or broadcast(table))
    n = 200_000
    rows = spark.range(n).select(F.lit("all").alias("series"), F.pmod(F.col("id") * 7919, F.lit(n)).alias("value"), "id")
    ranks = [1, n // 4, n // 2, n]
    assert [r[0] for r in rows_at_ranks(rows, {"all": ranks}, {"all": n}, budget=4000)["all"]] == [r - 1 for r in ranks]
    assert len(passes) <= 5


def test_ranks_side_by_side_are_counted_together(spark, monkeypatch):
    """The two ranks that a quantile lies between have the same edges, so each row is compared with those once."""
    compared, broadcast = [], F.broadcast
    monkeypatch.setattr("ledgerlens.operators.selection.F.broadcast",
                        lambda table: ("edges" in table.columns and compared.append(table.count())) or broadcast(table))
    n = 50_000
    rows = spark.range(n).select(F.lit("all").alias("series"), F.pmod(F.col("id") * 7919, F.lit(n)).alias("value"), "id")
    assert [r[0] for r in rows_at_ranks(rows, {"all": [20_001, 20_002]}, {"all": n}, budget=4000)["all"]] == [20_000, 20_001]
    assert compared[0] == 1
