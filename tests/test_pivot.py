"""The category-by-month revenue pivot against sums computed in plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from ledgerlens.operators import marts, reporting
from ledgerlens.plans.layer import CleanLayer


def test_pivot_matches_python_sums(spark, odd_dir):
    layer = CleanLayer.from_path(spark, odd_dir)
    fact = marts.fact_transactions(layer.transactions, layer.customers, layer.merchants, layer.rfm)
    rows = fact.select("category", "month", "transaction_amount").collect()
    expected = defaultdict(lambda: defaultdict(Decimal))
    months = sorted({r["month"] for r in rows if r["month"] is not None})
    for r in rows:
        if r["transaction_amount"] is not None:
            expected[r["category"]][r["month"]] += r["transaction_amount"]
    out = reporting.category_month_pivot(fact)
    assert out.columns == ["category", *months, "total"]
    got = {r["category"]: r for r in out.collect()}
    assert set(got) == set(expected) | {r["category"] for r in rows}
    for cat, row in got.items():
        for m in months:
            assert row[m] == expected[cat].get(m, Decimal("0.00"))
        assert row["total"] == sum(expected[cat].values(), Decimal("0.00"))


def test_month_without_sales_reads_zero(spark):
    # Made-up facts for the test: Travel sells in both months, Fuel only in the second.
    fact = spark.createDataFrame(
        [("Travel", "2026-01", Decimal("10.50")), ("Travel", "2026-02", Decimal("1.25")),
         ("Fuel", "2026-02", Decimal("3.00"))],
        "category string, month string, transaction_amount decimal(18,2)")
    rows = {r["category"]: r.asDict() for r in reporting.category_month_pivot(fact).collect()}
    assert rows["Fuel"] == {"category": "Fuel", "2026-01": Decimal("0.00"), "2026-02": Decimal("3.00"),
                            "total": Decimal("3.00")}
    assert rows["Travel"]["total"] == Decimal("11.75")
