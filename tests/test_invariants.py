"""Laws that tie the queries together, on the small test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import business, campaigns, defects, marts, quality, recommend
from ledgerlens.plans.layer import CleanLayer


@pytest.fixture(scope="module")
def layer(spark, small_dir):
    return CleanLayer.from_path(spark, small_dir)


def test_monthly_and_category_sums_equal_totals(layer):
    t = business.totals(layer.transactions).first()
    months = business.monthly_revenue(layer.transactions).agg(F.sum("transactions"), F.sum("revenue")).first()
    cats = business.category_revenue(layer.transactions, layer.merchants).agg(
        F.sum("transactions"), F.sum("revenue")).first()
    assert (months[0], months[1]) == (t["total_transactions"], t["total_revenue"])
    assert (cats[0], cats[1]) == (t["total_transactions"], t["total_revenue"])


def test_raw_rows_are_clean_plus_quarantined(layer):
    raw = layer.raw.transactions.count()
    assert raw == layer.transactions.count() + layer.quarantine.count()
    assert layer.transactions.select("transaction_id").distinct().count() == layer.transactions.count()


def test_campaign_revenue_agrees_with_summary_and_split(layer):
    s = campaigns.campaign_summary(layer.campaigns, layer.interactions, layer.transactions)
    q8 = business.campaign_revenue(layer.campaigns, layer.transactions)
    joined = s.join(q8, "campaign_id").where(
        (s["campaign_revenue"] != q8["campaign_revenue"]) | (s["discount_cost"] != q8["discount_given"])
        | (s["campaign_transactions"] != q8["campaign_transactions"]))
    assert joined.count() == 0
    split = {r["txn_type"]: r["revenue"] for r in business.campaign_split(layer.transactions).collect()}
    assert s.agg(F.sum("campaign_revenue")).first()[0] == split.get("Campaign")


def test_one_recommendation_per_customer(layer):
    recs = recommend.recommendations(layer.customers, layer.transactions, layer.merchants, layer.interactions,
                                     layer.campaigns)
    assert recs.count() == recs.select("customer_id").distinct().count()
    known = layer.customers.select("customer_id")
    assert known.join(recs, "customer_id", "left_anti").count() == 0


def test_segments_cover_active_customers(layer):
    active = layer.transactions.select("customer_id").distinct().count()
    assert layer.rfm.count() == active
    summary = marts.rfm_summary(marts.fact_transactions(layer.transactions, layer.customers, layer.merchants,
                                                        layer.rfm), layer.rfm)
    assert summary.agg(F.sum("transactions")).first()[0] == layer.transactions.count()


def test_cascade_funnel_is_monotone(layer):
    bad = layer.interactions_cascade.where(
        (F.col("click") > F.col("impression")) | (F.col("engaged") > F.col("click"))
        | (F.col("redeemed") > F.col("engaged")))
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    def snapshot():
        L = CleanLayer.from_path(spark, small_dir)
        return (sorted(L.rfm.collect()),
                sorted(business.top_merchants_per_category(L.transactions, L.merchants).collect()),
                sorted(campaigns.merchant_performance(L.transactions, L.merchants).collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_planted_defects_are_all_detected(spark, small_dir):
    L = CleanLayer.from_path(spark, small_dir)
    tables, ledger = defects.plant(L.raw.by_name())
    recon = quality.reconcile_defects(quality.audit_raw_data(tables), ledger).collect()
    planted = {r["defect_type"]: r for r in recon if r["planted"] > 0}
    assert set(planted) == {"negative_amount", "extreme_value", "bad_date", "orphan_fk", "missing_value",
                            "duplicate_row", "invalid_category"}
    assert all(r["detected_at_least_planted"] for r in planted.values())
