"""Whole runs over a small made-up extract whose figures are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import approx, reporting
from ledgerlens.plans import jobs, pipeline
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.sources.schemas import RAW_SCHEMAS

LANDED = dt.datetime(2026, 1, 1)
SALES = [  # id, customer, merchant, campaign, day, amount, discount; the refund is dropped
    ("T1", "C1", "M1", "K1", "2025-09-05", 100.0, 10.0), ("T2", "C1", "M1", None, "2025-09-20", 50.0, None),
    ("T3", "C2", "M2", None, "2025-10-02", 30.0, None), ("T4", "C2", "M2", None, "2025-10-03", -5.0, None),
    ("T5", "C1", "M2", None, "2025-10-10", 45.0, None)]


def write_extract(spark, folder, sales):
    """Write the made-up tables; columns that are not given are null."""
    tables = {
        "customers": [{"customer_id": c, "city": "Faro", "income_band": b, "updated_at": LANDED} for c, b in
                      (("C1", "Mid"), ("C2", None), ("C3", "High"))],
        "merchants": [{"merchant_id": "M1", "merchant_name": "Tea", "category": "Dining"},
                      {"merchant_id": "M2", "merchant_name": "Pump", "category": "fuel"}],
        "campaigns": [{"campaign_id": "K1", "campaign_name": "Tea time", "campaign_category": "Dining", "merchant_id": "M1",
                       "start_date": "2025-09-01", "end_date": "2025-12-31", "discount_type": "Flat", "discount_value": 10.0}],
        "bank_transactions": [dict(zip(("transaction_id", "customer_id", "merchant_id", "campaign_id", "transaction_date",
                                        "transaction_amount", "discount_amount"), row, strict=True), ingested_at=LANDED)
                              for row in sales],
        "campaign_interactions": [{"interaction_id": f"I{i}", "customer_id": f"C{i}", "campaign_id": "K1", "impression": 1,
                                   "interaction_date": "2025-09-04", "click": 1, "engaged": 1, "redeemed": i % 2,
                                   "ingested_at": LANDED} for i in (1, 2)],
        "defect_log": [{"dataset": "transactions", "defect_type": "negative_amount", "record_key": "T4"}],
    }
    for name, rows in tables.items():
        schema = RAW_SCHEMAS[name]
        values = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(values, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extract"))
    write_extract(spark, folder, SALES)
    return folder


def test_a_run_finishes_and_its_figures_are_right(spark, extract, scratch):
    """All ten steps, the metrics document and its summary."""
    steps = pipeline.run_all(spark, extract, scratch).orderBy("step").collect()
    assert [(r["name"], r["status"]) for r in steps] == [(name, "done") for name in pipeline.RUN_STEPS]
    doc = pipeline.read_kpi_document(spark, f"{scratch}/kpi_document").first()
    assert (doc["total_revenue"], doc["total_transactions"], doc["active_customers"]) == (Decimal("225.00"), 4, 2)
    assert (doc["avg_transaction_value"], doc["repeat_customer_rate_pct"]) == (Decimal("56.25"), 50.0)
    assert (doc["as_of"], doc["latest_month_revenue_growth_pct"]) == ("2025-10", -50.0)
    assert (doc["top_category"], doc["top_category_revenue"]) == ("Dining", Decimal("150.00"))
    assert (doc["campaign_redemption_rate"], doc["weakest_campaign"], doc["anomalies_flagged"]) == (0.5, None, 0)
    assert tuple(doc["top_segment"]) == ("High Value", Decimal("195.00"))
    text = spark.read.json(f"{scratch}/insight_summary").first()["summary"]
    assert all(part in text for part in ("Rs 225", "-50.0%", "Dining", "Tea time")) and "fewest takers" not in text
    assert spark.read.parquet(f"{scratch}/published").count() == 11
    assert pipeline.read_loaded_tables(spark, f"{scratch}/warehouse")["transactions"].count() == 4


def test_a_rejected_load_stops_the_run(spark, scratch):
    """A sale by an unknown customer: what follows the load is skipped, and nothing is loaded."""
    write_extract(spark, f"{scratch}/in", [*SALES, ("T6", "C9", "M1", None, "2025-10-11", 1.0, None)])
    steps = pipeline.run_all(spark, f"{scratch}/in", f"{scratch}/out").orderBy("step").collect()
    assert [r["status"] for r in steps] == ["done", "done", "failed", *["skipped"] * 7]
    status = {r["table_name"]: (r["violations"], r["status"]) for r in spark.read.parquet(f"{scratch}/out/load_status").collect()}
    assert status["transactions"] == (1, "rejected") and status["customers"] == (0, "rejected")


def test_another_window(spark, extract):
    """Only October: two sales are left and two sales and the refund are out of the window or invalid."""
    got = {r["measure"]: r["value"] for r in
           jobs.run_for_window(spark, extract, dt.date(2025, 10, 1), dt.date(2025, 10, 31)).collect()}
    assert (got["clean_transactions"], got["invalid_dates"], got["cold_start_customers"]) == (2, 2, 1)


def test_streams_equal_the_batch_jobs(spark, extract):
    """Monthly revenue and the campaign funnel."""
    months = {r["month"]: (r["transactions"], r["revenue"]) for r in jobs.stream_monthly_revenue(spark, extract).collect()}
    assert months == {"2025-09": (2, Decimal("150.00")), "2025-10": (2, Decimal("75.00"))}
    funnel = jobs.stream_campaign_funnel(spark, extract).first()
    assert (funnel["impressions"], funnel["engaged"], funnel["redeemed"], funnel["redemption_rate"]) == (2, 2, 1, 0.5)


def test_samples_and_histograms_of_the_small_tables(spark, small_dir):
    """A sample has distinct rows of the fact table; histograms hold every positive amount; sketches come close."""
    L = CleanLayer.from_path(spark, small_dir).persist_tables()
    fact = pipeline.mart_tables(L)["mart_fact_transactions"]
    drawn = reporting.sample(fact, 40).select("transaction_id").distinct()
    assert drawn.join(fact, "transaction_id", "left_semi").count() == 40
    assert drawn.exceptAll(reporting.sample(fact, 40).select("transaction_id")).isEmpty()
    bins = jobs.profile_amount_histograms(spark, small_dir).groupBy("histogram").agg(
        F.sum("count").alias("rows"), F.count("*").alias("bins")).collect()
    counted = {r["histogram"]: (r["rows"], r["bins"]) for r in bins}
    total, positive = L.transactions.count(), L.transactions.where("transaction_amount > 0").count()
    assert counted["log_amount"] == (positive, 50) and 0.985 * total <= counted["amount"][0] < 0.995 * total
    exact = {r["month"]: r["n"] for r in L.transactions.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in approx.monthly_active_customers(L.transactions).collect():
        assert r["active_customers_estimate"] == pytest.approx(exact[r["month"]], rel=0.03)
    q = approx.log_amount_quartiles(L.transactions).first()
    below = L.transactions.where((F.col("transaction_amount") > 0) & (F.log10("transaction_amount") <= q["p25_log"])).count()
    assert below == pytest.approx(positive / 4, rel=0.01)
