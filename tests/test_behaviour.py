"""Small hand-built tables with worked answers: audit, campaign metrics, segments, recommendations, edge cases.

All ids, names and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.numeric import rounded_ratio, safe_ratio
from ledgerlens.functions.text import normalise_category
from ledgerlens.operators import anomalies, business, campaigns, cleaning, metrics, quality, recommend, rfm

TS = dt.datetime(2026, 1, 1, 12, 0, 0)
TXN_SCHEMA = ("transaction_id string, customer_id string, merchant_id string, campaign_id string, "
              "transaction_date string, transaction_amount double, payment_channel string, city string, "
              "is_campaign_transaction int, discount_amount double, ingested_at timestamp")


# -- audit -------------------------------------------------------------------------------

def _audit_tables(spark, sales):
    """A shop floor of three customers, two merchants and one campaign, with the given sales."""
    customers = spark.createDataFrame([("C7", "Lisbon", "High"), ("C8", None, "Mid"), ("C9", "Porto", None)],
                                      "customer_id string, city string, income_band string")
    merchants = spark.createDataFrame([("M3", "Grocery"), ("M4", "Toys & Games")], "merchant_id string, category string")
    campaigns_df = spark.createDataFrame([("CMP5",)], "campaign_id string")
    interactions = spark.createDataFrame([("I6", "C9", "CMP5", 1, 0, 0, 0)],
                                         "interaction_id string, customer_id string, campaign_id string, "
                                         "impression int, click int, engaged int, redeemed int")
    rows = [(f"T{i}", "C7", m, c, d, a, city, TS + dt.timedelta(hours=i)) for i, m, c, d, a, city in sales]
    txn = spark.createDataFrame(rows, "transaction_id string, customer_id string, merchant_id string, campaign_id string, "
                                      "transaction_date string, transaction_amount double, city string, ingested_at timestamp")
    return {"customers": customers, "merchants": merchants, "campaigns": campaigns_df,
            "bank_transactions": txn, "campaign_interactions": interactions}


# Made-up sales, deliberately faulty: two unknown merchants, a campaign nobody ran, two refunds, a free gift,
# a thirteenth month, a date outside the window, and one sale delivered three times.
FAULTY_SALES = [
    (1, "M3", None, "2025-12-24", 18.4, "Faro"),
    (2, "M3", "CMP5", "2025-12-27", 7.25, None),
    (3, "M3", None, "2026-02-01", 3.0, "Faro"),
    (3, "M3", None, "2026-02-01", 3.0, "Faro"),
    (3, "M3", None, "2026-02-01", 3.0, "Faro"),
    (4, "M88", "CMP5", "2026-03-15", -12.0, "Faro"),
    (5, "M77", "CMP66", "2026-03-16", -2.5, "Faro"),
    (6, "M4", None, "2026-13-01", 0.0, "Faro"),
    (7, "M4", None, "2019-05-05", 9.9, "Faro"),
]


def test_audit_finds_each_issue(spark):
    report = {(r["issue"], r["dataset"], r["column"]): (r["count"], r["example"])
              for r in quality.audit_raw_data(_audit_tables(spark, FAULTY_SALES)).collect()}
    counts = {key: count for key, (count, _) in report.items()}
    assert counts[("missing_value", "customers", "income_band")] == 1
    assert counts[("missing_value", "customers", "city")] == 1
    assert counts[("missing_value", "transactions", "city")] == 1
    assert report[("orphan_fk", "transactions", "merchant_id")] == (2, "M88")
    assert report[("orphan_fk", "transactions", "campaign_id")] == (1, "CMP66")
    assert report[("duplicate_id", "transactions", "transaction_id")] == (2, "T3")
    assert report[("invalid_category", "merchants", "category")] == (1, "Toys & Games")
    assert counts[("duplicate_row", "transactions", "(all)")] == 2
    assert counts[("negative_amount", "transactions", "transaction_amount")] == 2
    assert counts[("zero_amount", "transactions", "transaction_amount")] == 1
    assert counts[("invalid_date", "transactions", "transaction_date")] == 2


def test_audit_of_good_sales_names_other_tables_only(spark):
    report = quality.audit_raw_data(_audit_tables(spark, FAULTY_SALES[:1])).collect()
    assert not [r for r in report if r["dataset"] == "transactions"]


def test_both_keys_null_is_an_orphan_merchant_but_not_campaign(spark):
    txn = spark.createDataFrame([("T1", None, None, TS)],
                                "transaction_id string, merchant_id string, campaign_id string, ingested_at timestamp")
    merchants = spark.createDataFrame([("M1",)], "merchant_id string")
    camp = spark.createDataFrame([("CMP1",)], "campaign_id string")
    m = quality.orphan_merchants(txn, merchants).collect()
    assert m[0]["count"] == 1 and m[0]["example"] is None
    assert quality.orphan_campaigns(txn, camp).count() == 0


def test_linear_fence_example_has_no_row(spark):
    txn = spark.createDataFrame([(x,) for x in (1.0, 2.0, 4.0, 10.0)], "transaction_amount double")
    assert quality.amount_fence(txn) == 16.75
    assert quality.extreme_values(txn).count() == 0


def test_reconcile_counts_duplicates_twice(spark):
    report = spark.createDataFrame([("transactions", "transaction_id", "duplicate_id", 1, "T1"),
                                    ("transactions", "(all)", "duplicate_row", 1, None),
                                    ("transactions", "transaction_amount", "zero_amount", 4, "0")],
                                   "dataset string, column string, issue string, count bigint, example string")
    ledger = spark.createDataFrame([("transactions", "duplicate_row", "T1", "copy")],
                                   "dataset string, defect_type string, record_key string, detail string")
    rows = {r["defect_type"]: r for r in quality.reconcile_defects(report, ledger).collect()}
    assert set(rows) == {"duplicate_row"}
    assert (rows["duplicate_row"]["planted"], rows["duplicate_row"]["detected"]) == (1, 2)


# -- cleaning ---------------------------------------------------------------------------------

def test_category_normalisation(spark):
    # Tab, non-breaking space and odd case are made up to exercise the stripping.
    values = ["\tfuel", "GROCERY", "shoping", "???", None, " fuel", "health care", "Travel ", "N/A"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(normalise_category("c")).collect()]
    assert got == ["Fuel", "Grocery", "Shopping", "Unknown", "Unknown", "Fuel", "Unknown", "Travel", "Unknown"]


def test_funnel_repair_orders(spark):
    df = spark.createDataFrame([(0, 1, 1, 1), (1, 0, 1, 1), (None, 1, None, 1)],
                               "impression int, click int, engaged int, redeemed int")
    cols = ["impression", "click", "engaged", "redeemed"]
    default = [tuple(r) for r in cleaning.repair_funnel(df).select(cols).collect()]
    cascade = [tuple(r) for r in cleaning.repair_funnel(df, cascade=True).select(cols).collect()]
    assert default == [(0, 0, 1, 1), (1, 0, 0, 0), (0, 0, 0, 0)]
    assert cascade == [(0, 0, 0, 0), (1, 0, 0, 0), (0, 0, 0, 0)]


def test_bad_first_copy_loses_its_good_duplicate(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    txn = spark.createDataFrame(
        [("T1", "C1", "M1", None, "2025-09-01", -5.0, "App", "X", 0, None, early),
         ("T1", "C1", "M1", None, "2025-09-01", 50.0, "App", "X", 0, None, late)], TXN_SCHEMA)
    merchants = spark.createDataFrame([("M1",)], "merchant_id string")
    camp = spark.createDataFrame([("CMP1",)], "campaign_id string")
    customers = spark.createDataFrame([("C1", "Home")], "customer_id string, city string")
    assert cleaning.clean_transactions(txn, customers, merchants, camp).count() == 0


def test_city_backfill_and_campaign_flags(spark):
    txn = spark.createDataFrame(
        [("T1", "C1", "M1", None, "2025-09-01", 10.0, "App", None, 1, 3.0, TS),
         ("T2", "C9", "M1", "CMP1", "2025-09-02", 20.0, "App", None, 0, None, TS),
         ("T3", "C1", "M1", None, "2025-09-03", 0.0, "App", "Pune ", 0, 2.0, TS)], TXN_SCHEMA)
    merchants = spark.createDataFrame([("M1",)], "merchant_id string")
    camp = spark.createDataFrame([("CMP1",)], "campaign_id string")
    customers = spark.createDataFrame([("C1", "Home")], "customer_id string, city string")
    rows = {r["transaction_id"]: r for r in cleaning.clean_transactions(txn, customers, merchants, camp).collect()}
    assert rows["T1"]["city"] == "Home" and rows["T1"]["is_campaign_transaction"] == 0
    assert rows["T1"]["discount_amount"] == Decimal("0.00")
    assert rows["T2"]["city"] == "Unknown" and rows["T2"]["is_campaign_transaction"] == 1
    assert rows["T2"]["discount_amount"] is None
    assert rows["T3"]["city"] == "Pune " and rows["T3"]["transaction_amount"] == Decimal("0.00")


# -- campaign metrics --------------------------------------------------------------------------

def _campaign_inputs(spark, funnel, sales):
    camp = spark.createDataFrame([("CMP1", "Offer", "Dining", "M1", "App", "Flat", 100.0, 5000.0)],
                                 "campaign_id string, campaign_name string, campaign_category string, "
                                 "merchant_id string, channel string, discount_type string, discount_value double, "
                                 "campaign_budget double")
    inter = spark.createDataFrame([("CMP1", *f) for f in funnel],
                                  "campaign_id string, impression int, click int, engaged int, redeemed int")
    txn = spark.createDataFrame([("CMP1", f"T{i}", Decimal(a), Decimal(d), dt.date(2026, 1, 1), "C1")
                                 for i, (a, d) in enumerate(sales)],
                                "campaign_id string, transaction_id string, transaction_amount decimal(18,2), "
                                "discount_amount decimal(18,2), transaction_date date, customer_id string")
    return campaigns.campaign_summary(camp, inter, txn).first()


def test_safe_division(spark):
    df = spark.createDataFrame([(21, 8), (None, 3), (-7, 0), (4, None)], "a long, b long")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [2.625, None, None, None]
    assert [r[0] for r in df.select(rounded_ratio("a", "b", 2)).collect()] == [2.63, None, None, None]


def test_campaign_rates_and_return(spark):
    """Of five shown four clicked, three engaged, one redeemed; 15% margin on 840 less 84 of discounts is half of 84."""
    funnel = [(1, 1, 1, 1), (1, 1, 1, 0), (1, 1, 1, 0), (1, 1, 0, 0), (1, 0, 0, 0)]
    row = _campaign_inputs(spark, funnel, [("640", "60"), ("200", "24")])
    assert (row["ctr"], row["redemption_rate"], row["roi"]) == (0.8, 0.3333, 0.5)
    assert row["campaign_revenue"] == Decimal("840.00")


def test_campaign_nobody_saw(spark):
    row = _campaign_inputs(spark, [(0, 0, 0, 0)], [("75", "0")])
    assert (row["ctr"], row["redemption_rate"], row["roi"]) == (None, None, None)


def test_discount_above_the_margin_loses(spark):
    """A margin of 60 against 240 of discounts."""
    assert _campaign_inputs(spark, [(1, 0, 0, 0)], [("400", "240")])["roi"] == -0.75


# -- segments -----------------------------------------------------------------------------------

def _scores(spark, values):
    df = spark.createDataFrame([(f"C{i:03d}", v) for i, v in enumerate(values)], "customer_id string, v long")
    out = rfm.score_column(df, "v", "s").orderBy("v", "customer_id")
    return [r["s"] for r in out.collect()]


def test_quartile_scores_are_not_ntile(spark):
    assert _scores(spark, [1, 2, 3, 4, 5, 6]) == [1, 1, 2, 3, 4, 4]
    assert _scores(spark, [1, 2, 3, 4, 5, 6, 7]) == [1, 1, 2, 2, 3, 4, 4]
    assert _scores(spark, [1, 2]) == [1, 4]
    assert _scores(spark, [7]) == [1]
    eight = _scores(spark, list(range(1, 9)))
    assert min(eight) == 1 and max(eight) == 4


def test_inverted_scores(spark):
    df = spark.createDataFrame([("ana", 30), ("bo", 2), ("cy", 11), ("di", 2), ("ed", 400)], "customer_id string, v long")
    scores = {r["customer_id"]: r["s"] for r in rfm.score_column(df, "v", "s", invert=True).collect()}
    assert scores == {"bo": 4, "di": 4, "cy": 3, "ana": 2, "ed": 1}


def test_segment_rules(spark):
    df = spark.createDataFrame([(3, 3, 4), (1, 2, 3), (2, 1, 2), (4, 2, 3)], "r int, f int, m int")
    got = [r[0] for r in df.select(rfm.segment_rule(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["High Value", "At Risk", "Low Engagement", "Regular"]


def test_rfm_aggregates(spark):
    """Three customers with one, two and three purchases; recency counts from the given day."""
    bought = {"ana": [(3, 12.5)], "bo": [(1, 40), (9, 2.25)], "cy": [(2, 1), (2, 1), (28, 5)]}
    txn = spark.createDataFrame([(who, f"{who}{i}", dt.date(2026, 2, day), Decimal(str(amount)))
                                 for who, buys in bought.items() for i, (day, amount) in enumerate(buys)],
                                "customer_id string, transaction_id string, transaction_date date, "
                                "transaction_amount decimal(18,2)")
    got = {r["customer_id"]: (r["recency_days"], r["frequency"], r["monetary"])
           for r in rfm.rfm_metrics(txn, dt.date(2026, 3, 2)).collect()}
    assert got == {"ana": (27, 1, Decimal("12.50")), "bo": (21, 2, Decimal("42.25")), "cy": (2, 3, Decimal("7.00"))}


# -- recommendations -------------------------------------------------------------------------------

def _recommend(spark, rows, engaged=()):
    txn = spark.createDataFrame([(c, f"T{i}", d, f"M_{cat}") for i, (c, d, cat) in enumerate(rows)],
                                "customer_id string, transaction_id string, transaction_date date, merchant_id string")
    merchants = spark.createDataFrame([(f"M_{c}", c) for c in {r[2] for r in rows}],
                                      "merchant_id string, category string")
    pairs = spark.createDataFrame(list(engaged), "customer_id string, campaign_category string")
    return {r["customer_id"]: r for r in recommend.from_history(txn, merchants, pairs).collect()}


def test_lately_bought_category_beats_an_older_habit(spark):
    old = [("eve", dt.date(2025, 10, day), "Grocery") for day in range(1, 7)]
    new = [("eve", dt.date(2026, 7, 20), "Healthcare"), ("eve", dt.date(2026, 7, 22), "Lifestyle"),
           ("eve", dt.date(2026, 7, 25), "Lifestyle")]
    r = _recommend(spark, old + new)["eve"]
    assert (r["recommended_category"], r["basis"], r["recent_txns"]) == ("Lifestyle", "recent_activity", 3)
    assert "2 of 3" in r["reason"] and r["engaged_in_category"] == 0


def test_older_habit_counts_when_nothing_is_recent(spark):
    old = [("gil", dt.date(2025, 11, 3), "Electronics"), ("gil", dt.date(2025, 12, 3), "Entertainment"),
           ("gil", dt.date(2026, 1, 3), "Entertainment")]
    r = _recommend(spark, old, [("gil", "Electronics")])["gil"]
    assert (r["recommended_category"], r["basis"], r["recent_txns"]) == ("Entertainment", "overall_history", 0)
    assert r["engaged_in_category"] == 0


def test_campaign_response_is_mentioned(spark):
    buys = [("ida", dt.date(2026, 7, 30), "Grocery"), ("jon", dt.date(2026, 7, 30), "Grocery")]
    got = _recommend(spark, buys, [("ida", "Grocery")])
    assert {who: r["engaged_in_category"] for who, r in got.items()} == {"ida": 1, "jon": 0}
    assert got["ida"]["reason"].startswith(got["jon"]["reason"])
    assert "engaged" in got["ida"]["reason"] and "engaged" not in got["jon"]["reason"]


def test_recent_cutoff_is_inclusive_and_ties_go_to_first_name(spark):
    on = _recommend(spark, [("C1", dt.date(2026, 5, 2), "Fuel")])["C1"]
    before = _recommend(spark, [("C1", dt.date(2026, 5, 1), "Fuel")])["C1"]
    tie = _recommend(spark, [("C1", dt.date(2026, 7, 1), "Fuel"), ("C1", dt.date(2026, 7, 2), "Dining")])["C1"]
    assert on["basis"] == "recent_activity" and before["basis"] == "overall_history"
    assert tie["recommended_category"] == "Dining"


# -- anomalies and metrics ----------------------------------------------------------------------------

def test_drop_severities(spark):
    monthly = spark.createDataFrame([("2026-01", Decimal(100)), ("2026-02", Decimal(70)), ("2026-03", Decimal(28)),
                                     ("2026-04", Decimal(0)), ("2026-05", Decimal(5))], "month string, v decimal(18,2)")
    rows = anomalies.period_drops(monthly, "v", None, -30.0, "campaign_revenue", scale=2).collect()
    assert [(r["date"], r["severity"], r["pct_change"]) for r in rows] == [
        ("2026-02", "Medium", -30.0), ("2026-03", "High", -60.0), ("2026-04", "High", -100.0)]


def test_no_anomalies_gives_an_empty_eight_column_table(spark):
    txn = spark.createDataFrame([(f"T{i}", "C1", dt.date(2026, 1, 1), Decimal(100), None) for i in range(8)],
                                "transaction_id string, customer_id string, transaction_date date, "
                                "transaction_amount decimal(18,2), campaign_id string")
    inter = spark.createDataFrame([], "interaction_date date, redeemed int, engaged int")
    out = anomalies.detect_anomalies(txn, inter)
    assert out.columns == anomalies.ANOMALY_COLUMNS and out.count() == 0


def test_null_changes_sort_first_so_first_months_lead(spark):
    rows = []
    for c in range(15):
        for m, (e, r) in enumerate([(4, 2), (4, 1)]):
            rows += [(f"CMP{c:02d}", dt.date(2026, 1 + m, 1), 1, 1 if i < r else 0) for i in range(e)]
    inter = spark.createDataFrame(rows, "campaign_id string, interaction_date date, engaged int, redeemed int")
    inter = inter.withColumns({"impression": F.lit(1), "click": F.lit(1)})
    out = business.redemption_change(inter).collect()
    assert len(out) == 15 and all(r["change"] is None for r in out)
    steep = business.redemption_change(inter, declining_only=True).collect()
    assert len(steep) == 15 and all(r["change"] == -0.25 for r in steep)


def test_weakest_campaign_is_null_without_enough_engagement(spark):
    summary = spark.createDataFrame([("CMP1", "A", 10, 0.5)],
                                    "campaign_id string, campaign_name string, engaged bigint, redemption_rate double")
    assert metrics.weakest_campaign(summary).first()["weakest_campaign"] is None


def test_exact_half_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(1, 160), (-1, 160), (1, 8), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 4)).collect()]
    assert got == [0.0063, -0.0063, 0.125, 0.6667]


def test_favourite_categories_need_no_sorting(spark):
    """Ties go to the first name, recent purchases count first, a missing category is one too, and nothing is sorted."""
    day = dt.date(2026, 7, 1)
    shops = spark.createDataFrame([("a", "Travel"), ("b", "Fuel"), ("c", None)], "merchant_id string, category string")
    sales = spark.createDataFrame(
        [(1, "a", day), (1, "b", day), (2, "a", day), *[(2, "b", dt.date(2025, 9, n)) for n in (1, 2, 3)],
         (3, "a", dt.date(2025, 9, 1)), (3, "a", dt.date(2025, 9, 2)), (3, "b", dt.date(2025, 9, 1)), (4, "c", day), (4, "b", day)],
        "customer_id int, merchant_id string, transaction_date date")
    chosen = recommend.favourite_categories(sales, shops)
    assert sorted(tuple(r) for r in chosen.collect()) == [
        (1, "Fuel", "recent_activity", 1, 2, 2), (2, "Travel", "recent_activity", 1, 1, 1),
        (3, "Travel", "overall_history", 2, 3, 0), (4, None, "recent_activity", 1, 2, 2)]
    assert "SortAggregate" not in chosen._jdf.queryExecution().executedPlan().toString()
