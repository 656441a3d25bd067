"""Jobs on what customers do next and on quality over time, against plain Python and their own laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import anomalies, clusters, drop_causes, propensity, quality, quality_history, recommend, rfm, uplift
from ledgerlens.plans import jobs
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.sources.csv_texts import parse_table


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return CleanLayer.from_path(spark, small_dir).persist_tables()


def test_the_last_month_end_gives_the_segments(clean):
    history = rfm.rfm_history(clean.transactions, rfm.month_ends()).collect()
    last = {r["customer_id"]: r for r in history if r["as_of"] == clean.end}
    assert {k: (r["recency_days"], r["monetary"], r["rfm_segment"]) for k, r in last.items()} == {
        r["customer_id"]: (r["recency_days"], r["monetary"], r["rfm_segment"]) for r in clean.rfm.collect()}
    segment = {(r["customer_id"], r["as_of"]): r["rfm_segment"] for r in history}
    days = [None, *rfm.month_ends()]
    before = dict(zip(days[1:], days))
    assert len(days) == 13
    assert all(r["previous_segment"] == segment.get((r["customer_id"], before[r["as_of"]])) for r in history)


def test_uplift_against_counting_customers(clean):
    people = {r[0] for r in clean.customers.select("customer_id").collect()}
    category = {r["merchant_id"]: r["category"] for r in clean.merchants.collect()}
    sales = [(r["customer_id"], category[r["merchant_id"]], str(r["transaction_date"])) for r in clean.transactions.collect()]
    reached: dict[str, set] = {}
    for r in clean.interactions.where("impression = 1").collect():
        reached.setdefault(r["campaign_id"], set()).add(r["customer_id"])
    got = {r["campaign_id"]: r for r in uplift.campaign_uplift(
        clean.customers, clean.transactions, clean.merchants, clean.interactions, clean.campaigns).collect()}
    dated = 0
    for c in clean.campaigns.collect():
        row, treated = got[c["campaign_id"]], reached.get(c["campaign_id"], set()) & people
        assert (row["treated"], row["control"]) == (len(treated), len(people) - len(treated))
        if c["end_date"] and c["start_date"] <= c["end_date"]:
            dated += 1
            buyers = {who for who, what, day in sales if what == c["campaign_category"]
                      and c["start_date"] <= day <= c["end_date"]} & people
            assert (row["treated_buyers"], row["control_buyers"]) == (len(buyers & treated), len(buyers - treated))
        else:
            assert row["treated_buyers"] is row["control_buyers"] is row["uplift"] is None
    assert dated > 10 and len(got) == clean.campaigns.count()


def test_quality_by_month_adds_up_to_the_audit(clean):
    by_month = quality_history.quality_over_time(clean.raw.transactions, clean.raw.merchants, clean.raw.campaigns)
    got = {(r["column"], r["issue"]): r["n"] for r in by_month.groupBy("column", "issue").agg(F.sum("count").alias("n")).collect()}
    audit = quality.audit_raw_data(clean.raw.by_name()).where("dataset = 'transactions'").collect()
    assert got == {(r["column"], r["issue"]): r["count"] for r in audit}


def test_chances_add_up_and_beat_the_overall_shares(clean):
    until = rfm.month_ends()[-2]
    sales = propensity.with_category(clean.transactions, clean.merchants)
    known, later = sales.where(F.col("transaction_date") <= F.lit(until)), sales.where(F.col("transaction_date") > F.lit(until))
    model = propensity.fit(sales, clean.merchants, until)
    chances = propensity.probabilities(clean.customers, known, model)
    sums = chances.groupBy("customer_id").agg(F.sum("probability").alias("all"), F.min("probability").alias("least")).collect()
    assert len(sums) == clean.customers.count()
    assert all(abs(r["all"] - 1) < 1e-9 and r["least"] > 0 for r in sums)
    loss, plain = propensity.mean_losses(known, later, model.shares, (model.weight, 1e12))
    assert loss < plain * 0.98


def test_customers_are_in_the_nearest_cluster(clean):
    names = clusters.MEASURES
    rows = clusters.customer_clusters(clean.rfm).join(clean.rfm.select("customer_id", *names), "customer_id").collect()
    logs = [[math.log1p(float(r[c])) for c in names] for r in rows]
    means = [sum(x) / len(rows) for x in zip(*logs)]
    devs = [math.sqrt(sum((v - m) ** 2 for v in x) / len(rows)) for x, m in zip(zip(*logs), means)]
    points = [[(v - m) / d for v, m, d in zip(p, means, devs)] for p in logs]
    groups = [[p for p, r in zip(points, rows) if r["cluster"] == k] for k in range(4)]
    assert all(groups) and len(rows) == clean.rfm.count()
    centres = [[sum(x) / len(g) for x in zip(*g)] for g in groups]
    nearest = [min(range(4), key=lambda k: math.dist(p, centres[k])) for p in points]
    assert sum(k == r["cluster"] for k, r in zip(nearest, rows)) >= 0.99 * len(rows)


def test_later_sales_do_not_shape_the_backtest(clean):
    as_of = rfm.month_ends()[-2]
    past = clean.transactions.where(F.col("transaction_date") <= F.lit(as_of))
    chosen = {r["customer_id"]: r for r in recommend.recommendations(
        clean.customers, past, clean.merchants, clean.interactions, clean.campaigns, as_of).collect()}
    category = {r["merchant_id"]: r["category"] for r in clean.merchants.collect()}
    bought: dict[str, set] = {}
    for r in clean.transactions.where(F.col("transaction_date") > F.lit(as_of)).collect():
        bought.setdefault(r["customer_id"], set()).add(category[r["merchant_id"]])
    want: dict[str, list] = {}
    for who in bought.keys() & chosen.keys():
        counts = want.setdefault(chosen[who]["basis"], [0, 0])
        counts[0] += 1
        counts[1] += chosen[who]["recommended_category"] in bought[who]
    got = recommend.backtest(clean.customers, clean.transactions, clean.merchants, as_of, clean.end).collect()
    assert {r["basis"]: [r["customers"], r["hits"]] for r in got} == want


def test_csv_texts(spark):
    """Two made-up files with their own column orders, quoted commas, quotes and line breaks, and missing values."""
    files = spark.createDataFrame([
        (1, 'merchant_id,merchant_name,category,state\nM1,"Tea, ""Co""\nLtd",Fuel,South\nM2, null ,"NA",#N/A\n'),
        (2, "state,merchant_id\nNorth,M3\nWest\n"), (3, ""), (4, None)], "file_id long, content string")
    rows = {r["merchant_id"]: r for r in parse_table(files, "merchants").collect()}
    assert rows["M1"]["merchant_name"] == 'Tea, "Co"\nLtd' and rows["M1"]["state"] == "South"
    assert (rows["M2"]["merchant_name"], rows["M2"]["category"], rows["M2"]["state"]) == (" null ", None, None)
    assert rows["M3"]["state"] == "North" and rows[None]["state"] == "West" and len(rows) == 4


def test_the_audit_finds_what_was_planted(spark, small_dir):
    rows = jobs.audit_self_test(spark, small_dir).collect()
    assert len({(r["dataset"], r["column"], r["issue"]) for r in rows}) == len(rows) == 10
    assert all(r["found"] >= r["planted"] for r in rows) and sum(r["planted"] > 0 for r in rows) >= 8


def test_stream_and_batch_reject_the_same(spark, small_dir):
    rows = jobs.stream_quarantine(spark, small_dir).collect()
    assert rows and all(r["stream_rows"] == r["batch_rows"] > 0 for r in rows)


def test_causes_add_up_to_the_drop(clean):
    """The contributions of each dimension sum to the change of the flagged month."""
    L = clean
    flags = {(r["metric"], r["date"]): r for r in anomalies.detect_anomalies(L.transactions, L.interactions)
             .where("entity = 'ALL_CAMPAIGNS'").collect()}
    causes = drop_causes.explain_campaign_drops(L.transactions, L.interactions, L.campaigns, L.rfm)
    sums = causes.groupBy("metric", "month", "dimension").agg(F.sum("contribution").alias("change")).collect()
    assert len(sums) == 5 * len(flags) > 0
    for r in sums:
        flag = flags[r["metric"], r["month"]]
        assert r["change"] == pytest.approx(flag["current_value"] - flag["baseline"], abs=2e-4)
