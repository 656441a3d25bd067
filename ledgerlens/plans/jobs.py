"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables, and returns a DataFrame.

Jobs that must write their outputs keep one folder per extract inside the
shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    anomalies,
    approx,
    attribution,
    business,
    campaigns,
    clusters,
    defects,
    drop_causes,
    marts,
    metrics,
    narrative,
    profiling,
    propensity,
    quality,
    quality_history,
    recommend,
    reporting,
    rfm,
    uplift,
)
from ledgerlens.plans import increments, pipeline
from ledgerlens.plans import sql_views
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.sources.csv_texts import parse_table
from ledgerlens.sources.raw import as_raw, drop_row_id, read_raw
from ledgerlens.sources.storage import materialise, shared_dir, write_table
from ledgerlens.streaming import customers as customer_merge
from ledgerlens.streaming import funnel as funnel_stream
from ledgerlens.streaming import transactions as txn_stream


def layer(spark: SparkSession, raw_dir: str) -> CleanLayer:
    return CleanLayer.from_path(spark, raw_dir)


def out_dir(spark: SparkSession, raw_dir: str, label: str) -> str:
    """The output folder of a writing job over one extract: the same for every run, so a rerun replaces or resumes."""
    tag = hashlib.sha1(raw_dir.encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/ledgerlens-{label}-{tag}"


def _summary(L: CleanLayer) -> DataFrame:
    return campaigns.campaign_summary(L.campaigns, L.interactions, L.transactions)


def _fact(L: CleanLayer) -> DataFrame:
    return marts.fact_transactions(L.transactions, L.customers, L.merchants, L.rfm)


# -- cleaning ------------------------------------------------------------------------

def clean_customers(spark, raw_dir):
    return layer(spark, raw_dir).customers


def clean_merchants(spark, raw_dir):
    return layer(spark, raw_dir).merchants


def clean_interactions(spark, raw_dir):
    return layer(spark, raw_dir).interactions


def clean_funnel_cascade(spark, raw_dir):
    return layer(spark, raw_dir).interactions_cascade


def clean_stats(spark, raw_dir):
    return layer(spark, raw_dir).stats


def clean_transactions(spark, raw_dir):
    """Write all five clean tables and the counters; return the clean transactions as written."""
    target = out_dir(spark, raw_dir, "clean")
    paths = pipeline.write_clean_layer(layer(spark, raw_dir).persist_tagged(), target)
    return spark.read.parquet(paths["clean_transactions"])


def incremental_load(spark, raw_dir):
    """Load the transactions month of landing by month of landing; how each delivery revised each month's revenue."""
    return increments.incremental_load(layer(spark, raw_dir), out_dir(spark, raw_dir, "increments"))


def quarantine_transactions(spark, raw_dir):
    return layer(spark, raw_dir).quarantine


def load_clean_tables(spark, raw_dir):
    return pipeline.load_clean_tables(layer(spark, raw_dir).persist_tables(), out_dir(spark, raw_dir, "warehouse"))


# -- audit -------------------------------------------------------------------------------

def audit_raw_data(spark, raw_dir):
    """Write the audit report as a table and return it."""
    raw = read_raw(spark, raw_dir)
    path = out_dir(spark, raw_dir, "dq-report")
    write_table(quality.audit_raw_data(raw.by_name()), path)
    return spark.read.parquet(path).orderBy("dataset", "issue", "column")


def reconcile_defects(spark, raw_dir):
    raw = read_raw(spark, raw_dir)
    return quality.reconcile_defects(quality.audit_raw_data(raw.by_name()), raw.defect_log)


def dq_missing_values(spark, raw_dir):
    return quality.missing_values(read_raw(spark, raw_dir).by_name())


def dq_duplicate_ids(spark, raw_dir):
    return quality.duplicate_ids(read_raw(spark, raw_dir).transactions)


def dq_duplicate_rows(spark, raw_dir):
    return quality.duplicate_rows(read_raw(spark, raw_dir).transactions)


def dq_orphan_merchants(spark, raw_dir):
    raw = read_raw(spark, raw_dir)
    return quality.orphan_merchants(raw.transactions, raw.merchants)


def dq_orphan_campaigns(spark, raw_dir):
    raw = read_raw(spark, raw_dir)
    return quality.orphan_campaigns(raw.transactions, raw.campaigns)


def dq_invalid_category(spark, raw_dir):
    return quality.invalid_categories(read_raw(spark, raw_dir).merchants)


def dq_negative_amounts(spark, raw_dir):
    return quality.negative_amounts(read_raw(spark, raw_dir).transactions)


def dq_zero_amounts(spark, raw_dir):
    return quality.zero_amounts(read_raw(spark, raw_dir).transactions)


def dq_extreme_values(spark, raw_dir):
    return quality.extreme_values(read_raw(spark, raw_dir).transactions)


def dq_invalid_dates(spark, raw_dir):
    return quality.invalid_dates(read_raw(spark, raw_dir).transactions)


def dq_constraints(spark, raw_dir):
    return quality.constraint_violations(layer(spark, raw_dir).tables())


def _write_extract(folder: str, tables: dict[str, DataFrame]) -> None:
    for name, table in tables.items():
        write_table(drop_row_id(table), f"{folder}/{name}.parquet")


def inject_defects(spark, raw_dir):
    """Plant defects into the raw tables; return the ledger of what was planted.

    The planted tables and the ledger are written as an extract, which the audit can read like any other.
    """
    folder = out_dir(spark, raw_dir, "planted")
    tables, ledger = defects.plant(read_raw(spark, raw_dir).by_name())
    _write_extract(folder, tables | {"defect_log": ledger})
    return spark.read.parquet(f"{folder}/defect_log.parquet")


def audit_self_test(spark, raw_dir):
    """Plant every kind of defect in the clean tables, audit them, and compare what was planted with what was found."""
    L = layer(spark, raw_dir)
    clean = {"bank_transactions" if name == "transactions" else name: table for name, table in L.tables().items()}
    landed = F.col("transaction_date").cast("timestamp")  # clean sales no longer say when they landed
    clean["bank_transactions"] = clean["bank_transactions"].withColumn("ingested_at", landed)
    folder = out_dir(spark, raw_dir, "self-test")
    tables, ledger = defects.plant({name: as_raw(table, name) for name, table in clean.items()}, defects.last_two_digits)
    _write_extract(folder, tables | {"defect_log": ledger})
    planted = read_raw(spark, folder)
    return defects.planted_against_found(spark, planted.defect_log, quality.audit_raw_data(planted.by_name()))


def quality_over_time(spark, raw_dir):
    raw = read_raw(spark, raw_dir)
    return quality_history.quality_over_time(raw.transactions, raw.merchants, raw.campaigns)


# -- business questions ----------------------------------------------------------------------

def totals(spark, raw_dir):
    return business.totals(layer(spark, raw_dir).transactions)


def monthly_revenue(spark, raw_dir):
    return business.monthly_revenue(layer(spark, raw_dir).transactions)


def category_revenue(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.category_revenue(L.transactions, L.merchants)


def top_merchants(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.top_merchants(L.transactions, L.merchants)


def top_merchants_per_category(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.top_merchants_per_category(L.transactions, L.merchants)


def top_customers(spark, raw_dir):
    return business.top_customers(layer(spark, raw_dir).transactions)


def income_bands(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.income_bands(L.customers, L.transactions)


def campaign_revenue(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.campaign_revenue(L.campaigns, L.transactions)


def campaign_funnel(spark, raw_dir):
    return business.campaign_funnel(layer(spark, raw_dir).interactions)


def strong_campaigns(spark, raw_dir):
    return business.strong_campaigns(layer(spark, raw_dir).interactions)


def channel_funnel(spark, raw_dir):
    return business.channel_funnel(layer(spark, raw_dir).interactions)


def mom_growth(spark, raw_dir):
    return business.mom_growth(layer(spark, raw_dir).transactions)


def redemption_change(spark, raw_dir):
    return business.redemption_change(layer(spark, raw_dir).interactions)


def declining_redemption(spark, raw_dir):
    return business.redemption_change(layer(spark, raw_dir).interactions, declining_only=True)


def campaign_split(spark, raw_dir):
    return business.campaign_split(layer(spark, raw_dir).transactions)


def merchant_campaign_share(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.merchant_campaign_share(L.transactions, L.merchants)


def repeat_customers(spark, raw_dir):
    return business.repeat_customers(layer(spark, raw_dir).transactions)


def segment_value(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.segment_value(L.customers, L.rfm, L.transactions)


def category_rank(spark, raw_dir):
    L = layer(spark, raw_dir)
    return business.category_rank(L.transactions, L.merchants)


# -- segments and campaigns ----------------------------------------------------------------------

def rfm_segments(spark, raw_dir):
    """Replace the derived segment table in full and return it."""
    path = out_dir(spark, raw_dir, "rfm")
    write_table(layer(spark, raw_dir).rfm, path)
    return spark.read.parquet(path)


def rfm_profile(spark, raw_dir):
    return rfm.rfm_profile(layer(spark, raw_dir).rfm)


def campaign_summary(spark, raw_dir):
    """Write the campaign summary and its five companion tables; return the summary."""
    L = layer(spark, raw_dir).persist_tables()
    target = out_dir(spark, raw_dir, "campaigns")
    write_table(_summary(L), f"{target}/campaign_summary")
    summary = spark.read.parquet(f"{target}/campaign_summary")
    write_table(campaigns.campaign_by_category(summary), f"{target}/campaign_by_category")
    write_table(campaigns.campaign_by_channel(summary), f"{target}/campaign_by_channel")
    write_table(campaigns.campaign_by_month(L.transactions), f"{target}/campaign_by_month")
    write_table(campaigns.campaign_by_segment(L.transactions, L.rfm), f"{target}/campaign_by_segment")
    write_table(campaigns.merchant_performance(L.transactions, L.merchants), f"{target}/merchant_performance")
    return summary


def campaign_by_category(spark, raw_dir):
    return campaigns.campaign_by_category(_summary(layer(spark, raw_dir)))


def campaign_by_channel(spark, raw_dir):
    return campaigns.campaign_by_channel(_summary(layer(spark, raw_dir)))


def campaign_by_month(spark, raw_dir):
    return campaigns.campaign_by_month(layer(spark, raw_dir).transactions)


def campaign_by_segment(spark, raw_dir):
    L = layer(spark, raw_dir)
    return campaigns.campaign_by_segment(L.transactions, L.rfm)


def merchant_performance(spark, raw_dir):
    L = layer(spark, raw_dir)
    return campaigns.merchant_performance(L.transactions, L.merchants)


# -- anomalies ------------------------------------------------------------------------------------

def amount_anomalies(spark, raw_dir):
    return anomalies.amount_anomalies(layer(spark, raw_dir).transactions)


def revenue_drops(spark, raw_dir):
    return anomalies.revenue_drops(layer(spark, raw_dir).transactions)


def redemption_drops(spark, raw_dir):
    return anomalies.redemption_drops(layer(spark, raw_dir).interactions)


def detect_anomalies(spark, raw_dir):
    """Write the anomalies table and return it."""
    L = layer(spark, raw_dir)
    path = out_dir(spark, raw_dir, "anomalies")
    write_table(anomalies.detect_anomalies(L.transactions, L.interactions), path)
    return spark.read.parquet(path)


def explain_campaign_drops(spark, raw_dir):
    """Split each flagged monthly drop by what caused it."""
    L = layer(spark, raw_dir).persist_tables()
    return drop_causes.explain_campaign_drops(L.transactions, L.interactions, L.campaigns, L.rfm)


def anomaly_counts(spark, raw_dir):
    L = layer(spark, raw_dir)
    return anomalies.anomaly_counts(anomalies.detect_anomalies(L.transactions, L.interactions))


# -- recommendations ----------------------------------------------------------------------------------

def engaged_pairs(spark, raw_dir):
    L = layer(spark, raw_dir)
    return recommend.engaged_pairs(L.interactions, L.campaigns)


def recommendations_from_history(spark, raw_dir):
    L = layer(spark, raw_dir)
    return recommend.from_history(L.transactions, L.merchants, recommend.engaged_pairs(L.interactions, L.campaigns))


def cold_start_recommendations(spark, raw_dir):
    L = layer(spark, raw_dir)
    return recommend.cold_start(L.customers, L.transactions, L.merchants)


def _recommendations(L: CleanLayer) -> DataFrame:
    return recommend.recommendations(L.customers, L.transactions, L.merchants, L.interactions, L.campaigns)


def recommendations(spark, raw_dir):
    """Write the recommendations table and return it."""
    path = out_dir(spark, raw_dir, "recommendations")
    write_table(_recommendations(layer(spark, raw_dir)), path)
    return spark.read.parquet(path)


def recommendation_basis_counts(spark, raw_dir):
    return recommend.basis_counts(_recommendations(layer(spark, raw_dir)))


# -- headline metrics and marts -------------------------------------------------------------------------

def kpi_document(spark, raw_dir):
    """Write the metrics document as JSON with NULL fields kept; return it as read back."""
    path = out_dir(spark, raw_dir, "kpi")
    pipeline.write_kpi_document(pipeline.build_kpi_document(layer(spark, raw_dir).persist_tables()), path)
    return pipeline.read_kpi_document(spark, path)


def kpi_narratives(spark, raw_dir):
    """Write every campaign's and merchant's measures in words as a table, and return it."""
    L = layer(spark, raw_dir)
    path = out_dir(spark, raw_dir, "narratives")
    write_table(narrative.kpi_narratives(_summary(L), campaigns.merchant_performance(L.transactions, L.merchants)), path)
    return spark.read.parquet(path)


def insight_summary(spark, raw_dir):
    return metrics.insight_summary(pipeline.build_kpi_document(layer(spark, raw_dir).persist_tables()))


def redemption_rate(spark, raw_dir):
    return metrics.redemption_rate(layer(spark, raw_dir).interactions)


def latest_growth(spark, raw_dir):
    return metrics.latest_growth(layer(spark, raw_dir).transactions)


def top_segment(spark, raw_dir):
    L = layer(spark, raw_dir)
    return metrics.top_segment(L.transactions, L.rfm)


def fact_transactions(spark, raw_dir):
    return _fact(layer(spark, raw_dir))


def dim_customers(spark, raw_dir):
    L = layer(spark, raw_dir)
    return marts.dim_customers(L.customers, L.rfm)


def kpi_summary(spark, raw_dir):
    L = layer(spark, raw_dir)
    return marts.kpi_summary(L.transactions, L.interactions)


def rfm_summary(spark, raw_dir):
    L = layer(spark, raw_dir)
    return marts.rfm_summary(_fact(L), L.rfm)


def publish_marts(spark, raw_dir):
    """Materialise the clean layer once, then write the eleven reporting tables."""
    L = layer(spark, raw_dir).persist_tables()
    return pipeline.publish_marts(L, out_dir(spark, raw_dir, "marts"))


def export_csv_reports(spark, raw_dir):
    """Export the reporting tables as CSV; return the control totals of what can be read back."""
    return pipeline.export_marts(layer(spark, raw_dir).persist_tables(), out_dir(spark, raw_dir, "csv"))


def run_all(spark, raw_dir):
    return pipeline.run_all(spark, raw_dir, out_dir(spark, raw_dir, "run"))


def run_for_window(spark, raw_dir, start: dt.date = dt.date(2025, 10, 1), end: dt.date = dt.date(2026, 3, 31)):
    """Run the whole chain for another business window, by default the winter half-year; count what each job found."""
    return pipeline.window_report(spark, raw_dir, out_dir(spark, raw_dir, f"run-{start}-{end}"), start, end)


def import_csv_extract(spark, raw_dir):
    """Import the tables delivered as CSV texts, write them as an extract, and return its reporting fact table."""
    files = spark.read.parquet(f"{raw_dir.rstrip('/')}/csv_extract.parquet")
    folder = out_dir(spark, raw_dir, "csv-import")
    names = {"bank_transactions": "transactions"}
    _write_extract(folder, {name: parse_table(files.where(F.col("dataset") == names.get(name, name)), name) for name in (
        "customers", "merchants", "campaigns", "bank_transactions", "campaign_interactions")})
    return fact_transactions(spark, folder)


# -- reporting and profiles ------------------------------------------------------------------------------

def report_sample(spark, raw_dir):
    return reporting.sample(_fact(layer(spark, raw_dir)))


def report_segment_rollup(spark, raw_dir):
    return reporting.segment_rollup(_fact(layer(spark, raw_dir)))


def report_lookup(spark, raw_dir):
    L = layer(spark, raw_dir)
    return reporting.lookup_income_band(L.transactions, marts.dim_customers(L.customers, L.rfm))


def report_summary_cards(spark, raw_dir):
    return reporting.summary_cards(_fact(layer(spark, raw_dir)))


def report_measures(spark, raw_dir):
    L = layer(spark, raw_dir)
    return reporting.measures(_fact(L), _summary(L))


def report_segment_category_matrix(spark, raw_dir):
    return reporting.segment_category_matrix(_fact(layer(spark, raw_dir)))


def report_spend_bins(spark, raw_dir):
    return reporting.spend_bins(_fact(layer(spark, raw_dir)))


def report_campaign_portfolio(spark, raw_dir):
    return reporting.campaign_portfolio(_summary(layer(spark, raw_dir)))


def report_customer_cards(spark, raw_dir):
    L = layer(spark, raw_dir)
    return reporting.customer_cards(marts.dim_customers(L.customers, L.rfm), marts.kpi_summary(L.transactions, L.interactions),
                                    marts.rfm_summary(_fact(L), L.rfm))


def report_top_campaign_names(spark, raw_dir):
    return reporting.top_names(_summary(layer(spark, raw_dir)), "campaign_name", "campaign_revenue")


def report_underperformers(spark, raw_dir):
    return reporting.underperformers(_summary(layer(spark, raw_dir)))


def report_redemption_vs_roi(spark, raw_dir):
    return reporting.redemption_vs_roi(_summary(layer(spark, raw_dir)))


def profile_row_counts(spark, raw_dir):
    L = layer(spark, raw_dir)
    return profiling.row_counts(L.raw.by_name(), L.tables())


def profile_raw_nulls(spark, raw_dir):
    return profiling.raw_nulls(read_raw(spark, raw_dir).by_name())


def profile_rare_categories(spark, raw_dir):
    return profiling.rare_categories(read_raw(spark, raw_dir).merchants)


def profile_amount_histograms(spark, raw_dir):
    return profiling.amount_histograms(layer(spark, raw_dir).transactions)


def profile_seasonality(spark, raw_dir):
    return profiling.seasonality(_fact(layer(spark, raw_dir)))


def profile_income_spend(spark, raw_dir):
    L = layer(spark, raw_dir)
    return profiling.income_spend(L.customers, L.transactions)


def profile_segment_revenue(spark, raw_dir):
    L = layer(spark, raw_dir)
    return profiling.segment_revenue(L.transactions, L.rfm)


# -- attribution and sketches ------------------------------------------------------------------------------

def attribute_campaigns(spark, raw_dir):
    L = layer(spark, raw_dir)
    return attribution.attribute_campaigns(L.transactions, L.merchants, L.campaigns)


def attribute_discounts(spark, raw_dir):
    L = layer(spark, raw_dir)
    return attribution.attribute_discounts(L.transactions, L.campaigns)


def approx_monthly_active_customers(spark, raw_dir):
    return approx.monthly_active_customers(layer(spark, raw_dir).transactions)


def approx_amount_quartiles(spark, raw_dir):
    return approx.log_amount_quartiles(layer(spark, raw_dir).transactions)


# -- streams and merges --------------------------------------------------------------------------------------

def stream_clean_transactions(spark, raw_dir, monthly: bool = False, max_files_per_trigger: int | None = None):
    """Run the cleaning stream over the landed transactions; return the accumulated clean rows."""
    L = layer(spark, raw_dir)
    root = out_dir(spark, raw_dir, "stream-txn")
    q = txn_stream.run_transaction_stream(spark, raw_dir, root, L.customers, L.raw.merchants, L.raw.campaigns,
                                          max_files_per_trigger=max_files_per_trigger, monthly=monthly)
    q.awaitTermination()
    return txn_stream.read_stream_outputs(spark, root)["clean"]


def stream_quarantine(spark, raw_dir):
    """Run the cleaning stream and set its rejected records against those of the batch job."""
    L = layer(spark, raw_dir)
    root = out_dir(spark, raw_dir, "stream-quarantine")
    txn_stream.run_transaction_stream(spark, raw_dir, root, L.customers, L.raw.merchants, L.raw.campaigns).awaitTermination()
    return txn_stream.against_batch(txn_stream.read_stream_outputs(spark, root)["quarantine"], L.quarantine)


def stream_monthly_revenue(spark, raw_dir):
    """Run the cleaning stream with running monthly totals; return the month table."""
    L = layer(spark, raw_dir)
    root = out_dir(spark, raw_dir, "stream-month")
    q = txn_stream.run_transaction_stream(spark, raw_dir, root, L.customers, L.raw.merchants, L.raw.campaigns,
                                          monthly=True)
    q.awaitTermination()
    return txn_stream.read_stream_outputs(spark, root)["monthly_revenue"].orderBy("month")


def stream_campaign_funnel(spark, raw_dir):
    """Run the funnel stream over the landed interactions; return the funnel table."""
    raw = read_raw(spark, raw_dir)
    root = out_dir(spark, raw_dir, "stream-funnel")
    q = funnel_stream.run_funnel_stream(spark, raw_dir, root, raw.customers, raw.campaigns)
    q.awaitTermination()
    return funnel_stream.read_funnel(spark, root).orderBy("campaign_id")


def upsert_customers(spark, raw_dir):
    """Merge the delivered customers into a fresh dimension in updated_at order, then once more; return it."""
    raw = read_raw(spark, raw_dir)
    path = out_dir(spark, raw_dir, "dim-customers")
    customer_merge.merge_in_order(spark, path, raw.customers)
    customer_merge.merge_customers(spark, path, raw.customers)
    return customer_merge.read_dimension(spark, path)


# -- building blocks published on their own ------------------------------------------------------

def rfm_metrics(spark, raw_dir):
    """Per active customer: last purchase date, recency in days, frequency and spend."""
    m = rfm.rfm_metrics(layer(spark, raw_dir).transactions)
    return m.select("customer_id", F.col("last_txn").alias("last_transaction_date"), "recency_days", "frequency",
                    "monetary")


def kpi_totals(spark, raw_dir):
    return metrics.kpi_totals(layer(spark, raw_dir).transactions)


def kpi_top_category(spark, raw_dir):
    L = layer(spark, raw_dir)
    return metrics.top_category(L.transactions, L.merchants)


def kpi_top_campaign(spark, raw_dir):
    return metrics.top_campaign(_summary(layer(spark, raw_dir))).select("top_campaign.*")


def kpi_weakest_campaign(spark, raw_dir):
    return metrics.weakest_campaign(_summary(layer(spark, raw_dir))).select("weakest_campaign.*")


def dim_campaigns(spark, raw_dir):
    return marts.dim_campaigns(layer(spark, raw_dir).campaigns)


def monthly_revenue_mart(spark, raw_dir):
    return marts.monthly_revenue_mart(layer(spark, raw_dir).transactions)


def category_revenue_mart(spark, raw_dir):
    L = layer(spark, raw_dir)
    return marts.category_revenue_mart(L.transactions, L.merchants)


def report_category_month_pivot(spark, raw_dir):
    return reporting.category_month_pivot(_fact(layer(spark, raw_dir)))


def report_top_merchant_names(spark, raw_dir):
    return reporting.top_names(_fact(layer(spark, raw_dir)), "merchant_name", "transaction_amount",
                               count_name="transactions")


def sql_campaign_sales(spark, raw_dir):
    """Campaign sales through Spark SQL over the clean layer registered as temporary views."""
    sql_views.register_clean_views(layer(spark, raw_dir))
    return spark.sql(sql_views.CAMPAIGN_SALES_SQL)


# -- what customers do next ----------------------------------------------------------------------

def rfm_history(spark, raw_dir):
    """Scores and segments at every month end of the business window."""
    L = layer(spark, raw_dir)
    return rfm.rfm_history(L.transactions, rfm.month_ends(L.start, L.end))


def campaign_uplift(spark, raw_dir):
    L = layer(spark, raw_dir)
    return uplift.campaign_uplift(L.customers, L.transactions, L.merchants, L.interactions, L.campaigns, L.start, L.end)


def _last_month(L: CleanLayer) -> dt.date:
    """The day before the last month of the business window: what comes after it is the test."""
    return L.end.replace(day=1) - dt.timedelta(days=1)


def recommendation_backtest(spark, raw_dir):
    """Test the recommendations on the last month of the business window."""
    L = layer(spark, raw_dir)
    sales = materialise(L.transactions, "clean-transactions")
    return recommend.backtest(L.customers, sales, L.merchants, _last_month(L), L.end)


def category_propensity(spark, raw_dir):
    """Write the model and its quality on the last month beside that of the overall shares; return all chances."""
    L = layer(spark, raw_dir)
    until, target = _last_month(L), out_dir(spark, raw_dir, "propensity")
    sales = materialise(propensity.with_category(L.transactions, L.merchants), "categorised-sales")
    known = sales.where(F.col("transaction_date") <= F.lit(until))
    model = propensity.fit(known, L.merchants, until)
    write_table(spark.createDataFrame([(c, s, model.weight) for c, s in model.shares.items()],
                                      "category string, share double, weight double"), f"{target}/model")
    later = sales.where(F.col("transaction_date") > F.lit(until)).join(L.customers, "customer_id", "left_semi")
    # A weight without bound leaves nothing but the overall shares.
    loss, shares_loss = propensity.mean_losses(known, later, model.shares, (model.weight, 1e12))
    write_table(spark.createDataFrame([(loss, shares_loss)], "loss double, overall_shares_loss double"), f"{target}/quality")
    return propensity.probabilities(L.customers, known, model)


def customer_clusters(spark, raw_dir):
    """Write the number of customers per segment and cluster; return each customer's."""
    target = out_dir(spark, raw_dir, "clusters")
    write_table(clusters.customer_clusters(layer(spark, raw_dir).rfm), f"{target}/customers")
    clustered = spark.read.parquet(f"{target}/customers")
    write_table(clusters.cluster_sizes(clustered), f"{target}/sizes")
    return clustered
