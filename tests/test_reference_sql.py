"""Every query with a reference SQL statement returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, data_dir
from ledgerlens.operators import (
    anomalies as A,
    anomalies_sql as AS,
    drop_causes as DC,
    attribution as AT,
    business as B,
    business_sql as BS,
    campaigns as C,
    campaigns_sql as CS,
    cleaning_sql as CLS,
    marts as M,
    metrics as K,
    profiling as P,
    quality as Q,
    quality_sql as QS,
    recommend as R,
    recommend_sql as RS,
    reporting as RP,
    reporting_sql as RPS,
)
from ledgerlens.operators import rfm
from ledgerlens.plans import sql_views as SV
from ledgerlens.plans.layer import CleanLayer

ANOMALY_COLS = ["entity", "metric", "date", "current_value", "baseline", "pct_change", "severity"]
REC_COLS = ["customer_id", "recommended_category", "basis", "recent_txns", "engaged_in_category"]


def _summary(L):
    return C.campaign_summary(L.campaigns, L.interactions, L.transactions)


def _campaign_sales_through_views(L):
    SV.register_clean_views(L)
    return L.spark.sql(SV.CAMPAIGN_SALES_SQL)


def _fact(L):
    return M.fact_transactions(L.transactions, L.customers, L.merchants, L.rfm)


CASES = {
    "clean_customers": (lambda L: L.customers, CLS.CLEAN_CUSTOMERS_SQL),
    "clean_merchants": (lambda L: L.merchants, CLS.CLEAN_MERCHANTS_SQL),
    "clean_transactions": (lambda L: L.transactions, CLS.CLEAN_TRANSACTIONS_SQL),
    "clean_interactions": (lambda L: L.interactions, CLS.CLEAN_INTERACTIONS_SQL),
    "clean_funnel_cascade": (lambda L: L.interactions_cascade, CLS.CLEAN_FUNNEL_CASCADE_SQL),
    "quarantine": (lambda L: L.quarantine, CLS.QUARANTINE_SQL),
    "clean_stats": (lambda L: L.stats, CLS.CLEAN_STATS_SQL),
    "missing_values": (lambda L: Q.missing_values(L.raw.by_name()), QS.MISSING_VALUES_SQL),
    "duplicate_ids": (lambda L: Q.duplicate_ids(L.raw.transactions), QS.DUPLICATE_IDS_SQL),
    "duplicate_rows": (lambda L: Q.duplicate_rows(L.raw.transactions), QS.DUPLICATE_ROWS_SQL),
    "orphan_merchants": (lambda L: Q.orphan_merchants(L.raw.transactions, L.raw.merchants), QS.ORPHAN_MERCHANTS_SQL),
    "orphan_campaigns": (lambda L: Q.orphan_campaigns(L.raw.transactions, L.raw.campaigns), QS.ORPHAN_CAMPAIGNS_SQL),
    "invalid_category": (lambda L: Q.invalid_categories(L.raw.merchants), QS.INVALID_CATEGORY_SQL),
    "negative_amounts": (lambda L: Q.negative_amounts(L.raw.transactions), QS.NEGATIVE_AMOUNTS_SQL),
    "zero_amounts": (lambda L: Q.zero_amounts(L.raw.transactions), QS.ZERO_AMOUNTS_SQL),
    "extreme_values": (lambda L: Q.extreme_values(L.raw.transactions), QS.EXTREME_VALUES_SQL),
    "invalid_dates": (lambda L: Q.invalid_dates(L.raw.transactions), QS.INVALID_DATES_SQL),
    "audit": (lambda L: Q.audit_raw_data(L.raw.by_name()).drop("recommended_action"), QS.AUDIT_SQL),
    "reconcile": (lambda L: Q.reconcile_defects(Q.audit_raw_data(L.raw.by_name()), L.raw.defect_log),
                  QS.RECONCILE_SQL),
    "constraints": (lambda L: Q.constraint_violations(L.tables()), QS.CONSTRAINTS_SQL),
    "raw_nulls": (lambda L: P.raw_nulls(L.raw.by_name()), QS.RAW_NULLS_SQL),
    "totals": (lambda L: B.totals(L.transactions), BS.TOTALS_SQL),
    "monthly_revenue": (lambda L: B.monthly_revenue(L.transactions), BS.MONTHLY_REVENUE_SQL),
    "category_revenue": (lambda L: B.category_revenue(L.transactions, L.merchants), BS.CATEGORY_REVENUE_SQL),
    "top_merchants": (lambda L: B.top_merchants(L.transactions, L.merchants), BS.TOP_MERCHANTS_SQL),
    "top_merchants_per_category": (lambda L: B.top_merchants_per_category(L.transactions, L.merchants),
                                   BS.TOP_MERCHANTS_PER_CATEGORY_SQL),
    "top_customers": (lambda L: B.top_customers(L.transactions), BS.TOP_CUSTOMERS_SQL),
    "income_bands": (lambda L: B.income_bands(L.customers, L.transactions), BS.INCOME_BANDS_SQL),
    "campaign_revenue": (lambda L: B.campaign_revenue(L.campaigns, L.transactions), BS.CAMPAIGN_REVENUE_SQL),
    "campaign_funnel": (lambda L: B.campaign_funnel(L.interactions), BS.CAMPAIGN_FUNNEL_SQL),
    "strong_campaigns": (lambda L: B.strong_campaigns(L.interactions), BS.STRONG_CAMPAIGNS_SQL),
    "channel_funnel": (lambda L: B.channel_funnel(L.interactions), BS.CHANNEL_FUNNEL_SQL),
    "mom_growth": (lambda L: B.mom_growth(L.transactions), BS.MOM_GROWTH_SQL),
    "redemption_change": (lambda L: B.redemption_change(L.interactions), BS.REDEMPTION_CHANGE_SQL),
    "declining_redemption": (lambda L: B.redemption_change(L.interactions, declining_only=True),
                             BS.DECLINING_REDEMPTION_SQL),
    "campaign_split": (lambda L: B.campaign_split(L.transactions), BS.CAMPAIGN_SPLIT_SQL),
    "merchant_campaign_share": (lambda L: B.merchant_campaign_share(L.transactions, L.merchants),
                                BS.MERCHANT_CAMPAIGN_SHARE_SQL),
    "repeat_customers": (lambda L: B.repeat_customers(L.transactions), BS.REPEAT_CUSTOMERS_SQL),
    "segment_value": (lambda L: B.segment_value(L.customers, L.rfm, L.transactions), BS.SEGMENT_VALUE_SQL),
    "category_rank": (lambda L: B.category_rank(L.transactions, L.merchants), BS.CATEGORY_RANK_SQL),
    "rfm_segments": (lambda L: L.rfm, BS.RFM_SEGMENTS_SQL),
    "campaign_summary": (_summary, CS.CAMPAIGN_SUMMARY_SQL),
    "campaign_by_category": (lambda L: C.campaign_by_category(_summary(L)), CS.CAMPAIGN_BY_CATEGORY_SQL),
    "campaign_by_channel": (lambda L: C.campaign_by_channel(_summary(L)), CS.CAMPAIGN_BY_CHANNEL_SQL),
    "campaign_by_month": (lambda L: C.campaign_by_month(L.transactions), CS.CAMPAIGN_BY_MONTH_SQL),
    "campaign_by_segment": (lambda L: C.campaign_by_segment(L.transactions, L.rfm), CS.CAMPAIGN_BY_SEGMENT_SQL),
    "merchant_performance": (lambda L: C.merchant_performance(L.transactions, L.merchants),
                             CS.MERCHANT_PERFORMANCE_SQL),
    "amount_anomalies": (lambda L: A.amount_anomalies(L.transactions).select(ANOMALY_COLS), AS.AMOUNT_ANOMALIES_SQL),
    "revenue_drops": (lambda L: A.revenue_drops(L.transactions).select(ANOMALY_COLS), AS.REVENUE_DROPS_SQL),
    "redemption_drops": (lambda L: A.redemption_drops(L.interactions).select(ANOMALY_COLS),
                         AS.REDEMPTION_DROPS_SQL),
    "anomaly_counts": (lambda L: A.anomaly_counts(A.detect_anomalies(L.transactions, L.interactions)),
                       AS.ANOMALY_COUNTS_SQL),
    "engaged_pairs": (lambda L: R.engaged_pairs(L.interactions, L.campaigns), RS.ENGAGED_PAIRS_SQL),
    "recommendations": (lambda L: R.recommendations(L.customers, L.transactions, L.merchants, L.interactions,
                                                    L.campaigns).select(REC_COLS), RS.RECOMMENDATIONS_SQL),
    "basis_counts": (lambda L: R.basis_counts(R.recommendations(L.customers, L.transactions, L.merchants,
                                                                L.interactions, L.campaigns)), RS.BASIS_COUNTS_SQL),
    "redemption_rate": (lambda L: K.redemption_rate(L.interactions), RPS.REDEMPTION_RATE_SQL),
    "latest_growth": (lambda L: K.latest_growth(L.transactions), RPS.LATEST_GROWTH_SQL),
    "top_segment": (lambda L: K.top_segment(L.transactions, L.rfm), RPS.TOP_SEGMENT_SQL),
    "fact_transactions": (_fact, RPS.FACT_TRANSACTIONS_SQL),
    "dim_customers": (lambda L: M.dim_customers(L.customers, L.rfm), RPS.DIM_CUSTOMERS_SQL),
    "kpi_summary": (lambda L: M.kpi_summary(L.transactions, L.interactions), RPS.KPI_SUMMARY_SQL),
    "rfm_summary": (lambda L: M.rfm_summary(_fact(L), L.rfm), RPS.RFM_SUMMARY_SQL),
    "segment_rollup": (lambda L: RP.segment_rollup(_fact(L)), RPS.SEGMENT_ROLLUP_SQL),
    "lookup": (lambda L: RP.lookup_income_band(L.transactions, M.dim_customers(L.customers, L.rfm)),
               RPS.LOOKUP_SQL),
    "summary_cards": (lambda L: RP.summary_cards(_fact(L)), RPS.SUMMARY_CARDS_SQL),
    "measures": (lambda L: RP.measures(_fact(L), _summary(L)), RPS.MEASURES_SQL),
    "segment_category_matrix": (lambda L: RP.segment_category_matrix(_fact(L)), RPS.SEGMENT_CATEGORY_MATRIX_SQL),
    "spend_bins": (lambda L: RP.spend_bins(_fact(L)), RPS.SPEND_BINS_SQL),
    "campaign_portfolio": (lambda L: RP.campaign_portfolio(_summary(L)), RPS.CAMPAIGN_PORTFOLIO_SQL),
    "customer_cards": (lambda L: RP.customer_cards(M.dim_customers(L.customers, L.rfm),
                                                   M.kpi_summary(L.transactions, L.interactions),
                                                   M.rfm_summary(_fact(L), L.rfm)), RPS.CUSTOMER_CARDS_SQL),
    "top_campaign_names": (lambda L: RP.top_names(_summary(L), "campaign_name", "campaign_revenue"),
                           RPS.TOP_CAMPAIGN_NAMES_SQL),
    "underperformers": (lambda L: RP.underperformers(_summary(L)), RPS.UNDERPERFORMERS_SQL),
    "redemption_vs_roi": (lambda L: RP.redemption_vs_roi(_summary(L)), RPS.REDEMPTION_VS_ROI_SQL),
    "drop_causes": (lambda L: DC.explain_campaign_drops(L.transactions, L.interactions, L.campaigns, L.rfm),
                    AS.DROP_CAUSES_SQL),
    "row_counts": (lambda L: P.row_counts(L.raw.by_name(), L.tables()), RPS.ROW_COUNTS_SQL),
    "rare_categories": (lambda L: P.rare_categories(L.raw.merchants), RPS.RARE_CATEGORIES_SQL),
    "income_spend": (lambda L: P.income_spend(L.customers, L.transactions), RPS.INCOME_SPEND_SQL),
    "segment_revenue": (lambda L: P.segment_revenue(L.transactions, L.rfm), RPS.SEGMENT_REVENUE_SQL),
    "seasonality": (lambda L: P.seasonality(_fact(L)), RPS.SEASONALITY_SQL),
    "attribute_campaigns": (lambda L: AT.attribute_campaigns(L.transactions, L.merchants, L.campaigns),
                            RPS.ATTRIBUTE_CAMPAIGNS_SQL),
    "attribute_discounts": (lambda L: AT.attribute_discounts(L.transactions, L.campaigns),
                            RPS.ATTRIBUTE_DISCOUNTS_SQL),
    "rfm_metrics": (lambda L: rfm.rfm_metrics(L.transactions).select(
        "customer_id", F.col("last_txn").alias("last_transaction_date"), "recency_days", "frequency", "monetary"),
        RPS.RFM_METRICS_SQL),
    "kpi_totals": (lambda L: K.kpi_totals(L.transactions), RPS.KPI_TOTALS_SQL),
    "kpi_top_category": (lambda L: K.top_category(L.transactions, L.merchants), RPS.TOP_CATEGORY_SQL),
    "kpi_top_campaign": (lambda L: K.top_campaign(_summary(L)).select("top_campaign.*"), RPS.TOP_CAMPAIGN_SQL),
    "kpi_weakest_campaign": (lambda L: K.weakest_campaign(_summary(L)).select("weakest_campaign.*"),
                             RPS.WEAKEST_CAMPAIGN_SQL),
    "dim_campaigns": (lambda L: M.dim_campaigns(L.campaigns), RPS.DIM_CAMPAIGNS_SQL),
    "monthly_revenue_mart": (lambda L: M.monthly_revenue_mart(L.transactions), RPS.MONTHLY_REVENUE_MART_SQL),
    "category_revenue_mart": (lambda L: M.category_revenue_mart(L.transactions, L.merchants),
                              RPS.CATEGORY_REVENUE_MART_SQL),
    "top_merchant_names": (lambda L: RP.top_names(_fact(L), "merchant_name", "transaction_amount",
                                                  count_name="transactions"), RPS.TOP_MERCHANT_NAMES_SQL),
    "sql_campaign_sales": (lambda L: _campaign_sales_through_views(L), SV.CAMPAIGN_SALES_REFERENCE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    path = data_dir(request.param)
    return CleanLayer.from_path(spark, path), duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(tables, name):
    layer, con = tables
    build, sql = CASES[name]
    assert_same_rows(build(layer), con, sql)
