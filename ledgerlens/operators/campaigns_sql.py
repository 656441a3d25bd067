"""Reference SQL (DuckDB) for campaign and merchant analytics, over the raw tables."""

from __future__ import annotations

from ledgerlens.operators.business_sql import RFM_CTES
from ledgerlens.operators.sql_text import ratio, with_clean_layer

SUMMARY_CTES = f"""
cs_funnel AS (
  SELECT campaign_id, sum(impression)::BIGINT AS impressions, sum(click)::BIGINT AS clicks,
         sum(engaged)::BIGINT AS engaged, sum(redeemed)::BIGINT AS redeemed
  FROM clean_interactions GROUP BY campaign_id),
cs_sales AS (
  SELECT campaign_id, count(*) AS campaign_transactions, sum(transaction_amount) AS campaign_revenue,
         sum(discount_amount) AS discount_cost
  FROM clean_transactions WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
cs_base AS (
  SELECT c.*, coalesce(f.impressions, 0) AS impressions, coalesce(f.clicks, 0) AS clicks,
         coalesce(f.engaged, 0) AS engaged, coalesce(f.redeemed, 0) AS redeemed,
         coalesce(s.campaign_transactions, 0) AS campaign_transactions,
         coalesce(s.campaign_revenue, 0)::DECIMAL(18,2) AS campaign_revenue,
         coalesce(s.discount_cost, 0)::DECIMAL(18,2) AS discount_cost
  FROM campaigns c LEFT JOIN cs_funnel f USING (campaign_id) LEFT JOIN cs_sales s USING (campaign_id)),
campaign_summary AS (
  SELECT campaign_id, campaign_name, campaign_category, merchant_id, channel, discount_type, discount_value,
         campaign_budget, impressions, clicks, engaged, redeemed, campaign_transactions, campaign_revenue,
         discount_cost, margin_revenue,
         {ratio('clicks', 'impressions', 4)} AS ctr,
         {ratio('redeemed', 'clicks', 4)} AS conversion_rate,
         {ratio('redeemed', 'engaged', 4)} AS redemption_rate,
         {ratio('margin_revenue - discount_cost', 'discount_cost', 4, scale=2)} AS roi
  FROM (SELECT *, {ratio('campaign_revenue * 15', '100', 2, scale=2, as_decimal=True)} AS margin_revenue FROM cs_base))"""

CAMPAIGN_SUMMARY_SQL = with_clean_layer("SELECT * FROM campaign_summary", SUMMARY_CTES)

CAMPAIGN_BY_CATEGORY_SQL = with_clean_layer(f"""
SELECT campaign_category, count(*) AS campaigns, sum(campaign_revenue)::DECIMAL(18,2) AS revenue,
       sum(redeemed)::BIGINT AS redeemed, sum(engaged)::BIGINT AS engaged,
       {ratio('sum(redeemed)', 'sum(engaged)', 4)} AS redemption_rate
FROM campaign_summary WHERE campaign_category IS NOT NULL GROUP BY campaign_category""", SUMMARY_CTES)

CAMPAIGN_BY_CHANNEL_SQL = with_clean_layer(f"""
SELECT channel, count(*) AS campaigns, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(redeemed)::BIGINT AS redeemed, sum(engaged)::BIGINT AS engaged,
       sum(campaign_revenue)::DECIMAL(18,2) AS revenue,
       {ratio('sum(clicks)', 'sum(impressions)', 4)} AS ctr,
       {ratio('sum(redeemed)', 'sum(engaged)', 4)} AS redemption_rate
FROM campaign_summary WHERE channel IS NOT NULL GROUP BY channel""", SUMMARY_CTES)

CAMPAIGN_BY_MONTH_SQL = with_clean_layer("""
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS campaign_transactions,
       sum(transaction_amount)::DECIMAL(18,2) AS campaign_revenue,
       coalesce(sum(discount_amount), 0)::DECIMAL(18,2) AS discount_cost
FROM clean_transactions WHERE campaign_id IS NOT NULL GROUP BY 1""")

CAMPAIGN_BY_SEGMENT_SQL = with_clean_layer("""
SELECT coalesce(r.rfm_segment, 'Unsegmented') AS rfm_segment, count(*) AS campaign_transactions,
       sum(t.transaction_amount)::DECIMAL(18,2) AS campaign_revenue, count(DISTINCT t.customer_id) AS customers
FROM clean_transactions t LEFT JOIN rfm_segments r USING (customer_id)
WHERE t.campaign_id IS NOT NULL GROUP BY 1""", RFM_CTES)

MERCHANT_PERFORMANCE_SQL = with_clean_layer(f"""
SELECT merchant_id, merchant_name, category, revenue, transactions, customers, campaign_revenue,
       {ratio('revenue', 'transactions', 2, scale=2, as_decimal=True)} AS avg_txn_value,
       {ratio('campaign_revenue', 'revenue', 1, times=100, scale=2)} AS campaign_share_pct,
       {ratio('repeaters', 'customers', 1, times=100)} AS repeat_rate
FROM (
  SELECT t.merchant_id, any_value(m.merchant_name) AS merchant_name, any_value(m.category) AS category,
         sum(t.transaction_amount)::DECIMAL(18,2) AS revenue, count(*) AS transactions,
         count(DISTINCT t.customer_id) AS customers,
         coalesce(sum(t.transaction_amount) FILTER (WHERE t.campaign_id IS NOT NULL), 0)::DECIMAL(18,2)
           AS campaign_revenue,
         (SELECT count(*) FROM (SELECT customer_id FROM clean_transactions x WHERE x.merchant_id = t.merchant_id
                                GROUP BY customer_id HAVING count(*) > 1)) AS repeaters
  FROM clean_transactions t JOIN clean_merchants m USING (merchant_id)
  GROUP BY t.merchant_id)""")
