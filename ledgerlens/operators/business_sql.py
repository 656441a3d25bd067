"""Reference SQL (DuckDB) for the business questions and RFM segments, over the raw tables."""

from __future__ import annotations

from ledgerlens.operators.sql_text import ratio, with_clean_layer

RFM_CTES = """
rfm_base AS (
  SELECT customer_id, count(transaction_id) AS frequency, sum(transaction_amount) AS monetary,
         datediff('day', max(transaction_date), DATE '2026-07-31') AS recency_days
  FROM clean_transactions GROUP BY customer_id),
rfm_ranked AS (
  SELECT *, row_number() OVER (ORDER BY recency_days, customer_id) AS rr,
            row_number() OVER (ORDER BY frequency, customer_id) AS fr,
            row_number() OVER (ORDER BY monetary, customer_id) AS mr,
            count(*) OVER () AS n
  FROM rfm_base),
rfm_scored AS (
  SELECT customer_id, recency_days::INTEGER AS recency_days, frequency, monetary::DECIMAL(18,2) AS monetary,
         5 - (CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (rr - 1) + n - 2) // (n - 1)) END) AS r_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (fr - 1) + n - 2) // (n - 1)) END AS f_score,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (mr - 1) + n - 2) // (n - 1)) END AS m_score
  FROM rfm_ranked),
rfm_segments AS (
  SELECT customer_id, recency_days, frequency, monetary, r_score::INTEGER AS r_score,
         f_score::INTEGER AS f_score, m_score::INTEGER AS m_score,
         CASE WHEN r_score <= 1 AND (f_score >= 3 OR m_score >= 3) THEN 'At Risk'
              WHEN f_score >= 3 AND m_score >= 3 AND r_score >= 2 THEN 'High Value'
              WHEN f_score <= 2 AND m_score <= 2 THEN 'Low Engagement'
              ELSE 'Regular' END AS rfm_segment
  FROM rfm_scored)"""

RFM_SEGMENTS_SQL = with_clean_layer("SELECT * FROM rfm_segments", RFM_CTES)

RFM_PROFILE_SQL = with_clean_layer(f"""
SELECT rfm_segment, count(*) AS customers,
       {ratio('sum(recency_days)', 'count(*)', 1)} AS avg_recency_days,
       {ratio('sum(frequency)', 'count(*)', 1)} AS avg_frequency,
       {ratio('sum(monetary)', 'count(*)', 1, scale=2)} AS avg_monetary
FROM rfm_segments GROUP BY rfm_segment""", RFM_CTES)

TOTALS_SQL = with_clean_layer(f"""
SELECT count(*) AS total_transactions, sum(transaction_amount)::DECIMAL(18,2) AS total_revenue,
       {ratio('sum(transaction_amount)', 'count(*)', 2, scale=2, as_decimal=True)} AS avg_transaction_value
FROM clean_transactions""")

MONTHLY_REVENUE_SQL = with_clean_layer("""
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS transactions,
       sum(transaction_amount)::DECIMAL(18,2) AS revenue
FROM clean_transactions GROUP BY 1""")

CATEGORY_REVENUE_SQL = with_clean_layer("""
SELECT m.category, count(*) AS transactions, sum(t.transaction_amount)::DECIMAL(18,2) AS revenue
FROM clean_transactions t JOIN clean_merchants m USING (merchant_id) GROUP BY m.category""")

TOP_MERCHANTS_SQL = with_clean_layer("""
SELECT t.merchant_id, any_value(m.merchant_name) AS merchant_name, any_value(m.category) AS category,
       sum(t.transaction_amount)::DECIMAL(18,2) AS revenue, count(*) AS transactions
FROM clean_transactions t JOIN clean_merchants m USING (merchant_id)
GROUP BY t.merchant_id ORDER BY revenue DESC, t.merchant_id LIMIT 10""")

TOP_MERCHANTS_PER_CATEGORY_SQL = with_clean_layer("""
SELECT category, merchant_name, revenue, rnk FROM (
  SELECT category, merchant_name, revenue,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC, merchant_name)::INTEGER AS rnk
  FROM (SELECT m.category, m.merchant_name, sum(t.transaction_amount)::DECIMAL(18,2) AS revenue
        FROM clean_transactions t JOIN clean_merchants m USING (merchant_id)
        GROUP BY m.category, m.merchant_name))
WHERE rnk <= 3""")

TOP_CUSTOMERS_SQL = with_clean_layer("""
SELECT customer_id, lifetime_spend, transactions, spend_rank FROM (
  SELECT customer_id, sum(transaction_amount)::DECIMAL(18,2) AS lifetime_spend, count(*) AS transactions,
         rank() OVER (ORDER BY sum(transaction_amount) DESC)::INTEGER AS spend_rank
  FROM clean_transactions GROUP BY customer_id)
ORDER BY spend_rank, customer_id LIMIT 15""")

INCOME_BANDS_SQL = with_clean_layer(f"""
SELECT c.income_band, count(DISTINCT c.customer_id) AS customers, count(t.transaction_id) AS transactions,
       sum(t.transaction_amount)::DECIMAL(18,2) AS revenue,
       {ratio('sum(t.transaction_amount)', 'count(t.transaction_id)', 2, scale=2, as_decimal=True)} AS avg_txn_value
FROM clean_customers c LEFT JOIN clean_transactions t USING (customer_id)
GROUP BY c.income_band""")

CAMPAIGN_REVENUE_SQL = with_clean_layer("""
SELECT c.campaign_id, c.campaign_name, c.campaign_category,
       count(t.transaction_id) AS campaign_transactions,
       coalesce(sum(t.transaction_amount), 0)::DECIMAL(18,2) AS campaign_revenue,
       coalesce(sum(t.discount_amount), 0)::DECIMAL(18,2) AS discount_given
FROM campaigns c LEFT JOIN clean_transactions t ON t.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.campaign_name, c.campaign_category""")

CAMPAIGN_FUNNEL_SQL = with_clean_layer(f"""
SELECT campaign_id, sum(impression)::BIGINT AS impressions, sum(click)::BIGINT AS clicks,
       sum(engaged)::BIGINT AS engaged, sum(redeemed)::BIGINT AS redeemed,
       {ratio('sum(click)', 'sum(impression)', 4)} AS ctr,
       {ratio('sum(redeemed)', 'sum(engaged)', 4)} AS redemption_rate
FROM clean_interactions GROUP BY campaign_id""")

STRONG_CAMPAIGNS_SQL = with_clean_layer(f"""
SELECT * FROM (
  SELECT campaign_id, sum(engaged)::BIGINT AS engaged, sum(redeemed)::BIGINT AS redeemed,
         {ratio('sum(redeemed)', 'sum(engaged)', 4)} AS redemption_rate
  FROM clean_interactions GROUP BY campaign_id)
WHERE engaged >= 50 AND redemption_rate >= 0.5""")

CHANNEL_FUNNEL_SQL = with_clean_layer(f"""
SELECT channel, sum(impression)::BIGINT AS impressions, sum(click)::BIGINT AS clicks,
       sum(redeemed)::BIGINT AS redeemed,
       {ratio('sum(click)', 'sum(impression)', 4)} AS ctr,
       {ratio('sum(redeemed)', 'sum(engaged)', 4)} AS redemption_rate
FROM clean_interactions GROUP BY channel""")

MOM_GROWTH_SQL = with_clean_layer(f"""
SELECT month, revenue, prev_month_revenue, (revenue - prev_month_revenue)::DECIMAL(18,2) AS mom_change,
       {ratio('revenue - prev_month_revenue', 'prev_month_revenue', 2, times=100, scale=2)} AS mom_growth_pct
FROM (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue
      FROM (SELECT strftime(transaction_date, '%Y-%m') AS month,
                   sum(transaction_amount)::DECIMAL(18,2) AS revenue
            FROM clean_transactions GROUP BY 1))""")

_REDEMPTION_MONTHS = """
rm AS (
  SELECT campaign_id, strftime(interaction_date, '%Y-%m') AS month,
         sum(redeemed)::BIGINT AS red, sum(engaged)::BIGINT AS eng
  FROM clean_interactions WHERE interaction_date IS NOT NULL GROUP BY 1, 2 HAVING sum(engaged) > 0),
rl AS (
  SELECT *, lag(red) OVER (PARTITION BY campaign_id ORDER BY month) AS pred,
            lag(eng) OVER (PARTITION BY campaign_id ORDER BY month) AS peng
  FROM rm)"""


def _redemption_change(where: str) -> str:
    exact = "(red * peng - pred * eng)::DOUBLE / (eng * peng)"
    return with_clean_layer(f"""
SELECT campaign_id, month, {ratio('red', 'eng', 4)} AS redemption_rate, {ratio('pred', 'peng', 4)} AS prev_rate,
       {ratio('red * peng - pred * eng', 'eng * peng', 4)} AS change
FROM rl {where}
ORDER BY {exact} ASC NULLS FIRST, campaign_id, month LIMIT 15""", _REDEMPTION_MONTHS)


REDEMPTION_CHANGE_SQL = _redemption_change("")
DECLINING_REDEMPTION_SQL = _redemption_change("WHERE red * peng - pred * eng < 0")

CAMPAIGN_SPLIT_SQL = with_clean_layer(f"""
SELECT CASE WHEN campaign_id IS NOT NULL THEN 'Campaign' ELSE 'Non-campaign' END AS txn_type,
       count(*) AS transactions, sum(transaction_amount)::DECIMAL(18,2) AS revenue,
       {ratio('sum(transaction_amount)', 'count(*)', 2, scale=2, as_decimal=True)} AS avg_value
FROM clean_transactions GROUP BY 1""")

MERCHANT_CAMPAIGN_SHARE_SQL = with_clean_layer(f"""
SELECT merchant_id, merchant_name, total_revenue, campaign_revenue,
       {ratio('campaign_revenue', 'total_revenue', 1, times=100, scale=2)} AS campaign_share_pct
FROM (SELECT t.merchant_id, any_value(m.merchant_name) AS merchant_name,
             sum(t.transaction_amount)::DECIMAL(18,2) AS total_revenue,
             coalesce(sum(CASE WHEN t.campaign_id IS NOT NULL THEN t.transaction_amount END), 0)::DECIMAL(18,2)
               AS campaign_revenue
      FROM clean_transactions t JOIN clean_merchants m USING (merchant_id) GROUP BY t.merchant_id)
WHERE total_revenue > 0 ORDER BY campaign_revenue DESC, merchant_id LIMIT 10""")

REPEAT_CUSTOMERS_SQL = with_clean_layer(f"""
SELECT count(*) FILTER (WHERE n > 1) AS repeat_customers, count(*) FILTER (WHERE n = 1) AS one_time_customers,
       {ratio('count(*) FILTER (WHERE n > 1)', 'count(*)', 1, times=100)} AS repeat_rate_pct
FROM (SELECT customer_id, count(*) AS n FROM clean_transactions GROUP BY customer_id)""")

SEGMENT_VALUE_SQL = with_clean_layer(f"""
SELECT coalesce(r.rfm_segment, 'Unsegmented') AS rfm_segment, count(DISTINCT c.customer_id) AS customers,
       sum(t.transaction_amount)::DECIMAL(18,2) AS revenue,
       {ratio('sum(t.transaction_amount)', 'count(DISTINCT c.customer_id)', 2, scale=2, as_decimal=True)}
         AS avg_customer_value
FROM clean_customers c LEFT JOIN rfm_segments r USING (customer_id)
LEFT JOIN clean_transactions t ON t.customer_id = c.customer_id
GROUP BY 1""", RFM_CTES)

CATEGORY_RANK_SQL = with_clean_layer("""
SELECT category, revenue, dense_rank() OVER (ORDER BY revenue DESC)::INTEGER AS revenue_dense_rank
FROM (SELECT m.category, sum(t.transaction_amount)::DECIMAL(18,2) AS revenue
      FROM clean_transactions t JOIN clean_merchants m USING (merchant_id) GROUP BY m.category)""")
