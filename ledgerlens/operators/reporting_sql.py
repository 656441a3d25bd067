"""Reference SQL (DuckDB) for the marts, headline metrics, reports, profiles and attribution."""

from __future__ import annotations

from ledgerlens.operators.business_sql import RFM_CTES
from ledgerlens.operators.campaigns_sql import SUMMARY_CTES
from ledgerlens.operators.sql_text import iso_date, ratio, with_clean_layer

FACT_CTES = RFM_CTES + """,
fact AS (
  SELECT t.transaction_id, t.customer_id, t.merchant_id, t.campaign_id, t.transaction_date,
         strftime(t.transaction_date, '%Y-%m') AS month, t.transaction_amount, t.discount_amount,
         CAST(t.campaign_id IS NOT NULL AS INTEGER) AS is_campaign_transaction, t.payment_channel,
         m.category, m.merchant_name, m.merchant_size, c.income_band, t.city, c.account_type,
         coalesce(r.rfm_segment, 'Unsegmented') AS rfm_segment
  FROM clean_transactions t
  LEFT JOIN clean_merchants m ON m.merchant_id = t.merchant_id
  LEFT JOIN clean_customers c ON c.customer_id = t.customer_id
  LEFT JOIN rfm_segments r ON r.customer_id = t.customer_id),
dim_customers AS (
  SELECT c.*, r.rfm_segment, r.recency_days, r.frequency, r.monetary
  FROM clean_customers c LEFT JOIN rfm_segments r USING (customer_id)),
kpi_summary AS (
  SELECT sum(transaction_amount)::DECIMAL(18,2) AS total_revenue, count(*) AS total_transactions,
         count(DISTINCT customer_id) AS active_customers,
         {avg} AS avg_transaction_value,
         (SELECT {rate} FROM clean_interactions) AS campaign_redemption_rate,
         (SELECT {repeat} FROM (SELECT customer_id, count(*) AS n FROM clean_transactions GROUP BY 1))
           AS repeat_customer_rate_pct,
         (SELECT count(DISTINCT campaign_id) FROM clean_interactions) AS total_campaigns
  FROM clean_transactions),
rfm_summary AS (
  SELECT rfm_segment, count(DISTINCT customer_id) AS customers, sum(transaction_amount)::DECIMAL(18,2) AS revenue,
         count(*) AS transactions,
         {seg_avg} AS avg_customer_value
  FROM fact WHERE (SELECT count(*) FROM rfm_segments) > 0 GROUP BY rfm_segment)""".format(
    avg=ratio("sum(transaction_amount)", "count(*)", 2, scale=2, as_decimal=True),
    rate=ratio("sum(redeemed)", "sum(engaged)", 4),
    repeat=ratio("count(*) FILTER (WHERE n > 1)", "count(*)", 1, times=100),
    seg_avg=ratio("sum(transaction_amount)", "count(DISTINCT customer_id)", 2, scale=2, as_decimal=True))

FACT_TRANSACTIONS_SQL = with_clean_layer("SELECT * FROM fact", FACT_CTES)
DIM_CUSTOMERS_SQL = with_clean_layer("SELECT * FROM dim_customers", FACT_CTES)
KPI_SUMMARY_SQL = with_clean_layer("SELECT * FROM kpi_summary", FACT_CTES)
RFM_SUMMARY_SQL = with_clean_layer("SELECT * FROM rfm_summary", FACT_CTES)

REDEMPTION_RATE_SQL = with_clean_layer(
    f"SELECT {ratio('sum(redeemed)', 'sum(engaged)', 4)} AS campaign_redemption_rate FROM clean_interactions")

LATEST_GROWTH_SQL = with_clean_layer(f"""
SELECT max(month) AS as_of,
       max(CASE WHEN month = (SELECT max(month) FROM mr) AND prev > 0
                THEN {ratio('revenue - prev', 'prev', 2, times=100, scale=2)} END) AS latest_month_revenue_growth_pct
FROM (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM mr)""", """
mr AS (SELECT strftime(transaction_date, '%Y-%m') AS month, sum(transaction_amount)::DECIMAL(18,2) AS revenue
       FROM clean_transactions GROUP BY 1)""")

TOP_SEGMENT_SQL = with_clean_layer("""
SELECT r.rfm_segment AS segment, sum(t.transaction_amount)::DECIMAL(18,2) AS revenue
FROM clean_transactions t JOIN rfm_segments r USING (customer_id)
GROUP BY r.rfm_segment ORDER BY revenue DESC, segment LIMIT 1""", RFM_CTES)

SEGMENT_ROLLUP_SQL = with_clean_layer("""
SELECT rfm_segment, count(*) AS transactions, sum(transaction_amount)::DECIMAL(18,2) AS revenue,
       count(*) FILTER (WHERE is_campaign_transaction = 1) AS campaign_transactions
FROM fact GROUP BY rfm_segment""", FACT_CTES)

LOOKUP_SQL = with_clean_layer("""
SELECT i.customer_id, CASE WHEN d.customer_id IS NULL THEN 'Not found' ELSE d.income_band END AS income_band
FROM (SELECT DISTINCT customer_id FROM clean_transactions) i LEFT JOIN dim_customers d USING (customer_id)""",
                              FACT_CTES)

SUMMARY_CARDS_SQL = with_clean_layer(f"""
SELECT count(*) FILTER (WHERE category IS NOT NULL AND trim(category) <> '') AS transactions,
       sum(transaction_amount)::DECIMAL(18,2) AS revenue,
       count(*) FILTER (WHERE is_campaign_transaction = 1) AS campaign_transactions,
       {ratio('sum(transaction_amount)', 'count(*)', 2, scale=2, as_decimal=True)} AS avg_amount
FROM fact""", FACT_CTES)

_MEASURE_COLS = f"""
  sum(rev)::DECIMAL(18,2) AS revenue, sum(n)::BIGINT AS transactions, count(*) AS active_customers,
  {ratio('sum(rev)', 'sum(n)', 2, scale=2, as_decimal=True)} AS avg_transaction_value,
  coalesce(sum(crev), 0)::DECIMAL(18,2) AS campaign_revenue,
  {ratio('count(*) FILTER (WHERE n > 1)', 'count(*)', 4)} AS repeat_customer_rate,
  (SELECT {ratio('sum(redeemed)', 'sum(engaged)', 4)} FROM campaign_summary) AS redemption_rate"""

MEASURES_SQL = with_clean_layer(f"""
SELECT income_band, false AS is_total, {_MEASURE_COLS} FROM pc GROUP BY income_band
UNION ALL
SELECT NULL, true, {_MEASURE_COLS} FROM pc""", FACT_CTES + "," + SUMMARY_CTES + """,
pc AS (SELECT income_band, customer_id, sum(transaction_amount) AS rev, count(*) AS n,
              sum(transaction_amount) FILTER (WHERE is_campaign_transaction = 1) AS crev
       FROM fact GROUP BY 1, 2)""")

SEGMENT_CATEGORY_MATRIX_SQL = with_clean_layer("""
SELECT rfm_segment, category, sum(transaction_amount)::DECIMAL(18,2) AS revenue FROM fact GROUP BY 1, 2""",
                                               FACT_CTES)

SPEND_BINS_SQL = with_clean_layer("""
SELECT (floor(transaction_amount / 500) * 500)::BIGINT AS bin, count(*) AS count FROM fact GROUP BY 1""", FACT_CTES)

CAMPAIGN_PORTFOLIO_SQL = with_clean_layer(f"""
SELECT count(*) AS campaigns,
       {ratio('sum(roi::DECIMAL(18,4))', 'count(roi)', 4, scale=4)} AS avg_roi,
       {ratio('sum(redemption_rate::DECIMAL(18,4))', 'count(redemption_rate)', 4, scale=4)} AS avg_redemption_rate,
       sum(campaign_revenue)::DECIMAL(18,2) AS total_campaign_revenue,
       count(*) FILTER (WHERE roi > 0) AS positive_roi_campaigns,
       count(*) FILTER (WHERE roi < 0) AS negative_roi_campaigns
FROM campaign_summary""", SUMMARY_CTES)

CUSTOMER_CARDS_SQL = with_clean_layer(f"""
SELECT (SELECT count(*) FROM dim_customers) AS total_customers,
       (SELECT active_customers FROM kpi_summary) AS active_customers,
       (SELECT repeat_customer_rate_pct FROM kpi_summary) AS repeat_customer_rate_pct,
       (SELECT {ratio('sum(avg_customer_value)', 'count(avg_customer_value)', 2, scale=2, as_decimal=True)}
        FROM rfm_summary) AS avg_customer_value""", FACT_CTES)

TOP_CAMPAIGN_NAMES_SQL = with_clean_layer("""
SELECT campaign_name, sum(campaign_revenue)::DECIMAL(18,2) AS revenue, count(*) AS campaigns
FROM campaign_summary GROUP BY campaign_name ORDER BY revenue DESC, campaign_name ASC NULLS LAST LIMIT 10""",
                                          SUMMARY_CTES)

UNDERPERFORMERS_SQL = with_clean_layer("""
SELECT campaign_id, campaign_category, engaged, redeemed, redemption_rate, roi
FROM campaign_summary WHERE engaged >= 30 ORDER BY redemption_rate ASC NULLS LAST, campaign_id LIMIT 8""",
                                       SUMMARY_CTES)

REDEMPTION_VS_ROI_SQL = with_clean_layer("""
SELECT campaign_id, redemption_rate, roi, campaign_revenue, roi > 0 AS profitable FROM campaign_summary""",
                                         SUMMARY_CTES)

ROW_COUNTS_SQL = with_clean_layer("""
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS raw_rows,
       (SELECT count(*) FROM clean_customers) AS clean_rows
UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchants), (SELECT count(*) FROM clean_merchants)
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM campaigns)
UNION ALL SELECT 'transactions', (SELECT count(*) FROM bank_transactions), (SELECT count(*) FROM clean_transactions)
UNION ALL SELECT 'campaign_interactions', (SELECT count(*) FROM campaign_interactions),
          (SELECT count(*) FROM clean_interactions)""")

RARE_CATEGORIES_SQL = """
SELECT category, count(*) AS count FROM merchants WHERE category IS NOT NULL
GROUP BY category ORDER BY count, category LIMIT 8"""

INCOME_SPEND_SQL = with_clean_layer(f"""
SELECT b.income_band, b.band_order,
       {ratio('s.rev', 's.txns', 0, scale=2, as_decimal=True)} AS avg_amt, s.txns::BIGINT AS txns
FROM (VALUES ('Low', 1), ('Lower-Mid', 2), ('Mid', 3), ('Upper-Mid', 4), ('High', 5)) b(income_band, band_order)
LEFT JOIN (SELECT c.income_band, sum(t.transaction_amount) AS rev, count(*) AS txns
           FROM clean_customers c JOIN clean_transactions t USING (customer_id) GROUP BY 1) s USING (income_band)""")

SEGMENT_REVENUE_SQL = with_clean_layer(f"""
SELECT r.rfm_segment, {ratio('sum(t.transaction_amount)', '1', 0, scale=2, as_decimal=True)} AS revenue,
       count(DISTINCT t.customer_id) AS customers
FROM clean_transactions t JOIN rfm_segments r USING (customer_id) GROUP BY r.rfm_segment""", RFM_CTES)

SEASONALITY_SQL = with_clean_layer("""
SELECT month, all_transactions, category_transactions,
       category_transactions * (avg(all_transactions) OVER ()) / (avg(category_transactions) OVER ()) AS scaled
FROM (SELECT month, count(*) AS all_transactions,
             CASE WHEN count(*) FILTER (WHERE category = 'Travel') > 0
                  THEN count(*) FILTER (WHERE category = 'Travel') END AS category_transactions
      FROM fact GROUP BY month)""", FACT_CTES)

_START, _END = iso_date("c.start_date"), iso_date("c.end_date")

ATTRIBUTE_CAMPAIGNS_SQL = with_clean_layer(f"""
SELECT transaction_id, coalesce(campaign_id, live) AS campaign_id, campaign_id IS NULL AND live IS NOT NULL AS attributed
FROM (SELECT t.transaction_id, t.campaign_id,
             (SELECT min(c.campaign_id) FROM campaigns c
              WHERE t.campaign_id IS NULL AND c.campaign_category = m.category
                AND {_START} IS NOT NULL AND {_END} IS NOT NULL AND {_START} <= {_END}
                AND t.transaction_date BETWEEN {_START} AND {_END}) AS live
      FROM clean_transactions t LEFT JOIN clean_merchants m USING (merchant_id))""")

ATTRIBUTE_DISCOUNTS_SQL = with_clean_layer(f"""
SELECT t.transaction_id, t.campaign_id,
       CASE WHEN c.discount_value IS NULL THEN NULL
            WHEN c.discount_type = 'Percentage'
              THEN {ratio('t.transaction_amount * CAST(c.discount_value AS DECIMAL(18,6))', '100', 2, scale=8,
                          as_decimal=True)}
            WHEN c.discount_type IN ('Flat', 'Cashback') THEN CAST(c.discount_value AS DECIMAL(18,2))
       END::DECIMAL(18,2) AS discount_amount
FROM clean_transactions t JOIN campaigns c USING (campaign_id)""")

KPI_TOTALS_SQL = with_clean_layer(f"""
SELECT sum(transaction_amount)::DECIMAL(18,2) AS total_revenue, count(*) AS total_transactions,
       count(DISTINCT customer_id) AS active_customers,
       {ratio('sum(transaction_amount)', 'count(*)', 2, scale=2, as_decimal=True)} AS avg_transaction_value
FROM clean_transactions""")

TOP_CATEGORY_SQL = with_clean_layer("""
SELECT m.category AS top_category, sum(t.transaction_amount)::DECIMAL(18,2) AS top_category_revenue
FROM clean_transactions t JOIN clean_merchants m USING (merchant_id)
GROUP BY m.category ORDER BY top_category_revenue DESC, top_category LIMIT 1""")

TOP_CAMPAIGN_SQL = with_clean_layer("""
SELECT campaign_id, campaign_name, campaign_revenue AS revenue, redemption_rate
FROM campaign_summary ORDER BY campaign_revenue DESC, campaign_id LIMIT 1""", SUMMARY_CTES)

WEAKEST_CAMPAIGN_SQL = with_clean_layer("""
SELECT w.campaign_id, w.campaign_name, w.redemption_rate
FROM (SELECT 1 AS one) o LEFT JOIN (
  SELECT campaign_id, campaign_name, redemption_rate FROM campaign_summary WHERE engaged >= 30
  ORDER BY redemption_rate NULLS FIRST, campaign_id, campaign_name NULLS FIRST LIMIT 1) w ON true""", SUMMARY_CTES)

DIM_CAMPAIGNS_SQL = "SELECT * FROM campaigns"

MONTHLY_REVENUE_MART_SQL = with_clean_layer("""
SELECT strftime(transaction_date, '%Y-%m') AS month, sum(transaction_amount)::DECIMAL(18,2) AS revenue,
       count(*) AS transactions
FROM clean_transactions GROUP BY 1""")

CATEGORY_REVENUE_MART_SQL = with_clean_layer("""
SELECT m.category, sum(t.transaction_amount)::DECIMAL(18,2) AS revenue, count(*) AS transactions
FROM clean_transactions t JOIN clean_merchants m USING (merchant_id) GROUP BY m.category""")

TOP_MERCHANT_NAMES_SQL = with_clean_layer("""
SELECT merchant_name, sum(transaction_amount)::DECIMAL(18,2) AS revenue, count(*) AS transactions
FROM fact GROUP BY merchant_name ORDER BY revenue DESC, merchant_name NULLS LAST LIMIT 10""", FACT_CTES)

RFM_METRICS_SQL = with_clean_layer("""
SELECT customer_id, max(transaction_date) AS last_transaction_date,
       datediff('day', max(transaction_date), DATE '2026-07-31')::INTEGER AS recency_days,
       count(transaction_id) AS frequency, sum(transaction_amount)::DECIMAL(18,2) AS monetary
FROM clean_transactions GROUP BY customer_id""")
