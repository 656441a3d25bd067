"""Reference SQL (DuckDB) for the clean layer, the quarantine and the cleaning counters, over the raw tables."""

from __future__ import annotations

from ledgerlens.operators.sql_text import CATEGORY_LIST, with_clean_layer

CLEAN_CUSTOMERS_SQL = with_clean_layer("SELECT * FROM clean_customers")
CLEAN_MERCHANTS_SQL = with_clean_layer("SELECT * FROM clean_merchants")
CLEAN_TRANSACTIONS_SQL = with_clean_layer("SELECT * FROM clean_transactions")
CLEAN_INTERACTIONS_SQL = with_clean_layer("SELECT * FROM clean_interactions")

CLEAN_FUNNEL_CASCADE_SQL = with_clean_layer("""
SELECT interaction_id, customer_id, campaign_id, interaction_date, channel, i0 AS impression,
       c0 & i0 AS click, e0 & c0 & i0 AS engaged, r0 & e0 & c0 & i0 AS redeemed
FROM i_flags""")

QUARANTINE_SQL = with_clean_layer("""
SELECT transaction_id, ingested_at, transaction_date AS raw_date, 'duplicate_id' AS reason FROM t_copies WHERE rn > 1
UNION ALL
SELECT transaction_id, ingested_at, transaction_date, reason FROM t_reason WHERE reason IS NOT NULL""")

CLEAN_STATS_SQL = with_clean_layer(f"""
SELECT 'income_filled' AS stat, (SELECT count(*) FROM customers WHERE income_band IS NULL)::BIGINT AS value
UNION ALL SELECT 'categories_normalised',
  (SELECT count(*) FROM merchants WHERE category IS NULL OR category NOT IN ({CATEGORY_LIST}))
UNION ALL SELECT 'dup_txn_dropped', (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM t_first)
UNION ALL SELECT 'bad_date_dropped', (SELECT count(*) FROM t_reason WHERE reason = 'invalid_date')
UNION ALL SELECT 'negative_dropped',
  (SELECT count(*) FROM t_reason WHERE reason = 'invalid_amount' AND transaction_amount < 0)
UNION ALL SELECT 'orphan_dropped',
  (SELECT count(*) FROM t_reason WHERE reason IN ('orphan_merchant', 'orphan_campaign'))
UNION ALL SELECT 'city_backfilled', (SELECT count(*) FROM t_reason WHERE reason IS NULL AND city IS NULL)""")

INCREMENTAL_LOAD_SQL = with_clean_layer("""
SELECT d.delivery, m.month, count(*)::BIGINT AS transactions, sum(m.amount)::DECIMAL(18,2) AS revenue,
       count(*) FILTER (m.delivery = d.delivery)::BIGINT AS added
FROM (SELECT DISTINCT strftime(ingested_at, '%Y-%m') AS delivery FROM bank_transactions) d
JOIN (SELECT strftime(r.ingested_at, '%Y-%m') AS delivery, strftime(t.transaction_date, '%Y-%m') AS month,
             t.transaction_amount AS amount
      FROM clean_transactions t JOIN t_reason r USING (transaction_id)) m ON m.delivery <= d.delivery
GROUP BY ALL""")
