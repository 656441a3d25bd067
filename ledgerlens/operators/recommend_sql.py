"""Reference SQL (DuckDB) for recommendations, over the raw tables."""

from __future__ import annotations

from ledgerlens.operators.sql_text import with_clean_layer

REC_CTES = """
engaged_pairs AS (
  SELECT DISTINCT i.customer_id, c.campaign_category
  FROM clean_interactions i JOIN campaigns c USING (campaign_id) WHERE i.engaged = 1),
rc_counts AS (
  SELECT t.customer_id, m.category, count(*) AS total,
         count(*) FILTER (WHERE t.transaction_date >= DATE '2026-07-31' - INTERVAL 90 DAY) AS recent
  FROM clean_transactions t JOIN clean_merchants m USING (merchant_id) GROUP BY 1, 2),
rc_cust AS (
  SELECT customer_id, sum(recent) AS recent_txns,
         arg_min(category, (-recent, category)) FILTER (WHERE recent > 0) AS by_recent,
         arg_min(category, (-total, category)) AS by_total
  FROM rc_counts GROUP BY customer_id),
rec_from_history AS (
  SELECT r.customer_id,
         CASE WHEN r.recent_txns > 0 THEN r.by_recent ELSE r.by_total END AS recommended_category,
         CASE WHEN r.recent_txns > 0 THEN 'recent_activity' ELSE 'overall_history' END AS basis,
         CASE WHEN r.recent_txns > 0 THEN r.recent_txns ELSE 0 END::BIGINT AS recent_txns,
         CASE WHEN e.customer_id IS NULL THEN 0 ELSE 1 END AS engaged_in_category
  FROM rc_cust r LEFT JOIN engaged_pairs e ON e.customer_id = r.customer_id
    AND e.campaign_category = CASE WHEN r.recent_txns > 0 THEN r.by_recent ELSE r.by_total END),
rc_popular AS (
  SELECT m.category FROM clean_transactions t JOIN clean_merchants m USING (merchant_id)
  GROUP BY m.category ORDER BY count(*) DESC, m.category LIMIT 1),
rec_cold_start AS (
  SELECT c.customer_id, (SELECT category FROM rc_popular) AS recommended_category, 'cold_start' AS basis,
         0::BIGINT AS recent_txns, 0 AS engaged_in_category
  FROM clean_customers c WHERE c.customer_id NOT IN (SELECT customer_id FROM clean_transactions)),
recommendations AS (SELECT * FROM rec_from_history UNION ALL SELECT * FROM rec_cold_start)"""

_CHECKED = "customer_id, recommended_category, basis, recent_txns, engaged_in_category"

ENGAGED_PAIRS_SQL = with_clean_layer("SELECT * FROM engaged_pairs", REC_CTES)
FROM_HISTORY_SQL = with_clean_layer(f"SELECT {_CHECKED} FROM rec_from_history", REC_CTES)
COLD_START_SQL = with_clean_layer(f"SELECT {_CHECKED} FROM rec_cold_start", REC_CTES)
RECOMMENDATIONS_SQL = with_clean_layer(f"SELECT {_CHECKED} FROM recommendations", REC_CTES)
BASIS_COUNTS_SQL = with_clean_layer("SELECT basis, count(*) AS count FROM recommendations GROUP BY basis", REC_CTES)
