"""Reference SQL (DuckDB) for the anomaly flags, over the raw tables."""

from __future__ import annotations

from ledgerlens.operators.business_sql import RFM_CTES
from ledgerlens.operators.sql_text import ratio, round_double, with_clean_layer

AMOUNT_CTES = f"""
an_fence AS (
  SELECT power(10, q3 + 3 * (q3 - q1)) AS fence FROM (
    SELECT quantile_cont(log10(transaction_amount::DOUBLE), 0.25) AS q1,
           quantile_cont(log10(transaction_amount::DOUBLE), 0.75) AS q3
    FROM clean_transactions WHERE transaction_amount > 0)),
an_amount AS (
  SELECT t.transaction_id AS entity, 'transaction_amount' AS metric, strftime(t.transaction_date, '%Y-%m-%d') AS date,
         t.transaction_amount::DOUBLE AS current_value, {round_double('f.fence', 2)} AS baseline,
         {round_double('100 * (t.transaction_amount::DOUBLE - f.fence) / f.fence', 1)} AS pct_change,
         'amount above fence' AS reason,
         CASE WHEN t.transaction_amount::DOUBLE > 5 * f.fence THEN 'High' ELSE 'Medium' END AS severity
  FROM clean_transactions t, an_fence f
  WHERE t.transaction_amount > 0 AND t.transaction_amount::DOUBLE > f.fence)"""


def _drops(monthly: str, n: str, d: str, threshold: int, metric: str, scale: int) -> str:
    diff = f"({n} * d0 - n0 * {d})"
    basis = f"({d} * n0)"
    return f"""
  SELECT 'ALL_CAMPAIGNS' AS entity, '{metric}' AS metric, month AS date,
         {ratio(n, d, 4, scale=scale)} AS current_value, {ratio('n0', 'd0', 4, scale=scale)} AS baseline,
         {ratio(diff, basis, 1, times=100, scale=scale)} AS pct_change, 'drop' AS reason,
         CASE WHEN 100 * {diff} <= {2 * threshold} * {basis} THEN 'High' ELSE 'Medium' END AS severity
  FROM (SELECT *, lag({n}) OVER (ORDER BY month) AS n0, lag({d}) OVER (ORDER BY month) AS d0 FROM ({monthly}))
  WHERE n0 > 0 AND 100 * {diff} <= {threshold} * {basis}"""


DROP_CTES = f"""
an_revenue AS ({_drops(
    "SELECT strftime(transaction_date, '%Y-%m') AS month, sum(transaction_amount) AS rev, 1 AS one "
    "FROM clean_transactions WHERE campaign_id IS NOT NULL GROUP BY 1",
    'rev', 'one', -30, 'campaign_revenue', 2)}),
an_redemption AS ({_drops(
    "SELECT strftime(interaction_date, '%Y-%m') AS month, sum(redeemed)::BIGINT AS red, sum(engaged)::BIGINT AS eng "
    "FROM clean_interactions WHERE interaction_date IS NOT NULL GROUP BY 1 HAVING sum(engaged) > 0",
    'red', 'eng', -25, 'redemption_rate', 0)})"""

_ALL = AMOUNT_CTES + "," + DROP_CTES + """,
anomalies AS (SELECT * FROM an_amount UNION ALL SELECT * FROM an_revenue UNION ALL SELECT * FROM an_redemption)"""

_CHECKED = "entity, metric, date, current_value, baseline, pct_change, severity"

AMOUNT_ANOMALIES_SQL = with_clean_layer(f"SELECT {_CHECKED} FROM an_amount", AMOUNT_CTES)
REVENUE_DROPS_SQL = with_clean_layer(f"SELECT {_CHECKED} FROM an_revenue", DROP_CTES)
REDEMPTION_DROPS_SQL = with_clean_layer(f"SELECT {_CHECKED} FROM an_redemption", DROP_CTES)
ANOMALY_COUNTS_SQL = with_clean_layer(
    "SELECT metric, severity, count(*) AS count FROM anomalies GROUP BY metric, severity", _ALL)
ANOMALIES_CTES = _ALL


def _causes(metric: str, flags: str, facts: str, contribution: str, value: str) -> str:
    """One metric's drops split by dimension; ``t`` and ``b`` are the sums of a value, ``wt`` and ``wb`` of the month."""
    return f"""
  SELECT '{metric}' AS metric, month, dimension, value, {round_double(value.format('0'), 6)} AS previous,
         {round_double(value.format('1'), 6)} AS current, {round_double(contribution, 6)} AS contribution
  FROM (
    SELECT p.month, d.dimension, d.value, any_value(wt0::DOUBLE / wb0) AS rate, any_value(wb0) AS wb0, any_value(wb1) AS wb1,
           coalesce(sum(t) FILTER (f.month = p.month), 0)::DOUBLE AS t1, coalesce(sum(b) FILTER (f.month = p.month), 0) AS b1,
           coalesce(sum(t) FILTER (f.month = p.before), 0)::DOUBLE AS t0, coalesce(sum(b) FILTER (f.month = p.before), 0) AS b0
    FROM (SELECT month, lag(month) OVER w AS before, wb AS wb1, lag(wt) OVER w AS wt0, lag(wb) OVER w AS wb0
          FROM (SELECT month, sum(t) AS wt, sum(b) AS wb FROM ({facts}) GROUP BY month HAVING sum(b) > 0)
          WINDOW w AS (ORDER BY month)) p
    JOIN ({facts}) f ON f.month IN (p.month, p.before)
    JOIN campaigns c USING (campaign_id) LEFT JOIN rfm_segments s ON s.customer_id = f.customer_id,
    LATERAL (SELECT unnest(['campaign_id', 'campaign_category', 'merchant_id', 'channel', 'rfm_segment']) AS dimension,
                    unnest([c.campaign_id, c.campaign_category, c.merchant_id, c.channel,
                            coalesce(s.rfm_segment, 'Unsegmented')]) AS value) d
    WHERE p.month IN (SELECT date FROM {flags})
    GROUP BY p.month, d.dimension, d.value)"""


DROP_CAUSES_SQL = with_clean_layer(
    _causes("campaign_revenue", "an_revenue",
            "SELECT strftime(transaction_date, '%Y-%m') AS month, campaign_id, customer_id, transaction_amount AS t, 1 AS b "
            "FROM clean_transactions WHERE campaign_id IS NOT NULL", "t1 - t0", "t{0}")
    + "\nUNION ALL" +
    _causes("redemption_rate", "an_redemption",
            "SELECT strftime(interaction_date, '%Y-%m') AS month, campaign_id, customer_id, redeemed AS t, engaged AS b "
            "FROM clean_interactions WHERE interaction_date IS NOT NULL",
            "((t1 - rate * b1) / wb1 - (t0 - rate * b0) / wb0)", "(t{0} / nullif(b{0}, 0))"),
    DROP_CTES + "," + RFM_CTES)
