"""SQL text pieces shared by the reference queries that the tests run on DuckDB.

The reference queries state each result in plain SQL over the raw tables,
independently of the DataFrame code, so the tests can compare the two.
"""

from __future__ import annotations

CATEGORY_LIST = "'Dining', 'Travel', 'Fuel', 'Shopping', 'Entertainment', 'Grocery', 'Electronics', 'Healthcare', 'Lifestyle'"

WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def iso_date(col: str) -> str:
    """DATE of exactly yyyy-MM-dd text naming a real day, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END")


def ratio(num: str, den: str, digits: int, *, times: int = 1, scale: int = 0, as_decimal: bool = False) -> str:
    """times * num / den rounded half away from zero on the exact value; NULL on a zero denominator."""
    k = 10**scale
    p = f"(CAST({num} AS DECIMAL(38,{scale})) * {times * k})::HUGEINT"
    q = f"(CAST({den} AS DECIMAL(38,{scale})) * {k})::HUGEINT"
    mag = f"((2 * abs({p}) * {10**digits} + abs({q})) // (2 * abs({q})))"
    signed = f"(CASE WHEN ({p} < 0) <> ({q} < 0) THEN -{mag} ELSE {mag} END)"
    if as_decimal:
        value = (f"CAST({signed}::DECIMAL(38,0) * CAST('{1 / 10**digits:.{digits}f}' AS DECIMAL(18,{digits})) "
                 f"AS DECIMAL(18,{digits}))") if digits else f"CAST({signed} AS DECIMAL(18,0))"
    else:
        value = f"({signed}::DOUBLE / {float(10**digits)})"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE {value} END)"


def round_double(x: str, digits: int) -> str:
    """A DOUBLE rounded half away from zero."""
    s = float(10**digits)
    return f"(sign({x}) * floor(abs({x}) * {s} + 0.5) / {s} + 0.0)"


CLEAN_LAYER = rf"""
c_filled AS (
  SELECT * REPLACE (coalesce(income_band, 'Unknown') AS income_band), row_number() OVER () AS place FROM customers),
c_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at, income_band, city NULLS LAST,
      place) AS rn
    FROM c_filled) WHERE rn = 1),
clean_customers AS (
  SELECT customer_id, age, gender, city, state, income_band, employment_type, account_type,
         {iso_date('customer_since')} AS customer_since, credit_score_band, preferred_channel
  FROM c_first),
m_stripped AS (
  SELECT *, regexp_replace(category, '^{WS}+|{WS}+$', '', 'g') AS s FROM merchants),
clean_merchants AS (
  SELECT merchant_id, merchant_name,
    CASE WHEN category IS NULL THEN 'Unknown'
         WHEN s IN ({CATEGORY_LIST}) THEN s
         WHEN lower(s) = 'diningg' THEN 'Dining'
         WHEN lower(s) = 'travel' THEN 'Travel'
         WHEN lower(s) = 'fuel' THEN 'Fuel'
         WHEN lower(s) = 'shoping' THEN 'Shopping'
         WHEN lower(s) = 'electronic' THEN 'Electronics'
         WHEN regexp_full_match(s, '[A-Za-z]+') AND upper(s[1]) || lower(s[2:]) IN ({CATEGORY_LIST})
           THEN upper(s[1]) || lower(s[2:])
         ELSE 'Unknown' END AS category,
    city, state, merchant_size, {iso_date('onboard_date')} AS onboard_date
  FROM m_stripped),
t_copies AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at,
    transaction_amount NULLS LAST, place) AS rn
  FROM (SELECT *, row_number() OVER () AS place FROM bank_transactions)),
t_first AS (
  SELECT * EXCLUDE (rn, place) FROM t_copies WHERE rn = 1),
t_dated AS (SELECT *, {iso_date('transaction_date')} AS d FROM t_first),
t_reason AS (
  SELECT *,
    CASE WHEN d IS NULL OR d < DATE '2025-08-01' OR d > DATE '2026-07-31' THEN 'invalid_date'
         WHEN transaction_amount IS NULL OR transaction_amount < 0 THEN 'invalid_amount'
         WHEN merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
           THEN 'orphan_merchant'
         WHEN campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
           THEN 'orphan_campaign'
    END AS reason
  FROM t_dated),
clean_transactions AS (
  SELECT t.transaction_id, t.customer_id, t.merchant_id, t.campaign_id, t.d AS transaction_date,
         CAST(t.transaction_amount AS DECIMAL(18,2)) AS transaction_amount, t.payment_channel,
         CASE WHEN t.city IS NOT NULL THEN t.city ELSE coalesce(c.city, 'Unknown') END AS city,
         CAST(t.campaign_id IS NOT NULL AS INTEGER) AS is_campaign_transaction,
         CAST(CASE WHEN t.campaign_id IS NULL THEN 0 ELSE t.discount_amount END AS DECIMAL(18,2)) AS discount_amount
  FROM t_reason t LEFT JOIN clean_customers c ON t.customer_id = c.customer_id
  WHERE t.reason IS NULL),
i_first AS (
  SELECT * EXCLUDE (rn, place) FROM (
    SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY ingested_at, customer_id, place) AS rn
    FROM (SELECT *, row_number() OVER () AS place FROM campaign_interactions)) WHERE rn = 1),
i_flags AS (
  SELECT interaction_id, customer_id, campaign_id, {iso_date('interaction_date')} AS interaction_date, channel,
         coalesce(impression, 0) AS i0, coalesce(click, 0) AS c0, coalesce(engaged, 0) AS e0,
         coalesce(redeemed, 0) AS r0
  FROM i_first
  WHERE customer_id IN (SELECT customer_id FROM customers)
    AND campaign_id IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)),
clean_interactions AS (
  SELECT interaction_id, customer_id, campaign_id, interaction_date, channel,
         i0 AS impression, c0 & i0 AS click, e0 & c0 AS engaged, r0 & e0 & c0 AS redeemed
  FROM i_flags)"""


def with_clean_layer(body: str, extra: str = "") -> str:
    """A full query: the clean-layer CTEs, optional extra CTEs, then ``body``."""
    more = f",\n{extra}" if extra else ""
    return f"WITH {CLEAN_LAYER}{more}\n{body}"
