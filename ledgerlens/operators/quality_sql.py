"""Reference SQL (DuckDB) for the data-quality checks, over the raw tables."""

from __future__ import annotations

from ledgerlens.operators.sql_text import CATEGORY_LIST, iso_date, round_double, with_clean_layer

_OUT = "SELECT dataset, \"column\", issue, count, example FROM ({q}) WHERE count > 0"


def _one(dataset: str, column: str, issue: str, count: str, example: str, source: str) -> str:
    return _OUT.format(q=f"SELECT '{dataset}' AS dataset, '{column}' AS \"column\", '{issue}' AS issue, "
                         f"({count})::BIGINT AS count, ({example})::VARCHAR AS example FROM {source}")


DUPLICATE_IDS_SQL = _one(
    "transactions", "transaction_id", "duplicate_id", "sum(n - 1)",
    "arg_min(transaction_id, (t, transaction_id)) FILTER (WHERE n > 1)",
    "(SELECT transaction_id, count(*) AS n, min(ingested_at) AS t FROM bank_transactions GROUP BY transaction_id)")

DUPLICATE_ROWS_SQL = _one(
    "transactions", "(all)", "duplicate_row", "(SELECT count(*) FROM bank_transactions) - count(*)", "NULL",
    "(SELECT DISTINCT * FROM bank_transactions)")

ORPHAN_MERCHANTS_SQL = _one(
    "transactions", "merchant_id", "orphan_fk", "count(*)",
    "arg_min(merchant_id, (ingested_at, transaction_id))",
    "(SELECT * FROM bank_transactions WHERE merchant_id IS NULL OR merchant_id NOT IN "
    "(SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL))")

ORPHAN_CAMPAIGNS_SQL = _one(
    "transactions", "campaign_id", "orphan_fk", "count(*)",
    "arg_min(campaign_id, (ingested_at, transaction_id))",
    "(SELECT * FROM bank_transactions WHERE campaign_id IS NOT NULL AND campaign_id NOT IN "
    "(SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL))")

INVALID_CATEGORY_SQL = _one(
    "merchants", "category", "invalid_category", "count(*)", "arg_min(category, merchant_id)",
    f"(SELECT * FROM merchants WHERE category IS NULL OR category NOT IN ({CATEGORY_LIST}))")

NEGATIVE_AMOUNTS_SQL = _one(
    "transactions", "transaction_amount", "negative_amount", "count(*)",
    f"CAST({round_double('min(transaction_amount)', 2)} AS DECIMAL(38,2))",
    "(SELECT * FROM bank_transactions WHERE transaction_amount < 0)")

ZERO_AMOUNTS_SQL = _one(
    "transactions", "transaction_amount", "zero_amount", "count(*)", "'0'",
    "(SELECT * FROM bank_transactions WHERE transaction_amount = 0)")

_FENCE = ("(SELECT q3 + 3 * (q3 - q1) AS fence FROM (SELECT quantile_cont(transaction_amount, 0.25) AS q1, "
          "quantile_cont(transaction_amount, 0.75) AS q3 FROM bank_transactions WHERE transaction_amount > 0))")

EXTREME_VALUES_SQL = _one(
    "transactions", "transaction_amount", "extreme_value_flag", "count(*) FILTER (WHERE transaction_amount > fence)",
    f"CAST({round_double('any_value(fence)', 2)} AS DECIMAL(38,2))",
    f"bank_transactions, {_FENCE}")

INVALID_DATES_SQL = _one(
    "transactions", "transaction_date", "invalid_date", "count(*)", "NULL",
    f"(SELECT * FROM bank_transactions WHERE coalesce({iso_date('transaction_date')} "
    "BETWEEN DATE '2025-08-01' AND DATE '2026-07-31', false) = false)")

_TABLE_COLUMNS = {
    "customers": ("customers", ["customer_id", "age", "gender", "city", "state", "income_band", "employment_type",
                                "account_type", "customer_since", "credit_score_band", "preferred_channel",
                                "updated_at"]),
    "merchants": ("merchants", ["merchant_id", "merchant_name", "category", "city", "state", "merchant_size",
                                "onboard_date"]),
    "campaigns": ("campaigns", ["campaign_id", "campaign_name", "campaign_category", "merchant_id", "start_date",
                                "end_date", "target_segment", "discount_type", "discount_value", "campaign_budget",
                                "channel"]),
    "bank_transactions": ("transactions", ["transaction_id", "customer_id", "merchant_id", "campaign_id",
                                           "transaction_date", "transaction_amount", "payment_channel", "city",
                                           "is_campaign_transaction", "discount_amount", "ingested_at"]),
    "campaign_interactions": ("campaign_interactions", ["interaction_id", "customer_id", "campaign_id",
                                                        "interaction_date", "channel", "impression", "click",
                                                        "engaged", "redeemed", "ingested_at"]),
}


def _null_counts(exempt: set[tuple[str, str]], raw_names: bool) -> str:
    parts = []
    for table, (dataset, cols) in _TABLE_COLUMNS.items():
        name = table if raw_names else dataset
        for c in cols:
            if (table, c) in exempt:
                continue
            parts.append(f"SELECT '{name}' AS t, '{c}' AS c, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n FROM {table}")
    return " UNION ALL ".join(parts)


MISSING_VALUES_SQL = (
    "SELECT t AS dataset, c AS \"column\", 'missing_value' AS issue, n::BIGINT AS count, NULL::VARCHAR AS example "
    f"FROM ({_null_counts({('bank_transactions', 'campaign_id')}, False)}) WHERE n > 0")

RAW_NULLS_SQL = (
    "SELECT t AS table_name, c AS \"column\", n::BIGINT AS nulls "
    f"FROM ({_null_counts(set(), True)}) WHERE n > 0")

_REPORT_PARTS = [MISSING_VALUES_SQL, DUPLICATE_IDS_SQL, DUPLICATE_ROWS_SQL, ORPHAN_MERCHANTS_SQL,
                 ORPHAN_CAMPAIGNS_SQL, INVALID_CATEGORY_SQL, NEGATIVE_AMOUNTS_SQL, ZERO_AMOUNTS_SQL,
                 EXTREME_VALUES_SQL, INVALID_DATES_SQL]
AUDIT_SQL = " UNION ALL ".join(f"({p})" for p in _REPORT_PARTS)

RECONCILE_SQL = f"""
WITH report AS ({AUDIT_SQL}),
detected AS (
  SELECT CASE issue WHEN 'duplicate_id' THEN 'duplicate_row' WHEN 'duplicate_row' THEN 'duplicate_row'
                    WHEN 'extreme_value_flag' THEN 'extreme_value' WHEN 'invalid_date' THEN 'bad_date'
                    WHEN 'zero_amount' THEN NULL ELSE issue END AS defect_type, sum(count) AS detected
  FROM report GROUP BY 1),
planted AS (SELECT defect_type, count(*) AS planted FROM defect_log GROUP BY 1)
SELECT coalesce(p.defect_type, d.defect_type) AS defect_type, coalesce(p.planted, 0)::BIGINT AS planted,
       coalesce(d.detected, 0)::BIGINT AS detected, coalesce(d.detected, 0) >= coalesce(p.planted, 0)
         AS detected_at_least_planted
FROM planted p FULL OUTER JOIN (SELECT * FROM detected WHERE defect_type IS NOT NULL) d
  ON p.defect_type = d.defect_type"""

CONSTRAINTS_SQL = with_clean_layer("""
SELECT * FROM (
  SELECT 'customers' AS table_name, 'primary_key' AS constraint_type, 'customer_id' AS "column",
         (count(*) - count(DISTINCT customer_id))::BIGINT AS violations FROM clean_customers
  UNION ALL SELECT 'merchants', 'primary_key', 'merchant_id', count(*) - count(DISTINCT merchant_id) FROM clean_merchants
  UNION ALL SELECT 'campaigns', 'primary_key', 'campaign_id', count(*) - count(DISTINCT campaign_id) FROM campaigns
  UNION ALL SELECT 'transactions', 'primary_key', 'transaction_id', count(*) - count(DISTINCT transaction_id)
            FROM clean_transactions
  UNION ALL SELECT 'campaign_interactions', 'primary_key', 'interaction_id',
            count(*) - count(DISTINCT interaction_id) FROM clean_interactions
  UNION ALL SELECT 'transactions', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL)
            FROM clean_transactions
  UNION ALL SELECT 'transactions', 'not_null', 'merchant_id', count(*) FILTER (WHERE merchant_id IS NULL)
            FROM clean_transactions
  UNION ALL SELECT 'transactions', 'not_null', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL)
            FROM clean_transactions
  UNION ALL SELECT 'transactions', 'not_null', 'transaction_amount',
            count(*) FILTER (WHERE transaction_amount IS NULL) FROM clean_transactions
  UNION ALL SELECT 'campaign_interactions', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL)
            FROM clean_interactions
  UNION ALL SELECT 'campaign_interactions', 'not_null', 'campaign_id', count(*) FILTER (WHERE campaign_id IS NULL)
            FROM clean_interactions
  UNION ALL SELECT 'campaigns', 'foreign_key', 'merchant_id', count(*) FROM campaigns
            WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM clean_merchants)
  UNION ALL SELECT 'transactions', 'foreign_key', 'merchant_id', count(*) FROM clean_transactions
            WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM clean_merchants)
  UNION ALL SELECT 'transactions', 'foreign_key', 'customer_id', count(*) FROM clean_transactions
            WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers)
  UNION ALL SELECT 'campaign_interactions', 'foreign_key', 'customer_id', count(*) FROM clean_interactions
            WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers)
  UNION ALL SELECT 'transactions', 'foreign_key', 'campaign_id', count(*) FROM clean_transactions
            WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns)
  UNION ALL SELECT 'campaign_interactions', 'foreign_key', 'campaign_id', count(*) FROM clean_interactions
            WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns))
WHERE violations > 0""")
