"""Declared schemas of the raw extract and of the clean layer.

Raw tables are read with these schemas, never inferred. Dates stay text in
the raw layer because they may be malformed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", S), ("age", I), ("gender", S), ("city", S), ("state", S),
    ("income_band", S), ("employment_type", S), ("account_type", S), ("customer_since", S),
    ("credit_score_band", S), ("preferred_channel", S), ("updated_at", TS),
)

RAW_MERCHANTS = _schema(
    ("merchant_id", S), ("merchant_name", S), ("category", S), ("city", S), ("state", S),
    ("merchant_size", S), ("onboard_date", S),
)

RAW_CAMPAIGNS = _schema(
    ("campaign_id", S), ("campaign_name", S), ("campaign_category", S), ("merchant_id", S),
    ("start_date", S), ("end_date", S), ("target_segment", S), ("discount_type", S),
    ("discount_value", D), ("campaign_budget", D), ("channel", S),
)

RAW_TRANSACTIONS = _schema(
    ("transaction_id", S), ("customer_id", S), ("merchant_id", S), ("campaign_id", S),
    ("transaction_date", S), ("transaction_amount", D), ("payment_channel", S), ("city", S),
    ("is_campaign_transaction", I), ("discount_amount", D), ("ingested_at", TS),
)

RAW_INTERACTIONS = _schema(
    ("interaction_id", S), ("customer_id", S), ("campaign_id", S), ("interaction_date", S),
    ("channel", S), ("impression", I), ("click", I), ("engaged", I), ("redeemed", I),
    ("ingested_at", TS),
)

RAW_DEFECT_LOG = _schema(("dataset", S), ("defect_type", S), ("record_key", S), ("detail", S))

# Raw table name -> declared schema.
RAW_SCHEMAS = {
    "customers": RAW_CUSTOMERS,
    "merchants": RAW_MERCHANTS,
    "campaigns": RAW_CAMPAIGNS,
    "bank_transactions": RAW_TRANSACTIONS,
    "campaign_interactions": RAW_INTERACTIONS,
    "defect_log": RAW_DEFECT_LOG,
}

# Columns of the clean layer, in output order.
CLEAN_CUSTOMER_COLUMNS = [
    "customer_id", "age", "gender", "city", "state", "income_band", "employment_type",
    "account_type", "customer_since", "credit_score_band", "preferred_channel",
]
CLEAN_MERCHANT_COLUMNS = [
    "merchant_id", "merchant_name", "category", "city", "state", "merchant_size", "onboard_date",
]
CLEAN_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "merchant_id", "campaign_id", "transaction_date",
    "transaction_amount", "payment_channel", "city", "is_campaign_transaction", "discount_amount",
]
CLEAN_INTERACTION_COLUMNS = [
    "interaction_id", "customer_id", "campaign_id", "interaction_date", "channel",
    "impression", "click", "engaged", "redeemed",
]
CAMPAIGN_COLUMNS = [f.name for f in RAW_CAMPAIGNS.fields]
