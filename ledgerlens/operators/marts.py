"""Star-schema marts for reporting: one fact, two dimensions and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.numeric import MONEY, rounded_ratio
from ledgerlens.functions.vocab import UNSEGMENTED
from ledgerlens.operators.business import category_revenue, monthly_revenue, repeat_customers
from ledgerlens.operators.metrics import kpi_totals, redemption_rate

FACT_COLUMNS = [
    "transaction_id", "customer_id", "merchant_id", "campaign_id", "transaction_date", "month",
    "transaction_amount", "discount_amount", "is_campaign_transaction", "payment_channel", "category",
    "merchant_name", "merchant_size", "income_band", "city", "account_type", "rfm_segment",
]


def customer_attributes(customers: DataFrame, rfm: DataFrame) -> DataFrame:
    """Income band, account type and segment per customer id, from both sources in one keyed table."""
    return (customers.select("customer_id", "income_band", "account_type")
            .join(rfm.select("customer_id", "rfm_segment"), "customer_id", "full_outer"))


def fact_transactions(transactions: DataFrame, customers: DataFrame, merchants: DataFrame,
                      rfm: DataFrame) -> DataFrame:
    """Every clean transaction with its month, merchant, customer and segment attributes.

    Customer attributes and segments are first merged into one table keyed by
    customer, so the fact meets the customer side in a single join. That comes
    first, as the merchants' names would only make the rows it moves wider.
    """
    merch = merchants.select("merchant_id", "category", "merchant_name", "merchant_size")
    joined = (transactions.join(customer_attributes(customers, rfm), "customer_id", "left")
              .join(merch, "merchant_id", "left"))
    return joined.select(
        "transaction_id", "customer_id", "merchant_id", "campaign_id", "transaction_date",
        month_key("transaction_date").alias("month"), "transaction_amount", "discount_amount",
        F.col("campaign_id").isNotNull().cast("int").alias("is_campaign_transaction"),
        "payment_channel", "category", "merchant_name", "merchant_size", "income_band", "city", "account_type",
        F.coalesce("rfm_segment", F.lit(UNSEGMENTED)).alias("rfm_segment"),
    )


def dim_customers(customers: DataFrame, rfm: DataFrame) -> DataFrame:
    """Every clean customer with segment and measures; NULL for inactive customers."""
    return customers.join(rfm.select("customer_id", "rfm_segment", "recency_days", "frequency", "monetary"),
                          "customer_id", "left")


def dim_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns


def kpi_summary(transactions: DataFrame, interactions: DataFrame) -> DataFrame:
    """One-row dashboard KPIs, including campaigns that had interactions."""
    t = kpi_totals(transactions)
    cols = [t.select(F.struct("*")).scalar().getField(c).alias(c) for c in
            ("total_revenue", "total_transactions", "active_customers", "avg_transaction_value")]
    cols += [
        redemption_rate(interactions).scalar().alias("campaign_redemption_rate"),
        repeat_customers(transactions).select("repeat_rate_pct").scalar().alias("repeat_customer_rate_pct"),
        interactions.agg(F.countDistinct("campaign_id")).scalar().alias("total_campaigns"),
    ]
    return transactions.sparkSession.range(1).select(*cols)


def monthly_revenue_mart(transactions: DataFrame) -> DataFrame:
    return monthly_revenue(transactions).select("month", "revenue", "transactions")


def category_revenue_mart(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    return category_revenue(transactions, merchants).select("category", "revenue", "transactions")


def rfm_summary(fact: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customers, revenue, transactions and average customer value per segment of active customers.

    Empty when there are no segments at all.
    """
    has_segments = rfm.agg(F.count(F.lit(1))).scalar() > 0
    per_customer = (fact.groupBy("rfm_segment", "customer_id")
                    .agg(F.sum("transaction_amount").alias("rev"), F.count(F.lit(1)).alias("n")))
    agg = per_customer.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rev").cast(MONEY).alias("revenue"),
        F.sum("n").cast("bigint").alias("transactions"))
    return (agg.where(has_segments)
            .withColumn("avg_customer_value",
                        rounded_ratio("revenue", "customers", 2, scale=2, as_decimal=True))
            .orderBy(F.desc("revenue"), "rfm_segment"))
