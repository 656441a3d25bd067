"""Campaign and merchant analytics: funnels, attributed revenue, margin and return on discount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.numeric import MONEY, rounded_ratio
from ledgerlens.functions.vocab import MARGIN_RATE, UNSEGMENTED
from ledgerlens.operators.business import campaign_transaction_totals, funnel_sums

SUMMARY_COLUMNS = [
    "campaign_id", "campaign_name", "campaign_category", "merchant_id", "channel", "discount_type",
    "discount_value", "campaign_budget", "impressions", "clicks", "engaged", "redeemed",
    "campaign_transactions", "campaign_revenue", "discount_cost", "margin_revenue", "ctr",
    "conversion_rate", "redemption_rate", "roi",
]


def campaign_summary(campaigns: DataFrame, interactions: DataFrame, transactions: DataFrame,
                     margin_rate: float = MARGIN_RATE) -> DataFrame:
    """One row per campaign: funnel, attributed revenue, discount cost, margin and ROI.

    Both facts are aggregated per campaign before the joins, so they never
    multiply each other. ROI is (rounded margin - discount) / discount; the
    budget plays no part.
    """
    funnel = funnel_sums(interactions, "campaign_id")
    sales = campaign_transaction_totals(transactions).withColumnRenamed("discount_given", "discount_cost")
    zero_money = F.lit(0).cast(MONEY)
    rate = F.lit(Decimal(str(margin_rate)))
    joined = (campaigns.join(funnel, "campaign_id", "left").join(sales, "campaign_id", "left")
              .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint")
                            for c in ("impressions", "clicks", "engaged", "redeemed", "campaign_transactions")})
              .withColumns({c: F.coalesce(c, zero_money) for c in ("campaign_revenue", "discount_cost")}))
    margin = F.round(F.col("campaign_revenue") * rate, 2).cast(MONEY)
    out = joined.withColumn("margin_revenue", margin).withColumns({
        "ctr": rounded_ratio("clicks", "impressions", 4),
        "conversion_rate": rounded_ratio("redeemed", "clicks", 4),
        "redemption_rate": rounded_ratio("redeemed", "engaged", 4),
        "roi": rounded_ratio(F.col("margin_revenue") - F.col("discount_cost"), "discount_cost", 4, scale=2),
    })
    return out.select(SUMMARY_COLUMNS).orderBy(F.desc("campaign_revenue"), "campaign_id")


def campaign_by_category(summary: DataFrame) -> DataFrame:
    """Campaigns, revenue and pooled redemption rate per campaign category (NULL left out)."""
    agg = (summary.where(F.col("campaign_category").isNotNull()).groupBy("campaign_category")
           .agg(F.count(F.lit(1)).alias("campaigns"), F.sum("campaign_revenue").cast(MONEY).alias("revenue"),
                F.sum("redeemed").cast("bigint").alias("redeemed"), F.sum("engaged").cast("bigint").alias("engaged")))
    return (agg.withColumn("redemption_rate", rounded_ratio("redeemed", "engaged", 4))
            .orderBy(F.desc("revenue"), "campaign_category"))


def campaign_by_channel(summary: DataFrame) -> DataFrame:
    """Funnel and revenue per channel the campaign ran on (NULL left out)."""
    agg = (summary.where(F.col("channel").isNotNull()).groupBy("channel")
           .agg(F.count(F.lit(1)).alias("campaigns"),
                *[F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "redeemed", "engaged")],
                F.sum("campaign_revenue").cast(MONEY).alias("revenue")))
    return (agg.withColumns({"ctr": rounded_ratio("clicks", "impressions", 4),
                             "redemption_rate": rounded_ratio("redeemed", "engaged", 4)})
            .orderBy(F.desc("revenue"), "channel"))


def campaign_by_month(transactions: DataFrame) -> DataFrame:
    """Campaign-attributed transactions, revenue and discount cost per month."""
    return (transactions.where(F.col("campaign_id").isNotNull())
            .groupBy(month_key("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("campaign_transactions"),
                 F.sum("transaction_amount").cast(MONEY).alias("campaign_revenue"),
                 F.coalesce(F.sum("discount_amount"), F.lit(0)).cast(MONEY).alias("discount_cost"))
            .orderBy("month"))


def campaign_by_segment(transactions: DataFrame, rfm: DataFrame) -> DataFrame:
    """Campaign-attributed transactions, revenue and customers per RFM segment.

    Campaign sales are first summed per customer, so the segment join sees one
    row per customer.
    """
    per_customer = (transactions.where(F.col("campaign_id").isNotNull()).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("rev")))
    seg = (per_customer.join(rfm.select("customer_id", "rfm_segment"), "customer_id", "left")
           .withColumn("rfm_segment", F.coalesce("rfm_segment", F.lit(UNSEGMENTED))))
    return (seg.groupBy("rfm_segment")
            .agg(F.sum("n").cast("bigint").alias("campaign_transactions"),
                 F.sum("rev").cast(MONEY).alias("campaign_revenue"),
                 F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("campaign_revenue"), "rfm_segment"))


def merchant_performance(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Revenue, reach, campaign share and repeat-customer rate per merchant with sales.

    Two aggregation levels: (merchant, customer), then merchant; the repeat
    rate is the percent of the merchant's customers with more than one
    purchase there.
    """
    pair = (transactions.groupBy("merchant_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("rev"),
                 F.sum(F.when(F.col("campaign_id").isNotNull(), F.col("transaction_amount"))).alias("crev")))
    per_merchant = pair.groupBy("merchant_id").agg(
        F.sum("rev").cast(MONEY).alias("revenue"),
        F.sum("n").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("crev"), F.lit(0)).cast(MONEY).alias("campaign_revenue"),
        F.count_if(F.col("n") > 1).alias("_repeaters"))
    out = per_merchant.join(merchants.select("merchant_id", "merchant_name", "category"), "merchant_id")
    return out.select(
        "merchant_id", "merchant_name", "category", "revenue", "transactions", "customers", "campaign_revenue",
        rounded_ratio("revenue", "transactions", 2, scale=2, as_decimal=True).alias("avg_txn_value"),
        rounded_ratio("campaign_revenue", "revenue", 1, scale=2, times=100).alias("campaign_share_pct"),
        rounded_ratio("_repeaters", "customers", 1, times=100).alias("repeat_rate"),
    ).orderBy(F.desc("revenue"), "merchant_id")
