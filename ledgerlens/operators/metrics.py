"""Headline metrics: one-row aggregates and the nested metrics document.

One-row results are combined with scalar subqueries (``DataFrame.scalar()``):
each aggregate runs once and is used as a value, with no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import MONEY, rounded_ratio
from ledgerlens.functions.vocab import CURRENCY, MIN_ENGAGED_FOR_WEAKEST
from ledgerlens.operators.business import (
    category_revenue,
    customer_totals,
    monthly_revenue,
    repeat_customers,
    totals,
    with_previous,
)
from ledgerlens.operators.narrative import narrative


def kpi_totals(transactions: DataFrame) -> DataFrame:
    """Revenue, transactions, distinct active customers and average value."""
    agg = transactions.agg(F.sum("transaction_amount").cast(MONEY).alias("total_revenue"),
                           F.count(F.lit(1)).alias("total_transactions"),
                           F.countDistinct("customer_id").alias("active_customers"))
    return agg.withColumn("avg_transaction_value",
                          rounded_ratio("total_revenue", "total_transactions", 2, scale=2, as_decimal=True))


def redemption_rate(interactions: DataFrame) -> DataFrame:
    """Pooled redemption rate: total redeemed over total engaged, 4 dp; NULL when nothing was engaged."""
    return interactions.agg(rounded_ratio(F.sum("redeemed"), F.sum("engaged"), 4).alias("campaign_redemption_rate"))


def latest_growth(transactions: DataFrame) -> DataFrame:
    """Latest month in the data and its revenue growth against the previous month present (2 dp)."""
    monthly = with_previous(monthly_revenue(transactions), "revenue", "prev")
    last = monthly.agg(F.max_by(F.struct("month", "revenue", "prev"), F.col("month")).alias("m"))
    prev = F.col("m.prev")
    growth = F.when(prev > 0, rounded_ratio(F.col("m.revenue") - prev, prev, 2, scale=2, times=100))
    return last.select(F.col("m.month").alias("as_of"), growth.alias("latest_month_revenue_growth_pct"))


def top_category(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """The category with the highest revenue (first row of the category revenue ranking)."""
    return (category_revenue(transactions, merchants).limit(1)
            .select(F.col("category").alias("top_category"), F.col("revenue").alias("top_category_revenue")))


def top_campaign(summary: DataFrame) -> DataFrame:
    """The campaign with the highest revenue, ties by id."""
    return (summary.orderBy(F.desc("campaign_revenue"), "campaign_id").limit(1)
            .select(F.struct("campaign_id", "campaign_name", F.col("campaign_revenue").alias("revenue"),
                             "redemption_rate").alias("top_campaign")))


def weakest_campaign(summary: DataFrame, min_engaged: int = MIN_ENGAGED_FOR_WEAKEST) -> DataFrame:
    """The lowest redemption rate among campaigns with enough engagement, ties by id; NULL if none."""
    eligible = summary.where(F.col("engaged") >= min_engaged)
    return eligible.agg(F.min(F.struct("redemption_rate", "campaign_id", "campaign_name")).alias("w")).select(
        F.when(F.col("w").isNotNull(),
               F.struct(F.col("w.campaign_id").alias("campaign_id"), F.col("w.campaign_name").alias("campaign_name"),
                        F.col("w.redemption_rate").alias("redemption_rate"))).alias("weakest_campaign"))


def top_segment(transactions: DataFrame, rfm: DataFrame) -> DataFrame:
    """The RFM segment with the most revenue, ties to the first name; no row without segments."""
    per_segment = (customer_totals(transactions).join(rfm.select("customer_id", "rfm_segment"), "customer_id")
                   .groupBy("rfm_segment").agg(F.sum("spend").cast(MONEY).alias("revenue")))
    return (per_segment.orderBy(F.desc("revenue"), "rfm_segment").limit(1)
            .select(F.col("rfm_segment").alias("segment"), "revenue"))


def _fields(df: DataFrame, names: list[str]) -> list:
    """Scalar subquery of the one-row ``df`` as a struct, expanded into its fields."""
    s = df.select(F.struct(*names).alias("s")).scalar()
    return [s.getField(n).alias(n) for n in names]


def kpi_document(spark: SparkSession, transactions: DataFrame, merchants: DataFrame, interactions: DataFrame,
                 summary: DataFrame, rfm: DataFrame, anomalies: DataFrame,
                 note: str = "Revenue and averages in INR; rates are ratios of sums.") -> DataFrame:
    """The one-row headline metrics document, with three nullable nested objects."""
    seg = top_segment(transactions, rfm).select(F.struct("segment", "revenue").alias("top_segment"))
    cols = [
        *_fields(totals(transactions), ["total_revenue", "total_transactions"]),
        transactions.agg(F.countDistinct("customer_id")).scalar().alias("active_customers"),
        *_fields(totals(transactions), ["avg_transaction_value"]),
        redemption_rate(interactions).scalar().alias("campaign_redemption_rate"),
        *_fields(latest_growth(transactions), ["as_of", "latest_month_revenue_growth_pct"]),
        *_fields(top_category(transactions, merchants), ["top_category", "top_category_revenue"]),
        top_campaign(summary).scalar().alias("top_campaign"),
        weakest_campaign(summary).scalar().alias("weakest_campaign"),
        seg.scalar().alias("top_segment"),
        repeat_customers(transactions).select("repeat_rate_pct").scalar().alias("repeat_customer_rate_pct"),
        anomalies.agg(F.count(F.lit(1))).scalar().alias("anomalies_flagged"),
        F.lit(CURRENCY).alias("currency"),
        F.lit(note).alias("note"),
    ]
    return spark.range(1).select(*cols)


def flat_kpi_document(doc: DataFrame) -> DataFrame:
    """The document with its nested objects flattened into dotted columns."""
    out = []
    for f in doc.schema.fields:
        if f.dataType.typeName() == "struct":
            out += [F.col(f"{f.name}.{g.name}").alias(f"{f.name}_{g.name}") for g in f.dataType.fields]
        else:
            out.append(F.col(f.name))
    return doc.select(out)


#: The headline document in words; a null figure takes its sentence with it.
HEADLINES = [
    "Customers spent {total_revenue:money} in {total_transactions:count} purchases.",
    "{active_customers:count} of them bought something, for {avg_transaction_value:money} at a time.",
    "{repeat_customer_rate_pct:percent} came back for more.",
    "Takings for {as_of} moved {latest_month_revenue_growth_pct:percent} on the previous month.",
    "{top_category} leads the categories at {top_category_revenue:money}.",
    "{top_segment.segment} is the segment that spends most, {top_segment.revenue:money} in all.",
    "Offers were redeemed by {campaign_redemption_rate:share} of those they interested.",
    "{top_campaign.campaign_name} sold most, {top_campaign.revenue:money}.",
    "{weakest_campaign.campaign_name} found the fewest takers, {weakest_campaign.redemption_rate:share}.",
    "Unusual amounts and sudden drops to look into: {anomalies_flagged:count}.",
]


def insight_summary(doc: DataFrame) -> DataFrame:
    """A short plain-language summary of the metrics document; sentences with a NULL input drop out."""
    text, _ = narrative(HEADLINES)
    return doc.select(text.alias("summary"))
