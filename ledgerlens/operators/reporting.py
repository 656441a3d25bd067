"""Tables behind the workbook sheets and dashboard visuals, over the whole fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import MONEY, rounded_ratio

SAMPLE_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "month", "category", "merchant_name",
                  "transaction_amount", "is_campaign_transaction", "income_band", "rfm_segment", "city"]


def sample(fact: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct transactions drawn uniformly without replacement.

    Rows are ordered by a seeded 64-bit hash of the id and the first ``n``
    kept: a distributed top-n, so only n rows per partition are ever held.
    """
    key = F.xxhash64(F.lit(seed), F.col("transaction_id"))
    return fact.orderBy(key, "transaction_id").limit(n).select(SAMPLE_COLUMNS)


def segment_rollup(fact: DataFrame) -> DataFrame:
    """Transactions, revenue and campaign transactions per segment."""
    return (fact.groupBy("rfm_segment")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").cast(MONEY).alias("revenue"),
                 F.count_if(F.col("is_campaign_transaction") == 1).alias("campaign_transactions"))
            .orderBy(F.desc("revenue"), "rfm_segment"))


def lookup_income_band(transactions: DataFrame, dim_customers: DataFrame, default: str = "Not found") -> DataFrame:
    """Income band of every customer id seen in transactions; ``default`` for unknown ids."""
    ids = transactions.select("customer_id").distinct()
    dim = dim_customers.select("customer_id", "income_band", F.lit(True).alias("_found"))
    return (ids.join(dim, "customer_id", "left")
            .select("customer_id", F.when(F.col("_found"), F.col("income_band")).otherwise(F.lit(default))
                    .alias("income_band")))


def summary_cards(fact: DataFrame) -> DataFrame:
    """Transactions with a category, revenue, campaign transactions and average amount."""
    cat = F.col("category")
    agg = fact.agg(F.count_if(cat.isNotNull() & (F.trim(cat) != "")).alias("transactions"),
                   F.sum("transaction_amount").cast(MONEY).alias("revenue"),
                   F.count_if(F.col("is_campaign_transaction") == 1).alias("campaign_transactions"),
                   F.count(F.lit(1)).alias("_rows"))
    return agg.select("transactions", "revenue", "campaign_transactions",
                      rounded_ratio("revenue", "_rows", 2, scale=2, as_decimal=True).alias("avg_amount"))


def measures(fact: DataFrame, summary: DataFrame, slice_col: str = "income_band") -> DataFrame:
    """Dashboard measures within each slice value plus a grand total row.

    Facts are summed per (slice, customer) first; ``rollup`` then yields the
    slices and the total in one aggregate. The redemption rate is a ratio of
    sums over the campaign summary and is the same on every row.
    """
    per_customer = fact.groupBy(slice_col, "customer_id").agg(
        F.sum("transaction_amount").alias("rev"), F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("is_campaign_transaction") == 1, F.col("transaction_amount"))).alias("crev"))
    rolled = per_customer.rollup(slice_col).agg(
        F.grouping(slice_col).alias("_g"),
        F.sum("rev").cast(MONEY).alias("revenue"), F.sum("n").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("crev"), F.lit(0)).cast(MONEY).alias("campaign_revenue"),
        F.count_if(F.col("n") > 1).alias("_repeaters"))
    rate = summary.agg(rounded_ratio(F.sum("redeemed"), F.sum("engaged"), 4)).scalar()
    return rolled.select(
        slice_col, (F.col("_g") == 1).alias("is_total"), "revenue", "transactions", "active_customers",
        rounded_ratio("revenue", "transactions", 2, scale=2, as_decimal=True).alias("avg_transaction_value"),
        "campaign_revenue",
        rounded_ratio("_repeaters", "active_customers", 4).alias("repeat_customer_rate"),
        rate.alias("redemption_rate"),
    ).orderBy("is_total", slice_col)


def segment_category_matrix(fact: DataFrame) -> DataFrame:
    """Revenue per (segment, category) pair present."""
    return (fact.groupBy("rfm_segment", "category")
            .agg(F.sum("transaction_amount").cast(MONEY).alias("revenue")).orderBy("rfm_segment", "category"))


def category_month_pivot(fact: DataFrame) -> DataFrame:
    """Revenue per category (rows) and month (one column each), with a row total; a month without sales is 0.

    Spark finds the distinct months itself; their number is bounded by the
    calendar span of the data, not by its size.
    """
    wide = fact.groupBy("category").pivot("month").agg(F.sum("transaction_amount").cast(MONEY))
    months = [c for c in wide.columns if c != "category"]
    zero = F.lit(0).cast(MONEY)
    filled = wide.select("category", *[F.coalesce(F.col(f"`{m}`"), zero).alias(m) for m in months])
    total = sum((F.col(f"`{m}`") for m in months), zero) if months else zero
    return filled.withColumn("total", total.cast(MONEY)).orderBy(F.col("category").asc_nulls_last())


def spend_bins(fact: DataFrame, width: int = 500, column: str = "transaction_amount") -> DataFrame:
    """Counts in fixed-width bins; a bin is named by its lower edge."""
    b = (F.floor(F.col(column) / F.lit(width)) * F.lit(width)).cast("bigint")
    return fact.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count")).orderBy("bin")


def campaign_portfolio(summary: DataFrame) -> DataFrame:
    """Campaign count, unweighted mean ROI and redemption rate, revenue and ROI sign counts.

    The means are of the 4 dp values in the summary, summed exactly as decimals.
    """
    roi = F.col("roi").cast("decimal(18,4)")
    rate = F.col("redemption_rate").cast("decimal(18,4)")
    agg = summary.agg(F.count(F.lit(1)).alias("campaigns"),
                      F.sum(roi).alias("_roi"), F.count(roi).alias("_nroi"),
                      F.sum(rate).alias("_rate"), F.count(rate).alias("_nrate"),
                      F.sum("campaign_revenue").cast(MONEY).alias("total_campaign_revenue"),
                      F.count_if(F.col("roi") > 0).alias("positive_roi_campaigns"),
                      F.count_if(F.col("roi") < 0).alias("negative_roi_campaigns"))
    return agg.select("campaigns", rounded_ratio("_roi", "_nroi", 4, scale=4).alias("avg_roi"),
                      rounded_ratio("_rate", "_nrate", 4, scale=4).alias("avg_redemption_rate"),
                      "total_campaign_revenue", "positive_roi_campaigns", "negative_roi_campaigns")


def customer_cards(dim_customers: DataFrame, kpis: DataFrame, segment_summary: DataFrame) -> DataFrame:
    """Total and active customers, repeat rate, and the unweighted mean of segment average values."""
    k = kpis.select(F.struct("active_customers", "repeat_customer_rate_pct")).scalar()
    mean = segment_summary.agg(rounded_ratio(F.sum("avg_customer_value"), F.count("avg_customer_value"), 2,
                                             scale=2, as_decimal=True)).scalar()
    return dim_customers.agg(F.count(F.lit(1)).alias("total_customers")).select(
        "total_customers", k.getField("active_customers").alias("active_customers"),
        k.getField("repeat_customer_rate_pct").alias("repeat_customer_rate_pct"), mean.alias("avg_customer_value"))


def top_names(table: DataFrame, label: str, measure: str, n: int = 10, count_name: str = "campaigns") -> DataFrame:
    """The ``n`` labels with the largest summed measure, rows sharing a label merged; ties by label, NULL last."""
    return (table.groupBy(label).agg(F.sum(measure).cast(MONEY).alias("revenue"),
                                     F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc("revenue"), F.col(label).asc_nulls_last()).limit(n))


def underperformers(summary: DataFrame, n: int = 8, min_engaged: int = 30) -> DataFrame:
    """The ``n`` lowest redemption rates among campaigns with at least ``min_engaged`` engagements."""
    return (summary.where(F.col("engaged") >= min_engaged)
            .orderBy(F.col("redemption_rate").asc_nulls_last(), "campaign_id").limit(n)
            .select("campaign_id", "campaign_category", "engaged", "redeemed", "redemption_rate", "roi"))


def redemption_vs_roi(summary: DataFrame) -> DataFrame:
    """Rate, ROI and revenue per campaign, with whether the offer made money."""
    return summary.select("campaign_id", "redemption_rate", "roi", "campaign_revenue",
                          (F.col("roi") > 0).alias("profitable"))
