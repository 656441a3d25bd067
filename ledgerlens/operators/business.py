"""The business questions over the clean layer.

Each function takes clean DataFrames and returns a DataFrame. Facts are
aggregated to the grain of a dimension (merchant, customer, campaign) before
they meet it, so a join sees one row per key however hot the key is, and
Spark combines the aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.numeric import MONEY, rounded_ratio
from ledgerlens.functions.vocab import UNSEGMENTED

AMOUNT = "transaction_amount"


def _revenue(col: str = AMOUNT, name: str = "revenue"):
    return F.sum(col).cast(MONEY).alias(name)


def _avg_money(total: str, count: str) -> F.Column:
    return rounded_ratio(total, count, 2, scale=2, as_decimal=True)


def merchant_totals(transactions: DataFrame) -> DataFrame:
    """Per merchant: revenue, transactions and campaign revenue."""
    return transactions.groupBy("merchant_id").agg(
        _revenue(),
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("campaign_id").isNotNull(), F.col(AMOUNT))).cast(MONEY).alias("campaign_revenue"),
    )


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Per customer: spend and transactions."""
    return transactions.groupBy("customer_id").agg(
        _revenue(name="spend"), F.count(F.lit(1)).alias("transactions"))


def totals(transactions: DataFrame) -> DataFrame:
    """Number of transactions, revenue and average value."""
    agg = transactions.agg(F.count(F.lit(1)).alias("total_transactions"), _revenue(name="total_revenue"))
    return agg.select("total_transactions", "total_revenue",
                      _avg_money("total_revenue", "total_transactions").alias("avg_transaction_value"))


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Transactions and revenue per calendar month present."""
    return (transactions.groupBy(month_key("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"), _revenue())
            .orderBy("month"))


def category_revenue(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions and revenue per normalised merchant category, largest first."""
    per_merchant = merchant_totals(transactions).join(merchants.select("merchant_id", "category"), "merchant_id")
    return (per_merchant.groupBy("category")
            .agg(F.sum("transactions").cast("bigint").alias("transactions"), _revenue("revenue"))
            .orderBy(F.desc("revenue"), "category"))


def top_merchants(transactions: DataFrame, merchants: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the highest revenue, ties by id."""
    per_merchant = merchant_totals(transactions).join(
        merchants.select("merchant_id", "merchant_name", "category"), "merchant_id")
    return (per_merchant.orderBy(F.desc("revenue"), "merchant_id").limit(n)
            .select("merchant_id", "merchant_name", "category", "revenue", "transactions"))


def top_merchants_per_category(transactions: DataFrame, merchants: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue merchant names in each category; namesakes merge."""
    per_name = (merchant_totals(transactions)
                .join(merchants.select("merchant_id", "merchant_name", "category"), "merchant_id")
                .groupBy("category", "merchant_name").agg(_revenue("revenue")))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.col("merchant_name").asc_nulls_last())
    return (per_name.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)
            .select("category", "merchant_name", "revenue", F.col("rnk").cast("int"))
            .orderBy("category", "rnk"))


def top_customers(transactions: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` customers by spend rank (1, 1, 3 on ties), then id.

    Any customer who outspends one of the first ``n`` is itself among them,
    so ranking those rows alone gives the rank over all customers.
    """
    top = customer_totals(transactions).orderBy(F.desc("spend"), "customer_id").limit(n)
    w = Window.orderBy(F.desc("spend"))
    return (top.select(F.col("customer_id"), F.col("spend").alias("lifetime_spend"), "transactions",
                       F.rank().over(w).cast("int").alias("spend_rank"))
            .orderBy("spend_rank", "customer_id"))


def income_bands(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers (inactive included), transactions, revenue and average value per income band."""
    per_customer = customer_totals(transactions)
    joined = customers.select("customer_id", "income_band").join(per_customer, "customer_id", "left")
    agg = joined.groupBy("income_band").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum("spend").cast(MONEY).alias("revenue"))
    return (agg.select("income_band", "customers", "transactions", "revenue",
                       _avg_money("revenue", "transactions").alias("avg_txn_value"))
            .orderBy(F.desc_nulls_last("avg_txn_value"), "income_band"))


def campaign_transaction_totals(transactions: DataFrame) -> DataFrame:
    """Per campaign id: attributed transactions, revenue and discount (NULL discounts skipped)."""
    return (transactions.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("campaign_transactions"),
                 _revenue(name="campaign_revenue"),
                 F.sum("discount_amount").cast(MONEY).alias("discount_given")))


def campaign_revenue(campaigns: DataFrame, transactions: DataFrame) -> DataFrame:
    """Attributed transactions, revenue and discount per campaign; zeros for unused campaigns."""
    zero = F.lit(0).cast(MONEY)
    return (campaigns.select("campaign_id", "campaign_name", "campaign_category")
            .join(campaign_transaction_totals(transactions), "campaign_id", "left")
            .select("campaign_id", "campaign_name", "campaign_category",
                    F.coalesce("campaign_transactions", F.lit(0)).cast("bigint").alias("campaign_transactions"),
                    F.coalesce("campaign_revenue", zero).alias("campaign_revenue"),
                    F.coalesce("discount_given", zero).alias("discount_given"))
            .orderBy(F.desc("campaign_revenue"), "campaign_id"))


def funnel_sums(interactions: DataFrame, *keys: str) -> DataFrame:
    """Sums of the four funnel flags per key."""
    return interactions.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(a) for c, a in
          (("impression", "impressions"), ("click", "clicks"), ("engaged", "engaged"), ("redeemed", "redeemed"))])


def campaign_funnel(interactions: DataFrame) -> DataFrame:
    """Funnel counts, click-through and redemption rates per campaign with interactions."""
    return (funnel_sums(interactions, "campaign_id")
            .select("campaign_id", "impressions", "clicks", "engaged", "redeemed",
                    rounded_ratio("clicks", "impressions", 4).alias("ctr"),
                    rounded_ratio("redeemed", "engaged", 4).alias("redemption_rate"))
            .orderBy(F.desc_nulls_last("redemption_rate"), "campaign_id"))


def strong_campaigns(interactions: DataFrame, min_engaged: int = 50, min_rate: float = 0.5) -> DataFrame:
    """Campaigns with at least ``min_engaged`` engagements whose rounded redemption rate reaches ``min_rate``."""
    f = funnel_sums(interactions, "campaign_id").select(
        "campaign_id", "engaged", "redeemed", rounded_ratio("redeemed", "engaged", 4).alias("redemption_rate"))
    return (f.where((F.col("engaged") >= min_engaged) & (F.col("redemption_rate") >= min_rate))
            .orderBy(F.desc("redemption_rate"), "campaign_id"))


def channel_funnel(interactions: DataFrame) -> DataFrame:
    """Funnel counts and rates per interaction channel; NULL is its own channel."""
    return (funnel_sums(interactions, "channel")
            .select("channel", "impressions", "clicks", "redeemed",
                    rounded_ratio("clicks", "impressions", 4).alias("ctr"),
                    rounded_ratio("redeemed", "engaged", 4).alias("redemption_rate"))
            .orderBy(F.desc_nulls_last("redemption_rate"), "channel"))


def with_previous(monthly: DataFrame, value: str, prev: str, partition: str | None = None) -> DataFrame:
    """Add the value of the previous row present (by month), NULL for the first."""
    w = (Window.partitionBy(partition) if partition else Window).orderBy("month")
    return monthly.withColumn(prev, F.lag(value).over(w))


def mom_growth(transactions: DataFrame) -> DataFrame:
    """Month-over-month revenue change and growth percentage (2 dp) against the previous month present."""
    monthly = with_previous(monthly_revenue(transactions), "revenue", "prev_month_revenue")
    change = (F.col("revenue") - F.col("prev_month_revenue")).cast(MONEY)
    return (monthly.select("month", "revenue", "prev_month_revenue", change.alias("mom_change"),
                           rounded_ratio(change, "prev_month_revenue", 2, scale=2, times=100)
                           .alias("mom_growth_pct"))
            .orderBy("month"))


def redemption_change(interactions: DataFrame, n: int = 15, declining_only: bool = False) -> DataFrame:
    """Change of each campaign's monthly redemption rate against its previous engaged month.

    Rates and changes are exact ratios of counts, rounded to 4 dp for output.
    By default the ``n`` lowest changes with NULL first (so first months lead);
    ``declining_only`` keeps falls only, steepest first.
    """
    monthly = (funnel_sums(interactions.where(F.col("interaction_date").isNotNull())
                           .withColumn("month", month_key("interaction_date")), "campaign_id", "month")
               .where(F.col("engaged") > 0))
    w = Window.partitionBy("campaign_id").orderBy("month")
    lagged = monthly.withColumn("_pr", F.lag("redeemed").over(w)).withColumn("_pe", F.lag("engaged").over(w))
    num = (F.col("redeemed").cast("decimal(38,0)") * F.col("_pe") - F.col("_pr").cast("decimal(38,0)") * F.col("engaged"))
    den = F.col("engaged").cast("decimal(38,0)") * F.col("_pe")
    # Counts stay far below 2**53, so this double is the exact ratio correctly rounded.
    exact_change = F.when(den != 0, num.cast("double") / den.cast("double"))
    out = lagged.select(
        "campaign_id", "month",
        rounded_ratio("redeemed", "engaged", 4).alias("redemption_rate"),
        rounded_ratio("_pr", "_pe", 4).alias("prev_rate"),
        rounded_ratio(num, den, 4).alias("change"),
        exact_change.alias("_exact"))
    if declining_only:
        out = out.where(F.col("_exact") < 0)
    return (out.orderBy(F.col("_exact").asc_nulls_first(), "campaign_id", "month").limit(n)
            .drop("_exact"))


def campaign_split(transactions: DataFrame) -> DataFrame:
    """Transactions, revenue and average value for campaign versus other purchases."""
    kind = F.when(F.col("campaign_id").isNotNull(), F.lit("Campaign")).otherwise(F.lit("Non-campaign"))
    agg = transactions.groupBy(kind.alias("txn_type")).agg(F.count(F.lit(1)).alias("transactions"), _revenue())
    return agg.select("txn_type", "transactions", "revenue",
                      _avg_money("revenue", "transactions").alias("avg_value")).orderBy("txn_type")


def merchant_campaign_share(transactions: DataFrame, merchants: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the most campaign revenue and its share of their revenue (1 dp)."""
    per_merchant = (merchant_totals(transactions)
                    .join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
                    .where(F.col("revenue") > 0))
    return (per_merchant.select(
        "merchant_id", "merchant_name", F.col("revenue").alias("total_revenue"),
        F.coalesce("campaign_revenue", F.lit(0).cast(MONEY)).alias("campaign_revenue"))
        .withColumn("campaign_share_pct",
                    rounded_ratio("campaign_revenue", "total_revenue", 1, scale=2, times=100))
        .orderBy(F.desc("campaign_revenue"), "merchant_id").limit(n))


def repeat_customers(transactions: DataFrame) -> DataFrame:
    """Active customers who bought more than once, once only, and the repeat share (1 dp)."""
    per_customer = customer_totals(transactions)
    agg = per_customer.agg(
        F.count_if(F.col("transactions") > 1).alias("repeat_customers"),
        F.count_if(F.col("transactions") == 1).alias("one_time_customers"),
        F.count(F.lit(1)).alias("_all"))
    return agg.select("repeat_customers", "one_time_customers",
                      rounded_ratio("repeat_customers", "_all", 1, times=100).alias("repeat_rate_pct"))


def segment_value(customers: DataFrame, rfm: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers, revenue and average customer value per segment; inactive customers are Unsegmented."""
    per_customer = customer_totals(transactions)
    joined = (customers.select("customer_id")
              .join(rfm.select("customer_id", "rfm_segment"), "customer_id", "left")
              .join(per_customer, "customer_id", "left")
              .withColumn("rfm_segment", F.coalesce("rfm_segment", F.lit(UNSEGMENTED))))
    agg = joined.groupBy("rfm_segment").agg(
        F.countDistinct("customer_id").alias("customers"), F.sum("spend").cast(MONEY).alias("revenue"))
    return (agg.select("rfm_segment", "customers", "revenue",
                       rounded_ratio("revenue", "customers", 2, scale=2, as_decimal=True)
                       .alias("avg_customer_value"))
            .orderBy(F.desc_nulls_last("revenue"), "rfm_segment"))


def category_rank(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Revenue per category with a dense rank (1, 1, 2 on ties); one row per category."""
    cats = category_revenue(transactions, merchants)
    w = Window.orderBy(F.desc("revenue"))
    return (cats.select("category", "revenue", F.dense_rank().over(w).cast("int").alias("revenue_dense_rank"))
            .orderBy("revenue_dense_rank", "category"))
