"""Next-best-category recommendations: one category per customer, with its basis and reason."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import rounded_ratio
from ledgerlens.functions.vocab import RECENT_DAYS, WINDOW_END

REC_COLUMNS = ["customer_id", "recommended_category", "basis", "reason", "recent_txns", "engaged_in_category"]
# More than there are categories.
_PLACES = 1 << 31


def engaged_pairs(interactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct (customer, campaign category) pairs with an engagement at any date."""
    return (interactions.where(F.col("engaged") == 1).select("customer_id", "campaign_id")
            .join(campaigns.select("campaign_id", "campaign_category"), "campaign_id")
            .select("customer_id", "campaign_category").distinct())


def _pick(count_col: str) -> Column:
    """Per-customer choice: the category with the largest count, ties to the first name, as one number.

    The number is the category's place in the alphabet less ``_PLACES`` times the count. Its minimum is an
    ordinary aggregate, combined map-side, so a customer with very many rows never sits in one window, and
    unlike that of a struct it needs no sorting.
    """
    c = F.col(count_col)
    return F.min(F.when(c > 0, F.col("_place") - c * _PLACES))


def favourite_categories(transactions: DataFrame, merchants: DataFrame, as_of: _dt.date = WINDOW_END,
                         recent_days: int = RECENT_DAYS) -> DataFrame:
    """Each active customer's most frequent category and its basis, recent activity first.

    Recent means on or after ``as_of - recent_days``, with no upper bound.
    """
    cutoff = F.date_sub(F.lit(as_of), recent_days)
    places = F.broadcast(merchants.select(F.col("category").alias("recommended_category")).distinct()
                         .withColumn("_place", F.row_number().over(Window.orderBy("recommended_category")).cast("bigint")))
    per_cat = (transactions.select("customer_id", "merchant_id", "transaction_date")
               .join(merchants.select("merchant_id", "category"), "merchant_id")
               .join(places, F.col("category").eqNullSafe(F.col("recommended_category")))
               .groupBy("customer_id", "_place")
               .agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("transaction_date") >= cutoff).alias("recent")))
    per_customer = per_cat.groupBy("customer_id").agg(
        _pick("recent").alias("by_recent"), _pick("total").alias("by_total"),
        F.sum("recent").cast("bigint").alias("recent_txns"), F.sum("total").cast("bigint").alias("all_txns"))
    has_recent = F.col("recent_txns") > 0
    best = F.when(has_recent, F.col("by_recent")).otherwise(F.col("by_total"))
    named = per_customer.withColumn("_best", best).withColumn("_place", F.pmod("_best", F.lit(_PLACES))).join(places, "_place")
    return named.select(
        "customer_id", "recommended_category",
        F.when(has_recent, F.lit("recent_activity")).otherwise(F.lit("overall_history")).alias("basis"),
        F.call_function("div", F.col("_place") - F.col("_best"), F.lit(_PLACES)).alias("_count"),
        F.when(has_recent, F.col("recent_txns")).otherwise(F.col("all_txns")).alias("_of"),
        F.when(has_recent, F.col("recent_txns")).otherwise(F.lit(0)).cast("bigint").alias("recent_txns"),
    )


def from_history(transactions: DataFrame, merchants: DataFrame, pairs: DataFrame,
                 as_of: _dt.date = WINDOW_END, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Each active customer's favourite category with a reason.

    Engagement sets a flag and adds a sentence; it never changes the choice.
    """
    chosen = favourite_categories(transactions, merchants, as_of, recent_days)
    marked = pairs.select("customer_id", F.col("campaign_category").alias("recommended_category"),
                          F.lit(1).alias("_engaged"))
    joined = chosen.join(marked, ["customer_id", "recommended_category"], "left")
    engaged = F.coalesce("_engaged", F.lit(0)).cast("int")
    lately = F.format_string(f"%s leads the purchases of the past {recent_days} days with %d of %d.",
                             "recommended_category", "_count", "_of")
    always = F.format_string(f"Nothing bought for {recent_days} days; before that %s led with %d of %d purchases.",
                             "recommended_category", "_count", "_of")
    responded = F.when(engaged == 1, F.lit(" They engaged with a campaign for it before.")).otherwise("")
    reason = F.concat(F.when(F.col("basis") == "recent_activity", lately).otherwise(always), responded)
    return joined.select("customer_id", "recommended_category", "basis", reason.alias("reason"), "recent_txns",
                         engaged.alias("engaged_in_category"))


def popular_category(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row: the category with the most transactions overall, ties to the first name."""
    counts = (transactions.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
              .join(merchants.select("merchant_id", "category"), "merchant_id")
              .groupBy("category").agg(F.sum("n").alias("n")))
    return counts.orderBy(F.desc("n"), "category").limit(1)


def cold_start(customers: DataFrame, transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Customers without any transaction get the most popular category.

    The popular category is a one-row scalar subquery, evaluated once and
    used as a value on every row.
    """
    top = popular_category(transactions, merchants)
    category = top.select("category").scalar()
    cold = customers.select("customer_id").join(transactions.select("customer_id"), "customer_id", "left_anti")
    return cold.select(
        "customer_id", category.alias("recommended_category"), F.lit("cold_start").alias("basis"),
        F.format_string("A first purchase is still to come; most customers buy %s.",
                        category).alias("reason"),
        F.lit(0).cast("bigint").alias("recent_txns"), F.lit(0).alias("engaged_in_category"))


def recommendations(customers: DataFrame, transactions: DataFrame, merchants: DataFrame,
                    interactions: DataFrame, campaigns: DataFrame, as_of: _dt.date = WINDOW_END,
                    recent_days: int = RECENT_DAYS) -> DataFrame:
    """Exactly one recommendation per customer: from history, or cold start without transactions."""
    pairs = engaged_pairs(interactions, campaigns)
    hist = from_history(transactions, merchants, pairs, as_of, recent_days)
    return hist.unionByName(cold_start(customers, transactions, merchants)).select(REC_COLUMNS)


def basis_counts(recs: DataFrame) -> DataFrame:
    """Recommendations per basis."""
    return recs.groupBy("basis").agg(F.count(F.lit(1)).alias("count")).orderBy("basis")


def backtest(customers: DataFrame, transactions: DataFrame, merchants: DataFrame, as_of: _dt.date,
             until: _dt.date) -> DataFrame:
    """How often customers then bought in the category recommended as of ``as_of``, per basis.

    Only transactions up to ``as_of`` shape the recommendations. Customers who bought after it, up to ``until``,
    are counted once each, also against always recommending the category most popular by ``as_of``.
    """
    past = transactions.where(F.col("transaction_date") <= F.lit(as_of))
    columns = ["customer_id", "recommended_category", "basis"]
    chosen = (favourite_categories(past, merchants, as_of).select(columns)
              .unionByName(cold_start(customers, past, merchants).select(columns)))
    popular = popular_category(past, merchants).select("category").scalar()
    later = (transactions.where((F.col("transaction_date") > F.lit(as_of)) & (F.col("transaction_date") <= F.lit(until)))
             .join(merchants.select("merchant_id", "category"), "merchant_id")
             .groupBy("customer_id").agg(F.collect_set("category").alias("_bought")))
    hits = (chosen.join(later, "customer_id").withColumn("_popular", popular)
            .groupBy("basis").agg(F.count(F.lit(1)).alias("customers"),
                                  F.count_if(F.array_contains("_bought", F.col("recommended_category"))).alias("hits"),
                                  F.count_if(F.array_contains("_bought", F.col("_popular"))).alias("popular_hits")))
    return hits.withColumns({"hit_rate": rounded_ratio("hits", "customers", 4),
                             "popular_rate": rounded_ratio("popular_hits", "customers", 4)})
