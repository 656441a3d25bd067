"""Campaign attribution and discount terms, on a user's own transactions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import strict_date
from ledgerlens.functions.numeric import MONEY, rounded_ratio
from ledgerlens.functions.vocab import CATEGORIES, WINDOW_END, WINDOW_START


def first_live_campaign(campaigns: DataFrame, start: _dt.date = WINDOW_START,
                        end: _dt.date = WINDOW_END) -> DataFrame:
    """The smallest live campaign id per (category, day) within the business window.

    A campaign is live on the days from its start to its end date, both
    valid and inclusive; a missing or invalid bound, or an end before the
    start, makes it never live. Only the vocabulary's categories count, so the
    result has at most nine rows per day, whatever the number of campaigns.
    """
    s, e = strict_date("start_date"), strict_date("end_date")
    valid = campaigns.select("campaign_id", "campaign_category", s.alias("s"), e.alias("e")).where(
        F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("e") >= F.col("s"))
        & F.col("campaign_category").isin(*CATEGORIES))
    lo = F.greatest(F.col("s"), F.lit(start))
    hi = F.least(F.col("e"), F.lit(end))
    days = valid.where(lo <= hi).select("campaign_id", F.col("campaign_category").alias("category"),
                                        F.explode(F.sequence(lo, hi)).alias("day"))
    return days.groupBy("category", "day").agg(F.min("campaign_id").alias("_live"))


def attribute_campaigns(transactions: DataFrame, merchants: DataFrame, campaigns: DataFrame,
                        start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END) -> DataFrame:
    """Give each transaction without a campaign the smallest live campaign of its merchant's category.

    Only unattributed rows meet the (category, day) lookup, a few thousand rows
    for a year and so always broadcast; the sponsor merchant plays no part.
    """
    lookup = F.broadcast(first_live_campaign(campaigns, start, end))
    with_cat = transactions.select("transaction_id", "merchant_id", "campaign_id", "transaction_date").join(
        merchants.select("merchant_id", "category"), "merchant_id", "left")
    known = with_cat.where(F.col("campaign_id").isNotNull()).select(
        "transaction_id", "campaign_id", F.lit(False).alias("attributed"))
    open_rows = (with_cat.where(F.col("campaign_id").isNull())
                 .join(lookup, (with_cat["category"] == lookup["category"])
                       & (with_cat["transaction_date"] == lookup["day"]), "left")
                 .select("transaction_id", F.col("_live").alias("campaign_id"),
                         F.col("_live").isNotNull().alias("attributed")))
    return known.unionByName(open_rows)


def attribute_discounts(transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Discount earned by each campaign transaction from its campaign's terms.

    Percentage: amount x value / 100, rounded half away from zero to cents;
    Flat and Cashback: the value itself, not capped at the amount; anything
    else NULL.
    """
    terms = campaigns.select("campaign_id", "discount_type", F.col("discount_value").cast("decimal(18,6)").alias("_v"))
    joined = transactions.where(F.col("campaign_id").isNotNull()).select(
        "transaction_id", "campaign_id", "transaction_amount").join(terms, "campaign_id")
    pct = rounded_ratio(F.col("transaction_amount").cast("decimal(18,2)") * F.col("_v"), F.lit(100), 2, scale=8,
                        as_decimal=True)
    value = (F.when(F.col("discount_type") == "Percentage", pct)
             .when(F.col("discount_type").isin("Flat", "Cashback"), F.col("_v").cast(MONEY)))
    return joined.select("transaction_id", "campaign_id", F.when(F.col("_v").isNotNull(), value).cast(MONEY)
                         .alias("discount_amount"))
