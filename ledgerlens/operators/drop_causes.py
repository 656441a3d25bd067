"""What lies behind a flagged monthly drop: the campaigns, partners, channels and segments that changed.

A month's campaign revenue or redemption rate is split by each dimension, as is the month that it is compared with.
The contributions of a dimension's values add up to the change of the whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.numeric import round_half_away, safe_ratio
from ledgerlens.functions.vocab import UNSEGMENTED
from ledgerlens.operators.anomalies import redemption_drops, revenue_drops

BY_CAMPAIGN = ("campaign_id", "campaign_category", "merchant_id", "channel")


def _split(facts: DataFrame, metric: str, campaigns: DataFrame, segments: DataFrame) -> DataFrame:
    """Sums of ``top`` and ``base`` per month, dimension and value; facts are summed before they meet a dimension."""
    sums = [F.sum("top").alias("top"), F.sum("base").alias("base")]
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in BY_CAMPAIGN])
    by_campaign = (facts.groupBy("month", "campaign_id").agg(*sums)
                   .join(campaigns.select(*BY_CAMPAIGN).dropDuplicates(["campaign_id"]), "campaign_id", "left")
                   .select("month", F.inline(values), "top", "base"))
    by_segment = (facts.groupBy("month", "customer_id").agg(*sums)
                  .join(segments.select("customer_id", "rfm_segment"), "customer_id", "left")
                  .select("month", F.lit("rfm_segment").alias("dimension"),
                          F.coalesce("rfm_segment", F.lit(UNSEGMENTED)).alias("value"), "top", "base"))
    return (by_campaign.unionByName(by_segment).groupBy("month", "dimension", "value").agg(*sums)
            .withColumn("metric", F.lit(metric)))


def _compared(parts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each flagged month with the one before it that has a value, and the totals of both."""
    months = (parts.where("dimension = 'campaign_id'").groupBy("month").agg(F.sum("top").alias("top"), F.sum("base").alias("base"))
              .where("base > 0"))
    earlier = lambda column: F.lag(column).over(Window.orderBy("month"))  # a row per month, never many
    return (months.select("month", earlier("month").alias("month_before"), F.col("base").alias("whole"),
                          earlier("base").alias("whole_before"), (earlier("top") / earlier("base")).alias("rate"))
            .join(flagged.select(F.col("date").alias("month")), "month", "left_semi"))


def _causes(parts: DataFrame, flagged: DataFrame, is_rate: bool) -> DataFrame:
    sides = F.array(F.struct(F.col("month").alias("at"), F.lit(True).alias("now")),
                    F.struct(F.col("month_before").alias("at"), F.lit(False).alias("now")))
    spans = _compared(parts, flagged).select("*", F.inline(sides)).withColumnRenamed("month", "flagged")
    of = lambda column, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column).cast("double"))), F.lit(0.0))
    both = (parts.join(F.broadcast(spans), parts["month"] == spans["at"])  # two rows per flagged month
            .groupBy("metric", "flagged", "dimension", "value", "whole", "whole_before", "rate")
            .agg(of("top", True).alias("top"), of("base", True).alias("base"),
                 of("top", False).alias("top_before"), of("base", False).alias("base_before")))

    def beyond(top: str, base: str, whole: str) -> Column:
        """How far a value lifts the month's rate above the earlier one."""
        return (F.col(top) - F.col("rate") * F.col(base)) / F.col(whole)

    if is_rate:
        figures = (safe_ratio("top_before", "base_before"), safe_ratio("top", "base"),
                   beyond("top", "base", "whole") - beyond("top_before", "base_before", "whole_before"))
    else:
        figures = F.col("top_before"), F.col("top"), F.col("top") - F.col("top_before")
    names = "previous", "current", "contribution"
    return both.select("metric", F.col("flagged").alias("month"), "dimension", "value",
                       *[round_half_away(figure, 6).alias(name) for figure, name in zip(figures, names, strict=True)])


def explain_campaign_drops(transactions: DataFrame, interactions: DataFrame, campaigns: DataFrame,
                           segments: DataFrame) -> DataFrame:
    """Every flagged drop by campaign, category, merchant, channel and segment.

    Columns: metric, month, dimension, value, previous, current, contribution. A null is a value of its own.
    """
    sales = transactions.where(F.col("campaign_id").isNotNull()).select(
        month_key("transaction_date").alias("month"), "campaign_id", "customer_id",
        F.col("transaction_amount").alias("top"), F.lit(1).alias("base"))
    contacts = interactions.where(F.col("interaction_date").isNotNull()).select(
        month_key("interaction_date").alias("month"), "campaign_id", "customer_id",
        F.col("redeemed").alias("top"), F.col("engaged").alias("base"))
    return reduce(DataFrame.unionByName, [
        _causes(_split(sales, "campaign_revenue", campaigns, segments), revenue_drops(transactions), False),
        _causes(_split(contacts, "redemption_rate", campaigns, segments), redemption_drops(interactions), True)])
