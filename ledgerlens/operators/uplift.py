"""What a campaign changed: buyers among the customers it reached against buyers among all others."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import strict_date
from ledgerlens.functions.numeric import rounded_ratio
from ledgerlens.functions.vocab import WINDOW_END, WINDOW_START


def buying_days(customers: DataFrame, transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per customer and category the distinct days with a purchase, in order: at most one per day of the window."""
    return (transactions.join(merchants.select("merchant_id", "category"), "merchant_id")
            .groupBy("customer_id", "category").agg(F.sort_array(F.collect_set("transaction_date")).alias("days"))
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def buyers_between(bought: DataFrame, spans: DataFrame) -> DataFrame:
    """How many customers bought in a category between two days, for each distinct (category, lo, hi) of ``spans``.

    A customer's first purchase in a span is the one whose previous purchase lies before the span. So purchases are
    counted by (category, previous day, day) first; what then meets the spans is bounded by the calendar and does
    not grow with the customers.
    """
    step = F.transform("days", lambda day, i: F.struct(
        day.alias("day"), F.when(i > 0, F.get("days", i - 1)).alias("before")))
    steps = (bought.select("category", F.inline(step)).groupBy("category", "before", "day")
             .agg(F.count(F.lit(1)).alias("n")))
    begins = spans.select("category", "lo").distinct()
    firsts = (steps.join(begins, "category").where((F.col("day") >= F.col("lo"))
                                                   & (F.col("before").isNull() | (F.col("before") < F.col("lo"))))
              .groupBy("category", "lo", "day").agg(F.sum("n").alias("n")))
    return (spans.select("category", "lo", "hi").distinct().join(firsts, ["category", "lo"])
            .where(F.col("day") <= F.col("hi")).groupBy("category", "lo", "hi").agg(F.sum("n").alias("buyers")))


def campaign_uplift(customers: DataFrame, transactions: DataFrame, merchants: DataFrame, interactions: DataFrame,
                    campaigns: DataFrame, start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END) -> DataFrame:
    """Per campaign the customers it reached (an impression) and all others, with those who bought in its category
    while it ran, their rates and the difference.

    Buyers and rates are null for a campaign without a valid period.
    """
    first, last = strict_date("start_date"), strict_date("end_date")
    spans = campaigns.select("campaign_id", F.col("campaign_category").alias("category"), (first <= last).alias("valid"),
                             F.greatest(first, F.lit(start)).alias("lo"), F.least(last, F.lit(end)).alias("hi"))
    dated = spans.where("valid")
    bought = buying_days(customers, transactions, merchants)
    reached = (interactions.where(F.col("impression") == 1).select("campaign_id", "customer_id").distinct()
               .join(customers.select("customer_id"), "customer_id", "left_semi"))
    did_buy = F.exists("days", lambda day: day.between(F.col("lo"), F.col("hi")))
    treated = (reached.join(dated, "campaign_id", "left").join(bought, ["customer_id", "category"], "left")
               .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("treated"), F.count_if(did_buy).alias("_treated_buyers")))
    everyone = customers.agg(F.count(F.lit(1))).scalar()
    zero = F.lit(0).cast("bigint")
    rows = (spans.join(treated, "campaign_id", "left").join(buyers_between(bought, dated), ["category", "lo", "hi"], "left")
            .withColumn("treated", F.coalesce("treated", zero)).withColumn("control", everyone - F.col("treated"))
            .withColumn("treated_buyers", F.when(F.col("valid"), F.coalesce("_treated_buyers", zero)))
            .withColumn("control_buyers", F.when(F.col("valid"), F.coalesce("buyers", zero)) - F.col("treated_buyers")))
    big = lambda name: F.col(name).cast("decimal(18,0)")
    difference = big("treated_buyers") * big("control") - big("control_buyers") * big("treated")
    return rows.select("campaign_id", "treated", "treated_buyers", rounded_ratio("treated_buyers", "treated", 4).alias("treated_rate"),
                       "control", "control_buyers", rounded_ratio("control_buyers", "control", 4).alias("control_rate"),
                       rounded_ratio(difference, big("treated") * big("control"), 4).alias("uplift"))
