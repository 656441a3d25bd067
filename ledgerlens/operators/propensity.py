"""How likely each customer's next purchase is to fall in each category.

A customer's own category counts are mixed with the shares of all sales. How many purchases the shares weigh is
learned: the weight is taken that best predicts the last month before the cut from the months before it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights tried for the overall shares, in purchases.
WEIGHTS = tuple(2.0 ** n for n in range(-2, 10))


@dataclass(frozen=True)
class Propensity:
    """The share of each category in all sales, and the number of purchases it weighs."""

    shares: dict[str, float]
    weight: float


def with_category(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    return (transactions.select("customer_id", "merchant_id", "transaction_date")
            .join(merchants.select("merchant_id", "category"), "merchant_id"))


def overall_shares(sales: DataFrame, merchants: DataFrame) -> dict[str, float]:
    """Each category's share of ``sales``, one sale added to each so that none is impossible.

    Categories come from a vocabulary of ten, so they fit on the driver.
    """
    counted = (merchants.select("category").distinct()
               .join(sales.groupBy("category").agg(F.count(F.lit(1)).alias("n")), "category", "left").collect())
    total = sum((row["n"] or 0) + 1 for row in counted)
    return {row["category"]: ((row["n"] or 0) + 1) / total for row in sorted(counted, key=lambda row: row["category"])}


def _share_of(category: Column, shares: dict[str, float]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), category)


def mean_losses(known: DataFrame, later: DataFrame, shares: dict[str, float], weights: tuple[float, ...]) -> list[float | None]:
    """The mean negative log probability of the sales in ``later``, given those in ``known``, for each weight."""
    counts = known.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("customer_id").agg(F.sum("n").alias("total"))
    sales = (later.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("sales"))
             .join(counts, ["customer_id", "category"], "left").join(totals, "customer_id", "left")
             .fillna(0, ["n", "total"]).withColumn("share", _share_of(F.col("category"), shares)))
    loss = [F.sum(-F.col("sales") * F.log((F.col("n") + w * F.col("share")) / (F.col("total") + w))) / F.sum("sales")
            for w in weights]
    return list(sales.agg(*[c.alias(f"w{i}") for i, c in enumerate(loss)]).first())


def fit(sales: DataFrame, merchants: DataFrame, until: _dt.date) -> Propensity:
    """Learn from ``sales`` up to ``until``; the weight is judged on the month that ends there."""
    known = sales.where(F.col("transaction_date") <= F.lit(until))
    cut = F.lit(until.replace(day=1))
    before, month = known.where(F.col("transaction_date") < cut), known.where(F.col("transaction_date") >= cut)
    losses = mean_losses(before, month, overall_shares(before, merchants), WEIGHTS)
    best = min(zip(losses, WEIGHTS)) if None not in losses else (None, WEIGHTS[-1])
    return Propensity(overall_shares(known, merchants), best[1])


def probabilities(customers: DataFrame, sales: DataFrame, model: Propensity) -> DataFrame:
    """Per customer and category the chance that the next purchase is in it; customers without sales get the shares."""
    counts = (sales.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("counts"),
                                          F.sum("n").alias("total")))
    shares = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(s).alias("share")) for c, s in model.shares.items()])
    own = F.coalesce(F.try_element_at("counts", F.col("category")), F.lit(0))
    chance = (own + model.weight * F.col("share")) / (F.coalesce("total", F.lit(0)) + F.lit(model.weight))
    return (customers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", "counts", "total", F.inline(shares))
            .select("customer_id", "category", chance.alias("probability")))
