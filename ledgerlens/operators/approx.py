"""Approximate aggregates for very large inputs: sketches instead of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.vocab import IQR_MULTIPLIER


def monthly_active_customers(transactions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative standard deviation ``rsd``)."""
    return (transactions.groupBy(month_key("transaction_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_estimate"))
            .orderBy("month"))


def log_amount_quartiles(transactions: DataFrame, accuracy: int = 10000,
                         multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Sketch estimates of the log10 amount quartiles and the resulting far-out fence, in one pass."""
    logs = transactions.where(F.col("transaction_amount") > 0).select(
        F.log10(F.col("transaction_amount").cast("double")).alias("v"))
    q = logs.agg(F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q"))
    p25, p75 = F.col("q")[0], F.col("q")[1]
    return q.select(p25.alias("p25_log"), p75.alias("p75_log"),
                    F.pow(F.lit(10.0), p75 + F.lit(multiplier) * (p75 - p25)).alias("fence"))
