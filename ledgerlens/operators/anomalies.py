"""Anomaly flags: unusually large amounts and sudden monthly drops. Nothing is deleted.

Every flag has the columns (entity, metric, date, current_value, baseline,
pct_change, reason, severity); ``date`` is a day for amounts and a month for
drops.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.numeric import decimal_text, round_half_away, rounded_ratio
from ledgerlens.functions.vocab import IQR_MULTIPLIER, REDEMPTION_DROP_PCT, REVENUE_DROP_PCT
from ledgerlens.operators.quantiles import exact_quantiles

ANOMALY_COLUMNS = ["entity", "metric", "date", "current_value", "baseline", "pct_change", "reason", "severity"]
ALL_CAMPAIGNS = "ALL_CAMPAIGNS"


def log_iqr_fence(transactions: DataFrame, multiplier: float = IQR_MULTIPLIER) -> float | None:
    """10 ** (p75 + k * IQR) of log10 of the positive amounts, with exact interpolated quartiles."""
    positive = transactions.where(F.col("transaction_amount") > 0)
    q = exact_quantiles(positive, F.log10(F.col("transaction_amount").cast("double")), [0.25, 0.75])
    if q[0.25] is None:
        return None
    return 10 ** (q[0.75] + multiplier * (q[0.75] - q[0.25]))


def amount_anomalies_for_fence(transactions: DataFrame, fence: float | None) -> DataFrame:
    """Transactions above ``fence``: High above five times the fence, else Medium."""
    amount = F.col("transaction_amount").cast("double")
    f = F.lit(fence).cast("double")
    flagged = transactions.where((F.col("transaction_amount") > 0) & (amount > f))
    pct = round_half_away(F.lit(100.0) * (amount - f) / f, 1)
    return flagged.select(
        F.col("transaction_id").alias("entity"),
        F.lit("transaction_amount").alias("metric"),
        F.date_format("transaction_date", "yyyy-MM-dd").alias("date"),
        amount.alias("current_value"),
        round_half_away(f, 2).alias("baseline"),
        pct.alias("pct_change"),
        F.format_string("Amount %s is %s%% above the log-scale far-out fence of %s",
                        F.col("transaction_amount").cast("string"), decimal_text(pct, 1),
                        decimal_text(f, 2)).alias("reason"),
        F.when(amount > f * 5, F.lit("High")).otherwise(F.lit("Medium")).alias("severity"),
    ).orderBy(F.desc("current_value"), "entity")


def amount_anomalies(transactions: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Flag amounts far above three interquartile ranges on the log scale."""
    return amount_anomalies_for_fence(transactions, log_iqr_fence(transactions, multiplier))


def period_drops(monthly: DataFrame, num: str, den: str | None, threshold: float, metric: str,
                 entity: str = ALL_CAMPAIGNS, scale: int = 0) -> DataFrame:
    """Months whose value ``num/den`` fell by ``threshold`` percent or more against the previous month present.

    The change is tested exactly: with value v = n/d and previous p = n0/d0,
    pct = 100 (n d0 - n0 d) / (d n0). ``High`` when pct reaches twice the
    threshold. ``scale`` is the number of decimals in ``num``.
    """
    w = Window.orderBy("month")
    d = F.col(den) if den else F.lit(1)
    base = monthly.select("month", F.col(num).alias("_n"), d.alias("_d"))
    lagged = base.withColumn("_n0", F.lag("_n").over(w)).withColumn("_d0", F.lag("_d").over(w))
    as38 = f"decimal(38,{scale})"
    diff = (F.col("_n").cast(as38) * F.col("_d0") - F.col("_n0").cast(as38) * F.col("_d")).cast(as38)
    basis = (F.col("_d").cast(as38) * F.col("_n0")).cast(as38)
    t = F.lit(Decimal(str(threshold)))
    flagged = lagged.where((F.col("_n0") > 0) & (diff * F.lit(100) <= t * basis))
    pct = rounded_ratio(diff, basis, 1, scale=scale, times=100)
    current = rounded_ratio("_n", "_d", 4, scale=scale)
    previous = rounded_ratio("_n0", "_d0", 4, scale=scale)
    return flagged.select(
        F.lit(entity).alias("entity"), F.lit(metric).alias("metric"), F.col("month").alias("date"),
        current.alias("current_value"), previous.alias("baseline"), pct.alias("pct_change"),
        F.format_string("%s fell %s%% month over month, from %s to %s", F.lit(metric),
                        decimal_text(-pct, 1), decimal_text(previous, 4), decimal_text(current, 4)).alias("reason"),
        F.when(diff * F.lit(100) <= t * 2 * basis, F.lit("High")).otherwise(F.lit("Medium")).alias("severity"),
    ).orderBy("date")


def revenue_drops(transactions: DataFrame, threshold: float = REVENUE_DROP_PCT) -> DataFrame:
    """Months whose campaign revenue fell by ``threshold`` percent or more."""
    monthly = (transactions.where(F.col("campaign_id").isNotNull())
               .groupBy(month_key("transaction_date").alias("month"))
               .agg(F.sum("transaction_amount").alias("revenue")))
    return period_drops(monthly, "revenue", None, threshold, "campaign_revenue", scale=2)


def redemption_drops(interactions: DataFrame, threshold: float = REDEMPTION_DROP_PCT) -> DataFrame:
    """Months whose pooled redemption rate fell by ``threshold`` percent or more; unengaged months are skipped."""
    monthly = (interactions.where(F.col("interaction_date").isNotNull())
               .groupBy(month_key("interaction_date").alias("month"))
               .agg(F.sum("redeemed").alias("redeemed"), F.sum("engaged").alias("engaged"))
               .where(F.col("engaged") > 0))
    return period_drops(monthly, "redeemed", "engaged", threshold, "redemption_rate")


def detect_anomalies(transactions: DataFrame, interactions: DataFrame) -> DataFrame:
    """All amount flags and both monthly drop flags in one table."""
    return (amount_anomalies(transactions).unionByName(revenue_drops(transactions))
            .unionByName(redemption_drops(interactions)).select(ANOMALY_COLUMNS))


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Flagged anomalies per metric and severity."""
    return anomalies.groupBy("metric", "severity").agg(F.count(F.lit(1)).alias("count")).orderBy("metric", "severity")
