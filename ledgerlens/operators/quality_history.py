"""Data quality of transactions by the month they landed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import in_window, month_key, strict_date
from ledgerlens.functions.vocab import WINDOW_END, WINDOW_START
from ledgerlens.operators.cleaning import HOT_MERCHANT_COPIES, key_set
from ledgerlens.operators.joins import lookup
from ledgerlens.operators.quality import amount_fence
from ledgerlens.sources.raw import drop_row_id


def quality_over_time(transactions: DataFrame, merchants: DataFrame, campaigns: DataFrame,
                      start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END) -> DataFrame:
    """The audit's counts for transactions, split by the UTC month in which each row landed.

    Every row is judged over the whole table: one fence for extreme values, and one first copy per id and per row.
    First copies are counted in the month they landed and taken off the delivered rows; the rest are repeats.
    """
    plain = drop_row_id(transactions)
    amount = F.col("transaction_amount")
    checks = [(c, "missing_value", F.col(c).isNull()) for c in plain.columns if c != "campaign_id"] + [
        ("merchant_id", "orphan_fk", F.col("_m_ok").isNull()),
        ("campaign_id", "orphan_fk", F.col("campaign_id").isNotNull() & F.col("_c_ok").isNull()),
        ("transaction_amount", "negative_amount", amount < 0),
        ("transaction_amount", "zero_amount", amount == 0),
        ("transaction_amount", "extreme_value_flag", amount > F.lit(amount_fence(transactions)).cast("double")),
        ("transaction_date", "invalid_date", ~in_window(strict_date("transaction_date"), start, end)),
    ]
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    rows = plain.withColumn("month", month_key(landed))
    spread = ["transaction_id", "ingested_at"]
    known = lookup(rows, key_set(merchants, "merchant_id", "_m_ok"), "merchant_id", spread, copies=HOT_MERCHANT_COPIES)
    known = lookup(known, key_set(campaigns, "campaign_id", "_c_ok"), "campaign_id", spread, copies=HOT_MERCHANT_COPIES)
    by_month = known.groupBy("month").agg(F.count(F.lit(1)).alias("delivered"),
                                          *[F.count_if(hit).alias(f"_n{i}") for i, (_, _, hit) in enumerate(checks)])
    first_ids = (rows.groupBy("transaction_id").agg(F.min("month").alias("month"))
                 .groupBy("month").agg(F.count(F.lit(1)).alias("_ids")))
    first_rows = rows.distinct().groupBy("month").agg(F.count(F.lit(1)).alias("_rows"))
    for firsts in (first_ids, first_rows):
        firsts = firsts.withColumnRenamed("month", "_month")
        by_month = by_month.join(firsts, F.col("month").eqNullSafe(F.col("_month")), "left").drop("_month")
    counts = [(column, issue, F.col(f"_n{i}")) for i, (column, issue, _) in enumerate(checks)] + [
        ("transaction_id", "duplicate_id", F.col("delivered") - F.coalesce("_ids", F.lit(0))),
        ("(all)", "duplicate_row", F.col("delivered") - F.coalesce("_rows", F.lit(0)))]
    found = F.array(*[F.struct(F.lit(column).alias("column"), F.lit(issue).alias("issue"), n.alias("count"))
                      for column, issue, n in counts])
    return (by_month.select("month", "delivered", F.inline(found)).where(F.col("count") > 0)
            .select("month", "column", "issue", "delivered", "count", (F.col("count") / F.col("delivered")).alias("rate")))
