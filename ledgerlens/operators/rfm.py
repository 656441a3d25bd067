"""RFM segmentation: recency, frequency and spend scored in quartiles of rank."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import MONEY, rounded_ratio
from ledgerlens.functions.vocab import WINDOW_END, WINDOW_START
from ledgerlens.operators.selection import rows_at_ranks
from ledgerlens.sources.storage import materialise

RFM_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
               "rfm_segment"]


def rfm_metrics(transactions: DataFrame, as_of: _dt.date = WINDOW_END) -> DataFrame:
    """Per customer: last date, frequency (transactions), monetary (spend) and recency in days."""
    return (transactions.groupBy("customer_id")
            .agg(F.max("transaction_date").alias("last_txn"),
                 F.count("transaction_id").alias("frequency"),
                 F.sum("transaction_amount").cast(MONEY).alias("monetary"))
            .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_txn")).cast("int")))


def quartile_scores(df: DataFrame, scores: dict[str, str], within: tuple[str, ...] = ()) -> DataFrame:
    """Add one quartile score per entry (new column -> value column), 1 to 4, ranked within each group of ``within``.

    Ranks ascend, ties by customer id, and a group has a customer once. The quartiles of ranks 1 to n end at
    1 + k(n-1)/4, which is not ntile: for n = 6 the bins hold 2, 1, 1 and 2 rows. Only the rows at those ranks are
    looked up; every row is then compared with them, so nothing is sorted. There should be few groups.
    """
    rows = materialise(df, "to-be-scored")
    group = F.concat_ws("|", *[F.col(c).cast("string") for c in within])
    sizes = {r["own"]: r["n"] for r in rows.groupBy(group.alias("own")).agg(F.count(F.lit(1)).alias("n")).collect()}
    series = F.inline(F.array(*[F.struct(F.concat(F.lit(f"{out}|"), group).alias("series"),
                                         F.col(value).cast("double").alias("value")) for out, value in scores.items()]))
    names = {(out, own): f"{out}|{own}" for out in scores for own in sizes}
    quartiles = rows_at_ranks(rows.select(F.col("customer_id").alias("id"), series),
                              {name: [k * (sizes[own] - 1) // 4 + 1 for k in (1, 2, 3)] for (_, own), name in names.items()},
                              {name: sizes[own] for (_, own), name in names.items()})

    def score(out: str, value: str) -> Column:
        pair = F.struct(F.col(value).cast("double").alias("value"), F.col("customer_id").alias("id"))
        beyond = {own: [(pair > F.struct(F.lit(v).alias("value"), F.lit(i).alias("id"))).cast("int")
                        for v, i in quartiles[names[out, own]]] for own in sizes}
        return F.coalesce(*[F.when(group == own, 1 + one + two + three) for own, (one, two, three) in beyond.items()], F.lit(1))

    return rows.withColumns({out: score(out, value) for out, value in scores.items()})


def score_column(df: DataFrame, value: str, out: str, invert: bool = False) -> DataFrame:
    """Add the quartile score of ``value``: ranks ascending, ties by customer id."""
    scored = quartile_scores(df, {out: value})
    return scored.withColumn(out, F.lit(5) - F.col(out)) if invert else scored


def segment_rule(r: Column, f: Column, m: Column) -> Column:
    """First matching segment of the three scores."""
    return (F.when((r <= 1) & ((f >= 3) | (m >= 3)), F.lit("At Risk"))
            .when((f >= 3) & (m >= 3) & (r >= 2), F.lit("High Value"))
            .when((f <= 2) & (m <= 2), F.lit("Low Engagement"))
            .otherwise(F.lit("Regular")))


def _with_segments(metrics: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    scores = {"r_score": "recency_days", "f_score": "frequency", "m_score": "monetary"}
    scored = quartile_scores(metrics, scores, within).withColumn("r_score", F.lit(5) - F.col("r_score"))
    return scored.withColumn("rfm_segment", segment_rule(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_segments(transactions: DataFrame, as_of: _dt.date = WINDOW_END) -> DataFrame:
    """One row per active customer with its three scores and segment."""
    return _with_segments(rfm_metrics(transactions, as_of).drop("last_txn")).select(RFM_COLUMNS)


def month_ends(start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END) -> list[_dt.date]:
    """The last day of each month that ends between ``start`` and ``end``."""
    days = [start + _dt.timedelta(n) for n in range((end - start).days + 1)]
    return [d for d in days if (d + _dt.timedelta(1)).day == 1]


def rfm_history(transactions: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Scores and segment of every customer as of each of ``days``, with the segment of the day before it in the list.

    Only transactions up to a day count for it, and a customer has rows from the first day by which they bought.
    One aggregate per customer gives the figures of all days.
    """
    def until(day: _dt.date) -> Column:
        counted = F.col("transaction_date") <= F.lit(day)
        return F.struct(F.lit(day).alias("as_of"),
                        F.datediff(F.lit(day), F.max(F.when(counted, F.col("transaction_date")))).cast("int").alias("recency_days"),
                        F.count_if(counted).alias("frequency"),
                        F.sum(F.when(counted, F.col("transaction_amount"))).cast(MONEY).alias("monetary"))

    metrics = (transactions.groupBy("customer_id").agg(F.array(*[until(d) for d in sorted(days)]).alias("_at"))
               .select("customer_id", F.inline("_at")).where(F.col("frequency") > 0))
    before = F.lag("rfm_segment").over(Window.partitionBy("customer_id").orderBy("as_of"))
    return (_with_segments(metrics, ("as_of",)).withColumn("previous_segment", before)
            .select("as_of", *RFM_COLUMNS, "previous_segment"))


def rfm_profile(rfm: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and spend per segment, 1 dp."""
    agg = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency_days").alias("_r"), F.sum("frequency").alias("_f"),
        F.sum("monetary").alias("_m"))
    return agg.select(
        "rfm_segment", "customers",
        rounded_ratio("_r", "customers", 1).alias("avg_recency_days"),
        rounded_ratio("_f", "customers", 1).alias("avg_frequency"),
        rounded_ratio("_m", "customers", 1, scale=2).alias("avg_monetary"),
    ).orderBy("rfm_segment")
