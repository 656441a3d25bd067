"""Exploration profiles of the raw and clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numeric import MONEY, rounded_ratio
from ledgerlens.functions.vocab import INCOME_BANDS
from ledgerlens.operators.quality import missing_values
from ledgerlens.operators.quantiles import exact_quantiles


def row_counts(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table before and after cleaning."""
    pairs = [("customers", "customers"), ("merchants", "merchants"), ("campaigns", "campaigns"),
             ("transactions", "bank_transactions"), ("campaign_interactions", "campaign_interactions")]
    out = None
    for name, raw_name in pairs:
        r = raw[raw_name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"),
                                                                     F.col("n").alias("raw_rows"))
        c = clean[name].agg(F.count(F.lit(1))).scalar()
        row = r.select("table_name", "raw_rows", c.alias("clean_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def raw_nulls(raw: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every raw column, nothing exempt, under the raw table names."""
    rep = missing_values(raw, exempt=set(), names={k: k for k in raw})
    return rep.select(F.col("dataset").alias("table_name"), "column", F.col("count").alias("nulls"))


def control_totals(table: DataFrame, exempt: tuple[str, ...] = ()) -> Column:
    """What must stay the same when a table moves, per column: column, row_count, nulls, characters, total.

    ``characters`` is the summed length of a text column and ``total`` the sum of a numeric one; nulls add nothing,
    and other types have neither. It is one aggregate, so one pass over the table serves all columns.
    """
    rows = []
    for field in table.schema:
        if field.name in exempt:
            continue
        column, kind = F.col(f"`{field.name}`"), field.dataType
        summed = lambda values: F.coalesce(F.sum(values), F.lit(0))
        rows.append(F.struct(
            F.lit(field.name).alias("column"), F.count(F.lit(1)).alias("row_count"), F.count_if(column.isNull()).alias("nulls"),
            (summed(F.char_length(column)) if isinstance(kind, T.StringType) else F.lit(None)).cast("bigint").alias("characters"),
            (summed(column) if isinstance(kind, T.NumericType) else F.lit(None)).cast("double").alias("total")))
    return F.array(*rows)


def rare_categories(merchants: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` least frequent exact raw category values (NULL left out), ties by value."""
    return (merchants.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("count")).orderBy("count", "category").limit(n))


def histogram(values: DataFrame, name: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from the minimum to the maximum of column ``v``; the maximum lands in the last bin."""
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    s = stats.select(F.struct("lo", "hi")).scalar()
    lo, hi = s.getField("lo"), s.getField("hi")
    width = hi - lo
    b = F.when(width > 0, F.least(F.lit(bins), F.floor(F.lit(float(bins)) * (F.col("v") - lo) / width) + 1)
               ).otherwise(F.lit(1)).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = stats.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"))
    return (edges.where(F.col("lower").isNotNull()).join(counts, "bin", "left")
            .select(F.lit(name).alias("histogram"), "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def amount_histograms(transactions: DataFrame, bins: int = 50) -> DataFrame:
    """Two histograms of clean amounts: strictly below their 99th percentile, and log10 of positive amounts."""
    amount = F.col("transaction_amount").cast("double")
    p99 = exact_quantiles(transactions, amount, [0.99])[0.99]
    below = transactions.where(amount < F.lit(p99)).select(amount.alias("v"))
    logs = transactions.where(amount > 0).select(F.log10(amount).alias("v"))
    return histogram(below, "amount", bins).unionByName(histogram(logs, "log_amount", bins)).orderBy("histogram", "bin")


def seasonality(fact: DataFrame, category: str = "Travel") -> DataFrame:
    """Monthly counts overall and for one category, the category scaled by the ratio of the monthly means."""
    monthly = fact.groupBy("month").agg(
        F.count(F.lit(1)).alias("all_transactions"),
        F.count_if(F.col("category") == category).alias("_c"))
    monthly = monthly.withColumn("category_transactions", F.when(F.col("_c") > 0, F.col("_c")))
    means = monthly.agg(F.avg("all_transactions").alias("a"), F.avg("category_transactions").alias("c"))
    m = means.select(F.struct("a", "c")).scalar()
    scaled = F.col("category_transactions") * m.getField("a") / m.getField("c")
    return monthly.select("month", "all_transactions", "category_transactions",
                          scaled.cast("double").alias("scaled")).orderBy("month")


def income_spend(customers: DataFrame, transactions: DataFrame, bands: tuple[str, ...] = INCOME_BANDS) -> DataFrame:
    """Average amount (0 dp) and count for each known income band, in business order."""
    per_customer = (transactions.groupBy("customer_id")
                    .agg(F.sum("transaction_amount").alias("rev"), F.count(F.lit(1)).alias("n")))
    per_band = (customers.select("customer_id", "income_band").join(per_customer, "customer_id")
                .groupBy("income_band").agg(F.sum("rev").alias("rev"), F.sum("n").alias("txns")))
    order = customers.sparkSession.createDataFrame(
        [(b, i + 1) for i, b in enumerate(bands)], "income_band string, band_order int")
    return (order.join(per_band, "income_band", "left")
            .select("income_band", "band_order",
                    rounded_ratio("rev", "txns", 0, scale=2, as_decimal=True).cast("decimal(18,0)").alias("avg_amt"),
                    F.col("txns").cast("bigint").alias("txns"))
            .orderBy("band_order"))


def segment_revenue(transactions: DataFrame, rfm: DataFrame) -> DataFrame:
    """Revenue (0 dp) and customers per segment of segmented customers."""
    per_customer = transactions.groupBy("customer_id").agg(F.sum("transaction_amount").alias("rev"))
    agg = (per_customer.join(rfm.select("customer_id", "rfm_segment"), "customer_id")
           .groupBy("rfm_segment").agg(F.sum("rev").cast(MONEY).alias("revenue"),
                                       F.count(F.lit(1)).alias("customers")))
    return agg.select("rfm_segment", rounded_ratio("revenue", F.lit(1), 0, scale=2, as_decimal=True)
                      .cast("decimal(18,0)").alias("revenue"), "customers").orderBy(F.desc("revenue"))
