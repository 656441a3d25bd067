"""Loading transactions delivery by delivery, onto what earlier deliveries left.

Each delivery has a folder of its own in the loaded table, with the first copy of every id that no earlier delivery
brought, accepted or not. Deliveries come in order of landing, so an earlier copy always wins, and what was rejected
never returns. A delivery loaded again, or one that broke off, replaces its own folder and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.numeric import MONEY
from ledgerlens.operators import cleaning
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.sources.schemas import CLEAN_TRANSACTION_COLUMNS


def landing_month() -> Column:
    """The delivery of a raw record: the month in which it landed; records that don't say so come before all others."""
    return F.coalesce(F.date_format("ingested_at", "yyyy-MM"), F.lit("0000-00"))


def _loaded(layer: CleanLayer, folder: str, deliveries: list[str]) -> DataFrame | None:
    """All first copies that these deliveries brought, with their delivery and why they were rejected."""
    if not deliveries:
        return None
    return layer.spark.read.option("basePath", folder).parquet(*[f"{folder}/delivery={d}" for d in deliveries])


def not_loaded(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose transaction id is not among the ``known`` ones.

    Known ids grow with every delivery, so they are merged and never broadcast: that would send them all through the driver.
    """
    return rows.join(known.select("transaction_id").hint("merge"), "transaction_id", "left_anti")


def load_delivery(layer: CleanLayer, folder: str, delivery: str, earlier: list[str]) -> None:
    """Load one delivery of the layer's raw transactions after the ``earlier`` ones."""
    landed = layer.raw.transactions.where(landing_month() == delivery)
    tagged = cleaning.tag_transactions(landed, layer.raw.merchants, layer.raw.campaigns, layer.start, layer.end)
    known = _loaded(layer, folder, earlier)
    new = tagged if known is None else not_loaded(tagged, known)
    clean = cleaning.finish_transactions(new, layer.raw.customers, keep=(cleaning.REASON,))
    clean.write.mode("overwrite").parquet(f"{folder}/delivery={delivery}")


def clean_transactions_after(layer: CleanLayer, folder: str, deliveries: list[str]) -> DataFrame:
    """The clean transactions as known after these deliveries."""
    return _loaded(layer, folder, deliveries).where(F.col(cleaning.REASON).isNull()).select(CLEAN_TRANSACTION_COLUMNS)


def incremental_load(layer: CleanLayer, folder: str) -> DataFrame:
    """Load all deliveries in order; how each left the revenue of each month: delivery, month, transactions, revenue, added."""
    deliveries = sorted(r[0] for r in layer.raw.transactions.select(landing_month()).distinct().collect())
    for k, delivery in enumerate(deliveries):
        load_delivery(layer, folder, delivery, deliveries[:k])
    if not deliveries:
        return layer.spark.createDataFrame([], f"delivery string, month string, transactions bigint, revenue {MONEY}, added bigint")
    brought = (_loaded(layer, folder, deliveries).where(F.col(cleaning.REASON).isNull())
               .groupBy(F.col("delivery").cast("string"), month_key("transaction_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("added"), F.sum("transaction_amount").alias("_revenue")))
    # One row per month and delivery from its first on; deliveries that brought it nothing add nothing.
    every = F.array(*[F.lit(d) for d in deliveries])
    since = (brought.groupBy("month").agg(F.min("delivery").alias("_first"))
             .select("month", F.explode(F.filter(every, lambda d: d >= F.col("_first"))).alias("delivery")))
    so_far = Window.partitionBy("month").orderBy("delivery")
    return since.join(brought, ["delivery", "month"], "left").select(
        "delivery", "month", F.sum(F.coalesce("added", F.lit(0))).over(so_far).alias("transactions"),
        F.sum(F.coalesce("_revenue", F.lit(0))).over(so_far).cast(MONEY).alias("revenue"),
        F.coalesce("added", F.lit(0)).alias("added")).orderBy("delivery", "month")
