"""Streams whose files arrive in any order, against the batch jobs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import business
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.streaming import funnel, transactions


def by_late_ingestion(table, parts: int, folder: str):
    """Write a table as ``parts`` files that land one by one, those of the latest records first."""
    late = table.withColumn("part", F.ntile(parts).over(Window.orderBy(F.desc("ingested_at"))))
    for part in range(1, parts + 1):
        late.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def backwards(spark, small_dir, tmp_path_factory):
    """The small extract, its sales and interactions delivered backwards, a third of them twice: first with another amount."""
    folder = str(tmp_path_factory.mktemp("backwards"))
    for name in ("customers", "merchants", "campaigns"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    again = F.col("ingested_at") - F.expr("interval 400 days")
    sales = spark.read.parquet(f"{small_dir}/bank_transactions.parquet")
    earlier = (sales.where(F.crc32("transaction_id") % 3 == 0).withColumn("ingested_at", again)
               .withColumn("transaction_amount", F.col("transaction_amount") - 20))
    by_late_ingestion(sales.union(earlier), 3, f"{folder}/bank_transactions.parquet")
    views = spark.read.parquet(f"{small_dir}/campaign_interactions.parquet")
    earlier = (views.where(F.crc32("interaction_id") % 3 == 0).withColumn("ingested_at", again)
               .withColumn("redeemed", (1 - F.col("redeemed")).cast(views.schema["redeemed"].dataType)))
    by_late_ingestion(views.union(earlier), 3, f"{folder}/campaign_interactions.parquet")
    return folder


def test_sales_in_any_order(spark, backwards, scratch):
    """Clean rows, quarantine and months equal the batch job's, though many first copies were displaced."""
    layer = CleanLayer.from_path(spark, backwards).persist_tables()
    transactions.run_transaction_stream(spark, backwards, scratch, layer.customers, layer.raw.merchants, layer.raw.campaigns,
                                        max_files_per_trigger=1, monthly=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/quarantine").where("displaced").count() > 10
    got = transactions.read_stream_outputs(spark, scratch)
    want = layer.transactions.select(got["clean"].columns)
    assert got["clean"].exceptAll(want).isEmpty() and want.exceptAll(got["clean"]).isEmpty()
    assert transactions.against_batch(got["quarantine"], layer.quarantine).where("stream_rows != batch_rows").isEmpty()
    months = business.monthly_revenue(layer.transactions).select("month", "transactions", "revenue").collect()
    assert sorted(map(tuple, got["monthly_revenue"].select("month", "transactions", "revenue").collect())) == sorted(map(tuple, months))


def test_interactions_in_any_order(spark, backwards, scratch):
    layer = CleanLayer.from_path(spark, backwards)
    funnel.run_funnel_stream(spark, backwards, scratch, layer.raw.customers, layer.raw.campaigns,
                             max_files_per_trigger=1).awaitTermination()
    want = business.campaign_funnel(layer.interactions).collect()
    assert sorted(map(tuple, funnel.read_funnel(spark, scratch).collect())) == sorted(map(tuple, want))


def test_batches_are_not_cached(spark, backwards, scratch, monkeypatch):
    """A cached block would hold all rows of a scan unpacked, so neither stream caches anything."""
    def persist(self, *level):
        raise AssertionError("cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    layer = CleanLayer.from_path(spark, backwards)
    transactions.run_transaction_stream(spark, backwards, f"{scratch}/sales", layer.customers, layer.raw.merchants,
                                        layer.raw.campaigns).awaitTermination()
    funnel.run_funnel_stream(spark, backwards, f"{scratch}/views", layer.raw.customers, layer.raw.campaigns).awaitTermination()
    assert not transactions.read_stream_outputs(spark, f"{scratch}/sales")["clean"].isEmpty()
    assert not funnel.read_funnel(spark, f"{scratch}/views").isEmpty()


def test_first_batch_is_not_moved_to_be_compared(spark, scratch):
    """Without earlier batches every first copy is first, and stays where it is."""
    firsts = spark.range(0, 100, 1, 4).select("id", F.lit(1).alias("at"), F.spark_partition_id().alias("part"))
    got = transactions.against_earlier(spark, f"{scratch}/none", firsts, ("id", "at"), "id", [F.col("at")], 0)
    rows = got.withColumn("now", F.spark_partition_id()).collect()
    assert len(rows) == 100 and all(r["is_first"] and r["earlier"] is None and r["now"] == r["part"] for r in rows)
