"""Keeping each campaign's funnel counts current as interaction records stream in.

Each micro-batch keeps the first copy of each interaction id, drops those that
come after a copy of an earlier batch, cleans the rest like the batch job, and
stores its per-campaign sums under ``batch_id=N``, less the sums of earlier rows
that its own displace. The funnel table is the sum over the stored batches,
rewritten after every batch; replays overwrite their own partition, so neither
restarts nor the order of files change anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import rounded_ratio
from ledgerlens.operators import cleaning
from ledgerlens.sources.raw import ROW_ID
from ledgerlens.sources.schemas import CLEAN_INTERACTION_COLUMNS, RAW_INTERACTIONS
from ledgerlens.sources.storage import write_table
from ledgerlens.streaming.transactions import StreamPaths, _write_batch, against_earlier, raw_stream

COUNTS = dict(zip(cleaning.FUNNEL, ("impressions", "clicks", "engaged", "redeemed"), strict=True))


class FunnelCounter:
    """The per-batch work of the funnel stream."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, customers: DataFrame, campaigns: DataFrame):
        self.spark, self.paths, self.customers, self.campaigns = spark, paths, customers, campaigns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kept = (*CLEAN_INTERACTION_COLUMNS, "ingested_at", ROW_ID)
        first = cleaning.first_interaction_copies(batch).select(*kept)
        # Written, not cached: a cached block would hold all rows of a scan unpacked.
        write_table(against_earlier(self.spark, self.paths.firsts, first, kept, "interaction_id",
                                    cleaning.interaction_order(first), batch_id), self.paths.judged)
        marked = self.spark.read.parquet(self.paths.judged)
        fresh = marked.where("is_first")
        signed = (fresh.select(*kept, F.lit(1).alias("sign"))
                  .union(fresh.where("earlier is not null").select("earlier.*", F.lit(-1))))
        known = (signed.join(self.customers.select("customer_id"), "customer_id", "left_semi")
                 .join(self.campaigns.select("campaign_id"), "campaign_id", "left_semi"))
        part = cleaning.repair_funnel(known).groupBy("campaign_id").agg(
            F.sum("sign").alias("records"), *[F.sum(F.col(c) * F.col("sign")).alias(n) for c, n in COUNTS.items()])
        _write_batch(part, self.paths.funnel_parts, batch_id)
        _write_batch(fresh.select(*kept), self.paths.firsts, batch_id)
        parts = self.spark.read.parquet(self.paths.funnel_parts).where(F.col("batch_id") <= batch_id)
        funnel_table(parts).write.mode("overwrite").parquet(self.paths.campaign_funnel)


def funnel_table(parts: DataFrame) -> DataFrame:
    """Per-campaign sums of stored batch parts, with click-through and redemption rates."""
    sums = parts.groupBy("campaign_id").agg(
        F.sum("records").alias("records"), *[F.sum(c).cast("bigint").alias(c) for c in COUNTS.values()]).where("records > 0")
    return sums.select("campaign_id", "impressions", "clicks", "engaged", "redeemed",
                       rounded_ratio("clicks", "impressions", 4).alias("ctr"),
                       rounded_ratio("redeemed", "engaged", 4).alias("redemption_rate"))


def run_funnel_stream(spark: SparkSession, folder: str, out_root: str, customers: DataFrame, campaigns: DataFrame,
                      table: str = "campaign_interactions.parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start the funnel stream; with ``available_now`` it processes what has landed and stops."""
    paths = StreamPaths(out_root)
    counter = FunnelCounter(spark, paths, customers, campaigns)
    writer = (raw_stream(spark, folder, table, RAW_INTERACTIONS, max_files_per_trigger).writeStream
              .foreachBatch(counter).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_funnel(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(StreamPaths(out_root).campaign_funnel)
