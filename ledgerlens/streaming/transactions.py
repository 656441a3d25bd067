"""Cleaning transactions continuously as raw records land, with a quarantine and running monthly totals.

Each micro-batch is cleaned by the same DataFrame code as the batch job.
Outputs of batch N go to a ``batch_id=N`` partition that is overwritten when
the batch is replayed after a restart, and a batch looks up first copies only
in batches before N, so a restart neither loses nor repeats rows. Progress
lives in the query's checkpoint.

Files may arrive in any order. When a copy lands that was ingested before the
one taken as first so far, it takes that one's place: the displaced row is
marked in the quarantine, and readers and monthly totals leave it out.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.numeric import MONEY, money
from ledgerlens.functions.vocab import WINDOW_END, WINDOW_START
from ledgerlens.operators import cleaning
from ledgerlens.sources.raw import ROW_ID
from ledgerlens.sources.schemas import RAW_TRANSACTIONS
from ledgerlens.sources.storage import materialise, write_table

#: What is kept of every first copy, to set later batches against it.
FIRST_COLUMNS = ("transaction_id", "ingested_at", "transaction_amount", "transaction_date", "_date", cleaning.REASON, ROW_ID)
DISPLACED = "displaced"


@dataclass(frozen=True)
class StreamPaths:
    """Where a cleaning stream keeps its outputs and progress."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def raw_stream(spark: SparkSession, folder: str, table: str, schema=RAW_TRANSACTIONS,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of one table in ``folder``, with the row identity column.

    ``table`` names a file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may be a file or a folder; a plain path must be a folder.
    df = reader.parquet(f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}]")
    return df.withColumn(ROW_ID, F.struct(F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.row_index").alias("pos")))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _before(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """What the batches before this one wrote to ``path``; None if nothing was ever written there."""
    schema = StructType([*schema.fields, StructField("batch_id", IntegerType())])
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def against_earlier(spark: SparkSession, path: str, firsts: DataFrame, kept: tuple[str, ...], key: str,
                    order: list[Column], batch_id: int) -> DataFrame:
    """The batch's first copies, each with ``is_first`` and the row it displaces.

    ``path`` holds the ``kept`` columns of earlier batches' first copies. ``earlier`` is the earlier first copy of
    the same key, null if there is none; a row is first if there is none or if it comes before that one in ``order``.
    """
    history = _before(spark, path, firsts.select(*kept).schema, batch_id)
    if history is None:  # all rows are first, so none has to move to be compared
        nothing = F.lit(None).cast(firsts.select(*kept).schema)
        return firsts.withColumns({"earlier": nothing, "is_first": F.lit(True)})
    history = history.join(firsts.select(key), key, "left_semi")
    earlier = (cleaning.first_per_key(history, key, order)
               .select(key, F.struct(*kept).alias("earlier"), F.struct(*order).alias("_earlier_order")))
    is_first = F.col("earlier").isNull() | (F.struct(*order) < F.col("_earlier_order"))
    return firsts.join(earlier, key, "left").withColumn("is_first", is_first).drop("_earlier_order")


class TransactionCleaner:
    """The per-batch work of the transaction cleaning stream."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, customers_clean: DataFrame, merchants: DataFrame,
                 campaigns: DataFrame, start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                 monthly: bool = False):
        self.spark, self.paths = spark, paths
        # Written once, as every batch looks up cities.
        self.customers = materialise(customers_clean.select("customer_id", "city"), "stream-customers")
        self.merchants, self.campaigns = merchants, campaigns
        self.start, self.end, self.monthly = start, end, monthly

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Clean one batch.

        Its judged first copies are written, not cached: a cached block holds all rows of a scan unpacked, and every
        output would read it whole. The table is replaced with each batch, so it never holds more than one.
        """
        tagged = cleaning.tag_transactions(batch, self.merchants, self.campaigns, self.start, self.end)
        write_table(against_earlier(self.spark, self.paths.firsts, tagged, FIRST_COLUMNS, "transaction_id",
                                    cleaning.transaction_order(tagged), batch_id), self.paths.judged)
        marked = self.spark.read.parquet(self.paths.judged)
        fresh = marked.where("is_first")
        displaced = fresh.where("earlier is not null").select("earlier.*")
        accepted = fresh.where(F.col(cleaning.REASON).isNull()).drop("earlier", "is_first")
        copies = [cleaning.later_copies(batch, marked), marked.where(~F.col("is_first"))]

        def rejected(rows: DataFrame, reason: Column, is_displaced: bool = False) -> DataFrame:
            return rows.select("transaction_id", "ingested_at", F.col("transaction_date").alias("raw_date"),
                               reason.alias("reason"), ROW_ID, F.lit(is_displaced).alias(DISPLACED))

        duplicate = F.lit("duplicate_id")
        _write_batch(cleaning.finish_transactions(accepted, self.customers, (ROW_ID,), written=True), self.paths.clean, batch_id)
        _write_batch(rejected(copies[0], duplicate).unionByName(rejected(copies[1], duplicate))
                     .unionByName(rejected(displaced, duplicate, True))
                     .unionByName(rejected(fresh.where(F.col(cleaning.REASON).isNotNull()), F.col(cleaning.REASON))),
                     self.paths.quarantine, batch_id)
        if self.monthly:
            self._update_months(accepted, displaced.where(F.col(cleaning.REASON).isNull()), batch_id)
        _write_batch(fresh.select(*FIRST_COLUMNS), self.paths.firsts, batch_id)

    def _update_months(self, accepted: DataFrame, displaced: DataFrame, batch_id: int) -> None:
        """Add accepted rows to their months, take displaced ones off, and rewrite the month table in place."""
        signed = (accepted.select("_date", "transaction_amount", F.lit(1).alias("sign"))
                  .union(displaced.select("_date", "transaction_amount", F.lit(-1))))
        part = signed.groupBy(month_key("_date").alias("month")).agg(
            F.sum("sign").alias("transactions"), F.sum(money("transaction_amount") * F.col("sign")).alias("revenue"))
        _write_batch(part, self.paths.month_parts, batch_id)
        parts = self.spark.read.parquet(self.paths.month_parts).where(F.col("batch_id") <= batch_id)
        totals = parts.groupBy("month").agg(F.sum("transactions").cast("bigint").alias("transactions"),
                                            F.sum("revenue").cast(MONEY).alias("revenue")).where("transactions > 0")
        totals.write.mode("overwrite").parquet(self.paths.monthly_revenue)


def run_transaction_stream(spark: SparkSession, folder: str, out_root: str, customers_clean: DataFrame,
                           merchants: DataFrame, campaigns: DataFrame, table: str = "bank_transactions.parquet",
                           max_files_per_trigger: int | None = None, monthly: bool = False,
                           available_now: bool = True):
    """Start the cleaning stream; with ``available_now`` it processes what has landed and stops.

    Returns the started query. Accepted rows land under ``<out_root>/clean``,
    rejected ones under ``<out_root>/quarantine``; the checkpoint is
    ``<out_root>/checkpoint``.
    """
    paths = StreamPaths(out_root)
    cleaner = TransactionCleaner(spark, paths, customers_clean, merchants, campaigns, monthly=monthly)
    writer = (raw_stream(spark, folder, table, max_files_per_trigger=max_files_per_trigger).writeStream
              .foreachBatch(cleaner).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_outputs(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The accumulated clean rows, quarantine and (when kept) monthly totals of a cleaning stream.

    A displaced row was judged twice; only its later verdict, that it is a copy, counts.
    """
    paths = StreamPaths(out_root)
    quarantine = spark.read.parquet(paths.quarantine)
    displaced = quarantine.where(DISPLACED).select(ROW_ID).distinct()
    is_copy = F.col("reason") == "duplicate_id"
    judged_once = quarantine.where(~is_copy).join(displaced, ROW_ID, "left_anti")
    out = {"clean": spark.read.parquet(paths.clean).join(displaced, ROW_ID, "left_anti").drop("batch_id", ROW_ID),
           "quarantine": quarantine.where(is_copy).unionByName(judged_once).drop("batch_id", ROW_ID, DISPLACED)}
    try:
        out["monthly_revenue"] = spark.read.parquet(paths.monthly_revenue)
    except AnalysisException:
        pass
    return out


def against_batch(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Rejected rows of the stream and of the batch job per distinct record and reason, 0 where one has none."""
    sides = streamed.withColumn("_streamed", F.lit(1)).unionByName(batch.withColumn("_streamed", F.lit(0)))
    return sides.groupBy("transaction_id", "ingested_at", "raw_date", "reason").agg(
        F.sum("_streamed").alias("stream_rows"), F.sum(1 - F.col("_streamed")).alias("batch_rows"))
