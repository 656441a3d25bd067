"""Exact global row numbers without a single-task window.

An unpartitioned window would send every row to one task. Instead the rows
are range-partitioned on the sort keys and sorted within each partition; the
position inside a partition plus the number of rows in all earlier
partitions gives the global row number. The ranged rows are checkpointed
first so the sampled range boundaries, and therefore the positions, stay
fixed for everything computed from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialise

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in the order given by ``order`` (a total order is expected).

    Every partition is sorted on its own; only one small table of partition
    sizes (at most ``partitions`` rows) is broadcast back.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialise(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + F.lit(1))
            .drop("_pid", "_mid", "_off"))
