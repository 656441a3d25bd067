"""Merging delivered customer records into a customer dimension keyed by id.

The first stored version of an id wins: a re-delivery, identical or changed,
never creates a second row and never replaces the stored one. Merging is an
anti join of the batch's first versions against the stored ids followed by an
append, so merging the same input again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean_customers
from ledgerlens.sources.schemas import CLEAN_CUSTOMER_COLUMNS

DIM_SCHEMA = ("customer_id string, age int, gender string, city string, state string, income_band string, "
              "employment_type string, account_type string, customer_since date, credit_score_band string, "
              "preferred_channel string")


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The stored dimension, or an empty one before the first merge."""
    try:
        return spark.read.schema(DIM_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DIM_SCHEMA)


def merge_customers(spark: SparkSession, path: str, delivered: DataFrame) -> int:
    """Insert the unseen customer ids of one delivery batch; returns the number of rows inserted."""
    first = clean_customers(delivered)
    stored = read_dimension(spark, path).select("customer_id")
    new = first.join(stored, "customer_id", "left_anti").select(CLEAN_CUSTOMER_COLUMNS).persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(path)
        return n
    finally:
        new.unpersist()


def merge_in_order(spark: SparkSession, path: str, delivered: DataFrame, batches: int = 4) -> DataFrame:
    """Merge deliveries in ``updated_at`` order, cut into ``batches`` ranges, and return the dimension."""
    probs = [i / batches for i in range(1, batches)]
    cuts = delivered.agg(F.percentile_approx(F.col("updated_at").cast("double"), probs, 10000)).first()[0] or []
    bounds = [None, *cuts, None]
    ts = F.col("updated_at").cast("double")
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > F.lit(lo))
        if hi is not None:
            cond = cond & (ts <= F.lit(hi))
        merge_customers(spark, path, delivered.where(cond))
    return read_dimension(spark, path)
