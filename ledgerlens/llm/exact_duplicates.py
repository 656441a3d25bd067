"""Exact duplicates by a persistent index of text digests.

The index is a table of every distinct text's digest and the row that brought it first, bucketed and
sorted by digest. New documents are summed up to one row per digest and anti-joined with the index,
which lies ready for a sort-merge join and is never shuffled. What is new is appended as a partition of
its own, so a delivery that is taken again replaces itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialise, scratch_path

#: A text that more than one in so many rows has is frequent; there are never more such texts than this.
FREQUENT_SHARE = 10_000


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text with every run of white space as one space; null counts as empty."""
    value = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The digests of all texts taken so far, in a folder that outlives the session.

    ``buckets`` is fixed when the folder is first used; by default it is the session's number of shuffle
    partitions, so that shuffled documents meet the index as they lie. Open a folder with the number it began with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, first_id BIGINT, first_row BIGINT, delivery STRING) "
                  f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (delivery) "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")
        spark.table(self.table).where("false").write.insertInto(self.table)  # makes the folder if it is new
        spark.catalog.recoverPartitions(self.table)

    def entries(self) -> DataFrame:
        """digest, first_id, first_row and delivery of every distinct text."""
        return self.spark.table(self.table).where("digest is not null")

    def add(self, documents: DataFrame, delivery: str) -> None:
        """Append the texts that no other delivery has brought, each with its first row.

        ``documents`` has id, row (a number for each row) and digest. The smallest id is first, null ids last.
        """
        first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first")
        known = self.entries().where(F.col("delivery") != delivery).select("digest").hint("merge")
        new = documents.groupBy("digest").agg(first).join(known, "digest", "left_anti")
        # A row without a digest marks the delivery, so that one without new texts replaces what it brought before.
        mark = self.spark.range(1).select(F.lit(None).cast("binary"), F.lit(None).cast("long"), F.lit(None).cast("long"))
        (new.select("digest", "first.id", "first.row").union(mark).withColumn("delivery", F.lit(delivery))
         .write.insertInto(self.table, overwrite=True))


def keep_new(documents: DataFrame, index: DigestIndex, delivery: str, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """The rows of a delivery whose text no other delivery has brought, one row per text, all columns as they were.

    Of equal texts the row with the smallest id stays, null ids last. A delivery taken again replaces itself.
    """
    rows = materialise(documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"),
                                        F.monotonically_increasing_id().alias("row")), "delivery")
    of = lambda column: F.col("document").getField(column)
    index.add(rows.select(of(doc_id).cast("long").alias("id"), "row", text_digest(of(text)).alias("digest")), delivery)
    new = index.entries().where(F.col("delivery") == delivery).select(F.col("first_row").alias("row"))
    return rows.join(new, "row", "left_semi").select("document.*")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each row the columns of its digest's group.

    Groups with a large share of all rows are few; they go to the rows, so no task has to take all of one group.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    is_frequent = F.col("group_size") * FREQUENT_SHARE > total
    frequent = F.broadcast(groups.where(is_frequent))
    others = rows.join(frequent.select("digest"), "digest", "left_anti").join(groups.where(~is_frequent), "digest")
    return rows.join(frequent, "digest").unionByName(others)


def exact_duplicates(documents: DataFrame, folder: str, deliveries: int = 2, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Per document row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are the same once each run of white space is one space; null and empty texts are equal.
    Of equal texts the row with the smallest id stays, null ids last, and only one of rows that repeat an id. The
    documents go into the new index in ``folder`` as several deliveries in order of their ids, so that
    no more than one share of them is shuffled at a time. An empty table gives no rows.
    """
    rows = materialise(documents.select(F.col(doc_id).cast("long").alias("id"), text_digest(F.col(f"`{text}`")).alias("digest"))
                       .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    index = DigestIndex(documents.sparkSession, folder)
    shares = [k / deliveries for k in range(1, deliveries)]
    bounds = sorted(set(rows.agg(F.percentile_approx("id", shares)).first()[0] or [])) if shares else []
    part = sum((F.coalesce(F.col("id") > b, F.lit(True)).cast("int") for b in bounds), F.lit(0))
    for k in range(len(bounds) + 1):
        index.add(rows.where(part == k), f"{k:04d}")
    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = materialise(sizes.join(index.entries().drop("delivery").hint("merge"), "digest"), "text-groups")
    return _with_groups(rows, groups).select(
        F.col("id").alias(doc_id), F.col("first_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "digest-index"))
