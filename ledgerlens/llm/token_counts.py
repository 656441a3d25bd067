"""Token totals per source, language and tokenizer version, kept up to date by deltas.

Each change of a document is a signed row: an insert adds its tokens, a delete takes them away,
a revised count adds the difference. A batch of changes is summed per group and committed under
its id; a batch that is delivered again replaces itself, so totals never count it twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import Tokenizer, count
from ledgerlens.sources.storage import scratch_path

GROUP = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def signed(feed: DataFrame) -> DataFrame:
    """Signed rows for a feed of changes with ``kind``, ``tokens`` and ``tokens_before`` beside the group columns.

    An insert adds a document and its tokens, a delete takes a document and ``tokens_before`` away, a revise
    adds the difference. Null counts are 0; a row of another kind adds nothing.
    """
    new, old = F.coalesce("tokens", F.lit(0)), F.coalesce("tokens_before", F.lit(0))
    kind = F.col("kind")
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)
    tokens = F.when(kind == "insert", new).when(kind == "delete", -old).when(kind == "revise", new - old).otherwise(0)
    return feed.select(*GROUP, documents.alias("documents"), tokens.alias("tokens"))


def changes(before: DataFrame, after: DataFrame, key: str = "doc_id") -> DataFrame:
    """Signed rows that lead from one snapshot of counted documents to the next.

    A new document counts up, a lost one down, a revised one by its difference; one that moves to another
    group does both. Rows with the same key and group, also null ones, are taken together.
    """
    of = lambda counted, sign: counted.select(key, *GROUP, F.lit(sign).alias("documents"),
                                              (F.col("tokens") * sign).alias("tokens"))
    return (of(after, 1).unionAll(of(before, -1)).groupBy(key, *GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


class TokenRollup:
    """The rollup in one folder: a small table of summed changes for every committed batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch: str, changed: DataFrame) -> None:
        """Sum the batch's changes per group and put them in place of what the same batch committed before.

        ``changed`` has the group columns and signed documents and tokens. The write replaces the batch's
        partition as a whole when it commits, so a lost executor or a rerun leaves the old or the new sums.
        """
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"a batch id has letters, digits, dots, dashes and underscores: {batch!r}")
        # A row that adds nothing stands for the batch, so that one without changes replaces its earlier version too.
        mark = self.spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in GROUP),
                                          F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens"))
        sums = (changed.select(*GROUP, "documents", "tokens").unionByName(mark).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .withColumn("batch", F.lit(batch)))
        (sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(self.folder))

    def totals(self) -> DataFrame:
        """Documents and tokens per group over all batches; groups that came to nothing are left out."""
        deltas = self.spark.read.schema(f"{SCHEMA}, batch string").parquet(self.folder)
        return (deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))


def count_documents(documents: DataFrame, tokenizer: Tokenizer, version: str, text: str = "text") -> DataFrame:
    """Each document's tokens over its whole text, labelled with the tokenizer's version; a null text has none."""
    return documents.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"),
                            count(tokenizer.encode(F.col(text))).alias("tokens"))


def rollup_snapshots(spark: SparkSession, snapshots: list[DataFrame]) -> DataFrame:
    """Totals after taking up successive snapshots of counted documents, each as one batch of changes against the last."""
    rollup = TokenRollup(spark, scratch_path(spark, "token-rollup"))
    before = snapshots[0].limit(0)
    for number, counted in enumerate(snapshots):
        rollup.commit(f"snapshot-{number}", changes(before, counted))
        before = counted
    return rollup.totals()
