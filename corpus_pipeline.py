"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept and returns them with the same columns; only
the last adds the token ids. ``run`` writes every stage's result to the shared checkpoint folder, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import Tokenizer, count, default_vocabulary
from ledgerlens.llm.decontaminate import drop_leaks
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.quality_model import GOOD, fit_quality, quality_score
from ledgerlens.llm.secret_scan import redact
from ledgerlens.sources.storage import materialise


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose quality score is below the threshold."""
    network = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(spark, network, F.col("text")) >= GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, by runs of five words: that of smallest id, null ids last.

    Ids may repeat or be null, so rows are told apart by numbers, which are written so that they stay the same.
    """
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, doc_id="_row").select("_row", "component_id")
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row")).alias("first")))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def cover_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret and its new length."""
    covered = redact(docs.withColumn("_before", F.col("text")))
    length = F.when(F.col("text") != F.col("_before"), F.char_length("text")).otherwise(F.col("n_chars"))
    return covered.withColumn("n_chars", length.cast("long")).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids (four bytes each), their number, and whether they decode to the very text."""
    tokenizer = Tokenizer(spark, default_vocabulary())
    ids = tokenizer.encode(F.col("text"))
    decoded = tokenizer.decode(ids)
    return (docs.withColumns({"token_ids": ids, "_decoded": decoded})
            .withColumn("n_tokens", count(F.col("token_ids")))
            .withColumn("exact", F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("_decoded"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("secret scan", cover_secrets),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
