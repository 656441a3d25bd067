"""Counts of repeated keys: right for every row, and not all rows of one key in one task."""

from collections import Counter

from ledgerlens.llm.repeated_passages import _stretches
from ledgerlens.operators import cleaning, quality
from ledgerlens.operators.joins import may_repeat, repeated
from pyspark.sql import functions as F


def test_repeated_rows_with_their_counts(spark, monkeypatch):
    """Frequent and rare keys both get their counts; keys that occur once go."""
    monkeypatch.setattr("ledgerlens.operators.joins.FREQUENT_SHARE", 10)
    keys = [0] * 500 + [k for k in range(1, 200) for _ in range(k % 4)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long").repartition(4)
    times = Counter(keys)
    got = sorted((r["id"], r["key"], r["times"]) for r in repeated(rows, ["key"], "times").collect())
    assert got == [(i, k, times[k]) for i, k in enumerate(keys) if times[k] > 1]


def test_common_passage_stays_spread(spark):
    """A made-up passage that every cut holds isn't gathered in one task."""
    passage = b"a licence that is everywhere in the texts"
    cuts = spark.createDataFrame([(i, 0, 1, bytearray(passage)) for i in range(400)],
                                 "document long, first long, copies long, bytes binary").repartition(4)
    found = _stretches(cuts, len(passage)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 400 and max(r["count"] for r in found) < 200


def test_marks_miss_no_repeated_key(spark, monkeypatch):
    """Every key that occurs again is marked, null too; few marks only mean that more rows are looked at."""
    keys = [None, None, *(f"k{i}" for i in range(3000)), *(f"k{i}" for i in range(0, 3000, 100))]
    rows = spark.createDataFrame([(k,) for k in keys], "key string").repartition(4)
    times = Counter(keys)
    for words, most in ((1 << 18, 70), (4, len(keys))):
        monkeypatch.setattr("ledgerlens.operators.joins.MARK_WORDS", words)
        got = may_repeat(rows, ["key"], "again").collect()
        assert Counter(r["key"] for r in got) == times
        assert all(r["again"] for r in got if times[r["key"]] > 1) and sum(r["again"] for r in got) <= most


def test_rows_alone_with_their_id_stay_in_place(spark):
    """Of copies the first one delivered stays; rows without copies aren't sent to another task."""
    rows = spark.range(0, 2000, 1, 4).select(
        F.when(F.col("id") % 100 == 7, "t7").otherwise(F.concat(F.lit("t"), "id")).alias("transaction_id"),
        (-F.col("id")).alias("ingested_at"), F.lit(1).alias("transaction_amount"), F.spark_partition_id().alias("part"))
    got = cleaning.first_transaction_copies(rows).withColumn("now", F.spark_partition_id()).collect()
    assert len(got) == len({r["transaction_id"] for r in got}) == 1981
    assert [r["ingested_at"] for r in got if r["transaction_id"] == "t7"] == [-1907]
    assert all(r["now"] == r["part"] for r in got if r["transaction_id"] != "t7")


def test_audit_moves_no_row_without_a_copy(spark):
    """Copies of ids and of whole rows are counted right, and only rows that may have copies are grouped."""
    rows = spark.createDataFrame([(None, 3, 1), (None, 3, 1), ("a", 2, None), ("a", 2, 5), ("b", 1, 1), ("c", 4, 1)],
                                 "transaction_id string, ingested_at int, amount int")
    ids, whole = quality.duplicate_ids(rows), quality.duplicate_rows(rows)
    assert [(r["count"], r["example"]) for r in ids.collect()] == [(2, "a")] and [r["count"] for r in whole.collect()] == [1]
    assert all("BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString() for df in (ids, whole))


def test_only_ids_that_repeat_are_searched_for_copies(spark):
    """A copy is found by its place; a row alone with its id isn't compared, so its place may be unknown."""
    place = lambda at: F.struct(F.lit("f").alias("file"), at.alias("pos"))
    sales = spark.range(1000).select(F.concat(F.lit("t"), F.when(F.col("id") == 999, 5).otherwise(F.col("id"))).alias("transaction_id"),
                                     F.col("id").alias("ingested_at"), F.lit("2026-01-01").alias("transaction_date"),
                                     place(F.col("id")).alias("_row"))
    again = F.col("transaction_id") == "t5"
    firsts = sales.where("ingested_at < 999").withColumns({
        "_may_repeat": again, "reject_reason": F.lit(None).cast("string"), "_row": place(F.when(again, F.col("_row.pos")))})
    assert [r["ingested_at"] for r in cleaning.quarantine_transactions(sales, firsts).collect()] == [999]


def test_the_audit_counts_ids_once(spark):
    """Copied ids and copied rows are found with one count of the ids, whose result is used twice."""
    rows = spark.range(100).select(F.concat(F.lit("t"), F.col("id") % 90).alias("transaction_id"), F.lit(1).alias("ingested_at"),
                                   (F.col("id") % 45).alias("amount"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        both = quality.duplicate_ids(rows).unionByName(quality.duplicate_rows(rows))
        plan = both._jdf.queryExecution().executedPlan().toString()
        assert {r["issue"]: r["count"] for r in both.collect()} == {"duplicate_id": 10, "duplicate_row": 10}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plan
