"""Exact duplicates against grouping in plain Python, and an index that outlives its session's tables."""

import hashlib
import random
import re
from collections import defaultdict

from ledgerlens.llm.exact_duplicates import DigestIndex, document_copies, exact_duplicates, keep_new


def expected(rows):
    """Groups of made-up or given (doc_id, text) rows with distinct ids."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups[hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()].append(doc)
    return sorted((doc, min(ids), len(ids), doc == min(ids), digest) for digest, ids in groups.items() for doc in ids)


def test_equals_grouping(spark, scratch):
    """Blank, null, long and accented texts, and one text that a third of all rows have."""
    pick = random.Random(3)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\x0bb", " a b", "a b", "é è", "é\r\nè", "x " * 50_000]
    rows = [(i, "same  text" if i % 3 == 0 else pick.choice(texts)) for i in range(-40, 300)]
    pick.shuffle(rows)
    table = spark.createDataFrame([(text, doc, "x") for doc, text in rows], "text string, doc_id long, digest string")
    for deliveries in (1, 2, 5):
        got = exact_duplicates(table.repartition(4), f"{scratch}/{deliveries}", deliveries)
        assert sorted(map(tuple, got.collect())) == expected(rows)


def test_all_documents(spark, small_dir):
    """The registered job on the small tables."""
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_copies(spark, small_dir).collect())) == expected(rows)


def test_repeated_and_missing_ids(spark, scratch):
    """Exactly one row of a group stays, also when rows repeat an id or have none."""
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "d")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/new").collect()
    kept = sorted((r["doc_id"] or 0, r["group_size"]) for r in got if r["kept"])
    assert len(got) == 7 and kept == [(0, 2), (5, 3), (7, 1), (7, 1)]


def test_no_rows(spark, scratch):
    """An empty table gives an empty one."""
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(empty, scratch + "/new").collect() == []


def test_deliveries(spark, scratch):
    """A later delivery loses texts that came before; one taken again, even as empty, replaces itself."""
    schema = "row string, text string, doc_id long"
    monday = spark.createDataFrame([("m", "a", 4), ("m", "a ", 3), ("m", "b", 2), ("m", "b", 2)], schema)
    tuesday = spark.createDataFrame([("t", "b", 1), ("t", "c", 9), ("t", None, 8)], schema)
    index = DigestIndex(spark, scratch + "/index", buckets=3)
    ids = lambda df: sorted(r["doc_id"] for r in df.collect())
    assert ids(keep_new(monday, index, "monday")) == [2, 3, 4]
    again = DigestIndex(spark, scratch + "/index", buckets=3)
    assert again.entries().count() == 3
    for _ in range(2):
        new = keep_new(tuesday, again, "tuesday")
        assert new.columns == tuesday.columns and ids(new) == [8, 9]
    assert ids(keep_new(monday.limit(0), again, "monday")) == []
    assert ids(keep_new(tuesday, again, "tuesday")) == [1, 8, 9]


def test_index_is_not_shuffled(spark, scratch):
    """New texts meet the index by a sort-merge join that moves only the new side."""
    index = DigestIndex(spark, scratch + "/index")
    keep_new(spark.createDataFrame([(1, "a")], "doc_id long, text string"), index, "one")
    new = spark.range(100).selectExpr("unhex(sha2(string(id), 256)) as digest").groupBy("digest").count()
    plan = new.join(index.entries().select("digest").hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert "SortMergeJoin" in physical and physical.count("Exchange hashpartitioning") == 1
