"""Removal of repeated passages against a brute-force count of every stretch."""

import hashlib
import random
from collections import Counter

import pytest

from ledgerlens.llm.repeated_passages import document_repeats, remove_repeats, repeated_spans
from pyspark.sql import functions as F


def brute_force(texts, size):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(x[i:i + size] for x in raw for i in range(len(x) - size + 1))
    kept = []
    for x in raw:
        gone = bytearray(len(x))
        for i in range(len(x) - size + 1):
            if seen[x[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        kept.append(bytes(b for b, out in zip(x, gone) if not out))
    return kept


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages cut at odd places, periodic runs, accents, nulls and empty ones."""
    pick = random.Random(5)
    text = lambda n: "".join(pick.choice("abcdé ") for _ in range(n))
    passages = [text(n) for n in (45, 60, 90, 200)]
    rows = [None, "", "short", "ab" * 60, "x" + "ab" * 40, "zzz" * 50, text(39)]
    for _ in range(60):
        parts = [text(pick.randint(0, 80))]
        for _ in range(pick.randint(0, 3)):
            p = pick.choice(passages)
            parts += [p[pick.randint(0, 12):len(p) - pick.randint(0, 12)], text(pick.randint(0, 50))]
        rows.append("".join(parts))
    return [*rows, *rows[20:25]]


@pytest.mark.parametrize("together", [10_000, 2])
def test_equals_brute_force(spark, texts, together):
    """Sorting the cuts, and counting the stretches of frequent anchors, both give the exact stretches."""
    table = spark.createDataFrame(list(enumerate(texts)), "document long, text string").repartition(4)
    got = {i: set() for i in range(len(texts))}
    for row in repeated_spans(table, 40, together).collect():
        got[row["document"]] |= set(range(row["first"], row["last"] + 1))
    raw = [(t or "").encode() for t in texts]
    seen = Counter(x[i:i + 40] for x in raw for i in range(len(x) - 39))
    want = {k: {i for i in range(len(x) - 39) if seen[x[i:i + 40]] > 1} for k, x in enumerate(raw)}
    assert got == want


def test_remaining_text(spark, texts):
    """What stays is every byte outside the repeated stretches; other columns and repeated rows stay too."""
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 3)]
    table = spark.createDataFrame(rows, "id long, text string, first long")
    want = brute_force([t for _, t, _ in rows], 40)
    got = remove_repeats(table, 40).collect()
    assert sorted((r["id"], r["first"], bytes(r["kept"])) for r in got) == sorted(
        (i, i, kept) for (i, _, _), kept in zip(rows, want))


def test_other_columns_stay(spark):
    """Columns may be named like those used inside and hold maps."""
    table = spark.createDataFrame([(7, "x" * 90, {"a": 1}, 1.5, "r")], "document long, text string, spans map<string,int>, cut double, row string")
    assert [tuple(r)[:5] for r in remove_repeats(table, 40).collect()] == [(7, "x" * 90, {"a": 1}, 1.5, "r")]


def test_all_documents(spark, small_dir):
    """The registered job against the brute-force count, on the small tables."""
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {r["doc_id"]: kept for r, kept in zip(rows, brute_force([r["text"] for r in rows], 400), strict=True)}
    for r in document_repeats(spark, small_dir).collect():
        kept = want[r["doc_id"]]
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest() and r["n_bytes"] - r["n_removed"] == len(kept)
        assert r["text"] == kept.decode(errors="replace") or b"\xef\xbf\xbd" in r["text"].encode()


def test_no_rows(spark):
    """An empty table gives an empty one."""
    assert remove_repeats(spark.createDataFrame([], "id long, text string")).count() == 0
