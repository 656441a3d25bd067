"""Near-duplicate components against all pairs of full shingle sets."""

import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from ledgerlens.llm import near_duplicates as module
from ledgerlens.llm.near_duplicates import _shared_buckets, long_sketch, near_duplicates, parity_sketch


def brute_force(rows, size, percent=80):
    """Component per row by comparing every two sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    part = list(range(len(rows)))

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                part[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)], doc == least[root(i)]) for i, (doc, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies of copies that drift apart, exact copies, tiny, blank, null and long texts."""
    pick = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  two\x0b", "café CAFÉ", "a b c d e f g", "a b c d e f g h"]
    for group in range(12):
        text = [pick.choice(words) for _ in range(pick.choice((12, 60, 300)))]
        texts.append(" ".join(text))
        for _ in range(pick.randint(0, 14)):
            copy = list(text)
            for _ in range(max(1, len(copy) // pick.choice((15, 25, 60)))):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
            if group % 3 == 0:
                text = copy
    texts.append(" ".join(pick.choice(words) for _ in range(30_000)))
    pick.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [2, 5])
def test_equals_all_pairs(spark, rows, size):
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, near_duplicates(table, size).collect()))
    assert got == brute_force(rows, size)


def test_link_between_texts_that_prefer_other_hubs(spark):
    """Made-up pairs of linked texts, each of which also resembles several others that it isn't linked with."""
    pick = random.Random(5)

    def altered(text, start, changes):
        copy = list(text)
        for k in range(changes):
            copy[start + 2 * k] = f"new{pick.randrange(10 ** 9)}"
        return copy

    texts = []
    for _ in range(25):
        one = [f"w{pick.randrange(10 ** 6)}" for _ in range(100)]
        other = altered(one, 0, 4)
        texts += [one, other]
        for near, start in ((one, 20), (other, 60)):
            crowd = altered(near, start, 8)
            texts += [altered(crowd, 10, k) for k in range(4)]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 2)


def test_sketches_differ_no_more_than_the_sets():
    """The bound by which pairs are passed over holds for made-up sets of any overlap."""
    random_hashes = np.random.default_rng(3).integers(0, 1 << 63, 4000, dtype=np.uint64)
    for size, shift in ((1, 0), (1, 1), (50, 5), (300, 40), (3000, 900)):
        one, other = random_hashes[:size], random_hashes[shift:shift + size]
        flipped = parity_sketch(one) ^ parity_sketch(other)
        assert sum(int(x).bit_count() for x in flipped.view(np.uint64)) <= len(np.setxor1d(one, other))


def test_halves_of_a_long_sketch_make_the_next_shorter():
    """So texts whose sketches differ in length can be compared."""
    hashes = np.random.default_rng(8).integers(0, 1 << 63, 1500, dtype=np.uint64)
    sketch = long_sketch(hashes)
    assert len(sketch) == 2048 // 64 and long_sketch(hashes[:512]) is None
    assert (sketch[:16] ^ sketch[16:] == parity_sketch(hashes, 1024)).all()


def test_pages_with_one_template(spark, monkeypatch):
    """Made-up long pages that share seven tenths: few of their pairs are compared in full, and the real copies are found."""
    pick = random.Random(21)
    template = [f"t{i}" for i in range(2050)]
    pages = [template + [f"p{page}x{i}" for i in range(pick.randint(400, 500))] for page in range(60)]
    pages += [page[:-30] for page in pages[:5]]
    rows = [(i, " ".join(page)) for i, page in enumerate(pages)]
    compared, confirmed = [], module._confirmed

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(module, "_confirmed", counting)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 2)
    assert sum(compared) < 2 * len(pages), compared


def test_large_bucket_stays_spread(spark):
    """A bucket that every text is in gets its size without one task taking all of it."""
    nodes = spark.range(2000).selectExpr("id as node", "array(7L, -id - 1) as keys")
    buckets = _shared_buckets(nodes)
    assert buckets.groupBy("bucket", "others").count().collect() == [(7, 2000, 2000)]
    assert max(r["count"] for r in buckets.groupBy(F.spark_partition_id()).count().collect()) < 1000


def test_no_rows(spark):
    """An empty table gives an empty one."""
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_odd_rows(spark):
    """Rows without an id stay; rows that repeat an id are judged by their own texts; other columns don't matter."""
    rows = [(None, "a b c", 1), (None, None, 2), (5, "a b c", 3), (5, "x y z", 4), (3, "x y z", 5), (3, "x y z", 5)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node long"), 2).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 2, None, True), (None, 0, None, True), (5, 2, 5, True), (5, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True)]))
