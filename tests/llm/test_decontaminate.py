"""Benchmark overlaps: planted passages are found, also with substituted words; clean texts are left alone."""

import random

import pytest

from ledgerlens.llm.decontaminate import SeedIndex, drop_leaks, find_leaks


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up items, each planted whole, cut or with every eighth word replaced; and clean documents."""
    pick = random.Random(2)
    words = [f"word{i}" for i in range(3000)] + ["the", "of", "and"] * 300
    text = lambda n: [pick.choice(words) for _ in range(n)]
    items = [text(pick.randint(14, 60)) for _ in range(40)]
    documents, want = [], set()
    for i, item in enumerate(items):
        copy = list(item)
        if i % 3 == 1:
            for k in range(pick.randrange(8), len(copy), 8):
                copy[k] = "other"
        if i % 3 == 2:
            copy = copy[:14]
        documents.append((i, " ".join(text(50) + copy + text(pick.randint(0, 400))).upper() + ".", "x"))
        want.add((i, i))
    clean = [(100 + i, " ".join(text(300)), "x") for i in range(60)]
    clean += [(200, None, None), (201, "", "x"), (202, "the of and", "x"), (203, "the " * 20_000, "x"), (None, " ".join(text(30)), "x")]
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, ""), (92, "the of"), (None, "the " * 20)]
    # The two-word item is in every text that has its words in a row.
    want |= {(doc, 92) for doc, text, _ in documents + clean if " the of " in f" {text or ''} ".lower().replace(".", " ")}
    return (spark.createDataFrame(documents + clean, "doc_id long, text string, agreeing string"),
            spark.createDataFrame(benchmark, "item_id long, text string"), want)


def test_finds_planted_only(tables):
    documents, benchmark, want = tables
    found = find_leaks(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)


def test_drops_leaking_documents(tables):
    documents, benchmark, want = tables
    kept = drop_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    leaking = {doc for doc, _ in want}
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(
        str(r["doc_id"]) for r in documents.collect() if r["doc_id"] not in leaking)
    # Without the item of two common words, most texts are clean.
    planted = {doc for doc, item in want if item != 92}
    assert drop_leaks(documents, benchmark.where("item_id != 92")).count() == documents.count() - len(planted)


def test_short_items_and_scripts_without_spaces(spark):
    """Made-up items of few words are found word for word only; Chinese and Thai ones by their characters."""
    items = [(1, "What is the capital of Peru?"), (2, "Lima"), (3, "春天的花园里有许多美丽的蝴蝶在飞舞。"), (4, "谁写了这本书？"),
             (5, "แมวสีดำนอนหลับอยู่บนเก้าอี้ไม้ตัวเก่า")]
    texts = [(1, "He asked: “what is the capital of Peru?” and left"), (2, "what is the old capital of Peru"),
             (3, "In Lima. LIMA, Lima"), (4, "Limabeans"), (5, "他说春天的花园里有许多美丽的小鸟在飞舞，很好"), (6, "“谁写了这本书？”他问"),
             (7, "谁写了那本书"), (8, "เมื่อวานแมวสีดำนอนหลับอยู่บนเก้าอี้ไม้ตัวเก่าของฉัน")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["text_word"]) for r in found if r["doc_id"] != 8) == [
        (1, 1, 2), (3, 2, 1), (5, 3, 2), (6, 4, 0)]
    assert [r["item_id"] for r in found if r["doc_id"] == 8] == [5]


@pytest.mark.parametrize("size", [10, 11, 12, 13, 14, 20])
def test_any_two_words_may_differ(size):
    """A made-up passage of an item is found whichever two of its words were replaced, and not with three."""
    item = [f"w{k}" for k in range(size)]
    index = SeedIndex([(1, " ".join(item))])
    copied = min(size, 13)
    for i in range(copied):
        for j in range(i):
            copy = ["x" if k in (i, j) else word for k, word in enumerate(item[:copied])]
            assert [o.agreeing for o in index.overlaps(" ".join(["some", "text", *copy, "and", "more"]))] == [copied - 2], (i, j)
    assert index.overlaps(" ".join("x" if k in (1, 5, 8) else word for k, word in enumerate(item[:copied]))) == []


def test_no_rows(tables):
    """Without documents, or without items, nothing is found."""
    documents, benchmark, _ = tables
    assert find_leaks(documents.limit(0), benchmark).count() == 0
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
