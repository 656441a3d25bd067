"""Words one edit apart against all pairs in plain Python, and the groups built on them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def altered(pick, word, letters):
    """The word with one or two random edits."""
    for _ in range(pick.choice((1, 1, 2))):
        k = pick.randrange(len(word))
        word = pick.choice((word[:k] + word[k + 1:], word[:k] + pick.choice(letters) + word[k:],
                            word[:k] + pick.choice(letters) + word[k + 1:])) or "x"
    return word


@pytest.fixture(scope="module")
def words():
    """Made-up words of several scripts with many near ones, among them anagrams, very short and very long words."""
    pick = random.Random(9)
    found = {"a", "b", "ab", "ba", "ß", "x" * 5000, "x" * 5001, "x" * 4999 + "y", "日本語", "日本", "日木語", "a😀b", "ab😀"}
    for letters in ("abcdefghilmnorstu", "éèaeoñ", "дома"):
        for _ in range(40):
            word = "".join(pick.choice(letters) for _ in range(pick.randint(2, 12)))
            found |= {word, "".join(pick.sample(word, len(word)))} | {altered(pick, word, letters) for _ in range(4)}
    return sorted(found)


@pytest.mark.parametrize("tile", [60, 1 << 15])
def test_equals_all_pairs(spark, words, tile, monkeypatch):
    """Every pair is found once each way, also when cells are dealt over many tiles."""
    monkeypatch.setattr(spelling, "TILE_LETTERS", tile)
    table = spark.createDataFrame([(w,) for w in [*words, "", None]], "word string")
    want = sorted((a, b) for a in words for b in words if a != b and one_edit(a, b))
    assert sorted(map(tuple, near_words(table).collect())) == want


def test_moves_cover_every_edit():
    """The cell of an edited word is one of the neighbours, seen from one of the two."""
    moves = {tuple(m) for m in spelling._moves()}
    for i in range(6):
        for j in range(6):
            step = np.eye(6, dtype=int)[i] - np.eye(6, dtype=int)[j]
            assert tuple(step) in moves or tuple(-step) in moves


def test_groups(spark):
    """Forms need ten times the occurrences; roots follow them to the end."""
    counts = {"anything": 1000, "anythin": 100, "anythn": 10, "anythng": 11, "nothing": 9, "nothink": 2, "another": 1}
    occurrences = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(occurrences, least_letters=6).collect()}
    assert got == {
        "anything": (1000, 2, None, None, "anything"), "anythin": (100, 2, "anything", 1000, "anything"),
        "anythn": (10, 2, "anythin", 100, "anything"), "anythng": (11, 2, "anything", 1000, "anything"),
        "nothing": (9, 1, None, None, "nothing"), "nothink": (2, 1, None, None, "nothink")}


def test_ties_go_to_the_smaller_word(spark):
    rows = [("wordsmitb",)] * 20 + [("wordsmita",)] * 20 + [("wordsmitz",)] * 2
    got = {r["word"]: r["form"] for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {"wordsmita": None, "wordsmitb": None, "wordsmitz": "wordsmita"}


def test_letter_runs(spark):
    """Whole runs only, A-Z as a-z, other capitals as they are; null and empty texts have none."""
    texts = [None, "", "short", "Éclairs-WONDERFUL x1234567 abcdefg_hijklmn", "y" * 100_000 + "Zürichsee ×÷aaaaa"]
    rows = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "id long, text string, run string")
    got = Counter(map(tuple, letter_runs(rows).collect()))
    want = Counter((i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in enumerate(texts)
                   for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert got == want


def test_no_words(spark):
    """An empty table gives an empty one."""
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
