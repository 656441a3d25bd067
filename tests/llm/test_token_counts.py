"""Token rollups against totals counted anew."""

import pytest

from ledgerlens.llm.token_counts import GROUP, TokenRollup, changes, signed

COUNTED = "doc_id long, source string, lang string, tokenizer string, tokens long"


def totals(rollup):
    return {tuple(r[c] for c in GROUP): (r["documents"], r["tokens"]) for r in rollup.totals().collect()}


def test_snapshots_and_replays(spark, scratch):
    """After inserts, deletes, moves and revised counts, and a batch delivered twice, totals are the last snapshot's."""
    first = [(1, "a", "en", "v1", 5), (2, "a", "en", "v1", 7), (3, "b", None, "v1", 2), (4, "b", "de", "v1", 1),
             (None, None, None, "v1", 3), (6, "a", "en", "v1", 4), (6, "a", "en", "v1", 4)]
    second = [(1, "a", "en", "v1", 6), (2, "b", "en", "v1", 7), (3, "b", None, "v1", 2), (5, "a", "en", "v2", 0),
              (6, "a", "en", "v1", 4)]
    before, after = (spark.createDataFrame(x, COUNTED) for x in (first, second))
    rollup = TokenRollup(spark, f"{scratch}/rollup")
    rollup.commit("1", changes(before.limit(0), before))
    assert totals(rollup) == {("a", "en", "v1"): (4, 20), ("b", None, "v1"): (1, 2), ("b", "de", "v1"): (1, 1),
                              (None, None, "v1"): (1, 3)}
    for _ in range(2):
        rollup.commit("2", changes(before, after))
    assert totals(rollup) == {("a", "en", "v1"): (2, 10), ("b", "en", "v1"): (1, 7), ("b", None, "v1"): (1, 2),
                              ("a", "en", "v2"): (1, 0)}


def test_a_batch_taken_back(spark, scratch):
    """A batch that is delivered again without rows no longer counts; empty tables give no totals."""
    counted = spark.createDataFrame([(1, "a", "en", "v", 5), (2, None, None, None, 3)], COUNTED)
    rollup = TokenRollup(spark, f"{scratch}/rollup")
    rollup.commit("1", changes(counted.limit(0), counted.limit(1)))
    rollup.commit("2", changes(counted.limit(0), counted))
    rollup.commit("2", changes(counted.limit(0), counted.limit(0)))
    assert totals(rollup) == {("a", "en", "v"): (1, 5)}
    rollup.commit("1", changes(counted.limit(0), counted.limit(0)))
    assert totals(rollup) == {}


def test_feed(spark, scratch):
    feed = spark.createDataFrame([("a", "en", "v", "insert", 5, None), ("a", "en", "v", "revise", 9, 5),
                                  ("a", "en", "v", "insert", None, None), ("a", "en", "v", "delete", None, 2),
                                  ("a", "en", "v", "unknown", 50, 1)],
                                 "source string, lang string, tokenizer string, kind string, tokens long, tokens_before long")
    rollup = TokenRollup(spark, f"{scratch}/rollup")
    rollup.commit("feed", signed(feed))
    assert totals(rollup) == {("a", "en", "v"): (1, 7)}
    with pytest.raises(ValueError):
        rollup.commit("../x", signed(feed))
