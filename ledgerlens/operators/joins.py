"""Left lookups from a fact table whose join key is often NULL, or one value on many rows.

A NULL key never matches, but a shuffle join still sends every NULL-key row to the one partition that
NULL hashes to. ``lookup`` gives such rows one of ``SPREAD_BUCKETS`` keys that no table holds, so they
scatter evenly and still match nothing. A key that a large share of all rows carries is dealt over
``copies`` buckets, each of which has its own copy of the lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialise

# Buckets that rows with a NULL join key are scattered over in a shuffle join.
SPREAD_BUCKETS = 4096
# A key that more than one in so many rows carries is frequent; there are never more such keys than this.
FREQUENT_SHARE = 10_000
# Keys that occur again are marked in at most so many words of 64 bits.
MARK_WORDS = 1 << 18


def scattered(key: Column, spread_by: list[str]) -> Column:
    """The key as text; for a NULL key, one of many texts that begin with a control character, as no id does."""
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(SPREAD_BUCKETS)).cast("string")
    return F.coalesce(key.cast("string"), F.concat(F.lit("\x01"), bucket))


def lookup(fact: DataFrame, table: DataFrame, key: str, spread_by: list[str],
           fact_key: Column | None = None, copies: int = 1) -> DataFrame:
    """Left join ``fact`` to ``table`` on ``key``, keeping every fact row once.

    ``table`` must hold at most one row per non-NULL ``key``. ``fact_key``,
    when given, replaces the fact's own key column for the match (NULL where a
    row needs no lookup). ``spread_by`` names fact columns that tell rows
    apart, used only to scatter rows. ``copies`` is how many partitions the rows
    of one key may go to.
    """
    probe = fact_key if fact_key is not None else F.col(key)
    marked = fact.withColumn("_probe", scattered(probe, spread_by))
    right = table.where(F.col(key).isNotNull()).withColumn("_probe", F.col(key).cast("string")).drop(key)
    on = ["_probe"]
    if copies > 1:
        marked = marked.withColumn("_copy", F.pmod(F.xxhash64(*spread_by), F.lit(copies)).cast("int"))
        right = right.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        on.append("_copy")
    return marked.join(right, on, "left").drop(*on)


def repeated(rows: DataFrame, keys: list[str], times: str) -> DataFrame:
    """The rows whose ``keys`` occur more than once, with how often, as ``times``.

    Counts are summed before the shuffle. Rows of frequent keys then get theirs from a broadcast table where they
    are, so no task has to take all rows of one key.
    """
    counts = materialise(rows.groupBy(*keys).agg(F.count("*").alias(times)).where(F.col(times) > 1), "key-counts")
    total = counts.agg(F.sum(times)).first()[0] or 0
    is_frequent = F.col(times) * FREQUENT_SHARE > total
    frequent = F.broadcast(counts.where(is_frequent))
    others = rows.join(frequent, keys, "left_anti").join(counts.where(~is_frequent), keys)
    return rows.join(frequent, keys).unionByName(others)


def may_repeat(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: false if no other row has the same ``keys``, where nulls are equal.

    Only hashes are counted, which moves a few bytes a row. As in ``may_be_among``, rows with true still need an exact
    look.
    """
    again = rows.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return may_be_among(rows, keys, again, name)


def may_be_among(rows: DataFrame, keys: list[str], hashes: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false if the ``xxhash64`` of the row's ``keys`` is not in column ``_hash`` of ``hashes``.

    The broadcast marks have a bounded size. A row that shares its mark by chance gets true as well, so rows with true
    still need an exact look.
    """
    word, bit = F.pmod("_hash", F.lit(MARK_WORDS)), F.shiftrightunsigned("_hash", 58).cast("int")
    shift = lambda function, value: F.call_function(function, value, bit)
    marks = hashes.groupBy(word.alias("_word")).agg(F.bit_or(shift("shiftleft", F.lit(1).cast("long"))).alias("_bits"))
    is_marked = shift("shiftrightunsigned", F.coalesce("_bits", F.lit(0).cast("long"))).bitwiseAND(F.lit(1)) == 1
    return (rows.withColumn("_hash", F.xxhash64(*keys)).withColumn("_word", word)
            .join(F.broadcast(marks), "_word", "left").select(*rows.columns, is_marked.alias(name)))
