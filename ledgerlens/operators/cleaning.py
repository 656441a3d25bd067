"""Cleaning the raw extract into the clean layer.

Every step is a DataFrame transformation. Keeping "the first copy" per key is
``row_number() = 1`` over the key: Catalyst plans it as a partial group limit
before the shuffle and a final one after it, so each map task sends at most
one row per key and even a key delivered millions of times reaches its reduce
task as a handful of rows. In the large tables only rows whose key may occur
again take part in that; the others are neither sorted nor moved.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import in_window, strict_date
from ledgerlens.functions.numeric import money
from ledgerlens.functions.text import is_allowed_category, normalise_category
from ledgerlens.functions.vocab import UNKNOWN, WINDOW_END, WINDOW_START
from ledgerlens.operators.joins import lookup, may_be_among, may_repeat
from ledgerlens.sources.raw import ROW_ID
from ledgerlens.sources.schemas import (
    CLEAN_CUSTOMER_COLUMNS,
    CLEAN_INTERACTION_COLUMNS,
    CLEAN_MERCHANT_COLUMNS,
    CLEAN_TRANSACTION_COLUMNS,
)

REASON = "reject_reason"
# Whether other copies of a first copy may have been delivered.
MAY_REPEAT = "_may_repeat"
# What the clean rows and the counters take from the tagged first copies.
JUDGED_COLUMNS = ("transaction_id", "customer_id", "merchant_id", "campaign_id", "transaction_amount", "payment_channel",
                  "city", "discount_amount", "_date", REASON)
# One marketplace may take a tenth of all sales; its rows go to so many partitions.
HOT_MERCHANT_COPIES = 8
FUNNEL = ("impression", "click", "engaged", "redeemed")


def nulls_last(col: str) -> list[Column]:
    """Sort keys that put NULL after every value in a struct comparison."""
    return [F.col(col).isNull(), F.col(col)]


def ties(df: DataFrame, others: list[str]) -> list[Column]:
    """What decides between copies that the delivery rules leave equal: their place in the delivered files.

    A place is two numbers, so a job still reads and shuffles only the columns it uses. Tables without a row
    identity fall back on their ``others``.
    """
    if ROW_ID in df.columns:
        return [F.xxhash64(f"{ROW_ID}.file"), F.col(f"{ROW_ID}.pos")]
    return [F.col(c) for c in others]


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is smallest.

    Each order column sorts ascending with NULL first; wrap a column with
    ``nulls_last`` to reverse that. The key's 64-bit hash leads the
    partition key: equal keys share it, and it gives the sort a prefix that
    tells rows apart where ids share long common beginnings.
    """
    w = Window.partitionBy(F.xxhash64(key), F.col(key)).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def first_of_rare_copies(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """``first_per_key`` for a large table in which most keys occur once.

    Rows that are alone with their key stay where they are; only the rest are sorted and moved. ``MAY_REPEAT`` tells
    which these are.
    """
    marked = may_repeat(df, [key], MAY_REPEAT)
    return marked.where(~F.col(MAY_REPEAT)).unionByName(first_per_key(marked.where(MAY_REPEAT), key, order))


# -- customers -----------------------------------------------------------------

def clean_customers(customers: DataFrame) -> DataFrame:
    """First delivered version of each customer, with a missing income band filled.

    The band is filled before the first version is chosen; the order is
    earliest ``updated_at``, then smallest band, then smallest city (NULL last).
    ``customer_since`` becomes a DATE or NULL.
    """
    filled = customers.withColumn("income_band", F.coalesce("income_band", F.lit(UNKNOWN)))
    rest = [c for c in CLEAN_CUSTOMER_COLUMNS if c not in ("customer_id", "income_band", "city")]
    order = [F.col("updated_at"), F.col("income_band"), *nulls_last("city"), *ties(customers, rest)]
    first = first_per_key(filled, "customer_id", order)
    return first.withColumn("customer_since", strict_date("customer_since")).select(CLEAN_CUSTOMER_COLUMNS)


def home_cities(customers: DataFrame) -> DataFrame:
    """The city of each customer's first version, from raw or clean customers: customer_id, _home_city.

    As an aggregate it is known to hold a customer once, so Catalyst drops the join with it where no one reads
    the city.
    """
    order = [F.col(c) for c in ("updated_at",) if c in customers.columns]
    if "income_band" in customers.columns:
        order.append(F.coalesce("income_band", F.lit(UNKNOWN)))
    keys = [k.alias(f"k{i}") for i, k in enumerate([*order, F.col("city").isNull()])]
    return (customers.groupBy("customer_id").agg(F.min(F.struct(*keys, "city")).alias("_first"))
            .select("customer_id", F.col("_first.city").alias("_home_city")))


# -- merchants -----------------------------------------------------------------

def clean_merchants(merchants: DataFrame) -> DataFrame:
    """Every merchant row with its category normalised and a typed onboarding date."""
    return merchants.select(
        "merchant_id", "merchant_name",
        normalise_category("category").alias("category"),
        "city", "state", "merchant_size",
        strict_date("onboard_date").alias("onboard_date"),
    ).select(CLEAN_MERCHANT_COLUMNS)


# -- transactions ----------------------------------------------------------------

def key_set(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-null keys of a dimension with a marker column, for existence checks."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def transaction_order(transactions: DataFrame) -> list[Column]:
    """Which copy of a transaction is first: earliest ingestion, then smallest amount (NULL last), then place."""
    others = [c for c in transactions.columns if c not in ("transaction_id", "ingested_at", "transaction_amount")]
    return [F.col("ingested_at"), *nulls_last("transaction_amount"), *ties(transactions, others)]


def first_transaction_copies(transactions: DataFrame) -> DataFrame:
    """The first copy of each transaction id."""
    return first_of_rare_copies(transactions, "transaction_id", transaction_order(transactions))


def tag_transactions(
    transactions: DataFrame,
    merchants: DataFrame,
    campaigns: DataFrame,
    start: _dt.date = WINDOW_START,
    end: _dt.date = WINDOW_END,
) -> DataFrame:
    """First copies of each transaction with ``reject_reason``: NULL when accepted.

    The reason is the first failing rule, in order: invalid_date,
    invalid_amount, orphan_merchant, orphan_campaign. Adds the parsed
    ``_date``. One pass: both key checks are lookups that scatter the many
    NULL campaign ids instead of sending them to one join partition.
    """
    first = first_transaction_copies(transactions).withColumn("_date", strict_date("transaction_date"))
    with_merchant = lookup(first, key_set(merchants, "merchant_id", "_m_ok"), "merchant_id", ["transaction_id"],
                           copies=HOT_MERCHANT_COPIES)
    both = lookup(with_merchant, key_set(campaigns, "campaign_id", "_c_ok"), "campaign_id", ["transaction_id"])
    amount = F.col("transaction_amount")
    reason = (
        F.when(~in_window(F.col("_date"), start, end), F.lit("invalid_date"))
        .when(amount.isNull() | (amount < 0), F.lit("invalid_amount"))
        .when(F.col("_m_ok").isNull(), F.lit("orphan_merchant"))
        .when(F.col("campaign_id").isNotNull() & F.col("_c_ok").isNull(), F.lit("orphan_campaign"))
    )
    return both.withColumn(REASON, reason).drop("_m_ok", "_c_ok")


def finish_transactions(accepted: DataFrame, customers: DataFrame, keep: tuple[str, ...] = (),
                        written: bool = False) -> DataFrame:
    """Backfill a missing city from the customer's home city, recompute campaign flags, type columns.

    Only rows without a city probe the customer table; the rest pass the join
    with a NULL probe, scattered, so they match nothing and skew nothing.
    If ``accepted`` is read from a ``written`` table, the rest skip the join and
    its shuffle, as a second scan costs less than moving every row.
    ``customers`` may be raw or clean. Further columns named by ``keep`` stay.
    """
    no_city = F.col("city").isNull()
    probe = F.when(no_city, F.col("customer_id"))
    rows = (lookup(accepted.where(no_city) if written else accepted, home_cities(customers), "customer_id",
                   ["transaction_id"], fact_key=probe)
            .withColumn("city", F.coalesce("city", "_home_city", F.lit(UNKNOWN))).drop("_home_city"))
    if written:
        rows = accepted.where(~no_city).unionByName(rows)
    has_campaign = F.col("campaign_id").isNotNull()
    return rows.select(
        "transaction_id", "customer_id", "merchant_id", "campaign_id",
        F.col("_date").alias("transaction_date"),
        money("transaction_amount").alias("transaction_amount"),
        "payment_channel", "city",
        has_campaign.cast("int").alias("is_campaign_transaction"),
        F.when(has_campaign, money("discount_amount")).otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("discount_amount"), *keep,
    ).select(*CLEAN_TRANSACTION_COLUMNS, *keep)


def clean_transactions(
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    campaigns: DataFrame,
    start: _dt.date = WINDOW_START,
    end: _dt.date = WINDOW_END,
) -> DataFrame:
    """One valid row per transaction id: dedup, date window, amount, known keys, city, flags."""
    tagged = tag_transactions(transactions, merchants, campaigns, start, end)
    return finish_transactions(tagged.where(F.col(REASON).isNull()), customers)


def later_copies(transactions: DataFrame, firsts: DataFrame) -> DataFrame:
    """The rows of ``transactions`` that are not among their ``firsts``, the tagged first copies.

    They are found by an anti join on the row identity, a unique key, so an id delivered many times causes no skew.
    Rows alone with their id take no part in it.
    """
    again = firsts.where(MAY_REPEAT)
    hashes = again.select(F.xxhash64("transaction_id").alias("_hash"))
    return (may_be_among(transactions, ["transaction_id"], hashes, "_again").where("_again").drop("_again")
            .join(again.select(ROW_ID), ROW_ID, "left_anti"))


def quarantine_transactions(transactions: DataFrame, tagged: DataFrame) -> DataFrame:
    """Every raw transaction row that cleaning drops, with the first rule it fails."""
    if ROW_ID not in transactions.columns:
        raise ValueError("raw transactions need the row identity column to list dropped copies")
    copies = later_copies(transactions, tagged).withColumn(REASON, F.lit("duplicate_id"))
    rejected = tagged.where(F.col(REASON).isNotNull())
    cols = [F.col("transaction_id"), F.col("ingested_at"), F.col("transaction_date").alias("raw_date"),
            F.col(REASON).alias("reason")]
    return copies.select(cols).unionByName(rejected.select(cols))


# -- interactions ----------------------------------------------------------------

def repair_funnel(df: DataFrame, cascade: bool = False) -> DataFrame:
    """Make the funnel flags consistent; a NULL flag reads as 0.

    The default order repairs engaged from click, redeemed from engaged, then
    click from impression, which can leave a funnel broken. ``cascade`` repairs
    top-down so impression >= click >= engaged >= redeemed always holds.
    """
    imp, clk, eng, red = [F.coalesce(F.col(c), F.lit(0)) for c in FUNNEL]
    if cascade:
        clk = clk.bitwiseAND(imp)
        eng = eng.bitwiseAND(clk)
        red = red.bitwiseAND(eng)
    else:
        eng = eng.bitwiseAND(clk)
        red = red.bitwiseAND(eng)
        clk = clk.bitwiseAND(imp)
    flags = {"impression": imp, "click": clk, "engaged": eng, "redeemed": red}
    return df.withColumns({k: v.cast("int") for k, v in flags.items()})


def interaction_order(interactions: DataFrame) -> list[Column]:
    """Which copy of an interaction is first: earliest ingestion, then smallest customer id, then place."""
    others = [c for c in CLEAN_INTERACTION_COLUMNS if c not in ("interaction_id", "customer_id")]
    return [F.col("ingested_at"), F.col("customer_id"), *ties(interactions, others)]


def first_interaction_copies(interactions: DataFrame) -> DataFrame:
    """The first copy of each interaction id."""
    return first_of_rare_copies(interactions, "interaction_id", interaction_order(interactions))


def clean_interactions(interactions: DataFrame, customers: DataFrame, campaigns: DataFrame,
                       cascade: bool = False) -> DataFrame:
    """First copy per interaction id, known customers and campaigns only, repaired funnel.

    ``customers`` may be raw or clean: membership by id is the same.
    """
    known = (first_interaction_copies(interactions)
             .join(customers.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_semi")
             .join(campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()), "campaign_id", "left_semi"))
    typed = known.withColumn("interaction_date", strict_date("interaction_date"))
    return repair_funnel(typed, cascade).select(CLEAN_INTERACTION_COLUMNS)


# -- counters ---------------------------------------------------------------------

def clean_stats(raw_customers: DataFrame, raw_merchants: DataFrame, raw_transactions: DataFrame,
                tagged: DataFrame) -> DataFrame:
    """The seven cleaning counters, each among the survivors of the earlier steps.

    Each source contributes (stat, value) rows and one grouped sum adds them
    up, so every table is scanned once. Dropped copies are raw rows minus
    first copies, added as +1 per raw row and -1 per first copy.
    """
    r = F.col(REASON)

    def counts(df: DataFrame, **conds: Column) -> DataFrame:
        cols = [F.count_if(c).alias(n) for n, c in conds.items()]
        stack = ", ".join(f"'{n}', cast({n} as bigint)" for n in conds)
        return df.agg(*cols).selectExpr(f"stack({len(conds)}, {stack}) as (stat, value)")

    parts = [
        counts(raw_customers, income_filled=F.col("income_band").isNull()),
        counts(raw_merchants, categories_normalised=~is_allowed_category("category")),
        counts(raw_transactions, dup_txn_dropped=F.lit(True)),
        counts(tagged,
               _first=F.lit(True),
               bad_date_dropped=r == "invalid_date",
               negative_dropped=(r == "invalid_amount") & (F.col("transaction_amount") < 0),
               orphan_dropped=r.isin("orphan_merchant", "orphan_campaign"),
               city_backfilled=r.isNull() & F.col("city").isNull()),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    signed = rows.select(
        F.when(F.col("stat") == "_first", F.lit("dup_txn_dropped")).otherwise(F.col("stat")).alias("stat"),
        F.when(F.col("stat") == "_first", -F.col("value")).otherwise(F.col("value")).alias("value"),
    )
    return signed.groupBy("stat").agg(F.sum("value").cast("bigint").alias("value"))
