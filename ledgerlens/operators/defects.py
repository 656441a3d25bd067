"""Planting known defects into existing tables, with a ledger, to test the audit at full scale.

Each table's records fall into numbered slots by their id, and each kind of defect takes one slot, so the
choice is the same on every run, needs no shuffle, and no record gets two defects.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.quality import DATASET_NAMES, ISSUE_TO_DEFECT

ALL = "(all)"


class Defect(NamedTuple):
    """A value planted into one column; a duplicate row has the column ``(all)`` and no value."""

    column: str
    issue: str
    value: str | float | None


# Per table its id column and the defects of slots 1, 2 and so on.
DEFECTS = {
    "customers": ("customer_id", [Defect("income_band", "missing_value", None)]),
    "merchants": ("merchant_id", [Defect("category", "invalid_category", "Diningg")]),
    "bank_transactions": ("transaction_id", [
        Defect("city", "missing_value", None),
        Defect(ALL, "duplicate_row", None),
        Defect("merchant_id", "orphan_fk", "M9999999"),
        Defect("campaign_id", "orphan_fk", "CMP999999"),
        Defect("transaction_amount", "negative_amount", -1.0),
        Defect("transaction_amount", "extreme_value_flag", 1_000_000.0),
        Defect("transaction_date", "invalid_date", "2026-02-30"),
    ]),
}

# One record in so many gets each kind of defect when slots are drawn at random.
SPACING = {"customers": 50, "merchants": 10, "bank_transactions": 200}


def last_two_digits(table: str, key: str) -> Column:
    """The slot named by the end of the id; ids that end otherwise have none."""
    return F.right(F.col(key), F.lit(2)).try_cast("int")


def drawn(table: str, key: str, seed: int = 7) -> Column:
    """A slot drawn from a seeded hash of the id."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SPACING[table])) + 1).cast("int")


def plant(tables: dict[str, DataFrame], slot: Callable[[str, str], Column] = drawn) -> tuple[dict[str, DataFrame], DataFrame]:
    """All tables with the defects in them, and the ledger: dataset, defect_type, record_key, detail (the column)."""
    out, ledger = dict(tables), None
    for table, (key, planted) in DEFECTS.items():
        rows = tables[table].withColumn("_slot", slot(table, key))
        changes: dict[str, Column] = {}
        copies = F.lit(1)
        for number, defect in enumerate(planted, start=1):
            hit = F.col("_slot") == number
            if defect.column == ALL:
                copies = F.when(hit, 2).otherwise(1)
            else:
                before = changes.get(defect.column, F.col(defect.column))
                changes[defect.column] = F.when(hit, F.lit(defect.value)).otherwise(before)
        out[table] = (rows.withColumns(changes).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
                      .drop("_slot", "_copy"))
        kinds = F.array(*[F.struct(F.lit(ISSUE_TO_DEFECT[d.issue]).alias("type"), F.lit(d.column).alias("column"))
                          for d in planted])
        lines = (rows.where(F.col("_slot").between(1, len(planted)))
                 .select(F.lit(DATASET_NAMES[table]).alias("dataset"), F.element_at(kinds, F.col("_slot")).alias("kind"),
                         F.col(key).alias("record_key"))
                 .select("dataset", F.col("kind.type").alias("defect_type"), "record_key",
                         F.col("kind.column").alias("detail")))
        ledger = lines if ledger is None else ledger.unionByName(lines)
    return out, ledger


def planted_against_found(spark: SparkSession, ledger: DataFrame, report: DataFrame) -> DataFrame:
    """Per (dataset, column, issue) that planting hits, the records planted and the audit's count.

    A row delivered twice repeats its id too, so it is expected under both issues.
    """
    expected = []
    for table, (key, planted) in DEFECTS.items():
        for d in planted:
            line = (DATASET_NAMES[table], ISSUE_TO_DEFECT[d.issue], d.column)
            expected.append((*line, d.column, d.issue))
            if d.column == ALL:
                expected.append((*line, key, "duplicate_id"))
    kinds = spark.createDataFrame(expected, "dataset string, defect_type string, detail string, column string, issue string")
    planted = ledger.groupBy("dataset", "defect_type", "detail").agg(F.count(F.lit(1)).alias("planted"))
    found = report.select("dataset", "column", "issue", F.col("count").alias("found"))
    # Extreme and negative amounts share a column, so the defect type is part of the match.
    return (kinds.join(planted, ["dataset", "defect_type", "detail"], "left")
            .join(found, ["dataset", "column", "issue"], "left")
            .select("dataset", "column", "issue", F.coalesce("planted", F.lit(0)).alias("planted"),
                    F.coalesce("found", F.lit(0)).alias("found")))
