"""Data-quality audit of the raw extract, clean-layer constraints, and defect reconciliation.

Each check yields report rows (dataset, column, issue, count, example) only
when its count is positive. The audit fuses every row-level check on a table
into one aggregate, so each raw table is scanned once for them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import in_window, strict_date
from ledgerlens.functions.numeric import decimal_text
from ledgerlens.functions.text import is_allowed_category
from ledgerlens.functions.vocab import IQR_MULTIPLIER, WINDOW_END, WINDOW_START
from ledgerlens.operators.cleaning import HOT_MERCHANT_COPIES
from ledgerlens.operators.joins import lookup, may_repeat
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.sources.raw import drop_row_id

REPORT_COLUMNS = ["dataset", "column", "issue", "count", "example"]

# What to do about each issue, for the report reader.
ACTIONS = {
    "missing_value": "Fill with a documented default or leave null where allowed",
    "duplicate_id": "Keep the first delivered copy of each id",
    "duplicate_row": "Drop exact re-deliveries",
    "orphan_fk": "Drop rows whose key has no parent record",
    "invalid_category": "Map onto the category vocabulary, else Unknown",
    "negative_amount": "Drop negative amounts",
    "zero_amount": "Keep, but review zero-value transactions",
    "extreme_value_flag": "Keep and review amounts above the far-out fence",
    "invalid_date": "Drop rows whose date is missing, malformed or outside the window",
}

# Report issue -> defect type of the defect ledger; zero amounts are not a planted defect.
ISSUE_TO_DEFECT = {
    "missing_value": "missing_value",
    "duplicate_id": "duplicate_row",
    "duplicate_row": "duplicate_row",
    "orphan_fk": "orphan_fk",
    "invalid_category": "invalid_category",
    "negative_amount": "negative_amount",
    "extreme_value_flag": "extreme_value",
    "invalid_date": "bad_date",
}

# Raw table -> dataset name in the report.
DATASET_NAMES = {
    "customers": "customers",
    "merchants": "merchants",
    "campaigns": "campaigns",
    "bank_transactions": "transactions",
    "campaign_interactions": "campaign_interactions",
}


def _earliest(cond: Column, value: Column) -> Column:
    """``value`` of the earliest row (ingested_at, then transaction_id) meeting ``cond``."""
    return F.min(F.when(cond, F.struct(F.col("ingested_at").alias("t"), F.col("transaction_id").alias("i"),
                                       value.alias("v"))))


def _report(df: DataFrame, dataset: str, checks: list[tuple[str, str, str, str | None]]) -> DataFrame:
    """Turn one aggregate row into report rows: (column, issue, count field, example field)."""
    parts = []
    for column, issue, count_field, example_field in checks:
        example = F.col(example_field).cast("string") if example_field else F.lit(None).cast("string")
        parts.append(F.struct(F.lit(column).alias("column"), F.lit(issue).alias("issue"),
                              F.col(count_field).cast("bigint").alias("count"), example.alias("example")))
    return (df.select(F.explode(F.array(*parts)).alias("r"))
            .select(F.lit(dataset).alias("dataset"), "r.*").where(F.col("count") > 0))


def missing_values(tables: dict[str, DataFrame], exempt: set[tuple[str, str]] | None = None,
                   names: dict[str, str] | None = None) -> DataFrame:
    """Null counts per column of every table, skipping exempt (table, column) pairs."""
    exempt = exempt if exempt is not None else {("bank_transactions", "campaign_id")}
    names = names or DATASET_NAMES
    out = None
    for table, df in tables.items():
        df = drop_row_id(df)
        cols = [c for c in df.columns if (table, c) not in exempt]
        if not cols:
            continue
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        rep = _report(agg, names.get(table, table), [(c, "missing_value", f"n{i}", None) for i, c in enumerate(cols)])
        out = rep if out is None else out.unionByName(rep)
    return out


def duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Copies beyond the first per transaction id; example is the id of the earliest affected row."""
    per_id = may_repeat(transactions, ["transaction_id"], "_again").where("_again").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.col("ingested_at").alias("t"), F.col("transaction_id").alias("i"))).alias("first"))
    agg = per_id.agg(F.sum(F.col("n") - 1).alias("count"),
                     F.min(F.when(F.col("n") > 1, F.col("first"))).alias("ex"))
    return _report(agg.select("count", F.col("ex.i").alias("example")), "transactions",
                   [("transaction_id", "duplicate_id", "count", "example")])


def duplicate_rows(transactions: DataFrame) -> DataFrame:
    """Rows beyond the first among rows equal in every column (NULLs equal).

    Equal rows have equal ids, so only rows whose id may occur again are grouped. ``duplicate_ids`` looks for the same
    ids, and Spark then counts them once for both.
    """
    df = drop_row_id(transactions)
    groups = may_repeat(df, ["transaction_id"], "_again").where("_again").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    agg = groups.agg(F.sum(F.col("n") - 1).alias("count"))
    return _report(agg, "transactions", [("(all)", "duplicate_row", "count", None)])


def _flagged_keys(transactions: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    return lookup(transactions, keys, key, ["ingested_at", key], copies=HOT_MERCHANT_COPIES)


def orphan_merchants(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rows whose merchant id is NULL or unknown; example is the earliest such merchant id."""
    flagged = _flagged_keys(transactions, merchants, "merchant_id")
    orphan = F.col("_known").isNull()
    agg = flagged.agg(F.count_if(orphan).alias("count"), _earliest(orphan, F.col("merchant_id")).alias("ex"))
    return _report(agg.select("count", F.col("ex.v").alias("example")), "transactions",
                   [("merchant_id", "orphan_fk", "count", "example")])


def orphan_campaigns(transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rows naming an unknown campaign; a NULL campaign is allowed and never joined."""
    with_campaign = transactions.where(F.col("campaign_id").isNotNull())
    flagged = _flagged_keys(with_campaign, campaigns, "campaign_id")
    orphan = F.col("_known").isNull()
    agg = flagged.agg(F.count_if(orphan).alias("count"), _earliest(orphan, F.col("campaign_id")).alias("ex"))
    return _report(agg.select("count", F.col("ex.v").alias("example")), "transactions",
                   [("campaign_id", "orphan_fk", "count", "example")])


def invalid_categories(merchants: DataFrame) -> DataFrame:
    """Merchants whose category is not exactly in the vocabulary; example from the smallest merchant id."""
    bad = ~is_allowed_category("category")
    agg = merchants.agg(F.count_if(bad).alias("count"),
                        F.min(F.when(bad, F.struct("merchant_id", "category"))).alias("ex"))
    return _report(agg.select("count", F.col("ex.category").alias("example")), "merchants",
                   [("category", "invalid_category", "count", "example")])


def amount_fence(transactions: DataFrame, multiplier: float = IQR_MULTIPLIER) -> float | None:
    """p75 + k * IQR of the positive amounts, on the linear scale, with exact interpolated quartiles."""
    positive = transactions.where(F.col("transaction_amount") > 0)
    q = exact_quantiles(positive, "transaction_amount", [0.25, 0.75])
    if q[0.25] is None:
        return None
    return q[0.75] + multiplier * (q[0.75] - q[0.25])


def _row_checks(fence: float | None, start: _dt.date, end: _dt.date) -> dict[str, dict[str, Column]]:
    """Per issue: the aggregate columns it needs (count, and the value its example quotes)."""
    amount = F.col("transaction_amount")
    return {
        "negative_amount": {"neg": F.count_if(amount < 0), "neg_ex": F.min(F.when(amount < 0, amount))},
        "zero_amount": {"zero": F.count_if(amount == 0)},
        "extreme_value_flag": {"extreme": F.count_if(amount > F.lit(fence).cast("double"))},
        "invalid_date": {"bad_date": F.count_if(~in_window(strict_date("transaction_date"), start, end))},
    }


_ROW_REPORTS = {
    "negative_amount": ("transaction_amount", "neg", "neg_ex2"),
    "zero_amount": ("transaction_amount", "zero", "zero_ex"),
    "extreme_value_flag": ("transaction_amount", "extreme", "fence_ex"),
    "invalid_date": ("transaction_date", "bad_date", None),
}


def row_level_checks(transactions: DataFrame, issues: list[str], fence: float | None = None,
                     start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END) -> DataFrame:
    """Negative, zero and extreme amounts and invalid dates; the chosen ones share one aggregate."""
    checks = _row_checks(fence, start, end)
    cols = {name: c for issue in issues for name, c in checks[issue].items()}
    examples = []
    if "negative_amount" in issues:
        examples.append(decimal_text("neg_ex", 2).alias("neg_ex2"))
    if "zero_amount" in issues:
        examples.append(F.lit("0").alias("zero_ex"))
    if "extreme_value_flag" in issues:
        fence_text = decimal_text(F.lit(fence), 2) if fence is not None else F.lit(None).cast("string")
        examples.append(fence_text.alias("fence_ex"))
    agg = transactions.agg(*[c.alias(n) for n, c in cols.items()]).select("*", *examples)
    return _report(agg, "transactions", [(c, issue, n, ex) for issue, (c, n, ex) in _ROW_REPORTS.items()
                                         if issue in issues])


def negative_amounts(transactions: DataFrame) -> DataFrame:
    return row_level_checks(transactions, ["negative_amount"])


def zero_amounts(transactions: DataFrame) -> DataFrame:
    return row_level_checks(transactions, ["zero_amount"])


def extreme_values(transactions: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    return row_level_checks(transactions, ["extreme_value_flag"], amount_fence(transactions, multiplier))


def invalid_dates(transactions: DataFrame, start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END) -> DataFrame:
    return row_level_checks(transactions, ["invalid_date"], start=start, end=end)


def with_actions(report: DataFrame) -> DataFrame:
    """Add the recommended action of each issue."""
    actions = F.create_map(*[F.lit(x) for kv in ACTIONS.items() for x in kv])
    return report.withColumn("recommended_action", F.try_element_at(actions, F.col("issue")))


def audit_raw_data(tables: dict[str, DataFrame], start: _dt.date = WINDOW_START,
                   end: _dt.date = WINDOW_END) -> DataFrame:
    """The full audit of the five raw tables, sorted by dataset and issue. Removes and gates nothing."""
    txn = tables["bank_transactions"]
    fence = amount_fence(txn)
    parts = [
        missing_values(tables),
        duplicate_ids(txn),
        duplicate_rows(txn),
        orphan_merchants(txn, tables["merchants"]),
        orphan_campaigns(txn, tables["campaigns"]),
        invalid_categories(tables["merchants"]),
        row_level_checks(txn, list(_ROW_REPORTS), fence, start, end),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return with_actions(report).orderBy("dataset", "issue", "column")


def reconcile_defects(report: DataFrame, defect_log: DataFrame) -> DataFrame:
    """Detected counts per defect type against the ledger's planted counts; an absent side counts 0."""
    mapping = F.create_map(*[F.lit(x) for kv in ISSUE_TO_DEFECT.items() for x in kv])
    detected = (report.select(F.try_element_at(mapping, F.col("issue")).alias("defect_type"), "count")
                .where(F.col("defect_type").isNotNull())
                .groupBy("defect_type").agg(F.sum("count").alias("detected")))
    planted = defect_log.groupBy("defect_type").agg(F.count(F.lit(1)).alias("planted"))
    both = planted.join(detected, "defect_type", "full_outer")
    return both.select(
        "defect_type", F.coalesce("planted", F.lit(0)).cast("bigint").alias("planted"),
        F.coalesce("detected", F.lit(0)).cast("bigint").alias("detected"),
    ).withColumn("detected_at_least_planted", F.col("detected") >= F.col("planted")).orderBy("defect_type")


# -- clean-layer constraints -------------------------------------------------------

PRIMARY_KEYS = {
    "customers": "customer_id",
    "merchants": "merchant_id",
    "campaigns": "campaign_id",
    "transactions": "transaction_id",
    "campaign_interactions": "interaction_id",
}
NOT_NULL = {
    "transactions": ["customer_id", "merchant_id", "transaction_date", "transaction_amount"],
    "campaign_interactions": ["customer_id", "campaign_id"],
}
# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("campaigns", "merchant_id", "merchants", "merchant_id"),
    ("transactions", "merchant_id", "merchants", "merchant_id"),
    ("transactions", "customer_id", "customers", "customer_id"),
    ("campaign_interactions", "customer_id", "customers", "customer_id"),
    ("transactions", "campaign_id", "campaigns", "campaign_id"),
    ("campaign_interactions", "campaign_id", "campaigns", "campaign_id"),
]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, not-null and foreign-key violations of the clean layer; empty when loadable.

    Primary keys: NULL keys plus rows beyond the first per key. Foreign keys:
    non-NULL values absent from the parent. Each table is read once for its
    key and not-null checks (one aggregate, unpivoted) and once for all its
    foreign keys (values of every key column, pre-aggregated, then one anti
    join against the parents' keys).
    """
    parts = []
    for table, df in tables.items():
        checks = []
        if table in PRIMARY_KEYS:
            key = PRIMARY_KEYS[table]
            checks.append(("primary_key", key, F.count(F.lit(1)) - F.countDistinct(key)))
        checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(table, [])]
        if not checks:
            continue
        agg = df.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(checks)])
        stack = ", ".join(f"'{kind}', '{col}', cast(_v{i} as bigint)" for i, (kind, col, _) in enumerate(checks))
        parts.append(agg.selectExpr(f"'{table}' as table_name",
                                    f"stack({len(checks)}, {stack}) as (constraint_type, column, violations)"))
    parents = sorted({(parent, pkey) for _, _, parent, pkey in FOREIGN_KEYS})
    parent_keys = None
    for parent, pkey in parents:
        k = tables[parent].select(F.lit(parent).alias("_p"), F.col(pkey).alias("_k"))
        parent_keys = k if parent_keys is None else parent_keys.unionByName(k)
    for child in sorted({c for c, _, _, _ in FOREIGN_KEYS}):
        fks = [(col, parent) for c, col, parent, _ in FOREIGN_KEYS if c == child]
        refs = F.array(*[F.struct(F.lit(col).alias("_c"), F.lit(parent).alias("_p"), F.col(col).alias("_k"))
                         for col, parent in fks])
        values = (tables[child].select(F.explode(refs).alias("_r")).select("_r.*").where(F.col("_k").isNotNull())
                  .groupBy("_c", "_p", "_k").agg(F.count(F.lit(1)).alias("_n")))
        missing = (values.join(parent_keys, ["_p", "_k"], "left_anti").groupBy("_c")
                   .agg(F.sum("_n").cast("bigint").alias("violations")))
        parts.append(missing.select(F.lit(child).alias("table_name"), F.lit("foreign_key").alias("constraint_type"),
                                    F.col("_c").alias("column"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0).orderBy("table_name", "constraint_type", "column")
