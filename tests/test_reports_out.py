"""What leaves the library as text: narratives, CSV exports and what publishing leaves out."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.narrative import describe, narrative
from ledgerlens.plans import jobs, pipeline
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.sources import storage
from ledgerlens.sources.storage import export_csv


def test_transaction_totals_read_only_what_they_need(spark, small_dir):
    """The dedup keeps no column that nobody asked for, and no customer is read for a city that nobody reads."""
    plan = jobs.totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "transaction_id" in line)
    assert "customers.parquet" not in plan and "bank_transactions.parquet" in plan
    assert not any(column in scan for column in ("city", "payment_channel", "discount_amount", "customer_id"))


def test_sentences_drop_with_their_measures(spark):
    """Halves round away from zero, zero has no sign, and a null measure takes only its own sentence."""
    rows = [("a", Decimal("1234.50"), 0.5655, -3.25, 7), ("b", Decimal("-0.40"), None, 0.04, None), ("c", None, None, None, None)]
    table = spark.createDataFrame(rows, "id string, m decimal(18,2), s double, p double, n long")
    text, figures = narrative(["Took {m:money}, {n:count} times.", "Half is {s:share}.", "Up {p:percent}.", "Id {id}."])
    got = [tuple(r) for r in table.select(text, figures).collect()]
    assert got == [("Took Rs 1,235, 7 times. Half is 56.6%. Up -3.3%. Id a.", ["Rs 1,235", "7", "56.6%", "-3.3%"]),
                   ("Up 0.0%. Id b.", ["0.0%"]), ("Id c.", [])]


def test_any_kpi_table_can_be_described(spark):
    """One text per row and audience, named as delivered, by id without a name, and never null."""
    table = spark.createDataFrame([("x1", "Fête 50%", 2_000_000), ("x2", None, None)], "id string, title string, n long")
    got = {(r["entity_id"], r["audience"]): (r["figures"], r["text"])
           for r in describe(table, "visits", "id", "title", {"all": ["{n:count} visits."], "none": []}).collect()}
    assert got[("x1", "all")] == (["2,000,000"], "Fête 50%: 2,000,000 visits.")
    assert got[("x2", "all")] == ([], "x2: nothing to report yet.") and got[("x1", "none")][0] == []


def test_narratives_of_all_campaigns_and_merchants(spark, small_dir):
    """Every text holds its figures and, but for the name, no other digits."""
    rows = jobs.kpi_narratives(spark, small_dir).collect()
    L = CleanLayer.from_path(spark, small_dir)
    names = {r[0]: r[1] for df, c in ((L.campaigns, "campaign"), (L.merchants, "merchant"))
             for r in df.select(f"{c}_id", f"{c}_name").collect()}
    assert len(rows) == len({(r["kpi_table"], r["entity_id"], r["audience"]) for r in rows}) > 100
    for r in rows:
        name = names[r["entity_id"]] if names[r["entity_id"]] is not None else r["entity_id"]
        assert r["text"].startswith(name)
        rest = r["text"][len(name):]
        for figure in r["figures"]:
            assert figure in rest
            rest = rest.replace(figure, "", 1)
        assert not any(c.isdigit() for c in rest), r


def test_csv_gives_every_value_back(spark, scratch):
    """Made-up texts that CSV readers like to change, beside nulls and numbers with all their digits."""
    texts = [None, "", "NA", " ", "  a ", "a,b", 'a"b', '"', '""', "\\", 'a\\"', "a\nb", "a\r\nb", "\r", "é 日本", "#x", "null", "\t"]
    rows = [(i, t, 0.1 + i / 3, Decimal(i) / 100 if i % 4 else None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "n long, t string, d double, m decimal(18,2)")
    for _ in range(2):
        back = export_csv(table, f"{scratch}/t")
        assert sorted(map(tuple, back.collect())) == rows and back.schema == table.schema
    assert export_csv(table.limit(0), f"{scratch}/t").count() == 0
    with pytest.raises(ValueError, match="differs"):
        export_csv(spark.createDataFrame([(None,), ("a",)], "only string"), f"{scratch}/one")


def test_exported_totals_equal_the_published_tables(spark, small_dir):
    """Row counts, nulls, lengths and sums per column, all eleven tables."""
    got = {(r["table_name"], r["column"]): r for r in jobs.export_csv_reports(spark, small_dir).collect()}
    L = CleanLayer.from_path(spark, small_dir)
    facts = pipeline.mart_tables(L)["mart_fact_transactions"]
    amount, city = got["mart_fact_transactions", "transaction_amount"], got["mart_fact_transactions", "city"]
    want = facts.agg(F.count("*"), F.sum("transaction_amount").cast("double"), F.sum(F.char_length("city"))).first()
    assert (amount["row_count"], amount["total"], city["characters"]) == tuple(want)
    assert (amount["characters"], city["total"]) == (None, None)
    assert len({name for name, _ in got}) == 11 and ("recommendations", "reason") not in got


def test_no_segments_no_segment_table(spark, small_dir, scratch):
    """Without sales there are no segments, so their summary is neither written nor listed."""
    L = CleanLayer.from_path(spark, small_dir)
    L.adopt({"transactions": L.transactions.limit(0)}).persist_tables()
    written = {r["mart_name"]: r["row_count"] for r in pipeline.publish_marts(L, scratch).collect()}
    assert len(written) == 10 and "mart_rfm_summary" not in written and written["mart_fact_transactions"] == 0


def test_exported_tables_are_read_back_once(spark, small_dir, monkeypatch):
    """The check of a table and its control totals share one pass over the CSV files."""
    checks, fingerprint = [], storage._fingerprint
    monkeypatch.setattr(storage, "_fingerprint", lambda df, *figures: checks.append(len(figures)) or fingerprint(df, *figures))
    totals = jobs.export_csv_reports(spark, small_dir)
    assert sorted(checks) == [0] * 11 + [1] * 11
    assert ".csv" not in (plan := totals._jdf.queryExecution().executedPlan().toString()) and "FileScan" not in plan
