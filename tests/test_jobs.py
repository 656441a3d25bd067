"""Joins on uneven keys, CSV input, tables read on demand, reruns, loads that fail midway and streams that stop."""

from __future__ import annotations

import pathlib
import random
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.joins import lookup
from ledgerlens.plans import jobs, pipeline
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.sources.raw import read_table


def test_uneven_keys_spread_over_the_partitions(spark):
    """With shuffle joins, neither rows without a key nor those of one common key meet in one partition."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id")))
        facts = spark.range(30_000).withColumn("key", key)
        table = facts.where("key is not null").select("key").distinct().withColumn("known", F.lit(1))
        joined = lookup(facts, table, "key", ["id"], copies=8)
        sizes = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert joined.count() == 30_000 and joined.where("known = 1").count() == 20_000
        assert sizes < 12_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_csv_columns_go_by_their_header(spark, scratch):
    """Two files, one with ``state`` last and one shuffled; quoted line breaks and missing-value words."""
    folder = f"{scratch}/merchants.csv"
    for name, text in {
        "a": 'merchant_id,merchant_name,category,city,merchant_size,onboard_date,state\nM1,"Tea, ""Co""\nLtd",Dining,Faro,Small,2025-09-01,South\n',
        "b": "state,merchant_id,city,category\nNorth,M2,NA,Fuel\n",
    }.items():
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", " ").text(f"{scratch}/{name}")
    pathlib.Path(folder).mkdir()
    for name in "ab":
        part = next(pathlib.Path(f"{scratch}/{name}").glob("part-*"))
        (pathlib.Path(folder) / f"{name}.csv").write_text(part.read_text().rstrip(" "))
    rows = {r["merchant_id"]: r for r in read_table(spark, folder, "merchants", "csv", ("NA",)).collect()}
    assert rows["M1"]["state"] == "South" and rows["M1"]["merchant_name"] == 'Tea, "Co"\nLtd'
    assert (rows["M2"]["state"], rows["M2"]["city"], rows["M2"]["merchant_name"]) == ("North", None, None)


def test_many_csv_files_are_one_scan(spark, scratch):
    """Fifty files, each with its own order of columns, some with quoted names or without some columns."""
    folder = pathlib.Path(f"{scratch}/merchants.csv")
    folder.mkdir()
    for i in range(50):
        cells = {"merchant_id": f"M{i}", "city": f"Town {i}", "extra": "x", '"category"': "Fuel", "onboard_date": "2025-09-01"}
        names = random.Random(i).sample(list(cells), 5 if i % 5 else 4)
        names += [] if "merchant_id" in names else ["merchant_id"]
        (folder / f"{i}.csv").write_text(",".join(names) + "\r\n" * (i % 2) + "\n" * (1 - i % 2) + ",".join(cells[n] for n in names) + "\n")
    (folder / "none.csv").write_text("")
    table = read_table(spark, str(folder), "merchants", "csv")
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
    rows = table.collect()
    assert sorted(r["merchant_id"] for r in rows) == sorted(f"M{i}" for i in range(50))
    assert all(r["city"] in (None, f"Town {r['merchant_id'][1:]}") and r["category"] in (None, "Fuel") for r in rows)
    assert sum(r["city"] is not None for r in rows) >= 40 and all(r["state"] is None for r in rows)


@pytest.fixture()
def sales_only(small_dir, scratch):
    """A copy of the small extract without interactions and defect log, the transactions as a folder of part files."""
    for name in ("customers", "merchants", "campaigns"):
        shutil.copy(f"{small_dir}/{name}.parquet", scratch)
    return scratch


def test_jobs_read_only_their_tables_and_streams_resume(spark, small_dir, sales_only):
    """Totals need no defect log; a stream over part files that stops and goes on ends at the batch job's rows."""
    sales = spark.read.parquet(f"{small_dir}/bank_transactions.parquet")
    folder = f"{sales_only}/bank_transactions.parquet"
    early = F.col("ingested_at") < sales.agg(F.percentile_approx(F.unix_timestamp("ingested_at"), 0.5)
                                             .cast("timestamp")).first()[0]
    sales.where(early).write.parquet(folder)
    first = jobs.stream_clean_transactions(spark, sales_only).count()
    sales.where(~early).coalesce(1).write.mode("append").parquet(folder)
    got = jobs.stream_clean_transactions(spark, sales_only)
    want = jobs.layer(spark, sales_only).transactions
    assert 0 < first < got.count() == want.count()
    assert got.select("transaction_id").exceptAll(want.select("transaction_id")).isEmpty()
    assert jobs.totals(spark, sales_only).count() == 1


def test_rerun_replaces(spark, small_dir):
    """A second run of a writing job leaves one table in the same place."""
    before = jobs.out_dir(spark, small_dir, "anomalies")
    first = jobs.detect_anomalies(spark, small_dir).count()
    assert jobs.detect_anomalies(spark, small_dir).count() == first
    assert jobs.out_dir(spark, small_dir, "anomalies") == before
    assert spark.read.parquet(before).count() == first


def test_a_load_that_fails_midway_leaves_the_last_one(spark, scratch, monkeypatch, small_dir):
    layer = CleanLayer.from_path(spark, small_dir)
    good = {r["customer_id"] for r in layer.customers.select("customer_id").collect()}
    known = layer.transactions.join(layer.customers.select("customer_id"), "customer_id", "left_semi")
    tables = {**layer.tables(), "transactions": known}
    monkeypatch.setattr(CleanLayer, "tables", lambda self: tables)
    if pipeline.load_clean_tables(layer, scratch).where("status = 'loaded'").count() != 5:
        pytest.skip("the small extract violates a constraint")
    written = []

    def break_off(df, path, *rest, **more):
        written.append(path)
        if len(written) == 3:
            raise OSError("made up for the test: the store is gone")
        return df.limit(0).write.parquet(path)

    monkeypatch.setattr(pipeline, "write_table", break_off)
    with pytest.raises(OSError):
        pipeline.load_clean_tables(layer, scratch)
    assert {r[0] for r in pipeline.read_loaded_tables(spark, scratch)["customers"].select("customer_id").collect()} == good




def test_planted_tables_hold_what_the_ledger_says(spark, small_dir):
    """The written extract has an invalid date, an unknown merchant and a refund for each such line of the ledger."""
    ledger = {r["defect_type"]: r["count"] for r in jobs.inject_defects(spark, small_dir).groupBy("defect_type").count().collect()}
    folder = jobs.out_dir(spark, small_dir, "planted")
    sales = read_table(spark, f"{folder}/bank_transactions.parquet", "bank_transactions")
    assert sales.where("transaction_date = '2026-02-30'").count() >= ledger["bad_date"] > 0
    assert sales.where("merchant_id = 'M9999999' or campaign_id = 'CMP999999'").count() >= ledger["orphan_fk"] > 0
    assert sales.where("transaction_amount < 0").count() >= ledger["negative_amount"] > 0


def test_written_sales_with_a_city_skip_the_customers(spark, small_dir):
    """From the written first copies only rows without a city are joined, and the clean rows stay the same."""
    lazy, layer = CleanLayer.from_path(spark, small_dir), CleanLayer.from_path(spark, small_dir).persist_tagged()
    with_city, joined = layer.transactions._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    assert "isnotnull(city" in with_city and "isnull(city" in joined
    assert "_row" not in layer.judged_transactions.columns
    assert layer.transactions.exceptAll(lazy.transactions).isEmpty() and lazy.transactions.exceptAll(layer.transactions).isEmpty()
