"""Loading delivery by delivery against the whole load, and deliveries that are loaded again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck
from ledgerlens.operators.cleaning_sql import INCREMENTAL_LOAD_SQL
from ledgerlens.plans import increments, jobs
from ledgerlens.plans.layer import CleanLayer


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_revisions_match_reference_sql(spark, sf):
    path = data_dir(sf)
    assert_same_rows(jobs.incremental_load(spark, path), duck(path), INCREMENTAL_LOAD_SQL)


def test_a_delivery_loaded_again_changes_nothing(spark, small_dir, scratch):
    """After the last delivery the table holds what the batch job gives; an earlier state can still be read."""
    layer = CleanLayer.from_path(spark, small_dir)
    deliveries = sorted(r[0] for r in layer.raw.transactions.select(increments.landing_month()).distinct().collect())
    first, rest = deliveries[:1], deliveries[1:]
    split = layer.raw.transactions.where(increments.landing_month() == first[0])
    increments.load_delivery(layer, scratch, first[0], [])
    before = increments.clean_transactions_after(layer, scratch, first).count()
    assert 0 < before <= split.count()
    for _ in range(2):
        increments.load_delivery(layer, scratch, rest[0], first)
    assert increments.clean_transactions_after(layer, scratch, first).count() == before
    after = increments.clean_transactions_after(layer, scratch, deliveries[:2])
    assert after.count() == after.select("transaction_id").distinct().count()
    assert after.join(layer.transactions, "transaction_id", "left_anti").where(F.col("city").isNotNull()).isEmpty()


def test_known_ids_are_never_broadcast(spark):
    """They grow with every delivery, and a broadcast table passes through the driver."""
    rows = spark.range(9).select(F.col("id").cast("string").alias("transaction_id"))
    new = increments.not_loaded(rows, rows.where("id > 3"))
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(r[0] for r in new.collect()) == ["0", "1", "2", "3"]
