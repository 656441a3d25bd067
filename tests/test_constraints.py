"""Constraint checks of the clean layer on small hand-built tables with every kind of violation.

All ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.quality import constraint_violations


def test_every_kind_of_violation_is_counted(spark):
    customers = spark.createDataFrame([("C1",), ("C2",), ("C2",), (None,)], "customer_id string")
    merchants = spark.createDataFrame([("M1",), ("M2",)], "merchant_id string")
    campaigns = spark.createDataFrame([("CMP1", "M1"), ("CMP2", "M9")], "campaign_id string, merchant_id string")
    d = dt.date(2026, 1, 1)
    transactions = spark.createDataFrame(
        [("T1", "C1", "M1", "CMP1", d, Decimal(5)),
         ("T1", "C1", "M1", None, d, Decimal(5)),
         ("T2", "C7", "M8", "CMP9", d, None),
         ("T3", None, "M8", None, None, Decimal(1))],
        "transaction_id string, customer_id string, merchant_id string, campaign_id string, "
        "transaction_date date, transaction_amount decimal(18,2)")
    interactions = spark.createDataFrame([("I1", "C1", "CMP1"), ("I2", "C9", None)],
                                         "interaction_id string, customer_id string, campaign_id string")
    tables = {"customers": customers, "merchants": merchants, "campaigns": campaigns,
              "transactions": transactions, "campaign_interactions": interactions}
    got = {(r["table_name"], r["constraint_type"], r["column"]): r["violations"]
           for r in constraint_violations(tables).collect()}
    assert got == {
        ("customers", "primary_key", "customer_id"): 2,
        ("campaigns", "foreign_key", "merchant_id"): 1,
        ("transactions", "primary_key", "transaction_id"): 1,
        ("transactions", "not_null", "customer_id"): 1,
        ("transactions", "not_null", "transaction_date"): 1,
        ("transactions", "not_null", "transaction_amount"): 1,
        ("transactions", "foreign_key", "merchant_id"): 2,
        ("transactions", "foreign_key", "customer_id"): 1,
        ("transactions", "foreign_key", "campaign_id"): 1,
        ("campaign_interactions", "not_null", "campaign_id"): 1,
        ("campaign_interactions", "foreign_key", "customer_id"): 1,
    }


def test_a_clean_layer_has_no_violations(spark):
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    merchants = spark.createDataFrame([("M1",)], "merchant_id string")
    campaigns = spark.createDataFrame([("CMP1", None)], "campaign_id string, merchant_id string")
    transactions = spark.createDataFrame([("T1", "C1", "M1", None, dt.date(2026, 1, 1), Decimal(0))],
                                         "transaction_id string, customer_id string, merchant_id string, "
                                         "campaign_id string, transaction_date date, transaction_amount decimal(18,2)")
    interactions = spark.createDataFrame([("I1", "C1", "CMP1")],
                                         "interaction_id string, customer_id string, campaign_id string")
    tables = {"customers": customers, "merchants": merchants, "campaigns": campaigns,
              "transactions": transactions, "campaign_interactions": interactions}
    assert constraint_violations(tables).count() == 0
