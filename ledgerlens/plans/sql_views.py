"""The clean layer as temporary views, for analysts who query it with Spark SQL.

Views are lazy: a query over them is planned by Catalyst like any DataFrame
job, so its projection and filters reach the scans of the raw tables.
"""

from __future__ import annotations

from ledgerlens.operators.sql_text import with_clean_layer
from ledgerlens.plans.layer import CleanLayer

VIEW_NAMES = {
    "customers": "clean_customers",
    "merchants": "clean_merchants",
    "campaigns": "campaigns",
    "transactions": "clean_transactions",
    "campaign_interactions": "clean_interactions",
}

# Campaign-attributed sales per campaign and payment channel, a typical analyst query over the views.
CAMPAIGN_SALES_SQL = """
SELECT t.campaign_id, c.campaign_name, t.payment_channel,
       count(*) AS transactions,
       CAST(sum(t.transaction_amount) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(t.discount_amount) AS DECIMAL(18,2)) AS discount
FROM clean_transactions t
JOIN campaigns c ON c.campaign_id = t.campaign_id
WHERE t.campaign_id IS NOT NULL
GROUP BY t.campaign_id, c.campaign_name, t.payment_channel
"""


# The same statement over the raw tables, for checking the views against DuckDB.
CAMPAIGN_SALES_REFERENCE_SQL = with_clean_layer(CAMPAIGN_SALES_SQL.strip())


def register_clean_views(layer: CleanLayer, prefix: str = "") -> dict[str, str]:
    """Register the five clean tables as temporary views; returns table -> view name."""
    names = {}
    for table, df in layer.tables().items():
        name = f"{prefix}{VIEW_NAMES[table]}"
        df.createOrReplaceTempView(name)
        names[table] = name
    return names
