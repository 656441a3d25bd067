"""Jobs that write: the clean layer, the typed load, the marts, the metrics document and the full run.

Every write replaces the previous version, so a rerun or a restart after a
failure rebuilds the same outputs from the raw tables.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import month_key
from ledgerlens.functions.vocab import WINDOW_END, WINDOW_START
from ledgerlens.operators import anomalies, attribution, campaigns, marts, metrics, profiling, quality, recommend
from ledgerlens.plans.layer import CleanLayer
from ledgerlens.sources.raw import read_raw
from ledgerlens.sources.storage import export_csv_with_figures, materialise, write_table

log = logging.getLogger(__name__)

CLEAN_NAMES = {
    "customers": "clean_customers",
    "merchants": "clean_merchants",
    "campaigns": "campaigns",
    "transactions": "clean_transactions",
    "campaign_interactions": "clean_interactions",
}


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def write_clean_layer(layer: CleanLayer, out_dir: str) -> dict[str, str]:
    """Write the five clean tables and the cleaning counters; returns table name -> path."""
    paths = {}
    for key, name in CLEAN_NAMES.items():
        paths[name] = _path(out_dir, name)
        write_table(layer.tables()[key], paths[name])
    paths["clean_stats"] = _path(out_dir, "clean_stats")
    write_table(layer.stats, paths["clean_stats"])
    return paths


def read_clean_layer(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {key: spark.read.parquet(_path(out_dir, name)) for key, name in CLEAN_NAMES.items()}


def load_clean_tables(layer: CleanLayer, out_dir: str) -> DataFrame:
    """Check the clean layer, then load all five typed tables, or none when anything is violated or fails.

    The tables go to a new folder each time. Only when all are written does the manifest get a line that names it,
    and lines are never changed, so a crash at any point leaves ``read_loaded_tables`` with the last whole load.
    Older loads stay until their folders are removed by hand. Transactions are partitioned by month. Returns one
    status row per table.
    """
    spark = layer.spark
    tables = dict(layer.tables())
    tables["campaigns"] = layer.campaigns_typed
    violations = quality.constraint_violations(tables).groupBy("table_name").agg(
        F.sum("violations").cast("bigint").alias("violations")).collect()
    per_table = {r["table_name"]: r["violations"] for r in violations}
    total = sum(per_table.values())
    status = "loaded" if total == 0 else "rejected"
    counts = {name: df.count() for name, df in tables.items()}
    if total == 0:
        load = f"load-{uuid.uuid4().hex}"
        for name, df in tables.items():
            path = _path(_path(out_dir, load), name)
            if name == "transactions":
                write_table(df.withColumn("month", month_key("transaction_date")), path, ["month"])
            else:
                write_table(df, path)
        line = spark.createDataFrame([(load,)], "load string").withColumn("loaded_at", F.current_timestamp())
        line.write.mode("append").parquet(_path(out_dir, "manifest"))
    rows = [(name, counts[name], int(per_table.get(name, 0)), status) for name in tables]
    return spark.createDataFrame(rows, "table_name string, input_rows bigint, violations bigint, status string")


def read_loaded_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The five typed tables of the last load that finished."""
    load = spark.read.parquet(_path(out_dir, "manifest")).agg(F.max_by("load", "loaded_at")).first()[0]
    return {name: spark.read.parquet(_path(_path(out_dir, load), name)) for name in CLEAN_NAMES}


KPI_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("total_revenue", T.DecimalType(18, 2)),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("active_customers", T.LongType()),
    T.StructField("avg_transaction_value", T.DecimalType(18, 2)),
    T.StructField("campaign_redemption_rate", T.DoubleType()),
    T.StructField("as_of", T.StringType()),
    T.StructField("latest_month_revenue_growth_pct", T.DoubleType()),
    T.StructField("top_category", T.StringType()),
    T.StructField("top_category_revenue", T.DecimalType(18, 2)),
    T.StructField("top_campaign", T.StructType([
        T.StructField("campaign_id", T.StringType()), T.StructField("campaign_name", T.StringType()),
        T.StructField("revenue", T.DecimalType(18, 2)), T.StructField("redemption_rate", T.DoubleType())])),
    T.StructField("weakest_campaign", T.StructType([
        T.StructField("campaign_id", T.StringType()), T.StructField("campaign_name", T.StringType()),
        T.StructField("redemption_rate", T.DoubleType())])),
    T.StructField("top_segment", T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("revenue", T.DecimalType(18, 2))])),
    T.StructField("repeat_customer_rate_pct", T.DoubleType()),
    T.StructField("anomalies_flagged", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("note", T.StringType()),
])


def build_kpi_document(layer: CleanLayer) -> DataFrame:
    summary = campaigns.campaign_summary(layer.campaigns, layer.interactions, layer.transactions)
    found = anomalies.detect_anomalies(layer.transactions, layer.interactions)
    return metrics.kpi_document(layer.spark, layer.transactions, layer.merchants, layer.interactions, summary,
                                layer.rfm, found)


def write_kpi_document(doc: DataFrame, path: str) -> None:
    """Write the document as one JSON object, keeping NULL fields."""
    write_table(doc.coalesce(1), path, fmt="json")


def read_kpi_document(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KPI_DOCUMENT_SCHEMA).json(path)


def _fact(transactions: DataFrame, customers: DataFrame, merchants: DataFrame, rfm: DataFrame) -> DataFrame:
    return marts.fact_transactions(transactions, customers, merchants, rfm)


def _rfm_summary(transactions: DataFrame, customers: DataFrame, merchants: DataFrame, rfm: DataFrame) -> DataFrame:
    return marts.rfm_summary(_fact(transactions, customers, merchants, rfm), rfm)


# Published table -> its inputs in the clean layer, and what makes it from them.
MARTS = {
    "mart_fact_transactions": (("transactions", "customers", "merchants", "rfm"), _fact),
    "mart_dim_customers": (("customers", "rfm"), marts.dim_customers),
    "mart_dim_campaigns": (("campaigns",), marts.dim_campaigns),
    "mart_kpi_summary": (("transactions", "interactions"), marts.kpi_summary),
    "mart_rfm_summary": (("transactions", "customers", "merchants", "rfm"), _rfm_summary),
    "mart_monthly_revenue": (("transactions",), marts.monthly_revenue_mart),
    "mart_category_revenue": (("transactions", "merchants"), marts.category_revenue_mart),
    "campaign_summary": (("campaigns", "interactions", "transactions"), campaigns.campaign_summary),
    "merchant_performance": (("transactions", "merchants"), campaigns.merchant_performance),
    "anomalies": (("transactions", "interactions"), anomalies.detect_anomalies),
    "recommendations": (("customers", "transactions", "merchants", "interactions", "campaigns"),
                        recommend.recommendations),
}


def mart_tables(layer: CleanLayer) -> dict[str, DataFrame]:
    """The eleven published tables; one whose input is missing, or that would sum up no segments, is left out."""
    out = {}
    for name, (inputs, build) in MARTS.items():
        if name == "mart_rfm_summary" and layer.has("rfm") and layer.rfm.isEmpty():
            continue
        if all(layer.has(table) for table in inputs):
            dated = {"as_of": layer.end} if name == "recommendations" else {}
            out[name] = build(*[getattr(layer, table) for table in inputs], **dated)
    return out


def publish_marts(layer: CleanLayer, out_dir: str) -> DataFrame:
    """Write the marts from one shared, materialised clean layer; one row per table written."""
    rows = []
    for name, df in mart_tables(layer).items():
        path = _path(out_dir, name)
        write_table(df, path)
        rows.append((name, layer.spark.read.parquet(path).count()))
    return layer.spark.createDataFrame(rows, "mart_name string, row_count bigint")


def export_marts(layer: CleanLayer, out_dir: str) -> DataFrame:
    """Export the published tables as CSV; control totals of every column as read back.

    Each table is checked against what was written. Free-text reasons are exported but have no totals.
    """
    totals = []
    for name, df in mart_tables(layer).items():
        table = materialise(df, name)  # some of them rank or sample, so both sides must read the same rows
        _, (columns,) = export_csv_with_figures(table, _path(out_dir, name), profiling.control_totals(table, ("reason",)))
        totals += [(name, *column) for column in columns]
    return layer.spark.createDataFrame(totals, "table_name string, column string, row_count bigint, nulls bigint, "
                                               "characters bigint, total double")


RUN_STEPS = ["audit_raw_data", "clean_transactions", "load_clean_tables", "rfm_segments", "campaign_summary",
             "detect_anomalies", "recommendations", "kpi_document", "insight_summary", "publish_marts"]


def run_all(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet", start: _dt.date = WINDOW_START,
            end: _dt.date = WINDOW_END, load_gates: bool = True) -> DataFrame:
    """Run the ten steps in order from the raw tables, all for one business window; stop at the first failure.

    A rejected load counts as a failure, unless ``load_gates`` is off: no later step reads the loaded tables. Each
    step writes its own outputs and replaces earlier ones, so a restart rebuilds everything.
    """
    raw = read_raw(spark, raw_dir, fmt)
    layer = CleanLayer(raw, start, end)
    state: dict[str, object] = {}

    def audit():
        report = quality.audit_raw_data(raw.by_name(), start, end)
        write_table(report, _path(out_dir, "dq_report"))
        write_table(quality.reconcile_defects(spark.read.parquet(_path(out_dir, "dq_report")), raw.defect_log),
                    _path(out_dir, "dq_reconciliation"))

    def clean():
        write_clean_layer(layer.persist_tagged(), _path(out_dir, "clean"))
        state["clean"] = read_clean_layer(spark, _path(out_dir, "clean"))

    def load():
        status = load_clean_tables(layer, _path(out_dir, "warehouse"))
        write_table(status, _path(out_dir, "load_status"))
        if load_gates and status.where(F.col("status") != "loaded").limit(1).count():
            raise RuntimeError("load rejected: the clean layer violates its constraints")

    def rfm():
        write_table(layer.rfm, _path(out_dir, "rfm_segments"))

    def summary():
        t, m = layer.transactions, layer.merchants
        s = campaigns.campaign_summary(layer.campaigns, layer.interactions, t)
        write_table(s, _path(out_dir, "campaign_summary"))
        s = spark.read.parquet(_path(out_dir, "campaign_summary"))
        write_table(campaigns.campaign_by_category(s), _path(out_dir, "campaign_by_category"))
        write_table(campaigns.campaign_by_channel(s), _path(out_dir, "campaign_by_channel"))
        write_table(campaigns.campaign_by_month(t), _path(out_dir, "campaign_by_month"))
        write_table(campaigns.campaign_by_segment(t, layer.rfm), _path(out_dir, "campaign_by_segment"))
        write_table(campaigns.merchant_performance(t, m), _path(out_dir, "merchant_performance"))

    def detect():
        write_table(anomalies.detect_anomalies(layer.transactions, layer.interactions), _path(out_dir, "anomalies"))

    def recommend_step():
        write_table(recommend.recommendations(layer.customers, layer.transactions, layer.merchants,
                                              layer.interactions, layer.campaigns, end), _path(out_dir, "recommendations"))

    def kpis():
        write_kpi_document(build_kpi_document(layer), _path(out_dir, "kpi_document"))

    def insight():
        doc = read_kpi_document(spark, _path(out_dir, "kpi_document"))
        write_table(metrics.insight_summary(doc), _path(out_dir, "insight_summary"), fmt="json")

    def publish():
        write_table(publish_marts(layer, _path(out_dir, "marts")), _path(out_dir, "published"))

    steps = [audit, clean, load, rfm, summary, detect, recommend_step, kpis, insight, publish]
    statuses = []
    failed = False
    for i, (name, step) in enumerate(zip(RUN_STEPS, steps), start=1):
        if failed:
            statuses.append((i, name, "skipped"))
            continue
        try:
            step()
            if name == "clean_transactions":
                layer.adopt(state["clean"])
            statuses.append((i, name, "done"))
        except Exception:
            log.exception("step %s failed", name)
            failed = True
            statuses.append((i, name, "failed"))
    return spark.createDataFrame(statuses, "step int, name string, status string")


def window_report(spark: SparkSession, raw_dir: str, out_dir: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Run the whole chain for one business window and count what its jobs found: measure, value."""
    run_all(spark, raw_dir, out_dir, start=start, end=end, load_gates=False)
    read = lambda name: spark.read.parquet(_path(out_dir, name))
    sales = read("clean/clean_transactions")
    given = attribution.attribute_campaigns(sales, read("clean/clean_merchants"), read("clean/campaigns"), start, end)
    is_basis = lambda basis: F.count_if(F.col("basis") == basis)
    counted = [
        read("dq_report").agg(F.coalesce(F.sum(F.when(F.col("issue") == "invalid_date", F.col("count"))), F.lit(0))
                              .alias("invalid_dates")),
        sales.agg(F.count(F.lit(1)).alias("clean_transactions")),
        read("rfm_segments").agg(F.count_if(F.col("rfm_segment") == "At Risk").alias("at_risk_customers")),
        read("anomalies").agg(F.count(F.lit(1)).alias("anomalies")),
        given.agg(F.count_if("attributed").alias("attributed_transactions")),
        read("recommendations").agg(is_basis("recent_activity").alias("recent_customers"),
                                    is_basis("overall_history").alias("history_customers"),
                                    is_basis("cold_start").alias("cold_start_customers")),
    ]
    rows = [df.unpivot([], df.columns, "measure", "value").withColumn("value", F.col("value").cast("bigint")) for df in counted]
    return reduce(DataFrame.unionByName, rows)
