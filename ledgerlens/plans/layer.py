"""The clean layer: the five clean tables and the customer segments, built once.

``CleanLayer`` holds lazy DataFrames. Every analytics job takes its inputs
from one layer, so a job that needs several clean tables shares their plans,
and ``persist_tables`` can materialise them once for a run of many jobs.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import strict_date
from ledgerlens.functions.vocab import WINDOW_END, WINDOW_START
from ledgerlens.operators import cleaning
from ledgerlens.sources.raw import RawTables, drop_row_id, read_raw
from ledgerlens.sources.schemas import CAMPAIGN_COLUMNS


class CleanLayer:
    """Clean tables derived from one raw extract."""

    def __init__(self, raw: RawTables, start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END):
        self.raw = raw
        self.start = start
        self.end = end
        self._overrides: dict[str, DataFrame] = {}
        self._judged_written = False

    @classmethod
    def from_path(cls, spark: SparkSession, base_dir: str, fmt: str = "parquet") -> "CleanLayer":
        return cls(read_raw(spark, base_dir, fmt))

    @property
    def spark(self) -> SparkSession:
        return SparkSession.active()

    def has(self, table: str) -> bool:
        """Whether all that ``table`` is made of was delivered."""
        try:
            return getattr(self, table) is not None
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    @cached_property
    def merchants(self) -> DataFrame:
        return cleaning.clean_merchants(self.raw.merchants)

    @cached_property
    def campaigns(self) -> DataFrame:
        """Campaigns pass through unchanged."""
        return self.raw.campaigns.select(CAMPAIGN_COLUMNS)

    @cached_property
    def campaigns_typed(self) -> DataFrame:
        """Campaigns with their window bounds as DATEs (invalid ones NULL), for loading."""
        return self.campaigns.withColumns(
            {"start_date": strict_date("start_date"), "end_date": strict_date("end_date")}
        )

    @cached_property
    def tagged_transactions(self) -> DataFrame:
        return cleaning.tag_transactions(self.raw.transactions, self.raw.merchants, self.raw.campaigns,
                                         self.start, self.end)

    @cached_property
    def judged_transactions(self) -> DataFrame:
        """The tagged first copies without what only the quarantine needs, such as the place in the delivered files."""
        return self.tagged_transactions.select(*cleaning.JUDGED_COLUMNS)

    @cached_property
    def transactions(self) -> DataFrame:
        accepted = self.judged_transactions.where(F.col(cleaning.REASON).isNull())
        return cleaning.finish_transactions(accepted, self.raw.customers, written=self._judged_written)

    @cached_property
    def interactions(self) -> DataFrame:
        return cleaning.clean_interactions(self.raw.interactions, self.raw.customers, self.raw.campaigns)

    @cached_property
    def interactions_cascade(self) -> DataFrame:
        return cleaning.clean_interactions(self.raw.interactions, self.raw.customers, self.raw.campaigns,
                                           cascade=True)

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantine_transactions(self.raw.transactions, self.tagged_transactions)

    @cached_property
    def stats(self) -> DataFrame:
        return cleaning.clean_stats(self.raw.customers, self.raw.merchants,
                                    drop_row_id(self.raw.transactions), self.judged_transactions)

    @cached_property
    def rfm(self) -> DataFrame:
        from ledgerlens.operators.rfm import rfm_segments

        return rfm_segments(self.transactions, as_of=self.end)

    def tables(self) -> dict[str, DataFrame]:
        """The five clean tables under their clean-layer names."""
        return {
            "customers": self.customers,
            "merchants": self.merchants,
            "campaigns": self.campaigns,
            "transactions": self.transactions,
            "campaign_interactions": self.interactions,
        }

    def adopt(self, tables: dict[str, DataFrame]) -> "CleanLayer":
        """Use already written clean tables (clean-layer names) instead of recomputing them.

        The segments are then derived from the adopted transactions.
        """
        names = {"customers": "customers", "merchants": "merchants", "campaigns": "campaigns",
                 "transactions": "transactions", "campaign_interactions": "interactions"}
        for table, attr in names.items():
            if table in tables:
                self.__dict__[attr] = tables[table]
        self.__dict__.pop("rfm", None)
        return self

    def persist_tagged(self) -> "CleanLayer":
        """Write the tagged first copies once, before the clean transactions and the counters use them.

        Both read the written table, so the dedup shuffle runs once, and only rows without a city are joined with the
        customers.
        """
        from ledgerlens.sources.storage import materialise

        if "transactions" not in self.__dict__:
            self.__dict__["judged_transactions"] = materialise(self.judged_transactions, "tagged-transactions")
            self._judged_written = True
        return self

    def persist_tables(self) -> "CleanLayer":
        """Materialise the clean tables and segments once, cutting their lineage.

        Writes them as tables in the shared checkpoint folder, so a lost
        executor never forces the cleaning to rerun from the raw extract. Tables
        whose raw input is missing are left out.
        """
        from ledgerlens.sources.storage import materialise

        if self.has("judged_transactions") and self.has("customers"):
            self.persist_tagged()
        for name in ("customers", "merchants", "campaigns", "transactions", "interactions", "rfm"):
            if self.has(name):
                self.__dict__[name] = materialise(getattr(self, name), f"clean-{name}")
        return self
