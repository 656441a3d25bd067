"""Reading the raw extract.

Every raw table is read with its declared schema. Transactions, interactions
and customers also get a row identity column ``_row`` (file path and position
in the file) so that one delivered record can be told apart from an identical
re-delivery without any window over a possibly hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import RAW_SCHEMAS
from ledgerlens.sources.storage import materialise

ROW_ID = "_row"
_FILE = "_file"
_POS = "_pos"
_WITH_ROW_ID = ("bank_transactions", "campaign_interactions", "customers")


class RawTables:
    """The delivered tables, each read when it is first used, so a job needs only its own."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def merchants(self) -> DataFrame:
        return self._read("merchants")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._read("campaigns")

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("bank_transactions")

    @cached_property
    def interactions(self) -> DataFrame:
        return self._read("campaign_interactions")

    @cached_property
    def defect_log(self) -> DataFrame:
        return self._read("defect_log")

    def by_name(self) -> dict[str, DataFrame]:
        """Raw table name -> DataFrame, without the row identity column."""
        out = {
            "customers": self.customers,
            "merchants": self.merchants,
            "campaigns": self.campaigns,
            "bank_transactions": self.transactions,
            "campaign_interactions": self.interactions,
        }
        return {k: drop_row_id(v) for k, v in out.items()}


def drop_row_id(df: DataFrame) -> DataFrame:
    return df.drop(ROW_ID) if ROW_ID in df.columns else df


def as_raw(df: DataFrame, name: str) -> DataFrame:
    """A table in the columns and types of the raw table ``name``; columns that it lacks are null."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in RAW_SCHEMAS[name]])


def _present(text: Column, null_tokens: tuple[str, ...]) -> Column:
    return F.when(text.isin(*null_tokens), F.lit(None)).otherwise(text) if null_tokens else text


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """The column names in the first line of each CSV file: _file, names."""
    lines = (spark.read.text(path).select(F.col("_metadata.file_path").alias(_FILE), "_metadata.file_block_start", "value")
             .withColumn("at", F.monotonically_increasing_id()).where("file_block_start = 0"))
    first = lines.groupBy(_FILE).agg(F.min(F.struct("at", "value")).alias("first"))
    names = F.transform(F.split("first.value", ","), lambda name: F.regexp_replace(name, '^\ufeff?"?|"?\r?$', ""))
    return materialise(first.select(_FILE, names.alias("names")), "csv-headers")


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: tuple[str, ...]) -> DataFrame:
    """Header CSV files as one table and one scan; each file's own header says which column is which.

    Cells may hold line breaks in quotes. Empty cells, ``null_tokens`` and texts that aren't of a column's type
    are missing values, as are columns that a file lacks.
    """
    headers = _headers(spark, path)
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    cells = F.array(*[F.col(f"c{i}") for i in range(width)])
    rows = (spark.read.schema(", ".join(f"c{i} string" for i in range(width))).option("multiLine", True).option("escape", '"')
            .csv(path).select(F.col("_metadata.file_path").alias(_FILE), cells.alias("cells"),
                              F.monotonically_increasing_id().alias(_POS)).join(headers, _FILE)
            .where(~F.slice("cells", 1, F.size("names")).eqNullSafe(F.col("names"))))
    cell = lambda name: F.get("cells", (F.array_position("names", F.lit(name)) - 1).cast("int"))
    return rows.select(*[_present(cell(f.name), null_tokens).try_cast(f.dataType).alias(f.name) for f in schema], _FILE, _POS)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (header row, columns matched by name).
    ``null_tokens`` lists CSV cell texts to read as missing, such as ``NA``.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        file, pos = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    elif fmt == "csv":
        df = _read_csv(spark, path, schema, null_tokens)
        file, pos = F.col(_FILE), F.col(_POS)
    else:
        raise ValueError(f"unsupported raw format: {fmt}")
    if name in _WITH_ROW_ID:
        df = df.withColumn(ROW_ID, F.struct(file.alias("file"), pos.alias("pos")))
    return df.drop(_FILE, _POS)


def read_raw(spark: SparkSession, base_dir: str, fmt: str = "parquet",
             null_tokens: tuple[str, ...] = ()) -> RawTables:
    """Read the raw extract from ``base_dir``/<table>.<fmt>."""
    ext = "parquet" if fmt == "parquet" else "csv"

    def rd(name: str) -> DataFrame:
        return read_table(spark, f"{base_dir.rstrip('/')}/{name}.{ext}", name, fmt, null_tokens)

    return RawTables(rd)
