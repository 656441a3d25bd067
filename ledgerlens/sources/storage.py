"""Shared storage: the checkpoint folder and table sinks.

Lineage is cut by writing a table into the folder the cluster names in
``spark.checkpoint.dir``; outputs are written with overwrite so a rerun
replaces them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: CSV that gives every text back: quotes are doubled, backslashes and outer white space are plain characters.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
       "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``. Raises when
    neither is set: a job must not fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession) -> str:
    """The folder that all sessions share: ``spark.checkpoint.dir``, or this session's own if that is unset."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")


def materialise(df: DataFrame, label: str = "table") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared checkpoint folder and reading it back.

    Unlike an RDD checkpoint, the written table is columnar and compressed,
    so later jobs read only the columns they use and push filters into the
    scan; a lost executor never forces the upstream plan to rerun.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for one run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write a table, replacing any previous version at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        raise ValueError(f"unsupported sink format: {fmt}")


def _fingerprint(df: DataFrame, *figures: Column) -> Row:
    """The number of rows and the sum of their hashes, whatever their order, then the ``figures`` of the same pass."""
    rows = F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in df.columns])
    return df.agg(F.count(F.lit(1)), F.sum(rows.cast("decimal(38,0)")), *figures).first()


def export_csv_with_figures(df: DataFrame, path: str, *figures: Column) -> tuple[DataFrame, tuple]:
    """``export_csv``, and aggregates of the table as read back, taken in the pass that checks it."""
    write_table(df, path, fmt="csv")
    # Spark takes an empty cell as this text, and so tells it from the quoted empty text.
    back = df.sparkSession.read.schema(df.schema).options(**CSV, multiLine=True, nullValue="\x01").csv(path)
    found = tuple(_fingerprint(back, *figures))
    if tuple(_fingerprint(df)) != found[:2]:
        raise ValueError(f"the table read back from {path} differs from what was written")
    return back, found[2:]


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a table of plain columns as CSV with a header row, replacing any previous version, and return it as read back.

    Raises if any value did not come back as it was. Null is an empty cell and empty text a quoted one, so a
    table needs two columns at least: a line without any cell is no row.
    """
    return export_csv_with_figures(df, path)[0]
