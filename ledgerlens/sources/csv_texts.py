"""Raw tables from CSV files that were delivered as texts, one whole file in each row of a table."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.raw import ROW_ID
from ledgerlens.sources.schemas import RAW_SCHEMAS

# Cell texts that stand for a missing value, quoted or not.
MISSING = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")
# Records handed back to Spark at a time.
CHUNK = 5000


def _typed(name: str, kind: T.DataType) -> Column:
    if isinstance(kind, T.IntegerType):  # exporters write whole numbers of a column with gaps as 1.0
        return F.col(name).try_cast("double").try_cast("int")
    return F.col(name).try_cast(kind)


def parse_table(files: DataFrame, name: str, missing: tuple[str, ...] = MISSING) -> DataFrame:
    """One raw table, typed and with its row identity, from ``files`` (file_id, content).

    Each file's own header says which column is which. Cells may hold commas, doubled quotes and line breaks in
    quotes. Columns that a file lacks, short records' last cells and texts that aren't of a column's type are null.
    """
    schema = RAW_SCHEMAS[name]
    columns = [field.name for field in schema]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                lines = csv.reader(io.StringIO(content or "", newline=""))
                header = {column: i for i, column in enumerate(next(lines, []))}
                places = [header.get(column, 1 << 30) for column in columns]
                rows = ([line[i] if i < len(line) and line[i] not in missing else None for i in places] for line in lines if line)
                start = 0
                for chunk in batched(rows, CHUNK):
                    out = pd.DataFrame(list(chunk), columns=columns, dtype=object)
                    yield out.assign(_file=str(file_id), _pos=range(start, start + len(out)))
                    start += len(out)

    cells = files.select("file_id", "content").mapInPandas(
        records, ", ".join(f"{column} string" for column in columns) + ", _file string, _pos long")
    return cells.select(*[_typed(field.name, field.dataType).alias(field.name) for field in schema],
                        F.struct(F.col("_file").alias("file"), F.col("_pos").alias("pos")).alias(ROW_ID))
