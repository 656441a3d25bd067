"""Exact, linearly interpolated quantiles without gathering all values in one task.

Spark's exact ``percentile`` merges every distinct value in a single task.
Here the values at the wanted ranks are selected instead, all of them in the
same few passes; the driver holds a bounded sample and plain floats.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.selection import rows_at_ranks
from ledgerlens.sources.storage import materialise


def exact_quantiles(df: DataFrame, col: Column | str, probs: list[float],
                    budget: int = 100_000) -> dict[float, float | None]:
    """Quantiles at ``probs`` with linear interpolation at position 1 + p(n - 1) among the non-null values.

    Runs a few small jobs and returns plain floats, like ``approxQuantile``. NaN counts as missing. At most ``budget``
    values are fetched at a time.
    """
    value = (F.col(col) if isinstance(col, str) else col).cast("double")
    values = materialise(df.select(value.alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
                         .withColumn("id", F.monotonically_increasing_id()), "quantile-values")
    n = values.count()
    if n == 0:
        return {p: None for p in probs}
    positions = {p: 1 + p * (n - 1) for p in probs}
    ranks = sorted({r for at in positions.values() for r in (math.floor(at), min(n, math.floor(at) + 1))})
    rows = rows_at_ranks(values.withColumn("series", F.lit("all")), {"all": ranks}, {"all": n}, budget)["all"]
    stats = {rank: row[0] for rank, row in zip(ranks, rows, strict=True)}
    out = {}
    for p, at in positions.items():
        k = math.floor(at)
        out[p] = stats[k] + (stats[min(n, k + 1)] - stats[k]) * (at - k)
    return out
