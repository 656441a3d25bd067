"""The rows at given ranks of many series at once, without sorting or moving the rows.

A sample by hash proposes rows around each wanted rank, exact counts tell between which of them the rank lies, and
the search goes on there, until so few rows are left that they can be fetched. Each turn leaves well under a hundredth. Ties go by id, so a value that many
rows share narrows like any other. The driver never holds more than ``budget`` rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows fetched for each rank at least; fewer would not narrow the search for sure.
LEAST_SAMPLE = 1000


@dataclass(frozen=True)
class Window:
    """Rows of a series after the row ``low``, up to and including ``high``; None is no bound."""

    series: str
    low: tuple | None
    high: tuple | None
    below: int
    size: int


def _order(row: tuple) -> tuple:
    """Order of (value, id) as in Spark: nulls first."""
    return tuple((x is not None, x) if x is not None else (False, 0) for x in row)


def _inside(pair: Column) -> Column:
    return F.coalesce(pair > F.col("low"), F.lit(True)) & F.coalesce(pair <= F.col("high"), F.lit(True))


def _edges(sample: list[tuple], at: int) -> list[tuple]:
    """Rows of a sorted sample around place ``at``: close together where the rank most likely is, and two far out."""
    spread = math.isqrt(len(sample))
    places = [at - 4 * spread, *(at + k * spread // 8 for k in range(-8, 9)), at + 4 * spread]
    return [sample[i] for i in sorted({min(len(sample) - 1, max(0, place)) for place in places})]


def rows_at_ranks(rows: DataFrame, ranks: dict[str, list[int]], sizes: dict[str, int],
                  budget: int = 100_000) -> dict[str, list[tuple]]:
    """The (value, id) at each 1-based rank of each series, ordered by value and then id.

    ``rows`` has series, value and id, where a series holds an id once; ``sizes`` tells how many rows each series has.
    """
    spark, pair = rows.sparkSession, F.struct("value", "id")
    kind = rows.select(pair.alias("p")).schema["p"].dataType.simpleString()
    open_ranks = {(s, r): Window(s, None, None, 0, sizes[s]) for s, own in ranks.items() for r in own}
    found, turn = {}, 0
    while open_ranks:
        windows = sorted(set(open_ranks.values()), key=repr)
        share = max(LEAST_SAMPLE, budget // len(windows))
        every = {w: 1 if w.size <= share else math.ceil(w.size / share) for w in windows}
        table = spark.createDataFrame([(i, w.series, w.low, w.high, every[w]) for i, w in enumerate(windows)],
                                      f"place int, series string, low {kind}, high {kind}, every long")
        sampled = F.pmod(F.xxhash64("id", F.lit(turn)), F.col("every")) == 0
        samples: dict[Window, list[tuple]] = {w: [] for w in windows}
        for place, value, own_id in (rows.join(F.broadcast(table), "series").where(_inside(pair) & sampled)
                                     .select("place", "value", "id").collect()):
            samples[windows[place]].append((value, own_id))
        guesses = []
        for (series, rank), window in list(open_ranks.items()):
            sample = sorted(samples[window], key=_order)
            if every[window] == 1:
                found[series, rank] = sample[rank - window.below - 1]
                del open_ranks[series, rank]
                continue
            guesses.append((series, rank, _edges(sample, (rank - window.below) * len(sample) // window.size)))
        if guesses:
            # Ranks side by side have the same edges, between which rows are counted once.
            between = {(open_ranks[s, r], tuple(edges)): None for s, r, edges in guesses}
            places = {cut: place for place, cut in enumerate(between)}
            table = spark.createDataFrame([(i, w.series, w.low, w.high, list(edges)) for (w, edges), i in places.items()],
                                          f"place int, series string, low {kind}, high {kind}, edges array<{kind}>")
            # Most rows lie before or after all edges, so few are compared with each.
            step = (F.when(pair <= F.get("edges", F.lit(0)), 0).when(pair > F.element_at("edges", -1), F.size("edges"))
                    .otherwise(F.size(F.filter("edges", lambda edge: edge < pair))))
            counts = {(place, at): n for place, at, n in rows.join(F.broadcast(table), "series").where(_inside(pair))
                      .groupBy("place", step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect()}
            for series, rank, edges in guesses:
                window, before = open_ranks[series, rank], 0
                place = places[window, tuple(edges)]
                for at, (low, high) in enumerate(zip([window.low, *edges], [*edges, window.high], strict=True)):
                    size = counts.get((place, at), 0)
                    if before < rank - window.below <= before + size:
                        open_ranks[series, rank] = replace(window, low=low, high=high, below=window.below + before, size=size)
                        break
                    before += size
        turn += 1
    return {series: [found[series, rank] for rank in own] for series, own in ranks.items()}
