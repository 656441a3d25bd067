"""Exact nearest vectors by inner product, with bounds from segment statistics.

Each vector is cut into equal segments, coarsely and then finely, and each segment keeps its mean
and standard deviation. They bound from below the distance between two vectors, and so from above
their inner product. Only pairs whose bounds reach the query's current k-th best score are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import scratch_path

#: Components per segment at each resolution, coarse to fine.
SEGMENT_LENGTHS = (16, 4, 2)
#: Queries in one broadcast; more queries take several passes over the vectors.
QUERIES_AT_ONCE = 4096
#: Vectors bounded against a broadcast's queries at once.
VECTORS_AT_ONCE = 2048
FOUND = "query_id long, vec_id long, score long"


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of every vector's segments, scaled so that their distances bound the vectors' own."""
    parts = np.array_split(np.arange(vectors.shape[1]), -(-vectors.shape[1] // length))
    means = [vectors[:, p].mean(1) * len(p) ** 0.5 for p in parts]
    deviations = [vectors[:, p].std(1) * len(p) ** 0.5 for p in parts]
    return np.stack(means + deviations, 1)


class Queries(NamedTuple):
    """Queries of one length: ids, vectors, statistics per level, and a score that each one's k-th best reaches."""

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]
    least: np.ndarray


def prepare(ids: np.ndarray, vectors: np.ndarray, k: int) -> Queries:
    """Statistics of the queries; as they are vectors of the table too, their own products give first least scores."""
    least = np.full(len(ids), -np.inf)
    if len(ids) > k:
        for at in range(0, len(ids), VECTORS_AT_ONCE):
            scores = vectors[at:at + VECTORS_AT_ONCE] @ vectors.T
            scores[ids[at:at + VECTORS_AT_ONCE, None] == ids[None]] = -np.inf
            least[at:at + VECTORS_AT_ONCE] = np.partition(scores, -k, 1)[:, -k]
    return Queries(ids, vectors, [segment_statistics(vectors, n) for n in SEGMENT_LENGTHS], least)


def survivors(queries: Queries, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which vectors (columns) may still reach each query's (rows) least score, by the bounds of all levels."""
    alive = np.ones((len(queries.vectors), len(vectors)), bool)
    rows, squares = np.arange(len(vectors)), (vectors ** 2).sum(1)
    own_squares = (queries.vectors ** 2).sum(1)
    for length, own in zip(SEGMENT_LENGTHS, queries.levels, strict=True):
        other = segment_statistics(vectors[rows], length)
        # A product is half of both squared norms less the squared distance, which the statistics bound from below.
        bounds = own @ other.T
        bounds += ((own_squares - (own ** 2).sum(1)) / 2)[:, None]
        bounds += (squares[rows] - (other ** 2).sum(1)) / 2
        slack = 1 + 1e-9 * (own_squares + squares.max(initial=0))  # for rounding: the products are whole numbers
        alive[:, rows] &= bounds >= (least - slack)[:, None]
        rows = np.flatnonzero(alive.any(0))
    return alive


class Search:
    """One task's search: what it has found so far raises the scores that later vectors must reach."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k, self.least = queries, k, queries.least.copy()
        self.best = np.full((len(queries.ids), k), -np.inf)

    def block(self, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        """Each query's k best vectors of the block that reach its least score; ties go to the smaller id."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        found = []
        for query, alive in enumerate(survivors(self.queries, vectors, self.least)):
            rows = np.flatnonzero(alive & (ids != self.queries.ids[query]))
            scores = vectors[rows] @ self.queries.vectors[query]
            high = np.flatnonzero(scores >= self.least[query])
            if len(high):
                high = high[np.argsort(-scores[high], kind="stable")[:self.k]]
                found.append((np.full(len(high), self.queries.ids[query]), ids[rows[high]], scores[high]))
                self.best[query] = np.sort(np.concatenate([self.best[query], scores[high]]))[-self.k:]
                self.least[query] = max(self.least[query], self.best[query, 0])
        columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True))).astype("int64")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's k highest inner products over all other rows: query_id, rank from 1, vec_id and score.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as doubles; other columns are ignored. Rows with a null
    id, vector or component, a component that isn't finite, or no components take no part. Only vectors of a query's
    length are compared. Ties go to the smaller id; fewer than k others give fewer rows. A repeated row is a vector of
    its own; of a query's repeated rows the smallest vector asks. Products must stay below 2**53, where doubles are exact.

    Queries go out in bounded sets. Each set's results are written before the next, so the plan doesn't grow with the
    queries, and a lost executor repeats only its own tasks of the current set.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    queries = usable.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usable = usable.select("vec_id", "vector")
    passes = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    folder = scratch_path(spark, "nearest-vectors")
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toPandas()
        shared = spark.sparkContext.broadcast({
            size: prepare(own["vec_id"].to_numpy(), np.stack(own["vector"].to_list()), k)
            for size, own in rows.groupby(rows["vector"].map(len))})

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            searches = {size: Search(queries, k) for size, queries in shared.value.items()}
            for batch in batches:
                for size, rows in batch.groupby(batch["vector"].map(len)):
                    for at in range(0, len(rows) if size in searches else 0, VECTORS_AT_ONCE):
                        block = rows.iloc[at:at + VECTORS_AT_ONCE]
                        yield searches[size].block(block["vec_id"].to_numpy(), np.stack(block["vector"].to_list()))

        usable.mapInPandas(search, FOUND).write.parquet(f"{folder}/set={number}")
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(FOUND).parquet(folder).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, on components in steps of 1/256."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    # A component that isn't finite must stay so: floor() would make a number of it.
    steps = F.when(F.forall("embedding", lambda x: F.abs(x) < float("inf")), steps)
    return nearest(embeddings.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)
