"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the whole text. Their strongest answers within overlapping chunks are
pooled, and the chunks' mean and maximum combine into one probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes a filter sees, and the step from one place to the next.
WIDTH, STEP = 8, 2
#: Numbers per byte, and filters.
CODE, FILTERS = 8, 24
#: Places in half a chunk: chunks are 512 bytes long and begin every 256 bytes.
HALF = 128
#: Halves whose filter answers are in memory at once.
HALVES_AT_ONCE = 256
#: At most so many labelled documents are used to fit the model, each with its whole text.
TRAINING_DOCUMENTS = 2500
#: From this probability on a text counts as good.
GOOD = 0.3


class QualityNetwork:
    """Byte codes, filters, and the weights of the pooled answers."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "codes": draw(256, CODE, scale=0.5), "filters": draw(WIDTH * CODE, FILTERS, scale=0.2),
            "shift": np.zeros(FILTERS, np.float32), "out": draw(2 * FILTERS, scale=0.1), "bias": np.zeros(1, np.float32),
        }

    def _pool(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each half chunk's strongest answer per filter, and the byte it begins at."""
        w = self.weights
        places = max(1, -(-len(text) // STEP))
        raw = np.zeros((-(-places // HALF) * HALF) * STEP + WIDTH, np.uint8)
        raw[:len(text)] = np.frombuffer(text, np.uint8)
        best, where = [], []
        for at in range(0, places, HALF * HALVES_AT_ONCE):
            some = min(places - at, HALF * HALVES_AT_ONCE)
            n = -(-some // HALF) * HALF
            codes = w["codes"][raw[at * STEP:(at + n) * STEP + WIDTH]]
            seen = np.lib.stride_tricks.sliding_window_view(codes.ravel(), WIDTH * CODE)[:n * STEP * CODE:STEP * CODE]
            answers = (seen @ w["filters"] + w["shift"])
            answers[some:] = -np.inf
            answers = answers.reshape(-1, HALF, FILTERS)
            top = answers.argmax(1)
            best.append(np.maximum(np.take_along_axis(answers, top[:, None], 1)[:, 0], 0))
            where.append((top + np.arange(len(top))[:, None] * HALF + at) * STEP)
        return np.concatenate(best), np.concatenate(where)

    def _forward(self, text: bytes) -> tuple:
        halves, where = self._pool(text)
        if len(halves) > 1:  # a chunk is two neighbouring halves
            later = halves[1:] > halves[:-1]
            chunks, where = np.where(later, halves[1:], halves[:-1]), np.where(later, where[1:], where[:-1])
        else:
            chunks = halves
        pooled = np.concatenate([chunks.mean(0), chunks.max(0)])
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.weights["out"] + self.weights["bias"][0], -30, 30)))
        return float(score), pooled, chunks, where

    def score(self, text: str | None) -> float:
        """Probability that the whole text is good; a null text counts as empty."""
        return self._forward((text or "").encode())[0]

    def _gradients(self, text: bytes, label: int, into: dict[str, np.ndarray]) -> None:
        w = self.weights
        score, pooled, chunks, where = self._forward(text)
        error = np.float32(score - label)
        into["out"] += error * pooled
        into["bias"] += error
        flow = np.broadcast_to(error * w["out"][:FILTERS] / len(chunks), chunks.shape).copy()
        flow[chunks.argmax(0), np.arange(FILTERS)] += error * w["out"][FILTERS:]
        flow[chunks <= 0] = 0
        into["shift"] += flow.sum(0)
        raw = np.frombuffer(text + bytes(WIDTH + STEP), np.uint8)
        for at in range(0, len(chunks), HALVES_AT_ONCE):
            some = flow[at:at + HALVES_AT_ONCE]
            places = where[at:at + HALVES_AT_ONCE, :, None] + np.arange(WIDTH)  # chunk, filter, byte
            seen = raw[np.minimum(places, len(raw) - 1)]
            codes = w["codes"][seen].reshape(*some.shape, -1)
            into["filters"] += np.einsum("cf,cfk->kf", some, codes)
            back = (some[..., None] * w["filters"].T).reshape(-1, CODE)
            np.add.at(into["codes"], seen.ravel(), back)

    def fit(self, texts: list[bytes], labels: list[int], epochs: int = 10, batch: int = 16, rate: float = 0.01) -> None:
        """Minimise the log loss by Adam over shuffled batches; the same rows give the same weights."""
        random = np.random.default_rng(1)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                into = {k: np.zeros_like(v) for k, v in self.weights.items()}
                for i in order[at:at + batch]:
                    self._gradients(texts[i], labels[i], into)
                step += 1
                now = rate * (1 - epoch / epochs)
                for k, (first, second) in moments.items():
                    g = into[k] / batch
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    self.weights[k] -= now * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the model: a fifth of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityNetwork:
    """Fit a network on the whole texts of a bounded number of labelled documents that aren't held out.

    ``labels`` has doc_id and quality (1 good, 0 bad; other rows are passed over). The sample is the labels of
    smallest id hash. Without labelled documents the network keeps its first weights and tells nothing.
    """
    learnt = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = sorted((r["doc_id"], r["text"], r["quality"]) for r in
                  texts.join(F.broadcast(learnt), "doc_id").limit(2 * TRAINING_DOCUMENTS).collect())
    network = QualityNetwork()
    network.fit([text.encode() for _, text, _ in rows], [quality for _, _, quality in rows])
    return network


def quality_score(spark: SparkSession, network: QualityNetwork, text: Column) -> Column:
    """The network's probability for every whole text; null texts count as empty."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(x) for x in texts], dtype="float64")

    return scores(text.cast("string"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, as the labels mark it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    network = fit_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             quality_score(spark, network, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
