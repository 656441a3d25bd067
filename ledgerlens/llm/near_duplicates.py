"""Near duplicates by one-permutation MinHash, banded buckets and star-shaped candidate edges.

One hash function deals a text's shingles into bins, and the least hash of each bin signs the
text; empty bins borrow from a full one that every text tries in the same order. Texts that agree on
a band of bins share a bucket. Within a bucket only star edges from its best-connected texts are
candidates, and full shingle sets confirm each of them. Stars are drawn again between parts that
are still apart until no bucket holds an untried pair of them, so no link between parts is lost.
Parity sketches prove most pairs of drifted copies, or of pages that only share a template, too far apart before
their sets are fetched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import BASE, mix, shingle_hashes, word_hashes
from ledgerlens.operators.joins import repeated
from ledgerlens.sources.storage import materialise

#: Two texts of similarity 0.8 miss all 64 bands of 8 bins once in 100,000 times.
BANDS, BAND_BINS = 64, 8
BINS = BANDS * BAND_BINS
#: Hubs per bucket when stars are drawn again; each further round takes so many times as many.
HUBS = 8
#: 64-bit words in a parity sketch; texts with more shingles than it has bits get a second one, as long as they need.
SKETCH_WORDS = 8


@lru_cache(maxsize=256)
def _donors(tries: int) -> np.ndarray:
    """Which bins each bin tries to borrow from, 32 at a time."""
    attempts = np.arange(BINS) + BINS * (tries + np.arange(1, 33)[:, None])
    return (mix(attempts.astype(np.uint64)) % np.uint64(BINS)).astype(np.int16)


def densified_minima(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each bin; an empty bin takes that of the first full one among its own random tries."""
    bins = (shingles >> np.uint64(55)).astype(np.int64)
    full, first = np.unique(bins, return_index=True)  # the hashes are sorted
    minima = np.zeros(BINS, np.uint64)
    minima[full] = shingles[first]
    is_full = np.zeros(BINS, bool)
    is_full[full] = True
    empty, tries = np.flatnonzero(~is_full), 0
    while len(empty):
        donors = _donors(tries)[:, empty]
        hits = is_full[donors]
        done = hits.any(0)
        minima[empty[done]] = minima[donors[hits.argmax(0), np.arange(len(empty))][done]]
        empty, tries = empty[~done], tries + 32
    return minima


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in densified_minima(shingles).reshape(BANDS, BAND_BINS).T:
        total = total * np.uint64(BASE) + column
    return mix(total).view(np.int64)


def parity_sketch(shingles: np.ndarray, bits: int = SKETCH_WORDS * 64) -> np.ndarray:
    """Every shingle flips one bit; two sets differ in at least as many shingles as their sketches in bits."""
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def long_sketch(shingles: np.ndarray) -> np.ndarray | None:
    """A sketch of a bit or more per shingle, a power of two, so that halves laid over each other give the next shorter."""
    return parity_sketch(shingles, 1 << (len(shingles) - 1).bit_length()) if len(shingles) > SKETCH_WORDS * 64 else None


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _shingles(text: str | None, size: int) -> np.ndarray:
    return shingle_hashes(word_hashes((text or "").encode()), size)


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """Each row's set size, a digest of its set (null if empty), its bucket keys and its sketches."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = _shingles(text, size)
                rows.append((len(own), _digest(own), *((band_keys(own), parity_sketch(own), long_sketch(own)) if len(own) else (None,) * 3)))
            yield pd.DataFrame({"id": batch["id"], **{
                name: pd.Series([row[k] for row in rows], dtype=kind)
                for k, (name, kind) in enumerate((("n_shingles", "int64"), ("digest", object), ("keys", object),
                                                  ("sketch", object), ("long_sketch", object)))}})

    return documents.mapInPandas(sign, "id long, n_shingles long, digest binary, keys array<long>, sketch array<long>, "
                                      "long_sketch array<long>")


def _shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """Each row's set, with its digest."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = [_shingles(text, size) for text in batch["text"]]
            yield pd.DataFrame({"digest": pd.Series([_digest(x) for x in every], dtype=object),
                                "shingles": pd.Series([x.view(np.int64) for x in every], dtype=object)})

    return documents.mapInPandas(sets, "digest binary, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    side = lambda end: sets.select(F.col("node").alias(end), F.col("shingles").alias(f"{end}_set"))
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .withColumn("shared", F.size(F.array_intersect("a_set", "b_set")))
            .where(F.col("shared") * 100 >= union * percent).select("a", "b"))


def _merge(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Unite the parts (node, part) that links join.

    Every part takes the smallest name next to it, then the name that this one took; links within a
    part go, and the rest go round again. Chains at least halve each time.
    """
    part_of = lambda end: parts.select(F.col("node").alias(end), F.col("part").alias(f"{end}_part"))
    edges = (links.join(part_of("a"), "a").join(part_of("b"), "b").where("a_part != b_part")
             .select(F.col("a_part").alias("a"), F.col("b_part").alias("b")).distinct())
    while not (edges := materialise(edges, "part-edges")).isEmpty():
        least = (edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("part"))
                 .agg(F.min("b").alias("next")).select("part", F.least("part", "next").alias("next")))
        least = materialise(least, "part-steps")
        jump = least.select(F.col("part").alias("next"), F.col("next").alias("after"))
        names = materialise(least.join(jump, "next").select("part", F.col("after").alias("name")), "part-names")
        parts = materialise(parts.join(names, "part", "left").select("node", F.coalesce("name", "part").alias("part")),
                            "parts")
        name_of = lambda end, names=names: names.select(F.col("part").alias(end), F.col("name").alias(f"{end}_name"))
        edges = (edges.join(name_of("a"), "a").join(name_of("b"), "b").where("a_name != b_name")
                 .select(F.col("a_name").alias("a"), F.col("b_name").alias("b")).distinct())
    return parts


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """The buckets of several nodes: bucket, node and ``others``, the bucket's size."""
    members = materialise(nodes.select("node", F.explode("keys").alias("bucket")).distinct(), "members")
    return repeated(members, ["bucket"], "others")


def _pair(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _may_link(percent: int) -> Column:
    """False only if the sketches of a node and a hub prove that they share less than ``percent`` of their union."""
    differing = reduce(add, (F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("hub_sketch")[k]))
                             for k in range(SKETCH_WORDS)))
    most = (F.col("n_shingles") + F.col("hub_n_shingles")) * (100 - percent)
    return (differing * (100 + percent) <= most) & F.coalesce(_long_difference() * (100 + percent) <= most, F.lit(True))


def _long_difference() -> Column:
    """In how many bits the long sketches of a node and a hub differ; null if one has none or is over twice as long."""
    one, other = F.col("long_sketch"), F.col("hub_long_sketch")
    xor = lambda x, y: x.bitwiseXOR(y)
    half = lambda x: F.zip_with(F.slice(x, 1, (F.size(x) / 2).cast("int")),
                                F.slice(x, (F.size(x) / 2).cast("int") + 1, (F.size(x) / 2).cast("int")), xor)
    bits = lambda x, y: F.aggregate(F.zip_with(x, y, xor), F.lit(0), lambda total, word: total + F.bit_count(word))
    return (F.when(one.isNull() | other.isNull(), None).when(F.size(one) == F.size(other), bits(one, other))
            .when(F.size(one) == 2 * F.size(other), bits(half(one), other))
            .when(2 * F.size(one) == F.size(other), bits(one, half(other))))


def _parts(buckets: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Connected parts of all nodes (node, part) under the links between nodes that share a bucket.

    ``buckets`` has bucket, node and ``met``, how many others the node meets over all its buckets. The
    original of many copies meets the most, so it is the natural hub.
    """
    hub = buckets.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("hub"))
    pairs = (buckets.join(hub, "bucket").where("hub.node != node").groupBy("node").agg(F.max("hub").alias("hub"))
             .select(*_pair("node", "hub.node")).distinct())
    parts = buckets.select("node").distinct().withColumn("part", F.col("node"))
    order = Window.partitionBy("bucket").orderBy(F.desc("met"), "node")
    hub_columns = {"node": "hub", **{c: f"hub_{c}" for c in ("met", "part", "n_shingles", "sketch", "long_sketch")}}
    behind = (F.col("met") < F.col("hub_met")) | ((F.col("met") == F.col("hub_met")) & (F.col("node") > F.col("hub")))
    tried, done, hubs, largest = None, 0, HUBS, None
    while True:
        pairs = materialise(pairs, "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        parts = _merge(parts, materialise(_confirmed(pairs, sets, percent), "links"))
        if largest and done >= largest:
            return parts
        apart = buckets.join(parts, "node")
        split = (apart.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                             F.count("*").alias("size")).where("low != high"))
        apart = materialise(apart.join(split.select("bucket", "size"), "bucket").join(sketches, "node"), "apart")
        if not (largest := apart.agg(F.max("size")).first()[0]):
            return parts
        # A bucket keeps its order, so each round takes the hubs after those of the last, with the nodes behind them.
        chosen = (apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hubs)
                  .where(F.col("rank") > done).select("bucket", *(F.col(c).alias(x) for c, x in hub_columns.items())))
        pairs = (apart.join(chosen, "bucket").where((F.col("part") != F.col("hub_part")) & behind & _may_link(percent))
                 .select(*_pair("node", "hub")).distinct().join(tried, ["a", "b"], "left_anti"))
        buckets, done, hubs = apart.select("bucket", "node", "met"), hubs, hubs * HUBS


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document row its set size, component and whether it stays: doc_id, n_shingles, component_id, kept.

    Words are what stands between white space, A-Z as a-z; a text's set holds its distinct runs of ``size`` words,
    or the whole text as one if it is shorter. Texts are linked when what their sets share is at least ``percent``
    of the union. A component is named by its smallest id, whose document stays. Texts without words (null,
    empty, blank) are linked with nothing. Rows that repeat an id are judged each by its own text. Rows with a null
    id always stay and have no component.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = materialise(_signatures(rows, size), "signatures")
    # Equal sets are one node from here on, named by their smallest id, however many documents have them.
    nodes = materialise(signed.where("digest is not null and id is not null").groupBy("digest")
                        .agg(F.min("id").alias("node"),
                             *(F.first(c).alias(c) for c in ("keys", "n_shingles", "sketch", "long_sketch"))), "nodes")
    buckets = materialise(_shared_buckets(nodes), "buckets")
    met = buckets.groupBy("node").agg(F.sum("others").alias("met"))
    texts = rows.join(met.select(F.col("node").alias("id")), "id", "left_semi")
    sets = materialise(_shingle_sets(texts, size).join(nodes.select("digest", "node"), "digest")
                       .dropDuplicates(["digest"]), "shingle-sets")
    parts = _parts(materialise(buckets.join(met, "node").drop("others"), "buckets"),
                   nodes.select("node", "n_shingles", "sketch", "long_sketch"), sets, percent)

    smallest = parts.groupBy("part").agg(F.min("node").alias("component_id"))
    component = materialise(nodes.select("digest", "node").join(parts.join(smallest, "part"), "node", "left")
                            .select("digest", F.coalesce("component_id", "node").alias("component_id")), "components")
    known = signed.select("id", "n_shingles", "digest")
    found = (known.where("digest is not null").join(component, "digest", "left")
             .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))
    return (found.union(known.where("digest is null").select("id", "n_shingles", F.col("id").alias("component_id")))
            .select(F.col("id").alias(doc_id), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on pairs of words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=2)
