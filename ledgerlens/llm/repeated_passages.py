"""Removal of long repeated passages by hash-compared suffix sorting.

Every stretch of ``size`` bytes has an anchor, the short gram of least hash in it, so equal stretches
have equal anchors at the same place. Anchors that occur once need no further look. Around the others
the text is cut out, equal cuts are settled by counting, and the suffixes that begin at an anchor are
sorted. Prefix hashes and binary search tell how far two of them agree, so a comparison takes
logarithmic time; the bytes themselves confirm it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mix, powers, prefix_sums, window_hashes
from ledgerlens.operators.joins import repeated
from ledgerlens.sources.storage import materialise

#: An anchor's gram is this share of a stretch.
GRAM_SHARE = 6
#: Cuts around one anchor that one task sorts; a more frequent anchor's stretches are counted one by one instead.
SORTED_TOGETHER = 20_000
_PLACE = np.uint64((1 << 28) - 1)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def cut_at_anchors(text: bytes, size: int) -> pd.DataFrame:
    """Runs of stretches with the same anchor: first and last start, the anchor's place and hash, the cut's hash."""
    if len(text) < size:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("first", "last", "place", "anchor", "cut")})
    sums = prefix_sums(np.frombuffer(text, np.uint8))
    gram = max(1, size // GRAM_SHARE)
    grams = window_hashes(sums, gram)
    # The place in the low bits makes the leftmost of equal grams the least.
    marked = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    place = (_least_of_each(marked, size - gram + 1) & _PLACE).astype(np.int64)
    ends = np.flatnonzero(np.diff(place, append=-1))
    first = np.concatenate([[0], ends[:-1] + 1])
    place = place[ends]
    cut = (sums[ends + size] - sums[first]) * powers(len(sums))[1][first]
    cut = mix(cut + mix(((ends - first) * size * 2 + place - first).astype(np.uint64)))
    return pd.DataFrame({"first": first, "last": ends, "place": place, "anchor": grams[place].view(np.int64),
                         "cut": cut.view(np.int64)})


class Suffix(NamedTuple):
    """A cut around an anchor: the bytes from the anchor on, those before it backwards, and hashes of their prefixes."""

    after: bytes
    before: bytes
    after_hashes: list[int]
    before_hashes: list[int]

    @classmethod
    def of(cls, cut: bytes, anchor: int) -> Suffix:
        """The suffix that begins ``anchor`` bytes into the cut."""
        after, before = cut[anchor:], cut[:anchor][::-1]
        return cls(after, before, *(prefix_sums(np.frombuffer(x, np.uint8)).tolist() for x in (after, before)))


def common_length(one: bytes, other: bytes, one_hashes: list[int], other_hashes: list[int]) -> int:
    """How many first bytes agree: a binary search for the longest equal prefix hash, confirmed on the bytes."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one_hashes[middle] == other_hashes[middle]:
            low = middle
        else:
            high = middle - 1
    if one[:low] == other[:low]:
        return low
    return next(i for i in range(low) if one[i] != other[i])  # two hashes collided


def _sorted(texts: list[tuple[bytes, list[int]]]) -> tuple[list[int], list[int]]:
    """Order of the texts by their bytes, and how much each shares with the one before it."""

    def shared(i: int, j: int) -> int:
        return common_length(texts[i][0], texts[j][0], texts[i][1], texts[j][1])

    def compare(i: int, j: int) -> int:
        n = shared(i, j)
        one, other = texts[i][0][n:n + 1], texts[j][0][n:n + 1]
        return (one > other) - (one < other)

    order = sorted(range(len(texts)), key=cmp_to_key(compare))
    return order, [0, *(shared(i, j) for i, j in zip(order, order[1:], strict=False))]


def repeated_starts(suffixes: list[Suffix], size: int) -> list[list[tuple[int, int]]]:
    """For each suffix, how far before its anchor stretches begin that another suffix has too, as ranges.

    Suffixes join in order of how much they share before the anchor. Whoever then stands next to each other
    in the order of what follows it shares the most there, so only neighbours are compared.
    """
    after, after_shared = _sorted([(s.after, s.after_hashes) for s in suffixes])
    before, before_shared = _sorted([(s.before, s.before_hashes) for s in suffixes])
    rank = {i: r for r, i in enumerate(after)}
    least = [np.array(after_shared)]  # least[k][r]: of 2**k entries from r on
    while len(least[-1]) > 1 << (len(least) - 1):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    found: list[list[tuple[int, int]]] = [[] for _ in suffixes]
    groups = {i: [rank[i]] for i in range(len(suffixes))}
    home = list(range(len(suffixes)))
    for at in sorted(range(1, len(before)), key=lambda r: -before_shared[r]):
        left, right = groups[home[before[at - 1]]], groups[home[before[at]]]
        large, small = (left, right) if len(left) >= len(right) else (right, left)
        target = home[after[large[0]]]
        for r in small:
            k = bisect_left(large, r)
            for other in large[max(0, k - 1):k + 1]:
                low, high = min(r, other) + 1, max(r, other) + 1
                level = (high - low).bit_length() - 1
                reach = size - int(min(least[level][low], least[level][high - (1 << level)]))
                if reach <= before_shared[at]:
                    found[after[r]].append((max(reach, 0), before_shared[at]))
                    found[after[other]].append((max(reach, 0), before_shared[at]))
            large.insert(k, r)
            home[after[r]] = target
        groups[target] = large
    return found


def _sort_cuts(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Starts of repeated stretches for cuts that come in order of their anchors."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from batch.itertuples(index=False, name=None)

    found = []
    for _, group in groupby(rows(), key=lambda row: row[0]):
        cuts = list(group)
        ranges = repeated_starts([Suffix.of(cut, place - first) for _, _, first, _, place, _, cut in cuts], size)
        for (_, document, first, last, place, copies, _), own in zip(cuts, ranges, strict=True):
            if copies == 1:
                found += [(document, max(first, place - far), min(last, place - near)) for near, far in own
                          if place - near >= first and place - far <= last]
        if len(found) > 10_000:
            yield pd.DataFrame(found, columns=["document", "first", "last"])
            found = []
    yield pd.DataFrame(found, columns=["document", "first", "last"]).astype("int64")


def _stretches(cuts: DataFrame, size: int) -> DataFrame:
    """Repeated stretches of cuts whose anchor is too frequent to sort, by counting each stretch's hashes."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for document, first, copies, cut in batch[["document", "first", "copies", "bytes"]].itertuples(index=False):
                raw = np.frombuffer(cut, np.uint8)
                one, two = (window_hashes(prefix_sums(x), size) for x in (raw, raw ^ np.uint8(255)))
                yield pd.DataFrame({"document": document, "first": first + np.arange(len(one)), "copies": copies,
                                    "one": one.view(np.int64), "two": two.view(np.int64)})

    every = cuts.mapInPandas(hashes, "document long, first long, copies long, one long, two long")
    return (repeated(every, ["one", "two"], "times").where("copies = 1")
            .select("document", "first", F.col("first").alias("last")))


def repeated_spans(documents: DataFrame, size: int = 400, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """First and last starts of all stretches of ``size`` bytes that also start elsewhere, per ``document``.

    ``documents`` has ``document``, a number for each distinct row, and ``text``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for document, text in zip(batch["document"], batch["text"], strict=True):
                cuts = cut_at_anchors((text or "").encode(), size)
                cuts.insert(0, "document", document)
                yield cuts

    every = materialise(documents.select("document", "text").mapInPandas(
        cut, "document long, first long, last long, place long, anchor long, cut long"), "anchored-cuts")
    # Counts are summed before the shuffle, so a cut or an anchor that is everywhere is a few rows to each task.
    alike = every.groupBy("anchor", "cut").agg(
        F.count("*").alias("copies"), F.min(F.struct("document", "first", "last", "place")).alias("one"))
    alike = materialise(alike, "cuts-alike")
    several = alike.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    whole = (every.join(alike.where("copies > 1").select("anchor", "cut"), ["anchor", "cut"], "left_semi")
             .select("document", "first", "last"))
    # One of each cut stands for its copies; anchors whose cuts are all alike are settled.
    places = alike.join(several, "anchor", "left_semi").select("anchor", "copies", "one.*").groupBy("document").agg(
        F.collect_list(F.struct("anchor", "first", "last", "place", "copies")).alias("cuts"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for document, text, cuts in batch.itertuples(index=False, name=None):
                raw = text.encode()
                rows += [(c["anchor"], document, c["first"], c["last"], c["place"], c["copies"],
                          raw[c["first"]:c["last"] + size]) for c in cuts]
            yield pd.DataFrame(rows, columns=["anchor", "document", "first", "last", "place", "copies", "bytes"])

    cuts = materialise(documents.join(places, "document").select("document", "text", "cuts")
                       .mapInPandas(read, "anchor long, document long, first long, last long, place long, copies long, "
                                          "bytes binary"), "cuts")
    frequent = materialise(cuts.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > sorted_together),
                           "frequent-anchors").select("anchor")
    sorted_cuts = (cuts.join(frequent, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
                   .mapInPandas(lambda batches: _sort_cuts(batches, size), "document long, first long, last long"))
    return (whole.union(sorted_cuts)
            .union(_stretches(cuts.join(frequent, "anchor", "left_semi"), size)))


def remove_repeats(documents: DataFrame, size: int = 400, text: str = "text") -> DataFrame:
    """Add ``kept``, the text's bytes outside all repeated stretches, and ``removed``, the spans taken out.

    Every byte goes that lies in a stretch of ``size`` UTF-8 bytes which also starts anywhere else, in the same
    document too; stretches may overlap and are judged on the texts as given. Stretches never cross documents.
    Null texts count as empty. Repeated rows repeat each other. All rows and other columns stay, whatever their names
    and types, but for columns named ``kept`` and ``removed``.
    """
    # Rows are told apart by numbers, which are written so that they stay the same.
    numbered = materialise(documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
                                            F.monotonically_increasing_id().alias("document")), "numbered-documents")
    content = F.col("row").getField(text)
    found = repeated_spans(numbered.select("document", content.alias("text")), size)
    spans = found.groupBy("document").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut_out(texts: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for content, own in zip(texts, all_spans, strict=True):
            raw, merged = (content or "").encode(), []
            for start, end in sorted((s["first"], s["last"] + size) for s in (own if own is not None else ())):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(raw)]
            rows.append((b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)),
                         [{"start": a, "end": b} for a, b in merged]))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    others = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("kept", "removed")]
    return (numbered.join(spans, "document", "left").withColumn("cut", cut_out(content, F.col("spans")))
            .select(*others, "cut.*"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too.

    ``text`` is the remaining text; where a cut went through a letter, a replacement character stands for its rest.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
