"""Benchmark decontamination by spaced seeds.

Fixed masks pick some of the words in a short span and ignore the others, so a span still hashes
alike when ignored words were substituted. Documents and benchmark items that share such a hash are
laid over each other there, and the overlap counts if enough of its words agree. Items too short for
a mask must stand in the text word for word. In scripts without spaces every character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import BASE, PUNCTUATION, word_hashes

#: Words that count (1) and words that may differ (0); spans of ten words, six of them compared. Whichever two of
#: thirteen words in a row differ, one of the masks fits between them.
MASKS = ("1101001011", "1110010101", "1011000111", "1111110000", "1100111001")
#: An overlap is this many words long (or the whole item, if shorter), of which this share agrees.
OVERLAP_WORDS, AGREEMENT = 13, 0.8
#: Characters of benchmark text in one broadcast index; a larger benchmark takes several passes.
INDEX_CHARS = 16_000_000
#: Seed hits laid over each other at once.
HITS_AT_ONCE = 1_000_000
#: Letters of scripts written without spaces: Thai to Burmese, Khmer, Tai, kana, Yi and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3040-\u312f\u31a0-\u31ff"
                      "\u3400-\u4dbf\u4e00-\u9fff\ua000-\ua4cf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
#: Spaces, quotes, dashes and stops outside ASCII, which end words too.
MARKS = re.compile("[\u00a0\u00a1\u00ab\u00b7\u00bb\u00bf\u060c\u061b\u061f\u06d4\u0964\u0965\u2000-\u200b\u2010-\u205e"
                   "\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
#: A seed's top 20 bits tell at once that most seeds are in no item.
_TOP = np.uint64(44)


class Overlap(NamedTuple):
    """An item's best agreement with a text: first word in each, and how many words of the overlap agree."""

    item_id: int
    text_word: int
    item_word: int
    agreeing: int


def _words(text: str | None) -> np.ndarray:
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", MARKS.sub(" ", text))
    return word_hashes(text.encode(), PUNCTUATION)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash per span of the mask's length, of the words that the mask keeps."""
    total = np.zeros(max(0, len(words) - len(mask) + 1), np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1":
            total = total * np.uint64(BASE) + words[k:k + len(total)]
    return total


def _item_masks(size: int) -> list[str]:
    """Masks for items of just ``size`` words: all words if fewer than ten, else thirds, as two words may differ."""
    if size < len(MASKS[0]):
        return ["1" * size]
    edges = [0, size // 3, 2 * size // 3, size]
    return ["0" * a + "1" * (b - a) + "0" * (size - b) for a, b in zip(edges, edges[1:])]


class SeedIndex:
    """Seed hashes of benchmark items, sorted, with the place each stands at."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids = [item for item, _ in items]
        self.words = [_words(text) for _, text in items]
        short = {len(words) for words in self.words if 0 < len(words) < OVERLAP_WORDS}
        self.masks = [*MASKS, *(mask for n in sorted(short) for mask in _item_masks(n))]
        self.seeds = []
        for mask in self.masks:
            hashes = [_seeds(words if mask in MASKS or len(words) == len(mask) else words[:0], mask) for words in self.words]
            sizes = [len(x) for x in hashes]
            every = np.concatenate([*hashes, np.zeros(0, np.uint64)])
            item = np.repeat(np.arange(len(items)), sizes)
            place = np.concatenate([*(np.arange(n) for n in sizes), np.zeros(0, int)]).astype(int)
            order = np.argsort(every, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[every >> _TOP] = True
            self.seeds.append((maybe, every[order], item[order], place[order]))

    def _shifts(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Items and the shifts of text against item at which a seed agrees."""
        found: set[tuple[int, int]] = set()
        for mask, (maybe, hashes, item, place) in zip(self.masks, self.seeds, strict=True):
            seeds = _seeds(words, mask)
            at = np.flatnonzero(maybe[seeds >> _TOP])
            first, last = np.searchsorted(hashes, seeds[at]), np.searchsorted(hashes, seeds[at], "right")
            counts = last - first
            while len(at):
                n = max(1, np.searchsorted(np.cumsum(counts), HITS_AT_ONCE))
                ends = np.cumsum(counts[:n])
                entry = np.repeat(first[:n] - ends + counts[:n], counts[:n]) + np.arange(ends[-1])
                pairs = np.stack([item[entry], np.repeat(at[:n], counts[:n]) - place[entry]], 1)
                if "0" not in mask:  # the item's first copy is as good as any
                    pairs = pairs[np.unique(pairs[:, 0], return_index=True)[1]]
                at, first, counts = at[n:], first[n:], counts[n:]
                found.update(map(tuple, pairs.tolist()))
        return found

    def overlaps(self, text: str | None) -> list[Overlap]:
        """The best overlap with each item found in the text, the first of equals."""
        words, best = _words(text), {}
        for item, shift in sorted(self._shifts(words)):
            own = self.words[item]
            start, stop = max(0, -shift), min(len(own), len(words) - shift)
            size = min(OVERLAP_WORDS, len(own))
            if stop - start < size:
                continue
            agree = np.concatenate([[0], np.cumsum(own[start:stop] == words[start + shift:stop + shift])])
            runs = agree[size:] - agree[:-size]
            k = int(runs.argmax())
            if runs[k] >= AGREEMENT * size and (item not in best or runs[k] > best[item].agreeing):
                best[item] = Overlap(self.ids[item], start + k + shift, start + k, int(runs[k]))
        return [best[item] for item in sorted(best)]


def _indexes(spark: SparkSession, benchmark: DataFrame, item_id: str, text: str) -> Iterator[Broadcast]:
    """Broadcast indexes that hold all items between them, each of about INDEX_CHARS at most."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // INDEX_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(SeedIndex(sorted((r["id"], r["text"]) for r in rows
                                                            if r["id"] is not None and r["text"])))


def _overlaps(text: Column, shared: Broadcast) -> Column:

    @F.pandas_udf("array<struct<item_id:long,text_word:int,item_word:int,agreeing:int>>")
    def overlaps(texts: pd.Series) -> pd.Series:
        return pd.Series([[x._asdict() for x in shared.value.overlaps(text)] for text in texts], dtype=object)

    return overlaps(text.cast("string"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """One row for each document row and benchmark item that overlap, with the overlap's place and agreement.

    The documents' other columns are kept. Items of fewer words than a mask (ten) overlap only where all
    their words stand in a row, be it a single common word. Texts without words overlap with nothing; a document or an
    item that occurs twice is reported each time.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text, *Overlap._fields)]
    found = [documents.select(*others, F.explode(_overlaps(F.col(text), shared)).alias("_leak"))
             for shared in _indexes(documents.sparkSession, benchmark, item_id, "text")]
    return reduce(DataFrame.unionAll, found).select(*others, "_leak.*")


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that overlap with no benchmark item, as they were."""
    for shared in _indexes(documents.sparkSession, benchmark, "item_id", "text"):
        documents = documents.where(F.size(_overlaps(F.col(text), shared)) == 0)
    return documents


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
