"""Byte-level BPE: texts to token ids and back, by a ranked vocabulary.

A text is split into words by a pattern. Each distinct word is encoded once by merging,
again and again, the neighbouring pieces that the vocabulary ranks lowest, the leftmost
first. Decoding concatenates the pieces' bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts were split into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 250_000
#: Rows whose results are handed back at once, so that a worker never holds those of a whole batch.
ROWS_AT_ONCE = 500
#: Bytes from which on a word's pairs are kept in a heap.
LONG_WORD = 100
_UNRANKED = 1 << 40


_words = regex.compile(WORD_PATTERN).findall
#: The same split for texts in which digits are the only numbers and \\w has no other surprises.
_plain_words = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
_not_plain = re.compile(r"[^\t\n\r -~¡-ɏ]|[²³¹¼½¾]").search


def split_words(text: str) -> list[str]:
    """Split a text by WORD_PATTERN; Latin texts take a faster engine that lacks its character classes."""
    return _words(text) if _not_plain(text) else _plain_words(text)


class BytePairEncoder(dict):
    """Encoder for one vocabulary; as a dict it maps the words met lately to their ids' bytes."""

    def __init__(self, rank_lines: bytes):
        super().__init__()
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}
        self.id_bytes = {piece: rank.to_bytes(4, "little") for piece, rank in self.ranks.items()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = b"".join(map(self.id_bytes.__getitem__, self.merge(word.encode())))
        return ids

    def merge(self, word: bytes) -> list[bytes]:
        """The pieces of one word."""
        if word in self.ranks:
            return [word]
        return self._merge_long(word) if len(word) > LONG_WORD else self._merge_short(word)

    def _merge_short(self, word: bytes) -> list[bytes]:
        """Search all pairs before each merge: fastest on the few pieces of an ordinary word."""
        rank = self.ranks.get
        pieces = [word[i:i + 1] for i in range(len(word))]
        pairs = [rank(word[i:i + 2], _UNRANKED) for i in range(len(word) - 1)]
        while pairs and (least := min(pairs)) != _UNRANKED:
            i = pairs.index(least)
            pieces[i:i + 2] = [both] = [pieces[i] + pieces[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(pieces[i - 1] + both, _UNRANKED)
            if i < len(pairs):
                pairs[i] = rank(both + pieces[i + 1], _UNRANKED)
        return pieces

    def _merge_long(self, word: bytes) -> list[bytes]:
        """Keep the pairs in a heap: n log n steps however long the word is."""
        pieces = [word[i:i + 1] for i in range(len(word))]
        after = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        ranks, end = self.ranks, len(word)
        queue = [(ranks[both], i, both) for i in range(end - 1) if (both := word[i:i + 2]) in ranks]
        heapify(queue)
        while queue:
            _, i, both = heappop(queue)
            j = after[i]
            if not pieces[i] or j >= end or pieces[i] + pieces[j] != both:
                continue  # one of the two was merged meanwhile
            pieces[i], pieces[j] = both, b""
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (right := both + pieces[j]) in ranks:
                    heappush(queue, (ranks[right], i, right))
            if (h := before[i]) >= 0 and (left := pieces[h] + both) in ranks:
                heappush(queue, (ranks[left], h, left))
        return [piece for piece in pieces if piece]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; none for a null text."""
        return b"".join(map(self.__getitem__, split_words(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        """The text's bytes back from its ids."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=4)
def _encoder(rank_lines: bytes) -> BytePairEncoder:
    """One encoder for each vocabulary and Python worker."""
    return BytePairEncoder(rank_lines)


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[at:at + ROWS_AT_ONCE]


class Tokenizer:
    """Column functions for the vocabulary in a local rank file, sent once to every executor."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as lines:
            self._lines = spark.sparkContext.broadcast(lines.read())

    def encode(self, text: Column) -> Column:
        """Token ids as binary, four bytes each; empty for null or empty texts."""
        lines = self._lines

        @F.pandas_udf("binary")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(lines.value)
            for texts in _parts(batches):
                yield pd.Series([encoder.encode(x) for x in texts], dtype=object)

        return encoded(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The encoded text's bytes."""
        lines = self._lines

        @F.pandas_udf("binary")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = _encoder(lines.value)
            for tokens in _parts(batches):
                yield pd.Series([encoder.decode(x) for x in tokens], dtype=object)

        return decoded(ids)


def count(ids: Column) -> Column:
    """How many tokens a binary of ids holds."""
    return (F.octet_length(ids) / 4).cast("long")


def default_vocabulary() -> str:
    """The 50,256-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids and of the text read back."""
    tokenizer = Tokenizer(spark, default_vocabulary())
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids = tokenizer.encode(F.col("text"))
    return (documents.select("doc_id", ids.alias("ids"), tokenizer.decode(ids).alias("decoded"))
            .select("doc_id", count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
