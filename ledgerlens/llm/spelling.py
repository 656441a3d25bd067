"""Spelling variants: which rare words are one edit away from a common one.

Words are dealt into cells by how many letters of each class they have, so a cell holds words of one length.
One edit moves a word to the same cell or to one of a few next to it, of the same length or one letter longer.
For every two such cells, one matrix product of the words' letter counts gives all squared distances at once.
An edit changes the counts by two at most; the few pairs that are as close are checked letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialise

#: Letters of about equal share in European languages; all others are a further class.
LETTER_CLASSES = ("e", "nr", "at", "io", "hsul")
#: Letters in one tile of a cell; larger cells are dealt over several tiles.
TILE_LETTERS = 1 << 15
#: Letter counts are kept in so many columns; letters that share one can only bring words closer.
COUNTED = 32
#: Pairs whose letters are compared at once.
COMPARED = 1 << 14


def letter_runs(documents: DataFrame, least: int = 7, text: str = "text") -> DataFrame:
    """Add ``run``: one row per longest run of at least ``least`` Latin letters in a text, A-Z as a-z.

    Null texts have none. Other columns stay, but for the text itself and a column named ``run``.
    """
    runs = F.regexp_extract_all(F.col(f"`{text}`").cast("string"), F.lit(f"([A-Za-zÀ-ÿ]{{{least},}})"), 1)
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text, "run")]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (documents.select(*others, F.explode(runs).alias("run"))
            .withColumn("run", F.translate("run", upper, upper.lower())))


def _cell(word: Column) -> list[Column]:
    """How many letters of each class a word has."""
    known = [F.char_length(word) - F.char_length(F.translate(word, letters, "")) for letters in LETTER_CLASSES]
    return [*known, F.char_length(F.translate(word, "".join(LETTER_CLASSES), ""))]


def _moves() -> list[list[int]]:
    """Changes of class counts by one edit: none, a letter more, or a letter of another class; one of each two that
    undo each other."""
    size = len(LETTER_CLASSES) + 1
    one = np.eye(size, dtype=int)
    return [[0] * size, *one.tolist(), *((one[i] - one[j]).tolist() for i, j in combinations(range(size), 2))]


def _tiles(words: DataFrame) -> DataFrame:
    """The words of each cell in tiles of bounded size: cell, tile, length, words (joined)."""
    placed = words.select("word", F.array(*_cell(F.col("word"))).alias("cell"), F.char_length("word").alias("length"))
    large = (placed.groupBy("cell", "length").agg(F.count("*").alias("n"))
             .select("cell", F.ceil(F.col("n") * F.col("length") / TILE_LETTERS).alias("tiles")).where("tiles > 1"))
    tile = F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1)))
    return (placed.join(large, "cell", "left").groupBy("cell", "length", tile.alias("tile"))
            .agg(F.array_join(F.collect_list("word"), "").alias("words")))


def _letters(words: str, length: int) -> np.ndarray:
    """Joined words of equal length as one row of code points each."""
    return np.frombuffer(words.encode("utf-32-le"), np.uint32).reshape(-1, length)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each letter; letters whose code points end alike are counted together."""
    rows = np.arange(len(letters))[:, None] * COUNTED + letters % COUNTED
    counts = np.bincount(rows.ravel(), minlength=len(letters) * COUNTED).reshape(-1, COUNTED)
    return counts.astype(np.float32 if letters.shape[1] < 4096 else np.float64)  # squares must stay exact


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each word of ``one`` is a single edit from that of ``other``, which is as long or a letter longer."""
    if one.shape[1] == other.shape[1]:
        return (one != other).sum(1) == 1
    differs = one != other[:, :-1]
    passed = np.logical_or.accumulate(differs, 1)  # from the first difference on, the longer word is a letter ahead
    return ~(passed & (one != other[:, 1:])).any(1)


def close_words(one: np.ndarray, other: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of words one edit apart; if both tiles are the ``same``, each pair once."""
    left, right = _counts(one), _counts(other)
    gram = left @ right.T
    gram *= 2
    gram -= (left * left).sum(1)[:, None]
    gram -= (right * right).sum(1)
    i, j = np.nonzero(gram >= -2)  # the squared distance, negative
    if same:
        i, j = i[i < j], j[i < j]
    good = [one_edit_apart(one[i[k:k + COMPARED]], other[j[k:k + COMPARED]]) for k in range(0, len(i), COMPARED)]
    near = np.concatenate(good) if good else np.zeros(0, bool)
    return i[near], j[near]


def _text(letters: np.ndarray) -> list[str]:
    length = letters.shape[1]
    joined = np.ascontiguousarray(letters).tobytes().decode("utf-32-le")
    return [joined[k:k + length] for k in range(0, len(joined), length)]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced letter: word, near, both ways.

    ``words`` holds each ``word`` once. Null and empty words are near nothing.
    """
    tiles = materialise(_tiles(words.where("word != ''")), "word-tiles")
    moved = F.array(*(F.struct(F.array(*(F.col("cell")[k] + step for k, step in enumerate(move))).alias("cell"),
                               F.lit(not any(move)).alias("home")) for move in _moves()))
    visits = (tiles.select(F.explode(moved).alias("to"), F.col("tile").alias("own_tile"),
                           F.col("length").alias("own_length"), F.col("words").alias("own_words"))
              .select("to.*", "own_tile", "own_length", "own_words").where(F.array_min("cell") >= 0))
    pairs = visits.join(tiles, "cell").where("not home or own_tile <= tile").select(
        (F.col("home") & (F.col("own_tile") == F.col("tile"))).alias("same"), "own_length", "own_words", "length", "words")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for same, own_length, own_words, length, others in batch.itertuples(index=False, name=None):
                one, other = _letters(own_words, own_length), _letters(others, length)
                i, j = close_words(one, other, same)
                if len(i):
                    left, right = _text(one[i]), _text(other[j])
                    yield pd.DataFrame({"word": left + right, "near": right + left})

    return pairs.mapInPandas(compare, "word string, near string")


def _roots(forms: DataFrame) -> DataFrame:
    """From each word follow the forms to the last: word, root. Every round doubles how far a word has come."""
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not (roots := materialise(roots, "word-roots")).where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of a corpus by spelling: word, n, n_near, form, form_n, root.

    ``words`` has one row per occurrence of a ``word``. Words of at least ``least_letters`` letters that occur
    ``least_count`` times (``n``) take part, others and nulls are left out. ``n_near`` counts the words one edit
    away. ``form`` is the most frequent of them, the smaller one of two, if it occurs at least ``times`` as
    often, and ``form_n`` how often that is. ``root`` is where the forms of forms end, the word itself if it has none.
    """
    counts = materialise(words.where(F.char_length("word") >= least_letters).groupBy("word")
                         .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "word-counts")
    near = near_words(counts.select("word"))
    best = (near.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= F.col("n") * times
    known = materialise(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
