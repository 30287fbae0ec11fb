"""Grouping words with their spelling variants by dense prefix-suffix tiling.

Two words are one edit apart when their common prefix and common suffix
together reach the length of the longer word minus one.  Whole blocks of words
are compared at once on padded matrices of their code points.

The edit lies in one third of the longer word, so the two words agree on the
other two thirds.  Words are therefore dealt by those parts, and only words
that can be one edit apart share a tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.llm.tiles import stacks, tiled, whole_tiles
from eventsieve.session import discard, stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A tile has at most about this many letters in each of its two blocks.
TILE_LETTERS = 40_000
# Letters compared at a time in numpy.
_CELLS = 4_000_000


def word_runs(docs: DataFrame) -> DataFrame:
    """One row per run of Latin letters in ``text``: ``doc_id`` and ``word``, with A-Z lower-cased."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word")))


def _thirds(length: Column) -> tuple[Column, Column]:
    first = F.floor((length + 1) / 3).cast("int")
    return first, length - first


def _keys(word: Column, letters: Column) -> Column:
    """The word's parts outside each third, as the longer and as the shorter word of a pair."""
    made = []
    for length in (letters, letters + 1):
        a, b = _thirds(length)
        for third, part in enumerate((F.right(word, length - a), F.concat_ws("\n", F.left(word, a), F.right(word, length - b)),
                                      F.left(word, b))):
            made.append(F.struct(length.alias("length"), F.lit(third).alias("third"),
                                 F.xxhash64(length, F.lit(third), part).alias("key")))
    return F.array(*made)


def _matrix(letters: np.ndarray, at: np.ndarray, rows: np.ndarray, width: int, backwards: bool) -> np.ndarray:
    """The words' code points in lines of ``width``, padded with zeros, from the first or from the last on."""
    step = np.arange(width)
    start, end = at[rows][..., None], at[rows + 1][..., None]
    place = end - 1 - step if backwards else start + step
    return np.where((place >= start) & (place < end), letters[np.clip(place, 0, len(letters) - 1)], 0)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading letters each line of a left block shares with each of the right block.

    All lines are equally wide and no two words are equal, so some place differs.
    """
    return (left[:, :, None, :] == right[:, None, :, :]).argmin(-1)


def _near(batches):
    for rows, first, size in whole_tiles(batches):
        words = rows.column("word").combine_chunks()
        count, side = rows.column("n").to_numpy(), rows.column("side").to_numpy()
        longer, third = rows.column("length").to_numpy(), rows.column("third").to_numpy()
        at = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy())])
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        letters = letters.astype(np.uint8) if letters.max() < 256 else letters
        length = np.diff(at)
        rows_near, n_near, best = [], [], []
        # Tiles of one stack compare words of the same length, so their matrices are equally wide.
        for left, right in stacks(first, size, _CELLS, longer[first]):
            width = int(longer[left[0, 0]])
            prefix, suffix = (_common(_matrix(letters, at, left, width, back), _matrix(letters, at, right, width, back))
                              for back in (False, True))
            near = (prefix + suffix >= width - 1) & (left[:, :, None] != right[:, None, :])
            near &= np.maximum(length[left][:, :, None], length[right][:, None, :]) == width
            # The edit's place decides which third, and so which tile, counts the pair.
            a = (width + 1) // 3
            near &= (prefix >= a).astype(np.int8) + (prefix >= width - a) == third[left][:, :, None]
            sides = side[left][:, :, None] + side[right][:, None, :]
            near &= (sides == 0) | (sides == 3)
            tile, i = np.nonzero(near.any(-1))
            rows_near.append(left[tile, i])
            n_near.append(near[tile, i].sum(-1))
            best.append(right[tile, near[tile, i].argmax(-1)])  # rows come with the most frequent word first
        if rows_near:
            best = np.concatenate(best)
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(np.concatenate(rows_near))), pa.array(np.concatenate(n_near), pa.int64()),
                 pa.array(count[best]), words.take(pa.array(best))], ["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one: ``word, root``.

    A form is far more frequent than its word, so chains are short and have no
    loops.  Every step doubles the way that has been followed.
    """
    roots, _ = stage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while roots.where("moved").limit(1).count():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further, _ = stage(roots.select("word", "root").join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(roots)
        roots = further
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Find each word's usual spelling among the words one edit away from it.

    ``words`` has one row per occurrence in its column ``word``; other columns
    are ignored.  Words of at least ``min_length`` code points and
    ``min_count`` occurrences take part.  Returns, for each of them, ``word``,
    ``n`` (occurrences), ``n_near`` (words that differ by exactly one inserted,
    deleted or replaced code point), ``form`` (the most frequent of those, on
    ties the first in code-point order, if it is at least ``times`` times as
    frequent as the word; else null), ``form_n`` (that one's occurrences) and
    ``root`` (the last word reached by following forms; the word itself
    without one).

    Null words are ignored.  An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in circles")
    known, _ = stage(words.select("word").where(F.char_length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    keyed = known.select("word", "n", F.inline(_keys(F.col("word"), F.char_length("word"))))
    tiles = tiled(keyed, "word", F.col("length"), TILE_LETTERS, [F.desc("n"), F.asc("word")])
    found = tiles.mapInArrow(_near, "word string, n_near long, form_n long, form string")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    judged = known.join(near, "word", "left").withColumn("usual", -F.col("best.less") >= times * F.col("n"))
    judged, _ = stage(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("usual"), F.col("best.form")).alias("form"),
        F.when(F.col("usual"), -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
