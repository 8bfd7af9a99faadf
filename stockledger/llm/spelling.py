"""Spelling variants: words that one inserted, deleted or replaced letter tells apart.

Two words are a single edit apart when their common prefix and their common suffix together
reach all letters of the longer word but one. Words lie as rows of code points, padded to
one width, and blocks of rows are compared with each other at once.

Only words that may be near meet. One edit leaves either the first or the last half of the
longer word as it is, so words meet those of fitting length that share a half. A half that
very many words share is dealt into tiles, and each pair of tiles is compared on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.sources.tables import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of one tile, and rows of one dense comparison.
TILE = 2048
BLOCK = 256
#: Rows that are compared in one call.
BUNDLE_ROWS = 16_384

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(docs: DataFrame) -> DataFrame:
    """doc_id and ``word`` for every run of letters of ``docs`` (doc_id, text), A to Z in small
    letters. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def counted(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs, of words with enough letters and occurrences."""
    long_enough = words.where(F.char_length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _meetings(vocabulary: DataFrame) -> DataFrame:
    """``word`` and ``n`` once for each meeting: ``longer`` is the length of the longer words
    there, ``side`` 0 for words that share their first half and 1 for their last, ``half`` the
    shared letters. ``tile`` is the word's own of the two tiles ``a`` and ``b``."""
    length = F.char_length("word")
    longer = vocabulary.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    cut = F.floor(F.col("longer") / 2).cast("int")
    halves = F.array(F.left("word", cut), F.right("word", F.col("longer") - cut))
    keys = ["longer", "side", "half"]
    dealt = longer.select("word", "n", "longer", F.posexplode(halves).alias("side", "half"))
    tiles = dealt.groupBy(keys).agg(F.count("*").alias("size")).where(F.col("size") > 1)
    tiles = tiles.select(*keys, F.ceil(F.col("size") / TILE).cast("int").alias("tiles"))
    own = dealt.join(tiles, keys).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return met.select("word", "n", *keys, "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))


def _codes(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, padded behind to ``width``, and padded in front."""
    left = np.array([w.ljust(width, "\0") for w in words], f"<U{width}").view(np.uint32).reshape(-1, width)
    right = np.array([w.rjust(width, "\0") for w in words], f"<U{width}").view(np.uint32).reshape(-1, width)
    return left, right[:, ::-1]


def _common(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many leading columns each row shares with each of the others."""
    alive = np.ones((len(rows), len(others)), bool)
    total = np.zeros(alive.shape, np.int32)
    for column in range(rows.shape[1]):
        alive &= rows[:, column, None] == others[None, :, column]
        if not alive.any():
            break
        total += alive
    return total


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of some meetings the number of near words, and the most frequent one.

    Words that share both halves meet on either side; they count on the first."""
    keys = ["longer", "side", "half", "a", "b"]
    rows = rows.sort_values([*keys, "word"], ignore_index=True)
    meeting = rows.groupby(keys, sort=False).ngroup().to_numpy()
    words, n, longer, side, tile = (rows[c].to_numpy() for c in ("word", "n", "longer", "side", "tile"))
    alone = (rows.a == rows.b).to_numpy()
    ranked = sorted(range(len(rows)), key=lambda row: (-n[row], words[row]))
    rank = np.empty(len(rows), np.int64)
    rank[ranked] = np.arange(len(rows))
    length = rows.word.str.len().to_numpy()
    near, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(rows))

    ends = np.append(np.flatnonzero(np.diff(meeting)) + 1, len(rows))
    start = 0
    while start < len(rows):
        # Whole meetings of one length, up to a block of rows, or one larger meeting.
        fits = ends[(ends > start) & (ends <= max(start + BLOCK, ends[ends > start][0]))]
        stop = int(fits[longer[fits - 1] == longer[start]][-1])
        width = int(longer[start])
        left, right = _codes(words[start:stop].tolist(), width)
        every = slice(start, stop)
        for first in range(start, stop, BLOCK):
            own = slice(first, min(first + BLOCK, stop))
            part = slice(own.start - start, own.stop - start)
            prefix, suffix = _common(left[part], left), _common(right[part], right)
            hit = (prefix + suffix >= width - 1) & (meeting[own, None] == meeting[every])
            hit &= (np.maximum(length[own, None], length[every]) == width) & (rank[own, None] != rank[every])
            hit &= alone[own, None] | (tile[own, None] != tile[every])
            hit &= (side[own, None] == 0) | (prefix < width // 2)
            near[own] = hit.sum(1)
            best[own] = np.where(hit, rank[every], len(rows)).min(1)
        start = stop
    found = np.flatnonzero(near)
    form = np.array(ranked, int)[best[found]]
    return pd.DataFrame({"word": words[found], "n_near": near[found], "form": words[form], "form_n": n[form]})


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word (``form``, ``form_n``; of equal ones
    the first in code-point order), for the words of ``vocabulary`` (word, n) that have any."""
    meetings = cut_lineage(_meetings(vocabulary))
    bundles = 1 + meetings.count() // BUNDLE_ROWS
    bundle = F.pmod(F.xxhash64("longer", "side", "half", "a", "b"), F.lit(bundles))
    found = meetings.groupBy(bundle.alias("bundle")).applyInPandas(_compared, "word string, n_near long, form string, form_n long")
    first = F.min(F.struct((-F.col("form_n")).alias("fewest"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.fewest")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms end, for ``forms`` (word, form). Each step
    doubles how far a word sees."""
    seen = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = seen.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(seen.join(ahead, "root", "left").select("word", "root", "next"))
        if step.where(F.col("next").isNotNull()).limit(1).count() == 0:
            return step.select("word", "root")
        seen = step.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of ``words`` (one row for each occurrence) with the form it is
    probably a variant of.

    ``form`` is the most frequent near word, if it is at least ``ratio`` times as frequent as
    the word, else null. ``root`` follows the forms to their end and is the word itself if it
    has none. ``n_near`` counts the near words. Null words, and words that are too short or
    too rare, are left out; no word of any length is too long. Other columns are ignored."""
    vocabulary = cut_lineage(counted(words, least_letters, least_count))
    close = vocabulary.join(neighbours(vocabulary), "word", "left")
    common = F.col("form_n") >= ratio * F.col("n")
    rows = cut_lineage(close.select(
        "word", F.when(common, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form_n")).alias("form_n")))
    ends = roots(rows.where(F.col("form").isNotNull()))
    return rows.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
