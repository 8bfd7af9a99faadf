"""Toxicity by compression distance to two zstandard dictionaries.

One dictionary holds what marks toxic text, the other what marks ordinary text; both
have the same length. Each window of a document is compressed with either. A window
that the toxic dictionary shortens more shares strings with toxic text. The mean, the
largest and the frequent gains of a document's windows pass through a calibrated
logistic threshold.

What marks a class is learnt from a bounded sample of labelled documents: short
strings inside words that many documents of one class hold and hardly any of the
other. Plain frequent strings would fill both dictionaries with the same common
words. The compressor writes literal bytes as they are, so lengths differ only by
strings found in a dictionary.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from stockledger.llm import linear
from stockledger.llm.texts import annotate, sampled

WINDOW = 256
#: Spaces after each window keep even a short one worth compressing.
_PADDING = b" " * 64
_GRAM = 5
_PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    threshold: linear.Logistic


def _compress(dictionary: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        window_log=13, hash_log=12, chain_log=12, search_log=1, min_match=_GRAM, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress


def _grams(text: str) -> set[str]:
    return {w[i : i + _GRAM] for w in _words(text) for i in range(len(w) - _GRAM + 1)}


def _words(text: str) -> set[str]:
    return {" " + w for w in re.findall(r"[^\W\d_]+", text.lower())}


def _distinct(texts: list[str]) -> list[str]:
    """One text of each set of near copies, told by the smallest hash of three words in a row."""
    kept: dict[int, str] = {}
    for text in texts:
        words = text.lower().split()
        runs = zip(words, words[1:], words[2:], strict=False)
        kept.setdefault(min((xxh3_64_intdigest(" ".join(p)) for p in runs), default=xxh3_64_intdigest(text)), text)
    return list(kept.values())


def _telling(mine: Counter, theirs: Counter, n: int, m: int, wrong: float = 0.01) -> set[str]:
    """Strings far more frequent in ``n`` own texts than in ``m`` others. However rare, a
    string counts if its texts are too one-sided for chance: so much that at most the share
    ``wrong`` of all chosen is expected to be there by chance (Benjamini and Hochberg)."""
    grams = [g for g, a in mine.items() if a + theirs[g] >= 3]
    if not grams or not m:
        return set()
    a, b = (np.array([side[g] for g in grams], float) for side in (mine, theirs))
    # Chernoff's bound on the chance that so many of a string's texts are own ones.
    chance = -a * np.log(a / (a + b) * (n + m) / n) - b * np.log(np.maximum(b, 1) / (a + b) * (n + m) / m)
    chance[a * m <= b * n] = 0
    tested = len(grams) + sum(c >= 3 and g not in mine for g, c in theirs.items())
    ranked = np.sort(chance)
    passed = np.flatnonzero(ranked <= np.log(wrong * np.arange(1, len(grams) + 1) / tested))
    limit = ranked[passed[-1]] if len(passed) else -np.inf
    apart = (a + 0.5) / (n + 1) > 20 * (b + 0.5) / (m + 1)
    return {grams[k] for k in np.flatnonzero((a >= 3) & apart & (chance <= limit))}


def _marks(own: list[str], other: list[str], most: int) -> bytes:
    """Strings that mark ``own`` texts, the most frequent last, where a match is cheapest.
    Rarer ones fill what is left of ``most`` bytes."""
    mine, theirs = (Counter(g for text in texts for g in _grams(text)) for texts in (own, other))
    chosen = _telling(mine, theirs, len(own), len(other))
    strings: Counter = Counter()
    for text in own if chosen else []:
        for word in _words(text):
            places = [i for i in range(len(word) - _GRAM + 1) if word[i : i + _GRAM] in chosen]
            if places:
                top = max(mine[word[i : i + _GRAM]] for i in places)
                core = [i for i in places if 2 * mine[word[i : i + _GRAM]] >= top]
                strings[word[core[0] : core[-1] + _GRAM]] += 1
    ranked = sorted((-count, s) for s, count in strings.items() if count >= 3)
    return "".join(s for _, s in reversed(ranked)).encode()[-most:]


def gains(texts: pa.Array, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """For each text the mean gain of its windows, the mean of its three largest, and the
    share of windows with a gain of a whole string."""
    with_toxic, with_ordinary = _compress(toxic), _compress(ordinary)
    out = np.zeros((len(texts), 3))
    for row, text in enumerate(texts.to_pylist()):
        plain = (text or "").lower().encode("utf-8", "replace").translate(_PLAIN)
        windows = [plain[i : i + WINDOW] + _PADDING for i in range(0, len(plain), WINDOW)]
        if windows:
            gain = np.array([len(with_ordinary(w)) - len(with_toxic(w)) for w in windows], float)
            gain.sort()
            out[row] = gain.mean(), gain[-3:].mean(), (gain >= 2).mean()
    return out


def fit(docs: DataFrame, labels: DataFrame, rows: int = 4000, dictionary_bytes: int = 4096) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), at most ``rows``
    documents of each class. Null texts and labels teach nothing. A doc_id with several texts
    or labels teaches with the smallest text and the largest label."""
    given = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    ids = sampled(given.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxic", rows)
    found = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id")
    chosen = found.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    chosen.sort(key=lambda r: (r.toxic, r.doc_id, r.text))
    by_class = [_distinct([r.text for r in chosen if r.toxic == label]) for label in (0, 1)]
    toxic = _marks(by_class[1], by_class[0], dictionary_bytes)
    ordinary = _marks(by_class[0], by_class[1], dictionary_bytes)
    size = max(len(toxic), len(ordinary), 8)
    toxic, ordinary = toxic.rjust(size, b"\0"), ordinary.rjust(size, b"\0")
    measured = gains(pa.array([r.text for r in chosen], pa.string()), toxic, ordinary)
    return Model(toxic, ordinary, linear.fit(measured, np.array([r.toxic for r in chosen], float)))


def score(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from a
    score of 0.5 on). A null or empty text has no gain and scores as such."""

    def work(texts: pa.Array) -> list:
        value = linear.sigmoid(model.threshold.margin(gains(texts, model.toxic, model.ordinary)))
        return [value, (value >= 0.5).astype(np.int32)]

    return annotate(docs, "text", {"score": T.DoubleType(), "predicted": T.IntegerType()}, work, keep)
