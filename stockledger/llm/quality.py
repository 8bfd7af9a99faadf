"""Document quality by co-training two classifiers on separate views of a page.

The content view sees the text: how often short patterns of letters, capitals, digits
and marks occur, and how much of the wording repeats. The metadata view sees the page
from outside: its source, language, size and line layout. Both start from labelled
pages. In each round either view scores all unlabelled pages and labels those it is surest
of, and the other learns from them. Labelled pages that neither learnt from then calibrate
the views and weigh their log odds in one score for every document.

Labelled documents are a bounded sample. Any other document may teach: each round takes the
surest of every group of sources, so a rare source has its say.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.llm import linear
from stockledger.llm.texts import STRETCH_BYTES, annotate, sampled, utf8, word_hashes, word_spans

PATTERNS = 256
GROUPS = 16

#: Letters, capitals, digits, each white space and each mark count as one kind of byte.
_KINDS = np.arange(256, dtype=np.uint64)
_KINDS[128:] = _KINDS[ord("a") : ord("z") + 1] = ord("a")
_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_KINDS[ord("0") : ord("9") + 1] = ord("0")


@dataclass
class Model:
    content: linear.Logistic
    metadata: linear.Logistic
    content_scale: linear.Logistic
    metadata_scale: linear.Logistic
    combined: linear.Logistic

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The calibrated score of each view, and of both together."""
        a = self.content_scale.margin(self.content.margin(content)[:, None])
        b = self.metadata_scale.margin(self.metadata.margin(metadata)[:, None])
        return linear.sigmoid(a), linear.sigmoid(b), linear.sigmoid(self.combined.margin(np.column_stack([a, b])))


def content_view(texts: pa.Array) -> np.ndarray:
    """Shares of hashed runs of three kinds of bytes, and shares of repeated words."""
    data, ends = utf8(texts)
    n, sizes = len(texts), np.maximum(np.diff(ends), 1)
    runs = np.zeros((n, PATTERNS))
    for at in range(0, len(data) - 2, STRETCH_BYTES):
        kinds = _KINDS[data[at : at + STRETCH_BYTES + 2]]
        code = kinds[:-2] * np.uint64(65_536) + kinds[1:-1] * np.uint64(256) + kinds[2:]
        cell = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.int64)
        owner = np.searchsorted(ends, np.arange(at, at + len(cell)), side="right") - 1
        first, last = owner[0], owner[-1] + 1
        found = np.bincount((owner - first) * PATTERNS + cell, minlength=(last - first) * PATTERNS)
        runs[first:last] += found.reshape(-1, PATTERNS)
    starts, stops, first = word_spans(data, ends)
    words = word_hashes(data, starts, stops)
    count = np.diff(first)
    owner = np.repeat(np.arange(n), count)
    same = np.zeros(len(words))
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((words, owner))
    again = np.zeros(len(words))
    again[1:] = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeats = [np.bincount(owner, x, n) / np.maximum(count, 1) for x in (same, again)]
    return np.column_stack([np.sqrt(runs / sizes[:, None]), *repeats])


def _one_hot(values: pa.Array) -> np.ndarray:
    """One of ``GROUPS`` columns by the value's hash; the first is for null."""
    group = [0 if v is None else 1 + crc32(v.encode()) % (GROUPS - 1) for v in values.to_pylist()]
    return np.eye(GROUPS)[np.array(group, int)]


def metadata_view(texts: pa.Array, source: pa.Array, lang: pa.Array) -> np.ndarray:
    """Source and language groups, size, number of lines, and how even the lines are."""
    data, ends = utf8(texts)
    n = len(texts)
    size = np.diff(ends)
    lines = np.diff(np.searchsorted(np.flatnonzero(data == 10), ends)) + 1
    words = np.diff(word_spans(data, ends)[2])
    layout = [np.log1p(size), np.log(lines), np.log1p(size / lines), size / np.maximum(words, 1)]
    return np.column_stack([_one_hot(source), _one_hot(lang), *np.minimum(layout, 50)])


_PACKED = {"content": T.BinaryType(), "metadata": T.BinaryType()}


def _packed(view: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in view], pa.binary())


def _unpacked(rows: list) -> list[np.ndarray]:
    widths = {"content": PATTERNS + 2, "metadata": 2 * GROUPS + 4}
    return [np.array([np.frombuffer(r[k]) for r in rows]).reshape(-1, width) for k, width in widths.items()]


def fit(docs: DataFrame, labels: DataFrame, rows: int = 4000, rounds: int = 3, surest: int = 40) -> Model:
    """Learn from ``docs`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality).

    At most ``rows`` labelled documents of each class are learnt from. Each round a view
    passes on the ``surest`` other pages of each class in each group of sources. Null
    texts teach nothing; a doc_id with several rows teaches with one of them.
    """
    given = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ids = sampled(given, "quality", rows)
    texts = docs.select("doc_id", "text", "lang", "source").where(F.col("text").isNotNull())

    def work(texts: pa.Array, source: pa.Array, lang: pa.Array) -> list:
        return [_packed(content_view(texts)), _packed(metadata_view(texts, source, lang))]

    others = texts.join(F.broadcast(ids), "doc_id", "left_anti")
    views = annotate(texts.join(F.broadcast(ids), "doc_id"), "text", _PACKED, work, ["doc_id", "quality"], also=("source", "lang"))
    first = F.min(F.struct(*_PACKED)).alias("views")
    chosen = sorted(views.groupBy("doc_id", "quality").agg(first).collect(), key=lambda r: (r.quality, r.doc_id))
    y = np.array([r.quality for r in chosen], float)
    return co_train(_unpacked([r.views for r in chosen]), y, lambda models: _sure(others, models, surest), rounds)


def _sure(texts: DataFrame, models: list[linear.Logistic], surest: int) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """For each view, both views of the pages of ``texts`` that it is surest of, and its labels."""

    def work(batch: pa.Array, source: pa.Array, lang: pa.Array) -> list:
        views = content_view(batch), metadata_view(batch, source, lang)
        group = views[1][:, :GROUPS].argmax(1)
        found = []
        for view, model in enumerate(models):
            margin = model.margin(views[view])
            cell = (view * GROUPS + group) * 2 + (margin > 0)
            order = np.lexsort((-np.abs(margin), cell))
            heads = np.searchsorted(cell[order], cell[order])
            best = order[(np.arange(len(order)) - heads < surest)]
            for row in best[linear.sigmoid(np.abs(margin[best])) > 0.95]:
                found.append((row, {"cell": int(cell[row]), "sure": abs(margin[row]), **{k: v[row].tobytes() for k, v in zip(_PACKED, views, strict=True)}}))
        rows: list[list] = [[] for _ in range(len(batch))]
        for row, page in found:
            rows[row].append(page)
        kinds = [("cell", pa.int32()), ("sure", pa.float64()), *((k, pa.binary()) for k in _PACKED)]
        return [pa.array(rows, pa.list_(pa.struct(kinds)))]

    page = T.StructType().add("cell", "integer").add("sure", "double").add("content", "binary").add("metadata", "binary")
    pages = annotate(texts, "text", {"pages": T.ArrayType(page)}, work, [], also=("source", "lang")).select(F.inline("pages"))
    order = Window.partitionBy("cell").orderBy(F.desc("sure"), "content", "metadata")
    # Equal pages teach once.
    few = pages.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= surest).drop("place").distinct().collect()
    few.sort(key=lambda r: (r.cell, -r.sure, bytes(r.content), bytes(r.metadata)))
    parts = [[r for r in few if r.cell // (2 * GROUPS) == view] for view in (0, 1)]
    return [(_unpacked(part), np.array([r.cell % 2 for r in part], float)) for part in parts]


def co_train(known: list[np.ndarray], y: np.ndarray, sure: Callable[[list], list], rounds: int) -> Model:
    """Two views learn from ``known`` rows, then each from those that the other is ``sure`` of."""
    fold = np.arange(len(y)) % 4 == 3

    def learn(view: int, pages: list[np.ndarray], labels: np.ndarray) -> linear.Logistic:
        x = np.concatenate([known[view][~fold], pages[view]])
        return linear.fit(x, np.concatenate([y[~fold], labels]), penalty=5.0)

    none = [v[:0] for v in known], y[:0]
    models = [learn(0, *none), learn(1, *none)]
    for _ in range(rounds if len(np.unique(y)) == 2 else 0):
        taught = sure(models)
        models = [learn(0, *taught[1]), learn(1, *taught[0])]
    margins = [models[v].margin(known[v][fold])[:, None] for v in (0, 1)]
    scales = [linear.fit(m, y[fold]) for m in margins]
    both = np.column_stack([scale.margin(m) for scale, m in zip(scales, margins, strict=True)])
    return Model(*models, *scales, linear.fit(both, y[fold]))


def assess(docs: DataFrame, model: Model, keep: list[str] | None = None, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``content_score``, ``metadata_score``, their combined ``quality_score``
    (0 to 1, higher is better) and ``kept`` (a score of ``threshold`` or more).

    A null text counts as empty; an empty text has no content to keep and scores 0. Null
    sources and languages are a group of their own. New columns replace those of the same
    name; repeated rows score alike.
    """

    def work(texts: pa.Array, source: pa.Array, lang: pa.Array) -> list:
        content, metadata, both = model.scores(content_view(texts), metadata_view(texts, source, lang))
        both = np.where(np.diff(word_spans(*utf8(texts))[2]) > 0, both, 0.0)
        return [content, metadata, both, both >= threshold]

    score = T.DoubleType()
    new = {"content_score": score, "metadata_score": score, "quality_score": score, "kept": T.BooleanType()}
    return annotate(docs, "text", new, work, keep, also=("source", "lang"))
