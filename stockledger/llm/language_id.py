"""Language identification by cross-parsing with suffix automata.

A suffix automaton of a language's labelled text accepts every substring of that
text. A document is cut greedily into phrases, each the longest one the automaton
accepts. The language that needs the fewest phrases for each letter wins. Phrases
cost about the logarithm of the training text's length in bits, which turns the
difference between languages into a score.

The automata are fitted on a bounded sample of labelled rows and sent to the tasks.
Documents are parsed whole, in stretches of ``STRETCH`` letters that advance side by
side; a stretch can add at most one phrase, for every language alike.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.llm.texts import annotate, sampled, sent, utf8

UNKNOWN = "und"
STRETCH = 128
_PLANE = 1 << 16


def _folded() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter, or 0 for none."""
    table = np.zeros(_PLANE, np.uint32)
    for code in range(_PLANE):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 and ord(low) < _PLANE else code
    return table


_FOLD: np.ndarray | None = None


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one 0 for each run of other characters,
    and the offsets between texts."""
    global _FOLD
    if _FOLD is None:
        _FOLD = _folded()
    data, ends = utf8(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
    folded = _FOLD[np.minimum(chars, _PLANE - 1)]
    beyond = np.flatnonzero(chars >= _PLANE)
    if len(beyond):  # all letters there count as one
        found, place = np.unique(chars[beyond], return_inverse=True)
        folded[beyond] = np.array([unicodedata.category(chr(c))[0] == "L" for c in found])[place] * (_PLANE - 1)
    keep = folded > 0
    keep[1:] |= folded[:-1] > 0
    return folded[keep], np.concatenate([[0], np.cumsum(keep)])[heads]


@dataclass
class Automaton:
    """Dense transitions: ``moves[state * width + symbol]`` is the next state; a set
    top bit says that the phrase ended and the symbol began a new one."""

    moves: np.ndarray
    width: int
    symbols: np.ndarray


_RESTART = np.uint32(1 << 31)


def automaton(text: np.ndarray) -> Automaton:
    """The suffix automaton of a sequence of code points."""
    alphabet = np.unique(text)
    width = len(alphabet) + 1
    codes = (np.searchsorted(alphabet, text) + 1).tolist()
    links, lengths, edges = [-1], [0], [{}]
    last = 0
    for symbol in codes:
        state = len(edges)
        edges.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        p = last
        while p >= 0 and symbol not in edges[p]:
            edges[p][symbol] = state
            p = links[p]
        if p >= 0:
            q = edges[p][symbol]
            if lengths[q] == lengths[p] + 1:
                links[state] = q
            else:
                clone = len(edges)
                edges.append(dict(edges[q]))
                lengths.append(lengths[p] + 1)
                links.append(links[q])
                links[q] = links[state] = clone
                while p >= 0 and edges[p].get(symbol) == q:
                    edges[p][symbol] = clone
                    p = links[p]
        last = state
    restart = np.zeros(width, np.uint32)
    for symbol, state in edges[0].items():
        restart[symbol] = state
    moves = np.tile(restart | _RESTART, (len(edges), 1))
    for state, out in enumerate(edges):
        if out:
            moves[state, list(out)] = list(out.values())
    symbols = np.zeros(_PLANE, np.uint8 if width < 256 else np.uint32)
    symbols[alphabet] = np.arange(1, width)
    return Automaton(moves.ravel(), width, symbols)


def phrase_counts(text: np.ndarray, ends: np.ndarray, model: Automaton) -> np.ndarray:
    """How many phrases of the model each text takes."""
    sizes = np.diff(ends)
    parts = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), parts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = ends[:-1][owner] + place * STRETCH
    length = np.minimum(ends[1:][owner] - begin, STRETCH)
    order = np.argsort(-length, kind="stable")
    begin, length, owner = begin[order], length[order], owner[order]
    codes = model.symbols[text]
    state = np.zeros(len(begin), np.int64)
    count = (length > 0).astype(np.int64)
    active = np.searchsorted(-length, -np.arange(STRETCH), side="left")
    for step in range(STRETCH):
        n = active[step]
        if not n:
            break
        move = model.moves[state[:n] * model.width + codes[begin[:n] + step]]
        count[:n] += move >> np.uint32(31)
        state[:n] = move & ~_RESTART
    return np.bincount(owner, count, len(sizes))


def fit(labelled: DataFrame, rows: int = 64, total_letters: int = 120_000, most_letters: int = 24_000) -> dict[str, Automaton]:
    """One automaton for each non-null ``lang`` of ``labelled`` (doc_id, text, lang).

    Only a sample is learnt: at most ``rows`` documents of each language, of which as
    many are read as fill ``most_letters`` letters, or the language's share of
    ``total_letters``.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
    ids = sampled(usable.select("doc_id", "lang"), "lang", rows)
    chosen = usable.join(F.broadcast(ids.distinct()), ["doc_id", "lang"]).select("lang", "text", "doc_id")
    texts: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r.lang, r.doc_id, r.text)):
        texts.setdefault(row.lang, []).append(row.text)
    share = max(1000, min(most_letters, total_letters // max(1, len(texts))))
    return {lang: automaton(letters(pa.array([" ".join(own)[: 4 * share]]))[0][:share]) for lang, own in texts.items()}


def identify(docs: DataFrame, models: dict[str, Automaton], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``lang_pred`` is ``und`` and the score 0 where the text is null, has no letter, or
    no language was learnt. Equal counts go to the first language in code point order.
    """
    langs = sorted(models)
    shared = sent(docs.sparkSession, models)

    def work(texts: pa.Array) -> list:
        text, ends = letters(texts)
        known = np.add.reduceat(np.append(text > 0, False), ends[:-1]) > 0 if len(ends) > 1 else np.zeros(0, bool)
        known &= np.diff(ends) > 0
        if not langs:
            return [[UNKNOWN] * len(known), np.zeros(len(known))]
        counts = np.stack([phrase_counts(text, ends, shared()[x]) for x in langs])
        costs = np.array([[np.log(len(shared()[x].moves) / shared()[x].width + 1)] for x in langs])
        best = counts.argmin(0)
        gaps = np.minimum((counts - counts.min(0)) * costs, 700)
        score = np.where(known, 1 / np.exp(-gaps).sum(0), 0.0)
        return [np.where(known, np.array(langs, object)[best], UNKNOWN), score]

    return annotate(docs, "text", {"lang_pred": T.StringType(), "score": T.DoubleType()}, work, keep)
