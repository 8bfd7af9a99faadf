"""Encoding and decoding with a SentencePiece vocabulary.

Text is cut into the pieces whose log scores have the largest sum (unigram Viterbi).
Spaces are kept as markers, one more is put before each text, and characters that no
piece covers become byte pieces, so decoding gives the text back exactly.

A piece never spans the start of a run of spaces, so each run with the word after it is
cut on its own, and once for all its copies in a slice. The pieces stand in a
double-array trie; all positions of the distinct words walk it side by side. So do the
words when their best cuts are found; the ends of very long words, which few share, are
worked out piece by piece.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from stockledger.llm.texts import annotate, sent, utf8

MARKER = "▁"
#: What a character without a piece scores below the rarest piece.
_UNKNOWN_PENALTY = 10.0
#: Bytes of a word after which its best cut is worked out piece by piece.
_LONG = 256
#: Bytes of text that are cut at once; the arrays for it take a few hundred times as much.
_SLICE = 1 << 20


@dataclass
class Trie:
    """``base[s] + byte`` is the next state if its ``check`` is ``s``; ``piece`` is the id of
    the piece that ends in a state, or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    depth: int


@dataclass
class Vocabulary:
    trie: Trie
    scores: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    unknown: int


def double_array(pieces: dict[bytes, int]) -> Trie:
    """The trie of byte strings with their ids."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for text, number in sorted(pieces.items()):
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][byte]
        ids[node] = number
    room = 2 * len(children) + 1024
    used = bytearray(room)
    used[0] = 1
    base, check, piece = (np.full(room, -1, np.int32) for _ in range(3))
    base[:] = 0
    waiting = deque([(0, 0)])
    while waiting:
        node, state = waiting.popleft()
        piece[state] = ids[node]
        own = sorted(children[node])
        if not own:
            continue
        free = used.find(0, own[0] + 1)
        while any(used[free - own[0] + byte] for byte in own):
            free = used.find(0, free + 1)
        base[state] = free - own[0]
        for byte in own:
            to = free - own[0] + byte
            used[to] = 1
            check[to] = state
            waiting.append((children[node][byte], to))
    return Trie(base, check, piece, max(map(len, pieces), default=0))


def load(path: str, ranked: bool = True) -> Vocabulary:
    """The vocabulary of a model file. ``ranked`` says that the file holds ranks of merges
    in place of log scores; a piece of rank r then scores as by Zipf's law."""
    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)])
    if ranked:
        scores = -np.log(2.0 - scores) - np.log(np.log(size) + 1)
    pieces, texts, byte_ids = {}, [], np.full(256, -1, np.int32)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unused(i):
            texts.append(b"")
        elif model.is_unknown(i):
            texts.append(" ⁇ ".encode())
        else:
            texts.append(piece.replace(MARKER, " ").encode())
            pieces[texts[-1]] = i
    if b" " not in pieces:
        raise ValueError("the vocabulary has no piece for a space")
    return Vocabulary(double_array(pieces), scores, texts, byte_ids, model.unk_id())


def _edges(data: np.ndarray, stops: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Start, end, id and score of every piece that fits somewhere; for equal ends the
    longest piece first. ``stops`` is the end of the word at each byte."""
    trie = vocabulary.trie
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    nexts = np.append(heads[1:], len(data))
    single = np.zeros(len(data) + 1, bool)
    begin, state = heads, np.zeros(len(heads), np.int32)
    found = []
    for depth in range(trie.depth):
        inside = begin + depth < stops[begin]
        begin, state = begin[inside], state[inside]
        to = trie.base[state] + data[begin + depth]
        fits = trie.check[to] == state
        begin, state = begin[fits], to[fits]
        whole = trie.piece[state] >= 0
        found.append((begin[whole], begin[whole] + depth + 1, trie.piece[state[whole]]))
    after = np.zeros(len(data) + 1, np.int64)
    after[heads] = nexts
    for start, end, _ in found:
        single[start[after[start] == end]] = True
    alone = heads[~single[heads]]
    found.insert(0, (alone, after[alone], np.full(len(alone), -1, np.int32)))
    start, end, piece = (np.concatenate(x) for x in zip(*reversed(found), strict=True))
    real = vocabulary.scores[vocabulary.trie.piece[vocabulary.trie.piece >= 0]]
    return start, end, piece, np.where(piece >= 0, vocabulary.scores[piece], real.min() - _UNKNOWN_PENALTY)


def _rest(start: list, end: list, score: list, first: list, best: np.ndarray) -> tuple[list, list]:
    """Which of these pieces, in order of their ends within a word, are the last of the best
    cut up to their end, and those ends; ``best`` has the sums before them."""
    sums, chosen = {}, {}
    for k, (s, e, value, alone) in enumerate(zip(start, end, score, first, strict=True)):
        if not alone:
            value += sums[s] if s in sums else float(best[s])
        if e not in sums or value > sums[e]:
            sums[e], chosen[e] = value, k
    return list(chosen), list(chosen.values())


def segment(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words, one after another, and the offsets between words.
    ``bounds`` are the offsets of the words in ``data``."""
    lengths = np.diff(bounds)
    begins = np.repeat(bounds[:-1], lengths)
    start, end, piece, score = _edges(data, np.repeat(bounds[1:], lengths), vocabulary)
    level = end - begins[start]
    order = np.argsort(level * (len(data) + 1) + end, kind="stable")
    start, end, piece, score, level = (x[order] for x in (start, end, piece, score, level))
    best, back, chosen = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64), np.zeros(len(data) + 1, np.int32)
    long = int(np.searchsorted(level, _LONG, side="right"))
    steps = np.append(np.flatnonzero(np.diff(level[:long], prepend=-1)), long)
    for a, b in zip(steps[:-1], steps[1:], strict=True):
        s, e = start[a:b], end[a:b]
        # A word's first byte has nothing before it; elsewhere the best way so far counts.
        total = score[a:b] + np.where(s == begins[s], 0.0, best[s])
        groups = np.flatnonzero(np.diff(e, prepend=-1))
        most = np.maximum.reduceat(total, groups)
        equal = np.flatnonzero(total == np.repeat(most, np.diff(np.append(groups, len(e)))))
        first = equal[np.flatnonzero(np.diff(e[equal], prepend=-1))]
        best[e[groups]] = most
        back[e[first]], chosen[e[first]] = s[first], piece[a:b][first]
    if long < len(level):
        first = start[long:] == begins[start[long:]]
        ends, edges = _rest(*(x.tolist() for x in (start[long:], end[long:], score[long:], first)), best)
        back[ends], chosen[ends] = start[long:][edges], piece[long:][edges]
    ids = np.full(len(data) + 1, -2, np.int32)
    filled = lengths > 0
    for stop, begin in zip(*(x[lengths > _LONG].tolist() for x in (bounds[1:], bounds[:-1])), strict=True):
        while stop > begin:
            ids[stop] = chosen[stop]
            stop = int(back[stop])
    at = bounds[1:][filled & (lengths <= _LONG)]
    while len(at):
        ids[at] = chosen[at]
        at = back[at]
        at = at[at > begins[np.minimum(at, len(data) - 1)]]
    for stop in np.flatnonzero(ids == -1):
        span = data[back[stop] : stop]
        if (vocabulary.byte_ids[span] >= 0).all():
            ids[back[stop] + 1 : stop + 1] = vocabulary.byte_ids[span]
        else:
            ids[stop] = vocabulary.unknown
    used = ids != -2
    return ids[used], np.concatenate([[0], np.cumsum(used)])[bounds + 1]


def gather(values: np.ndarray, offsets: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` between ``offsets``, put together in ``order``, and the new
    offsets."""
    lengths = np.diff(offsets)[order]
    ends = np.append(0, np.cumsum(lengths))
    return values[np.repeat(offsets[:-1][order] - ends[:-1], lengths) + np.arange(ends[-1])], ends


def encoded(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts and the offsets between them."""
    plain, ends = utf8(pc.replace_substring(texts.cast(pa.large_string()), MARKER, " "))
    filled = np.diff(ends) > 0
    data = np.insert(plain, ends[:-1][filled], 32)
    heads = ends + np.append(0, np.cumsum(filled))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[heads[:-1][filled]] = True
    bounds = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    distinct = words.dictionary_encode()
    ids, offsets = segment(*_flat(distinct.dictionary), vocabulary)
    out, word_ends = gather(ids, offsets, distinct.indices.to_numpy())
    return out, word_ends[np.searchsorted(bounds, heads)]


def _flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(values) + 1]
    return np.frombuffer(data, np.uint8)[: ends[-1]], ends


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole text; none for null or empty."""
    shared = sent(docs.sparkSession, vocabulary)

    def work(texts: pa.Array) -> list:
        ids, ends = encoded(texts, shared())
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))]

    return annotate(docs, "text", {"ids": T.ArrayType(T.IntegerType())}, work, keep, limit=_SLICE)


def decode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text of each list in ``ids``; no ids give an empty
    text. Bytes that form no character become replacement characters."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.texts)

    def work(lists: pa.Array) -> list:
        texts = shared.value
        table = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        ids = lists.flatten().to_numpy()
        data, ends = gather(table, offsets, ids)
        rows = ends[np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))]
        whole = data.tobytes()
        return [pa.array([whole[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(rows[:-1], rows[1:], strict=True)], pa.string())]

    return annotate(docs, "ids", {"decoded": T.StringType()}, work, keep)
