"""What the queries over a folder return, compared with plain Python, on small tables that
hold nulls, repeated rows and columns with clashing names."""

from __future__ import annotations

import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockledger.llm import mixing, queries, sentencepiece, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "one two # three | four", "a\nb\na\n\n\na", "é 🙂 " * 40]


def sentence(rng: Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 documents of four sources, one of them null, and 600 copies of one more row."""
    rng, path = Random(5), tmp_path_factory.mktemp("tables")
    made = [*ODD, *(sentence(rng, rng.randint(1, 120)) for _ in range(294))]
    rows = [(i, t, "en", rng.choice(["a", "a", "a", "b", "Z", None]), len(t or "")) for i, t in enumerate(made)]
    rows += [(999, "the same words again", "en", "b", 20)] * 600
    spark.createDataFrame(rows, DOCS).coalesce(1).write.parquet(str(path / "documents.parquet"))
    return str(path), rows


def test_repeated_rows_are_spread_over_the_shards(spark, folder):
    path, rows = folder
    got = queries.sharded_documents(spark, path).collect()
    facts = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == facts
    held, places = Counter(), defaultdict(list)
    for r in got:
        held[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert set(held) == set(range(queries.SHARDS))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(held.values()) - min(held.values()) <= max(r.size for r in got)


def test_targets_follow_the_weights(spark, folder):
    path, rows = folder
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle((5, 2, 1)), strict=False))
    total, clamped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in clamped)
        level = left / sum(w for s, w in weights.items() if s not in clamped)
        above = {s for s, w in weights.items() if s not in clamped and w * level > 3 * sizes[s]}
        if not above:
            break
        clamped |= above
    want = {s: 3 * sizes[s] if s in clamped else w * level for s, w in weights.items()}
    got = queries.mixed_sources(spark, path).collect()
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source] and r.taken <= 3 * r.size
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_a_mix_keeps_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(folder[0] + "/documents.parquet")
    plan = mixing.plan(docs.select("doc_id", "source", mixing.words().alias("size")))
    names = ["size", "target", "whole", "part", "source_size", "_place", "_source", "_text", "_doc", "a.b", "c`d", "last_range"]
    more = docs.select("*", *(F.lit(k).alias(name) for k, name in enumerate(names)))
    mix = mixing.mixed(more, plan)
    assert mix.columns == more.columns
    plain = Counter(map(tuple, mixing.mixed(docs, plan).collect()))
    assert Counter(tuple(r)[: len(docs.columns)] for r in mix.collect()) == plain
    assert {tuple(r)[len(docs.columns) :] for r in mix.collect()} == {tuple(range(len(names)))}


def test_rule_measurements(spark, folder):
    path, rows = folder
    got = {r.doc_id: r for r in queries.quality_rules(spark, path).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_long_words_are_cut_like_short_ones(monkeypatch):
    pieces = {b" ": 0, b"a": 1, b"ab": 2, b"ba": 3, b"aba": 4, b"b": 5, b"abab": 6}
    scores = -sentencepiece.np.array([1.0, 3.0, 3.5, 3.25, 4.0, 2.5, 7.0])
    vocabulary = sentencepiece.Vocabulary(
        sentencepiece.double_array(pieces), scores, [*pieces], sentencepiece.np.full(256, -1, sentencepiece.np.int32), 7)
    rng = Random(8)
    words = pa.array(["".join(rng.choices("aab?", k=n)) for n in (1, 5, 40, 300)] + ["", None, "ab " * 50])
    want = [x.tolist() for x in sentencepiece.encoded(words, vocabulary)]
    for long in (0, 1, 7, 1000):
        monkeypatch.setattr(sentencepiece, "_LONG", long)
        assert [x.tolist() for x in sentencepiece.encoded(words, vocabulary)] == want


def test_values_reach_workers_without_the_package(spark, tmp_path):
    """What is sent to tasks can be read where the package can't be imported."""
    vocabulary = sentencepiece.Vocabulary(sentencepiece.double_array({b" ": 0}), sentencepiece.np.zeros(1), [b" "], sentencepiece.np.zeros(256), 0)
    get = texts.sent(spark, vocabulary)
    assert get().texts == [b" "] and get() is get()
    (tmp_path / "value").write_bytes(texts.cloudpickle.dumps(vocabulary))
    code = "import pickle, sys; v = pickle.load(open(sys.argv[1], 'rb')); assert v.texts == [b' '] and 'stockledger' not in sys.modules"
    subprocess.run([sys.executable, "-c", code, str(tmp_path / "value")], check=True, cwd=tmp_path, env={"PYTHONSAFEPATH": "1"})
