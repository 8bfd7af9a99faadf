"""The text operators against brute force, exact round trips and held-out accuracy.

All texts, pages and insults here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockledger.llm import (
    jaccard_join, language_id, linear, main_text, mixing, neighbours, quality, rules, sentencepiece, sharding, toxicity,
)
from stockledger.llm.labelled_pages import MAIN, labelled_pages
from stockledger.llm.queries import VOCABULARY
from stockledger.llm.texts import utf8, word_hashes, word_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "a", "123 456", "é x\n\n a", "z" * 50_000, "one two three four", "  \x00 🙂"]


def prose(rng: Random, n: int, stems: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(stems, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(5)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    for base in list(texts[:20]):
        words = base.split()
        for _ in range(2):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += texts[:5] + ["A line\nA line\n" + texts[0], texts[1].upper()] + ODD
    rows = [(i, t, ["xx", "yy", None][i % 3], ["s1", "s2", "s3", None][i % 7 % 4], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here at all", None, "s1", 1)], DOCS).repartition(3)


def test_rule_counts_match_plain_python(docs):
    for row in rules.ledger(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = WORD.findall(row.text or "")
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        want = len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == want


def test_few_distinct_words_at_any_length(spark):
    rng = Random(8)
    sizes = [(pool, n) for pool in (25_000, 500) for n in (9_000, 12_000, 300_000)]
    rows = [(i, " ".join(f"word{rng.randrange(pool)}" for _ in range(n))) for i, (pool, n) in enumerate(sizes)]
    bit = 1 << list(rules.RULES).index("few_distinct_words")
    got = {r.doc_id: r.failures & bit > 0 for r in rules.ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: pool == 500 for i, (pool, _) in enumerate(sizes)}


def test_ablations_count_the_documents_only_one_rule_drops(docs):
    rows = rules.ledger(docs)
    bits = [r.failures for r in rows.select("failures").collect()]
    for r in rules.ablations(rows, rules.STRICT).collect():
        bit = 1 << list(rules.RULES).index(r.rule)
        assert (r.broken, r.dropped_alone) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_similar_documents_match_all_pairs(docs, monkeypatch):
    rows = [r for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    sets = {}
    for r in rows:
        words = WORD.findall((r.text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[b] = min(label[a], label[b])
    want = {i: (len(sets[i]), label[i]) for i in sets}
    got = jaccard_join.groups(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    monkeypatch.setattr(jaccard_join, "PART_SETS", 2)  # clusters in parts, with strays between them
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.groups(docs).collect() if r.doc_id is not None} == want


def test_one_document_of_each_group_of_copies_is_kept(spark):
    rng = Random(6)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(None, a), (None, a + " more"), (7, b), (7, b), (None, b), (3, b + " more"), (5, c), (5, c), (8, d), (None, prose(rng, 60))]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows], DOCS).repartition(3)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    got = got.collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, 3, 5, 8]
    assert len({r.text[:40] for r in got}) == 5


def test_mix_meets_targets_and_repeats(docs):
    sized = docs.select("doc_id", "source", mixing.words().alias("size"))
    plan = mixing.plan(sized)
    taken = mixing.take(sized, plan).withColumn("taken", F.col("whole") * F.col("size") + F.col("part"))
    total = sized.agg(F.sum("size")).first()[0]
    by = {r.source: r for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size")).collect()}
    assert sum(r.target for r in by.values()) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 3 * r.size + 1e-6 for r in by.values())
    assert taken.where("taken > 3 * size").count() == 0
    mix = mixing.mixed(docs, plan)
    assert mix.columns == docs.columns
    assert mix.agg(F.sum(mixing.words())).first()[0] == sum(r.taken for r in by.values())


def test_shards_are_even_and_edits_move_few_slots(spark, docs, tmp_path):
    rows = sharding.slotted(docs.select("doc_id", F.lit(10).cast("long").alias("size")), ["doc_id"], 64)
    slots = sharding.assign(sharding.measure(rows, 64), 4)
    placed = sharding.place(rows, slots, ["doc_id"]).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect()
    assert all(r.s == list(range(len(r.s))) for r in placed)
    sharding.store(spark, slots, 1, str(tmp_path / "map"))
    assert sharding.load(spark, 1, str(tmp_path / "map")) == slots
    grown = sharding.rebalance(slots, 5)
    moved = [b for a, b in zip(slots, grown, strict=True) if a.shard != b.shard]
    held = [sum(s.bytes for s in grown if s.shard == k) for k in range(5)]
    assert max(held) - min(held) <= max(s.bytes for s in slots)
    assert sum(s.bytes for s in moved) < 0.4 * sum(held)


def test_pieces_round_trip_and_are_the_best_cut(spark, docs):
    vocabulary = sentencepiece.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    got = sentencepiece.decode(sentencepiece.encode(docs, vocabulary), vocabulary).collect()
    assert all(r.decoded == (r.text or "") for r in got)
    pieces = {t: i for i, t in enumerate(vocabulary.texts) if i not in set(vocabulary.byte_ids.tolist())}
    for text in ["the  theatre of war", "enough", "ababab"]:
        data = (" " + text).encode()
        best = [0.0] + [-np.inf] * len(data)
        for end in range(1, len(data) + 1):
            best[end] = max(best[s] + vocabulary.scores[pieces[data[s:end]]] for s in range(end) if data[s:end] in pieces)
        ids, _ = sentencepiece.encoded(pa.array([text]), vocabulary)
        assert vocabulary.scores[ids].sum() == pytest.approx(best[-1])


def test_languages_are_told_apart(spark):
    rng = Random(3)
    rows = [(i, prose(rng, 40, ["abcdef", "efghij"][i % 2]), ["aa", "bb"][i % 2]) for i in range(80)]
    labelled = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string")
    asked = spark.createDataFrame(rows[60:] + [(90 + i, t, None) for i, t in enumerate(ODD)], labelled.schema)
    got = {r.doc_id: r for r in language_id.identify(asked, language_id.fit(labelled)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[60:])
    assert all((got[90 + i].lang_pred == "und") == (not re.search(r"[^\W\d_]", t or "")) for i, t in enumerate(ODD))
    empty = language_id.fit(labelled.limit(0))
    assert {r.lang_pred for r in language_id.identify(asked, empty).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    text, model = "abracadabra", "cadabrxab"
    codes = np.array([ord(c) for c in text], np.uint32)
    got = language_id.phrase_counts(codes, np.array([0, len(text)]), language_id.automaton(np.array([ord(c) for c in model], np.uint32)))
    phrases, at = 0, 0
    while at < len(text):
        phrases, at = phrases + 1, next(k for k in range(len(text), at, -1) if text[at:k] in model or k == at + 1)
    assert got[0] == phrases


def test_toxic_words_are_found_in_unseen_documents(spark):
    rng = Random(9)
    bad = lambda i: f" {rng.choice(['grumblefink', 'snotwaffle'])} " if i % 4 == 0 else " "
    rows = [(i, "".join(prose(rng, 9) + bad(i) for _ in range(6)), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame(rows[300:] + [(900 + i, t, None) for i, t in enumerate(ODD)], labelled.schema)
    got = toxicity.score(asked, toxicity.fit(labelled, labelled)).collect()
    right = [r.predicted == r.toxic for r in got if r.toxic is not None]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 for r in got)


def test_rare_insults_are_found_in_unseen_documents(spark):
    rng = Random(12)
    insults = ["".join(rng.choices("mnopqrstuvwxyz", k=10)) for _ in range(250)]  # each in under 1% of the toxic texts
    texts = [" ".join(prose(rng, 12) + (" " + rng.choice(insults) if i % 3 == 0 else "") for _ in range(2)) for i in range(4800)]
    rows = [(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)]
    labelled, asked = (spark.createDataFrame(part, "doc_id long, text string, toxic int") for part in (rows[:3900], rows[3900:]))
    got = toxicity.score(asked, toxicity.fit(labelled, labelled)).collect()
    assert sum(r.predicted for r in got if r.toxic) >= 0.9 * sum(r.toxic for r in got)
    assert sum(r.predicted for r in got if not r.toxic) <= 0.05 * len(got)


def test_co_trained_views_reject_junk(spark):
    rng = Random(2)
    texts = [prose(rng, 60) if i % 3 else " ".join(w + "$$%" for w in prose(rng, 60).split()) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in enumerate(texts)] + [(900 + i, t, None, None, 0) for i, t in enumerate(ODD)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality.assess(docs, quality.fit(docs, labels)).collect()}
    assert sum(got[i] == (i % 3 > 0) for i in range(150, 300)) >= 145
    assert not got[900] and not got[901]


def test_main_text_of_unseen_pages(spark):
    extractor, right, total = main_text.Extractor(main_text.train(labelled_pages())), 0, 0
    for page in labelled_pages(100, seed=99):
        blocks = main_text.blocks(page)
        want = [b.text.startswith(MAIN) for b in blocks]
        for b in blocks:
            b.text = b.text.removeprefix(MAIN).strip() or "."
        right += sum(a == b for a, b in zip(want, extractor.labels(blocks), strict=True))
        total += len(want)
    assert right >= 0.97 * total
    page = "<nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>One\n two.<script>x='</p>'</script><p>Three.</article><footer>&copy; me</footer>"
    assert extractor.text(page) == "T & U\nOne two.\nThree."
    assert [extractor.text(x) for x in (None, "", "<", "<p", "<!--")][:2] == ["", ""]


@pytest.mark.parametrize("icon", [
    "<svg-icon name=a></svg-icon>", "<svg-icon name=a />", "<style-guide></style-guide>", "<script-note></script-note>",
    '<svg class="a>b"/>', "<svg />", "<svg/>", "<svg><title>no</title><path d='M0'/></svg>", "<svg\nid=a><text>no</text></svg >",
    "<svg><foreignObject><p>no</p></foreignObject><text>no</text></svg>", "<a href=x><svg><path d='M0'></a>", "<script>no</script x>",
])
def test_text_after_an_icon_is_kept(icon):
    page = f"<article><div>{icon}</div><p>One two.</p><p>Three {icon}</p><p>four.</p></article><p>Five.</p><svg></svg><p>Six.</p>"
    assert [b.text for b in main_text.blocks(page)] == ["One two.", "Three", "four.", "Five.", "Six."]


def test_neighbours_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 16)).round(3)
    vectors[50:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    exact = np.array([r[1] for r in rows[:600]], np.float32).astype(float)
    found = 0
    for query in range(0, 600, 20):
        products = (exact * exact[query]).sum(1)
        products[query] = -np.inf
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(abs(r.score - products[r.vec_id]) < 1e-12 for r in own)
        found += len({r.vec_id for r in own} & set(np.lexsort((np.arange(600), -products))[:20].tolist()))
    assert found >= 0.9 * 30 * 20


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert rules.ledger(none).count() == jaccard_join.groups(none).count() == 0
    sized = none.select("doc_id", "source", mixing.words().alias("size"))
    assert mixing.take(sized, mixing.plan(sized)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.assess(none, quality.fit(none, labels)).count() == 0
    assert toxicity.score(none, toxicity.fit(none, labels)).count() == 0


def test_logistic_with_one_class_gives_its_share():
    model = linear.fit(np.zeros((3, 2)), np.ones(3))
    assert linear.sigmoid(model.margin(np.zeros((1, 2))))[0] > 0.5


def test_a_rare_source_teaches(spark, monkeypatch):
    """Junk of one kind is labelled; another kind of junk comes from one source only."""
    rng = Random(21)
    good = [prose(rng, 60) for _ in range(900)]
    rows = [(i, t, "aa", "plain", len(t)) for i, t in enumerate(good)]
    rows += [(1000 + i, " ".join(w + "$$%" for w in prose(rng, 60).split()), "aa", "shop", 1) for i in range(100)]
    rows += [(2000 + i, " ".join(w + "$$%" for w in prose(rng, 20, "0123456789").split()), "aa", "rare", 1) for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    labels = spark.createDataFrame([(i, 1) for i in range(80)] + [(1000 + i, 0) for i in range(80)], "doc_id long, quality int")
    taught, learn = [], quality._sure

    def watched(*args):
        taught.append(learn(*args))
        return taught[-1]

    monkeypatch.setattr(quality, "_sure", watched)
    quality.fit(docs, labels, surest=5)
    rare = 1 + quality.crc32(b"rare") % (quality.GROUPS - 1)
    assert taught and all((pages[1][:, rare] == 1).any() for found in taught for pages, _ in found)


def test_document_views_need_memory_for_stretches_only():
    line = "Some words of a text made up for this test, 12 of them\n"
    texts = pa.array([line * 30_000, None, "", line * 2, "one" * 200_000 + " more"])
    whole = utf8(texts)
    starts, stops, _ = word_spans(*whole)
    alone = [word_hashes(whole[0][a:b], np.array([0]), np.array([b - a]))[0] for a, b in zip(starts[-40:], stops[-40:], strict=True)]
    assert word_hashes(whole[0], starts, stops)[-40:].tolist() == alone
    tracemalloc.start()
    quality.content_view(texts)
    quality.metadata_view(texts, pa.array([None] * 5, pa.string()), pa.array(["en"] * 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(whole[0])
