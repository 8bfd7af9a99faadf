"""Fill-in-the-middle, secrets and spelling variants against plain Python.

All texts, keys and words here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from stockledger.llm import fill_middle, queries, secret_scan, spelling

ODD = [None, "", " \n\t ", "a", "é\n🙂", "x" * 300_000, "has <S> inside", "<P>", "tail <", "M> <S", "\x00 \r\n"]
TEXT = "doc_id long, text string, output string, secrets int"


def texts_of(spark, texts, start=0):
    rows = [(start + i, t, "old", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id at all", "old", 7)], TEXT).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder whose documents hold odd texts and made-up secrets."""
    rng = Random(4)
    letters = "ab =:\n<>é\"'"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [f'{"".join(rng.choices(letters, k=9))}{name}{mark}{"".join(rng.choices("ab01-=.", k=n))}' for n in range(1, 9)
              for name in ("Token", "api_key", "PASSWD", "apikey'", "ſecret", "secret:token") for mark in (" = ", ":", '="', "==")]
    texts += ["x AKIA" + "A1" * k + "b" for k in (3, 7, 8, 9)] + ["0123456789abcdef" * 2 + "G" + "f" * k for k in (23, 24)]
    path = tmp_path_factory.mktemp("texts")
    texts_of(spark, texts).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_middles_are_cut_where_the_hashes_say(spark, folder):
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}
    forms = Counter()
    for row in queries.filled_middles(spark, folder).collect():
        text = texts[row.doc_id]
        digits = sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digits[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        want = {
            "plain": text,
            "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
            "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}",
        }[form]
        sizes = (None, None) if form == "plain" else (a, b - a)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (len(text), form, *sizes)
        assert row.output_sha256 == sha256(want.encode()).hexdigest()
        assert row.restored_sha256 == sha256(text.encode()).hexdigest()
        forms[form] += 1
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 9


def test_long_texts_are_matched_in_stretches(monkeypatch):
    text = "one  two\nthree 🙂 " * 50
    patterns = [fill_middle.regex.compile(f"({unit})*", fill_middle.regex.DOTALL) for unit in (".", r"\s*\S+\s*?", r"\w+")]
    whole = [list(fill_middle.unit_ends(text, p)) for p in patterns]
    assert whole[0] == list(range(1, len(text) + 1)) and len(whole[1]) == 200 and not whole[2]
    monkeypatch.setattr(fill_middle, "STRETCH", 37)
    assert [list(fill_middle.unit_ends(text, p)) for p in patterns] == whole


def test_middles_may_be_cut_between_words(spark):
    docs = texts_of(spark, ["one two  three\nfour " * 20] * 40 + ODD)
    rows = fill_middle.transform(docs, unit=r"\s*\S+\s*?", plain=0)
    assert Counter(rows.columns) == Counter([*docs.columns, "n_units", "form", "prefix_chars", "middle_chars"])
    got = rows.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert all(r.back == (r.text or "") for r in got)
    words = [r for r in got if r.text and r.text.startswith("one") and r.form != "plain"]
    assert words and all(re.search(r"(^|\S)$", r.text[: r.prefix_chars]) for r in words)


def test_known_secrets_are_those_of_the_patterns(spark, folder):
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}
    key = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in k) for k in ("password", "passwd", "secret", "token", "api_?key"))
    shapes = [(f"({key})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6), ("(AKIA[A-Z0-9]+)", 1, 20), ("([0-9a-f]+)", 1, 24)]
    total = Counter()
    for row in queries.found_secrets(spark, folder).collect():
        want = []
        for place, (pattern, group, least) in enumerate(shapes):
            want += [(m.start(), place, m.end()) for m in re.finditer(pattern, texts[row.doc_id]) if len(m.group(group)) >= least]
        listed = ",".join(f"{('assign', 'access', 'hex')[place]}:{start}:{end}" for start, place, end in sorted(want))
        counts = [sum(place == k for _, place, _ in want) for k in range(3)]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
        total.update(dict(enumerate(counts)))
    assert min(total[k] for k in range(3)) > 0


def test_new_strings_beside_telling_words_are_secrets(spark):
    rng = Random(7)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 44))) + "7" for _ in range(60)]
    secret = [f"Authorization: Bearer {k}\nAccept: text" for k in keys[:30]]
    secret += [f"my login on the server was {k} and again {k}" for k in keys[30:]]
    clean = [f"the commit id {k} is in the log" for k in keys] + [
        "authorization_callback_handler_v2 = register(authorization_handler2)", "key: /usr/local/share/certificates2/module",
        "private key placeholder your_api_key_here0123456789", "the key Donaudampfschifffahrtsgesellschaft", "token count 12345678901234567890",
    ]
    docs = texts_of(spark, secret + clean + ODD)
    rows = secret_scan.scan(docs)
    assert rows.columns == ["doc_id", "text", "output", "secrets"]
    got = {r.doc_id: [r.text[s.start : s.end] for s in r.secrets] for r in rows.collect() if r.doc_id is not None}
    assert sum(keys[i] in got[i] for i in range(60)) >= 57
    assert not any(got[i] for i in range(60, len(got)))


def brute_variants(counts, ratio=5):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    rows = {}
    for word, n in counts.items():
        close = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = close[0][1] if close and -close[0][0] >= ratio * n else None
        rows[word] = [form, word, n, len(close), counts.get(form)]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize(("tile", "block"), [(2048, 256), (5, 3)])
def test_variants_match_all_pairs(spark, monkeypatch, tile, block):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = Random(tile)
    pool = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([1, 2, 3, 9, 20, 60, 400]) for _ in range(250)}
    pool |= {"z" * 40_000: 3, "z" * 39_999 + "y": 20, "": 9}
    rows = [(w,) for w, n in pool.items() for _ in range(n)] + [(None,)] * 5
    got = spelling.variants(spark.createDataFrame(rows, "word string").repartition(4), least_letters=2, least_count=2).collect()
    want = brute_variants({w: n for w, n in pool.items() if len(w) >= 2 and n >= 2})
    assert len(got) == len(want)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want


def test_words_are_runs_of_letters(spark):
    docs = texts_of(spark, ["Ab-cÀÉ ÿx×y 12z", None, "", "ŁódźA"])
    got = Counter((r.doc_id, r.word) for r in spelling.words(docs).collect() if r.doc_id is not None)
    assert got == Counter([(0, w) for w in ("ab", "cÀÉ", "ÿx×y", "z")] * 2 + [(3, "ód"), (3, "a")])


def test_empty_tables(spark):
    none = texts_of(spark, ["a"]).limit(0)
    assert fill_middle.transform(none).count() == secret_scan.scan(none).count() == 0
    assert spelling.variants(spelling.words(none)).count() == 0
