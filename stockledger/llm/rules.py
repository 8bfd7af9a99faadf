"""Quality rules as a ledger of bits.

Every rule is evaluated once for each document. The ledger keeps the measurements and
one integer whose bits say which rules the document broke. A policy is a versioned set
of rules; applying one, or asking what a rule costs, reads the bits and never the texts.

All work is built-in column functions over one scan. Counts of a document come from
arrays inside its own row, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.texts import WORD

WINDOW = 8
#: Distinct words are counted anew in each stretch of so many words, as their share falls
#: when a text grows.
STRETCH = 10_000
SYMBOLS = "#*$%&|<>"

#: Each rule is true for a document that breaks it; its place in the table is its bit.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: F.col("n_words") < 20,
    "repeated_passages": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "few_distinct_words": lambda: 10 * F.col("n_distinct_words") < F.col("n_words") - 200 * F.ceil(F.col("n_words") / STRETCH),
    "shouting": lambda: 10 * F.col("n_capitals") > 5 * F.col("word_chars"),
}


@dataclass(frozen=True)
class Policy:
    """Documents that break any of ``rules`` are dropped."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_passages"))
STRICT = Policy("strict", tuple(RULES))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _distinct_words(words: Column) -> Column:
    """Distinct words of each stretch of ``STRETCH`` words, summed."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda n, i: n + F.size(F.array_distinct(F.slice(words, i, STRETCH))))


def _repeated_words(words: Column) -> Column:
    """Words inside some window of ``WINDOW`` words that occurs twice or more."""

    def covered(windows: Column) -> Column:
        # Windows sorted by hash and place: equal neighbours are repeats. Their places in
        # order each cover up to the next one, or a whole window.
        paired = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(paired, lambda p: F.filter(
            F.transform(p, lambda x, k: F.when(
                (x["h"] == F.try_element_at(p, (k + 2).cast("int"))["h"])
                | ((k > 0) & (x["h"] == F.get(p, k - 1)["h"])), x["i"])),
            lambda i: i.isNotNull()))
        return F.aggregate(
            F.array_sort(repeats), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["at"])).alias("n"), i.alias("at")),
            lambda a: a["n"])

    def windows_of(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(w) - WINDOW + 1)
        return F.transform(places, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def count(w: Column) -> Column:
        return let(windows_of(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return let(words, lambda w: F.when(F.size(w) > WINDOW, count(w)).otherwise(0))


def ledger(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): the measurements and ``failures``,
    whose bits follow ``RULES``. A null text has no words and breaks the rules that an
    empty one breaks."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    measured = docs.select(
        "doc_id",
        let(words, lambda w: F.struct(
            F.size(w).alias("n_words"),
            _distinct_words(w).alias("n_distinct_words"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")).alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("l"),
    )
    counts = measured.select(
        "doc_id",
        *[F.col(f"w.{c}").cast("long").alias(c) for c in ("n_words", "n_distinct_words", "n_repeat_words")],
        *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_capitals")],
        F.col("l.n").cast("long").alias("n_lines"),
        (F.col("l.n") - F.col("l.d")).cast("long").alias("n_dup_lines"),
    )
    bits = [F.when(rule(), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return counts.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: the documents that break it, and those that only it
    drops, which a policy without it would keep. The ledger is first summed by distinct
    bits, of which there are at most 2 to the number of rules."""
    by_bits = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    each = [F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules]
    broken = F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
    alone = F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0))
    return (
        by_bits.select("*", F.explode(F.array(*each)).alias("r"))
        .groupBy(F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
        .agg(broken.cast("long").alias("broken"), alone.cast("long").alias("dropped_alone"))
    )
