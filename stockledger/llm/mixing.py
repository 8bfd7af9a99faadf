"""Mixing sources to target weights by capped water-filling.

Every source asks for its weight's share of the mix. One that would be repeated more
than ``most_epochs`` times is clamped there, and what it can't give is shared among the
others by weight, until no source is above its limit. A source's documents are then
repeated whole as often as its target allows; the remaining fraction goes to documents
in a seeded order, the last of which is cut to the words still missing.

All work is built-in column functions. The seeded order is a hash cut into ranges, so
only the range where a source's fraction ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.texts import WORD
from stockledger.operators.numbering import dense_number
from stockledger.sources.tables import cut_lineage

_RANGES = 4096
#: Up to so many sources their plan is sent to all tasks; more are joined by a shuffle.
_FEW_SOURCES = 50_000


def words(text: str = "text") -> Column:
    """The number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``. Sources in code point order, null
    last, take the weights in turn, repeating."""
    named = dense_number(sizes.where(F.col("source").isNotNull()), "source", "place")
    last = F.lit(named.count() + 1).cast("long")
    placed = named.unionByName(sizes.where(F.col("source").isNull()).withColumn("place", last))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = cut_lineage(placed.withColumn("weight", weight.cast("double")).withColumn("most", most_epochs * F.col("source_size")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        above = F.col("most") < F.col("weight") * level
        row = sources.agg(
            F.sum(F.when(above, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count(F.when(above, 1)).alias("clamped"),
        ).first()
        if row.clamped == clamped or not row.weight:
            break
        level, clamped = (total - row.given) / row.weight, row.clamped
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: float = 3, seed: int = 1) -> DataFrame:
    """What to take of each source of ``sized`` (doc_id, source, size): ``target`` words,
    ``whole`` repetitions of all documents, and the range of the seeded order in which the
    rest ends, with the words it still gives."""
    ranges = sized.groupBy("source", F.pmod(_place(seed), F.lit(_RANGES)).alias("range")).agg(F.sum("size").alias("words"))
    ranges = cut_lineage(ranges)
    aims = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    aims = aims.withColumn("whole", F.floor(epochs)).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ends = (
        ranges.withColumn("before", before).withColumnRenamed("source", "_source")
        .join(aims.select("source", "rest"), F.col("_source").eqNullSafe(F.col("source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("_source", F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("last_words"))
    )
    return cut_lineage(aims.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "whole",
        F.coalesce("last_range", F.when(F.col("rest") > 0, _RANGES).otherwise(-1)).alias("last_range"),
        F.coalesce("last_words", F.lit(0)).alias("last_words"),
    ))


def take(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` (with doc_id, source and ``size``) with ``source_size``, ``target``, ``whole``
    repetitions, and ``part``: the words of one more, possibly cut, repetition. The seed
    is the plan's."""
    facts = plan.withColumnRenamed("source", "_source")
    if plan.limit(_FEW_SOURCES + 1).count() <= _FEW_SOURCES:  # a large source then stays where it is
        facts = F.broadcast(facts)
    rows = docs.withColumn("_place", _place(seed)).join(facts, F.col("source").eqNullSafe(F.col("_source")), "left")
    at = F.pmod(F.col("_place"), F.lit(_RANGES))
    clear = rows.where(at != F.col("last_range")).withColumn(
        "part", F.when(at < F.col("last_range"), F.col("size")).otherwise(F.lit(0).cast("long")))
    order = Window.partitionBy("source").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("last_words") - F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = rows.where(at == F.col("last_range")).withColumn("part", F.least(F.greatest(left, F.lit(0)), F.col("size")))
    return clear.unionByName(cut).drop("_place", "_source", "last_range", "last_words")


def mixed(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as ``plan`` takes it, with the
    columns of ``docs``, whatever their names. A repetition that is cut keeps its first words
    and the white space before them. Null and empty texts have no words; they come as often
    as their source is repeated whole."""
    # The documents travel as one struct, so none of their columns meets one of the plan's.
    own = F.struct(*(F.col("`" + c.replace("`", "``") + "`") for c in docs.columns)).alias("_doc")
    taken = take(docs.select("doc_id", "source", words().alias("size"), own), plan, seed)
    text = F.col("_doc").getField("text")
    pieces = F.split(text, "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])", -1)
    start = F.array_join(F.slice(pieces, F.lit(1), F.col("part").cast("int")), "")
    copies = F.concat(
        F.array_repeat(F.lit(False), F.col("whole").cast("int")),
        F.when(F.col("part") > 0, F.array(F.col("part") < F.col("size"))).otherwise(F.array().cast("array<boolean>")),
    )
    rows = taken.withColumn("_cut", F.explode(copies)).withColumn("_text", F.when(F.col("_cut"), start).otherwise(text))
    n_chars = F.when(F.col("_cut"), F.length("_text").cast("long"))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = n_chars.otherwise(F.col("_doc").getField("n_chars"))
    return rows.select(*(new.get(c, F.col("_doc").getField(c)).alias(c) for c in docs.columns))
