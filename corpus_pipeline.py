"""From raw documents to a tokenized training corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return
the columns of ``docs``. ``folder`` holds the labels that the quality stage learns from.
``run`` writes each stage's result under the shared output folder and reads it back, so a
lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import jaccard_join, language_id, mixing, quality, sentencepiece
from stockledger.llm.queries import VOCABULARY, table
from stockledger.sources.tables import cut_lineage, new_output_path

#: Removed rows that may be sent to all tasks: some 100 MB.
MOST_LISTED = 1 << 22


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter."""
    named = language_id.identify(docs, language_id.fit(docs))
    return named.where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the co-trained classifiers reject."""
    return quality.assess(docs, quality.fit(docs, table(spark, folder, "labels"))).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, or any if
    none has an id. Rows are told apart by a number of their own, stored so that it stays
    the same, as ids may be missing or repeated."""
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    found = jaccard_join.groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    linked = cut_lineage(found.where(F.col("component_id") < F.col("doc_id")).select(F.col("doc_id").alias("_row"), "component_id"))
    members = linked.unionByName(linked.select(F.col("component_id").alias("_row"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = members.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    copies = cut_lineage(members.join(kept.select("first._row"), "_row", "left_anti").select("_row"))
    # Texts stay where they are while the list of removed rows fits in every task.
    listed = F.broadcast(copies) if copies.count() <= MOST_LISTED else copies
    return rows.join(listed, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until the sources have their share of the mix."""
    sized = docs.select("doc_id", "source", mixing.words().alias("size"))
    return mixing.mixed(docs, mixing.plan(sized))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its piece ids."""
    vocabulary = sentencepiece.load(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    return sentencepiece.encode(docs, vocabulary, ["doc_id", "lang", "source"])


STAGES = [
    ("identify_language", identify_language),
    ("classify_quality", classify_quality),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, f"corpus/{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
