"""Each operator applied to the whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import (
    fill_middle, jaccard_join, language_id, main_text, mixing, neighbours, quality, rules, secret_scan, sentencepiece, sharding, toxicity,
)
from stockledger.llm.texts import crc_mod
from stockledger.sources.tables import cut_lineage, new_output_path, table_path

SHARDS = 24
#: A vocabulary with byte pieces, in the folder that TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, the rules it broke, and whether the strict policy
    keeps it."""
    rows = rules.ledger(table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.passes(rules.BASE)).alias("base_failed"), rules.passes(rules.STRICT).alias("kept"),
        "failures", F.lit(rules.STRICT.version).alias("policy"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; the slot map is stored with the
    results."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    sized = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    keys = ["doc_id", "text_crc32"]
    rows = cut_lineage(sharding.slotted(sized, keys))
    measured = sharding.measure(rows)
    copied = sharding.heavy_copies(rows, keys, measured, SHARDS)
    if copied:
        rows = cut_lineage(sharding.slotted(rows, keys, copied=copied))
        measured = sharding.measure(rows)
    slots = sharding.assign(measured, SHARDS)
    sharding.store(spark, slots, 1, new_output_path(spark, "slot_map"))
    return sharding.place(rows, slots, [*keys, "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with weights 5, 2, 1 over the sources
    and at most three epochs of any."""
    docs = table(spark, folder, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", mixing.words().alias("size")))
    return mixing.take(sized, mixing.plan(sized)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("part")).cast("long").alias("taken"), "source")


def assessed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by both views, and whether it is kept."""
    docs = table(spark, folder, "documents")
    return quality.assess(docs, quality.fit(docs, table(spark, folder, "labels")), ["doc_id"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels."""
    docs, held_out = table(spark, folder, "documents"), crc_mod("doc_id", 5) == 0
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs, held_out = table(spark, folder, "documents"), crc_mod("doc_id", 4) == 2
    models = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, models, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(table(spark, folder, "pages"), keep=["page_id", "url"])


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back."""
    vocabulary = sentencepiece.load(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    ids = sentencepiece.encode(table(spark, folder, "documents"), vocabulary, ["doc_id", "text"])
    return sentencepiece.decode(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its group of near copies."""
    return jaccard_join.groups(table(spark, folder, "documents").select("doc_id", "text"))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged to fill in its middle, as digests of the new text and of the
    text restored from it."""
    rows = fill_middle.transform(table(spark, folder, "documents"), ["doc_id"])
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known shape every document holds, and where all secrets are."""
    rows = secret_scan.scan(table(spark, folder, "documents"), ["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.NOVEL)

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select(
        "doc_id", *map(number, secret_scan.SHAPES), F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"))
