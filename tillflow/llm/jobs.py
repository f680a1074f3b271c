"""Corpus jobs over the tables of a folder, one function (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    chat,
    filter_audit,
    language,
    mixing,
    near_dups,
    packing,
    prefix_bpe,
    quality_rules,
    repeats,
    secret_scan,
    toxicity,
    vector_dups,
    whitening,
)
from tillflow.llm.words import text_key


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is no earlier snapshot of another, as chat texts."""
    return chat.render(spark.read.parquet(f"{folder}/conversations.parquet"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixing.document_shares(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, the rules that it fails and whether it is kept."""
    entries = quality_rules.ledger(_documents(spark, folder))
    base = quality_rules.fails("base")
    return entries.withColumns({"base_failed": base, "kept": ~base & ~quality_rules.fails("prose-1")})


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into power-of-two sequences, with a checksum of each one's ids."""
    packed = packing.pack(_documents(spark, folder), os.environ["TOKENIZER_DIR"])
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans as kind:start:end."""
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    known = F.filter("spans", lambda s: s["kind"] != "other")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = {f"n_{kind}": F.size(of_kind(kind)).cast("long") for kind in ("assign", "access", "hex")}
    found = secret_scan.scan(_documents(spark, folder)).withColumns(counts)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _documents(spark, folder)
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = language.fit(docs.where(third != 1))
    labelled = language.predict(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every toxicity category for every document, and the verdict."""
    docs = _documents(spark, folder)
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.predict(docs.select("doc_id", "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it stands for the group."""
    docs = _documents(spark, folder)
    groups = near_dups.group(docs)
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return groups.withColumn("copy", repeats).select("doc_id", "class_id", (F.col("kept") & (F.col("copy") == 1)).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document before and after repeated passages go, with a hash of those left."""
    docs = _documents(spark, folder)
    plain = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    n_words = F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)
    own = docs.select("doc_id", text_key(docs).alias("node"), n_words.cast("long").alias("n_words"), F.sha2(plain, 256).alias("whole"))
    cleaned = repeats.cleaned_texts(docs).select("node", "n_removed", F.sha2("kept", 256).alias("cleaned"))
    return own.join(cleaned, "node", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cleaned", "whole").alias("kept_sha256"),
    )


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates every embedding has, and the group that they form."""
    return vector_dups.link(spark.read.parquet(f"{folder}/embeddings.parquet"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, for each language."""
    return filter_audit.audit(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight main components, each scaled to unit variance."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of the text decoded from them."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/{packing.FULL_FILE}"
    decoded = prefix_bpe.decode(prefix_bpe.encode(_documents(spark, folder), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
