"""The corpus operators over a folder of tables: each function takes a session and the
folder that holds ``documents.parquet`` and the tables named in its description."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import (
    decontamination,
    fill_in_middle,
    fingerprints,
    licences,
    near_duplicates,
    periodic_runs,
    personal_data,
    repeated_passages,
    token_counts,
    toxicity,
    training_order,
    transducer,
    word_encoding,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = _tokenizer("word_bpe_49k.json")
    decoded = word_encoding.decode(word_encoding.encode(_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, held against an edited form and the next document."""
    return fingerprints.edited_likeness(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4, percent=85)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, without these passages."""
    docs = _table(spark, folder, "documents")
    return repeated_passages.shortened(docs, repeated_passages.repeated_passages(docs))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.licence_notices(_table(spark, folder, "documents"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return decontamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order."""
    path = _tokenizer("byte_bpe_50k.json")
    return training_order.training_shards(_table(spark, folder, "documents"), path, end_token=50_256)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the kinds of fixed form, a digest of their
    spans, and all spans."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(personal_data.BASE))
    return found.select(
        "doc_id", *(of(kind) for kind in personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged to fill in a middle: where they are cut, and digests of the new
    texts and of the originals put together again."""
    stored = fill_in_middle.store(_table(spark, folder, "documents"))
    return fill_in_middle.fill_in_middle(stored, seed=7).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        fill_in_middle.output_sha256("output").alias("output_sha256"),
        fill_in_middle.restored_sha256("output", "form").alias("restored_sha256"),
    )


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids by a file of ranks, and of the bytes that they stand for."""
    path = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = transducer.decode_documents(transducer.encode_documents(_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def summarised_runs(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` the number of its runs of repeated words, the one that repeats most
    often, and digests of all runs (lines ``start,length,period``) and of the text without
    repetitions."""
    found = periodic_runs.periodic_runs(docs).withColumn("most", periodic_runs.strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
