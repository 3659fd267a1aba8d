"""A corpus made ready for training: toxic documents, near duplicates and documents with
benchmark passages go, personal data is masked, and what remains is encoded.

``STAGES`` lists the steps in order. Each takes the documents that the one before kept and
the folder of the tables, and returns documents with all their columns; the last returns
token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import decontamination, near_duplicates, personal_data, toxicity, word_encoding
from kassa.llm.texts import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = toxicity.scorer(spark, toxicity.train(docs, labels))
    return docs.filter(score("text") < toxicity.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, a null id
    being the largest. Of rows that repeat both its id and its text one stays; texts without
    words are no duplicates."""
    rows = near_duplicates.grouped(docs).filter("size > 0")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = rows.groupBy("component").agg(F.min(row).alias("first"))
    counted = rows.groupBy("component", "doc_id", "text_key").count().join(first, "component")
    others = counted.filter(row != F.col("first")).select("doc_id", "text_key")
    repeated = stored(counted.filter((row == F.col("first")) & (F.col("count") > 1)).select("doc_id", "text_key"))

    def chosen(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_key"]), how)

    kept = chosen(docs, others, "left_anti")
    if not repeated.isEmpty():
        kept = chosen(kept, repeated, "left_anti").unionByName(chosen(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark. Texts are named by their hash, so that
    each row goes or stays for its own text, whatever its id."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.leaked_passages(texts, spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = found.select(F.col("doc_id").alias("text_key")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and credentials replaced by their kinds."""
    find, replaced = personal_data.redactor(spark, personal_data.train(docs))
    text = F.when(F.size(find("text")) > 0, replaced(F.col("text"), find("text"))).otherwise(F.col("text"))
    return docs.withColumn("text", text).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids of all documents, and whether the ids stand for each text's own
    tokens again after decoding."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_encoding.decode(word_encoding.encode(docs, path), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` of the folder, each stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
