"""Context-triggered piecewise hashing: fingerprints that stay alike when a text is edited.

A rolling hash over seven bytes ends a chunk wherever it hits a value that depends on the
block size; each chunk adds one character to the signature, so an edit changes only the
characters of the chunks it touches. A fingerprint holds the signatures at a block size and
at its double. Two fingerprints are compared at the block sizes that both have, by edit
distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kassa.llm.hashing import mixed

WINDOW = 7
SMALLEST_BLOCK = 3
SIGNATURE = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_BYTES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)


def fingerprint(text: str) -> str:
    """``block:signature:signature at twice the block`` of a text; the empty text has none."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    n = len(codes)
    if not n:
        return f"{SMALLEST_BLOCK}::"
    values = _BYTES[codes]
    # Sums up to each place, plain and weighted by place, give any stretch's hash at once.
    plain = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]
    weighted = np.r_[np.uint64(0), np.cumsum(values * np.arange(n, dtype=np.uint64), dtype=np.uint64)]
    ends = np.arange(1, n + 1)
    rolled = _stretch(plain, weighted, np.maximum(ends - WINDOW, 0), ends, np.minimum(ends, WINDOW)) >> np.uint64(32)

    block = SMALLEST_BLOCK
    while block * SIGNATURE < n:
        block *= 2
    while True:
        cuts = ends[rolled % np.uint64(block) == block - 1]
        if len(cuts) >= SIGNATURE // 2 or block == SMALLEST_BLOCK:
            break
        block //= 2
    wide = cuts[rolled[cuts - 1] % np.uint64(2 * block) == 2 * block - 1]
    return f"{block}:{_signature(plain, weighted, cuts)}:{_signature(plain, weighted, wide)}"


def _stretch(plain: np.ndarray, weighted: np.ndarray, start: np.ndarray, end: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end``, whatever their place in the text."""
    place = (start.astype(np.uint64) - np.uint64(1)) * (plain[end] - plain[start])
    return mixed(weighted[end] - weighted[start] - place + length.astype(np.uint64))


def _signature(plain: np.ndarray, weighted: np.ndarray, cuts: np.ndarray) -> str:
    """One character a chunk; what lies beyond the last place is one chunk."""
    end = len(plain) - 1
    edges = np.r_[0, cuts[cuts < end][: SIGNATURE - 1], end]
    chunks = _stretch(plain, weighted, edges[:-1], edges[1:], np.diff(edges))
    return ALPHABET[chunks >> np.uint64(58)].tobytes().decode()


@F.arrow_udf(StringType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    return pa.array([fingerprint(t or "") for t in texts.to_pylist()], pa.string())


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: how alike two fingerprints are at the block sizes they share; 0 if they share
    none, 1 if they are equal."""
    one, other = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = one[0].cast("long"), other[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(0.0)

    return (
        F.when(a == b, 1.0)
        .when(size_a == size_b, F.greatest(alike(one[1], other[1]), alike(one[2], other[2])))
        .when(size_a == 2 * size_b, alike(one[1], other[2]))
        .when(size_b == 2 * size_a, alike(one[2], other[1]))
        .otherwise(0.0)
    )


def beside_next(docs: DataFrame, rows_at_once: int = 2_000, most_ranges: int = 20_000) -> tuple[DataFrame, Window]:
    """Each row of ``docs`` (doc_id, text) with ``next_text``, the text of the following row
    by descending doc_id; after the last comes the first.

    The ids are cut into ranges of about ``rows_at_once`` rows, each ordered on its own. The
    first rows of the following range are copied to each (``copied``), so that no row lacks
    its neighbour. The copies are returned too, for windows over the same order; drop them
    last. Only the texts' own shuffle by range moves data.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    ranges = min(most_ranges, docs.count() // rows_at_once + 1)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = docs.filter("doc_id IS NOT NULL").approxQuantile("place", shares, 0.2 / ranges) if shares else []
    splits = [-float("inf"), *sorted({b for b in bounds if np.isfinite(b)}), float("inf")]
    if len(splits) > 2:
        docs = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(docs)
    else:
        docs = docs.withColumn("range", F.lit(0))
    docs = docs.select("doc_id", "text", F.col("range").cast("int"), F.xxhash64("text").alias("tie"))

    heads = docs.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy(F.desc("range")).collect()
    copies = [(r["head"], heads[i - 1]["range"]) for i, r in enumerate(heads)]
    copied = spark.createDataFrame(copies, "head long, copy_to int")  # one row a range
    rows = docs.join(F.broadcast(copied), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    there = F.struct(F.col("range"), F.lit(False).alias("copied"))
    again = F.struct(F.col("copy_to").alias("range"), F.lit(True).alias("copied"))
    targets = F.when(F.col("copy_to").isNull(), F.array(there)).otherwise(F.array(there, again))
    rows = rows.select("doc_id", "text", "tie", F.explode(targets).alias("to")).select("doc_id", "text", "tie", "to.*")
    order = Window.partitionBy("range").orderBy("copied", F.desc_nulls_last("doc_id"), "tie")
    return rows.withColumn("next_text", F.lead("text").over(order)), order


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edited text has its last third replaced by the beginning of the next document, by
    descending doc_id. Returned per row of ``docs``: doc_id, n_chars (code points),
    edited_sha256, both fingerprints, and the likeness of the text's fingerprint to the
    edited one (``near_edited``) and to the next document's (``near_next``). Null texts count
    as empty; rows that share an id follow each other by their texts' hash, null ids last.
    """
    rows, order = beside_next(docs)
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    place = ["doc_id", "range", "copied", "tie", "n_chars"]
    rows = rows.withColumns({"n_chars": n.cast("long"), "edited": F.coalesce(edited, F.lit(""))})
    rows = rows.select(
        *place,
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints("text").alias("fingerprint"),
        fingerprints("edited").alias("edited_fingerprint"),
    )
    rows = rows.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).filter(~F.col("copied"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
