"""A toxicity score: logistic regression over hashed words, learned by FTRL-proximal.

A text's features are the distinct hashes of its words, of their stems (the first five
bytes, so that inflected forms share what they have in common), of neighbouring word pairs
and of pairs with one word between. Each weight has a learning rate of its own, and an L1
penalty leaves most weights at zero; the few that remain are small enough to send to every
task. A score depends on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kassa.llm.hashing import PUNCTUATION, mixed, word_hashes
from kassa.llm.texts import portions, released

BITS = 20
STEM = 5
#: Labelled documents that a model learns from; their features stay under about 200 MB.
SAMPLE = 20_000
THRESHOLD = 0.3


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words and word pairs, with repeats, and each one's text."""
    words, owner, stems = word_hashes(texts, PUNCTUATION, STEM)
    found, owners = [words, stems ^ np.uint64(0xA5A5)], [owner, owner]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        together = owner[gap:] == owner[:-gap]
        found.append(mixed(words[:-gap] * np.uint64(salt) + words[gap:])[together])
        owners.append(owner[gap:][together])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def fit(rows: list[np.ndarray], labels: np.ndarray, passes: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 3.0, fewest: int = 3) -> np.ndarray:
    """Weights (the last is the intercept) after some passes of FTRL-proximal over ``rows``,
    each the distinct feature numbers of a text. Features of fewer than ``fewest`` texts
    are left out, also of the given list: they would only let the model remember single texts."""
    texts = np.zeros(2**BITS, dtype=np.int64)
    for k in range(0, len(rows), 500):
        texts += np.bincount(np.concatenate(rows[k : k + 500]), minlength=2**BITS)
    often = texts >= fewest
    for k, row in enumerate(rows):
        rows[k] = row[often[row]]
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    unpenalised = 2**BITS

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == unpenalised, 0.0, l1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha)

    for _ in range(passes):
        for row, label in zip(rows, labels, strict=True):
            at = np.append(row, unpenalised)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(np.arange(2**BITS + 1))


def learned_from(doc_id: str) -> Column:
    """Whether a label may be learned from; the others are held out to measure the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit a model to the texts of at most ``sample`` labelled documents, chosen by a hash of
    their ids among those not held out. Rows without label, id or text teach nothing.

    The chosen ids are few enough to broadcast, so the documents are read in place, and one
    task fits the model on their features. Without any labels all weights are zero.
    """
    usable = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").filter(learned_from("doc_id"))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")

    def as_features(batches):
        for batch in batches:
            ids, toxic = (batch.column(c).to_pylist() for c in ("doc_id", "toxic"))
            done = 0
            for part in portions(batch.column("text")):
                found, owner = features(part)
                distinct = np.unique((owner << BITS) | found)
                rows = np.split((distinct & (2**BITS - 1)).astype("<i4"), np.searchsorted(distinct >> BITS, np.arange(1, len(part))))
                end = done + len(part)
                columns = [ids[done:end], toxic[done:end], [r.tobytes() for r in rows]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.binary()), strict=True)], names=["doc_id", "toxic", "row"])
                done = end
        released()

    def as_weights(batches):
        # Each row is an array of its own, so that ``fit`` can replace one after the other.
        rows = [(i, r, t) for b in batches for i, t, r in zip(*(b.column(c).to_pylist() for c in range(3)), strict=True)]
        place = mixed(np.array([i for i, _, _ in rows], dtype=np.int64).astype(np.uint64)).tolist()
        order = sorted(range(len(rows)), key=lambda k: (place[k], rows[k][1]))
        labels = np.array([rows[k][2] for k in order], dtype=np.float64)
        rows = [np.frombuffer(rows[k][1], "<i4") for k in order]
        weights = fit(rows, labels)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])
        del rows, place, order, labels, weights
        released()

    rows = texts.mapInArrow(as_features, "doc_id long, toxic double, row binary")
    found = rows.repartition(1).mapInArrow(as_weights, "feature long, weight double").toPandas()
    weights = np.zeros(2**BITS + 1, dtype=np.float32)
    weights[found["feature"].to_numpy(dtype=np.int64)] = found["weight"]
    return weights


def scorer(spark, weights: np.ndarray):
    """A function of a text column that gives its toxicity, 0 to 1; null counts as empty."""
    sent = spark.sparkContext.broadcast(weights)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = sent.value
        for texts in batches:
            for part in portions(texts):
                found, owner = features(part)
                counts = np.flatnonzero(weights[found])
                distinct = np.unique((owner[counts] << BITS) | found[counts])
                total = np.bincount(distinct >> BITS, weights[distinct & (2**BITS - 1)], minlength=len(part))
                yield pa.array(1 / (1 + np.exp(-np.clip(total + weights[-1], -35, 35))), pa.float64())
        released()

    return score


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, whether its label was held out, toxicity score and verdict of every row of
    ``docs``. Empty and null texts get the intercept's score; repeated rows stay."""
    score = scorer(docs.sparkSession, train(docs, labels, sample))
    scored = docs.select("doc_id", (~learned_from("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
