"""Removal of lines and passages that already stand in an earlier document, by hashing.

A whole line that stood before as a whole line is removed, however short. For passages
within lines, a text is cut into units where a line ends, where a sentence ends, and before a capital
letter, so a passage falls into the same units wherever it was pasted. Units are compared
by a digest of their words without regard to case and spacing. The earliest occurrence (by
doc_id, then place) stays. Later ones are removed where consecutive repeated units reach a
least number of words, so short phrases that many texts share stay within their lines.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.texts import portions, stored

FEWEST_WORDS = 40
#: Where units end. A match begins where blanks begin, so that many blanks are read once.
_BREAK = re.compile(r"(?<!\s)\s*\n\s*|[.!?]\s+|(?<! ) +(?=[A-ZÀ-ÖØ-Þ])")
_UNITS = "doc_id long, text_key long, place int, start int, stop int, words int, digest long, again boolean, line int, span int"


def units(docs: DataFrame) -> DataFrame:
    """The units and the lines of every text: place and code-point offsets, words, digest,
    whether the same text has it before (``again``), the number of the line, and ``span``,
    the units that a line has (0 for a unit). Digests of lines and units never meet."""

    def cut(batches):
        for batch in batches:
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
            row = 0
            for part in portions(batch.column("text").to_pylist()):
                columns: list[list] = [[] for _ in range(10)]
                add = [c.append for c in columns]
                for text in part:
                    seen: set[int] = set()

                    def put(place, start, stop, words, line, span):
                        digest = xxhash.xxh64_intdigest("\n" * (span > 0) + " ".join(words)) - 2**63
                        for to, value in zip(add, (ids[row], keys[row], place, start, stop, len(words), digest, digest in seen, line, span), strict=True):
                            to(value)
                        seen.add(digest)

                    start = place = line = first = line_start = 0
                    held: list[str] = []
                    for stop, ends in [*((m.end(), "\n" in m[0]) for m in _BREAK.finditer(text)), (len(text), True)]:
                        words = text[start:stop].lower().split()
                        if words:
                            put(place, start, stop, words, line, 0)
                            held += words
                            place += 1
                        start = stop
                        if ends:
                            if held:
                                put(first, line_start, stop, held, line, place - first)
                            line, first, line_start, held = line + 1, place, stop, []
                    row += 1
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[x.split()[0] for x in _UNITS.split(", ")])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(cut, _UNITS)


def repeated_passages(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) to remove: doc_id, ``text_key`` (hash of the text),
    offsets ``start`` and ``stop`` in code points, words, and the ``kept_doc_id`` that holds an
    earlier occurrence. They are repeated lines of any length, and repeated units that follow
    each other and have ``fewest_words`` together.

    Rows that repeat both id and text count as one document. Null ids rank last. Null and
    empty texts have no passages.
    """
    found = units(docs).withColumn("rank", F.coalesce("doc_id", F.lit(2**63 - 1)))
    first = found.groupBy("digest").agg(F.min("rank").alias("kept"), F.max("rank").alias("last")).filter("kept < last").drop("last")
    first = stored(first)  # read back, it is dealt by its own shuffle, and Spark can split the units of a very common line
    repeats = found.join(first, "digest", "left").filter("again OR rank > kept")
    repeats = repeats.withColumn("kept", F.coalesce("kept", "rank")).drop("digest", "again").distinct()
    text = Window.partitionBy("rank", "text_key")
    before = text.orderBy("place", "span").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeats = repeats.withColumn("run", F.when(F.col("span") == 0, F.col("place") - F.count_if(F.col("span") == 0).over(before)))
    repeats = repeats.withColumn("together", F.sum("words").over(Window.partitionBy("rank", "text_key", "run")))
    repeats = repeats.withColumn("whole", F.max("span").over(Window.partitionBy("rank", "text_key", "line")) > 0)
    removed = repeats.filter((F.col("span") > 0) | ((F.col("together") >= fewest_words) & ~F.col("whole")))
    removed = removed.withColumn("next", F.col("place") + F.greatest("span", F.lit(1)))
    passage = F.col("next") - F.sum(F.greatest("span", F.lit(1))).over(before)
    passages = removed.withColumn("passage", passage).groupBy("rank", "text_key", "passage")
    passages = passages.agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("words").alias("words"), F.min("kept").alias("kept_doc_id"), F.first("doc_id").alias("doc_id"))
    return passages.select("doc_id", "text_key", "start", "stop", "words", "kept_doc_id")


def shortened(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents that hold ``passages``, without them: doc_id, the remaining text, and
    ``removed``, the passages with their offsets in the original text."""
    removed = passages.groupBy(F.col("doc_id").alias("id"), "text_key").agg(F.array_sort(F.collect_list(F.struct("start", "stop", "words", "kept_doc_id"))).alias("removed"))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    there = docs["doc_id"].eqNullSafe(removed["id"]) & (docs["text_key"] == removed["text_key"])
    cut = F.aggregate(
        F.reverse("removed"), F.col("text"), lambda text, p: F.concat(F.substring(text, F.lit(1), p["start"]), F.substring(text, p["stop"] + 1, F.length(text)))
    )
    return docs.join(removed, there).select("doc_id", cut.alias("text"), "removed")
