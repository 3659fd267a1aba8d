"""Runs of repeated words: stretches that say the same few words over and over.

A text's words are named by number. For each length of 1, 2, 4, ... words, every stretch of
that length gets a name too, made of the names of its two halves, so that equal stretches
of a text share one (the dictionary of basic factors). If a stretch occurs again within twice its length,
at a distance of p words, the text repeats itself there with period p. Neighbouring places with the
same distance form a progression: its first and last place, extended by the distance and the
stretch, are the ends of a run.

Within a run of three periods or more, the next occurrence of a stretch no shorter than the
period lies exactly one period ahead. So each period is looked for at one length only, the first
that covers it, and no run is found twice. A stretch that occurs once is part of
no longer repeat; it drops out, and ordinary text leaves few after the first lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import portions

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
FOUND = f"struct<n_words: bigint, runs: {RUNS}, collapsed: string>"


def runs(words: np.ndarray, owner: np.ndarray, fewest: int, repeats: int) -> np.ndarray:
    """Runs as rows (start, length, period), ascending by start and period.

    ``words`` holds the numbers of the words of many texts, one text after the other, and
    ``owner`` each word's text; starts count over all words. No run crosses texts.
    """
    n = len(words)
    places = np.arange(n)
    keys = owner * (int(words.max(initial=0)) + 1) + words
    names = np.full(n, -1)
    longest = int(np.bincount(owner).max(initial=0)) // repeats
    found, size = [np.zeros((0, 3), dtype=np.int64)], 1
    while len(places) and size < 2 * longest:
        order = np.argsort(keys, kind="stable")
        again = keys[order[1:]] == keys[order[:-1]]
        distance = np.zeros(len(places), dtype=np.int64)
        distance[order[:-1][again]] = (places[order[1:]] - places[order[:-1]])[again]
        near = (distance > size // 2) & (distance <= size)
        at, period = places[near], distance[near]
        first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])][: len(at)])
        last = np.r_[first[1:], len(at)][: len(first)] - 1
        length = at[last] - at[first] + period[first] + size
        found.append(np.stack([at[first], length, period[first]], axis=1)[length >= np.maximum(fewest, repeats * period[first])])

        repeated = np.zeros(len(places), dtype=bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        names[:] = -1
        group = np.empty(len(places), dtype=np.int64)
        group[order] = np.cumsum(np.r_[0, ~again])
        places, group = places[repeated], group[repeated]
        names[places] = group
        inside = places + size < n
        places, group = places[inside], group[inside]
        second = names[places + size]
        whole = (second >= 0) & (owner[places] == owner[places + size])
        keys, places = group[whole] * n + second[whole], places[whole]
        size *= 2
    every = np.concatenate(found)
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _searched(texts: list[str], fewest: int, repeats: int) -> list[dict]:
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for ws in split for w in ws], dtype=np.int64)
    sizes = np.array([len(ws) for ws in split], dtype=np.int64)
    begin = np.cumsum(sizes) - sizes
    found = runs(words, np.repeat(np.arange(len(texts)), sizes), fewest, repeats)
    # A word goes if it lies in a run beyond the run's first period.
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, found[:, 0] + found[:, 2], 1)
    np.add.at(depth, found[:, 0] + found[:, 1], -1)
    repeated = np.cumsum(depth) > 0
    bounds = np.searchsorted(found[:, 0], np.r_[begin, len(words)])
    rows = []
    for k, ws in enumerate(split):
        own = found[bounds[k] : bounds[k + 1]] - [begin[k], 0, 0]
        if len(own):
            ws = [w for w, gone in zip(ws, repeated[begin[k] : begin[k] + sizes[k]].tolist(), strict=True) if not gone]
        listed = [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()]
        rows.append({"n_words": int(sizes[k]), "runs": listed, "collapsed": b" ".join(ws).decode("utf-8", "replace")})
    return rows


def periodic_runs(docs: DataFrame, fewest: int = 6, repeats: int = 4) -> DataFrame:
    """doc_id, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs`` (doc_id, text).

    Words are what blanks (space, tab, line feed, vertical tab, form feed, carriage return)
    separate. A run (``start``, ``length``, ``period``, in words from 0) is a stretch whose words
    equal those one smallest period before, as long as it can be; it has at least ``fewest``
    words and ``repeats`` (three or more) periods. Runs ascend by start and period. ``collapsed``
    keeps the first period of each run and every word outside, joined by one space.

    A null or empty text has no words and no runs, and its ``collapsed`` is empty. Repeated rows
    and null ids stay as they are; other columns are ignored. Each text is searched whole; memory
    grows with the longest text.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not all found")
    kind = pa.struct(
        {"n_words": pa.int64(), "runs": pa.list_(pa.struct({c: pa.int64() for c in ("start", "length", "period")})), "collapsed": pa.string()}
    )

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        parts = [pa.array(_searched(part, fewest, repeats), kind) for part in portions(texts.to_pylist())]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")


def strongest(found: Column) -> Column:
    """The run of ``found`` that repeats most often: greatest length by period, then the first,
    then the one of smallest period. Null without runs."""

    def better(best: Column, run: Column) -> Column:
        # Exact fractions: cross products instead of quotients.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(found, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
