"""Benchmark passages in documents, by the q-gram lemma.

Each edit changes at most q of a passage's q-grams. So a text region that is within k edits
of a benchmark item shares all but q * k of its q-grams with it, and they lie on
neighbouring diagonals (place in the text less place in the item). Shared q-grams are counted in overlapping
bands of diagonals; a band that reaches the bound is aligned with the item along these
diagonals only. Grams common to many items are left out of both the count and the bound,
except for items whose other grams are too few for their edits: all grams of these count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import portions

Q = 8
EDITS = 0.08
#: A gram is rare if it occurs at most so often in the items that are searched together.
RARE = 4
#: Shared grams that a search holds at once; a text with more is searched in steps.
SHARED_AT_ONCE = 2_000_000
#: Bytes of benchmark texts that are sent to the tasks at once; more are searched in turns.
SENT_AT_ONCE = 8_000_000
TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOLDED = bytes(0x20 if b < 0x20 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def folded(text: str) -> bytes:
    """UTF-8 with A-Z lowered and every control character a blank; places stay the same."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLDED)


def grams(text: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, strides=(1,)).astype(np.uint64) if len(text) >= Q else np.zeros(0, np.uint64)


class Items:
    """Distinct benchmark texts with the places of the grams that count."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        found = [grams(t) for t in texts]
        lengths = np.array([len(t) for t in texts], dtype=int)
        all_grams = np.concatenate([np.zeros(0, np.uint64), *found])
        item = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        place = np.concatenate([np.zeros(0, int), *(np.arange(len(f)) for f in found)])
        order = np.argsort(all_grams, kind="stable")
        all_grams, item, place = all_grams[order], item[order], place[order]
        _, which, count = np.unique(all_grams, return_inverse=True, return_counts=True)
        rare = count[which] <= RARE
        edits = (lengths * EDITS).astype(int)
        counted = rare | (np.bincount(item[rare], minlength=len(texts)) <= Q * edits)[item]
        self.item, self.place = item[counted], place[counted]
        self.grams, self.first, self.count = np.unique(all_grams[counted], return_index=True, return_counts=True)
        kept = np.bincount(self.item, minlength=len(texts))
        self.longest = int(lengths.max(initial=0))
        self.edits = np.minimum(edits, np.maximum(kept - 1, 0) // Q)
        self.bound = np.maximum(kept - Q * self.edits, 1)
        self.table = np.zeros(2**TABLE_BITS, dtype=bool)
        self.table[(self.grams * _SPREAD) >> np.uint64(64 - TABLE_BITS)] = True

    def search(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Item, start, end and edits of the best match of every item found in ``text``."""
        here = grams(text)
        spots = np.flatnonzero(self.table[(here * _SPREAD) >> np.uint64(64 - TABLE_BITS)]) if len(here) else here
        if not len(spots) or not len(self.grams):
            return []
        at = np.minimum(np.searchsorted(self.grams, here[spots]), len(self.grams) - 1)
        same = self.grams[at] == here[spots]
        spots, at = spots[same], at[same]
        keys, counts = self._bands(spots, at)
        best: dict[int, tuple[int, int, int, int]] = {}
        for key in keys[counts >= self.bound[keys >> 33]].tolist():
            which, low = key >> 33, key & (2**33 - 1)
            if which in best and not best[which][3]:
                continue
            w = int(self.edits[which]) + 1
            low = low * w - 2**31
            match = aligned(self.texts[which], text, low - w, low + 3 * w, int(self.edits[which]))
            if match and (which not in best or match[2] < best[which][3]):
                best[which] = (which, *match)
        return list(best.values())

    def _bands(self, spots: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of diagonals (item and band in one number) and the grams shared on each.

        ``at`` tells which gram stands at each of ``spots``. After each step, bands that no
        later spot can reach are dropped if they hold too few grams."""
        steps = np.cumsum(self.count[at]) // SHARED_AT_ONCE
        edges = np.r_[np.flatnonzero(np.r_[True, steps[1:] != steps[:-1]]), len(at)] if len(at) else np.zeros(1, int)
        keys = counts = np.zeros(0, np.int64)
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            here = at[begin:end]
            repeat = self.count[here]
            entry = np.repeat(self.first[here] - np.r_[0, np.cumsum(repeat)[:-1]], repeat) + np.arange(repeat.sum())
            item, diagonal = self.item[entry], np.repeat(spots[begin:end], repeat) - self.place[entry]
            band = (diagonal + 2**31) // (self.edits[item] + 1)
            new, more = np.unique(np.concatenate([(item << 33) | band, (item << 33) | (band - 1)]), return_counts=True)
            if not len(keys):
                keys, counts = new, more
            else:
                both, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
                keys, counts = both, np.bincount(where, np.concatenate([counts, more]), len(both)).astype(np.int64)
            if end < len(at):
                item = keys >> 33
                last = ((keys & (2**33 - 1)) + 2) * (self.edits[item] + 1) - 2**31 + self.longest
                open_still = (last >= spots[end]) | (counts >= self.bound[item])
                keys, counts = keys[open_still], counts[open_still]
        return keys, counts


def aligned(item: bytes, text: bytes, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the closest stretch of ``text`` to ``item`` on the diagonals
    from ``low`` to ``high``; None if it needs more than ``most`` edits."""
    at = text.find(item, max(0, low), max(0, high) + len(item))
    if at >= 0:
        return at, at + len(item), 0
    diagonals = np.arange(low, high + 1)
    padded = np.frombuffer(text[max(0, low) : max(0, high + len(item))], np.uint8)
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), padded, np.zeros(len(item) + high - low + 1, np.uint8)])
    steps, far = np.arange(len(diagonals)), len(item) + len(diagonals)
    cost, start = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far), diagonals.copy()
    for i, letter in enumerate(item):
        change = cost + (padded[i : i + len(diagonals)] != letter)
        skip = np.r_[cost[1:] + 1, far]
        start = np.where(skip < change, np.r_[start[1:], 0], start)
        row = np.minimum(change, skip)
        least = np.minimum.accumulate(row - steps)
        source = np.maximum.accumulate(np.where(row - steps == least, steps, 0))
        cost, start = least + steps, start[source]
    end = int(np.argmin(cost))
    stop = len(item) + low + end
    return (max(0, int(start[end])), min(stop, len(text)), int(cost[end])) if cost[end] <= most else None


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in ``docs`` (doc_id, text): doc_id, item_id, code-point offsets
    ``start`` and ``stop`` of the closest occurrence, and its ``edits``.

    An occurrence may differ in up to 8 % of an item's bytes, case and kind of white space
    aside. ``benchmark`` (item_id, text) is searched in turns of at most 8 MB, so nothing
    larger is broadcast. Items of fewer than 16 bytes must occur without edits; those of fewer
    than eight, null and empty texts match
    nothing; equal items are all reported; repeated rows stay.
    """
    spark = docs.sparkSession
    items = benchmark.filter("text IS NOT NULL").select("item_id", "text", F.octet_length("text").alias("n"))
    turns = int((items.agg(F.sum("n")).first()[0] or 0) // SENT_AT_ONCE + 1)
    found = None
    for turn in range(turns):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).orderBy("item_id", "text").collect()
        ids: dict[bytes, list[int]] = {}
        for r in rows:
            ids.setdefault(folded(r["text"]), []).append(r["item_id"])
        more = _search(docs, spark.sparkContext.broadcast((list(ids.values()), Items(list(ids)))))
        found = more if found is None else found.unionByName(more)
    return found


def _search(docs: DataFrame, sent) -> DataFrame:
    def search(batches):
        ids, items = sent.value
        for batch in batches:
            docs, rows = batch.column("doc_id").to_pylist(), []
            texts = (t for part in portions(batch.column("text")) for t in part)
            for doc_id, text in zip(docs, texts, strict=True):
                raw = folded(text)
                for item, start, stop, edits in items.search(raw):
                    begin = len(raw[:start].decode(errors="ignore"))
                    end = begin + len(raw[start:stop].decode(errors="ignore"))
                    rows += [(doc_id, item_id, begin, end, edits) for item_id in ids[item]]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "start", "stop", "edits"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, start long, stop long, edits long")
