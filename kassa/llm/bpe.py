"""Byte-pair encoding of many words at once with numpy.

A tokenizer file of the ``tokenizers`` library (JSON, model type BPE over byte symbols)
is read into sorted arrays. The symbols of all words to encode lie in one flat array; each
round looks the new neighbouring pairs up by a hash, finds each word's lowest rank and joins
all its occurrences. Words that have no known pair left drop out, so the rounds shrink quickly. A word of more than ``LONG_WORD`` symbols would
need many rounds over its whole length; it is merged with a heap instead, which gives the
same tokens.

Only distinct words are merged. Every worker process keeps the words it has met.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import regex

from kassa.llm.texts import portions

LONG_WORD = 400
#: Words that a worker keeps before it starts afresh; about 40 MB at most.
KEPT_WORDS = 200_000
#: Pairs are found by slots; those that share one, by binary search.
SLOT_BITS = 19
NO_RANK = np.iinfo(np.int64).max

#: How the two families of files cut a text into words.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LOWER_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: The same rules for the standard library, which matches them several times as fast once letters
#: (L), numbers (N) and white space (S) are listed. The commonest words come first.
LISTED_BYTE_LEVEL_WORDS = " [L]+|[L]+|'s|'t|'re|'ve|'m|'ll|'d| [N]+|[N]+| [^SLN]+|[^SLN]+|[S]+(?![^S])|[S]+"
LISTED_LOWER_WORDS = "[L]+|'s|'t|'re|'ve|'m|'ll|'d|[N]|[^SLN]+"
#: The pattern by which word-end vocabularies cut texts, as their files state it.
LOWER_WORDS_STATED = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


#: Characters that are not listed.
RARE_PLANES = re.compile("[\U00010000-\U0010ffff]")


def listed(pattern: str) -> re.Pattern[str]:
    """A pattern with the characters of its classes L, N and S written out, but for the rare planes."""
    chars = "".join(map(chr, range(0x10000)))

    def ranges(members: str) -> str:
        runs = (m.group() for m in regex.finditer(members, chars))
        return "".join(f"{re.escape(r[0])}-{re.escape(r[-1])}" for r in runs)

    classes = {"L": ranges(r"\p{L}+"), "N": ranges(r"\p{N}+"), "S": ranges(r"\p{White_Space}+")}
    return re.compile(re.sub("[LNS]", lambda m: classes[m.group()], pattern))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Vocabulary:
    """A BPE tokenizer file: tokens, merge ranks and the rules that cut texts into words."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        if model["type"] != "BPE":
            raise ValueError(f"a BPE model is needed, not {model['type']}")
        self.definition = definition
        ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.first = np.array([ids[s] for s in symbols], dtype=np.int64)
        self.last = np.array([ids[s + self.suffix] for s in symbols], dtype=np.int64)
        self.bytes_of = {s: b for b, s in enumerate(symbols)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, merged = (
            np.array(x, dtype=np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges), strict=True)
        )
        keys = (left << 32) | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int64), merged[order]
        slots = _slots(self.keys)
        self.slots = np.zeros(2**SLOT_BITS, dtype=np.int32)
        self.slots[slots] = np.arange(len(keys))
        self.crowded = np.bincount(slots, minlength=2**SLOT_BITS) > 1
        if parsed["normalizer"]:
            split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
            if split["pattern"]["Regex"] != LOWER_WORDS_STATED:
                raise ValueError("the file cuts texts into words by a pattern that is not known here")
            self.normalize: Callable[[str], str] = _composed_lower
            exact, fast = LOWER_WORDS, LISTED_LOWER_WORDS
        else:
            self.normalize = str
            exact, fast = BYTE_LEVEL_WORDS, LISTED_BYTE_LEVEL_WORDS
        self.exact, self.fast = regex.compile(exact), listed(fast)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special strings are words of their own."""
        if not self.specials or not any(s in text for s in self.special):
            return self._cut(self.normalize(text))
        found: list[str] = []
        for part in self.specials.split(text):
            found += [part] if part in self.special else self._cut(self.normalize(part))
        return found

    def _cut(self, text: str) -> list[str]:
        return (self.fast if text.isascii() or not RARE_PLANES.search(text) else self.exact).findall(text)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined token of each pair; rank ``NO_RANK`` where no merge is known."""
        keys = (left << 32) | right
        slots = _slots(keys)
        at = self.slots[slots]
        unsure = np.flatnonzero(self.crowded[slots])
        at[unsure] = np.minimum(np.searchsorted(self.keys, keys[unsure]), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK), self.merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and the number of tokens of each."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        codes = np.frombuffer(b"".join(raw), dtype=np.uint8)
        ids = self.first[codes]
        ends = np.cumsum(sizes)
        filled = sizes > 0
        ids[ends[filled] - 1] = self.last[codes[ends[filled] - 1]]
        owner = np.repeat(np.arange(len(raw)), sizes)
        done_ids, done_owners = [], []
        for w in np.flatnonzero(sizes > LONG_WORD):
            merged = self.merge_long(ids[ends[w] - sizes[w] : ends[w]])
            done_ids.append(merged)
            done_owners.append(np.full(len(merged), w))
        short = (sizes <= LONG_WORD)[owner]
        ids, owner = ids[short], owner[short]
        rank, merged = np.full(len(ids), NO_RANK), np.zeros(len(ids), dtype=np.int64)
        self._look_up(np.arange(len(ids)), ids, owner, rank, merged)
        while len(ids):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            finished = lowest == NO_RANK
            if finished.any():
                done_ids.append(ids[finished])
                done_owners.append(owner[finished])
                ids, owner, rank, merged, lowest = (x[~finished] for x in (ids, owner, rank, merged, lowest))
            hit = np.flatnonzero(rank == lowest)
            if len(hit):
                # In a run such as "aaa" the pairs overlap: every other one is joined, from the left.
                begins = np.r_[True, hit[1:] != hit[:-1] + 1]
                run = np.maximum.accumulate(np.where(begins, hit, 0))
                hit = hit[(hit - run) % 2 == 0]
                ids[hit] = merged[hit]
                keep = np.ones(len(ids), dtype=bool)
                keep[hit + 1] = False
                ids, owner, rank, merged = (x[keep] for x in (ids, owner, rank, merged))
                joined = hit - np.arange(len(hit))
                self._look_up(np.concatenate([joined, joined[joined > 0] - 1]), ids, owner, rank, merged)
        if not done_ids:
            return np.zeros(0, dtype=np.int64), sizes
        owners = np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_ids)[order], np.bincount(owners, minlength=len(raw))

    def _look_up(self, at: np.ndarray, ids: np.ndarray, owner: np.ndarray, rank: np.ndarray, merged: np.ndarray) -> None:
        """Renew rank and joined token of the pairs that begin at these places."""
        rank[at] = NO_RANK
        at = at[at < len(ids) - 1]
        at = at[owner[at] == owner[at + 1]]
        rank[at], merged[at] = self.pairs(ids[at], ids[at + 1])

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long word: a heap of pairs by rank and place over a linked list."""
        symbols, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, merged = self.pairs(ids[:-1], ids[1:])
        heap = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist(), strict=True)) if r != NO_RANK]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while heap:
            _, i, a, b, joined = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = joined, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    pair = (symbols[x], symbols[y])
                    if pair not in known:
                        r, m = self.pairs(np.array(pair[:1]), np.array(pair[1:]))
                        known[pair] = (int(r[0]), int(m[0]))
                    r, m = known[pair]
                    if r != NO_RANK:
                        heapq.heappush(heap, (r, x, *pair, m))
        return np.array([s for s in symbols if s >= 0], dtype=np.int64)

    def whole_tokens(self) -> list[str]:
        """Vocabulary strings that, encoded alone, give exactly their own token: proved by
        encoding each of them. Tokens that end inside a character can be no word."""
        texts, own = [], []
        for i, token in enumerate(self.tokens):
            if token and token not in self.special and token.endswith(self.suffix):
                raw = bytes(self.bytes_of[c] for c in token[: len(token) - len(self.suffix)])
                try:
                    texts.append(raw.decode())
                    own.append(i)
                except UnicodeDecodeError:
                    continue
        ids, counts = self.encode_words(texts)
        first = np.cumsum(counts) - counts
        return [texts[k] for k in np.flatnonzero((counts == 1) & (ids[np.minimum(first, len(ids) - 1)] == np.array(own)))]


def _slots(keys: np.ndarray) -> np.ndarray:
    """A slot for each pair key; few keys share one."""
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _composed_lower(text: str) -> str:
    """NFC and lower case character by character: a final sigma is no special case."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class Encoder:
    """Encodes texts in one worker process and remembers the words it has met."""

    _open: dict[int, Encoder] = {}

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        self._ids: dict[str, bytes] = {}
        self._counts: dict[str, int] = {}
        self._whole: dict[str, int] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The process's encoder for a tokenizer definition; tasks that follow reuse it."""
        key = hash(definition)
        if key not in cls._open:
            cls._open[key] = cls(definition)
        return cls._open[key]

    def forget(self) -> None:
        """Drop the words met so far, so that later work has their memory."""
        self._ids, self._counts, self._whole = {}, {}, {}

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian int32; null counts as empty."""
        return [x for part in portions(texts) for x in self._ids_of(part)]

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        """Each text's number of tokens; null counts as empty. Words that are whole tokens
        count one and are never merged; the others are merged once."""
        return [x for part in portions(texts) for x in self._counts_of(part)]

    def _ids_of(self, texts: list[str]) -> list[bytes]:
        words = [self.vocabulary.words(t) for t in texts]
        met = set().union(*words)
        if len(self._ids) > KEPT_WORDS:
            self._ids = {w: self._ids[w] for w in met & self._ids.keys()}
        self._ids |= {s: np.int32(i).tobytes() for s, i in self.vocabulary.special.items()}
        missing = list(met - self._ids.keys())
        if missing:
            ids, counts = self.vocabulary.encode_words(missing)
            raw, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self._ids.update(zip(missing, (raw[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        known = self._ids.__getitem__
        return [b"".join(map(known, w)) for w in words]

    def _counts_of(self, texts: list[str]) -> list[int]:
        words = [self.vocabulary.words(t) for t in texts]
        if not self._whole:
            self._whole = dict.fromkeys([*self.vocabulary.whole_tokens(), *self.vocabulary.special], 1)
        if not self._counts or len(self._counts) > KEPT_WORDS:
            self._counts = dict(self._whole)
        missing = list(set().union(*words) - self._counts.keys())
        if missing:
            self._counts.update(zip(missing, self.vocabulary.encode_words(missing)[1].tolist(), strict=True))
        known = self._counts.__getitem__
        return [sum(map(known, w)) for w in words]
