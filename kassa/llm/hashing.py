"""Hashes of the words of many texts at once, with numpy over one buffer of bytes."""

from __future__ import annotations

import numpy as np

_BYTES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but letters and digits; bytes of other characters belong to words.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(0, n - 1), _FACTOR)], dtype=np.uint64)


def word_hashes(texts: list[str], separators: np.ndarray, stem: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lowered, the text each belongs to, and, if ``stem`` is
    given, the hashes of each word's first ``stem`` bytes (else the same hashes)."""
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    codes = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)
    inside = ~separators[codes]
    places = np.flatnonzero(inside)
    if not len(places):
        none = np.zeros(0, dtype=np.uint64)
        return none, np.zeros(0, dtype=np.int64), none
    first = np.r_[True, places[1:] != places[:-1] + 1]
    starts = np.flatnonzero(first)
    lengths = np.diff(np.r_[starts, len(places)])
    within = np.arange(len(places)) - np.repeat(starts, lengths)
    values = _BYTES[codes[places]] * _powers(int(lengths.max()))[within]
    ends = np.cumsum([len(r) + 1 for r in raw])
    owner = np.searchsorted(ends, places[starts], side="right")
    hashes = mixed(np.add.reduceat(values, starts))
    if not stem:
        return hashes, owner, hashes
    values[within >= stem] = 0
    return hashes, owner, mixed(np.add.reduceat(values, starts))


def shingle_hashes(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words separated by blanks, and the text each belongs to.
    A text with fewer words gives one hash of its whole sequence, one without words none."""
    words, owner, _ = word_hashes(texts, BLANKS)
    if not len(words):
        return words, owner
    left = np.bincount(owner, minlength=len(texts)).cumsum()[owner] - np.arange(len(words))
    count = np.bincount(owner, minlength=len(texts))[owner]
    joined = words.copy()
    for k in range(1, size):
        following = np.r_[words[k:], np.zeros(min(k, len(words)), dtype=np.uint64)][: len(words)]
        joined = np.where(left > k, joined * _FACTOR + following, joined)
    keep = (left >= size) | ((count < size) & (left == count))
    salt = np.minimum(count, size).astype(np.uint64)
    return mixed(joined + salt)[keep], owner[keep]
