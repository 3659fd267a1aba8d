"""Byte-pair encoding as a finite-state transducer, and streaming decoding.

A merge list encodes a word in one way only, and where one token ends and the next begins
depends on these two tokens alone: they may stand side by side unless a merge joins a
piece at the end of the first with a piece at the start of the second before these pieces
become part of their own tokens. So a word can be read byte by byte while
all tokens that could be under way are followed at once. Such a set of open tokens, each with the
tokens before it that are not yet certain, is a state. What all of them agree on is written
out, which happens after a few bytes of lookahead.

States and the steps between them are made when a text first needs them and kept for the next
word; beyond a bound all are dropped and made anew.
"""

from __future__ import annotations

import base64
import codecs
import re
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.bpe import BYTE_LEVEL_WORDS, LISTED_BYTE_LEVEL_WORDS, RARE_PLANES, listed

_EXACT, _FAST = regex.compile(BYTE_LEVEL_WORDS), listed(LISTED_BYTE_LEVEL_WORDS)

#: States that a task keeps (about 0.3 KB each), and words whose tokens it keeps.
KEPT_STATES = 250_000
KEPT_WORDS = 200_000
#: Pairs of tokens known to fit together or not.
KEPT_PAIRS = 300_000
#: Tokens that are decoded at once.
DECODED_AT_ONCE = 500_000


def read_ranks(lines: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


class Transducer:
    """Encodes words by merge ranks; a token's id is its rank.

    A state is the tuple of the tokens under way, the oldest first: for each the bytes read of it
    (as the number of a trie node), the token before it, and the tokens that end before it and are
    not written out yet. The last one is about to begin: a token has just ended. ``steps`` maps
    the number of a state and a byte to the next state and the tokens that are then certain.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.get)
        # The trie of all tokens. A node (0: the root) and a byte lead to the next node, the token
        # that ends there (or -1), and whether longer tokens go through it.
        inner = {token[:k] for token in ranks for k in range(1, len(token))}
        nodes = {part: k for k, part in enumerate([b"", *sorted(inner.union(ranks))])}
        self.trie = {nodes[part[:-1]] << 8 | part[-1]: (k, ranks.get(part, -1), part in inner) for part, k in nodes.items() if part}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]] | None] = {}
        self.fits: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((0, -1, ()),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        if len(self.fits) > KEPT_PAIRS:
            self.fits = {}

    def _halves(self, token: bytes) -> list[bytes]:
        """The two pieces that the last merge of a token joins; more where merges do not lead to it."""
        ranks, none = self.ranks, len(self.ranks)
        pieces = [token[k : k + 1] for k in range(len(token))]
        while len(pieces) > 2:
            joined = [ranks.get(a + b, none) for a, b in zip(pieces, pieces[1:], strict=False)]
            lowest = min(joined)
            if lowest == none:
                break
            at = joined.index(lowest)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """The pieces at one side (0: start, -1: end) of a token, from the token down to a byte, each
        with the rank of the merge that ends it. None if merges do not lead to the token."""
        if (token, side) not in self.edges:
            piece = self.tokens[token]
            found = [(piece, len(self.ranks))]
            if len(piece) > 1:
                halves = self._halves(piece)
                inner = self.edge(self.ranks[halves[side]], side) if len(halves) == 2 else None
                found = inner and [*found, (inner[0][0], token), *inner[1:]]
            self.edges[token, side] = found
        return self.edges[token, side]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether no merge crosses the border between two tokens. Of equal ranks the merge
        further left comes first."""
        starts = self.edge(token, 0)
        if before < 0 or starts is None:
            return starts is not None
        rank_of = self.ranks.get
        for end, end_until in self.edge(before, -1):
            for start, start_until in starts:
                rank = rank_of(end + start)
                if rank is not None and rank < end_until and rank <= start_until:
                    return False
        return True

    def fit(self, before: int, token: int) -> bool:
        """``may_follow``, remembered."""
        pair = before << 20 | token
        fits = self.fits.get(pair)
        if fits is None:
            fits = self.fits[pair] = self.may_follow(before, token)
        return fits

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that are now certain."""
        trie, known = self.trie, self.fits
        opened, ended = [], None
        for node, before, pending in self.states[state]:
            further = trie.get(node << 8 | byte)
            if further is None:
                continue
            node, token, longer = further
            if longer:
                opened.append((node, before, pending))
            if token >= 0 and ended is None:
                fits = known.get(before << 20 | token)
                if fits or fits is None and self.fit(before, token):
                    ended = (0, token, (*pending, token))
        opened.append(ended)
        certain = opened[0][2]  # the oldest has the fewest pending tokens
        if certain:
            for _, _, pending in opened:
                while pending[: len(certain)] != certain:
                    certain = certain[:-1]
            if certain:
                opened = [(node, before, pending[len(certain) :]) for node, before, pending in opened]
        key = tuple(opened)
        following = self.numbers.get(key)
        if following is None:
            if len(self.states) >= KEPT_STATES:
                self._forget()
                state = None
            following = self.numbers[key] = len(self.states)
            self.states.append(key)
        if state is not None:
            self.steps[state << 8 | byte] = following, certain
        return following, certain

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Tokens of bytes that may come without end, each given as soon as it is certain."""
        state = 0
        for byte in data:
            state, certain = self.steps.get(state << 8 | byte) or self.step(state, byte)
            yield from certain
        yield from self.states[state][-1][2]

    def encode(self, word: bytes) -> list[int]:
        """Tokens of a whole word. After its last byte only the token that ends there matters, so
        no state is made for it."""
        state, ids = 0, []
        for byte in word[:-1]:
            state, certain = self.steps.get(state << 8 | byte) or self.step(state, byte)
            if certain:
                ids += certain
        for node, before, pending in self.states[state]:
            _, token, _ = self.trie.get(node << 8 | word[-1], (0, -1, False))
            if token >= 0 and self.fit(before, token):
                return [*ids, *pending, token]
        return ids


def pack(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian int32."""
    packed = array("i", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Words(dict):
    """Token ids (little-endian int32) of words, found when first asked for."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> bytes:
        raw = word.encode("utf-8", "surrogatepass")
        whole = self.transducer.ranks.get(raw)
        ids = pack([whole] if whole is not None else self.transducer.encode(raw))
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


def words(text: str) -> list[str]:
    """The words of a text, which are encoded separately."""
    return (_FAST if text.isascii() or not RARE_PLANES.search(text) else _EXACT).findall(text)


def decode(parts: Iterable[pa.Array], tokens: pa.Array) -> Iterator[str]:
    """Text of token ids that come part by part. Bytes of a character whose other bytes are yet to
    come wait for them; bytes that are no character give U+FFFD."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield utf8.decode(pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], tokens.take(ids)), b"")[0].as_py())
    yield utf8.decode(b"", final=True)


def _shared(spark: SparkSession, path: str):
    with open(path, encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, path: str):
    """A function of a text column that gives its token ids (array of int, never null).

    ``path`` names a file of ranks (about 1 MB, sent to every executor). What a task learns about words
    is dropped at its end."""
    lines = _shared(spark, path)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Words(Transducer(read_ranks(lines.value)))
        for texts in batches:
            encoded = [b"".join(map(known.__getitem__, words(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))

    return token_ids


def decoder(spark: SparkSession, path: str):
    """A function of a column of token ids that gives their text; null gives the empty text."""
    lines = _shared(spark, path)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(lines.value)
        tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        for batch in batches:
            lists = (i.values if i.is_valid else [] for i in batch)
            yield pa.array(["".join(decode((ids[k : k + DECODED_AT_ONCE] for k in range(0, len(ids), DECODED_AT_ONCE)), tokens)) for ids in lists], pa.string())

    return text


def encode_documents(docs: DataFrame, path: str, text: Column | str = "text") -> DataFrame:
    """doc_id and ``token_ids`` of every row of ``docs``, without special tokens.

    A null or empty text has no tokens; repeated rows and null ids stay; other columns are
    ignored. Memory grows with the longest text, not with the number of texts.
    """
    return docs.select("doc_id", encoder(docs.sparkSession, path)(text).alias("token_ids"))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the text of its ``token_ids`` as column ``decoded``."""
    return encoded.withColumn("decoded", decoder(encoded.sparkSession, path)("token_ids"))
