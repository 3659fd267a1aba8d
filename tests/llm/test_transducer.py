"""Tokens by the transducer against the tokenizer library, and decoding in pieces."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import islice

import pyarrow as pa
import pytest
import tiktoken

from kassa.llm import transducer
from kassa.llm.queries import document_byte_tokens

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    with open(path, encoding="ascii") as file:
        return path, transducer.read_ranks(file.read())


def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_words_equal_the_library_s(ranks):
    _, ranks = ranks
    own, lib, rng = transducer.Transducer(ranks), library(ranks), random.Random(1)
    tokens = list(ranks)
    for k in range(4000):
        pieces = [b"a", b"aa", b"b"] if k % 4 == 0 else [b"th", b"e", b"in", b"g", b"er", b"--", b"0"] if k % 4 == 1 else tokens
        word = b"".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))
        if word not in ranks:
            assert own.encode(word) == list(own.stream(word)) == lib._encode_single_piece(word), word


def test_few_kept_states_give_the_same_tokens(ranks, monkeypatch):
    monkeypatch.setattr(transducer, "KEPT_STATES", 7)
    own, lib = transducer.Transducer(ranks[1]), library(ranks[1])
    word = b"antidisestablishmentarianismundinternationalisierung"
    assert own.encode(word) == list(own.stream(word)) == lib._encode_single_piece(word)


def test_tokens_come_before_the_word_ends(ranks):
    own = transducer.Transducer(ranks[1])

    def endless():
        while True:
            yield from b"internationalisierung"

    assert len(list(islice(own.stream(endless()), 1000))) == 1000


def test_documents(spark, ranks):
    path, ranks = ranks
    strange = ["ÉTÉ  ½ Ⅷ ١٢ 日本語 é\x1fx ΣΑΣ", "aaaaaaaaa 'S it's  \n\n x", "<|endoftext|>", "x" * 300_000, " " * 300_000, "😀" * 50]
    texts = [(None, "no id here"), (1, None), (2, ""), (3, "one"), (3, "one"), *enumerate(strange, 10)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, token_ids int")
    rows = transducer.decode_documents(transducer.encode_documents(docs, path), path).collect()
    for (doc_id, text), row in zip(texts, rows, strict=True):
        assert (row["doc_id"], row["token_ids"], row["decoded"]) == (doc_id, library(ranks).encode_ordinary(text or ""), text or "")


def test_characters_wait_for_their_bytes():
    tokens = pa.array([bytes([b]) for b in range(256)], pa.binary())

    def one_by_one(raw: bytes) -> list[str]:
        return list(transducer.decode((pa.array([b]) for b in raw), tokens))

    assert one_by_one("é日".encode()) == ["", "é", "", "", "日", ""]
    assert "".join(one_by_one(b"a\xe6\x97")) == "a�"


def test_summary_of_a_folder(spark, tmp_path):
    texts = [(1, "some words  and numbers 123"), (2, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        lib = library(transducer.read_ranks(file.read()))
    rows = {r["doc_id"]: tuple(r)[1:] for r in document_byte_tokens(spark, str(tmp_path)).collect()}
    for doc_id, text in texts:
        ids = lib.encode_ordinary(text or "")
        listed = " ".join(map(str, ids))
        assert rows[doc_id] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, text or "")))
