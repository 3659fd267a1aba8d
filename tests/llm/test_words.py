"""How texts are handed to workers in parts and cut into words that are merged once."""

from __future__ import annotations

import json
import time

import pyarrow as pa
import pytest
import regex

from kassa.llm import bpe
from kassa.llm.texts import portions, stored

#: Letters, numbers and blanks of several scripts, made up for the test.
MIXED = "It's ½ of Ⅷ ears,\x1cnot\x85٣ or 12 \n\n  naïve ǅ 漢字 \U0001d7d8\U00010400 we'll_do  "


def definition() -> str:
    symbols = bpe.byte_symbols()
    vocab = {s: i for i, s in enumerate([*symbols, "th", "the"])}
    return json.dumps({"model": {"type": "BPE", "vocab": vocab, "merges": ["t h", "th e"]}, "added_tokens": [], "normalizer": None})


@pytest.mark.parametrize("exact, fast", [(bpe.BYTE_LEVEL_WORDS, bpe.LISTED_BYTE_LEVEL_WORDS), (bpe.LOWER_WORDS, bpe.LISTED_LOWER_WORDS)])
def test_listed_characters_cut_words_as_the_classes_do(exact, fast):
    every = " ".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in range(0x10000))
    common = "".join(c for c in MIXED if c < "\U00010000")
    for text in (common, every):
        assert bpe.listed(fast).findall(text) == regex.findall(exact, text)


def test_words_in_use_are_not_merged_again(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 2)
    encoder = bpe.Encoder(definition())
    merged: list[str] = []
    encode = encoder.vocabulary.encode_words
    monkeypatch.setattr(encoder.vocabulary, "encode_words", lambda words: merged.extend(words) or encode(words))
    first = encoder.ids(["the the other"])
    encoder.ids(["the end of it"])
    assert encoder.ids(["the the other"]) == first
    assert merged.count("the") == 1


def test_arrow_texts_come_in_portions():
    texts = pa.array(["abc", None, "de", "f" * 9])
    assert list(portions(texts, 5)) == [["abc", "", "de"], ["f" * 9]]


def test_shuffled_data_goes_once_a_frame_is_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {block for block in disk.getAllBlocks().mkString(" ").split() if block.startswith("shuffle_")}

    before = shuffled()
    counted = spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    kept = stored(counted)
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert kept.count() == counted.count() == 10
