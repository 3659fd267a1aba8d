"""Very long texts of one kind of character take time in proportion to their length."""

from __future__ import annotations

import re
import time

from kassa.llm import personal_data, repeated_passages, toxicity


def seconds(work) -> float:
    start = time.process_time()
    work()
    return time.process_time() - start


def test_address_parts_of_any_number_of_digits():
    text = "1.1.1." + "0" * 5000 + "1 and 1.1.1." + "9" * 5000
    assert personal_data.base_spans(text) == [("ip", 0, 5007)]


def test_a_long_token_before_an_at_sign():
    text = "a1" * 500_000 + "@"
    assert seconds(lambda: personal_data.candidates(text)) < 5
    assert personal_data.candidates(text) == []


def test_many_blanks():
    for blank in (" ", "\t", " \t"):
        text = "One" + blank * 500_000 + "two"
        assert seconds(lambda: repeated_passages._BREAK.findall(text)) < 5


def test_breaks_are_those_of_the_plain_pattern():
    plain = re.compile(r"\s*\n\s*|[.!?]\s+| +(?=[A-Z])")
    for text in ("a \n b", "a.  \nB", " \t\n c  D", "x  \t Y \n\n", "\n", "e!  F. g  h\t  I", "  J"):
        assert repeated_passages._BREAK.findall(text) == plain.findall(text)


def test_no_labels_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert not toxicity.train(docs, labels).any()
