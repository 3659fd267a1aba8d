"""Rearranged texts against the same rule over plain strings, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from kassa.llm import fill_in_middle
from kassa.llm.frames import framed, opened
from kassa.llm.queries import document_fill_in_middle


def expected(doc_id: int | None, text: str | None, rate: int = 100, spm: int = 50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or c % 100 >= rate or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    first, second = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if d % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pieces = ["a", "é", "\n", "日", "<", "P", "S", ">", "M", "😀", "\n\n", "word "]
    drawn = [(k, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 70)))) for k in range(500)]
    odd = [(None, "x\ny\n"), (600, None), (601, ""), (602, "\n"), (603, "a<P>b\n"), (604, "one line"), (604, "one line"), (605, "line of text\n" * 300_000)]
    return [*drawn, *odd]


@pytest.mark.parametrize(("size", "rate", "spm"), [(5, 100, 50), (64 * 1024, 100, 50), (40, 60, 10)])
def test_rearranged_texts(spark, texts, size, rate, spm):
    if size == 5:
        texts = [t for t in texts if len(t[1] or "") < 100]
    docs = spark.createDataFrame([(i, t, "f", 3) for i, t in texts], "doc_id long, text string, form string, output int")
    out = fill_in_middle.fill_in_middle(fill_in_middle.store(docs, size), 7, rate, spm)
    rows = out.select("*", fill_in_middle.output_text("output").alias("new"), fill_in_middle.restored_sha256("output", "form").alias("old")).collect()
    for (doc_id, text), row in zip(texts, rows, strict=True):
        assert (row["n_lines"], row["form"], row["prefix_chars"], row["middle_chars"], row["new"]) == expected(doc_id, text, rate, spm)
        assert row["old"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_frames_are_a_text_cut_between_characters():
    text = "日本語\n" * 50
    frames = framed(text, 10)
    parts = [opened(f.data).decode() for f in frames]
    assert "".join(parts) == text and max(len(p.encode()) for p in parts) <= 10
    assert (frames[-1].chars, frames[-1].breaks) == (200, 50)


def test_summary_of_a_folder(spark, texts, tmp_path):
    docs = spark.createDataFrame(texts[:40], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in document_fill_in_middle(spark, str(tmp_path)).collect()}
    for doc_id, text in texts[:40]:
        *facts, new = expected(doc_id, text)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (new, text)]
        assert list(rows[doc_id]) == [doc_id, *facts, *digests]
