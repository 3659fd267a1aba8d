"""Runs of repeated words against a search that tries every period at every word."""

from __future__ import annotations

import random

import pytest

from kassa.llm import periodic_runs
from kassa.llm.queries import summarised_runs


def every_run(words: list[str], fewest: int, repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // repeats + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - start
            smaller = any(words[start : end + p - q] == words[start + q : end + p] for q in range(1, p))
            if end > start and length >= max(fewest, repeats * p) and not smaller:
                found.append((start, length, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(seed: int) -> str:
    rng, words = random.Random(seed), []
    letters = rng.choice(["a", "ab", "abc", "abcde"])
    while len(words) < rng.randint(0, 80):
        stretch = [rng.choice(letters) for _ in range(rng.randint(1, 7))]
        words += stretch * rng.choice([1, 1, 2, 3, 5, 7])
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize(("fewest", "repeats"), [(6, 4), (2, 3), (9, 5)])
def test_runs_equal_brute_force(spark, fewest, repeats):
    texts = [repetitive(seed) for seed in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = periodic_runs.periodic_runs(docs, fewest, repeats).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row["doc_id"]].split()
        runs = every_run(words, fewest, repeats)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_odd_texts(spark):
    texts = [(None, "a " * 6), (1, None), (2, ""), (3, " \n\t "), (4, "a b " * 4 + "A b"), (4, "a b " * 4 + "A b"), (5, "x y " * 500_000)]
    docs = spark.createDataFrame([(i, t, 7, "s") for i, t in texts], "doc_id long, text string, runs long, period string")
    rows = [(r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.periodic_runs(docs).collect()]
    short = (6, [], "a b a b a b a b A b")
    assert rows == [(6, [(0, 6, 1)], "a"), (0, [], ""), (0, [], ""), (0, [], ""), short, short, (1_000_000, [(0, 1_000_000, 2)], "x y")]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_the_run_that_repeats_most(spark):
    # Two runs repeat six times: the first of them counts.
    text = "a a a a a a b c b c b c b c b c b c d d d d d"
    docs = spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")
    first, second = summarised_runs(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 6, 1, 6000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert second["runs_sha256"].startswith("e3b0c442")  # nothing
