"""The corpus operators on small made-up texts: against brute force, exact round trips and
held-out labels, with null, empty, repeated and very long texts among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kassa.llm import (
    decontamination,
    fingerprints,
    licences,
    near_duplicates,
    personal_data,
    repeated_passages,
    token_counts,
    toxicity,
    training_order,
    word_encoding,
)

SCHEMA = "doc_id long, text string, lang string, size long, node long, score double"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "sa", "vo", "né") for b in ("ra", "ten", "lis", "mo", "dak", "ñu")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 1, 2, 0.5) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    odd = [(None, "no id here"), (50, None), (51, ""), (52, " \n\t "), (53, "one"), (54, "one"), (54, "one"), (55, "x" * 50_000)]
    copies = [(k, base.replace("karen", "x", 1) if k % 2 else base) for k in range(4)]
    edited = [(10 + k, " ".join(w if j % 60 != k else "zzz" for j, w in enumerate(base.split()))) for k in range(5)]
    return [*copies, *edited, *((20 + k, prose(k + 5, 30 + 17 * k)) for k in range(12)), *odd]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library_s(spark, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    strange = ["a<|endoftext|>b", "ÉTÉ  ½ Ⅷ ١٢ 日本語 é\x1fx ΣΑΣ", "aaaaaaaaa 'S it's", "karaten" * 400]
    texts = [*texts, *((100 + k, t) for k, t in enumerate(strange))]
    encoded = word_encoding.decode(word_encoding.encode(frame(spark, texts), path), path).collect()
    counted = token_counts.count_tokens(frame(spark, texts), path, limit=20).collect()
    for (doc_id, text), row, count in zip(texts, encoded, counted, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row["doc_id"], row["token_ids"]) == (doc_id, ids)
        assert tuple(count) == (doc_id, len((text or "").encode()), len(ids), len(ids) > 20)
        if name.startswith("word"):
            assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_workers_pass_ids_and_texts_on_in_parts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(k, 150_000) for k in range(3)]
    ids = list(word_encoding.encoder(spark, path).func(iter([pa.array(texts)])))
    assert [len(part) for part in ids] == [1, 1, 1]
    decoded = list(word_encoding.decoder(spark, path).func(iter([pa.concat_arrays(ids)])))
    assert [len(part) for part in decoded] == [1, 1, 1]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_components_equal_brute_force(spark, texts, words, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for _, t in texts]
    component = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                component = [component[b] if c == component[a] else c for c in component]
    least = {c: min((texts[k][0] for k, d in enumerate(component) if d == c and texts[k][0] is not None), default=None) for c in component}
    expected = [(i, len(s), least[c] if s else i) for (i, _), s, c in zip(texts, sets, component, strict=True)]
    found = near_duplicates.near_duplicates(frame(spark, texts), words, percent).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_components_join_all_members_of_a_group(spark):
    """Of three texts the first and last are alike but for one word. The second only begins
    like them; for some triples it has their prefix, though no other text has it."""
    triples = [prose(5_000 + k, 16).split() for k in range(600)]
    rows = []
    for k, words in enumerate(triples):
        other = [*words[:8], *prose(9_000 + k, 8).split()]
        rows += [(3 * k, " ".join(words)), (3 * k + 1, " ".join(other)), (3 * k + 2, " ".join([*words[:-1], "end"]))]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(frame(spark, rows), words=4, percent=85).collect()}
    assert found == {i: i - 2 if i % 3 == 2 else i for i, _ in rows}


def test_base_spans_equal_the_patterns():
    """Invented strings; no address or number is a real one."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(digits[::-1]))
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in text.split(".")), "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.2@- +5(é") for _ in range(rng.randint(0, 45)))
        assert personal_data.base_spans(text) == [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])]


def test_credentials_are_learned_and_masked(spark):
    """The keys and passwords are random digits made for this test."""
    keys = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(40)]
    rows = [(k, f"{prose(k, 9)} token = \"{key}\" {prose(k, 5)} a.b@mail.example.com") for k, key in enumerate(keys)]
    docs = frame(spark, [*rows, (90, None), (91, ""), (92, prose(4, 50) + " abcdefghijklmn 12345678901234")])
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(docs).collect()}
    assert all([s["kind"] for s in found[k]] == ["email", "secret"] for k in range(40))
    assert found[90] == found[91] == found[92] == []
    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert masked[3]["text"] == rows[3][1].replace(keys[3], "<secret>").replace("a.b@mail.example.com", "<email>")
    assert masked[90]["text"] is None and masked[92]["lang"] == "en"


def test_toxicity_on_held_out_labels(spark):
    """Invented texts; the rude words are invented too."""
    rows = [(k, prose(k, 60) + (" grolm you bafnik" if k % 5 == 0 else "")) for k in range(400)]
    labels = spark.createDataFrame([*((k, int(k % 5 == 0)) for k, _ in rows), (7, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score_documents(frame(spark, [*rows, (None, None), (900, "")]), labels).collect()
    held = [r for r in scored if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 400]
    assert len(held) > 60 and all(r["predicted"] == (r["doc_id"] % 5 == 0) for r in held)
    assert len(scored) == 402 and all(0 <= r["score"] <= 1 for r in scored)


def test_fingerprints_follow_edits(spark, texts):
    unique = [(i, t) for i, t in dict(texts).items() if i is not None] + [(None, "last")]
    found = {r["doc_id"]: r for r in fingerprints.edited_likeness(frame(spark, unique)).collect()}
    order = sorted((x for x in unique if x[0] is not None), reverse=True) + [(None, "last")]
    for k, (doc_id, text) in enumerate(order):
        text, following = text or "", order[(k + 1) % len(order)][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (found[doc_id]["n_chars"], found[doc_id]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert found[doc_id]["fingerprint"] == fingerprints.fingerprint(text)
    assert found[31]["near_edited"] > 0.4 > found[31]["near_next"]
    # Small ranges give the same rows as one range.
    cut, _ = fingerprints.beside_next(frame(spark, unique), rows_at_once=3)
    whole, _ = fingerprints.beside_next(frame(spark, unique))
    pairs = [{(r["doc_id"], r["next_text"]) for r in df.filter("NOT copied").collect()} for df in (cut, whole)]
    assert pairs[0] == pairs[1]


def test_repeated_passages_stay_once(spark):
    passage = ". ".join(prose(k, 12).capitalize() for k in range(5)) + "."
    docs = frame(spark, [(3, f"alone here {passage} and on"), (1, f"First. {passage}"), (2, prose(8, 80)), (4, None), (5, ""), (None, passage)])
    found = repeated_passages.repeated_passages(docs)
    kept = {r["doc_id"]: r for r in repeated_passages.shortened(docs, found).collect()}
    assert kept.keys() == {3, None}
    assert kept[3]["text"] == "alone here and on" and kept[None]["text"] == ""
    assert [(r["start"], r["kept_doc_id"]) for r in kept[3]["removed"]] == [(11, 1)]


def test_repeated_lines_go_whatever_their_length(spark):
    passage = ". ".join(prose(k, 12).capitalize() for k in range(5)) + "."
    docs = [(1, f"Read More here\nkaten\n{passage} lis"), (2, f"lis katen\nread more here\n\nmo {passage}\nkaten\nlis mo\nmo\nmo"), (3, "see: Read More here")]
    docs = frame(spark, docs)
    found = repeated_passages.repeated_passages(docs)
    kept = {r["doc_id"]: r for r in repeated_passages.shortened(docs, found).collect()}
    assert {i: r["text"] for i, r in kept.items()} == {2: "lis katen\nmo lis mo\nmo\n"}
    assert [r["words"] for r in kept[2]["removed"]] == [3, 61, 1]


def test_licence_notices_need_the_whole_text(spark):
    docs = [(1, "x\nreleased under the MIT Licence!\ny"), (2, "It is released under the MIT License."), (3, None), (4, ""), (5, "Copyright 2020 A\nAll rights reserved.")]
    found = {tuple(r) for r in licences.licence_notices(frame(spark, docs)).collect()}
    reserved = "LicenseRef-all-rights-reserved"
    assert found == {(1, 1, "MIT"), (5, 1, reserved), (5, None, reserved)}


def test_leaks_within_the_edit_budget(spark):
    items = [(k, prose(700 + k, 30)) for k in range(6)] + [(7, None), (8, "tiny")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    near = items[2][1].replace("a", "o", 6)
    far = "".join("#" if k % 6 == 0 else c for k, c in enumerate(items[3][1]))
    docs = [(1, f"é {items[0][1]} end"), (2, near), (3, far), (4, prose(1, 300)), (5, None), (6, ""), (6, items[1][1])]
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.leaked_passages(frame(spark, docs), benchmark).collect()}
    assert found.keys() == {(1, 0), (2, 2), (6, 1)}
    assert (found[1, 0]["start"], found[1, 0]["stop"], found[1, 0]["edits"]) == (2, 2 + len(items[0][1]), 0)
    assert 0 < found[2, 2]["edits"] <= 6


def test_leaks_of_items_that_share_their_grams(spark):
    """Equal items, and items of one template: made-up questions that differ in one word."""
    template = prose(900, 30)
    items = [(k, prose(800, 30)) for k in range(6)] + [(10 + k, f"{template} {prose(950 + k, 3)} {template}") for k in range(6)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(1, f"so {items[0][1]} end"), (2, items[0][1].replace("a", "o", 6)), (3, items[6][1].replace("a", "o", 20)), (4, prose(1, 300))]
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.leaked_passages(frame(spark, docs), benchmark).collect()}
    assert {k: n for k, n in found.items() if k[0] < 3} == {(d, k): 6 * (d == 2) for d in (1, 2) for k in range(6)}
    assert found[3, 10] == 20 and not any(d == 4 for d, _ in found)


def test_leaks_are_the_same_in_steps(monkeypatch):
    items = decontamination.Items([f"{prose(900, 12)} {prose(k, 6)}".encode() for k in range(9)])
    text = " ".join(f"{prose(900, 12)} {prose(k % 12, 6)} {prose(60 + k, 9)}" for k in range(40)).encode()
    whole = items.search(text)
    monkeypatch.setattr(decontamination, "SHARED_AT_ONCE", 500)
    assert len(whole) == 9 and items.search(text) == whole


def test_every_sequence_has_its_own_slot(spark, texts):
    for count in (1, 2, 3, 1_000, 4_097):
        assert sorted(training_order.slots(np.arange(count), count, key=9)) == list(range(count))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = training_order.training_shards(frame(spark, texts), path, 50_256, length=16, per_shard=8).orderBy("shard").collect()
    assert [r["first_slot"] for r in shards] == list(range(0, 8 * len(shards), 8))
    assert all(len(r["records"]) == r["n"] * r["stride"] == r["n"] * 32 for r in shards)
    tokens = np.concatenate([np.frombuffer(r["records"], "<u2") for r in shards])
    library = Tokenizer.from_file(path)
    expected = [i for _, t in texts for i in library.encode(t or "", add_special_tokens=False).ids]
    assert sorted(tokens[tokens != 50_256]) == sorted(expected)


def test_operators_take_empty_tables(spark):
    empty = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    passages = repeated_passages.repeated_passages(empty)
    for result in (
        near_duplicates.near_duplicates(empty),
        personal_data.personal_data(empty),
        toxicity.score_documents(empty, labels),
        fingerprints.edited_likeness(empty),
        repeated_passages.shortened(empty, passages),
        licences.licence_notices(empty),
        decontamination.leaked_passages(empty, benchmark),
        token_counts.count_tokens(empty, path),
        training_order.training_shards(empty, path, 50_256),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns, name
    assert 0.7 * before < docs.count() < before
    encoded = corpus_pipeline.encode(spark, docs, odd)
    assert encoded.count() == docs.count()


def test_pipeline_judges_each_row_by_its_own_text(spark, tmp_path):
    """Ids that stand for two texts, and rows without an id."""
    one, two, three, leak = (prose(k, 60) for k in (301, 302, 303, 304))
    docs = frame(spark, [(1, one), (2, one), (2, two), (2, two), (None, three), (None, three), (None, one), (4, leak), (4, "clean"), (None, leak + " on"), (None, None), (None, None)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    left = [(1, one), (2, two), (4, "clean"), (4, leak), (None, None), (None, None), (None, three)]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(left, key=str)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.count() == 10
    assert clean.filter(F.col("text").contains(leak)).isEmpty()
