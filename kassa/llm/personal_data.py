"""Personal data and credentials in texts: fixed patterns, and a span classifier that weak
labels train.

Addresses and numbers with a fixed form are found by pattern and checked (``BASE``).
Credentials have no fixed form. Candidate strings for them get votes from labelers: a
pattern of known key shapes, a gazetteer of the words that introduce a credential, the
characters around, and the mix of characters inside. Expectation maximisation over the
counted vote patterns of all documents estimates how reliable each labeler is. The
probabilities that follow train a logistic regression on the candidates' features, which
decides about the spans.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import portions

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "secret"]
SPANS = "array<struct<kind:string,start:int,stop:int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Strings that may be credentials: at least twelve characters with a digit among them.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}+(?![A-Za-z0-9_+/@.-]*@)")
#: Forms of widespread keys: cloud access keys, and hexadecimal digests used as tokens.
_KEY_SHAPE = re.compile(r"(AKIA[A-Z0-9]{16}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})\Z")
#: Words that introduce a credential.
INTRODUCERS = {"password", "passwd", "pwd", "passphrase", "secret", "token", "apikey", "key", "auth", "bearer", "credential"}
_BEFORE = re.compile(r"([A-Za-z]+)[\s\"':=]*\Z")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans of fixed form, by kind, then place. Each pattern is matched from the left
    without overlaps; a match that fails its check is dropped."""
    spans = []
    last = at = 0
    while (at := text.find("@", at)) >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        last = at = domain.end() if domain else at + 1
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def candidates(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, votes and features of each string that may be a credential.

    A vote is + for a credential, - against one, or 0. Features are small classes, written as
    digits, so that equal candidates can be counted together."""
    found = []
    for m in _CANDIDATE.finditer(text) if _DIGIT.search(text) else ():
        value, before = m[0], text[max(0, m.start() - 24) : m.start()]
        word = _BEFORE.search(before)
        introduced = bool(word) and word[1].lower() in INTRODUCERS
        assigned = before.rstrip(" \"'")[-1:] in ("=", ":") and bool(before.strip())
        n = len(value)
        digits, upper = sum(c.isdigit() for c in value) / n, sum(c.isupper() for c in value) / n
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False)) / n
        votes = (
            "+" if _KEY_SHAPE.match(value) else "0",
            "+" if introduced else "-" if word else "0",
            "+" if assigned else "0",
            "+" if changes >= 0.2 else "-" if changes < 0.1 else "0",
            "-" if digits == 1 or "/" in value or value.count("-") > 2 else "0",
        )
        features = (min(n // 8, 9), int(digits * 4.99), int(upper * 4.99), int(min(changes, 0.59) * 10), int(introduced), int(assigned))
        found.append((*m.span(), "".join(votes), "".join(map(str, features))))
    return found


def reliabilities(patterns: Counter[str], passes: int = 50) -> dict[str, float]:
    """The probability that candidates with each vote pattern are credentials, by expectation
    maximisation over the labelers' rates of each vote; the majority is the first guess."""
    if not patterns:
        return {}
    votes = np.array([["-0+".index(v) for v in p] for p in patterns])
    counts = np.array([*patterns.values()], dtype=float)
    truth = 1 / (1 + np.exp(-2.0 * (votes - 1).sum(axis=1)))
    for _ in range(passes):
        odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)) * np.ones(len(counts))
        for labeler in votes.T:
            rates = [np.bincount(labeler, counts * t, minlength=3) + 1 for t in (truth, 1 - truth)]
            odds += np.log(rates[0] / rates[0].sum())[labeler] - np.log(rates[1] / rates[1].sum())[labeler]
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, truth.tolist(), strict=True))


def classifier(rows: list[tuple[str, float, float]], steps: int = 25, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on (features, probability, count), by Newton's method;
    one weight for each place and digit, and the intercept last."""
    weights = np.zeros(61)
    if not rows:
        weights[-1] = -1.0
        return weights
    x = np.array([one_hot(f) for f, _, _ in rows])
    truth, counts = (np.array([r[k] for r in rows], dtype=float) for k in (1, 2))
    counts = counts / counts.sum() * min(counts.sum(), 10_000)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (counts * (p - truth)) + penalty * weights
        curvature = (x.T * (counts * p * (1 - p))) @ x + penalty * np.eye(61)
        weights = weights - np.linalg.solve(curvature, gradient)
    return weights


def one_hot(features: str) -> np.ndarray:
    x = np.zeros(61)
    x[[10 * k + int(f) for k, f in enumerate(features)]] = 1
    x[-1] = 1
    return x


def train(docs: DataFrame) -> np.ndarray:
    """The span classifier, from the candidates of all ``docs``. They are counted by votes and
    features, of which there are a few thousand combinations at most."""

    def count(batches):
        for batch in batches:
            found = Counter((v, f) for part in portions(batch.column("text")) for t in part for _, _, v, f in candidates(t))
            columns = ([v for v, _ in found], [f for _, f in found], [*found.values()])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["votes", "features", "n"])

    counted = docs.select("text").mapInArrow(count, "votes string, features string, n long")
    rows = counted.groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").collect()
    patterns: Counter[str] = Counter()
    for r in rows:
        patterns[r["votes"]] += r["n"]
    truth = reliabilities(patterns)
    return classifier([(r["features"], truth[r["votes"]], r["n"]) for r in rows])


def finder(spark, weights: np.ndarray):
    """A function of a text column that gives its spans, by kind as ``KINDS`` lists them, then
    place. Credentials that overlap a span of fixed form are left out."""
    sent = spark.sparkContext.broadcast(weights)

    def all_spans(text: str) -> list[dict]:
        spans = base_spans(text)
        for start, stop, _, features in candidates(text):
            if one_hot(features) @ sent.value >= 0 and not any(a < stop and start < b for _, a, b in spans):
                spans.append(("secret", start, stop))
        return [{"kind": k, "start": a, "stop": b} for k, a, b in spans]

    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])

    @F.arrow_udf("array<struct<kind:string,start:int,stop:int>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([all_spans(t or "") for t in texts.to_pylist()], pa.list_(kind))

    return find


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, stop in code points) of every row of ``docs``
    (doc_id, text). Null and empty texts have none; repeated rows and null ids stay."""
    return docs.select("doc_id", finder(docs.sparkSession, train(docs))("text").alias("spans"))


def redactor(spark, weights: np.ndarray):
    """A function of a text column that gives the text with each span replaced by its kind in
    angle brackets; null stays null."""
    find = finder(spark, weights)

    def replaced(text, spans):
        ordered = F.reverse(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"]))))
        start = F.struct(text.alias("text"), F.lit(2**31 - 1).alias("edge"))
        # From the right; where spans overlap, what is left of the later one goes too.
        return F.aggregate(
            ordered,
            start,
            lambda done, s: F.struct(
                F.concat(F.substring(done["text"], F.lit(1), s["start"]), F.lit("<"), s["kind"], F.lit(">"), F.substring(done["text"], F.least(s["stop"], done["edge"]) + 1, F.length(done["text"]))).alias("text"),
                s["start"].alias("edge"),
            ),
            lambda done: done["text"],
        )

    return find, replaced
