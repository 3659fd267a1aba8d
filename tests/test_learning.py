"""Model statistics and metrics against brute-force NumPy versions on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from kassa.operators import learning as L
from kassa.operators.point_in_time import FEATURE_COLUMNS
from kassa.session import prepare_session


def _scored(spark, scores, labels, model="m", split="test"):
    rows = [(model, split, float(s), int(y)) for s, y in zip(scores, labels)]
    df = spark.createDataFrame(rows, "model string, split string, probability double, repeat_purchase_30d int")
    return df.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    total = 0.0
    prev_recall = 0.0
    for s in sorted(set(scores), reverse=True):
        chosen = scores >= s
        tp = (labels[chosen] == 1).sum()
        recall = tp / (labels == 1).sum()
        total += (recall - prev_recall) * tp / chosen.sum()
        prev_recall = recall
    return total


def test_published_example(spark):
    prepare_session(spark)
    df = _scored(spark, [0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1, 0, 1, 0, 1, 0])
    assert round(L.roc_auc(df).first().roc_auc, 4) == 0.7222
    assert round(L.average_precision(df).first().average_precision, 4) == 0.7556


def test_random_scores_match_brute_force(spark):
    prepare_session(spark)
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(3000), 3)  # rounding makes many ties
    labels = (rng.random(3000) < 0.3).astype(int)
    df = _scored(spark, scores, labels)
    assert L.roc_auc(df).first().roc_auc == pytest.approx(brute_auc(scores, labels), abs=1e-12)
    assert L.average_precision(df).first().average_precision == pytest.approx(brute_ap(scores, labels), abs=1e-12)
    binned = L.binned_roc_auc(df).first().roc_auc_approx
    assert abs(binned - brute_auc(scores, labels)) <= 0.01


def test_single_class_gives_null_and_constant_gives_half(spark):
    prepare_session(spark)
    assert L.roc_auc(_scored(spark, [0.2, 0.4], [1, 1])).first().roc_auc is None
    assert L.average_precision(_scored(spark, [0.2, 0.4], [0, 0])).first().average_precision is None
    assert L.roc_auc(_scored(spark, [0.3] * 4, [1, 0, 1, 0])).first().roc_auc == 0.5


def test_threshold_metrics(spark):
    prepare_session(spark)
    got = L.threshold_metrics(_scored(spark, [0.5, 0.7, 0.2, 0.49], [1, 0, 1, 0])).first()
    assert (got.tn, got.fp, got.fn, got.tp) == (1, 1, 1, 1)
    assert (got.precision, got.recall, got.f1) == (0.5, 0.5, 0.5)
    none = L.threshold_metrics(_scored(spark, [0.1, 0.2], [1, 0])).first()
    assert (none.precision, none.recall, none.f1) == (0.0, 0.0, 0.0)


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    cutoffs = [dt.date(2025, m, 1) for m in (1, 2, 3, 4, 5)]
    for i in range(n):
        x = rng.normal(size=len(FEATURE_COLUMNS))
        x[1] = None if i % 17 == 0 else x[1]
        y = int(x[0] + 0.5 * x[2] + rng.normal() > 0.3)
        rows.append((i, cutoffs[i % 5], *[None if v != v else float(v) for v in x], y))
    cols = ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, f"customer_id long, prediction_cutoff_date date, {cols}, repeat_purchase_30d int")


def test_medians_and_logistic_fit_match_numpy(spark):
    prepare_session(spark)
    frame = _frame(spark)
    split, tagged = L.temporal_split(frame)
    assert [d.isoformat() for d in split.train_cutoffs] == ["2025-01-01", "2025-02-01", "2025-03-01"]
    fitted = L.fit_models(tagged)
    train = tagged.filter("split = 'train'").toPandas()
    for c in FEATURE_COLUMNS:
        assert fitted.medians[c] == pytest.approx(float(np.nanmedian(train[c].to_numpy(dtype=float))), abs=1e-12)
    x = train[list(FEATURE_COLUMNS)].to_numpy(dtype=float)
    x = np.where(np.isnan(x), np.array([fitted.medians[c] for c in FEATURE_COLUMNS]), x)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    y = train["repeat_purchase_30d"].to_numpy()
    n = len(y)
    c = np.where(y == 1, n / (2 * (y == 1).sum()), n / (2 * (y == 0).sum()))
    s = np.where(y == 1, 1.0, -1.0)
    theta = np.zeros(z.shape[1] + 1)
    a = np.hstack([np.ones((n, 1)), z])
    for _ in range(50):
        m = a @ theta
        p = 1 / (1 + np.exp(s * m))
        grad = -(a * (c * s * p)[:, None]).sum(axis=0) + np.r_[0, theta[1:]]
        hess = (a * (c * p * (1 - p))[:, None]).T @ a + np.diag(np.r_[0, np.ones(z.shape[1])])
        theta -= np.linalg.solve(hess, grad)
    assert fitted.intercept == pytest.approx(theta[0], abs=1e-5)
    assert np.allclose(fitted.coefficients, theta[1:], atol=1e-5)


def test_split_errors(spark):
    prepare_session(spark)
    two = _frame(spark).filter(F.col("prediction_cutoff_date") >= dt.date(2025, 4, 1))
    with pytest.raises(L.DatasetError):
        L.temporal_split(two)
    with pytest.raises(L.DatasetError):
        L.training_frame(_frame(spark).limit(0))
    one_class = _frame(spark).withColumn("repeat_purchase_30d", F.lit(0))
    with pytest.raises(L.DatasetError):
        L.temporal_split(one_class)


def test_steps_without_a_fit(spark):
    """The prior, its scores and the partition summary of hand-made rows."""
    day = dt.date
    rows = [(1, day(2025, 1, 1), 1, "train"), (2, day(2025, 1, 1), 0, "train"), (1, day(2025, 2, 1), 0, "train"),
            (3, day(2025, 2, 1), 0, "train"), (1, day(2025, 3, 1), 1, "validation"), (2, day(2025, 4, 1), 0, "test")]
    tagged = spark.createDataFrame(rows, f"customer_id long, prediction_cutoff_date date, {L.TARGET} int, split string")
    sizes = L.class_sizes(tagged.filter("split = 'train'"))
    assert sizes == {0: 3, 1: 1} and L.positive_share(sizes) == 0.25
    scored = {(r.customer_id, r.split, r.probability, r.prediction) for r in L.score_prior(tagged, 0.25).collect()}
    assert scored == {(1, "validation", 0.25, 0), (2, "test", 0.25, 0)}
    summary = {r.partition: tuple(r)[1:7] for r in L.partition_summary(tagged).collect()}
    assert summary["train"] == (4, 1, 3, 0.25, 3, 2)
    assert summary["all"] == (6, 2, 4, 2 / 6, 3, 4)


def test_logistic_probability_by_hand(spark):
    """A value one deviation above the mean, with weight ln 3, has odds of 3; a missing value
    becomes the median, here the mean, and has even odds."""
    prepare_session(spark)
    first = FEATURE_COLUMNS[0]
    schema = "customer_id long, prediction_cutoff_date date, split string, repeat_purchase_30d int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    day = dt.date(2025, 5, 1)
    rows = spark.createDataFrame([(1, day, "test", 1, 3.0, *[1.0] * 16), (2, day, "test", 0, None, *[1.0] * 16), (3, day, "train", 0, *[1.0] * 17)], schema)
    fitted = L.FittedModels(dict.fromkeys(FEATURE_COLUMNS, 1.0), {c: (1.0, 2.0 if c == first else 1.0) for c in FEATURE_COLUMNS}, 0.25, 0.0, (float(np.log(3)), *[0.0] * 16))
    found = {(r.model, r.customer_id): (round(r.probability, 12), r.prediction) for r in L.score(rows, fitted).collect()}
    assert found == {("logistic_regression", 1): (0.75, 1), ("logistic_regression", 2): (0.5, 1), ("dummy_classifier", 1): (0.25, 0), ("dummy_classifier", 2): (0.25, 0)}
