"""The training report is key-sorted JSON with a trailing newline and identical on rerun."""

from __future__ import annotations

import json

from kassa.plans import jobs, training


def test_report_is_reproducible(spark, sf0001):
    data = jobs.training_dataset(spark, sf0001)
    first, metrics = training.train_and_evaluate(data)
    second, _ = training.train_and_evaluate(data)
    text = training.report_text(first)
    assert text == training.report_text(second)
    assert text.endswith("}\n")
    parsed = json.loads(text)
    assert list(parsed) == sorted(parsed)
    assert set(parsed) == {
        "problem", "random_seed", "classification_threshold", "features", "dataset", "temporal_split", "models",
        "limitations",
    }
    assert set(parsed["models"]) == {"dummy_classifier", "logistic_regression"}
    assert parsed["models"]["dummy_classifier"]["test"]["roc_auc"] in (0.5, None)
    assert [(m["model"], m["split"]) for m in metrics] == [
        ("dummy_classifier", "validation"), ("dummy_classifier", "test"),
        ("logistic_regression", "validation"), ("logistic_regression", "test"),
    ]
