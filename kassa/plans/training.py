"""Train both models on the chronological train split, evaluate them, write the report."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.operators import learning as L
from kassa.operators.point_in_time import FEATURE_COLUMNS, HORIZON_DAYS

LIMITATIONS = "The model sees orders, payments and returns only; it says nothing about customers without an order before the cutoff."

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("tn", T.LongType()),
        T.StructField("fp", T.LongType()),
        T.StructField("fn", T.LongType()),
        T.StructField("tp", T.LongType()),
    ]
)

# Reported floats are rounded: distributed sums may differ in their last bits between runs.
REPORT_DIGITS = 10


def _r(x):
    return None if x is None else round(float(x), REPORT_DIGITS)


def evaluate(scored: DataFrame) -> list[dict]:
    """Metrics per model and split, collected as small dictionaries."""
    ranked = L.ranking_metrics(scored).collect()
    auc = {(r["model"], r["split"]): r["roc_auc"] for r in ranked}
    ap = {(r["model"], r["split"]): r["average_precision"] for r in ranked}
    out = []
    for r in L.threshold_metrics(scored).collect():
        key = (r["model"], r["split"])
        out.append(
            {
                "model": key[0],
                "split": key[1],
                "threshold": L.THRESHOLD,
                "roc_auc": _r(auc.get(key)),
                "pr_auc": _r(ap.get(key)),
                "precision": _r(r["precision"]),
                "recall": _r(r["recall"]),
                "f1": _r(r["f1"]),
                "tn": int(r["tn"]),
                "fp": int(r["fp"]),
                "fn": int(r["fn"]),
                "tp": int(r["tp"]),
            }
        )
    return sorted(out, key=lambda m: (L.MODELS.index(m["model"]), L.EVAL_SPLITS.index(m["split"])))


def _balance(row) -> dict:
    return {
        "rows": int(row["rows"]),
        "positive_rows": int(row["positive_rows"]),
        "negative_rows": int(row["negative_rows"]),
        "positive_rate": _r(row["positive_rate"]),
    }


def train_and_evaluate(training: DataFrame) -> tuple[dict, list[dict]]:
    """Fit on train only, evaluate on validation and test; returns (report, metric rows)."""
    frame = L.training_frame(training, ordered=False)
    split, tagged = L.temporal_split(frame)
    fitted = L.fit_models(tagged)
    metrics = evaluate(L.score(tagged, fitted))
    summary = {r["partition"]: r for r in L.partition_summary(tagged).collect()}
    everything = summary["all"]
    cutoffs = sorted(
        d.isoformat() for d in [*split.train_cutoffs, split.validation_cutoff, split.test_cutoff]
    )
    models: dict[str, dict] = {}
    for m in metrics:
        models.setdefault(m["model"], {})[m["split"]] = {
            "threshold": m["threshold"],
            "roc_auc": m["roc_auc"],
            "pr_auc": m["pr_auc"],
            "precision": m["precision"],
            "recall": m["recall"],
            "f1": m["f1"],
            "confusion_matrix": [[m["tn"], m["fp"]], [m["fn"], m["tp"]]],
        }
    report = {
        "problem": L.TARGET,
        "random_seed": L.RANDOM_SEED,
        "classification_threshold": L.THRESHOLD,
        "features": list(FEATURE_COLUMNS),
        "dataset": {
            "rows": int(everything["rows"]),
            "customers": int(everything["customers"]),
            "cutoff_count": len(cutoffs),
            "cutoffs": cutoffs,
            "class_balance": _balance(everything),
        },
        "temporal_split": {
            **split.cutoff_strings(),
            "train": _balance(summary["train"]),
            "validation": _balance(summary["validation"]),
            "test": _balance(summary["test"]),
        },
        "models": models,
        "limitations": LIMITATIONS,
    }
    return report, metrics


def report_text(report: dict) -> str:
    """The report as key-sorted JSON, indent 2, with a trailing newline."""
    return json.dumps(report, sort_keys=True, indent=2) + "\n"


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write the report as one text file in the folder ``path`` (rewritten in full)."""
    text = report_text(report).rstrip("\n")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def metrics_frame(spark: SparkSession, metrics: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(m[f.name] for f in METRICS_SCHEMA.fields) for m in metrics], METRICS_SCHEMA)


def with_split(spark: SparkSession, training: DataFrame) -> DataFrame:
    """Training frame rows tagged with their partition (errors as in ``temporal_split``)."""
    _, tagged = L.temporal_split(L.training_frame(training, ordered=False))
    return tagged


def medians_frame(spark: SparkSession, medians: dict[str, float | None], column: str = "median") -> DataFrame:
    rows = [(i + 1, c, medians[c]) for i, c in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, f"position int, feature string, {column} double")


def scales_frame(spark: SparkSession, scales: dict[str, tuple[float, float]]) -> DataFrame:
    rows = [(i + 1, c, scales[c][0], scales[c][1]) for i, c in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")


def coefficients_frame(spark: SparkSession, fitted: L.FittedModels) -> DataFrame:
    rows = [(0, "intercept", fitted.intercept)] + [
        (i + 1, c, w) for i, (c, w) in enumerate(zip(FEATURE_COLUMNS, fitted.coefficients))
    ]
    return spark.createDataFrame(rows, "position int, term string, value double")


def forecast(features: DataFrame, fitted: L.FittedModels) -> DataFrame:
    """Each customer's probability of buying again in the days after the features' cutoff."""
    rows = features.selectExpr("customer_id", "prediction_cutoff_date", *[f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS])
    end = F.date_add("prediction_cutoff_date", HORIZON_DAYS).alias("observation_end_date")
    return L.with_probability(rows, fitted).select("customer_id", "prediction_cutoff_date", end, "probability")


def score_frame(scored: DataFrame, model: str) -> DataFrame:
    return scored.filter(F.col("model") == model).select(
        "customer_id", "prediction_cutoff_date", "split", "probability", "prediction"
    )
