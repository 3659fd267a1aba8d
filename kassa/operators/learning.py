"""Repeat-purchase model: chronological split, imputation, scaling, two classifiers and
their evaluation, all on Spark.

Only small results reach the driver: the list of cutoffs, 17 medians, 17 means and
scales, 18 coefficients and the metrics. Fitting runs on the executors with MLlib;
scoring and every metric are DataFrame expressions and aggregates. Exact ranking
metrics use ``kassa.functions.ranking`` so no task holds a whole partition's scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.ranking import bounds_below, value_ranks
from kassa.operators.point_in_time import FEATURE_COLUMNS

TARGET = "repeat_purchase_30d"
THRESHOLD = 0.5
RANDOM_SEED = 42
MODELS = ("dummy_classifier", "logistic_regression")
EVAL_SPLITS = ("validation", "test")
ROWS_PER_FIT_PARTITION = 1_000_000


class DatasetError(ValueError):
    """The training data cannot support a chronological evaluation."""


def training_frame(training: DataFrame, ordered: bool = True) -> DataFrame:
    """Keys, the 17 features as doubles in model order, and the label; empty is an error.

    ``ordered`` sorts by cutoff, then customer, for export; fitting needs no order and
    skips the global sort.
    """
    if training.isEmpty():
        raise DatasetError("the training dataset is empty")
    frame = training.selectExpr(
        "customer_id",
        "prediction_cutoff_date",
        *[f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS],
        f"CAST({TARGET} AS INT) AS {TARGET}",
    )
    return frame.orderBy("prediction_cutoff_date", "customer_id") if ordered else frame


@dataclass(frozen=True)
class TemporalSplit:
    """Train on all cutoffs before the last two, validate on the second last, test on the last."""

    train_cutoffs: tuple
    validation_cutoff: object
    test_cutoff: object

    def label(self) -> Column:
        c = F.col("prediction_cutoff_date")
        return (
            F.when(c == F.lit(self.test_cutoff), "test")
            .when(c == F.lit(self.validation_cutoff), "validation")
            .otherwise("train")
        )

    def cutoff_strings(self) -> dict[str, list[str]]:
        return {
            "train_cutoffs": [d.isoformat() for d in self.train_cutoffs],
            "validation_cutoffs": [self.validation_cutoff.isoformat()],
            "test_cutoffs": [self.test_cutoff.isoformat()],
        }


def temporal_split(frame: DataFrame) -> tuple[TemporalSplit, DataFrame]:
    """Decide the split from the cutoffs present and tag every row with its partition."""
    cutoffs = sorted(r[0] for r in frame.select("prediction_cutoff_date").distinct().collect())
    if len(cutoffs) < 3:
        raise DatasetError("at least three cutoff dates are needed for a chronological split")
    split = TemporalSplit(tuple(cutoffs[:-2]), cutoffs[-2], cutoffs[-1])
    tagged = frame.withColumn("split", split.label())
    classes = tagged.filter(F.col("split") == "train").agg(F.count_distinct(TARGET).alias("k")).first()["k"]
    if classes < 2:
        raise DatasetError("the training partition must hold both label values")
    return split, tagged


def exact_medians(train: DataFrame, features: tuple[str, ...] = FEATURE_COLUMNS) -> dict[str, float | None]:
    """Median of each feature's non-null values; the mean of the two middle values for an
    even count, None when all are null."""
    cells = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("feature_index"), F.col(c).alias("x")) for i, c in enumerate(features)])
        ).alias("cell")
    ).select("cell.feature_index", "cell.x")
    found = {r["feature_index"]: r["median"] for r in medians(cells, ["feature_index"], F.lit(1)).collect()}
    return {c: found.get(i) for i, c in enumerate(features)}


def medians(cells: DataFrame, groups: list[str], rows: Column) -> DataFrame:
    """``median`` of the non-null ``x`` of each group, where a cell stands for ``rows`` rows."""
    ranked = value_ranks(cells, groups, "x", {"n": rows})
    totals = cells.filter(F.col("x").isNotNull()).groupBy(*groups).agg(F.sum(rows).alias("total"))
    lo = F.floor((F.col("total") - 1) / 2)
    hi = F.floor(F.col("total") / 2)

    def covers(k: Column) -> Column:
        return (F.col("n_below") <= k) & (k < F.col("n_below") + F.col("n"))

    picked = ranked.join(F.broadcast(totals), groups, "inner").filter(covers(lo) | covers(hi))
    middle = F.max(F.when(covers(lo), F.col("x"))) + F.max(F.when(covers(hi), F.col("x")))
    return picked.groupBy(*groups).agg((middle / 2.0).alias("median"))


def approximate_medians(train: DataFrame, accuracy: int = 10_000) -> dict[str, float | None]:
    """A train value per feature whose rank is within n / ``accuracy`` of the median's."""
    row = train.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in FEATURE_COLUMNS]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in FEATURE_COLUMNS}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in medians],
        *[
            (F.coalesce(F.col(c), F.lit(m)) if m is not None else F.col(c)).alias(c)
            for c, m in medians.items()
        ],
    )


def scale_stats(train_imputed: DataFrame) -> dict[str, tuple[float, float]]:
    """(mean, population standard deviation or 1 when it is 0) per feature."""
    row = train_imputed.agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURE_COLUMNS],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURE_COLUMNS],
    ).first()
    out = {}
    for c in FEATURE_COLUMNS:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = (mean, 1.0 if (sd is None or sd == 0.0) else sd)
    return out


def standardise(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in stats],
        *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in stats.items()],
    )


def class_sizes(train: DataFrame) -> dict[int, int]:
    """Rows per label value."""
    return {int(r[TARGET]): int(r["count"]) for r in train.groupBy(TARGET).count().collect()}


def positive_share(sizes: dict[int, int]) -> float:
    return sizes.get(1, 0) / sum(sizes.values())


@dataclass(frozen=True)
class FittedModels:
    medians: dict[str, float | None]
    scales: dict[str, tuple[float, float]]
    prior: float
    intercept: float
    coefficients: tuple[float, ...]


def fit_models(tagged: DataFrame, max_iter: int = 1000, tol: float = 1e-9) -> FittedModels:
    """Fit imputation, scaling, the prior baseline and the balanced logistic regression on
    the train partition only.

    The logistic objective is 0.5 |w|^2 + sum_i c_i log(1 + exp(-y_i (w.x_i + b))) with
    class weights c = n / (2 n_class). MLlib minimises the weighted mean loss plus
    regParam / 2 |w|^2, and the weights sum to n, so regParam = 1 / n gives the same
    optimum; the intercept is not penalised and inputs are already standardised.
    """
    train = tagged.filter(F.col("split") == "train")
    medians = exact_medians(train)
    imputed = impute(train, medians)
    scales = scale_stats(imputed)
    per_class = class_sizes(train)
    n = sum(per_class.values())
    weight = F.when(F.col(TARGET) == 1, F.lit(n / (2.0 * per_class[1]))).otherwise(F.lit(n / (2.0 * per_class[0])))
    z = standardise(imputed, scales).withColumn("_w", weight).withColumn("_y", F.col(TARGET).cast("double"))
    assembled = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="_features").transform(z)
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_y",
        weightCol="_w",
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    # Each optimiser iteration is one pass over the training rows; partitions of about a
    # million rows keep that pass parallel on large inputs without paying per-task
    # overhead many times over on small ones.
    wanted = max(1, -(-n // ROWS_PER_FIT_PARTITION))
    assembled = assembled.select("_features", "_y", "_w")
    if assembled.rdd.getNumPartitions() > wanted:
        assembled = assembled.coalesce(wanted)
    assembled = assembled.persist()
    try:
        model = lr.fit(assembled)
    finally:
        assembled.unpersist()
    return FittedModels(medians, scales, positive_share(per_class), float(model.intercept), tuple(float(w) for w in model.coefficients))


def _predicted(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", (F.col("probability") >= THRESHOLD).cast(T.IntegerType()))


def score_prior(tagged: DataFrame, prior: float) -> DataFrame:
    """Validation and test rows, all with the training share of positive labels."""
    return _predicted(
        tagged.filter(F.col("split").isin(*EVAL_SPLITS)).select(
            F.lit("dummy_classifier").alias("model"),
            "customer_id",
            "prediction_cutoff_date",
            "split",
            F.lit(float(prior)).alias("probability"),
            TARGET,
        )
    )


def with_probability(rows: DataFrame, fitted: FittedModels) -> DataFrame:
    """Rows with the logistic regression's ``probability`` of the positive label; their features
    are imputed and scaled by training statistics."""
    z = standardise(impute(rows, fitted.medians), fitted.scales)
    margin = reduce(
        lambda a, b: a + b,
        [F.col(c) * F.lit(w) for c, w in zip(FEATURE_COLUMNS, fitted.coefficients)],
        F.lit(fitted.intercept),
    )
    return z.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def score(tagged: DataFrame, fitted: FittedModels) -> DataFrame:
    """Validation and test rows scored by both models: probability and prediction."""
    rows = with_probability(tagged.filter(F.col("split").isin(*EVAL_SPLITS)), fitted)
    logistic = rows.select(
        F.lit("logistic_regression").alias("model"), "customer_id", "prediction_cutoff_date", "split", "probability", TARGET
    )
    return score_prior(tagged, fitted.prior).unionByName(_predicted(logistic))


def _ranked_scores(scored: DataFrame) -> DataFrame:
    """Per model, split and distinct score: positives, negatives and rows at and below it,
    with the partition's totals."""
    ranked = value_ranks(
        scored,
        ["model", "split"],
        "probability",
        {
            "pos": (F.col(TARGET) == 1).cast("long"),
            "neg": (F.col(TARGET) == 0).cast("long"),
            "rows": F.lit(1).cast("long"),
        },
    )
    totals = scored.groupBy("model", "split").agg(
        F.sum((F.col(TARGET) == 1).cast("long")).alias("p"), F.count(F.lit(1)).alias("n")
    )
    return ranked.join(F.broadcast(totals), ["model", "split"], "inner")


def ranking_metrics(scored: DataFrame) -> DataFrame:
    """Exact ROC-AUC and average precision per model and split from one ranking pass.

    ROC-AUC is P(a positive scores above a negative), ties counting one half. Average
    precision sums, over distinct scores in decreasing order, the recall gained at the
    score times the precision of predicting positive for every row scoring at least it.
    Both are null unless the partition holds both labels.
    """
    tp_at_or_above = F.col("p") - F.col("pos_below")
    rows_at_or_above = F.col("n") - F.col("rows_below")
    agg = _ranked_scores(scored).groupBy("model", "split").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"),
        F.sum(F.col("pos") * tp_at_or_above / rows_at_or_above).alias("precision_sum"),
        F.first("p").alias("p"),
        F.first("n").alias("n"),
    )
    both = (F.col("p") > 0) & (F.col("p") < F.col("n"))
    return agg.select(
        "model",
        "split",
        F.when(both, F.col("wins") / (F.col("p") * (F.col("n") - F.col("p")))).cast(T.DoubleType()).alias("roc_auc"),
        F.when(both, F.col("precision_sum") / F.col("p")).cast(T.DoubleType()).alias("average_precision"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC-AUC per model and split (see ``ranking_metrics``)."""
    return ranking_metrics(scored).select("model", "split", "roc_auc")


def average_precision(scored: DataFrame) -> DataFrame:
    """Average precision per model and split (see ``ranking_metrics``)."""
    return ranking_metrics(scored).select("model", "split", "average_precision")


def threshold_metrics(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F1 at the threshold; 0 on a zero denominator."""
    y, p = F.col(TARGET), F.col("prediction")
    agg = scored.groupBy("model", "split").agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    out = agg.select("model", "split", "tn", "fp", "fn", "tp", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def binned_roc_auc(scored: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC-AUC from equal-count score bins: pairs in one bin count one half.

    The error is at most half the share of positive-negative pairs falling into one bin
    with different scores, about 1 / (2 x bins) for spread scores.
    """
    bounds = scored.groupBy("model", "split").agg(
        F.percentile_approx("probability", [i / bins for i in range(1, bins)], 10_000).alias("_bounds")
    )
    binned = scored.join(F.broadcast(bounds), ["model", "split"], "inner").withColumn(
        "bin", bounds_below("_bounds", "probability", bins).cast("double")
    )
    scored_bins = binned.select("model", "split", F.col("bin").alias("probability"), TARGET)
    return roc_auc(scored_bins).withColumnRenamed("roc_auc", "roc_auc_approx")


def partition_summary(tagged: DataFrame) -> DataFrame:
    """Rows, class balance and coverage of the whole dataset and of each partition."""
    everything = tagged.withColumn("partition", F.lit("all"))
    parts = tagged.withColumn("partition", F.col("split"))
    both = everything.unionByName(parts)
    agg = both.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(TARGET).cast("long")).alias("positive_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("prediction_cutoff_date").alias("cutoff_count"),
        F.min("prediction_cutoff_date").alias("first_cutoff"),
        F.max("prediction_cutoff_date").alias("last_cutoff"),
    )
    return agg.select(
        "partition",
        "rows",
        "positive_rows",
        (F.col("rows") - F.col("positive_rows")).alias("negative_rows"),
        F.when(F.col("rows") > 0, F.col("positive_rows") / F.col("rows")).otherwise(0.0).alias("positive_rate"),
        "customers",
        "cutoff_count",
        "first_cutoff",
        "last_cutoff",
    )
