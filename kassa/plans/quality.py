"""Quality report: run every check and grade each subject pass, fail or error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.operators import checks, point_in_time
from kassa.sources import schemas as S

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def declared_subjects() -> dict[str, list[str]]:
    """The declared (table.column) pairs of the five column checks."""
    return {
        "check_unique": [f"{t.staging_name}.{c}" for t in S.LANDED_TABLES for c in checks.unique_columns(t)],
        "check_not_null": [f"{t.name}.{c}" for t in S.LANDED_TABLES for c in t.columns],
        "check_accepted_values": [f"{t.name}.{c}" for t in S.LANDED_TABLES for c in t.domains],
        "check_relationships": [f"{t.name}.{c}" for t in S.LANDED_TABLES for c in t.references],
        "check_non_negative": [f"{t.name}.{c}" for t in S.LANDED_TABLES for c in t.non_negative],
    }


# Model checks and the model each one inspects.
MODEL_CHECK_SUBJECTS = {
    "check_order_line_reconciliation": "fct_orders",
    "check_payment_reconciliation": "fct_orders",
    "check_return_quantity": "stg_order_items",
    "check_feature_rates": "customer_features",
    "check_no_future_events": "customer_features",
    "check_label_windows": "training_dataset",
}


def _column_counts(name: str, result: DataFrame) -> DataFrame:
    return result.groupBy(F.concat_ws(".", "table_name", "column_name").alias("subject")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.lit(name).alias("check_name"), "subject", "n")


def _model_counts(name: str, result: DataFrame) -> DataFrame:
    return result.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("check_name"), F.lit(MODEL_CHECK_SUBJECTS[name]).alias("subject"), "n"
    )


def _collect_counts(parts: list[DataFrame]) -> dict[tuple[str, str], int]:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {(r["check_name"], r["subject"]): int(r["n"]) for r in union.collect()}


def quality_report(spark: SparkSession, column_checks: dict[str, Callable[[], DataFrame]],
                   model_checks: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Grade every subject.

    ``column_checks`` maps the five column-check names to thunks returning their result
    (rows carrying ``table_name`` and ``column_name``); ``model_checks`` maps the model
    check names to thunks. All checks are counted in one Spark job (a union of per-check
    counts) and only the counts reach the driver. When that job fails, each check runs
    alone, and a check that raises marks its subjects 'error'.
    """
    subjects = declared_subjects()
    builders = {name: (lambda n=name: _column_counts(n, column_checks[n]())) for name in subjects}
    builders.update({name: (lambda n=name: _model_counts(n, model_checks[n]())) for name in MODEL_CHECK_SUBJECTS})
    found: dict[tuple[str, str], int] = {}
    failed: set[str] = set()
    try:
        found = _collect_counts([build() for build in builders.values()])
    except Exception:
        for name, build in builders.items():
            try:
                found.update(_collect_counts([build()]))
            except Exception:
                failed.add(name)
    rows: list[tuple] = []
    for name, declared in subjects.items():
        extra = sorted(s for (c, s) in found if c == name and s not in declared)
        for subject in [*declared, *extra]:
            if name in failed:
                rows.append((name, subject, None, "error"))
                continue
            n = found.get((name, subject), 0)
            rows.append((name, subject, n, "pass" if n == 0 else "fail"))
    for name, subject in MODEL_CHECK_SUBJECTS.items():
        if name in failed:
            rows.append((name, subject, None, "error"))
        else:
            n = found.get((name, subject), 0)
            rows.append((name, subject, n, "pass" if n == 0 else "fail"))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


#: The column that identifies a row of each model.
GRAIN = {
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_payments": "payment_id",
    "stg_returns": "return_id",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "returns_by_order_item": "order_item_id",
    "payments_by_order": "order_id",
    "order_item_financials": "order_item_id",
    "orders_enriched": "order_id",
    "fct_order_items": "order_item_id",
    "fct_orders": "order_id",
    "daily_sales": "daily_sales_key",
    "customer_360": "customer_id",
    "prediction_cutoffs": "prediction_cutoff_date",
    "customer_features": "customer_cutoff_key",
    "training_dataset": "customer_cutoff_key",
}
#: Columns that may be empty: a source that does not know the country, an order without payment
#: attempts, a customer without orders, and what a cutoff has no events for. All others are filled.
OPTIONAL = frozenset(
    {"country_code", "latest_payment_status", "first_order_date", "latest_order_date", "recency_days", *point_in_time.FEATURE_COLUMNS, *point_in_time.AUDIT_COLUMNS}
)
#: What the source declares unique stays so in the dimensions.
UNIQUE = {t.staging_name.replace("stg_", "dim_"): t.unique for t in S.LANDED_TABLES if t.unique}
#: The values of columns that the models add to the landed ones.
DOMAINS = {"repeat_purchase_30d": (0, 1)}
#: The model in which each foreign key must be found.
PARENTS = {"customer_id": "dim_customers", "product_id": "dim_products", "order_id": "stg_orders", "order_item_id": "stg_order_items"}
#: Money that may be negative: a loss, or more refunded than paid.
SIGNED = ("margin", "post_refund_revenue", "average_order_value")

MODEL_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _row_checks(df: DataFrame, model: str) -> dict[tuple[str, str], Column]:
    """What every row of a model must keep, by (column, check), with the failures' count: the
    columns that are not ``OPTIONAL`` are filled, domains hold, and quantities and amounts are not
    negative."""
    domains = {c: values for t in S.LANDED_TABLES for c, values in t.domains.items()} | DOMAINS
    found = {}
    for field in df.schema:
        name, column = field.name, F.col(field.name)
        if name == GRAIN[model] or name not in OPTIONAL:
            found[name, "not_null"] = F.count_if(column.isNull())
        if name in domains:
            found[name, "accepted_values"] = F.count_if(~column.isin(*domains[name]))
        elif isinstance(field.dataType, T.NumericType) and not name.endswith("_id") and name not in SIGNED:
            found[name, "non_negative"] = F.count_if(column < 0)
    return found


def model_column_checks(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Check every derived model: unique grain and codes, known parents, and the rules of ``_row_checks``.

    One aggregate a model covers all its row-level rules. A model that is missing reports
    'error' for its grain, and a foreign key whose parent model is missing does so too.
    """
    rows: list[tuple] = []
    for model, grain in GRAIN.items():
        if model not in models:
            rows.append((model, grain, "unique", None, "error"))
            continue
        df = models[model]
        checks_here = _row_checks(df, model)
        counts = df.agg(*[c.alias(str(k)) for k, c in enumerate(checks_here.values())]).first()
        failures = dict(zip(checks_here, counts, strict=True))
        for column in (grain, *UNIQUE.get(model, ())):
            repeated = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
            failures[column, "unique"] = repeated.count()
        for key in PARENTS.keys() & set(df.columns) - {grain}:
            parent = models.get(PARENTS[key])
            known = df.filter(F.col(key).isNotNull())
            failures[key, "relationships"] = None if parent is None else known.join(parent, key, "left_anti").count()
        rows += [(model, c, check, n, "error" if n is None else "fail" if n else "pass") for (c, check), n in sorted(failures.items())]
    return spark.createDataFrame(rows, MODEL_CHECK_SCHEMA)
