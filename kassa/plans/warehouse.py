"""The whole warehouse build: every model written as a table, then the quality report.

Models are built in dependency order. Each model is written in full and read back
before its dependants use it, which cuts the lineage (a lost executor recomputes from
the last written table, not from the landed files) and gives later joins exact table
sizes. A model whose input failed is skipped, as are its dependants.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kassa.operators import checks, facts, marts, point_in_time, staging
from kassa.plans.quality import quality_report
from kassa.sources import schemas as S
from kassa.sources.landed import Landed
from kassa.sources.tables import write_table

log = logging.getLogger(__name__)

MODEL_ORDER = (
    "stg_customers",
    "stg_products",
    "stg_orders",
    "stg_order_items",
    "stg_payments",
    "stg_returns",
    "dim_customers",
    "dim_products",
    "returns_by_order_item",
    "payments_by_order",
    "order_item_financials",
    "orders_enriched",
    "fct_order_items",
    "fct_orders",
    "daily_sales",
    "customer_360",
    "prediction_cutoffs",
    "customer_features",
    "training_dataset",
)

#: Tables that a build keeps beside its models.
REPORT, FAILURES = "_quality_report", "_failures"
FAILURE_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("cause", T.StringType())])
BUILD_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("row_count", T.LongType())])


def builders(current: dict[str, DataFrame], m: dict[str, DataFrame], as_of: str) -> dict[str, Callable[[], DataFrame]]:
    """How each model is built from the current landed rows and the models built before it, ``m``."""

    def calendar():
        return point_in_time.CutoffCalendar.of(m["prediction_cutoffs"])

    def panel(with_label: bool) -> DataFrame:
        return point_in_time.feature_panel(
            calendar(),
            m["orders_enriched"],
            m["stg_orders"],
            m["stg_payments"],
            m["stg_returns"],
            m["order_item_financials"],
            m["dim_customers"],
            with_label=with_label,
        )

    return {
        "stg_customers": lambda: staging.staged(current[S.CUSTOMERS.name], S.CUSTOMERS),
        "stg_products": lambda: staging.staged(current[S.PRODUCTS.name], S.PRODUCTS),
        "stg_orders": lambda: staging.staged(current[S.ORDERS.name], S.ORDERS),
        "stg_order_items": lambda: staging.staged(current[S.ORDER_LINES.name], S.ORDER_LINES),
        "stg_payments": lambda: staging.staged(current[S.PAYMENTS.name], S.PAYMENTS),
        "stg_returns": lambda: staging.staged(current[S.RETURNS.name], S.RETURNS),
        "dim_customers": lambda: m["stg_customers"].drop("source_loaded_at"),
        "dim_products": lambda: m["stg_products"].drop("source_loaded_at"),
        "returns_by_order_item": lambda: facts.returns_by_order_item(m["stg_returns"]),
        "payments_by_order": lambda: facts.payments_by_order(m["stg_payments"]),
        "order_item_financials": lambda: facts.order_item_financials(
            m["stg_order_items"], m["stg_products"], m["returns_by_order_item"]
        ),
        "orders_enriched": lambda: facts.orders_enriched(
            m["stg_orders"], m["order_item_financials"], m["payments_by_order"]
        ),
        "fct_order_items": lambda: m["order_item_financials"],
        "fct_orders": lambda: facts.order_fact(m["orders_enriched"]),
        "daily_sales": lambda: marts.daily_sales(m["fct_orders"]),
        "customer_360": lambda: marts.customer_360(
            m["dim_customers"], m["fct_orders"], m["fct_order_items"], as_of
        ),
        "prediction_cutoffs": lambda: point_in_time.prediction_cutoffs(m["stg_orders"]),
        "customer_features": lambda: panel(False),
        "training_dataset": lambda: point_in_time.with_labels(
            calendar(), m["customer_features"], m["stg_orders"], m["stg_payments"]
        ),
    }


def write_models(
    spark: SparkSession, current: dict[str, DataFrame], models: dict[str, DataFrame], build: dict[str, Callable[[], DataFrame]], root: str
) -> tuple[dict[str, int], DataFrame]:
    """Write every model under ``root`` and then the quality report and the failures beside them.

    ``models`` is filled with the written tables. A model that fails is left out with all that need
    it; ``_failures`` names each with its cause. Returns (row counts, quality report).
    """
    counts: dict[str, int] = {}
    failures: list[tuple[str, str]] = []
    for name in MODEL_ORDER:
        try:
            table = write_table(build[name](), os.path.join(root, name))
            counts[name] = table.count()
        except Exception as error:
            absent = isinstance(error, KeyError) and error.args[0] in MODEL_ORDER
            cause = f"its input {error.args[0]} was not built" if absent else str(error)
            log.error("model %s was not built: %s", name, cause)
            failures.append((name, cause))
            continue
        models[name] = table
    write_table(spark.createDataFrame(failures, FAILURE_SCHEMA).coalesce(1), os.path.join(root, FAILURES))
    report = run_quality_report(spark, current, models)
    return counts, write_table(report.coalesce(1), os.path.join(root, REPORT))


def current_path(table: str) -> str:
    """Where a build keeps the current rows of a landed table, within its folder."""
    return f"_current/{table}"


def build_warehouse(
    spark: SparkSession, landed: Landed, root: str, as_of: str = marts.DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Write every model under ``root``, with the quality report over them and what failed.

    The current rows of each landed table are ranked and written once, for the models and for the
    checks. Returns (model row counts, quality report).
    """
    current = {name: write_table(df, os.path.join(root, current_path(name))) for name, df in checks.current_landed(landed).items()}
    models: dict[str, DataFrame] = {}
    counts, report = write_models(spark, current, models, builders(current, models, as_of), root)
    return spark.createDataFrame(list(counts.items()), BUILD_SCHEMA), report


def run_quality_report(spark: SparkSession, current: dict[str, DataFrame], models: dict[str, DataFrame]) -> DataFrame:
    """Every check over the current landed rows and the built ``models``.

    ``current`` maps landed table names to their current rows (``checks.current_landed``);
    a missing model gives 'error' for the checks that need it.
    """
    staged_names = [t for t in MODEL_ORDER if t.startswith("stg_")]
    column_checks = {
        "check_unique": lambda: checks.check_unique({n: models[n] for n in staged_names}),
        "check_not_null": lambda: checks.check_not_null(current),
        "check_accepted_values": lambda: checks.check_accepted_values(current),
        "check_relationships": lambda: checks.check_relationships(current),
        "check_non_negative": lambda: checks.check_non_negative(current),
    }
    model_checks = {
        "check_order_line_reconciliation": lambda: checks.check_order_line_reconciliation(
            models["fct_orders"], models["fct_order_items"]
        ),
        "check_payment_reconciliation": lambda: checks.check_payment_reconciliation(models["fct_orders"]),
        "check_return_quantity": lambda: checks.check_return_quantity(
            models["stg_order_items"], models["returns_by_order_item"]
        ),
        "check_feature_rates": lambda: checks.check_feature_rates(models["customer_features"]),
        "check_no_future_events": lambda: checks.check_no_future_events(models["customer_features"]),
        "check_label_windows": lambda: checks.check_label_windows(models["training_dataset"]),
    }
    return quality_report(spark, column_checks, model_checks)
