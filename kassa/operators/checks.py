"""Data-quality checks. Each returns the violating rows, so an empty result passes.

Source checks run over the current landed rows (latest load per key) with values as
landed; model checks run over the derived models. A table's column checks share one
scan: the columns are unpivoted with ``stack``-like arrays and counted in one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.operators.facts import MONEY_COLUMNS
from kassa.operators.point_in_time import AUDIT_COLUMNS
from kassa.sources import schemas as S
from kassa.sources.landed import Landed, current_rows


def current_landed(landed: Landed) -> dict[str, DataFrame]:
    """The current row of every key of each landed table, values as landed.

    The source checks take this mapping so that one current-row shuffle per table
    serves all of them; a build writes it once and passes the written tables.
    """
    frames = landed.by_name()
    return {t.name: current_rows(frames[t.name], t) for t in S.LANDED_TABLES}


FEATURE_RATES = (
    "discount_usage_rate_90d",
    "lifetime_discount_usage_rate",
    "return_rate_90d",
    "successful_payment_rate_90d",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_columns(table: S.LandedTable) -> tuple[str, ...]:
    """Columns declared unique on the staging model: the key and the table's own."""
    return (table.key, *table.unique)


def check_unique(staged: dict[str, DataFrame]) -> DataFrame:
    """Values of declared unique columns held by more than one staging row.

    ``staged`` maps staging model names to their DataFrames.
    """
    parts = []
    for table in S.LANDED_TABLES:
        df = staged[table.staging_name]
        for column in unique_columns(table):
            parts.append(
                df.filter(F.col(column).isNotNull())
                .groupBy(F.col(column).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .filter(F.col("occurrences") > 1)
                .select(
                    F.lit(table.staging_name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    "value",
                    "occurrences",
                )
            )
    return _union(parts)


def check_not_null(current_tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table and column, the number of current rows holding a null."""
    parts = []
    for table in S.LANDED_TABLES:
        current = current_tables[table.name]
        counts = current.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in table.columns])
        )
        parts.append(
            counts.select(pairs.alias("p"))
            .select(F.lit(table.name).alias("table_name"), "p.column_name", "p.null_rows")
            .filter(F.col("null_rows") > 0)
        )
    return _union(parts)


def check_accepted_values(current_tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null values outside their declared domain, compared exactly as landed."""
    parts = []
    for table in S.LANDED_TABLES:
        if not table.domains:
            continue
        current = current_tables[table.name]
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        F.col(c).isin(*values).alias("accepted"),
                    )
                    for c, values in table.domains.items()
                ]
            )
        )
        parts.append(
            current.select(cells.alias("cell"))
            .filter(F.col("cell.value").isNotNull() & ~F.col("cell.accepted"))
            .groupBy(F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table.name).alias("table_name"), "column_name", "value", "rows")
        )
    return _union(parts)


def check_relationships(current_tables: dict[str, DataFrame]) -> DataFrame:
    """Current child rows whose non-null foreign key is not a current parent key."""
    parts = []
    for table in S.LANDED_TABLES:
        if not table.references:
            continue
        current = current_tables[table.name]
        for column, parent_name in table.references.items():
            parent = S.BY_NAME[parent_name]
            parent_keys = current_tables[parent_name].select(F.col(parent.key).alias(column))
            parts.append(
                current.filter(F.col(column).isNotNull())
                .join(parent_keys, column, "left_anti")
                .select(
                    F.lit(table.name).alias("table_name"),
                    F.col(table.key).alias("row_key"),
                    F.lit(column).alias("column_name"),
                    F.col(column).alias("missing_value"),
                )
            )
    return _union(parts)


def check_non_negative(current_tables: dict[str, DataFrame]) -> DataFrame:
    """Current rows with a negative quantity, price or amount, one row per row and column."""
    parts = []
    for table in S.LANDED_TABLES:
        if not table.non_negative:
            continue
        current = current_tables[table.name]
        cells = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast(T.DecimalType(14, 2)).alias("value"))
                    for c in table.non_negative
                ]
            )
        )
        parts.append(
            current.select(F.col(table.key).alias("row_key"), cells.alias("cell"))
            .filter(F.col("cell.value") < 0)
            .select(F.lit(table.name).alias("table_name"), "row_key", "cell.column_name", "cell.value")
        )
    return _union(parts)


def check_order_line_reconciliation(order_fact: DataFrame, line_financials: DataFrame) -> DataFrame:
    """Orders whose money totals differ from the sum of their lines by more than a cent."""
    sums = line_financials.groupBy("order_id").agg(*[F.sum(c).alias(f"line_{c}") for c in MONEY_COLUMNS])
    joined = order_fact.select("order_id", *MONEY_COLUMNS).join(sums, "order_id", "inner")
    off = reduce(lambda a, b: a | b, [F.abs(F.col(c) - F.col(f"line_{c}")) > 0.01 for c in MONEY_COLUMNS])
    return joined.filter(off).select("order_id")


def check_payment_reconciliation(order_fact: DataFrame) -> DataFrame:
    """Paid or completed orders whose successfully paid amount is off net sales by over a cent."""
    return order_fact.filter(
        F.col("order_status").isin(*S.SOLD_STATUSES)
        & (F.abs(F.col("successful_paid_amount") - F.col("net_sales")) > 0.01)
    ).select("order_id", "order_status", "net_sales", "successful_paid_amount")


def check_return_quantity(stg_order_items: DataFrame, returns_by_item: DataFrame) -> DataFrame:
    """Current lines with more units returned than bought."""
    return (
        stg_order_items.select("order_item_id", "quantity")
        .join(returns_by_item.select("order_item_id", "returned_quantity"), "order_item_id", "inner")
        .filter(F.col("returned_quantity") > F.col("quantity"))
    )


def check_feature_rates(features: DataFrame) -> DataFrame:
    """Feature rows with a rate below 0 or above 1; nulls pass."""
    bad = reduce(lambda a, b: a | b, [(F.col(c) < 0) | (F.col(c) > 1) for c in FEATURE_RATES])
    return features.filter(bad).select("customer_cutoff_key", *FEATURE_RATES)


def check_no_future_events(features: DataFrame) -> DataFrame:
    """Feature rows with an audit date after their cutoff."""
    late = reduce(lambda a, b: a | b, [F.col(c) > F.col("prediction_cutoff_date") for c in AUDIT_COLUMNS])
    return features.filter(late).select("customer_cutoff_key", "prediction_cutoff_date")


def check_label_windows(training: DataFrame) -> DataFrame:
    """Training rows whose label window ends after the last observed order date."""
    return training.filter(F.col("observation_end_date") > F.col("dataset_observation_end_date")).select(
        "customer_cutoff_key", "observation_end_date", "dataset_observation_end_date"
    )


# Freshness limits in seconds: (warn after, error after).
FRESHNESS_LIMITS = {
    "shop_customers": (7 * 86400, 14 * 86400),
    "catalog_products": (7 * 86400, 14 * 86400),
    "shop_orders": (12 * 3600, 24 * 3600),
    "order_lines": (12 * 3600, 24 * 3600),
    "payment_attempts": (12 * 3600, 24 * 3600),
    "item_returns": (12 * 3600, 24 * 3600),
}


def source_freshness(landed: Landed, now: str | None = None) -> DataFrame:
    """Age of each landed table's latest load against its warn and error limits.

    ``now`` defaults to the latest load over all six tables plus one hour.
    """
    latest = _union(
        [
            df.agg(F.max("_loaded_at").alias("max_loaded_at")).select(F.lit(name).alias("table_name"), "max_loaded_at")
            for name, df in landed.by_name().items()
        ]
    )
    if now is None:
        reference = F.max("max_loaded_at").over(_whole()) + F.expr("interval 1 hour")
    else:
        reference = F.lit(now).cast(T.TimestampType())
    micros = F.unix_micros(reference) - F.unix_micros("max_loaded_at")
    age = F.floor(micros / F.lit(1_000_000))
    with_age = latest.select("table_name", "max_loaded_at", age.cast(T.LongType()).alias("age_seconds"))
    status = F.lit("pass")
    for name, (warn, error) in FRESHNESS_LIMITS.items():
        status = F.when(
            F.col("table_name") == name,
            F.when(F.col("age_seconds") > error, "error").when(F.col("age_seconds") > warn, "warn").otherwise("pass"),
        ).otherwise(status)
    return with_age.select("table_name", "max_loaded_at", "age_seconds", status.alias("status"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))
