"""What the landed tables said at any earlier time.

Every version of a record holds from the load that brought it until the load of the next
version. With these periods a question about all earlier states is answered by one pass over the
versions, not by a rebuild for each point in time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.columns import as_int, money, normalised, utc_date
from kassa.operators.constraints import as_loaded, row_checks
from kassa.operators.staging import staged
from kassa.sources import schemas as S
from kassa.sources.landed import Landed, deleted_keys

CLOSE_DAYS = 3


def versions(rows: DataFrame, key: str) -> DataFrame:
    """Every version of every key with ``valid_from``, its load, and ``valid_to``, the load of the
    next version (null for the current one). Of copies one stays."""
    by_load = Window.partitionBy(key).orderBy("_loaded_at")
    dated = rows.withColumns({"valid_from": F.col("_loaded_at"), "valid_to": F.lead("_loaded_at").over(by_load)})
    return dated.filter("valid_to IS NULL OR valid_to > valid_from")


def held_before(instant: Column) -> Column:
    """Whether a version was the latest of those loaded before an instant."""
    return (F.col("valid_from") < instant) & (F.col("valid_to").isNull() | (F.col("valid_to") >= instant))


def unbroken(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods (``valid_from``, ``valid_to``) of the same ``keys`` that do not overlap, joined where
    one begins when the one before ends."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    begins = F.coalesce(F.lag("valid_to").over(in_order) < F.col("valid_from"), F.lit(True))
    numbered = periods.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
    joined = numbered.groupBy(*keys, "period").agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"))
    return joined.drop("period")


def _shared_values(dated: DataFrame, key: str, column: str) -> DataFrame:
    """When each version's value of ``column`` was also held by another key.

    Holders are counted per value and load, so a value that many keys hold costs one row for
    each load that changes its number of holders."""
    held = dated.filter(F.col(column).isNotNull()).select(F.col(key).alias("key_value"), F.col(column).alias("value"), "valid_from", "valid_to")
    changes = held.select("value", F.explode(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("n")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("n")))).alias("c"))
    changes = changes.select("value", "c.*").filter("at IS NOT NULL").groupBy("value", "at").agg(F.sum("n").alias("n"))
    by_time = Window.partitionBy("value").orderBy("at")
    counted = changes.select("value", "at", (F.sum("n").over(by_time) > 1).alias("shared"))
    turns = counted.withColumn("before", F.lag("shared", 1, False).over(by_time)).filter("shared <> before")
    shared = turns.select("value", "shared", F.col("at").alias("since"), F.lead("at").over(by_time).alias("until")).filter("shared")
    overlap = (F.col("since") < F.coalesce("valid_to", F.lit("9999-12-31").cast("timestamp"))) & (F.col("until").isNull() | (F.col("until") > F.col("valid_from")))
    return held.join(shared, "value").filter(overlap).select(
        "key_value", F.greatest("valid_from", "since").alias("valid_from"), F.least("valid_to", "until").alias("valid_to")
    )


def _missing_parents(dated: DataFrame, key: str, column: str, first_loads: DataFrame) -> DataFrame:
    """When each version named a parent that had not landed yet. ``first_loads`` has each parent's
    key (``parent``) and first load (``landed``); a parent that landed once never goes."""
    children = dated.filter(F.col(column).isNotNull()).select(F.col(key).alias("key_value"), F.col(column).alias("parent"), "valid_from", "valid_to")
    orphaned = children.join(first_loads, "parent", "left").filter("landed IS NULL OR landed > valid_from")
    return orphaned.select("key_value", "valid_from", F.least("valid_to", "landed").alias("valid_to"))


def loaded_versions(landed: Landed) -> dict[str, DataFrame]:
    """The versions of every landed table in their loaded form."""
    frames = landed.by_name()
    return {t.name: versions(as_loaded(frames[t.name], t), t.key) for t in S.LANDED_TABLES}


def violation_history(dated: dict[str, DataFrame]) -> DataFrame:
    """One row per unbroken period in which a record broke a rule of the loader's validation:
    table_name, key_value, rule, ``opened_at`` and ``closed_at`` (null if still open).

    ``dated`` has the versions of every landed table (``loaded_versions``). A newer version that
    breaks the rule again continues the period. Loads of other records open and close periods too:
    a line that lands before its order breaks 'references.order_id' until the order lands.
    """
    parts = []

    def add(table: S.LandedTable, rule: Column, periods: DataFrame) -> None:
        parts.append(periods.select(F.lit(table.name).alias("table_name"), "key_value", rule.alias("rule"), "valid_from", "valid_to"))

    for t in S.LANDED_TABLES:
        rows = dated[t.name]
        broken = F.filter(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in row_checks(t)]), lambda r: r.isNotNull())
        add(t, F.col("rule"), rows.select(F.col(t.key).alias("key_value"), F.explode(broken).alias("rule"), "valid_from", "valid_to"))
        for column in t.unique:
            add(t, F.lit(f"unique.{column}"), _shared_values(rows, t.key, column))
        for column, name in t.references.items():
            first = dated[name].groupBy(F.col(S.BY_NAME[name].key).alias("parent")).agg(F.min("valid_from").alias("landed"))
            add(t, F.lit(f"references.{column}"), _missing_parents(rows, t.key, column, first))
    keys = ["table_name", "key_value", "rule"]
    return unbroken(reduce(DataFrame.unionByName, parts), keys).select(
        *keys, F.col("valid_from").alias("opened_at"), F.col("valid_to").alias("closed_at")
    )


def month_close_restatement(landed: Landed, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Each month's sales per channel as known when the month was closed, ``close_days`` days after
    its end, and as known now.

    The month of an order's own date decides at which closing time its versions are looked at,
    so each version is placed at most twice (at the close and today) and all months are read in
    one pass. Lines and returns are taken as they were loaded before that same time. Only the
    catalogue is today's on both sides.
    """
    today = F.lit("9999-12-31").cast("timestamp")
    month = F.trunc(utc_date("ordered_at"), "month")
    close = F.date_add(F.add_months(month, 1), close_days).cast("timestamp")
    orders = versions(landed.orders, "order_id").select(
        "order_id",
        month.alias("sales_month"),
        normalised("sales_channel", "lower").alias("sales_channel"),
        F.explode(F.filter(F.array(F.when(held_before(close), close), F.when(F.col("valid_to").isNull(), today)), lambda at: at.isNotNull())).alias("at"),
        normalised("order_status", "lower").alias("order_status"),
    )
    orders = orders.filter(F.col("order_status").isin(*S.SOLD_STATUSES)).drop("order_status")
    value = F.col("quantity") * F.col("unit_price") - F.coalesce("discount_amount", F.lit(0))
    lines = versions(landed.lines, "order_item_id").select("order_item_id", "order_id", "product_id", value.alias("net"), "valid_from", "valid_to")
    lines = lines.join(landed.products.select("product_id").distinct(), "product_id", "left_semi")
    sold = orders.join(lines, "order_id").filter(held_before(F.col("at"))).drop("valid_from", "valid_to", "product_id")
    returns = versions(landed.returns, "return_id").select("order_item_id", "refund_amount", "valid_from", "valid_to")
    refunds = returns.join(sold.select("order_item_id", "at").distinct(), "order_item_id").filter(held_before(F.col("at")))
    refunds = refunds.groupBy("order_item_id", "at").agg(F.sum("refund_amount").alias("refund"))
    by_order = sold.join(refunds, ["order_item_id", "at"], "left").groupBy("sales_month", "sales_channel", "at", "order_id")
    by_order = by_order.agg(F.sum("net").alias("net"), F.coalesce(F.sum("refund"), F.lit(0)).alias("refund"))

    def on(now: bool, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("at") == today) == now, amount)), F.lit(0))

    revenue = F.col("net") - F.col("refund")
    totals = by_order.groupBy("sales_month", "sales_channel").agg(
        as_int(on(False, F.lit(1))).alias("reported_order_count"),
        as_int(on(True, F.lit(1))).alias("current_order_count"),
        money(on(False, F.col("refund")), 16).alias("reported_refunds"),
        money(on(True, F.col("refund")), 16).alias("current_refunds"),
        money(on(False, revenue), 16).alias("reported_revenue"),
        money(on(True, revenue), 16).alias("current_revenue"),
    )
    return totals.withColumn("revenue_change", money(F.col("current_revenue") - F.col("reported_revenue"), 16))


def _record_periods(events: DataFrame, table: S.LandedTable) -> DataFrame:
    """Periods of equal values from the rows and deletions (``deleted``) of each key, dated by ``at``."""
    by_time = Window.partitionBy(table.key).orderBy("at", "deleted")
    held = events.withColumns({"valid_from": F.col("at"), "valid_to": F.lead("at").over(by_time)})
    held = held.filter("NOT deleted AND (valid_to IS NULL OR valid_to > valid_from)").drop("at", "deleted")
    values = sorted(set(table.columns) - {table.key, "updated_at", "_loaded_at"})
    in_order = Window.partitionBy(table.key).orderBy("valid_from")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = held.withColumns({"before": F.lag(F.struct("valid_to", *values)).over(in_order), "end": F.last("valid_to").over(whole)})
    differs = [F.when(F.col("before").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values]
    held = held.withColumn("changed_columns", F.filter(F.array(*differs), lambda c: c.isNotNull()))
    continues = F.col("before.valid_to").eqNullSafe(F.col("valid_from")) & (F.size("changed_columns") == 0)
    begun = held.filter(~continues)
    return begun.withColumn("valid_to", F.coalesce(F.lead("before.valid_to").over(in_order), "end")).drop("before", "end")


def _record_events(rows: DataFrame, deletions: DataFrame, table: S.LandedTable) -> DataFrame:
    landed = staged(rows, table).withColumns({"at": F.col("source_loaded_at"), "deleted": F.lit(False)})
    gone = deleted_keys(deletions, table).select(table.key, F.col("_loaded_at").alias("at"), F.lit(True).alias("deleted"))
    return landed.unionByName(gone, allowMissingColumns=True)


def record_history(rows: DataFrame, deletions: DataFrame, table: S.LandedTable) -> DataFrame:
    """The normalised values of every record with the time for which they held (``valid_from``,
    ``valid_to``, null if they still do) and the ``changed_columns`` since its period before.

    A row that only renews ``updated_at`` or the load time continues a period, which keeps those of
    its first row. A deletion ends the record, also one loaded together with its latest row, until a
    later row brings it back.
    """
    return _record_periods(_record_events(rows, deletions, table), table)


def extend_record_history(stored: DataFrame, rows: DataFrame, deletions: DataFrame, table: S.LandedTable) -> DataFrame:
    """A stored ``record_history`` with later batches added. Only the records that these touch are
    worked out again, from their stored periods."""
    arrived = _record_events(rows, deletions, table)
    touched = arrived.select(table.key).distinct()
    known = stored.join(touched, table.key, "left_semi").withColumn("next", F.lead("valid_from").over(Window.partitionBy(table.key).orderBy("valid_from")))
    begun = known.withColumns({"at": F.col("valid_from"), "deleted": F.lit(False)}).select(*arrived.columns)
    ended = known.filter("valid_to IS NOT NULL AND (next IS NULL OR next > valid_to)")
    ended = ended.select(table.key, F.col("valid_to").alias("at"), F.lit(True).alias("deleted"))
    events = arrived.unionByName(begun).unionByName(ended, allowMissingColumns=True)
    return stored.join(touched, table.key, "left_anti").unionByName(_record_periods(events, table))
