"""Point-in-time features and labels at monthly prediction cutoffs.

A cutoff c is a month start; every comparison is on UTC dates and the whole cutoff day
counts as the past. An n-day window holds dates in (c - n, c].

Sources keep only current rows, so whether a record is known at c is decided by its
current row alone, and it is monotone in c: once an order is admitted it stays
admitted at every later cutoff. Each record therefore gets one *visibility date*:

- an order: the latest of its order date, its update date and the date its first
  successful attempt became visible (the earlier-visible of attempt and update date);
- a return: the later of its return date and update date;
- a payment attempt: the later of its attempt date and update date.

Kept cutoffs form a contiguous run of month starts, so "every cutoff on or after a
date" is a ``sequence`` between two month starts, with no join to a calendar.

The feature panel never expands cutoffs x orders. Lifetime measures are running sums
(and running maxima) over each customer's cutoffs of events placed at the first cutoff
where an order or return becomes visible; 30- and 90-day measures expand each order and
return over the at most four cutoffs whose window contains its order date. Tasks of a
bounded number of records reduce them to one row per customer and cutoff before they are
shuffled by customer, so a customer holding a large share of orders costs no more than the
number of cutoffs per task. Cutoffs at which nothing happened are filled in last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.columns import as_int, date_key, later_of, mean_money, money, rate, utc_date
from kassa.sources.schemas import SOLD_STATUSES

HISTORY_DAYS = 90
RECENT_DAYS = 30
HORIZON_DAYS = 30
FIRST_CUTOFF_MONTHS = 3

FEATURE_COLUMNS = (
    "customer_tenure_days",
    "days_since_last_order",
    "orders_last_30d",
    "orders_last_90d",
    "orders_lifetime_before_cutoff",
    "units_last_30d",
    "units_last_90d",
    "revenue_last_30d",
    "revenue_last_90d",
    "lifetime_revenue_before_cutoff",
    "avg_order_value_90d",
    "avg_order_value_lifetime",
    "discount_usage_rate_90d",
    "lifetime_discount_usage_rate",
    "returned_quantity_90d",
    "return_rate_90d",
    "successful_payment_rate_90d",
)

AUDIT_COLUMNS = (
    "latest_feature_order_date",
    "latest_feature_order_updated_date",
    "latest_feature_return_date",
    "latest_feature_return_updated_date",
    "latest_feature_payment_attempt_date",
    "latest_feature_payment_updated_date",
)

FEATURE_TABLE_COLUMNS = (
    "customer_cutoff_key",
    "customer_id",
    "prediction_cutoff_date",
    "dataset_observation_end_date",
    *FEATURE_COLUMNS,
    *AUDIT_COLUMNS,
)


def observed_dates(stg_orders: DataFrame) -> DataFrame:
    """One row: the first and the last UTC date of any current order."""
    return stg_orders.agg(
        F.min(utc_date("ordered_at")).alias("first_order_date"),
        F.max(utc_date("ordered_at")).alias("dataset_observation_end_date"),
    )


def prediction_cutoffs(stg_orders: DataFrame) -> DataFrame:
    """Month starts with 90 days of history before and a complete 30-day window after.

    Bounds are the first and last UTC order dates of current orders of any status.
    """
    bounds = observed_dates(stg_orders)
    start = F.add_months(F.trunc("first_order_date", "month"), FIRST_CUTOFF_MONTHS)
    stop = F.trunc("dataset_observation_end_date", "month")
    months = F.when(start <= stop, F.sequence(start, stop, F.expr("interval 1 month"))).otherwise(
        F.array().cast(T.ArrayType(T.DateType()))
    )
    cutoffs = bounds.select(
        F.explode(months).alias("prediction_cutoff_date"), "first_order_date", "dataset_observation_end_date"
    )
    return cutoffs.filter(
        (F.col("prediction_cutoff_date") >= F.date_add("first_order_date", HISTORY_DAYS))
        & (F.date_add("prediction_cutoff_date", HORIZON_DAYS) <= F.col("dataset_observation_end_date"))
    ).select(
        "prediction_cutoff_date",
        "first_order_date",
        "dataset_observation_end_date",
        F.date_add("prediction_cutoff_date", HORIZON_DAYS).alias("observation_end_date"),
    )


@dataclass(frozen=True)
class CutoffCalendar:
    """The kept cutoffs as a run of month starts, plus the dataset's last order date."""

    first_cutoff: dt.date | None
    last_cutoff: dt.date | None
    observation_end: dt.date | None

    @property
    def empty(self) -> bool:
        return self.first_cutoff is None

    @staticmethod
    def of(cutoffs: DataFrame) -> "CutoffCalendar":
        """Read the calendar's bounds: one small global aggregate reaches the driver."""
        row = cutoffs.agg(
            F.min("prediction_cutoff_date").alias("lo"),
            F.max("prediction_cutoff_date").alias("hi"),
            F.max("dataset_observation_end_date").alias("end"),
        ).first()
        return CutoffCalendar(row["lo"], row["hi"], row["end"])

    def lit_first(self) -> Column:
        return F.lit(self.first_cutoff).cast(T.DateType())

    def lit_last(self) -> Column:
        return F.lit(self.last_cutoff).cast(T.DateType())

    def lit_end(self) -> Column:
        return F.lit(self.observation_end).cast(T.DateType())

    def next_cutoff(self, day: Column) -> Column:
        """The first possible cutoff on or after ``day``."""
        return month_ceiling(day)

    def cutoffs_between(self, lo: Column, hi: Column | None = None) -> Column:
        """Array of the kept cutoffs c with lo <= c <= hi (hi defaults to the last cutoff)."""
        start = F.greatest(self.lit_first(), self.next_cutoff(lo))
        stop = self.lit_last() if hi is None else F.least(self.lit_last(), hi)
        return F.when(
            start <= stop, F.sequence(start, stop, F.expr("interval 1 month"))
        ).otherwise(F.array().cast(T.ArrayType(T.DateType())))


class LiveCutoff(CutoffCalendar):
    """The last observed order date as the only cutoff, whatever day of the month it is. What
    follows it is not known yet, so it serves for forecasts, not for training."""

    @staticmethod
    def of(stg_orders: DataFrame) -> "LiveCutoff":
        end = observed_dates(stg_orders).first()["dataset_observation_end_date"]
        return LiveCutoff(end, end, end)

    def next_cutoff(self, day: Column) -> Column:
        return day


def month_ceiling(day: Column) -> Column:
    """The first month start on or after ``day``."""
    return F.when(F.dayofmonth(day) == 1, day).otherwise(F.add_months(F.trunc(day, "month"), 1))


def _empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)


def first_paid_dates(stg_payments: DataFrame) -> DataFrame:
    """Per order, the first date at which a successful attempt is visible.

    An attempt is visible on the later of its attempt and update dates; an order with no
    current successful attempt has no row.
    """
    return (
        stg_payments.filter(F.col("payment_status") == "succeeded")
        .groupBy("order_id")
        .agg(F.min(later_of(utc_date("attempted_at"), utc_date("updated_at"))).alias("paid_visible_date"))
    )


def admitted_orders(orders_enriched: DataFrame, stg_payments: DataFrame, *more: str) -> DataFrame:
    """Sold orders with lines and a successful attempt, with the date they become known.
    ``more`` names further columns to keep."""
    base = orders_enriched.filter(F.col("order_status").isin(*SOLD_STATUSES)).select(
        "order_id",
        "customer_id",
        utc_date("ordered_at").alias("order_date"),
        utc_date("order_updated_at").alias("order_updated_date"),
        "units",
        "net_sales",
        "discount_amount",
        *more,
    )
    return base.join(first_paid_dates(stg_payments), "order_id", "inner").withColumn(
        "visible_date", later_of("order_date", "order_updated_date", "paid_visible_date")
    )


def qualifying_orders_as_of(
    calendar: CutoffCalendar, orders_enriched: DataFrame, stg_payments: DataFrame
) -> DataFrame:
    """One row per cutoff and order admitted at it."""
    admitted = admitted_orders(orders_enriched, stg_payments)
    if calendar.empty:
        admitted = _empty_like(admitted)
    out = admitted.select(
        F.explode(calendar.cutoffs_between(F.col("visible_date"))).alias("prediction_cutoff_date"),
        "order_id",
        "customer_id",
        "order_date",
        "order_updated_date",
    )
    return out.select(
        "prediction_cutoff_date",
        calendar.lit_end().alias("dataset_observation_end_date"),
        "order_id",
        "customer_id",
        "order_date",
        "order_updated_date",
    )


def _returns_visible(stg_returns: DataFrame) -> DataFrame:
    return stg_returns.select(
        "return_id",
        "order_item_id",
        "return_quantity",
        "refund_amount",
        utc_date("returned_at").alias("returned_date"),
        utc_date("updated_at").alias("return_updated_date"),
    ).withColumn("return_visible_date", later_of("returned_date", "return_updated_date"))


def returns_as_of(calendar: CutoffCalendar, stg_returns: DataFrame) -> DataFrame:
    """One row per cutoff and order line with a return known at it."""
    returns = _returns_visible(stg_returns)
    if calendar.empty:
        returns = _empty_like(returns)
    exploded = returns.select(
        F.explode(calendar.cutoffs_between(F.col("return_visible_date"))).alias("prediction_cutoff_date"),
        "order_item_id",
        "return_quantity",
        "refund_amount",
        "returned_date",
        "return_updated_date",
    )
    return exploded.groupBy("prediction_cutoff_date", "order_item_id").agg(
        as_int(F.sum("return_quantity")).alias("returned_quantity"),
        money(F.sum("refund_amount")).alias("refund_amount"),
        F.max("returned_date").alias("latest_return_date"),
        F.max("return_updated_date").alias("latest_return_updated_date"),
    )


def returns_of_orders(stg_returns: DataFrame, line_financials: DataFrame) -> DataFrame:
    """Current returns of lines in the line fact, with the line's order."""
    return _returns_visible(stg_returns).join(
        line_financials.select("order_item_id", "order_id"), "order_item_id", "inner"
    )


def orders_as_of(
    calendar: CutoffCalendar,
    orders_enriched: DataFrame,
    stg_payments: DataFrame,
    stg_returns: DataFrame,
    line_financials: DataFrame,
) -> DataFrame:
    """Per cutoff and admitted order: units, net sales, discount and revenue net of the
    refunds known at that cutoff (never the current refunds)."""
    admitted = admitted_orders(orders_enriched, stg_payments)
    if calendar.empty:
        admitted = _empty_like(admitted)
    per_cutoff = admitted.select(
        F.explode(calendar.cutoffs_between(F.col("visible_date"))).alias("prediction_cutoff_date"),
        "customer_id",
        "order_id",
        "order_date",
        "order_updated_date",
        "units",
        "net_sales",
        "discount_amount",
    )
    returns = returns_of_orders(stg_returns, line_financials)
    known_returns = (
        returns.select(
            F.explode(calendar.cutoffs_between(F.col("return_visible_date"))).alias("prediction_cutoff_date"),
            "order_id",
            "return_quantity",
            "refund_amount",
            "returned_date",
            "return_updated_date",
        )
        .groupBy("prediction_cutoff_date", "order_id")
        .agg(
            F.sum("return_quantity").alias("returned_sum"),
            F.sum("refund_amount").alias("refund_sum"),
            F.max("returned_date").alias("latest_return_date"),
            F.max("return_updated_date").alias("latest_return_updated_date"),
        )
    )
    joined = per_cutoff.join(known_returns, ["prediction_cutoff_date", "order_id"], "left")
    refund = F.coalesce(F.col("refund_sum"), F.lit(0))
    return joined.select(
        "prediction_cutoff_date",
        calendar.lit_end().alias("dataset_observation_end_date"),
        "customer_id",
        "order_id",
        "order_date",
        "order_updated_date",
        as_int("units").alias("units"),
        as_int(F.coalesce(F.col("returned_sum"), F.lit(0))).alias("returned_quantity"),
        money("net_sales", 16).alias("net_sales"),
        money("discount_amount", 16).alias("discount_amount"),
        money(refund, 16).alias("refund_amount"),
        money(F.col("net_sales") - refund, 16).alias("post_refund_revenue"),
        "latest_return_date",
        "latest_return_updated_date",
    )


def _recent_attempts(calendar: CutoffCalendar, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Each current attempt with the range of days at which it is visible and its order's date
    lies in the 90-day window."""
    orders = stg_orders.select("order_id", "customer_id", utc_date("ordered_at").alias("order_date"))
    attempts = stg_payments.select(
        "order_id",
        (F.col("payment_status") == "succeeded").alias("succeeded"),
        utc_date("attempted_at").alias("attempt_date"),
        utc_date("updated_at").alias("attempt_updated_date"),
    )
    joined = attempts.join(orders, "order_id", "inner")
    if calendar.empty:
        joined = _empty_like(joined)
    return joined.select(
        "order_id",
        "customer_id",
        "succeeded",
        "attempt_date",
        "attempt_updated_date",
        later_of("attempt_date", "attempt_updated_date", "order_date").alias("known_from"),
        F.date_add("order_date", HISTORY_DAYS - 1).alias("known_until"),
    )


def payment_success_rate_90d(calendar: CutoffCalendar, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per cutoff and customer: share of successful attempts on orders of the last 90 days."""
    rows = _recent_attempts(calendar, stg_orders, stg_payments).withColumn(
        "prediction_cutoff_date", F.explode(calendar.cutoffs_between(F.col("known_from"), F.col("known_until")))
    )
    agg = rows.groupBy("prediction_cutoff_date", "customer_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("succeeded").alias("successes"),
        F.max("attempt_date").alias("latest_payment_attempt_date"),
        F.max("attempt_updated_date").alias("latest_payment_updated_date"),
    )
    return agg.select(
        "prediction_cutoff_date",
        "customer_id",
        rate("successes", "attempts").alias("successful_payment_rate_90d"),
        "latest_payment_attempt_date",
        "latest_payment_updated_date",
    )


def _repeat_purchases(calendar: CutoffCalendar, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Each paid order with the range of days c for which it is a purchase in (c, c + 30].

    The order is a current sold order dated in the window (lines and update time play no
    part) with a successful attempt visible by c + 30, however early.
    """
    sold = stg_orders.filter(F.col("order_status").isin(*SOLD_STATUSES)).select(
        "order_id", "customer_id", utc_date("ordered_at").alias("order_date")
    )
    paid = sold.join(first_paid_dates(stg_payments), "order_id", "inner")
    if calendar.empty:
        paid = _empty_like(paid)
    return paid.select(
        "order_id",
        "customer_id",
        F.date_sub(later_of("order_date", "paid_visible_date"), HORIZON_DAYS).alias("known_from"),
        F.date_sub("order_date", 1).alias("known_until"),
    )


def label_events(calendar: CutoffCalendar, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Distinct (customer, cutoff) pairs with a paid repeat purchase in (c, c + 30]."""
    cutoffs = calendar.cutoffs_between(F.col("known_from"), F.col("known_until"))
    return (
        _repeat_purchases(calendar, stg_orders, stg_payments)
        .select("customer_id", F.explode(cutoffs).alias("prediction_cutoff_date"))
        .distinct()
    )


#: Orders, returns and payment attempts that one task expands into cutoffs.
RECORDS_PER_TASK = 250_000

_RECORD_DATES = (
    "known_from",
    "known_until",
    "first_cutoff",
    "last_cutoff_30d",
    "last_cutoff_90d",
    "order_date",
    "order_updated_date",
    "returned_date",
    "return_updated_date",
    "attempt_date",
    "attempt_updated_date",
)
_RECORD_COUNTS = ("orders", "units", "discounted", "returned", "attempts", "successes", "label")

_WHEN_FIRST_KNOWN = "prediction_cutoff_date = first_cutoff"
_WITHIN_30D = "prediction_cutoff_date <= last_cutoff_30d"
_WITHIN_90D = "prediction_cutoff_date <= last_cutoff_90d"

#: Measures of one customer and cutoff that hold at this cutoff only.
_RECENT = {
    "w30_orders": f"sum(CASE WHEN {_WITHIN_30D} THEN orders END)",
    "w30_units": f"sum(CASE WHEN {_WITHIN_30D} THEN units END)",
    "w30_revenue": f"sum(CASE WHEN {_WITHIN_30D} THEN revenue END)",
    "w90_orders": f"sum(CASE WHEN {_WITHIN_90D} THEN orders END)",
    "w90_units": f"sum(CASE WHEN {_WITHIN_90D} THEN units END)",
    "w90_revenue": f"sum(CASE WHEN {_WITHIN_90D} THEN revenue END)",
    "w90_discounted": f"sum(CASE WHEN {_WITHIN_90D} THEN discounted END)",
    "w90_returned": f"sum(CASE WHEN {_WITHIN_90D} THEN returned END)",
    "pay_attempts": "sum(attempts)",
    "pay_successes": "sum(successes)",
    "label": "sum(label)",
    "attempt_date": "max(attempt_date)",
    "attempt_updated_date": "max(attempt_updated_date)",
}
#: Measures that add up over the customer's cutoffs, and how.
_LIFETIME = {
    "life_orders": ("sum", f"sum(CASE WHEN {_WHEN_FIRST_KNOWN} THEN orders END)"),
    "life_revenue": ("sum", f"sum(CASE WHEN {_WHEN_FIRST_KNOWN} THEN revenue END)"),
    "life_discounted": ("sum", f"sum(CASE WHEN {_WHEN_FIRST_KNOWN} THEN discounted END)"),
    "life_order_date": ("max", "max(order_date)"),
    "life_order_updated_date": ("max", "max(order_updated_date)"),
    "life_returned_date": ("max", "max(returned_date)"),
    "life_return_updated_date": ("max", "max(return_updated_date)"),
}


def _record_select(df: DataFrame, **values: str) -> DataFrame:
    """Rows of the panel union: one per order, return, attempt or labelled order, with the
    cutoffs it counts at as a range and its measures (SQL expressions over ``df``; absent
    ones are null)."""
    exprs = ["order_id", "customer_id", f"CAST({values.get('revenue', 'NULL')} AS DECIMAL(20,2)) AS revenue"]
    exprs += [f"CAST({values.get(n, 'NULL')} AS BIGINT) AS {n}" for n in _RECORD_COUNTS]
    exprs += [f"CAST({values.get(n, 'NULL')} AS DATE) AS {n}" for n in _RECORD_DATES]
    return df.selectExpr(*exprs)


def feature_panel(
    calendar: CutoffCalendar,
    orders_enriched: DataFrame,
    stg_orders: DataFrame,
    stg_payments: DataFrame,
    stg_returns: DataFrame,
    line_financials: DataFrame,
    dim_customers: DataFrame,
    with_label: bool = False,
) -> DataFrame:
    """Customer features per cutoff (and the repeat-purchase label when asked)."""
    admitted = admitted_orders(orders_enriched, stg_payments).withColumn(
        "first_cutoff", F.greatest(calendar.lit_first(), calendar.next_cutoff(F.col("visible_date")))
    )
    if calendar.empty:
        admitted = _empty_like(admitted)
    admitted = admitted.filter(F.col("first_cutoff") <= calendar.lit_last()).withColumns(
        {
            "last_cutoff_30d": F.date_add("order_date", RECENT_DAYS - 1),
            "last_cutoff_90d": F.coalesce(F.date_add("order_date", HISTORY_DAYS - 1), calendar.lit_last()),
        }
    )
    windows = {n: n for n in ("first_cutoff", "last_cutoff_30d", "last_cutoff_90d")}
    windows |= {"known_from": "first_cutoff", "known_until": "greatest(first_cutoff, last_cutoff_90d)"}

    # An order enters at the first cutoff where it is admitted and counts as recent while its
    # date lies in the window, at most four cutoffs.
    order_records = _record_select(
        admitted, **windows,
        orders="1", units="units", revenue="net_sales", discounted="CASE WHEN discount_amount > 0 THEN 1 ELSE 0 END",
        order_date="order_date", order_updated_date="order_updated_date",
    )

    # A return on an admitted order lowers revenue from the first cutoff where both are known.
    returns = returns_of_orders(stg_returns, line_financials).join(
        admitted.select("order_id", "customer_id", *[n for n in windows if n in admitted.columns]), "order_id", "inner"
    )
    returns = returns.withColumn(
        "first_cutoff", F.greatest(F.col("first_cutoff"), calendar.next_cutoff(F.col("return_visible_date")))
    ).filter(F.col("first_cutoff") <= calendar.lit_last())
    return_records = _record_select(
        returns, **windows,
        revenue="-refund_amount", returned="return_quantity",
        returned_date="returned_date", return_updated_date="return_updated_date",
    )

    # Payment attempts of the last 90 days.
    attempt_records = _record_select(
        _recent_attempts(calendar, stg_orders, stg_payments), known_from="known_from", known_until="known_until",
        attempts="1", successes="CASE WHEN succeeded THEN 1 ELSE 0 END",
        attempt_date="attempt_date", attempt_updated_date="attempt_updated_date",
    )

    records = order_records.unionByName(return_records).unionByName(attempt_records)
    if with_label:
        labelled = _repeat_purchases(calendar, stg_orders, stg_payments)
        records = records.unionByName(_record_select(labelled, known_from="known_from", known_until="known_until", label="1"))

    # Each task collects the cutoffs of a bounded number of records, however small the
    # records are when stored, so its memory does not grow with the tables.
    found = sum(df.count() for df in (orders_enriched, stg_payments, stg_returns))
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-found // RECORDS_PER_TASK))
    cells = (
        records.repartition(tasks, "order_id")
        .withColumn("prediction_cutoff_date", F.explode(calendar.cutoffs_between(F.col("known_from"), F.col("known_until"))))
        .groupBy("customer_id", "prediction_cutoff_date")
        .agg(*[F.expr(e).alias(n) for n, e in _RECENT.items()], *[F.expr(e).alias(n) for n, (_, e) in _LIFETIME.items()])
    )
    by_cutoff = Window.partitionBy("customer_id").orderBy("prediction_cutoff_date")
    history = by_cutoff.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = cells.select(
        "customer_id",
        F.col("prediction_cutoff_date").alias("changed_at"),
        F.add_months(F.lead("prediction_cutoff_date").over(by_cutoff), -1).alias("unchanged_until"),
        *_RECENT,
        *[getattr(F, how)(n).over(history).alias(n) for n, (how, _) in _LIFETIME.items()],
    ).filter(F.col("life_orders") > 0)

    # From its first admitted order on a customer has a row at every cutoff. Where nothing was
    # recorded, lifetime measures stay as they were and recent ones are empty.
    customers = dim_customers.select("customer_id", utc_date("created_at").alias("created_date"))
    panel = running.join(customers, "customer_id", "inner").withColumn(
        "prediction_cutoff_date", F.explode(calendar.cutoffs_between(F.col("changed_at"), F.col("unchanged_until")))
    )
    recorded = F.col("prediction_cutoff_date") == F.col("changed_at")
    panel = panel.withColumns({n: F.when(recorded, F.col(n)) for n in _RECENT})
    c = F.col("prediction_cutoff_date")
    zero = F.lit(0)
    w90_orders = F.coalesce(F.col("w90_orders"), zero)
    w90_units = F.coalesce(F.col("w90_units"), zero)
    out = [
        date_key("customer_id", c).alias("customer_cutoff_key"),
        "customer_id",
        "prediction_cutoff_date",
        calendar.lit_end().alias("dataset_observation_end_date"),
        F.datediff(c, F.col("created_date")).alias("customer_tenure_days"),
        F.datediff(c, F.col("life_order_date")).alias("days_since_last_order"),
        as_int(F.coalesce(F.col("w30_orders"), zero)).alias("orders_last_30d"),
        as_int(w90_orders).alias("orders_last_90d"),
        as_int("life_orders").alias("orders_lifetime_before_cutoff"),
        as_int(F.coalesce(F.col("w30_units"), zero)).alias("units_last_30d"),
        as_int(w90_units).alias("units_last_90d"),
        money(F.coalesce(F.col("w30_revenue"), zero), 16).alias("revenue_last_30d"),
        money(F.coalesce(F.col("w90_revenue"), zero), 16).alias("revenue_last_90d"),
        money("life_revenue", 16).alias("lifetime_revenue_before_cutoff"),
        F.coalesce(mean_money("w90_revenue", "w90_orders"), money(zero, 16)).alias("avg_order_value_90d"),
        mean_money("life_revenue", "life_orders").alias("avg_order_value_lifetime"),
        F.coalesce(rate(F.coalesce(F.col("w90_discounted"), zero), "w90_orders"), rate(zero, F.lit(1))).alias(
            "discount_usage_rate_90d"
        ),
        rate("life_discounted", "life_orders").alias("lifetime_discount_usage_rate"),
        as_int(F.coalesce(F.col("w90_returned"), zero)).alias("returned_quantity_90d"),
        F.coalesce(rate(F.coalesce(F.col("w90_returned"), zero), "w90_units"), rate(zero, F.lit(1))).alias(
            "return_rate_90d"
        ),
        F.coalesce(rate("pay_successes", "pay_attempts"), rate(zero, F.lit(1))).alias("successful_payment_rate_90d"),
        F.col("life_order_date").alias("latest_feature_order_date"),
        F.col("life_order_updated_date").alias("latest_feature_order_updated_date"),
        F.col("life_returned_date").alias("latest_feature_return_date"),
        F.col("life_return_updated_date").alias("latest_feature_return_updated_date"),
        F.when(F.col("pay_attempts") > 0, F.col("attempt_date")).alias("latest_feature_payment_attempt_date"),
        F.when(F.col("pay_attempts") > 0, F.col("attempt_updated_date")).alias(
            "latest_feature_payment_updated_date"
        ),
    ]
    if with_label:
        out += [
            F.date_add(c, HORIZON_DAYS).alias("observation_end_date"),
            F.when(F.col("label") > 0, 1).otherwise(0).cast(T.IntegerType()).alias("repeat_purchase_30d"),
        ]
    return panel.select(*out)


def with_labels(calendar: CutoffCalendar, features: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """A stored feature table plus the label window end and the repeat-purchase label."""
    labels = label_events(calendar, stg_orders, stg_payments).withColumn("_labelled", F.lit(1))
    joined = features.join(labels, ["customer_id", "prediction_cutoff_date"], "left")
    return joined.select(
        *FEATURE_TABLE_COLUMNS,
        F.date_add("prediction_cutoff_date", HORIZON_DAYS).alias("observation_end_date"),
        F.coalesce(F.col("_labelled"), F.lit(0)).cast(T.IntegerType()).alias("repeat_purchase_30d"),
    )
