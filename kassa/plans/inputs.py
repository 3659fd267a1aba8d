"""Shared intermediate results of one warehouse run over one set of landed tables.

Each intermediate is built once per ``Warehouse`` object. With a ``store`` folder every
intermediate that is read more than once is also written there and read back before use:
that cuts the lineage (a lost executor recomputes from the last written model, not from
the landed files), keeps query plans small, and gives later joins exact input sizes.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import facts, point_in_time, staging
from kassa.session import prepare_session
from kassa.sources.landed import Landed, read_landed
from kassa.sources.tables import write_table


class Warehouse:
    """Derived models over one bundle of landed tables, built once each."""

    def __init__(self, landed: Landed, store: str | None = None):
        self.landed = landed
        self.store = store

    @staticmethod
    def read(spark: SparkSession, folder: str, store: str | None = None) -> "Warehouse":
        prepare_session(spark)
        return Warehouse(read_landed(spark, folder), store)

    # Models that the point-in-time jobs read more than once; the others are consumed by a
    # single downstream model and are not worth a write of their own.
    REUSED = frozenset(
        {"stg_orders", "stg_payments", "stg_returns", "dim_customers", "order_item_financials", "orders_enriched",
         "prediction_cutoffs"}
    )

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self.store and name in self.REUSED:
            return write_table(df, os.path.join(self.store, name))
        return df

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._keep("stg_customers", staging.stg_customers(self.landed))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._keep("stg_products", staging.stg_products(self.landed))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._keep("stg_orders", staging.stg_orders(self.landed))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._keep("stg_order_items", staging.stg_order_items(self.landed))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._keep("stg_payments", staging.stg_payments(self.landed))

    @cached_property
    def stg_returns(self) -> DataFrame:
        return self._keep("stg_returns", staging.stg_returns(self.landed))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._keep("dim_customers", self.stg_customers.drop("source_loaded_at"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._keep("dim_products", self.stg_products.drop("source_loaded_at"))

    @cached_property
    def returns_by_order_item(self) -> DataFrame:
        return self._keep("returns_by_order_item", facts.returns_by_order_item(self.stg_returns))

    @cached_property
    def payments_by_order(self) -> DataFrame:
        return self._keep("payments_by_order", facts.payments_by_order(self.stg_payments))

    @cached_property
    def order_item_financials(self) -> DataFrame:
        return self._keep("order_item_financials", facts.order_item_financials(self.stg_order_items, self.stg_products, self.returns_by_order_item))

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return self._keep("orders_enriched", facts.orders_enriched(self.stg_orders, self.order_item_financials, self.payments_by_order))

    @cached_property
    def order_fact(self) -> DataFrame:
        return self._keep("order_fact", facts.order_fact(self.orders_enriched))

    @cached_property
    def prediction_cutoffs(self) -> DataFrame:
        return self._keep("prediction_cutoffs", point_in_time.prediction_cutoffs(self.stg_orders))

    @cached_property
    def calendar(self) -> point_in_time.CutoffCalendar:
        return point_in_time.CutoffCalendar.of(self.prediction_cutoffs)

    def feature_panel(self, with_label: bool, calendar: point_in_time.CutoffCalendar | None = None) -> DataFrame:
        """Customer features at the monthly cutoffs, or at those of another ``calendar``."""
        return point_in_time.feature_panel(
            calendar or self.calendar,
            self.orders_enriched,
            self.stg_orders,
            self.stg_payments,
            self.stg_returns,
            self.order_item_financials,
            self.dim_customers,
            with_label=with_label,
        )
