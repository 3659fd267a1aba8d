"""Declared shape of the six landed shop tables.

Each table holds every version of a record that its source sent, one version per key
and daily load batch. ``_loaded_at`` is the load batch time and decides which version
is current. The declarations here drive typed reads, validation and the quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


@dataclass(frozen=True)
class LandedTable:
    """One landed table: its name, schema, key and declared rules."""

    name: str
    staging_name: str
    schema: T.StructType
    key: str
    # column -> accepted values (compared after normalisation in the loader,
    # exactly as landed in the source checks)
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    # column -> parent landed table (the parent's key column is the reference target)
    references: dict[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    # text columns and how staging normalises them: "lower", "upper" or "trim"
    text: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_TS = T.TimestampType()

# Accepted values of the domain columns, as the shop's source declares them.
COUNTRY_CODES = ("DE", "AT", "CH", "NL", "FR")
ACQUISITION_CHANNELS = ("organic", "paid_search", "referral", "affiliate")
CATEGORIES = ("electronics", "home", "sports", "books", "beauty")
ORDER_STATUSES = ("pending", "paid", "completed", "cancelled")
SALES_CHANNELS = ("web", "mobile", "marketplace")
CURRENCIES = ("EUR",)
PAYMENT_METHODS = ("card", "paypal", "bank_transfer")
PAYMENT_STATUSES = ("pending", "succeeded", "failed")
RETURN_REASONS = ("damaged", "unwanted", "wrong_item", "defective", "late_delivery")

# Order statuses that count as commercial sales.
SOLD_STATUSES = ("paid", "completed")

CUSTOMERS = LandedTable(
    name="shop_customers",
    staging_name="stg_customers",
    schema=_schema(
        ("customer_id", T.LongType()),
        ("email", T.StringType()),
        ("country_code", T.StringType()),
        ("acquisition_channel", T.StringType()),
        ("created_at", _TS),
        ("updated_at", _TS),
        ("_loaded_at", _TS),
    ),
    key="customer_id",
    domains={"country_code": COUNTRY_CODES, "acquisition_channel": ACQUISITION_CHANNELS},
    unique=("email",),
    text={"email": "lower", "country_code": "upper", "acquisition_channel": "lower"},
)

PRODUCTS = LandedTable(
    name="catalog_products",
    staging_name="stg_products",
    schema=_schema(
        ("product_id", T.LongType()),
        ("sku", T.StringType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("list_price", MONEY),
        ("unit_cost", MONEY),
        ("is_active", T.BooleanType()),
        ("created_at", _TS),
        ("updated_at", _TS),
        ("_loaded_at", _TS),
    ),
    key="product_id",
    domains={"category": CATEGORIES},
    unique=("sku",),
    non_negative=("list_price", "unit_cost"),
    text={"sku": "upper", "product_name": "trim", "category": "lower"},
)

ORDERS = LandedTable(
    name="shop_orders",
    staging_name="stg_orders",
    schema=_schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_status", T.StringType()),
        ("sales_channel", T.StringType()),
        ("currency", T.StringType()),
        ("ordered_at", _TS),
        ("updated_at", _TS),
        ("_loaded_at", _TS),
    ),
    key="order_id",
    domains={"order_status": ORDER_STATUSES, "sales_channel": SALES_CHANNELS, "currency": CURRENCIES},
    references={"customer_id": "shop_customers"},
    text={"order_status": "lower", "sales_channel": "lower", "currency": "upper"},
)

ORDER_LINES = LandedTable(
    name="order_lines",
    staging_name="stg_order_items",
    schema=_schema(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount_amount", MONEY),
        ("created_at", _TS),
        ("updated_at", _TS),
        ("_loaded_at", _TS),
    ),
    key="order_item_id",
    references={"order_id": "shop_orders", "product_id": "catalog_products"},
    non_negative=("quantity", "unit_price", "discount_amount"),
)

PAYMENTS = LandedTable(
    name="payment_attempts",
    staging_name="stg_payments",
    schema=_schema(
        ("payment_id", T.LongType()),
        ("order_id", T.LongType()),
        ("payment_method", T.StringType()),
        ("payment_status", T.StringType()),
        ("amount", MONEY),
        ("attempted_at", _TS),
        ("updated_at", _TS),
        ("_loaded_at", _TS),
    ),
    key="payment_id",
    domains={"payment_method": PAYMENT_METHODS, "payment_status": PAYMENT_STATUSES},
    references={"order_id": "shop_orders"},
    non_negative=("amount",),
    text={"payment_method": "lower", "payment_status": "lower"},
)

RETURNS = LandedTable(
    name="item_returns",
    staging_name="stg_returns",
    schema=_schema(
        ("return_id", T.LongType()),
        ("order_item_id", T.LongType()),
        ("return_quantity", T.IntegerType()),
        ("refund_amount", MONEY),
        ("return_reason", T.StringType()),
        ("returned_at", _TS),
        ("updated_at", _TS),
        ("_loaded_at", _TS),
    ),
    key="return_id",
    domains={"return_reason": RETURN_REASONS},
    references={"order_item_id": "order_lines"},
    non_negative=("return_quantity", "refund_amount"),
    text={"return_reason": "lower"},
)

# Parents come before children, the order in which a loader applies them.
LANDED_TABLES: tuple[LandedTable, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES, PAYMENTS, RETURNS)
BY_NAME: dict[str, LandedTable] = {t.name: t for t in LANDED_TABLES}

#: Records deleted at the source: each row holds the keys of the records it deletes.
DELETIONS_NAME = "source_deletions"
DELETIONS_SCHEMA = _schema(
    ("deletion_id", T.LongType()),
    *[(t.key, T.LongType()) for t in (CUSTOMERS, ORDERS, ORDER_LINES, PAYMENTS, RETURNS)],
    ("deleted_at", _TS),
    ("_loaded_at", _TS),
)
