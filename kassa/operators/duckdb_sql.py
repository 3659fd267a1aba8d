"""Staging, loads and source checks stated as DuckDB SQL, for tests to compare with.

Each constant is a complete statement over views named like the landed tables
(``shop_customers``, ``catalog_products``, ``shop_orders``, ``order_lines``,
``payment_attempts``, ``item_returns``).
"""

from __future__ import annotations


def _current(table: str, key: str) -> str:
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY _loaded_at DESC) AS _rn FROM {table}) WHERE _rn = 1)"
    )


STAGING_CTES = f"""
stg_customers AS (
  SELECT customer_id, lower(trim(email)) AS email, upper(trim(country_code)) AS country_code,
         lower(trim(acquisition_channel)) AS acquisition_channel, created_at, updated_at,
         _loaded_at AS source_loaded_at
  FROM {_current('shop_customers', 'customer_id')}),
stg_products AS (
  SELECT product_id, upper(trim(sku)) AS sku, trim(product_name) AS product_name,
         lower(trim(category)) AS category, list_price, unit_cost, coalesce(is_active, true) AS is_active,
         created_at, updated_at, _loaded_at AS source_loaded_at
  FROM {_current('catalog_products', 'product_id')}),
stg_orders AS (
  SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
         lower(trim(sales_channel)) AS sales_channel, upper(trim(currency)) AS currency,
         ordered_at, updated_at, _loaded_at AS source_loaded_at
  FROM {_current('shop_orders', 'order_id')}),
stg_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price,
         coalesce(discount_amount, CAST(0 AS DECIMAL(12,2))) AS discount_amount,
         created_at, updated_at, _loaded_at AS source_loaded_at
  FROM {_current('order_lines', 'order_item_id')}),
stg_payments AS (
  SELECT payment_id, order_id, lower(trim(payment_method)) AS payment_method,
         lower(trim(payment_status)) AS payment_status, amount, attempted_at, updated_at,
         _loaded_at AS source_loaded_at
  FROM {_current('payment_attempts', 'payment_id')}),
stg_returns AS (
  SELECT return_id, order_item_id, return_quantity, refund_amount, lower(trim(return_reason)) AS return_reason,
         returned_at, updated_at, _loaded_at AS source_loaded_at
  FROM {_current('item_returns', 'return_id')})"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


STG_CUSTOMERS = _with(STAGING_CTES, "SELECT * FROM stg_customers")
STG_PRODUCTS = _with(STAGING_CTES, "SELECT * FROM stg_products")
STG_ORDERS = _with(STAGING_CTES, "SELECT * FROM stg_orders")
STG_ORDER_ITEMS = _with(STAGING_CTES, "SELECT * FROM stg_order_items")
STG_PAYMENTS = _with(STAGING_CTES, "SELECT * FROM stg_payments")
STG_RETURNS = _with(STAGING_CTES, "SELECT * FROM stg_returns")
DIM_CUSTOMERS = _with(STAGING_CTES, "SELECT * EXCLUDE (source_loaded_at) FROM stg_customers")
DIM_PRODUCTS = _with(STAGING_CTES, "SELECT * EXCLUDE (source_loaded_at) FROM stg_products")


def _current_ctes() -> str:
    return ",\n".join(
        f"cur_{t} AS {_current(t, k)}"
        for t, k in (
            ("shop_customers", "customer_id"),
            ("catalog_products", "product_id"),
            ("shop_orders", "order_id"),
            ("order_lines", "order_item_id"),
            ("payment_attempts", "payment_id"),
            ("item_returns", "return_id"),
        )
    )


_UNIQUE = [
    ("stg_customers", "customer_id"),
    ("stg_customers", "email"),
    ("stg_products", "product_id"),
    ("stg_products", "sku"),
    ("stg_orders", "order_id"),
    ("stg_order_items", "order_item_id"),
    ("stg_payments", "payment_id"),
    ("stg_returns", "return_id"),
]

CHECK_UNIQUE = _with(
    STAGING_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in _UNIQUE
    ),
)

_COLUMNS = {
    "shop_customers": ["customer_id", "email", "country_code", "acquisition_channel", "created_at", "updated_at",
                       "_loaded_at"],
    "catalog_products": ["product_id", "sku", "product_name", "category", "list_price", "unit_cost", "is_active",
                         "created_at", "updated_at", "_loaded_at"],
    "shop_orders": ["order_id", "customer_id", "order_status", "sales_channel", "currency", "ordered_at",
                    "updated_at", "_loaded_at"],
    "order_lines": ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
                    "created_at", "updated_at", "_loaded_at"],
    "payment_attempts": ["payment_id", "order_id", "payment_method", "payment_status", "amount", "attempted_at",
                         "updated_at", "_loaded_at"],
    "item_returns": ["return_id", "order_item_id", "return_quantity", "refund_amount", "return_reason",
                     "returned_at", "updated_at", "_loaded_at"],
}

CHECK_NOT_NULL = "WITH " + _current_ctes() + "\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS null_rows FROM cur_{t}) WHERE null_rows > 0"
    for t, cols in _COLUMNS.items()
    for c in cols
)

_DOMAINS = [
    ("shop_customers", "country_code", ("DE", "AT", "CH", "NL", "FR")),
    ("shop_customers", "acquisition_channel", ("organic", "paid_search", "referral", "affiliate")),
    ("catalog_products", "category", ("electronics", "home", "sports", "books", "beauty")),
    ("shop_orders", "order_status", ("pending", "paid", "completed", "cancelled")),
    ("shop_orders", "sales_channel", ("web", "mobile", "marketplace")),
    ("shop_orders", "currency", ("EUR",)),
    ("payment_attempts", "payment_method", ("card", "paypal", "bank_transfer")),
    ("payment_attempts", "payment_status", ("pending", "succeeded", "failed")),
    ("item_returns", "return_reason", ("damaged", "unwanted", "wrong_item", "defective", "late_delivery")),
]


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


CHECK_ACCEPTED_VALUES = "WITH " + _current_ctes() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM cur_{t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN {_in(v)} GROUP BY {c}"
    for t, c, v in _DOMAINS
)

_REFERENCES = [
    ("shop_orders", "order_id", "customer_id", "shop_customers", "customer_id"),
    ("order_lines", "order_item_id", "order_id", "shop_orders", "order_id"),
    ("order_lines", "order_item_id", "product_id", "catalog_products", "product_id"),
    ("payment_attempts", "payment_id", "order_id", "shop_orders", "order_id"),
    ("item_returns", "return_id", "order_item_id", "order_lines", "order_item_id"),
]

CHECK_RELATIONSHIPS = "WITH " + _current_ctes() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, c.{k} AS row_key, '{c}' AS column_name, c.{c} AS missing_value "
    f"FROM cur_{t} c WHERE c.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_{p} p WHERE p.{pk} = c.{c})"
    for t, k, c, p, pk in _REFERENCES
)

_NON_NEGATIVE = [
    ("catalog_products", "product_id", "list_price"),
    ("catalog_products", "product_id", "unit_cost"),
    ("order_lines", "order_item_id", "quantity"),
    ("order_lines", "order_item_id", "unit_price"),
    ("order_lines", "order_item_id", "discount_amount"),
    ("payment_attempts", "payment_id", "amount"),
    ("item_returns", "return_id", "return_quantity"),
    ("item_returns", "return_id", "refund_amount"),
]

CHECK_NON_NEGATIVE = "WITH " + _current_ctes() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name, CAST({c} AS DECIMAL(14,2)) AS value "
    f"FROM cur_{t} WHERE {c} < 0"
    for t, k, c in _NON_NEGATIVE
)

_FRESHNESS = [
    ("shop_customers", 7 * 86400, 14 * 86400),
    ("catalog_products", 7 * 86400, 14 * 86400),
    ("shop_orders", 12 * 3600, 24 * 3600),
    ("order_lines", 12 * 3600, 24 * 3600),
    ("payment_attempts", 12 * 3600, 24 * 3600),
    ("item_returns", 12 * 3600, 24 * 3600),
]

SOURCE_FRESHNESS = (
    "WITH latest AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, max(_loaded_at) AS max_loaded_at, {w} AS warn_s, {e} AS error_s FROM {t}"
        for t, w, e in _FRESHNESS
    )
    + "), now_ AS (SELECT max(max_loaded_at) + INTERVAL 1 HOUR AS now FROM latest),\n"
    "aged AS (SELECT l.*, CAST(floor((epoch_us(n.now) - epoch_us(l.max_loaded_at)) / 1000000.0) AS BIGINT) "
    "AS age_seconds FROM latest l, now_ n)\n"
    "SELECT table_name, max_loaded_at, age_seconds, CASE WHEN age_seconds > error_s THEN 'error' "
    "WHEN age_seconds > warn_s THEN 'warn' ELSE 'pass' END AS status FROM aged"
)

CURRENT_ROWS_UPSERT = (
    "WITH t AS (SELECT * FROM payment_attempts WHERE _loaded_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'), "
    "b AS (SELECT * FROM payment_attempts WHERE _loaded_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'), "
    f"t1 AS {_current('t', 'payment_id')}, b1 AS {_current('b', 'payment_id')} "
    "SELECT * FROM t1 WHERE payment_id NOT IN (SELECT payment_id FROM b1) UNION ALL SELECT * FROM b1"
)

STREAM_FRESHNESS_WATCH = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(_loaded_at) AS max_loaded_at, count(*) AS rows_seen, "
    f"count(DISTINCT {k}) AS keys_seen FROM {t}"
    for t, k in (
        ("shop_customers", "customer_id"),
        ("catalog_products", "product_id"),
        ("shop_orders", "order_id"),
        ("order_lines", "order_item_id"),
        ("payment_attempts", "payment_id"),
        ("item_returns", "return_id"),
    )
)


def _loaded(table: str, key: str, text: dict[str, str], strings: tuple[str, ...], defaults: dict[str, str]) -> str:
    cols = []
    for c in _COLUMNS[table]:
        if c in text:
            cols.append(f"{text[c]}(trim({c})) AS {c}")
        elif c in strings:
            cols.append(f"trim({c}) AS {c}")
        elif c in defaults:
            cols.append(f"coalesce({c}, {defaults[c]}) AS {c}")
        else:
            cols.append(c)
    return f"ld_{table} AS (SELECT {', '.join(cols)} FROM {_current(table, key)})"


_LOADED_CTES = ",\n".join(
    [
        _loaded("shop_customers", "customer_id",
                {"email": "lower", "acquisition_channel": "lower", "country_code": "upper"}, (), {}),
        _loaded("catalog_products", "product_id", {"sku": "upper", "category": "lower"}, ("product_name",),
                {"is_active": "true"}),
        _loaded("shop_orders", "order_id",
                {"order_status": "lower", "sales_channel": "lower", "currency": "upper"}, (), {}),
        _loaded("order_lines", "order_item_id", {}, (), {"discount_amount": "CAST(0 AS DECIMAL(12,2))"}),
        _loaded("payment_attempts", "payment_id", {"payment_method": "lower", "payment_status": "lower"}, (), {}),
        _loaded("item_returns", "return_id", {"return_reason": "lower"}, (), {}),
    ]
)

_KEYS = {
    "shop_customers": "customer_id",
    "catalog_products": "product_id",
    "shop_orders": "order_id",
    "order_lines": "order_item_id",
    "payment_attempts": "payment_id",
    "item_returns": "return_id",
}

_ROW_CHECKS = {
    "catalog_products": [("check.list_price", "list_price < 0"),
                         ("check.unit_cost", "unit_cost < 0 OR unit_cost > list_price")],
    "order_lines": [("check.quantity", "quantity < 1"), ("check.unit_price", "unit_price < 0"),
                    ("check.discount_amount", "discount_amount < 0 OR discount_amount > quantity * unit_price")],
    "payment_attempts": [("check.amount", "amount < 0")],
    "item_returns": [("check.return_quantity", "return_quantity < 1"),
                     ("check.refund_amount", "refund_amount < 0")],
}


def _violation_parts() -> list[str]:
    parts = []
    for t, k in _KEYS.items():
        for c in _COLUMNS[t]:
            parts.append(f"SELECT '{t}', {k}, 'not_null.{c}', _loaded_at FROM ld_{t} WHERE {c} IS NULL")
        for table, c, values in _DOMAINS:
            if table == t:
                parts.append(f"SELECT '{t}', {k}, 'accepted.{c}', _loaded_at FROM ld_{t} "
                             f"WHERE {c} IS NOT NULL AND {c} NOT IN {_in(values)}")
        for rule, cond in _ROW_CHECKS.get(t, []):
            parts.append(f"SELECT '{t}', {k}, '{rule}', _loaded_at FROM ld_{t} WHERE {cond}")
    for t, c in (("shop_customers", "email"), ("catalog_products", "sku")):
        k = _KEYS[t]
        parts.append(f"SELECT '{t}', {k}, 'unique.{c}', _loaded_at FROM ld_{t} WHERE {c} IN "
                     f"(SELECT {c} FROM ld_{t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    for t, k, c, p, pk in _REFERENCES:
        parts.append(f"SELECT '{t}', {k}, 'references.{c}', _loaded_at FROM ld_{t} ch WHERE {c} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM ld_{p} pa WHERE pa.{pk} = ch.{c})")
    return parts


CONSTRAINT_VIOLATIONS = (
    "WITH " + _LOADED_CTES + ",\nv(table_name, key_value, rule, _loaded_at) AS (\n"
    + "\nUNION ALL\n".join(_violation_parts())
    + ")\nSELECT table_name, key_value, rule, _loaded_at FROM v"
)

LOAD_BASELINE_BATCH = (
    "WITH " + _LOADED_CTES + ",\nv(table_name, key_value, rule, _loaded_at) AS (\n"
    + "\nUNION ALL\n".join(_violation_parts())
    + "),\nbad AS (SELECT table_name, count(DISTINCT key_value) AS q FROM v GROUP BY table_name),\n"
    + "sizes AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS landed_rows, count(DISTINCT {k}) AS current_keys FROM {t}"
        for t, k in _KEYS.items()
    )
    + ")\nSELECT s.table_name, s.landed_rows, s.current_keys, s.current_keys - coalesce(b.q, 0) AS published_rows, "
    "coalesce(b.q, 0) AS quarantined_rows FROM sizes s LEFT JOIN bad b USING (table_name)"
)
