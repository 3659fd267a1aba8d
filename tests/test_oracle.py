"""Each query against its SQL statement, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from kassa.operators import duckdb_sql as Q
from kassa.plans import jobs
from tests.compare import assert_same

CASES = [
    ("stg_customers", jobs.stg_customers, Q.STG_CUSTOMERS),
    ("stg_products", jobs.stg_products, Q.STG_PRODUCTS),
    ("stg_orders", jobs.stg_orders, Q.STG_ORDERS),
    ("stg_order_items", jobs.stg_order_items, Q.STG_ORDER_ITEMS),
    ("stg_payments", jobs.stg_payments, Q.STG_PAYMENTS),
    ("stg_returns", jobs.stg_returns, Q.STG_RETURNS),
    ("dim_customers", jobs.dim_customers, Q.DIM_CUSTOMERS),
    ("dim_products", jobs.dim_products, Q.DIM_PRODUCTS),
    ("check_unique", jobs.check_unique, Q.CHECK_UNIQUE),
    ("check_not_null", jobs.check_not_null, Q.CHECK_NOT_NULL),
    ("check_accepted_values", jobs.check_accepted_values, Q.CHECK_ACCEPTED_VALUES),
    ("check_relationships", jobs.check_relationships, Q.CHECK_RELATIONSHIPS),
    ("check_non_negative", jobs.check_non_negative, Q.CHECK_NON_NEGATIVE),
    ("source_freshness", jobs.source_freshness, Q.SOURCE_FRESHNESS),
    ("current_rows_upsert", jobs.current_rows_upsert, Q.CURRENT_ROWS_UPSERT),
    ("constraint_violations", jobs.constraint_violations, Q.CONSTRAINT_VIOLATIONS),
    ("load_baseline_batch", jobs.load_baseline_batch, Q.LOAD_BASELINE_BATCH),
    ("stream_freshness_watch", jobs.stream_freshness_watch, Q.STREAM_FRESHNESS_WATCH),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)
