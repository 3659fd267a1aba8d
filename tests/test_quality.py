"""The quality report grades every declared subject and reports checks that cannot run."""

from __future__ import annotations

from kassa.operators import checks
from kassa.plans import jobs, quality
from kassa.plans.warehouse import run_quality_report
from kassa.sources.landed import read_landed
from kassa.session import prepare_session


def test_report_grades_every_declared_pair(spark, sf001):
    report = {(r.check_name, r.subject): r for r in jobs.quality_report(spark, sf001).collect()}
    declared = quality.declared_subjects()
    assert len(report) == sum(len(v) for v in declared.values()) + len(quality.MODEL_CHECK_SUBJECTS)
    assert report[("check_unique", "stg_customers.email")].failures == 4
    assert report[("check_unique", "stg_customers.customer_id")].status == "pass"
    assert report[("check_not_null", "shop_customers.country_code")].status == "fail"
    assert report[("check_relationships", "shop_orders.customer_id")].failures == (
        jobs.check_relationships(spark, sf001).filter("table_name = 'shop_orders'").count()
    )
    assert report[("check_no_future_events", "customer_features")].status == "pass"
    assert report[("check_payment_reconciliation", "fct_orders")].failures == (
        jobs.check_payment_reconciliation(spark, sf001).count()
    )


def test_missing_model_reports_error(spark, sf0001):
    prepare_session(spark)
    current = checks.current_landed(read_landed(spark, sf0001))
    report = {(r.check_name, r.subject): r for r in run_quality_report(spark, current, {}).collect()}
    assert report[("check_label_windows", "training_dataset")].status == "error"
    assert report[("check_label_windows", "training_dataset")].failures is None
    assert report[("check_unique", "stg_orders.order_id")].status == "error"
    assert report[("check_not_null", "shop_orders.order_id")].status == "pass"


def test_model_column_checks_report_each_declared_check(spark, sf0001):
    rows = jobs.model_column_checks(spark, sf0001).collect()
    assert {(r.model, r.column_name) for r in rows if r.check == "unique"} == {*quality.GRAIN.items(), ("dim_products", "sku"), ("dim_customers", "email")}
    by_key = {(r.model, r.column_name, r.check): r for r in rows}
    assert by_key[("fct_orders", "order_id", "unique")].status == "pass"
    assert all(r.status in ("pass", "fail") for r in rows)


def test_model_column_checks_find_wrong_rows(spark):
    models = {
        "dim_products": spark.sql("SELECT * FROM VALUES (1, 'a'), (2, 'a'), (3, NULL) AS t(product_id, sku)"),
        "daily_sales": spark.sql("SELECT 'k' AS daily_sales_key, DATE(NULL) AS order_date, STRING(NULL) AS sales_channel, -1 AS margin"),
        "customer_features": spark.sql("SELECT 'k' AS customer_cutoff_key, -1 AS revenue_last_30d, -1 AS avg_order_value_90d"),
        "training_dataset": spark.sql("SELECT * FROM VALUES ('k', 2), ('l', NULL) AS t(customer_cutoff_key, repeat_purchase_30d)"),
    }
    failed = {(r.model, r.column_name, r.check) for r in quality.model_column_checks(spark, models).collect() if r.status == "fail"}
    assert failed == {
        ("dim_products", "sku", "unique"),
        ("dim_products", "sku", "not_null"),
        ("daily_sales", "order_date", "not_null"),
        ("daily_sales", "sales_channel", "not_null"),
        ("customer_features", "revenue_last_30d", "non_negative"),
        ("customer_features", "avg_order_value_90d", "non_negative"),
        ("training_dataset", "repeat_purchase_30d", "accepted_values"),
        ("training_dataset", "repeat_purchase_30d", "not_null"),
    }
