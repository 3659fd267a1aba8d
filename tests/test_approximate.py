"""Approximate queries stay within their stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from kassa.operators import learning as L
from kassa.operators.point_in_time import FEATURE_COLUMNS
from kassa.plans import jobs, training


def test_daily_unique_customers_within_five_percent(spark, sf001):
    approx = jobs.approx_daily_unique_customers(spark, sf001)
    exact = jobs.daily_sales(spark, sf001)
    joined = approx.join(exact, ["order_date", "sales_channel"], "full_outer")
    assert joined.filter(F.col("unique_customers").isNull() | F.col("unique_customers_approx").isNull()).count() == 0
    off = joined.filter(F.abs(F.col("unique_customers_approx") - F.col("unique_customers")) >
                        0.05 * F.col("unique_customers"))
    assert off.count() == 0
    assert joined.filter(approx.order_count != exact.order_count).count() == 0


def test_distinct_products_within_five_percent(spark, sf001):
    approx = jobs.approx_distinct_products_per_customer(spark, sf001)
    exact = jobs.customer_360(spark, sf001).select("customer_id", "distinct_products_purchased")
    joined = approx.join(exact, "customer_id", "full_outer")
    assert joined.count() == exact.count()
    zero_wrong = joined.filter((F.col("distinct_products_purchased") == 0) != (F.col("distinct_products_approx") == 0))
    assert zero_wrong.count() == 0
    off = joined.filter(F.abs(F.col("distinct_products_approx") - F.col("distinct_products_purchased")) >
                        0.05 * F.col("distinct_products_purchased"))
    assert off.count() == 0


def test_approximate_medians_rank(spark, sf001):
    tagged = training.with_split(spark, jobs.training_dataset(spark, sf001))
    train = tagged.filter("split = 'train'")
    approx = L.approximate_medians(train)
    for c in FEATURE_COLUMNS:
        v = approx[c]
        stats = train.filter(F.col(c).isNotNull()).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col(c) < v).alias("lt"), F.count_if(F.col(c) <= v).alias("le")
        ).first()
        target = (stats.n - 1) / 2
        slack = 0.01 * stats.n
        assert stats.lt - slack <= target <= stats.le - 1 + slack, c
