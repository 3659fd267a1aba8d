"""What was known at each monthly cutoff, worked out by hand from a small made-up shop.

Orders run from 1 January to 1 July 2025, so the cutoffs are 1 April (90 days later), 1 May
and 1 June (whose 30 days end on the last order date).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from kassa.operators import checks, customer_history, point_in_time
from kassa.operators.point_in_time import AUDIT_COLUMNS, FEATURE_COLUMNS
from kassa.plans.inputs import Warehouse
from kassa.session import prepare_session
from tests.shop import landed

LOADED = "2025-07-02"
APRIL, MAY, JUNE = (dt.date(2025, m, 1) for m in (4, 5, 6))


def row(time: str, **values) -> dict:
    return {"loaded": LOADED, "time": time, **values}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    prepare_session(spark)
    orders = [
        row("2025-01-01", order_id=90, customer_id=2, order_status="cancelled"),
        row("2025-07-01", order_id=91, customer_id=2, order_status="pending"),
        row("2025-03-02", order_id=1),  # 30 days before April's cutoff, 91 before June's
        row("2025-03-20", order_id=2, updated_at="2025-04-10"),  # changed after April's cutoff
        row("2025-04-15", order_id=3),  # paid at the second attempt, after May's cutoff
        row("2025-05-03", order_id=4),  # 29 days before June's cutoff
        row("2025-03-10", order_id=5, customer_id=99),  # its customer is unknown
        row("2025-03-11", order_id=6, order_status="cancelled"),
    ]
    lines = [
        row("2025-03-02", order_item_id=11, order_id=1, quantity=2, discount_amount="2.00"),
        row("2025-03-20", order_item_id=12, order_id=2),
        row("2025-04-15", order_item_id=13, order_id=3, quantity=3),
        row("2025-05-03", order_item_id=14, order_id=4, quantity=2),
        row("2025-03-10", order_item_id=15, order_id=5),
        row("2025-03-11", order_item_id=16, order_id=6),
    ]
    payments = [
        row("2025-03-02", payment_id=21, order_id=1, amount="18.00"),
        row("2025-03-20", payment_id=22, order_id=2),
        row("2025-04-15", payment_id=23, order_id=3, amount="30.00", payment_status="failed"),
        row("2025-05-02", payment_id=24, order_id=3, amount="30.00"),
        row("2025-05-03", payment_id=25, order_id=4, amount="20.00"),
        row("2025-03-10", payment_id=26, order_id=5),
    ]
    returns = [
        row("2025-04-20", return_id=31, order_item_id=11, refund_amount="9.00", updated_at="2025-05-05"),
        row("2025-05-20", return_id=32, order_item_id=14, refund_amount="10.00"),
        row("2025-06-02", return_id=33, order_item_id=14, refund_amount="10.00"),  # after the last cutoff
    ]
    tables = landed(
        spark,
        shop_customers=[row("2025-01-01", customer_id=1), row("2025-01-01", customer_id=2)],
        catalog_products=[row("2025-01-01", product_id=1)],
        shop_orders=orders,
        order_lines=lines,
        payment_attempts=payments,
        item_returns=returns,
    )
    return Warehouse(tables, store=str(tmp_path_factory.mktemp("models")))


def test_cutoffs(shop):
    found = sorted(tuple(r) for r in shop.prediction_cutoffs.collect())
    first, last = dt.date(2025, 1, 1), dt.date(2025, 7, 1)
    assert found == [(APRIL, first, last, dt.date(2025, 5, 1)), (MAY, first, last, dt.date(2025, 5, 31)), (JUNE, first, last, last)]


def test_orders_known(shop):
    found = point_in_time.qualifying_orders_as_of(shop.calendar, shop.orders_enriched, shop.stg_payments).collect()
    known = {c: sorted(r.order_id for r in found if r.prediction_cutoff_date == c) for c in (APRIL, MAY, JUNE)}
    assert known == {APRIL: [1, 5], MAY: [1, 2, 5], JUNE: [1, 2, 3, 4, 5]}
    assert len(found) == 10


def test_returns_known(shop):
    found = sorted(tuple(r) for r in point_in_time.returns_as_of(shop.calendar, shop.stg_returns).collect())
    assert found == [
        (JUNE, 11, 1, D("9.00"), dt.date(2025, 4, 20), dt.date(2025, 5, 5)),
        (JUNE, 14, 1, D("10.00"), dt.date(2025, 5, 20), dt.date(2025, 5, 20)),
    ]


def test_order_revenue_counts_known_refunds_only(shop):
    found = point_in_time.orders_as_of(shop.calendar, shop.orders_enriched, shop.stg_payments, shop.stg_returns, shop.order_item_financials)
    money = {(r.prediction_cutoff_date, r.order_id): (r.units, r.returned_quantity, r.net_sales, r.post_refund_revenue) for r in found.collect()}
    assert len(money) == 10
    assert money[APRIL, 1] == money[MAY, 1] == (2, 0, D("18.00"), D("18.00"))
    assert money[JUNE, 1] == (2, 1, D("18.00"), D("9.00"))
    assert money[JUNE, 4] == (2, 1, D("20.00"), D("10.00"))


def test_payment_success(shop):
    found = point_in_time.payment_success_rate_90d(shop.calendar, shop.stg_orders, shop.stg_payments).collect()
    assert {(r.customer_id, r.prediction_cutoff_date): r.successful_payment_rate_90d for r in found} == {
        (1, APRIL): D("1.0000"),
        (1, MAY): D("0.6667"),  # the second attempt of order 3 is still to come
        (1, JUNE): D("0.7500"),  # order 1 has left the window
        **{(99, c): D("1.0000") for c in (APRIL, MAY, JUNE)},
    }


def test_features(shop):
    found = {(r.customer_id, r.prediction_cutoff_date): r for r in shop.feature_panel(with_label=False).collect()}
    assert sorted(found) == [(1, APRIL), (1, MAY), (1, JUNE)]
    expected = {
        APRIL: "90 30 0 1 1 0 2 0.00 18.00 18.00 18.00 18.00 1.0000 1.0000 0 0.0000 1.0000",
        MAY: "120 42 0 2 2 0 3 0.00 28.00 28.00 14.00 14.00 0.5000 0.5000 0 0.0000 0.6667",
        JUNE: "151 29 1 3 4 2 6 10.00 50.00 59.00 16.67 14.75 0.0000 0.2500 1 0.1667 0.7500",
    }
    for cutoff, values in expected.items():
        assert {c: str(found[1, cutoff][c]) for c in FEATURE_COLUMNS} == dict(zip(FEATURE_COLUMNS, values.split(), strict=True))
    day = dt.date(2025, 5, 3)
    assert [found[1, JUNE][c] for c in AUDIT_COLUMNS] == [day, day, dt.date(2025, 5, 20), dt.date(2025, 5, 20), day, day]
    assert found[1, MAY].latest_feature_return_date is None


def test_any_day_as_the_only_cutoff(shop):
    """On a month start the features are those of the monthly cutoff; a day later one more order is paid."""
    end = dt.date(2025, 7, 1)
    monthly = shop.feature_panel(with_label=False).filter(f"prediction_cutoff_date = DATE '{JUNE}'").collect()
    assert shop.feature_panel(False, point_in_time.LiveCutoff(JUNE, JUNE, end)).collect() == monthly
    day = dt.date(2025, 5, 2)
    (found,) = shop.feature_panel(False, point_in_time.LiveCutoff(day, day, end)).collect()
    assert (found.prediction_cutoff_date, found.orders_lifetime_before_cutoff, found.days_since_last_order) == (day, 3, 17)
    assert point_in_time.LiveCutoff.of(shop.stg_orders).last_cutoff == end


def test_customers_at_every_month_end(shop):
    found = customer_history.customer_360_history(
        shop.dim_customers, shop.stg_orders, shop.orders_enriched, shop.stg_payments, shop.stg_returns, shop.order_item_financials
    ).collect()
    ends = [dt.date(2025, m, d) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30), (5, 31), (6, 30))]
    assert sorted((r.customer_id, r.month_end) for r in found) == [(c, end) for c in (1, 2) for end in ends]
    values = {(r.customer_id, r.month_end): " ".join(map(str, r[5:])) for r in found}
    nothing = "0 0 0 0.00 0.00 0.00 0.00 0.00 0.00 0.00 None None None 0 0 0 0 0 0.0000"
    assert {values[2, end] for end in ends} | {values[1, end] for end in ends[:2]} == {nothing}
    assert [values[1, end] for end in ends[2:]] == [
        "1 2 0 20.00 2.00 18.00 0.00 18.00 10.00 18.00 2025-03-02 2025-03-02 29 1 1 0 1 0 0.0000",
        "2 3 0 30.00 2.00 28.00 0.00 28.00 16.00 14.00 2025-03-02 2025-03-20 41 2 1 0 1 0 0.0000",
        "4 8 2 80.00 2.00 78.00 19.00 59.00 27.00 14.75 2025-03-02 2025-05-03 28 4 1 2 1 2 0.2500",
        "4 8 3 80.00 2.00 78.00 29.00 49.00 17.00 12.25 2025-03-02 2025-05-03 58 4 1 2 1 3 0.3750",
    ]


def test_leaks_and_wrong_rates_are_found(spark):
    prepare_session(spark)
    columns = ", ".join(f"{c} date" for c in AUDIT_COLUMNS)
    rows = [("same day", MAY, *[MAY] * 6), ("nothing known", MAY, *[None] * 6)]
    rows += [(c, MAY, *[dt.date(2025, 5, 2) if c == other else APRIL for other in AUDIT_COLUMNS]) for c in AUDIT_COLUMNS]
    features = spark.createDataFrame(rows, f"customer_cutoff_key string, prediction_cutoff_date date, {columns}")
    assert sorted(r[0] for r in checks.check_no_future_events(features).collect()) == sorted(AUDIT_COLUMNS)

    rates = checks.FEATURE_RATES
    rows = [("bounds", 0.0, 1.0, 0.0, 1.0), ("missing", *[None] * 4)]
    rows += [(f"{c} {x}", *[x if c == other else 0.5 for other in rates]) for c in rates for x in (-0.1, 1.1)]
    features = spark.createDataFrame(rows, "customer_cutoff_key string, " + ", ".join(f"{c} double" for c in rates))
    assert {r[0] for r in checks.check_feature_rates(features).collect()} == {r[0] for r in rows[2:]}

    training = spark.createDataFrame([("ends in time", MAY, MAY), ("ends late", JUNE, MAY)],
                                     "customer_cutoff_key string, observation_end_date date, dataset_observation_end_date date")
    assert [r[0] for r in checks.check_label_windows(training).collect()] == ["ends late"]
