"""Order history, account merges and revenue drivers on rows made for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tendero import schemas
from tendero.plans.order_history import order_version_history, orders_as_of
from tendero.plans.revenue_drivers import revenue_change_drivers

DELIVERED = ("batch_id long, line_no long, order_id long, customer_id long, store_id long, order_date date, "
             "payment_method string, received_at timestamp")
DAY = dt.date(2026, 3, 1)


def _at(day):
    return dt.datetime(2026, 3, day, 12)


def _headers(spark, rows):
    """Orders from (order, customer, store, day loaded)."""
    return spark.createDataFrame([(o, c, s, DAY, None, _at(t)) for o, c, s, t in rows], schemas.ORDER_HEADERS)


def _lines(spark, rows):
    """Order lines from (order, product, quantity, price)."""
    return spark.createDataFrame([(i, o, p, q, None if a is None else Decimal(a), None, _at(1))
                                  for i, (o, p, q, a) in enumerate(rows)], schemas.ORDER_LINES)


def _products(spark, categories):
    return spark.createDataFrame([(p, f"p{p}", c, None) for p, c in categories.items()], schemas.PRODUCTS)


def test_an_order_that_moves_and_returns_has_three_periods(spark):
    headers = _headers(spark, [(1, 7, 1, 1), (1, 7, 1, 1), (1, 7, 1, 2), (1, 7, 2, 3), (1, 7, 1, 5), (2, None, None, 1),
                               (2, None, None, 4)])
    # Both deliveries replace the row loaded at the same time; the later line counts.
    delivered = spark.createDataFrame([(1, 2, 1, 7, 8, DAY, None, _at(5)), (1, 3, 1, 7, 9, DAY, None, _at(5))], DELIVERED)
    plain = order_version_history(headers, delivered.limit(0)).orderBy("order_id", "valid_from").collect()
    assert [(r.order_id, r.store_id, r.valid_from, r.valid_to) for r in plain] == [
        (1, 1, _at(1), _at(3)), (1, 2, _at(3), _at(5)), (1, 1, _at(5), None), (2, None, _at(1), None)]
    history = order_version_history(headers, delivered)
    stores = {day: [r.store_id for r in orders_as_of(history, f"2026-03-0{day} 12:00:00").filter("order_id = 1").collect()]
              for day in (2, 3, 4, 5)}
    assert stores == {2: [1], 3: [2], 4: [2], 5: [9]}


def test_revenue_drivers_by_hand(spark):
    months = {1: dt.date(2025, 12, 31), 2: dt.date(2026, 1, 1), 3: dt.date(2026, 2, 3)}
    headers = spark.createDataFrame([(o, 1, 1, day, None, _at(1)) for o, day in months.items()], schemas.ORDER_HEADERS)
    lines = _lines(spark, [(1, 1, 2, "10.00"), (2, 1, 3, "12.00"),      # continues: one more unit, 2.00 dearer
                           (1, 2, 1, "5.00"), (2, 3, 1, "7.00"),        # lost, new
                           (1, 4, 2, "1.00"), (2, 4, -1, "1.00"),       # returned only: no price to compare
                           (1, 5, 1, "3.00"), (3, 1, None, "9.00"), (3, 5, 1, "4.00")])
    products = _products(spark, {1: "Toys", 2: " toys", 3: "TOYS", 4: "toys", 5: None})
    found = {(r[0], r[1]): tuple(map(float, r[2:])) for r in revenue_change_drivers(lines, headers, products).collect()}
    assert found == {
        ("2025-12", "toys"): (27, 0, 0, 0, 27, 0), ("2025-12", None): (3, 0, 0, 0, 3, 0),
        ("2026-01", "toys"): (42, 27, 10, 6, 6, -7), ("2026-01", None): (0, 3, 0, 0, 0, -3),
        ("2026-02", "toys"): (0, 42, 0, 0, 0, -42), ("2026-02", None): (4, 0, 0, 0, 4, 0)}
    for revenue, before, *parts in found.values():
        assert sum(parts) == pytest.approx(revenue - before)


def test_no_sales_have_no_drivers(spark):
    empty = _lines(spark, []), _headers(spark, []), _products(spark, {})
    assert revenue_change_drivers(*empty).count() == 0
