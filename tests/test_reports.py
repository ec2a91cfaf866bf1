"""Hand-worked cases for the sales fact and reports A, B and C."""

import datetime as dt
from decimal import Decimal

import pytest

from tendero.plans import reports
from tendero.plans.fact import current_orders, sales_fact
from tendero.schemas import ORDER_HEADERS, ORDER_LINES, PRODUCTS

D = Decimal
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _tables(spark, orders, lines, products):
    oh = spark.createDataFrame(
        [(o, c, s, d, "card", T0) for o, c, s, d in orders], ORDER_HEADERS)
    ol = spark.createDataFrame(
        [(i, o, p, q, D(u), disc, T0) for i, o, p, q, u, disc in lines], ORDER_LINES)
    pr = spark.createDataFrame(products, PRODUCTS)
    return ol, oh, pr


@pytest.fixture()
def small_fact(spark):
    orders = [(1, 1, 1, dt.date(2024, 1, 31)), (2, 1, 1, dt.date(2024, 1, 31)),
              (3, 2, 1, dt.date(2024, 2, 1)), (4, 3, 1, dt.date(2024, 2, 1))]
    lines = [(1, 1, 1, 2, "10.00", 0.2), (2, 1, 1, 1, "10.00", 0.0), (3, 2, 1, 1, "5.00", 0.0),
             (4, 2, 2, 1, "35.00", 0.0), (5, 3, 2, 3, "1.50", 0.0),
             (6, 99, 1, 1, "9.00", 0.0),   # orphan line: order 99 does not exist
             (7, 3, 99, 1, "9.00", 0.0)]   # unknown product 99
    products = [(1, "HOG-AAAA0001", "Hogar", D("12.00")), (2, "HOG-AAAA0002", "Hogar", D("40.00"))]
    return sales_fact(*_tables(spark, orders, lines, products))


def test_fact_drops_orphans_and_unknown_products(small_fact):
    got = sorted(r.importe_total for r in small_fact.collect())
    assert got == [D("4.50"), D("5.00"), D("10.00"), D("20.00"), D("35.00")]


def test_report_a_ties_share_rank(small_fact):
    rows = {(r.order_date.isoformat(), r.product_id): (r.unidades, r.importe_total, r.ranking)
            for r in reports.daily_top_products(small_fact).collect()}
    assert rows == {("2024-01-31", 1): (4, D("35.00"), 1), ("2024-01-31", 2): (1, D("35.00"), 1),
                    ("2024-02-01", 2): (3, D("4.50"), 1)}


def test_report_b_counts_lines_and_splits_months(small_fact):
    rows = {(r.mes, r.product_id): (r.clientes_unicos, r.num_pedidos, round(r.ticket_medio, 2), r.total_mensual)
            for r in reports.monthly_product_kpis(small_fact).collect()}
    assert rows == {("2024-01", 1): (1, 3, 11.67, D("35.00")), ("2024-01", 2): (1, 1, 35.0, D("35.00")),
                    ("2024-02", 2): (1, 1, 4.5, D("4.50"))}


def test_report_b_by_category_counts_orders(small_fact):
    rows = {(r.mes, r.category): (r.clientes_unicos, r.num_pedidos, r.ticket_medio, r.total_mensual)
            for r in reports.monthly_category_kpis(small_fact).collect()}
    assert rows == {("2024-01", "hogar"): (1, 2, 35.0, D("70.00")), ("2024-02", "hogar"): (1, 1, 4.5, D("4.50"))}


def test_tie_at_the_cut_off_returns_eleven_rows(spark):
    revenue = [120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 20]
    orders = [(1, 1, 1, dt.date(2024, 5, 1))]
    lines = [(i + 1, 1, i + 1, 1, f"{v}.00", 0.0) for i, v in enumerate(revenue)]
    products = [(i + 1, f"P{i + 1}", "Hogar", D("1.00")) for i in range(len(revenue))]
    top = reports.daily_top_products(sales_fact(*_tables(spark, orders, lines, products)))
    ranks = sorted(r.ranking for r in top.collect())
    assert ranks == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]


def _daily(spark, values, dates=None):
    start = dt.date(2024, 1, 1)
    dates = dates or [start + dt.timedelta(days=i) for i in range(len(values))]
    return spark.createDataFrame([(1, d, D(str(v))) for d, v in zip(dates, values)],
                                 "store_id bigint, order_date date, ventas_dia decimal(38,2)")


OUTLIER_CASES = [
    ("no history", [10], 0.0, 0.0, "NO"),
    ("flag before fill", [10, 100], 10.0, 0.0, "NO"),
    ("constant history, same value", [10, 10, 10], 10.0, 0.0, "NO"),
    ("constant history, small rise", [10, 10, 10, 11], 10.0, 0.0, "SI"),
    ("on the threshold", [100, 110, 90, 120], 100.0, 10.0, "NO"),
    ("just above it", [100, 110, 90, "120.01"], 100.0, 10.0, "SI"),
    ("drop, one-sided test", [100, 110, 90, 1], 100.0, 10.0, "NO"),
    ("spike still in the frame", [1000] + [10] * 30, 43.0, 180.75, "NO"),
    ("spike has left the frame", [1000] + [10] * 31, 10.0, 0.0, "NO"),
]


def test_current_orders_latest_version_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, 10, 1, dt.date(2024, 1, 1), "card", t1), (1, 10, 1, dt.date(2024, 1, 1), "card", t1),
            (1, 10, 2, dt.date(2024, 1, 1), "cash", t2), (2, None, None, None, None, t1)]
    cur = {r.order_id: r for r in current_orders(spark.createDataFrame(rows, ORDER_HEADERS)).collect()}
    assert (cur[1].store_id, cur[1].payment_method, cur[1].versions) == (2, "cash", 2)
    assert (cur[2].customer_id, cur[2].versions) == (None, 1)


def test_bucket_hash_matches_md5(spark, small_fact):
    import hashlib

    got = {r.order_item_id: r.bucket for r in reports.line_buckets(small_fact).collect()}
    for item, bucket in got.items():
        h = int(hashlib.md5(f"0:bucket:{item}".encode()).hexdigest()[:8], 16)
        assert bucket == 1 + h % 5


def test_report_a_plan_limits_before_the_shuffle(spark, small_fact):
    plan = reports.daily_top_products(small_fact)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_aggregating_before_the_product_join_gives_the_same_reports(spark, data_root):
    import os

    from tendero.plans.fact import lines_with_orders, product_catalog
    from tendero.sources.tables import sales_inputs

    lines, headers, products = sales_inputs(spark, os.path.join(data_root, "odd"))
    fact = sales_fact(lines, headers, products)
    lo, catalog = lines_with_orders(lines, headers), product_catalog(products)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)
    assert rows(reports.daily_product_sales_by_product(lo, catalog)) == rows(reports.daily_product_sales(fact))
    assert rows(reports.monthly_product_kpis_by_product(lo, catalog)) == rows(reports.monthly_product_kpis(fact))
