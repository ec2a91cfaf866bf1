"""Purchase sequences, forecasts, returns, near e-mails, customer reach and revenue shifts on rows made for the test."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendero.plans import sequences
from tendero.plans.fact import load_sales_fact
from tendero.plans.publish import published_reports
from tendero.plans.retention import customer_purchase_forecast, time_to_second_purchase
from tendero.plans.sequences import purchase_sequences
from tendero.plans.sketches import customer_reach, store_customer_sketches
from tendero.plans.store_shifts import best_cuts, store_revenue_shifts
from tendero.session import materialize

DAY = dt.date(2026, 1, 5)
FACT = ("customer_id long, order_date date, product_id long, order_id long, store_id long, order_item_id long, "
        "importe_total decimal(26,2)")


def _fact(spark, rows):
    """Sales from (customer, day, product), each an order of its own."""
    return spark.createDataFrame([(c, None if d is None else DAY + dt.timedelta(days=d), p, i, 1, i, None)
                                  for i, (c, d, p) in enumerate(rows)], FACT)


def test_sequences_equal_brute_force(spark):
    dice = random.Random(3)
    rows = [(dice.randint(1, 9), dice.randint(0, 6), dice.randint(1, 4)) for _ in range(90)] + [(None, 1, 1), (1, None, 2)]
    held = {}
    for customer in range(1, 10):
        days = sorted({(d, p) for c, d, p in rows if c == customer and d is not None})
        for size in (1, 2, 3):
            for steps in itertools.combinations(days, size):
                if all(a[0] < b[0] for a, b in zip(steps, steps[1:])):
                    held.setdefault(tuple(p for _, p in steps), set()).add(customer)
    found = {tuple(r["products"]): r["customers"] for r in purchase_sequences(_fact(spark, rows), support="0.6").collect()}
    assert found == {k: len(v) for k, v in held.items() if len(v) >= 5.4} and max(map(len, found)) == 3


def test_products_of_one_day_are_no_sequence(spark):
    rows = [(1, 0, 1), (1, 0, 2), (1, 4, 1)]
    found = {tuple(r["products"]) for r in purchase_sequences(_fact(spark, rows)).collect()}
    assert found == {(1,), (2,), (1, 1), (2, 1)}


def test_sequences_write_sales_once_for_each_customer_and_product(spark, monkeypatch):
    written = {}

    def keep(df, name):
        written[name] = materialize(df, name)
        return written[name]

    monkeypatch.setattr(sequences, "materialize", keep)
    purchase_sequences(_fact(spark, [(c, d, p) for c in range(3) for d in range(5) for p in range(2)]))
    assert written["bought_days"].count() == 3 * 2


def test_time_to_second_purchase_by_hand(spark):
    rows = [(1, 0, 1), (1, 0, 2), (1, 5, 1), (2, 5, 1), (3, 0, 1), (3, 10, 1)]
    found = [tuple(r) for r in time_to_second_purchase(_fact(spark, rows)).orderBy("days").collect()]
    assert found == [("2026-01", 5, 1, 3, pytest.approx(1 / 3)), ("2026-01", 10, 1, 1, 1.0)]


def test_forecast_learns_nothing_from_later_sales(spark, data_root):
    fact = load_sales_fact(spark, os.path.join(data_root, "sf0.001"))
    as_of = dt.date(2026, 5, 1)
    first = customer_purchase_forecast(fact, as_of).orderBy("customer_id").toPandas()
    changed = fact.filter((F.col("order_date") <= F.lit(as_of)) | (F.col("customer_id") % 2 == 0))
    second = customer_purchase_forecast(changed, as_of).orderBy("customer_id").toPandas()
    assert np.allclose(first["probability"], second["probability"], atol=1e-9) and first["probability"].between(0, 1).all()
    assert not second.loc[second["customer_id"] % 2 == 1, "bought"].any() and first["bought"].sum() > second["bought"].sum()


def test_forecast_of_a_short_history(spark):
    found = customer_purchase_forecast(_fact(spark, [(1, 0, 1), (2, 35, 1)])).collect()
    assert [tuple(r) for r in found] == [(1, 0.5, False)]
    assert customer_purchase_forecast(_fact(spark, [(None, None, 1)])).count() == 0


def test_reach_of_several_months(spark):
    rows = [(c, 30 * m + c % 7, 1) for m in range(3) for c in range(400 * m, 400 * m + 1000)] + [(None, 2, 1), (5, None, 1)]
    found = {(r["from_mes"], r["to_mes"]): r["customers_est"] for r in customer_reach(store_customer_sketches(_fact(spark, rows))).collect()}
    exact = {}
    for a, b in itertools.combinations_with_replacement(("2026-01", "2026-02", "2026-03"), 2):
        exact[a, b] = len({c for c, d, _ in rows if c is not None and d is not None
                           and a <= (DAY + dt.timedelta(days=d)).strftime("%Y-%m") <= b})
    assert found.keys() == exact.keys() and all(abs(found[k] / exact[k] - 1) < 0.05 for k in exact)


def _cheapest(values, shortest=4):
    n = len(values)
    price = 3 * np.square(np.diff(values)).mean() / 2 * np.log(n)
    best = (np.inf, None)
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if min(map(len, runs)) >= shortest:
                cost = sum(np.square(r - r.mean()).sum() for r in runs) + count * price
                if cost < best[0] - 1e-9:
                    best = (cost, [0, *cuts])
    return best[1]


def test_cuts_are_the_cheapest():
    dice = np.random.default_rng(5)
    for _ in range(30):
        values = np.repeat(dice.integers(0, 4, 4) * 3.0, 5) + dice.normal(size=20)
        assert best_cuts(values) == _cheapest(values) == best_cuts(values * 1e6)
    assert best_cuts(np.full(30, 7.1)) == [0] and best_cuts(np.arange(7.0)) == [0]


def test_a_lasting_shift_is_found_and_a_steady_store_is_whole(spark):
    rows = [(store, DAY + dt.timedelta(days=7 * week), 100 + week % 2 + (50 if store == 1 and week >= 12 else 0))
            for store in (1, 2) for week in range(-1, 25)]
    fact = spark.createDataFrame([(1, d, 1, i, s, i, v) for i, (s, d, v) in enumerate(rows)], FACT.replace("decimal(26,2)", "int"))
    fact = fact.withColumn("importe_total", F.col("importe_total").cast("decimal(26,2)"))
    found = store_revenue_shifts(fact).orderBy("store_id", "from_week").collect()
    assert [(r["store_id"], r["from_week"], r["weeks"], r["mean_revenue"], r["previous_mean"]) for r in found] == [
        (1, DAY, 12, 100.5, None), (1, DAY + dt.timedelta(days=84), 12, 150.5, 100.5), (2, DAY, 24, 100.5, None)]
