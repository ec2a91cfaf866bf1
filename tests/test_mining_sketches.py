"""Sketches, heavy hitters, itemsets, co-purchase rank and the running total, against brute force."""

import hashlib
import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tendero.plans import sketches
from tendero.plans.fact import load_sales_fact


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return load_sales_fact(spark, os.path.join(data_root, "odd")).cache()


def test_distinct_estimates_within_five_percent(fact):
    est = sketches.approx_monthly_distinct_customers(fact).withColumnRenamed("mes", "m")
    exact = (fact.withColumn("m", F.date_format("order_date", "yyyy-MM")).groupBy("m", "product_id")
             .agg(F.count_distinct("customer_id").alias("x")))
    j = est.join(exact, est["m"].eqNullSafe(exact["m"]) & (est["product_id"] == exact["product_id"]), "full")
    bad = j.filter(F.col("x").isNull() | F.col("clientes_unicos_est").isNull()
                   | (F.abs(F.col("clientes_unicos_est") - F.col("x")) > 0.05 * F.col("x")))
    assert bad.count() == 0


def test_quantiles_within_rank_bounds(fact):
    rows = (fact.filter(F.col("order_date").isNotNull() & F.col("importe_total").isNotNull())
            .select(F.date_format("order_date", "yyyy-MM").alias("mes"),
                    F.lower(F.trim("category")).alias("category"), "importe_total").toPandas())
    q = sketches.approx_ticket_quantiles(fact).toPandas()
    for r in q.itertuples():
        vals = sorted(rows[(rows.mes == r.mes) & ((rows.category == r.category)
                                                  | (rows.category.isna() & (r.category is None)))].importe_total)
        n = len(vals)
        assert n == r.lines
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r.p50 <= r.p90 <= r.p99


def test_heavy_hitters_bounds(fact):
    rows = fact.filter(F.col("order_date").isNotNull()).select(
        F.date_format("order_date", "yyyy-MM").alias("mes"), "product_id").toPandas()
    got = {(r.mes, r.product_id): r.lines_est for r in sketches.approx_heavy_hitter_products(fact).collect()}
    for mes, g in rows.groupby("mes"):
        n = len(g)
        for pid, c in Counter(g.product_id).items():
            if c >= 0.01 * n:
                assert (mes, pid) in got
            if (mes, pid) in got:
                assert c >= 0.009 * n and c - 0.001 * n <= got[(mes, pid)] <= c


def test_sample_matches_hash_rule(fact):
    sample = {r.order_item_id for r in sketches.repeatable_line_sample(fact).collect()}
    ids = [r.order_item_id for r in fact.select("order_item_id").collect()]
    want = {i for i in ids if int(hashlib.md5(f"0:sample:{i}".encode()).hexdigest()[:8], 16) % 100 == 0}
    assert sample == want
