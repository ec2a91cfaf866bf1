"""Hot keys: a product with a third of all lines, one order with a third of the
lines and one line copied thousands of times. Results are checked against a
brute-force pandas computation over the same rows."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tendero.plans import reports
from tendero.plans.fact import sales_fact
from tendero.schemas import ORDER_HEADERS, ORDER_LINES, PRODUCTS


def _skewed(spark, n_lines=30000):
    t0 = dt.datetime(2026, 1, 1)
    lines = (spark.range(1, n_lines + 1)
             .select(F.col("id").alias("order_item_id"),
                     F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("order_id"),
                     F.when(F.col("id") % 3 == 1, F.lit(1)).otherwise(F.col("id") % 40 + 2).alias("product_id"),
                     (F.col("id") % 5 + 1).cast("int").alias("quantity"),
                     (F.col("id") % 97 + 1).cast("decimal(15,2)").alias("unit_price"),
                     F.lit(0.1).alias("discount"), F.lit(t0).alias("loaded_at")))
    copies = (lines.filter("order_item_id = 7")
              .select("*", F.explode(F.sequence(F.lit(1), F.lit(5000))).alias("_copy")).drop("_copy"))
    headers = (spark.range(1, 503)
               .select(F.col("id").alias("order_id"), (F.col("id") % 50).alias("customer_id"),
                       (F.col("id") % 7 + 1).alias("store_id"),
                       F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 60).cast("int")).alias("order_date"),
                       F.lit("card").alias("payment_method"), F.lit(t0).alias("loaded_at")))
    products = spark.createDataFrame([(i, f"P{i}", "Hogar", Decimal("1.00")) for i in range(1, 43)], PRODUCTS)
    return (lines.unionByName(copies).select(*ORDER_LINES.fieldNames()),
            headers.select(*ORDER_HEADERS.fieldNames()), products)


def test_reports_are_right_under_hot_keys(spark):
    ol, oh, pr = _skewed(spark)
    fact = sales_fact(ol, oh, pr)
    lines = ol.toPandas().drop_duplicates("order_item_id")
    orders = oh.toPandas()
    f = lines.merge(orders[["order_id", "store_id", "order_date", "customer_id"]], on="order_id")
    f["rev"] = f.quantity * f.unit_price.map(Decimal)
    daily = f.groupby(["store_id", "order_date"]).rev.sum()
    got = {(r.store_id, r.order_date): r.ventas_dia for r in reports.store_daily_sales(fact).collect()}
    assert got == {k: v for k, v in daily.items()}
    per_day = f.groupby(["order_date", "product_id"]).rev.sum().reset_index()
    per_day["rank"] = per_day.groupby("order_date").rev.rank(method="min", ascending=False)
    want = {(r.order_date, r.product_id) for r in per_day[per_day["rank"] <= 10].itertuples()}
    assert {(r.order_date, r.product_id) for r in reports.daily_top_products(fact).collect()} == want
    f["mes"] = pd.to_datetime(f.order_date).dt.strftime("%Y-%m")
    kpis = f.groupby(["mes", "product_id"]).agg(c=("customer_id", "nunique"), n=("rev", "size"))
    got_b = {(r.mes, r.product_id): (r.clientes_unicos, r.num_pedidos)
             for r in reports.monthly_product_kpis(fact).collect()}
    assert got_b == {k: (int(v.c), int(v.n)) for k, v in kpis.iterrows()}
    assert fact.count() == len(f)
