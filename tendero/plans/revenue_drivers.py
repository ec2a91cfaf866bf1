"""What moved each category's revenue from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.columns import TOTAL, month_label, normalized_text
from tendero.plans.fact import lines_with_orders, product_catalog
from tendero.plans.sql_fact import SALES_FACT_CTE
from tendero.session import materialize
from tendero.sources.tables import sales_inputs


def revenue_change_drivers(order_lines: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Split each category's change in monthly revenue into volume, price, new and lost products.

    A product with positive units in both months continues: its change in units at the
    old price is volume, its change in price on the new units is price. The revenue of all
    others counts as new in the month and as lost from the one before. The four parts add
    up to the whole change. A category that stops selling gets one more row, unless the data
    end there. Lines without date, quantity or price take no part.
    """
    sold = (lines_with_orders(order_lines, order_headers)
            .filter("order_date IS NOT NULL AND quantity IS NOT NULL AND importe_total IS NOT NULL")
            .groupBy(F.trunc("order_date", "MM").alias("month"), "product_id")
            .agg(F.sum("quantity").alias("units"), F.sum("importe_total").cast(TOTAL).alias("revenue"))
            .join(product_catalog(products), "product_id")
            .select("month", normalized_text("category").alias("category"), "product_id", "units", "revenue"))
    sold = materialize(sold, "product_months")
    last = sold.agg(F.max("month")).first()[0]

    # Each product month is compared twice: with the month before it and with the month after it.
    now = sold.selectExpr("month", "category", "product_id", "units", "revenue", "0L AS old_units",
                          "CAST(0 AS decimal(38,2)) AS old_revenue")
    before = sold.selectExpr("CAST(add_months(month, 1) AS date) AS month", "category", "product_id", "0L AS units",
                             "CAST(0 AS decimal(38,2)) AS revenue", "units AS old_units", "revenue AS old_revenue")
    sums = [F.sum(c).alias(c) for c in ("units", "old_units")] + [
        F.sum(c).cast(TOTAL).alias(c) for c in ("revenue", "old_revenue")]
    compared = (now.unionByName(before).filter(F.col("month") <= F.lit(last)).groupBy("month", "category", "product_id")
                .agg(*sums).withColumn("continues", F.expr("units > 0 AND old_units > 0")))

    price, old_price = (F.col(r).cast("double") / F.col(u) for r, u in (("revenue", "units"), ("old_revenue", "old_units")))

    def total(value, continues: bool, dtype: str):
        return F.coalesce(F.sum(F.when(F.col("continues") == continues, value)), F.lit(0)).cast(dtype)

    return compared.groupBy(month_label("month").alias("mes"), "category").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("old_revenue").cast(TOTAL).alias("previous_revenue"),
        total((F.col("units") - F.col("old_units")) * old_price, True, "double").alias("volume_effect"),
        total((price - old_price) * F.col("units"), True, "double").alias("price_effect"),
        total(F.col("revenue"), False, TOTAL).alias("new_products"),
        total(-F.col("old_revenue"), False, TOTAL).alias("lost_products"))


def revenue_change_drivers_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_change_drivers(*sales_inputs(spark, base))


REVENUE_CHANGE_DRIVERS_SQL = SALES_FACT_CTE + """,
m AS (SELECT date_trunc('month', order_date) AS month, lower(trim(category)) AS category, product_id,
             sum(quantity) AS u, sum(importe_total) AS r
      FROM fact WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND importe_total IS NOT NULL GROUP BY ALL),
p AS (SELECT coalesce(n.month, o.month + INTERVAL 1 MONTH) AS month, coalesce(n.product_id, o.product_id) AS product_id,
             CASE WHEN n.product_id IS NULL THEN o.category ELSE n.category END AS category,
             coalesce(n.u, 0) AS u, coalesce(n.r, 0) AS r, coalesce(o.u, 0) AS ou, coalesce(o.r, 0) AS o_r
      FROM m n FULL JOIN m o ON n.product_id = o.product_id AND n.month = o.month + INTERVAL 1 MONTH)
SELECT strftime(month, '%Y-%m') AS mes, category, CAST(sum(r) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(o_r) AS DECIMAL(38,2)) AS previous_revenue,
       coalesce(sum((u - ou) * (o_r::DOUBLE / ou)) FILTER (u > 0 AND ou > 0), 0) AS volume_effect,
       coalesce(sum((r::DOUBLE / u - o_r::DOUBLE / ou) * u) FILTER (u > 0 AND ou > 0), 0) AS price_effect,
       CAST(coalesce(sum(r) FILTER (NOT (u > 0 AND ou > 0)), 0) AS DECIMAL(38,2)) AS new_products,
       CAST(-coalesce(sum(o_r) FILTER (NOT (u > 0 AND ou > 0)), 0) AS DECIMAL(38,2)) AS lost_products
FROM p WHERE month <= (SELECT max(month) FROM m) GROUP BY 1, 2
"""
