"""What late and corrected rows changed in months that had been closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.columns import TOTAL, as_date, month_label
from tendero.plans.fact import collapse_lines, current_orders, product_catalog
from tendero.plans.sql_fact import SALES_FACT_CTE
from tendero.sources.tables import sales_inputs

DAY_MICROS = 86_400_000_000


def _close(date: str) -> Column:
    """Midnight UTC after the last day of the month, in microseconds."""
    return F.unix_date(F.add_months(F.trunc(date, "MM"), 1)).cast("bigint") * DAY_MICROS


def month_close_restatement(order_lines: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per month and store as known when the month closed, as known today, and the difference.

    A month closes at midnight UTC on the first day of the next one; rows loaded
    at that moment or later are not in its closed figures. An order corrected
    after the close counts for its old store then and for its new one now. Lines
    are read and shuffled once, against current and closed orders together.
    """
    headers = (order_headers.withColumn("order_date", as_date(order_headers, "order_date"))
               .select("order_id", "store_id", "order_date", "loaded_at").distinct())
    # The months an order was ever dated in; for each, its latest version before the close decides.
    months = headers.filter("order_date IS NOT NULL").select(
        "order_id", month_label("order_date").alias("mes"), _close("order_date").alias("close")).distinct()
    closed = (headers.join(months, "order_id").filter(F.unix_micros("loaded_at") < F.col("close"))
              .groupBy("order_id", "mes", "close")
              .agg(F.max(F.struct("loaded_at", "store_id", "order_date")).alias("v"))
              .filter(month_label("v.order_date") == F.col("mes"))
              .select("order_id", "mes", F.col("v.store_id").alias("store_id"), "close"))
    current = current_orders(order_headers.withColumn("order_date", as_date(order_headers, "order_date"))).select(
        "order_id", month_label("order_date").alias("mes"), "store_id", F.lit(None).cast("bigint").alias("close"))
    orders = current.unionByName(closed).filter("mes IS NOT NULL AND store_id IS NOT NULL")

    lines = collapse_lines(order_lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                                              "loaded_at"))
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(26,2)")
    per_product = (lines.join(orders, "order_id")
                   .filter(F.col("close").isNull() | (F.unix_micros("loaded_at") < F.col("close")))
                   .groupBy("mes", "store_id", "product_id")
                   .agg(F.sum(F.when(F.col("close").isNotNull(), amount)).alias("closed"),
                        F.sum(F.when(F.col("close").isNull(), amount)).alias("current")))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL) for c in ("closed", "current")}
    return (per_product.join(product_catalog(products).select("product_id"), "product_id", "left_semi")
            .groupBy("mes", "store_id")
            .agg(total["closed"].alias("closed_revenue"), total["current"].alias("current_revenue"))
            .withColumn("restated", (F.col("current_revenue") - F.col("closed_revenue")).cast(TOTAL)))


def month_close_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    return month_close_restatement(*sales_inputs(spark, base))


# ------------------------------------------------------------------ check SQL
MONTH_CLOSE_RESTATEMENT_SQL = SALES_FACT_CTE + """,
months AS (SELECT DISTINCT date_trunc('month', order_date) AS m FROM order_headers WHERE order_date IS NOT NULL),
closes AS (SELECT m, strftime(m, '%Y-%m') AS mes, epoch_us(CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) AS t FROM months),
known AS (SELECT c.mes, c.t, h.order_id, h.store_id, h.order_date,
                 row_number() OVER (PARTITION BY c.mes, h.order_id ORDER BY h.loaded_at DESC) AS rn
          FROM order_headers h JOIN closes c ON epoch_us(h.loaded_at) < c.t),
sold AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
closed AS (SELECT k.mes, k.store_id, l.quantity * l.unit_price AS amount
           FROM known k JOIN sold l ON l.order_id = k.order_id AND epoch_us(l.loaded_at) < k.t
           WHERE k.rn = 1 AND strftime(k.order_date, '%Y-%m') = k.mes AND k.store_id IS NOT NULL
                 AND l.product_id IN (SELECT product_id FROM products)),
both_ AS (SELECT mes, store_id, amount AS closed, NULL AS current FROM closed
          UNION ALL
          SELECT strftime(order_date, '%Y-%m'), store_id, NULL, importe_total FROM fact
          WHERE order_date IS NOT NULL AND store_id IS NOT NULL)
SELECT mes, store_id, CAST(coalesce(sum(closed), 0) AS DECIMAL(38,2)) AS closed_revenue,
       CAST(coalesce(sum(current), 0) AS DECIMAL(38,2)) AS current_revenue,
       CAST(coalesce(sum(current), 0) - coalesce(sum(closed), 0) AS DECIMAL(38,2)) AS restated
FROM both_ GROUP BY 1, 2
"""
