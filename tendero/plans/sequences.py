"""Products that customers buy one after another on later days.

A sequence is grown one product at a time. Per customer only the earliest day on
which it is complete is kept, as any later product that could follow a later
completion can follow the earliest too. Sequences whose parts are not frequent
are never looked for.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.plans.fact import load_sales_fact
from tendero.plans.sql_fact import SALES_FACT_CTE
from tendero.session import materialize


def purchase_sequences(fact: DataFrame, length: int = 3, support: str = "0.02") -> DataFrame:
    """Sequences of up to ``length`` products bought on different days by at least ``support`` of the customers.

    Returns products in order of purchase, length, customers and support. A product may
    recur; products of one day form no longer sequence. Sales without a customer or
    date are left out.
    """
    known = fact.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    # One exchange of the sales: their days are made distinct within the groups, not before.
    days = materialize(known.groupBy("customer_id", "product_id")
                       .agg(F.array_sort(F.collect_set("order_date")).alias("dates")), "bought_days")
    total = days.select("customer_id").distinct().count()
    least = F.lit(Decimal(support) * total)

    def frequent(held):
        return held.groupBy("products").agg(F.count("*").alias("customers")).filter(F.col("customers") >= least)

    single = frequent(days.select(F.array("product_id").alias("products")))
    days = materialize(days.join(single.select(F.col("products")[0].alias("product_id")), "product_id", "left_semi"),
                       "frequent_days")
    held = days.select("customer_id", F.array("product_id").alias("products"), F.col("dates")[0].alias("complete"))
    levels = [materialize(single, "sequences_1")]
    for size in range(2, length + 1):
        last = levels[-1]
        # A longer sequence is frequent only if it is so without its first and without its last product.
        begins = last.select("products", F.slice("products", 2, size - 1).alias("shared"))
        ends = last.select(F.slice("products", 1, size - 2).alias("shared"), F.col("products")[size - 2].alias("product_id"))
        steps = begins.join(ends, "shared").select("products", "product_id")
        grown = (held.join(steps, "products").join(days, ["customer_id", "product_id"])
                 .withColumn("complete", F.get(F.filter("dates", lambda d: d > F.col("complete")), F.lit(0)))
                 .filter("complete IS NOT NULL")
                 .select("customer_id", F.concat("products", F.array("product_id")).alias("products"), "complete"))
        grown = materialize(grown, f"held_{size}")
        levels.append(materialize(frequent(grown), f"sequences_{size}"))
        held = grown.join(levels[-1].select("products"), "products", "left_semi")
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found.select("products", F.size("products").alias("length"), "customers",
                        (F.col("customers") / F.lit(float(max(total, 1)))).alias("support"))


def purchase_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    return purchase_sequences(load_sales_fact(spark, base))


PURCHASE_SEQUENCES_SQL = SALES_FACT_CTE + """,
b AS (SELECT DISTINCT customer_id AS c, product_id AS p, order_date AS d FROM fact
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT 0.02 * count(DISTINCT c) AS least, count(DISTINCT c) AS total FROM b),
f AS (SELECT p FROM b GROUP BY p HAVING count(DISTINCT c) >= (SELECT least FROM n)),
i AS (SELECT * FROM b WHERE p IN (FROM f)),
s AS (SELECT [p] AS products, c FROM i GROUP BY ALL
      UNION ALL SELECT [x.p, y.p], x.c FROM i x JOIN i y ON x.c = y.c AND y.d > x.d GROUP BY ALL
      UNION ALL SELECT [x.p, y.p, z.p], x.c FROM i x JOIN i y ON x.c = y.c AND y.d > x.d
                JOIN i z ON z.c = y.c AND z.d > y.d GROUP BY ALL)
SELECT products, CAST(len(products) AS INTEGER) AS length, count(*) AS customers,
       count(*) / CAST((SELECT total FROM n) AS DOUBLE) AS support
FROM s GROUP BY products HAVING count(*) >= (SELECT least FROM n)
"""
