"""Reports A, B and C over the sales fact, in the coded and the documented forms.

* A  daily_top_products: each day's products ranked by revenue, top k with ties.
* B  monthly_product_kpis (as coded: product and line grain) and
     monthly_category_kpis (as documented: category and order grain).
* C  store_outliers: store-days above trailing mean + z standard deviations,
     over the previous 30 rows or (store_outliers_calendar) 30 calendar days;
     bucketed_outliers runs the same test over simulated stores.

Windows always run after aggregation, so a window partition holds one day's
products or one store's days, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.columns import bucket_of, exact_mean, exact_sum, month_label, normalized_text, ratio
from tendero.operators.ranking import top_k_with_ties
from tendero.operators.rolling import trailing_outliers
from tendero.plans.fact import load_sales_fact
from tendero.plans.sql_fact import SALES_FACT_CTE


# ---------------------------------------------------------------- report A
def daily_product_sales(fact: DataFrame) -> DataFrame:
    """Units and exact revenue per (order_date, product_id); a null date is its own day.

    product_name depends on product_id alone, so it is carried as a grouping key:
    a string aggregate buffer would force a sort-based aggregate over all lines.
    """
    return fact.groupBy("order_date", "product_id", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("unidades"),
        exact_sum("importe_total").alias("importe_total"),
    )


def daily_product_sales_by_product(lines_orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """daily_product_sales from lines joined to orders, aggregated before the product join.

    Equal to daily_product_sales over the sales fact: grouping by product_id
    first and inner-joining the catalog to the groups drops the same unknown
    products and attaches the same names, with a join input of day-product
    groups instead of lines.
    """
    per = lines_orders.groupBy("order_date", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("unidades"),
        exact_sum("importe_total").alias("importe_total"))
    return per.join(catalog.select("product_id", "product_name"), "product_id", "inner").select(
        "order_date", "product_id", "product_name", "unidades", "importe_total")


def daily_top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """Report A: per day, products with rank <= k by revenue (ties kept, nulls last)."""
    return top_k_with_ties(daily_product_sales(fact), ["order_date"], "importe_total", k)


# ---------------------------------------------------------------- report B
def monthly_product_kpis(fact: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Report B as coded: per (mes, product_id) distinct customers, lines, mean and total.

    ``keep_counts`` keeps ``_n``, the number of non-null line revenues behind the mean.
    """
    return (fact.withColumn("mes", month_label("order_date"))
                .groupBy("mes", "product_id")
                .agg(F.count_distinct("customer_id").alias("clientes_unicos"),
                     F.count(F.lit(1)).alias("num_pedidos"),
                     F.sum("importe_total").alias("_total"),
                     F.count("importe_total").alias("_n"))
                .select("mes", "product_id", "clientes_unicos", "num_pedidos",
                        exact_mean(F.col("_total"), F.col("_n")).alias("ticket_medio"),
                        F.col("_total").cast("decimal(38,2)").alias("total_mensual"),
                        *(["_n"] if keep_counts else [])))


def monthly_product_kpis_by_product(lines_orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """monthly_product_kpis aggregated before the product join.

    Lines are first reduced to (mes, product_id, customer_id) groups; the
    catalog is joined to those, and distinct customers become a plain count of
    non-null customer groups, so no distinct aggregate is needed.
    """
    first = (lines_orders.withColumn("mes", month_label("order_date"))
             .groupBy("mes", "product_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("_lines"), F.sum("importe_total").alias("_t"),
                  F.count("importe_total").alias("_nn")))
    known = first.join(catalog.select("product_id"), "product_id", "left_semi")
    return (known.groupBy("mes", "product_id")
            .agg(F.count("customer_id").alias("clientes_unicos"),
                 F.sum("_lines").cast("bigint").alias("num_pedidos"),
                 F.sum("_t").alias("_total"), F.sum("_nn").cast("bigint").alias("_n"))
            .select("mes", "product_id", "clientes_unicos", "num_pedidos",
                    exact_mean(F.col("_total"), F.col("_n")).alias("ticket_medio"),
                    F.col("_total").cast("decimal(38,2)").alias("total_mensual")))


def orders_by(fact: DataFrame, group_cols: list, extra_keys: list[str] = ()) -> DataFrame:
    """Collapse fact lines to one row per order within each group.

    An order has one customer, store, date and payment method, so reducing lines
    to orders first leaves at most one distinct count per later aggregate and
    shrinks the data ahead of that shuffle.
    """
    return fact.groupBy(*group_cols, "order_id", *extra_keys).agg(
        F.sum("importe_total").alias("order_total"), F.count(F.lit(1)).alias("order_lines"))


def monthly_category_kpis(fact: DataFrame) -> DataFrame:
    """Report B as documented: per (mes, category) customers, orders and revenue per order.

    category is trimmed and lower-cased; two lines of one order count one order.
    """
    keyed = (fact.withColumn("mes", month_label("order_date"))
                 .withColumn("category", normalized_text("category")))
    per_order = orders_by(keyed, ["mes", "category"], ["customer_id"])
    return (per_order.groupBy("mes", "category")
                     .agg(F.count_distinct("customer_id").alias("clientes_unicos"),
                          F.count(F.lit(1)).alias("num_pedidos"),
                          exact_sum("order_total").alias("total_mensual"))
                     .select("mes", "category", "clientes_unicos", "num_pedidos",
                             ratio(F.col("total_mensual"), F.col("num_pedidos")).alias("ticket_medio"),
                             "total_mensual"))


# ---------------------------------------------------------------- report C
def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Exact revenue per (store_id, order_date) with at least one line; no zero days."""
    return (fact.filter(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
                .groupBy("store_id", "order_date")
                .agg(exact_sum("importe_total").alias("ventas_dia")))


def store_outliers(fact: DataFrame, n: int = 30, z: float = 2, frame: str = "rows",
                   keep_sums: bool = False) -> DataFrame:
    """Report C: every store-day with trailing mean, deviation and the SI/NO flag."""
    daily = store_daily_sales(fact)
    return trailing_outliers(daily, "store_id", "order_date", "ventas_dia", n=n, z=z, frame=frame,
                             keep_sums=keep_sums)


def assign_bucket(df: DataFrame, key: str, n: int = 5, seed: int = 0, col: str = "bucket") -> DataFrame:
    """Add a repeatable bucket 1..n from md5('<seed>:bucket:<key>'), independent of partitioning."""
    return df.withColumn(col, bucket_of(key, n, seed))


def line_buckets(fact: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """Repeatable bucket 1..n per line from md5('<seed>:bucket:<order_item_id>')."""
    return assign_bucket(fact, "order_item_id", n, seed).select("order_item_id", "bucket")


def bucketed_outliers(fact: DataFrame, n_buckets: int = 5, seed: int = 0, n: int = 30,
                      z: float = 2) -> DataFrame:
    """Report C over simulated stores: the line's bucket replaces its store."""
    daily = (assign_bucket(fact.filter(F.col("order_date").isNotNull()), "order_item_id", n_buckets, seed,
                           col="store_id")
                 .groupBy("store_id", "order_date")
                 .agg(exact_sum("importe_total").alias("ventas_dia")))
    return trailing_outliers(daily, "store_id", "order_date", "ventas_dia", n=n, z=z)


def revenue_reconciliation(fact: DataFrame) -> DataFrame:
    """Revenue and row counts of the fact and of reports A, B and C, one row per source.

    The five totals read the same fact with different column subsets, so Spark
    could not share one plan between them; the fact is built once and written
    as Parquet under the checkpoint folder, and all totals read that copy.
    """
    from tendero.session import materialize

    fact = materialize(fact.select("order_date", "product_id", "product_name", "customer_id", "store_id",
                                   "quantity", "importe_total"), "reconciliation_fact")

    def total(df: DataFrame, source: str, col: str) -> DataFrame:
        return df.agg(exact_sum(col).alias("revenue"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "revenue", "rows")

    dated_stored = fact.filter(F.col("order_date").isNotNull() & F.col("store_id").isNotNull())
    parts = [
        total(fact, "sales_fact", "importe_total"),
        total(daily_product_sales(fact), "daily_product_sales", "importe_total"),
        total(monthly_product_kpis(fact), "monthly_product_kpis", "total_mensual"),
        total(store_daily_sales(fact), "store_daily_sales", "ventas_dia"),
        total(dated_stored, "fact_dated_stored", "importe_total"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs
def _lines_orders_catalog(spark: SparkSession, base: str):
    from tendero.plans.fact import lines_with_orders, product_catalog
    from tendero.sources.tables import sales_inputs

    lines, headers, products = sales_inputs(spark, base)
    return lines_with_orders(lines, headers), product_catalog(products)


def daily_product_sales_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_product_sales_by_product(*_lines_orders_catalog(spark, base))


def daily_top_products_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_k_with_ties(daily_product_sales_by_product(*_lines_orders_catalog(spark, base)),
                           ["order_date"], "importe_total", k)


def monthly_product_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_product_kpis_by_product(*_lines_orders_catalog(spark, base))


def monthly_category_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_category_kpis(load_sales_fact(spark, base))


def store_daily_sales_job(spark: SparkSession, base: str) -> DataFrame:
    return store_daily_sales(load_sales_fact(spark, base))


def store_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    return store_outliers(load_sales_fact(spark, base))


def store_outliers_calendar_job(spark: SparkSession, base: str) -> DataFrame:
    return store_outliers(load_sales_fact(spark, base), frame="days")


def line_buckets_job(spark: SparkSession, base: str) -> DataFrame:
    return line_buckets(load_sales_fact(spark, base))


def bucketed_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    return bucketed_outliers(load_sales_fact(spark, base))


def revenue_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_reconciliation(load_sales_fact(spark, base))


# ---------------------------------------------------------------- check SQL
DAILY_PRODUCT_SALES_SQL = SALES_FACT_CTE + """
SELECT order_date, product_id, min(product_name) AS product_name,
       CAST(sum(quantity) AS BIGINT) AS unidades,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS importe_total
FROM fact GROUP BY order_date, product_id
"""

DAILY_TOP_PRODUCTS_SQL = """
WITH a AS (""" + DAILY_PRODUCT_SALES_SQL + """)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY order_date ORDER BY importe_total DESC NULLS LAST)
                   AS INTEGER) AS ranking
    FROM a)
WHERE ranking <= 10
"""

MONTHLY_PRODUCT_KPIS_SQL = SALES_FACT_CTE + """
SELECT strftime(order_date, '%Y-%m') AS mes, product_id,
       count(DISTINCT customer_id) AS clientes_unicos,
       count(*) AS num_pedidos,
       CAST(sum(importe_total) AS DOUBLE) / nullif(count(importe_total), 0) AS ticket_medio,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS total_mensual
FROM fact GROUP BY 1, 2
"""

MONTHLY_CATEGORY_KPIS_SQL = SALES_FACT_CTE + """
SELECT strftime(order_date, '%Y-%m') AS mes, lower(trim(category)) AS category,
       count(DISTINCT customer_id) AS clientes_unicos,
       count(DISTINCT order_id) AS num_pedidos,
       CAST(sum(importe_total) AS DOUBLE) / count(DISTINCT order_id) AS ticket_medio,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS total_mensual
FROM fact GROUP BY 1, 2
"""

STORE_DAILY_SALES_SQL = SALES_FACT_CTE + """
SELECT store_id, order_date, CAST(sum(importe_total) AS DECIMAL(38,2)) AS ventas_dia
FROM fact WHERE store_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
"""


def _outlier_sql(daily_sql: str, frame: str) -> str:
    return """
WITH d AS (""" + daily_sql + """),
w AS (
    SELECT *,
           count(ventas_dia) OVER f AS n,
           sum(CAST(ventas_dia AS DECIMAL(18,2))) OVER f AS s,
           sum(CAST(ventas_dia AS DECIMAL(18,2)) * CAST(ventas_dia AS DECIMAL(18,2))) OVER f AS q
    FROM d
    WINDOW f AS (PARTITION BY store_id ORDER BY order_date """ + frame + """)
)
SELECT store_id, order_date, coalesce(ventas_dia, 0) AS ventas_dia,
       coalesce(CAST(s AS DOUBLE) / nullif(n, 0), 0) AS media_30d,
       coalesce(CASE WHEN n > 1 THEN sqrt(greatest(CAST(n * q - s * s AS DOUBLE), 0)
                                          / CAST(n * (n - 1) AS DOUBLE)) END, 0) AS desviacion_30d,
       CASE WHEN ventas_dia IS NOT NULL AND n > 1 AND n * ventas_dia - s > 0
                 AND (n * ventas_dia - s) * (n * ventas_dia - s) * (n - 1) > 4 * n * (n * q - s * s)
            THEN 'SI' ELSE 'NO' END AS is_outlier
FROM w
"""


STORE_OUTLIERS_SQL = _outlier_sql(STORE_DAILY_SALES_SQL, "ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING")
STORE_OUTLIERS_CALENDAR_SQL = _outlier_sql(
    STORE_DAILY_SALES_SQL,
    "RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING")

LINE_BUCKETS_SQL = SALES_FACT_CTE + """
SELECT order_item_id,
       CAST(1 + (('0x' || substr(md5('0:bucket:' || CAST(order_item_id AS VARCHAR)), 1, 8))::UBIGINT % 5)
            AS INTEGER) AS bucket
FROM fact
"""

BUCKETED_DAILY_SQL = SALES_FACT_CTE + """
SELECT CAST(1 + (('0x' || substr(md5('0:bucket:' || CAST(order_item_id AS VARCHAR)), 1, 8))::UBIGINT % 5)
            AS INTEGER) AS store_id,
       order_date, CAST(sum(importe_total) AS DECIMAL(38,2)) AS ventas_dia
FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

BUCKETED_OUTLIERS_SQL = _outlier_sql(BUCKETED_DAILY_SQL, "ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING")

REVENUE_RECONCILIATION_SQL = SALES_FACT_CTE + """,
a AS (SELECT order_date, product_id, sum(importe_total) AS r FROM fact GROUP BY 1, 2),
b AS (SELECT strftime(order_date, '%Y-%m') AS mes, product_id, sum(importe_total) AS r FROM fact GROUP BY 1, 2),
c AS (SELECT store_id, order_date, sum(importe_total) AS r FROM fact
      WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT 'sales_fact' AS source, CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue, count(*) AS rows FROM fact
UNION ALL SELECT 'daily_product_sales', CAST(sum(r) AS DECIMAL(38,2)), count(*) FROM a
UNION ALL SELECT 'monthly_product_kpis', CAST(sum(r) AS DECIMAL(38,2)), count(*) FROM b
UNION ALL SELECT 'store_daily_sales', CAST(sum(r) AS DECIMAL(38,2)), count(*) FROM c
UNION ALL SELECT 'fact_dated_stored', CAST(sum(importe_total) AS DECIMAL(38,2)), count(*) FROM fact
          WHERE order_date IS NOT NULL AND store_id IS NOT NULL
"""
