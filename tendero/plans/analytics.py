"""Store, category, payment, customer and basket analytics over the sales fact.

Distinct counts are rewritten where the grain allows it: an order has one
customer, store, date and payment method, so lines are first collapsed to one
row per order (a map-side combined aggregate) and the report then counts rows
instead of distinct order ids. That leaves at most one distinct aggregate per
report and avoids Spark's ``Expand`` fan-out for multiple distinct columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.columns import TOTAL, exact_mean, exact_sum, month_label, normalized_text, ratio
from tendero.operators.ranking import top_k_with_ties
from tendero.operators.running import running_total
from tendero.plans.fact import load_sales_fact
from tendero.plans.reports import store_daily_sales, store_outliers
from tendero.plans.sql_fact import SALES_FACT_CTE
from tendero.session import materialize
from tendero.sources.tables import read_table

PAYMENT_METHODS = ["card", "cash", "transfer", "wallet", "voucher"]


def _dated(fact: DataFrame, *required: str) -> DataFrame:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return fact.filter(cond)


def _per_order(df: DataFrame, keys: list[str], carry: list[str] = ()) -> DataFrame:
    """One row per (keys, order_id) with the order's exact revenue and line count."""
    return df.groupBy(*keys, "order_id", *carry).agg(
        F.sum("importe_total").alias("order_total"),
        F.count(F.lit(1)).alias("order_lines"))


# ------------------------------------------------------------------ stores
def monthly_store_kpis(fact: DataFrame) -> DataFrame:
    """Per (mes, store_id): distinct customers, orders, lines, revenue, revenue per order."""
    orders = _per_order(_dated(fact, "store_id", "order_date").withColumn("mes", month_label("order_date")),
                        ["mes", "store_id"], ["customer_id"])
    return (orders.groupBy("mes", "store_id")
                  .agg(F.count_distinct("customer_id").alias("clientes_unicos"),
                       F.count(F.lit(1)).alias("num_pedidos"),
                       F.sum("order_lines").cast("bigint").alias("lines"),
                       exact_sum("order_total").alias("total_mensual"))
                  .withColumn("ticket_medio", ratio(F.col("total_mensual"), F.col("num_pedidos"))))


def store_month_top_products(fact: DataFrame, k: int = 5, catalog: DataFrame | None = None) -> DataFrame:
    """Each store's k best products by revenue per month, ties kept.

    With ``catalog`` the input is lines joined to orders (not yet to products):
    they are aggregated per (mes, store_id, product_id) first and the catalog is
    semi-joined to the groups, which drops the same unknown products.
    """
    per = (_dated(fact, "store_id", "order_date").withColumn("mes", month_label("order_date"))
           .groupBy("mes", "store_id", "product_id")
           .agg(F.sum("quantity").cast("bigint").alias("unidades"),
                exact_sum("importe_total").alias("importe_total")))
    if catalog is not None:
        per = per.join(catalog.select("product_id"), "product_id", "left_semi").select(
            "mes", "store_id", "product_id", "unidades", "importe_total")
    return top_k_with_ties(per, ["mes", "store_id"], "importe_total", k)


def store_rolling_7d_revenue(fact: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of the trailing ``days`` calendar days ending on each store sale day."""
    daily = store_daily_sales(fact)
    w = (Window.partitionBy("store_id").orderBy(F.unix_date("order_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("store_id", "order_date",
                        F.sum("ventas_dia").over(w).cast(TOTAL).alias("revenue_7d"),
                        F.count(F.lit(1)).over(w).cast("int").alias("sale_days_7d"))


def store_weekly_sales(fact: DataFrame) -> DataFrame:
    """Revenue, orders and sale days per store and Monday-based week."""
    keyed = (_dated(fact, "store_id", "order_date")
             .withColumn("week_start", F.date_trunc("week", F.col("order_date")).cast("date")))
    orders = _per_order(keyed, ["store_id", "week_start"], ["order_date"])
    return (orders.groupBy("store_id", "week_start")
                  .agg(exact_sum("order_total").alias("revenue"),
                       F.count(F.lit(1)).alias("orders"),
                       F.count_distinct("order_date").cast("int").alias("sale_days")))


def store_outlier_summary(fact: DataFrame) -> DataFrame:
    """Per store and month: sale days, flagged days, largest flagged revenue, share."""
    flagged = F.col("is_outlier") == "SI"
    return (store_outliers(fact).withColumn("mes", month_label("order_date"))
            .groupBy("store_id", "mes")
            .agg(F.count(F.lit(1)).alias("sale_days"),
                 F.sum(F.when(flagged, 1).otherwise(0)).cast("bigint").alias("outlier_days"),
                 F.max(F.when(flagged, F.col("ventas_dia"))).alias("max_outlier_sales"))
            .withColumn("outlier_share", ratio(F.col("outlier_days"), F.col("sale_days"))))


def store_payment_pivot(fact: DataFrame) -> DataFrame:
    """Revenue per store with one column per payment method plus 'other'."""
    pm = normalized_text("payment_method")
    zero = F.lit(0).cast(TOTAL)
    cols = [F.coalesce(exact_sum(F.when(pm == m, F.col("importe_total"))), zero).alias(m)
            for m in PAYMENT_METHODS]
    other = F.coalesce(exact_sum(F.when(pm.isNull() | ~pm.isin(*PAYMENT_METHODS),
                                        F.col("importe_total"))), zero).alias("other")
    return _dated(fact, "store_id").groupBy("store_id").agg(*cols, other)


def city_monthly_revenue(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, orders and active stores per month and store town."""
    towns = stores.select("store_id", "city").dropDuplicates(["store_id"])
    keyed = (_dated(fact, "order_date").join(towns, "store_id", "inner")
             .withColumn("mes", month_label("order_date")))
    orders = _per_order(keyed, ["mes", "city"], ["store_id"])
    return (orders.groupBy("mes", "city")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.count_distinct("store_id").alias("stores"),
                       exact_sum("order_total").alias("revenue")))


# ------------------------------------------------------------------ categories, payment, discount
def category_daily_revenue(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per sale day and normalised category."""
    return (fact.withColumn("category", normalized_text("category"))
                .groupBy("order_date", "category")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("quantity").cast("bigint").alias("unidades"),
                     exact_sum("importe_total").alias("importe_total")))


def daily_top_categories(fact: DataFrame, k: int = 3) -> DataFrame:
    """Each day's k leading categories by revenue, ties kept."""
    per = category_daily_revenue(fact).select("order_date", "category", "importe_total")
    return top_k_with_ties(per, ["order_date"], "importe_total", k)


def payment_method_monthly_mix(fact: DataFrame) -> DataFrame:
    """Orders, revenue and revenue share per month and normalised payment method."""
    keyed = (_dated(fact, "order_date").withColumn("mes", month_label("order_date"))
             .withColumn("payment_method", normalized_text("payment_method")))
    per = (_per_order(keyed, ["mes", "payment_method"])
           .groupBy("mes", "payment_method")
           .agg(F.count(F.lit(1)).alias("orders"), exact_sum("order_total").alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("mes"))
    return per.withColumn("revenue_share", ratio(F.col("revenue"), month_total))


def discount_band(col: str = "discount"):
    """Discount band label: '0-5', '5-10', '10-15', '15-20', '20+' or 'none'."""
    d = F.col(col)
    return (F.when(d.isNull(), "none").when(d < 0.05, "0-5").when(d < 0.10, "5-10")
             .when(d < 0.15, "10-15").when(d < 0.20, "15-20").otherwise("20+"))


def discount_band_revenue(fact: DataFrame) -> DataFrame:
    """Lines, revenue and mean discount per month and discount band.

    The mean discount is an exact decimal sum divided once, so it does not
    depend on the order in which partitions are added up.
    """
    return (_dated(fact, "order_date").withColumn("mes", month_label("order_date"))
            .withColumn("band", discount_band())
            .groupBy("mes", "band")
            .agg(F.count(F.lit(1)).alias("lines"),
                 exact_sum("importe_total").alias("revenue"),
                 exact_mean(F.sum(F.col("discount").cast("decimal(38,6)")), F.count("discount"))
                 .alias("mean_discount")))


def store_category_elasticity(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per store, category and discount band, to size promotions.

    revenue_response is the revenue per line relative to band '0-5' of the same
    store and category: above 1, the discount sold more than it cost. It is null
    where that band has no lines or no positive revenue. Lines without a store,
    a revenue or a discount of at least 0 are left out.
    """
    per = (fact.filter("store_id IS NOT NULL AND importe_total IS NOT NULL AND discount >= 0 AND NOT isnan(discount)")
           .withColumn("category", normalized_text("category")).withColumn("band", discount_band())
           .groupBy("store_id", "category", "band")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                exact_sum("importe_total").alias("revenue"),
                exact_mean(F.sum(F.col("discount").cast("decimal(38,6)")), F.count("discount")).alias("mean_discount")))
    per_line = ratio(F.col("revenue"), F.col("lines"))
    lowest = F.max(F.when((F.col("band") == "0-5") & (F.col("revenue") > 0), per_line)).over(
        Window.partitionBy("store_id", "category"))
    return per.withColumn("revenue_response", ratio(per_line, lowest))


def month_category_product_rollup(fact: DataFrame) -> DataFrame:
    """Revenue and lines per (mes, category, product), (mes, category), mes and in total.

    The finest level is aggregated first, so the rollup's row expansion runs
    over aggregated groups rather than over raw lines.
    """
    finest = (fact.withColumn("mes", month_label("order_date"))
                  .withColumn("category", normalized_text("category"))
                  .groupBy("mes", "category", "product_id")
                  .agg(F.sum("importe_total").alias("_rev"), F.count(F.lit(1)).alias("_lines")))
    rolled = finest.rollup("mes", "category", "product_id").agg(
        (F.lit(3) - F.grouping("mes") - F.grouping("category") - F.grouping("product_id"))
        .cast("int").alias("level"),
        exact_sum("_rev").alias("revenue"),
        F.sum("_lines").cast("bigint").alias("lines"))
    return rolled.select("level", "mes", "category", "product_id", "revenue", "lines")


def category_monthly_share(fact: DataFrame) -> DataFrame:
    """Each category's share of a month's revenue and orders, and its change on the previous month.

    An order counts once per category it holds, so order shares of a month can
    add up to more than 1. share_change is the revenue share minus the
    category's share in the previous calendar month, null if it sold nothing then.
    """
    keyed = (_dated(fact, "order_date").withColumn("mes", month_label("order_date"))
             .withColumn("category", normalized_text("category")))
    orders = materialize(_per_order(keyed, ["mes", "category"]), "category_orders")
    per = (orders.groupBy("mes", "category")
           .agg(exact_sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    month = Window.partitionBy("mes")
    orders_in_month = orders.groupBy("mes").agg(F.count_distinct("order_id").alias("_month_orders"))
    shares = (per.join(orders_in_month, "mes")
              .withColumn("revenue_share", ratio(F.col("revenue"), F.sum("revenue").over(month)))
              .withColumn("order_share", ratio(F.col("orders"), F.col("_month_orders"))))
    trend = Window.partitionBy("category").orderBy("mes")
    previous = month_label(F.add_months(F.to_date("mes", "yyyy-MM"), -1))
    change = F.when(F.lag("mes").over(trend) == previous, F.col("revenue_share") - F.lag("revenue_share").over(trend))
    return shares.select("mes", "category", "revenue", "orders", "revenue_share", "order_share",
                         change.alias("share_change"))


# ------------------------------------------------------------------ customers
def customer_monthly_spend(fact: DataFrame) -> DataFrame:
    """Orders, lines and spend per customer and month."""
    keyed = _dated(fact, "customer_id", "order_date").withColumn("mes", month_label("order_date"))
    return (_per_order(keyed, ["customer_id", "mes"])
            .groupBy("customer_id", "mes")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_lines").cast("bigint").alias("lines"),
                 exact_sum("order_total").alias("spend")))


def customer_rfm(fact: DataFrame, as_of=None) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value per customer."""
    rows = _dated(fact, "customer_id", "order_date")
    per = (_per_order(rows, ["customer_id"], ["order_date"])
           .groupBy("customer_id")
           .agg(F.max("order_date").alias("last_order_date"),
                F.count(F.lit(1)).alias("frequency"),
                exact_sum("order_total").alias("monetary")))
    if as_of is None:
        per = materialize(per, "customer_values")
        as_of = per.agg(F.max("last_order_date")).first()[0]
    ref = F.lit(as_of).cast("date")
    return per.select("customer_id", "last_order_date",
                      F.datediff(ref, F.col("last_order_date")).cast("int").alias("recency_days"),
                      "frequency", "monetary")


def customer_repeat_interval(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days between a customer's consecutive orders: median, mean, and the next expected order.

    Orders are placed in one global order by (customer_id, order_date,
    order_id) and each takes its predecessor's date without a per-customer
    window (see previous_in_order), so a customer with a large share of all
    orders never sits in one task; the median comes from mergeable
    percentile_approx summaries. Customers with a single order get null gaps.
    """
    from tendero.operators.running import previous_in_order

    orders = (_dated(fact, "customer_id", "order_date")
              .select("customer_id", "order_id", "order_date").distinct())
    prev = previous_in_order(orders, [F.col("customer_id"), F.col("order_date"), F.col("order_id")],
                             "customer_id", "order_date", "prev_date")
    gaps = prev.withColumn("gap", F.datediff("order_date", "prev_date"))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("gap", 0.5, accuracy).cast("int").alias("median_gap_days"),
        exact_mean(F.sum("gap"), F.count("gap")).alias("mean_gap_days"),
        F.max("order_date").alias("last_order_date"))
    return per.withColumn("next_order_expected", F.date_add("last_order_date", F.col("median_gap_days")))


def _customer_months(fact: DataFrame) -> DataFrame:
    """One row per (customer_id, mes) with revenue, plus the customer's first month."""
    cm = (_dated(fact, "customer_id", "order_date").withColumn("mes", month_label("order_date"))
          .groupBy("customer_id", "mes").agg(F.sum("importe_total").alias("revenue")))
    return cm.withColumn("first_mes", F.min("mes").over(Window.partitionBy("customer_id")))


def new_vs_returning_monthly(fact: DataFrame) -> DataFrame:
    """Per month: buying customers split into new (first month) and returning."""
    is_new = F.col("mes") == F.col("first_mes")
    return (_customer_months(fact).groupBy("mes")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(F.when(is_new, 1).otherwise(0)).cast("bigint").alias("new_customers"),
                 F.coalesce(exact_sum(F.when(is_new, F.col("revenue"))), F.lit(0).cast(TOTAL))
                 .alias("new_revenue"))
            .withColumn("returning_customers", F.col("customers") - F.col("new_customers"))
            .select("mes", "customers", "new_customers", "returning_customers", "new_revenue"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per cohort (first order month) and months since the cohort month."""
    cm = _customer_months(fact)
    months = F.months_between(F.to_date(F.col("mes"), "yyyy-MM"),
                              F.to_date(F.col("first_mes"), "yyyy-MM")).cast("int")
    active = (cm.withColumn("months_since", months)
                .groupBy(F.col("first_mes").alias("cohort"), "months_since")
                .agg(F.count(F.lit(1)).alias("active")))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("cohort_size", size)
                  .withColumn("retention", ratio(F.col("active"), F.col("cohort_size")))
                  .select("cohort", "months_since", "active", "cohort_size", "retention"))


# ------------------------------------------------------------------ baskets and products
def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per basket size (lines), mean order revenue and mean distinct products."""
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("basket_lines"),
        F.sum("importe_total").alias("order_total"),
        F.count_distinct("product_id").alias("distinct_products"))
    return (per_order.groupBy("basket_lines")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").alias("_t"), F.count("order_total").alias("_n"),
                 F.avg("distinct_products").alias("distinct_products_mean"))
            .select("basket_lines", "orders", exact_mean(F.col("_t"), F.col("_n")).alias("mean_revenue"),
                    "distinct_products_mean"))


def product_abc_classes(fact: DataFrame, a: str = "0.80", b: str = "0.95",
                        catalog: DataFrame | None = None) -> DataFrame:
    """A/B/C class of each product by cumulative share of total revenue.

    With ``catalog`` the input is lines joined to orders, aggregated per product
    before the catalog is semi-joined.

    Products are ordered by revenue descending then product_id; the class test
    ``cum_share <= bound`` is made exactly as ``running <= bound * total``.
    """
    per = fact.groupBy("product_id").agg(
        F.coalesce(exact_sum("importe_total"), F.lit(0).cast(TOTAL)).alias("revenue"))
    if catalog is not None:
        per = per.join(catalog.select("product_id"), "product_id", "left_semi")
    total = per.agg(F.sum("revenue")).first()[0]
    ranked = running_total(per, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue")
    positive = total is not None and total > 0
    tot = F.lit(total).cast(TOTAL) if total is not None else F.lit(None).cast(TOTAL)
    share = F.col("running").cast("double") / tot.cast("double") if positive else F.lit(None).cast("double")
    abc = (F.when(F.col("running") <= tot * F.lit(a).cast("decimal(3,2)"), "A")
            .when(F.col("running") <= tot * F.lit(b).cast("decimal(3,2)"), "B")
            .otherwise("C")) if positive else F.lit("C")
    return ranked.select("product_id", "revenue", F.col("position").cast("bigint").alias("position"),
                         share.alias("cum_share"), abc.alias("abc"))


# ------------------------------------------------------------------ jobs
def _job(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(load_sales_fact(spark, base))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the tables under ``base``."
    return run


monthly_store_kpis_job = _job(monthly_store_kpis)
def _pushed(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        from tendero.plans.fact import lines_with_orders, product_catalog
        from tendero.sources.tables import sales_inputs

        lines, headers, products = sales_inputs(spark, base)
        return fn(lines_with_orders(lines, headers), catalog=product_catalog(products))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the tables under ``base``, aggregated before the product join."
    return run


store_month_top_products_job = _pushed(store_month_top_products)
store_rolling_7d_revenue_job = _job(store_rolling_7d_revenue)
store_weekly_sales_job = _job(store_weekly_sales)
store_outlier_summary_job = _job(store_outlier_summary)
store_payment_pivot_job = _job(store_payment_pivot)
category_daily_revenue_job = _job(category_daily_revenue)
daily_top_categories_job = _job(daily_top_categories)
payment_method_monthly_mix_job = _job(payment_method_monthly_mix)
discount_band_revenue_job = _job(discount_band_revenue)
store_category_elasticity_job = _job(store_category_elasticity)
month_category_product_rollup_job = _job(month_category_product_rollup)
category_monthly_share_job = _job(category_monthly_share)
customer_monthly_spend_job = _job(customer_monthly_spend)
customer_rfm_job = _job(customer_rfm)
customer_repeat_interval_job = _job(customer_repeat_interval)
new_vs_returning_monthly_job = _job(new_vs_returning_monthly)
cohort_retention_job = _job(cohort_retention)
basket_size_distribution_job = _job(basket_size_distribution)
product_abc_classes_job = _pushed(product_abc_classes)


def city_monthly_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return city_monthly_revenue(load_sales_fact(spark, base), read_table(spark, base, "stores"))


# ------------------------------------------------------------------ check SQL
_M = "strftime(order_date, '%Y-%m')"

MONTHLY_STORE_KPIS_SQL = SALES_FACT_CTE + f"""
SELECT {_M} AS mes, store_id, count(DISTINCT customer_id) AS clientes_unicos,
       count(DISTINCT order_id) AS num_pedidos, count(*) AS lines,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS total_mensual,
       CAST(sum(importe_total) AS DOUBLE) / count(DISTINCT order_id) AS ticket_medio
FROM fact WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""

STORE_MONTH_TOP_PRODUCTS_SQL = SALES_FACT_CTE + f"""
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY mes, store_id ORDER BY importe_total DESC NULLS LAST)
                   AS INTEGER) AS ranking
    FROM (SELECT {_M} AS mes, store_id, product_id, CAST(sum(quantity) AS BIGINT) AS unidades,
                 CAST(sum(importe_total) AS DECIMAL(38,2)) AS importe_total
          FROM fact WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3))
WHERE ranking <= 5
"""

CATEGORY_DAILY_REVENUE_SQL = SALES_FACT_CTE + """
SELECT order_date, lower(trim(category)) AS category, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS unidades, CAST(sum(importe_total) AS DECIMAL(38,2)) AS importe_total
FROM fact GROUP BY 1, 2
"""

DAILY_TOP_CATEGORIES_SQL = SALES_FACT_CTE + """
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY order_date ORDER BY importe_total DESC NULLS LAST)
                   AS INTEGER) AS ranking
    FROM (SELECT order_date, lower(trim(category)) AS category,
                 CAST(sum(importe_total) AS DECIMAL(38,2)) AS importe_total
          FROM fact GROUP BY 1, 2))
WHERE ranking <= 3
"""

PAYMENT_METHOD_MONTHLY_MIX_SQL = SALES_FACT_CTE + f"""
SELECT mes, payment_method, orders, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY mes) AS DOUBLE), 0)
           AS revenue_share
FROM (SELECT {_M} AS mes, lower(trim(payment_method)) AS payment_method,
             count(DISTINCT order_id) AS orders, CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""

CITY_MONTHLY_REVENUE_SQL = SALES_FACT_CTE + f"""
SELECT {_M} AS mes, s.city, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.store_id) AS stores,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue
FROM fact f JOIN stores s ON f.store_id = s.store_id
WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_MONTHLY_SPEND_SQL = SALES_FACT_CTE + f"""
SELECT customer_id, {_M} AS mes, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS spend
FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_RFM_SQL = SALES_FACT_CTE + """,
r AS (SELECT * FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, max(order_date) AS last_order_date,
       CAST((SELECT max(order_date) FROM r) - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(sum(importe_total) AS DECIMAL(38,2)) AS monetary
FROM r GROUP BY 1
"""

_CUSTOMER_MONTHS_SQL = SALES_FACT_CTE + f""",
cm AS (SELECT customer_id, {_M} AS mes, sum(importe_total) AS revenue
       FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
cmf AS (SELECT *, min(mes) OVER (PARTITION BY customer_id) AS first_mes FROM cm)
"""

NEW_VS_RETURNING_MONTHLY_SQL = _CUSTOMER_MONTHS_SQL + """
SELECT mes, count(*) AS customers,
       CAST(sum(CASE WHEN mes = first_mes THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
       CAST(sum(CASE WHEN mes <> first_mes THEN 1 ELSE 0 END) AS BIGINT) AS returning_customers,
       CAST(coalesce(sum(CASE WHEN mes = first_mes THEN revenue END), 0) AS DECIMAL(38,2)) AS new_revenue
FROM cmf GROUP BY 1
"""

COHORT_RETENTION_SQL = _CUSTOMER_MONTHS_SQL + """,
a AS (SELECT first_mes AS cohort,
             CAST(datediff('month', strptime(first_mes, '%Y-%m'), strptime(mes, '%Y-%m')) AS INTEGER)
                 AS months_since,
             count(*) AS active
      FROM cmf GROUP BY 1, 2)
SELECT cohort, months_since, active,
       CAST(sum(CASE WHEN months_since = 0 THEN active END) OVER (PARTITION BY cohort) AS BIGINT)
           AS cohort_size,
       CAST(active AS DOUBLE) / sum(CASE WHEN months_since = 0 THEN active END) OVER (PARTITION BY cohort)
           AS retention
FROM a
"""

BASKET_SIZE_DISTRIBUTION_SQL = SALES_FACT_CTE + """,
o AS (SELECT order_id, CAST(count(*) AS INTEGER) AS basket_lines, sum(importe_total) AS t,
             count(DISTINCT product_id) AS dp
      FROM fact GROUP BY 1)
SELECT basket_lines, count(*) AS orders, CAST(sum(t) AS DOUBLE) / nullif(count(t), 0) AS mean_revenue,
       avg(dp) AS distinct_products_mean
FROM o GROUP BY 1
"""

STORE_ROLLING_7D_REVENUE_SQL = SALES_FACT_CTE + """,
d AS (SELECT store_id, order_date, sum(importe_total) AS v
      FROM fact WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT store_id, order_date,
       CAST(sum(v) OVER w AS DECIMAL(38,2)) AS revenue_7d, CAST(count(*) OVER w AS INTEGER) AS sale_days_7d
FROM d
WINDOW w AS (PARTITION BY store_id ORDER BY order_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

STORE_WEEKLY_SALES_SQL = SALES_FACT_CTE + """
SELECT store_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders,
       CAST(count(DISTINCT order_date) AS INTEGER) AS sale_days
FROM fact WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_ABC_CLASSES_SQL = SALES_FACT_CTE + """,
p AS (SELECT product_id, CAST(coalesce(sum(importe_total), 0) AS DECIMAL(38,2)) AS revenue
      FROM fact GROUP BY 1),
r AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS running,
             row_number() OVER (ORDER BY revenue DESC, product_id) AS position,
             sum(revenue) OVER () AS total
      FROM p)
SELECT product_id, revenue, CAST(position AS BIGINT) AS position,
       CASE WHEN total > 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
       CASE WHEN total <= 0 THEN 'C' WHEN running <= total * 0.80 THEN 'A'
            WHEN running <= total * 0.95 THEN 'B' ELSE 'C' END AS abc
FROM r
"""

MONTH_CATEGORY_PRODUCT_ROLLUP_SQL = SALES_FACT_CTE + f"""
SELECT CAST(3 - grouping(mes) - grouping(category) - grouping(product_id) AS INTEGER) AS level,
       mes, category, product_id,
       CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM (SELECT {_M} AS mes, lower(trim(category)) AS category, product_id, importe_total FROM fact)
GROUP BY ROLLUP (mes, category, product_id)
"""

DISCOUNT_BAND_REVENUE_SQL = SALES_FACT_CTE + f"""
SELECT {_M} AS mes,
       CASE WHEN discount IS NULL THEN 'none' WHEN discount < 0.05 THEN '0-5'
            WHEN discount < 0.10 THEN '5-10' WHEN discount < 0.15 THEN '10-15'
            WHEN discount < 0.20 THEN '15-20' ELSE '20+' END AS band,
       count(*) AS lines, CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(CAST(discount AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(discount), 0) AS mean_discount
FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

STORE_CATEGORY_ELASTICITY_SQL = SALES_FACT_CTE + """,
b AS (SELECT store_id, lower(trim(category)) AS category,
             CASE WHEN discount < 0.05 THEN '0-5' WHEN discount < 0.10 THEN '5-10' WHEN discount < 0.15 THEN '10-15'
                  WHEN discount < 0.20 THEN '15-20' ELSE '20+' END AS band,
             count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(CAST(discount AS DECIMAL(38,6))) AS DOUBLE) / count(discount) AS mean_discount
      FROM fact WHERE store_id IS NOT NULL AND importe_total IS NOT NULL AND discount >= 0 AND NOT isnan(discount)
      GROUP BY 1, 2, 3)
SELECT b.*, (CAST(b.revenue AS DOUBLE) / b.lines) / (CAST(z.revenue AS DOUBLE) / z.lines) AS revenue_response
FROM b LEFT JOIN b z ON z.store_id = b.store_id AND z.category IS NOT DISTINCT FROM b.category
                        AND z.band = '0-5' AND z.revenue > 0
"""

STORE_PAYMENT_PIVOT_SQL = SALES_FACT_CTE + """,
f AS (SELECT store_id, lower(trim(payment_method)) AS pm, importe_total FROM fact WHERE store_id IS NOT NULL)
SELECT store_id,
       CAST(coalesce(sum(importe_total) FILTER (WHERE pm = 'card'), 0) AS DECIMAL(38,2)) AS card,
       CAST(coalesce(sum(importe_total) FILTER (WHERE pm = 'cash'), 0) AS DECIMAL(38,2)) AS cash,
       CAST(coalesce(sum(importe_total) FILTER (WHERE pm = 'transfer'), 0) AS DECIMAL(38,2)) AS transfer,
       CAST(coalesce(sum(importe_total) FILTER (WHERE pm = 'wallet'), 0) AS DECIMAL(38,2)) AS wallet,
       CAST(coalesce(sum(importe_total) FILTER (WHERE pm = 'voucher'), 0) AS DECIMAL(38,2)) AS voucher,
       CAST(coalesce(sum(importe_total) FILTER (WHERE pm IS NULL OR pm NOT IN
            ('card', 'cash', 'transfer', 'wallet', 'voucher')), 0) AS DECIMAL(38,2)) AS other
FROM f GROUP BY 1
"""

def _store_outlier_summary_sql() -> str:
    from tendero.plans.reports import STORE_OUTLIERS_SQL

    return "WITH o AS (" + STORE_OUTLIERS_SQL + """)
SELECT store_id, strftime(order_date, '%Y-%m') AS mes, count(*) AS sale_days,
       CAST(sum(CASE WHEN is_outlier = 'SI' THEN 1 ELSE 0 END) AS BIGINT) AS outlier_days,
       max(CASE WHEN is_outlier = 'SI' THEN ventas_dia END) AS max_outlier_sales,
       CAST(sum(CASE WHEN is_outlier = 'SI' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS outlier_share
FROM o GROUP BY 1, 2
"""


STORE_OUTLIER_SUMMARY_SQL = _store_outlier_summary_sql()

CATEGORY_MONTHLY_SHARE_SQL = SALES_FACT_CTE + f""",
k AS (SELECT {_M} AS mes, lower(trim(category)) AS category, order_id, importe_total
      FROM fact WHERE order_date IS NOT NULL),
p AS (SELECT mes, category, CAST(sum(importe_total) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT order_id) AS orders FROM k GROUP BY 1, 2),
m AS (SELECT mes, count(DISTINCT order_id) AS mo FROM k GROUP BY 1),
s AS (SELECT p.*, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY p.mes) AS DOUBLE), 0)
                  AS revenue_share,
             CAST(orders AS DOUBLE) / CAST(m.mo AS DOUBLE) AS order_share
      FROM p JOIN m ON p.mes = m.mes)
SELECT mes, category, revenue, orders, revenue_share, order_share,
       CASE WHEN lag(mes) OVER w = strftime(CAST(mes || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
            THEN revenue_share - lag(revenue_share) OVER w END AS share_change
FROM s WINDOW w AS (PARTITION BY category ORDER BY mes)
"""

CUSTOMER_REPEAT_INTERVAL_SQL = SALES_FACT_CTE + """,
o AS (SELECT DISTINCT customer_id, order_id, order_date FROM fact
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
      FROM o)
SELECT customer_id, count(*) AS orders, CAST(quantile_disc(gap, 0.5) AS INTEGER) AS median_gap_days,
       CAST(sum(gap) AS DOUBLE) / nullif(count(gap), 0) AS mean_gap_days, max(order_date) AS last_order_date,
       max(order_date) + CAST(quantile_disc(gap, 0.5) AS INTEGER) AS next_order_expected
FROM g GROUP BY 1
"""
