"""The line-grain sales fact and the collapsing of repeated source rows.

Raw tables arrive with repeats: order lines delivered twice, order headers
loaded again as corrections, products listed again with a new price. The fact
keeps one current row of each and joins them:

* lines: one row per ``order_item_id`` (copies are identical);
* orders: per ``order_id`` the row with the latest ``loaded_at``;
* products: one row per ``product_id`` (repeats agree on name and category).

Plan shape: the current order is one ``max_by`` per column, so a report that
needs only ``order_date`` scans only ``order_id``, ``loaded_at`` and
``order_date`` of the headers. Lines are de-duplicated with a map-side combined aggregate, then
shuffled once by ``order_id`` to meet the current orders, whose own aggregate
is already hash-partitioned by ``order_id``. The product side is small next to
the lines; Spark broadcasts it only while its measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks this at run time) and
falls back to a sort-merge join with skew splitting beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.columns import as_date
from tendero.operators.latest import latest_by, latest_per_key
from tendero.sources.tables import read_table, sales_inputs

FACT_COLUMNS = [
    "order_item_id", "order_id", "product_id", "customer_id", "store_id", "order_date",
    "payment_method", "product_name", "category", "quantity", "unit_price", "discount",
    "importe_total",
]


def collapse_lines(order_lines: DataFrame) -> DataFrame:
    """One row per order_item_id; repeated deliveries of a line are identical."""
    return order_lines.dropDuplicates(["order_item_id"])


def current_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order_id: the latest loaded version, with its version count.

    ``versions`` is the number of distinct ``loaded_at`` of the order, so 1 means
    the order was never corrected. Rows equal in (order_id, loaded_at) are
    copies, which makes the latest row unique.
    """
    return latest_per_key(
        order_headers, ["order_id"], ["loaded_at"],
        ["customer_id", "store_id", "order_date", "payment_method", "loaded_at"],
        extra=[F.count_distinct("loaded_at").alias("versions")],
    )


def product_catalog(products: DataFrame) -> DataFrame:
    """One row per product_id with its name and category."""
    return products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.min("category").alias("category"))


def lines_with_orders(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Current lines joined to their current order, with line revenue; products not yet joined.

    Reports grouped by product_id aggregate this first and join the catalog to
    the groups: the sales fact's product join then touches day-product groups
    instead of every line, which Spark does not do on its own.
    """
    lines = collapse_lines(order_lines.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount"))
    headers = order_headers.withColumn("order_date", as_date(order_headers, "order_date"))
    orders = latest_by(headers, ["order_id"], "loaded_at",
                       ["customer_id", "store_id", "order_date", "payment_method"])
    return _with_revenue(lines, orders)


def _with_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return (lines.join(orders, "order_id", "inner")
                 .withColumn("importe_total",
                             (F.col("quantity") * F.col("unit_price")).cast("decimal(26,2)")))


def merged_sales_fact(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The sales fact over merged tables, which hold one current row per line and per order already."""
    lines, orders = lines.drop("updated_at"), orders.drop("updated_at")
    return _with_revenue(lines, orders).join(product_catalog(products), "product_id").select(*FACT_COLUMNS)


def sales_fact(order_lines: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines joined to their current order and product, with line revenue.

    Orphan lines (no order) and unknown products drop out; orders without
    lines give nothing. An order_date given as text (a type-inferring CSV read)
    is parsed as yyyy-MM-dd, malformed text becoming null. ``importe_total = quantity * unit_price`` exactly, null
    when either is null; the discount is already inside ``unit_price``.
    """
    catalog = product_catalog(products)
    fact = lines_with_orders(order_lines, order_headers).join(catalog, "product_id", "inner")
    return fact.select(*FACT_COLUMNS)


def load_sales_fact(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Sales fact over the raw tables stored under ``base``."""
    return sales_fact(*sales_inputs(spark, base, fmt))


def sales_fact_job(spark: SparkSession, base: str) -> DataFrame:
    return load_sales_fact(spark, base)


def current_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return current_orders(read_table(spark, base, "order_headers"))
