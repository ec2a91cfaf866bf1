"""Every version of each order with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.operators.latest import latest_per_key
from tendero.plans.deliveries import (DELIVERY_ORDERS_PARSE_SQL, ORDER_VALUES, PART_KEYS, delivery_orders_parse, part_of,
                                      read_merged_table, write_parts)
from tendero.session import materialize, scratch_location
from tendero.sources.tables import read_table


def order_version_history(order_headers: DataFrame, delivered_orders: DataFrame) -> DataFrame:
    """One row per change of an order, valid from ``valid_from`` up to, but not at, ``valid_to``.

    ``valid_to`` is null while the row is current. Versions that repeat the values of
    the one before open no new row. Of versions with the same time only one counts: a
    delivered one before a loaded one, then the one further down in its delivery.
    """
    loaded = order_headers.select("order_id", *ORDER_VALUES, F.col("loaded_at").alias("valid_from"),
                                  F.lit(-1).cast("bigint").alias("line_no"))
    delivered = delivered_orders.select("order_id", *ORDER_VALUES, F.col("received_at").alias("valid_from"), "line_no")
    versions = latest_per_key(loaded.unionByName(delivered), ["order_id", "valid_from"], ["line_no"], ORDER_VALUES)
    in_time = Window.partitionBy("order_id").orderBy("valid_from")
    values = F.struct(*ORDER_VALUES)
    changes = versions.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_time))).filter("NOT _same")
    return changes.select("order_id", *ORDER_VALUES, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def load_order_history(order_headers: DataFrame, delivered_orders: DataFrame, table: str,
                       part_keys: int = PART_KEYS) -> int:
    """Bring the history table under ``table`` up to date; returns the number of parts written.

    The inputs hold every version so far, since a late one can split a period of the
    past. Only parts of the table with a row that differs are written, so the same
    inputs loaded again write nothing. One load runs at a time.
    """
    spark = order_headers.sparkSession
    history = materialize(order_version_history(order_headers, delivered_orders), "order_history")
    written = read_merged_table(spark, table, history.schema)
    signed = history.withColumn("_sign", F.lit(1)).unionByName(written.withColumn("_sign", F.lit(-1)))
    differing = signed.groupBy(*history.columns).agg(F.sum("_sign").alias("_sign")).filter("_sign != 0")
    parts = materialize(differing.select(part_of("order_id", part_keys).alias("part")).distinct(), "touched_parts")
    count = parts.count()
    if count:
        touched = history.withColumn("part", part_of("order_id", part_keys)).join(parts, "part", "left_semi")
        write_parts(touched, table, "order_id", part_keys)
    return count


def orders_as_of(history: DataFrame, at: str) -> DataFrame:
    """The orders as they stood at a moment, given as a timestamp text."""
    moment = F.lit(at).cast("timestamp")
    return (history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
            .select("order_id", *ORDER_VALUES))


def order_version_history_job(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Load the history of the orders and deliveries under ``base`` into ``table`` and return it."""
    table = table or scratch_location(spark, "order_history")
    headers = read_table(spark, base, "order_headers")
    delivered = delivery_orders_parse(read_table(spark, base, "delivery_lines"))
    load_order_history(headers, delivered, table)
    return read_merged_table(spark, table, order_version_history(headers, delivered).schema)


ORDER_VERSION_HISTORY_SQL = f"""
WITH versions AS (
    SELECT order_id, customer_id, store_id, order_date, payment_method, loaded_at AS t, -1 AS line_no FROM order_headers
    UNION ALL
    SELECT order_id, customer_id, store_id, order_date, payment_method, received_at, line_no
    FROM ({DELIVERY_ORDERS_PARSE_SQL})),
timed AS (SELECT *, row(customer_id, store_id, order_date, payment_method) AS v FROM versions
          QUALIFY row_number() OVER (PARTITION BY order_id, t ORDER BY line_no DESC) = 1),
opened AS (SELECT * FROM timed
           WINDOW w AS (PARTITION BY order_id ORDER BY t)
           QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT order_id, customer_id, store_id, order_date, payment_method, t AS valid_from,
       lead(t) OVER (PARTITION BY order_id ORDER BY t) AS valid_to
FROM opened
"""
