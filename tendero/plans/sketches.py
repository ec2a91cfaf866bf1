"""Approximate aggregates for very large histories, and a repeatable sample.

* Distinct customers per (month, product) with HyperLogLog sketches
  (``hll_sketch_agg``): small groups stay in the sketch's exact list mode, so
  they cost a few bytes, and sketches of months can be merged later.
* Quantiles of line revenue with ``percentile_approx`` (a mergeable
  Greenwald-Khanna summary per group).
* Heavy-hitter products per month with merged Misra-Gries summaries.
* A 1% line sample decided by a hash of the line key, the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.columns import md5_unit_hash, month_label, normalized_text
from tendero.operators.heavy_hitters import heavy_hitters
from tendero.plans.fact import load_sales_fact
from tendero.plans.sql_fact import SALES_FACT_CTE
from tendero.session import scratch_location


def approx_monthly_distinct_customers(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null customers per (mes, product_id); 0 for none.

    lg_config_k = 14 gives a relative standard error near 0.8%.
    """
    return (fact.withColumn("mes", month_label("order_date"))
                .groupBy("mes", "product_id")
                .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sk"))
                .select("mes", "product_id",
                        F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("bigint")
                        .alias("clientes_unicos_est")))


def store_customer_sketches(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """A mergeable sketch of the customers of each store and month, of 16 KB at most."""
    known = fact.filter("store_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL")
    return (known.groupBy("store_id", month_label("order_date").alias("mes"))
            .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("customers")))


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of every store in every run of months, from the stored sketches alone.

    Runs that begin in one month are merged one month at a time, so each sketch is
    merged once per earlier month.
    """
    begins = sketches.select("store_id", F.col("mes").alias("from_mes"))
    onward = Window.partitionBy("store_id", "from_mes").orderBy("to_mes")
    return (begins.join(sketches.withColumnRenamed("mes", "to_mes"), "store_id").filter("from_mes <= to_mes")
            .select("store_id", "from_mes", "to_mes",
                    F.hll_sketch_estimate(F.hll_union_agg("customers").over(onward)).cast("double").alias("customers_est")))


def approx_ticket_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of line revenue per (mes, category), with the exact count."""
    q = F.percentile_approx("importe_total", [0.5, 0.9, 0.99], accuracy)
    return (fact.filter(F.col("order_date").isNotNull() & F.col("importe_total").isNotNull())
                .withColumn("mes", month_label("order_date"))
                .withColumn("category", normalized_text("category"))
                .groupBy("mes", "category")
                .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
                .select("mes", "category", "lines",
                        *[F.col("_q")[i].cast("decimal(26,2)").alias(name)
                          for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_heavy_hitter_products(fact: DataFrame, share: str = "0.01", error: str = "0.001") -> DataFrame:
    """Products with at least ``share`` of a month's lines, from one summarising pass.

    With k + 1 = 1 / error counters per month the estimate is within error * n
    below the true count, so keeping estimates >= (share - error) * n returns
    every product at or above ``share`` and none below ``share - error``.
    """
    from decimal import Decimal

    k = int(round(1 / float(error))) - 1
    # Months are folded as integers yyyymm, which pandas groups far faster than text.
    rows = (fact.filter(F.col("order_date").isNotNull())
                .withColumn("_m", (F.year("order_date") * 100 + F.month("order_date")).cast("int")))
    est = heavy_hitters(rows, "_m", "product_id", k)
    bound = F.lit(Decimal(share) - Decimal(error))
    mes = F.format_string("%04d-%02d", F.floor(F.col("_m") / 100).cast("int"), F.pmod(F.col("_m"), F.lit(100)))
    return (est.filter(F.col("cnt_est") >= bound * F.col("group_rows"))
               .select(mes.alias("mes"), "product_id", F.col("cnt_est").cast("bigint").alias("lines_est")))


def repeatable_line_sample(fact: DataFrame, rate: int = 100, seed: int = 0) -> DataFrame:
    """Lines whose md5('<seed>:sample:<order_item_id>') prefix is 0 modulo ``rate``."""
    h = md5_unit_hash(seed, "sample", "order_item_id")
    return fact.filter(F.pmod(h, F.lit(rate)) == 0).select(
        "order_item_id", "store_id", "order_date", "importe_total")


def _job(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(load_sales_fact(spark, base))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__name__} over the tables under ``base``."
    return run


approx_monthly_distinct_customers_job = _job(approx_monthly_distinct_customers)
approx_ticket_quantiles_job = _job(approx_ticket_quantiles)
approx_heavy_hitter_products_job = _job(approx_heavy_hitter_products)
repeatable_line_sample_job = _job(repeatable_line_sample)


def store_customer_reach_job(spark: SparkSession, base: str, summaries: str | None = None) -> DataFrame:
    """Write the customer sketches of each store and month to ``summaries``, a new folder, and estimate from them."""
    summaries = summaries or scratch_location(spark, "store_customers")
    store_customer_sketches(load_sales_fact(spark, base)).write.parquet(summaries)
    return customer_reach(spark.read.parquet(summaries))


REPEATABLE_LINE_SAMPLE_SQL = SALES_FACT_CTE + """
SELECT order_item_id, store_id, order_date, importe_total FROM fact
WHERE (('0x' || substr(md5('0:sample:' || CAST(order_item_id AS VARCHAR)), 1, 8))::UBIGINT % 100) = 0
"""
