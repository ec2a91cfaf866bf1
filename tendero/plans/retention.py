"""Who buys again, and when: purchase forecast per customer and time to the second purchase per cohort.

Both start from one row per customer and day of purchase, so a customer with very
many orders is reduced before anything is compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.columns import month_label
from tendero.plans.fact import load_sales_fact
from tendero.plans.sql_fact import SALES_FACT_CTE
from tendero.session import materialize

FEATURES = ["orders", "days", "recent", "quarter", "recency", "tenure", "rate"]


def purchase_days(fact: DataFrame) -> DataFrame:
    """Orders per known customer and day of purchase."""
    known = fact.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return (known.select("customer_id", "order_date", "order_id").distinct()
            .groupBy("customer_id", "order_date").agg(F.count("*").alias("orders")))


def _history(days: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """What is known of each customer at each of the dates, and whether they buy within ``horizon`` days after it."""
    at = F.explode(F.array(*[F.lit(d) for d in dates]))
    age = F.datediff("at", "order_date")
    past = age >= 0

    def total(condition):
        return F.sum(F.when(condition, F.col("orders")).otherwise(0))

    rows = (days.withColumn("at", at).filter(age >= -horizon).groupBy("customer_id", "at")
            .agg(total(past).alias("n"), F.count_if(past).alias("d"), total(past & (age < horizon)).alias("r"),
                 total(past & (age < 3 * horizon)).alias("q"), F.min(F.when(past, age)).alias("last"),
                 F.max(age).alias("first"), F.max(age < 0).cast("double").alias("label"))
            .filter("n > 0"))
    return rows.select("customer_id", "at", "label", *[F.log1p(F.col(c).cast("double")).alias(name) for c, name in (
        ("n", "orders"), ("d", "days"), ("r", "recent"), ("q", "quarter"), ("last", "recency"), ("first", "tenure"))],
        F.log((F.col("n") + 1) / (F.col("first") + horizon)).alias("rate"))


def customer_purchase_forecast(fact: DataFrame, as_of: dt.date | None = None, horizon: int = 30,
                               dates: int = 4) -> DataFrame:
    """Probability that each customer known at ``as_of`` buys again within ``horizon`` days, and whether they did.

    ``as_of`` defaults to ``horizon`` days before the last sale day. A logistic regression
    learns from the customers of ``dates`` earlier days, a horizon apart, and from what
    they bought in the horizon after each; nothing later than ``as_of`` is learned from.
    A history too short for that gives every customer a probability of one half.
    """
    days = materialize(purchase_days(fact), "purchase_days")
    first, last = days.agg(F.min("order_date"), F.max("order_date")).first()
    if last is None:
        return fact.sparkSession.createDataFrame([], "customer_id bigint, probability double, bought boolean")
    as_of = as_of or last - dt.timedelta(days=horizon)
    earlier = [as_of - dt.timedelta(days=horizon * i) for i in range(1, dates + 1)]
    now = _history(days, [as_of], horizon)
    known = days.filter(F.col("order_date") <= F.lit(as_of))
    lessons = materialize(_history(known, [d for d in earlier if d >= first] or [earlier[0]], horizon), "purchase_lessons")
    if lessons.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"), (F.col("label") > 0).alias("bought"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(regParam=1e-3, maxIter=50)]).fit(lessons)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"),
                                       (F.col("label") > 0).alias("bought"))


def time_to_second_purchase(fact: DataFrame) -> DataFrame:
    """Per cohort of first month and days since the first purchase: who returned, who still could, and the share returned.

    Customers who have not returned count among those who still could until the last
    sale day, and leave the count after it (a Kaplan-Meier estimate).
    """
    days = materialize(purchase_days(fact), "purchase_days")
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("first"))
    end = days.agg(F.max("order_date").alias("end"))
    # A customer's later days are reduced to the earliest one where they lie.
    second = (days.join(first, "customer_id").filter("order_date > first")
              .groupBy("customer_id").agg(F.min("order_date").alias("second")))
    times = (first.join(second, "customer_id", "left").join(F.broadcast(end))
             .groupBy(month_label("first").alias("cohort"),
                      F.datediff(F.coalesce("second", "end"), "first").alias("days"))
             .agg(F.count("second").alias("returned"), F.count("*").alias("customers")))
    later = Window.partitionBy("cohort").orderBy(F.desc("days"))
    so_far = Window.partitionBy("cohort").orderBy("days")
    return (times.withColumn("at_risk", F.sum("customers").over(later)).filter("returned > 0")
            .withColumn("returned_share", 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
            .select("cohort", "days", "returned", "at_risk", "returned_share"))


def customer_purchase_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_purchase_forecast(load_sales_fact(spark, base))


def time_to_second_purchase_job(spark: SparkSession, base: str) -> DataFrame:
    return time_to_second_purchase(load_sales_fact(spark, base))


TIME_TO_SECOND_PURCHASE_SQL = SALES_FACT_CTE + """,
d AS (SELECT DISTINCT customer_id, order_date FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS n FROM d),
t AS (SELECT strftime(a.order_date, '%Y-%m') AS cohort, b.order_date IS NOT NULL AS back,
             CAST(coalesce(b.order_date, (SELECT max(order_date) FROM d)) - a.order_date AS INTEGER) AS days
      FROM r a LEFT JOIN r b ON a.customer_id = b.customer_id AND b.n = 2 WHERE a.n = 1),
g AS (SELECT cohort, days, count(*) FILTER (back) AS returned,
             (SELECT count(*) FROM t o WHERE o.cohort = t.cohort AND o.days >= t.days) AS at_risk
      FROM t GROUP BY ALL HAVING count(*) FILTER (back) > 0)
SELECT *, 1 - product(1 - returned / at_risk) OVER (PARTITION BY cohort ORDER BY days) AS returned_share FROM g
"""
