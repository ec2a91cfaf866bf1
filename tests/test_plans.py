"""Physical-plan properties that keep the reports cheap at scale."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tendero import session
from tendero.plans import analytics, reports
from tendero.plans.fact import load_sales_fact


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return load_sales_fact(spark, os.path.join(data_root, "sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [reports.daily_top_products, analytics.store_month_top_products,
                                   analytics.daily_top_categories])
def test_top_k_is_limited_before_the_shuffle(fact, build):
    plan = _plan(build(fact))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("build", [reports.daily_top_products, reports.monthly_product_kpis,
                                   reports.monthly_category_kpis, reports.store_outliers])
def test_core_reports_stay_in_the_jvm(fact, build):
    plan = _plan(build(fact))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_header_scan_reads_only_needed_columns(spark, fact):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.monthly_product_kpis(fact))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    headers = [s for s in schemas if "loaded_at" in s]
    assert headers and all("payment_method" not in s and "store_id" not in s for s in headers)
    assert all("discount" not in s for s in schemas)


def test_outlier_window_runs_on_store_days(spark, fact):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.store_outliers(fact))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    window = plan[plan.index("Window"):]
    assert re.search(r"Exchange hashpartitioning\(store_id", plan)
    assert window.index("HashAggregate") < window.index("FileScan")


def test_shuffles_grow_with_the_lines(spark, data_root, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 100)
    base = os.path.join(data_root, "sf0.001")
    try:
        fact = load_sales_fact(spark, base)
        wanted = -(-spark.read.parquet(f"{base}/order_lines.parquet").count() // 100)
        assert wanted > 8  # the session's own number
        assert re.search(rf"hashpartitioning\(order_item_id#\d+L, {wanted}\)", _plan(fact))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionNum")


def test_small_shuffle_partitions_are_not_joined_beyond_the_rows_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 1000)
    adaptive = "spark.sql.adaptive.coalescePartitions"
    spark.conf.set(f"{adaptive}.minPartitionSize", "1k")  # its default would join so little data in any case
    try:
        session.widen_shuffles(spark, 100_000)
        keys = spark.range(100_000).select((F.col("id") * 7).alias("key")).groupBy("key").count()
        sizes = keys.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
        assert sum(sizes) == 100_000
        assert max(sizes) < 3000
    finally:
        for name in ("initialPartitionNum", "minPartitionNum", "minPartitionSize"):
            spark.conf.unset(f"{adaptive}.{name}")
