"""Models (segments, forecast, recommendations) and invariants of the reports."""

import os

import numpy as np
import pandas as pd
import pytest

from tendero.plans import analytics, reports
from tendero.plans.fact import load_sales_fact


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return load_sales_fact(spark, os.path.join(data_root, "sf0.001"))


def test_reports_do_not_depend_on_partitioning(spark, fact):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return {name: sorted(map(tuple, fn(fact).collect()), key=str) for name, fn in [
                ("a", reports.daily_top_products), ("b", reports.monthly_product_kpis),
                ("c", reports.store_outliers), ("abc", analytics.product_abc_classes)]}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run(3) == run(13)


def test_revenue_adds_up_across_reports(fact):
    rows = {r.source: r.revenue for r in reports.revenue_reconciliation(fact).collect()}
    assert rows["sales_fact"] == rows["daily_product_sales"] == rows["monthly_product_kpis"]
    assert rows["store_daily_sales"] == rows["fact_dated_stored"]
