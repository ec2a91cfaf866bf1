"""Retail sales analytics on Apache Spark.

The library turns raw retail tables (order headers, order lines, a product
catalog, a customer register, a store list and raw CSV deliveries) into a
line-grain sales fact and a family of reports on top of it: daily product
rankings, monthly KPIs, store-day outlier flags, customer and basket
analytics, data-quality checks, delivery loading and synthetic data.

Every report is a plain ``DataFrame -> DataFrame`` function; I/O lives in
:mod:`tendero.sources`, composed jobs in :mod:`tendero.plans`.
"""

from tendero.session import build_session, ensure_checkpoint_dir

__all__ = ["build_session", "ensure_checkpoint_dir"]
