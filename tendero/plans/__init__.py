"""Composed jobs: the sales fact, reports A, B and C, analytics, sketches, basket mining, models,
data-quality checks, deliveries, publishing and synthetic data. Each module has DataFrame-level
functions and ``<name>_job(spark, base)`` forms reading the raw tables under ``base``."""
