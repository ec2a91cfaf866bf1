"""Lasting shifts in the weekly revenue of stores, found by the best cut of each series into runs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.plans.analytics import store_weekly_sales
from tendero.plans.fact import load_sales_fact
from tendero.session import materialize

_RUNS = "store_id bigint, from_week date, to_week date, weeks int, mean_revenue double, previous_mean double"


def best_cuts(values: np.ndarray, shortest: int = 4, weight: float = 3.0) -> list[int]:
    """Starts of the runs of at least ``shortest`` values whose total cost is lowest.

    The cost is the squared distance of each value from its run's mean, plus
    ``weight`` * v * ln(n) for every run after the first, where v is half the mean
    squared step between neighbours. On equal cost fewer runs win.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    # Costs are compared in units of the series' own spread, so that its scale moves no cut.
    values = values - values.mean()
    spread = np.abs(values).max()
    if spread == 0:
        return [0]
    values = values / spread
    penalty = weight * np.square(np.diff(values)).mean() / 2 * np.log(n)
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values ** 2)]
    cost, runs, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        begin = np.arange(0, end - shortest + 1)
        apart = squares[end] - squares[begin] - np.square(sums[end] - sums[begin]) / (end - begin)
        total = cost[begin] + penalty + np.maximum(apart, 0)
        near = np.flatnonzero(total <= total.min() + 1e-10)
        best = near[np.argmin(runs[near])]
        cost[end], runs[end], start[end] = total[best], runs[best] + 1, best
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[:0:-1]


def _runs(series: pd.DataFrame) -> pd.DataFrame:
    """The runs of one store's series, which holds one row per week."""
    series = series.sort_values("week_start")
    cuts = best_cuts(series["revenue"].to_numpy(dtype=float))
    parts = [series.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(series)])]
    means = [float(part["revenue"].mean()) for part in parts]
    return pd.DataFrame({
        "store_id": series["store_id"].iloc[0], "from_week": [p["week_start"].iloc[0] for p in parts],
        "to_week": [p["week_start"].iloc[-1] for p in parts], "weeks": [len(p) for p in parts], "mean_revenue": means,
        "previous_mean": [None, *means[:-1]]})


def store_revenue_shifts(fact: DataFrame) -> DataFrame:
    """Runs of weeks with a steady revenue per store, each with the mean of the run before.

    Weeks without known revenue are left out, as are the weeks of the first and the last
    sale day, which may be incomplete.
    """
    weeks = materialize(store_weekly_sales(fact).select("store_id", "week_start", F.col("revenue").cast("double").alias("revenue")),
                        "store_weeks")
    edges = fact.agg(*[F.date_trunc("week", f("order_date")).cast("date") for f in (F.min, F.max)]).first()
    whole = weeks.filter(F.col("revenue").isNotNull() & ~F.col("week_start").isin(*edges))
    return whole.groupBy("store_id").applyInPandas(_runs, _RUNS)


def store_revenue_shifts_job(spark: SparkSession, base: str) -> DataFrame:
    return store_revenue_shifts(load_sales_fact(spark, base))
