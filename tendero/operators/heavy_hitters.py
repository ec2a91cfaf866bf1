"""Frequent items per group in one pass with bounded error (Misra-Gries summaries).

Each task folds its rows into a summary of at most ``k`` counters per group
(pandas inside the task, batch by batch), so a task ships at most ``k`` rows
per group whatever its input size. Summaries are merged by adding counters and
subtracting the (k+1)-th largest merged counter of the group. For a group of
``n`` rows every estimate lies in ``[true - n/(k+1), true]``; it never
overestimates. The final per-group cut uses ``row_number() <= k + 1``, which
Spark plans as a partial window group limit before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.DataFrame, group: str, item: str, k: int) -> pd.DataFrame:
    """Keep the k largest counters per group, lowered by the (k+1)-th largest."""
    if counts.empty:
        return counts
    counts = counts.sort_values([group, "cnt"], ascending=[True, False], kind="mergesort")
    rank = counts.groupby(group, sort=False).cumcount()
    cut = counts[rank == k].set_index(group)["cnt"]
    kept = counts[rank < k].copy()
    kept["cnt"] = kept["cnt"] - kept[group].map(cut).fillna(0).astype("int64")
    return kept[kept["cnt"] > 0]


def local_summaries(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``item`` within each ``group``.

    One more row per group, marked ``is_total``, counts all its rows.
    """
    schema = T.StructType([df.schema[group], T.StructField(item, df.schema[item].dataType),
                           T.StructField("cnt", T.LongType()), T.StructField("is_total", T.BooleanType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, sizes = None, []
        for batch in batches:
            sizes.append(batch.groupby(group, dropna=False).size())
            counts = batch.groupby([group, item], dropna=False).size().rename("cnt").reset_index()
            if summary is not None:
                counts = pd.concat([summary, counts], ignore_index=True)
                counts = counts.groupby([group, item], dropna=False, as_index=False)["cnt"].sum()
            summary = _reduce(counts, group, item, k)
        if summary is not None:
            yield summary[[group, item, "cnt"]].assign(is_total=False)
            totals = pd.concat(sizes).groupby(level=0, dropna=False).sum().rename("cnt").reset_index()
            yield totals.assign(**{item: None, "is_total": True})[[group, item, "cnt", "is_total"]]

    return df.select(group, item).mapInPandas(fold, schema)


def heavy_hitters(df: DataFrame, group: str, item: str, k: int = 999) -> DataFrame:
    """Merged Misra-Gries estimates ``cnt_est`` of every item still counted per group.

    ``group_rows`` is the exact number of rows of the group, from the same pass.
    """
    merged = (local_summaries(df, group, item, k)
              .groupBy(group, item, "is_total").agg(F.sum("cnt").alias("cnt")))
    # The total comes first, then the counters from the largest.
    order = Window.partitionBy(group).orderBy(F.col("is_total").desc(), F.col("cnt").desc(), F.col(item).asc())
    top = merged.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= k + 2)
    # The total and the (k+1)-th counter of the group are read off the already limited
    # rows, so the summaries are computed once rather than once per branch of a join.
    whole = Window.partitionBy(group)
    cut = F.max(F.when(F.col("_rn") == k + 2, F.col("cnt"))).over(whole)
    return (top.withColumn("_cut", F.coalesce(cut, F.lit(0)))
               .withColumn("group_rows", F.max(F.when(F.col("is_total"), F.col("cnt"))).over(whole))
               .filter(~F.col("is_total") & (F.col("_rn") <= k + 1))
               .select(group, item, (F.col("cnt") - F.col("_cut")).alias("cnt_est"), "group_rows")
               .filter(F.col("cnt_est") > 0))
