"""Latest version per key.

Picking the newest row of each key is written as ``groupBy(key).agg(max(struct))``
rather than a ranking window: the aggregate is combined map-side, so a key with
millions of copies or versions is reduced to one row per task before the
shuffle, and no task ever sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str] | None = None,
                   extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` entries are column names or expressions compared left to right;
    the payload ``values`` (default: every non-key column) comes from the
    winning row. ``extra`` are further aggregate columns of the same group.
    Ties on the whole order tuple must be identical rows, or the payload is the
    largest among them.
    """
    keys = list(keys)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)
    ]
    best = F.max(F.struct(*order_fields, *[F.col(v).alias(v) for v in values])).alias("_best")
    grouped = df.groupBy(*keys).agg(best, *extra)
    extra_names = [c for c in grouped.columns if c not in keys and c != "_best"]
    return grouped.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values], *extra_names)


def latest_by(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with each of ``values`` taken from the row of greatest ``order``.

    Rows tied on ``order`` must be identical copies. One ``max_by`` per column
    lets Spark drop the columns a consumer never reads, down to the file scan,
    and fixed-width columns aggregate in a hash aggregate.
    """
    return df.groupBy(*keys).agg(*[F.max_by(F.col(v), F.col(order)).alias(v) for v in values])
