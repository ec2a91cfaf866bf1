"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach: columns node, component.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it sees. The number
    of rounds grows with the logarithm of the longest path, and a node with very
    many neighbours is only ever reduced to a minimum.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a > b").distinct().checkpoint())
    state = _state(edges)
    while True:
        both = _pairs(edges, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (_pairs(edges.join(least, "a"), ("a", "least"), ("b", "least"))
                 .filter("a > b").distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            return _pairs(edges, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")


def _pairs(table: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """A row (a, b) for each of the pairs of columns."""
    each = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns])
    return table.select(F.explode(each).alias("pair")).select("pair.a", "pair.b")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def join_names(rows: DataFrame, names: DataFrame, key: str, hot: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` with one row per ``key`` that also counts its ``copies`` among them.

    Names of groups with ``hot`` rows or more, of which there is one for so many rows
    at most, are sent to every task, so that no large group is brought together.
    With ``hot`` = 1 all names are.
    """
    often = F.broadcast(names.filter(F.col("copies") >= hot))
    if hot <= 1:
        return rows.join(often, key)
    names = names.filter(F.col("copies") < hot)
    rows = rows.drop("copies") if "copies" in rows.columns else rows
    return rows.join(often, key).unionByName(rows.join(often, key, "left_anti").join(names, key))
