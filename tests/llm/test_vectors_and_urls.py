"""Nearest neighbours against brute force, exact membership and url rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendero.llm import vector_graph
from tendero.llm.components import connected_components
from tendero.llm.url_filter import BloomCascade, judge_urls
from tendero.llm.vector_graph import nearest_neighbours


def test_recall_with_copies_and_odd_vectors(spark):
    dice = np.random.default_rng(3)
    x = dice.normal(size=(1500, 16)).astype(np.float32)
    x[700:900] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5020, [float("nan")] * 16), (5040, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = x.astype(np.float64) @ x[query].astype(np.float64)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -np.round(score, 9)))[:20]
        assert len(own) == 20 and query not in set(own["vec_id"])
        hits += len({*best.tolist()} & {*own["vec_id"]})
    assert found["query_id"].nunique() == 75 and hits >= 0.9 * 75 * 20


def _recall(found, x, every):
    hits = count = 0
    for query, own in found.groupby("query_id"):
        score = x.astype(np.float64) @ x[query].astype(np.float64)
        score[query] = -np.inf
        hits += len({*np.argsort(-score, kind="stable")[:20].tolist()} & {*own["vec_id"]})
        count += 1
    assert count == -(-len(x) // every)
    return hits / count / 20


@pytest.mark.parametrize("kind", ["groups", "unit", "normal"])
def test_recall_in_dense_groups_over_several_shards(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 2000)
    dice = np.random.default_rng(1)
    x = dice.normal(size=(5000, 48))
    if kind != "normal":
        x = x[dice.integers(0, 20, 5000)] + 0.1 * x
    if kind == "unit":
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = x.astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).toPandas()
    assert _recall(found, x, 20) >= 0.9


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.limit(1)).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 2.0), (2, 2.0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    listed = universe.filter("key % 7 = 0")
    cascade = BloomCascade.build(listed, universe, "key")
    assert len(cascade.levels) > 1
    assert universe.filter(cascade.holds(F.col("key")) != F.expr("key % 7 = 0")).count() == 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.org/en/12?x", "https://a.com/de/1", "a.com/de/1", None, "http://a.com?/fr/", "http://b.com/fr/#x",
            "http://xorg/", "http://y.org"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {r[0]: tuple(r[1:]) for r in judge_urls(pages).collect()}
    assert found == {
        0: ("www.example.org", "/en/12", "example.org/en/1", "block"), 1: ("a.com", "/de/1", "com/de/", "block"),
        2: ("", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("a.com", "", None, "block"),
        5: ("b.com", "/fr/", "com/fr/", "allow"), 6: ("xorg", "/", None, "allow"), 7: ("y.org", "", None, "allow")}


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(100, 101)], "a long, b long"))
    labels = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert labels == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
