"""Find benchmark passages inside training documents by winnowing.

The fingerprint of a window of words is the smallest hash of the n-grams in it.
Neighbouring windows mostly agree on it, so few fingerprints stand for a text,
yet every window that a document shares with a benchmark item has the same one
on both sides. Documents that share a fingerprint are then compared window by
window. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.repeats import checked_join, keyed_texts
from tendero.session import ensure_checkpoint_dir

# Words per n-gram: long enough that only a shared passage has one in common.
GRAM = 7


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of digits, letters a-z and all characters beyond ASCII; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with_fingerprints(table: DataFrame, window: int, name: str) -> DataFrame:
    """Add the smallest n-gram hash of each window of ``hashes``; windows that reach past the end add a few more.

    Every step is a column of its own, since a nested expression would compute
    its parts again for each use.
    """
    def widen(table: DataFrame, width: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
        held = 1
        while held < width:
            step = min(held, width - held)
            table = table.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.size(name)), combine))
            held += step
        return table

    gram = min(GRAM, window)
    table = widen(table.withColumn(name, F.col("hashes")), gram, lambda a, b: F.xxhash64(a, b))
    # The last entries hold fewer words than an n-gram.
    table = table.withColumn(name, F.slice(name, 1, F.greatest(F.size(name) - gram + 1, F.lit(0))))
    return widen(table, window - gram + 1, lambda a, b: F.least(a, b))


def _windows(words: Column, size: int) -> Column:
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " ")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Count the words of each document that lie in a passage shared with a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item. Returns doc_id, n_words, n_hit, items (sorted ids, as text, of
    the items with passages in the document) and contaminated. Null and empty
    texts have no words and match nothing; equal rows are each returned; an empty
    benchmark hits nothing. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
             .withColumn("size", F.least(F.size("words"), F.lit(window))).filter("size > 0"))
    # At most ``window`` different sizes; usually one.
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect()) or [window]
    hashes = F.transform("words", lambda w: F.xxhash64(w))

    wanted = None
    passages = None
    for size in sizes:
        own = items.filter(F.col("size") == size)
        prints = _with_fingerprints(own.withColumn("hashes", hashes), size, "prints").select(
            F.explode("prints").alias("print"))
        texts = own.select("item_id", "size", F.explode(_windows(F.col("words"), size)).alias("passage"))
        wanted = prints if wanted is None else wanted.union(prints)
        passages = texts if passages is None else passages.union(texts)

    texts = keyed_texts(docs)
    split = texts.select("row_key", "doc_id", words_of(F.col("text")).alias("words"))
    prints = split.withColumn("n_words", F.size("words")).withColumn("hashes", hashes).drop("words")
    for size in sizes:
        prints = _with_fingerprints(prints, size, f"prints{size}")
    prints = prints.select("row_key", "doc_id", "n_words", F.explode_outer(F.array_distinct(
        F.concat(*[f"prints{size}" for size in sizes]))).alias("print"))
    seen = (checked_join(prints, wanted.distinct().withColumn("known", F.lit(True)), "print", "left", 48)
            .groupBy("row_key", "doc_id", "n_words").agg(F.coalesce(F.max("known"), F.lit(False)).alias("near"))
            .checkpoint())

    near = checked_join(texts.select("row_key", "text"), seen.filter("near").select("row_key").distinct(), "row_key", "left_semi", 32)
    near = near.select("row_key", words_of(F.col("text")).alias("words"))
    shared = near.select("row_key", F.explode(F.array(*[
        F.struct(F.lit(size).alias("size"), _windows(F.col("words"), size).alias("passages")) for size in sizes])).alias("w"))
    shared = shared.select("row_key", "w.size", F.posexplode("w.passages").alias("start", "passage"))
    hits = checked_join(shared, passages.distinct(), ["size", "passage"], "inner", 160).select(
        "row_key", "start", "size", "item_id").distinct().checkpoint()
    covered = (hits.select("row_key", "start", "size").distinct()
               .select("row_key", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("word"))
               .distinct().groupBy("row_key").agg(F.count("*").alias("n_hit")))
    found = hits.groupBy("row_key").agg(F.array_sort(F.collect_set("item_id")).alias("items")).join(covered, "row_key")
    # Equal rows share a key, and each of them gets the result.
    judged = seen.drop("doc_id").join(found, "row_key", "left")
    return texts.select("row_key", "doc_id").join(judged, "row_key").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def decontamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document of ``<base>/documents.parquet``, with a digest of the items."""
    found = find_contamination(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
