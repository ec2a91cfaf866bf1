"""Similarity join of documents by the Jaccard coefficient of their word n-grams.

All n-grams stand in one global order, that of their fingerprints, which is cut
into fragments. The overlap of two documents is counted fragment by fragment and
summed per pair. Which pairs are counted follows from three exact steps:
documents with equal sets become one, documents without enough n-grams that
occur elsewhere drop out, and within a group that shares a rare n-gram every
document is first measured against one pivot only, so a family of near copies
costs one pair per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.arrays import LOWER_CASE, Fingerprints, Words, distinct, slices
from tendero.llm.components import connected_components
from tendero.llm.repeats import bucket_count, checked_join, join_spans, keyed_texts, repeated_spans, text_bytes
from tendero.session import ensure_checkpoint_dir

FRAGMENTS = 16


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard coefficient of at least ``percent`` hundredths.

    Texts are lower-cased (A-Z) and cut into runs without ASCII white space; a
    document's set holds its distinct ``words``-grams, or the whole text as one if
    it is shorter. Returns doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links, itself included. Null or blank texts have empty
    sets and link with nothing. Equal rows link with each other; rows without an
    id take part, but never name a group that has an id. Other columns are ignored.
    """
    texts = keyed_texts(docs)
    ensure_checkpoint_dir(docs.sparkSession)

    def sets(data, offsets):
        """Sorted distinct n-gram fingerprints of each document."""
        found = Words(LOWER_CASE[data], offsets)
        codes = Fingerprints(found.codes())
        grams = codes.windows(words)
        for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
            yield distinct(grams[low:high - words + 1] if high - low >= words
                           else codes.of(np.array([low]), np.array([high]))[:high - low])

    def measure(batches):
        for batch, data, offsets in slices(batches):
            members = list(sets(data, offsets))
            sums = [np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s, initial=np.uint64(0))]).view(np.int64)
                    for s in members]
            yield pa.RecordBatch.from_pydict({
                "row_key": batch.column("row_key"), "doc_id": batch.column("doc_id"),
                "n": pa.array([len(s) for s in members], pa.int64()),
                "sum": pa.array([s[0] for s in sums], pa.int64()), "mix": pa.array([s[1] for s in sums], pa.int64())})

    def emit(choose):
        def grams(_, data, offsets):
            parts = [choose(s) for s in sets(data, offsets)]
            sizes = [len(p) for p in parts]
            position = np.concatenate([np.arange(n) for n in sizes]) if sizes else np.zeros(0, int)
            return np.concatenate(parts), np.repeat(np.arange(len(sizes)), sizes), position
        return grams

    def common_first(n):
        """How many n-grams two similar sets have in common, at least, in the parts that ``prefix`` gives of both."""
        return np.maximum(1, n * (100 - percent) // 100)

    def prefix(members):
        # At most as many are not shared as may differ, in any order that both sets follow.
        n = len(members)
        return members[:n - -(-n * percent // 100) + common_first(n)]

    def likely(batches):
        """Rows whose repeated first n-grams are as many as a similar set has in common with them."""
        for batch in batches:
            spans = batch.column("starts")
            lengths = batch.column("ends").flatten().to_numpy() - spans.flatten().to_numpy()
            found = np.bincount(spans.value_parent_indices().to_numpy(), lengths, minlength=len(spans))
            # The other set may be smaller.
            least = common_first(-(-batch.column("n").to_numpy() * percent // 100))
            yield pa.RecordBatch.from_pydict({"row_key": batch.column("row_key").filter(pa.array(found >= least))})

    def shared(batches):
        """N-grams that occur in several documents, for documents that have enough of them."""
        for batch, data, offsets in slices(batches):
            starts, ends = batch.column("starts"), batch.column("ends")
            chosen, sizes = [], []
            for i, members in enumerate(sets(data, offsets)):
                low, high = starts[i].values.to_numpy(), ends[i].values.to_numpy()
                if 100 * int((high - low).sum()) >= percent * len(members):
                    chosen.append((i, np.concatenate([members[a:b] for a, b in zip(low, high)]).view(np.int64)))
                    sizes.append(len(members))
            if chosen:
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("row_key").take(pa.array([i for i, _ in chosen])),
                    "n": pa.array(sizes, pa.int64()), "codes": pa.array([c for _, c in chosen], pa.list_(pa.int64()))})

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    measured = texts.mapInArrow(measure, f"row_key long, doc_id {doc_id}, n long, sum long, mix long").checkpoint()
    # One document stands for all that have the same set.
    same = ["n", "sum", "mix"]
    classes = measured.filter("n > 0").groupBy(same).agg(F.min("row_key").alias("doc"), F.count("*").alias("copies"))
    repeats = (measured.join(classes.filter("copies > 1"), same).filter("row_key != doc")
               .select("row_key").distinct())
    single = checked_join(texts, repeats, "row_key", "left_anti", 32)
    n_grams = text_bytes(texts) / 6
    near = repeated_spans(single, emit(prefix), bucket_count(n_grams * (100 - percent) / 50), 0, 1)
    near = near.join(measured.select("row_key", "n").distinct(), "row_key").mapInArrow(likely, "row_key long")
    single = checked_join(single, near, "row_key", "left_semi", 32)
    common = repeated_spans(single, emit(lambda members: members), bucket_count(n_grams / 2), 0, 1)
    sets_left = join_spans(single, common, "inner").mapInArrow(shared, "doc long, n long, codes array<long>").checkpoint()

    links = _links(sets_left, percent)
    labels = connected_components(links).withColumnsRenamed({"node": "doc"})
    grouped = (measured.join(classes.drop("copies"), same, "left")
               .join(labels, "doc", "left")
               .withColumn("component", F.coalesce("component", "doc", "row_key")).checkpoint())
    names = grouped.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("first"))
    return (grouped.join(names, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Enough similar pairs (a, b) to connect every two documents that similar pairs connect."""
    grams = sets.select("doc", "n", F.explode("codes").alias("code"))
    counts = grams.groupBy("code").agg(F.count("*").alias("docs")).filter("docs > 1")
    # Rare n-grams come first, so that texts that merely share a common passage do not meet here.
    by_rarity = Window.partitionBy("doc").orderBy("docs", "code")
    postings = (grams.join(counts, "code")
                .withColumn("shared", F.count("*").over(Window.partitionBy("doc")))
                .withColumn("place", F.row_number().over(by_rarity) - F.col("shared") + F.col("n"))
                .filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
                .select("code", F.struct((F.col("n") - F.col("shared")).alias("private"), "doc", "n",
                                         (F.col("n") - F.col("place") + 1).alias("ahead")).alias("x")).checkpoint())

    # The document with the fewest n-grams of its own is closest to what the others were copied from.
    pivots = postings.groupBy("code").agg(F.min("x").alias("pivot"), F.min("x.n").alias("least"))
    met = postings.join(pivots, "code")
    first = _overlaps(met.filter((F.col("x.doc") != F.col("pivot.doc")) & _possible("x", "pivot", percent))
                      .select(F.col("pivot.doc").alias("a"), F.col("x.doc").alias("b")).distinct(), sets)
    links = first.filter(_similar(percent)).select("a", "b").checkpoint()

    # What no pivot has connected is compared with the others that share a rare n-gram and lie in another component.
    labels = connected_components(links)
    placed = (met.join(labels.toDF("doc", "own"), F.col("x.doc") == F.col("doc"), "left").drop("doc")
              .join(labels.toDF("doc", "main"), F.col("pivot.doc") == F.col("doc"), "left")
              .select("code", "x", "least", F.coalesce("own", "x.doc").alias("component"),
                      F.coalesce("main", "pivot.doc").alias("main")).checkpoint())
    # At best the smallest document here has all n-grams from this one on.
    apart = placed.filter((F.col("component") != F.col("main"))
                          & (F.col("x.ahead") * (100 + percent) >= (F.col("x.n") + F.col("least")) * percent))
    others = placed.select("code", F.col("x").alias("y"), F.col("component").alias("other"), "main")
    rest = (apart.drop("main").join(others, "code")
            .filter((F.col("component") != F.col("other")) & _possible("x", "y", percent)
                    & ((F.col("other") == F.col("main")) | (F.col("x.doc") < F.col("y.doc"))))
            .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct())
    return links.union(_overlaps(rest, sets).filter(_similar(percent)).select("a", "b")).checkpoint()


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two documents can be similar if this n-gram is the first that they share.

    Their overlap is then at most what either has from this n-gram on. Similar
    documents pass at their first common n-gram, so none is lost.
    """
    overlap = F.least(f"{x}.ahead", f"{y}.ahead")
    return overlap * (100 + percent) >= (F.col(f"{x}.n") + F.col(f"{y}.n")) * percent


def _similar(percent: int) -> Column:
    union = F.col("n_a") + F.col("n_b") - F.col("overlap")
    return F.col("overlap") * 100 >= union * percent


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Shared n-grams of each pair, counted per fragment of the global order and summed."""
    width = (1 << 63) // FRAGMENTS * 2
    fragments = (sets.select("doc", "n", F.explode("codes").alias("code"))
                 .groupBy("doc", "n", F.floor(F.col("code") / width).alias("fragment"))
                 .agg(F.collect_list("code").alias("codes")))
    a = fragments.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("codes").alias("codes_a"))
    b = fragments.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("codes").alias("codes_b"))
    return (pairs.join(b, "b").join(a, ["a", "fragment"])
            .groupBy("a", "b", "n_a", "n_b")
            .agg(F.sum(F.size(F.array_intersect("codes_a", "codes_b"))).alias("overlap")))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among ``<base>/documents.parquet``, one row per document."""
    return near_duplicate_groups(spark.read.parquet(f"{base}/documents.parquet"))
