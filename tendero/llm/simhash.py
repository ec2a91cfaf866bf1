"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits.

Different fingerprints are dealt to tiles by the population counts of their two
halves. Every tile is compared exactly, by exclusive or and bit counts, with those
tiles whose population counts lie within the radius; all others are skipped, as
each differing bit moves a count by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.arrays import LOWER_CASE, slices
from tendero.llm.components import connected_components, join_names
from tendero.session import materialize

# Fingerprints per tile: the fullest pair of half counts holds about a hundredth of all.
TILE_CODES = 16_384
TILES_SHARE = 100
# Comparisons and hashes held at a time.
BLOCK = 1 << 21
HASHES = 1 << 16


def text_fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """The SimHash of each text as a signed long: doc_id and code.

    Texts are lower-cased (A-Z) and cut into runs without ASCII white space. Each
    ``words``-gram, repeats included, or the whole text if it is shorter, votes with
    the bits of its XXH64; a bit is set if more than half of the votes are. Texts
    without a word, null ones included, have the code 0.
    """
    def measure(batches):
        for batch, data, offsets in slices(batches):
            data = LOWER_CASE[data].tobytes()
            hashes, sizes = [], []
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                found = _gram_hashes(data[low:high].split(), words, seed)
                hashes.append(found)
                sizes.append(len(found))
            codes = _majorities(np.concatenate(hashes), np.array(sizes))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "code": codes.view(np.int64)})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, code long")


def _gram_hashes(tokens: list[bytes], words: int, seed: int) -> np.ndarray:
    if not tokens:
        return np.zeros(0, dtype=np.uint64)
    text = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    count = max(1, len(tokens) - words + 1)
    stops = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(text[a:b], seed) for a, b in zip(starts[:count].tolist(), stops)), np.uint64, count)


def _majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One code for each run of ``sizes`` hashes: the bits set in over half of them."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    votes = np.zeros((len(sizes), 64), dtype=np.int64)
    for low in range(0, len(hashes), HASHES):
        own = owner[low:low + HASHES]
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        bits = np.unpackbits(hashes[low:low + HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(votes * 2 > sizes[:, None], axis=1, bitorder="little").view(np.uint64).reshape(-1)


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 3, seed: int = 42) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over links, itself included. Documents without words share the
    fingerprint zero and are linked like any other. Equal rows are returned each;
    rows without an id take part, but never name a group that has an id. Other
    columns are ignored.
    """
    prints = materialize(text_fingerprints(docs, words, seed), "fingerprints")
    codes = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "codes")
    labels = connected_components(near_codes(codes, radius)).withColumnRenamed("node", "code")
    classes = codes.join(labels, "code", "left").withColumn("component", F.coalesce("component", "code"))
    classes = materialize(classes, "code_classes")
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("copies"))
    named = join_names(classes, names, "component").select("code", "component_id", "copies")
    return (join_names(prints, materialize(named, "named_codes"), "code")
            .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"))


def near_codes(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all codes which pairs within ``radius`` bits connect.

    Each pair of tiles returns a spanning forest of its links, so that a large group
    of near copies costs one link per member and tile pair.
    """
    splits = codes.count() // (TILE_CODES * TILES_SHARE) + 1
    tiles = (codes.groupBy(F.bit_count(F.shiftrightunsigned("code", 32)).alias("high"),
                           F.bit_count(F.col("code").bitwiseAND(0xFFFFFFFF)).alias("low"),
                           F.pmod(F.xxhash64("code"), F.lit(splits)).alias("split"))
             .agg(F.collect_list("code").alias("codes")))
    # Of two tiles, the one with the smaller (high, low, split) meets the other.
    steps = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1)
             if h + abs(l) <= radius and (h, l) >= (0, 0)]
    steps = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(l).alias("l")) for h, l in steps])
    meets = (tiles.withColumn("step", F.explode(steps))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(splits - 1)).cast("array<long>")))
             .filter("step.h > 0 OR step.l > 0 OR other >= split")
             .select((F.col("high") + F.col("step.h")).alias("high"), (F.col("low") + F.col("step.l")).alias("low"),
                     F.col("other").alias("split"), F.col("codes").alias("others")))

    def compare(batches):
        for batch in batches:
            for a, b in zip(batch.column("others"), batch.column("codes")):
                one, two = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                every = np.concatenate([one, two]).view(np.int64)
                for low, high in _forests(one, two, radius):
                    yield pa.RecordBatch.from_pydict({"a": every[low], "b": every[high]})

    met = meets.join(tiles, ["high", "low", "split"]).select("others", "codes")
    return met.repartition(48 * splits * splits).mapInArrow(compare, "a long, b long").filter("a != b")


def _forests(one: np.ndarray, two: np.ndarray, radius: int):
    """Links between codes of two tiles as positions in their concatenation, reduced to forests."""
    parts_one, parts_two = _quarter_counts(one), _quarter_counts(two)
    keys, owner = np.unique(parts_one, axis=0, return_inverse=True)
    order = np.argsort(owner.reshape(-1), kind="stable")
    edges = np.searchsorted(owner.reshape(-1)[order], np.arange(len(keys) + 1))
    root = np.arange(len(one) + len(two))
    for i, key in enumerate(keys):
        rows, near = order[edges[i]:edges[i + 1]], np.flatnonzero(np.abs(parts_two - key).sum(axis=1) <= radius)
        step = max(1, BLOCK // max(1, len(near)))
        for low in range(0, len(rows), step):
            some = rows[low:low + step]
            a, b = np.nonzero(np.bitwise_count(one[some][:, None] ^ two[near]) <= radius)
            if len(a):
                root = _joined(root, some[a], len(one) + near[b])
    linked = np.flatnonzero(root != np.arange(len(root)))
    if len(linked):
        yield linked, root[linked]


def _quarter_counts(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest members of the groups after linking a and b, given those before."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def simhash_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among ``<base>/documents.parquet`` by fingerprint, one row per document."""
    return simhash_groups(spark.read.parquet(f"{base}/documents.parquet"))
