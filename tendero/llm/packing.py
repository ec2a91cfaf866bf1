"""Packing of tokenized documents into training sequences, related documents together.

All documents stand in one order, by their rarest terms, which is cut into shards
of bounded size; so documents that share rare terms meet in a shard. Each shard
holds an index with BM25 weights, whose term rarity and mean length are those of
all documents: the documents most related to a seed, and not used yet, fill the
rest of its window, and the last of them is cut to fit.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.arrays import distinct, pack, unpack
from tendero.session import materialize

# Text per shard; the shard's index is held by one task.
SHARD_BYTES = 12 << 20
# Terms of a document that decide its place in the order, and documents looked at per shard to cut it.
PLACE_TERMS = 16
SAMPLE = 64
# Pieces handed over at once, and ids weighed at once: a task holds its shard, but no second copy of it.
PIECES = 256
WEIGHED_IDS = 1 << 18
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def load_encoding(path: str):
    """The vocabulary of a byte-level BPE ``tokenizers`` file in the faster encoder of tiktoken."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # Byte-level vocabularies spell bytes as characters: printable ones as themselves, the others from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    return tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def load_tokenizer(path: str):
    """A function from text to ids, in which a special token written out in a text gets its own id, as in ``tokenizers``."""
    return functools.partial(load_encoding(path).encode, allowed_special="all")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file at every executor. Each
    document is its ids followed by ``end_id``; a null or empty text is that id
    alone. Whole windows of a long document are sequences of their own. Returns
    one row per piece: doc_id, start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence. Equal rows are packed each for itself. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARD_BYTES) + 1

    def tokenize(batches):
        encode = functools.partial(load_encoding(tokenizer).encode_to_numpy, allowed_special="all")
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                ids = [pack(np.append(encode(t), end_id).astype(np.uint32)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    tokens = materialize(texts.mapInArrow(tokenize, f"doc_id {doc_id}, ids binary"), "tokens")
    statistics = _Statistics.of(tokens, window)
    # Equal documents are told apart by a number, so that many copies spread over several shards.
    numbered = tokens.withColumn("number", F.xxhash64(F.monotonically_increasing_id()))
    cuts = _cuts(numbered, statistics, window, shards)

    def place(batches):
        for batch in batches:
            shard = [bisect.bisect_right(cuts, key) for key in _places(batch, statistics, window)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shard": pa.array(shard, pa.int64()),
                                              "ids": batch.column("ids")})

    def fill(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, documents = [], []
        for batch in batches:
            doc_ids.append(batch.column("doc_id").take(pa.array(range(batch.num_rows))))  # a copy, so the batch can go
            documents.extend(unpack([x], np.uint32) for x in batch.column("ids"))
        doc_ids, sizes = pa.chunked_array(doc_ids), np.array([len(d) for d in documents], dtype=np.int64)
        pieces = np.array(list(_sequences(documents, window, statistics)), dtype=np.int64).reshape(-1, 5)
        for low in range(0, len(pieces), PIECES):
            doc, start, length, sequence, offset = pieces[low:low + PIECES].T
            ids = [documents[d][s:s + n].tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids.take(pa.array(doc)).combine_chunks(), "start": np.ascontiguousarray(start),
                "length": np.ascontiguousarray(length), "ids": pa.array(ids, pa.binary()), "doc_tokens": sizes[doc],
                "sequence_id": sequence + (key[0].as_py() << 32), "offset": np.ascontiguousarray(offset)})

    placed = numbered.mapInArrow(place, f"doc_id {doc_id}, shard long, ids binary") if cuts else tokens.select(
        "doc_id", F.lit(0).cast("long").alias("shard"), "ids")
    return (placed.repartition(shards, "shard").groupBy("shard")
            .applyInArrow(fill, f"doc_id {doc_id}, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long"))


@dataclass
class _Statistics:
    """Over the ends of all documents, which share windows: their count, mean length and the holders of each term."""

    count: int
    mean: float
    holders: np.ndarray

    @classmethod
    def of(cls, tokens: DataFrame, window: int) -> _Statistics:
        def count(batches):
            holders, documents, length = np.zeros(1, dtype=np.int64), 0, 0
            for batch in batches:
                for ids in batch.column("ids"):
                    end = _end(unpack([ids], np.uint32), window)
                    found = distinct(end)
                    if len(found) and found[-1] >= len(holders):
                        holders = np.r_[holders, np.zeros(int(found[-1]) + 1, dtype=np.int64)]
                    holders[found] += 1
                    documents, length = documents + 1, length + len(end)
            terms = np.flatnonzero(holders)
            yield pa.RecordBatch.from_pydict({"term": np.r_[-2, -1, terms], "n": np.r_[documents, length, holders[terms]]})

        found = tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        term, n = found["term"].to_numpy(), found["n"].to_numpy()
        held = np.zeros(max(term.max(initial=0), 0) + 3, dtype=np.int64)
        held[term + 2] = n
        return cls(int(held[0]), held[1] / max(held[0], 1), held[2:])

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        holders = self.holders[terms]
        return np.where(holders < 2, 0, np.log1p((self.count - holders + 0.5) / (holders + 0.5)))


def _end(ids: np.ndarray, window: int) -> np.ndarray:
    """What is left of a document after its whole windows."""
    return ids[len(ids) // window * window:]


def _places(batch: pa.RecordBatch, statistics: _Statistics, window: int) -> list[bytes]:
    """Sort keys that put documents with the same rarest terms next to each other; terms of one document alone do not count."""
    order = np.argsort(statistics.holders, kind="stable")
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order))
    alone = int((statistics.holders < 2).sum())
    keys = []
    for ids, number in zip(batch.column("ids"), batch.column("number").to_pylist()):
        ranks = distinct(rank[_end(unpack([ids], np.uint32), window)])
        ranks = ranks[np.searchsorted(ranks, alone):][:PLACE_TERMS].astype(">u4")
        keys.append(ranks.tobytes().ljust(4 * PLACE_TERMS, b"\xff") + (number + (1 << 63)).to_bytes(8, "big"))
    return keys


def _cuts(numbered: DataFrame, statistics: _Statistics, window: int, shards: int) -> list[bytes]:
    """Keys at which the order of all documents is cut into shards of about equal numbers of ids."""
    if shards == 1:
        return []

    def look(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"place": pa.array(_places(batch, statistics, window), pa.binary()),
                                              "size": pa.array([len(x.as_buffer()) for x in batch.column("ids")], pa.int64())})

    share = min(1.0, SAMPLE * shards / max(statistics.count, 1))
    sample = numbered.filter(F.pmod("number", F.lit(1_000_003)) < share * 1_000_003)
    found = sorted((r["place"], r["size"]) for r in sample.mapInArrow(look, "place binary, size long").collect())
    if not found:
        return []
    reach = np.cumsum([size for _, size in found])
    at = np.searchsorted(reach, reach[-1] * np.arange(1, shards) / shards)
    return [bytes(found[i][0]) for i in at]


def _sequences(documents: list[np.ndarray], window: int, statistics: _Statistics):
    """Pieces (document, start, length, sequence, offset) of one shard."""
    sequence = 0
    starts = np.array([len(d) // window * window for d in documents])
    left = np.array([len(d) for d in documents]) - starts
    for doc, whole in enumerate(starts.tolist()):
        for start in range(0, whole, window):
            yield doc, start, window, sequence, 0
            sequence += 1
    related = _Bm25([d[s:] for d, s in zip(documents, starts)], statistics)
    for seed in range(len(documents)):
        if not left[seed]:
            continue
        room, later = window, seed + 1
        neighbours = iter([seed])
        while room:
            doc = next((d for d in neighbours if left[d]), None)
            if doc is None:
                while later < len(documents) and not left[later]:
                    later += 1
                if later == len(documents):
                    break
                doc = later
            size = min(room, int(left[doc]))
            yield doc, int(starts[doc]), size, sequence, window - room
            starts[doc] += size
            left[doc] -= size
            room -= size
            if doc == seed and room:
                neighbours = related.to(seed, left > 0)
        sequence += 1


def _weigh(documents: list[np.ndarray], statistics: _Statistics, k1: float, b: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's different terms with their BM25 weights, by document and term."""
    sizes = np.array([len(d) for d in documents])
    keys = np.repeat(np.arange(len(documents), dtype=np.uint64) << np.uint64(32), sizes) | np.concatenate(documents)
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    times = np.diff(np.r_[first, len(keys)])
    doc, term = (keys[first] >> np.uint64(32)).astype(np.int32), (keys[first] & np.uint64(0xFFFFFFFF)).astype(np.int32)
    weights = statistics.rarity(term) * times * (k1 + 1) / (times + k1 * (1 - b + b * sizes[doc] / max(statistics.mean, 1)))
    return doc, term, weights.astype(np.float32)


class _Bm25:
    """Index of token ids with BM25 weights: a matrix for the terms that many documents hold, postings for the others."""

    def __init__(self, documents: list[np.ndarray], statistics: _Statistics, k1: float = 1.2, b: float = 0.75):
        self.count = len(documents)
        reach = np.cumsum([len(d) for d in documents])
        parts, low = [], 0
        while low < self.count:
            high = max(low + 1, int(np.searchsorted(reach, (reach[low - 1] if low else 0) + WEIGHED_IDS, side="right")))
            doc, term, weights = _weigh(documents[low:high], statistics, k1, b)
            parts.append((doc + np.int32(low), term, weights))
            low = high
        doc, term, weights = map(np.concatenate, zip(*parts))
        del parts
        holders = np.bincount(term)
        # The matrix has at most eight cells for each weight in it.
        common = holders * 8 >= self.count
        column = np.cumsum(common) - 1
        dense = common[term]
        self.matrix = np.zeros((int(common.sum()), self.count), dtype=np.float32)
        self.matrix[column[term[dense]], doc[dense]] = weights[dense]
        self.columns, self.column_bounds = column[term[dense]], np.searchsorted(doc[dense], np.arange(self.count + 1))
        doc, self.terms, weights = doc[~dense], term[~dense], weights[~dense]
        self.bounds = np.searchsorted(doc, np.arange(self.count + 1))
        order = np.argsort(self.terms, kind="stable")
        self.docs, self.weights = doc[order], weights[order]
        self.postings = np.r_[0, np.cumsum(np.bincount(self.terms, minlength=len(holders)))]
        # Seeds are scored against the matrix several at a time.
        self.block = max(1, min(64, (1 << 22) // max(self.count, 1)))
        self.scored: dict[int, np.ndarray] = {}

    def _scores(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Scores of all documents for all terms of the seed."""
        if seed not in self.scored:
            seeds = [seed, *(seed + 1 + np.flatnonzero(unused[seed + 1:seed + 4 * self.block])[:self.block - 1]).tolist()]
            held = np.zeros((len(seeds), len(self.matrix)), dtype=np.float32)
            for row, s in enumerate(seeds):
                held[row, self.columns[self.column_bounds[s]:self.column_bounds[s + 1]]] = 1
            self.scored = dict(zip(seeds, held @ self.matrix))
        scores = self.scored.pop(seed)
        for t in self.terms[self.bounds[seed]:self.bounds[seed + 1]].tolist():
            low, high = self.postings[t], self.postings[t + 1]
            scores[self.docs[low:high]] += self.weights[low:high]
        return scores

    def to(self, seed: int, unused: np.ndarray, first: int = 32) -> Iterator[int]:
        """All unused documents that share a term with the seed, best first."""
        scores = self._scores(seed, unused)
        scores[~unused] = 0
        while True:
            best = np.argpartition(-scores, first)[:first] if self.count > first else np.arange(self.count)
            best = best[np.argsort(-scores[best], kind="stable")]
            best = best[scores[best] > 0]
            if not len(best):
                return
            yield from best.tolist()
            scores[best] = 0
            first *= 4


def packing_job(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents of ``<base>/documents.parquet`` with a checksum of their ids.

    The tokenizer defaults to byte_bpe_50k.json in the folder of TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (pack_documents(spark.read.parquet(f"{base}/documents.parquet"), tokenizer)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
