"""Alignment of two tokenizers over the same texts, to carry labels or probabilities from one to the other.

The tokens of both are intervals of the text's bytes. Sorted together by start,
with the running maximum of their ends, they fall into groups wherever a start
reaches that maximum: there both tokenizers cut. Overlapping tokens of a group are
linked, and each pair of ids is counted by the documents that hold it linked.
"""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.components import join_names
from tendero.llm.packing import load_encoding
from tendero.session import materialize

# Texts are aligned together up to about this many characters.
BLOCK_CHARACTERS = 1 << 17
# Counted pairs of ids that are sent to every task at most, the most frequent ones.
BROADCAST_PAIRS = 1_000_000


@functools.lru_cache(maxsize=1)
def _byte_level(path: str):
    """Encoder of a list of texts with a byte-level BPE file, and the bytes of each id."""
    encoding = load_encoding(path)
    entries = [b""] * encoding.n_vocab
    for i in range(encoding.n_vocab):
        if i not in encoding._special_tokens.values():
            entries[i] = encoding.decode_single_token_bytes(i)
    return lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], entries


@functools.lru_cache(maxsize=1)
def _pieces(path: str):
    """Encoder of a list of texts with a sentencepiece model, which puts a space first, and the bytes of each id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelled = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    entries = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode()
               for i, piece in enumerate(spelled)]
    return lambda texts: model.encode(texts, num_threads=1), entries


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, keep_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B) in each text.

    Both are paths at every executor; A gets a space before the text, as B does by
    itself, and strings of special tokens are plain text. Bytes at which tokens of both
    end part them into groups; tokens of A and B whose bytes overlap are linked. Returns
    doc_id, the tokens n_a and n_b, n_groups, n_links, n_best (links whose pair of ids
    is held linked by the most documents of all pairs with that id of A), count_sum (over
    the links, the documents that hold the pair linked) and groups_sha256, the digest of
    the groups written as ``a1,a2|b1;a3|b2,b3``, which ``keep_groups`` adds as groups.

    Null and empty texts, and those that either tokenizer does not spell out in full,
    have no tokens: all numbers are 0 and the groups are empty, undigested. Equal rows
    are counted and returned each. Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))

    def align(batches):
        (encode_a, bytes_a), (encode_b, bytes_b) = _byte_level(byte_level), _pieces(pieces)
        sizes_a, sizes_b = (np.array([*map(len, entries)]) for entries in (bytes_a, bytes_b))
        for batch in batches:
            for low, high in _blocks(batch.column("text")):
                part = batch.slice(low, high - low)
                given = [text or "" for text in part.column("text").to_pylist()]
                a, b = encode_a(given), encode_b(given)
                for i, text in enumerate(given):
                    spelled = b" " + text.encode()
                    if not text or b"".join([bytes_a[t] for t in a[i]]) != spelled or b"".join([bytes_b[t] for t in b[i]]) != spelled:
                        a[i], b[i] = [], []
                found = _aligned(a, b, sizes_a, sizes_b)
                groups = found.pop("groups")
                found["groups_sha256"] = pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups])
                if keep_groups:
                    found["groups"] = pa.array([g.decode() for g in groups])
                yield pa.RecordBatch.from_pydict({"row": part.column("row"), "doc_id": part.column("doc_id")} | found)

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    kept = ["groups_sha256", "groups"] if keep_groups else ["groups_sha256"]
    aligned = materialize(texts.mapInArrow(align, (
        f"row long, doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, pairs array<long>, times array<int>, "
        + ", ".join(f"{c} string" for c in kept))), "aligned")
    counts = linked_ids(aligned)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    sums = (join_names(links.withColumnRenamed("pairs", "pair"), counts, "pair", _frequent(counts)).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], *kept)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """Each linked pair of ids (A in the upper half of ``pair``) with its documents, and whether no other pair of A has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return materialize(counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"),
                                                     F.col("documents").alias("copies")), "linked_ids")


def _frequent(counts: DataFrame) -> int:
    """The smallest power of two of documents that at most ``BROADCAST_PAIRS`` pairs reach."""
    sizes = counts.groupBy(F.floor(F.log2("documents")).alias("power")).count().collect()
    power = max((s["power"] for s in sizes), default=0) + 1
    while power and sum(s["count"] for s in sizes if s["power"] >= power - 1) <= BROADCAST_PAIRS:
        power -= 1
    return 1 << power


def _blocks(texts: pa.Array):
    """Ranges of rows with about ``BLOCK_CHARACTERS`` each."""
    low, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= BLOCK_CHARACTERS or i == len(texts) - 1:
            yield low, i + 1
            low, size = i + 1, 0


def _aligned(a: list[list[int]], b: list[list[int]], sizes_a: np.ndarray, sizes_b: np.ndarray) -> dict:
    """Numbers, linked id pairs and written groups of texts whose tokens in a and b spell the same bytes."""
    docs = np.arange(len(a))
    n_a, n_b = (np.array([*map(len, x)]) for x in (a, b))
    ids = np.concatenate([np.array(x, dtype=np.int64) for x in (*a, *b)])
    count = n_a.sum()
    stop = np.concatenate([np.cumsum(sizes_a[ids[:count]]), np.cumsum(sizes_b[ids[count:]])])
    start = stop - np.concatenate([sizes_a[ids[:count]], sizes_b[ids[count:]]])
    side = np.repeat([0, 1], [count, len(ids) - count])
    owner = np.concatenate([np.repeat(docs, n_a), np.repeat(docs, n_b)])

    # Texts follow one another, so their ends part groups like any other place where both tokenizers cut.
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(stop[order])
    first = np.r_[True, start[order][1:] >= reach[:-1]][:len(order)]
    group = np.cumsum(first)
    n_groups = np.bincount(owner[order][first], minlength=len(docs))
    in_groups = np.lexsort((side[order], group))
    order, group = order[in_groups], group[in_groups]

    # Within a group, each token of A meets those of B that end after its start and start before its end.
    low = np.searchsorted(stop[count:], start[:count], side="right")
    met = np.searchsorted(start[count:], stop[:count], side="left") - low
    other = np.arange(met.sum()) - np.repeat(np.cumsum(met) - met, met) + np.repeat(low, met)
    pair = np.repeat(ids[:count], met) << 32 | ids[count:][other]
    holder = np.repeat(owner[:count], met)
    n_links = np.bincount(holder, minlength=len(docs))
    by_pair = np.lexsort((pair, holder))
    pair, holder = pair[by_pair], holder[by_pair]
    new = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (holder[1:] != holder[:-1])][:len(pair)])
    edges = pa.array(np.searchsorted(holder[new], np.arange(len(docs) + 1)), pa.int32())
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
            "pairs": pa.ListArray.from_arrays(edges, pa.array(pair[new])),
            "times": pa.ListArray.from_arrays(edges, pa.array(np.diff(np.r_[new, len(pair)]), pa.int32())),
            "groups": _written(ids[order], side[order], group, np.cumsum(n_a + n_b))}


def _written(ids: np.ndarray, side: np.ndarray, group: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids of each text in decimal, with commas between tokens, bars between sides and semicolons between groups."""
    powers = 10 ** np.arange(len(str(int(ids.max(initial=0)))) - 1, -1, -1)
    text = np.empty((len(ids), len(powers) + 1), dtype=np.uint8)
    text[:, :-1] = ids[:, None] // powers % 10 + ord("0")
    text[:, -1] = ord(",")
    text[:-1, -1][side[1:] != side[:-1]] = ord("|")
    text[:-1, -1][group[1:] != group[:-1]] = ord(";")
    shown = np.ones(text.shape, dtype=bool)
    shown[:, :-2] = ids[:, None] >= powers[:-1]
    shown[ends[ends > 0] - 1, -1] = False
    cuts = np.r_[0, np.cumsum(shown.sum(axis=1))][np.r_[0, ends]].tolist()
    written = text[shown].tobytes()
    return [written[low:high] for low, high in zip(cuts[:-1], cuts[1:])]


def alignment_job(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Both tokenizers of the folder ``tokenizers`` (default: TOKENIZER_DIR) aligned on ``<base>/documents.parquet``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
