"""Find fingerprints that occur more than once in a corpus, without bringing a common one together.

Every task sorts the fingerprints of its own documents first. Those that repeat
within the task are settled there; the rest, and one row for each settled
fingerprint, go to buckets by value, where runs of equal fingerprints from
different tasks meet. A passage that a third of all documents share therefore
costs one entry per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.arrays import distinct, pack, repeated, slices, unions, unpack
from tendero.session import ensure_checkpoint_dir

# Fingerprints held by a task before it writes them out, and wanted per bucket.
TASK_FINGERPRINTS = 1_000_000
BUCKET_FINGERPRINTS = 1_000_000
# A table of spans up to this size is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 24 << 20

SPANS = "row_key long, starts array<int>, ends array<int>"

Emit = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def keyed(docs: DataFrame) -> DataFrame:
    """Add a ``row_key`` that tells the rows apart, in place of any earlier column of that name.

    The key is doc_id where that names each row. If ids are missing or repeated,
    it is a hash of id and text, so only fully equal rows share a key; as they
    get equal results, that does no harm.
    """
    odd = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").limit(1).count()
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text") if odd else F.col("doc_id").cast("long"))


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns of these names, so that a job can use them; the second value renames them back."""
    aside = {name: f"{name} (input)" for name in names if name in docs.columns}
    return docs.withColumnsRenamed(aside), {new: old for old, new in aside.items()}


def keyed_texts(docs: DataFrame) -> DataFrame:
    """The ids and texts of documents with their row keys."""
    return keyed(docs.select("doc_id", F.col("text").cast("string").alias("text")))


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(fingerprints: float) -> int:
    return max(12, int(fingerprints / BUCKET_FINGERPRINTS) + 1)


def repeated_spans(texts: DataFrame, emit: Emit, buckets: int, before: int, after: int) -> DataFrame:
    """Spans around every position whose fingerprint occurs at another position as well.

    ``emit`` maps a slice of documents to fingerprints, document rows and
    positions, in order of document and position. A repeated fingerprint at
    position p gives the span from p - before to p + after; overlapping spans of
    a document are merged. The result has one row for each document with spans.
    """
    def settle(batches):
        held, size = [], 0
        for batch, data, offsets in slices(batches):
            codes, row, position = emit(batch, data, offsets)
            keys = batch.column("row_key").to_numpy(zero_copy_only=False).astype(np.int64)
            held.append((codes, keys[row], position.astype(np.int32)))
            size += len(codes)
            if size >= TASK_FINGERPRINTS:
                yield from settled(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield from settled(*map(np.concatenate, zip(*held)))

    def settled(codes, keys, positions):
        known = repeated(codes)
        heads = distinct(codes[known])
        for b, (code, key, position, head, done_key, done_position) in parts(
                codes[~known], keys[~known], positions[~known], heads, keys[known], positions[known]):
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([b], pa.int32()), "codes": [pack(code)], "row_steps": [steps(key)],
                "positions": [pack(position)], "heads": [pack(head)], "done_rows": [steps(done_key)],
                "done_positions": [pack(done_position)]})

    def parts(codes, keys, positions, heads, done_keys, done_positions):
        one, two, three = bucket_of(codes, buckets), bucket_of(heads, buckets), np.abs(done_keys) % buckets
        groups = [grouped(buckets, one, codes, keys, positions), grouped(buckets, two, heads),
                  grouped(buckets, three, done_keys, done_positions)]
        for b in range(buckets):
            row = [a for arrays, edges in groups for a in (x[edges[b]:edges[b + 1]] for x in arrays)]
            if any(len(a) for a in row):
                yield b, row

    def meet(table: pa.Table) -> pa.Table:
        codes, heads = unpack(table["codes"], np.uint64), unpack(table["heads"], np.uint64)
        keys, positions = rows(table["row_steps"]), unpack(table["positions"], np.int32)
        hit = repeated(np.concatenate([codes, heads]))[:len(codes)]
        keys = np.concatenate([keys[hit], rows(table["done_rows"])])
        positions = np.concatenate([positions[hit], unpack(table["done_positions"], np.int32)])
        order = np.lexsort((positions, keys))
        keys, positions = keys[order], positions[order]
        (arrays, edges) = grouped(buckets, np.abs(keys) % buckets, keys, positions)
        out = [(b, *(a[edges[b]:edges[b + 1]] for a in arrays)) for b in range(buckets) if edges[b] < edges[b + 1]]
        return pa.table({"bucket": pa.array([b for b, _, _ in out], pa.int32()),
                         "row_steps": pa.array([steps(k) for _, k, _ in out], pa.binary()),
                         "positions": pa.array([pack(p) for _, _, p in out], pa.binary())})

    spread = texts.mapInArrow(settle, "bucket int, codes binary, row_steps binary, positions binary, "
                                      "heads binary, done_rows binary, done_positions binary")
    met = spread.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(meet, "bucket int, row_steps binary, positions binary")
    return merged_spans(met, before, after)


def merged_spans(found: DataFrame, before: int = 0, after: int | None = None) -> DataFrame:
    """One row of merged spans per document, from packed rows of a bucket of documents.

    ``found`` has bucket, row_steps and positions, and, if ``after`` is None,
    lengths of the spans that start there.
    """
    def merge(table: pa.Table) -> pa.Table:
        keys, positions = rows(table["row_steps"]), unpack(table["positions"], np.int32)
        ends = positions + (unpack(table["lengths"], np.int32) if after is None else after)
        order = np.lexsort((positions, keys))
        starts, ends, keys = unions(np.maximum(positions - before, 0)[order], ends[order], keys[order])
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, int)
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(a, pa.int32())) for a in (starts, ends)]
        return pa.table({"row_key": pa.array(keys[edges[:-1]], pa.int64()), "starts": lists[0], "ends": lists[1]})

    return found.groupBy("bucket").applyInArrow(merge, SPANS)


def grouped(buckets: int, bucket: np.ndarray, *arrays: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The arrays in order of bucket, and where each bucket begins."""
    order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.int32), kind="stable")
    return [a[order] for a in arrays], np.searchsorted(bucket[order], np.arange(buckets + 1))


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def steps(keys: np.ndarray) -> bytes:
    """Row keys as differences, which compress well for documents in id order."""
    return pack(np.diff(keys, prepend=np.int64(0)))


def rows(column: pa.ChunkedArray) -> np.ndarray:
    parts = [np.cumsum(unpack([x], np.int64)) for x in column if x.is_valid and len(x.as_buffer())]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def checked_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str, row_bytes: Column | int) -> DataFrame:
    """Join with a table that is written first; it is broadcast if its measured size allows that, else shuffled."""
    ensure_checkpoint_dir(left.sparkSession)
    right = right.checkpoint()
    size = right.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return left.join(F.broadcast(right) if size <= BROADCAST_BYTES else right, on, how)


def join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Add the spans to their documents."""
    return checked_join(texts, spans, "row_key", how, F.size("starts") * 8 + 64)


def inside(batch: pa.RecordBatch, row: np.ndarray, position: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Mask of the positions (in order of row) that lie in their document's spans."""
    starts, ends = batch.column("starts"), batch.column("ends")
    owner = starts.value_parent_indices().to_numpy() if len(starts) else np.zeros(0, int)
    base = np.r_[0, np.cumsum(limits)]
    low, high = starts.flatten().to_numpy(), ends.flatten().to_numpy()
    low = np.minimum(low, limits[owner]) + base[owner]
    high = np.minimum(high, limits[owner]) + base[owner]
    change = np.zeros(base[-1] + 1, dtype=np.int32)
    np.add.at(change, low, 1)
    np.add.at(change, high, -1)
    return np.cumsum(change)[:-1][base[row] + position] > 0
