"""Removal of byte strings that repeat within a corpus.

Every string of the wanted length has a smallest 100-byte gram, which depends on
its content alone, so equal strings agree on it. A first pass finds the grams
that occur more than once. A second pass sorts the stretches of text around
those, front-codes each against the one before it (length of the common prefix,
then the rest) and exchanges the sorted runs by gram; there every string of full
length is compared with all others that share its gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.arrays import SLICE_BYTES, byte_fingerprints, covered, pack, repeated, slices, spread, unions, unpack
from tendero.llm.repeats import (bucket_count, bucket_of, grouped, join_spans, keyed_texts, merged_spans,
                                 repeated_spans, rows, steps, inside, text_bytes)

# Bytes of text that a task sorts as one run, and that are wanted per bucket of the exchange.
RUN_BYTES = 16 << 20
BUCKET_BYTES = 12 << 20
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 (null: empty); strings lie in one document and are
    judged on the input, so all copies go, overlapping ones too. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining
    bytes, which may cut a character. Equal rows count as copies of each other.
    Other columns are ignored. Strings are compared by 64-bit fingerprints
    within their gram's bucket.
    """
    gram = max(1, length // 4)
    reach = length - gram + 1

    def grams(data, offsets):
        """Fingerprints of all grams, each string's smallest one, and which positions start a whole string."""
        codes, whole = np.full(len(data), _LAST), np.ones(len(data), dtype=bool)
        found = byte_fingerprints(data).windows(gram)
        codes[:len(found)] = found
        for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            codes[max(low, high - gram + 1):high] = _LAST
            whole[max(low, high - length + 1):high] = False
        return codes, _sliding(np.minimum, codes, reach, _LAST), whole

    def anchors(_, data, offsets):
        codes, least, whole = grams(data, offsets)
        # A gram is the smallest of some string if the largest minimum of the strings around it equals it.
        best = _sliding(np.maximum, np.where(whole, least, 0)[::-1], reach, np.uint64(0))[::-1]
        take = np.flatnonzero((codes == best) & (best > 0))
        row = np.searchsorted(offsets, take, side="right") - 1
        return spread(codes[take]), row, take - offsets[row]

    def stretches(batches):
        held, size = [], 0
        for batch, data, offsets in slices(batches):
            _, least, whole = grams(data, offsets)
            sizes = np.diff(offsets)
            row = np.repeat(np.arange(len(sizes)), sizes)
            position = np.arange(len(data)) - offsets[row]
            near = whole & inside(batch, row, position, sizes)
            # A stretch holds successive strings with the same smallest gram.
            same = near[1:] & near[:-1] & (least[1:] == least[:-1]) & (row[1:] == row[:-1])
            starts = np.flatnonzero(near & ~np.r_[False, same]) if len(near) else np.zeros(0, int)
            ends = np.flatnonzero(near & ~np.r_[same, False]) + length if len(near) else starts
            keys = batch.column("row_key").to_numpy(zero_copy_only=False).astype(np.int64)
            held += [(int(g), data[a:b].tobytes(), k, p) for g, a, b, k, p in
                     zip(spread(least[starts]), starts, ends, keys[row[starts]].tolist(), position[starts].tolist())]
            size += int((ends - starts).sum())
            if size >= RUN_BYTES:
                yield from run(held)
                held, size = [], 0
        if held:
            yield from run(held)

    def run(held):
        """One sorted, front-coded run per bucket; copies of a stretch within the run are settled here."""
        held.sort()
        gram_of = np.array([h[0] for h in held], dtype=np.uint64)
        keys, positions = (np.array([h[i] for h in held], dtype=t) for i, t in ((2, np.int64), (3, np.int32)))
        sizes = np.array([len(h[1]) for h in held], dtype=np.int32)
        equal = np.array([a[:2] == b[:2] for a, b in zip(held, held[1:])], dtype=bool)
        again, followed = np.r_[False, equal], np.r_[equal, False]
        settled = again | followed
        bucket = bucket_of(gram_of, buckets)
        done, done_edges = grouped(buckets, np.abs(keys[settled]) % buckets, keys[settled],
                                   positions[settled], sizes[settled])
        sent = np.flatnonzero(~again)
        edges = np.searchsorted(bucket[sent], np.arange(buckets + 1))
        for b in range(buckets):
            take = sent[edges[b]:edges[b + 1]]
            low, high = done_edges[b], done_edges[b + 1]
            if len(take) or low < high:
                texts = [held[i][1] for i in take]
                common = _common_prefixes(texts)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b], pa.int32()), "common": [pack(common)], "sizes": [pack(sizes[take])],
                    "rest": [b"".join(t[c:] for t, c in zip(texts, common.tolist()))],
                    "row_steps": [steps(keys[take])],
                    "positions": [pack(np.where(followed[take], -1, positions[take]).astype(np.int32))],
                    "done_rows": [steps(done[0][low:high])], "done_positions": [pack(done[1][low:high])],
                    "done_sizes": [pack(done[2][low:high])]})

    def compare(table: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(map(_decoded, table["common"], table["sizes"], table["rest"])), dtype=np.uint8)
        sizes, positions = unpack(table["sizes"], np.int32).astype(np.int64), unpack(table["positions"], np.int32)
        keys = rows(table["row_steps"])
        offsets, firsts = np.r_[0, np.cumsum(sizes)], np.r_[0, np.cumsum(sizes - length + 1)]
        codes = np.empty(firsts[-1], dtype=np.uint64)
        for low, high in _pieces(offsets, SLICE_BYTES):
            within = offsets[low:high + 1] - offsets[low]
            whole = np.ones(within[-1] - length + 1, dtype=bool)
            for end in within[1:-1].tolist():
                whole[end - length + 1:end] = False
            codes[firsts[low]:firsts[high]] = byte_fingerprints(data[offsets[low]:offsets[high]]).windows(length)[whole]
        hit = np.flatnonzero(_repeated_by_parts(codes))
        owner = np.searchsorted(firsts, hit, side="right") - 1
        hit, owner = (a[positions[owner] >= 0] for a in (hit, owner))
        shift = hit - firsts[owner]
        starts, ends, owner = unions(shift, shift + length, owner)
        keys = np.concatenate([keys[owner], rows(table["done_rows"])])
        spans = np.concatenate([ends - starts, unpack(table["done_sizes"], np.int32)]).astype(np.int32)
        starts = np.concatenate([positions[owner] + starts, unpack(table["done_positions"], np.int32)]).astype(np.int32)
        arrays, edges = grouped(buckets, np.abs(keys) % buckets, keys, starts, spans)
        out = [(b, *(a[edges[b]:edges[b + 1]] for a in arrays)) for b in range(buckets) if edges[b] < edges[b + 1]]
        return pa.table({"bucket": pa.array([o[0] for o in out], pa.int32()),
                         "row_steps": pa.array([steps(o[1]) for o in out], pa.binary()),
                         "positions": pa.array([pack(o[2]) for o in out], pa.binary()),
                         "lengths": pa.array([pack(o[3]) for o in out], pa.binary())})

    def keep(batches):
        for batch, data, offsets in slices(batches):
            starts, ends = batch.column("starts"), batch.column("ends")
            kept, removed, spans = [], [], []
            for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
                text = data[low:high]
                if starts[i].is_valid:
                    drop = covered(len(text), starts[i].values.to_numpy(), ends[i].values.to_numpy())
                    text = text[~drop]
                kept.append(text.tobytes())
                removed.append(high - low - len(text))
                spans.append(len(starts[i]) if starts[i].is_valid else 0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary())})

    texts = keyed_texts(docs)
    size = text_bytes(texts)
    buckets = max(12, size // BUCKET_BYTES + 1)
    near = repeated_spans(texts, anchors, bucket_count(2 * size / reach), reach - 1, 1)
    runs = join_spans(texts, near, "inner").mapInArrow(
        stretches, "bucket int, common binary, sizes binary, rest binary, row_steps binary, positions binary, "
                   "done_rows binary, done_positions binary, done_sizes binary")
    spans = merged_spans(runs.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        compare, "bucket int, row_steps binary, positions binary, lengths binary"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return join_spans(texts, spans, "left").mapInArrow(
        keep, f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept binary")


def _sliding(best: np.ufunc, values: np.ndarray, width: int, edge: np.uint64) -> np.ndarray:
    """``best`` of each value and the width - 1 after it, from running bests of blocks in both directions."""
    blocks = -(-(len(values) + width) // width)
    padded = np.full(blocks * width, edge, dtype=np.uint64)
    padded[:len(values)] = values
    square = padded.reshape(blocks, width)
    ahead = best.accumulate(square, axis=1).reshape(-1)
    back = best.accumulate(square[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return best(back[:len(values)], ahead[width - 1:width - 1 + len(values)])


def _pieces(offsets: np.ndarray, limit: int):
    """Ranges of successive texts of about ``limit`` bytes, at least one text each."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high
        low = high


def _repeated_by_parts(codes: np.ndarray) -> np.ndarray:
    """``repeated``, one range of values after the other, which takes a fraction of its memory."""
    part, out = (codes >> np.uint64(61)).astype(np.uint8), np.zeros(len(codes), dtype=bool)
    for p in range(8):
        at = np.flatnonzero(part == p)
        out[at[repeated(codes[at])]] = True
    return out


def _common_prefixes(texts: list[bytes]) -> np.ndarray:
    """Length of the prefix that each text shares with the one before it."""
    out = np.zeros(len(texts), dtype=np.int32)
    for i in range(1, len(texts)):
        a, b = texts[i - 1], texts[i]
        if a[:16] == b[:16]:
            size = min(len(a), len(b))
            differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
            first = int(differ.argmax())
            out[i] = first if differ[first] else size
    return out


def _decoded(common: pa.Scalar, sizes: pa.Scalar, rest: pa.Scalar) -> bytes:
    """The texts of one front-coded run, joined."""
    out, last, at, rest = [], b"", 0, rest.as_py()
    for shared, size in zip(unpack([common], np.int32).tolist(), unpack([sizes], np.int32).tolist()):
        last = last[:shared] + rest[at:at + size - shared]
        at += size - shared
        out.append(last)
    return b"".join(out)


def string_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``<base>/documents.parquet``: bytes, removed bytes and runs, and a digest of the rest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{base}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
