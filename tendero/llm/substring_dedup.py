"""Removal of word passages that repeat within a corpus, found through difference-cover anchors.

Two copies of a passage lie at unrelated positions of their documents. Short
windows are hashed only where the position modulo a period falls in a
difference cover; since any two positions have a common shift into the cover,
every passage long enough shares at least one such anchor. The second step
extends around repeated anchors and compares whole windows there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.arrays import Fingerprints, Words, covered, slices
from tendero.llm.repeats import bucket_count, inside, join_spans, keyed_texts, repeated_spans, text_bytes

# Period and difference cover by the shortest window that allows it: every
# difference modulo the period occurs between two members of the cover.
COVERS = {
    35: (21, (3, 6, 7, 12, 14)),
    20: (13, (0, 1, 3, 9)),
    10: (7, (1, 2, 4)),
    1: (1, (0,)),
}


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Words are runs without ASCII white space, compared unchanged; windows lie
    in one document and are judged on the input, so all copies go. Returns
    doc_id, n_words, n_removed and kept_text, the other words joined by single
    spaces. A null or empty text has no words and an empty kept_text. Equal rows
    count as copies of each other. Other columns are ignored. Windows are compared by 64-bit
    fingerprints.
    """
    period, cover = next(COVERS[least] for least in COVERS if window >= least)
    anchor = window - period + 1
    in_cover = np.isin(np.arange(period), cover)

    def anchors(batch, data, offsets):
        words = Words(data, offsets)
        row, position = words.places()
        take = np.flatnonzero(in_cover[position % period] & (position + anchor <= words.counts[row]))
        return Fingerprints(words.codes()).of(take, take + anchor), row[take], position[take]

    def windows(batch, data, offsets):
        words = Words(data, offsets)
        row, position = words.places()
        near = inside(batch, row, position, words.counts)
        take = np.flatnonzero(near & (position + window <= words.counts[row]))
        return Fingerprints(words.codes()).of(take, take + window), row[take], position[take]

    def keep(batches):
        for batch, data, offsets in slices(batches):
            words = Words(data, offsets)
            starts, ends = batch.column("starts"), batch.column("ends")
            texts, removed = [], []
            for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                first, last = words.starts[low:high], words.ends[low:high]
                n_removed = 0
                if starts[i].is_valid:
                    drop = covered(len(first), np.minimum(starts[i].values.to_numpy(), len(first)),
                                   np.minimum(ends[i].values.to_numpy(), len(first)))
                    n_removed = int(drop.sum())
                    first, last = first[~drop], last[~drop]
                texts.append(_joined(data, first, last))
                removed.append(n_removed)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts, pa.string())})

    texts = keyed_texts(docs)
    n_words = text_bytes(texts) / 6
    near = repeated_spans(texts, anchors, bucket_count(n_words * len(cover) / period), period - 1, 1)
    candidates = join_spans(texts, near, "inner")
    spans = repeated_spans(candidates, windows, bucket_count(n_words / 3), 0, window)
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return join_spans(texts, spans, "left").mapInArrow(
        keep, f"doc_id {doc_id}, n_words long, n_removed long, kept_text string")


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words joined by single spaces."""
    if not len(starts):
        return b""
    # Each word is copied with the separator after it; that byte is then set to a space.
    lengths = ends - starts + 1
    ahead = np.cumsum(lengths)
    index = np.arange(ahead[-1]) + np.repeat(starts - ahead + lengths, lengths)
    out = data[np.minimum(index, len(data) - 1)]
    out[ahead - 1] = 0x20
    return out[:-1].tobytes()


def passage_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document of ``<base>/documents.parquet``: words, removed words and a digest of the kept text."""
    kept = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
