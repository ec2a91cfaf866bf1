"""Language identification in two steps: the language family first, then the language within it.

Families differ clearly, close relatives do not; so each family has its own
linear support vector machines, one for every two of its languages, which look
only at what tells those two apart.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.llm.arrays import LOWER_CASE, slices

# Languages by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "fy", "lb"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "indo-aryan": ("hi", "ur", "bn", "pa", "mr", "gu", "ne"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "uralic": ("fi", "et", "hu"),
    "semitic": ("ar", "he", "mt", "am"),
}
UNDETERMINED = "und"
TRIGRAMS = 4096


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unit vectors of the square roots of byte and hashed trigram counts, one row per document."""
    data = LOWER_CASE[data].astype(np.int64)
    count = len(offsets) - 1
    row = np.repeat(np.arange(count), np.diff(offsets))
    single = np.bincount(row * 256 + data, minlength=count * 256).reshape(count, 256)
    whole = row[2:] == row[:-2]
    trigram = ((data[:-2] * 65599 + data[1:-1]) * 65599 + data[2:]) * 40503 >> 7 & TRIGRAMS - 1
    triple = np.bincount((row[2:] * TRIGRAMS + trigram)[whole], minlength=count * TRIGRAMS).reshape(count, TRIGRAMS)
    out = np.sqrt(np.concatenate([single, triple], axis=1, dtype=np.float32))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 15) -> np.ndarray:
    """Weights of a linear machine for labels -1 and 1, by coordinate descent on the dual."""
    weights, share = np.zeros(x.shape[1], dtype=np.float32), np.zeros(len(x))
    squares = np.maximum((x * x).sum(axis=1), 1e-9)
    cost = np.where(y > 0, cost * len(y) / (2 * (y > 0).sum()), cost * len(y) / (2 * (y < 0).sum()))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            new = min(max(share[i] - (y[i] * float(weights @ x[i]) - 1) / squares[i], 0.0), cost[i])
            if new != share[i]:
                weights += np.float32((new - share[i]) * y[i]) * x[i]
                share[i] = new
    return weights


@dataclass
class PairwiseMachines:
    """One machine for every two classes; the class that wins most pairs is chosen."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
        classes = sorted(set(labels.tolist()))
        machines = []
        for a, b in itertools.combinations(classes, 2):
            take = (labels == a) | (labels == b)
            machines.append(_support_vector_machine(x[take], np.where(labels[take] == a, 1.0, -1.0)))
        return cls(classes, np.array(machines, dtype=np.float32).reshape(len(machines), x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the chosen class and its mean confidence over its pairs, from 0 to 1."""
        if len(self.classes) == 1:
            return np.zeros(len(x), dtype=int), np.ones(len(x))
        wins = np.zeros((len(x), len(self.classes)))
        trust = np.zeros_like(wins)
        for (a, b), margin in zip(itertools.combinations(range(len(self.classes)), 2), self.weights @ x.T):
            sure = 1 / (1 + np.exp(-4 * margin))
            wins[:, a] += margin >= 0
            wins[:, b] += margin < 0
            trust[:, a] += sure
            trust[:, b] += 1 - sure
        trust /= len(self.classes) - 1
        best = (wins + 0.5 * trust).argmax(axis=1)
        return best, trust[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(x)
        names = np.full(len(x), UNDETERMINED, dtype=object)
        for i, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == i)
            language, trust = self.languages[name].predict(x[own])
            names[own] = np.array(self.languages[name].classes, dtype=object)[language]
            score[own] *= trust
        return names, score


def train_language_model(labelled: DataFrame, per_language: int = 600,
                         families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel | None:
    """Learn from about ``per_language`` different texts of each language.

    The texts are chosen by their hash, so the sample is spread over all input, and its
    size does not grow with it, nor with the copies of a text. Rows without text or
    language are ignored; without any row the result is None.
    """
    rows = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    texts = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def vectors(batches):
        for batch, data, offsets in slices(batches):
            x = _features(data, offsets)
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"),
                                              "x": pa.array([v.tobytes() for v in x], pa.binary())})

    found = sample.mapInArrow(vectors, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), dtype=np.float32).reshape(found.num_rows, -1)
    langs = np.array(found["lang"].to_pylist(), dtype=object)
    family_of = {lang: family for family, members in families.items() for lang in members}
    family = np.array([family_of.get(lang, lang) for lang in langs], dtype=object)
    return LanguageModel(PairwiseMachines.fit(x, family),
                         {f: PairwiseMachines.fit(x[family == f], langs[family == f]) for f in sorted(set(family))})


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, judged by its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if there is no model. All columns are kept; earlier columns of the two
    names are replaced. Equal texts get equal results.
    """
    docs = docs.drop("lang_pred", "score")
    lettered = docs.withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def label(batches):
        for batch, data, offsets in slices(batches):
            names, score = np.full(batch.num_rows, UNDETERMINED, dtype=object), np.zeros(batch.num_rows)
            take = batch.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
            if model and take.any():
                found = model.predict(_features(data, offsets))
                names[take], score[take] = found[0][take], found[1][take]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score, pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return lettered.mapInArrow(label, schema)


def language_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a fifth of them, chosen by id, is held out from training."""
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
