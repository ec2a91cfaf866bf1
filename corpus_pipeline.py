"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, sf_dir) whose result is written before
the next one reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.decontamination import find_contamination
from tendero.llm.jaccard_join import near_duplicate_groups
from tendero.llm.language_id import UNDETERMINED, identify_language, train_language_model
from tendero.llm.packing import pack_documents
from tendero.llm.personal_data import redact
from tendero.llm.repeats import checked_join, set_aside
from tendero.session import materialize


# Whole texts make large rows, so tasks exchange them with Python in small batches.
BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language cannot be determined, and label the others that have no language.

    Without any labelled document there is nothing to learn from, and languages stay unknown.
    """
    _bound_batches(spark)
    model = train_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    docs, back = set_aside(docs, "lang_pred", "score")
    judged = identify_language(docs, model).filter(F.col("lang_pred") != UNDETERMINED)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns).withColumnsRenamed(back)


def _numbered(docs: DataFrame) -> DataFrame:
    """Add a ``row`` that names each row and follows doc_id: the id itself, or a number if ids are missing or repeated."""
    if not docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").limit(1).count():
        return docs.withColumn("row", F.col("doc_id"))
    # The place in the input parts rows with one id, so that many of them do not meet in one task.
    ordered = docs.withColumn("row", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "row")
    return materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id."""
    _bound_batches(spark)
    docs, back = set_aside(docs, "row")
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return checked_join(rows, copies, "row", "left_anti", 32).select(docs.columns).withColumnsRenamed(back)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs, back = set_aside(docs, "row")
    rows = _numbered(docs)
    found = find_contamination(rows.select(F.col("row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return checked_join(rows, found.filter("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti", 32).select(docs.columns).withColumnsRenamed(back)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens, related ones together."""
    _bound_batches(spark)
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "ids")


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
