"""Named raw tables under one storage prefix.

A table called ``name`` lives at ``<base>/<name>.<ext>`` for any Hadoop URI
(``file://``, ``s3a://``, ``hdfs://`` ...). A trailing slash on the base is
optional. Tables are read with their declared schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.schemas import RAW_TABLES
from tendero.session import widen_shuffles

EXTENSIONS = {"parquet": "parquet", "csv": "csv"}


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.{EXTENSIONS[fmt]}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read one named table with its declared schema.

    Parquet columns are projected and cast to the declared types, so a file
    written with narrower types still yields the declared ones; CSV text is
    parsed straight into the declared schema.
    """
    schema = schema or RAW_TABLES[name]
    path = table_path(base, name, fmt)
    if fmt == "csv":
        from tendero.sources.csv import read_csv
        return read_csv(spark, path, schema=schema)
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, base: str, names: Iterable[str],
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load every named table under ``base``; a missing table raises an error."""
    return {name: read_table(spark, base, name, fmt) for name in names}


def sales_inputs(spark: SparkSession, base: str, fmt: str = "parquet"):
    """The three tables the sales fact is built from: lines, headers, products.

    Shuffles are sized to the lines, which Parquet counts without reading them.
    """
    t = load_tables(spark, base, ["order_lines", "order_headers", "products"], fmt)
    if fmt == "parquet":
        widen_shuffles(spark, t["order_lines"].count())
    return t["order_lines"], t["order_headers"], t["products"]
