"""CSV tables: comma-separated UTF-8 text with a header, in a fixed column order.

Text conventions (identical for writing and reading): nulls are empty fields,
decimals keep their scale with a dot, dates are ``yyyy-MM-dd`` and timestamps
ISO-8601 in UTC with microseconds (``2026-07-01T02:09:15.000000Z``). The table
is written by every task in parallel, one part file per task, each part with
its own header line, so a reader with ``header=True`` sees one header per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_TEXT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A null is an empty field, an empty text a quoted one. The reader puts this mark
# in place of empty fields; as no text holds it, quoted ones stay apart.
_NULL_MARK = "\u0001null\u0001"


def csv_location(base: str, name: str) -> str:
    """Folder of table ``name`` under ``base``; a trailing slash on ``base`` is ignored."""
    return f"{base.rstrip('/')}/{name}.csv"


def write_csv(df: DataFrame, base: str, name: str, columns: Sequence[str] | None = None,
              mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``name`` under ``base`` with ``columns`` in that order."""
    path = csv_location(base, name)
    cols = list(columns) if columns is not None else df.columns
    df.select(*cols).write.mode(mode).options(**_TEXT_OPTIONS, nullValue="").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a CSV table with a header, with declared types or (``infer``) inferred ones.

    Parsing is permissive, as in Spark's default: a malformed field becomes null.
    Declared schemas are the default; inference costs an extra pass over the text.
    """
    reader = spark.read.options(**_TEXT_OPTIONS, nullValue=_NULL_MARK).option("mode", "PERMISSIVE")
    if schema is not None and not infer:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
