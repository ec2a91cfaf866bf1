"""Column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money totals: sums of line revenue are reported with 38 digits.
TOTAL = "decimal(38,2)"
# Space, tab, line breaks, form feed and the no-break space.
WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def month_label(date_col: str | Column) -> Column:
    """Calendar month of a date as text 'yyyy-MM'; null for a null date."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def normalized_text(col: str | Column) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def exact_sum(col: str | Column) -> Column:
    """Exact decimal sum ignoring nulls, null when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is null or 0."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as the double nearest to total / count (total exact, count exact)."""
    return ratio(total, count)


def md5_unit_hash(seed: int | Column, tag: str, key: str | Column) -> Column:
    """Unsigned value of the first 8 hex digits of md5('<seed>:<tag>:<key>').

    The value depends only on the seed, the tag and the key, so anything drawn
    from it is the same on any cluster size or partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    s = F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")
    text = F.concat_ws(":", s, F.lit(tag), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def bucket_of(key: str | Column, n: int, seed: int = 0, tag: str = "bucket") -> Column:
    """Repeatable bucket 1..n of a key: 1 + (md5 prefix of '<seed>:<tag>:<key>' mod n)."""
    return (F.pmod(md5_unit_hash(seed, tag, key), F.lit(n)) + 1).cast("int")


def as_date(df, name: str) -> Column:
    """Column ``name`` of ``df`` as a date: text is parsed as yyyy-MM-dd (malformed text
    becomes null), timestamps keep their calendar day, dates pass through."""
    from pyspark.sql import types as T

    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.try_to_date(F.col(name), "yyyy-MM-dd")
    if isinstance(dtype, T.DateType):
        return F.col(name)
    return F.col(name).cast("date")
