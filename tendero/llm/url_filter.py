"""Exact membership of keys by a cascade of Bloom filters, and rules for web addresses.

The first filter holds the listed keys, the second those keys of the universe
that the first lets through wrongly, the third the listed keys that the second
lets through wrongly, and so on until none is left. A key of the universe is
then judged by the first filter that rejects it, without a join.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.session import ensure_checkpoint_dir

BITS_PER_KEY = 8
HASHES = 4
# Largest filter that is sent along with the query; beyond it the listed keys are joined instead.
FILTER_BYTES = 32 << 20

# (host, start of path, verdict); the longest rule that fits decides.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


@dataclass
class BloomCascade:
    """Filters as bit strings, each with its number of bits; ``holds`` is exact for keys of the universe."""

    levels: list[tuple[bytes, int]]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, key: str) -> BloomCascade | None:
        """From distinct non-null keys; None if a filter would exceed FILTER_BYTES."""
        ensure_checkpoint_dir(universe.sparkSession)
        inside = listed.select(key).filter(F.col(key).isNotNull()).distinct().checkpoint()
        outside = (universe.select(key).filter(F.col(key).isNotNull()).distinct()
                   .join(inside, key, "left_anti").checkpoint())
        levels: list[tuple[bytes, int]] = []
        while count := inside.count():
            bits = max(64, count * BITS_PER_KEY)
            if bits > FILTER_BYTES * 8:
                return None
            words = (inside.select(F.explode(F.array(*_positions(F.col(key), len(levels), bits))).alias("bit"))
                     .groupBy(F.floor(F.col("bit") / 32).alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 AS int))")).alias("bits")))
            data = bytearray(-(-bits // 32) * 4)
            for word, value in words.collect():
                struct.pack_into("<I", data, word * 4, value)
            levels.append((bytes(data), bits))
            wrong = outside.filter(_passes(F.col(key), len(levels) - 1, *levels[-1])).checkpoint()
            inside, outside = wrong, inside
        return cls(levels)

    def holds(self, key: Column) -> Column:
        verdict = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            verdict = F.when(_passes(key, level, *self.levels[level]), verdict).otherwise(F.lit(level % 2 == 1))
        return verdict


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _passes(key: Column, level: int, data: bytes, bits: int) -> Column:
    passed = F.lit(True)
    for bit in _positions(key, level, bits):
        byte = F.conv(F.hex(F.substring(F.lit(data), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        passed &= F.getbit(byte, (bit % 8).cast("int")) == 1
    return passed


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page by its url: page_id, host, path, rule and verdict.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest decides and is returned as host and path. Pages without a rule are
    blocked if their host is listed, that is, if rules block more of its pages than
    they allow; the host is looked up in a Bloom cascade. A null url, or one without
    ``://``, has an empty host and path. Repeated rows are each judged; other columns are ignored.
    """
    rest = F.when(F.instr("url", "://") > 0, F.substring(F.col("url"), F.instr("url", "://") + 3, F.length("url")))
    split = (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
             .withColumn("raw", F.regexp_extract("rest", r"^[^/?#]*", 0))
             .select("page_id", F.translate("raw", ascii_uppercase, ascii_lowercase).alias("host"),
                     F.regexp_extract(F.substring(F.col("rest"), F.length("raw") + 1, F.length("rest")), r"^[^?#]*", 0)
                     .alias("path")))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, ruled = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    judged = split.withColumn("rule", rule).withColumn("ruled", ruled)
    hosts = judged.groupBy("host").agg(F.count_if(F.col("ruled") == "block").alias("blocked"),
                                       F.count_if(F.col("ruled") == "allow").alias("allowed"))
    listed = hosts.filter("blocked > allowed")
    cascade = BloomCascade.build(listed, hosts, "host")
    if cascade:
        judged = judged.withColumn("listed", cascade.holds(F.col("host")))
    else:
        judged = (judged.join(listed.select("host", F.lit(True).alias("listed")), "host", "left"))
    verdict = F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def url_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every url of ``<base>/pages.parquet``."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"))
