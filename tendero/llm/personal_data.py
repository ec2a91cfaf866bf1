"""Personal data in documents: exact patterns, and a classifier learned from weak labels.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
check digits. Other tokens that may be personal or secret get votes from three
labelers: a pattern, a gazetteer of telling words before the token, and the
token's context. Expectation-maximisation estimates how far each labeler can be
trusted, and the votes so weighted train the classifier that decides. Only
counts of vote patterns and features leave the executors, so the models stay
small for any corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.repeats import checked_join, keyed, keyed_texts, set_aside
from tendero.session import ensure_checkpoint_dir

# Kinds in order of report. Possessive quantifiers keep the search linear; a
# search that starts inside a run of the same characters cannot find more.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Tokens worth a vote: a value given to a name, or a run of letters and digits.
CANDIDATE = r"(?<![^\s\"'=:])(?=[^\s\"']*[0-9])[A-Za-z0-9_.@/+-]{6,}+"
ADDED = "secret"
# Words that announce personal data or secrets.
GAZETTEER = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "key", "login", "ssn", "iban",
             "passport", "account", "phone", "tel", "mail", "email", "card")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data per document: doc_id, n_email, n_ip, n_card, n_phone, base and spans.

    ``base`` lists the spans found by exact patterns as kind:start:end in
    characters, by kind in the order above, then start; ``spans`` has those and the
    classifier's. The counts are those of ``base``. Null and empty texts have none;
    equal rows get equal results and are each returned. Other columns are ignored.
    """
    texts = keyed_texts(docs)
    order = F.array_position(F.lit([*PATTERNS, ADDED]), F.col("kind"))
    spans = _spans(texts).groupBy("row_key").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("all"))

    def listed(array: Column) -> Column:
        return F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return texts.select("row_key", "doc_id").join(spans, "row_key", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.coalesce(listed(F.filter("all", lambda s: s["kind"] != ADDED)), F.lit("")).alias("base"),
        F.coalesce(listed(F.col("all")), F.lit("")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data by its kind in angle brackets; all columns stay, n_chars is counted anew.

    Where spans overlap, the one that starts first stands for both. Null texts stay null.
    """
    docs, back = set_aside(docs, "row_key", "spans")
    texts = keyed(docs)
    spans = _spans(texts.select("row_key", "doc_id", "text")).groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    kept = F.aggregate("spans", F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")), lambda s, x: F.struct(
        F.when(x["start"] >= s["at"], F.concat(
            s["done"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")),
            F.lit("<"), x["kind"], F.lit(">"))).otherwise(s["done"]).alias("done"),
        F.greatest(s["at"], x["end"]).alias("at")),
        lambda s: F.concat(s["done"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    clean = (checked_join(texts, spans, "row_key", "left", F.size("spans") * 40 + 64)
             .withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns).withColumnsRenamed(back)


def _spans(texts: DataFrame) -> DataFrame:
    """Exact finds and those of the classifier: row_key, kind, start and end."""
    ensure_checkpoint_dir(texts.sparkSession)
    found = _located(texts).checkpoint()
    digits = F.regexp_replace("value", "[^0-9]", "")
    octet = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    valid = (F.when(F.col("kind") == "email", True)
             .when(F.col("kind") == "ip", F.col("value").rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
             .when(F.col("kind") == "card", F.length(digits).between(13, 19) & F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))"))
             .when(F.col("kind") == "phone", F.length(digits).between(9, 15)).otherwise(False))
    base = found.filter(valid).select("row_key", "kind", "start", "end")
    added = _learned(found.filter(F.col("kind") == ADDED), base)
    return base.union(added).distinct()


def _located(texts: DataFrame) -> DataFrame:
    """Every match of every pattern with its place and the 24 characters before it."""
    text = F.col("text")
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    searches = [F.when(needs.get(kind, F.lit(True)) & text.rlike(pattern), F.struct(
        F.lit(kind).alias("kind"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
        F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
            F.length(gap).alias("size"), F.right(gap, F.lit(24)).alias("before"))).alias("gaps")))
        for kind, pattern in {**PATTERNS, ADDED: CANDIDATE}.items()]
    lists = texts.select("row_key", F.explode(F.array_compact(F.array(*searches))).alias("s"))
    each = lists.select("row_key", "s.kind", F.posexplode(F.arrays_zip("s.values", "s.gaps")).alias("place", "m"))
    each = each.filter("m.values IS NOT NULL").select(
        "row_key", "kind", "place", F.col("m.values").alias("value"), "m.gaps.size", "m.gaps.before").distinct()
    size = F.length("value")
    so_far = Window.partitionBy("row_key", "kind").orderBy("place")
    return (each.withColumn("end", F.sum(F.col("size") + size).over(so_far))
            .select("row_key", "kind", "value", "before", (F.col("end") - size).alias("start"), "end"))


def _learned(candidates: DataFrame, base: DataFrame) -> DataFrame:
    """Candidates that the classifier takes for personal data, apart from those that overlap exact finds."""
    value, before = F.col("value"), F.lower("before")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    votes = candidates.select(
        "row_key", "start", "end",
        # Each labeler votes 1 (personal), -1 (not) or 0 (no opinion).
        F.when(mixed & (F.length("value") >= 16) & ~value.rlike("[./]"), 1)
        .when(value.rlike(r"^[0-9.,/-]+$|[/]"), -1).otherwise(0).alias("pattern"),
        F.when(before.rlike(rf"(?:^|[^a-z])(?:{'|'.join(GAZETTEER)})\W{{0,4}}$"), 1).otherwise(-1).alias("gazetteer"),
        F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).when(before.rlike(r"[a-z,.]\s$"), -1).otherwise(0).alias("context"),
        F.concat_ws("|", F.least(F.floor(F.log2(F.length("value"))), F.lit(6)).cast("string"), mixed.cast("string"),
                    F.right(F.regexp_replace("before", r"\w", "a"), F.lit(2))).alias("shape")).checkpoint()
    labelers = ["pattern", "gazetteer", "context"]
    # At most 27 vote patterns.
    counts = {tuple(r[v] for v in labelers): r["count"] for r in votes.groupBy(labelers).count().collect()}
    if not counts:
        return base.limit(0)
    personal = _reliability(counts)
    chance = F.create_map(*[F.lit(x) for votes_, p in personal.items() for x in ("".join(map(str, votes_)), p)])
    weighed = votes.withColumn("chance", chance[F.concat(*[F.col(v).cast("string") for v in labelers])])
    # The final classifier: the smoothed share of personal tokens for each shape, joined with the votes' own odds.
    shapes = weighed.groupBy("shape").agg(((F.sum("chance") + 0.5) / (F.count("*") + 1)).alias("share"))
    odds = F.ln(F.col("share") / (1 - F.col("share"))) + F.ln((F.col("chance") + 1e-6) / (1 - F.col("chance") + 1e-6))
    chosen = weighed.join(shapes, "shape").filter(odds > 0).select("row_key", F.lit(ADDED).alias("kind"), "start", "end")
    known = base.select("row_key", F.col("start").alias("low"), F.col("end").alias("high")).alias("known")
    return chosen.join(known, (chosen["row_key"] == F.col("known.row_key")) & (F.col("start") < F.col("high"))
                       & (F.col("end") > F.col("low")), "left_anti")


def _reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Chance that a token with these votes is personal, by expectation-maximisation over the vote patterns."""
    chance = {v: min(max(0.5 + 0.3 * sum(v), 0.02), 0.98) for v in counts}
    for _ in range(rounds):
        total = {True: 1.0, False: 1.0}
        given: dict[tuple[bool, int, int], float] = {}
        for votes, n in counts.items():
            for truth, p in ((True, chance[votes]), (False, 1 - chance[votes])):
                total[truth] += n * p
                for i, vote in enumerate(votes):
                    given[truth, i, vote] = given.get((truth, i, vote), 0.3) + n * p
        new = {}
        for votes in counts:
            score = {t: math.log(total[t]) + sum(math.log(given[t, i, v] / total[t]) for i, v in enumerate(votes))
                     for t in (True, False)}
            new[votes] = 1 / (1 + math.exp(min(50.0, score[False] - score[True])))
        chance = new
    return chance


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document of ``<base>/documents.parquet``, with a digest of the exact finds."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", *[f"n_{kind}" for kind in PATTERNS], F.sha2("base", 256).alias("base_sha256"), "spans")
