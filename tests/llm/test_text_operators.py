"""Corpus operators on small made-up texts against brute force, odd rows included."""

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from importlib import resources

import numpy as np
import pytest

from tendero.llm import packing
from tendero.llm.arrays import repeated
from tendero.llm.decontamination import decontamination_job, find_contamination
from tendero.llm.jaccard_join import near_duplicate_groups
from tendero.llm.language_id import identify_language, language_id_job
from tendero.llm.license_scan import scan_licenses
from tendero.llm.packing import load_tokenizer, pack_documents
from tendero.llm.personal_data import find_personal_data, redact
from tendero.llm.substring_dedup import remove_repeated_passages
from tendero.llm.suffix_dedup import _pieces, _repeated_by_parts, remove_repeated_strings

SCHEMA = "doc_id long, text string, row_key string, starts int"


@pytest.fixture(scope="module")
def texts():
    """Invented words with copies, near copies, shared passages, repetition, and empty and null texts."""
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdeé", k=dice.randint(2, 7))) for _ in range(400)]
    base = [" ".join(dice.choices(words, k=n)) for n in (300, 120, 900, 60, 45)]
    edited = base[1].split()
    edited[7] = "other"
    chain = [*edited]
    chain[60] = "again"
    rows = [*base, base[0], base[1].upper(), " ".join(edited), " ".join(chain), base[2][500:3000], "x " + base[3] + " y",
            "ab " * 500, "one two", "one two", "", None, "\n\t ", "x" * 5000, base[2][100:700] + base[0][50:900]]
    return [(i, text) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in texts], SCHEMA)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _covered(sequences, size):
    seen = collections.Counter(s[i:i + size] for s in sequences.values() for i in range(len(s) - size + 1))
    out = {}
    for doc, s in sequences.items():
        out[doc] = [False] * len(s)
        for i in range(len(s) - size + 1):
            if seen[s[i:i + size]] > 1:
                out[doc][i:i + size] = [True] * size
    return out


@pytest.mark.parametrize("window", [35, 12])
def test_repeated_passages(docs, texts, window):
    words = {doc: tuple(_split(text)) for doc, text in texts}
    drop = _covered(words, window)
    expected = {doc: (len(w), sum(drop[doc]), " ".join(x for x, d in zip(w, drop[doc]) if not d)) for doc, w in words.items()}
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, window).collect()} == expected


def test_repeated_strings(docs, texts):
    data = {doc: (text or "").encode() for doc, text in texts}
    drop = _covered(data, 400)
    expected = {doc: (len(d), sum(drop[doc]), sum(k for k, _ in itertools.groupby(drop[doc])),
                      bytes(b for b, x in zip(d, drop[doc]) if not x)) for doc, d in data.items()}
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_strings(docs).collect()} == expected


def test_near_duplicate_groups(docs, texts):
    lower = {doc: _split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) for doc, text in texts}
    sets = {doc: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for doc, w in lower.items()}
    group = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    expected = {doc: (len(s), group[doc]) for doc, s in sets.items()}
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs).collect()} == expected


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    odd = spark.createDataFrame([(None, text), (None, "short"), (3, text), (3, text), (4, "short text")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in remove_repeated_passages(odd).collect()) == [0, 0, 80, 80, 80]
    assert remove_repeated_strings(odd).count() == near_duplicate_groups(odd).count() == 5


def test_benchmark_passages(spark):
    docs = spark.createDataFrame([
        (1, "Alpha BETA, gamma"), (2, None), (3, "x " * 30 + "one two three four five six seven eight nine ten eleven"),
        (4, ""), (5, "two three four five six seven eight nine ten")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "beta gamma"), (2, "One two three four five six seven eight nine ten eleven twelve"),
                                   (3, None), (4, "!")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(docs, items).collect()}
    assert found == {1: (3, 2, ["1"]), 2: (0, 0, []), 3: (41, 11, ["2"]), 4: (0, 0, []), 5: (9, 0, [])}
    assert not find_contamination(docs, items.limit(0)).filter("contaminated").count()


def test_benchmark_passages_of_equal_rows(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (1, "alpha beta"), (None, "gamma"), (None, "gamma")], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(1, "alpha beta")], "item_id long, text string")).collect()
    assert sorted((r["n_words"], r["contaminated"]) for r in found) == [(1, False), (1, False), (2, True), (2, True)]


def test_decontamination_of_tables(spark, data_root):
    found = decontamination_job(spark, f"{data_root}/sf0.001")
    assert found.filter("contaminated != (n_hit > 0) OR n_hit > n_words").count() == 0


def test_personal_data(spark):
    # Invented addresses and numbers.
    docs = spark.createDataFrame([
        (1, "é a@b.c_d@e.f and 1.2.3.4.5 not 999.1.1.1"), (2, None), (3, "4111 1111 1111 1111 or +1 (667) 555-4827"),
        (4, "4111 1111 1111 1112"), (5, "a" * 20000), (6, "")], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"], r["base"]) for r in find_personal_data(docs).collect()}
    assert found == {1: (2, 1, 0, 0, "email:2:7,email:7:13,ip:18:25"), 2: (0, 0, 0, 0, ""),
                     3: (0, 0, 1, 1, "card:0:19,phone:23:40"), 4: (0, 0, 0, 0, ""), 5: (0, 0, 0, 0, ""), 6: (0, 0, 0, 0, "")}
    clean = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert clean[3] == "<card> or <phone>" and clean[2] is None and clean[5] == "a" * 20000


def test_long_secrets_are_redacted_whole(spark):
    # Invented keys.
    dice = random.Random(2)
    keys = ["a1" + "".join(dice.choices("0123456789abcdef", k=n)) for n in (30, 40, 300, 5000)]
    rows = [(i, f"some words, api_key={key} and more") for i, key in enumerate(keys)]
    rows += [(10 + i, f"about {1000000 + i} people, of 20/12/2020 or so") for i in range(20)]
    clean = {r["doc_id"]: r["text"] for r in redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {clean[i] for i in range(4)} == {"some words, api_key=<secret> and more"}


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "Words.\nreleased under the MIT licence\n"), (2, "Released under the MIT License!"),
                                  (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: (r["licenses"], r["n_lines"]) for r in scan_licenses(docs, alike=0.7).collect()}
    assert found == {1: (["MIT"], 1), 2: (["MIT"], 1), 3: ([], 0), 4: ([], 0)}


def test_full_licenses_and_wrapped_notices(spark):
    def full(name):
        return resources.files("tendero.llm").joinpath("licenses", f"{name}.txt").read_text()

    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "GPL-2.0", "Apache-2.0"]
    rows = [(i, "Copyright (c) 2020 A. Name\n\n" + full(name) + "\nint main() {}") for i, name in enumerate(names)]
    rows += [(10, "Some words. This work is licensed under the\n  GNU General Public\n  License, version 3. " + "More words follow. " * 40),
             (11, "word " * 50 + "released under the MIT License. " + "word " * 50), (12, "The license of the driver was released.")]
    found = {r["doc_id"]: (r["licenses"], r["n_lines"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {names[i]: found[i][0] for i in range(len(names))} == {name: [name] for name in names}
    assert found[10] == (["GPL-3.0"], 3) and found[11] == (["MIT"], 1) and found[12] == ([], 0)


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    judged = language_id_job(spark, f"{data_root}/sf0.01").join(docs, "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in judged]) > 0.97


def test_language_without_letters_or_model(spark):
    docs = spark.createDataFrame([(1, "123 !"), (2, None), (3, "word")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in identify_language(docs, None).collect()} == {("und", 0.0)}


def test_packing_is_a_partition_of_all_ids(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = {doc: np.array([*load_tokenizer(path)(text or ""), 1], dtype="<u4") for doc, text in texts}
    pieces = pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert zlib.crc32(b"".join(own["ids"])) == zlib.crc32(ids[doc].tobytes())
    lengths = pieces.groupby("sequence_id")["length"]
    assert (pieces["offset"] == lengths.cumsum() - pieces["length"]).all() and lengths.sum().max() <= 2048
    assert (lengths.sum() < 2048).sum() <= 1


def _packed_topics(spark, topics, per_topic, words, window):
    """Windows of invented documents, and for each window the topics of its documents."""
    dice = random.Random(8)
    names = [["".join(dice.choices("bcdfghklmnprst", k=6)) for _ in range(8)] for _ in range(topics)]
    common = ["the", "of", "and", "is", "in", "to", "for", "with"]
    rows = [(i, " ".join(dice.choices(common, k=words) + dice.sample(names[i % topics], 8)), "", 0) for i in range(topics * per_topic)]
    dice.shuffle(rows)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path, window).toPandas()
    assert pieces.groupby("doc_id")["length"].sum().equals(pieces.groupby("doc_id")["doc_tokens"].first().rename("length"))
    return [collections.Counter(own % topics) for _, own in pieces.groupby("sequence_id")["doc_id"]]


def test_related_documents_meet_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    windows = _packed_topics(spark, topics=60, per_topic=4, words=80, window=512)
    together = sum(n * (n - 1) for w in windows for n in w.values())
    # Twelve ordered pairs a topic at best; some are parted where a window is full.
    assert together > 0.5 * 60 * 12


def test_short_related_documents_fill_their_window(spark):
    windows = _packed_topics(spark, topics=5, per_topic=400, words=1, window=2048)
    assert np.mean([max(w.values()) / sum(w.values()) for w in windows]) > 0.9


def test_copies_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 10_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    copies = spark.createDataFrame([(None, "one text " * 20, "", 0)] * 500, SCHEMA)
    pieces = packing.pack_documents(copies, path).toPandas()
    assert pieces["length"].sum() == 500 * pieces["doc_tokens"][0]
    assert (pieces["sequence_id"].to_numpy() >> 32).max() >= 5


def test_tokenizer_agrees_with_its_file():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    text = "It's 12 ñandúes,\n\n  <|endoftext|> über 漢字   end "
    assert load_tokenizer(path)(text) == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("job", [remove_repeated_passages, remove_repeated_strings, near_duplicate_groups,
                                 find_personal_data, scan_licenses])
def test_empty_table(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_kept_text_digest_is_stable(docs):
    first, second = (hashlib.sha256(repr(sorted(remove_repeated_passages(docs).collect())).encode()).hexdigest() for _ in "ab")
    assert first == second


def test_repeats_are_found_in_a_part_of_the_memory():
    codes = np.random.default_rng(5).integers(0, 1 << 64, 400_000, dtype=np.uint64)
    codes[::7] = codes[3]
    codes[100_000:100_500] = codes[:500]
    _, which, times = np.unique(codes, return_inverse=True, return_counts=True)
    peaks = []
    for find in (repeated, _repeated_by_parts):
        tracemalloc.start()
        found = find(codes)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert np.array_equal(found, times[which] > 1)
    assert peaks[1] < 0.7 * peaks[0]


def test_pieces_hold_every_text_once():
    offsets = np.r_[0, np.cumsum([400, 5000, 400, 400, 900])]
    assert list(_pieces(offsets, 1000)) == [(0, 1), (1, 2), (2, 4), (4, 5)]


def test_packing_weighs_a_shard_without_copies_of_it():
    # Made-up token ids: 2,000 documents of 1,000 ids, each id about ten times in its document.
    documents = list(np.random.default_rng(1).integers(0, 100, (2000, 1000)).astype(np.uint32) + np.uint32(7))
    statistics = packing._Statistics(10_000, 1000.0, np.full(200, 5000))
    tracemalloc.start()
    index = packing._Bm25(documents, statistics)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert index.count == 2000
    assert peak < 12 * 2_000_000
