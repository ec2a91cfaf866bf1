"""Tokenizer alignment, hard negatives and SimHash groups against plain versions on rows made for the test."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tendero.llm.alignment import align_tokenizers
from tendero.llm.cover_tree import CENTRES, LEAF_POINTS, CoverTree, mine_hard_negatives
from tendero.llm.simhash import _forests, near_codes, simhash_groups


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, odd white space, special strings, and empty and null ones."""
    dice = random.Random(8)
    words = ["".join(dice.choices("abcdeéñ", k=dice.randint(2, 8))) for _ in range(300)]
    base = [" ".join(dice.choices(words, k=n)) for n in (250, 90, 700)]
    rows = [*base, base[0], base[2].upper(), base[2] + " more", "a  b\n\n c\t", "<|endoftext|> 日本語 🙂 <s>", "▁x", "two words",
            "", None, " ", "Hello, world!", "x" * 3000]
    return [*enumerate(rows), (3, base[0])]


def _grouped(ids, linked):
    root = list(range(len(ids)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in linked:
        root[max(top(i), top(j))] = min(top(i), top(j))
    return [min(ids[j] for j in range(len(ids)) if top(j) == top(i)) for i in range(len(ids))]


def test_simhash_groups_equal_brute_force(spark, texts):
    codes = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    groups = _grouped([i for i, _ in texts], near)
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in texts], "doc_id long, text string, code int, component string")
    found = sorted(map(tuple, simhash_groups(docs).collect()))
    assert found == sorted((i, f"{c:016x}", g) for (i, _), c, g in zip(texts, codes, groups))
    assert simhash_groups(docs.limit(0)).count() == 0


def test_near_codes_connect_a_chain_and_a_dense_group(spark):
    dice = np.random.default_rng(4)
    base = int(dice.integers(1, 1 << 62))
    dense = {base ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    chain = [int(dice.integers(1, 1 << 62))]
    for step in range(12):
        chain.append(chain[-1] ^ (0b111 << 3 * step))
    far = {int(x) for x in dice.integers(1, 1 << 62, 500)}
    codes = sorted(dense | {*chain} | far)
    links = near_codes(spark.createDataFrame([(c,) for c in codes], "code long"), 3).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 64 for r in links) and len(links) < 40 * len(dense)
    place = {c: i for i, c in enumerate(codes)}
    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    assert _grouped(codes, [(place[r["a"]], place[r["b"]]) for r in links]) == _grouped(codes, near)


def test_forest_of_a_tile_with_itself_is_small():
    codes = np.arange(8, dtype=np.uint64)
    [(low, high)] = list(_forests(codes, codes, 3))
    assert len(low) == 15 and set(high) == {0}


def test_alignment_equals_plain_version(spark, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a_model, b_model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    linked, groups = {}, {}
    for row, (_, text) in enumerate(texts):
        linked[row], groups[row] = [], ""
        if not text or "▁" in text:  # the second tokenizer spells this character as a space
            continue
        whole = " " + text
        size = [len(whole[:i].encode()) for i in range(len(whole) + 1)]
        # Byte spans of A follow from its decoder: how much text remains once a token is added.
        a = [(i, len(_spelled(a_model, i))) for i in a_model.encode(whole, add_special_tokens=False).ids]
        b = [(i, 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode())) for i in b_model.encode(text)]
        assert sum(n for _, n in a) == sum(n for _, n in b) == size[-1]
        held = [[i for i, n in side for _ in range(n)] for side in (a, b)]
        place = [[k for k, (_, n) in enumerate(side) for _ in range(n)] for side in (a, b)]
        linked[row] = [(a[i][0], b[j][0]) for i, j in sorted({*zip(*place)})]
        cuts = [k for k in range(1, size[-1] + 1)
                if k == size[-1] or (place[0][k] != place[0][k - 1] and place[1][k] != place[1][k - 1])]
        assert len(held[0]) == size[-1]
        groups[row] = ";".join("|".join(",".join(str(side[k][0]) for k in sorted({*where[low:high]}))
                                        for side, where in zip((a, b), place)) for low, high in zip([0, *cuts], cuts))
    count = collections.Counter(pair for pairs in linked.values() for pair in {*pairs})
    most = {}
    for (a, _), n in count.items():
        most[a] = max(most.get(a, 0), n)
    wanted = sorted((doc, len(linked[row]), sum(count[p] == most[p[0]] for p in linked[row]), sum(count[p] for p in linked[row]),
                     groups[row], hashlib.sha256(groups[row].encode()).hexdigest() if groups[row] else "")
                    for row, (doc, _) in enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, row int, pairs int")
    found = align_tokenizers(docs, *paths, keep_groups=True)
    names = ["doc_id", "n_links", "n_best", "count_sum", "groups", "groups_sha256"]
    assert sorted(map(tuple, found.select(names).collect())) == wanted
    assert align_tokenizers(docs.limit(0), *paths).count() == 0


def _spelled(model, token: int) -> bytes:
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    return bytes(byte_of[c] for c in model.id_to_token(token))


def _plain_negatives(rows, every):
    """rows: id, label, scaled vector."""
    out = []
    for id_, label, x in rows:
        if id_ % every:
            continue
        scored = sorted((-int(x @ y), other, l == label) for other, l, y in rows if other != id_)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 80 * -p <= -100 * s[0] <= 100 * -p][:5]
            out += [(id_, positive, rank + 1, other, -p, -n) for rank, (n, other, _) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    dice = np.random.default_rng(6)
    x = (dice.normal(size=(12, 8))[dice.integers(0, 12, 900)] + 0.2 * dice.normal(size=(900, 8))).round(3)
    x[300:420] = x[0]
    rows = [(i, v.tolist(), int(i % 5), "clash") for i, v in enumerate(x)]
    odd = [(1000, None, 1, ""), (1020, [1.0] * 8, None, ""), (1040, [float("nan")] * 8, 1, ""), (1060, [None] * 8, 1, ""),
           (1080, [1.0, 2.0], 1, ""), (2000, [0.0] * 8, 3, ""), (2000, [0.0] * 8, 3, "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, shard string")
    plain = [(i, i % 5, np.floor(256 * v)) for i, v in enumerate(x)] + [(2000, 3, np.zeros(8))]
    found = sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()))
    assert found == _plain_negatives(plain, 20) and len(found) > 500
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert mine_hard_negatives(vectors.filter("vec_id = 0"), F.col("vec_id") % 20 == 0).count() == 0


def test_cover_tree_covers_and_skips():
    dice = np.random.default_rng(2)
    centres = 50 * dice.normal(size=(40, 6))
    points = np.floor(centres[dice.integers(0, 40, 20_000)] + dice.normal(size=(20_000, 6)))
    tree = CoverTree.build(np.arange(20_000), np.zeros(20_000, dtype=np.int64), points)
    longest = np.sqrt(max(np.square(tree.points).sum(axis=1).max(), 1))
    unit = np.concatenate([tree.points, np.sqrt(np.maximum(longest ** 2 - np.square(tree.points).sum(axis=1), 0))[:, None]], axis=1) / longest
    for (centre, low, high, _, children), angle in zip(tree.nodes, tree.angles):
        assert children <= CENTRES and (children or high - low <= LEAF_POINTS)
        assert np.arccos(np.clip(unit[low:high] @ unit[centre], -1, 1)).max() <= angle + 1e-6
    assert np.array_equal(np.sort(tree.ids), np.arange(20_000))

    anchors = points[:40]
    score = anchors @ points.T
    low, high = np.percentile(score, [[60], [90]], axis=1)[:, 0, :, None]
    row, _, found, _ = tree.search(anchors, np.arange(40), np.zeros(40, dtype=np.int64), low, high, True, 5)
    score[(score < low) | (score > high)] = -np.inf
    score[np.arange(40), np.arange(40)] = -np.inf
    best = np.argsort(-score, axis=1, kind="stable")[:, :5]
    assert np.array_equal(found.reshape(40, 5), best) and np.array_equal(row, np.repeat(np.arange(40), 5))
