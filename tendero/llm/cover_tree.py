"""Hard negatives for contrastive training, found exactly through cover trees.

Vectors get one more coordinate that makes all of a shard equally long, so the
inner product with an anchor follows from the angle alone. Each shard is a cover
tree: the centres of a level cover the points below them within a known angle,
which bounds their inner products with any anchor. Blocks of anchors descend
best-first, skip nodes that lie outside their score windows, and verify leaves exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import materialize

# Vectors held by a tree, points compared one by one in a leaf, centres below a node, and anchors searched together.
TREE_BYTES = 16 << 20
LEAF_POINTS = 512
CENTRES = 16
ANCHOR_BLOCK = 512
# Inner products are exact as long as squared lengths stay below this.
EXACT = float(1 << 53)

_ARRAYS = "ids binary, labels binary, points binary, nodes binary, angles binary, low binary, high binary"


@dataclass
class CoverTree:
    """Points in order of the tree. A node is (centre, begin, end, first child, children); its angle covers it."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    nodes: np.ndarray
    angles: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> CoverTree:
        squares = np.einsum("nd,nd->n", points, points)
        longest = max(squares.max(), 1.0)
        unit = np.concatenate([points, np.sqrt(longest - squares)[:, None]], axis=1) / np.sqrt(longest)
        order = np.arange(len(points))
        nodes, angles, next_ = [[0, 0, len(points), 0, 0]], [np.pi], 0
        while next_ < len(nodes):
            _, begin, end, _, _ = nodes[next_]
            if end - begin > LEAF_POINTS and angles[next_] > 0:
                here = order[begin:end].copy()
                owner, angle, centres = _cover(unit[here])
                nodes[next_][3:] = len(nodes), len(centres)
                by_owner = np.argsort(owner, kind="stable")
                order[begin:end] = here[by_owner]
                edges = begin + np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
                for i, centre in enumerate(centres):
                    nodes.append([here[centre], edges[i], edges[i + 1], 0, 0])
                    angles.append(float(angle[owner == i].max()))
            next_ += 1
        nodes = np.array(nodes, dtype=np.int64)
        nodes[:, 0] = np.argsort(order)[nodes[:, 0]]
        return cls(ids[order], labels[order], points[order], nodes, np.array(angles))

    def search(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, k: int):
        """The k best others of the same label, or of different ones, in each anchor's windows [low, high].

        Returns arrays of anchor row, window, id and score; ties go to the smaller id.
        """
        best = _Best(low, k)
        length = np.sqrt(np.einsum("nd,nd->n", anchors, anchors))
        reach = np.maximum(length * np.sqrt(max(np.einsum("nd,nd->n", self.points, self.points).max(), 1.0)), 1e-9)
        heap = [(0.0, 0, np.arange(len(anchors)), np.full(len(anchors), np.inf), np.full(len(anchors), -np.inf))]
        while heap:
            _, node, rows, most, least = heapq.heappop(heap)
            open_ = ((most[:, None] >= best.least[rows]) & (least[:, None] <= high[rows])).any(axis=1)
            rows = rows[open_]
            _, begin, end, first, count = self.nodes[node]
            if not len(rows):
                continue
            if not count:
                score = anchors[rows] @ self.points[begin:end].T
                fits = (labels[rows, None] == self.labels[begin:end]) == same
                score[~fits | (ids[rows, None] == self.ids[begin:end])] = np.nan
                best.add(rows, score, self.ids[begin:end], high)
                continue
            children = np.arange(first, first + count)
            cosine = anchors[rows] @ self.points[self.nodes[children, 0]].T / reach[rows, None]
            angle, slack = np.arccos(np.clip(cosine, -1, 1)), 1e-6 * reach[rows]
            for i, child in enumerate(children.tolist()):
                most = reach[rows] * np.cos(np.maximum(angle[:, i] - self.angles[child], 0)) + slack
                least = reach[rows] * np.cos(np.minimum(angle[:, i] + self.angles[child], np.pi)) - slack
                heapq.heappush(heap, (-float(most.max()), child, rows, most, least))
        return best.found()


def _cover(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Centres chosen farthest first, with each point's nearest centre and its angle to that."""
    owner, nearest, centres = np.zeros(len(unit), dtype=np.int64), np.full(len(unit), -2.0), []
    centre = 0
    while len(centres) < CENTRES:
        cosine = unit @ unit[centre]
        cosine[centre] = 1
        closer = cosine > nearest
        owner[closer], nearest[closer] = len(centres), cosine[closer]
        centres.append(centre)
        centre = int(nearest.argmin())
        if nearest[centre] >= 1 - 1e-12:
            break
    return owner, np.arccos(np.clip(nearest, -1, 1)), centres


class _Best:
    """The k best ids of each anchor's windows so far, and the least score that still counts."""

    def __init__(self, low: np.ndarray, k: int):
        self.least = low.astype(np.float64)
        self.k, self.windows = k, low.shape[1]
        self.scores, self.ids = np.full((low.size, k), -np.inf), np.full((low.size, k), -1)

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray, high: np.ndarray) -> None:
        parts = []
        for window in range(self.windows):
            a, b = np.nonzero((score >= self.least[rows, window, None]) & (score <= high[rows, window, None]))
            parts.append((rows[a] * self.windows + window, score[a, b], ids[b]))
        place, value, id_ = (np.concatenate(x) for x in zip(*parts))
        touched = np.unique(place)
        place = np.concatenate([place, np.repeat(touched, self.k)])
        value = np.concatenate([value, self.scores[touched].reshape(-1)])
        id_ = np.concatenate([id_, self.ids[touched].reshape(-1)])
        order = np.lexsort((id_, -value, place))
        place, value, id_ = place[order], value[order], id_[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        top = rank < self.k
        self.scores[place[top], rank[top]], self.ids[place[top], rank[top]] = value[top], id_[top]
        least = self.least.reshape(-1)
        least[touched] = np.maximum(least[touched], self.scores[touched, -1])

    def found(self):
        place, rank = np.nonzero(np.isfinite(self.scores))
        return place // self.windows, place % self.windows, self.ids[place, rank], self.scores[place, rank]


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                        low_percent: int = 80, high_percent: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score nearly as high as the positive.

    ``vectors`` has vec_id, embedding and an integer label; ``anchor`` is the condition
    that makes a row an anchor. Components become floor(scale * x), so that scores, inner
    products with the anchor, are exact integers. An anchor's positives are its
    ``positives`` best others of the same label; negatives score between ``low_percent``
    and ``high_percent`` hundredths of the positive. Ties go to the smaller id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, with a null or non-finite component, of another
    length than most or with scaled squared length above 2^53 take no part. Of several
    rows with one id, one counts. Anchors without positives or negatives give no row.
    Other columns are ignored.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    square = F.aggregate("x", F.lit(0.0), lambda total, x: total + x * x)
    sound = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND "
                           "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    rows = (sound.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         scaled.alias("x"), anchor.alias("is_anchor"))
            .filter(square < EXACT).groupBy("id").agg(F.min(F.struct("label", "x", "is_anchor")).alias("row"))
            .select("id", "row.*"))
    rows = materialize(rows, "scaled_vectors")
    size, count = rows.agg(F.mode(F.size("x")), F.count("*")).first()
    rows = rows.filter(F.size("x") == (size or 0))

    # Of equal vectors with equal labels, no more than these can be among the best.
    copy = F.row_number().over(Window.partitionBy("x", "label").orderBy("id"))
    limit = max(positives + 1, negatives)
    shards = max(12, -(-count * 8 * (size or 1) // TREE_BYTES))
    trees = materialize(rows.withColumn("copy", copy).filter(F.col("copy") <= limit)
                        .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).repartition(shards, "shard")
                        .groupBy("shard").applyInArrow(_plant, f"shard long, block long, {_ARRAYS}"), "trees")

    asked = rows.filter("is_anchor").select("id", "label", "x")
    everything = F.array(F.lit(-np.inf)), F.array(F.lit(np.inf))
    nearest = _search(trees, shards, asked.withColumns({"low": everything[0], "high": everything[1]}), True, positives)
    nearest = materialize(nearest.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                         (F.col("rank") - 1).alias("window")), "positives")
    of = nearest.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("p"))
    of = of.select(F.col("anchor_id").alias("id"),
                   F.transform("p", lambda p: F.ceil(p.positive_score * low_percent / 100).cast("double")).alias("low"),
                   F.transform("p", lambda p: F.floor(p.positive_score * high_percent / 100).cast("double")).alias("high"))
    found = _search(trees, shards, asked.join(of, "id"), False, negatives)
    return (found.join(nearest, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.flatten(), dtype=np.float64).reshape(-1, width)


def _plant(key: tuple, table: pa.Table) -> pa.Table:
    """The cover tree of a shard as one row."""
    x = _matrix(table["x"].combine_chunks(), len(table["x"][0]))
    tree = CoverTree.build(table["id"].to_numpy(), table["label"].to_numpy(), x)
    return _row([a.tobytes() for a in astuple(tree)] + [None, None], shard=key[0].as_py(), block=-1)


def _row(arrays: list[bytes | None], **keys: int) -> pa.Table:
    names = [name.split()[0] for name in _ARRAYS.split(", ")]
    return pa.table({k: pa.array([v], pa.int64()) for k, v in keys.items()}
                    | {name: pa.array([a], pa.binary()) for name, a in zip(names, arrays)})


def _search(trees: DataFrame, shards: int, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best of each anchor's windows over all trees: anchor_id, window, rank, id and score.

    Blocks of anchors travel to the trees, which stay whole; a task holds one of each at a time.
    """
    def block(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, ANCHOR_BLOCK):
                part = batch.slice(low, ANCHOR_BLOCK)
                # Anchors with fewer positives get windows that hold nothing.
                widest = int(np.max(part.column("low").value_lengths().to_numpy()))
                windows = [np.array([row + [fill] * (widest - len(row)) for row in part.column(name).to_pylist()])
                           for name, fill in (("low", np.inf), ("high", -np.inf))]
                x = _matrix(part.column("x"), len(part.column("x")[0]))
                arrays = [part.column("id").to_numpy(), part.column("label").to_numpy(), x, None, None, *windows]
                yield from _row([None if a is None else a.tobytes() for a in arrays], block=low).to_batches()

    def walk(batches):
        tree, planted = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                points = np.frombuffer(row["points"], np.float64).reshape(len(ids), -1)
                if row["block"] < 0:
                    planted, tree = row["shard"], CoverTree(ids, labels, points, np.frombuffer(row["nodes"], np.int64).reshape(-1, 5),
                                              np.frombuffer(row["angles"], np.float64))
                    continue
                if row["shard"] != planted:
                    continue  # no vector fell into this shard
                low, high = (np.frombuffer(row[c], np.float64).reshape(len(ids), -1) for c in ("low", "high"))
                anchor, window, found, score = tree.search(points, ids, labels, low, high, same, k)
                yield pa.RecordBatch.from_pydict({"anchor_id": ids[anchor], "window": window.astype(np.int32), "id": found,
                                                  "score": score.astype(np.int64)})

    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))
    blocks = anchors.mapInArrow(block, f"block long, {_ARRAYS}").withColumn("shard", every)
    met = (trees.unionByName(blocks).repartition(shards, "shard").sortWithinPartitions("shard", "block")
           .mapInArrow(walk, "anchor_id long, window int, id long, score long"))
    best = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", best).filter(F.col("rank") <= k)
