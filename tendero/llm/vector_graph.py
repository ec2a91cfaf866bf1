"""Nearest neighbours by largest inner product, through pruned graphs over shards of vectors.

Each shard is a directed graph. A vector's neighbours are proposed by a greedy
search for it, then pruned: a candidate goes if a chosen neighbour lies clearly
nearer to it than the vector itself, which keeps edges in all directions. Queries
walk the graph of every shard with a beam, and the shards' finds are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.session import ensure_checkpoint_dir

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
# Walks begin at the nearest of a shard's entry points: one for so many vectors, and this share of the longest ones,
# which have the largest inner products but lie far from all others.
STARTS = 64
ENTRY_SHARE = 32
LONG_SHARE = 4
# Edges kept free for vectors that no other leads to.
SPARE = 8
_ROW = "shard long, block long, vectors binary, ids binary, edges binary, entries binary, copies binary"


def _distances(points: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    found = points[ids]
    found -= queries[:, None]
    return np.einsum("bcd,bcd->bc", found, found)


def _beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int, starts: np.ndarray, step: int = 4):
    """Ids and distances of the ``width`` nearest points that a walk meets, nearest first.

    It begins at those of ``starts`` that are nearest to the query.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((count, width), -1)
    distance = np.full((count, width), np.inf, dtype=np.float32)
    there = points[starts]
    apart = np.einsum("nd,nd->n", there, there) - 2 * queries @ there.T
    begin = starts[np.argsort(apart, axis=1)[:, :min(STARTS, width // 2)]]
    ids[:, :begin.shape[1]] = begin
    distance[:, :begin.shape[1]] = _distances(points, queries, begin)
    open_ = ids >= 0
    seen = np.zeros((count, len(points) + 1), dtype=bool)
    seen[rows, begin] = seen[:, -1:] = True
    while open_.any():
        next_ = np.argsort(~open_, axis=1, kind="stable")[:, :step]
        real = open_[rows, next_]
        open_[rows, next_] = False
        near = np.where(real[:, :, None], edges[ids[rows, next_]], -1).reshape(count, -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        fresh = ~seen[rows, near]
        seen[rows, near] = True
        far = np.where(fresh, _distances(points, queries, near), np.inf)
        ids, distance = np.concatenate([ids, near], axis=1), np.concatenate([distance, far], axis=1)
        open_ = np.concatenate([open_, fresh], axis=1)
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        ids, distance, open_ = ids[rows, order], distance[rows, order], open_[rows, order]
    return np.where(np.isfinite(distance), ids, -1), distance


def _prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each owner among its candidates (-1: none)."""
    out = np.full((len(owners), degree), -1)
    for low in range(0, len(owners), QUERY_BLOCK):
        own, near = owners[low:low + QUERY_BLOCK], np.sort(candidates[low:low + QUERY_BLOCK], axis=1)
        rows = np.arange(len(own))
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        there = points[near]
        squares = np.einsum("bcd,bcd->bc", there, there)
        products = there @ there.transpose(0, 2, 1)
        distance = _distances(points, points[own], near)
        distance[(near < 0) | (near == own[:, None])] = np.inf
        for i in range(degree):
            best = distance.argmin(axis=1)
            real = np.isfinite(distance[rows, best])
            if not real.any():
                break
            out[low + rows[real], i] = near[rows, best][real]
            apart = squares + squares[rows, best][:, None] - 2 * products[rows, best]
            distance[apart * relax <= distance] = np.inf
            distance[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray, degree: int = 32, width: int = 64, relax: float = 1.44) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each point (-1: none) and the entry points; ``relax`` scales squared distances when pruning.

    Points join in blocks that grow with the graph: each searches the graph of
    those before it, keeps diverse neighbours of what it met, and is offered to them.
    Every point can be reached: one that no edge leads to gets one, or is an entry.
    The last coordinate is the smaller the longer a vector was before they were made equal.
    """
    count = len(points)
    order = np.random.default_rng(11).permutation(count)
    edges = np.full((count, degree), -1)
    low = min(count, degree)
    edges[order[:low]] = _prune(points, order[:low], np.tile(order[:low], (low, 1)), degree, relax)
    while low < count:
        batch = order[low:low + min(QUERY_BLOCK, -(-low // 4))]
        starts = order[:low][::ENTRY_SHARE]
        low += len(batch)
        found, _ = _beam_search(points, edges, points[batch], width, starts)
        found = np.concatenate([found, np.tile(batch, (len(batch), 1))], axis=1) if len(batch) <= degree else found
        edges[batch] = _prune(points, batch, found, degree, relax)
        _offer(points, edges, np.repeat(batch, degree), edges[batch].reshape(-1), relax)
    long_ = np.argsort(points[:, -1], kind="stable")[:count // LONG_SHARE]
    return _reachable(points, edges, np.union1d(order[::ENTRY_SHARE], long_))


def _offer(points: np.ndarray, edges: np.ndarray, source: np.ndarray, target: np.ndarray, relax: float) -> None:
    """Offer each target an edge back to its source, nearest first; it prunes its neighbours anew."""
    source, target = source[target >= 0], target[target >= 0]
    near = np.square(points[source] - points[target]).sum(axis=1)
    order = np.lexsort((near, target))
    source, target = source[order], target[order]
    place, degree = np.arange(len(target)) - np.searchsorted(target, target), edges.shape[1]
    for turn in range(0, int(place.max(initial=-1)) + 1, degree):
        now = (place >= turn) & (place < turn + degree)
        owners = np.unique(target[now])
        back = np.full((len(owners), degree), -1)
        back[np.searchsorted(owners, target[now]), place[now] - turn] = source[now]
        edges[owners] = _prune(points, owners, np.concatenate([edges[owners], back], axis=1), degree, relax)


def _reachable(points: np.ndarray, edges: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add an edge to every point without one from a neighbour with room, or else make it an entry point."""
    spare = np.full((len(points), SPARE), -1)
    used = np.zeros(len(points), dtype=int)
    lost = np.setdiff1d(np.arange(len(points)), np.concatenate([edges[edges >= 0], entries]))
    for column in range(edges.shape[1]):
        neighbour = edges[lost, column]
        open_ = np.flatnonzero((neighbour >= 0) & (used[neighbour] < SPARE))
        linked = open_[np.unique(neighbour[open_], return_index=True)[1]]
        spare[neighbour[linked], used[neighbour[linked]]] = lost[linked]
        used[neighbour[linked]] += 1
        lost = np.delete(lost, linked)
    return np.concatenate([edges, spare], axis=1), np.concatenate([entries, lost])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, width: int = 192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding; a query does not find its own id. Ties
    go to the smaller id. Vectors that are null, zero, of another length than most,
    or hold nulls or non-finite numbers take no part; with fewer than k others, all
    are returned. Equal vectors are one point of the graph, of which the k + 1
    smallest ids are kept, as no more can be among the nearest. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = ("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
             " AND exists(embedding, x -> x != 0)")
    points = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).filter(sound)
    size = points.agg(F.mode(F.size("embedding"))).first()[0]
    own = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = points.filter(F.size("embedding") == size).distinct().withColumn("copy", own).filter(F.col("copy") <= k + 1)
    points = points.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    count, longest = points.agg(F.count("*"), F.max(F.aggregate(
        "embedding", F.lit(0.0).cast("double"), lambda s, x: s + x * x))).first()
    shards = max(1, -(-count // SHARD_VECTORS))

    def build(key, table):
        x = np.array(table["embedding"].combine_chunks().flatten(), dtype=np.float32).reshape(table.num_rows, -1)
        edges, entries = build_graph(_level(x, longest))
        ids = table["ids"].combine_chunks()
        return pa.table({"shard": [key[0].as_py()], "block": [-1], "vectors": [x.tobytes()],
                         "ids": [ids.flatten().to_numpy().astype(np.int64).tobytes()],
                         "edges": [edges.astype(np.int32).tobytes()], "entries": [entries.astype(np.int32).tobytes()],
                         "copies": [ids.value_lengths().to_numpy().astype(np.int32).tobytes()]})

    def gather(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(low, QUERY_BLOCK)
                x = np.array(part.column("embedding").flatten(), dtype=np.float32)
                yield pa.RecordBatch.from_pydict({
                    "block": [low], "vectors": [x.tobytes()], "ids": [part.column("vec_id").to_numpy().astype(np.int64).tobytes()]})

    def search(batches):
        shard = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["block"] < 0:
                    shard = row["shard"]
                    x = np.frombuffer(row["vectors"], np.float32).reshape(-1, size)
                    points = _level(x, longest)
                    edges = np.frombuffer(row["edges"], np.int32).reshape(len(x), -1)
                    entries, copies = (np.frombuffer(row[c], np.int32) for c in ("entries", "copies"))
                    ids, first = np.frombuffer(row["ids"], np.int64), np.r_[0, np.cumsum(copies)]
                if row["block"] < 0 or row["shard"] != shard:
                    continue  # a graph, or queries of a shard into which no vector fell
                q = np.frombuffer(row["vectors"], np.float32).reshape(-1, size)
                found, _ = _beam_search(points, edges, np.pad(q, ((0, 0), (0, 1))), max(width, k + 1), entries)
                query, place = np.nonzero(found >= 0)
                point = found[query, place]
                score = np.einsum("nd,nd->n", x[point].astype(np.float64), q[query].astype(np.float64))
                times = copies[point]
                member = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[point], times)
                query_ids = np.frombuffer(row["ids"], np.int64)[query]
                query, vector, score, _ = _top(np.repeat(query_ids, times), ids[member], np.repeat(score, times), k)
                yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": vector, "score": score})

    graphs = (points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
              .repartition(shards, "shard").groupBy("shard").applyInArrow(build, _ROW).checkpoint())
    asked = (queries.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
             .filter(sound).filter(F.size("embedding") == size).distinct())
    # Queries travel to the graphs, which stay whole; a task holds one graph and one block at a time.
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))
    blocks = asked.mapInArrow(gather, "block long, vectors binary, ids binary").withColumn("shard", every)
    found = (graphs.unionByName(blocks, allowMissingColumns=True).repartition(shards, "shard")
             .sortWithinPartitions("shard", "block").mapInArrow(search, "query_id long, vec_id long, score double"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _level(x: np.ndarray, longest: float) -> np.ndarray:
    """Add a coordinate that makes all vectors equally long, so that the nearest has the largest inner product."""
    rest = np.maximum(longest - np.einsum("nd,nd->n", x, x), 0)
    return np.concatenate([x, np.sqrt(rest)[:, None]], axis=1).astype(np.float32)


def _top(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int):
    """The k best of each query without itself, best first, with their ranks."""
    other = query != vector
    query, vector, score = query[other], vector[other], score[other]
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, query)
    rank = np.arange(len(query)) - first + 1
    return tuple(a[rank <= k] for a in (query, vector, score, rank))


def nearest_neighbours_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest others for every twentieth vector of ``<base>/embeddings.parquet``."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
