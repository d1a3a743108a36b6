"""Nearest neighbours by cosine with one vantage-point tree per shard.

Each shard of the vectors has a tree whose inner nodes split its points by their distance to a
vantage point. The triangle inequality rules a side out when the query lies farther from the border
than from its k-th neighbour so far; ``factor`` scales that distance. With factor 1 the search is
exact, less prunes more and may miss neighbours.

Shards of vectors and groups of queries form a grid. Each of its cells is one group of rows: its tree is
built and searched in the same place, so no tree ever travels, and what a task holds stays bounded
however many vectors and queries there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.words import positions

NEIGHBOURS = 5
SHARD_VECTORS = 50_000  # of one tree, at most on average
FEW_VECTORS = 8_000     # not worth splitting further
SHARDS = 64             # that keep many tasks busy; more only where the vectors need them
LEAF_VECTORS = 512
DIGITS = 12  # beyond which two cosines or directions differ by rounding only
BLOCK_QUERIES = 1_000   # searched at once
GROUP_QUERIES = 50_000  # that meet a shard in one group of rows, on average
#: On random directions in 64 dimensions, the hardest case, this keeps a recall of 0.99.
FACTOR = 0.3


class VantagePointTree:
    """Over unit vectors, by Euclidean distance, which orders them as the cosine does."""

    def __init__(self, points: np.ndarray, seed: int = 0):
        self.points, self.order, self.nodes = points, np.random.default_rng(seed).permutation(len(points)), []
        if len(points):
            self._split(0, len(points))

    def _split(self, start: int, end: int) -> int:
        """Make the node of ``order[start:end]``; its first point is the vantage point."""
        node = len(self.nodes)
        self.nodes.append((start, end, None))
        part = self.order[start:end]
        if end - start > LEAF_VECTORS:
            away = np.linalg.norm(self.points[part] - self.points[part[0]], axis=1)
            border = float(np.median(away))
            inner = away <= border
            if not inner.all():
                self.order[start:end] = np.concatenate([part[inner], part[~inner]])
                middle, vantage = start + int(inner.sum()), int(part[0])
                self.nodes[node] = (start, end, (vantage, border, self._split(start, middle), self._split(middle, end)))
        return node

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Indexes (-1: none) and distances of the ``k`` nearest points found for each query."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node: int, some: np.ndarray) -> None:
            start, end, split = self.nodes[node]
            if split is None:
                part = self.order[start:end]
                cosines = queries[some] @ self.points[part].T
                # Only queries with a point about as near as their k-th one have anything to sort.
                nearer = cosines.max(axis=1) >= 1 - best[some, -1] ** 2 / 2 - 1e-9
                some = some[nearer]
                away = np.sqrt(np.maximum(2 - 2 * cosines[nearer], 0))
                if len(part) > k:
                    nearest = np.argpartition(away, k - 1, axis=1)[:, :k]
                    away, part = np.take_along_axis(away, nearest, axis=1), part[nearest]
                away = np.hstack([best[some], away])
                index = np.hstack([found[some], np.broadcast_to(part, (len(some), part.shape[-1]))])
                nearest = np.argsort(away, axis=1, kind="stable")[:, :k]
                best[some] = np.take_along_axis(away, nearest, axis=1)
                found[some] = np.take_along_axis(index, nearest, axis=1)
                return
            vantage, border, inner, outer = split
            away = np.linalg.norm(queries[some] - self.points[vantage], axis=1)
            inside = away <= border
            for first, second, own in ((inner, outer, inside), (outer, inner, ~inside)):
                mine, to_border = some[own], np.abs(away[own] - border)
                if len(mine):
                    visit(first, mine)
                    crossing = to_border <= factor * best[mine, -1] + 1e-9
                    if crossing.any():
                        visit(second, mine[crossing])

        if self.nodes and len(queries):
            visit(0, np.arange(len(queries)))
        return found, best


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for c in chunks]).reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[VantagePointTree, np.ndarray, np.ndarray]:
    """The tree of a shard, the rows of its points, and where those of each point start. Vectors of one direction are
    one point, of which only the smallest ids can be among the nearest."""
    units = _unit(vectors)
    _, first, same = np.unique(units.round(DIGITS) + 0.0, axis=0, return_index=True, return_inverse=True)
    by = np.lexsort((ids, same.ravel()))
    cuts = np.searchsorted(same.ravel()[by], np.arange(len(first) + 1))
    # Repeated rows of one id are one vector.
    holders = [part[np.unique(ids[part], return_index=True)[1]][:k + 1] for part in map(by.__getitem__, map(slice, cuts[:-1], cuts[1:]))]
    return VantagePointTree(units[first]), np.concatenate(holders), np.append(0, np.cumsum([len(part) for part in holders]))


def _search(k: int, factor: float):
    """The nearest vectors of one shard for each query of one group."""
    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if held.num_rows and asked.num_rows:
            width = held.column("width")[0].as_py()
            near, vectors = held.column("vec_id").to_numpy(), _matrix(held.column("vector"), width)
            tree, rows, cuts = _index(near, vectors, k)
            for start in range(0, asked.num_rows, BLOCK_QUERIES):
                block = asked.slice(start, BLOCK_QUERIES)
                ids, queries = block.column("vec_id").to_numpy(), _matrix(block.column("vector"), width)
                points, _ = tree.search(_unit(queries), k + 1, factor)
                query, rank = np.nonzero(points >= 0)
                point = points[query, rank]
                counts = cuts[point + 1] - cuts[point]
                query, row = np.repeat(query, counts), rows[np.repeat(cuts[point], counts) + positions(counts)]
                other = near[row] != ids[query]
                query, row = query[other], row[other]
                x, y = queries[query], vectors[row]
                score = np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
                found.append(pa.table({"query_id": ids[query], "vec_id": near[row], "score": score}))
        return pa.concat_tables(found)

    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, factor: float = FACTOR,
                       shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest ``vectors`` (vec_id, embedding) of each row that ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score (cosine in double precision), nearest first,
    ties to the smaller vec_id. A row is no neighbour of its own vec_id. Vectors that are null, zero
    or hold null or non-finite components take no part; vectors compare with those of their length.
    Rows repeated with one vec_id count once.
    """
    usable = F.expr("exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and "
                    "not isnan(x) and abs(x) < double('infinity'))")
    rows = (vectors.where("vec_id is not null and embedding is not null").where(usable)
            .select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("width"),
                    queries.alias("asks")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = max(1, -(-counts[0] // shard_vectors), min(SHARDS, -(-counts[0] // FEW_VECTORS)))
    groups = max(1, -(-counts[1] // GROUP_QUERIES))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = rows.select("vec_id", "vector", "width", dealt(shards).alias("shard"), numbers(groups).alias("group"))
    asked = rows.where("asks").select("vec_id", "vector", "width", numbers(shards).alias("shard"), dealt(groups).alias("group"))
    cell = ["shard", "group", "width"]
    found = (held.groupBy(*cell).cogroup(asked.groupBy(*cell))
             .applyInArrow(_search(k, factor), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
