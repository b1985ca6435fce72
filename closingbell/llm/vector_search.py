"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound.

Vectors that lie close together form a cell, and each cell is stored in shards.

A node of a ball tree encloses its vectors in a ball, which bounds the inner
product of a query with any of them. Nodes are visited in the order of that
bound until it falls below the query's current kth best score. Each query
first searches a shard of the cell it lies in. The kth score found there tells
which other cells can hold anything better; only their shards get the query, and
they start with that score as a bound.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.tables import ensure_checkpoint_dir

#: Vectors in a shard and in a leaf, and queries that visit a shard together, about.
SHARD_ROWS, LEAF_ROWS, QUERY_BLOCK = 8192, 64, 4096
#: Cells at most, whatever the table's size; a centre and a few numbers of each are broadcast.
MOST_CELLS = 1024
#: Vectors looked at, for each cell, to choose the cells' centres. They affect speed, not results.
DRAWN_PER_CELL = 8
_HIT = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of one width; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def _width(column: pa.ChunkedArray) -> int:
    return int(np.diff(column.combine_chunks().offsets.to_numpy()).max(initial=0)) if len(column) else 0


def _highest_products(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For every query and ball, a number no inner product with the ball's vectors exceeds."""
    lengths = np.linalg.norm(queries, axis=1)
    reach = np.linalg.norm(centres, axis=1) + radii
    slack = 1 + 1e-9 * lengths[:, None] * reach  # more than rounding can take away
    return queries @ centres.T + lengths[:, None] * radii + slack


@dataclass
class _Node:
    start: int
    end: int
    children: tuple[int, int] | None = None


class BallTree:
    """Integer vectors with ids, arranged so that every node is a range of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")  # equal vectors then stay in the order of their ids
        points = vectors[order].astype(np.float64)
        self.nodes = [_Node(0, len(ids))]
        centres, radii, least = [], [], []
        for node in self.nodes:  # grows while it is read
            rows = order[node.start : node.end]
            own = points[node.start : node.end]
            centre = own.mean(axis=0)
            far = np.linalg.norm(own - centre, axis=1)
            centres.append(centre)
            radii.append(far.max())
            least.append(ids[rows].min())
            if len(rows) > LEAF_ROWS:
                pole = own[far.argmax()]
                other = own[np.linalg.norm(own - pole, axis=1).argmax()]
                side = np.argsort(own @ (other - pole), kind="stable")
                order[node.start : node.end], points[node.start : node.end] = rows[side], own[side]
                middle = (node.start + node.end) // 2
                node.children = len(self.nodes), len(self.nodes) + 1
                self.nodes += [_Node(node.start, middle), _Node(middle, node.end)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii, self.least = np.array(centres), np.array(radii), np.array(least)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every query and node, a number no inner product with the node's vectors exceeds."""
        return _highest_products(queries, self.centres, self.radii)

    def search(self, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The best ``k`` rows but the query's own, as score and id; none below ``floor`` is needed."""
        best: list[tuple[int, int]] = []  # heap of score and negative id: the worst of the best comes first
        queue = [(-bounds[0], 0)]
        while queue:
            bound, at = heapq.heappop(queue)
            if -bound < floor:
                break
            node = self.nodes[at]
            if len(best) == k and (math.floor(-bound), -int(self.least[at])) < best[0]:
                continue
            if node.children:
                for child in node.children:
                    if bounds[child] >= floor:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            scores = self.vectors[node.start : node.end] @ query
            for i in np.flatnonzero(scores >= floor).tolist():
                entry = int(scores[i]), -int(self.ids[node.start + i])
                if -entry[1] == own_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return [(score, -negative) for score, negative in best]


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best rows of one shard for each of some queries."""
    hits: list[tuple[int, int, int]] = []
    if len(shard) and len(queries):
        width = max(_width(shard["vector"]), _width(queries["asked"]))
        tree = BallTree(shard["vec_id"].to_numpy(), _matrix(shard["vector"], width))
        asked = _matrix(queries["asked"], width)
        floors = queries["kth_score"].to_pylist()
        bounds = tree.bounds(asked.astype(np.float64))
        for i, query_id in enumerate(queries["query_id"].to_pylist()):
            floor = -math.inf if floors[i] is None else floors[i]
            hits += [(query_id, *hit[::-1]) for hit in tree.search(asked[i], query_id, bounds[i], k, floor)]
    columns = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _beside(centres: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The centres and a column's vectors, filled up to the same width."""
    lists = pa.chunked_array([column])
    width = max(_width(lists), centres.shape[1])
    return np.pad(centres, ((0, 0), (0, width - centres.shape[1]))), _matrix(lists, width).astype(np.float64)


def _choose_centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each the farthest from those before it.

    They are chosen among ``count * DRAWN_PER_CELL`` vectors, drawn by a hash of their ids.
    """
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count * DRAWN_PER_CELL).select("vector").toArrow()
    if not len(drawn):
        return np.zeros((1, 0))
    points = _matrix(drawn["vector"], _width(drawn["vector"])).astype(np.float64)
    chosen, away = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _gather(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cell``, the number of the nearest centre, and ``away``, the distance from it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, points = _beside(centres, batch.column(1))
            cell = ((around**2).sum(axis=1) - 2 * points @ around.T).argmin(axis=1)
            away = np.linalg.norm(points - around[cell], axis=1)
            yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(away)], names=["vec_id", "vector", "cell", "away"])

    return vectors.mapInArrow(gather, "vec_id long, vector array<long>, cell long, away double")


def cells_in_reach(queries: DataFrame, centres: np.ndarray, radii: np.ndarray) -> DataFrame:
    """Repeat each query for every cell, ``at_cell``, that can hold a score of at least its ``kth_score``.

    ``queries`` has ``query_id``, ``asked``, ``kth_score`` (null: no bound yet) and ``home``.
    """
    names = ["query_id", "asked", "kth_score", "home", "cells"]

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, asked = _beside(centres, batch.column(1))
            floors = batch.column(2).cast(pa.float64(), safe=False).fill_null(-math.inf).to_numpy()
            near = _highest_products(asked, around, radii) >= floors[:, None]
            cells = pa.array([np.flatnonzero(row) for row in near], pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns, cells], names=names)

    schema = "query_id long, asked array<long>, kth_score long, home long, cells array<long>"
    reached = queries.select(*names[:4]).mapInArrow(reach, schema)
    return reached.select(*names[:4], F.explode("cells").alias("at_cell"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own.

    Both tables have ``vec_id`` and ``vector``, an array of long; the queries
    are rows of ``vectors``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go to the smaller id; fewer than ``k`` rows
    where there are fewer. Rows with a null id, a null vector or a null
    component take no part. A vector shorter than another counts as filled up
    with zeros. Rows with the query's id are its own. Any other id that repeats
    takes a rank for each of its rows. Empty tables give no rows.

    A cell is dealt to its shards by a hash of the id, so that equal vectors
    spread evenly. A task holds one shard and one block of queries, whatever the
    table's size, and a shard is sent out only as often as its queries need.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors = vectors.where(usable).select(F.col("vec_id").cast("long"), "vector")
    queries = queries.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
    centres = _choose_centres(vectors, min(MOST_CELLS, math.ceil(vectors.count() / SHARD_ROWS) or 1))
    # Both are stored, since another processor may round a distance differently and choose another cell.
    vectors = _gather(vectors, centres).checkpoint()
    queries = _gather(queries, centres).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.col("cell").alias("home")
    ).checkpoint()
    cells = vectors.groupBy("cell").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"), F.max("away").alias("radius")).checkpoint()
    radii = np.zeros(len(centres))
    for cell, radius in cells.select("cell", "radius").collect():  # at most MOST_CELLS rows
        radii[cell] = radius

    def shard_of(row_id: str) -> Column:
        return F.pmod(F.xxhash64(row_id), "shards")

    def search(visits: DataFrame) -> DataFrame:
        """The best rows for queries that each name a shard, by ``at_cell`` and ``at_shard``."""
        asking = visits.groupBy("at_cell", "at_shard").count().groupBy("at_cell")
        blocks = F.broadcast(asking.agg(F.ceil(F.max("count") / QUERY_BLOCK).alias("blocks")))
        stored = (
            vectors.join(F.broadcast(cells.select("cell", "shards")), "cell")
            .join(blocks.withColumnRenamed("at_cell", "cell"), "cell")
            .select("vec_id", "vector", "cell", shard_of("vec_id").alias("shard"), F.explode(F.expr("sequence(1, blocks)")).alias("block"))
        )
        placed = visits.join(blocks, "at_cell").withColumn("of_block", F.pmod(F.xxhash64(F.lit(1), "query_id"), "blocks") + 1)
        return (
            stored.groupBy("cell", "shard", "block")
            .cogroup(placed.groupBy("at_cell", "at_shard", "of_block"))
            .applyInArrow(lambda shard, some: _search_shard(shard, some, k), _HIT)
        )

    shards = F.broadcast(cells.select(F.col("cell").alias("at_cell"), "shards"))
    at_home = queries.withColumn("kth_score", F.lit(None).cast("long")).withColumn("at_cell", F.col("home"))
    first = search(at_home.join(shards, "at_cell").withColumn("at_shard", shard_of("query_id"))).checkpoint()
    reached = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("kth_score"))
    elsewhere = (
        cells_in_reach(queries.join(reached, "query_id", "left"), centres, radii)
        .join(shards, "at_cell")
        .withColumn("at_shard", F.explode(F.expr("sequence(0, shards - 1)")))
        .where(~((F.col("at_cell") == F.col("home")) & (F.col("at_shard") == shard_of("query_id"))))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(search(elsewhere)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
