"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised on its own, so two short centroid lists
make a fine grid of cells. A query visits cells in order of the summed
distance of its halves to the cell's centroids, taken from a heap, until the
cells hold its share of all vectors; these are compared exactly. The share is
set by measuring recall against an exact search for a few sample queries.

Vectors lie in blocks of neighbouring cells and are never copied: queries are
sent to the blocks they visit and stream past them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.llm.common import join_groups, read_table, stored

NEIGHBOURS = 20
#: Vectors for fitting the centroids, and queries for measuring recall.
TRAIN_VECTORS = 20_000
RECALL_QUERIES = 128
TARGET_RECALL = 0.96
#: Vectors a cell holds on average, until each half has its most centroids.
#: That number bounds the grid, which the driver holds and broadcasts.
CELL_VECTORS = 12
MAX_CENTROIDS = 1024
#: Vectors of a block, the most a task holds at once (up to twice as many).
BLOCK_ROWS = 4096


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Vectors with finite components that are not all zero."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(v.isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0))


def fit_centroids(points: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """k-means by Lloyd's rounds from random points."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = (centres @ points.T * -2 + (centres**2).sum(axis=1)[:, None]).argmin(axis=0)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        count = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


class Grid:
    """Centroids of both halves and the number of vectors in each cell."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.halves = (left, right)
        self.width = left.shape[1]
        self.counts = np.zeros((len(left), len(right)), dtype=np.int64)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = vectors[:, : self.width], vectors[:, self.width :]
        return tuple((c**2).sum(axis=1)[None, :] - 2 * p @ c.T for p, c in zip(parts, self.halves))

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(d.argmin(axis=1) for d in self.distances(vectors))

    def visit(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cells by rising sum of the two distances (the multi-sequence
        walk): a pair is offered once the pairs before it in both lists are."""
        a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
        x, y = left[a].tolist(), right[b].tolist()
        a, b = a.tolist(), b.tolist()
        heap, reached = [(x[0] + y[0], 0, 0)], [0] * (len(a) + 1)
        while heap:
            _, i, j = heapq.heappop(heap)
            yield a[i], b[j]
            reached[i] = j + 1
            if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
            if i + 1 < len(a) and reached[i + 1] == j:
                heapq.heappush(heap, (x[i + 1] + y[j], i + 1, j))

    def set_counts(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> None:
        """Note the vectors of each cell and deal the cells, in order, into
        blocks; a cell that reaches over a block's end spans several."""
        self.counts[left, right] = counts
        ends = self.counts.ravel().cumsum()
        self.first_block = (ends - self.counts.ravel()) // BLOCK_ROWS
        self.last_block = np.maximum(ends - 1, 0) // BLOCK_ROWS

    def visited(self, left: np.ndarray, right: np.ndarray, wanted: float) -> np.ndarray:
        """Numbers of the cells visited until they hold ``wanted`` vectors."""
        found, held = [], 0
        for i, j in self.visit(left, right):
            if self.counts[i, j]:
                found.append(i * self.counts.shape[1] + j)
                held += self.counts[i, j]
                if held >= wanted:
                    break
        return np.array(found, dtype=np.int64)

    def by_block(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The blocks that hold vectors of ``cells``, each with its cells."""
        spans = self.last_block[cells] - self.first_block[cells] + 1
        owner = np.repeat(np.arange(len(cells)), spans)
        blocks = self.first_block[cells][owner] + np.arange(len(owner)) - np.repeat(spans.cumsum() - spans, spans)
        order = np.argsort(blocks, kind="stable")
        numbers, starts = np.unique(blocks[order], return_index=True)
        return zip(numbers.tolist(), np.split(cells[owner[order]], starts[1:]))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.stack([np.asarray(v, dtype=np.float64) for v in column]) if len(column) else np.zeros((0, 0))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties by smaller id."""
    if len(ids) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    else:
        near = np.arange(len(ids))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products that are the same for equal vectors, wherever they lie."""
    return (vectors * query).sum(axis=1)


def _top_of_block(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        keep = np.flatnonzero(rough >= np.partition(rough, len(ids) - k)[len(ids) - k] - 1e-9 * (1 + np.abs(rough).max()))
    else:
        keep = np.arange(len(ids))
    exact = _products(vectors[keep], query)
    best = _best(ids[keep], exact, k)
    return ids[keep][best], exact[best]


def _share_for_recall(rows: DataFrame, grid: Grid, queries: np.ndarray, k: int, target: float) -> float:
    """The smallest share of all vectors to visit at which the sample queries
    find ``target`` of their true neighbours."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, ids = _matrix(batch.column(1)), batch.column(0).to_numpy()
                scores = shared.value @ vectors.T
                best = [_best(ids, s, k) for s in scores]
                flat = np.concatenate(best)
                owner = np.repeat(np.arange(len(best)), [len(b) for b in best])
                cells = [batch.column(c).to_numpy()[flat] for c in (2, 3)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), pa.array(scores[owner, flat]), *map(pa.array, cells)], names=["q", "score", "i", "j"]
                )

    first = Window.partitionBy("q").orderBy(F.desc("score"))
    true = (
        rows.select("id", "v", "i", "j").mapInArrow(exact, "q long, score double, i long, j long")
        .withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k).toPandas()
    )
    left, right = grid.distances(queries)
    needed = []
    for q, cells in true.groupby("q"):
        held, place = 0, {}
        for i, j in grid.visit(left[q], right[q]):
            held += grid.counts[i, j]
            place[i, j] = held
        needed += [place[i, j] for i, j in zip(cells["i"], cells["j"])]
    return float(np.quantile(needed, target)) / grid.counts.sum() if needed else 1.0


def _search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best vectors of each query in each block it visits. Rows come
    block by block, a block's vectors before its queries, so that only one
    block and one batch of queries are held."""
    held, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        block, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        starts = np.flatnonzero(np.diff(block * 2 + asks, prepend=-1))
        found = []
        for start, end in zip(starts, [*starts[1:], len(block)]):
            run = batch.slice(start, end - start)
            ids, vectors = run.column(2).to_numpy(), _matrix(run.column(3))
            if block[start] != held:
                held, parts = block[start], []
            if not asks[start]:
                parts.append((ids, vectors, _matrix(run.column(4))[:, 0]))
            elif parts:
                parts = [tuple(np.concatenate(p) for p in zip(*parts))]
                entries, points, column = parts[0]
                for at in range(0, len(ids), 512):
                    rough = vectors[at : at + 512] @ points.T
                    for query, v, cells, near in zip(ids[at:], vectors[at:], run.column(4)[at : at + 512], rough):
                        inside = np.flatnonzero(np.isin(column, cells.values.to_numpy()))
                        if len(inside):
                            found.append((query, *_top_of_block(entries[inside], points[inside], v, near[inside], k)))
        if found:
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names=["first", "ids", "scores"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS, recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product to each
    row of ``queries`` (same columns), as found through the index.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``. A row
    is no neighbour of a query with its own id; ties go to the smaller id.
    Null, zero or non-finite vectors take no part; a shorter vector counts as
    zero in the components it lacks. Of equal vectors only the ``k`` + 1
    smallest ids can be neighbours, so only these are indexed. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, {id} long, score double".format(id=id_col)
    good, asked = (
        usable(df, vector_col).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")) for df in (vectors, queries)
    )
    width = good.select(F.size("v").alias("n")).union(asked.select(F.size("v"))).agg(F.max("n")).first()[0]
    if width is None:
        return spark.createDataFrame([], schema)
    width = max(width, 2)
    good, asked = (df.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), width - F.size("v")))).distinct() for df in (good, asked))
    copies = Window.partitionBy("v").orderBy("id")
    rows = good.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")

    n = rows.count()
    if not n:
        return spark.createDataFrame([], schema)
    pick = lambda df, most, of: df.filter(F.pmod(F.xxhash64("id", F.lit(of)), F.lit(1 << 20)) <= most / n * (1 << 20))
    sample = _matrix(pick(rows, TRAIN_VECTORS, "train").orderBy("id").toPandas()["v"])
    if not len(sample):
        sample = _matrix(rows.limit(TRAIN_VECTORS).toPandas()["v"])
    half, centroids = width // 2, min(MAX_CENTROIDS, max(2, round((n / CELL_VECTORS) ** 0.5)))
    grid = Grid(*(fit_centroids(part, centroids) for part in (sample[:, :half], sample[:, half:])))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                i, j = grid.cells(_matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i), pa.array(j)], names=["id", "v", "i", "j"])

    indexed = stored(rows.mapInArrow(assign, "id long, v array<double>, i long, j long"), "multi-index")
    cells = indexed.groupBy("i", "j").count().toPandas()
    grid.set_counts(*(cells[c].to_numpy() for c in ("i", "j", "count")))

    distinct = stored(asked.groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("members")), "multi-index-queries")
    n_queries, n_asked = distinct.agg(F.count("*"), F.coalesce(F.sum("members"), F.lit(0))).first()
    tried = distinct.filter(F.pmod(F.xxhash64("first"), F.lit(1 << 20)) <= RECALL_QUERIES / max(n_queries, 1) * (1 << 20)).toPandas()
    share = _share_for_recall(indexed, grid, _matrix(tried["v"]), k, recall) if len(tried) else 1.0
    wanted = max(share * n, 10 * k)
    shared = spark.sparkContext.broadcast(grid)
    entry = "block long, asks int, id long, v array<double>, cells array<long>"
    names, kinds = ["block", "asks", "id", "v", "cells"], [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64())]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                index, ids = shared.value, batch.column(0).to_numpy()
                cell = batch.column(2).to_numpy() * index.counts.shape[1] + batch.column(3).to_numpy()
                first, last = index.first_block[cell], index.last_block[cell]
                block = first + (ids * 0x9E3779B1 >> 16) % (last - first + 1)
                columns = [pa.array(block), pa.array(np.zeros(len(ids), np.int32)), batch.column(0), batch.column(1), pa.array(cell[:, None].tolist(), kinds[4])]
                yield pa.RecordBatch.from_arrays([c.cast(kind) for c, kind in zip(columns, kinds)], names=names)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                index, part = shared.value, batch.slice(at, 256)
                points, found = _matrix(part.column(1)), []
                for query, v, *sides in zip(part.column(0).to_pylist(), points, *index.distances(points)):
                    found += [(block, 1, query, v, cells) for block, cells in index.by_block(index.visited(*sides, wanted))]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names=names)

    tasks = spark.sparkContext.defaultParallelism
    routed = distinct.select("first", "v").repartition(max(tasks, -(-n_queries // BLOCK_ROWS)), "first").mapInArrow(route, entry)
    met = indexed.mapInArrow(place, entry).union(routed).repartition(max(tasks, -(-n // BLOCK_ROWS)), "block").sortWithinPartitions("block", "asks")
    best = met.mapInArrow(lambda batches: _search_blocks(batches, k + 1), "first long, ids array<long>, scores array<double>")
    pairs = F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("s"), x["ids"].alias("id")))
    merged = best.groupBy("first").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k + 1).alias("found"))
    own = join_groups(asked, distinct.join(merged, "first"), "v", "members", n_asked).withColumn(
        "found", F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    )
    return own.select(F.col("id").alias("query_id"), F.posexplode("found").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.s")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
