"""Approximate nearest neighbours in a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every row by its leaf.  A
query walks the tree best-bin-first: a priority queue holds the open nodes by
distance, so leaves come out in the order of promise.  How many leaves are
visited is calibrated: for some queries the true neighbours are found by a full
scan, and visits are widened until they reach the wanted share of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import saved
from ridelake.llm.text import gathered, prepare_workers
from ridelake.llm.vectors import as_list_array, as_matrix, dimensions, usable_rows
from ridelake.sources.tables import table_path

NEIGHBOURS = 10
# The sample that the tree is fitted on, the children of a node and the sampled vectors of a leaf.
SAMPLE_VECTORS, BRANCHES, LEAF_VECTORS, ROUNDS = 50_000, 8, 60, 6
# Visits are widened until calibration queries (this many, about) find this share of their true neighbours.
CALIBRATION_QUERIES, WANTED_RECALL = 100, 0.97
# Rows and queries that one task searches, and the least number of such bins of rows.
BIN_ROWS, BIN_QUERIES, LEAST_BINS = 65_536, 20_000, 16
# Rows that calibration queries are compared with at a time.
BLOCK_ROWS = 16_384
# Distances held at a time, and how far rounding may shift one, as a share of the squares that it is made of.
CELLS, ROUNDING = 1 << 20, 1e-12
# Queries that are searched for at a time within a bin.
SEARCHED = 256


class Tree:
    """Cluster centres in a hierarchy; ``children`` has each node's first child and their number."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.centres, self.children = [sample.mean(axis=0)], [(0, 0)]
        todo = [(0, sample)]
        while todo:
            node, points = todo.pop()
            if len(points) <= LEAF_VECTORS:
                continue
            centres = points[rng.choice(len(points), BRANCHES, replace=False)]
            for _ in range(ROUNDS):
                nearest = _distances(points, centres).argmin(axis=1)
                centres = np.stack([points[nearest == k].mean(axis=0) for k in np.unique(nearest)])
            nearest = _distances(points, centres).argmin(axis=1)
            if (nearest == nearest[0]).all():  # equal vectors can't be told apart
                continue
            first = len(self.centres)
            self.children[node] = (first, len(centres))
            for k, centre in enumerate(centres):
                self.centres.append(centre)
                self.children.append((0, 0))
                todo.append((first + k, points[nearest == k]))
        self.centres = np.stack(self.centres)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point, reached by the nearest child at every node."""
        at = np.zeros(len(points), np.int64)
        todo = [0]
        while todo:
            node = todo.pop()
            first, number = self.children[node]
            rows = np.flatnonzero(at == node)
            if number and len(rows):
                at[rows] = first + _distances(points[rows], self.centres[first:first + number]).argmin(axis=1)
                todo += range(first, first + number)
        return at

    def leaves(self) -> Iterator[int]:
        """All leaves, those of a node next to each other."""
        todo = [0]
        while todo:
            node = todo.pop()
            first, number = self.children[node]
            if number:
                todo += range(first, first + number)
            else:
                yield node

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising open node first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            first, number = self.children[node]
            if not number:
                yield node
                continue
            gaps = ((self.centres[first:first + number] - query) ** 2).sum(axis=1)
            for k, gap in enumerate(gaps.tolist()):
                heapq.heappush(queue, (gap, first + k))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances but for a constant per point."""
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, number: int,
                 closed: np.ndarray | None = None) -> pa.RecordBatch:
    """The nearest points of each query but itself, with exact distances; ties go to the smaller id.

    ``closed`` marks, per query and point, points that take no part.  Products
    of matrices find the few points that can be among the nearest; only their
    distances are computed exactly.
    """
    lengths, found = (points ** 2).sum(axis=1), []
    step = max(1, CELLS // max(len(ids), 1))
    for at in range(0, len(queries) if len(ids) else 0, step):
        some, own = queries[at:at + step], query_ids[at:at + step]
        scale = (some ** 2).sum(axis=1)[:, None] + lengths
        gaps = scale - 2 * some @ points.T
        gaps[own[:, None] == ids] = np.inf
        if closed is not None:
            gaps[closed[at:at + step]] = np.inf
        limit = np.partition(gaps, number - 1, axis=1)[:, number - 1:number] if len(ids) > number else np.inf
        query, point = np.nonzero(np.isfinite(gaps) & (gaps <= limit + ROUNDING * (scale + np.abs(limit))))
        scores = np.sqrt(((points[point] - some[query]) ** 2).sum(axis=1))
        order = np.lexsort((ids[point], scores, query))
        query, point, scores = query[order], point[order], scores[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < number
        found.append((own[query[best]], ids[point[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])


def deal_leaves(tree: Tree, rows: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The first bin of each leaf and how many bins it fills.

    Leaves that follow each other in the tree, and so lie near each other, share a bin of bounded size; a larger leaf
    has several to itself.
    """
    most = max(1, min(BIN_ROWS, -(-sum(rows.values()) // LEAST_BINS)))
    first, bins = np.zeros(len(tree.children), np.int64), np.ones(len(tree.children), np.int64)
    at = filled = 0
    for leaf in tree.leaves():
        number = rows.get(leaf, 0)
        if filled and filled + number > most:
            at, filled = at + 1, 0
        first[leaf], bins[leaf] = at, max(1, -(-number // most))
        filled += number
        if bins[leaf] > 1:
            at, filled = at + int(bins[leaf]), 0
    return first, bins


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of up to about ``BLOCK_ROWS``."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


FOUND = "query_id long, id long, score double"


def _ranked(found: DataFrame, number: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def search_neighbours(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                      number: int = NEIGHBOURS) -> DataFrame:
    """The nearest rows by Euclidean distance of every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``,
    the exact distance in double precision; fewer rows where there are fewer
    candidates.  Vectors that are null, zero, of another length than most, or
    that hold null or non-finite components take no part, nor do rows without
    an id; rows that repeat an id count once each distance.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                          is_query.alias("is_query")).where("id is not null")
    size = dimensions(rows, "vector")
    count = max(1, rows.count())
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(1e6 * SAMPLE_VECTORS / count))
    _, points = usable_rows(sample.select("vector").toArrow()["vector"].combine_chunks(), size)
    tree = spark.sparkContext.broadcast(Tree(points if len(points) else np.zeros((1, max(size, 1)))))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, points = usable_rows(batch.column(1), size)
            kept = pa.array(good)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(kept), as_list_array(points, pa.float64()), batch.column(2).take(kept),
                 pa.array(tree.value.leaves_of(points))], names=["id", "vector", "is_query", "leaf"])

    indexed = saved(rows.mapInArrow(index, "id long, vector array<double>, is_query boolean, leaf long"))
    queries = indexed.where("is_query").select("id", "vector", "leaf")
    held = dict(indexed.groupBy("leaf").count().collect())  # bounded by the tree
    first, bins = deal_leaves(tree.value, held)

    share = CALIBRATION_QUERIES * 1e6 / max(1, queries.count())
    probes = queries.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) < F.lit(share)).select("id", "vector").toArrow()
    probe_ids, probe_points = probes["id"].to_numpy(), as_matrix(probes["vector"], max(size, 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _in_blocks(batches):
            yield nearest_rows(probe_points, probe_ids, as_matrix(block["vector"], size), block["id"].to_numpy(), number)

    truth = _ranked(indexed.select("id", "vector").mapInArrow(scan, FOUND), number)
    truth = truth.join(indexed.select("id", "leaf"), "id").select("query_id", "leaf").collect() if len(probe_ids) else []
    turn = {int(i): {leaf: k for k, leaf in enumerate(tree.value.visits(p), 1)}
            for i, p in zip(probe_ids, probe_points, strict=True)}
    needed = sorted(turn[row["query_id"]][row["leaf"]] for row in truth)
    visited = needed[min(len(needed) - 1, int(WANTED_RECALL * len(needed)))] if needed else len(tree.value.children)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, point in enumerate(as_matrix(pa.chunked_array([batch.column(1)]), size)):
                leaves, seen = [], 0
                for leaf in tree.value.visits(point):
                    if len(leaves) >= visited and seen > number:  # the query itself is among them
                        break
                    leaves.append(leaf)
                    seen += held.get(leaf, 0)
                leaves = np.array(leaves)
                to, leaves = gathered(first[leaves], bins[leaves]), np.repeat(leaves, bins[leaves])
                order = np.argsort(to, kind="stable")
                different, starts = np.unique(to[order], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(to)), pa.int32()), pa.array(leaves[order]))
                same = pa.array(np.full(len(different), row))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(same), batch.column(1).take(same), pa.array(different), lists],
                                                 names=["id", "vector", "bin", "leaves"])

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        closed = np.ones((queries.num_rows, len(first)), bool)
        lists = queries["leaves"].combine_chunks()
        closed[np.repeat(np.arange(len(lists)), lists.value_lengths()), lists.flatten().to_numpy()] = False
        parts = [nearest_rows(as_matrix(queries["vector"].slice(at, SEARCHED), size), queries["id"].to_numpy()[at:at + SEARCHED],
                              as_matrix(points["vector"], size), points["id"].to_numpy(), number,
                              closed[at:at + SEARCHED, points["leaf"].to_numpy()])
                 for at in range(0, queries.num_rows, SEARCHED)] if points.num_rows else []
        return pa.Table.from_batches(parts, pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    places = spark.createDataFrame([(leaf, int(first[leaf]), int(bins[leaf])) for leaf in held],
                                   "leaf long, first long, bins long")  # a row per leaf
    groups = -(-queries.count() // BIN_QUERIES)  # each meets all rows
    placed = (indexed.select("id", "vector", "leaf").join(F.broadcast(places), "leaf")
              .select("id", "vector", "leaf", (F.col("first") + F.pmod(F.xxhash64("id"), "bins")).alias("bin"),
                      F.explode(F.sequence(F.lit(0), F.lit(max(0, groups - 1)))).alias("part")))
    visits = (queries.select("id", "vector").mapInArrow(visit, "id long, vector array<double>, bin long, leaves array<long>")
              .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(1, groups))).cast("int")))
    found = placed.groupBy("bin", "part").cogroup(visits.groupBy("bin", "part")).applyInArrow(search, FOUND)
    return _ranked(found, number).select("query_id", F.col("rank").cast("int").alias("rank"),
                                         F.col("id").alias(id_column), "score")


def run_neighbour_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search_neighbours(spark.read.parquet(table_path(source_dir, "embeddings")), F.col("vec_id") % 100 == 0)
