"""Near-duplicate embeddings by hashing to E8 lattice cells.

A table projects unit vectors to two random eight-dimensional subspaces and
takes the nearest point of the E8 lattice in each; the two points name a cell.
Each vector also probes the neighbouring lattice points it lies closest to.
Vectors that meet in a cell are compared by rounded copies, whose error is
bounded, and those that may link are gathered into families.  Families are
then compared exactly, each pair once, which gives all links and their counts
without listing pairs.  Large cells and families are dealt out in parts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components, saved
from ridelake.llm.text import mixed, prepare_workers
from ridelake.llm.vectors import as_list_array, as_matrix, dimensions, usable_rows
from ridelake.sources.tables import table_path

THRESHOLD = 0.9
# Two vectors at the threshold miss each other in all tables with a probability of about 0.003.
TABLES, SUBSPACES, SCALE = 12, 2, 3.0
PART_ROWS, TASK_ROWS = 1_000, 20_000


def _shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    pairs = [tuple(a if k == i else b if k == j else 0 for k in range(8))
             for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0]
    return np.array(pairs + halves)


STEPS = _shortest_vectors()


def _even_integers(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    whole = np.rint(points)
    rest, odd = points - whole, np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return whole


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each point: E8 is the even integer points and the same shifted by one half."""
    whole, half = _even_integers(points), _even_integers(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, seed: int = 0) -> np.ndarray:
    """Cells of unit vectors: in every table the own one and one neighbour per subspace."""
    rng = np.random.default_rng(seed)
    columns = []
    for _ in range(TABLES):
        # Fewer dimensions than a projection needs are padded with zeros.
        axes = np.linalg.qr(rng.normal(size=(max(units.shape[1], 8 * SUBSPACES), 8 * SUBSPACES)))[0][:units.shape[1]]
        stretch = SCALE * math.sqrt(max(units.shape[1], 8 * SUBSPACES) / 64)
        own, near = [], []
        for k in range(SUBSPACES):
            points = units @ axes[:, 8 * k:8 * k + 8] * stretch + rng.random(8)
            code, salt = rng.integers(1, 1 << 62, 8, np.uint64) | np.uint64(1), rng.integers(1, 1 << 62, dtype=np.uint64)
            home = nearest_lattice_points(points)
            beside = home + STEPS[((points - home) @ STEPS.T).argmax(axis=1)]
            for cells, found in ((home, own), (beside, near)):
                found.append(mixed((np.rint(2 * cells).astype(np.int64).view(np.uint64) * code).sum(axis=1) + salt))
        total = sum(own[1:], own[0])
        columns += [mixed(total), *(mixed(total - a + b) for a, b in zip(own, near, strict=True))]
    return np.stack(columns, axis=1).view(np.int64)


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first reachable row of each row of a symmetric matrix of links."""
    group = np.arange(len(linked))
    for i in range(len(linked)):
        if group[i] == i:
            reached, todo = np.zeros(len(linked), bool), np.arange(len(linked)) == i
            while todo.any():
                reached |= todo
                todo = linked[todo].any(axis=0) & ~reached
            group[reached] = i
    return group


def _runs(table: pa.Table, columns: list[str]) -> tuple[pa.Table, list[tuple[int, int]]]:
    """The table in order of the columns, and where each run of equal values begins and ends."""
    table = table.sort_by([(c, "ascending") for c in columns]).combine_chunks()
    keys = np.stack([table[c].to_numpy() for c in columns])
    cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True]).tolist()
    return table, [(a, b) for a, b in itertools.pairwise(cuts) if b - a > 1]


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows for pairs of parts of each key, so that any two rows of a key meet in a pair of bounded size."""
    crowded = (rows.groupBy(key).count().where(F.col("count") > PART_ROWS)
               .select(key, F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    return (rows.join(crowded, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts"))


def link_embeddings(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns for every row its id, ``n_links`` (other rows linked to it) and
    ``component_id``, the smallest id that links lead to.  Vectors that are
    null, zero, of another length than most, or that hold null or non-finite
    components link with nothing and are their own component; so do rows
    without an id.  Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    size = dimensions(rows, "vector")
    step = 1 / 127
    # Rounding moves each unit vector by at most half a step per component.
    margin = threshold - step * math.sqrt(size) - size * step * step / 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, points = usable_rows(batch.column(1), size)
            units = points / np.linalg.norm(points, axis=1, keepdims=True)
            codes = np.rint(units / step).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(good)), batch.column(2).take(pa.array(good)),
                 as_list_array(units, pa.float64()), pa.array([c.tobytes() for c in codes], pa.binary()),
                 as_list_array(lattice_cells(units), pa.int64())], names=["id", "copies", "unit", "code", "cells"])

    prints = F.struct(F.xxhash64("vector"), F.hash("vector"))
    printed = rows.where("id is not null").withColumn("print", prints)
    classes = printed.groupBy("print").agg(F.min("id").alias("id"), F.min_by("vector", "id").alias("vector"),
                                           F.count("*").alias("copies"))
    encoded = saved(classes.select("id", "vector", "copies").mapInArrow(
        encode, "id long, copies long, unit array<double>, code binary, cells array<long>"))
    count = encoded.count()

    def may_link(table: pa.Table) -> pa.Table:
        table, runs = _runs(table, ["cell", "low", "high"])
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(-1, size)
        ids, found = table["id"].to_numpy(), []
        for a, b in runs:
            near = codes[a:b].astype(np.float32)
            near = near @ near.T >= margin / step / step
            if near.sum() > b - a:
                group = _groups(near)
                found.append(np.stack([ids[a:b], ids[a:b][group]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        apart = a != b
        return pa.table({"a": a[apart], "b": b[apart]})

    def tasks(key: str, number: int):
        return F.pmod(F.xxhash64(key, "low", "high"), F.lit(max(1, math.ceil(number / TASK_ROWS)))).alias("task")

    keyed = encoded.select("id", "code", F.explode(F.array_distinct("cells")).alias("cell"))
    maybe = _dealt(keyed, "cell").groupBy(tasks("cell", count * TABLES * (1 + SUBSPACES))).applyInArrow(may_link, "a long, b long")
    families = connected_components(maybe)
    families = saved(families.union(families.select("component", "component").distinct()).toDF("id", "family"))

    def link(table: pa.Table) -> pa.Table:
        table, runs = _runs(table, ["family", "low", "high"])
        units, ids = as_matrix(table["unit"], size), table["id"].to_numpy()
        copies, part, low, high = (table[c].to_numpy() for c in ("copies", "part", "low", "high"))
        links, first = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in runs:
            linked = units[a:b] @ units[a:b].T >= threshold
            np.fill_diagonal(linked, False)
            if low[a] != high[a]:  # pairs within a part are counted with that part alone
                linked &= part[a:b, None] != part[None, a:b]
            links[a:b] = linked @ copies[a:b]
            first[a:b] = a + _groups(linked)
        return pa.table({"id": ids, "links": links, "first": ids[first]})

    members = encoded.select("id", "copies", "unit").join(families, "id")
    linked = saved(_dealt(members, "family").groupBy(tasks("family", families.count()))
                   .applyInArrow(link, "id long, links long, first long"))
    groups = connected_components(linked.select("id", "first"))
    result = (printed.groupBy("print").agg(F.min("id").alias("node"))
              .join(encoded.select(F.col("id").alias("node"), "copies"), "node")
              .join(linked.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
              .join(groups, "node", "left")
              .select("print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component")))
    return (rows.withColumn("print", prints).join(result, "print", "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def run_embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings, and the vector that stays of each group."""
    links = link_embeddings(spark.read.parquet(table_path(source_dir, "embeddings")))
    return links.withColumn("kept", F.expr("vec_id = component_id"))
