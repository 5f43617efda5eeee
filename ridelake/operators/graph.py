"""PageRank over a weighted directed graph with a bounded node set.

With transition matrix T (edge weight over the source's outgoing weight; rows
of nodes without outgoing edges are zero) and damping d, the PageRank vector
solves r = (1 - d)/N + d (r T + (r . dangling)/N).  Both constant terms are
multiples of the all-ones vector, so r is proportional to

    y = 1^T (I - d T)^-1 = sum_k 1^T (d T)^k,

and r = y / sum(y).  The series is summed by doubling: with A = d T,
y_2L = y_L + y_L A^L and A^2L = A^L A^L, so 2^m terms need m matrix squarings
instead of 2^m dependent iterations; the remainder is below d^(2^m).

The matrices are Spark's distributed block matrices, so each product runs as
block multiplications inside tasks; the node set (and with it the matrix
size) is a dimension such as the zone lookup, while the data-sized work,
building the edge weights, happens before in DataFrame aggregations.
"""

from __future__ import annotations

import math

from pyspark.mllib.linalg.distributed import BlockMatrix, CoordinateMatrix, MatrixEntry
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.joins import dimension

BLOCK_SIZE = 1024


def transition_table(edges: DataFrame) -> DataFrame:
    """``edges`` and ``p``, the share of ``src``'s outgoing weight that goes to ``dst``."""
    out = Window.partitionBy("src")
    return edges.withColumn("p", F.col("weight") / F.sum("weight").over(out))


def squarings_needed(damping: float, tol: float) -> int:
    """Doublings m with damping^(2^m) below ``tol``."""
    terms = math.log(tol) / math.log(damping)
    return max(1, math.ceil(math.log2(terms)))


def _block(entries: DataFrame, rows: int, cols: int) -> BlockMatrix:
    rdd = entries.rdd.map(lambda r: MatrixEntry(int(r[0]), int(r[1]), float(r[2])))
    return CoordinateMatrix(rdd, rows, cols).toBlockMatrix(BLOCK_SIZE, BLOCK_SIZE)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-15) -> DataFrame:
    """Stationary ranks of ``nodes`` (column ``id``) under weighted ``edges`` (src, dst, weight).

    Ranks are positive and sum to 1.  Edges whose ends are not nodes are ignored.
    """
    spark = nodes.sparkSession
    index = (nodes.select("id").distinct()
             .withColumn("i", (F.row_number().over(Window.orderBy("id")) - 1).cast("long")))
    n = index.count()
    index = dimension(index)
    src = index.select(F.col("id").alias("src"), F.col("i").alias("si"))
    dst = index.select(F.col("id").alias("dst"), F.col("i").alias("di"))
    # Shares are of the weight that goes to nodes.
    weights = transition_table(edges.join(src, "src").join(dst, "dst"))
    a = _block(weights.select("si", "di", F.col("p") * damping), n, n).cache()
    y = _block(index.select(F.lit(0).cast("long"), "i", F.lit(1.0)), 1, n)
    for _ in range(squarings_needed(damping, tol)):
        y = y.add(y.multiply(a))
        a = a.multiply(a).cache()
    y_entries = y.toCoordinateMatrix().entries.map(lambda e: (int(e.j), float(e.value)))
    values = spark.createDataFrame(y_entries, "i long, y double")
    total = values.agg(F.sum("y")).first()[0]
    return index.join(values, "i").select("id", (F.col("y") / F.lit(total)).alias("rank"))
