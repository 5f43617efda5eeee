"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns, one row per undirected link; rows with a
    null or with twice the same node are ignored.  Returns ``node`` and
    ``component`` for all nodes but each component's smallest.  Every step
    replaces links by links to smaller neighbours (alternating between larger
    and smaller neighbours), so the number of steps grows with the logarithm
    of a component's size and the number of rows never grows.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if now == state or not now[0]:
            return pairs
        state = now
        both = pairs.union(pairs.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (both.join(lowest, "node").where(F.col("component") > F.col("node"))
                  .select(F.col("component").alias("node"), F.least("node", "low").alias("component")).distinct())
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = (larger.join(lowest, "node").where(F.col("component") != F.col("low"))
                   .select(F.col("component").alias("node"), F.col("low").alias("component")))
        pairs = saved(smaller.union(lowest).distinct())
