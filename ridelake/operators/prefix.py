"""Running maximum over earlier rows of an ordered group, without one task per group.

``max(value) over (partition by g order by o rows unbounded preceding to 1
preceding)`` would send every row of a group to one task; a topic partition of
a message log can hold a third of all rows.  :func:`max_before` splits the
order key into fixed-size blocks: the exclusive prefix over block maxima is a
small window over one row per block, and the exact part inside a block is a
window over at most ``block_size`` rows.  Results equal the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 100_000


def max_before(df: DataFrame, groups: Sequence[str], order: str, value: str,
               out: str = "max_before", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``df`` plus ``out``: the largest ``value`` among rows of the same group with smaller ``order``.

    NULL when there is no earlier row.  ``order`` must be unique within a group
    and integral (message offsets).
    """
    groups = list(groups)
    block = F.floor(F.col(order) / F.lit(block_size)).cast("bigint")
    blocked = df.withColumn("_block", block)
    per_block = blocked.groupBy(*groups, "_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*groups, "_block", F.max("_block_max").over(earlier_blocks).alias("_prefix"))
    inside = Window.partitionBy(*groups, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_inside = blocked.withColumn("_inside", F.max(value).over(inside))
    joined = with_inside.join(prefix, groups + ["_block"], "left")
    return (joined.withColumn(out, F.greatest(F.col("_prefix"), F.col("_inside")))
            .drop("_block", "_prefix", "_inside"))
