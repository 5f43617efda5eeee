"""Keep one row per key with a total, deterministic order.

A plain ``dropDuplicates`` keeps an arbitrary row, which makes downstream sums
depend on scheduling.  :func:`first_per_key` ranks rows inside each key with an
explicit ordering (NULLs last) and keeps rank 1.  Catalyst turns
``row_number() ... = 1`` into a window group limit, so each task pre-filters its
rows before the sort-based window; the one shuffle is on the full key, whose
cardinality is close to the row count, so no task receives a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the least by ``order`` (ascending, NULLs last).

    Columns not listed in ``order`` are appended to it in source order, so the
    chosen row is fully determined; rows tied on every column are identical.
    """
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    spec = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order + rest])
    return (df.withColumn("_rank", F.row_number().over(spec))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))
