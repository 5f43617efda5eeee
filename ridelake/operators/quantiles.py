"""Exact medians without gathering a column into one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into a single buffer.  :func:`group_medians` reads the values twice instead: a
quantile sketch first gives each group a narrow window that must hold its
median, then values below the window are only counted, those above it are
skipped, and those inside are counted by value and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def group_medians(df: DataFrame, keys: Sequence[str], column: str, accuracy: int = ACCURACY) -> DataFrame:
    """Per group: ``n`` non-NULL values of ``column`` and their ``median`` (middle pair averaged).

    The sketch errs by at most ``1/accuracy`` of a group's values, and the
    window reaches five times as far to both sides.  There should be few groups:
    a row for each is sent to every task.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("_x")).where("_x is not null")
    reach = min(0.5, 5 / accuracy)
    windows = (values.groupBy(*keys)
               .agg(F.count("*").alias("n"), F.percentile_approx("_x", [0.5 - reach, 0.5 + reach], accuracy).alias("_w"))
               .select(*[F.col(k).alias(f"_{k}") for k in keys], "n", "_w"))
    same_group = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    counts = (values.join(F.broadcast(windows), same_group).where(F.col("_x") <= F.col("_w")[1])
              .groupBy(*keys, "n", F.when(F.col("_x") >= F.col("_w")[0], F.col("_x")).alias("_x"))
              .agg(F.count("*").alias("_c")))
    # Values below the window are one row with a NULL value, which sorts first.
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_x"))
    middle = [F.min(F.when(F.col("_upto") >= rank, F.col("_x"))) for rank in (F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))]
    return (counts.withColumn("_upto", upto).groupBy(*keys, "n")
            .agg(((middle[0] + middle[1]) / 2).alias("median")))


def exact_median(df: DataFrame, column: str, accuracy: int = ACCURACY) -> float | None:
    """Median of the non-NULL values of ``column``; None when there are none."""
    row = group_medians(df.select(F.lit(0).alias("all"), column), ["all"], column, accuracy).first()
    return row["median"] if row else None
