"""Finding the types of text columns from all of their values.

Every value is of one kind, and a column's type follows from how many values of
each kind it has.  Counts of different tasks, files or months simply add up, so
no value is sampled, and types of data read apart can be compared or joined
later without reading it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
KINDS = ["null", "integer", "decimal", "timestamp", "text"]
COUNTS = [f"{kind}_values" for kind in KINDS]


def value_kind(text: Column) -> Column:
    """The kind of one value: whole numbers beyond 64 bits and times that don't exist are ``text``."""
    return (F.when(text.isNull(), "null")
            .when(text.rlike(r"^[+-]?[0-9]+\z") & text.try_cast("bigint").isNotNull(), "integer")
            .when(text.rlike(r"^[+-]?[0-9]+\.[0-9]+\z"), "decimal")
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
                  & F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull(), "timestamp")
            .otherwise("text"))


def type_of_counts() -> Column:
    """The narrowest type that holds all values counted in a row of :data:`COUNTS`; ``void`` where all are null."""
    _, integers, decimals, times, texts = (F.col(name) for name in COUNTS)
    numbers = integers + decimals
    return (F.when(numbers + times + texts == 0, "void")
            .when((texts > 0) | ((times > 0) & (numbers > 0)), "string")
            .when(times > 0, "timestamp")
            .when(decimals > 0, "double")
            .otherwise("bigint"))


def column_types(df: DataFrame, values: str, columns: int, by: Sequence[str]) -> DataFrame:
    """Types of the entries of ``values``, an array of ``columns`` texts, within each group ``by``.

    One row per group and ``position`` (from 1) with the values of each kind
    and the ``inferred_type``.  Rows whose array is null aren't counted, but
    their group appears.  The rows are read once and aggregated as they are;
    only the few resulting rows are spread over positions.
    """
    kinds = df.select(*by, F.transform(values, value_kind).alias("kinds"))
    counted = [F.count_if(F.get("kinds", F.lit(at)) == kind).alias(f"{kind}_{at}") for at in range(columns) for kind in KINDS]
    places = F.array(*[F.struct(F.lit(at + 1).alias("position"), *[F.col(f"{kind}_{at}").alias(name)
                                                                   for kind, name in zip(KINDS, COUNTS)])
                       for at in range(columns)])
    return (kinds.groupBy(*by).agg(*counted).select(*by, F.inline(places))
            .withColumn("inferred_type", type_of_counts()))
