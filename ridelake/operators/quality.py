"""Declarative data checks: unique, not_null, relationships, accepted_values.

All checks of a model are answered by one aggregate over one scan.  Each row
contributes the values by which it may fail a check (its id for ``unique``, and
otherwise only what is wrong with it), and these are counted by check and value.
Failing values of all models have one common shape, ``(model, column_name,
check, failing_value, failing_rows)``, and are written once and kept for
inspection.  The graded report (``pass`` when a check has no failures, otherwise
its severity) is computed from that stored table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.joins import dimension


@dataclass(frozen=True)
class Check:
    """One check of a model's column; ``allowed`` has a column of keys for ``relationships``, or the ``accepted_values``."""

    model: str
    column_name: str
    check: str
    severity: str
    allowed: DataFrame | Sequence | None = None


def _suspect(check: Check, known: Column | None) -> Column:
    """Whether a row counts for a check."""
    value = F.col(check.column_name)
    return {"unique": lambda: value.isNotNull(),
            "not_null": lambda: value.isNull(),
            "relationships": lambda: value.isNotNull() & known.isNull(),
            "accepted_values": lambda: value.isNotNull() & ~value.isin(list(check.allowed))}[check.check]()


def failing_values(model: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The values that fail the checks of one model, and how many rows have each.

    A value fails ``unique`` when several rows have it, and any other check by
    occurring at all; nulls fail only ``not_null``.
    """
    rows, entries = model, []
    for number, check in enumerate(checks):
        known = None
        if check.check == "relationships":
            key, known = check.allowed.columns[0], F.col(f"_known_{number}")
            keys = dimension(check.allowed.select(F.col(key).alias(f"_known_{number}")).distinct())
            rows = rows.join(keys, F.col(check.column_name) == known, "left")
        entries.append(F.when(_suspect(check, known), F.struct(
            F.lit(number).alias("number"), F.col(check.column_name).cast("string").alias("failing_value"))))
    names = F.array(*[F.struct(*[F.lit(getattr(c, name)).alias(name) for name in ("model", "column_name", "check")])
                      for c in checks])
    return (rows.select(F.inline(F.array_compact(F.array(*entries))))
            .groupBy("number", "failing_value").agg(F.count(F.lit(1)).alias("failing_rows"))
            .where((F.get(names, F.col("number"))["check"] != "unique") | (F.col("failing_rows") > 1))
            .select(F.get(names, F.col("number")).alias("_of"), "failing_value", "failing_rows")
            .select("_of.*", "failing_value", "failing_rows"))


def failures(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """All failing values of all checks; each model is read once."""
    parts = [failing_values(df, [c for c in checks if c.model == name]) for name, df in models.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Checks whose failure count is the number of failing rows rather than values.
_ROW_COUNTED = {"not_null", "relationships"}

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("check", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType())])


def report(spark: SparkSession, checks: Sequence[Check], stored_failures: DataFrame) -> DataFrame:
    """One graded row per check, computed from the stored failing values."""
    spec = spark.createDataFrame(
        [(c.model, c.column_name, c.check, c.severity) for c in checks],
        "model string, column_name string, check string, severity string")
    counted = (stored_failures.groupBy("model", "column_name", "check")
               .agg(F.count(F.lit(1)).alias("_values"), F.sum("failing_rows").alias("_rows")))
    # One row per check at most: the failures are grouped by the check's own keys.
    joined = spec.join(F.broadcast(counted), ["model", "column_name", "check"], "left")
    n = (F.when(F.col("check").isin(*_ROW_COUNTED), F.col("_rows")).otherwise(F.col("_values")))
    n = F.coalesce(n, F.lit(0)).cast("bigint")
    return joined.select(
        "model", "column_name", "check", "severity", n.alias("failures"),
        F.when(n == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status")).to(REPORT_SCHEMA)
