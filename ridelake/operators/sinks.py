"""Writing results: Parquet folders, catalog tables, CSV and file counts.

Tables are written as Parquet and then registered in the session catalog as
external tables.  Every run writes to a folder of its own and re-points the
table name last; older folders stay, so results that still read them, in this
or another session, are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import output_root


def table_location(spark: SparkSession, name: str) -> str:
    """A new folder for one run's copy of a published table."""
    return f"{output_root(spark)}/tables/{name}/{uuid.uuid4().hex[:12]}"


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None,
                  num_files: int | None = None, dynamic: bool = False, shuffle: bool = True) -> None:
    """Write ``df`` as Parquet.

    ``num_files`` shuffles the (already reduced) result into that many tasks,
    one file each.  A shuffle is the default rather than ``coalesce`` so the
    upstream stage keeps its parallelism; ``coalesce`` (``shuffle=False``)
    avoids the extra exchange but pulls the preceding stage into ``num_files``
    tasks, which only suits inputs that are already small.  ``dynamic``
    replaces only the partitions present in ``df``.
    """
    if num_files:
        df = df.repartition(num_files) if shuffle else df.coalesce(num_files)
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_table(spark: SparkSession, name: str, path: str, database: str | None = None,
                   partition_by: Sequence[str] | None = None) -> DataFrame:
    """Point catalog table ``name`` at the Parquet folder ``path`` and return it.

    The table is external: dropping the old entry never deletes data files.
    The schema is read from the files; partition columns come from the folder
    layout, so filters on them prune folders.
    """
    target = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {target} RECOVER PARTITIONS")
    table = spark.table(target)
    missing = [c for c in (partition_by or []) if c not in table.columns]
    if missing:
        raise ValueError(f"partition columns {missing} not found under {path}")
    return table


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                  database: str | None = None, partition_by: Sequence[str] | None = None,
                  num_files: int | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return the stored rows.

    What is returned reads this run's folder, not the name, which a later run may point elsewhere.
    """
    path = path or table_location(spark, name)
    write_parquet(df, path, partition_by=partition_by, num_files=num_files)
    register_table(spark, name, path, database, partition_by)
    stored = spark.read.parquet(path)
    changed = {c: F.col(c).cast(df.schema[c].dataType) for c in (partition_by or [])
               if stored.schema[c].dataType != df.schema[c].dataType}
    return stored.withColumns(changed) if changed else stored


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view named ``name``."""
    df.createOrReplaceTempView(name)
    return df
