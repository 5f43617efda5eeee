"""Merging the many small files that a stream leaves behind into few large ones.

Every batch of the ride archive adds files of its own, and readers pay for each.
The merge doesn't shuffle: Spark packs small files into tasks by their size, and
neighbouring tasks are joined until few enough files result.  The copy is named
only after its figures, none of which depends on order, equal the source's.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.sinks import register_table, table_location, write_parquet
from ridelake.sources.tables import table_path
from ridelake.streaming.rides import archive, source_messages

COMPACT_TABLE = "ride_archive"
ROWS_PER_FILE = 1_000_000


def message_figures(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, their offsets, times and bytes."""
    payload = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("key", "value")), F.lit(0).cast("long"))
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                 F.sum(payload).alias("payload_bytes")))


def content_sums(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, and the sum of their hashes over all columns, NULLs told from empty values."""
    values = [column for c in messages.columns for column in (F.col(c), F.col(c).isNull())]
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("content")))


def compact(spark: SparkSession, messages: DataFrame, rows_per_file: int = ROWS_PER_FILE, table: str = COMPACT_TABLE,
            database: str | None = None) -> DataFrame:
    """Copy ``messages`` into at most one file per ``rows_per_file`` messages and name the copy ``table``.

    Raises an error, and names nothing, if the copy differs from the source.
    Source files stay; remove them by your own retention rule.
    """
    source = content_sums(messages).persist()  # a row per topic partition
    try:
        total = source.agg(F.sum("messages")).first()[0] or 0
        path = table_location(spark, table)
        write_parquet(messages, path, num_files=max(1, math.ceil(total / rows_per_file)), shuffle=False)
        copy = spark.read.schema(messages.schema).parquet(path)
        both = source.union(content_sums(copy))
        wrong = both.groupBy(both.columns).count().where("count != 2").limit(1).collect()
    finally:
        source.unpersist()
    if wrong:
        raise RuntimeError(f"source and merged copy differ in {wrong[0].topic}, partition {wrong[0].partition}; nothing published")
    register_table(spark, table, path, database)
    return copy


def run_ride_archive_compact(spark: SparkSession, source_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Land the ride messages, merge the files of the archive and return the figures of the merged copy."""
    landed = archive(spark, source_messages(spark, source_dir), table_path(source_dir, "ride_messages"))
    return message_figures(compact(spark, landed, rows_per_file))
