"""What stream jobs processed in each run, from the progress records of their checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import ensure_utc
from ridelake.sources.tables import table_path

STREAM_RESTART_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT * FROM stream_progress),
b AS (SELECT job_name, run_id, batch_id, bool_or(event = 'committed') AS done, bool_or(event = 'planned') AS planned FROM p GROUP BY ALL),
n AS (SELECT job_name, run_id, batch_id, sum(s.end_offset - s.start_offset) AS input
      FROM (SELECT job_name, run_id, batch_id, unnest(sources) AS s FROM p WHERE event = 'planned') GROUP BY 1, 2, 3),
r AS (SELECT job_name, batch_id FROM b WHERE done GROUP BY 1, 2 HAVING count(*) > 1),
t AS (SELECT job_name, run_id, min(recorded_at) AS started_at, max(recorded_at) AS last_record_at FROM p GROUP BY 1, 2)
SELECT t.job_name, t.run_id, t.started_at AT TIME ZONE 'UTC' AS started_at, t.last_record_at AT TIME ZONE 'UTC' AS last_record_at,
       count(*) FILTER (WHERE b.done) AS batches,
       CAST(coalesce(sum(n.input) FILTER (WHERE b.done), 0) AS BIGINT) AS input_rows,
       count(*) FILTER (WHERE b.planned AND NOT b.done) AS unfinished_batches,
       count(*) FILTER (WHERE b.done AND r.batch_id IS NOT NULL) AS reprocessed_batches
FROM t JOIN b USING (job_name, run_id) LEFT JOIN n USING (job_name, run_id, batch_id) LEFT JOIN r USING (job_name, batch_id)
GROUP BY 1, 2, 3, 4
"""


def restart_audit(progress: DataFrame) -> DataFrame:
    """Per job and run: when it ran, batches and rows it processed, batches it left, and batches that another run also did.

    A batch is processed once it is committed; its rows are the offsets that
    its plan spans.  Records may be repeated and come in any order.
    """
    offsets = F.coalesce(F.aggregate(
        "sources", F.lit(0).cast("long"), lambda rows, s: rows + F.coalesce(s.end_offset - s.start_offset, F.lit(0))), F.lit(0))
    batches = (progress.distinct().groupBy("job_name", "run_id", "batch_id")
               .agg(F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"),
                    F.bool_or(F.col("event") == "committed").alias("done"),
                    F.bool_or(F.col("event") == "planned").alias("planned"),
                    F.sum(F.when(F.col("event") == "planned", offsets).otherwise(0)).alias("rows")))
    repeated = (batches.where("done").groupBy("job_name", "batch_id").agg(F.count("*").alias("runs"))
                .where("runs > 1").select("job_name", "batch_id", F.lit(True).alias("repeated")))
    return (batches.join(repeated, ["job_name", "batch_id"], "left").groupBy("job_name", "run_id")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("last_record_at"),
                 F.count_if("done").alias("batches"),
                 F.sum(F.when(F.col("done"), F.col("rows")).otherwise(0)).alias("input_rows"),
                 F.count_if(F.col("planned") & ~F.col("done")).alias("unfinished_batches"),
                 F.count_if(F.col("done") & F.col("repeated")).alias("reprocessed_batches")))


def run_stream_restart_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How stream runs began, stopped and overlapped."""
    ensure_utc(spark)
    return restart_audit(spark.read.parquet(table_path(source_dir, "stream_progress")))
