"""Structured Streaming jobs over the ride-message log.

Messages have the broker's shape: ``key``, ``value`` (bytes), ``topic``,
``partition``, ``offset`` and ``timestamp``.  The same jobs run on a Kafka
subscription (:func:`kafka_messages`) or on Parquet files of such messages
(:func:`file_messages`); every job is started with ``availableNow`` so it
processes what is there and stops, and records its progress in a checkpoint
under the shared checkpoint folder, so a restart resumes without loss or
repeats.

Sinks are idempotent: file sinks commit through their metadata log, and
``foreachBatch`` sinks overwrite one folder per batch id, so a replayed batch
replaces its own output.  Aggregations in update mode write each batch's
changed rows; the final state is the latest row per key over all batches.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions import avro
from ridelake.operators.prefix import max_before
from ridelake.session import checkpoint_dir, ensure_utc, output_root, ship_package
from ridelake.sources.tables import RIDE_MESSAGES_SCHEMA, table_path

log = logging.getLogger(__name__)

JSON_TOPIC = "taxi_rides.json"
AVRO_TOPIC = "taxi_rides.avro"
HIGH_TOPIC = "taxi_rides.high_amount"
LOW_TOPIC = "taxi_rides.low_amount"
HIGH_AMOUNT = 40.0
WINDOW = "1 minute"

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
RIDE_INT_FIELDS = ["passenger_count", "payment_type"]
RIDE_NUMBER_FIELDS = ["trip_distance", "total_amount"]


# ---------------------------------------------------------------------------
# Sources and locations.


def file_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message files at ``path`` (a folder, or one Parquet file) from the start."""
    ensure_utc(spark)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RIDE_MESSAGES_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).load(hpath.getParent().toString())
    return reader.load(path)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                   options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset (needs the Kafka connector on the classpath)."""
    ensure_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def source_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``ride_messages`` table under ``source_dir`` as a stream from its start."""
    return file_messages(spark, table_path(source_dir, "ride_messages"))


def stream_location(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(checkpoint, sink) folders of ``job`` reading ``source``.

    The sink lives under the output root and the checkpoint under the shared
    checkpoint folder.  A sink carries a marker file ``_run-<id>`` made when
    the sink is first created, and the checkpoint's name includes that id: a
    checkpoint is only ever resumed together with the sink it wrote, and a
    sink that was removed starts again from the earliest offset.
    """
    sink = f"{output_root(spark)}/streams/{job}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    run_id = _sink_run_id(spark, sink)
    tag = hashlib.sha1(f"{source}|{sink}|{run_id}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/ridelake/{job}-{tag}", sink


def _sink_run_id(spark: SparkSession, sink: str) -> str:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(sink)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder):
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("_run-"):
                return name[len("_run-"):]
    run_id = uuid.uuid4().hex
    fs.mkdirs(folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{sink}/_run-{run_id}"), False).close()
    return run_id


def drain(query_builder, checkpoint: str) -> None:
    """Run a stream with ``availableNow`` until the available input is processed."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_writer(sink: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
    """``foreachBatch`` function writing each named output to ``sink/<name>/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.  The
    batch is computed once for all outputs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = build(batch)
        if len(outputs) > 1:
            batch.persist()
        try:
            for name, out in outputs.items():
                out.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def read_batches(spark: SparkSession, sink: str, name: str, schema: T.StructType) -> DataFrame:
    """All batch folders of one ``foreachBatch`` output (empty when none were written)."""
    path = f"{sink}/{name}"
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Final state of an update-mode changelog: the row of the last batch per key.

    A partial ``max_by`` aggregate: each task keeps one row per key before the
    shuffle, however many batches updated a key.
    """
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_last")
    return changes.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*changes.columns[:-1])


# ---------------------------------------------------------------------------
# Decoding and validating JSON rides.


def _kind(v, field: str):
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _ride_from_variant(v):
    """Typed ride fields and the first failed rule, from one parsed message value."""
    vendor_kind = _kind(v, "vendorId")
    vendor_text = F.try_variant_get(v, "$.vendorId", "string")
    vendor = (F.when(vendor_kind.isin(*_INTEGRAL), F.try_variant_get(v, "$.vendorId", "int"))
              .when((vendor_kind == "STRING") & vendor_text.rlike("^[0-9]+$"), vendor_text.try_cast("int")))
    ints = {f: F.when(_kind(v, f).isin(*_INTEGRAL), F.try_variant_get(v, f"$.{f}", "int"))
            for f in RIDE_INT_FIELDS}
    numbers = {f: F.when(_kind(v, f).isin(*_INTEGRAL) | _kind(v, f).startswith("DECIMAL")
                         | _kind(v, f).isin("DOUBLE", "FLOAT"),
                         F.try_variant_get(v, f"$.{f}", "double")) for f in RIDE_NUMBER_FIELDS}
    reason = F.when(F.col("value").isNull(), F.lit("null value"))
    reason = reason.when(v.isNull(), F.lit("not valid JSON"))
    reason = reason.when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not a JSON object"))
    reason = reason.when(vendor.isNull(), F.lit("missing or invalid vendorId"))
    for f in RIDE_INT_FIELDS:
        reason = reason.when(ints[f].isNull(), F.lit(f"missing or invalid {f}"))
    for f in RIDE_NUMBER_FIELDS:
        reason = reason.when(numbers[f].isNull(), F.lit(f"missing or invalid {f}"))
    return F.struct(vendor.alias("vendorId"), ints["passenger_count"].alias("passenger_count"),
                    numbers["trip_distance"].alias("trip_distance"),
                    ints["payment_type"].alias("payment_type"),
                    numbers["total_amount"].alias("total_amount"), reason.alias("reason"))


def parse_json_rides(messages: DataFrame) -> DataFrame:
    """Messages plus the five typed ride fields and ``reason`` (NULL when the ride is valid).

    Valid: the value is a JSON object whose ``vendorId``, ``passenger_count``
    and ``payment_type`` are integers (``vendorId`` may be a string of decimal
    digits) and whose ``trip_distance`` and ``total_amount`` are numbers, none
    null.  JSON is parsed into a variant and token types are read from it, so
    ``"3"`` is not accepted as an integer and ``3.0`` is not an integer.

    The value is parsed once per evaluation: every field is derived inside one
    lambda over the parsed variant, rather than from separate expressions that
    would each re-parse the text.
    """
    parsed = F.transform(F.array(F.try_parse_json(F.col("value").cast("string"))), _ride_from_variant)
    return (messages.select("*", parsed.getItem(0).alias("_ride"))
            .select(*messages.columns, "_ride.*"))


RIDE_COLUMNS = ["partition", "offset", "timestamp", "vendorId", "passenger_count", "trip_distance",
                "payment_type", "total_amount"]
REJECT_COLUMNS = ["partition", "offset", "value", "reason"]


def valid_rides(messages: DataFrame) -> DataFrame:
    """Valid rides of the JSON topic, with the message columns kept."""
    parsed = parse_json_rides(messages.filter(F.col("topic") == JSON_TOPIC))
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def split_rides(parsed: DataFrame) -> dict[str, DataFrame]:
    """Valid rides and rejects of parsed messages."""
    return {"rides": parsed.filter(F.col("reason").isNull()).select(*RIDE_COLUMNS),
            "rejects": parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)}


_RIDES_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("vendorId", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()), T.StructField("trip_distance", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()), T.StructField("total_amount", T.DoubleType())])

_REJECTS_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()), T.StructField("reason", T.StringType())])


# ---------------------------------------------------------------------------
# Jobs on a message stream.  Each takes the streaming messages and a name that
# identifies its source (for checkpoint and sink locations).


def archive(spark: SparkSession, messages: DataFrame, source: str) -> DataFrame:
    """Land every message once in a Parquet folder; return the folder's contents."""
    checkpoint, sink = stream_location(spark, "archive", source)
    drain(messages.writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.schema(RIDE_MESSAGES_SCHEMA).parquet(sink)


def validate(spark: SparkSession, messages: DataFrame, source: str) -> DataFrame:
    """Typed rides to one output, rejects (with a reason) to another; return the rides."""
    checkpoint, sink = stream_location(spark, "validate", source)
    parsed = parse_json_rides(messages.filter(F.col("topic") == JSON_TOPIC))
    drain(parsed.writeStream.foreachBatch(batch_writer(sink, split_rides)), checkpoint)
    return read_batches(spark, sink, "rides", _RIDES_SCHEMA).drop("batch_id")


def rejects(spark: SparkSession, source: str) -> DataFrame:
    """The rejects output of :func:`validate` for ``source``."""
    _, sink = stream_location(spark, "validate", source)
    return read_batches(spark, sink, "rejects", _REJECTS_SCHEMA).drop("batch_id")


def _changelog(spark: SparkSession, updates: DataFrame, job: str, source: str, keys: list[str],
               schema: T.StructType) -> DataFrame:
    checkpoint, sink = stream_location(spark, job, source)
    drain(updates.writeStream.outputMode("update")
          .foreachBatch(batch_writer(sink, lambda b: {"changes": b})), checkpoint)
    return latest_per_key(read_batches(spark, sink, "changes", schema), keys)


def vendor_ride_counts(spark: SparkSession, messages: DataFrame, source: str) -> DataFrame:
    """Running ride count per vendor; state lives in the checkpoint and never expires."""
    counts = valid_rides(messages).groupBy("vendorId").agg(F.count(F.lit(1)).alias("rides"))
    schema = T.StructType([T.StructField("vendorId", T.IntegerType()), T.StructField("rides", T.LongType())])
    return _changelog(spark, counts, "vendor_ride_counts", source, ["vendorId"], schema)


def minute_revenue(spark: SparkSession, messages: DataFrame, source: str) -> DataFrame:
    """Rides, revenue and rides at or above 40 per one-minute window; nothing dropped."""
    rides = valid_rides(messages)
    per_window = (rides.groupBy(F.window("timestamp", WINDOW).alias("w"))
                  .agg(F.count(F.lit(1)).alias("rides"),
                       F.sum(F.col("total_amount").cast("decimal(38,9)")).cast("double").alias("revenue"),
                       F.count_if(F.col("total_amount") >= HIGH_AMOUNT).alias("high_amount_rides"))
                  .select(F.col("w.start").alias("window_start"), "rides", "revenue", "high_amount_rides"))
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("rides", T.LongType()),
        T.StructField("revenue", T.DoubleType()), T.StructField("high_amount_rides", T.LongType())])
    return _changelog(spark, per_window, "minute_revenue", source, ["window_start"], schema)


def price_branch(spark: SparkSession, messages: DataFrame, source: str,
                 kafka_options: dict[str, str] | None = None) -> DataFrame | None:
    """Route each valid JSON ride, bytes unchanged, to the high- or low-amount topic.

    The file sink writes one folder per destination topic and the routed rows
    are returned.  With Kafka broker options the records go to the brokers
    instead, the ``topic`` column selecting each record's destination, and
    nothing is returned (the topics hold the result).
    """
    def route(df: DataFrame) -> DataFrame:
        return valid_rides(df).select(
            F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
            F.when(F.col("total_amount") >= HIGH_AMOUNT, F.lit(HIGH_TOPIC)).otherwise(F.lit(LOW_TOPIC))
            .alias("destination"), "key", "value")

    checkpoint, sink = stream_location(spark, "price_branch", source)
    routed = route(messages)
    if kafka_options:
        writer = (routed.select("key", "value", F.col("destination").alias("topic"))
                  .writeStream.format("kafka").option("kafka.acks", "1"))
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        drain(writer, checkpoint)
        return None
    drain(routed.writeStream.format("parquet").partitionBy("destination").option("path", sink), checkpoint)
    return spark.read.parquet(sink).select("source_partition", "source_offset", "destination", "key", "value")


def dedup(spark: SparkSession, messages: DataFrame, source: str) -> DataFrame:
    """First occurrence of each message; re-sends (same key, value and time) are dropped.

    The stream keeps, per distinct (topic, partition, key, value, timestamp),
    the lowest offset seen, so the answer does not depend on how messages were
    split into batches or where the job was restarted.
    """
    firsts = (messages.groupBy("topic", "partition", "key", "value", "timestamp")
              .agg(F.min("offset").alias("offset")))
    schema = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()), T.StructField("offset", T.LongType())])
    out = _changelog(spark, firsts, "dedup", source, ["topic", "partition", "key", "value", "timestamp"],
                     schema)
    return out.select("topic", "partition", "offset", "key", "value", "timestamp")


# Lateness-aware window counts.

_MAXIMA_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("max_ts", T.TimestampType())])
_COUNTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("vendorId", T.IntegerType()),
    T.StructField("rides", T.LongType())])
_COUNT_KEYS = ["topic", "partition", "window_start", "vendorId"]


def updated_counts(batch: DataFrame, maxima: DataFrame, windows: DataFrame, lateness_seconds: int) -> DataFrame:
    """New totals of the windows that a batch of valid rides adds to, per topic partition, window and vendor.

    A ride is late when its time is more than ``lateness_seconds`` before the
    largest time of valid rides at lower offsets of its partition, counting
    both earlier batches (``maxima``) and earlier rows of this batch.
    """
    ranked = max_before(batch, ["topic", "partition"], "offset", "timestamp", out="_before")
    # ``maxima`` holds one row per topic partition.
    with_prior = ranked.join(F.broadcast(maxima), ["topic", "partition"], "left")
    earlier = F.greatest(F.col("_before"), F.col("max_ts"))
    on_time = earlier.isNull() | (F.col("timestamp") >= earlier - F.expr(f"INTERVAL {lateness_seconds} SECONDS"))
    counts = (with_prior.filter(on_time)
              .withColumn("window_start", F.window("timestamp", WINDOW).getField("start"))
              .groupBy(*_COUNT_KEYS).agg(F.count(F.lit(1)).alias("_new")))
    return (counts.join(windows, _COUNT_KEYS, "left")
            .select(*_COUNT_KEYS, (F.col("_new") + F.coalesce("rides", F.lit(0))).alias("rides")))


def open_windows(windows: DataFrame, changes: DataFrame, maxima: DataFrame, lateness_seconds: int) -> DataFrame:
    """The windows that a later ride can still add to: those that end after their partition's latest time less the lateness."""
    end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")
    return (windows.union(changes).groupBy(*_COUNT_KEYS).agg(F.max("rides").alias("rides"))
            .join(F.broadcast(maxima), ["topic", "partition"])
            .where(end > F.col("max_ts") - F.expr(f"INTERVAL {lateness_seconds} SECONDS"))
            .select(*_COUNT_KEYS, "rides"))


def _state_before(spark: SparkSession, folder: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state that the last batch before ``batch_id`` left; it replaces all earlier ones."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    earlier = [int(name.split("=")[1]) for name in names if name.startswith("batch_id=")]
    earlier = [number for number in earlier if number < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={max(earlier)}")


def vendor_minute_counts(spark: SparkSession, messages: DataFrame, source: str,
                         lateness_seconds: int = 3600) -> DataFrame:
    """Rides per vendor per one-minute window, ignoring rides more than an hour late.

    Each batch emits the new totals of the windows it adds to, per topic
    partition.  Between batches the stream keeps each partition's latest time
    and the windows that are less than an hour behind it; no ride can add to
    older ones.  The result sums the last totals of all partitions.
    """
    checkpoint, sink = stream_location(spark, "vendor_minute_counts", source)
    rides = valid_rides(messages).select("topic", "partition", "offset", "timestamp", "vendorId")
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        maxima = _state_before(spark, f"{sink}/maxima", batch_id, _MAXIMA_SCHEMA)
        windows = _state_before(spark, f"{sink}/windows", batch_id, _COUNTS_SCHEMA)

        def stored(name: str, rows: DataFrame) -> DataFrame:
            path = f"{sink}/{name}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        batch.persist()
        try:
            changes = stored("changes", updated_counts(batch, maxima, windows, lateness_seconds))
            maxima = stored("maxima", batch.select("topic", "partition", F.col("timestamp").alias("max_ts")).union(maxima)
                            .groupBy("topic", "partition").agg(F.max("max_ts").alias("max_ts")))
        finally:
            batch.unpersist()
        stored("windows", open_windows(windows, changes, maxima, lateness_seconds))
        # A restart repeats one batch at most, and that needs the state before it.
        written.append(batch_id)
        for expired in written[:-2]:
            for name in ("maxima", "windows"):
                _remove(spark, f"{sink}/{name}/batch_id={expired}")
            written.remove(expired)

    drain(rides.writeStream.foreachBatch(write), checkpoint)
    totals = latest_per_key(read_batches(spark, sink, "changes", _COUNTS_SCHEMA), _COUNT_KEYS)
    return (totals.groupBy("window_start", "vendorId").agg(F.sum("rides").alias("rides"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
                    "vendorId", "rides"))


# Avro rides.

_DECODED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("key_vendor_id", T.IntegerType()),
    T.StructField("vendorId", T.IntegerType()), T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.FloatType()), T.StructField("payment_type", T.IntegerType()),
    T.StructField("total_amount", T.FloatType()), T.StructField("error", T.StringType())])


def decode_avro_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: decode the framed Avro keys and values of each batch."""
    for batch in batches:
        (vendor,), _ = avro.decode_columns(batch["key"], avro.RIDE_KEY_FIELDS, avro.RIDE_KEY_SCHEMA_ID)
        fields, errors = avro.decode_columns(batch["value"], avro.RIDE_VALUE_FIELDS, avro.RIDE_VALUE_SCHEMA_ID)
        yield pa.RecordBatch.from_arrays([batch["partition"], batch["offset"], batch["timestamp"], vendor, *fields, errors],
                                         names=_DECODED_SCHEMA.names)


def decode_avro(messages: DataFrame) -> DataFrame:
    """Avro-topic messages decoded; ``error`` is NULL for messages whose value decodes."""
    ship_package(messages.sparkSession)
    return (messages.filter(F.col("topic") == AVRO_TOPIC)
            .select("partition", "offset", "timestamp", "key", "value")
            .mapInArrow(decode_avro_batches, _DECODED_SCHEMA))


def avro_decode(spark: SparkSession, messages: DataFrame, source: str) -> DataFrame:
    """Decoded rides; undecodable messages are counted, logged and kept apart."""
    checkpoint, sink = stream_location(spark, "avro_decode", source)

    def build(decoded: DataFrame) -> dict[str, DataFrame]:
        return {"rides": decoded.filter(F.col("error").isNull()).drop("error"),
                "failures": decoded.filter(F.col("error").isNotNull()).select("partition", "offset", "error")}

    write = batch_writer(sink, build)

    def write_and_log(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        failed = spark.read.parquet(f"{sink}/failures/batch_id={batch_id}").count()
        if failed:
            log.warning("batch %d: %d Avro messages did not decode", batch_id, failed)

    drain(decode_avro(messages).writeStream.foreachBatch(write_and_log), checkpoint)
    schema = T.StructType(_DECODED_SCHEMA.fields[:-1])
    return read_batches(spark, sink, "rides", schema).drop("batch_id")


# ---------------------------------------------------------------------------
# Batch audit of message lateness.


def late_message_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, late ones, ones over an hour late and the largest lateness."""
    ranked = max_before(messages.select("topic", "partition", "offset", "timestamp"),
                        ["topic", "partition"], "offset", "timestamp", out="_before")
    late = (F.unix_micros("_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    late = F.when(late > 0, late)
    return (ranked.withColumn("_late", late).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.count("_late").alias("late_messages"),
                 F.count_if(F.col("_late") > 3600).alias("over_one_hour"),
                 F.coalesce(F.max("_late"), F.lit(0.0)).alias("max_lateness_seconds")))


# ---------------------------------------------------------------------------
# Jobs over a source directory.


def _run(job):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return job(spark, source_messages(spark, source_dir), table_path(source_dir, "ride_messages"))
    run.__name__ = f"run_{job.__name__}"
    run.__doc__ = job.__doc__
    return run


run_ride_stream_archive = _run(archive)
run_ride_stream_validate = _run(validate)
run_vendor_ride_counts = _run(vendor_ride_counts)
run_ride_price_branch = _run(price_branch)
run_vendor_minute_counts = _run(vendor_minute_counts)
run_minute_revenue_stream = _run(minute_revenue)
run_ride_stream_dedup = _run(dedup)
run_ride_avro_decode = _run(avro_decode)


def run_late_message_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late messages arrive per topic partition of the message log."""
    from ridelake.sources.tables import read_raw
    return late_message_audit(read_raw(spark, source_dir, "ride_messages"))
