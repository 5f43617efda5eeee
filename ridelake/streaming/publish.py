"""Publishing trip rides as keyed messages (JSON or registry-framed Avro).

Each yellow trip with all five ride fields becomes one message.  JSON
messages are built with native ``to_json``; Avro bodies are encoded
a whole Arrow batch at a time (Spark's own Avro functions need a connector
that may be absent).  Messages go to a Kafka topic when broker options are
given (``kafka.acks=1``: the partition leader acknowledges each write), or to
a folder per topic otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import avro
from ridelake.functions.columns import to_integer
from ridelake.session import run_folder, ship_package
from ridelake.sources.tables import read_trips

log = logging.getLogger(__name__)

JSON_TOPIC = "taxi_rides.json"
AVRO_TOPIC = "taxi_rides.avro"
RIDE_SOURCE_COLUMNS = ["VendorID", "passenger_count", "trip_distance", "payment_type", "total_amount"]


def ride_fields(yellow: DataFrame) -> DataFrame:
    """The five typed ride fields of yellow trips whose fields are all present."""
    complete = F.lit(True)
    for c in RIDE_SOURCE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return yellow.filter(complete).select(
        to_integer("VendorID").cast("int").alias("vendorId"),
        to_integer("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        to_integer("payment_type").cast("int").alias("payment_type"),
        F.col("total_amount").cast("double").alias("total_amount"))


def skipped_rides(yellow: DataFrame) -> DataFrame:
    """Number of trips left out because a ride field is missing (one row)."""
    missing = F.lit(False)
    for c in RIDE_SOURCE_COLUMNS:
        missing = missing | F.col(c).isNull()
    return yellow.agg(F.count_if(missing).alias("skipped"))


def json_messages(rides: DataFrame) -> DataFrame:
    """Key ``{"vendorId": n}`` and the ride as a JSON object, both UTF-8 bytes."""
    return rides.select(
        F.to_json(F.struct("vendorId")).cast("binary").alias("key"),
        F.to_json(F.struct(*rides.columns)).cast("binary").alias("value"))


def avro_messages(rides: DataFrame, key_schema_id: int = avro.RIDE_KEY_SCHEMA_ID,
                  value_schema_id: int = avro.RIDE_VALUE_SCHEMA_ID) -> DataFrame:
    """Registry-framed Avro key and value bytes of each ride."""
    ship_package(rides.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [avro.encode_columns([batch["vendorId"]], avro.RIDE_KEY_FIELDS, key_schema_id),
                 avro.encode_columns(batch.columns, avro.RIDE_VALUE_FIELDS, value_schema_id)], names=["key", "value"])

    return rides.select(*[name for name, _ in avro.RIDE_VALUE_FIELDS]).mapInArrow(encode, "key binary, value binary")


def publish(messages: DataFrame, topic: str, destination: str | None = None,
            kafka_options: dict[str, str] | None = None) -> None:
    """Send ``key``/``value`` rows to ``topic``: Kafka when options are given, else a folder."""
    if kafka_options:
        writer = messages.write.format("kafka").option("topic", topic).option("kafka.acks", "1")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    messages.write.mode("overwrite").parquet(destination)


def topic_folder(spark: SparkSession, topic: str) -> str:
    """A new folder, so that earlier results can still be read."""
    return run_folder(spark, topic)


def parse_json_messages(messages: DataFrame) -> DataFrame:
    """Published JSON messages read back as typed values."""
    value = F.from_json(F.col("value").cast("string"),
                        "vendorId int, passenger_count int, trip_distance double, payment_type int, "
                        "total_amount double")
    key = F.from_json(F.col("key").cast("string"), "vendorId int")
    return messages.select(key["vendorId"].alias("key_vendor_id"), value["vendorId"].alias("vendorId"),
                           value["passenger_count"].alias("passenger_count"),
                           value["trip_distance"].alias("trip_distance"),
                           value["payment_type"].alias("payment_type"),
                           value["total_amount"].alias("total_amount"))


def run_ride_json_publish(spark: SparkSession, source_dir: str, destination: str | None = None,
                          kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish yellow rides as keyed JSON messages and read them back parsed."""
    yellow = read_trips(spark, source_dir, "yellow")
    destination = destination or topic_folder(spark, JSON_TOPIC)
    publish(json_messages(ride_fields(yellow)), JSON_TOPIC, destination, kafka_options)
    if kafka_options:
        log.info("rides skipped for missing fields: %s", skipped_rides(yellow).first()[0])
        return parse_json_messages(json_messages(ride_fields(yellow)))
    published = spark.read.parquet(destination)
    # Both counts come from Parquet footers, so the skipped count costs no extra scan of the rows.
    log.info("rides skipped for missing fields: %s", yellow.count() - published.count())
    return parse_json_messages(published)


def run_ride_avro_publish(spark: SparkSession, source_dir: str, destination: str | None = None,
                          kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish yellow rides as registry-framed Avro key and value records."""
    yellow = read_trips(spark, source_dir, "yellow")
    destination = destination or topic_folder(spark, AVRO_TOPIC)
    messages = avro_messages(ride_fields(yellow))
    publish(messages, AVRO_TOPIC, destination, kafka_options)
    return messages if kafka_options else spark.read.parquet(destination)
