"""Inputs in their raw forms: text files and broker message streams.

The jobs read a line table ``(file, value)`` and a message table or stream
``(message_id, publish_time, attributes, value)``.  These readers bring
plain text files and Kafka-style streams into those shapes, so the same
jobs run on stored tables, files and live brokers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["message_id", "publish_time", "attributes", "value"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file matching ``path``: ``file, value``."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), "value")


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in a folder as a stream of ``file, value`` lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.input_file_name().alias("file"), "value")


def broker_messages(raw: DataFrame) -> DataFrame:
    """Normalise a Kafka-style frame to the message columns.

    ``message_id`` is topic/partition/offset, so a redelivery of the same
    record keeps its id; ``publish_time`` is the broker timestamp; record
    headers become the string ``attributes`` map; ``value`` is the payload
    decoded as UTF-8.
    """
    message_id = F.concat_ws(
        "/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")
    )
    headers = F.coalesce(
        F.map_from_entries(
            F.transform(
                F.col("headers"),
                lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")),
            )
        ),
        F.create_map().cast("map<string,string>"),
    )
    return raw.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        headers.alias("attributes"),
        F.col("value").cast("string").alias("value"),
    )


def read_message_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """A Kafka topic as a stream of game or log messages (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("includeHeaders", "true")
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return broker_messages(raw)
