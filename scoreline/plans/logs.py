"""Batch jobs over backend JSON log messages (table ``backend_logs``).

Messages redelivered by the broker are identical rows sharing a
``message_id``; every job counts a message once.  The streaming job in
:mod:`scoreline.streaming.logs` applies the same rules to a live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators import logs
from scoreline.session import configure
from scoreline.sources import read_table

# Table that takes the messages the log job cannot store.
DEAD_LETTER_TABLE = "BQErrorLog"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message of ``backend_logs``.

    Rows sharing a message id are identical copies, so a plain ``distinct``
    removes them; unlike keeping the first row per id, it aggregates on the
    map side before the shuffle.
    """
    configure(spark)
    return read_table(spark, data_dir, "backend_logs").select("message_id", "publish_time", "value").distinct()


def json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON-object messages: ``message_id`` and ``record`` (the object text)."""
    checked = logs.classify_json(messages(spark, data_dir))
    return checked.where(F.col("error").isNull()).select("message_id", "record")


def rejected_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters: messages that are not exactly one standard JSON object."""
    checked = logs.classify_json(messages(spark, data_dir))
    return checked.where(F.col("error").isNotNull()).select("message_id", "value", "error")


def dead_letter_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages as the dead-letter table keeps them, with their target table and error."""
    return rejected_json_logs(spark, data_dir).select(
        "message_id",
        F.lit(DEAD_LETTER_TABLE).alias("target_table"),
        F.col("value").alias("source_message"),
        F.col("error").alias("error_message"),
    )


def routed_logs(
    spark: SparkSession, data_dir: str, destinations=logs.DEFAULT_DESTINATIONS
) -> DataFrame:
    """Valid messages whose ``_Dest`` is a declared destination, without ``_Dest``."""
    routed = logs.route(logs.classify_json(messages(spark, data_dir)), destinations)
    return routed.where(F.col("dest").isNotNull()).select(
        "dest", "message_id", logs.without_key(F.col("record")).alias("record")
    )


def typed_logs(
    spark: SparkSession, data_dir: str, destinations=logs.DEFAULT_DESTINATIONS, fields=logs.DEFAULT_FIELDS
) -> DataFrame:
    """Routed messages with their declared fields as typed columns and all else as JSON, so nothing is lost."""
    return logs.typed_fields(routed_logs(spark, data_dir, destinations), fields)


def unrouted_logs(
    spark: SparkSession, data_dir: str, destinations=logs.DEFAULT_DESTINATIONS
) -> DataFrame:
    """Messages that cannot be routed, with the reason."""
    routed = logs.route(logs.classify_json(messages(spark, data_dir)), destinations)
    return routed.where(F.col("dest").isNull()).select("message_id", "value", "reason")


def log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types found in each destination's records, with how many messages have them."""
    valid = logs.classify_json(messages(spark, data_dir)).where(F.col("error").isNull())
    found = logs.field_types(valid.withColumn("dest", logs.destination(F.col("record"))))
    counts = found.groupBy("dest", "path", "type").agg(F.count(F.lit(1)).alias("messages"))
    # The record itself is listed once per message, under an empty path.
    size = F.max(F.when(F.col("path") == "", F.col("messages"))).over(Window.partitionBy("dest"))
    return counts.withColumn("dest_messages", size).where(F.col("path") != "")
