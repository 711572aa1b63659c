"""Structured Streaming jobs over backend JSON log messages, into catalog tables.

Messages whose id came before are left out, however long ago that was; the
others are validated with the strict JSON gate of :mod:`scoreline.operators.logs`.  Every table is
created when first needed and holds one partition per micro-batch, so a batch
that runs again after a failure does not add rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.operators import logs
from scoreline.session import configure
from scoreline.sinks.live import LiveTable, read_batches, write_batch
from scoreline.streaming.carried import unseen_messages

LOG_TABLE = "logs"
DEAD_LETTERS = "dead_letters"
UNROUTED = "unrouted"
TYPED_SUFFIX = "_typed"


def _start(frame: DataFrame, write, checkpoint: str, trigger) -> StreamingQuery:
    configure(frame.sparkSession)

    def write_unseen(batch: DataFrame, batch_id: int) -> None:
        with unseen_messages(batch, checkpoint, batch_id) as messages:
            write(messages, batch_id)

    writer = frame.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(write_unseen).start()


def start_json_to_table(stream: DataFrame, database: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Valid records to the table ``logs``; others to ``dead_letters``.

    A dead letter keeps the message, its intended target table and the error.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = logs.classify_json(batch).persist()
        try:
            valid = checked.where(F.col("error").isNull()).select("message_id", "record")
            write_batch(valid, LiveTable(database, LOG_TABLE), checkpoint, batch_id)
            dead = checked.where(F.col("error").isNotNull()).select(
                "message_id", "value", F.lit(LOG_TABLE).alias("target"), "error"
            )
            write_batch(dead, LiveTable(database, DEAD_LETTERS), checkpoint, batch_id)
        finally:
            checked.unpersist()

    return _start(stream, write, checkpoint, trigger)


def read_json_table(spark, database: str) -> DataFrame:
    return read_batches(spark, LiveTable(database, LOG_TABLE)).select("message_id", "record")


def read_dead_letters(spark, database: str) -> DataFrame:
    return read_batches(spark, LiveTable(database, DEAD_LETTERS)).select("message_id", "value", "target", "error")


def _check_names(names: list[str]) -> None:
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"two of the tables {names} have the same name")


def start_route_logs(
    stream: DataFrame,
    database: str,
    checkpoint: str,
    trigger=None,
    destinations=logs.DEFAULT_DESTINATIONS,
) -> StreamingQuery:
    """Each declared destination's records to the table of that name; others to ``unrouted``.

    Catalogs ignore the case of table names, so destinations that differ only
    in case, or one called ``unrouted``, are refused.
    """
    _check_names([*destinations, UNROUTED])

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = logs.route(logs.classify_json(batch), destinations).persist()
        try:
            for name in destinations:
                records = routed.where(F.col("dest") == name).select(
                    "message_id", logs.without_key(F.col("record")).alias("record")
                )
                write_batch(records, LiveTable(database, name), checkpoint, batch_id)
            rest = routed.where(F.col("dest").isNull()).select("message_id", "value", "reason")
            write_batch(rest, LiveTable(database, UNROUTED), checkpoint, batch_id)
        finally:
            routed.unpersist()

    return _start(stream, write, checkpoint, trigger)


def read_routed(spark, database: str, destination: str) -> DataFrame:
    return read_batches(spark, LiveTable(database, destination)).select("message_id", "record")


def read_unrouted(spark, database: str) -> DataFrame:
    return read_batches(spark, LiveTable(database, UNROUTED)).select("message_id", "value", "reason")


def start_typed_logs(
    stream: DataFrame,
    database: str,
    checkpoint: str,
    trigger=None,
    destinations=logs.DEFAULT_DESTINATIONS,
    fields=logs.DEFAULT_FIELDS,
) -> StreamingQuery:
    """Each declared destination's records to a table with typed columns, named after it.

    See :func:`scoreline.operators.logs.typed_fields` for the columns.
    Messages that cannot be routed are left to :func:`start_route_logs`.
    """
    _check_names(list(destinations))

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = logs.route(logs.classify_json(batch), destinations).where(F.col("dest").isNotNull())
        records = routed.withColumn("record", logs.without_key(F.col("record")))
        typed = logs.typed_fields(records, fields).persist()
        try:
            for name in destinations:
                rows = typed.where(F.col("dest") == name).drop("dest")
                write_batch(rows, LiveTable(database, name + TYPED_SUFFIX), checkpoint, batch_id)
        finally:
            typed.unpersist()

    return _start(stream, write, checkpoint, trigger)


def read_typed(spark, database: str, destination: str) -> DataFrame:
    return read_batches(spark, LiveTable(database, destination + TYPED_SUFFIX)).drop("run", "batch")
