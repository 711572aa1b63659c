"""Live health of a message feed: copies, faults and delays per window of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.operators import health
from scoreline.sinks.live import LiveTable, read_batches, write_batch
from scoreline.streaming.carried import Carried, unseen_messages
from scoreline.streaming.game import parsed_messages


def start_stream_health(
    stream: DataFrame, output: str | LiveTable, checkpoint: str, trigger: dict | None = None, window_minutes: int = 60
) -> StreamingQuery:
    """A new row for every window that received messages since the last trigger.

    No message is too late, and none counts twice after a restart.
    """
    length_ms = window_minutes * 60_000
    tallies = Carried(checkpoint, "tallies", health.TALLY_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with unseen_messages(batch, checkpoint, batch_id) as messages:
            new = health.tally_messages(messages, length_ms).unionByName(health.tally_deliveries(batch, length_ms))
            tallies.after(health.add_tallies(tallies.before(spark, batch_id).unionByName(new)), batch_id)
            changed = health.tally_deliveries(batch, length_ms).select("window_start")
            known = tallies.before(spark, batch_id + 1).join(changed, "window_start", "left_semi")
            write_batch(health.report_health(known), output, checkpoint, batch_id)

    # The parsed columns are for the job's counters only.
    messages = parsed_messages(stream).select(*stream.columns)
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(write).start()


def read_stream_health(spark, output: str | LiveTable) -> DataFrame:
    """The latest row of every window."""
    rows = read_batches(spark, output)
    fields = [name for name in rows.columns if name not in ("window_start", "run", "batch")]
    latest = rows.groupBy("window_start").agg(F.max_by(F.struct(*fields), "batch").alias("latest"))
    return latest.select("window_start", "latest.*")
