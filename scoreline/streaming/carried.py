"""What live jobs remember from one micro-batch to the next, as tables beside their checkpoints.

A micro-batch reads what the one before it left and writes what the next one
needs.  If it runs again after a failure, it finds the same tables and leaves
the same ones, so nothing is lost or counted twice.  All work on them is
ordinary joins and sums; no executor holds state in memory between batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEEN_SCHEMA = "message_id string, day date, batch long"
# Messages without a time of publishing share this day.
NO_DAY = "1970-01-01"


class Carried:
    """A table that every micro-batch replaces.

    Two copies take turns, so the previous one stays readable until the next
    micro-batch is complete.
    """

    def __init__(self, checkpoint: str, name: str, schema: str):
        self.folder, self.schema = f"{checkpoint}/carried/{name}", schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table that the previous micro-batch left; empty before the first one."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._copy(batch_id - 1))

    def after(self, rows: DataFrame, batch_id: int) -> None:
        """Leave ``rows`` to the next micro-batch."""
        rows.write.mode("overwrite").parquet(self._copy(batch_id))

    def _copy(self, batch_id: int) -> str:
        return f"{self.folder}/{'odd' if batch_id % 2 else 'even'}"


# Earlier than any event.
NEVER = -(2**62)


def newest_events(batch: DataFrame, checkpoint: str, batch_id: int) -> tuple[int, int]:
    """Largest ``event_ms`` before and after this micro-batch, ``NEVER`` if there was no event.

    Windows are forgotten as soon as they close, while Spark drops late rows
    one micro-batch later; a job leaves out the rows in between itself.
    """
    carried = Carried(checkpoint, "newest", "event_ms long")
    before = carried.before(batch.sparkSession, batch_id).first()
    newest = max(NEVER if before is None else before[0], batch.agg(F.max("event_ms")).first()[0] or NEVER)
    carried.after(batch.sparkSession.createDataFrame([(newest,)], carried.schema), batch_id)
    return NEVER if before is None else before[0], newest


@contextmanager
def unseen_messages(batch: DataFrame, checkpoint: str, batch_id: int) -> Iterator[DataFrame]:
    """One row per message id that no earlier micro-batch had, however long ago that was.

    The ids of all messages are kept by day of publishing.  A copy of a
    message has the same time of publishing, so only the days that occur in
    this micro-batch are read.  Meanwhile the micro-batch itself is kept too,
    so that it is read, and counted by the job's counters, once.
    """
    folder = f"{checkpoint}/seen"
    batch.persist()
    day = F.coalesce(F.to_date("publish_time"), F.to_date(F.lit(NO_DAY)))
    unseen = batch.dropDuplicates(["message_id"]).withColumn("day", day)
    if batch_id > 0:
        days = [row.day for row in batch.select(day.alias("day")).distinct().collect()]
        seen = batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(folder)
        earlier = seen.where(F.col("day").isin(days) & (F.col("batch") < batch_id))
        unseen = unseen.join(earlier.select("message_id", "day"), ["message_id", "day"], "left_anti")
    unseen.persist()
    try:
        ids = unseen.select("message_id", "day", F.lit(batch_id).cast("long").alias("batch"))
        files = ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        files.partitionBy("day", "batch").parquet(folder)
        yield unseen.drop("day")
    finally:
        unseen.unpersist()
        batch.unpersist()


def add_to_totals(
    added: DataFrame, keys: list[str], checkpoint: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Carry ``total_score`` per key on by the scores in ``added``.

    Returns the totals before and after this micro-batch.
    """
    types = dict(added.dtypes)
    carried = Carried(checkpoint, "totals", ", ".join([*(f"{key} {types[key]}" for key in keys), "total_score long"]))
    before = carried.before(added.sparkSession, batch_id)
    summed = added.groupBy(*keys).agg(F.sum(F.col("score").cast("long")).alias("total_score"))
    after = before.unionByName(summed).groupBy(*keys).agg(F.sum("total_score").alias("total_score"))
    carried.after(after, batch_id)
    return before, carried.before(added.sparkSession, batch_id + 1)
