"""Stream semantics over a stored message table: the watermark each event met.

A live job decides whether an event counts by comparing its window with the
watermark at the moment the event is read -- the largest event time read
before it, minus a slack.  Over a stored table in arrival order the same
quantity is a running maximum, computed here without ordering the whole
table in one task:

1. Arrival time is cut into buckets (default one second); the largest event
   time per bucket is a small aggregate, one row per bucket.
2. A running maximum, over whole spans of buckets first and then within each
   span, gives for every bucket the largest event time of all earlier
   buckets; only the one row per span is ordered in a single task.  The bucket table grows with
   the time span, not with the data; it is joined back without a hint, so
   adaptive execution broadcasts it when its measured size allows and
   falls back to a sort-merge join otherwise.
3. Within a bucket, a window ordered by arrival adds the largest event time
   of the earlier rows of the same bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 1
BUCKETS_PER_SPAN = 3600


def with_seen_max(
    events: DataFrame,
    event_ms: str = "event_ms",
    arrival: str = "publish_time",
    tie_break: str = "message_id",
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    name: str = "seen_ms",
) -> DataFrame:
    """Add ``name``: the largest ``event_ms`` of all rows read before each row.

    Rows are read in ``arrival`` order, ties broken by ``tie_break``.  The
    first row gets null.
    """
    bucket_us = int(bucket_seconds * 1_000_000)
    bucketed = events.withColumn(
        "_bucket", F.floor(F.unix_micros(F.col(arrival)) / F.lit(bucket_us)).cast("long")
    )
    tops = bucketed.groupBy("_bucket").agg(F.max(event_ms).alias("_top"))
    tops = tops.withColumn("_span", F.floor(F.col("_bucket") / F.lit(BUCKETS_PER_SPAN)))
    earlier_spans = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = tops.groupBy("_span").agg(F.max("_top").alias("_top"))
    before = spans.select("_span", F.max("_top").over(earlier_spans).alias("_before"))
    in_span = Window.partitionBy("_span").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = tops.join(before, "_span").select(
        "_bucket", _greatest(F.col("_before"), F.max("_top").over(in_span)).alias("_prior")
    )
    in_bucket = (
        Window.partitionBy("_bucket")
        .orderBy(arrival, tie_break)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.join(prior, "_bucket")
        .withColumn(name, _greatest(F.col("_prior"), F.max(event_ms).over(in_bucket)))
        .drop("_bucket", "_prior")
    )


def _greatest(a: Column, b: Column) -> Column:
    # greatest() skips nulls, so a missing side leaves the other.
    return F.greatest(a, b)


def counted_before(limit_ms: Column, seen_ms: str = "seen_ms", slack_ms: int = 0) -> Column:
    """True unless the watermark (seen minus slack) had passed ``limit_ms`` when read."""
    watermark = F.col(seen_ms) - F.lit(slack_ms)
    return F.col(seen_ms).isNull() | (watermark < limit_ms)
