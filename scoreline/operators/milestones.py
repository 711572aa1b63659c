"""Threshold milestones of running team totals, computed without a per-team task.

An event emits when ``old div n < new div n`` for the running total before
and after it (integer division truncating toward zero), at most once per
event.  Teams are few and some are hot, so the running sum is split by time
bucket: per (team, bucket) sums give each bucket's starting offset through a
small prefix sum, and the ordered pass runs within (team, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 5000
# Time bucket of the ordered pass.  One bucket of the busiest team is one
# task's sort; the per-(team, bucket) offset table grows as buckets shrink,
# and stays small (teams x buckets) either way.
DEFAULT_BUCKET_MS = 60 * 1000


def passes_multiple(old: str, new: str, threshold: int) -> Column:
    """``old div n < new div n`` over two named long columns.

    SQL ``div`` truncates toward zero, as Java's integer division does, so a
    total moving from -1 to 1 passes no multiple.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    n = int(threshold)
    return F.expr(f"`{old}` div {n} < `{new}` div {n}")


def running_milestones(
    events: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    order: list[str] | None = None,
    key: list[str] | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    time_ms: str = "timestamp_ms",
    carried: DataFrame | None = None,
) -> DataFrame:
    """Events at which the running total of their key passes a multiple.

    ``events`` needs the key columns, ``score``, ``time_ms`` and the ``order``
    columns (tie-breaks after time).  Returns the input columns plus
    ``total_score``, the running total after the event.  ``carried`` holds the
    ``total_score`` that keys have already; without it all start from 0.
    """
    key = key or ["team"]
    order = [time_ms, *(order or [])]
    bucketed = events.withColumn("bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms)))
    sums = bucketed.groupBy(*key, "bucket").agg(
        F.sum(F.col("score").cast("long")).alias("bucket_sum")
    )
    earlier = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn(
        "offset", F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0).cast("long"))
    ).drop("bucket_sum")
    if carried is not None:
        so_far = carried.select(*key, F.col("total_score").alias("so_far"))
        offset = F.col("offset") + F.coalesce("so_far", F.lit(0))
        offsets = offsets.join(so_far, key, "left").withColumn("offset", offset).drop("so_far")

    upto_here = (
        Window.partitionBy(*key, "bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        bucketed.join(offsets, [*key, "bucket"])
        .withColumn(
            "total_score",
            F.col("offset") + F.sum(F.col("score").cast("long")).over(upto_here),
        )
        .withColumn("previous_total", F.col("total_score") - F.col("score").cast("long"))
    )
    return totals.where(passes_multiple("previous_total", "total_score", threshold)).drop(
        "bucket", "offset", "previous_total"
    )
