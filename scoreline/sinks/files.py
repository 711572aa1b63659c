"""Text output: plain line files and one file set per event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import materialize

# Window folder names use full UTC bounds without colons, which file-system
# globs and some object stores treat specially.
BOUND_FORMAT = "yyyyMMdd'T'HHmmss.SSS'Z'"


def write_lines(frame: DataFrame, output: str, line: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row; files are sharded by the frame's partitions."""
    frame.select(F.col(line).cast("string").alias("value")).write.mode(mode).text(output)


def window_folder(start: Column, end: Column) -> Column:
    """Folder name for a window, ``<start>--<end>`` in UTC (needs a UTC session)."""
    return F.concat(F.date_format(start, BOUND_FORMAT), F.lit("--"), F.date_format(end, BOUND_FORMAT))


# Slices of a window whose lines are numbered apart, so that a large window is no single task's sort.
NUMBERED_SLICES = 64


def sharded_by_window(lines: DataFrame, shards: int) -> DataFrame:
    """Send the lines (``window, value``) of each window to ``shards`` tasks, as evenly as possible.

    Lines are numbered through within their window, so a window of at least
    ``shards`` lines reaches all its tasks.  The table is read twice.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    sliced = lines.withColumn("slice", F.pmod(F.xxhash64("value"), F.lit(NUMBERED_SLICES)))
    earlier = Window.partitionBy("window").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy("window", "slice")
        .agg(F.count("*").alias("lines"))
        .select("window", "slice", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("start"))
    )
    number = F.col("start") + F.row_number().over(Window.partitionBy("window", "slice").orderBy("value"))
    tasks = max(shards, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Neighbouring numbers are different tasks, as there are at least as many tasks as shards.
    task = F.pmod(F.xxhash64("window") % tasks + F.pmod(F.col("number"), F.lit(shards)), F.lit(tasks)).cast("int")
    numbered = sliced.join(starts, ["window", "slice"]).withColumn("number", number)
    return numbered.repartitionById(tasks, task).select("window", "value")


def write_windowed_lines(
    frame: DataFrame,
    output: str,
    line: str = "line",
    start: str = "window_start",
    end: str = "window_end",
    shards: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write each window's lines under ``output/window=<start>--<end>/``.

    With ``shards`` every window gets exactly that many files, or one per line
    if it has fewer lines.  Without it, every task writes its own file per
    window, so no window is funnelled through one task.
    """
    named = frame.select(
        window_folder(F.col(start), F.col(end)).alias("window"),
        F.col(line).cast("string").alias("value"),
    )
    if shards is not None:
        # Written once, so that numbering reads the same lines that it deals out.
        named = sharded_by_window(materialize(named, "window-lines"), shards)
    named.write.mode(mode).partitionBy("window").text(output)
