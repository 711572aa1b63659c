"""Reading and staging helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.session import materialize
from scoreline.sources import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of documents: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, "documents")


def number_rows(frame: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, purpose: str) -> DataFrame:
    """Add a gapless number from 0 within each group, however large a group is.

    The frame is written once together with the slice (task) that wrote each
    row.  Rows are numbered within slice and group, and each slice starts
    where the slices before it ended, so no task ever holds a whole group.
    Group columns must not be null.
    """
    staged = materialize(frame.withColumn("row_slice", F.spark_partition_id()), purpose)
    earlier = Window.partitionBy(*groups).orderBy("row_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        staged.groupBy(*groups, "row_slice")
        .agg(F.count("*").alias("slice_rows"))
        .select(*groups, "row_slice", F.coalesce(F.sum("slice_rows").over(earlier), F.lit(0)).alias("slice_start"))
    )
    within = Window.partitionBy(*groups, "row_slice").orderBy(*order)
    return (
        staged.withColumn("slice_row", F.row_number().over(within) - 1)
        .join(starts, [*groups, "row_slice"])
        .withColumn(name, F.col("slice_start") + F.col("slice_row"))
        .drop("row_slice", "slice_row", "slice_start")
    )


def unsigned_crc32(text: Column) -> Column:
    """CRC-32 of the UTF-8 bytes as a non-negative number; a null counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def ascii_lower(name: str) -> Column:
    """Column ``name`` with A-Z lower-cased and all other characters as they are."""
    text = F.col(name)
    # The built-in function is much faster, and does the same to a text without other characters.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that rows with equal keys never straddle two of them.

    Yields tables with the row numbers at which a new group starts, closed by
    the row count.  The input must be sorted by ``keys`` within the task; only
    the last, still open group of a batch is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = _group_starts(batch, keys)
        if held and _same_key(held[-1], batch, keys):
            first_end = cuts[1] if len(cuts) > 2 else batch.num_rows
            held.append(batch.slice(0, first_end))
            if len(cuts) == 2:
                continue
            batch, cuts = batch.slice(first_end), cuts[1:] - first_end
        if held:
            table = pa.Table.from_batches(held)
            yield table, np.array([0, table.num_rows])
        if len(cuts) > 2:
            yield pa.Table.from_batches([batch.slice(0, cuts[-2])]), cuts[:-1]
        held = [batch.slice(cuts[-2])]
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.array([0, table.num_rows])


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    changed = np.zeros(batch.num_rows, bool)
    changed[0] = True
    for key in keys:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changed), batch.num_rows)


def _same_key(before: pa.RecordBatch, after: pa.RecordBatch, keys: Sequence[str]) -> bool:
    return all(before.column(key)[before.num_rows - 1].as_py() == after.column(key)[0].as_py() for key in keys)
