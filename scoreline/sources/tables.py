"""Parquet input tables, one file or folder per table under a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes unused columns."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(frame: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``frame`` when it arrives in fewer splits than task slots.

    A table stored as one large row group is read by a single task, and the
    per-row parsing after the scan would then use one core.  Large tables
    already arrive in many splits and are left alone, so this costs a shuffle
    only where the input is small.  Partitioning by ``columns`` keeps the
    placement deterministic, so retried tasks see the same rows.
    """
    slots = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= slots:
        return frame
    return frame.repartition(slots, *columns)
