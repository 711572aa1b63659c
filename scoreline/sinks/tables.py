"""Catalog tables: create when missing, refuse a schema mismatch, then append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """The target table exists with other column names, types or order."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_name(database: str, table: str) -> str:
    """The quoted, qualified name of a table."""
    return f"{_quoted(database)}.{_quoted(table)}"


def ensure_table(
    spark: SparkSession, database: str, table: str, schema: StructType, partition_by: list[str] | None = None
) -> str:
    """Create the database and table if missing; fail if the table differs.

    Partition columns come last in ``schema``.  Returns the qualified table
    name.  Nullability is not compared.
    """
    name = table_name(database, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if spark.catalog.tableExists(name):
        found = spark.table(name).schema
        if _shape(found) != _shape(schema):
            raise SchemaMismatch(
                f"table {database}.{table} has columns {_shape(found)}, expected {_shape(schema)}"
            )
    else:
        empty = spark.createDataFrame([], schema).write.format("parquet")
        empty.partitionBy(*(partition_by or [])).saveAsTable(name)
    return name


def append_checked(frame: DataFrame, database: str, table: str) -> DataFrame:
    """Append ``frame`` to a table after :func:`ensure_table`; returns ``frame``."""
    name = ensure_table(frame.sparkSession, database, table, frame.schema)
    frame.write.mode("append").insertInto(name)
    return frame
