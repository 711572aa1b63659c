"""Where live jobs keep their micro-batches: a folder or a catalog table.

Every micro-batch lands in a partition of its own.  A batch that runs again
after a failure overwrites that partition, so restarts neither lose nor
repeat rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scoreline.sinks.tables import ensure_table, table_name

RUN = StructField("run", StringType())
BATCH = StructField("batch", LongType())


@dataclass(frozen=True)
class LiveTable:
    """A catalog table, created by the first micro-batch that is written to it."""

    database: str
    name: str


def beside(output: str | LiveTable, suffix: str) -> str | LiveTable:
    """The output next to ``output`` whose name ends in ``suffix``."""
    if isinstance(output, LiveTable):
        return LiveTable(output.database, output.name + suffix)
    return output + suffix


def write_batch(
    rows: DataFrame,
    output: str | LiveTable,
    checkpoint: str,
    batch_id: int,
    partition_by: list[str] | None = None,
) -> None:
    """Write one micro-batch, replacing what an earlier attempt at it left.

    Folders take ``partition_by`` below the batch.  Tables are partitioned by
    the job's checkpoint (``run``) and batch, so several jobs can share one.
    """
    if not isinstance(output, LiveTable):
        rows.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(f"{output}/batch={batch_id}")
        return
    spark = rows.sparkSession
    schema = StructType([*rows.schema.fields, RUN, BATCH])
    name = ensure_table(spark, output.database, output.name, schema, partition_by=[RUN.name, BATCH.name])
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    spark.sql(
        f"INSERT OVERWRITE {name} PARTITION (run = '{run}', batch = {int(batch_id)}) SELECT * FROM {{rows}}",
        rows=rows,
    )


def read_batches(spark: SparkSession, output: str | LiveTable) -> DataFrame:
    """Everything a live job has written to ``output``."""
    if isinstance(output, LiveTable):
        return spark.table(table_name(output.database, output.name))
    return spark.read.parquet(output)
