"""Export the result of a SQL query over the click log as lines of JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.session import configure
from scoreline.sinks import write_lines
from scoreline.sources import read_table

# Query run when none is given: any ten clicks, two columns.
DEFAULT_QUERY = "SELECT user_id, click_event_id FROM click_log LIMIT 10"


def export_query(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, output: str | None = None
) -> DataFrame:
    """Rows of ``query`` (``click_log`` is a temporary view) plus a JSON ``line``.

    Null values are written as JSON ``null`` rather than left out.  With
    ``output`` the lines are written as text files.
    """
    configure(spark)
    read_table(spark, data_dir, "click_log").createOrReplaceTempView("click_log")
    rows = spark.sql(query)
    as_json = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    result = rows.withColumn("line", as_json)
    if output is not None:
        write_lines(result, output)
    return result
