"""Batch jobs passing keyed rows (table ``command_inputs``) through external programs.

Every job runs its programs once and keeps all outcomes; with ``failures`` the
failed calls of that same run are written to the folder of that name, with all
that their programs printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import external as ext
from scoreline.session import configure, materialize
from scoreline.sources import read_table, spread

FAILURE_COLUMNS = ["key", "stage", "argument", "cause", "exit_code", "error_line", "output_line"]
LOG_COLUMNS = ["error_log", "output_log"]


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "command_inputs")


def _outcomes(run, rows: DataFrame, call: ext.Call, stage: int = 1) -> DataFrame:
    """All outcomes of one program, written once, with the rows dealt to tasks by key."""
    found = run(spread(rows, "key"), call).withColumn("stage", F.lit(stage))
    return materialize(found, "program-outcomes")


def _call(spark: SparkSession, program: str, extra_args: tuple[str, ...], timeout: float, concurrency: int) -> ext.Call:
    return ext.Call(ext.ship(spark, program), tuple(extra_args), timeout, concurrency)


def _results(outcomes: DataFrame, column: str, failures: str | None) -> DataFrame:
    if failures:
        failed_calls(outcomes, LOG_COLUMNS).write.parquet(failures)
    return outcomes.where(F.col("cause").isNull()).select("key", column)


def failed_calls(outcomes: DataFrame, logs: list[str] | None = None) -> DataFrame:
    """The failed calls among outcomes: what was passed, why it failed and what was printed first."""
    return outcomes.where(F.col("cause").isNotNull()).select(*FAILURE_COLUMNS, *(logs or []))


def external_command_lines(
    spark: SparkSession,
    data_dir: str,
    program: str = ext.WRITE_ARGUMENT,
    extra_args: tuple[str, ...] = (),
    concurrency: int = 2,
    timeout: float = ext.DEFAULT_TIMEOUT_SECONDS,
    failures: str | None = None,
) -> DataFrame:
    """Lines of each successful call's result file: (key, line)."""
    call = _call(spark, program, extra_args, timeout, concurrency)
    return _results(_outcomes(ext.command_lines, _inputs(spark, data_dir), call), "line", failures)


def external_command_bytes(
    spark: SparkSession,
    data_dir: str,
    program: str = ext.WRITE_ARGUMENT,
    extra_args: tuple[str, ...] = (),
    concurrency: int = 2,
    timeout: float = ext.DEFAULT_TIMEOUT_SECONDS,
    failures: str | None = None,
) -> DataFrame:
    """Whole result file of each successful call: (key, result bytes)."""
    call = _call(spark, program, extra_args, timeout, concurrency)
    return _results(_outcomes(ext.command_bytes, _inputs(spark, data_dir), call), "result", failures)


def chain_outcomes(
    spark: SparkSession,
    data_dir: str,
    first: str,
    second: str,
    concurrency: int = 2,
    timeout: float = ext.DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Outcomes of two programs in turn: stage one's failures and all of stage two.

    Each line that the first program writes is the argument of one call of the second.
    """
    one = _outcomes(ext.command_lines, _inputs(spark, data_dir), _call(spark, first, (), timeout, concurrency))
    lines = one.where(F.col("cause").isNull()).select("key", F.col("line").alias("value"))
    two = _outcomes(ext.command_lines, lines, _call(spark, second, (), timeout, concurrency), stage=2)
    return one.where(F.col("cause").isNotNull()).unionByName(two)


def external_command_chain(
    spark: SparkSession,
    data_dir: str,
    first: str = ext.WRITE_ARGUMENT,
    second: str = ext.WRITE_ARGUMENT,
    concurrency: int = 2,
    timeout: float = ext.DEFAULT_TIMEOUT_SECONDS,
    failures: str | None = None,
) -> DataFrame:
    """Lines of rows that passed through two programs: (key, line)."""
    return _results(chain_outcomes(spark, data_dir, first, second, concurrency, timeout), "line", failures)


def failed_command_rows(
    spark: SparkSession,
    data_dir: str,
    first: str = ext.WRITE_NON_EMPTY,
    second: str = ext.WRITE_ASCII,
    concurrency: int = 2,
    timeout: float = ext.DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Failed calls of either stage of a chain whose programs refuse some arguments."""
    return failed_calls(chain_outcomes(spark, data_dir, first, second, concurrency, timeout))
