"""scoreline: game-event, text and log data jobs on Spark SQL and Structured Streaming.

The package is a library of DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), table readers (``sources``), writers (``sinks``), ready-made batch jobs (``plans``) and
streaming jobs (``streaming``).
"""

__all__ = ["session"]
