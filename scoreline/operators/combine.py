"""Reducing all values of a key to one by a rule of the caller.

The rule merges two partial values and must not depend on the order or
grouping of merging.  Every task merges what it reads before the shuffle, so
a key with a third of all rows reaches its final task as a few partial
values for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from scoreline.session import ship_package

# Keys whose partial values a task holds before it passes them on.
HELD_KEYS = 50_000


def combine_per_key(rows: DataFrame, key: str, value: Column, merge: Callable[[Any, Any], Any]) -> DataFrame:
    """``key, value``: one row per distinct key with all its values merged.

    ``merge`` takes and returns Python values of the type of ``value``
    (structs are dicts, arrays are lists).  Null is a key like any other; null
    values are merged too.
    """
    ship_package(rows.sparkSession)
    pairs = rows.select(F.col(key).alias("key"), value.alias("value"))
    schema = to_arrow_schema(pairs.schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[Any, Any] = {}
        for batch in batches:
            for name, new in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist()):
                held[name] = merge(held[name], new) if name in held else new
            if len(held) > HELD_KEYS:
                yield _batch(held, schema)
                held = {}
        yield _batch(held, schema)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keys arrive in order, so only the last one of a batch can have more values to come.
        held: dict[Any, Any] = {}
        for batch in batches:
            for name, new in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist()):
                held[name] = merge(held[name], new) if name in held else new
            if held:
                last = name
                rest = held.pop(last)
                yield _batch(held, schema)
                held = {last: rest}
        yield _batch(held, schema)

    merged = pairs.mapInArrow(partial, pairs.schema).repartition("key").sortWithinPartitions("key")
    return merged.mapInArrow(final, pairs.schema).withColumnRenamed("key", key)


def _batch(values: dict[Any, Any], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(list(part), field.type) for part, field in zip((values.keys(), values.values()), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def best_results(one: list[dict], other: list[dict], keep: int = 3) -> list[dict]:
    """The best distinct results of both lists: higher score first, then the earlier one."""
    distinct = {(-result["score"], result["timestamp_ms"]) for result in [*one, *other]}
    return [{"score": -score, "timestamp_ms": at} for score, at in sorted(distinct)[:keep]]
