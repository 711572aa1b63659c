"""JSON log messages: strict validation, dead letters and routing by ``_Dest``.

Validation and routing are built-in Spark SQL.  ``try_parse_json`` alone would accept text
after the object, so a message is parsed as the first element of an array
whose second element is the message's own hash: only if the message is one
complete value does the hash come second.  Routed records keep their text;
just the ``_Dest`` member is cut out, so no number or string is re-encoded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space allowed around a message.
JSON_SPACE = " \t\n\r"
DEST_KEY = "_Dest"
# Destination tables a log may be routed to unless others are declared.
DEFAULT_DESTINATIONS = ("T3", "T4")


def is_json_object(body: Column) -> Column:
    """True if ``body``, without white space around it, is exactly one standard JSON object.

    Objects with a repeated key are refused, and so are numbers of more than
    1,000 digits, which Spark's parser does not read.
    """
    mark = F.md5(body)
    framed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    return body.startswith("{") & F.coalesce(F.try_variant_get(framed, "$[1]", "string") == mark, F.lit(False))


def _derive(frame: DataFrame, value: Column, columns: Callable[[Column], list[Column]]) -> DataFrame:
    """Add columns that share one costly value.

    The generator keeps later filters above it, so the value is computed once
    per row however often the new columns are tested.
    """
    return frame.select("*", F.inline(F.transform(F.array(value), lambda v: F.struct(*columns(v)))))


def classify_json(logs: DataFrame, value: str = "value") -> DataFrame:
    """Add ``error`` (null for a valid object) and ``record`` (the trimmed object text)."""
    body = F.btrim(F.col(value), F.lit(JSON_SPACE))
    error = (
        F.when(body.isNull(), F.lit("null message"))
        .when(body == "", F.lit("empty message"))
        .when(~body.startswith("{"), F.lit("not a JSON object"))
        .when(~is_json_object(body), F.lit("broken JSON, text after the object, or a repeated key"))
    )
    return _derive(logs, error, lambda e: [e.alias("error"), F.when(e.isNull(), body).alias("record")])


def destination(record: Column) -> Column:
    """``_Dest`` of a valid record when it is a JSON string, else null."""
    found = F.try_variant_get(F.try_parse_json(record), f"$.{DEST_KEY}", "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


# JSON values as they are written in a valid record.
STRING_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
PLAIN_TEXT = rf"(?:{STRING_TEXT}|null|-?\d++(?![.eE]))"


def without_key(record: Column, key: str = DEST_KEY, value: str = STRING_TEXT) -> Column:
    """A valid object's text without its member ``key``, whose value is written like the pattern ``value``.

    Everything else stays as it is written.  Nested objects may have members
    of that name too; then the one is cut without which the object itself no
    longer has the key.
    """
    # Any letter of the key may be written as an escape.
    name = "".join(rf"(?:{re.escape(c)}|(?i:\\u{ord(c):04x}))" for c in key)
    member = rf'(?<!\\)"{name}"\s*:\s*{value}'
    pattern = rf"{member}\s*,|,\s*{member}|{member}"
    found = F.regexp_extract_all(record, F.lit(pattern), F.lit(0))
    between = F.split(record, pattern, -1)

    def cut(number: Column) -> Column:
        kept = F.transform(found, lambda text, i: F.when(i != number, text).otherwise(F.lit("")))
        return F.array_join(F.zip_with(between, kept, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    cuts = F.transform(F.sequence(F.lit(0), F.size(found) - 1), cut)
    right = F.filter(cuts, lambda text: F.try_variant_get(F.try_parse_json(text), f"$.{key}", "variant").isNull())
    return F.when(F.regexp_count(record, F.lit(pattern)) < 2, F.regexp_replace(record, pattern, "")).otherwise(
        F.get(right, F.lit(0))
    )


def route(checked: DataFrame, destinations=DEFAULT_DESTINATIONS) -> DataFrame:
    """Add ``dest`` (declared destination or null) and ``reason`` for unrouted rows."""

    def columns(dest: Column) -> list[Column]:
        declared = F.coalesce(dest.isin(*destinations), F.lit(False))
        reason = (
            F.when(F.col("error").isNotNull(), F.lit("invalid_json"))
            .when(dest.isNull(), F.lit("no_dest"))
            .when(~declared, F.lit("undeclared"))
        )
        return [F.when(declared, dest).alias("dest"), reason.alias("reason")]

    return _derive(checked, destination(F.col("record")), columns)


# Columns of a typed log table unless others are declared.
DEFAULT_FIELDS = {"X": "string", "Y": "bigint", "ts_ms": "bigint"}
# Columns that every typed log table has.
_COMMON_COLUMNS = ("dest", "message_id", "misfits", "rest")


def typed_fields(routed: DataFrame, fields: dict[str, str] = DEFAULT_FIELDS) -> DataFrame:
    """The declared ``fields`` of each routed ``record`` as columns, and whatever is left of it.

    A ``string`` field takes JSON strings, a ``bigint`` field numbers written
    without fraction or exponent that fit.  Nothing is converted: other values
    except null are listed by key in ``misfits`` and stay, as they are written,
    in ``rest`` beside the keys that aren't declared.
    """
    names = [name.lower() for name in [*fields, *_COMMON_COLUMNS]]
    if len(set(names)) < len(names) or not all(re.fullmatch(r"\w+", name, re.ASCII) for name in fields):
        raise ValueError(f"fields {list(fields)} can't all be columns of one table")
    if not set(fields.values()) <= {"string", "bigint"}:
        raise ValueError("fields are of type string or bigint")
    members = F.try_variant_get(F.try_parse_json("record"), "$", "map<string,variant>")

    def columns(found: Column) -> list[Column]:
        typed, misfits, stored = [], [], []
        for name, kind in fields.items():
            member = F.try_element_at(found, F.lit(name))
            written = F.schema_of_variant(member)
            typed.append(F.when(written == kind.upper(), F.try_variant_get(member, "$", kind)).alias(name))
            plain = written.isin(kind.upper(), "VOID")
            misfits.append(F.when(~plain, F.lit(name)))
            stored.append(F.when(plain, F.lit(name)))
        return [
            F.struct(*typed).alias("typed"),
            F.array_compact(F.array(*misfits)).alias("misfits"),
            F.array_compact(F.array(*stored)).alias("stored"),
        ]

    frame = _derive(routed.select("dest", "message_id", "record"), members, columns)
    for name in fields:
        # One field at a time, as each is cut from the text that the one before has left.
        before = F.col("record")
        after = F.when(F.array_contains("stored", name), without_key(before, name, PLAIN_TEXT)).otherwise(before)
        frame = _derive(frame, after, lambda text: [text.alias("left")]).drop("record").withColumnRenamed("left", "record")
    return frame.select("dest", "message_id", "typed.*", "misfits", F.col("record").alias("rest"))


def _typed_paths(value, path: str = "") -> Iterator[tuple[str, str]]:
    """(path, type) of a parsed JSON value and of everything in it; numbers come as their type's name."""
    if isinstance(value, dict):
        yield path, "object"
        for key, member in value.items():
            yield from _typed_paths(member, f"{path}/{key.replace('~', '~0').replace('/', '~1')}")
    elif isinstance(value, list):
        yield path, "array"
        for member in value:
            yield from _typed_paths(member, f"{path}/*")
    elif isinstance(value, _Number):
        yield path, value.type
    else:
        yield path, "null" if value is None else "boolean" if isinstance(value, bool) else "string"


@dataclass(frozen=True)
class _Number:
    type: str


def field_types(records: DataFrame) -> DataFrame:
    """``dest, path, type``: each distinct path and type of every valid record, ``_Dest`` aside.

    Nesting has no fixed depth, which SQL functions cannot follow, so records
    are walked in Python.
    """
    integer, number = _Number("integer"), _Number("number")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for dest, record in zip(batch.column("dest").to_pylist(), batch.column("record").to_pylist()):
                fields = json.loads(record, parse_int=lambda text: integer, parse_float=lambda text: number)
                fields.pop(DEST_KEY, None)
                rows += [(dest, path.encode("utf-8", "replace").decode(), kind) for path, kind in set(_typed_paths(fields))]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["dest", "path", "type"])

    return records.select("dest", "record").mapInArrow(run, "dest string, path string, type string")
