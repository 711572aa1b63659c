"""Placing documents into shards by weighted hash draws down a region, rack and shard tree.

At each level every child draws an exponential waiting time from the hash of
the key and the child's name, divided by the child's weight, and the shortest
wait wins.  A child is thus chosen in proportion to its weight, the choice
depends on nothing but the key and the tree, and a change of one weight moves
keys only between that child and its siblings: everything below unchanged
siblings stays where it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.tables import number_rows, read_documents, unsigned_crc32

# Bytes that storing a document takes beside its text.
ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is its share of the data, in any unit."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


def topology(shards: int, racks_per_region: int = 2, shards_per_rack: int = 5) -> list[Shard]:
    """Equal shards filling racks and regions in order.

    Extending a tree whose regions are all full opens a new region, so the
    new shard takes keys only into itself.  Within a region that is not yet
    full, some keys that the region attracts settle in its other shards.
    """
    per_region = racks_per_region * shards_per_rack
    return [Shard(n // per_region, n // shards_per_rack, n) for n in range(shards)]


def _children(shards: Sequence[Shard], parent: str | None, child: str) -> Column:
    """The children of one level as a constant array of ``parent, name, weight``."""
    weights: dict[tuple[int, int], float] = {}
    for shard in shards:
        edge = (getattr(shard, parent) if parent else 0, getattr(shard, child))
        weights[edge] = weights.get(edge, 0.0) + shard.weight
    return F.array(
        *(
            F.struct(F.lit(above).alias("parent"), F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
            for (above, name), weight in weights.items()
            if weight > 0
        )
    )


def _draw(key: Column, level: str, children: Column, parent: Column) -> Column:
    """The child of ``parent`` with the shortest waiting time for ``key``."""

    def waiting(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["name"]), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("wait"), child["name"].alias("name"))

    def shortest(above: Column) -> Column:
        siblings = F.filter(children, lambda child: child["parent"] == above)
        return F.array_min(F.transform(siblings, waiting))["name"]

    # Going through a one-element array computes the parent once, not once per child.
    return F.transform(F.array(parent), shortest)[0]


def assign_shards(frame: DataFrame, key: str, shards: Sequence[Shard], prefix: str = "") -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, each with ``prefix`` before its name.

    Equal keys always share a shard; all null keys count as one key.  Shards
    of weight 0 get nothing.
    """
    text_key = F.coalesce(F.col(key).cast("string"), F.lit(""))
    region, rack, leaf = (prefix + level for level in ("region", "rack", "shard"))
    return (
        frame.withColumn(region, _draw(text_key, "region", _children(shards, None, "region"), F.lit(0)))
        .withColumn(rack, _draw(text_key, "rack", _children(shards, "region", "rack"), F.col(region)))
        .withColumn(leaf, _draw(text_key, "shard", _children(shards, "rack", "number"), F.col(rack)))
    )


def write_shards(frame: DataFrame, key: str, shards: Sequence[Shard], path: str) -> None:
    """Write the rows into one folder per shard under ``path``, which must not exist yet."""
    assign_shards(frame, key, shards).write.partitionBy("region", "rack", "shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard, place in the shard and size of every document.

    ``grown_shard`` is where the document goes once one more shard exists: its
    present shard or the new one.  A null text has size 16 and the checksum of
    an empty text.
    """
    documents = read_documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        unsigned_crc32(F.col("text")).alias("text_crc32"),
    )
    placed = assign_shards(documents, "doc_id", topology(shards))
    placed = assign_shards(placed, "doc_id", topology(shards + 1), prefix="grown_")
    columns = placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "grown_shard")
    return number_rows(columns, ["shard"], ["doc_id", "text_crc32", "size"], "slot", "sharded-documents").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
