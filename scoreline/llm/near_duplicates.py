"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every distinct shingle set is posted under the first coordinates of its
signature.  Sets that share a posting list are compared by how many coordinates
of their whole signatures collide; pairs above a threshold are confirmed on
their full shingle sets, each in the first list that both share.  Pairs that
confirmed links of their list connect already are skipped.  Long posting lists
are compared in blocks, so no list has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.components import connected_components
from scoreline.llm.tables import read_documents, whole_groups
from scoreline.llm.text_arrays import mix, shingle_hashes, text_blocks, word_hashes
from scoreline.session import materialize, ship_package

SHINGLE_WORDS = 5
# Two sets are linked if 100 times their intersection is at least so many times their union.
SIMILAR_PERCENT = 75
COORDINATES = 128
# A pair at the least similarity shares none of these coordinates once in 17 million times.
POSTED_COORDINATES = 12
# Such a pair collides in 96 of 128 coordinates on average; 66 leaves six standard deviations.
LEAST_COLLISIONS = 66
# Sets of a posting list that a task compares at a time, and shingles that they have on average at most.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 21

_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for block in text_blocks(column):
        hashes, offsets = shingle_hashes(word_hashes(block), SHINGLE_WORDS)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield np.unique(hashes[start:end])


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each coordinate's hash over the set."""
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start : start + 4096, None] * _MULTIPLIERS) >> np.uint64(32)
        least = np.minimum(least, part.min(0).astype(np.uint32))
    return least


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, postings, sketch`` of every document.

    ``set_key`` is equal exactly for equal shingle sets, ``postings`` names the
    lists of the first coordinates, and ``sketch`` keeps one byte of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinate = np.arange(POSTED_COORDINATES, dtype=np.int64) << 32
        for batch in batches:
            sizes, keys, postings, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                values = signature(shingles)
                sizes.append(len(shingles))
                keys.append(
                    np.array([mix(shingles + np.uint64(n)).sum(dtype=np.uint64) for n in (1, 2)]).tobytes()
                )
                postings.append(coordinate + values[:POSTED_COORDINATES] if len(shingles) else [])
                sketches.append(values.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(postings, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "postings", "sketch"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, postings array<long>, sketch binary"
    )


def _collisions(sketches: np.ndarray) -> np.ndarray:
    """How many coordinates each pair of sketches has in common."""
    counts = np.zeros((len(sketches), len(sketches)), np.uint8)
    for values in np.ascontiguousarray(sketches.T):
        counts += values[:, None] == values[None, :]
    np.fill_diagonal(counts, 0)
    return counts


def _close_pairs(postings: np.ndarray, sketches: np.ndarray, coordinate: int) -> np.ndarray:
    """Which sets of a list are close, leaving out pairs that share an earlier list."""
    close = np.triu(_collisions(sketches) >= LEAST_COLLISIONS)
    for earlier in postings.T[:coordinate]:
        close &= earlier[:, None] != earlier[None, :]
    return close


def _signatures(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The postings and sketches of a table's sets, one row each."""
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    postings = table["postings"].combine_chunks().flatten().to_numpy().reshape(-1, POSTED_COORDINATES)
    return postings, sketches


def _compare_lists(members: DataFrame) -> DataFrame:
    """``class_id, posting, low, high`` for every set that has a close partner in a block.

    Only the sets are listed, not their pairs: a thousand near copies are a
    thousand rows.
    """
    sizes = members.groupBy("posting").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    # Long texts make smaller blocks, since a block's full sets are compared in one task.
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.least(F.col("shingles") / BLOCK_SHINGLES, "sets")))
    dealt = (
        members.join(sizes.select("posting", blocks.cast("int").alias("blocks")), "posting")
        .withColumn("own_block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own_block", "other_block"))
        .withColumn("high", F.greatest("own_block", "other_block"))
        .select("posting", "low", "high", "class_id", "postings", "sketch")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["posting", "low", "high"]):
            postings, sketches = _signatures(table)
            lists = table["posting"].to_numpy()
            rows = []
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start > 1:
                    close = _close_pairs(postings[start:end], sketches[start:end], int(lists[start]) >> 32)
                    rows.append(start + np.flatnonzero(close.any(0) | close.any(1)))
            chosen = table.select(names).take(pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))
            yield from chosen.combine_chunks().to_batches()

    names = ["class_id", "posting", "low", "high"]
    return (
        dealt.repartition("posting", "low", "high")
        .sortWithinPartitions("posting", "low", "high", "class_id")
        .mapInArrow(run, "class_id long, posting long, low int, high int")
    )


def _similar(one: np.ndarray, other: np.ndarray) -> bool:
    both = np.concatenate([one, other])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= SIMILAR_PERCENT * (len(both) - shared)


def _block_links(sets: np.ndarray, shingles: list[np.ndarray], close: np.ndarray) -> list[tuple[int, int]]:
    """Confirmed links that connect all similar sets of a block; connected pairs are skipped."""
    links = []
    joined = np.unique(sets, return_inverse=True)[1]
    for at in np.flatnonzero(close.any(1)):
        left = np.flatnonzero(close[at])
        while len(left := left[joined[left] != joined[at]]):
            other, left = left[0], left[1:]
            if _similar(shingles[at], shingles[other]):
                links.append((int(sets[at]), int(sets[other])))
                joined[joined == joined[other]] = joined[at]
    return links


def _confirmed_links(documents: DataFrame, close: DataFrame, classes: DataFrame) -> DataFrame:
    """``a, b``: links between classes, confirmed on shingle sets computed from the whole texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles.tobytes() for shingles in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], [*batch.schema.names[:-1], "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["posting", "low", "high"]):
            sets, lists = table["class_id"].to_numpy(), table["posting"].to_numpy()
            postings, sketches = _signatures(table)
            shingles = [np.frombuffer(value.as_buffer(), np.uint64) for value in table["shingles"]]
            links = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                pairs = _close_pairs(postings[a:b], sketches[a:b], int(lists[a]) >> 32)
                links += _block_links(sets[a:b], shingles[a:b], pairs)
            left, right = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    block = "struct<posting:bigint,low:int,high:int>"
    wanted = close.groupBy("class_id").agg(F.collect_list(F.struct("posting", "low", "high")).alias("blocks"))
    wanted = wanted.join(classes.select("class_id", "postings", "sketch"), "class_id")
    texts = documents.select(F.col("doc_id").cast("long").alias("class_id"), "text")
    columns = ["class_id", "postings", "sketch", "blocks"]
    return (
        # The same join at every size: neither side is bounded.
        texts.hint("merge").join(wanted, "class_id")
        .select(*columns, "text")
        .mapInArrow(compute, f"class_id long, postings array<long>, sketch binary, blocks array<{block}>, shingles binary")
        .select("class_id", "postings", "sketch", "shingles", F.explode("blocks").alias("block"))
        .select("block.*", "class_id", "postings", "sketch", "shingles")
        .repartition("posting", "low", "high")
        .sortWithinPartitions("posting", "low", "high", "class_id")
        .mapInArrow(confirm, "a long, b long")
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    A document's set holds its distinct runs of five words; a shorter text has
    its whole word sequence.  Texts without words, empty and null ones are
    linked with nothing.  ``component_id`` is the smallest id that links lead
    to, and only that document is ``kept``.  Rows that repeat an id are one
    node: what either links to is linked.
    """
    ship_package(documents.sparkSession)
    sketches = materialize(sketch_documents(documents), "sketches")
    classes = materialize(
        sketches.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("class_id"),
            *(F.first(name).alias(name) for name in ("n_shingles", "postings", "sketch")),
        ),
        "shingle-classes",
    )
    postings = classes.select("class_id", F.explode("postings").alias("posting"))
    lists = postings.groupBy("posting").count().filter("count > 1").select("posting")
    members = postings.join(lists, "posting").join(classes, "class_id")
    close = materialize(_compare_lists(members), "close-sets")
    components = connected_components(_confirmed_links(documents, close, classes))

    named = classes.select("set_key", "class_id").join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    ).select("set_key", F.coalesce("component", "class_id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    Rows are told apart by id and text together, so different texts under one
    id, or without an id, are grouped by their texts alone.  The row with the
    smallest id stays, one without an id only if no other has one.  Rows
    without words all stay.
    """
    # The documents' own columns stay apart from the key, whatever their names.
    keyed = documents.select(
        F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"),
        F.xxhash64("doc_id", "text").alias("document_row"),
    )
    groups = near_duplicate_groups(keyed.select(F.col("document_row").alias("doc_id"), "document.text")).filter("n_shingles > 0")
    # Only groups of several rows lose any.
    shared = groups.groupBy("component_id").count().filter("count > 1").select("component_id")
    members = materialize(
        groups.join(shared, "component_id")
        .groupBy("component_id", F.col("doc_id").alias("document_row"))
        .agg(F.count("*").alias("copies")),
        "grouped-rows",
    )
    first = (
        members.join(keyed.select("document_row", "document.doc_id"), "document_row")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document_row")).alias("first"))
    )
    dropped = members.join(first, "component_id").filter("document_row != first.document_row").select("document_row")
    kept = keyed.join(dropped, "document_row", "left_anti")
    repeated = members.filter("copies > 1").select("document_row")
    if not repeated.isEmpty():
        once = kept.join(repeated, "document_row", "left_semi").dropDuplicates(["document_row"])
        kept = kept.join(repeated, "document_row", "left_anti").unionByName(once)
    return kept.select("document.*")
