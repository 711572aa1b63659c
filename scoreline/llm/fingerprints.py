"""Context-triggered piecewise hashes of whole texts.

A hash of the last seven bytes decides where a piece ends, so an edit changes
the pieces around it and leaves all others alone.  Each piece gives one
character; a fingerprint is ``block size:signature:signature at twice the
block size``, and fingerprints are compared by the edit distance of the
signatures that share a block size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.tables import read_documents
from scoreline.llm.text_arrays import TextBlock, prefix_hashes, slice_hashes, text_blocks, text_of_item
from scoreline.session import ship_package

WINDOW_BYTES = 7
LEAST_BLOCK = 3
SIGNATURE_LENGTH = 64
_LEVELS = 40
_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

# Rows whose texts are held as Python strings at a time.
_ROWS_AT_ONCE = 500


def fingerprints(column: pa.Array) -> list[str]:
    """Fingerprint of every text; a null counts as empty, whose signatures are empty."""
    return [text for block in text_blocks(column) for text in _block_fingerprints(block)]


def _block_fingerprints(block: TextBlock) -> list[str]:
    running = prefix_hashes(block.data)
    count = len(block.offsets) - 1
    ends = np.arange(WINDOW_BYTES, len(block.data) + 1)
    rolling = slice_hashes(running, ends - WINDOW_BYTES, ends) >> np.uint64(1)
    # A piece ends where the hash is divisible by the block size 3 * 2**level.
    at = np.flatnonzero(rolling % np.uint64(LEAST_BLOCK) == 0)
    value = rolling[at] | np.uint64(1 << (_LEVELS - 1))
    level = np.bitwise_count((value & (~value + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    at = ends[at]
    owner = np.searchsorted(block.offsets, at, side="left") - 1
    inside = at - block.offsets[owner] >= WINDOW_BYTES
    at, level, owner = at[inside], level[inside], owner[inside]
    pieces = np.bincount(owner * _LEVELS + level, minlength=count * _LEVELS).reshape(count, _LEVELS)
    pieces = pieces[:, ::-1].cumsum(1)[:, ::-1]
    sizes = np.diff(block.offsets)
    chosen = np.ceil(np.log2(np.maximum(sizes / (LEAST_BLOCK * SIGNATURE_LENGTH), 1))).astype(np.int64)
    texts = np.arange(count)
    while True:
        short = (chosen > 0) & (pieces[texts, chosen] < SIGNATURE_LENGTH // 2 - 1)
        if not short.any():
            break
        chosen[short] -= 1
    fine = _signatures(running, block.offsets, at[level >= chosen[owner]], owner[level >= chosen[owner]])
    coarse = _signatures(running, block.offsets, at[level > chosen[owner]], owner[level > chosen[owner]])
    return [f"{LEAST_BLOCK << int(k)}:{a}:{b}" for k, a, b in zip(chosen, fine, coarse)]


def _signatures(running: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, owner: np.ndarray) -> list[str]:
    """One character per piece; the last piece takes all that is left of a text."""
    first = np.searchsorted(owner, np.arange(len(offsets) - 1))
    kept = np.arange(len(cuts)) - first[owner] < SIGNATURE_LENGTH - 1
    cuts, owner = cuts[kept], owner[kept]
    stops = np.concatenate([cuts, offsets[1:]])
    owners = np.concatenate([owner, np.arange(len(offsets) - 1)])
    order = np.lexsort((stops, owners))
    stops, owners = stops[order], owners[order]
    begins = np.concatenate([[0], stops[:-1]])
    new = np.concatenate([[True], owners[1:] != owners[:-1]])
    begins[new] = offsets[:-1]
    filled = stops > begins
    digits = _DIGITS[(slice_hashes(running, begins[filled], stops[filled]) >> np.uint64(58)).astype(np.int64)]
    bounds = np.searchsorted(owners[filled], np.arange(len(offsets)))
    text = digits.tobytes().decode("ascii")
    return [text[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1; 0 if their block sizes are not compatible."""

    def parts(fingerprint: Column) -> tuple[Column, Column, Column]:
        cut = F.split(fingerprint, ":")
        return cut[0].cast("long"), cut[1], cut[2]

    def alike(a: Column, b: Column) -> Column:
        longest = F.greatest(F.length(a), F.length(b))
        return F.when(longest == 0, 0.0).otherwise(1 - F.levenshtein(a, b) / longest)

    size, fine, coarse = parts(left)
    other_size, other_fine, other_coarse = parts(right)
    return (
        F.when(left == right, 1.0)
        .when(size == other_size, F.greatest(alike(fine, other_fine), alike(coarse, other_coarse)))
        .when(size == 2 * other_size, alike(fine, other_coarse))
        .when(2 * size == other_size, alike(coarse, other_fine))
        .otherwise(0.0)
    )


def with_next_text(documents: DataFrame) -> DataFrame:
    """Rows ``part, is_copy, place, doc_id, text`` dealt so that each one's successor follows it.

    Documents follow one another by descending id, the first after the last;
    equal ids by text, null ids at the end.  They are cut into ranges of ids,
    one or more to a task, and the first document of each range is copied to
    the end of the range before it.  Each whole text is shuffled once.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    cuts = rows.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    borders = F.array(*(F.lit(int(cut)) for cut in sorted(set(cuts)))).cast("array<bigint>")
    parted = rows.withColumn("part", F.size(F.filter(borders, lambda border: border > F.col("place"))))
    # One row per range, in order; only these few ids reach the driver.
    heads = sorted(parted.groupBy("part").agg(F.max("place").alias("place")).collect())
    copies = F.lit(None).cast("int")
    if heads:
        before = {head["place"]: heads[at - 1]["part"] for at, head in enumerate(heads)}
        table = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        copies = F.try_element_at(table, F.col("place"))
    places = F.filter(
        F.array(
            F.struct(F.col("part").alias("part"), F.lit(False).alias("is_copy")),
            F.struct(copies.alias("part"), F.lit(True).alias("is_copy")),
        ),
        lambda put: put["part"].isNotNull(),
    )
    return (
        parted.select("place", "doc_id", "text", F.explode(places).alias("put"))
        .select("put.part", "put.is_copy", "place", "doc_id", "text")
        .repartition("part")
        .sortWithinPartitions("part", "is_copy", F.desc("place"), "text")
    )


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its last third replaced from its successor.

    Returns ``doc_id, text, edited_text, fingerprint, edited_fingerprint,
    next_fingerprint``.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                if held is not None:
                    rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
                yield _compare_neighbours(rows)
                held = rows.slice(rows.num_rows - 1)

    ship_package(documents.sparkSession)
    schema = (
        "doc_id long, text string, edited_text string, "
        "fingerprint string, edited_fingerprint string, next_fingerprint string"
    )
    return with_next_text(documents).mapInArrow(run, schema)


def _compare_neighbours(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Results for all rows but the last, which the next batch begins with."""
    texts = [text or "" for text in rows.column("text").to_pylist()]
    prints = fingerprints(rows.column("text"))
    own = np.flatnonzero(~rows.column("is_copy").to_numpy(zero_copy_only=False)[:-1])
    edited = []
    for at in own:
        text, third = texts[at], len(texts[at]) // 3
        edited.append(text[: len(text) - third] + texts[at + 1][:third])
    edited_texts = pa.array(edited, pa.string())
    return pa.RecordBatch.from_arrays(
        [
            rows.column("doc_id").take(pa.array(own)).cast(pa.int64()),
            pa.array([texts[at] for at in own], pa.string()),
            edited_texts,
            pa.array([prints[at] for at in own], pa.string()),
            pa.array(fingerprints(edited_texts), pa.string()),
            pa.array([prints[at + 1] for at in own], pa.string()),
        ],
        ["doc_id", "text", "edited_text", "fingerprint", "edited_fingerprint", "next_fingerprint"],
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprint_edits(read_documents(spark, data_dir)).select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
