"""Removing long passages that occur more than once in a corpus, byte for byte.

Every window of ``length`` bytes belongs to its anchor, the smallest hash of
the shorter strings in it.  Equal windows have equal anchors wherever they
stand, so the corpus falls into small groups that can be searched apart.
Neighbouring windows whose anchor stands at the same place form a fragment; equal fragments are merged
into one with a count.  A group with a single fragment needs no search.  The
others are joined into texts of bounded size and searched with a suffix array.
Groups too large for one search are divided by longer strings around the
anchor, as often as it takes: what stands next to it on the side where a window
has more left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.suffixes import BORDER, repeated_starts
from scoreline.llm.tables import read_documents, whole_groups
from scoreline.llm.text_arrays import TextBlock, prefix_hashes, slice_hashes, text_blocks
from scoreline.session import materialize, ship_package

PASSAGE_BYTES = 400
# Bytes that one suffix array covers at most.
SEARCH_BYTES = 1 << 21


def anchor_bytes(length: int) -> int:
    """Length of the strings that anchors are chosen from."""
    return max(1, length // 3)


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, 1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - width + 1], forward[width - 1 : len(values)])


def _fragments(block: TextBlock, length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor, content hash, start and number of windows of each fragment of a block."""
    size, short = len(block.data), anchor_bytes(length)
    if size < length:
        return (np.zeros(0, np.int64),) * 5
    running = prefix_hashes(block.data)
    at = np.arange(size - short + 1)
    hashes = slice_hashes(running, at, at + short)
    anchors = _smallest_ahead(hashes, length - short + 1)
    # Windows lie within one text; a text's last windows end where it ends.
    begins, ends = block.offsets[:-1], block.offsets[1:] - length + 1
    long = ends > begins
    whole = np.zeros(size + 1, np.int64)
    whole[begins[long]] += 1
    np.subtract.at(whole, ends[long], 1)
    whole = np.cumsum(whole)[: len(anchors)] > 0
    fresh = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])])
    fresh[begins[long]] = True
    # Behind an anchor, its next occurrence takes over, even if the hash stays the same.
    fresh[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
    starts = np.flatnonzero(fresh)
    stops = np.append(starts[1:], len(anchors))
    starts, stops = starts[whole[starts]], stops[whole[starts]]
    texts = np.searchsorted(block.offsets, starts, side="right") - 1
    contents = slice_hashes(running, starts, stops + length - 1)
    return texts, anchors[starts].view(np.int64), contents.view(np.int64), starts - block.offsets[texts], stops - starts


def _keyed(documents: DataFrame) -> DataFrame:
    """The documents as structs, whatever their columns, with hashes that name their row and their text."""
    return documents.select(
        F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"),
        "text",
        F.xxhash64("doc_id", "text").alias("passage_row"),
        F.xxhash64("text", F.crc32(F.col("text").cast("binary"))).alias("passage_text"),
    )


def _cut_fragments(keyed: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.column("passage_row").to_numpy(), batch.column("passage_text").to_numpy()
            for block in text_blocks(batch.column("text")):
                owner, anchors, contents, starts, windows = _fragments(block, length)
                columns = [rows[block.first + owner], texts[block.first + owner], anchors, contents, starts, windows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in columns],
                    ["passage_row", "passage_text", "anchor", "content", "start", "windows"],
                )

    return keyed.select("passage_row", "passage_text", "text").mapInArrow(
        run, "passage_row long, passage_text long, anchor long, content long, start long, windows long"
    )


def _fragment_bytes(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``anchor, content, copies, windows, bytes`` of one example of each wanted fragment."""
    by_row = wanted.groupBy("passage_row").agg(
        F.collect_list(F.struct("anchor", "content", "copies", "start", "windows")).alias("wanted")
    )
    texts = keyed.select("passage_row", F.col("text").cast("binary").alias("data")).join(by_row, "passage_row")
    piece = texts.select("data", F.explode("wanted").alias("piece"))
    return piece.select(
        "piece.anchor",
        "piece.content",
        "piece.copies",
        "piece.windows",
        F.expr(f"substring(data, int(piece.start) + 1, int(piece.windows) + {length - 1})").alias("bytes"),
    )


def _search(fragments: DataFrame, length: int) -> DataFrame:
    """``anchor, content, repeats`` with the runs of repeated windows in each fragment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["anchor"]):
            table = table.combine_chunks()
            sizes = np.array([len(value.as_buffer() or b"") for value in table["bytes"]]) + 1
            filled = np.concatenate([[0], np.cumsum(sizes)])
            first = 0
            for at in range(1, len(cuts)):
                full = at == len(cuts) - 1 or filled[cuts[at + 1]] - filled[cuts[first]] > SEARCH_BYTES
                if full:
                    yield _search_text(table.slice(cuts[first], cuts[at] - cuts[first]), length)
                    first = at

    return (
        fragments.repartition("anchor")
        .sortWithinPartitions("anchor", "content")
        .mapInArrow(run, "anchor long, content long, repeats array<struct<first:long,last:long>>")
    )


def _search_text(table: pa.Table, length: int) -> pa.RecordBatch:
    anchors, contents = table["anchor"].to_numpy(), table["content"].to_numpy()
    # A row that the table of documents repeats gives its examples more than once.
    own = np.flatnonzero(
        np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])])
    )
    table = table.take(pa.array(own))
    border = bytes([BORDER])
    text = np.frombuffer(border.join([*table["bytes"].to_pylist(), b""]), np.uint8)
    windows = table["windows"].to_numpy()
    begins = np.concatenate([[0], np.cumsum(windows + length)[:-1]])
    weights = np.zeros(len(text), np.int64)
    within = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    weights[np.repeat(begins, windows) + within] = np.repeat(table["copies"].to_numpy(), windows)
    repeated = np.concatenate([[False], repeated_starts(text, weights, length), [False]])
    first = np.flatnonzero(repeated[1:] & ~repeated[:-1])
    last = np.flatnonzero(repeated[:-1] & ~repeated[1:]) - 1
    owner = np.searchsorted(begins, first, side="right") - 1
    found = np.unique(owner)
    runs = pa.StructArray.from_arrays([pa.array(first - begins[owner]), pa.array(last - begins[owner])], ["first", "last"])
    offsets = np.append(np.searchsorted(owner, found), len(owner)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchors[own][found]),
            pa.array(contents[own][found]),
            pa.ListArray.from_arrays(pa.array(offsets), runs),
        ],
        ["anchor", "content", "repeats"],
    )


_PARTS = (
    "anchor long, content long, copies long, at int, part_anchor long, part_content long, "
    "windows long, bytes binary, left int, right int"
)


def _divide(fragments: DataFrame, length: int) -> DataFrame:
    """Each fragment in one or two parts, keyed by a longer string that all windows of the part contain.

    ``left`` and ``right`` bound that string within ``bytes``, first the
    anchor itself.  What a window holds beside it, it holds at least half of on
    one side; that half is added.  ``at`` is the part's first window.
    """
    short = anchor_bytes(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "content", "copies", "windows", "bytes", "left", "right"]
        for batch in batches:
            rows = []
            for anchor, content, copies, windows, data, left, right in zip(*(batch.column(n).to_pylist() for n in names)):
                running = prefix_hashes(np.frombuffer(data, np.uint8))
                if left is None:
                    at = np.arange(len(data) - short + 1)
                    left = int((slice_hashes(running, at, at + short).view(np.int64) == anchor).argmax())
                    right = left + short
                half = -(-(length - right + left) // 2)
                cut = min(max(left - half + 1, 0), windows)
                for first, last, start, end in ((0, cut, left - half, right), (cut, windows, left, right + half)):
                    if first < last:
                        stop = last + length - 1
                        keys = slice_hashes(running, np.array([start, first]), np.array([end, stop])).view(np.int64)
                        rows.append(
                            (anchor, content, copies, first, *keys.tolist(), last - first, data[first:stop], start - first, end - first)
                        )
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [()] * len(types)
            fields = [part.split()[0] for part in _PARTS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

    return fragments.select("anchor", "content", "copies", "windows", "bytes", "left", "right").mapInArrow(run, _PARTS)


def _search_groups(fragments: DataFrame, length: int) -> DataFrame:
    """Like ``_search``, for groups of any size."""
    sizes = fragments.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size"), F.count("*").alias("rows"))
    large = materialize(sizes.filter(F.col("size") > SEARCH_BYTES).filter("rows > 1").select("anchor"), "large-groups")
    if large.isEmpty():
        return _search(fragments, length)
    # A row that the table of documents repeats gives its examples more than once.
    divided = fragments.join(large, "anchor", "left_semi").dropDuplicates(["anchor", "content"])
    parts = materialize(_divide(divided, length), "fragment-parts")
    # Equal parts become one, so a passage that is the same everywhere ends as a single row.
    same = [F.first(name).alias(name) for name in ("windows", "bytes", "left", "right")]
    merged = parts.groupBy("part_anchor", "part_content").agg(F.sum("copies").alias("copies"), *same)
    merged = merged.withColumnsRenamed({"part_anchor": "anchor", "part_content": "content"})
    found = _search_groups(materialize(merged, "merged-parts"), length)
    found = found.withColumnsRenamed({"anchor": "part_anchor", "content": "part_content"})
    moved = F.transform("repeats", lambda run: F.struct((run["first"] + F.col("at")).alias("first"), (run["last"] + F.col("at")).alias("last")))
    of_parts = parts.join(found, ["part_anchor", "part_content"]).select("anchor", "content", moved.alias("repeats"))
    return _search(fragments.join(large, "anchor", "left_anti"), length).unionByName(of_parts)


def _with_repeats(documents: DataFrame, length: int) -> DataFrame:
    """``document, repeats``: the documents as structs with their repeated spans."""
    ship_package(documents.sparkSession)
    keyed = _keyed(documents)
    cut = materialize(_cut_fragments(keyed.filter(F.octet_length("text") >= length), length), "fragments")
    shared = (
        cut.groupBy("anchor")
        .agg(
            F.count("*").alias("met"),
            (F.min("content") == F.max("content")).alias("single"),
        )
        .filter("met > 1")
        .select("anchor", "single")
    )
    # With a table on both sides, Spark can split the rows of a very common anchor between tasks.
    shared = materialize(shared, "shared-anchors")
    candidates = materialize(cut.join(shared, "anchor"), "shared-fragments")

    searched = candidates.filter("not single")
    example = F.min(F.struct("passage_row", "start", "windows")).alias("example")
    wanted = searched.groupBy("anchor", "content").agg(F.count("*").alias("copies"), example).select(
        "anchor", "content", "copies", "example.*"
    )
    nowhere = F.lit(None).cast("int")
    fragments = materialize(_fragment_bytes(keyed, wanted, length), "fragment-bytes")
    found = _search_groups(fragments.withColumns({"left": nowhere, "right": nowhere}), length)
    spans = (
        candidates.filter("single")
        .select("passage_text", F.struct("start", (F.col("start") + F.col("windows") - 1).alias("last")).alias("span"))
        .unionByName(
            searched.join(found, ["anchor", "content"])
            .select("passage_text", "start", F.explode("repeats").alias("run"))
            .select(
                "passage_text",
                F.struct(
                    (F.col("start") + F.col("run.first")).alias("start"), (F.col("start") + F.col("run.last")).alias("last")
                ).alias("span"),
            )
        )
    )
    by_text = spans.groupBy("passage_text").agg(F.collect_set("span").alias("repeats"))
    return keyed.select("document", "passage_text").join(by_text, "passage_text", "left").select("document", "repeats")

def repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """The documents with ``repeats``, the byte spans covered by strings that start elsewhere too.

    A string counts if all its ``length`` bytes also start at any other place,
    in this document or another; strings never cross documents.  ``repeats``
    is an array of ``first, last`` windows, null where nothing repeats.  Null
    and short texts repeat nothing.  ``length`` must be at least 32.
    """
    return _with_repeats(documents.drop("repeats"), length).select("document.*", "repeats")


def _merged(repeats: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by the given runs of windows."""
    spans: list[tuple[int, int]] = []
    for start, last in sorted((run["start"], run["last"]) for run in repeats or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((start, last + length))
    return spans


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def document_passages(spark: SparkSession, data_dir: str, length: int = PASSAGE_BYTES) -> DataFrame:
    """What each document loses to repeated passages, and a checksum of what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(*(column.to_pylist() for column in batch.columns)):
                data, spans = (text or "").encode(), _merged(repeats, length)
                kept = _without(data, spans)
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id, len(data), len(data) - len(kept), len(spans), digest))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    passages = repeated_passages(read_documents(spark, data_dir).select("doc_id", "text"), length)
    return passages.select("doc_id", "text", "repeats").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def remove_passages(documents: DataFrame, length: int = PASSAGE_BYTES, most_words: int = 0) -> DataFrame:
    """The documents without their repeated passages, and without those of which nothing is left.

    Passages shorter than ``PASSAGE_BYTES`` go only if they have more than
    ``most_words`` words.  Only whole characters are cut out.  Other columns stay as they are; a
    document that was null or empty before stays too.
    """

    @F.udf("string", useArrow=True)
    def shorten(text: str | None, repeats: list | None) -> str | None:
        if text is None:
            return None
        data = text.encode()
        spans = []
        for start, end in _merged(repeats, length):
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while end < len(data) and end > start and data[end] & 0xC0 == 0x80:
                end -= 1
            if end - start >= PASSAGE_BYTES or len(data[start:end].split()) > most_words:
                spans.append((start, end))
        return _without(data, spans).decode()

    found = _with_repeats(documents, length)
    # Texts without repeats are not sent to Python.
    touched = F.when(F.col("repeats").isNotNull(), F.col("document.text"))
    shortened = found.withColumn("shortened", F.coalesce(shorten(touched, "repeats"), "document.text"))
    left = shortened.filter(F.col("shortened").eqNullSafe(F.col("document.text")) | (F.trim("shortened") != ""))
    return left.select(
        *(
            F.col("shortened").alias(name) if name == "text" else F.col(f"document.`{name}`").alias(name)
            for name in documents.columns
        )
    )
