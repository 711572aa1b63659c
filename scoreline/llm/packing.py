"""Packing tokenised documents into fixed-length training sequences.

How well documents pack depends only on how many there are of each length, and
there are at most as many lengths as a sequence has tokens.  The search thus
runs on that small table of counts, however large the corpus is.  It fills one
sequence at a time around the longest document left, looking at the fillings
that no other filling dominates, and gives up branches whose waste already
rules out an improvement (bin completion).  The plan it finds says how often to
use each combination of lengths; documents then take their places by their
number among those of equal length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.tables import number_rows, read_documents
from scoreline.session import materialize, ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.json"
# The fast encoder overflows or slows down without bound on longer runs of white space or of other characters.
LONGEST_RUN = 10_000

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Packing(NamedTuple):
    """``pieces``: ``piece_id, doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit).

    ``places``: ``piece_id, sequence_id, offset``.
    """

    pieces: DataFrame
    places: DataFrame


def byte_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token ids by the tokens' bytes, from the JSON file of a byte-level BPE tokenizer.

    The file writes each byte as one printable character: printable Latin-1
    bytes as themselves and the others, in order, from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}
    model = json.loads(vocabulary)
    special = {token["content"] for token in model["added_tokens"]}
    return {
        bytes(byte_of[char] for char in token): number
        for token, number in model["model"]["vocab"].items()
        if token not in special
    }


def token_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a text as the tokenizer in the JSON file gives them.

    A faster encoder with the same merges takes most texts.  Those that hold
    an added token, such as the end-of-text mark, or a very long run go to the
    tokenizer itself, which is loaded when the first of them comes up.
    """
    import tiktoken

    fast = tiktoken.Encoding(
        "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_ranks(vocabulary), special_tokens={}
    )
    added = [token["content"] for token in json.loads(vocabulary)["added_tokens"]]

    @cache
    def whole():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(vocabulary)

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or _has_long_run(text):
            return whole().encode(text).ids
        return fast.encode_ordinary(text)

    return encode


def _has_long_run(text: str) -> bool:
    return len(text) > LONGEST_RUN and any(
        run.end() - run.start() > LONGEST_RUN for run in re.finditer(r"\s+|\S+", text)
    )


def tokenize(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each whole text and an end mark, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder.  A
    null text counts as empty and gives the end mark alone.  The vocabulary is
    read once, on the driver, and broadcast.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield _pieces(batch.slice(start, 1000), encode, capacity)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pieces(batch: pa.RecordBatch, encode: Callable[[str], list[int]], capacity: int) -> pa.RecordBatch:
    rows: list[tuple] = []
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
        ids = np.append(np.array(encode(text or ""), "<u4"), np.uint32(END_OF_DOCUMENT))
        start, piece = 0, 0
        while start < len(ids):
            length = (len(ids) - start) % capacity or capacity
            rows.append((doc_id, piece, start, length, ids[start : start + length].astype("<u4").tobytes()))
            start, piece = start + length, piece + 1
    columns = zip(*rows) if rows else ([], [], [], [], [])
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    names = ["doc_id", "piece", "start", "length", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def fillings(counts: np.ndarray, space: int, most_waste: int, most: int = 4, most_tried: int = 64) -> list[tuple[int, ...]]:
    """The best undominated sets of available lengths for ``space``, least waste first.

    A filling is dominated if two of its lengths could be swapped for one
    available length of the same sum, or if another length still fits.  Bit
    ``n`` of ``sums[i]`` says whether the ``i`` shortest lengths can add up to
    ``n``, so only sets of the wanted sum are ever built.  The first one found
    is never dominated, as sets with longer lengths come first; of the others
    for the least waste, ``most_tried`` are looked at.
    """
    lengths = [int(n) for n in np.flatnonzero(counts[: space + 1])]
    copies = [min(int(counts[n]), space // n) for n in lengths]
    sums, within = [1], (1 << (space + 1)) - 1
    for length, number in zip(lengths, copies):
        reached, step = sums[-1], 1
        while number:
            step = min(step, number)
            reached |= (reached << (length * step)) & within
            number, step = number - step, step * 2
        sums.append(reached)

    def sets(last: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        while sums[last] >> total & 1:
            last -= 1
            length = lengths[last]
            for number in range(min(copies[last], total // length), 0, -1):
                if sums[last] >> (total - number * length) & 1:
                    for others in sets(last, total - number * length):
                        yield (length,) * number + others

    fullest = sums[-1].bit_length() - 1
    if space - fullest > most_waste:
        return []
    # Less full sets follow only if they leave no room for another length.
    found: list[tuple[int, ...]] = []
    shortest = lengths[0] if lengths else space + 1
    least = max(space - most_waste, space - shortest + 1, 0)
    candidates = (chosen for total in range(fullest, least - 1, -1) for chosen in sets(len(lengths), total))
    for chosen in islice(candidates, most_tried):
        if not _merges(counts, chosen):
            found.append(chosen)
            if len(found) == most:
                break
    return found


def _merges(counts: np.ndarray, chosen: tuple[int, ...]) -> bool:
    return any(
        a + b < len(counts) and counts[a + b] > chosen.count(a + b)
        for at, a in enumerate(chosen)
        for b in chosen[at + 1 :]
    )


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and how often to use each, always adding the longest document that fits."""
    counts, plan = counts.copy(), []
    while counts.any():
        left, chosen = capacity, []
        while len(fits := np.flatnonzero(counts[: left + 1])):
            length = int(fits[-1])
            repeat = min(int(counts[length]), left // length)
            chosen += [length] * repeat
            counts[length] -= repeat
            left -= length * repeat
        times = 1 + min(int(counts[n]) // chosen.count(n) for n in set(chosen))
        for n in chosen:
            counts[n] -= times - 1
        plan.append((tuple(chosen), times))
    return plan


def complete_bins(counts: np.ndarray, capacity: int, most_steps: int = 10_000) -> list[tuple[tuple[int, ...], int]]:
    """A plan with as few sequences as the search finds, for ``counts[length]`` documents of each length.

    The best-fit plan is the first incumbent.  The search stops once the
    sequences reach the lower bound that the total length sets, or after
    ``most_steps`` choices of a filling in all; best fit then completes the
    plan at hand.  A choice covers all sequences that can be filled alike, so
    their number hardly depends on that of the documents.
    """
    total = int(np.arange(len(counts)) @ counts)
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    used = sum(times for _, times in best)
    stack: list[tuple[np.ndarray, tuple, int, int]] = [(counts.copy(), (), 0, 0)]
    steps = 0
    while stack and used > least:
        left, plan, bins, waste = stack.pop()
        steps += 1
        if steps > most_steps or not left.any():
            rest = best_fit(left, capacity)
            bins += sum(times for _, times in rest)
            if bins < used:
                used, best = bins, _unlink(plan) + rest
            if steps > most_steps:
                break
            continue
        spare = (used - 1) * capacity - total - waste
        if spare < 0:
            continue
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        options = fillings(left, capacity - longest, min(spare, capacity))
        left[longest] += 1
        for option in reversed(options):
            chosen = (longest, *option)
            gap = capacity - sum(chosen)
            times = min(int(left[n]) // chosen.count(n) for n in set(chosen))
            if gap:
                times = min(times, max(1, spare // gap))
            rest = left.copy()
            for n in chosen:
                rest[n] -= times
            stack.append((rest, (plan, (chosen, times)), bins + times, waste + gap * times))
    return best


def _unlink(plan: tuple) -> list[tuple[tuple[int, ...], int]]:
    steps = []
    while plan:
        plan, step = plan
        steps.append(step)
    return steps[::-1]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of first number, first sequence and offset, sorted by number."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            slots.setdefault(length, []).append((first, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    return {length: np.array(rows) for length, rows in slots.items()}


def pack(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> Packing:
    """Tokenise the documents and give every piece its place in a sequence."""
    tokens = tokenize(documents, vocabulary_path, capacity)
    pieces = materialize(tokens.withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = _slots(complete_bins(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            numbers = batch.column("number").to_numpy()
            sequences, offsets = np.zeros_like(numbers), np.zeros_like(numbers)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                table = slots[int(length)]
                slot = table[np.searchsorted(table[:, 0], numbers[rows], side="right") - 1]
                sequences[rows] = slot[:, 1] + numbers[rows] - slot[:, 0]
                offsets[rows] = slot[:, 2]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece_id"), pa.array(sequences), pa.array(offsets)],
                ["piece_id", "sequence_id", "offset"],
            )

    numbered = number_rows(pieces.select("piece_id", "length"), ["length"], ["piece_id"], "number", "piece-numbers")
    places = numbered.select("piece_id", "length", F.col("number").cast("long")).mapInArrow(
        place, "piece_id long, sequence_id long, offset long"
    )
    return Packing(pieces, places)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document."""
    packing = pack(read_documents(spark, data_dir), default_vocabulary())
    digests = packing.pieces.select(
        "piece_id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return digests.join(packing.places, "piece_id").drop("piece_id")


def packed_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """The sequences themselves: every piece with its token ids and its place."""
    packing = pack(documents, vocabulary_path)
    return packing.pieces.join(packing.places, "piece_id").drop("piece_id")
