"""Whole columns of text as flat byte arrays, and word hashes computed on them with numpy.

Arrow hands a task its strings as one byte buffer with offsets.  Working on
that buffer keeps the cost per word at a few nanoseconds and never builds a
Python object per word.  Every function here is a small pure helper for use
inside ``mapInArrow``; partitioning and shuffling stay with Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes handled at a time: temporaries of eight bytes per text byte then stay
# within the processor's caches, and a worker that is used again holds little.
# One longer text forms a block of its own.
BLOCK_BYTES = 1 << 18

# Odd multiplier of the polynomial byte hash; its inverse modulo 2**64 exists.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class TextBlock:
    """Texts ``first .. first + len(offsets) - 1`` of a column as bytes with offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a string column into blocks of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        before = 0
        for chunk in column.chunks:
            for block in text_blocks(chunk, block_bytes):
                yield TextBlock(before + block.first, block.data, block.offsets)
            before += len(chunk)
        return
    column = column.cast(pa.large_string()).fill_null("")
    count = len(column)
    if not count:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + count + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    start = 0
    while start < count:
        end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
        end = min(max(end, start + 1), count)
        yield TextBlock(start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * BLOCK_BYTES)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte-hash multiplier and of its inverse, at least ``size`` of each.

    Those for ordinary blocks are kept; a very long text does not leave its own behind.
    """
    return _block_powers() if size <= 2 * BLOCK_BYTES else _powers(size)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash before each byte; differences give the hash of any slice."""
    up, _ = powers(len(data) + 1)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=running[1:])
    return running


def slice_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``data[start:end]``, equal for equal bytes wherever they stand."""
    _, down = powers(len(running))
    return mix((running[ends] - running[starts]) * down[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LOWER = _lower_table()


def separators(extra: bytes = b"") -> np.ndarray:
    """Lookup table that is true for the bytes that end a word."""
    table = np.zeros(256, bool)
    table[list(WHITE_SPACE + extra)] = True
    return table


_SPACES = separators()


@dataclass(frozen=True)
class WordBlock:
    """Word hashes of a block; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.

    ``stems`` holds the hashes of the words' first bytes, ``starts`` and
    ``ends`` their byte positions in the block.
    """

    hashes: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_hashes(block: TextBlock, separator: np.ndarray = _SPACES, lower: bool = True, stem_bytes: int = 0) -> WordBlock:
    """Hash every word of every text; words never run across texts.

    ``lower`` folds A-Z, so that only ASCII case is ignored.  With
    ``stem_bytes``, the first so many bytes of each word are hashed as well.
    """
    data = _LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = block.offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] |= inside[borders + 1]
    ends[borders - 1] |= inside[borders]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(ends) + 1
    running = prefix_hashes(data)
    hashes = slice_hashes(running, starts, stops)
    stems = slice_hashes(running, starts, np.minimum(starts + stem_bytes, stops)) if stem_bytes else hashes[:0]
    return WordBlock(hashes, stems, np.searchsorted(starts, block.offsets), starts, stops)


def text_of_item(offsets: np.ndarray) -> np.ndarray:
    """Index of the text that owns each item, from the texts' item offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingle_hashes(words: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words with the texts' offsets into them.

    A text with fewer words, but at least one, has its whole word sequence as
    its single shingle; a text without words has none.  Repeats are kept.
    """
    counts = np.diff(words.offsets)
    total = len(words.hashes)
    sums = np.zeros(total, np.uint64)
    multiplier = 1
    for step in range(size):
        multiplier = multiplier * _BASE % (1 << 64)
        if step < total:
            sums[: total - step] += words.hashes[step:] * np.uint64(multiplier)
    left = np.repeat(words.offsets[1:], counts) - np.arange(total)
    whole = left >= size
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        start, end = words.offsets[text], words.offsets[text + 1]
        value, multiplier = int(end - start), 1
        for word in words.hashes[start:end]:
            multiplier = multiplier * _BASE % (1 << 64)
            value = (value + int(word) * multiplier) % (1 << 64)
        sums[start] = value
        whole[start] = True
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mix(sums[whole]), kept[words.offsets]
