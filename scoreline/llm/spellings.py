"""Grouping words of a corpus that differ by one letter, to fold misspellings into their usual form.

Two words that differ by one inserted, deleted or replaced letter share their
first half or their second half, so every word is posted under both.  The
words posted together are searched with a bit-sliced index: for every position
and letter, a bitset tells which words have that letter there.  Reading a word
letter by letter, a few operations on whole bitsets keep track of all words
that match so far without an error and with one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.tables import ascii_lower, whole_groups
from scoreline.session import materialize, ship_package

# Basic Latin letters and the upper half of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
# A word is a variant of a near word that is so many times as frequent.
FORM_RATIO = 10
# Words of a posting list that are searched together; longer lists are dealt out in parts.
LIST_WORDS = 1 << 14
# Short lists are searched together up to this many words.
BLOCK_WORDS = 512
# 64-bit words that one state of the search holds at most, for all words read at a time.
STATE_WORDS = 1 << 17

_GROUP = ["shorter", "by_end", "half", "stored_part", "asked_part"]


def letter_runs(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, word`` for every maximal run of at least ``least_letters`` Latin letters.

    Only A-Z are lower-cased.  Null and empty texts have no runs.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("run")).select("doc_id", ascii_lower("run").alias("word"))


def _postings(vocabulary: DataFrame) -> DataFrame:
    """Each word under its first and second half, once for each length that the shorter word of a pair can have."""
    length = F.char_length("word")
    posted = (
        vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
        .filter("shorter >= 0")
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
    )
    first, second = "shorter div 2", "shorter - shorter div 2"
    half = F.expr(f"if(by_end, right(word, int({second})), left(word, int({first})))")
    posted = posted.withColumn("half", F.xxhash64("shorter", "by_end", half))
    long = (
        posted.groupBy("half")
        .count()
        .filter(F.col("count") > LIST_WORDS)
        .select("half", F.ceil(F.col("count") / LIST_WORDS).cast("int").alias("parts"))
    )
    # Every part of a long list is searched for the words of every part.
    dealt = """
        transform(sequence(0, parts - 1), other -> if(other = part,
            array(struct(part as stored_part, part as asked_part, true as stored, true as asked)),
            array(struct(part as stored_part, other as asked_part, true as stored, false as asked),
                  struct(other as stored_part, part as asked_part, false as stored, true as asked))))"""
    return (
        posted.join(long, "half", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
        .select("word", "n", "shorter", "by_end", "half", F.explode(F.flatten(F.expr(dealt))).alias("place"))
        .select("word", "n", "shorter", "by_end", "half", "place.*")
    )


def _packed(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as bitsets of 64-bit words."""
    width = -(-flags.shape[1] // 64) * 8
    packed = np.zeros((len(flags), width), np.uint8)
    bits = np.packbits(flags, axis=1, bitorder="little")
    packed[:, : bits.shape[1]] = bits
    return packed.view("<u8")


class _PositionIndex:
    """Bitsets of the stored words by position and letter, made as the search reaches a position."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def having(self, position: int, wanted: np.ndarray) -> np.ndarray:
        """For each wanted letter, the words that have it at ``position``."""
        if position not in self.known:
            self.known.pop(position - 3, None)
            found, codes = np.unique(self.letters[:, position], return_inverse=True)
            sets = _packed(codes[None, :] == np.arange(len(found) + 1)[:, None])
            self.known[position] = found, sets
        found, sets = self.known[position]
        at = np.searchsorted(found, wanted)
        at[at == len(found)] = 0
        return sets[np.where(found[at] == wanted, at, len(found))]


def _near(
    index: _PositionIndex, lengths: np.ndarray, own: np.ndarray, asked: np.ndarray, size: int, shorter: int, by_end: bool
) -> np.ndarray:
    """Bitsets of the stored words that differ by one letter from each asked word.

    ``own`` holds the words of each asked word's posting list, ``size`` the
    length of all asked words.  ``exact`` are the words that begin with the
    letters read so far; the others have one letter replaced, one more or one
    fewer.  Pairs that share their first half count there only.
    """
    exact, same_half = own, own
    replaced = np.zeros_like(own)
    fewer = np.zeros_like(own)
    more = own
    for position in range(size):
        letter = asked[:, position]
        here = index.having(position, letter)
        if size == shorter:
            replaced = (replaced & here) | (exact & ~here)
            more = more & index.having(position + 1, letter)
        elif position:
            fewer = (fewer & index.having(position - 1, letter)) | exact
        else:
            fewer = exact
        exact = exact & here
        if size == shorter:
            more = more | exact
        if position + 1 == shorter // 2:
            same_half = exact
    short, long = _packed((lengths == shorter)[None, :]), _packed((lengths == shorter + 1)[None, :])
    near = (replaced & short) | (more & long) if size == shorter else fewer & short
    return near & ~same_half if by_end else near & same_half


def _search_block(table: pa.Table, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``word, n_near, near_word, near_n`` of the asked words of some posting lists of one kind."""
    words, counts = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    shorter, by_end = table["shorter"][0].as_py(), table["by_end"][0].as_py()
    stored, asked = (table[name].to_numpy(zero_copy_only=False).astype(bool) for name in ("stored", "asked"))
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    lengths = np.array([len(word) for word in words])
    # No letter has this number, so nothing matches behind the end of a word.
    letters = np.full((len(words), shorter + 2), 0x110000, np.uint32)
    letters[np.arange(shorter + 2) < lengths[:, None]] = points

    # The most frequent word comes first, so the lowest bit of a result is the best near word.
    order = np.array(sorted(np.flatnonzero(stored), key=lambda at: (-counts[at], words[at])), np.int64)
    if not len(order):
        return
    members = _packed(groups[order][None, :] == np.arange(groups[-1] + 1)[:, None])
    step = max(1, STATE_WORDS // members.shape[1])
    for size in (shorter, shorter + 1):
        rows = np.flatnonzero(asked & (lengths == size))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            near = _near(
                _PositionIndex(letters[order]), lengths[order], members[groups[part]], letters[part], size, shorter, by_end
            )
            found = near.any(1)
            part, near = part[found], near[found]
            column = (near != 0).argmax(1)
            lowest = near[np.arange(len(near)), column]
            best = order[column * 64 + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words[part], pa.string()),
                    pa.array(np.bitwise_count(near).sum(1, dtype=np.int64)),
                    pa.array(words[best], pa.string()),
                    pa.array(counts[best]),
                ],
                ["word", "n_near", "near_word", "near_n"],
            )


def _search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, cuts in whole_groups(batches, _GROUP):
        sizes = np.diff(cuts)
        kinds = np.stack([table[name].to_numpy(zero_copy_only=False)[cuts[:-1]] for name in ("shorter", "by_end")], 1)
        first = 0
        for at in range(1, len(cuts)):
            last = at == len(sizes) or (kinds[at] != kinds[first]).any()
            if last or cuts[at + 1] - cuts[first] > BLOCK_WORDS:
                # A word alone in its list has no near word there.
                if cuts[at] - cuts[first] > at - first:
                    groups = np.repeat(np.arange(at - first), sizes[first:at])
                    yield from _search_block(table.slice(cuts[first], cuts[at] - cuts[first]), groups)
                first = at


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near_word, near_n`` for each word of ``word, n`` that others differ from by one letter.

    Letters are code points.  ``near_word`` is the near word with the largest
    ``n``, the first in code-point order if several have it.  Words must be
    distinct and not null.
    """
    ship_package(vocabulary.sparkSession)
    found = (
        _postings(vocabulary)
        .repartition("half", "stored_part", "asked_part")
        .sortWithinPartitions(*_GROUP)
        .mapInArrow(_search_lists, "word string, n_near long, near_word string, near_n long")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.near_word", (-F.col("best.rank")).alias("near_n")
    )


def spelling_variants(words: DataFrame, least_count: int = 2, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Word forms of a table with one row per occurrence of a ``word``.

    Returns ``word, form, root, n, n_near, form_n`` for each word that occurs
    at least ``least_count`` times.  ``form`` is its most frequent near word,
    if that occurs ``form_ratio`` times as often, else null; ``root`` is where
    the forms lead in the end, the word itself if it has none.  Null words
    count for nothing, an empty table gives an empty result.
    """
    if form_ratio < 2:
        raise ValueError("form_ratio must be at least 2, or forms could lead in circles")
    counted = words.filter("word is not null").groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counted.filter(F.col("n") >= least_count), "vocabulary")
    frequent = F.col("near_n") >= F.col("n") * form_ratio
    forms = materialize(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word",
            F.when(frequent, F.col("near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step multiplies the count, so the largest count bounds the number of steps.
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps = int(math.log(most, form_ratio)) + 1
    onward = forms.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = forms.withColumn("root", F.coalesce("form", "word"))
    for _ in range(1, steps):
        rooted = rooted.join(onward, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
