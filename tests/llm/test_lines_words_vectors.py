"""Shared lines, spelling variants and hard negatives against brute force, odd rows included."""

import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.llm import hard_negatives, shared_lines, spellings

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FOOTER, NOTICE = "The footer that very many of these pages hold, É included", "x" * 39 + "é"
# Invented rows: null and empty texts, repeated ids and rows, case and white space at the ends, a line twice in one text.
LINED = [
    (1, f"first\n  {FOOTER}\t\nlast\n"), (2, FOOTER.upper()), (3, f"{FOOTER}\n{FOOTER}\nmine"),
    (4, f"{NOTICE}\r\n{FOOTER}"), (5, None), (6, ""), (7, "\n\n"), (8, f"{NOTICE}\n\x0b{FOOTER}\x0c"), (9, f"{FOOTER}\n{FOOTER}"),
    (9, f"other text under the same id\n{FOOTER}"), (3, f"{FOOTER}\n{FOOTER}\nmine"), (None, f"no id\n{FOOTER}"),
    (10, "\n".join([*(f"line {i}" for i in range(200)), NOTICE])), (11, f"{NOTICE}"), (12, NOTICE[1:]), (13, f" {NOTICE} "),
]


def without_shared_lines(rows, least_letters, least_documents):
    holders = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip("\t\n\x0b\x0c\r ").translate(LOWER)].add(-1 if key is None else key)
    left = []
    for key, text in rows:
        own, kept = -1 if key is None else key, []
        for line in (text or "").split("\n"):
            name = line.strip("\t\n\x0b\x0c\r ").translate(LOWER)
            if len(name) < least_letters or len(holders[name]) < least_documents or max(holders[name]) == own:
                kept.append(line)
        left.append((key, text if text is None or kept == text.split("\n") else "\n".join(kept)))
    return left


def test_shared_lines_go_everywhere_but_in_the_last_document(spark):
    table = spark.createDataFrame([(*row, 7, "a") for row in LINED], "doc_id long, text string, n_dropped int, `row` string")
    left = shared_lines.drop_shared_lines(table.repartition(3))
    assert left.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(without_shared_lines(LINED, 40, 5))
    assert left.filter("n_dropped = 7 and `row` = 'a'").count() == len(LINED)


def test_bitmaps_reach_any_line_of_a_long_text(spark):
    text = "\n".join(f"line number {i} of a text" if i % 1000 else "common to all" for i in range(5001))
    table = spark.createDataFrame([(1, text), (2, "common to all")], "doc_id long, text string")
    row = shared_lines.kept_line_bitmaps(table, 5, 2).collect()[0]
    gone = [i for i in range(64 * len(row.kept_lines)) if not row.kept_lines[i // 64] >> i % 64 & 1]
    assert gone == [0, 1000, 2000, 3000, 4000, 5000] and row.n_dropped == 6


def test_digests_equal_their_sql(spark, sf0001):
    import duckdb

    database = duckdb.connect()
    database.execute(f"CREATE VIEW documents AS FROM '{sf0001}/documents.parquet'")
    want = database.execute(shared_lines.SHARED_LINE_DIGESTS_SQL).fetchall()
    assert sorted(map(tuple, shared_lines.shared_line_digests(spark, sf0001).collect())) == sorted(want)


def all_variants(words, least_count, ratio):
    counts = {word: n for word, n in Counter(words).items() if word is not None and n >= least_count}

    def near(one, other):
        if len(one) > len(other):
            one, other = other, one
        if len(one) == len(other):
            return sum(a != b for a, b in zip(one, other)) == 1
        return len(other) == len(one) + 1 and any(other[:i] + other[i + 1 :] == one for i in range(len(other)))

    neighbours = {word: [other for other in counts if near(word, other)] for word in counts}
    forms = {}
    for word, others in neighbours.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= ratio * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {
        (word, forms.get(word), root(word), n, len(neighbours[word]), counts.get(forms.get(word))) for word, n in counts.items()
    }


@pytest.mark.parametrize("list_words", [spellings.LIST_WORDS, 7])
def test_variants_match_all_pairs(spark, monkeypatch, list_words):
    monkeypatch.setattr(spellings, "LIST_WORDS", list_words)
    random = np.random.default_rng(3)
    stems = ["".join(random.choice(list("abé"), random.integers(1, 9))) for _ in range(150)]
    # Invented words: many near ones, a chain of forms, very short and very long ones, a letter beyond 16 bits.
    words = stems + stems[:40] * 11 + ["chainaa"] * 2 + ["chainab"] * 5 + ["chainbb"] * 11 + ["chainbc"] * 40
    words += ["", "z" * 3000, "z" * 3001, "z" * 2999 + "y", "\U0001d4d0bc", "abc", None, None, "ab\0", "ab"] * 2
    table = spark.createDataFrame([(word,) for word in words], "word string").repartition(3)
    found = spellings.spelling_variants(table, 2, 2)
    assert {tuple(row) for row in found.collect()} == all_variants(words, 2, 2)


def test_letter_runs_lower_only_basic_letters(spark):
    texts = [(1, "ÀBCDEFG1abcdefgh-abc"), (2, None), (3, ""), (4, "×" * 7)]
    runs = spellings.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    want = [(key, run.translate(LOWER)) for key, text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) > 6]
    assert sorted(map(tuple, runs.collect())) == sorted(want)


def all_hard_negatives(rows):
    kept = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * x) for x in vector]
            kept[key] = min(row, kept.get(key, row))
    found = set()
    for key, (label, vector) in kept.items():
        if key % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), at) for at, (_, other) in kept.items() if at != key)
        for positive, at in [pair for pair in ranked if kept[pair[1]][0] == label][:5]:
            others = [p for p in ranked if kept[p[1]][0] != label and 50 * -positive <= 100 * -p[0] <= 95 * -positive][:3]
            found |= {(key, at, rank + 1, other, -positive, -score) for rank, (score, other) in enumerate(others)}
    return found


@pytest.mark.parametrize("block_rows", [hard_negatives.BLOCK_ROWS, 50])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", 8)
    random = np.random.default_rng(8)
    centres = random.normal(size=(4, 6))
    vectors = (centres[random.integers(0, 4, 260)] + random.normal(size=(260, 6)) * 0.4).astype(np.float32).tolist()
    rows = [(at, vector, int(random.integers(0, 3))) for at, vector in enumerate(vectors)]
    # Invented odd rows: zero, short, empty, huge and incomplete vectors, equal vectors, a repeated id.
    rows += [(300, [0.0] * 6, 1), (305, vectors[0][:4], 1), (310, [], 1), (315, [1e5] * 6, 1), (316, [-9e4] * 6, 2), (320, None, 1)]
    rows += [(325, [1.0, None], 1), (330, [math.nan] * 6, 1), (335, [math.inf] * 6, 1), (340, vectors[0], None)]
    rows += [(400 + at, vectors[5], at % 3) for at in range(30)] + [(5, vectors[6], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == all_hard_negatives(rows)


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert shared_lines.drop_shared_lines(documents).count() == 0
    assert spellings.spelling_variants(spellings.letter_runs(documents)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
