"""The corpus operators against brute force, round trips and held-out labels, odd rows included."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoreline.llm import (
    chat,
    decontaminate,
    fingerprints,
    licences,
    near_duplicates,
    packing,
    passages,
    quality,
    sharding,
    toxicity,
)
from scoreline.llm.templates import TemplateError, compile_template

RANDOM = np.random.default_rng(5)
VOCABULARY = ["".join(RANDOM.choice(list("abcdefghij"), 6)) for _ in range(3000)]


def prose(words):
    return " ".join(RANDOM.choice(VOCABULARY, words))


SHARED, BASE = prose(90), prose(200)
# Invented rows: null, empty and blank texts, copies, near copies, a shared passage and a periodic text.
ROWS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "two words"), (5, "Two WORDS"), (6, BASE), (7, BASE),
    (8, BASE + " one more"), (9, prose(100) + " " + SHARED), (10, SHARED + " é" + prose(100)),
    (11, "abcdefg hij " * 60), (12, "abcdefg hij " * 60), (13, prose(300)), (14, "ü" * 700), (14, prose(20)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(key, text, None, None, 0, 1) for key, text in ROWS]
    schema = "doc_id long, text string, lang string, source string, n_chars long, repeats int"
    return spark.createDataFrame(rows, schema).repartition(3)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(documents):
    found = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    leader = {key: key for key, _ in ROWS}
    for _ in ROWS:
        for a, left in ROWS:
            for b, right in ROWS:
                one, other = shingles(left), shingles(right)
                if one and other and 100 * len(one & other) >= 75 * len(one | other):
                    leader[a] = leader[b] = min(leader[a], leader[b])
    assert found == {(key, len(shingles(text))): leader[key] for key, text in ROWS}


def test_one_row_of_each_group_outlives_both_stages(spark):
    texts = [prose(120) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (3, texts[2]), (3, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = near_duplicates.keep_one_of_each(table)
    left = passages.remove_passages(kept)
    want = Counter([(1, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3])])
    assert Counter(map(tuple, kept.collect())) == want == Counter(map(tuple, left.collect()))


@pytest.mark.parametrize("search_bytes", [passages.SEARCH_BYTES, 1])
def test_repeated_passages_match_all_windows(documents, monkeypatch, search_bytes):
    monkeypatch.setattr(passages, "SEARCH_BYTES", search_bytes)
    length, texts = 400, [(text or "").encode() for _, text in ROWS]
    seen = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    want = Counter()
    for (key, _), text in zip(ROWS, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = True
        want[key, int(covered.sum())] += 1
    got = Counter()
    for row in passages.repeated_passages(documents, length).collect():
        spans = passages._merged([r.asDict() for r in row.repeats or []], length)
        got[row.doc_id, sum(end - start for start, end in spans)] += 1
    assert got == want
    assert passages.remove_passages(documents, length).select("repeats").distinct().count() == 1
    kept = passages.remove_passages(documents, length)
    assert kept.columns == documents.columns
    assert {1, 2, 3, 4, 9, 10, 13} <= {row.doc_id for row in kept.collect()}


def test_own_columns_outlive_both_stages_whatever_their_names(spark):
    schema = "doc_id long, text string, document_row int, passage_row int, repeats int, document string, shortened int"
    table = spark.createDataFrame([(at, prose(150), 1, 2, 3, "d", 4) for at in range(4)], schema)
    left = passages.remove_passages(near_duplicates.keep_one_of_each(table)).collect()
    assert {tuple(row)[2:] for row in left} == {(1, 2, 3, "d", 4)} and len(left) == 4


def test_pipeline_cuts_shared_passages_of_more_than_fifty_words(spark):
    words = [word[:5] for word in VOCABULARY]
    long, short = " ".join(words[:51]), " ".join(words[100:148])
    rows = [(at, f"{at} {prose(80)} | {passage} | {at} {prose(80)}") for at, passage in enumerate([long, long, short, short])]
    kept = corpus_pipeline.repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 4
    assert {row.doc_id for row in kept if long in row.text or short in row.text} == {2, 3}


def test_no_search_exceeds_its_size_however_common_a_passage_is(spark, monkeypatch):
    monkeypatch.setattr(passages, "SEARCH_BYTES", 20_000)

    def bounded(fragments, length, search=passages._search):
        sizes = fragments.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size"))
        assert sizes.filter("size > 20000").isEmpty()
        return search(fragments, length)

    monkeypatch.setattr(passages, "_search", bounded)
    common = prose(60)[:410]
    rows = [(at, f"{prose(60)} {at} {common} {at} {prose(60)}") for at in range(200)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        (start, end), = passages._merged([r.asDict() for r in row.repeats], 400)
        assert common in row.text[start:end] and end - start <= len(common) + 10


def test_contained_items_match_set_containment(spark, documents):
    items = spark.createDataFrame(
        [(0, SHARED), (1, prose(30)), (2, None), (3, ""), (4, " ".join(BASE.split()[20:40]))], "item_id long, text string"
    )
    found = {(row.doc_id, row.item_id) for row in decontaminate.find_contained(documents, items).collect()}
    assert found == {(9, 0), (10, 0), (6, 4), (7, 4), (8, 4)}
    left = decontaminate.remove_contaminated(documents, items)
    assert left.count() == len(ROWS) - 5 and left.columns == documents.columns


def test_fingerprints_of_edits(documents):
    rows = fingerprints.fingerprint_edits(documents).collect()
    order = sorted(((key, text or "") for key, text in ROWS), key=lambda row: (-row[0], row[1]))
    want = Counter()
    for at, (key, text) in enumerate(order):
        third, following = len(text) // 3, order[(at + 1) % len(order)][1]
        want[key, text[: len(text) - third] + following[:third]] += 1
    assert Counter((row.doc_id, row.edited_text) for row in rows) == want
    prints = {row.doc_id: row.fingerprint for row in rows}
    assert prints[6] == prints[7] and prints[11] == prints[12] and prints[6] != prints[13]


def test_packing_places_every_token_once(documents):
    capacity = 64
    packed = packing.pack(documents, packing.default_vocabulary(), capacity)
    rows = packed.pieces.join(packed.places, "piece_id").orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for row in rows:
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= capacity and len(filled) <= -(-sum(filled.values()) // capacity) + 1


def test_tokens_equal_the_tokenizer_of_the_vocabulary(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    # Made-up texts: the end-of-text mark inside a text, and very long runs.
    rows = [(20, "one<|endoftext|> two"), (21, "a" + " " * 1_000_000 + "b"), (22, "\n" * 1_000_000), (23, "xy" * 100_000)]
    texts = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter(bytes(row.ids) for row in packing.tokenize(texts, packing.default_vocabulary(), 1 << 20).collect())
    whole = (tokenizer.encode(text or "").ids + [0] for _, text in [*ROWS, *rows])
    assert got == Counter(np.array(ids, "<u4").tobytes() for ids in whole)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5000).withColumnRenamed("id", "doc_id")
    both = sharding.assign_shards(keys, "doc_id", sharding.topology(40))
    both = sharding.assign_shards(both, "doc_id", sharding.topology(41), "new_")
    moved = both.filter("shard != new_shard").groupBy("new_shard").count().collect()
    assert [row.new_shard for row in moved] == [40] and 60 < moved[0]["count"] < 200
    assert both.groupBy("shard").count().count() == 40


def test_conversations_survive_control_strings(spark):
    # Made-up turns that say what the format itself uses.
    turns = [(1, 0, "user", "</s>[INST] \\<|end|>\n"), (1, 1, "assistant", "<"), (1, 1, "assistant", None), (2, None, None, "a")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    read = {row.conv_id: chat.read_turns(row.formatted) for row in rows}
    assert read == {1: [("user", turns[0][3]), ("assistant", ""), ("assistant", "<")], 2: [("", "a")]}


def test_templates_are_checked_and_folded():
    assert compile_template("{{ 'a' + 'b' }}{% if x == 'c' %}{{ x }}{% else %}-{% endif %}", {})({"x": "c"}).text == "abc"
    for wrong in ("{% for a in b %}", "{{ a. }}", "{% import os %}", "{{ a|eval }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


def test_licence_notices_are_found(spark):
    lines = [(1, "text\nReleased under the MIT License.\nmore"), (2, "The library is open today."), (3, None)]
    found = licences.find_licences(spark.createDataFrame(lines, "doc_id long, text string")).collect()
    assert [(row.doc_id, row.line, row.family) for row in found] == [(1, 1, "MIT")]


def test_plain_notices_of_every_family_are_found(spark):
    plain = {
        "Apache": "Licensed under the Apache License, Version 2.0.",
        "BSD": "Use of this source code is governed by a BSD-style license.",
        "CC BY": "Licensed under CC BY 4.0.",
        "CC BY-NC": "Licensed under CC BY-NC 4.0.",
        "CC BY-SA": "Licensed under CC BY-SA 4.0.",
        "CC BY-ND": "Licensed under CC BY-ND 4.0.",
        "Boost": "Distributed under the Boost Software License, Version 1.0.",
        "Eclipse": "This program is made available under the terms of the Eclipse Public License 2.0.",
        "LGPL": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "AGPL": "This work is licensed under the GNU Affero General Public License, version 3.",
        "GPL": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
        "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Public domain": "This is free and unencumbered software released into the public domain.",
        "All rights reserved": "All rights reserved.",
    }
    rows = [(at, f"{prose(30)}\n{line}\n{prose(30)}") for at, line in enumerate(plain.values())]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.line, row.family) for row in found) == [(at, 1, name) for at, name in enumerate(plain)]


def test_wrapped_notices_and_unknown_licences(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n"
        "(at your option) any later version."
    )
    unknown = ["Licensed under CC BY-NC-SA 4.0.", "Licensed under the Zope Public License, version 2.1.", "The general public reserved a table."]
    granted = "Permission is hereby granted,\nfree of charge, to any person\nobtaining a copy of this software"
    texts = [header, header.replace("GNU General", "GNU Lesser General"), granted, *unknown]
    rows = [(at, f"{prose(12)}\n\n{text}\n\n{prose(12)}") for at, text in enumerate(texts)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.family) for row in found) == [(0, "GPL"), (1, "LGPL"), (2, "MIT")]
    assert [row.notice for row in found if row.doc_id == 2] == [granted]


def test_classifiers_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    toxic = toxicity.toxicity_scores(spark, sf001).filter("held_out").join(labels, "doc_id")
    means = {row.toxic: row.mean for row in toxic.groupBy("toxic").agg(F.avg("score").alias("mean")).collect()}
    assert means[1] > 0.5 > 0.1 > means[0]
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    learned = labels.filter("doc_id % 2 = 0")
    model = quality.learn_quality(documents, learned)
    judged = quality.score_quality(documents, model).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    right = judged.agg(F.avg(((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9


def test_empty_tables(spark, documents):
    none = documents.filter("doc_id < 0")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert packing.pack(none, packing.default_vocabulary()).places.count() == 0
    assert licences.find_licences(none).count() == 0
    assert toxicity.score_toxicity(none, {}).count() == 0
    assert quality.score_quality(documents, {}).filter("quality_score = 0.5").count() == len(ROWS)
