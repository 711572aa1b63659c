"""Finding licence notices in documents with a trained paragraph classifier.

A sparse logistic regression per licence family over hashed words and word
pairs reads every line, and every few neighbouring lines of wrapped paragraphs.
It learns from reworded notices and, as the unknown class, from a bounded
sample of the corpus itself.  Only families count whose notices the text
resembles: it must hold most words of one of them and a word that tells the
family from its relatives.  A calibrated probability decides between these
families and the unknown class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreline.llm.linear import (
    Features,
    Ftrl,
    bounded_sample,
    calibrate,
    dense,
    margins,
    sigmoid,
    sparse,
    train_in_one_task,
    word_features,
)
from scoreline.llm.tables import read_documents
from scoreline.llm.text_arrays import TextBlock, WordBlock, separators, text_blocks, word_hashes
from scoreline.session import ship_package

# Short notices by which works state their licence, by family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ),
    "CC BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "You can redistribute it under the terms of the GNU Affero General Public License as published by the Foundation.",
    ),
    "Boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software.",
    ),
    "Eclipse": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program is made available under the terms of the Eclipse Public License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "You can redistribute it under the terms of the GNU General Public License as published by the Foundation.",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "You can redistribute it under the terms of the GNU Lesser General Public License as published by the Foundation.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Public domain": ("This is free and unencumbered software released into the public domain.",),
    "All rights reserved": ("Copyright by the author. All rights reserved.", "All rights reserved."),
}

# A notice holds one of its family's words here and none of those behind the bar.
TELLING_WORDS = {
    "AGPL": "affero",
    "All rights reserved": "reserved",
    "Apache": "apache",
    "BSD": "bsd bsd-style redistribution",
    "Boost": "boost organization",
    "CC BY": "by attribution",
    "CC BY-NC": "by-nc attribution-noncommercial",
    "CC BY-ND": "by-nd attribution-noderivatives attribution-noderivs",
    "CC BY-SA": "by-sa attribution-sharealike",
    "Eclipse": "eclipse",
    "GPL": "general | affero lesser library",
    "LGPL": "lesser",
    "MIT": "mit granted | boost organization",
    "MPL": "mozilla",
    "Public domain": "domain",
}

# Sentences that speak of licences without granting one.
OTHER_USES = (
    "You need a driving licence to rent a car.",
    "The public library is open to any person free of charge.",
    "The license plate was released under a false name.",
    "The general terms of the work are subject to version control.",
)

FEATURE_BITS = 16
CORPUS_ROWS = 2_000
WORDINGS = 60
LEAST_PROBABILITY = 0.5
LEAST_SHARED_WORDS = 0.7
# A notice may be wrapped over so many lines, each of at most so many bytes.
WRAPPED_LINES = 4
WRAPPED_BYTES = 160

_WORD_ENDS = separators(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "-"))


def _lines(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[TextBlock, np.ndarray, WordBlock, Features]]:
    """Blocks cut into lines, with the text each line belongs to and the lines' features."""
    for block in text_blocks(column):
        breaks = np.flatnonzero(block.data == 10) + 1
        offsets = np.sort(np.concatenate([block.offsets, breaks]), kind="stable")
        texts = np.searchsorted(block.offsets, offsets[:-1], side="right") - 1
        lines = TextBlock(block.first, block.data, offsets)
        words = word_hashes(lines, _WORD_ENDS)
        yield lines, texts, words, word_features(words, FEATURE_BITS, gaps=(0, 1))


def _reworded(notice: str, random: np.random.Generator, filler: list[str]) -> str:
    """The notice without some of its words, sometimes among other words."""
    words = [word for word in notice.split() if random.random() > 0.12]
    if random.random() < 0.4 and filler:
        extra = [filler[i] for i in random.integers(0, len(filler), 4)]
        words = [*extra, *words] if random.random() < 0.5 else [*words, *extra]
    return " ".join(words)


def _known_words() -> dict[str, list[np.ndarray]]:
    return {
        family: [np.unique(words.hashes) for notice in notices for _, _, words, _ in _lines(pa.array([notice]))]
        for family, notices in NOTICES.items()
    }


def _telling_words() -> dict[str, list[np.ndarray]]:
    """Hashes of the words that a family's notice holds one of, and of those that it must not hold."""
    return {
        family: [words.hashes for part in (f"{listed} |").split("|")[:2] for _, _, words, _ in _lines(pa.array([part]))]
        for family, listed in TELLING_WORDS.items()
    }


def _shared_words(line: np.ndarray, notices: list[np.ndarray]) -> float:
    """Largest share of a notice's words that the line holds."""
    return max(float(np.isin(notice, line).mean()) for notice in notices)


def _train(table: pa.Table) -> dict[str, np.ndarray]:
    random = np.random.default_rng(7)
    corpus: list[np.ndarray] = []
    known = _known_words()
    marks = np.concatenate([words for words, _ in _telling_words().values()])
    for _, _, words, features in _lines(table["text"]):
        if len(corpus) >= 4 * CORPUS_ROWS:
            break
        marked = np.concatenate([[0], np.cumsum(np.isin(words.hashes, marks))])[words.offsets]
        for at, row in enumerate(features.rows()):
            line = words.hashes[words.offsets[at] : words.offsets[at + 1]]
            # Notices that the corpus itself holds are no examples of the unknown class.
            plain = marked[at + 1] == marked[at] or max(_shared_words(line, n) for n in known.values()) < 0.5
            if len(row) and plain and len(corpus) < 4 * CORPUS_ROWS:
                corpus.append(row)
    filler = " ".join(text or "" for text in table["text"][:20].to_pylist()).split()[:500]
    texts, families = [], []
    for family, notices in NOTICES.items():
        for notice in notices:
            texts += [notice, *(_reworded(notice, random, filler) for _ in range(WORDINGS))]
            families += [family] * (WORDINGS + 1)
    texts += OTHER_USES * 10
    families += [""] * (len(OTHER_USES) * 10)
    rows = [row for _, _, _, features in _lines(pa.array(texts)) for row in features.rows()] + corpus
    families = np.array(families + [""] * len(corpus))
    order = random.permutation(len(rows))
    learn, check = order[len(order) // 5 :], order[: len(order) // 5]
    found: dict[str, np.ndarray] = {}
    for family in NOTICES:
        labels = (families == family).astype(float)
        model = Ftrl(FEATURE_BITS, rate=0.5, l1=0.5).fit([rows[i] for i in learn], labels[learn], passes=3)
        weights = model.weights()
        outputs = np.array([weights[rows[i]].sum() + model.bias for i in check])
        found |= {f"{family} {part}": values for part, values in sparse(weights).items()}
        found[f"{family} scale"] = np.array([model.bias, *calibrate(outputs, labels[check])])
    return found


def find_licences(documents: DataFrame) -> DataFrame:
    """``doc_id, line, family, probability, shared_words, notice`` for each licence notice.

    ``line`` is the notice's first line, from 0.  Null and empty texts have none; a document with
    several notices gives several rows, and repeated documents repeat them.
    """
    spark = documents.sparkSession
    ship_package(spark)
    columns = documents.select("doc_id", "text")
    model = train_in_one_task(bounded_sample(columns, "doc_id", CORPUS_ROWS), "doc_id", _train)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, known, telling, families = shared.value, _known_words(), _telling_words(), list(NOTICES)
        if not found:
            return
        weights = [dense(found[f"{name} positions"], found[f"{name} values"], FEATURE_BITS) for name in families]
        scales = np.array([found[f"{name} scale"] for name in families])
        upper = np.maximum(np.max(weights, axis=0), 0)
        # Below this sum of positive weights no family can reach the least probability.
        needed = float(np.min(-scales[:, 2] / scales[:, 1] - scales[:, 0]))
        marks = np.concatenate([words for words, _ in telling.values()])

        def judge(words: np.ndarray, features: np.ndarray) -> tuple[str, float, float] | None:
            """Family, probability and share of a notice's words, if the text is a notice."""
            alike = {}
            for at, name in enumerate(families):
                wanted, barred = telling[name]
                if np.isin(wanted, words).any() and not np.isin(barred, words).any():
                    overlap = _shared_words(words, known[name])
                    if overlap >= LEAST_SHARED_WORDS:
                        alike[at] = overlap
            if not alike:
                return None
            one, chosen = Features(features, np.array([0, len(features)])), list(alike)
            outputs = np.array([margins(weights[at], scales[at][0], one)[0] for at in chosen])
            chances = sigmoid(scales[chosen, 1] * outputs + scales[chosen, 2])
            # What no family claims is left to the unknown class.
            chances = chances / (chances.sum() + np.prod(1 - chances))
            best = int(chances.argmax())
            if chances[best] < LEAST_PROBABILITY:
                return None
            return families[chosen[best]], float(chances[best]), alike[chosen[best]]

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = []
            for lines, texts, words, features in _lines(batch.column("text")):
                running = np.concatenate([[0.0], np.cumsum(upper[features.indices], dtype=np.float64)])
                marked = np.concatenate([[0], np.cumsum(np.isin(words.hashes, marks))])
                filled, short = np.diff(words.offsets) > 0, np.diff(lines.offsets) <= WRAPPED_BYTES
                taken = np.zeros(len(texts), bool)
                for count in range(1, WRAPPED_LINES + 1):
                    first = np.arange(len(texts) - count + 1)
                    begin, end = features.offsets[first], features.offsets[first + count]
                    likely = (running[end] - running[begin] >= needed - 1e-3) & filled[first]
                    likely &= marked[words.offsets[first + count]] > marked[words.offsets[first]]
                    for more in range(count if count > 1 else 0):
                        likely &= filled[first + more] & short[first + more] & (texts[first + more] == texts[first])
                    for at in np.flatnonzero(likely):
                        # A notice that fewer lines hold is listed with those.
                        if taken[at : at + count].any():
                            continue
                        held = words.hashes[words.offsets[at] : words.offsets[at + count]]
                        judged = judge(held, features.indices[begin[at] : end[at]])
                        if judged:
                            taken[at : at + count] = True
                            number = int(at - np.searchsorted(texts, texts[at]))
                            notice = lines.data[lines.offsets[at] : lines.offsets[at + count]].tobytes().decode().strip()
                            rows.append((ids[lines.first + texts[at]], number, *judged, notice))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string())
            names = ["doc_id", "line", "family", "probability", "shared_words", "notice"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return columns.mapInArrow(
        run, "doc_id long, line int, family string, probability double, shared_words double, notice string"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licences(read_documents(spark, data_dir))
