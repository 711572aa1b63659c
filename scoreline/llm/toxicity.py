"""Toxicity scores from an FTRL-proximal logistic regression over word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.linear import (
    Ftrl,
    bounded_sample,
    dense,
    frequent,
    margins,
    sigmoid,
    sparse,
    train_in_one_task,
    word_features,
)
from scoreline.llm.tables import read_documents
from scoreline.llm.text_arrays import separators, text_blocks, word_hashes
from scoreline.session import ship_package
from scoreline.sources import read_table

FEATURE_BITS = 20
TRAINING_ROWS = 20_000
TRAINING_PASSES = 5
LEARNING_RATE = 0.5
# Few words mark toxic texts; a strong penalty leaves the rest at zero.
L1_PENALTY = 10.0
TOXIC_FROM = 0.7
# Inflected forms of an insult share their first letters.
STEM_BYTES = 4
# A feature of fewer training texts says more about those texts than about toxicity.
LEAST_TEXTS = 4

# Words end at white space and at ASCII punctuation.
WORD_ENDS = separators(bytes(b for b in range(33, 127) if not chr(b).isalnum()))


def _features(column: pa.ChunkedArray | pa.Array):
    for block in text_blocks(column):
        yield word_features(word_hashes(block, WORD_ENDS, stem_bytes=STEM_BYTES), FEATURE_BITS)


def train_toxicity(examples: DataFrame, max_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Sparse weights learned from ``doc_id, text, toxic``; at most about ``max_rows`` rows are used.

    Rows with a null label are left out.  Without any labelled row the model
    is empty and scores everything 0.5.
    """

    def train(table: pa.Table) -> dict[str, np.ndarray]:
        rows = [row for features in _features(table["text"]) for row in features.rows()]
        labels = table["toxic"].to_numpy().astype(float)
        model = Ftrl(FEATURE_BITS, rate=LEARNING_RATE, l1=L1_PENALTY).fit(frequent(rows, LEAST_TEXTS), labels, TRAINING_PASSES)
        return {**sparse(model.weights()), "bias": np.array([model.bias])}

    ship_package(examples.sparkSession)
    return train_in_one_task(examples.select("doc_id", "text", "toxic"), "doc_id", train)


def score_toxicity(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``toxicity``, the probability that a whole text is toxic; null texts count as empty.

    An existing column of that name is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    frame = documents.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weights = dense(known.get("positions", np.zeros(0)), known.get("values", np.zeros(0)), FEATURE_BITS)
        bias = float(known["bias"][0]) if "bias" in known else 0.0
        for batch in batches:
            outputs = [margins(weights, bias, features) for features in _features(batch.column("text"))]
            scores = sigmoid(np.concatenate(outputs)) if outputs else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    return frame.mapInArrow(score, f"{fields}, toxicity double")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from the labels that are not held out."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "toxic")
    )
    sample = bounded_sample(labels, "doc_id", TRAINING_ROWS)
    model = train_toxicity(documents.join(F.broadcast(sample), "doc_id"))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
