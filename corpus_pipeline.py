"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result under the shared checkpoint folder and reads it back, so a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.llm.decontaminate import remove_contaminated
from scoreline.llm.near_duplicates import keep_one_of_each
from scoreline.llm.packing import default_vocabulary, packed_tokens
from scoreline.llm.passages import remove_passages
from scoreline.llm.quality import keep_good_documents
from scoreline.llm.tables import read_documents
from scoreline.session import materialize
from scoreline.sources import read_table


# Longer passages are cut if other documents hold them too.
PASSAGE_WORDS = 50
# Ordinary text of one word more is longer than this: few runs of 51 words in the four languages have fewer bytes.
PASSAGE_BYTES = 256


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the co-trained classifiers reject."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of more than 50 words that occur elsewhere as well."""
    return remove_passages(docs, PASSAGE_BYTES, PASSAGE_WORDS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into sequences of fixed length."""
    return packed_tokens(docs, default_vocabulary())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
