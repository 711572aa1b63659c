"""Finding benchmark items inside documents by MinHash containment search.

Under a random order of all shingles, the first shingle of an item lies in a
document with probability |item and document| / |item|, the containment, no
matter how long the document is.  Each item is therefore posted under the
first shingle of several random orders, and a document that holds enough of
them becomes a candidate.  Items are partitioned by size: a partition sets how
many draws it posts and how many must be found, and it is only searched by
documents long enough to contain its items.  Candidates are then verified on
their full shingle sets.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.tables import read_documents
from scoreline.session import materialize
from scoreline.sources import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.75
# Largest accepted chance that an item at the minimum containment is not a candidate.
MAX_MISS = 1e-5
# Random orders for items of up to 8, 32 and more shingles.
DRAWS_BY_SIZE = ((8, 12), (32, 16), (None, 24))


def required_hits(draws: int, containment: float, max_miss: float = MAX_MISS) -> int:
    """Most hits that can be asked for while missing an item with at most ``max_miss``."""
    missed = 0.0
    for hits in range(draws):
        missed += comb(draws, hits) * containment**hits * (1 - containment) ** (draws - hits)
        if missed > max_miss:
            return max(hits, 1)
    return draws


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of all runs of ``size`` words; words are lower-cased letters and digits.

    A text with fewer words, an empty and a null text have none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.array_distinct(_runs(words, size))


def _runs(words: Column, size: int) -> Column:
    # The one-element transform binds the word array once, so it is split once per text.
    return F.flatten(
        F.transform(
            F.array(words),
            lambda bound: F.when(
                F.size(bound) >= size,
                F.transform(
                    F.sequence(F.lit(1), F.size(bound) - (size - 1)),
                    lambda at: F.xxhash64(*(F.element_at(bound, (at + step).cast("int")) for step in range(size))),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
    )


def item_postings(items: DataFrame, containment: float) -> DataFrame:
    """``shingle, item_id, draws, needed, least_size``: where each item is posted.

    ``draws`` counts the random orders in which the shingle comes first.
    """
    sized = items.withColumn("item_size", F.size("item_shingles"))
    draws = needed = None
    for largest, count in DRAWS_BY_SIZE:
        fits = F.lit(True) if largest is None else F.col("item_size") <= largest
        draws = F.when(fits, count) if draws is None else draws.when(fits, count)
        hits = required_hits(count, containment)
        needed = F.when(fits, hits) if needed is None else needed.when(fits, hits)
    first = F.transform(
        F.sequence(F.lit(1), F.col("draw_count")),
        lambda order: F.array_min(
            F.transform("item_shingles", lambda s: F.struct(F.xxhash64(s, order).alias("rank"), s.alias("shingle")))
        )["shingle"],
    )
    return (
        sized.filter("item_size > 0")
        .withColumn("draw_count", draws)
        .withColumn("needed", needed)
        .withColumn("least_size", F.ceil(F.col("item_size") * containment))
        .select("item_id", "needed", "least_size", F.explode(first).alias("shingle"))
        .groupBy("shingle", "item_id", "needed", "least_size")
        .agg(F.count("*").alias("draws"))
    )


def find_contained(
    documents: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Pairs ``doc_id, item_id, shared, item_size, containment`` of at least ``min_containment``.

    ``documents`` needs ``doc_id, text``, ``items`` needs ``item_id, text``.
    Containment is the share of an item's distinct shingles that the document
    holds.  Items of fewer than five words have no shingles and are never
    found.  Rows with a null id or text match nothing; repeated rows of one id
    count once per pair.
    """
    posted = materialize(
        items.filter("item_id is not null")
        .select("item_id", shingles(F.col("text")).alias("item_shingles"))
        .distinct(),
        "benchmark-shingles",
    )
    postings = materialize(item_postings(posted, min_containment), "benchmark-postings")
    texts = documents.filter("doc_id is not null and text is not null").select("doc_id", "text")
    held = (
        texts.select("doc_id", shingles(F.col("text")).alias("doc_shingles"))
        .select("doc_id", F.size("doc_shingles").alias("doc_size"), F.explode("doc_shingles").alias("shingle"))
    )
    candidates = materialize(
        held.join(postings, "shingle")
        .filter("doc_size >= least_size")
        .groupBy("doc_id", "item_id")
        .agg(F.sum("draws").alias("hits"), F.max("needed").alias("needed"))
        .filter("hits >= needed")
        .select("doc_id", "item_id"),
        "benchmark-candidates",
    )
    wanted = candidates.join(posted, "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "item_shingles")).alias("wanted")
    )
    return (
        texts.join(wanted, "doc_id")
        .select("doc_id", shingles(F.col("text")).alias("doc_shingles"), "wanted")
        .select("doc_id", "doc_shingles", F.explode("wanted").alias("item"))
        .select(
            "doc_id",
            "item.item_id",
            F.size(F.array_intersect("doc_shingles", "item.item_shingles")).alias("shared"),
            F.size("item.item_shingles").alias("item_size"),
        )
        .withColumn("containment", F.col("shared") / F.col("item_size"))
        .filter(F.col("containment") >= min_containment)
        .distinct()
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_contained(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = find_contained(documents, items).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
