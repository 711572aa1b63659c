"""Dropping lines that many documents share, such as menus, footers and notices.

Lines are compared by the hashes of their keys.  The hashes are dealt out in
ranges of line and document, so a line that a third of all documents hold
spans many tasks, and are sorted by document and position within a range.
Reading a range in order meets each document of a line once, at its first
occurrence.  What comes back for a document is no text but a compressed bitmap
of the lines it keeps.  Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.tables import ascii_lower, read_documents
from scoreline.session import materialize

LEAST_LETTERS = 40
LEAST_DOCUMENTS = 5
# Tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = "\t\n\x0b\x0c\r "

_LINE = ["line_hash", "line_hash_2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashed_lines(documents: DataFrame, least_letters: int) -> DataFrame:
    """``doc_id, text_hash, position`` and the line's hashes for every line that is long enough."""
    return (
        # A shorter text has no such line.
        documents.filter(F.octet_length("text") >= least_letters)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .filter(F.octet_length("line") >= least_letters)
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.char_length("line") >= least_letters)
        .select("doc_id", "text_hash", "position", ascii_lower("line").alias("line"))
        .select(
            "doc_id",
            "text_hash",
            "position",
            F.xxhash64("line").alias("line_hash"),
            F.xxhash64(F.lit(1), "line").alias("line_hash_2"),
        )
    )


def _in_ranges(lines: DataFrame) -> DataFrame:
    """The lines in ranges of line and document; ``first`` marks a document's first occurrence of a line."""
    # The ranges already hold the rows of a line and document together, so the window moves none.
    in_document = Window.partitionBy(*_LINE, "doc_id").orderBy("position")
    return lines.repartitionByRange(*_LINE, "doc_id").withColumn("first", F.row_number().over(in_document) == 1)


def kept_line_bitmaps(
    documents: DataFrame, least_letters: int = LEAST_LETTERS, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """``doc_id, text_hash, n_dropped, kept_lines`` of every document that loses lines.

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  Keys of at least ``least_letters`` code points that at least
    ``least_documents`` documents hold lose all their lines, except in the
    document with the largest id.  Rows that repeat an id are one document;
    rows without an id are one that comes before all others.

    Bit ``i % 64`` of ``kept_lines[i div 64]`` is set if line ``i`` stays;
    behind the end of the array all lines stay.
    """
    # Written first, since dealing out ranges reads its input twice.
    hashed = materialize(_hashed_lines(documents, least_letters), "line-hashes")
    occurrences = materialize(_in_ranges(hashed), "line-ranges")
    shared = (
        occurrences.filter("first")
        .groupBy(*_LINE)
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= least_documents)
        .select(*_LINE, "keeper")
    )
    # With a table on both sides, Spark can split the rows of a very common line between tasks.
    shared = materialize(shared, "shared-lines")
    bit = F.expr("shiftleft(1L, position % 64)")
    words = (
        occurrences.join(shared, _LINE)
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash", F.expr("position div 64").alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sum(F.bit_count("dropped")).alias("n_dropped"),
            F.sort_array(F.collect_list(F.struct("word", "dropped"))).alias("words"),
        )
    )
    # Words of which no line goes were not listed; fill the gaps between the others.
    kept = """flatten(transform(words, (x, i) -> concat(
        array_repeat(-1L, int(x.word - if(i = 0, -1L, words[i - 1].word) - 1)), array(~x.dropped))))"""
    return words.select("doc_id", "text_hash", "n_dropped", F.expr(kept).alias("kept_lines"))


def _with_bitmaps(documents: DataFrame, least_letters: int, least_documents: int) -> DataFrame:
    """The documents' ``text`` and other columns as a struct ``row``, with the bitmap of each."""
    bitmaps = kept_line_bitmaps(documents.select("doc_id", "text"), least_letters, least_documents)
    rows = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return rows.join(bitmaps, same, "left").select("row", "n_dropped", "kept_lines")


def _kept_text(text: Column, kept_lines: Column) -> Column:
    def stays(_: Column, at: Column) -> Column:
        word = F.coalesce(F.get(kept_lines, F.floor(at / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, at % 64) == 1

    return F.when(kept_lines.isNull(), text).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))


def drop_shared_lines(
    documents: DataFrame, least_letters: int = LEAST_LETTERS, least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """The documents without the lines that ``kept_line_bitmaps`` leaves out, all other columns as they are.

    Documents that lose nothing stay as they are, null texts included.
    """
    joined = _with_bitmaps(documents, least_letters, least_documents)
    text = _kept_text(F.col("row.text"), F.col("kept_lines"))
    return joined.select(
        *(text.alias(name) if name == "text" else F.col(f"row.`{name}`").alias(name) for name in documents.columns)
    )


def shared_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a checksum of what is left."""
    joined = _with_bitmaps(read_documents(spark, data_dir).select("doc_id", "text"), LEAST_LETTERS, LEAST_DOCUMENTS)
    text = F.coalesce("row.text", F.lit(""))
    return joined.select(
        "row.doc_id",
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_text(F.col("row.text"), F.col("kept_lines")), F.lit("")), 256).alias("kept_sha256"),
    )


# What ``shared_line_digests`` returns, stated over the table of documents.
SHARED_LINE_DIGESTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (keeper IS NOT NULL AND doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""
