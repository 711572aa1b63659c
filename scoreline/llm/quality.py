"""Quality scores from two classifiers that teach each other (co-training).

One classifier reads what a document says (its words and word pairs), the
other how its page presents itself: source, language, length and layout.
Both start from the same labelled rows.  In each round they score all
unlabelled documents; either one labels those it is surest about, and a bounded
sample of them teaches the other.  Both are calibrated on labelled rows that
neither has learned from, and at the end every document is scored by both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.linear import (
    Features,
    Ftrl,
    bounded_sample,
    calibrate,
    dense,
    frequent,
    margins,
    sigmoid,
    sparse,
    train_in_one_task,
    word_features,
)
from scoreline.llm.tables import read_documents
from scoreline.llm.text_arrays import mix, prefix_hashes, slice_hashes, text_blocks, word_hashes
from scoreline.session import materialize, ship_package
from scoreline.sources import read_table

TEXT_BITS = 18
PAGE_BITS = 12
LABELLED_ROWS = 12_000
ROUNDS = 3
# Share of all unlabelled documents that each classifier labels in the first round, by class; later ones add as much.
CONFIDENT_SHARE = 0.1
# A classifier labels no document whose class it takes to be less likely than this.
LEAST_CONFIDENCE = 0.75
# Documents of a class that either classifier learns from the other.
LESSON_ROWS = 1_500
KEEP_FROM = 0.5

_PAGE_COLUMNS = ("source", "lang")


def _text_view(table: pa.Table | pa.RecordBatch) -> Iterator[Features]:
    # Case and punctuation stay in the words: shouting and debris are part of what is judged.
    for block in text_blocks(table.column("text")):
        yield word_features(word_hashes(block, lower=False), TEXT_BITS, gaps=(0, 1))


def _category(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Hash of each value of a string column."""
    hashes = [
        slice_hashes(prefix_hashes(block.data), block.offsets[:-1], block.offsets[1:]) for block in text_blocks(column)
    ]
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(flags)])
    return running[offsets[1:]] - running[offsets[:-1]]


def _layout(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Coarse steps of length, line length and the shares of capitals, digits and signs."""
    steps = []
    for block in text_blocks(table.column("text")):
        data, offsets = block.data, block.offsets
        size = np.diff(offsets)
        some = np.maximum(size, 1)
        space = _per_text((data == 32) | (data == 10), offsets)
        lines = _per_text(data == 10, offsets) + 1
        upper = _per_text((data >= 65) & (data <= 90), offsets)
        lower = _per_text((data >= 97) & (data <= 122), offsets)
        digit = _per_text((data >= 48) & (data <= 57), offsets)
        high = _per_text(data >= 128, offsets)
        sign = size - space - upper - lower - digit - high
        steps.append(
            np.stack(
                [
                    np.log2(some),
                    np.log2(some / lines),
                    np.sqrt(upper / np.maximum(upper + lower, 1)) * 8,
                    np.sqrt(digit / some) * 12,
                    np.sqrt(sign / some) * 12,
                    np.minimum(some / np.maximum(space, 1), 16) / 2,
                ],
                1,
            ).astype(np.int64)
        )
    return np.concatenate(steps) if steps else np.zeros((0, 6), np.int64)


def _page_view(table: pa.Table | pa.RecordBatch) -> Features:
    values = [_category(table.column(name)) for name in _PAGE_COLUMNS]
    values += [column.astype(np.uint64) for column in _layout(table).T]
    hashed = np.stack([mix(value * np.uint64(64) + np.uint64(at)) for at, value in enumerate(values)], 1)
    indices = (hashed >> np.uint64(64 - PAGE_BITS)).astype(np.int64)
    return Features(indices.ravel(), np.arange(len(indices) + 1) * indices.shape[1])


def _outputs(model: Ftrl, rows: list[np.ndarray]) -> np.ndarray:
    weights = model.weights()
    return np.array([weights[row].sum() + model.bias for row in rows])


def _train_views(table: pa.Table) -> dict[str, np.ndarray]:
    """Both classifiers, from labelled rows and from what each is taught by the other."""

    def numbers(name: str) -> np.ndarray:
        return table[name].cast(pa.float64()).to_numpy(zero_copy_only=False)

    labels = numbers("quality")
    known = np.flatnonzero(~np.isnan(labels))
    check = known[::5]
    learn = np.setdiff1d(known, check)
    views = {
        "text": (frequent([row for features in _text_view(table) for row in features.rows()], 3), Ftrl(TEXT_BITS, l1=3.0, rate=0.3)),
        "page": (_page_view(table).rows(), Ftrl(PAGE_BITS, l1=0.5, rate=0.3)),
    }
    found: dict[str, np.ndarray] = {}
    for name, (rows, model) in views.items():
        lessons = numbers(f"{name}_lesson")
        taught = np.flatnonzero(~np.isnan(lessons))
        answers = np.concatenate([labels[learn], lessons[taught]])
        model.fit([rows[i] for i in np.concatenate([learn, taught])], answers, passes=2)
        slope, offset = calibrate(_outputs(model, [rows[i] for i in check]), labels[check])
        found |= {f"{name} {part}": values for part, values in sparse(model.weights()).items()}
        found[f"{name} scale"] = np.array([model.bias, slope, offset])
    return found


def choose_lessons(scored: DataFrame, share: float) -> DataFrame:
    """What the classifiers teach each other: ``doc_id, text_lesson, page_lesson`` (1 good, 0 bad, or null).

    ``scored`` holds ``doc_id, text_quality, page_quality`` of every unlabelled
    document.  Each classifier labels the ``share`` at either end of its own
    ranking, as far as it is sure there.  Of those, about ``LESSON_ROWS`` of
    each class become lessons of the other, chosen by the hash of their id.
    """
    teachers = {"page_lesson": "text_quality", "text_lesson": "page_quality"}
    ends = scored.agg(*[F.percentile_approx(score, [share, 1 - share], 10_000).alias(score) for score in teachers.values()])
    low_high = ends.first()
    sure = {}
    for lesson, score in teachers.items():
        low, high = low_high[score] or (0.0, 1.0)
        sure[lesson, 0] = F.col(score) <= min(low, 1 - LEAST_CONFIDENCE)
        sure[lesson, 1] = F.col(score) >= max(high, LEAST_CONFIDENCE)
    sizes = scored.agg(*[F.count_if(rows) for rows in sure.values()]).first()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    taken = {at: rows & (draw < 1_000_000 * LESSON_ROWS // max(size, 1)) for (at, rows), size in zip(sure.items(), sizes)}
    lessons = [F.when(taken[name, 0], 0.0).when(taken[name, 1], 1.0).alias(name) for name in ("text_lesson", "page_lesson")]
    return scored.select("doc_id", *lessons).where("text_lesson is not null or page_lesson is not null")


def train_quality(labelled: DataFrame, documents: DataFrame, judged: DataFrame) -> dict[str, np.ndarray]:
    """Co-train both classifiers.

    The first two frames need ``doc_id, text, source, lang``, the first also
    ``quality`` (1 good, 0 bad; rows with a null label teach nothing).  The
    labelled rows must fit one task.  All ``documents`` are scored in every
    round, and any whose ``doc_id`` isn't in ``judged`` can become a lesson.
    Only ids and scores are shuffled for that, no texts.
    """
    ship_package(labelled.sparkSession)
    columns = ["doc_id", "text", "source", "lang"]
    nothing = F.lit(None).cast("double")
    rows = materialize(
        labelled.select(
            *columns, F.col("quality").cast("double"), nothing.alias("text_lesson"), nothing.alias("page_lesson")
        ),
        "labelled-documents",
    )
    model = train_in_one_task(rows, "doc_id", _train_views)
    others = documents.select(*columns)
    for step in range(ROUNDS if model else 0):
        scored = materialize(
            score_quality(others, model).select("doc_id", "text_quality", "page_quality"), "interim-scores"
        )
        unlabelled = materialize(scored.join(judged.select("doc_id"), "doc_id", "left_anti"), "unlabelled-scores")
        lessons = choose_lessons(unlabelled, CONFIDENT_SHARE * (step + 1))
        taught = others.join(F.broadcast(lessons), "doc_id").withColumn("quality", nothing)
        model = train_in_one_task(rows.unionByName(taught), "doc_id", _train_views)
    return model


def score_quality(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``text_quality``, ``page_quality`` and their combination ``quality_score``, all 0 to 1.

    The combination averages the two calibrated log-odds.  Null and empty
    texts are scored like any other by what is left of them.  Existing columns
    of these names are replaced.  An empty model scores everything 0.5.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    names = ["text_quality", "page_quality", "quality_score"]
    frame = documents.drop(*names)

    def view(known: dict[str, np.ndarray], name: str, bits: int):
        nothing = np.zeros(0)
        weights = dense(known.get(f"{name} positions", nothing), known.get(f"{name} values", nothing), bits)
        bias, slope, offset = known.get(f"{name} scale", np.array([0.0, 1.0, 0.0]))
        return lambda features: slope * margins(weights, bias, features) + offset

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_odds = view(shared.value, "text", TEXT_BITS)
        page_odds = view(shared.value, "page", PAGE_BITS)
        for batch in batches:
            if not batch.num_rows:
                continue
            text = np.concatenate([text_odds(features) for features in _text_view(batch)])
            page = page_odds(_page_view(batch))
            scores = [pa.array(sigmoid(odds)) for odds in (text, page, (text + page) / 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *scores], [*batch.schema.names, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    return frame.mapInArrow(score, f"{fields}, " + ", ".join(f"{name} double" for name in names))


def learn_quality(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Train on a bounded sample of the labelled documents and on all others without a label."""
    judged = labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality")
    sample = bounded_sample(judged, "doc_id", LABELLED_ROWS)
    columns = documents.select("doc_id", "text", "source", "lang")
    return train_quality(columns.join(F.broadcast(sample), "doc_id"), columns, judged)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both views' scores of every document, their combination and the resulting decision."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "source", "lang")
    model = learn_quality(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        "text_quality",
        "page_quality",
        "quality_score",
        (F.col("quality_score") >= KEEP_FROM).alias("kept"),
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the combined classifiers accept, with their own columns."""
    scored = score_quality(documents, learn_quality(documents, labels))
    return scored.filter(F.col("quality_score") >= KEEP_FROM).select(*documents.columns)
