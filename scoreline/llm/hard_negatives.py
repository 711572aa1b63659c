"""Mining hard negatives for training embeddings, with angles to reference directions as a filter.

Every vector keeps its angles to a few reference directions.  By the triangle
inequality, the angle between two vectors is at least the difference of their
angles to any direction and at most their sum.  Multiplied by the norms, this
bounds their inner product.  Rows are stored in blocks of similar angles, cut
into windows of one label each; an anchor is scored in integers only against
windows whose bounds overlap the scores that it still looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.tables import whole_groups
from scoreline.session import materialize, ship_package

# Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT = 50
MOST_PERCENT = 95

DIRECTIONS = 16
# Rows that the directions are chosen from.
SAMPLED_ROWS = 1024
BLOCK_ROWS = 1 << 13
WINDOW_ROWS = 128
# Anchors scored at a time, and anchors that a task holds at most.
ANCHORS = 256
PART_ANCHORS = 4096
# Largest norm after scaling: the inner product of any two such vectors fits into 64 bits.
LARGEST_NORM = 2.0**31
# Angles are stored in single precision and come from rounded cosines.
ANGLE_SLACK = 1e-3

_LOWEST = np.iinfo(np.int64).min
_ROW = "vec_id long, label int, vector array<long>, norm double, angles array<float>"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; missing components of shorter vectors count as 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=1))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with whole components, of all rows that can be scored.

    Rows without a label or a vector, and those with a null or non-finite
    component, are left out.  Of rows that repeat an id, the one with the
    smallest label and vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", vector.alias("vector"))).alias("row"))
        .select("vec_id", F.col("row.label").cast("int").alias("label"), "row.vector")
    )


def choose_directions(rows: DataFrame) -> np.ndarray:
    """Unit vectors far from each other, out of a bounded sample in the order of hashed ids."""
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_ROWS).toArrow()["vector"]
    if not len(sample):
        return np.zeros((1, 1))
    vectors = _matrix(sample).astype(float)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None]
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(DIRECTIONS, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def index_vectors(vectors: DataFrame) -> DataFrame:
    """The scored rows of ``vec_id, label, vector`` with ``norm``, ``angles`` and the ``block`` that holds them.

    Vectors whose norm exceeds ``LARGEST_NORM`` are left out.  Rows nearest to
    the same direction, at similar angles, share a block.
    """
    ship_package(vectors.sparkSession)
    directions = choose_directions(vectors)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch.column("vector")).astype(float)
            width = max(matrix.shape[1], directions.shape[1])
            norms = np.linalg.norm(matrix, axis=1)
            cosines = _widened(matrix, width) @ _widened(directions, width).T / np.maximum(norms, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
            nearest = angles.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(norms),
                    pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), angles.shape[1]).cast(pa.list_(pa.float32())),
                    pa.array(nearest.astype(np.int32)),
                    pa.array(angles[np.arange(len(angles)), nearest]),
                ],
                ["vec_id", "label", "vector", "norm", "angles", "nearest", "angle"],
            )

    measured = materialize(
        vectors.mapInArrow(measure, f"{_ROW}, nearest int, angle float").filter(F.col("norm") <= LARGEST_NORM), "vector-angles"
    )
    blocks = -(-measured.count() // BLOCK_ROWS) or 1
    dealt = measured.repartitionByRange(blocks, "nearest", "angle", "vec_id").withColumn("block", F.spark_partition_id())
    return materialize(dealt, "vector-blocks")


class _Windows:
    """The rows of a block in windows of one label, with the range of their norms and angles."""

    def __init__(self, table: pa.Table):
        labels, nearest = table["label"].to_numpy(), table["nearest"].to_numpy()
        order = np.lexsort((table["vec_id"].to_numpy(), table["angle"].to_numpy(), nearest, labels))
        table = table.take(pa.array(order))
        self.ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors, norms, angles = _matrix(table["vector"]), table["norm"].to_numpy(), _matrix(table["angles"])
        change = np.concatenate([[0], np.flatnonzero(labels[1:] != labels[:-1]) + 1, [len(labels)]])
        cuts = [np.arange(start, end, WINDOW_ROWS) for start, end in zip(change[:-1], change[1:])]
        self.starts = np.concatenate(cuts)
        self.ends = np.append(self.starts[1:], len(labels))
        self.labels = labels[self.starts]
        self.norms = np.minimum.reduceat(norms, self.starts), np.maximum.reduceat(norms, self.starts)
        self.angles = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)

    def bounds(self, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that each anchor can have in each window."""
        near, far = self.angles
        own = angles[:, None, :]
        least_angle = np.maximum(near - own, own - far).max(2) - ANGLE_SLACK
        most_angle = np.minimum(own + far, 2 * np.pi - own - near).min(2) + ANGLE_SLACK
        high = np.cos(np.clip(least_angle, 0, np.pi))
        low = np.cos(np.clip(most_angle, 0, np.pi))
        small, large = self.norms
        most = norms[:, None] * np.where(high > 0, high * large, high * small)
        least = norms[:, None] * np.where(low > 0, low * small, low * large)
        # One part in a billion covers the rounding of the products.
        return least - np.abs(least) * 1e-9 - 1, most + np.abs(most) * 1e-9 + 1

    def scores(self, window: int, vectors: np.ndarray) -> np.ndarray:
        """Exact inner products of the anchors with the rows of a window."""
        rows = self.vectors[self.starts[window] : self.ends[window]]
        width = max(rows.shape[1], vectors.shape[1])
        rows, vectors = _widened(rows, width), _widened(vectors, width)
        if float(np.abs(rows).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < 2.0**53:
            return (vectors.astype(float) @ rows.T.astype(float)).astype(np.int64)
        return vectors @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` best columns of each row: largest score, then smallest id."""
    order = np.lexsort((ids, ~scores), axis=-1)[:, :keep]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search_windows(windows: _Windows, asked: pa.Table, keep: int) -> Iterator[pa.RecordBatch]:
    """The best rows of a block for each anchor and range of scores."""
    anchors, labels, same = (asked[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "label", "same_label"))
    vectors = _matrix(asked["vector"])
    low, high = _matrix(asked["low"]), _matrix(asked["high"])
    ranges = asked["low"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    least, most = windows.bounds(asked["norm"].to_numpy(), _matrix(asked["angles"]))
    fits = (labels[:, None] == windows.labels) == same[:, None].astype(bool)
    for number in range(low.shape[1]):
        scores = np.full((len(anchors), keep), _LOWEST)
        ids = np.full((len(anchors), keep), np.iinfo(np.int64).max)
        lowest, highest = low[:, number], high[:, number]
        open_windows = fits & (least <= highest[:, None]) & (most >= lowest[:, None]) & (ranges > number)[:, None]
        for window in np.argsort(-most.max(0)):
            wanted = np.flatnonzero(open_windows[:, window] & (most[:, window] >= scores[:, -1]))
            if not len(wanted):
                continue
            found = windows.scores(window, vectors[wanted])
            rows = np.broadcast_to(windows.ids[windows.starts[window] : windows.ends[window]], found.shape)
            inside = (found >= lowest[wanted, None]) & (found <= highest[wanted, None]) & (rows != anchors[wanted, None])
            found = np.where(inside, found, _LOWEST)
            scores[wanted], ids[wanted] = _best(
                np.concatenate([scores[wanted], found], 1), np.concatenate([ids[wanted], rows], 1), keep
            )
        at, place = np.nonzero(scores > _LOWEST)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchors[at]),
                pa.array(np.full(len(at), number, np.int32)),
                pa.array(ids[at, place]),
                pa.array(scores[at, place]),
            ],
            ["anchor_id", "number", "vec_id", "score"],
        )


def _search(index: DataFrame, asked: DataFrame, keep: int) -> DataFrame:
    """``anchor_id, number, vec_id, score, rank``: the ``keep`` best rows per anchor and range of scores.

    ``asked`` holds index rows with ``same_label`` and the arrays ``low`` and
    ``high``.  Every block meets every anchor, some thousands at a time; only
    the best rows of each block leave it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, windows = None, None
        for table, cuts in whole_groups(batches, ["block", "part"]):
            for start, end in zip(cuts[:-1], cuts[1:]):
                group = table.slice(start, end - start)
                if group["part"][0].as_py() < 0:
                    block, windows = group["block"][0].as_py(), _Windows(group)
                elif group["block"][0].as_py() == block:
                    for first in range(0, group.num_rows, ANCHORS):
                        yield from _search_windows(windows, group.slice(first, ANCHORS), keep)

    nothing = F.lit(None)
    rows = index.withColumns(
        {
            "same_label": nothing.cast("boolean"),
            "low": nothing.cast("array<long>"),
            "high": nothing.cast("array<long>"),
            "part": F.lit(-1),
        }
    )
    last_block = index.agg(F.max("block")).first()[0] or 0
    parts = -(-asked.count() // PART_ANCHORS) or 1
    anchors = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last_block)))).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    )
    found = (
        rows.unionByName(anchors)
        .repartition("block")
        .sortWithinPartitions("block", "part")
        .mapInArrow(run, "anchor_id long, number int, vec_id long, score long")
    )
    best = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)


def _percent_of(score: Column, percent: int, rounded: Callable[[Column], Column]) -> Column:
    """``percent`` of a whole score, rounded up or down, without leaving 64 bits."""
    rest = score % 100
    return F.call_function("div", score, F.lit(100)) * percent + rounded(rest * percent / 100)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows of other labels that score almost as high as each anchor's nearest rows of its own label.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition
    on ``vec_id``.  Components are scaled and rounded down, and scores are exact
    inner products.  An anchor's positives are its ``POSITIVES`` best other
    rows of the same label.  For each, the ``NEGATIVES`` best rows of other
    labels between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of the positive's
    score are returned with their ``rank`` from 1.  Ties go to the smaller id.
    ``scaled_vectors`` and ``index_vectors`` say which rows take no part.
    """
    index = index_vectors(scaled_vectors(vectors))
    anchors = index.filter(is_anchor)
    whole = np.iinfo(np.int64)
    every_score = {"low": F.array(F.lit(whole.min + 1)), "high": F.array(F.lit(whole.max))}
    positives = materialize(
        _search(index, anchors.withColumns({"same_label": F.lit(True), **every_score}), POSITIVES), "positives"
    )
    ranges = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found")
    )
    asked = anchors.join(ranges, "vec_id").select(
        *index.columns,
        F.lit(False).alias("same_label"),
        F.transform("found", lambda x: _percent_of(x["score"], LEAST_PERCENT, F.ceil)).alias("low"),
        F.transform("found", lambda x: _percent_of(x["score"], MOST_PERCENT, F.floor)).alias("high"),
    )
    negatives = _search(index, asked, NEGATIVES)
    return (
        negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .join(
            positives.select(
                "anchor_id",
                (F.col("rank") - 1).alias("number"),
                F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score"),
            ),
            ["anchor_id", "number"],
        )
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
