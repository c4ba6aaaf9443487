"""Hard negatives for training embeddings: rows of another label that lie close to an anchor, but not too close.

Vectors are scaled to whole numbers, so every score is exact.  Anchors travel to the tasks in blocks of
bounded size.  Each task multiplies tiles of anchors and candidates by Strassen's recursion and keeps heaps
of the best scores; heaps of all tasks are merged by anchor.  This happens twice for each block: once to find
the positives (rows of the anchor's own label), and once for the negatives, whose scores must fall into a
window that the positive's score sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.llm.frames import saved

BLOCK_BYTES = 32 << 20  # of anchors, with their heaps, in one broadcast
TILE = 512, 2048  # anchors and candidates multiplied at once
LEAF = 32  # side below which tiles are multiplied directly
LARGEST = 2**25  # of a scaled component, so that scores of vectors of 4,096 components fit 64 bits
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices by seven products of half the size, down to a side of ``leaf``.

    Odd sides are padded with zeros.  Sums wrap around at 64 bits, which cancels out again, so the product is
    exact whenever it fits 64 bits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2 = strassen(a11 + a22, b11 + b22, leaf), strassen(a21 + a22, b11, leaf)
    p3, p4 = strassen(a11, b12 - b22, leaf), strassen(a22, b21 - b11, leaf)
    p5, p6, p7 = strassen(a11 + a12, b22, leaf), strassen(a21 - a11, b11 + b12, leaf), strassen(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


class Heaps:
    """The ``size`` best entries of each row: higher scores first, then smaller ids."""

    def __init__(self, rows: int, size: int):
        self.scores, self.ids = np.full((rows, size), LOWEST), np.full((rows, size), HIGHEST)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> None:
        """Takes in a matrix of scores, a line for each of ``rows`` and a column for each of ``ids``, where ``wanted``."""
        line, column = np.nonzero(wanted & (scores >= self.scores[rows, -1:]))
        if not len(line):
            return
        touched, line = np.unique(line, return_inverse=True)
        size = self.scores.shape[1]
        at = rows[touched]
        owner = np.concatenate([np.repeat(np.arange(len(at)), size), line])
        score = np.concatenate([self.scores[at].reshape(-1), scores[touched[line], column]])
        name = np.concatenate([self.ids[at].reshape(-1), ids[column]])
        order = np.lexsort((name, ~score, owner))  # ~ turns the order around without overflow
        first = np.searchsorted(owner[order], np.arange(len(at)))
        best = order[first[:, None] + np.arange(size)]
        self.scores[at], self.ids[at] = score[best], name[best]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, score and id of every entry held."""
        row, column = np.nonzero((self.scores != LOWEST) | (self.ids != HIGHEST))
        return row, self.scores[row, column], self.ids[row, column]


@dataclass
class Anchors:
    """A block of anchors, and their positives once they are known."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: Heaps | None = None


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the lines of a matrix, filled up with zeros, or cut, to ``width`` components."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    line = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[line[place < width], place[place < width]] = flat[place < width]
    return out


def tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TILE[1]):
            some = batch.slice(at, TILE[1])
            yield some.column(0).to_numpy(), some.column(1).to_numpy(), matrix(some.column(2), width)


def best_positives(shared, size: int):
    """A task function: candidates in, the best ``size`` rows of each anchor's own label among them out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        heaps = Heaps(len(anchors.ids), size)
        for ids, labels, vectors in tiles(batches, anchors.vectors.shape[1]):
            for label in np.intersect1d(labels, anchors.labels):
                same, those = np.flatnonzero(labels == label), np.flatnonzero(anchors.labels == label)
                for at in range(0, len(those), TILE[0]):
                    rows = those[at:at + TILE[0]]
                    heaps.offer(rows, strassen(anchors.vectors[rows], vectors[same].T), ids[same], ids[same] != anchors.ids[rows, None])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in heaps.entries()], names=["slot", "score", "id"])

    return run


def window_of(positives: Heaps, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest whole score between ``low`` and ``high`` hundredths of each positive's; none without a positive."""
    hundreds, rest = np.divmod(positives.scores, 100)  # apart, so that nothing overflows
    missing = positives.ids == HIGHEST
    return np.where(missing, HIGHEST, low * hundreds - -low * rest // 100), np.where(missing, LOWEST, high * hundreds + high * rest // 100)


def best_negatives(shared, size: int, low: int, high: int):
    """A task function: candidates in, the best ``size`` negatives of each anchor and positive among them out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        least, most = window_of(anchors.positives, low, high)
        count, each = least.shape
        heaps = Heaps(count * each, size)
        for ids, labels, vectors in tiles(batches, anchors.vectors.shape[1]):
            for at in range(0, count, TILE[0]):
                rows = np.arange(at, min(at + TILE[0], count))
                scores = strassen(anchors.vectors[rows], vectors.T)
                other = labels != anchors.labels[rows, None]
                for k in range(each):
                    heaps.offer(rows * each + k, scores, ids, other & (scores >= least[rows, k, None]) & (scores <= most[rows, k, None]))
        slot, score, found = heaps.entries()
        anchor, k = slot // each, slot % each
        columns = slot, anchors.ids[anchor], anchors.positives.ids[anchor, k], anchors.positives.scores[anchor, k], score, found
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["slot", "anchor_id", "positive_id", "positive_score", "score", "id"])

    return run


def merged(heaps: DataFrame, size: int) -> DataFrame:
    """The best ``size`` entries of each slot over all tasks, numbered from 1 in ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def whole_vectors(rows: DataFrame, anchors: Column, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id``, ``label``, the scaled ``vector`` and ``is_anchor`` of the rows that take part."""
    scaled = F.transform(F.col(vector_column), lambda x: x.cast("double") * scale)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), scaled.alias("vector"), anchors.alias("is_anchor"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"a vector has a component of {LARGEST // scale} or more")).cast("long")
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))).withColumn(
        "vector", F.transform("vector", lambda x: F.when(F.abs(x) < LARGEST, F.floor(x)).otherwise(too_large)))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within a window below the positive.

    ``anchors`` is a condition that picks the anchors among ``rows``.  A component x counts as
    floor(``scale`` * x), and a score is the inner product with the anchor; on equal scores the smaller id
    comes first.  An anchor's positives are its best ``positives`` other rows of the same label.  A negative's
    score lies between ``window`` hundredths of the positive's, which no score does when that is below zero.
    Where fewer rows qualify, all are returned.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part; a component too
    large for exact scores is an error.  Shorter vectors count as filled up with zeros.  A repeated row counts
    each time, but no row is a positive of an anchor with its own id.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, anchors, id_column, label_column, vector_column, scale)
    chosen, vectors = vectors.where("is_anchor").drop("is_anchor"), vectors.drop("is_anchor")
    held = F.size("vector").cast("long") * 8 + positives * negatives * 16
    blocks, results = math.ceil((chosen.agg(F.sum(held)).first()[0] or 0) / BLOCK_BYTES), []
    for k in range(blocks):
        some = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        if not some.num_rows:
            continue
        block = Anchors(some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["vector"].combine_chunks()))
        heaps = vectors.mapInArrow(best_positives(spark.sparkContext.broadcast(block), positives), "slot long, score long, id long")
        block.positives = known_positives(merged(heaps, positives).toArrow(), len(block.ids), positives)
        heaps = vectors.mapInArrow(best_negatives(spark.sparkContext.broadcast(block), negatives, *window),
                                   "slot long, anchor_id long, positive_id long, positive_score long, score long, id long")
        mined = merged(heaps, negatives).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        results.append(mined if blocks == 1 else saved(mined))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], RESULT)


def known_positives(found: pa.Table, anchors: int, size: int) -> Heaps:
    heaps = Heaps(anchors, size)
    at = found["slot"].to_numpy(), found["rank"].to_numpy() - 1
    heaps.scores[at], heaps.ids[at] = found["score"].to_numpy(), found["id"].to_numpy()
    return heaps
