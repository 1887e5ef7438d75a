"""Cluster vectors around centroids, in exact integer arithmetic.

Components become whole numbers, so distances, sums and centroids do not depend on
how rows are spread over tasks.  A rotation turns the vectors to their main axes.
Each vector keeps its leading coordinates there and the length of the rest.  The
distance between leading coordinates plus the squared difference of those lengths
never exceeds the true squared distance, so most centroids are ruled out by a few
multiplications.  The survivors are measured in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logmetrics.llm.components import cut

SCALE = 256
LEADING = 12
#: About how many vectors the rotation is fitted on.  It decides how many centroids are
#: ruled out early, not the result.
ROTATION_VECTORS = 4_096
#: Up to this size of a whole component, squared distances fit 64 bits.
LARGEST = 1 << 27
BLOCK_ROWS = 1_024
#: Part of the numbers' size by which a bound may be too high after rounding.
ROUNDING = 1e-9


def _rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Binary values of equal length as a matrix."""
    column = column.cast(pa.binary(np.dtype(kind).itemsize * width))
    data = np.frombuffer(column.buffers()[1] or b"", kind)
    return data[column.offset * width : (column.offset + len(column)) * width].reshape(-1, width)


def whole_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """(vec_id, whole): ``floor(256 * x)`` of each component as packed 32-bit integers.

    Only vectors of exactly ``size`` components stay, none of them null or non-finite."""
    e = F.col("embedding")
    clean = (F.size(e) == size) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def convert(batches):
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            whole = np.floor(SCALE * values)
            if len(whole) and np.abs(whole).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST // SCALE} give distances of more than 64 bits")
            packed = pa.array([row.tobytes() for row in whole.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["vec_id", "whole"])

    kept = vectors.where(F.coalesce(clean, F.lit(False))).select(F.col("vec_id").cast("long"), e.cast("array<double>"))
    return kept.mapInArrow(convert, "vec_id long, whole binary")


def _axes(whole: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Centre of the vectors and their main axes, the longest first."""
    share = ROTATION_VECTORS / max(1, whole.count())
    picked = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1, share) * (1 << 30))
    sample = [np.frombuffer(r[0], np.int32) for r in whole.where(picked).select("whole").collect()]
    x = np.array(sample or [np.zeros(size)], float)
    centre = x.mean(0)
    return centre, np.linalg.eigh((x - centre).T @ (x - centre))[1][:, ::-1]


def _outline(whole: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading coordinates on the main axes and the length of the rest."""
    turned = (whole - centre) @ axes
    return np.c_[turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(1))]


def nearest(whole: np.ndarray, outline: np.ndarray, centroids: np.ndarray, outlines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number."""
    whole, rows = whole.astype(np.int64), np.arange(len(whole))
    squares, others = (outline**2).sum(1), (outlines**2).sum(1)
    bound = squares[:, None] + others - 2 * outline @ outlines.T
    guess = bound.argmin(1)
    best = ((whole - centroids[guess]) ** 2).sum(1)
    slack = ROUNDING * (squares[:, None] + others + 1)
    i, c = np.nonzero(bound - slack <= best[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[rows, guess] = best
    distance[i, c] = ((whole[i] - centroids[c]) ** 2).sum(1)
    cluster = distance.argmin(1)
    return cluster, distance[rows, cluster]


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 40, rounds: int = 5, size: int = 64) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of each row of ``vectors(vec_id, embedding)``, and the centroids.

    The vectors that come first by ``first``, a column over vec_id, are the centroids to
    start with.  In each round every vector goes to its nearest centroid, ties to the smaller
    number, and each centroid moves to the rounded-down mean of its vectors; one without
    vectors stays.  Distances are squared and in units of 1/256.  Null or non-finite components or
    another length leave a vector out.  Fewer vectors than ``clusters`` give a centroid each, rows that
    repeat a vec_id count each, and an empty table gives no rows.
    """
    whole = cut(whole_vectors(vectors, size))
    starts = whole.select("whole").orderBy(first, "whole").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r[0], np.int32) for r in starts], np.int64).reshape(-1, size)
    centre, axes = _axes(whole, size)

    def outline(batches):
        for batch in batches:
            lines = _outline(_rows(batch.column(1), np.int32, size), centre, axes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in lines], pa.binary())], ["vec_id", "whole", "outline"])

    stored = cut(whole.mapInArrow(outline, "vec_id long, whole binary, outline binary"))

    def placed(batches, centroids):
        outlines = _outline(centroids, centre, axes)
        width = outlines.shape[1]
        for batch in batches:
            for lo in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(lo, BLOCK_ROWS)
                x = _rows(part.column(1), np.int32, size)
                yield part.column(0), x, *nearest(x, _rows(part.column(2), np.float64, width), centroids, outlines)

    def totals_around(centroids):
        def totals(batches):
            total = np.zeros((len(centroids), size + 1), np.int64)  # the last column counts
            for _, x, cluster, _ in placed(batches, centroids):
                np.add.at(total, cluster, np.c_[x, np.ones(len(x), np.int32)])
            c, k = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()), pa.array(k, pa.int32()), pa.array(total[c, k])], ["cluster", "place", "total"])

        return totals

    for _ in range(rounds if len(centroids) else 0):
        sums = stored.mapInArrow(totals_around(centroids), "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total"))
        total = np.zeros((len(centroids), size + 1), np.int64)
        for c, k, n in sums.collect():  # a number for each centroid and component
            total[c, k] = n
        moved = total[:, size] > 0
        centroids = centroids.copy()
        centroids[moved] = total[moved, :size] // total[moved, size:]

    def assign(batches):
        for ids, _, cluster, distance in placed(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids
