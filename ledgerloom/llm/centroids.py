"""Clusters vectors around centroids, in whole numbers and with exact results.

Rounds after the first touch few distances. Each vector keeps its distance to
its own centroid and to the next nearest, as of the round that last measured
them. All earlier centroids are retained, so both bounds are loosened by how far
the centroids now lie from where they were then: one norm of the whole
displacement, never more than the sum of the drifts of each round. Vectors whose
bounds no longer tell them apart are measured against all centroids again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
#: Sums of products of larger components would no longer be exact.
LARGEST = 1 << 22
STATE = "id long, vector array<int>, cluster int, own double, next double, measured int"


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, components: int, scale: int) -> DataFrame:
    """(id, vector) of the rows with exactly ``components`` components, none null
    or non-finite; each becomes floor(``scale`` * x)."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.filter((F.size("vector") == components) & finite).withColumn("vector", F.transform("vector", lambda x: F.floor(scale * x).cast("int")))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hash of ``seed`` and id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.select(order.alias("order"), "vector").orderBy("order", "vector").limit(clusters).collect()
    return np.array([r.vector for r in chosen], np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of each vector to each centroid, exact."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(axis=1)


def assign(vectors: np.ndarray, cluster: np.ndarray, own: np.ndarray, next_: np.ndarray, measured: np.ndarray, history: np.ndarray) -> int:
    """Updates the arrays in place to the nearest of the last centroids in
    ``history``, ties to the smaller number; returns how many vectors had to be
    measured. ``measured`` is -1 for vectors that never were."""
    moved = np.linalg.norm(history - history[-1], axis=2)  # by round and centroid
    order = np.argsort(moved, axis=1)
    others = np.repeat(np.take_along_axis(moved, order[:, -1:], axis=1), moved.shape[1], axis=1)  # the most that any other centroid moved
    np.put_along_axis(others, order[:, -1:], np.take_along_axis(moved, order[:, -2:-1], axis=1) if moved.shape[1] > 1 else 0.0, axis=1)
    slack = 1e-6 * (1 + own)  # more than rounding can amount to
    sure = (measured >= 0) & (own + moved[measured, cluster] + slack < next_ - others[measured, cluster])
    again = np.flatnonzero(~sure)
    if len(again):
        distance = squares(vectors[again], history[-1])
        nearest = distance.argmin(axis=1)
        cluster[again], own[again], measured[again] = nearest, np.sqrt(distance.min(axis=1)), len(history) - 1
        distance[np.arange(len(again)), nearest] = np.inf
        next_[again] = np.sqrt(distance.min(axis=1))
    return len(again)


def _assigned(history: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                if np.abs(vectors).max() > LARGEST:
                    raise ValueError(f"a scaled component lies beyond {LARGEST}")
                state = [batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "own", "next", "measured")]
                assign(vectors, *state, history)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), *map(pa.array, state)], ["id", "vector", "cluster", "own", "next", "measured"])

    return run


def _sums(clusters: int, components: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, components + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                vectors, cluster = _matrix(batch.column("vector")), batch.column("cluster").to_numpy()
                member = np.zeros((clusters, len(cluster)))
                member[cluster, np.arange(len(cluster))] = 1
                total += (member @ np.column_stack((vectors, np.ones(len(cluster))))).astype(np.int64)
        cluster, component = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(component.ravel()), pa.array(total.ravel())], ["cluster", "component", "total"])

    return run


def moved_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster's centroid stays."""
    partial = rows.select("vector", "cluster").mapInArrow(_sums(*centroids.shape), "cluster int, component int, total long")
    total = np.zeros((centroids.shape[0], centroids.shape[1] + 1), np.int64)
    for r in partial.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():  # one row per component of a centroid
        total[r.cluster, r.component] = r.total
    return np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, id_column: str = "vec_id", vector_column: str = "embedding",
    components: int = COMPONENTS, scale: int = SCALE, seed: int = 2,
) -> DataFrame:
    """id, ``cluster``, squared ``distance`` to its centroid, the sum of these
    distances over the cluster and over all (``cluster_inertia``, ``inertia``),
    and ``centroid_sha256``, a checksum of the final centroid.

    Vectors of another length or with null or non-finite components are left
    out. With fewer vectors than ``clusters`` each starts a centroid. Rows with
    equal or null ids are clustered each, other columns are ignored, and without
    vectors the result is empty. Components must be below ``LARGEST`` in size
    once scaled, else the job fails.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_column, vector_column, components, scale)
    unmeasured = [F.lit(0).alias("cluster"), F.lit(0.0).alias("own"), F.lit(0.0).alias("next"), F.lit(-1).alias("measured")]
    state = staged(rows.select("id", "vector", *unmeasured), "clusters")
    first = first_centroids(state, clusters, seed)
    result = f"{id_column} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(first):
        return spark.createDataFrame([], result)
    history = [first]
    for _ in range(rounds):
        state = staged(state.mapInArrow(_assigned(np.array(history, float)), STATE), "clusters")
        history.append(moved_centroids(state, history[-1]))
    last = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assigned(np.array(history, float))(batches):
            at = batch.column("cluster")
            distance = ((_matrix(batch.column("vector")) - last[at.to_numpy()]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), at, pa.array(distance.astype(np.int64))], ["id", "cluster", "distance"])

    final = staged(state.mapInArrow(measure, "id long, cluster int, distance long"), "clustered")
    inertia = {r.cluster: r.inertia for r in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    checksums = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in last]
    about = [(i, inertia.get(i, 0), sum(inertia.values()), checksum) for i, checksum in enumerate(checksums)]
    told = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(told), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
