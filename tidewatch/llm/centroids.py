"""Clustering of embeddings around centroids, exact in whole numbers.

Vectors and centroids are rounded down to integers and put through a Walsh-Hadamard
transform, which keeps squared distances up to a constant factor.  The squared differences of
the coefficients are added up from coarse patterns (few sign changes) to fine ones.  A centroid whose
sum so far is larger than some other centroid's whole distance can't be the nearest and is left out of
the finer steps; the remaining ones are finished over all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

#: Components are multiplied by this before they are rounded down.
SCALE = 64

#: Largest absolute value of a rounded component for which all sums fit 64 bits.
LARGEST = 2**24

#: Vectors whose distances are computed together; bounds the memory of a step.
GROUP_VECTORS = 2_000

#: Coefficients compared with all centroids before the first ones are left out.
COARSE = 8


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two, in the transform's natural order."""
    count, size = vectors.shape
    half = 1
    while half < size:
        pairs = vectors.reshape(count, -1, 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return vectors


def coarse_to_fine(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row, patterns with few sign changes first."""
    patterns = walsh_hadamard(np.eye(vectors.shape[1], dtype=np.int64))
    changes = (patterns[:, 1:] != patterns[:, :-1]).sum(axis=1)
    return walsh_hadamard(vectors)[:, np.argsort(changes)]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the nearest centroid (of equally near ones the first) and the squared distance to it."""
    size = vectors.shape[1]
    seen, known = coarse_to_fine(vectors), coarse_to_fine(centroids)

    def differences(rows: np.ndarray, numbers: np.ndarray, start: int, end: int) -> np.ndarray:
        return ((seen[rows, start:end] - known[numbers, start:end]) ** 2).sum(axis=-1)

    every = np.arange(len(vectors))
    coarse = min(COARSE, size)
    sums = differences(every[:, None], np.arange(len(centroids)), 0, coarse)
    likely = sums.argmin(axis=1)
    whole = sums[every, likely] + differences(every, likely, coarse, size)
    start = coarse
    while start < size:
        rows, numbers = np.nonzero(sums <= whole[:, None])
        sums[rows, numbers] += differences(rows, numbers, start, 2 * start)
        start *= 2
    # A centroid left out has a sum above the least whole distance, so it is never the smallest.
    return sums.argmin(axis=1), sums.min(axis=1) // size


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable rows of a list column, and their components times SCALE, rounded down."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    values = np.floor(values * SCALE)
    usable = (np.abs(values) <= LARGEST).all(axis=1)  # False for null (NaN) and infinite components
    return rows[usable], values[usable].astype(np.int64)


def _over_groups(size: int, work: Callable[[pa.Array, np.ndarray], pa.RecordBatch | None]):
    """A function for mapInArrow that gives ``work`` the ids and whole vectors of GROUP_VECTORS rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_VECTORS):
                part = batch.slice(at, GROUP_VECTORS)
                rows, vectors = whole_vectors(part.column("embedding"), size)
                if len(rows):
                    yield work(part.column("vec_id").take(pa.array(rows)), vectors)

    return run


def _first_centroids(vectors: DataFrame, clusters: int, size: int, seed: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest SHA-256 digests together with ``seed``."""

    def keep(ids: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(list(whole), pa.list_(pa.int64()))], names=["vec_id", "whole"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    usable = vectors.mapInArrow(_over_groups(size, keep), f"vec_id {id_type}, whole array<long>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = usable.orderBy(digest, "whole").limit(clusters).collect()
    return np.array([row["whole"] for row in chosen], np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    size = centroids.shape[1]

    def add_up(ids: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        numbers, _ = nearest(whole, centroids)
        present = np.unique(numbers)
        sums = [whole[numbers == k].sum(axis=0) for k in present]
        return pa.RecordBatch.from_arrays([
            pa.array(present, pa.int32()), pa.array([int((numbers == k).sum()) for k in present], pa.int64()),
            pa.array(sums, pa.list_(pa.int64())),
        ], names=["cluster", "n", "sums"])

    parts = vectors.mapInArrow(_over_groups(size, add_up), "cluster int, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("component", "part")).groupBy("cluster", "component").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total")
    )
    moved = centroids.copy()
    for row in totals.collect():  # one row for each component of each centroid
        moved[row["cluster"], row["component"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, size: int = 64, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of each vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``embedding`` must have ``size`` components, a power of two.  Vectors that are null, of another length or hold null or
    non-finite components are left out, as are components beyond LARGEST / SCALE, whose distances exceed 64 bits.  The
    first centroids are ``clusters`` of the vectors (all, if there are fewer), drawn by a hash of ``seed`` and vec_id.
    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` add it up over the cluster and
    over all.  Repeated rows each count and each have a result; an empty table gives an empty one.

    Centroids are all that is brought together: each round reads the vectors again and returns sums.
    """
    vectors = embeddings.select("vec_id", "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    centroids = _first_centroids(vectors, clusters, size, seed)
    if not len(centroids):
        none = vectors.where("false").select("vec_id")
        return none.selectExpr(
            "vec_id", "CAST(NULL AS INT) AS cluster", "CAST(NULL AS LONG) AS distance", "CAST(NULL AS LONG) AS cluster_inertia",
            "CAST(NULL AS LONG) AS inertia", "CAST(NULL AS STRING) AS centroid_sha256",
        )
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(ids: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        numbers, distances = nearest(whole, centroids)
        return pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(distances, pa.int64())],
                                          names=["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(_over_groups(size, assign), f"vec_id {id_type}, cluster int, distance long"))
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for own in centroids.tolist()]
    figures = embeddings.sparkSession.createDataFrame(
        [(k, total, sum(sums.values()), digests[k]) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
