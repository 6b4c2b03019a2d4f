"""Near-equal vectors through product quantisation.

A coarse quantiser puts every unit vector in the inverted list of its nearest centroid; what
is left after subtracting the centroid is coded by subspaces.  Each vector probes
its own list and the later ones whose border is close enough for a linked vector to lie behind it.
In a list, distances summed from lookup tables of the codes pick candidates, and the
exact cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import component_labels
from tidewatch.llm.stored import stored

#: Inverted lists: the square root of the number of different vectors, within these bounds.
FEWEST_LISTS, MOST_LISTS = 16, 16_384

#: Vectors that the quantisers are fitted to: at most this many, or eight for each list if that is more; every vector is indexed.
SAMPLE_VECTORS = 8_000

#: Subspaces of the residual, and centroids of each.
SUBSPACES, SUBSPACE_CENTROIDS = 16, 32

#: Distances between vectors and centroids that are held at a time.
HELD_DISTANCES = 1_000_000

#: Rows of a list that one task compares with as many others.
BLOCK = 2_048


def _nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    step, squares = HELD_DISTANCES // len(centroids) + 1, (centroids**2).sum(1)
    return np.concatenate([(squares - 2 * rows[at:at + step] @ centroids.T).argmin(1) for at in range(0, len(rows), step)])


def _cluster(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, started from evenly spaced rows."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(rows, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass
class Quantiser:
    """Centroids of the inverted lists, and of the residuals in each subspace."""

    coarse: np.ndarray
    fine: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        coarse = _cluster(rows, lists)
        residuals = rows - coarse[_nearest(rows, coarse)]
        return cls(coarse, [_cluster(part, SUBSPACE_CENTROIDS) for part in np.array_split(residuals, min(SUBSPACES, rows.shape[1]), axis=1)])

    def probes(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Nearest list of each row, and for every later list whether a vector within ``reach`` may be in it.

        The border between two centroids is a plane; the row's distance to it bounds what lies behind.
        Of two linked vectors in different lists, the one in the earlier list probes the other's.
        """
        norms = (self.coarse**2).sum(1)
        squares = (rows**2).sum(1)[:, None] + norms - 2 * rows @ self.coarse.T
        home = squares.argmin(1)
        apart = np.sqrt(np.maximum(norms[home][:, None] + norms - 2 * self.coarse[home] @ self.coarse.T, 0))
        border = (squares - squares.min(1, keepdims=True)) / np.maximum(2 * apart, 1e-8)
        return home, (border <= reach) & (np.arange(len(self.coarse)) > home[:, None])

    def codes(self, rows: np.ndarray, lists: int) -> np.ndarray:
        parts = np.array_split(rows - self.coarse[lists], len(self.fine), axis=1)
        return np.stack([_nearest(part, fine) for part, fine in zip(parts, self.fine)], axis=1)

    def distances(self, queries: np.ndarray, codes: np.ndarray, lists: int) -> np.ndarray:
        """Distance of exact queries to coded rows, from one lookup table for each subspace."""
        total = np.zeros((len(queries), len(codes)))
        parts = np.array_split(queries - self.coarse[lists], len(self.fine), axis=1)
        for at, (part, fine) in enumerate(zip(parts, self.fine)):
            table = ((part[:, None, :] - fine[None]) ** 2).sum(2)
            total += table[:, codes[:, at]]
        return np.sqrt(total)

    def coding_error(self, rows: np.ndarray, codes: np.ndarray, lists: int) -> np.ndarray:
        """Distance between each row and what its codes stand for."""
        coded = np.concatenate([fine[codes[:, at]] for at, fine in enumerate(self.fine)], axis=1)
        return np.sqrt(((rows - self.coarse[lists] - coded) ** 2).sum(1))


def _smallest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows linked by pairs of positions, the smallest id that each can reach."""
    reach = ids.copy()
    while True:
        before = reach.copy()
        np.minimum.at(reach, left, before[right])
        np.minimum.at(reach, right, before[left])
        if (reach == before).all():
            return reach


def _unit_rows(embeddings: np.ndarray) -> np.ndarray:
    rows = embeddings.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(quantiser: Quantiser, block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the queries and the indexed rows of a list: their count and a root for each linked row.

    Rows of the list itself are queries too, so a link between two of them is met from both sides.
    One with a visiting row is met once, and counted for both.
    """
    packed = np.frombuffer(b"".join(block["vector"]), np.float64 if block["wide"].iloc[0] else np.float32)
    unit = _unit_rows(packed.reshape(len(block), -1))
    lists = int(block["list"].iloc[0])
    indexed = np.flatnonzero(block["indexed"].to_numpy())
    queries = np.flatnonzero(~block["indexed"].to_numpy())
    none = pd.DataFrame({"id": np.zeros(0, np.int64), "root": np.zeros(0, np.int64), "links": np.zeros(0, np.int64)})
    if not len(indexed) or not len(queries):
        return none
    codes = np.stack(block["codes"].iloc[indexed].to_numpy())
    # A linked vector is within reach of the query, and its codes within its coding error of it.
    reach = np.sqrt(2 - 2 * least) + quantiser.coding_error(unit[indexed], codes, lists) + 1e-6
    near, far = np.nonzero(quantiser.distances(unit[queries], codes, lists) <= reach)
    near, far = queries[near], indexed[far]
    ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
    cosine = np.concatenate([
        np.einsum("ij,ij->i", unit[near[at:at + 100_000]], unit[far[at:at + 100_000]]) for at in range(0, len(near), 100_000)
    ] or [np.zeros(0)])
    linked = (cosine >= least) & (ids[near] != ids[far])
    near, far = near[linked], far[linked]
    visiting = block["visiting"].to_numpy()[near]
    links = (np.bincount(near, copies[far], len(ids)) + np.bincount(far[visiting], copies[near[visiting]], len(ids))).astype(np.int64)
    rows = np.union1d(near, far)
    return pd.DataFrame({"id": ids[rows], "root": _smallest_reachable(ids, near, far)[rows], "links": links[rows]})


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``least``: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding (all of one length) and label.  Vectors that are null, zero or
    hold null or non-finite values, and vectors without a label, link with nothing.
    ``component_id`` is the smallest vec_id reachable by links, ``kept`` whether it is the row's own.

    Equal vectors are compared once, with their number of copies.  A list with more than BLOCK rows
    is compared block by block, so no task holds more than two blocks and no row is left out.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    usable = vectors.where(f"label IS NOT NULL AND embedding IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)")
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    count = min(max(math.isqrt(distinct.count()), FEWEST_LISTS), MOST_LISTS)
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE_VECTORS, 8 * count)).select("embedding").toPandas()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if sample.empty:
        return alone

    quantiser = Quantiser.fit(_unit_rows(np.stack(sample["embedding"].to_numpy())), count)
    reach = float(np.sqrt(2 - 2 * least)) + 1e-6
    step = HELD_DISTANCES // count + 1

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                rows = np.stack(part["embedding"].to_numpy())
                wide = rows.dtype != np.float32
                # Bytes pass between Spark and Python much faster than arrays of numbers.
                packed = np.array([one.tobytes() for one in rows.astype(np.float64 if wide else np.float32)], object)
                unit = _unit_rows(rows)
                home, probed = quantiser.probes(unit, reach)
                visitor, visited = np.nonzero(probed)
                own = np.arange(len(part))
                row = np.concatenate([own, own, visitor])
                indexed = np.arange(len(row)) < len(part)
                yield pd.DataFrame({
                    "label": part["label"].to_numpy()[row], "list": np.concatenate([home, home, visited]),
                    "indexed": indexed, "visiting": np.arange(len(row)) >= 2 * len(part),
                    "id": part["id"].to_numpy()[row], "copies": part["copies"].to_numpy()[row],
                    "wide": wide, "vector": packed[row],
                    "codes": [*quantiser.codes(unit, home).astype(np.int32), *[None] * (len(row) - len(part))],
                })

    label_type = vectors.schema["label"].dataType.simpleString()
    lists = stored(distinct.mapInPandas(
        index, f"label {label_type}, list int, indexed boolean, visiting boolean, id long, copies long, "
        "wide boolean, vector binary, codes array<int>"
    ))
    sizes = lists.groupBy("label", "list").agg(
        F.ceil(F.count_if("indexed") / BLOCK).cast("int").alias("index_blocks"),
        F.ceil(F.count_if(~F.col("indexed")) / BLOCK).cast("int").alias("query_blocks"),
    ).where("index_blocks > 0 AND query_blocks > 0")

    def blocks(own: bool, count: str) -> Column:
        # A row is in one block of its own kind, and meets every block of the other kind.
        one = F.array(F.pmod(F.xxhash64("id"), F.col(count)).cast("int"))
        return F.when(F.col("indexed") == own, one).otherwise(F.sequence(F.lit(0), F.col(count) - 1))

    dealt = lists.join(sizes, ["label", "list"]).withColumn("index_block", F.explode(blocks(True, "index_blocks"))).withColumn(
        "query_block", F.explode(blocks(False, "query_blocks"))
    ).drop("index_blocks", "query_blocks")
    found = stored(dealt.groupBy("label", "list", "index_block", "query_block").applyInPandas(
        lambda block: _compare(quantiser, block, least), "id long, root long, links long"
    ))
    components = component_labels(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = stored(distinct.join(counts, "id", "left").join(components, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ))
    return vectors.select("vec_id", "label", "embedding").join(judged, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
