"""Clusters of embedding vectors around centroids, with whole-number arithmetic that gives the same result everywhere."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import read_table

LARGEST = 1 << 27  # scaled components up to here keep squared distances of 64 components within a long


def whole_vectors(column: pa.Array, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that are usable vectors, and these as whole numbers ``floor(scale * x)``.

    Usable are lists of ``size`` numbers, none of them null, infinite or not a
    number, and none beyond ``LARGEST`` once scaled.
    """
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(values * scale)
        good = (np.abs(scaled) <= LARGEST).all(axis=1)
    return rows[good], scaled[good].astype(np.int64)


@dataclass
class Centroids:
    """Centroids sorted by the mean of their components, for a search that starts at a vector's own mean."""

    number: np.ndarray  # of each centroid, in the order of the caller
    values: np.ndarray
    total: np.ndarray   # sum of components: the mean without its division
    spread: np.ndarray  # deviation of the components from their mean, times the square root of their number

    @classmethod
    def of(cls, values: np.ndarray) -> Centroids:
        order = np.argsort(values.sum(axis=1), kind="stable")
        return cls(order, values[order], values[order].sum(axis=1), _spread(values[order])[0])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; the smaller number wins a tie.

        A squared distance is at least the squared difference of the component
        sums, plus that of the spreads, each over the number of components.
        Centroids are visited outward from the vector's own mean. Once the means
        alone are too far apart, so are all later ones. Only centroids that pass
        both bounds are compared component by component, in whole numbers.
        """
        count, size = vectors.shape
        best, winner = np.full(count, np.iinfo(np.int64).max), np.full(count, len(self.number))
        total = vectors.sum(axis=1)
        spread, doubt = _spread(vectors)
        doubt = doubt + _spread(self.values)[1].max(initial=0)
        above = np.searchsorted(self.total, total)
        below = above - 1
        rows = np.arange(count)
        ends = np.concatenate([self.total.astype(np.float64), [np.inf, -np.inf]])  # beyond the last, before the first
        while len(rows):
            up, down = ends[above[rows]] - total[rows], total[rows] - ends[below[rows]]
            rising = up <= down
            gap = np.where(rising, up, down)
            near = gap * gap <= best[rows].astype(np.float64) * size * (1 + 1e-12)
            near &= np.isfinite(gap)
            rows, rising, gap = rows[near], rising[near], gap[near]
            at = np.where(rising, above[rows], below[rows])
            above[rows[rising]] += 1
            below[rows[~rising]] -= 1
            apart = np.maximum(np.abs(spread[rows] - self.spread[at]) - doubt[rows], 0)
            close = gap * gap + apart * apart <= best[rows].astype(np.float64) * size * (1 + 1e-12)
            tried, at = rows[close], at[close]
            step = vectors[tried] - self.values[at]
            distance = np.einsum("ij,ij->i", step, step)
            better = (distance < best[tried]) | ((distance == best[tried]) & (self.number[at] < winner[tried]))
            best[tried[better]], winner[tried[better]] = distance[better], self.number[at[better]]
        return winner, best


def _spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Root of (n * sum of squares - squared sum), and how far rounding can put it off."""
    squares = vectors.shape[1] * np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)
    total = vectors.sum(axis=1).astype(np.float64)
    return np.sqrt(np.maximum(squares - total * total, 0)), np.sqrt(squares) * 2.0**-24


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, clusters: int = 40,
                    rounds: int = 5, scale: float = 256.0, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``clusters`` centroids that follow them for ``rounds`` rounds.

    Returns rows of key, ``cluster`` and squared ``distance``, and the
    centroids, one per row. Components are scaled and rounded down to whole
    numbers, and a centroid moves to the rounded-down mean of its vectors, so
    results don't depend on how rows are spread over tasks. A centroid without
    vectors stays. The first centroids are the vectors whose keys have the
    smallest SHA-256 with ``seed``; of rows that share a key, the smaller vector
    comes first, and null keys come last.

    Each task adds up its own vectors by centroid, so only sums travel. Lists
    that :func:`whole_vectors` finds unusable are left out; repeated rows each
    count. With fewer vectors than clusters each starts one; without any the
    result is empty.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_vectors(batch["vector"], size, scale)
            yield pa.record_batch([batch["key"].take(pa.array(kept)), pa.array(list(values), pa.list_(pa.int64()))],
                                  names=["key", "vector"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    start = (rows.mapInArrow(scaled, T.StructType([rows.schema["key"], T.StructField("vector", T.ArrayType(T.LongType()))]))
             .orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect())
    centroids = np.array([r["vector"] for r in start], dtype=np.int64).reshape(-1, size)

    def add_up(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Centroids.of(centroids)
            count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
            for batch in batches:
                _, values = whole_vectors(batch["vector"], size, scale)
                cluster = index.nearest(values)[0]
                order = np.argsort(cluster, kind="stable")
                used, first = np.unique(cluster[order], return_index=True)
                if len(used):
                    total[used] += np.add.reduceat(values[order], first)
                    count += np.bincount(cluster, minlength=len(count))
            used = np.flatnonzero(count)
            yield pa.record_batch([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                  names=["cluster", "n", "total"])
        return run

    for _ in range(rounds if len(centroids) else 0):
        # Decimal sums stay exact however many vectors there are.
        sums = (rows.select("vector").mapInArrow(add_up(centroids), "cluster long, n long, total array<long>")
                .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
                    F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]).alias("total")))
        centroids = centroids.copy()
        for r in sums.collect():
            centroids[r["cluster"]] = [int(t) // r["n"] for t in r["total"]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Centroids.of(centroids)
        for batch in batches:
            kept, values = whole_vectors(batch["vector"], size, scale)
            cluster, distance = index.nearest(values)
            yield pa.record_batch([batch["key"].take(pa.array(kept)), pa.array(cluster, pa.int32()), pa.array(distance)],
                                  names=["key", "cluster", "distance"])

    found = rows.mapInArrow(assign, T.StructType([
        rows.schema["key"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]))
    return found.withColumnRenamed("key", key), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding vector, its squared distance, and how tight the clusters are."""
    ensure_checkpoint_dir(spark)
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = found.checkpoint()
    inertia = {r["cluster"]: int(r["inertia"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = spark.createDataFrame(
        [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
