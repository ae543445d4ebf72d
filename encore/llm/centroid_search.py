"""Clustering of embeddings around centroids with an exact progressive search.

Vectors and centroids are rounded to integers and go through a Walsh-Hadamard transform, which
keeps distances (times 64) and puts sums over many components first. The nearest centroid is
searched from coarse to fine: the first coefficients name a favourite, whose whole distance is the
bound; as further coefficients are added, centroids that are already farther away are given up. Those
that remain have all 64 coefficients compared, so the result is that of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from encore.llm.common import read_table, staged

CENTROIDS, ROUNDS = 40, 5
WIDTH = 64
#: Components are counted in units of one part in so many.
UNIT = 256
#: Larger components would have distances beyond a 64-bit integer.
LARGEST = 1 << 24
#: Coefficients known after each step of a search.
STEPS = (4, 16, WIDTH)
#: Vectors that are compared with all centroids at once.
BLOCK = 2000


def _hadamard() -> np.ndarray:
    """The transform's signs; each half of the rows looks at components half as far apart as the half before."""
    signs = np.ones((1, 1), dtype=np.int64)
    while len(signs) < WIDTH:
        signs = np.concatenate([np.kron(signs, [1, 1]), np.kron(signs, [1, -1])])
    return signs


HADAMARD = _hadamard()


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equals) and 64 times its squared distance.

    Both arguments hold transformed integers, one row each.
    """
    start = STEPS[0]
    reached = ((vectors[:, None, :start] - centroids[None, :, :start]) ** 2).sum(axis=2)
    bound = ((vectors - centroids[reached.argmin(axis=1)]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(reached <= bound[:, None])
    reached = reached[row, centroid]
    for end in STEPS[1:]:
        reached = reached + ((vectors[row, start:end] - centroids[centroid, start:end]) ** 2).sum(axis=1)
        left = reached <= bound[row]  # the favourite itself always stays
        row, centroid, reached, start = row[left], centroid[left], reached[left], end
    order = np.lexsort((centroid, reached, row))
    first = order[np.r_[True, row[order][1:] != row[order][:-1]]] if len(order) else order
    return centroid[first], reached[first]


def _assigned(vectors: pd.Series, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for start in range(0, len(vectors), BLOCK):
        block = np.stack(vectors.iloc[start:start + BLOCK].to_numpy())
        yield block, *nearest(block, centroids)


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds up the vectors nearest to each centroid within a task."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for block, cluster, _ in _assigned(batch["vector"], centroids):
                np.add.at(sums, cluster, block)
                sizes += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pd.DataFrame({"cluster": used, "size": sizes[used], "sums": list(sums[used])})
    return add


def _labelled(vector: str, centroids: np.ndarray) -> Column:
    @F.pandas_udf("cluster int, distance long")
    def label(vectors: pd.Series) -> pd.DataFrame:
        found = [(cluster, distance // WIDTH) for _, cluster, distance in _assigned(vectors, centroids)]
        cluster, distance = map(np.concatenate, zip(*found)) if found else ([], [])
        return pd.DataFrame({"cluster": cluster, "distance": distance}, index=vectors.index)
    return label(vector)


@F.pandas_udf(ArrayType(LongType()))
def transformed(vectors: pd.Series) -> pd.Series:
    return pd.Series(list(np.stack(vectors.to_numpy()) @ HADAMARD.T) if len(vectors) else [], index=vectors.index, dtype=object)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down; one without vectors stays."""
    parts = rows.select("vector").mapInPandas(_sums(centroids), "cluster int, size long, sums array<long>")
    totals = (parts.select("cluster", "size", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(F.sum("size").alias("size"), F.sum("part").alias("total")))
    moved = centroids.copy()
    found = totals.toPandas().sort_values(["cluster", "place"])  # at most one row for each centroid and coefficient
    for cluster, part in found.groupby("cluster"):
        # The transform of a transform is the vector itself, times its width.
        total = HADAMARD.T @ part["total"].to_numpy() // WIDTH
        moved[cluster] = HADAMARD @ (total // part["size"].iloc[0])
    return moved


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign each vector to the nearest of ``centroids`` centroids after ``rounds`` rounds of k-means.

    Components are multiplied by 256 and rounded down. The first centroids are the vectors whose id
    has the smallest SHA-256 digest together with ``seed``; with fewer vectors there are fewer.
    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all), centroid_sha256. Vectors that have not exactly 64 components, or a
    component that is null, not finite or beyond 65,536 either way, are left out. Repeated rows count
    each; of equally near centroids the smaller number wins.
    """
    component = F.col(vector_col)
    whole = F.transform(component, lambda x: F.floor(F.lit(UNIT) * x.cast("double")))
    usable = F.forall(component, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / UNIT, F.lit(False)))
    rows = staged(vectors.where((F.size(component) == WIDTH) & usable).select(
        F.col(id_col).alias("vec_id"), transformed(whole).alias("vector")), "transformed")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(digest, "vector").limit(centroids).collect()
    middle = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, WIDTH)
    if len(middle):
        for _ in range(rounds):
            middle = _moved(rows, middle)
    labelled = staged(rows.select("vec_id", _labelled("vector", middle).alias("nearest")).select("vec_id", "nearest.*"), "labelled")
    # One row for each centroid, so the two small tables may go to every executor.
    digests = vectors.sparkSession.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, HADAMARD.T @ row // WIDTH)).encode()).hexdigest()) for i, row in enumerate(middle)],
        "cluster int, centroid_sha256 string")
    inertia = labelled.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = labelled.agg(F.sum("distance").alias("inertia"))
    return (labelled.join(F.broadcast(inertia), "cluster").join(F.broadcast(total)).join(F.broadcast(digests), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster of every embedding."""
    return cluster_vectors(read_table(spark, table_dir, "embeddings"))
