"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors to two groups of eight dimensions at random and decodes each
group to the nearest point of the lattice E8; the two points name a cell. A vector is also looked
up in the cells next to it. Vectors that share a cell are compared by cosine in blocks, which
return link counts and a spanning set of links instead of all pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from encore.llm.common import attach_groups, read_table, staged
from encore.llm.linking import connected_components

COSINE = 0.9
TABLES, GROUPS = 8, 2
#: Length of a projected unit vector's coordinates in lattice units; smaller means larger cells.
SCALE = 1.1
#: Rows that one task compares with as many others.
BLOCK = 2000


def nearest_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, doubled to be whole, and the nearest of the other kind.

    E8 joins the whole-number points with an even sum and the same points shifted by one half.
    """
    found = []
    for shift in (0.0, 0.5):
        moved = points - shift
        rounded = np.rint(moved)
        error = moved - rounded
        odd = rounded.sum(axis=1) % 2 != 0
        worst = np.abs(error).argmax(axis=1)
        rows = np.arange(len(points))
        rounded[rows[odd], worst[odd]] += np.where(error[rows, worst] >= 0, 1, -1)[odd]
        found.append(rounded + shift)
    whole, half = found
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    first = np.where(closer[:, None], whole, half)
    return (2 * first).astype(np.int64), (2 * np.where(closer[:, None], half, whole)).astype(np.int64)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cell numbers: row x table x (own cell, then neighbouring ones)."""
    random = np.random.default_rng(7)
    mixing = random.integers(1, 2**62, 8 * GROUPS, dtype=np.int64) | 1
    salts = random.integers(1, 2**62, TABLES, dtype=np.int64)
    out = []
    for table in range(TABLES):
        parts = []
        for group in range(GROUPS):
            projection = random.standard_normal((vectors.shape[1], 8)) / SCALE
            own, other = nearest_points(vectors @ projection)
            weights = mixing[8 * group:8 * group + 8]
            parts.append(((own * weights).sum(axis=1), (other * weights).sum(axis=1)))
        out.append(np.stack([sum(choice) + salts[table] for choice in product(*parts)], axis=1))
    return np.stack(out, axis=1)


@F.pandas_udf(ArrayType(LongType()))
def cell_numbers(vectors: pd.Series) -> pd.Series:
    if not len(vectors):
        return pd.Series([], dtype=object)
    lengths = vectors.map(len)
    result = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
    for _, same in vectors.groupby(lengths):
        numbers = cells(np.stack(same.to_numpy())).reshape(len(same), -1)
        result.loc[same.index] = pd.Series(list(numbers), index=same.index)
    return result


@F.pandas_udf(ArrayType(DoubleType()))
def unit_vectors(vectors: pd.Series) -> pd.Series:
    """Vectors of length one in double precision; null where a vector has no direction."""
    def of(vector: np.ndarray | None) -> np.ndarray | None:
        if vector is None or not len(vector):
            return None
        values = np.array(vector, dtype=float)  # a null component becomes NaN
        largest = np.abs(values).max()
        if not np.isfinite(values).all() or largest == 0:
            return None
        values /= largest  # keeps the squares of very large or small numbers finite
        return values / np.sqrt(values @ values)
    return pd.Series([of(vector) for vector in vectors], index=vectors.index, dtype=object)


def _met(own: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """Whether a vector's own cell is among those another reaches, per pair and table."""
    return (own[:, :, None] == reached).any(axis=2)


def compare(_: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links in some buckets: how many each vector has, and enough pairs to connect what is linked.

    A pair that meets in several buckets counts in one: in the first table where it meets, and
    there in the cell of the smaller of the two numbers if each reaches the other's cell.
    """
    rows = rows.sort_values("bucket", kind="stable")
    unit, reached = np.stack(rows["unit"].to_numpy()), np.stack(rows["cells"].to_numpy()).reshape(len(rows), TABLES, -1)
    node, table, copies = (rows[name].to_numpy() for name in ("node", "table", "copies"))
    left, right = rows["own"].to_numpy() & (rows["side"] != 1).to_numpy(), (rows["side"] != 0).to_numpy()
    edges = np.flatnonzero(np.r_[True, rows["bucket"].to_numpy()[1:] != rows["bucket"].to_numpy()[:-1], True])
    pairs = []
    for start, end in zip(edges[:-1], edges[1:]):
        one, two = start + np.flatnonzero(left[start:end]), start + np.flatnonzero(right[start:end])
        if len(one) and len(two):
            a, b = np.nonzero(unit[one] @ unit[two].T >= COSINE)
            a, b = one[a], two[b]
            pairs.append(np.stack([a, b])[:, node[a] != node[b]])
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
    forth, back = _met(reached[a, :, 0], reached[b]), _met(reached[b, :, 0], reached[a])
    here = table[a]
    first = (forth | back).argmax(axis=1) == here
    both = forth[np.arange(len(a)), here] & back[np.arange(len(a)), here]
    keep = first & (~both | (node[a] < node[b]))
    a, b = a[keep], b[keep]
    counted = pd.Series(np.r_[copies[b], copies[a]]).groupby(np.r_[node[a], node[b]]).sum()
    linked, places = np.unique(np.r_[node[a], node[b]], return_inverse=True)
    parent = list(range(len(linked)))

    def root(place: int) -> int:
        while parent[place] != place:
            parent[place] = place = parent[parent[place]]
        return place

    for x, y in zip(places[:len(a)].tolist(), places[len(a):].tolist()):
        parent[root(x)] = root(y)
    ends = linked[[root(place) for place in range(len(linked))]] if len(linked) else linked
    return pd.DataFrame({"a": linked, "b": ends, "links": counted.reindex(linked).to_numpy(dtype="int64")})


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least 0.9.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id
    (smallest id reachable), kept. Null, zero and non-finite vectors link with nothing; vectors
    of different lengths never link. Rows with equal vectors are linked.
    """
    rows = staged(vectors.select(F.col(id_col).alias("vec_id"), unit_vectors(vector_col).alias("unit"))
                  .withColumn("node", F.xxhash64("unit")), "vectors")
    distinct = (rows.where("unit is not null").groupBy("node")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"), F.any_value("unit").alias("unit")))
    distinct = staged(distinct.withColumn("cells", cell_numbers("unit")), "cells")
    per_table = F.size("cells") / TABLES
    entries = distinct.select("node", F.size("unit").alias("width"), per_table.cast("int").alias("reach"),
                              F.posexplode("cells").alias("place", "cell")).select(
        "node", F.floor(F.col("place") / F.col("reach")).cast("int").alias("table"),
        (F.col("place") % F.col("reach") == 0).alias("own"), F.xxhash64("width", "cell").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.max("own").alias("home")).where("home and size > 1")
    # A crowded bucket is dealt into blocks, and every block meets every other one.
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64(F.lit("block"), "node"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (entries.join(sizes, "bucket").withColumn("parts", parts).withColumn("mine", mine).select(
        "node", "table", "own", "bucket", F.explode(F.when(F.col("parts") == 1, F.array(F.struct(
            F.lit(2).alias("side"), F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(F.concat(
                F.transform(others, lambda k: F.struct(F.lit(0).alias("side"), F.col("mine").alias("i"), k.alias("j"))),
                F.transform(others, lambda k: F.struct(F.lit(1).alias("side"), k.alias("i"), F.col("mine").alias("j")))))).alias("at"))
        .select("node", "table", "own", "at.side", F.xxhash64("bucket", "at.i", "at.j").alias("bucket")))
    dealt = staged(dealt, "buckets")
    tasks = dealt.count() // 20_000 + 1
    found = staged(dealt.join(distinct.select("node", "unit", "cells", "copies"), "node")
                   .groupBy(F.pmod("bucket", F.lit(tasks)).alias("task"))
                   .applyInPandas(compare, "a long, b long, links long"), "found")
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    placed = (distinct.select("node", "copies", "least").join(counts, "node", "left").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    known = staged(placed.join(smallest, "component").select(
        "node", "copies", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked")
    component = F.coalesce("component_id", "vec_id")
    return attach_groups(rows.select("vec_id", F.when(F.col("unit").isNotNull(), F.col("node")).otherwise(
        F.xxhash64(F.lit("none"), "vec_id")).alias("node")), known, "node", "copies").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Link counts and components of all embeddings."""
    return link_vectors(read_table(spark, table_dir, "embeddings"))
