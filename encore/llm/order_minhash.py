"""Near-duplicate documents by order MinHash.

A text is a sequence of five-word shingles; a shingle that occurs again counts as another one.
Each sketch takes the eight shingles with the smallest hash values (four from short texts) and keeps
them in text order, so texts collide when they share shingles in the same order, as edited copies
do. Candidates are verified by aligning their shingle sequences within a band.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from encore.llm.common import among, attach_groups, read_table, spread, staged
from encore.llm.linking import colliding, similar_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 40 sketches of 8 shingles, a pair at the threshold is missed once in 1,500 times, and less
#: similar members of a large family of copies seldom collide.
SKETCHES, SAMPLED = 40, 8
#: Texts with fewer shingles are sampled by fours, which an edit is less likely to touch. Texts that
#: are longer, but can be similar to one of those, have keys of both sizes.
SHORT, SAMPLED_SHORT = 64, 4

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array([pow(int(_MIX), 2 * i + 3, 1 << 64) | 1 for i in range(SKETCHES)], np.uint64)[:, None]


def _scattered(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Hash values of a text's shingles in order; a repeated shingle has another value each time."""
    words = np.array(text.lower().split(), dtype=object)
    if not len(words):
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(words, categorize=False)
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    values = np.zeros(count, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        values = values * _MIX + hashes[i:i + count]
    values = _scattered(values)
    order = np.argsort(values, kind="stable")
    new = np.r_[True, values[order][1:] != values[order][:-1]]
    if not new.all():
        place = np.arange(count)
        occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
        values[order] = _scattered(values[order] + occurrence.astype(np.uint64) * _MIX)
    return values


def sketch(text: str) -> np.ndarray:
    """Keys of a text; none for a text without words."""
    own = shingles(text)
    if not len(own):
        return np.zeros(0, np.int64)
    values = _scattered(own * _SEEDS)
    sizes = [SAMPLED_SHORT] * (len(own) * SIMILARITY < SHORT) + [SAMPLED] * (len(own) >= SHORT)
    return np.concatenate([_sampled(own, values, size) for size in sizes]).view(np.int64)


def _sampled(own: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A key for each row of ``values``: the shingles with its ``size`` smallest values, in text order."""
    taken = (np.argpartition(values, size - 1, axis=1)[:, :size] if len(own) > size
             else np.tile(np.arange(len(own)), (SKETCHES, 1)))
    taken.sort(axis=1)
    keys = _SEEDS[:, 0].copy()
    for column in taken.T:
        keys = _scattered(keys * _MIX + own[column])
    return keys


@F.pandas_udf(ArrayType(LongType()))
def sketches(texts: pd.Series) -> pd.Series:
    return texts.map(sketch)


@F.pandas_udf(ArrayType(LongType()))
def shingle_values(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text).view(np.int64))


def aligned_share(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared part of two shingle sequences in one order: aligned / (all - aligned).

    Returns 0 where it must be below ``least``. An alignment that reaches it cannot leave the
    band of as many places as may stay unaligned.
    """
    total = len(one) + len(other)
    enough = least * total / (1 + least)
    if not total or min(len(one), len(other)) < enough - 1e-9:
        return 0.0
    _, first, second = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    near = np.abs(first - second) <= total - 2 * enough
    first, second = first[near], second[near]
    if len(first) < enough - 1e-9:
        return 0.0
    ends: list[int] = []  # smallest last place of an alignment of each length
    for match in second[np.argsort(first)].tolist():
        at = bisect_left(ends, match)
        ends[at:at + 1] = [match]
    share = len(ends) / (total - len(ends))
    return share if share >= least else 0.0


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose texts are linked by a similarity of at least ``similarity``.

    Returns one row per input row: doc_id, text_hash, class_id (smallest id of the group),
    class_size, kept (one row of each group). Case and white space do not count. Equal texts are
    one group, also short ones; texts without words are similar to nothing and each stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("node"))
    rows = staged(source.select("doc_id", "node", F.monotonically_increasing_id().alias("row"),
                                sketches(F.col("text")).alias("keys")), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    texts = staged(rows.where(F.size("keys") > 0).groupBy("node").agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("keys").alias("keys")), "texts")

    members = colliding(texts.select(F.explode("keys").alias("key"), "node"))
    nodes = members.select("node").distinct()
    wanted = among(texts.select("node", F.col("first.doc_id").alias("doc_id")), nodes, "node")
    found = among(source.select("node", "doc_id", "text"), nodes, "node")
    one_each = (found["node"] == wanted["node"]) & found["doc_id"].eqNullSafe(wanted["doc_id"])
    compared = staged(found.join(wanted, one_each, "left_semi").dropDuplicates(["node"]).select("node", shingle_values("text").alias("values")), "compared")

    def similar(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(compared.select(F.col("node").alias("a"), F.col("values").alias("one")), "a")
                .join(compared.select(F.col("node").alias("b"), F.col("values").alias("other")), "b"))
        return spread(both).where(_aligned(F.col("one"), F.col("other"), similarity)).select("a", "b")

    groups = similar_groups(members, similar, lambda some: compared.join(some, "node", "left_semi"), similarity)
    named = texts.join(groups, "node", "left").select("node", "first", "copies", F.coalesce("component", "node").alias("component"))
    classes = named.groupBy("component").agg(F.min("first").alias("keep"), F.sum("copies").alias("class_size"))
    by_text = staged(named.join(classes, "component").select("node", "copies", "keep", "class_size"), "classes")
    joined = attach_groups(rows.select("doc_id", "row", "node"), by_text, "node", "copies")
    alone = F.col("keep").isNull()
    return joined.select("doc_id", F.col("node").alias("text_hash"),
                         F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("class_id"),
                         F.coalesce("class_size", F.lit(1)).alias("class_size"),
                         (alone | (F.col("row") == F.col("keep.row"))).alias("kept"))


def _aligned(one: Column, other: Column, similarity: float) -> Column:
    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([aligned_share(a, b, similarity) > 0 for a, b in zip(left, right)], dtype=bool)
    return check(one, other)


def document_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, table_dir, "documents"))
