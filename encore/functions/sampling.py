"""Exact-size seeded samples without funnelling n rows per partition into one task.

``orderBy(key).limit(n)`` keeps n rows in every partition and merges them all in a single task,
which is n × partitions rows on a large table. Instead each row gets a uniform key in [0, 1);
rows whose key is below a cut just above n / N are kept (a few standard deviations of slack,
widened if ever short), and only those — about n rows in all — are sorted for the exact cut.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_uniform(seed: int, *cols: str) -> Column:
    """A deterministic uniform key in [0, 1) from a seeded 64-bit hash of the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def smallest_keys(df: DataFrame, n: int, key: Column, tiebreak: list[str] | None = None) -> DataFrame:
    """The n rows with the smallest ``key`` (ties by ``tiebreak``), or all rows if fewer."""
    keyed = df.withColumn("_key", key)
    total = keyed.count()
    if total <= n:
        return keyed.drop("_key")
    p = n / total
    cut = min(1.0, p + 6.0 * math.sqrt(p * (1 - p) / total) + 1.0 / total)
    while True:
        cand = keyed.where(F.col("_key") < cut)
        if cut >= 1.0 or cand.count() >= n:
            break
        cut = min(1.0, cut * 2)
    order = [F.col("_key")] + [F.col(c) for c in (tiebreak or [])]
    return cand.orderBy(*order).limit(n).drop("_key")
