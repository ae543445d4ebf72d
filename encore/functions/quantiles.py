"""Exact interpolated percentiles without gathering the values in one task.

Values are first counted per distinct value (a partial/final aggregation that shrinks the data
to its value domain), the distinct values are range-partitioned and sorted, and each gets its
cumulative row range from partition-local running sums plus the totals of the partitions
before it. Only the (at most two) values bracketing each requested rank are then read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import global_rank


def cumulative_counts(df: DataFrame, value: str) -> DataFrame:
    """(value, cnt, end) with ``end`` the number of non-null rows whose value is <= this one."""
    from encore.session import cut_lineage

    counted = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("cnt"))
    ordered = counted.orderBy(value).withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ordered.withColumn("_run", F.sum("cnt").over(running)))
    totals = local.groupBy("_pid").agg(F.sum("cnt").alias("_tot"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    return (local.join(F.broadcast(offsets), "_pid")
                 .select(value, "cnt", (F.col("_off") + F.col("_run")).alias("end")))


def exact_percentiles(df: DataFrame, value: str, qs: Sequence[float]) -> DataFrame:
    """One row with ``p<i>`` = the q_i-th percentile of ``value`` by linear interpolation between
    order statistics (NULL when there is no value)."""
    cum = cumulative_counts(df, value)
    n = cum.agg(F.coalesce(F.max("end"), F.lit(0)).alias("n"))
    out = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("n") - F.lit(1))
        targets = n.select("n", pos.alias("pos"), F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"))
        # A value covers 0-based ranks [end - cnt, end).
        hit = cum.crossJoin(F.broadcast(targets)).where(F.col("n") > 0)
        lo_v = hit.where((F.col("lo") >= F.col("end") - F.col("cnt")) & (F.col("lo") < F.col("end")))
        hi_v = hit.where((F.col("hi") >= F.col("end") - F.col("cnt")) & (F.col("hi") < F.col("end")))
        pair = (lo_v.select(F.col(value).cast("double").alias("v_lo"), "pos", "lo")
                    .crossJoin(hi_v.select(F.col(value).cast("double").alias("v_hi"))))
        val = pair.select((F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
                          .alias(f"p{i}"))
        out.append(val.agg(F.first(f"p{i}").alias(f"p{i}")))
    row = out[0]
    for extra in out[1:]:
        row = row.crossJoin(extra)
    return row


def group_medians(df: DataFrame, by: str, value: str) -> DataFrame:
    """(by, median): the exact median of each group; of an even number the mean of the middle two.

    Rows are numbered in one sort over all groups, so no group is gathered in one task.
    """
    numbered = global_rank(df.select(by, value), [by, value], "_at")
    groups = numbered.groupBy(by).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    middle = groups.select(by, F.explode(F.array_distinct(F.array(
        F.col("_first") + F.floor((F.col("_n") - 1) / 2), F.col("_first") + F.floor(F.col("_n") / 2)))).alias("_at"))
    return middle.join(numbered.select("_at", value), "_at").groupBy(by).agg(F.avg(value).alias("median"))
