"""Top-k helpers.

Every ranked output breaks ties on an explicit ascending key, so results do not depend on
partitioning. ``group_top_k`` uses ``row_number() <= k``, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: even a hot group ships at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.joins import TASK_ROWS

ColumnLike = Column | str

#: Bits of ``monotonically_increasing_id`` that count the rows of a task.
ID_BITS = 33
#: Sorted rows are cut into pieces of two to this power.
PIECE_BITS = 16


def _cols(order: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, k: int, order: Sequence[ColumnLike], rank_col: str = "rank") -> DataFrame:
    """Global top-k: ``TakeOrderedAndProject`` keeps k rows per partition, then numbers them 1..k."""
    order = _cols(order)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order: Sequence[ColumnLike], rank_col: str = "rank") -> DataFrame:
    """Number a small, bounded result 1..n (used after a top-k or on tiny grids)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def global_rank(df: DataFrame, order: Sequence[ColumnLike], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling them through one task.

    The sort deals the rows out by range. Ids rise from task to task and by one inside a task, so a
    rank is the place in the task and the sizes of the tasks before it (one small row per task). The
    rows are written first so both uses see the same ids.
    """
    from encore.session import cut_lineage

    local = cut_lineage(df.orderBy(*_cols(order)).withColumn("_id", F.monotonically_increasing_id()))
    local = local.withColumn("_pid", F.shiftright("_id", ID_BITS))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.col("_id") - F.shiftleft("_pid", ID_BITS) + 1
    return local.join(F.broadcast(offsets), "_pid").withColumn(rank_col, (F.col("_off") + place).cast("long")).drop("_pid", "_id", "_off")


def group_top_k(df: DataFrame, by: Sequence[str], k: int, order: Sequence[ColumnLike],
                rank_col: str = "rank") -> DataFrame:
    """Per-group top-k with a dense 1..k rank; ties must be broken by ``order`` itself."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def group_argmax(df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """The first row per group by ``order`` (k = 1), without a rank column."""
    return group_top_k(df, by, 1, order, "_pick").drop("_pick")


def next_in_group(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group, null in a group's last row.

    Rows are sorted over all tasks and cut into pieces, so a group may be larger than a task. The last
    row of a piece continues with the first row of the next one. More rows get more tasks.
    """
    from encore.session import cut_lineage

    local = cut_lineage(df.orderBy(*by, *order).withColumn("_i", F.monotonically_increasing_id()))
    tasks = 1 + local.count() // TASK_ROWS
    local = local.withColumn("_piece", F.shiftright("_i", PIECE_BITS))
    here = F.struct(F.struct(*by).alias("of"), F.col(value).alias("next"))
    firsts = local.groupBy("_piece").agg(F.min_by(here, "_i").alias("_first"))
    after = firsts.select("_piece", F.lead("_first").over(Window.orderBy("_piece")).alias("_after"))
    following = F.lead(here).over(Window.partitionBy("_piece").orderBy("_i"))
    # One small row for each piece.
    joined = (local.repartition(tasks, "_piece").withColumn("_next", following).join(F.broadcast(after), "_piece")
              .withColumn("_next", F.coalesce("_next", "_after")))
    return joined.withColumn(name, F.when(F.col("_next.of") == F.struct(*by), F.col("_next.next"))).drop("_piece", "_i", "_after", "_next")
