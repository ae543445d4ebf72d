"""Joins whose keys may each hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts for a join, about.
TASK_ROWS = 1_000_000
#: Keys whose rows stay where they are; any other key has less than a thousandth of the rows.
CROWDED = 1000


def join_crowded(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has a row or a few per key.

    A shuffled join brings all rows of a key into one task. Here the table's rows for the most frequent
    keys are broadcast, and only the other keys are shuffled. ``rows`` is read three times.
    """
    on = list(on)
    crowded = (rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
               .orderBy(F.desc("_rows"), *on).limit(CROWDED).select(*on))
    often = rows.join(F.broadcast(table.join(F.broadcast(crowded), on)), on)
    seldom = rows.join(F.broadcast(crowded), on, "left_anti").join(table, on)
    return often.unionByName(seldom)


def without(rows: DataFrame, others: DataFrame, on: Sequence[str], total: int) -> DataFrame:
    """Rows that have no match in ``others``; ``total`` is about the number of rows of both.

    The number of tasks follows from the number of rows, as compact rows take many times their
    shuffled size when a task sorts them.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) if total > TASK_ROWS else 1, -(-total // TASK_ROWS))
    return rows.repartition(parts, *on).join(others.select(*on).repartition(parts, *on), list(on), "left_anti")
