"""Joins in which most rows share a key, or have very many rows in all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.functions import joins, ranking
from encore.operators import clickstream


@pytest.fixture
def shuffled(spark):
    """Small tables are shuffled as large ones are."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def _largest(df) -> int:
    return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


def test_readers_of_one_article_do_not_meet_in_one_task(shuffled):
    clicks = shuffled.range(4000).select(F.col("id").alias("user_id"), F.lit(7).cast("long").alias("click_article_id"))
    catalog = shuffled.createDataFrame([(7, 1), (8, 1)], "article_id long, category_id long")
    read = clickstream._reads(clicks, catalog)
    assert read.count() == 4000
    assert _largest(read) < 2000


def test_crowded_and_other_keys_join_alike(shuffled, monkeypatch):
    monkeypatch.setattr(joins, "CROWDED", 1)
    rows = shuffled.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "k long, v string")
    table = shuffled.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (None, "n")], "k long, w string")
    found = sorted(map(tuple, joins.join_crowded(rows, table, ["k"]).collect()))
    assert found == [(1, "a", "x"), (1, "b", "x"), (1, "b", "x"), (2, "c", "y"), (2, "c", "z")]


def test_more_rows_get_more_tasks(shuffled, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    left = joins.without(shuffled.range(3000), shuffled.range(0, 3000, 3), ["id"], 4000)
    assert left.count() == 2000
    assert _largest(left) < 120


def test_following_rows_are_found_by_more_tasks(shuffled, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 100, raising=False)
    monkeypatch.setattr(ranking, "PIECE_BITS", 3, raising=False)
    rows = shuffled.range(3000).select((F.col("id") % 2).alias("session"), F.col("id").alias("at"))
    timed = ranking.next_in_group(rows, ["session"], ["at"], "at", "next")
    assert _largest(timed) < 300
    assert timed.where("next = at + 2").count() == 2998
    assert sorted(row["at"] for row in timed.where("next is null").collect()) == [2998, 2999]
