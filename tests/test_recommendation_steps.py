"""Steps shared by the event recommenders: what travels between tasks, and whom they work for."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from encore.operators import collaborative

NEIGHBOURS = "user string, rank int, neighbour string, similarity double"


def _weights(spark):
    return spark.createDataFrame(
        [("u1", "a", 1), ("u2", "a", 1), ("u2", "b", 2), ("u2", "c", 0), ("u3", "b", 1), ("u3", "d", 1), ("u3", None, 3), ("u4", "e", 1)],
        "user string, event string, weight bigint")


def test_sums_per_user_and_event_stay_in_their_task(spark):
    neighbours = spark.createDataFrame([("u1", 1, "u2", 0.5), ("u1", 2, "u3", 0.25), ("u2", 1, "u3", 0.5)], NEIGHBOURS)
    best = collaborative.cf_candidates(_weights(spark), neighbours, 5)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user#\d+, event", plan)
    found = {(row.user, row.event_id): row.cf_score for row in best.collect()}
    assert found == {("u1", "b"): 1.25, ("u1", "d"): 0.25, ("u1", None): 0.75, ("u2", "d"): 0.5, ("u2", None): 1.5}


def test_users_in_several_batches_keep_one_list(spark):
    liked = spark.range(60).select(F.format_string("n%02d", "id").alias("user"), F.format_string("e%02d", F.col("id") % 7).alias("event"), F.lit(1).alias("weight"))
    neighbours = spark.range(3).select(F.concat(F.lit("u"), "id").alias("user")).crossJoin(
        liked.select(F.lit(1).alias("rank"), F.col("user").alias("neighbour"), F.lit(0.5).alias("similarity")))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        rows = collaborative.cf_candidates(liked, neighbours, 2).collect()
    finally:
        spark.conf.set(size, before)
    # 60 neighbours like seven events in turn, so the first four have nine likes each.
    assert sorted(map(tuple, rows)) == [(f"u{user}", f"e0{event}", 4.5) for user in range(3) for event in range(4)]
